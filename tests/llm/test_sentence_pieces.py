import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cartmill.llm.piece_model import PieceModel
from cartmill.llm.queries import PIECE_MODEL, get_tokenizer_path
from cartmill.llm.sentence_pieces import Codec, decode_ids, encode_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.results import rows_of

FRAGMENTS = [
    " ",
    " " * 7,
    "=",
    "====",
    "a",
    "aa",
    "the",
    "ing",
    "tion",
    "\n",
    "é",
    "漢",
    "▁",
    "<s>",
]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)

# Appending these bytes to a model file overrides its model type with "unigram".
UNIGRAM_MODEL_OVERRIDE = bytes([0x12, 2, 0x18, 1])


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def bpe(model):
    return Codec(model), SentencePieceProcessor(model_proto=model.source)


@pytest.fixture(scope="module")
def unigram(model, tmp_path_factory):
    model_path = tmp_path_factory.mktemp("model") / "unigram.model"
    model_path.write_bytes(model.source + UNIGRAM_MODEL_OVERRIDE)
    return Codec(PieceModel.load(str(model_path))), SentencePieceProcessor(
        model_file=str(model_path)
    )


def encode(codec, texts):
    return codec.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@settings(deadline=None, max_examples=80)
@given(st.lists(TEXT, min_size=1))
def test_bpe_encoding_matches_sentencepiece(bpe, texts):
    codec, reference = bpe
    assert encode(codec, texts) == reference.encode(texts)


def test_bpe_encoding_matches_sentencepiece_on_shuffled_vocabulary(bpe):
    codec, reference = bpe
    pieces = [
        reference.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(reference))
    ]
    random.Random(15).shuffle(pieces)
    texts = ["".join(pieces), "".join(pieces).replace(" ", "")]
    assert encode(codec, texts) == reference.encode(texts)


def test_unigram_model_finds_optimal_segmentation(unigram):
    codec, reference = unigram
    scores = {
        reference.id_to_piece(piece_id): reference.get_score(piece_id)
        for piece_id in range(259, len(reference))
    }

    @cache
    def get_best_score(text):
        split_points = [pos for pos in range(1, len(text) + 1) if text[:pos] in scores]
        return max(
            (scores[text[:pos]] + get_best_score(text[pos:]) for pos in split_points),
            default=0,
        )

    rng = random.Random(16)
    texts = [*(generate_text(rng, 8) for _ in range(200)), "ab" * 50]
    for text, ids in zip(texts, encode(codec, texts), strict=True):
        assert reference.decode(ids) == text
        assert sum(map(reference.get_score, ids)) == get_best_score(
            reference.normalize(text)
        )


@settings(deadline=None)
@given(st.lists(st.just(0) | st.integers(3, 400) | st.integers(3, 31_999)))
def test_decoding_with_bos_and_eos_matches_sentencepiece(bpe, content_ids):
    codec, reference = bpe
    ids = [reference.bos_id(), *content_ids, reference.eos_id()]
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_encode_decode_round_trip(spark, model, bpe):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(17), 100_000), "=" * 200_000]
    rows = [*enumerate(texts), (3, "x"), (None, "lost")]
    encoded = encode_documents(documents(spark, rows), model).withColumn(
        "text", decode_ids(model)
    )
    expected = [
        (doc_id, bpe[1].encode(text or ""), True, text or "")
        for doc_id, text in rows[:-1]
    ]
    assert rows_of(encoded) == sorted(expected)


def test_flags_lossy_encoding_and_handles_empty_input(spark, model):
    encoded = encode_documents(documents(spark, [(1, "a▁b")]), model)
    assert rows_of(encoded, "lossless") == [(False,)]
    assert encode_documents(documents(spark, []), model).isEmpty()

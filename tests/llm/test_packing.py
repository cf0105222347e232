import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartmill.llm.packing import (
    TOKEN_ID_DTYPE,
    Encoder,
    first_fit_decreasing,
    pack_documents,
    build_padded_sequences,
)
from cartmill.llm.queries import get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.results import rows_of

FRAGMENTS = [" ", "  ", "\n", " ", " ", "à", "ß", "'s", "'", "a", "7", "<|endoftext|>"]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str())


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        first_bin = next(
            bin_id for bin_id, load in enumerate(loads) if load + sizes[item] <= 20
        )
        expected[item] = first_bin, loads[first_bin]
        loads[first_bin] += sizes[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(sizes, 20), strict=True))) == expected
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXT, min_size=1))
def test_encoder_matches_reference_tokenizer(tokenizers, texts):
    tokenizer, encoder = tokenizers
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


def test_packs_every_token_once_with_little_padding(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randrange(60)) for _ in range(400)),
    ]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    pieces = pack_documents(
        documents(spark, enumerate(texts)),
        tokenizer_path,
        length=64,
        group_bytes=80_000,
    )
    sequences = dict(
        rows_of(
            build_padded_sequences(pieces, length=64, pad_id=7), "sequence_id", "ids"
        )
    )

    restored = defaultdict(list)
    used_positions = defaultdict(list)
    for doc_id, start, length, _, sequence_id, offset, _ in rows_of(pieces):
        assert start == len(restored[doc_id])
        restored[doc_id] += np.frombuffer(sequences[sequence_id], TOKEN_ID_DTYPE)[
            offset:
        ][:length].tolist()
        used_positions[sequence_id] += range(offset, offset + length)
    encoded = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], False, False
    )
    assert restored == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in enumerate(encoded)
    }
    assert dict(rows_of(pieces, "doc_id", "doc_tokens")) == {
        doc_id: len(ids) for doc_id, ids in restored.items()
    }
    for sequence_id, positions in used_positions.items():
        assert sorted(positions) == list(range(len(positions)))
        padding = np.frombuffer(sequences[sequence_id], TOKEN_ID_DTYPE)[
            len(positions) :
        ]
        assert padding.tolist() == [7] * (64 - len(positions))
    assert sum(map(len, used_positions.values())) > 0.99 * 64 * len(used_positions)


def test_packs_duplicate_rows_and_drops_null_ids(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    pieces = pack_documents(
        documents(spark, [(2, "a"), (1, "b"), (1, "b"), (None, "c")]), tokenizer_path
    )
    assert rows_of(pieces, "doc_id", "length", "offset") == [
        (1, 2, 0),
        (1, 2, 2),
        (2, 2, 4),
    ]
    assert pack_documents(documents(spark, []), tokenizer_path).isEmpty()

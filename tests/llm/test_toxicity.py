import random

import numpy as np
import pytest

from cartmill.llm.recurrent import RecurrentNetwork
from cartmill.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.results import rows_of

# Synthetic words used as placeholders for insults.
INSULTS = [
    stem + suffix
    for stem in ("zorblak", "quenx")
    for suffix in ("a", "ish", "or", "um")
]


def toxic(rng, words, insults=INSULTS):
    tokens = generate_text(rng, words).split()
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    texts = [
        toxic(rng, 80) if n % 5 == 0 else generate_text(rng, 80) for n in range(400)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n % 5 == 0 and n < 400)) for n in range(len(texts))]
    labels += [(0, 1), (1, None), (None, 1), (9999, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return train_toxicity_model(documents(spark, enumerate(texts)), labels, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(12)
    network = RecurrentNetwork(
        *(weight.astype(np.float64) for weight in RecurrentNetwork.random(3, 2, rng))
    )
    inputs = rng.standard_normal((5, 4, 3))
    labels = np.array([0.0, 1, 1, 0])

    def compute_loss():
        logits = network.logits(inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = network.gradients(inputs, labels)
    for values, gradient in zip(
        [*network, inputs], [*weight_grads, input_grads], strict=True
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            values[index] -= 1e-7


def test_accuracy_on_unseen_texts_and_spellings(spark, model):
    rng = random.Random(13)
    texts = [generate_text(rng, 200) for _ in range(100)] + [
        toxic(rng, 200) for _ in range(50)
    ]
    texts += [toxic(rng, 50, ["ZORBLAKEN!!", "quenxy,"]) for _ in range(50)]
    scored_rows = rows_of(score_toxicity(documents(spark, enumerate(texts)), model))
    assert np.mean([predicted == (n >= 100) for n, _, predicted in scored_rows]) >= 0.98
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored_rows
    )


def test_scores_every_window_of_long_text(spark, model):
    text = generate_text(random.Random(14), 50_000)
    texts = [
        text,
        f"quenxor zorblaka {text}",
        f"{text} quenxor zorblaka {text}",
        f"{text} quenxor",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert rows_of(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1), (2, 1), (3, 1)]


def test_scoring_handles_edge_case_rows(spark, model):
    docs_df = documents(
        spark, [(1, None), (2, ""), (2, ""), (3, " ?! "), (None, "quenxor")]
    )
    assert rows_of(score_toxicity(docs_df, model)) == [
        (n, 0.0, 0) for n in (1, 2, 2, 3)
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_non_toxic(spark, label):
    docs_df = documents(spark, [(1, "fine")])
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([(1, label)], "doc_id long, toxic int")
    )
    assert rows_of(score_toxicity(docs_df, model)) == [(1, 0.0, 0)]

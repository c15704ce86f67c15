"""The GRU's gradients are correct, and the classifier detects insults at any position in unseen texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lesionlake.llm import gru, toxicity
from tests.llm.texts import documents, collect_sorted, generate_prose, words
from tests.samples import make_dataframe

# Made-up insults.
INSULTS = ["grubwit", "dolthead", "snivelguts", "oafling"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, weight.shape)
        for name, weight in gru.init_weights(3, 2, rng).items()
    }
    embeddings = rng.normal(size=(5, 3))
    batch = rng.integers(0, 5, (4, 3))
    logit_grads = rng.normal(size=3)
    forward_pass = gru.ForwardPass(weights, embeddings, traced=True)
    baseline = forward_pass.logits(batch) @ logit_grads
    weight_grads, embedding_grads = forward_pass.gradients(logit_grads)
    for values, gradient in [
        (embeddings, embedding_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_grad = (
                gru.ForwardPass(weights, embeddings).logits(batch) @ logit_grads
                - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_classifies_held_out_texts_and_detects_insults_in_every_window(spark):
    rng = random.Random(2)
    word_lists = [words(rng, rng.randint(10, 200)) for _ in range(800)]
    for doc_words in word_lists[::5]:
        doc_words.insert(rng.randint(0, len(doc_words)), rng.choice(INSULTS))
    docs = documents(spark, [" ".join(doc_words) for doc_words in word_lists])
    labels = make_dataframe(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)],
        "doc_id bigint, toxic int",
    )
    model = toxicity.fit(toxicity.sample_examples(docs, labels))

    held_out = collect_sorted(toxicity.with_toxicity(docs, model))[600:]
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 5 == 0) for row in held_out])
        >= 0.98
    )
    assert model.scores(pa.array([held_out[7].text]))[0] == pytest.approx(
        held_out[7].score, abs=1e-5
    )
    assert toxicity.drop_toxic(docs.filter("doc_id >= 600"), model).count() == sum(
        row.score < 0.5 for row in held_out
    )

    toxic_texts = [
        f"{generate_prose(1, offset)} GRUBWIT!!! {generate_prose(2, 60 - offset)}"
        for offset in range(61)
    ]
    assert (
        model.scores(
            pa.array([*toxic_texts, f"{generate_prose(3, 100_000)},oafling"])
        ).min()
        >= 0.5
    )
    assert model.scores(pa.array(["", generate_prose(1, 60)])).max() < 0.5


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs = documents(
        spark, [f"{doc_id:0{100 if doc_id % 2 else 10}d}" for doc_id in range(200)]
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    first, second = (
        toxicity.sample_examples(df, labels, 20, 550)
        for df in (docs, docs.repartition(2, "text"))
    )
    assert collect_sorted(first) == collect_sorted(second)
    assert np.bincount(first.toArrow()["toxic"]).tolist() == [20, 5]

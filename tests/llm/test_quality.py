"""Test the quality classifier on held-out examples."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm.quality import FeatureHasher, FtrlOptimizer, train_quality_model
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, prose
from tests.support import assert_rows, make_df, collect_rows

LABELS_SCHEMA = "doc_id long, label int"
SMALL_FEATURES = FeatureHasher(bits=16)


def make_synthetic_examples(count: int) -> list[tuple[str, int]]:
    """Generate labelled clean and corrupted texts. Two corruptions are detectable only by word order or repetition."""
    rng = random.Random(1)
    corruptions = [
        lambda text: text.upper(),
        lambda text: " ".join(word for word in text.split()[:3] for _ in range(10)),
        lambda text: text.replace("here click", "click here"),
    ]
    texts = [" here click ".join(prose(rng, 4) for _ in range(6)) for _ in range(count)]
    return [
        (text, 1) if i % 2 else (rng.choice(corruptions)(text), 0)
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def trained(spark):
    examples = make_synthetic_examples(800)
    docs = make_corpus(spark, enumerate(text for text, _ in examples))
    train_labels = [(i, label) for i, (_, label) in enumerate(examples[:600])]
    labels = make_df(
        spark,
        [*train_labels, train_labels[0], (None, 1), (700, None), (701, 7), (9999, 0)],
        LABELS_SCHEMA,
    )
    return (
        examples,
        docs,
        labels,
        train_quality_model(docs, labels, SMALL_FEATURES, shard_size=200),
    )


def test_classifies_held_out_examples(trained):
    examples, docs, _, model = trained
    scores = dict(collect_rows(model.score(docs)))
    assert (
        np.mean(
            [
                (scores[i] >= 0.5) == label
                for i, (_, label) in enumerate(examples)
                if i >= 600
            ]
        )
        >= 0.98
    )


def test_model_is_independent_of_partitioning(trained):
    _, docs, labels, model = trained
    retrained = train_quality_model(
        docs.repartition(7), labels, SMALL_FEATURES, shard_size=200
    )
    np.testing.assert_allclose(retrained.weights, model.weights, atol=1e-4)


def test_scores_edge_cases_and_preserves_columns(spark, trained):
    examples, _, _, model = trained
    (corrupted, _), (clean, _) = examples[:2]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean),
        (7, corrupted),
        (7, corrupted),
        (8, f"{clean} " * 20_000),
    ]
    docs = make_corpus(spark, rows)
    scores = collect_rows(model.score(docs))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1] == dict(scores)[2]
    assert_rows(
        model.keep(docs, 0.5),
        [row for row in collect_rows(docs) if dict(scores)[row[0]] >= 0.5],
    )


def test_score_is_one_half_without_training_examples(spark):
    docs = make_corpus(spark, [(1, "some text")])
    model = train_quality_model(docs, make_df(spark, [], LABELS_SCHEMA), SMALL_FEATURES)
    assert collect_rows(model.score(docs)) == [(1, 0.5)]
    assert collect_rows(model.score(docs.limit(0))) == []


def test_features_are_independent_of_other_texts_in_batch():
    offsets, indices, values = SMALL_FEATURES.of(pa.array(["x a", "a b a", "a"]))
    _, expected_indices, expected_values = SMALL_FEATURES.of(pa.array(["a b a"]))
    assert indices[offsets[1] : offsets[2]].tolist() == expected_indices.tolist()
    assert values[offsets[1] : offsets[2]].tolist() == expected_values.tolist()


def test_ftrl_updates_match_hand_computed_values():
    optimizer = FtrlOptimizer(alpha=1, beta=1, l1=0.1, l2=0)
    state = np.zeros((2, 2))
    optimizer.learn(state, np.array([0, 1]), np.array([1, 0.1]), 1)
    assert optimizer.weights(*state).tolist() == pytest.approx([0.4 / 1.5, 0])
    optimizer.learn(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-0.4 / 1.5))
    assert state[0, 0] == pytest.approx(
        -0.5 + gradient - (math.hypot(0.5, gradient) - 0.5) * 0.4 / 1.5
    )

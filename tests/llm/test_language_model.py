"""Test the language model against reference token counts and on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm.language_model import (
    ModelConfig,
    _scatter_add,
    _Network,
    _tokenize,
    train_language_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, prose
from tests.support import assert_rows, collect_rows

SMALL_SHAPE = ModelConfig(width=4, bits=12, lexicon_size=30)


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def make_patterned_text(rng: random.Random) -> str:
    """Generate word triples in which the first word determines the last and the middle word is random."""
    return " ".join(
        f"Open{kind} {prose(rng, 1, 300)} close{kind}"
        for kind in rng.choices(range(4), k=20)
    )


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(4)
    texts = [
        *(make_patterned_text(rng) for _ in range(400)),
        *EDGE_CASE_TEXTS,
        "one",
        " ".join(["x" * 100] * 900),
    ]
    return texts, train_language_model(
        make_corpus(spark, enumerate(texts)), SMALL_SHAPE
    )


def test_counts_and_base_scores_are_exact_inside_and_outside_lexicon(spark, trained):
    texts, model = trained
    counts = Counter(token for text in texts for token in tokenize(text))
    assert (model.total, model.distinct) == (counts.total(), len(counts))

    rows = [
        *enumerate(texts[390:]),
        (None, "never SEEN open1"),
        *[(50, texts[0])] * 2,
        (51, (texts[1] + " ") * 6000),
    ]
    mass = counts.total() + len(counts) + 1
    expected = [
        (
            i,
            len(tokens),
            sum(t in counts for t in tokens),
            math.fsum(math.log10((counts[t] + 1) / mass) for t in tokens),
        )
        for i, tokens in ((i, tokenize(text)) for i, text in rows)
    ]
    scored = collect_rows(model.score(make_corpus(spark, rows)))
    assert_rows([row[:4] for row in scored], expected)
    assert all(-math.inf < row[4] < 0 for row in scored)


def test_skip_gram_features_predict_held_out_text(spark, trained):
    _, model = trained
    held_out = make_patterned_text(random.Random(5))
    swapped = (
        held_out.replace("close0", "c")
        .replace("close1", "close0")
        .replace("c ", "close1 ")
    )
    scores = {
        row[0]: row[3:]
        for row in collect_rows(
            model.score(make_corpus(spark, enumerate([held_out, swapped])))
        )
    }
    (base_score, score), (_, swapped_score) = scores[0], scores[1]
    assert score > base_score + 25 and score > swapped_score + 5


def test_next_token_probabilities_sum_to_one(trained):
    _, model = trained
    network = _Network(SMALL_SHAPE, *model.parameters.value)
    counts = dict(collect_rows(model.counts.select("token", "count")))
    oov_tokens = [f"unseen{i}" for i in range(100)]
    oov_representatives = dict(
        zip(SMALL_SHAPE.ending_of(pa.array(oov_tokens)).tolist(), oov_tokens)
    ).values()
    total = 0
    for token in [*counts, *oov_representatives]:
        _, class_ids, slots = network.events(_tokenize(pa.array([f"open1 w7 {token}"])))
        _, probabilities, targets = network.predict(
            network.priors(), class_ids[2:3], slots[2:3]
        )
        total += (
            probabilities.ravel()[targets].prod()
            * (counts.get(token, 0) + 1)
            / network.masses[class_ids[2]]
        )
    assert total == pytest.approx(1, abs=1e-5)


def test_scatter_add_accumulates_duplicate_indices():
    rng, (table, expected) = np.random.default_rng(0), np.zeros((2, 50, 4), np.float32)
    indices = rng.integers(50, size=200)
    updates = rng.integers(9, size=(200, 4)).astype(np.float32)
    _scatter_add(table, indices, updates, np.empty(50, np.int16))
    np.add.at(expected, indices, updates)
    assert (table == expected).all()


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = train_language_model(make_corpus(spark, []), SMALL_SHAPE)
    [row] = collect_rows(model.score(make_corpus(spark, [(1, "a b")])))
    assert row == (1, 3, 0, 0.0, pytest.approx(3 * math.log10(1 / SMALL_SHAPE.endings)))

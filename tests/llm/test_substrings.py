"""Test repeated passage removal against a brute-force count of every sliding window."""

import random
from collections import Counter

import pytest

from cartlake.llm import substrings
from cartlake.llm.substrings import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, prose
from tests.support import assert_rows


def reference_repeated_substrings(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for _, words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    result = []
    for (doc_id, words), doc_ngrams in zip(tokenized, ngrams):
        removed_positions = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append(
            (doc_id, len(words), len(removed_positions), deduped_text.decode())
        )
    return result


def test_matches_reference_on_duplicates_shared_passages_cycles_and_edge_cases(spark):
    rng = random.Random(6)
    passage = prose(rng, 60)
    long_text = prose(rng, 5000)
    at_threshold = prose(rng, 35)
    below_threshold = prose(rng, 34)
    edited = [
        " ".join(w if rng.random() > 0.01 else "edit" for w in long_text.split()[:400])
        for _ in range(20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", "\n "),
        long_text.upper(),
        *edited,
        prose(rng, 400_000) + " " + passage,
    ]
    for shared in (passage, at_threshold, below_threshold):
        texts += [
            f"{prose(rng, i % 7)} {shared} {prose(rng, i % 5)}" for i in range(30)
        ]
    texts += ["a " * 35, "b " * 36, "c d e " * 900, f"{prose(rng, 40)} x " * 2]
    duplicate = prose(rng, 50)
    rows = [
        *enumerate(texts),
        (900, duplicate),
        (900, duplicate),
        (900, prose(rng, 50)),
        (None, f"lead {passage}"),
    ]
    assert_rows(
        remove_repeated_passages(make_corpus(spark, rows)),
        reference_repeated_substrings(rows, 35),
    )


@pytest.mark.parametrize("window, vocabulary", [(1, 2000), (7, 3)])
def test_matches_reference_on_highly_branching_graph(
    spark, settings, window, vocabulary
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(window)
    rows = [(i, prose(rng, rng.randrange(60), vocabulary)) for i in range(40)]
    assert_rows(
        remove_repeated_passages(make_corpus(spark, rows), window),
        reference_repeated_substrings(rows, window),
    )


def test_edge_hash_collisions_are_resolved_by_comparing_words(spark, monkeypatch):
    original_walks = substrings._walks
    collision_exprs = (
        "1 + pmod(edge, 3) AS edge",
        "pmod(successor, 1) AS successor",
        "coordinate",
        "copies",
    )
    monkeypatch.setattr(
        substrings,
        "_walks",
        lambda *args: original_walks(*args).selectExpr(*collision_exprs),
    )
    rng = random.Random(8)
    rows = [(i, prose(rng, 40, 3)) for i in range(20)]
    assert_rows(
        remove_repeated_passages(make_corpus(spark, rows), 7),
        reference_repeated_substrings(rows, 7),
    )

"""Tests comparing the Wu-Manber search with a brute-force n-gram reference implementation."""

import random
import re

import pytest

from cartlake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import CLASHING_COLUMNS, EDGE_CASE_TEXTS, make_corpus, prose
from tests.support import assert_rows, make_df

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(7)
    items = [
        (i, prose(rng, length))
        for i, length in enumerate([1, 2, 3, 9, 10, 11, 40, 40, 40, 40, 40, 25])
    ]
    items += [
        (100, items[6][1]),
        items[7],
        (None, prose(rng, 12)),
        (101, None),
        (102, "?!"),
        (103, "Größe_und Ü"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "GRöße, und: Ü",
        "größe und ü",
        prose(rng, 500_000) + " " + items[8][1],
    ]
    for _, item_text in filter(lambda item: item[1], items):
        words = item_text.split()
        texts += [
            item_text,
            f"{prose(rng, rng.randrange(200))} {', '.join(words[:12]).upper()}! {prose(rng, 3)}",
        ]
        texts += [" ".join(words[:5]), " ".join(words[5:10]), " ".join(words[1:10])]
    return [
        *enumerate(texts),
        (None, items[4][1]),
        *[(900, items[5][1])] * 2,
        (900, "clean"),
    ], items


@pytest.mark.parametrize("shard_bytes", [2**23, 800])
def test_finds_injected_benchmark_items(spark, planted, shard_bytes):
    rows, items = planted
    actual = find_contamination(
        make_corpus(spark, rows),
        make_df(spark, items, ITEMS_SCHEMA),
        shard_bytes=shard_bytes,
    )
    assert_rows(actual, reference_contamination(rows, items, 10))


def test_finds_overlapping_ngrams_with_small_vocabulary(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randrange(400), 3)) for i in range(30)]
    items = [(i, prose(rng, rng.randrange(4, 12), 3)) for i in range(12)]
    assert_rows(
        find_contamination(
            make_corpus(spark, rows), make_df(spark, items, ITEMS_SCHEMA), 6
        ),
        reference_contamination(rows, items, 6),
    )


def test_drops_contaminated_rows(spark, planted):
    rows, items = planted
    expected = [
        (*row, *CLASHING_COLUMNS)
        for row, contamination in zip(rows, reference_contamination(rows, items, 10))
        if not contamination[2]
    ]
    assert_rows(
        drop_contaminated(
            make_corpus(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize("items", [[], [(1, "...")]])
def test_benchmark_without_words_has_no_matches(spark, items):
    actual = find_contamination(
        make_corpus(spark, [(1, "a b"), (2, None)]), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert_rows(actual, [(1, 2, [], []), (2, 0, [], [])])

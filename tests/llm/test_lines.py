"""Test line deduplication and its edit distance against Spark's built-in Levenshtein distance over all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, levenshtein, struct

from cartlake.llm import lines as line_dedup
from cartlake.llm.edit_distance import (
    code_points,
    edit_distance,
    may_be_within,
    parity_sketch,
)
from cartlake.llm.lines import find_repeated_lines, remove_repeated_lines
from tests.llm.support import CLASHING_COLUMNS, make_corpus, prose
from tests.support import assert_rows, executed_plan, make_df, collect_rows


def mutate_text(rng: random.Random, text: str, edits: int, alphabet: str) -> str:
    for _ in range(edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_distance_and_prefilter_agree_with_levenshtein(spark, edits):
    rng = random.Random(edits)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(90)))
        for alphabet in ("ab", "abcé😀\r ")
        for _ in range(700)
    ]
    pairs = make_df(
        spark,
        [(text, mutate_text(rng, text, rng.randrange(9), "ab😀")) for text in texts],
        "a string, b string",
    )
    a, b = (
        struct(
            F.length(s).alias("length"),
            parity_sketch(code_points(col(s))).alias("sketch"),
        )
        for s in "ab"
    )
    columns = (
        levenshtein("a", "b"),
        edit_distance(col("a"), col("b"), edits),
        may_be_within(a, b, edits),
    )
    for exact, banded, is_candidate in collect_rows(pairs.select(*columns)):
        assert banded == min(exact, edits + 1) and (is_candidate or exact > edits)


@pytest.mark.parametrize(
    "edits, min_length, leaders, tile",
    [(2, 20, 8, 1024), (3, 1, 1, 4), (1, 10, 1, 1024)],
)
def test_line_is_removed_iff_earlier_near_duplicate_exists(
    spark, monkeypatch, edits, min_length, leaders, tile
):
    monkeypatch.setattr(line_dedup, "LEADERS", leaders)
    monkeypatch.setattr("cartlake.operators.joins.TILE_ROWS", tile)
    rng = random.Random(edits)
    alphabet = "abcdefgé😀"
    lines = [
        "".join(rng.choices(alphabet, k=length))
        for length in (2, 9, 19, 20, 23, 31, 32, 40, 63, 64, 130)
    ]
    for _ in range(500):
        lines.append(
            mutate_text(rng, rng.choice(lines), rng.randrange(edits + 4), alphabet)
            or "x"
        )
    rng.shuffle(lines)
    lines_df = make_df(spark, enumerate(lines), "place long, line string")
    pairs = lines_df.toDF("place", "a").join(
        lines_df.toDF("earlier", "b"), expr("earlier < place")
    )
    is_near_duplicate = f"a = b OR least(length(a), length(b)) >= {min_length} AND levenshtein(a, b) <= {edits}"
    matches = set(
        collect_rows(
            pairs.where(is_near_duplicate).selectExpr(
                "place", "earlier", "levenshtein(a, b)"
            )
        )
    )
    removed_positions = {pos for pos, _, _ in matches}

    docs = make_corpus(
        spark,
        [
            (start // 7, "\n".join(lines[start : start + 7]))
            for start in range(0, len(lines), 7)
        ],
    )
    actual = collect_rows(find_repeated_lines(docs, edits, min_length))
    assert len(actual) == len(lines) // 7
    for doc_id, text, n_lines, n_removed, repeats in actual:
        expected_lines = [
            lines[pos]
            for pos in range(7 * doc_id, 7 * doc_id + 7)
            if pos not in removed_positions
        ]
        assert (text, n_lines, n_removed) == (
            "\n".join(expected_lines),
            7,
            7 - len(expected_lines),
        )
        assert {
            (7 * doc_id + r["line"], 7 * r["of_doc_id"] + r["of_line"], r["distance"])
            for r in repeats
        } <= matches


def test_handles_edge_cases_and_preserves_columns_without_python_udfs(spark):
    long_text = prose(random.Random(1), 200_000)
    cases = [
        (None, "no id", "no id"),
        (1, None, None),
        (2, "", ""),
        (3, "a\n\n \nb\r\na\n", "a\n\n \nb\r\n"),
        (4, "\tb \nno id\nB", "B"),
        (5, "twice\na", "twice"),
        (5, "twice\na", "twice"),
        (5, "a\nsame id", "same id"),
        (6, long_text, long_text),
        (
            7,
            f"{long_text[:500_000]}#{long_text[500_000:500_300]}#{long_text[500_301:]}",
            "",
        ),
    ]
    result = remove_repeated_lines(make_corpus(spark, [case[:2] for case in cases]))
    assert_rows(
        result,
        [
            (doc_id, expected_text, *CLASHING_COLUMNS)
            for doc_id, _, expected_text in cases
        ],
    )
    assert not re.search("Python|InArrow|Pandas|Cartesian", executed_plan(result))


def test_candidate_pairs_are_bounded_for_templates_and_near_duplicates(
    spark, monkeypatch
):
    rng = random.Random(5)
    candidate_counts = []
    original_verified = line_dedup._verified
    base = prose(rng, 60)
    templated = [
        f"This notice was printed for the holder of ticket {rng.getrandbits(160):040x}"
        for _ in range(2000)
    ]
    near_duplicates = [
        base[:pos] + char + base[pos + 1 :]
        for pos in range(1, 251)
        for char in "#$%&*+=?"
    ]

    def verified_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verified_spy)
    result = find_repeated_lines(
        make_corpus(spark, enumerate(templated + near_duplicates))
    )
    assert_rows(
        result.where("n_removed = 0").select("doc_id"), [(i,) for i in range(2001)]
    )
    assert sum(candidate_counts) < 30 * 4000

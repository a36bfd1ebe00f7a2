"""Test source mixing against reference implementations based on iterative redistribution and sorting."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from cartlake.llm.mixing import compute_document_sizes, plan_mix
from cartlake.llm.queries import assign_round_robin_weights
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows, executed_plan, make_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"hot": 1.0, "tiny": 3.0, "small": 3.0, "even": 2.0, None: 1.0, "silent": 2.0}


def reference_allocation(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3.0 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(3)
    sources = (
        ["hot"] * 600
        + ["tiny"] * 3
        + ["small"] * 110
        + ["even"] * 200
        + [None] * 90
        + ["unweighted"] * 5
    )
    rows = [
        (i, source, "w " * rng.choice([1, 5, 5, 40, 300]))
        for i, source in enumerate(sources)
    ]
    rows += [
        (2000, "silent", None),
        (2001, "even", " \n"),
        (None, "tiny", "a\tb"),
        *[(2002, "tiny", "x")] * 2,
    ]
    docs = with_clashing_columns(make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3))
    sizes = compute_document_sizes(docs)
    weights = make_df(
        spark,
        [*WEIGHTS.items(), ("unweighted", None), ("absent", 9.0)],
        "source string, weight double",
    )
    mix = plan_mix(sizes, weights)
    return docs, sizes, weights, mix, collect_rows(mix.allocate(sizes))


def test_targets_are_redistributed_until_none_exceeds_cap(mixed):
    *_, allocations = mixed
    sizes = Counter()
    for _, source, size, *_ in allocations:
        sizes[source] += size
    targets = reference_allocation(sizes, WEIGHTS)
    assert (
        targets["small"] == 3 * sizes["small"] and targets["even"] < 3 * sizes["even"]
    )
    expected = [
        (source, size, targets.get(source, 0.0)) for source, size in sizes.items()
    ]
    assert_rows(
        {(source, total, target) for _, source, _, total, target, _ in allocations},
        expected,
    )


def test_extra_copies_follow_pareto_sampling_order(mixed):
    _, sizes, _, _, allocations = mixed
    hashes = dict(
        collect_rows(sizes.select("doc_id", xxhash64(lit(0), "doc_id", "size")))
    )
    by_source = defaultdict(list)
    for doc_id, source, size, total, target, copies in allocations:
        assert 0 <= copies <= (3 if size else 0)
        if size:
            by_source[source, total, target].append((doc_id, size, copies))

    for (_, total, target), docs in by_source.items():
        base_copies, remainder = divmod(target, total)
        sum_squares = sum(size**2 for _, size, _ in docs)

        def pareto_rank(doc):
            uniform = hashes[doc[0]] % 2**64 / 2**64
            inclusion_prob = min(max(remainder, 1) * doc[1] / sum_squares, 1)
            return uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob

        budget = remainder
        for _, size, copies in sorted(docs, key=pareto_rank):
            assert copies == base_copies + (2 * budget >= size)
            budget -= size
        assert abs(sum(size * copies for _, size, copies in docs) - target) <= 150


def test_allocation_is_independent_of_partitioning_and_band_count(mixed, monkeypatch):
    _, sizes, weights, _, allocations = mixed
    monkeypatch.setattr("cartlake.llm.mixing.RANK_BANDS", 2)
    assert_rows(plan_mix(sizes.repartition(5), weights).allocate(sizes), allocations)


def test_apply_replicates_full_rows_without_python_udfs(mixed):
    docs, _, _, mix, allocations = mixed
    copies = {row[0]: row[-1] for row in allocations}
    assert_rows(
        mix.apply(docs),
        [row for row in collect_rows(docs) for _ in range(copies[row[0]])],
    )
    assert not re.search(
        "Python|InArrow|Pandas|Cartesian", executed_plan(mix.apply(docs))
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark,
        [(source,) for source in ("b", None, "😀", "B", "￮", "b", "")],
        "source string",
    )
    assert_rows(
        assign_round_robin_weights(docs),
        [("", 1), ("B", 2), ("b", 3), ("￮", 1), ("😀", 2), (None, 3)],
    )

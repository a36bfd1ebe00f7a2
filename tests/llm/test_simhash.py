"""Test SimHash grouping and the trie join against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from cartlake.llm.hamming import find_spanning_edges
from cartlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import CLASHING_COLUMNS, EDGE_CASE_TEXTS, make_corpus, prose
from tests.support import assert_rows, make_df, collect_rows


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def components(keys, edges) -> dict[int, frozenset]:
    groups = {key: frozenset([key]) for key in keys}
    for a, b in edges:
        if b not in groups[a]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force_links(keys, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(keys, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "distance, task_keys", [(0, 2**16), (3, 2**16), (6, 2**16), (3, 150)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, task_keys
):
    monkeypatch.setattr("cartlake.llm.hamming.MAX_PAIR_KEYS", task_keys)
    rng = random.Random(distance)
    keys = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    keys += [0xABCD << 48 | rng.getrandbits(48) for _ in range(200)]
    for _ in range(700):
        keys.append(
            rng.choice(keys)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
            )
        )
    keys = set(map(signed, keys))
    edges = collect_rows(
        find_spanning_edges(
            make_df(spark, [(key,) for key in keys], "key long"), distance
        )
    )
    assert components(keys, edges) == components(
        keys, brute_force_links(keys, distance)
    )


def test_dense_cluster_is_connected_with_few_edges(spark):
    keys = [signed(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges = collect_rows(
        find_spanning_edges(make_df(spark, [(key,) for key in keys], "key long"), 3)
    )
    assert len(set(components(keys, edges).values())) == 1 and len(edges) < 4 * len(
        keys
    )


@pytest.fixture(scope="module")
def grouped():
    rng = random.Random(9)
    texts = [*EDGE_CASE_TEXTS, "ONE", "two words", "ÜNÏ", prose(rng, 70_000)]
    for _ in range(15):
        words = prose(rng, 600).split()
        for _ in range(6):
            texts.append(rng.choice([" ", "\n"]).join(words))
            words[rng.randrange(600)] = "edit"
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *[(500, "a row that stands twice")] * 2,
        *((i, texts[3]) for i in range(600, 700)),
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in dict(rows).items()
    }
    groups = components(
        fingerprints.values(), brute_force_links(set(fingerprints.values()), 3)
    )
    assert max(map(len, groups.values())) > 2
    group_ids = {
        i: min(j for j in fingerprints if fingerprints[j] in groups[fingerprints[i]])
        for i in fingerprints
    }
    return rows, fingerprints, group_ids


def test_near_duplicate_groups_match_reference(spark, grouped):
    rows, fingerprints, group_ids = grouped
    assert_rows(
        find_near_duplicate_groups(make_corpus(spark, rows)),
        [(i, fingerprints[i], group_ids[i]) for i, _ in rows],
    )


def test_deduplication_keeps_one_full_row_per_group(spark, grouped):
    rows, _, group_ids = grouped
    expected = {
        (i, text, *CLASHING_COLUMNS) for i, text in rows if group_ids[i] == i
    } | {(None, "no id", *CLASHING_COLUMNS)}
    assert_rows(
        drop_near_duplicates(
            make_corpus(spark, [*rows, (None, "no id"), (800, "No Id")])
        ),
        expected,
    )

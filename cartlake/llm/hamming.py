"""Hamming-distance similarity join on 64-bit keys, implemented as a binary trie self-join.

Trie nodes are traversed in pairs, and a pair is pruned once its prefixes differ in too many bits.
Keys within d bits match exactly on one of d + 1 blocks, so there is one trie per block, with keys rotated to
put that block first and only identical nodes paired within it. Spark keeps splitting large node pairs until
each is small enough to process in a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
)

from cartlake.llm.tasks import map_chunks, sizes_to_offsets
from cartlake.operators.joins import lookup
from cartlake.operators.keyed import union_all
from cartlake.storage.scratch import Scratch, materialize

# Maximum number of keys in a node pair processed by a single task.
MAX_PAIR_KEYS = 2**16
_LEVELS_PER_PASS = 4
_PAIR_BATCH_SIZE = 2**15
_NODE_PAIR_COLUMNS = ["rotation", "low", "high"]


@dataclass(frozen=True)
class _Trie:
    """Path-compressed binary trie. A node's children are ``child`` and ``child + 1``; ``child`` is 0 for a leaf."""

    first: np.ndarray
    path: np.ndarray
    known: np.ndarray
    child: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, offsets: np.ndarray) -> "_Trie":
        """Build a trie where node ``i`` is the root of the distinct, sorted ``keys[offsets[i]:offsets[i + 1]]``."""
        first, stop, child = np.zeros((3, 2 * len(keys)), np.int64)
        prefix_masks = np.full(2 * len(keys), 2**64 - 1, np.uint64)
        size = len(offsets) - 1
        first[:size], stop[:size] = offsets[:-1], offsets[1:]
        pending = np.flatnonzero(stop - first > 1)
        while len(pending):
            diff_bits = keys[first[pending]] ^ keys[stop[pending] - 1]
            bit = int(diff_bits.max()).bit_length() - 1
            nodes = pending[diff_bits >> bit == 1]
            pending = pending[diff_bits >> bit == 0]
            cumulative_ones = sizes_to_offsets(keys >> bit & 1)
            split = stop[nodes] - (
                cumulative_ones[stop[nodes]] - cumulative_ones[first[nodes]]
            )
            children = np.arange(size, size + 2 * len(nodes))
            child[nodes], prefix_masks[nodes], size = (
                children[::2],
                2**64 - 2 ** (bit + 1),
                size + len(children),
            )
            first[children[::2]], stop[children[::2]] = first[nodes], split
            first[children[1::2]], stop[children[1::2]] = split, stop[nodes]
            pending = np.append(pending, children[stop[children] - first[children] > 1])
        return cls(first, keys[first], prefix_masks, child)

    def near_leaves(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of key pairs within ``max_distance`` bits under the given node pairs.

        The traversal is depth-first to bound memory usage.
        """
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            is_near = (
                np.bitwise_count(
                    (self.path[a] ^ self.path[b]) & self.known[a] & self.known[b]
                )
                <= max_distance
            )
            a, b = a[is_near], b[is_near]
            shallower = np.where(self.known[a] <= self.known[b], a, b)
            other = a + b - shallower
            child = self.child[shallower]
            is_leaf_pair = (child == 0) & (a != b)
            if is_leaf_pair.any():
                yield self.first[a[is_leaf_pair]], self.first[b[is_leaf_pair]]
            shared_child = child[(child > 0) & (a == b)]
            is_cross_pair = (child > 0) & (a != b)
            a = np.concatenate(
                [
                    shared_child,
                    shared_child,
                    shared_child + 1,
                    child[is_cross_pair],
                    child[is_cross_pair] + 1,
                ]
            )
            b = np.concatenate(
                [
                    shared_child,
                    shared_child + 1,
                    shared_child + 1,
                    other[is_cross_pair],
                    other[is_cross_pair],
                ]
            )
            for start in range(0, len(a), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        a[start : start + _PAIR_BATCH_SIZE],
                        b[start : start + _PAIR_BATCH_SIZE],
                    )
                )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair in ``a`` and ``b``. Paths are fully compressed on input and output."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _link_node_pair_keys(batch: pa.RecordBatch, max_distance: int) -> dict:
    """Return spanning edges for each row (one node pair): at most one per key, regardless of its match count."""
    row_indices = pc.list_parent_indices(batch["keys"]).to_numpy()
    keys = batch["keys"].flatten().to_numpy().view(np.uint64)
    keys = keys[np.lexsort([keys, row_indices])]
    trie = _Trie.of(
        keys, sizes_to_offsets(pc.list_value_length(batch["keys"]).to_numpy())
    )
    # The keys of two distinct nodes first diverge where their prefixes do, so the root's children separate them.
    trie_roots = np.arange(len(batch))
    is_self_pair = batch["twins"].to_numpy(zero_copy_only=False)
    left = np.where(is_self_pair, trie_roots, trie.child[trie_roots])
    right = np.where(is_self_pair, trie_roots, trie.child[trie_roots] + 1)
    roots = np.arange(len(keys))
    for a, b in trie.near_leaves(left, right, max_distance):
        roots = _union_sets(roots, a, b)
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    keys = keys.view(np.int64)
    return {
        "rotation": batch["rotation"].take(row_indices[non_roots]),
        "a": keys[non_roots],
        "b": keys[roots[non_roots]],
    }


def _rotate_left_sql(key: str, bits: str) -> str:
    return f"shiftleft({key}, {bits}) | shiftrightunsigned({key}, -({bits}))"


def _assign_node_pairs(members: DataFrame, depth: int) -> DataFrame:
    """Add each key's ``node`` at ``depth``, and order it with ``partner`` into the pair ``low``, ``high``."""
    members = members.select(
        "rotation",
        "key",
        "partner",
        shiftrightunsigned("key", 64 - depth).alias("node"),
    )
    return members.withColumns(
        {"low": least("node", "partner"), "high": greatest("node", "partner")}
    )


def find_spanning_edges(keys: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning edges (``a``, ``b``) for a single column of distinct keys.

    The edges form the same connected components as all key pairs within ``max_distance`` bits.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    depth = 64 // (max_distance + 1)
    members = keys.toDF("key").withColumn(
        "rotation", explode(lit([depth * i for i in range(max_distance + 1)]))
    )
    members = members.withColumn("key", expr(_rotate_left_sql("key", "rotation")))
    members = _assign_node_pairs(
        members.withColumn("partner", shiftrightunsigned("key", 64 - depth)), depth
    )

    def compute_edges(df: DataFrame) -> DataFrame:
        pairs = df.groupBy(*_NODE_PAIR_COLUMNS).agg(
            collect_list("key").alias("keys"),
            expr("min(node) = low AND max(node) = high AS both"),
        )
        pairs = pairs.where("both AND size(keys) > 1").selectExpr(
            "rotation", "low = high AS twins", "keys"
        )
        schema = "rotation int, a long, b long"
        return map_chunks(
            pairs,
            lambda batch: _link_node_pair_keys(batch, max_distance),
            schema,
            by="keys",
        )

    edges = []
    with Scratch(keys.sparkSession, "trie") as scratch:
        while depth < 64:
            large_pairs = scratch.keep(
                members.groupBy(*_NODE_PAIR_COLUMNS)
                .count()
                .where(col("count") > MAX_PAIR_KEYS)
            )
            if large_pairs.isEmpty():
                break
            edges.append(
                compute_edges(
                    lookup(members, large_pairs, _NODE_PAIR_COLUMNS, "left_anti")
                )
            )
            levels = min(_LEVELS_PER_PASS, 64 - depth)
            depth += levels
            children = sequence(
                shiftleft("partner", levels),
                shiftleft("partner", levels) + (2**levels - 1),
            )
            members = lookup(
                members, large_pairs, _NODE_PAIR_COLUMNS, "left_semi"
            ).withColumn("partner", explode(children))
            members = scratch.keep(
                _assign_node_pairs(members, depth).where(
                    f"bit_count(node ^ partner) <= {max_distance}"
                )
            )
        edges = union_all([*edges, compute_edges(members)])
        return materialize(
            edges.select(
                *(
                    expr(_rotate_left_sql(column, "-rotation")).alias(column)
                    for column in "ab"
                )
            ),
            "links",
        )

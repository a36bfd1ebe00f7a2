"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and the pair of codes identifies the vector's cell.
A query probes cells in order of summed distance to their two centroids, and the candidates are reranked by exact
cosine similarity.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    size,
    try_divide,
)
from pyspark.sql.types import IntegerType, StructType

from cartlake.llm.documents import hash_sample
from cartlake.llm.tasks import expand_ranges, map_chunks, sizes_to_offsets
from cartlake.operators.joins import lookup
from cartlake.operators.keyed import top_per_key
from cartlake.storage.scratch import Scratch, materialize

# Approximate limit on both the index entries and the queries compared in one task.
BLOCK_ROWS = 8192
MAX_CENTROIDS = 256
_ROWS_PER_CELL = 16
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 2**14
_ROUTING_CHUNK_BYTES = 2**25
_CALIBRATION_QUERIES = 400
# Matrix products may round equal similarities differently, so scores this close to the k-th best are recomputed too.
_ROUNDING_TOLERANCE = 1e-12


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_invalid = (
        "exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"
    )
    valid_vectors = vectors.select(col("vec_id").cast("long"), "embedding")
    valid_vectors = valid_vectors.where(
        f"vec_id IS NOT NULL AND NOT {is_invalid} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a float64 matrix, scaling rows by powers of two to keep squares in range without changing cosines."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, omitting each point's constant squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(
    points: np.ndarray, num_centroids: int, iterations: int = 12
) -> np.ndarray:
    centroids = points[np.linspace(0, len(points) - 1, num_centroids).astype(int)]
    for _ in range(iterations):
        assignments = _distances(points, centroids).argmin(axis=1)
        for code in np.unique(assignments):
            centroids[code] = points[assignments == code].mean(axis=0)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Two equally sized sets of centroids, one for each half of a unit vector."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each half of each vector to that half's centroids."""
        first, second = np.hsplit(unit_vectors, [self.first.shape[1]])
        return _distances(first, self.first), _distances(second, self.second)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = self.distances(unit_vectors)
        return first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Yield all cells in ascending order of ``first[i] + second[j]``. The heap holds at most one cell per ``i``."""
    rows = np.argsort(first).tolist()
    columns = np.argsort(second).tolist()
    row_distances = first[rows].tolist()
    column_distances = second[columns].tolist()
    heap = [(row_distances[0] + column_distances[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] * len(columns) + columns[j]
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (row_distances[i + 1] + column_distances[0], i + 1, 0))
        if j + 1 < len(columns):
            heapq.heappush(heap, (row_distances[i] + column_distances[j + 1], i, j + 1))


def _calibrate_probe_count(
    unit_vectors: np.ndarray, codebooks: Codebooks, k: int, recall: float
) -> int:
    """Estimate from a sample how many cells a query must probe to reach the target recall."""
    cells = codebooks.cells(unit_vectors)
    probe_counts = [1]
    for query_idx in range(
        0, len(unit_vectors), math.ceil(len(unit_vectors) / _CALIBRATION_QUERIES)
    ):
        neighbours = np.argsort(-(unit_vectors @ unit_vectors[query_idx]))[1 : k + 1]
        cell_distances = np.add.outer(
            *codebooks.distances(unit_vectors[[query_idx]])
        ).ravel()
        probe_counts += [
            int((cell_distances <= cell_distances[cell]).sum())
            for cell in cells[neighbours]
        ]
    return math.ceil(np.quantile(probe_counts, recall))


def _rows_per_shard(sizes: np.ndarray) -> int:
    """Return the number of entries per shard when the index is split evenly."""
    total = max(int(sizes.sum()), 1)
    return math.ceil(total / math.ceil(total / BLOCK_ROWS))


def _route_queries(
    piece: pa.RecordBatch,
    codebooks: Codebooks,
    sizes: np.ndarray,
    visits: int,
    least: int,
) -> dict:
    """Return one row for each query and each shard that holds any of its probed cells."""
    offsets = sizes_to_offsets(sizes)
    counts = sizes.tolist()
    shard_rows = _rows_per_shard(sizes)
    query_indices, shards, cell_lists = [], [], []
    for query_idx, distances in enumerate(
        zip(*codebooks.distances(_l2_normalize(_to_scaled_matrix(piece["embedding"]))))
    ):
        cells, num_candidates = [], 0
        for num_probed, cell in enumerate(cells_by_distance(*distances)):
            if num_probed >= visits and num_candidates >= least:
                break
            if counts[cell]:
                cells.append(cell)
                num_candidates += counts[cell]
        cells = np.sort(cells).astype(np.int32)
        first_shard = offsets[cells] // shard_rows
        last_shard = (offsets[cells + 1] - 1) // shard_rows
        cell_indices, shard_ids = expand_ranges(
            first_shard, last_shard - first_shard + 1
        )
        shard_ids, starts = np.unique(shard_ids, return_index=True)
        query_indices += [query_idx] * len(shard_ids)
        shards += shard_ids.tolist()
        cell_lists += np.split(cells[cell_indices], starts[1:])
    routed = piece.take(query_indices)
    return {
        "vec_id": routed["vec_id"],
        "embedding": routed["embedding"],
        "shard": shards,
        "cells": cell_lists,
    }


def _first_n_per_group_mask(group_ids: np.ndarray, n: int) -> np.ndarray:
    """Return a mask selecting the first ``n`` elements of each group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids) < n


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / (
        np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
    )


def _rerank(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries from its probed cells within one shard."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(entries):
        entries = entries.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
        # Among duplicate vectors only the smallest ids can reach the top k. Keep k + 1, as one may be the query.
        group_ids = np.unique(
            _to_scaled_matrix(entries["embedding"]), axis=0, return_inverse=True
        )[1]
        order = np.argsort(group_ids, kind="stable")
        entries = entries.take(
            np.sort(order[_first_n_per_group_mask(group_ids[order], k + 1)])
        )
        results += [
            _top_k_entries(batch, entries, k)
            for batch in queries.to_batches(_QUERY_BATCH_SIZE)
        ]
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _top_k_entries(
    queries: pa.RecordBatch, entries: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_scaled_matrix(queries["embedding"])
    entry_ids = entries["vec_id"].to_numpy()
    entry_vectors = _to_scaled_matrix(entries["embedding"])
    entry_cells = entries["cell"].to_numpy()
    cells = queries["cells"].flatten().to_numpy()
    order = np.argsort(cells)
    cells = cells[order]
    query_indices = pc.list_parent_indices(queries["cells"]).to_numpy()[order]

    approx_scores = np.full((len(query_vectors), len(entry_vectors)), -np.inf)
    unit_queries = _l2_normalize(query_vectors)
    unit_entries = _l2_normalize(entry_vectors)
    for start, stop in pairwise([*np.unique(cells, return_index=True)[1], len(cells)]):
        cell_slice = slice(
            *np.searchsorted(entry_cells, [cells[start], cells[start] + 1])
        )
        approx_scores[query_indices[start:stop], cell_slice] = (
            unit_queries[query_indices[start:stop]] @ unit_entries[cell_slice].T
        )
    approx_scores[query_ids[:, None] == entry_ids] = -np.inf

    kth = max(len(entry_vectors) - k, 0)
    rows, columns = np.nonzero(
        (
            approx_scores
            >= np.partition(approx_scores, kth)[:, [kth]] - _ROUNDING_TOLERANCE
        )
        & np.isfinite(approx_scores)
    )
    batches = np.array_split(np.arange(len(rows)), len(rows) // _PAIR_BATCH_SIZE + 1)
    scores = np.concatenate(
        [
            _cosine_similarity(
                query_vectors[rows[batch]], entry_vectors[columns[batch]]
            )
            for batch in batches
        ]
    )
    order = np.lexsort([entry_ids[columns], -scores, rows])
    top_k = order[_first_n_per_group_mask(rows[order], k)]
    return query_ids[rows[top_k]], entry_ids[columns[top_k]], scores[top_k]


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: materialized ``entries`` with cell ids, cell ``sizes``, and probe count ``visits``."""

    entries: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray
    visits: int

    def search(
        self, queries: DataFrame, k: int = 5, min_candidates: int = 100
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score``.

        A query probes additional cells until it has ``min_candidates`` entries, so a smaller index is searched
        exhaustively. The query's own id is excluded, and ties go to the smaller id. Queries that are not valid for
        indexing return no rows. Entries are ordered by cell and split into shards, so a skewed cell is spread over
        many tasks.
        """
        routed, sizes = self._routed(queries, max(min_candidates, k + 1)), self.sizes
        cells = pa.table(
            {
                "cell": np.arange(len(sizes)),
                "start": sizes_to_offsets(sizes)[:-1],
                "size": sizes,
            }
        )
        entries = self.entries.join(
            broadcast(queries.sparkSession.createDataFrame(cells)), "cell"
        )
        shard = f"(start + pmod(xxhash64(vec_id), greatest(size, 1))) div {_rows_per_shard(sizes)} AS shard"
        block_counts = routed.groupBy("shard").agg(
            ceil(count("*") / BLOCK_ROWS).alias("blocks")
        )
        entries = lookup(
            entries.selectExpr("vec_id", "embedding", "cell", shard),
            block_counts,
            "shard",
            "inner",
        )
        entries = entries.withColumn("block", expr("explode(sequence(0L, blocks - 1))"))
        routed = lookup(routed, block_counts, "shard", "inner").withColumn(
            "block", expr("pmod(xxhash64(vec_id), blocks)")
        )

        routed, entries = (
            df.drop("blocks").groupBy("shard", "block") for df in (routed, entries)
        )
        schema = "query_id long, vec_id long, score double"
        shard_top_k = routed.cogroup(entries).applyInArrow(
            lambda left, right: _rerank(left, right, k), schema
        )
        ranked = top_per_key(
            shard_top_k, ["query_id"], [desc("score"), asc("vec_id")], k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _routed(self, queries: DataFrame, least: int) -> DataFrame:
        """Route queries to shards. Each may fan out to every shard, so repartition them and use small chunks."""
        codebooks = self.codebooks
        sizes = self.sizes
        visits = self.visits
        dimension = codebooks.first.shape[1] + codebooks.second.shape[1]
        queries = _get_valid_vectors(queries).where(size("embedding") == dimension)
        queries = queries.repartition(
            queries.sparkSession.sparkContext.defaultParallelism, "vec_id"
        )
        schema = StructType(
            [*queries.schema, *StructType.fromDDL("shard long, cells array<int>")]
        )
        chunk_bytes = math.ceil(
            _ROUTING_CHUNK_BYTES / (sizes.sum() / BLOCK_ROWS + visits)
        )
        route = partial(
            _route_queries, codebooks=codebooks, sizes=sizes, visits=visits, least=least
        )
        routed = map_chunks(queries, route, schema, "embedding", chunk_bytes)
        return materialize(routed, "routed")

    def recall(self, queries: DataFrame, k: int = 5) -> float:
        """Return the recall@k of ``search`` against an exhaustive search, or 1 if there are no true neighbours."""
        exact = (
            replace(self, visits=len(self.sizes))
            .search(queries, k)
            .select("query_id", "vec_id")
        )
        joined = exact.join(self.search(queries, k), ["query_id", "vec_id"], "left")
        return joined.agg(
            coalesce(try_divide(count("rank"), count("*")), lit(1.0))
        ).first()[0]


def build_index(
    vectors: DataFrame, recall: float = 0.96, k: int = 5, sample_rows: int = 20_000
) -> MultiIndex:
    """Build an index over all valid (``vec_id``, ``embedding``) rows.

    The codebooks are trained on at most ``sample_rows`` rows, sampled by a hash of the id. A brute-force search
    of the same sample calibrates how many cells a query must probe to reach ``recall`` for its top ``k``.

    Rows with a null id are dropped, as are vectors that are null, are all zero, contain a null or non-finite
    component, or differ from the most common dimension. Duplicate ids keep the greatest vector. Other columns are
    ignored, and empty input produces an empty index.
    """
    with Scratch(vectors.sparkSession, "vectors") as scratch:
        valid_vectors = scratch.keep(_get_valid_vectors(vectors))
        dimension_counts = valid_vectors.groupBy(
            size("embedding").alias("length")
        ).count()
        most_common = dimension_counts.orderBy(desc("count"), "length").first()
        if most_common is None:
            empty_entries = materialize(
                valid_vectors.withColumn("cell", lit(0)), "index"
            )
            return MultiIndex(
                empty_entries,
                Codebooks(np.zeros((1, 0)), np.zeros((1, 0))),
                np.zeros(1, np.int64),
                1,
            )

        dimension, num_vectors = most_common
        valid_vectors = valid_vectors.where(size("embedding") == dimension)
        sample = scratch.keep(
            hash_sample(valid_vectors, "vec_id", sample_rows)
        ).toArrow()
        unit_vectors = np.unique(
            _l2_normalize(_to_scaled_matrix(sample["embedding"])), axis=0
        )
        num_centroids = min(
            math.ceil(math.sqrt(num_vectors / _ROWS_PER_CELL)),
            MAX_CENTROIDS,
            len(unit_vectors),
        )
        codebooks = Codebooks(
            *(
                _k_means(half, num_centroids)
                for half in np.hsplit(unit_vectors, [dimension // 2])
            )
        )

        def quantise(piece: pa.RecordBatch) -> dict:
            cells = codebooks.cells(
                _l2_normalize(_to_scaled_matrix(piece["embedding"]))
            )
            return {
                "vec_id": piece["vec_id"],
                "embedding": piece["embedding"],
                "cell": cells,
            }

        schema = StructType(list(valid_vectors.schema)).add("cell", IntegerType())
        entries = materialize(
            map_chunks(valid_vectors, quantise, schema, "embedding"), "index"
        )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(num_centroids**2, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(
        entries,
        codebooks,
        sizes,
        _calibrate_probe_count(unit_vectors, codebooks, k, recall),
    )

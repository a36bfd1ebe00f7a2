"""Substring deduplication using a compacted word-level de Bruijn graph.

Each window of k words is an edge, and each text is a walk through the graph.

1. Extract distinct candidate segments. A window can repeat only if its minimizer does, so the rest are skipped.
2. Count edges and keep those that occur more than once, with the coordinate of their first occurrence.
3. Join the edges on their nodes to compact them into maximal nonbranching paths.
4. Read each path occurrence back from its source coordinates and verify that the actual words repeat.

Window hashes only generate candidates; a match alone never removes a word. See Chikhi, Limasset and Medvedev,
"Compacting de Bruijn Graphs from Sequencing Data Quickly and in Low Memory" (2016).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    inline,
    lead,
    left,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    split,
    struct,
    transform,
    unhex,
)

from cartlake.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    join_document_results,
)
from cartlake.llm.tasks import expand_ranges, map_chunks
from cartlake.llm.words import Words, rolling_reduce
from cartlake.operators.joins import lookup, sparse_lookup, filter_by_batch_keys
from cartlake.session import SHUFFLE_CLEANUP_SETTINGS, with_defaults
from cartlake.storage.scratch import Scratch, materialize

# A coordinate packs the segment ID into the high bits and the window position into this many low bits.
_POSITION_BITS = 10
_MAX_WINDOWS = 2**_POSITION_BITS
_NO_SUCCESSOR = 0


def _digest(text: Column | str) -> Column:
    return unhex(left(sha2(text, 256), lit(32)))


def _span_coverage_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words covered by a span of their text."""
    text_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    flat_spans = spans.flatten()
    starts, stops = (
        np.bincount(
            text_offsets + flat_spans.field(bound).to_numpy(),
            minlength=len(words.codes) + 1,
        )
        for bound in ("start", "stop")
    )
    return np.cumsum(starts - stops)[:-1] > 0


def _find_candidate_windows(
    docs: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return, per ``document``, the ``spans`` of windows whose minimizer occurs more than once.

    A window's minimizer is its n-gram with the smallest hash, where n is a third of the window size. Adjacent
    windows usually share a minimizer, so there is roughly one minimizer row per dozen words.
    """
    ngram_size = max(window // 3, 1)

    def compute_minimizers(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"])
        hashes = rolling_reduce(words.hashes(), ngram_size)
        indexed_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        row_indices, starts = words.windows(window)
        min_positions = (
            rolling_reduce(indexed_hashes, window - ngram_size + 1, np.minimum)[starts]
            & (2**32 - 1)
        ).view(np.int64)
        run_starts = np.flatnonzero(np.diff(min_positions, prepend=-1))
        start = starts[run_starts] - words.offsets[row_indices[run_starts]]
        return {
            "document": chunk["document"].take(row_indices[run_starts]),
            "minimizer": hashes[min_positions[run_starts]].view(np.int64),
            "start": start,
            "windows": np.diff(run_starts, append=len(min_positions)),
        }

    with Scratch(docs.sparkSession, "minimizers") as local_scratch:
        schema = f"{DOCUMENT_KEY_SCHEMA}, minimizer long, start int, windows int"
        runs = local_scratch.keep(
            map_chunks(docs.select(document_key(), "text"), compute_minimizers, schema)
        )
        repeated_minimizers = local_scratch.keep(
            runs.groupBy("minimizer").count().where("count > 1").select("minimizer")
        )
        spans = expr("collect_set(struct(start, start + windows AS stop)) AS spans")
        return scratch.keep(
            filter_by_batch_keys(repeated_minimizers, "minimizer")(runs)
            .groupBy("document")
            .agg(spans)
        )


def _extract_candidate_segments(
    docs: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the ``document``, ``offset`` and ``text`` of each run of up to ``_MAX_WINDOWS`` candidate windows."""

    def extract_segments(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"])
        positions = np.flatnonzero(_span_coverage_mask(words, chunk["spans"]))
        row_indices = words.owners()[positions]
        is_run_start = (np.diff(positions, prepend=-2) > 1) | (
            np.diff(row_indices, prepend=-1) > 0
        )
        segment_starts = np.flatnonzero(
            (positions - positions[is_run_start][np.cumsum(is_run_start) - 1])
            % _MAX_WINDOWS
            == 0
        )
        sizes = np.diff(segment_starts, append=len(positions)) + window - 1
        return {
            "document": chunk["document"].take(row_indices[segment_starts]),
            "offset": positions[segment_starts]
            - words.offsets[row_indices[segment_starts]],
            "text": words.joined(
                expand_ranges(positions[segment_starts], sizes)[1], sizes
            ),
        }

    texts = join_document_results(docs, candidates, "inner").select(
        "document", "row.text", "spans"
    )
    return map_chunks(
        texts, extract_segments, f"{DOCUMENT_KEY_SCHEMA}, offset int, text string"
    )


def _walks(stretches: DataFrame, window: int) -> DataFrame:
    """Return one row per window of each segment, with its ``edge``, ``successor``, ``coordinate`` and ``copies``."""

    def extract_edges(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"])
        row_indices, starts = words.windows(window)
        edges = rolling_reduce(words.hashes(), window)[starts].view(np.int64)
        return {
            "edge": edges,
            "successor": np.where(
                np.diff(row_indices, append=-1) == 0, np.roll(edges, -1), _NO_SUCCESSOR
            ),
            "coordinate": chunk["stretch"].to_numpy()[row_indices] << _POSITION_BITS
            | starts - words.offsets[row_indices],
            "copies": chunk["copies"].to_numpy()[row_indices],
        }

    schema = "edge long, successor long, coordinate long, copies long"
    return map_chunks(
        stretches.select("stretch", "copies", "text"), extract_edges, schema
    )


def _find_repeated_edges(walks: DataFrame) -> DataFrame:
    """Return repeated edges with their first coordinate and whether all occurrences share one successor."""
    edges = walks.groupBy("edge").agg(
        F.sum("copies").alias("walks"),
        F.min("coordinate").alias("origin"),
        expr(
            f"min(successor) = max(successor) AND min(successor) != {_NO_SUCCESSOR} AS single_way"
        ),
    )
    return edges.where("walks > 1")


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``edge`` and the number of ``edges`` of each maximal nonbranching path.

    A node is nonbranching if its incoming edge always has the same successor, and that successor occurs nowhere else.
    The first occurrences of the two edges are then adjacent, so the coordinate can serve as the node ID. A single
    join finds the path endpoints, and sorting by coordinate puts each head directly before its tail.
    """
    incoming = edges.selectExpr(
        "origin + 1 AS node", "if(single_way, walks, 0) AS arriving"
    )
    outgoing = edges.selectExpr("origin AS node", "walks AS departing", "edge")
    junctions = incoming.join(outgoing, "node", "full").where(
        "NOT arriving <=> departing"
    )
    endpoints = junctions.selectExpr(
        "edge",
        "stack(2, node, false, departing, node - 1, true, arriving) AS (origin, is_tail, walks)",
    ).where("walks IS NOT NULL")
    window_spec = Window.partitionBy(shiftright("origin", _POSITION_BITS)).orderBy(
        "origin", "is_tail"
    )
    paths = endpoints.withColumn(
        "edges", (lead("origin").over(window_spec) - col("origin") + 1).cast("int")
    )
    return paths.where("NOT is_tail").select("edge", "edges")


def _find_path_occurrences(
    stretches: DataFrame, paths: DataFrame, window: int
) -> DataFrame:
    """Return each path occurrence as a word span within its segment, with a digest of the span's text."""
    path_starts = sparse_lookup(
        _walks(stretches, window).select("edge", "coordinate"), paths, "edge", "inner"
    )
    start = (col("coordinate") % _MAX_WINDOWS).cast("int")
    span = struct(
        start.alias("start"), (start + col("edges") + (window - 1)).alias("stop")
    )
    segment_id = shiftright("coordinate", _POSITION_BITS).alias("stretch")
    spans = path_starts.groupBy(segment_id).agg(collect_list(span).alias("spans"))

    def add_digest(span: Column) -> Column:
        words = F.slice("words", span["start"] + 1, span["stop"] - span["start"])
        return span.withField("spelling", _digest(array_join(words, " ")))

    source_segments = stretches.join(spans, "stretch").withColumn(
        "words", split("text", " ")
    )
    return source_segments.select(
        "stretch", "copies", inline(transform("spans", add_digest))
    )


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Find and materialize the repeated word ``spans`` of each ``document`` that has any."""
    with with_defaults(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS), Scratch(
        docs.sparkSession, "graph"
    ) as scratch:
        candidates = _find_candidate_windows(docs, window, scratch)
        with Scratch(docs.sparkSession, "stretches") as local_scratch:
            doc_segments = local_scratch.keep(
                _extract_candidate_segments(docs, candidates, window).withColumn(
                    "digest", _digest("text")
                )
            )
            distinct_segments = doc_segments.groupBy("digest", "text").agg(
                count("*").alias("copies")
            )
            segments = scratch.keep(
                distinct_segments.withColumn("stretch", monotonically_increasing_id())
            )
            doc_segments = scratch.keep(doc_segments.drop("text"))
        with Scratch(docs.sparkSession, "edges") as local_scratch:
            paths = scratch.keep(
                _compact_paths(
                    local_scratch.keep(_find_repeated_edges(_walks(segments, window)))
                )
            )

        occurrences = scratch.keep(_find_path_occurrences(segments, paths, window))
        false_positives = (
            occurrences.groupBy("spelling")
            .agg(F.sum("copies").alias("walks"))
            .where("walks = 1")
        )
        verified = lookup(
            occurrences, false_positives, "spelling", "left_anti"
        ).groupBy("stretch")
        verified = verified.agg(expr("collect_list(struct(start, stop)) AS spans"))
        matches = lookup(
            doc_segments,
            verified.join(segments.select("stretch", "digest"), "stretch"),
            "digest",
            "inner",
        )
        doc_spans_sql = "transform(spans, span -> struct(span.start + offset AS start, span.stop + offset AS stop))"
        return materialize(
            matches.groupBy("document").agg(
                expr(f"flatten(collect_set({doc_spans_sql})) AS spans")
            ),
            "spans",
        )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated passages, returning ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``.

    A word is removed if it is part of a sequence of ``window`` words that also occurs elsewhere in the input,
    even in the same text. All occurrences are removed, including the first. Words are split on ASCII whitespace,
    compared without normalization, and rejoined with single spaces.

    Each input row produces one output row. Null texts have no words, and texts shorter than the window keep all
    of theirs. Duplicate rows count as repeats of each other. Null IDs are preserved, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window has at least one word")

    def remove_spans(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"])
        retained_positions = np.flatnonzero(~_span_coverage_mask(words, chunk["spans"]))
        sizes = np.diff(np.searchsorted(retained_positions, words.offsets))
        counts = {"n_words": words.counts(), "n_removed": words.counts() - sizes}
        return {
            "doc_id": chunk["doc_id"],
            **counts,
            "text": words.joined(retained_positions, sizes),
        }

    docs = docs.select("doc_id", "text")
    docs_with_spans = join_document_results(
        docs, _find_repeated_spans(docs, window)
    ).select("document.doc_id", "row.text", "spans")
    return map_chunks(
        docs_with_spans,
        remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )

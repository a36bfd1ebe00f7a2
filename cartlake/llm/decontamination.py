"""Benchmark contamination detection using word-level Wu-Manber search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). A shift table gives the distance
a window can skip, based on its last block of words. When the shift is zero, that block's hash bucket
selects the candidate patterns, which are verified by direct comparison.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    size,
    sort_array,
)

from cartlake.llm.documents import document_key, join_document_results
from cartlake.llm.tasks import (
    expand_ranges,
    build_list_array,
    map_texts,
    sizes_to_offsets,
)
from cartlake.llm.words import Words, combine, hashes_to_slots, translate
from cartlake.operators.joins import lookup
from cartlake.operators.keyed import union_all
from cartlake.operators.sequences import Sequences, sum_before
from cartlake.storage.scratch import materialize

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_BLOCK_WORDS = 2
# Text is split into lanes of this many words; each vectorized step advances the window in every lane.
_LANE_WORDS = 128


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(translate(texts.fill_null(""), _NORMALIZATION_TABLE))


def _hash_preceding_codes(
    codes: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` codes preceding each position in ``ends``."""
    hashes = np.ones(len(ends), np.uint64)
    for offset in range(length, 0, -1):
        hashes = combine(hashes, codes[ends - offset])
    return hashes


def _bucket_keys(codes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Pack each window's last-block hash and prefix hash into one key. The prefix hash subdivides large buckets."""
    block = min(_BLOCK_WORDS, length)
    return (
        _hash_preceding_codes(codes, ends, block) >> 32 << 32
        | _hash_preceding_codes(codes, ends - block, length - block) >> 32
    )


@dataclass(frozen=True)
class _Patterns:
    """Distinct n-grams of one length, sorted by bucket key, each with the indices of its benchmark items."""

    shifts: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, codes: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ) -> "_Patterns":
        block = min(_BLOCK_WORDS, length)
        hash_bits = (16 * len(codes)).bit_length()
        shifts = np.full(2**hash_bits, length - block + 1, np.min_scalar_type(length))
        for end in range(block, length + 1):
            shifts[
                hashes_to_slots(
                    _hash_preceding_codes(codes, starts + end, block), hash_bits
                )
            ] = (length - end)

        keys = _bucket_keys(codes, starts + length, length)
        ngrams = codes[starts[:, None] + np.arange(length)]
        sort_order = np.lexsort([items, *ngrams.T, keys])
        keys = keys[sort_order]
        ngrams = ngrams[sort_order]
        items = items[sort_order]
        is_new_ngram = np.append(True, (ngrams[1:] != ngrams[:-1]).any(axis=1))
        is_new_item = is_new_ngram | (np.diff(items, prepend=-1) != 0)
        item_offsets = sizes_to_offsets(
            np.bincount(np.cumsum(is_new_ngram)[is_new_item] - 1)
        )
        return cls(
            shifts,
            keys[is_new_ngram],
            ngrams[is_new_ngram],
            item_offsets,
            items[is_new_item],
        )

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match in ``codes``."""
        length = self.codes.shape[1]
        ends = np.concatenate(
            [np.empty(0, np.int64), *self._possible_ends(codes, length)]
        )
        keys = _bucket_keys(codes, ends, length)
        bucket_starts = np.searchsorted(self.keys, keys)
        end_idx, pattern_idx = expand_ranges(
            bucket_starts, np.searchsorted(self.keys, keys, "right") - bucket_starts
        )
        starts = ends[end_idx] - length
        is_match = (
            codes[starts[:, None] + np.arange(length)] == self.codes[pattern_idx]
        ).all(axis=1)
        return starts[is_match], pattern_idx[is_match]

    def _possible_ends(self, codes: np.ndarray, length: int) -> Iterator[np.ndarray]:
        block = min(_BLOCK_WORDS, length)
        hash_bits = len(self.shifts).bit_length() - 1
        ends = np.arange(length, len(codes) + 1, _LANE_WORDS)
        lane_limits = np.minimum(ends + _LANE_WORDS, len(codes) + 1)
        while len(ends):
            shifts = self.shifts[
                hashes_to_slots(_hash_preceding_codes(codes, ends, block), hash_bits)
            ]
            yield ends[shifts == 0]
            ends = ends + np.maximum(shifts, 1)
            ends, lane_limits = (
                ends[ends < lane_limits],
                lane_limits[ends < lane_limits],
            )


def _compile_patterns(
    items: pa.Table, window: int
) -> tuple[pa.Array, pa.Array, list[dict]]:
    """Return the item IDs, vocabulary and patterns of each length as plain data that can be broadcast."""
    words = _tokenize(items["text"].combine_chunks())
    codes = words.codes.astype(np.uint32)
    lengths = np.minimum(words.counts(), window)
    patterns = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_idx, starts = words.windows(length)
        length_mask = lengths[item_idx] == length
        patterns.append(
            vars(
                _Patterns.of(codes, starts[length_mask], item_idx[length_mask], length)
            )
        )
    return items["item_id"].combine_chunks(), words.vocabulary, patterns


def _match_patterns(
    texts: pa.Array,
    item_ids: pa.Array,
    vocabulary: pa.Array,
    compiled_patterns: list[dict],
) -> dict:
    words = _tokenize(texts)
    doc_idx = words.owners()
    codes = (
        pc.index_in(words.vocabulary, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.uint32)
    )
    codes = codes[words.codes]
    hit_mask = np.zeros(len(codes), bool)
    doc_item_pairs = [np.empty((2, 0), np.int64)]
    for patterns in (_Patterns(**fields) for fields in compiled_patterns):
        length = patterns.codes.shape[1]
        starts, pattern_idx = patterns.occurrences(codes)
        within_doc = doc_idx[starts] == doc_idx[starts + length - 1]
        hit_mask[starts[within_doc, None] + np.arange(length)] = True
        matched_docs, pattern_idx = np.unique(
            [doc_idx[starts[within_doc]], pattern_idx[within_doc]], axis=1
        )
        item_starts = patterns.item_offsets[pattern_idx]
        match_idx, item_positions = expand_ranges(
            item_starts, patterns.item_offsets[pattern_idx + 1] - item_starts
        )
        doc_item_pairs.append(
            np.stack([matched_docs[match_idx], patterns.items[item_positions]])
        )
    matched_docs, matched_items = np.unique(
        np.concatenate(doc_item_pairs, axis=1), axis=1
    )
    hits = np.flatnonzero(hit_mask)
    return {
        "n_words": words.counts(),
        "hit_words": build_list_array(
            (hits - words.offsets[doc_idx[hits]]).astype(np.int32),
            doc_idx[hits],
            len(texts),
        ),
        "item_ids": build_list_array(
            item_ids.take(matched_items), matched_docs, len(texts)
        ),
    }


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards that exceed ``shard_bytes`` by less than one item."""
    items_df = benchmark.select(col("item_id").cast("string"), "text").where(
        col("text") != ""
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items_df]
    offsets_df = (
        Sequences.by_range(items_df, [], ["item_id", "text"])
        .with_measures(before=sum_before(item_bytes))
        .rows
    )
    offsets_df = materialize(offsets_df, "benchmark")
    return [
        offsets_df.where(col("before").between(start, start + shard_bytes - 1))
        for start in range(0, total_bytes, shard_bytes)
    ]


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")

    def search(shard: DataFrame) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(
            _compile_patterns(shard.toArrow(), window)
        )
        schema = "n_words long, hit_words array<int>, item_ids array<string>"
        return map_texts(
            docs.select(document_key(), "text"),
            lambda texts: _match_patterns(texts, *index.value),
            schema,
        )

    first_shard, *other_shards = _shard_benchmark(benchmark, shard_bytes)
    hits_df = search(first_shard)
    if other_shards:
        array_columns = ("hit_words", "item_ids")
        extra_df = union_all(
            [
                materialize(search(shard).where(size("hit_words") > 0), "hits")
                for shard in other_shards
            ]
        )
        extra_df = extra_df.groupBy("document").agg(
            *(
                flatten(collect_set(name)).alias(f"more_{name}")
                for name in array_columns
            )
        )
        merge_exprs = {
            name: sort_array(array_union(name, coalesce(f"more_{name}", name)))
            for name in array_columns
        }
        hits_df = lookup(hits_df, extra_df, "document").withColumns(merge_exprs)
    return hits_df.withColumn(
        "item_ids", sort_array(array_distinct(array_compact("item_ids")))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 2**23
) -> DataFrame:
    """Find benchmark n-grams in each document, returning ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole item if it is shorter.
    ``hit_words`` holds the zero-based positions of matched words, and ``item_ids`` holds the IDs of the
    matched items as sorted, distinct strings.

    The benchmark is broadcast in shards of about ``shard_bytes``, and the documents are scanned once per shard.
    Document text is never shuffled. Each input row produces one output row. Null and empty texts have no words,
    so they never match. Items with a null ID contribute to ``hit_words`` but not to ``item_ids``.
    Other columns are ignored.
    """
    return _find_matches(docs, benchmark, window, shard_bytes).select(
        "document.doc_id", "n_words", "hit_words", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 2**23
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match, preserving all columns."""
    hits_df = _find_matches(docs, benchmark, window, shard_bytes).where(
        size("hit_words") > 0
    )
    contaminated_df = materialize(
        hits_df.select("document", lit(True).alias("hit")).distinct(), "contaminated"
    )
    return (
        join_document_results(docs, contaminated_df)
        .where(col("hit").isNull())
        .select("row.*")
    )

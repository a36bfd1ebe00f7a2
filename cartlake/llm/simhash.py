"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from cartlake.llm.documents import document_key, join_document_results
from cartlake.llm.hamming import find_spanning_edges
from cartlake.llm.tasks import map_texts
from cartlake.operators.components import component_roots
from cartlake.operators.joins import lookup
from cartlake.storage.scratch import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: each bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digests) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and its group's ``first`` document (null for singletons)."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        }

    hashed_docs = materialize(
        map_texts(
            docs.select(document_key(), "text"),
            compute_fingerprints,
            "fingerprint long",
        ),
        "simhash",
    )
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min("document").alias("first"), count("*").alias("rows")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    roots = component_roots(
        find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    )
    components = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", coalesce("root", "fingerprint"))
    groups = (
        components.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
        .where("rows > 1")
    )
    members = lookup(components.select("fingerprint", "root"), groups, "root", "inner")
    return lookup(hashed_docs, members.select("fingerprint", "first"), "fingerprint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, its 64-bit ``fingerprint``, and ``component_id``: the smallest id in its connected component.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text, with ASCII letters
    lowercased. Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are
    deduplicated first, so exact duplicates add no search cost.

    Returns one row per input row. Null and blank texts have fingerprint 0 and are matched like any other. Null
    ids sort first, and other columns are ignored.
    """
    component_id = coalesce("first", "document")["doc_id"].alias("component_id")
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, preserving all columns.

    Rows with the same id and text are also deduplicated.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance).where(
        col("first").isNotNull()
    )
    keep_flags = grouped.groupBy("document").agg(
        expr("any(document = first) AS stays"), count("*").alias("rows")
    )
    keep_flags = materialize(
        keep_flags.where("NOT stays OR rows > 1"), "near-duplicates"
    )
    passthrough_docs = (
        join_document_results(docs, keep_flags)
        .where(col("stays").isNull())
        .select("row.*")
    )
    duplicate_keys = keep_flags.where("stays")
    if duplicate_keys.isEmpty():
        return passthrough_docs
    return passthrough_docs.union(
        join_document_results(docs, duplicate_keys, "inner")
        .dropDuplicates(["document"])
        .select("row.*")
    )

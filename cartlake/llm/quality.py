"""A quality classifier: logistic regression over hashed word n-grams.

It is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
In each epoch, every shard trains independently from the broadcast state, and the resulting states are averaged.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from cartlake.llm.documents import hash_sample
from cartlake.llm.tasks import map_chunks, map_texts, sum_over_tasks
from cartlake.llm.words import (
    Words,
    get_utf8_buffers,
    combine,
    rolling_reduce,
    hashes_to_slots,
)
from cartlake.storage.scratch import Scratch

_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes word and word-shape n-grams of length 1 to ``longest`` into ``2**bits`` slots.

    A word's shape is the class of its first and last characters, and whether it repeats the previous word.
    Shapes let the model detect all-caps text, symbol noise and keyword stuffing in out-of-vocabulary words.
    """

    bits: int = 20
    longest: int = 2

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR features as offsets, slots and values. Each value is sqrt(n-gram count / word count).

        Slot 0 is the intercept, so no row is empty.
        """
        words = Words.of(texts)
        doc_indices = words.owners()
        flat_indices = [np.arange(len(texts)) << self.bits]
        for hashes in (words.hashes(), _hash_word_shapes(words, doc_indices)):
            for length in range(1, self.longest + 1):
                slots = np.maximum(
                    hashes_to_slots(rolling_reduce(hashes, length), self.bits), 1
                )
                start_doc = doc_indices[: len(slots)]
                end_doc = doc_indices[length - 1 :]
                flat_indices.append(
                    (start_doc << self.bits | slots)[start_doc == end_doc]
                )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows = flat_indices >> self.bits
        slots = flat_indices & (2**self.bits - 1)
        values = np.where(
            slots == 0, 1.0, np.sqrt(counts / np.maximum(words.counts(), 1)[rows])
        )
        return np.searchsorted(rows, np.arange(len(texts) + 1)), slots, values


def _hash_word_shapes(words: Words, doc_indices: np.ndarray) -> np.ndarray:
    data, offsets = get_utf8_buffers(words.vocabulary)
    boundary_classes = (
        _BYTE_CLASSES[data[offsets[:-1]]] << 8 | _BYTE_CLASSES[data[offsets[1:] - 1]]
    )
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(doc_indices, prepend=-1) == 0
    )
    return combine(boundary_classes[words.codes], is_repeat.astype(np.uint64))


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer. Per slot, ``z`` accumulates adjusted gradients and ``n`` squared gradients."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far; they are exactly zero where ``|z| <= l1``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state``, whose two rows are ``z`` and ``n``, with one example."""
        z, n = state[0][slots], state[1][slots]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0][slots] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][slots] = new_n


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per feature slot. Null or empty text is scored by the intercept alone."""

    features: FeatureHasher
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row without a shuffle."""
        score_texts = self._scorer(docs)
        return map_texts(
            docs.select("doc_id", "text"),
            lambda texts: {"score": score_texts(texts)},
            "score double",
        )

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, preserving all columns."""
        score_texts = self._scorer(docs)

        def filter_batch(batch: pa.RecordBatch) -> dict:
            filtered = batch.filter(pa.array(score_texts(batch["text"]) >= threshold))
            return dict(zip(filtered.column_names, filtered.columns))

        renamed_docs = docs.toDF(
            *(
                name if name == "text" else f"c{i}"
                for i, name in enumerate(docs.columns)
            )
        )
        return map_chunks(renamed_docs, filter_batch, renamed_docs.schema).toDF(
            *docs.columns
        )

    def _scorer(self, docs: DataFrame):
        features = self.features
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_texts(texts: pa.Array) -> np.ndarray:
            offsets, slots, values = features.of(texts)
            return _sigmoid(
                np.add.reduceat(weights.value[slots] * values, offsets[:-1])
            )

        return score_texts


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureHasher = FeatureHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    epochs: int = 3,
    max_examples: int = 500_000,
    shard_size: int = 1_000,
) -> QualityModel:
    """Train a model on the full text of the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    At most ``max_examples`` ids are sampled by hash, which bounds the broadcast size. Other label values,
    null ids and labels without a matching document are ignored. Multiple labels for one id are averaged, and
    each duplicate document counts as a separate example. With no training examples, every text scores 0.5.
    """
    texts = docs.select("doc_id", "text")
    targets = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    targets = targets.join(texts.select("doc_id").distinct(), "doc_id").withColumn(
        "draw", xxhash64("doc_id")
    )
    state = np.zeros((2, 2**features.bits), np.float32)
    with Scratch(docs.sparkSession, "examples") as scratch:
        sample = scratch.keep(
            hash_sample(scratch.keep(targets), "doc_id", max_examples)
        )
        shard = pmod("draw", lit(max(math.ceil(sample.count() / shard_size), 1)))
        examples = texts.join(broadcast(sample), "doc_id").withColumn("shard", shard)
        examples = scratch.keep(
            examples.repartition("shard").sortWithinPartitions("shard", "draw", "text")
        )
        num_examples = examples.count()
        for _ in range(epochs if num_examples else 0):
            state = (
                state
                + _compute_epoch_deltas(examples, state, features, optimizer)
                / num_examples
            )
    return QualityModel(features, optimizer.weights(*state))


def _compute_epoch_deltas(
    examples: DataFrame,
    state: np.ndarray,
    features: FeatureHasher,
    optimizer: FtrlOptimizer,
) -> np.ndarray:
    """Run one epoch and return the sum of the per-shard state deltas, each weighted by its number of examples."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def iter_sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            offsets, slots, values = features.of(batch["text"])
            rows = zip(
                batch["shard"].to_pylist(),
                batch["label"].to_pylist(),
                pairwise(offsets),
            )
            yield from (
                (shard, slots[start:end], values[start:end], label)
                for shard, label, (start, end) in rows
            )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        deltas = np.zeros_like(broadcast_state.value)
        for _, shard in groupby(iter_sparse_rows(batches), itemgetter(0)):
            local_state = broadcast_state.value.copy()
            num_examples = 0
            for _, slots, values, label in shard:
                optimizer.learn(local_state, slots, values, label)
                num_examples += 1
            deltas += num_examples * (local_state - broadcast_state.value)
        return deltas

    deltas = sum_over_tasks(examples, train_partition, state.shape)
    broadcast_state.destroy()
    return deltas

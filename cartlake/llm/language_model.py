"""A maximum-entropy language model with hashed features and a class-factored softmax.

    P(token | history) = P(class | history) * P(member | class, history) * P(token | member)

The first two factors are softmaxes over the weights of three hashed features: the previous token, the
previous two, and the token before the previous one (Goodman, "Classes for Fast Maximum Entropy Training",
2001). Each of the most frequent tokens has a dedicated class member. The rest are bucketed into members by
suffix, and split a member's probability in proportion to their add-one smoothed counts. The softmaxes use the
same counts as priors, so a model with zero weights is the add-one unigram model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.tasks import map_chunks, map_texts, sum_over_tasks
from cartlake.llm.words import (
    Words,
    get_utf8_buffers,
    combine,
    hash_strings,
    hashes_to_slots,
)
from cartlake.operators.joins import lookup
from cartlake.storage.scratch import materialize

# End-of-text token. Words never contain a space, so it cannot collide with one.
END = " "
_MAX_LEXICON_TOKEN_BYTES = 64
_COUNT_CHUNK_BYTES = 2**24
_BATCH_TOKENS = 1024
_MAX_LOGIT = 40


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions: ``width`` classes of ``width`` members each, and ``2**bits`` weight rows.

    Counts for up to ``lexicon_size`` frequent tokens are broadcast; the rest are looked up with a join.
    """

    width: int = 16
    bits: int = 17
    lexicon_size: int = 2**18

    @property
    def endings(self) -> int:
        """Number of members used as suffix buckets. They occupy the first classes."""
        return self.width * math.ceil(self.width / 4)

    @property
    def lexicon_bits(self) -> int:
        """Log2 of the lexicon's hash table size. On a collision, only the most frequent token is kept."""
        return self.lexicon_size.bit_length() + 2

    def ending_of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's suffix bucket, hashed from its last two bytes."""
        data, offsets = get_utf8_buffers(tokens)
        last_byte = data[offsets[1:] - 1]
        prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
        return (
            hashes_to_slots(combine(last_byte.astype(np.uint64), prev_byte), 32)
            % self.endings
        )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return Words(vocabulary, codes, words.offsets + np.arange(len(words.offsets)))


@dataclass(frozen=True)
class _Network:
    """Model state a task needs to predict members. ``ranks`` maps a token's hash slot to its lexicon index."""

    shape: ModelConfig
    lexicon: pa.Array
    ranks: np.ndarray
    counts: np.ndarray
    masses: np.ndarray
    weights: np.ndarray

    def priors(self) -> np.ndarray:
        """Return the count-based prior logits: row 0 for the classes, and row 1 + c for the members of class c."""
        masses = self.masses.reshape(self.shape.width, -1)
        masses = np.vstack([masses.sum(axis=1), masses])
        with np.errstate(divide="ignore"):
            return np.log(
                masses / np.maximum(masses.sum(axis=1, keepdims=True), 1)
            ).astype(np.float32)

    def events(self, tokens: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct token's lexicon rank (-1 if absent), and each token's member and three feature slots."""
        hashes = hash_strings(tokens.vocabulary)
        ranks = self.ranks[hashes_to_slots(hashes, self.shape.lexicon_bits)]
        in_lexicon = pc.equal(
            self.lexicon.take(pa.array(ranks, mask=ranks < 0)), tokens.vocabulary
        ).fill_null(False)
        ranks = np.where(in_lexicon, ranks, -1)
        dedicated = ranks + self.shape.endings
        members = np.where(
            (ranks >= 0) & (dedicated < len(self.masses)),
            dedicated,
            self.shape.ending_of(tokens.vocabulary),
        )

        # Each token gets one slot per feature position. The bigram slot is the XOR of its two tokens' slots.
        rehashed = accumulate(range(3), combine, initial=hashes)
        token_slots = np.stack(
            [hashes_to_slots(hashed, self.shape.bits) for hashed in rehashed], 1
        ).astype(np.int32)
        # Rolling puts the previous text's end token before each text, where it acts as the start token.
        lag1 = token_slots.take(np.roll(tokens.codes, 1), axis=0)
        lag2 = np.roll(lag1, 1, axis=0)
        lag2[tokens.offsets[:-1]] = lag1[0]
        slots = np.stack([lag1[:, 0], lag1[:, 1] ^ lag2[:, 2], lag2[:, 3]], 1)
        return ranks, members.astype(np.int32)[tokens.codes], slots

    def predict(
        self, priors: np.ndarray, members: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return weight rows, probabilities and flat target indices for a batch's stacked class and member softmaxes."""
        classes, index_in_class = np.divmod(members, self.shape.width)
        nodes = np.concatenate([np.zeros(len(classes), np.int64), classes + 1])
        rows = [
            np.concatenate([feature, feature]) + nodes
            for feature in np.ascontiguousarray(slots).T
        ]
        scores = priors.take(nodes, axis=0)
        for feature in rows:
            scores += self.weights.take(feature, axis=0)
        np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
        scores /= np.einsum("ij->i", scores)[:, None]
        return (
            rows,
            scores,
            np.arange(len(nodes)) * self.shape.width
            + np.concatenate([classes, index_in_class]),
        )


def _scatter_add(
    table: np.ndarray, rows: np.ndarray, updates: np.ndarray, last_write: np.ndarray
) -> None:
    """Add ``updates`` to ``table`` in place, accumulating over duplicate row indices.

    Whole rows are written in bulk, and only the overwritten updates are reapplied element by element.
    """
    width = table.shape[1]
    order = np.arange(len(rows), dtype=last_write.dtype)
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(
        rows, (table.take(rows, axis=0) + updates).view(row_dtype)
    )
    last_write.put(rows, order)
    overwritten = np.flatnonzero(last_write.take(rows) != order)
    np.add.at(
        table.reshape(-1),
        (rows[overwritten, None] * width + np.arange(width)).ravel(),
        updates.take(overwritten, 0).ravel(),
    )


def _run_adagrad_pass(
    network: _Network, grad_sq_sum: np.ndarray, texts: pa.Array, learning_rate: float
) -> None:
    """Run one AdaGrad step per strided mini-batch. ``grad_sq_sum`` accumulates squared gradients per weight row."""
    _, members, slots = network.events(_tokenize(texts))
    priors = network.priors()
    last_write = np.empty(len(grad_sq_sum), np.int16)
    num_batches = math.ceil(len(members) / _BATCH_TOKENS)
    for batch in range(num_batches):
        rows, gradients, targets = network.predict(
            priors, members[batch::num_batches], slots[batch::num_batches]
        )
        gradients.reshape(-1)[targets] -= 1
        squared_norms = np.einsum("ij,ij->i", gradients, gradients)
        for feature in rows:
            np.add.at(grad_sq_sum, feature, squared_norms)
            _scatter_add(
                network.weights,
                feature,
                gradients
                * (-learning_rate / np.sqrt(grad_sq_sum.take(feature)))[:, None],
                last_write,
            )


def _score(network: _Network, texts: pa.Array) -> dict:
    """Return each text's partial scores and the out-of-lexicon tokens whose counts still need to be joined."""
    tokens = _tokenize(texts)
    ranks, members, slots = network.events(tokens)
    priors = network.priors()
    member_probs = np.empty(len(members))
    for start in range(0, len(members), _BATCH_TOKENS):
        batch = slice(start, start + _BATCH_TOKENS)
        _, probabilities, targets = network.predict(
            priors, members[batch], slots[batch]
        )
        member_probs[batch] = np.multiply(
            *probabilities.take(targets).reshape(2, -1), dtype=np.float64
        )
    log_counts = np.zeros(len(ranks))
    log_counts[ranks >= 0] = np.log10(network.counts[ranks[ranks >= 0]] + 1)
    starts = tokens.offsets[:-1]
    rare_indices = np.flatnonzero((ranks < 0)[tokens.codes])
    rare_tokens = tokens.vocabulary.take(tokens.codes[rare_indices])
    return {
        "n_tokens": tokens.counts(),
        "log_members": np.add.reduceat(
            np.log(member_probs / network.masses[members]), starts
        )
        / math.log(10),
        "log_counts": np.add.reduceat(log_counts[tokens.codes], starts),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, tokens.offsets), rare_tokens
        ),
    }


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized token counts and broadcast weights.

    ``total`` and ``distinct`` are the total and distinct numbers of training tokens.
    """

    shape: ModelConfig
    counts: DataFrame
    total: int
    distinct: int
    parameters: Broadcast

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per row.

        ``score`` is the log10 probability of the whole text, treating all unknown tokens in a suffix bucket as
        one token. ``base_score`` is the log10 probability under the add-one unigram model. A null or empty text
        is scored as just the end token, null ids are preserved, and other columns are ignored.
        """
        config, parameters = self.shape, self.parameters
        score_schema = (
            "n_tokens long, log_members double, log_counts double, rare array<string>"
        )
        scores = map_texts(
            docs.select("doc_id", "text"),
            lambda t: _score(_Network(config, *parameters.value), t),
            score_schema,
        )
        scores = materialize(
            scores.withColumn("row", monotonically_increasing_id()), "scores"
        )

        # Sum the logarithms as decimals so that scores do not depend on row order.
        log_count = log10(col("count") + 1).cast("decimal(16, 14)")
        counts = self.counts.select("token", log_count.alias("log_count"))
        rare_counts = lookup(
            scores.select("row", explode("rare").alias("token")),
            counts,
            "token",
            "inner",
        )
        rare_counts = rare_counts.groupBy("row").agg(
            count("*").alias("n_rare"), expr("double(sum(log_count)) AS log_rare")
        )
        log_counts = col("log_counts") + zeroifnull("log_rare")
        return (
            scores.withColumn("rare", F.size("rare"))
            .join(rare_counts, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (col("n_tokens") - col("rare") + zeroifnull("n_rare")).alias("n_known"),
                (
                    log_counts
                    - col("n_tokens") * math.log10(self.total + self.distinct + 1)
                ).alias("base_score"),
                (log_counts + col("log_members")).alias("score"),
            )
        )


def _count_tokens(docs: DataFrame, config: ModelConfig) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens = _tokenize(batch["text"])
        suffix_buckets = config.ending_of(tokens.vocabulary)
        return {
            "token": tokens.vocabulary,
            "ending": suffix_buckets,
            "count": np.bincount(tokens.codes),
        }

    partial_counts = map_chunks(
        docs.select("text"),
        count_batch,
        "token string, ending long, count long",
        size=_COUNT_CHUNK_BYTES,
    )
    return materialize(
        partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count")),
        "token-counts",
    )


def _build_lexicon(
    counts: DataFrame, config: ModelConfig
) -> tuple[pa.Table, np.ndarray]:
    """Return the frequent tokens in descending count order, and their hash table.

    The frequency cutoff comes from a histogram, which avoids sorting the full vocabulary in one task.
    """
    short_tokens = counts.where(octet_length("token") <= _MAX_LEXICON_TOKEN_BYTES)
    count_bin = floor(8 * log2("count"))
    histogram = sorted(short_tokens.groupBy(count_bin).count().collect(), reverse=True)
    cumulative_sizes = accumulate(num_tokens for _, num_tokens in histogram)
    cutoff = next(
        (
            bin_id
            for (bin_id, _), size in zip(histogram, cumulative_sizes)
            if size > config.lexicon_size
        ),
        -1,
    )
    frequent = (
        short_tokens.where(count_bin > cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )

    slots = hashes_to_slots(
        hash_strings(frequent["token"].combine_chunks()), config.lexicon_bits
    )
    first_indices = np.sort(np.unique(slots, return_index=True)[1])
    ranks = np.full(2**config.lexicon_bits, -1, np.int32)
    ranks[slots[first_indices]] = np.arange(len(first_indices))
    return frequent.take(first_indices), ranks


def _train_and_average(
    texts: DataFrame,
    config: ModelConfig,
    parameters: tuple,
    grad_sq_sum: np.ndarray,
    learning_rate: float,
) -> None:
    """Train locally in each task, then apply the mean update to each weight row, weighted by squared gradients."""
    network = _Network(config, *parameters)
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        (parameters, grad_sq_sum)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        initial_network = _Network(config, *broadcast_state.value[0])
        initial_grad_sq_sum = broadcast_state.value[1]
        # Unlike ``copy``, ``astype`` restores NumPy's canonical float dtype, without which ``add.at`` is much slower.
        local_network = replace(
            initial_network, weights=initial_network.weights.astype(np.float32)
        )
        local_grad_sq_sum = initial_grad_sq_sum.astype(np.float32)
        for batch in batches:
            _run_adagrad_pass(
                local_network, local_grad_sq_sum, batch["text"], learning_rate
            )
        grad_sq_delta = (local_grad_sq_sum - initial_grad_sq_sum)[:, None]
        return np.hstack(
            [
                grad_sq_delta,
                grad_sq_delta * (local_network.weights - initial_network.weights),
            ]
        )

    sums = sum_over_tasks(texts, train_partition, (len(grad_sq_sum), 1 + config.width))
    broadcast_state.destroy()
    is_updated = sums[:, 0] > 0
    network.weights[is_updated] += sums[is_updated, 1:] / sums[is_updated, :1]
    grad_sq_sum += sums[:, 0]


def train_language_model(
    docs: DataFrame,
    config: ModelConfig = ModelConfig(),
    syncs: int = 2,
    learning_rate: float = 0.6,
    damping: float = 8.0,
) -> LanguageModel:
    """Train a model on every token in ``docs``: the ASCII-lowercased words of each text, plus the end token.

    Documents are hashed by id into ``syncs`` shards, and the tasks' weights are averaged after each shard. The
    weights, unlike the counts, therefore depend slightly on the input partitioning. ``damping`` is AdaGrad's
    initial accumulator value, which limits overfitting to features seen only once. A null text is treated as empty,
    duplicate rows are counted each time, and empty input gives a model with an empty vocabulary.
    """
    counts = _count_tokens(docs, config)
    masses = np.zeros(config.width**2)
    total = 0
    distinct = 0
    masses[: config.endings] = 1
    for suffix_bucket, occurrences, num_tokens in (
        counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        masses[suffix_bucket] += occurrences + num_tokens
        total = total + occurrences
        distinct = distinct + num_tokens

    frequent, ranks = _build_lexicon(counts, config)
    for member, row in enumerate(
        frequent[: len(masses) - config.endings].to_pylist(), config.endings
    ):
        masses[member] = row["count"] + 1
        masses[row["ending"]] -= masses[member]

    weights = np.zeros((2**config.bits + config.width, config.width), np.float32)
    parameters = (
        frequent["token"].combine_chunks(),
        ranks,
        frequent["count"].to_numpy(),
        masses,
        weights,
    )
    grad_sq_sum = np.full(len(weights), damping, np.float32)
    for shard in range(syncs):
        texts = docs.where(pmod(xxhash64("doc_id"), lit(syncs)) == shard).select("text")
        _train_and_average(texts, config, parameters, grad_sq_sum, learning_rate)
    return LanguageModel(
        config,
        counts,
        total,
        distinct,
        docs.sparkSession.sparkContext.broadcast(parameters),
    )

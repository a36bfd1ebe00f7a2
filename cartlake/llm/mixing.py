"""Mixing sources to target weights, with built-in functions only.

A source whose target is r times its size gives ``floor(r)`` certain copies of every document. The words
still missing come from one Pareto order sample (Rosén, "On Sampling with Probability Proportional to
Size", 1997): documents are ranked by random odds over inclusion odds, and the first ones get another
copy. The sample's size is fixed in words, so a source misses its target by at most half a document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.operators.joins import lookup
from cartlake.operators.sequences import Sequences, overall, sum_before
from cartlake.storage.scratch import Scratch, materialize

# Only the band of ranks in which a source's sample ends is ever sorted.
RANK_BANDS = 4096


def _size() -> Column:
    return (
        zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")))
        .cast("long")
        .alias("size")
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Stored ``doc_id``, ``source`` and ``size``: the number of words between ASCII white space, 0 for null."""
    return materialize(docs.select("doc_id", "source", _size()), "sizes")


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup(rows, sources, "source", nulls_match=True)


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """``source``, ``source_size`` and ``target``: its part of ``share`` times all words, by ``weight``.

    No target exceeds ``max_copies`` times its source; the excess goes to the others, again by weight.
    Sources fill up in order of capacity per weight. Supposing that those before a source are full gives a
    level of words per weight for the rest, and the true level is the highest of these.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    usable = weights.where((col("weight") > 0) & (col("weight") < float("inf")))
    sources = _join_sources(
        totals,
        usable.groupBy("source").agg(F.sum("weight").cast("double").alias("weight")),
    )
    capacity = when(
        col("weight").isNotNull(), col("source_size") * max_copies
    ).otherwise(0)
    sources = sources.withColumns(
        {"capacity": capacity, "brim": capacity / col("weight")}
    )
    ordered = Sequences.by_range(sources, [], ["brim", "source"])
    filled = ordered.with_measures(
        words=overall(F.sum, "source_size"),
        words_before=sum_before("capacity"),
        weights=overall(F.sum, "weight"),
        weights_before=sum_before("weight"),
    ).rows
    level = try_divide(
        col("words") * share - col("words_before"),
        col("weights") - col("weights_before"),
    )
    level = filled.where(col("weight").isNotNull()).agg(F.max(level)).first()[0] or 0.0
    target = least(col("capacity").cast("double"), zeroifnull("weight") * level)
    return ordered.rows.select("source", "source_size", target.alias("target"))


def _add_sampling_rank(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add the source's figures and ``rank``: random odds over inclusion odds, which is 0 for a certain document."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    inclusion = least(col("size") * col("chance_per_word"), lit(1.0))
    rank = uniform / (1 - uniform) * try_divide(1 - inclusion, inclusion)
    return _join_sources(sizes, sources).withColumn(
        "rank", struct(rank.alias("odds"), uniform.alias("draw"))
    )


def _find_sample_cutoffs(ranked: DataFrame, scratch: Scratch) -> DataFrame:
    """For each source, the ``last`` rank that its missing words reach into, and whether that one is taken."""
    band = floor(RANK_BANDS * col("rank.odds") / (1 + col("rank.odds")))
    banded = ranked.where(col("rank.odds").isNotNull()).withColumn("band", band)

    def crossing(rows: DataFrame, step: str) -> DataFrame:
        """The step in which the missing words run out, with the words still missing at its start."""
        steps = rows.groupBy("source", "missing", step).agg(
            F.sum("size").alias("words")
        )
        before = F.sum("words").over(Window.partitionBy("source").orderBy(step)) - col(
            "words"
        )
        return steps.withColumn("missing", col("missing") - before).where(
            "0 < missing AND missing <= words"
        )

    last_bands = scratch.keep(crossing(banded, "band").drop("words"))
    inside = lookup(
        banded.drop("missing"),
        last_bands,
        ["source", "band"],
        "inner",
        nulls_match=True,
    )
    return crossing(inside, "rank").selectExpr(
        "source", "rank AS last", "2 * missing >= words AS takes_last"
    )


@dataclass(frozen=True)
class MixPlan:
    """One stored row per source, which decides each document's copies without a look at any other document."""

    sources: DataFrame
    seed: int

    def allocate(self, sizes: DataFrame) -> DataFrame:
        """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for every row of ``sizes``."""
        columns = ("doc_id", "source", "size")
        return self._with_copies(sizes.select(*columns)).select(
            *columns, "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: every row with all its columns, once for each of its copies."""
        copies = self._with_copies(
            docs.select("doc_id", "source", _size(), struct("*").alias("row"))
        )
        return copies.select(
            "row", explode(array_repeat(lit(0), col("copies")))
        ).select("row.*")

    def _with_copies(self, sizes: DataFrame) -> DataFrame:
        sampled = (
            "rank.odds IS NOT NULL AND (rank < last OR rank = last AND takes_last)"
        )
        copies = expr(
            f"int(if(size > 0, coalesce(whole_copies, 0) + if({sampled}, 1, 0), 0))"
        )
        return _add_sampling_rank(sizes, self.sources, self.seed).withColumn(
            "copies", copies
        )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``document_sizes`` to the ``source_targets`` of ``weights`` (``source``, ``weight``).

    A document's chance of an extra copy is proportional to its size. The draw is a hash of seed, id and
    size, so reruns and retried tasks agree, and repeated rows are taken or left together. Null is a source
    and an id like any other. Nothing is taken of documents without words or of sources without a positive
    weight; several weights of one source add up. Other columns are ignored, and no rows give an empty mix.
    """
    sizes = sizes.select("doc_id", "source", "size")
    squares = sizes.groupBy("source").agg(F.sum(F.pow("size", 2)).alias("squares"))
    sources = (
        _join_sources(
            compute_source_targets(sizes, weights, share, max_copies), squares
        )
        .withColumn(
            "whole_copies", zeroifnull(floor(try_divide("target", "source_size")))
        )
        .withColumn("missing", expr("target - whole_copies * source_size"))
        .withColumn("chance_per_word", zeroifnull(try_divide("missing", "squares")))
    )
    with Scratch(sizes.sparkSession, "mix") as scratch:
        sources = scratch.keep(sources)
        ends = _find_sample_cutoffs(_add_sampling_rank(sizes, sources, seed), scratch)
        return MixPlan(materialize(_join_sources(sources, ends), "mix"), seed)

"""Queries that run each corpus operator with its production parameters on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    isnull,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cartlake.llm.decontamination import find_contamination
from cartlake.llm.extraction import extract_main_text
from cartlake.llm.language_model import train_language_model
from cartlake.llm.lines import find_repeated_lines
from cartlake.llm.mixing import compute_document_sizes, plan_mix
from cartlake.llm.neighbours import build_index
from cartlake.llm.quality import QualityModel, train_quality_model
from cartlake.llm.secrets import PATTERN_KINDS, find_secrets
from cartlake.llm.simhash import find_near_duplicate_groups
from cartlake.llm.substrings import remove_repeated_passages
from cartlake.operators.sequences import Sequences, sum_before

QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on ``labels.quality``, holding out the fifth of the ids whose CRC-32 is divisible by 5."""
    return train_quality_model(
        docs, labels.where(~_in_fold(0, 5)).selectExpr("doc_id", "quality AS label")
    )


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    ranked = Sequences.by_range(sources, [], ["unnamed", "source"]).with_measures(
        place=sum_before(lit(1))
    )
    return ranked.rows.selectExpr("source", "place % 3 + 1 AS weight")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label at threshold 0.3, and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_quality_model(docs, read_table(spark, data_dir, "labels")).score(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) in a corpus-sized mix, capped at three copies each."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    allocated = plan_mix(sizes, assign_round_robin_weights(sizes)).allocate(sizes)
    return allocated.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus, and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = train_language_model(docs.where(~held_out))
    scores = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": lit(model.total).cast("long")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows, and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its component's smallest id (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarise the matching items."""
    hits = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return hits.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine similarity, of every embedding whose id is divisible by 50."""
    index = build_index(read_table(spark, data_dir, "embeddings"))
    return index.search(index.entries.where("vec_id % 50 = 0"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines within edit distance 2 of an earlier line, and report which were removed."""
    return find_repeated_lines(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document pattern match counts by kind, a digest of the matches, and all ``kind:start:end`` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )

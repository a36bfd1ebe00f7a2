"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and weight the sources.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other input tables.
It returns documents with the same columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cartlake.llm.decontamination import drop_contaminated
from cartlake.llm.lines import remove_repeated_lines
from cartlake.llm.mixing import compute_document_sizes, plan_mix
from cartlake.llm.queries import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    read_table,
    assign_round_robin_weights,
)
from cartlake.llm.simhash import drop_near_duplicates
from cartlake.session import build_session
from cartlake.storage.scratch import output_folder
from cartlake.storage.tables import Table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``labels`` and drop low-quality documents. Null text is scored as empty."""
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep(
        docs, QUALITY_THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line and recompute ``n_chars``. Emptied documents are kept."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item. Documents with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, returning zero to three rows per document. Documents with no words are dropped."""
    sizes = compute_document_sizes(docs)
    return plan_mix(sizes, assign_round_robin_weights(sizes)).apply(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet, and return the training mix.

    If ``output_dir`` is set, a rerun resumes after the last stage that was fully written there.
    """
    output_root = output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{output_root}/{name}")
        docs = (
            table.read() if table.exists() else table.create(stage(spark, docs, sf_dir))
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, then print each stage's document count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[*]'; leave out under spark-submit",
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run(spark, args.input, args.output)
    for name, _ in STAGES:
        table = Table(spark, f"{args.output}/{name}")
        print(f"{name}: {table.read().count()} documents in {table.snapshot_path()}")


if __name__ == "__main__":
    main()

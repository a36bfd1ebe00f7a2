"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = "row document spans size rank score copies target lines repeats hit stays first _words a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\f",
    "one",
    "Ünï cödé 😀 İstanbul\x00x",
    "  padded   words  ",
]


def prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text. With the default vocabulary size, repeated n-grams are unlikely."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame of IDs and texts, plus columns that collide with internal column names."""
    return with_clashing_columns(
        make_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` as a literal column whose value is its name."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))

"""Scratch space in the cluster's shared checkpoint folder, where data survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import is_local
from cartlake.storage.files import TemporaryFolder
from cartlake.storage.tables import compressed_writer


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


class Scratch:
    """A temporary folder for intermediate tables.

    It is deleted when the application exits or, if used as a context manager, when the block exits.
    Use a ``with`` block whenever the tables are not read afterwards, such as in a micro-batch or a loop.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = TemporaryFolder(
            spark, _shared_folder(spark), f"cartlake-{label}"
        )
        self.path = self._folder.path

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame, dense: bool = False) -> DataFrame:
        """Materialize ``df`` as a Parquet table, which truncates lineage and gives Spark accurate size statistics.

        If ``dense`` is set, use the same compression as permanent tables.
        """
        path = f"{self.path}/{uuid4().hex}"
        (compressed_writer(df) if dense else df.write).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a scratch table that is kept until the application exits."""
    return Scratch(df.sparkSession, label).keep(df)


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the folder for a job's tables: ``output_dir`` if given, otherwise scratch space for a one-off run."""
    return str(output_dir) if output_dir else Scratch(spark, "tables").path

"""Ingestion of manually uploaded files into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from cartlake.datasets import RECORD_NO, SOURCE_FILE, UNDECLARED, Dataset
from cartlake.layers.bronze import with_ingestion_time
from cartlake.sources.inbox import upload_records
from cartlake.storage.tables import Table


class UploadLoad:
    """Loads a dataset's uploads into a bronze table, using its source file column to skip already loaded files."""

    def __init__(self, spark: SparkSession, root: str, dataset: Dataset):
        self.dataset = dataset
        self.bronze = Table(spark, f"{root}/bronze/uploaded_{dataset.name}")

    def load(self, uploads_df: DataFrame) -> DataFrame:
        """Append records from files that have not been loaded yet and return the full table."""
        if self.bronze.exists():
            loaded_files_df = (
                self.bronze.read()
                .select(col(SOURCE_FILE).alias("file_name"))
                .distinct()
            )
            uploads_df = uploads_df.join(loaded_files_df, "file_name", "left_anti")
        self.bronze.append(
            with_ingestion_time(upload_records(uploads_df, self.dataset))
        )
        return self.bronze.read()

    def undeclared_fields(self) -> DataFrame:
        """Return one row per loaded record and source column that is not in the dataset's schema."""
        order_id = (
            col("order_id")
            if "order_id" in self.dataset.columns
            else col(UNDECLARED)["order_id"]
        )
        return (
            self.bronze.read()
            .select("*", explode(UNDECLARED))
            .select(
                lit(self.dataset.name).alias("dataset"),
                col(SOURCE_FILE).alias("file_name"),
                col(RECORD_NO).alias("record_no"),
                col("key").alias("column_name"),
                order_id.alias("order_id"),
                col("value").alias("column_value"),
            )
        )

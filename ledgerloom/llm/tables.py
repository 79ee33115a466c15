"""Reading the corpus tables and storing intermediate ones on the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_work_folder, writing

PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the folder that all executors share and return it read back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost.  What was shuffled for the table is removed as soon as it is
    written; partitions keep the size that the session asks for.
    """
    path = new_work_folder(df.sparkSession, purpose)
    with writing(df.sparkSession, **{PARTITION_BYTES: df.sparkSession.conf.get(PARTITION_BYTES)}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

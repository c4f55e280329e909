"""Dataset readers. A dataset is a directory with one entry per table, named `<table>.parquet`.

Each entry is a plain Parquet file or directory, or a table managed by this library, such as a tweet store.
"""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.schemas import DATASET_TABLES
from fanpulse.sources.table import Table


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    table = Table(spark, table_path(data_dir, name), DATASET_TABLES[name])
    return (
        table.read()
        if table.exists()
        else spark.read.schema(table.schema).parquet(table.path)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a dataset."""
    return [read_table(spark, data_dir, name) for name in names]


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's stored tweets."""
    return read_table(spark, data_dir, "stored_tweets")

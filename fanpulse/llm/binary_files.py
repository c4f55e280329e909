"""Read and write binary files on executors using Spark's built-in data sources.

Spark's writer supports every file system configured on the cluster and commits the output of exactly one attempt
per task, so a lost executor leaves no missing or orphaned files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, substring, substring_index

from fanpulse.folders import Folder

FILE_TERMINATOR = b"\0"


def write_binary_files(files: DataFrame, path: str, suffix: str) -> None:
    """Write the `content` of each row, which must end in `FILE_TERMINATOR`, as a file in a new folder.

    The text writer passes bytes through unchanged and ends each row with a line separator, which supplies the
    terminator.
    """
    body = substring("content", 1, length("content") - 1).cast("string")
    files.select(body).write.option("maxRecordsPerFile", 1).text(
        path, "none", lineSep=FILE_TERMINATOR.decode()
    )
    folder = Folder(files.sparkSession, path)
    for name, size in folder.sizes("part-*.txt").items():
        # Spark's first task writes a file even if it has no rows; a leading underscore hides it from readers.
        folder.rename(name, name.removesuffix(".txt") + suffix if size else f"_{name}")


def read_binary_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read the `file` name and `content` of each file in a folder whose name matches a glob pattern."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select(substring_index("path", "/", -1).alias("file"), "content")

"""Receipt files as a DataFrame of (path, modified, size, content).

Two sources give the same columns: a table of files (one row per file, e.g. an
export kept in Parquet) and a folder read with Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.tables import read_table

FILE_COLUMNS = ["path", "modified", "size", "content"]

# Columns of Spark's binaryFile source (a file stream needs them stated).
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def files_table(spark: SparkSession, folder: str, name: str = "poslog_files") -> DataFrame:
    """Files kept as rows of a table with columns path, modified, size and content."""
    return read_table(spark, folder, name).select(*FILE_COLUMNS)


def drop_folder(spark: SparkSession, location: str, glob: str | None = None,
                recursive: bool = True) -> DataFrame:
    """Files of a folder (local, HDFS or object store) read with ``binaryFile``.

    ``modified`` is the file's modification time as a local timestamp.
    Note that ``binaryFile`` skips names starting with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(location)
    return df.select(
        F.col("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        F.col("length").alias("size"),
        F.col("content"),
    )


def file_md5(files: DataFrame) -> DataFrame:
    """MD5 of every file's raw bytes as 32 lower-case hex digits, with its name."""
    return files.select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.md5(F.coalesce(F.col("content"), F.lit(b"").cast("binary"))).alias("md5"),
    )


def drop_folder_stream(spark: SparkSession, location: str, glob: str | None = "*.xml",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a folder and its subfolders as a stream of (path, modified, size, content).

    Empty files and names that begin with ``_`` or ``.`` count as unfinished uploads.

    Each file is delivered once; the stream's checkpoint remembers which files
    were seen, so a restarted load picks up only files that arrived since.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(location).where(F.col("length") > 0)
    return df.select(
        F.col("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        F.col("length").alias("size"),
        F.col("content"),
    )

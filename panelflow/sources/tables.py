"""Reading stored tables by path, as a batch or as a stream."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _is_local(path: str) -> bool:
    return "://" not in path and not path.startswith("file:")


def table_path(folder: str, name: str) -> str:
    """The Parquet location of table ``name`` in ``folder``: ``name.parquet`` or ``name``."""
    base = f"{folder.rstrip('/')}/{name}"
    if _is_local(base) and not os.path.exists(f"{base}.parquet") and os.path.exists(base):
        return base
    return f"{base}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def _missing(error: AnalysisException) -> bool:
    """Whether nothing has been written at the path, as opposed to any other fault."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, nested: bool = False) -> DataFrame:
    """Read a Parquet table; with ``schema`` a missing table reads as empty.

    ``nested`` also finds files in subfolders, which are then no partitions.
    """
    reader = spark.read.option("recursiveFileLookup", str(nested).lower())
    try:
        return (reader if schema is None else reader.schema(schema)).parquet(path)
    except AnalysisException as error:
        if schema is None or not _missing(error):
            raise
        return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str, nested: bool = False) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        read_table(spark, path, nested=nested)
        return True
    except AnalysisException as error:
        if not _missing(error):
            raise
        return False


def stream_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of the files appended to it.

    A table kept as a single file is streamed from its folder, filtered to that file.
    The schema is taken from the table when not given.  Files in subfolders are found too.
    """
    if schema is None:
        schema = spark.read.options(mergeSchema="true", recursiveFileLookup="true").parquet(path).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_local(path) and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)

"""Writing Parquet tables, and registering them in the session catalog.

Data belongs to its path.  The catalog only names it: registering a table reads what is there,
and a finished table takes another's place by a change of its catalog entry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``, creating it if absent."""
    df.write.mode("append").parquet(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create ``namespace`` if absent, keeping its own folder at ``location``."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(namespace)} LOCATION '{location}'")


def _ensure_namespace_of(spark: SparkSession, name: str, path: str) -> None:
    if "." in name:
        namespace = name.rsplit(".", 1)[0]
        parent = path.rstrip("/").rsplit("/", 1)[0]
        ensure_namespace(spark, namespace, f"{parent}/_{namespace.replace('.', '_')}.db")


def table_location(spark: SparkSession, name: str) -> str:
    """Where the data of table ``name`` lies."""
    described = spark.sql(f"DESCRIBE EXTENDED {_quote(name)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def register_table(spark: SparkSession, name: str, path: str, nested: bool = False) -> None:
    """Make ``name`` (``schema.table``) refer to the Parquet data at ``path``, with all its columns.

    The namespace is created if absent, its folder beside the table's.  The catalog never writes
    to the data.  An existing entry is pointed at ``path`` in one step, so readers see either the
    old table or the new one, and gains the columns that the data has and it lacks; it keeps
    its others, which read as NULL.  ``nested`` data has files in subfolders that are no partitions.
    """
    if not spark.catalog.tableExists(name):
        _ensure_namespace_of(spark, name, path)
        # Partitions are found in the folder itself: entries in the catalog would outlive a move.
        setting = "spark.sql.hive.manageFilesourcePartitions"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "false")
        try:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING parquet "
                      f"OPTIONS (recursiveFileLookup '{str(nested).lower()}') LOCATION '{path}'")
        finally:
            spark.conf.set(setting, before)
    elif table_location(spark, name).removeprefix("file:") != path.rstrip("/").removeprefix("file:"):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
    stored = spark.read.options(mergeSchema="true", recursiveFileLookup=str(nested).lower()).parquet(path).schema
    held = {c.lower() for c in spark.table(name).columns}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in stored if f.name.lower() not in held]
    if new:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({', '.join(new)})")
    spark.sql(f"REFRESH TABLE {_quote(name)}")


def ensure_typed_table(spark: SparkSession, name: str, ddl: str, path: str) -> None:
    """Create table ``name`` with columns ``ddl`` over ``path`` if the catalog lacks it.

    An existing entry, and any data already at ``path``, are left as they are.
    """
    _ensure_namespace_of(spark, name, path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({ddl}) USING parquet LOCATION '{path}'")

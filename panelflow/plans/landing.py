"""Reports over the landing folder's lines: inventory, fields and duplicate files.

They take lines as ``(file_path, line_no, line)`` rows, as read from a landing folder
with :func:`panelflow.sources.landing.read_lines` or kept in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions.json_text import json_object_map
from panelflow.sources.landing import discover_fields
from panelflow.sources.tables import read_input


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder's lines, as kept in ``folder``'s landed-lines table."""
    return read_input(spark, folder, "landed_lines")


def inventory(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, bytes, corrupt lines, fetch ids and fetch-time range."""
    m = json_object_map("line")
    parsed = lines.select("file_path", "line", m.alias("_m"))
    batch = F.try_element_at(F.col("_m"), F.lit("_batch_id"))
    stamp = F.try_element_at(F.col("_m"), F.lit("_ingestion_timestamp"))
    return parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("byte_count"),
        F.count(F.when(F.col("_m").isNull(), 1)).alias("corrupt_lines"),
        F.array_sort(F.collect_set(batch)).alias("batch_ids"),
        F.min(stamp).alias("min_fetched"),
        F.max(stamp).alias("max_fetched"),
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Groups of files with identical content: same lines at the same line numbers.

    Files are grouped by line count and two independent sums of per-line 64-bit hashes,
    which combine on the map side without collecting any file.  Each candidate is then
    compared line by line with its group's first file, so a hash collision can never
    report files that differ; only the lines of candidate files take part in that join.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast("decimal(38,0)")
    prints = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"), F.sum(h1).alias("h1"),
                                            F.sum(h2).alias("h2"))
    groups = prints.groupBy("line_count", "h1", "h2").agg(F.min("file_path").alias("rep"),
                                                          F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    members = prints.join(groups, ["line_count", "h1", "h2"]).select("file_path", "rep", "line_count")
    mine = lines.join(members, "file_path")
    reps = groups.select(F.col("rep").alias("file_path"))
    theirs = lines.join(reps, "file_path", "left_semi").select(
        F.col("file_path").alias("rep"), "line_no", F.col("line").alias("rep_line"))
    checked = mine.join(theirs, ["rep", "line_no"], "left").groupBy("file_path", "rep", "line_count").agg(
        F.count(F.when(~F.col("line").eqNullSafe(F.col("rep_line")), 1)).alias("_diff"))
    same = checked.filter(F.col("_diff") == 0)
    return same.groupBy("rep", "line_count").agg(F.array_sort(F.collect_list("file_path")).alias("files")) \
        .filter(F.size("files") > 1).select("files", "line_count")


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The landed files with size, line counts and fetch stamps."""
    return inventory(landed_lines(spark, folder))


def landing_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level field of the landed records, with where it occurs."""
    return discover_fields(landed_lines(spark, folder))


def duplicate_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose content repeats another file's."""
    return duplicate_files(landed_lines(spark, folder))


# Reference SQL (DuckDB) for the landing reports.

LANDING_INVENTORY_SQL = """
WITH l AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', FALSE) AS ok
  FROM landed_lines
)
SELECT file_path, count(*) AS line_count, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS byte_count,
       count(*) FILTER (WHERE NOT ok) AS corrupt_lines,
       coalesce(list_sort(array_agg(DISTINCT json_extract_string(CASE WHEN ok THEN line END, '$._batch_id'))
                FILTER (WHERE ok AND json_extract_string(CASE WHEN ok THEN line END, '$._batch_id') IS NOT NULL)),
                []) AS batch_ids,
       min(json_extract_string(CASE WHEN ok THEN line END, '$._ingestion_timestamp')) AS min_fetched,
       max(json_extract_string(CASE WHEN ok THEN line END, '$._ingestion_timestamp')) AS max_fetched
FROM l GROUP BY file_path
"""

LANDING_SCHEMA_DISCOVERY_SQL = """
WITH l AS (
  SELECT file_path, line FROM (SELECT file_path, CASE WHEN json_valid(line) THEN line END AS line FROM landed_lines)
  WHERE json_type(line) = 'OBJECT'
), f AS (
  SELECT file_path, line, unnest(json_keys(line)) AS field FROM l
)
SELECT field, count(*) AS line_count,
       count(*) FILTER (WHERE json_type(line, '$."' || field || '"') <> 'NULL') AS non_null_lines,
       count(DISTINCT file_path) AS file_count, min(file_path) AS first_file
FROM f GROUP BY field
"""

DUPLICATE_LANDING_FILES_SQL = """
WITH content AS (
  SELECT file_path, count(*) AS line_count, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM landed_lines GROUP BY file_path
)
SELECT list_sort(list(file_path)) AS files, line_count
FROM content GROUP BY body, line_count HAVING count(*) > 1
"""

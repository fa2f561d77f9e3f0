"""Intermediate tables in the shared folder, so that a lost executor costs no earlier stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelflow.session import run_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` under the checkpoint folder and read it back, without its lineage."""
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, or with underscores before it the first that no column of ``frame`` has."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

"""Small hand-made feed batches for edge-case tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession



UTC = dt.timezone.utc
BRONZE_FIELDS = ("country", "countryiso3code", "date", "decimal", "indicator", "note", "obs_status", "unit",
                 "value", "_batch_id", "_indicator", "_ingestion_timestamp", "_source", "_corrupt_record")
BRONZE_DDL = ", ".join(f"{f} string" for f in BRONZE_FIELDS) + ", ingestion_timestamp timestamp, source string"

NAMES = {"AA": ("Alpha", "AAA"), "BB": ("Beta", "BBB"), "CC": ("Gamma", "CCC"), "DD": ("Delta", "DDD")}

# (batch, fetched, country id as sent, date, value)
BATCHES = {
    "A": ("2024-01-01", [("AA", "2019", 90), ("AA", "2020", 125), ("AA", "2022", 250), (" BB ", "2019", 0),
                         ("BB", "2020", 125), ("BB", "2021", 7), ("CC", "2019", None), ("CC", "2020", 50),
                         ("DD", "2020", -20), ("DD", "2021", -10)]),
    "B": ("2024-02-01", [("AA", "2019", 100), ("BB", "2021", None)]),
    "C": ("2023-12-01", [("AA", "2019", 70)]),
}
LOAD_ORDER = ("A", "B", "C")

# Silver and gold after A and B, and after C as well under the version guard:
# country, year, value, rank in year, previous row's value, growth.
EXPECTED = [
    ("AA", 2019, 100.0, 1, None, None),
    ("AA", 2020, 125.0, 1, 100.0, 25.0),
    ("AA", 2022, 250.0, 1, 125.0, 100.0),
    ("BB", 2019, 0.0, 2, None, None),
    ("BB", 2020, 125.0, 1, 0.0, None),
    ("BB", 2021, None, 2, 125.0, None),
    ("CC", 2019, None, 3, None, None),
    ("CC", 2020, 50.0, 3, None, None),
    ("DD", 2020, -20.0, 4, None, None),
    ("DD", 2021, -10.0, 1, -20.0, -50.0),
]


def record(batch: str, cid: str, date: str | None, value, fetched: str, extra: dict | None = None) -> dict:
    name, iso3 = NAMES[cid.strip()]
    rec = {
        "country": {"id": cid, "value": name}, "countryiso3code": iso3, "date": date,
        "decimal": "0", "indicator": {"id": "I1", "value": "Output"}, "obs_status": "", "unit": "",
        "value": value, "_batch_id": f"batch-{batch}", "_indicator": "I1",
        "_ingestion_timestamp": f"{fetched}T00:00:00+00:00", "_source": "test_api",
    }
    rec.update(extra or {})
    return rec


def lines(batch: str, extra: dict | None = None) -> list[str]:
    fetched, rows = BATCHES[batch]
    return [json.dumps(record(batch, c, d, v, fetched, extra)) for c, d, v in rows]


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def bronze_rows(batch: str, loaded: dt.datetime, extra: dict | None = None) -> list[tuple]:
    out = []
    for line in lines(batch, extra):
        rec = json.loads(line)
        out.append(tuple(_text(rec.get(f)) for f in BRONZE_FIELDS[:-1]) + (None, loaded, "test_feed"))
    return out


def bronze(spark: SparkSession, batches=LOAD_ORDER) -> DataFrame:
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    for i, b in enumerate(batches):
        rows += bronze_rows(b, base + dt.timedelta(hours=i))
    return spark.createDataFrame(rows, BRONZE_DDL)


def write_batches(spark: SparkSession, path: str, batches=LOAD_ORDER) -> None:
    """Each batch as its own Parquet file in ``path``, in load order."""
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    for i, b in enumerate(batches):
        spark.createDataFrame(bronze_rows(b, base + dt.timedelta(hours=i)), BRONZE_DDL) \
            .coalesce(1).write.mode("append").parquet(path)


def land(folder: str, batch: str, extra: dict | None = None) -> None:
    import os
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"feed_{batch}.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines(batch, extra)) + "\n")



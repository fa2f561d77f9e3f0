"""Structured Streaming jobs: landing to bronze, bronze to silver, and stream monitors.

Every stream runs with ``availableNow``: it processes what has arrived, then stops, and
the caller waits for it.  Progress lives in a checkpoint per stream, so a rerun reads
nothing twice; writes inside ``foreachBatch`` are idempotent per micro-batch, so a
micro-batch re-run after a failure changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def drain(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, then raise any error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

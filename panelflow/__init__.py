"""panelflow: a Spark-native pipeline for revised, paged indicator feeds.

Raw API pages are unpacked and landed as JSON Lines, loaded incrementally into an
append-only bronze table, merged by key into a current-state silver table with a
quarantine for bad rows, and summarised into gold reports that are rebuilt only
when silver has advanced.  Everything is expressed with DataFrames, Structured
Streaming and Parquet so that Catalyst plans the work and executors do it.
"""

__version__ = "0.1.0"

"""Run one job or report on a table folder.

    python -m panelflow plans.gold.gdp_by_country_year /data/feed --show 20
    python -m panelflow plans.feed.feed_end_to_end /data/feed --out /data/out/ranking

The job is named by its path below the package; its result is shown, or written as
Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from panelflow.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m panelflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function below the package, e.g. plans.gold.gdp_by_country_year")
    parser.add_argument("folder", help="folder holding the feed's tables as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, when not launched by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"panelflow.{module}"), name)
    spark = get_session(master=args.master)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

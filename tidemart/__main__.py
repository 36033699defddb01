"""Command line: run one query over a folder of raw tables, or the full refresh from CSV files.

    python -m tidemart query report_category_sales /data/delivery [--out /reports/category]
    python -m tidemart refresh /landing /lake/marketplace

``query`` prints the first rows (or writes Parquet with ``--out``); ``refresh`` expects one CSV
file or folder per raw table under the landing folder, named after the table.
"""

from __future__ import annotations

import argparse
import inspect

from tidemart import schemas
from tidemart.plans import analytics, cleaning, measures, pipeline, quality, reports, warehouse
from tidemart.session import local_session


def available_queries() -> dict:
    """Every job of the form (spark, folder of raw tables) -> DataFrame, by name."""
    found = {}
    for module in (cleaning, quality, measures, analytics, warehouse, reports, pipeline):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "source_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemart")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query over a folder of raw tables")
    q.add_argument("name", choices=sorted(available_queries()))
    q.add_argument("source_dir")
    q.add_argument("--out", help="write the result as Parquet here instead of printing it")
    r = sub.add_parser("refresh", help="load raw CSV files and run every stage")
    r.add_argument("landing_dir")
    r.add_argument("lake_root")
    args = parser.parse_args(argv)

    spark = local_session()
    if args.command == "query":
        df = available_queries()[args.name](spark, args.source_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    else:
        files = {spec.raw_name: f"{args.landing_dir.rstrip('/')}/{spec.raw_name}" for spec in schemas.ALL_TABLES}
        pipeline.full_refresh(spark, files, args.lake_root).show(truncate=False)


if __name__ == "__main__":
    main()

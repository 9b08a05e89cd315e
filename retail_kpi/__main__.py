"""Run one report or job over a data folder from the command line.

    python -m retail_kpi monthly_trend /data/retail
    python -m retail_kpi revenue_by_region /data/retail --out /reports/by_region --format json
"""

import argparse
import logging

from retail_kpi.plans import jobs, reports
from retail_kpi.session import get_session


def available() -> dict:
    """Report and job names with their functions of (spark, folder)."""
    names = {}
    for module in (reports, jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") \
                    and name != "fact_from_tables":
                names[name] = fn
    return names


def main(argv=None) -> None:
    runs = available()
    parser = argparse.ArgumentParser(prog="python -m retail_kpi", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(runs))
    parser.add_argument("folder", help="folder holding order_lines.parquet and the lookup tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("retail_kpi").setLevel(logging.INFO)  # shows what a load read, kept and dropped
    spark = get_session(f"retail_kpi {args.report}", master=args.master)
    result = runs[args.report](spark, args.folder)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        if args.format == "json":
            writer = writer.option("ignoreNullFields", False)
        getattr(writer, args.format)(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()

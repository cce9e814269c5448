"""Command line: ``python -m hosiery <command> ...``.

result-table  replay all topics of a data folder into the result table
persist-sales replay the sale topic into the sale table and its quarantine
report NAME   run one report and write it as Parquet
list          print the report names
"""

from __future__ import annotations

import argparse

from hosiery.plans import catalog, ingest, results
from hosiery.plans.inputs import sale_messages
from hosiery.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hosiery")
    sub = parser.add_subparsers(dest="command", required=True)
    rt = sub.add_parser("result-table")
    rt.add_argument("--data", required=True)
    rt.add_argument("--output", required=True)
    rt.add_argument("--window-seconds", type=int, default=3600)
    ps = sub.add_parser("persist-sales")
    ps.add_argument("--data", required=True)
    ps.add_argument("--output", required=True)
    rp = sub.add_parser("report")
    rp.add_argument("name")
    rp.add_argument("--data", required=True)
    rp.add_argument("--output", required=True)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(catalog.reports()):
            print(name)
        return
    spark = build_session()
    if args.command == "result-table":
        results.result_table_job(spark, args.data, args.output, args.window_seconds)
    elif args.command == "persist-sales":
        ingest.persist_sales_job(spark, sale_messages(spark, args.data),
                                 f"{args.output}/sale", f"{args.output}/quarantine")
    else:
        catalog.reports()[args.name](spark, args.data).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

"""Command line: ``python -m basketlake <command> <folder> [options]``.

Commands
--------
refresh FOLDER    rebuild silver, gold and marts from FOLDER's raw tables, run the
                  quality rules, print what was written; exit 1 if any rule fails.
                  With --from-files, the raw tables come from FOLDER's landed lines.
query NAME FOLDER print the rows of one job (``<name>_job`` of the basket, metric or
                  landing jobs), e.g. ``query top_aisles /data/lake``.

Tables are written under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketlake")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="full refresh from raw tables to checked marts")
    r.add_argument("folder")
    r.add_argument("--run-id", default=None, help="resume the run with this id")
    r.add_argument("--from-files", action="store_true", help="start from the landed lines")
    q = sub.add_parser("query", help="show the rows of one job")
    q.add_argument("name")
    q.add_argument("folder")
    q.add_argument("--limit", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("basketlake").getOrCreate()
    if args.command == "refresh":
        from basketlake.plans.refresh import full_refresh, refresh_from_files
        refresh = refresh_from_files if args.from_files else full_refresh
        rows = refresh(spark, args.folder, run_id=args.run_id).collect()
        for row in rows:
            print(f"{row.layer:7} {row.table_name:28} {row.rows}")
        failed = next(r.rows for r in rows if r.table_name == "failed_rules")
        return 1 if failed else 0
    from basketlake.plans import basket_jobs, history_jobs, landing_jobs, metric_jobs
    for module in (basket_jobs, history_jobs, metric_jobs, landing_jobs):
        job = getattr(module, f"{args.name}_job", None)
        if job is not None:
            job(spark, args.folder).show(args.limit, truncate=False)
            return 0
    print(f"unknown job {args.name!r}", file=sys.stderr)
    return 2


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run a named query or a whole job over a folder of tables.

    python -m basketry query rfm_segments --data /data/retail [--show 20]
    python -m basketry build-marts --data /data/retail --out s3a://bucket/marts
    python -m basketry load-staging --data /data/retail --out s3a://bucket/staging
    python -m basketry train-churn --data /data/retail --out s3a://bucket/churn
    python -m basketry load-csv --data /data/exports --out s3a://bucket/staging
    python -m basketry refresh --data /data/retail --out s3a://bucket/dashboard
    python -m basketry export --marts s3a://bucket/marts --out s3a://bucket/exports

Jobs publish versioned tables under --out (see sources.tables.TableStore); `export` writes
one CSV folder per table there, in place of earlier exports.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from basketry.session import local_session

    return local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query and print its rows")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--show", type=int, default=20)
    for name in ("build-marts", "load-staging", "load-csv", "refresh", "train-churn"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
    e = sub.add_parser("export")
    e.add_argument("--marts", required=True)
    e.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    from basketry.operators.churn import churn_features
    from basketry.plans import jobs, queries
    from basketry.sources.tables import Releases, TableStore, read_table

    spark = _session()
    if args.command == "query":
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown query {args.name!r}")
        fn(spark, args.data).show(args.show, truncate=False)
    elif args.command == "build-marts":
        jobs.build_marts(read_table(spark, args.data, "invoice_lines"), TableStore(spark, args.out)).show()
    elif args.command == "load-staging":
        raw = read_table(spark, args.data, "invoice_lines_raw")
        sheets = read_table(spark, args.data, "sheet_rows")
        print(jobs.load_staging(raw, sheets, TableStore(spark, args.out)).count(), "lines staged")
    elif args.command == "load-csv":
        jobs.load_csv_exports(args.data, TableStore(spark, args.out))
    elif args.command == "refresh":
        jobs.refresh_dashboard(read_table(spark, args.data, "invoice_lines_raw"), Releases(spark, args.out)).show()
    elif args.command == "train-churn":
        store = TableStore(spark, args.out)
        features = store.replace(churn_features(queries.rfm_segments(spark, args.data)), "churn_features")
        run = jobs.train_and_score_churn(features, store)
        print("model saved at", run.model_path)
        store.read("churn_classification_report").show()
    elif args.command == "export":
        jobs.export_dashboard_tables(TableStore(spark, args.marts), args.out).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())

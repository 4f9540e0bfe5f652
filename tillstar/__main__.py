"""Command line: run the pipelines from a shell or ``spark-submit``.

    python -m tillstar etl --sources /data/retail --target /lake/warehouse --batch-id 7
    python -m tillstar export --target /lake/warehouse --table /lake/analytics/transactions --new-only
    python -m tillstar feed --sources /data/retail --table /lake/analytics/transactions --rejects /lake/rejects
    python -m tillstar stats-ingest --csv /landing/cases.csv --collection /lake/stats_docs
    python -m tillstar stats-publish --collection /lake/stats_docs --table /lake/analytics/statistics
    python -m tillstar check --sources /data/retail

Under ``spark-submit`` the session comes from the submit settings; otherwise a
local session is started.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from .plans import checks, export, stats
from .plans import warehouse as wh
from .session import RECOMMENDED_CONF
from .sources.tables import read_table, retail_sources


def session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    spark = SparkSession.builder.appName("tillstar").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tillstar")
    sub = p.add_subparsers(dest="job", required=True)
    etl = sub.add_parser("etl", help="stage new purchases and load them into the star schema")
    etl.add_argument("--sources", required=True)
    etl.add_argument("--target", required=True)
    etl.add_argument("--batch-id", type=int, required=True)
    etl.add_argument("--load-time", default=None, help="yyyy-MM-dd HH:mm:ss (default: now)")
    etl.add_argument("--check-contracts", action="store_true", help="fail before writing on any violation")
    ex = sub.add_parser("export", help="copy staging to the transactions analytics table as JSON rows")
    ex.add_argument("--target", required=True)
    ex.add_argument("--table", required=True)
    ex.add_argument("--rejects", default=None)
    ex.add_argument("--new-only", action="store_true",
                    help="append only rows staged since the last such export; the table then keeps staging ids")
    feed = sub.add_parser("feed", help="decode the received JSON feed into the analytics table")
    feed.add_argument("--sources", required=True)
    feed.add_argument("--table", required=True)
    feed.add_argument("--rejects", required=True)
    ingest = sub.add_parser("stats-ingest", help="append case-count CSV lines to the statistics collection")
    ingest.add_argument("--csv", required=True)
    ingest.add_argument("--collection", required=True)
    publish = sub.add_parser("stats-publish", help="replace the statistics table with the collection")
    publish.add_argument("--collection", required=True)
    publish.add_argument("--table", required=True)
    check = sub.add_parser("check", help="count contract violations of the operational tables")
    check.add_argument("--sources", required=True)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or session()
    if args.job == "etl":
        when = args.load_time or dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
        tables = checks.operational_tables(spark, args.sources) if args.check_contracts else None
        fact = wh.run_transaction_etl(retail_sources(spark, args.sources), args.target, args.batch_id, when,
                                      contract_tables=tables)
        print(f"batch {args.batch_id}: {fact.count()} fact rows")
    elif args.job == "export":
        staging = wh.read_table_current(spark, args.target, wh.STAGING_TABLE)
        if args.new_only:
            print(f"appended {export.export_new_rows(staging, args.table, args.rejects)} new rows")
        else:
            _, rejected = export.run_staging_export(export.staging_scan(staging), args.table, rejects=args.rejects)
            print(f"rejected {rejected.count()} rows")
    elif args.job == "feed":
        accepted, rejected = export.load_export_feed(read_table(spark, args.sources, "export_feed"), args.table,
                                                     args.rejects)
        print(f"accepted {accepted.count()}, rejected {rejected.count()}")
    elif args.job == "stats-ingest":
        docs = stats.run_stats_ingest(spark, args.csv, args.collection)
        print(f"appended {docs.count()} documents")
    elif args.job == "stats-publish":
        table = stats.run_stats_publish(spark, args.collection, args.table)
        print(f"published {table.count()} rows")
    elif args.job == "check":
        counts = checks.violation_counts(checks.operational_tables(spark, args.sources))
        bad = 0
        for row in counts.orderBy("table_name", "rule").collect():
            print(f"{row['table_name']:14} {row['rule']:12} {row['violations']}")
            bad += row["violations"]
        return 1 if bad else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command-line entry point for the composite jobs, for ``spark-submit`` or ``python -m``.

Examples::

    spark-submit --py-files lakehour.zip lakehour/__main__.py raw-to-silver \\
        --root s3a://datalake --year 2026 --month 3 --day 14 --hour 7
    python -m lakehour refresh --root s3a://datalake

Object-store endpoints and credentials are Spark settings (``spark.hadoop.fs.s3a.*``) passed to
``spark-submit``; nothing here sets them.
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from lakehour.plans import corrections
from lakehour.plans import silver as silver_plans
from lakehour.plans import vault as vault_plans
from lakehour.plans.lakehouse import refresh_lakehouse
from lakehour.plans.layout import LakeLayout
from lakehour.plans.marts import name_frequency, users_by_country_gender
from lakehour.profile import SILVER_SCHEMA
from lakehour.sources.tables import scan_hours, scan_partitioned_table


def _load_time(text: str | None) -> datetime | None:
    if not text:
        return None
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="lakehour", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["raw-to-silver", "backfill", "backfill-by-hour",
                                        "rebuild", "compact", "load-vault", "mart", "refresh",
                                        "pending", "names", "load-late", "replay-quarantine",
                                        "repair-vault", "erase"])
    parser.add_argument("--root", required=True, help="lake root URI")
    parser.add_argument("--load-time", help="ISO-8601 load time; default: now, UTC")
    parser.add_argument("--quarantine", action="store_true",
                        help="also replace the quarantine of the hours processed")
    parser.add_argument("--country", default="Ukraine", help="country whose names are counted")
    parser.add_argument("--top", type=int, default=20, help="names to print")
    parser.add_argument("--uuid", action="append", default=[], help="user to erase; may be repeated")
    parser.add_argument("--hours", type=int, nargs="+", metavar="yyyyMMddHH",
                        help="load the vault from these silver hours only")
    for part in ("year", "month", "day", "hour"):
        parser.add_argument(f"--{part}", type=int)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lakehour-{args.job}").getOrCreate()
    layout = LakeLayout(args.root)
    lt = _load_time(args.load_time)
    report: dict = {"job": args.job}
    if args.job == "raw-to-silver":
        hour = [args.year, args.month, args.day, args.hour]
        if None in hour:
            parser.error("raw-to-silver needs --year, --month, --day and --hour")
        load = silver_plans.raw_to_silver(spark, layout, *hour, lt, args.quarantine)
        report.update(hours=load.hours, rows_written=load.rows_written)
    elif args.job == "backfill":
        load = silver_plans.backfill_silver(spark, layout, lt, args.quarantine)
        report.update(hours=load.hours, rows_written=load.rows_written)
    elif args.job == "backfill-by-hour":
        report.update(hours=silver_plans.backfill_silver_by_hour(spark, layout, lt))
    elif args.job == "rebuild":
        load = silver_plans.rebuild_silver(spark, layout, lt, args.quarantine)
        report.update(rows_written=load.rows_written)
    elif args.job == "compact":
        report.update(hours=silver_plans.compact_silver(spark, layout.silver))
    elif args.job == "load-vault":
        silver = (scan_hours(spark, layout.silver, args.hours, SILVER_SCHEMA) if args.hours
                  else scan_partitioned_table(spark, layout.silver, SILVER_SCHEMA))
        loads = vault_plans.load_vault(spark, silver, layout.hub, layout.satellite, lt)
        report.update(targets=[vars(t) for t in loads])
    elif args.job == "mart":
        silver = scan_partitioned_table(spark, layout.silver, SILVER_SCHEMA)
        report.update(rows=users_by_country_gender(spark, silver, layout.mart).count())
    elif args.job == "pending":
        report.update(hours=silver_plans.pending_hours(spark, layout))
    elif args.job == "names":
        silver = scan_partitioned_table(spark, layout.silver, SILVER_SCHEMA)
        top = name_frequency(silver, args.country).limit(args.top)
        report.update(names=[tuple(r) for r in top.collect()])
    elif args.job == "load-late":
        report.update(rows_written=corrections.load_late_messages(spark, layout, lt))
    elif args.job == "replay-quarantine":
        report.update(rows_replaced=corrections.replay_quarantine(spark, layout, lt))
    elif args.job == "repair-vault":
        corrections.repair_vault(spark, layout.hub, layout.satellite)
    elif args.job == "erase":
        if not any(u.strip() for u in args.uuid):
            parser.error("erase needs --uuid")
        erased = corrections.erase_users(spark, layout, args.uuid)
        report.update(targets=[r.asDict() for r in erased.collect()])
    else:
        report.update(mart_rows=refresh_lakehouse(spark, layout, lt).count())
    print(json.dumps(report, default=str))
    return report


if __name__ == "__main__":
    main()

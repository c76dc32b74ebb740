"""Command line: ``python -m airtrace COMMAND ...``.

``hourly-snapshots RAW OUTPUT`` builds the hourly county snapshots from raw
readings and writes one headered CSV folder per hour under OUTPUT. RAW is a
Parquet table of raw readings, or with ``--csv`` a folder holding the six
pollutant files (co.csv, no2.csv, ozone.csv, so2.csv, pm25.csv, pm10.csv).

``publish-next MANIFEST HOURS TABLE DATA LOG`` handles one delivery of the hourly
trigger: it publishes the manifest's next hour folder under HOURS as TABLE.

``send-digests STORE SUBSCRIBERS OUTBOX UNMATCHED`` writes one hour's messages.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from airtrace.catalog import SOURCE_FILES
from airtrace.functions.calendar import standing_calendar_dates
from airtrace.plans.batch import run_hourly_snapshots
from airtrace.plans.outputs import run_hour_digest
from airtrace.plans.replay import ReplayPublisher
from airtrace.session import build_session
from airtrace.sources.manifest import read_manifest


def hourly_snapshots(spark, args) -> str:
    if args.csv:
        raw, fmt = [f"{args.raw.rstrip('/')}/{name}" for name in SOURCE_FILES], "csv"
    else:
        raw, fmt = args.raw, "parquet"
    dates = standing_calendar_dates() if args.standing_calendar else None
    folders = run_hourly_snapshots(spark, raw, args.output, dates=dates, raw_format=fmt, overwrite=args.overwrite)
    return f"wrote {len(folders)} hour folders under {args.output}"


def publish_next(spark, args) -> str:
    publisher = ReplayPublisher(spark, read_manifest(spark, args.manifest), args.hours, args.table, args.data, args.log)
    publisher.on_delivery(args.message_id, datetime.now(timezone.utc))
    return f"handled delivery {publisher.published_count()}"


def send_digests(spark, args) -> str:
    hour = datetime.strptime(args.hour, "%Y-%m-%d-%H") if args.hour else None
    outbox = run_hour_digest(spark, args.store, args.subscribers, hour, args.sender, args.outbox, args.unmatched)
    return f"wrote {outbox.count()} messages under {args.outbox}"


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="airtrace")
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name, run, places, text):
        added = sub.add_parser(name, help=text)
        for place in places:
            added.add_argument(place)
        added.add_argument("--master", default=None, help="Spark master; default: the session's own")
        added.set_defaults(run=run)
        return added

    hourly = command("hourly-snapshots", hourly_snapshots, ("raw", "output"), "raw readings to one CSV folder per hour")
    hourly.add_argument("--csv", action="store_true", help="RAW is a folder of the six pollutant CSV files")
    hourly.add_argument("--standing-calendar", action="store_true",
                        help="only days 1 and 2 of each month of 2019, without 1 January")
    hourly.add_argument("--overwrite", action="store_true", help="replace hour folders that exist")

    publish = command("publish-next", publish_next, ("manifest", "hours", "table", "data", "log"),
                      "publish the manifest's next hour")
    publish.add_argument("--message-id", type=int, default=None, help="the trigger message's id, for the log")

    digest = command("send-digests", send_digests, ("store", "subscribers", "outbox", "unmatched"),
                     "write one hour's digest messages")
    digest.add_argument("--hour", default=None, help="yyyy-MM-dd-HH; default: the latest stored hour")
    digest.add_argument("--sender", required=True)

    args = parser.parse_args(argv)
    print(args.run(build_session(args.master), args))
    return 0


if __name__ == "__main__":
    sys.exit(main())

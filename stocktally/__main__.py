"""Command line: run the audit with spark-submit or ``python -m stocktally``.

    python -m stocktally nightly  --ledger DIR --output DIR [--as-of DATE] [--days-back N]
    python -m stocktally backfill --ledger DIR --output DIR --first DATE --last DATE [--skip-done]
    python -m stocktally snapshot --ledger DIR --output DIR [--as-of DATE]
    python -m stocktally history  --output DIR --first DATE --last DATE
    python -m stocktally group    --sources FILE --output DIR [--as-of DATE]

The ledger folder holds one ``<table>.parquet`` per ledger table. Instead of ``--ledger``, ``--source``
names a JSON file that describes a folder or database with its own names and types (see
``stocktally.sources.settings``); ``group`` audits a list of those, each under its label. Set
``spark.checkpoint.dir`` to a shared folder when running on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from stocktally.params import AuditParams


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _json(path: str):
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stocktally", description="Audit an inventory ledger with Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("nightly", "backfill", "snapshot", "history", "group"):
        cmd = sub.add_parser(name)
        if name == "group":
            cmd.add_argument("--sources", required=True, help="JSON file with a list of ledger sources, each with a label")
        elif name != "history":
            source = cmd.add_mutually_exclusive_group(required=True)
            source.add_argument("--ledger", help="folder of <table>.parquet ledger tables")
            source.add_argument("--source", help="JSON file that describes a ledger source")
        cmd.add_argument("--output", required=True, help="folder for the stored results")
        cmd.add_argument("--days-back", type=int, default=3)
        cmd.add_argument("--min-delivery-id", type=int, default=0)
        if name in ("nightly", "snapshot", "group"):
            cmd.add_argument("--as-of", type=_date, default=dt.date.today())
            if name != "group":
                cmd.add_argument("--db-label", default=None)
            cmd.add_argument("--force-notify", action="store_true")
        else:
            cmd.add_argument("--first", type=_date, required=True)
            cmd.add_argument("--last", type=_date, required=True)
        if name == "backfill":
            cmd.add_argument("--skip-done", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    from pyspark.sql import functions as F

    from stocktally.functions.folders import read_parts
    from stocktally.plans import history, ledgers, nightly, snapshot
    from stocktally.schema import FINDINGS_SCHEMA
    from stocktally.session import build_session
    from stocktally.sources.ledger import read_ledger
    from stocktally.sources.settings import audit_params, open_source

    spark = build_session()
    params = AuditParams(as_of=getattr(args, "as_of", None) or dt.date.today(), days_back=args.days_back,
                         min_delivery_id=args.min_delivery_id, db_label=getattr(args, "db_label", None),
                         force_notify=getattr(args, "force_notify", False))
    ledger = None
    if getattr(args, "source", None):
        settings = _json(args.source)
        ledger, params = open_source(spark, settings, f"{args.output}/quarantine"), audit_params(settings, params)
    elif getattr(args, "ledger", None):
        ledger = read_ledger(spark, args.ledger)
    if args.command == "nightly":
        stored = nightly.nightly_audit(ledger, params, f"{args.output}/findings",
                                       f"{args.output}/digest", f"{args.output}/report")
        digest = (spark.read.parquet(f"{args.output}/digest").where(F.col("as_of") == F.lit(params.as_of))
                  .select("subject", "finding_count", "should_notify", "truncated").first())
        print(json.dumps({"as_of": str(params.as_of), "findings": stored.count(),
                          "should_notify": digest.should_notify, "subject": digest.subject}))
    elif args.command == "backfill":
        stored = nightly.run_backfill(ledger, params, args.first, args.last,
                                      f"{args.output}/findings", skip_done=args.skip_done)
        print(json.dumps({"nights": (args.last - args.first).days + 1, "findings": stored.count()}))
    elif args.command == "snapshot":
        stats = snapshot.ingest_snapshot(ledger, args.output, params.as_of)
        print(json.dumps([r.asDict() for r in stats.collect()]))
    elif args.command == "history":
        nights = [night for night in nightly.stored_nights(spark, f"{args.output}/findings")
                  if args.first <= night <= args.last]
        runs = read_parts(spark, f"{args.output}/findings", "as_of", nights, FINDINGS_SCHEMA, "date")
        version = history.merge_runs(spark, f"{args.output}/history", runs, nights)
        print(json.dumps({"history_version": version}))
    elif args.command == "group":
        sources = _json(args.sources)
        runs = [ledgers.LedgerRun(open_source(spark, source, f"{args.output}/quarantine/{number}"), audit_params(source, params))
                for number, source in enumerate(sources)]
        ledgers.audit_ledgers(runs, args.output)
        digests = ledgers.read_digests(spark, args.output, [run.params.db_label for run in runs], params.as_of)
        print(json.dumps([row.asDict() for row in digests.select(
            "db_label", "subject", "finding_count", "should_notify").orderBy("db_label").collect()]))


if __name__ == "__main__":
    main()

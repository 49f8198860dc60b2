"""Command line: run one job over a folder of tables.

    python -m scorekeep list
    python -m scorekeep run action_plan /data/assessment --show 20
    python -m scorekeep run fleet_latest_snapshot /data/assessment --out /data/out/fleet --master local[8]

``--out`` writes the result as Parquet (replacing the folder); otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from scorekeep.plans import (
    audit,
    entity_tables,
    fleet,
    landing,
    remediation,
    remote,
    report,
    score_trends,
    scorecard,
    service_records,
    snapshot,
    snapshot_history,
)
from scorekeep.streaming import controls_triage, controls_upsert, latest_run, page_records

MODULES = (scorecard, snapshot, snapshot_history, report, fleet, remediation, score_trends, remote, service_records, entity_tables, audit,
           landing, controls_triage, controls_upsert, latest_run, page_records)


def jobs() -> dict:
    """Public functions of the job modules taking (spark, folder) and returning a DataFrame.

    Input readers (``read_*``, ``raw_*``) are left out.
    """
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith(("_", "read_", "raw_")) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="scorekeep", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet for each input table")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: the submit settings")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            print(f"{name:38s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from scorekeep.session import build_session
    spark = build_session(args.master)
    df = table[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())

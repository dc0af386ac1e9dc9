"""Command line: run a storepulse job over the tables under a root folder.

    python -m storepulse list
    python -m storepulse run daily_revenue /data/shop --show 20
    python -m storepulse run table_quality_audit /data/shop --write /data/out/audit
"""

from __future__ import annotations

import argparse
import inspect
import sys

from storepulse.plans import dashboards, ingestion, maintenance, quality, reports, streams

PLAN_MODULES = [reports, dashboards, quality, maintenance, ingestion, streams]


def jobs() -> dict[str, object]:
    """Every public job of the plan modules taking ``(spark, root, ...)``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m storepulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding one <table>.parquet per table")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--write", default=None, help="also write the result as Parquet here")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job: {args.job}", file=sys.stderr)
        return 2
    from storepulse.session import build_session

    spark = build_session(args.master)
    result = registry[args.job](spark, args.root)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run a loglens job from the command line.

    python -m loglens list
    python -m loglens run JOB TABLES_FOLDER OUTPUT_FOLDER [--format parquet|json|csv] [--show N]

``run`` builds a session with the loglens defaults (pass Spark settings with
spark-submit as usual), runs the job over the tables below TABLES_FOLDER and
writes its result to OUTPUT_FOLDER, replacing what is there.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["logs", "responses", "queries", "streams", "activity", "ci", "live", "recorded", "reports"]


def jobs() -> dict:
    """Every job of ``loglens.plans``: name -> function(spark, folder)."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"loglens.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens", description="Run loglens jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=0, help="also print this many result rows")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m loglens list'")
    from .session import build_session

    spark = build_session(f"loglens-{args.job}")
    result = registry[args.job](spark, args.tables)
    result.write.mode("overwrite").format(args.format).save(args.output)
    if args.show:
        spark.read.format(args.format).load(args.output).show(args.show, truncate=False)


if __name__ == "__main__":
    main()

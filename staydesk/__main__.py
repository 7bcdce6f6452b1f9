"""Run one job from the command line and write its result as Parquet.

    python -m staydesk stays.guest_stay_report /data/tables /data/out/guest_stay_report

The job is named as <module>.<function> under staydesk.plans; the output
folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from staydesk.session import builder

DESKS = ("bookings", "flows", "guests", "messages", "quality", "requests", "stays", "traffic", "visitors")


def resolve(name: str):
    module, _, func = name.partition(".")
    if module not in DESKS or not func:
        raise SystemExit(f"job must be <desk>.<function> with desk in {', '.join(DESKS)}")
    fn = getattr(importlib.import_module(f"staydesk.plans.{module}"), func, None)
    if fn is None or func.startswith("_"):
        raise SystemExit(f"no job {name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m staydesk", description=__doc__.splitlines()[0])
    p.add_argument("job", help="<desk>.<function>, for example stays.guest_stay_report")
    p.add_argument("tables", help="folder holding <table>.parquet")
    p.add_argument("out", help="output folder (created; must not exist)")
    p.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = p.parse_args(argv)
    fn = resolve(args.job)
    spark = builder(args.master).getOrCreate()
    fn(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

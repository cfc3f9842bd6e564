"""Run one job from the command line.

    python -m kirana JOB SOURCE [--out FOLDER] [--master URL] [--show N]

SOURCE is the folder holding the tables as ``<table>.parquet``.  Jobs that write put their products
under ``--out`` (default: a fresh run folder under ``spark.checkpoint.dir``).  Without ``--show`` the
job's result is written as Parquet to ``<out>/result``; with it, the first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kirana import streaming
from kirana.plans import accounts, catalogue, changes, feeds, integrity, jobs, orders, replay, sheet, stock
from kirana.session import build_session, new_run_dir

MODULES = (orders, catalogue, integrity, changes, sheet, feeds, jobs, replay, accounts, stock, streaming)


def available_jobs() -> dict:
    """Every public job taking (spark, source, ...) in the plan modules and the streaming package."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and params[:2] == ["spark", "source"] and not name.endswith("_job"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job, and print or write its result."""
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m kirana", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder for jobs that write, and for the result")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, help="print this many result rows instead of writing them")
    args = parser.parse_args(argv)

    spark = build_session(f"kirana-{args.job}", master=args.master)
    fn = known[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        out = args.out or new_run_dir(spark, args.job)
        result.write.mode("errorifexists").parquet(f"{out}/result")
        print(f"{args.job}: result written to {out}/result")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

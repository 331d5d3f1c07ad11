"""Run one job from the command line.

    python -m multimodel list
    python -m multimodel run JOB DATA_DIR [--out PATH] [--show N]

``DATA_DIR`` holds one ``<table>.parquet`` per input. The result is written as Parquet to
``--out`` when given, else its first rows are printed. Jobs that store tables put them under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from multimodel.plans import appstore, benefits, college, moviegraph, museum
from multimodel.session import build_session
from multimodel.streaming import ingest

MODULES = (appstore, benefits, college, moviegraph, museum, ingest)


def jobs() -> dict[str, object]:
    """Every public ``job(spark, data_dir, ...)`` of the plan and streaming modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m multimodel")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

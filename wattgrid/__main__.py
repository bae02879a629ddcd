"""Run one wattgrid job from the command line and write its result as Parquet.

    python -m wattgrid JOB DATA_DIR OUT_DIR [--master local[8]]
    python -m wattgrid --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wattgrid import jobs
from wattgrid.session import build_session


def available() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wattgrid", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available()))
        return 0
    if args.job not in available() or not args.data_dir or not args.out_dir:
        parser.error("give a job from --list, a data folder and an output folder")
    spark = build_session(f"wattgrid-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    result.write.parquet(args.out_dir)
    print(f"{args.job}: wrote {args.out_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run one job over a folder of feeds.

    python -m slicewise <job> <data_dir> [--out PATH] [--master URL] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as Parquet to a new
folder (the write fails rather than replace an existing one).
"""

from __future__ import annotations

import argparse
import sys

from slicewise.plans import ledgers, refresh, reports
from slicewise.session import build_session
from slicewise.streaming import jobs as streams


def job_names() -> list[str]:
    names = set()
    for module in (reports, ledgers, refresh, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not name.startswith("_") and _takes_data_dir(fn):
                names.add(name)
    return sorted(names)


def _takes_data_dir(fn) -> bool:
    """True for jobs: functions of (spark, data_dir) whose other parameters have defaults."""
    code = getattr(fn, "__code__", None)
    if code is None or code.co_varnames[:2] != ("spark", "data_dir"):
        return False
    return code.co_argcount - len(fn.__defaults__ or ()) == 2


def find_job(name: str):
    for module in (reports, ledgers, refresh, streams):
        fn = getattr(module, name, None)
        if fn is not None and _takes_data_dir(fn):
            return fn
    raise SystemExit(f"unknown job {name!r}; jobs: {', '.join(job_names())}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m slicewise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, e.g. runner_scorecard")
    parser.add_argument("data_dir", help="folder holding one Parquet file per feed")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = build_session(master=args.master, app_name=f"slicewise-{args.job}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

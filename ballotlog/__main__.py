"""Run a job from the command line.

    python -m ballotlog --list
    python -m ballotlog JOB ROOT OUT

runs one job over a folder of tables and saves its result as Parquet.

    python -m ballotlog rank LANDING TARGET [--unpacked] [--states SP RJ] [--rounds 2] [--dates 2024-10-27] [-k 10]

goes from delivered files to the zones with the longest average time per vote.
The consolidated log and the isolated events stay at TARGET, and a later run
loads only what is new or failed before.
"""

from __future__ import annotations

import argparse
import inspect

from ballotlog.plans import deliveries, jobs
from ballotlog.profile import ACCEPTED_DATES, STATES
from ballotlog.session import build_session


def available_jobs() -> dict:
    """Every public job function of :mod:`ballotlog.plans.jobs`."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def rank(args: argparse.Namespace) -> None:
    """Load the files below the landing folder, print the ranking, and say what could not be read."""
    spark = build_session()
    files = deliveries.list_files(spark, args.root)
    target = args.out.rstrip("/")
    deliveries.rank_zones_from_archives(spark, files, target, args.rounds, args.states, args.dates, args.k, args.unpacked).show(args.k, False)
    errors = deliveries.read_ingest_errors(spark, target)
    if not errors.isEmpty():
        print("Not readable, and to be tried again by the next run:")
        errors.show(100, False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ballotlog", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    choices = parser.add_argument_group("choices of rank")
    choices.add_argument("--unpacked", action="store_true", help="take unpacked logs in folders {round}_{state}, not archives")
    choices.add_argument("--states", nargs="+", default=STATES)
    choices.add_argument("--rounds", nargs="+", type=int, default=(2,))
    choices.add_argument("--dates", nargs="+", default=ACCEPTED_DATES)
    choices.add_argument("-k", type=int, default=10)
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        lines = [f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}" for name, fn in sorted(table.items())]
        print("\n".join(lines))
        return
    if args.job not in {"rank", *table} or not args.root or not args.out:
        parser.error("give a job name, the folder of tables and an output folder")
    if args.job == "rank":
        rank(args)
    else:
        table[args.job](build_session(), args.root).write.parquet(args.out)


if __name__ == "__main__":
    main()

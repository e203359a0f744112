"""Command-line runner for the batch reports and jobs.

    python -m tessera.cli list
    python -m tessera.cli run user_mean_rating --tables /data/tables --out /data/out/umr
    python -m tessera.cli run word_count_job --files /data/texts --output /data/out/wc

``run`` executes one report or job over the tables folder. Reports are written as Parquet
to ``--out`` (which must not exist); jobs that write their own files take ``--output``.
Without ``--out`` the first rows are shown instead.
"""

from __future__ import annotations

import argparse
import inspect

from tessera.plans import jobs, learn, reports
from tessera.session import build_session

_MODULES = (reports, jobs, learn)
_INPUT_HELPERS = {"rating_lines", "corpus_lines", "posts", "dictionaries", "track_phrases"}


def runnable() -> dict:
    """Name -> function for every report and job taking (spark, tables, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _INPUT_HELPERS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("--tables", help="folder holding the input tables")
    run.add_argument("--files", help="folder of text files to read instead, for jobs that can")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--output", help="output folder of a job that writes its own files")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    table = runnable()
    if args.command == "list":
        for name, fn in table.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.name not in table:
        parser.error(f"unknown report or job {args.name!r}; see 'list'")
    fn = table[args.name]
    takes = inspect.signature(fn).parameters
    if not args.tables and not (args.files and "files" in takes):
        parser.error(f"{args.name} needs --tables" + (" or --files" if "files" in takes else ""))
    spark = build_session(args.master)
    kwargs = {key: value for key, value in (("output", args.output), ("files", args.files)) if value and key in takes}
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

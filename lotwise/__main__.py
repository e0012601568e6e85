"""Command-line runner: ``python -m lotwise run JOB DATA_DIR OUT [options]``.

Runs one batch job over the tables in DATA_DIR and writes its result to OUT
as a new published version (see ``lotwise.sources.sinks``);
``python -m lotwise list`` prints the job names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from lotwise.plans import delivery, desk, intake, reports


def jobs() -> dict:
    out = {}
    for module in (reports, desk, intake, delivery):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name.removesuffix("_job")] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lotwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--as-of", type=dt.date.fromisoformat)
    run.add_argument("--now", type=dt.datetime.fromisoformat)
    run.add_argument("--format", default="parquet")
    run.add_argument("--master")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        print("\n".join(sorted(table)))
        return 0
    from lotwise.session import build_session
    from lotwise.sources.sinks import write_table

    fn = table[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.now and "now" in params:
        kwargs["now"] = args.now
    spark = build_session(app_name=f"lotwise-{args.job}", master=args.master)
    out_dir, name = args.out.rstrip("/").rsplit("/", 1) if "/" in args.out else (".", args.out)
    write_table(fn(spark, args.data_dir, **kwargs), out_dir, name, fmt=args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())

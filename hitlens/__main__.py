"""Command line: list the jobs, or run one over a folder of log tables.

    python -m hitlens list
    python -m hitlens run spike_attribution_report /data/traffic [--out /reports] [--show 20]
    python -m hitlens run hour_summary /data/traffic --set day=2025-03-08 --set hour=3

``--out`` writes the job's result as CSV into ``out/<job>``; report jobs also
write their extra reports there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.errors import AnalysisException

from hitlens.plans import (addresses, baselines, bots, content, counters, daily, devices, ingest, outliers, patterns,
                           quality, reports, revisions, spikes, traffic)

MODULES = (traffic, bots, addresses, devices, content, counters, spikes, baselines, revisions, outliers, patterns, quality,
           daily, reports, ingest)


def jobs() -> dict:
    """Every public ``(spark, folder)`` job of the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def job_parameters(fn, settings: list[str]) -> dict:
    """Keyword arguments of a job from ``name=value`` texts, with the types of its defaults."""
    known = {name: p.default for name, p in inspect.signature(fn).parameters.items()
             if name not in ("spark", "folder", "out_dir")}
    found = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"{fn.__name__} has no parameter {name!r}; it has {sorted(known) or 'none'}")
        kind = type(known[name])
        found[name] = kind(value) if kind in (int, float) else value
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="hitlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="a parameter of the job, such as day=2025-03-08 or hour=3")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m hitlens list'")
    try:
        parameters = job_parameters(table[args.job], args.set)
    except ValueError as e:
        parser.error(str(e))
    from hitlens.session import build_session
    from hitlens.sources.sinks import write_csv_report
    spark = build_session()
    fn = table[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    df = fn(spark, args.folder, **kwargs, **parameters)
    if args.out:
        try:
            print(write_csv_report(df, args.out, args.job))
        except AnalysisException as e:
            # Some jobs write their own result as a report of this name.
            if not kwargs or e.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            print(f"{args.out.rstrip('/')}/{args.job}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job over a folder of Parquet tables.

    python -m trendlens JOB FOLDER [--target PATH] [--out PATH] [--show N] [--master URL]

JOB is a job function name from ``trendlens.plans`` (for example
``top_rank1_terms`` or ``clean_trends``). With ``--out`` the result is written
as Parquet; otherwise the first rows are shown. Jobs that keep tables, state or
progress do so under ``--target``, and go on from there when run again.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from trendlens import plans
from trendlens.runtime import build_session


def available_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        if info.name == "common":
            continue
        module = importlib.import_module(f"trendlens.plans.{info.name}")
        for name, value in vars(module).items():
            if (inspect.isfunction(value) and not name.startswith("_")
                    and value.__module__ == module.__name__
                    and list(inspect.signature(value).parameters)[:2] == ["spark", "folder"]):
                jobs.setdefault(name, value)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trendlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--target", help="where the job keeps its own tables (default: a new folder each time)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job or missing folder; try 'list' ({len(jobs)} jobs)")
    job, options = jobs[args.job], {}
    if args.target:
        if "target" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} keeps no tables of its own")
        options = {"target": args.target}
    result = job(build_session(args.master), args.folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

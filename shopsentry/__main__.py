"""Run one job from the command line and store its result.

    python -m shopsentry JOB INPUT OUTPUT [--dt DAY] [--warehouse ROOT] [--database NAME]
    spark-submit --master yarn shopsentry/__main__.py JOB INPUT OUTPUT ...

``JOB`` is a function of :mod:`shopsentry.jobs`, and ``INPUT`` the folder of
tables, landed files or stored layer that it reads; the result DataFrame is
written to ``OUTPUT`` (overwriting it). With ``--warehouse`` the layers of
successive runs stay together under one root, and ``--database`` lists them as
tables. The session takes ``spark.checkpoint.dir`` from the submit
configuration; it must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timezone

from shopsentry import jobs
from shopsentry.plans.daily import Warehouse
from shopsentry.session import build_session

INPUTS = ("tables_dir", "landing_root", "layer_root")
OPTIONS = ("dt", "check_time", "warehouse", "served", "table", "database")


def _required(fn) -> set[str]:
    params = inspect.signature(fn).parameters.values()
    return {p.name for p in params if p.default is inspect.Parameter.empty} - {"spark"}


def job_names() -> list[str]:
    """Functions that return a table and need nothing but an input and options."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        needs = _required(fn)
        gives_table = inspect.signature(fn).return_annotation == "DataFrame"
        if gives_table and needs.intersection(INPUTS) and needs <= {*INPUTS, *OPTIONS}:
            names.append(name)
    return sorted(names)


def _time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopsentry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("input", help="folder of tables, landed files or a stored layer")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "noop"])
    parser.add_argument("--dt", help="day to run, for the daily jobs")
    parser.add_argument("--check-time", type=_time, help="time to stamp alerts with, UTC unless it names a zone")
    parser.add_argument("--warehouse", help="root of the layers that runs share")
    parser.add_argument("--database", help="catalog database that lists the layers and the raw log")
    args = parser.parse_args(argv)
    if args.database and not args.warehouse:
        parser.error("--database lists the layers of a --warehouse")

    fn = getattr(jobs, args.job)
    warehouse = Warehouse(args.warehouse.rstrip("/")) if args.warehouse else None
    given = dict.fromkeys(INPUTS, args.input) | {
        "dt": args.dt,
        "check_time": args.check_time,
        "warehouse": warehouse,
        "served": warehouse and warehouse.served,
        "database": args.database,
        "table": args.database and f"{args.database}.raw_log",
    }
    accepted = inspect.signature(fn).parameters
    given = {name: value for name, value in given.items() if value is not None and name in accepted}
    if missing := _required(fn) - set(given):
        options = {"warehouse": "--warehouse", "served": "--warehouse", "table": "--database", "database": "--database"}
        parser.error(f"{args.job} needs {' and '.join(sorted({options.get(m, m) for m in missing}))}")

    spark = build_session(app_name=f"shopsentry-{args.job}")
    fn(spark, **given).write.mode("overwrite").format(args.format).save(args.output)
    if args.database:
        warehouse.register(spark, args.database)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job over a folder of Parquet tables and write its result.

    python -m kharcha JOB ROOT OUTPUT [--param name=value ...] [--master local[8]]

JOB is a function of ``kharcha.plans.jobs`` or ``kharcha.plans.store_jobs``
(for example ``month_kpis`` or ``apply_daily_changes``); ROOT holds
``expenses.parquet``, ``users.parquet`` and the request tables; OUTPUT is a
new folder for the result as Parquet.  Parameters are passed as text and
read as integers, dates or timestamps where the job expects them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys

from kharcha.plans import jobs, store_jobs
from kharcha.session import build_session


def _job(name: str):
    for module in (jobs, store_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(default, text: str, annotation: str = ""):
    if default is None and "int" in str(annotation):
        return int(text)
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, dt.datetime):
        return dt.datetime.fromisoformat(text)
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(text)
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kharcha", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("output")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    fn = _job(args.job)
    parameters = inspect.signature(fn).parameters
    defaults = {k: p.default for k, p in parameters.items()}
    kwargs = {}
    for item in args.param:
        name, _, text = item.partition("=")
        if name not in defaults:
            raise SystemExit(f"{args.job} has no parameter {name!r}")
        kwargs[name] = _value(defaults[name], text, parameters[name].annotation)
    logging.basicConfig()
    logging.getLogger("kharcha").setLevel(logging.INFO)
    spark = build_session(master=args.master)
    fn(spark, args.root, **kwargs).write.parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])

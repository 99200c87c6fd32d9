"""Command line: ``python -m ratewise <job> --data DIR [--out DIR] [options]``.

Runs one job on the tables in ``--data`` and writes its result to ``--out`` (Parquet by
default, or CSV/JSON), or prints up to ``--show`` rows. ``load-rating-files`` takes a folder of CSV
files as ``--data``. ``serve-user`` prints the printable lines of one user's recommendations, from the
bundle in ``--data`` or from the training run in ``--run``, and can also write the JSON/CSV document.
Model parameters are set by name: ``--set params='{"rank": 16, "regParam": 0.1}'``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from dataclasses import replace

from ratewise.operators import sinks
from ratewise.operators.als import AlsParams
from ratewise.plans import (bundle_integrity, bundle_updates, discovery, evaluation, movies, ratings,
                            registry, reports, review_table, saved_runs, serving, text, training)
from ratewise.session import build_session

MODULES = [serving, evaluation, ratings, movies, registry, bundle_integrity, text, training,
           review_table, reports, discovery, saved_runs, bundle_updates]


def find_job(name: str):
    fn_name = name.replace("-", "_")
    for module in MODULES:
        fn = getattr(module, fn_name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def job_options(job, settings: list[str], k: int | None) -> dict:
    """``name=value`` settings as keyword arguments of ``job``; names it lacks are an error.

    Values are read as JSON where they are JSON, and as text otherwise.
    """
    options = {} if k is None else {"k": k}
    for setting in settings:
        name, _, value = setting.partition("=")
        try:
            options[name.replace("-", "_")] = json.loads(value)
        except ValueError:
            options[name.replace("-", "_")] = value
    known = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(options).difference(known)):
        raise SystemExit(f"{job.__name__} has no option {', '.join(unknown)}; it has: "
                         f"{', '.join(known) or 'none'}")
    if isinstance(options.get("params"), dict):
        try:
            options["params"] = replace(inspect.signature(job).parameters["params"].default, **options["params"])
        except TypeError as exc:
            raise SystemExit(f"{exc}; model parameters are {', '.join(AlsParams.__dataclass_fields__)}") from exc
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratewise", description=__doc__)
    parser.add_argument("job", help="job name, e.g. batch-score-all-users or serve-user")
    parser.add_argument("--data", help="folder with one Parquet dataset per table")
    parser.add_argument("--run", help="folder of a training run for serve-user to serve from")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "text"],
                        help="output format; text is for serve-user only")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--user", help="user id for serve-user (default: the user at index 0)")
    parser.add_argument("--k", type=int, help="length of recommendation lists")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="any other option of the job; may be repeated")
    args = parser.parse_args(argv)
    if not args.data and not (args.run and args.job == "serve-user"):
        parser.error("--data is required")
    if args.job != "serve-user":
        if args.format == "text":
            parser.error("--format text is for serve-user only")
        job = find_job(args.job)
        options = job_options(job, args.set, args.k)
    spark = build_session("ratewise-" + args.job)
    if args.job == "serve-user":
        k = 10 if args.k is None else args.k
        if args.run:
            user = args.user or serving.default_user(saved_runs.run_bundle(training.load_run(spark, args.run)))
            recs = saved_runs.serve_user(spark, args.run, user or "", k)
        else:
            bundle, reviews = serving._inputs(spark, args.data)
            user = args.user or serving.default_user(bundle)
            recs = serving.recommend_for_user(bundle, reviews, user or "", k)
        lines = [r["line"] for r in recs.orderBy("rank").collect()]
        print("\n".join(lines) if lines else f"no recommendations for user {user!r}")
        if args.out:
            fmt = args.format if args.format in ("csv", "text") else "json"
            serving.write_user_document(recs, user or "", k, args.out, fmt)
        return 0
    result = job(spark, args.data, **options)
    if args.out:
        path = sinks.write_version(result, args.out, args.format)
        print(f"written to {path}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

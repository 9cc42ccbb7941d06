"""Run one job from the command line.

    python -m cardrisk plans.views.vw_fraud_by_merchant /data/raw --show 20
    python -m cardrisk plans.evaluation.threshold_sweep /data/raw --out /data/out/sweep
    python -m cardrisk plans.dashboard.transactions_for_period /data/raw year=2024 month=3

The job is named by its module path below ``cardrisk``; ``key=value`` arguments
are passed as keyword parameters (numbers are converted, ``none`` is None).
"""

from __future__ import annotations

import argparse
import importlib

from cardrisk.session import build_session


def _value(text: str):
    if text.lower() == "none":
        return None
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def resolve(path: str):
    module_path, _, name = path.rpartition(".")
    module = importlib.import_module(f"cardrisk.{module_path}")
    job = getattr(module, name, None)
    if not callable(job):
        raise SystemExit(f"no job {name!r} in cardrisk.{module_path}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cardrisk", description="Run one cardrisk job.")
    parser.add_argument("job", help="module path of the job below cardrisk, e.g. plans.views.vw_fraud_by_merchant")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("params", nargs="*", help="key=value keyword parameters")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    parser.add_argument("--master", help="Spark master, when not set by the launcher")
    args = parser.parse_args(argv)

    params = {}
    for item in args.params:
        key, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"parameter {item!r} is not key=value")
        params[key] = _value(value)

    spark = build_session("cardrisk-cli", master=args.master)
    result = resolve(args.job)(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: run one audit job and write its result.

    spark-submit --py-files botrecon.zip botrecon/__main__.py reconcile_window --root s3://bucket/audit --out s3://bucket/out/evidence
    python -m botrecon audit_all_profiles --root /data/audit --period 2022-11 --out /data/out/summary --format csv

The session is taken from ``SparkSession.builder.getOrCreate()``, so cluster
settings come from ``spark-submit``; ``spark.checkpoint.dir`` names the shared
folder for stage tables.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from botrecon.jobs import approx, audit, checks, evidence, fields, modeling, reports

MODULES = [evidence, fields, checks, reports, approx, modeling, audit]


def available_jobs() -> dict:
    """Every public job function ``(spark, root, ...)`` of the job modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="botrecon", description="Run one audit job and write its result.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--root", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--period", help="audit period yyyy-MM")
    parser.add_argument("--profile", help="audit profile name")
    args = parser.parse_args(argv)
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in ("period", "profile") if getattr(args, k) and k in params}
    spark = SparkSession.builder.appName(f"botrecon-{args.job}").getOrCreate()
    result = fn(spark, args.root, **kwargs)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

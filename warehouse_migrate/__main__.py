"""Run one job from the command line and store its result.

    spark-submit -m warehouse_migrate migration_plan /shared/snapshot /shared/out/plan \
        --pattern '%sales%' --old-uri hdfs://old-nn:8020/ --new-uri hdfs://new-nn:8020/ \
        --old-name _v1 --new-name _v2

The result is written as Parquet to the output folder (which must not exist yet); jobs also
write their own reports and scripts below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from warehouse_migrate.plans import catalog_jobs, migration, report_jobs, streaming_jobs, warehouse_jobs
from warehouse_migrate.settings import MigrationSettings

MODULES = (catalog_jobs, migration, report_jobs, warehouse_jobs, streaming_jobs)


def jobs() -> dict[str, object]:
    """Every public job: functions of ``(spark, folder)`` (other parameters optional) that
    return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if len(params) < 2 or params[0].name != "spark" or sig.return_annotation != "DataFrame":
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="warehouse_migrate", description="Run one migration job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="snapshot and warehouse folder the job reads")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    defaults = MigrationSettings()
    parser.add_argument("--pattern", default=defaults.pattern)
    parser.add_argument("--old-uri", default=defaults.old_uri)
    parser.add_argument("--new-uri", default=defaults.new_uri)
    parser.add_argument("--old-name", default=defaults.old_name)
    parser.add_argument("--new-name", default=defaults.new_name)
    parser.add_argument("--case-insensitive", action="store_true")
    args = parser.parse_args(argv)

    settings = MigrationSettings(
        pattern=args.pattern,
        old_uri=args.old_uri,
        new_uri=args.new_uri,
        old_name=args.old_name,
        new_name=args.new_name,
        case_sensitive=not args.case_insensitive,
    )
    spark = SparkSession.builder.appName(f"warehouse_migrate {args.job}").getOrCreate()
    fn = available[args.job]
    if "settings" in inspect.signature(fn).parameters:
        result = fn(spark, args.folder, settings=settings)
    else:
        result = fn(spark, args.folder)
    result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()

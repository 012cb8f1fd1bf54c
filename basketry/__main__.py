"""Command line: run one job over a data folder and write its result.

    python -m basketry user_profile /data/shop /data/out/profiles
    python -m basketry top_words /data/shop /data/out/top --format csv --param k=50
    spark-submit --py-files basketry.zip basketry/__main__.py user_profile /data/shop /data/out/p

Parameters are passed as ``name=value`` and converted to the type of the job's
default value. The result replaces what the output folder held.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketry.plans import incremental, order_files, retail, streams, synthetic, text


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job that takes ``(spark, data_dir)``, by name."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in (retail, text, order_files, synthetic, streams, incremental):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "data_dir"], ["spark", "folder"], ["spark", "data_path"]):
                found[name] = fn
    return found


def _convert(fn: Callable[..., DataFrame], raw: Sequence[str]) -> dict[str, object]:
    defaults = inspect.signature(fn).parameters
    values: dict[str, object] = {}
    for item in raw:
        key, _, value = item.partition("=")
        if key not in defaults:
            raise SystemExit(f"unknown parameter {key!r}")
        default = defaults[key].default
        if isinstance(default, bool):
            values[key] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            values[key] = int(value)
        elif isinstance(default, float):
            values[key] = float(value)
        else:
            values[key] = value
    return values


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="basketry", description="Run one basketry job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding the input tables (or files)")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    args = parser.parse_args(argv)
    session = spark or SparkSession.builder.appName(f"basketry-{args.job}").getOrCreate()
    fn = registry[args.job]
    result = fn(session, args.data_dir, **_convert(fn, args.param))
    if args.format == "csv":
        from basketry.sources.csv import write_csv

        write_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

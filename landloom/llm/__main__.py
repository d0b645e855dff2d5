"""The command line of the corpus queries: ``python -m landloom.llm NAME --input FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from landloom.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its result or write it to Parquet."""
    registry = {
        name: obj
        for name, obj in vars(queries).items()
        if getattr(obj, "__module__", None) == queries.__name__
    }
    parser = argparse.ArgumentParser(
        "landloom.llm", description="Corpus preparation on Apache Spark."
    )
    parser.add_argument("name", choices=registry)
    parser.add_argument("--input", required=True, help="folder of input tables")
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    parser.add_argument(
        "--job-dir",
        dest="output_dir",
        help="new folder in which to keep token files or shards",
    )
    parser.add_argument(
        "--tokenizer-dir",
        help="folder of vocabulary files; the default is TOKENIZER_DIR",
    )
    args = parser.parse_args(argv)

    query = registry[args.name]
    options = {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(query).parameters
    }
    spark = (
        SparkSession.builder.appName("landloom")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result_df = query(spark, args.input, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()

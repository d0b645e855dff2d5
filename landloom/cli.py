"""Command-line interface."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from landloom import queries
from landloom.functions.land_classes import ClassScheme
from landloom.functions.pm25 import DEFAULT_SCALE, BandScale
from landloom.plans.refresh import refresh_tables
from landloom.plans.station_map import write_station_map
from landloom.plans.workflow import STAGES, Workflow
from landloom.settings import (
    DEFAULT_COUNTRY,
    DEFAULTS,
    Box,
    Grid,
    LandUseSettings,
    Stretch,
)
from landloom.sources.catalog import register_external_tables
from landloom.sources.geojson import write_geojson
from landloom.sources.namespace import Namespace

log = logging.getLogger("landloom")

_EDGES = ("WEST", "SOUTH", "EAST", "NORTH")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_station_map(arguments: argparse.Namespace) -> None:
    source, target = _create_namespaces(arguments)
    write_station_map(
        source,
        target,
        arguments.country,
        arguments.view and Box(*arguments.view),
        arguments.scale,
    )
    if arguments.database:
        register_external_tables(target, arguments.database)


def _run_land_use(arguments: argparse.Namespace) -> None:
    workflow = Workflow(
        *_create_namespaces(arguments), _build_settings(arguments), arguments.tiles
    )
    if arguments.stage:
        workflow.run_stage(arguments.stage)
    elif arguments.no_training:
        workflow.run_without_training()
    else:
        workflow.run()
    if arguments.database:
        register_external_tables(workflow.target, arguments.database)


def _run_refresh(arguments: argparse.Namespace) -> None:
    source, target = _create_namespaces(arguments)
    refresh_tables(source, target, _build_settings(arguments))
    if arguments.database:
        register_external_tables(target, arguments.database)


def _run_query(arguments: argparse.Namespace) -> None:
    query = queries.get_queries_by_name()[arguments.name]
    parameters = inspect.signature(query).parameters
    options = {
        "settings": _build_settings(
            arguments,
            parameters["settings"].default if "settings" in parameters else DEFAULTS,
        ),
        "country": arguments.country,
        "scale": arguments.scale,
        "new_scale": arguments.new_scale,
        "output_dir": arguments.job_dir,
    }
    query_kwargs = {
        name: value
        for name, value in options.items()
        if name in parameters and value is not None
    }
    result_df = query(_get_spark_session(), arguments.input, **query_kwargs)
    if not arguments.output:
        result_df.show(truncate=60)
    elif arguments.format == "geojson":
        write_geojson(result_df, arguments.output, options["settings"].grid)
    else:
        result_df.write.format(arguments.format).option("header", True).save(
            arguments.output
        )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in queries.get_queries_by_name().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("landloom")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _create_namespaces(arguments: argparse.Namespace) -> tuple[Namespace, Namespace]:
    spark = _get_spark_session()
    return Namespace(spark, arguments.input), Namespace(spark, arguments.output)


def _build_settings(
    arguments: argparse.Namespace, defaults: LandUseSettings = DEFAULTS
) -> LandUseSettings:
    """Return the default settings with command-line overrides applied."""
    overrides = {
        name: value
        for name in vars(defaults)
        if (value := getattr(arguments, name)) is not None
    }
    builders = {
        "aoi": Box,
        "grid": Grid,
        "stretch": lambda *parts: Stretch(*parts[:3], *map(float, parts[3:])),
    }
    parsed_overrides = {
        name: build(*overrides[name])
        for name, build in builders.items()
        if name in overrides
    }
    return dataclasses.replace(defaults, **overrides | parsed_overrides)


def _load_class_scheme(path: str) -> ClassScheme:
    return ClassScheme.from_json(json.loads(Path(path).read_text(encoding="utf-8")))


def _load_band_scale(path: str) -> BandScale:
    return BandScale(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    input_opts, output_opts, station_opts, settings_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_opts.add_argument("--input", required=True, help="folder of input tables")
    output_opts.add_argument(
        "--output", required=True, help="folder for the job's tables"
    )
    output_opts.add_argument(
        "--database",
        help="also list the output tables in this database of the Spark catalog",
    )
    station_opts.add_argument("--country", default=DEFAULT_COUNTRY)
    scale_kwargs = {
        "type": _load_band_scale,
        "metavar": "FILE",
        "help": "JSON list of [upper bound, colour, label]",
    }
    station_opts.add_argument("--scale", default=DEFAULT_SCALE, **scale_kwargs)
    settings_opts.add_argument("--aoi", nargs=4, type=float, metavar=_EDGES)
    settings_opts.add_argument(
        "--grid", nargs=3, type=float, metavar=("WEST", "NORTH", "METRES")
    )
    settings_opts.add_argument(
        "--stretch", nargs=5, metavar=("RED", "GREEN", "BLUE", "BLACK", "WHITE")
    )
    settings_opts.add_argument(
        "--scheme",
        type=_load_class_scheme,
        metavar="FILE",
        help="JSON object of classes and tag rules",
    )
    for name, default in vars(DEFAULTS).items():
        if not dataclasses.is_dataclass(default):
            arg_type = (
                date.fromisoformat
                if isinstance(default, date)
                else str if default is None else type(default)
            )
            settings_opts.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, help=f"default {default}"
            )

    parser = argparse.ArgumentParser(
        "landloom", description="Air-quality and land-use analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)

    station_map = commands.add_parser(
        "station-map",
        parents=[input_opts, output_opts, station_opts],
        help="write a station map",
    )
    station_map.add_argument("--view", nargs=4, type=float, metavar=_EDGES)
    station_map.set_defaults(command=_run_station_map)

    land_use = commands.add_parser(
        "land-use",
        parents=[input_opts, output_opts, settings_opts],
        help="run or resume the workflow",
    )
    land_use.add_argument("--stage", choices=STAGES, help="run only this stage")
    land_use.add_argument(
        "--no-training",
        action="store_true",
        help="map with a model that an earlier run stored",
    )
    land_use.add_argument(
        "--tiles",
        action="store_true",
        help="also write the map and the image as tile pyramids",
    )
    land_use.set_defaults(command=_run_land_use)

    refresh = commands.add_parser(
        "refresh",
        parents=[input_opts, output_opts, settings_opts],
        help="rebuild labels and samples",
    )
    refresh.set_defaults(command=_run_refresh)

    query = commands.add_parser(
        "query",
        parents=[input_opts, station_opts, settings_opts],
        help="show or save a query's result",
    )
    query.add_argument("name", choices=queries.get_queries_by_name(), metavar="NAME")
    query.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    query.add_argument(
        "--job-dir",
        help="folder in which a whole job or a stream keeps its tables between runs",
    )
    query.add_argument("--new-scale", **scale_kwargs)
    query.add_argument(
        "--format",
        choices=("parquet", "orc", "json", "csv", "geojson"),
        default="parquet",
    )
    query.set_defaults(command=_run_query)

    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser

"""Command-line interface: ``python -m tractloom <command>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tractloom import plans
from tractloom.errors import InputError
from tractloom.plans import (
    boundaries,
    deliveries,
    history,
    map_refresh,
    publishing,
    rent_maps,
    zone_files,
)
from tractloom.scope import CITY, NATION, RENT_VARIABLE, Scope
from tractloom.session import build_session
from tractloom.storage.scratch import releasing_steps
from tractloom.storage.store import Store


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``tractloom.plans`` whose only input is the table directory, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "inputs"
    ]
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(job).return_annotation == "DataFrame"
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_scope(options: argparse.Namespace) -> Scope:
    counties = tuple(options.counties) if options.counties else None
    return Scope(
        options.start, options.end, options.base_year, options.state or None, counties
    )


def _tract_map(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    inputs = (options.responses, options.archives, options.index)
    run = rent_maps.run_tract_map(
        spark,
        *inputs,
        options.out,
        _build_scope(options),
        options.work_dir,
        options.mask,
        options.strict,
    )
    return run.paths


def _zone_map(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    run_map = (
        rent_maps.run_harmonized_map if options.harmonize else rent_maps.run_zone_map
    )
    return run_map(
        spark,
        options.data,
        options.out,
        _build_scope(options),
        options.zones,
        options.work_dir,
    ).paths


def _zone_file_maps(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    paths = options.data, options.zones, options.out
    return zone_files.run_zone_file_maps(
        spark, *paths, _build_scope(options), mend=options.mend
    ).paths


def _refresh_map(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    paths = options.data, options.store, options.out, options.tracts, options.zones
    return map_refresh.refresh_zone_map(spark, *paths, _build_scope(options)).paths


def _thinned_map(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    publishing.write_thinned_map(
        spark,
        options.data,
        options.out,
        options.feet,
        options.tracts,
        _build_scope(options),
    )
    return [options.out]


def _nationwide_map(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    inputs = (options.responses, options.archives, options.zones, options.index)
    return rent_maps.run_nationwide_map(
        spark, *inputs, options.out, _build_scope(options)
    ).paths


def _load_history(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    history.ingest_history(
        spark,
        options.responses,
        options.out,
        _build_scope(options),
        options.variable,
        options.mask,
        options.strict,
    )
    return [options.out]


def _load_shapefiles(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    boundaries.ingest_declared_shapefiles(spark, options.archives, options.out)
    return [options.out]


def _load_statewide(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    paths = options.responses, options.shapefiles, options.out
    deliveries.ingest_statewide_files(spark, *paths, options.years, options.counties)
    return [options.out]


def _run(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    job = discover_table_jobs()[options.job]
    store_kwargs = (
        {"out": options.store or f"{options.out}.store"}
        if "out" in inspect.signature(job).parameters
        else {}
    )
    job(spark, options.data, **store_kwargs).write.parquet(options.out)
    return [options.out, *store_kwargs.values()]


def _compact(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    store = Store(spark, options.out)
    if not store.version:
        raise InputError(f"{options.out} is not a store")
    store.compact()
    store.commit()
    return store.superseded_folders()


_OPTIONS = {
    "--responses": {
        "required": True,
        "help": "folder with a year=YYYY folder of JSON responses per year",
    },
    "--archives": {
        "required": True,
        "help": "folder of zipped or unpacked tract shapefiles",
    },
    "--index": {
        "required": True,
        "help": "CSV file headed year,cpi that includes the base year",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--tracts": {"help": "Parquet table of tract outlines (default: tract_shapes)"},
    "--zones": {
        "help": "GeoJSON zone file or Parquet zone table (default: zone_shapes)"
    },
    "--work-dir": {"help": "where to keep tables between runs (default: <out>.work)"},
    "--variable": {
        "default": RENT_VARIABLE,
        "help": "the measure to load (default: %(default)s)",
    },
    "--mask": {
        "type": float,
        "nargs": "+",
        "default": (),
        "help": "values to treat as missing",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop on unreadable input instead of skipping it",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tractloom", description="Yearly rent maps and panels on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        description: str,
        out_help: str,
        scope: Scope | None,
        *options: str,
    ):
        sub = subparsers.add_parser(name, help=description, description=description)
        sub.set_defaults(action=handler)
        sub.add_argument("--out", required=True, help=out_help)
        for option in options:
            sub.add_argument(option, **_OPTIONS[option])
        if scope:
            sub.add_argument(
                "--start",
                type=int,
                default=scope.start,
                help="first year (default: %(default)s)",
            )
            sub.add_argument(
                "--end",
                type=int,
                default=scope.end,
                help="last year (default: %(default)s)",
            )
            sub.add_argument(
                "--base-year",
                type=int,
                default=scope.base_year,
                help="default: %(default)s",
            )
            sub.add_argument(
                "--state",
                default=scope.state,
                help="state code, or '' for all (default: %(default)s)",
            )
            sub.add_argument(
                "--counties",
                nargs="*",
                default=scope.counties,
                help="county codes; none means all",
            )
        return sub

    add_command(
        "tract-map",
        _tract_map,
        "map tract rents from raw files",
        "GeoJSON file to write",
        CITY,
        "--responses",
        "--archives",
        "--index",
        "--work-dir",
        "--mask",
        "--strict",
    )
    zone_map_parser = add_command(
        "zone-map",
        _zone_map,
        "map zone medians from the tables",
        "GeoJSON file to write",
        CITY,
        "--data",
        "--zones",
        "--work-dir",
    )
    zone_map_parser.add_argument(
        "--harmonize",
        action="store_true",
        help="carry rents before 2020 onto today's tracts",
    )
    file_maps_parser = add_command(
        "zone-file-maps",
        _zone_file_maps,
        "make a map of each user's zone file",
        "folder to write",
        NATION,
        "--data",
    )
    file_maps_parser.add_argument(
        "--zones", required=True, help="GeoJSON zone file, or a folder of them"
    )
    file_maps_parser.add_argument(
        "--mend",
        action="store_true",
        help="mend faulty outlines instead of rejecting them",
    )
    refresh_parser = add_command(
        "refresh-map",
        _refresh_map,
        "update a zone map after boundaries changed",
        "GeoJSON file to write",
        NATION,
        "--data",
        "--tracts",
        "--zones",
    )
    refresh_parser.add_argument(
        "--store",
        required=True,
        help="where to keep the crosswalk and medians between runs",
    )
    thinned_parser = add_command(
        "thinned-map",
        _thinned_map,
        "map tract rents with thinned, gapless borders",
        "GeoJSON file to write",
        NATION,
        "--data",
        "--tracts",
    )
    thinned_parser.add_argument(
        "--feet",
        type=float,
        default=50.0,
        help="how far a border may move (default: %(default)s)",
    )
    nationwide_parser = add_command(
        "nationwide-map",
        _nationwide_map,
        "map all states from raw files, restartably",
        "folder to write",
        NATION,
        "--responses",
        "--archives",
        "--index",
    )
    nationwide_parser.add_argument(
        "--zones", required=True, help="GeoJSON zone file or Parquet zone table"
    )
    add_command(
        "load-history",
        _load_history,
        "load response files into a table",
        "store to write",
        CITY,
        "--responses",
        "--variable",
        "--mask",
        "--strict",
    )
    add_command(
        "load-shapefiles",
        _load_shapefiles,
        "load shapefiles as each declares itself",
        "store to write",
        None,
        "--archives",
    )
    statewide_parser = add_command(
        "load-statewide",
        _load_statewide,
        "load files too large for one worker",
        "store to write",
        None,
        "--responses",
    )
    statewide_parser.add_argument(
        "--shapefiles",
        required=True,
        help="folder of unpacked shapefiles, each with its .shx",
    )
    statewide_parser.add_argument("--years", type=int, nargs="+", help="default: all")
    statewide_parser.add_argument("--counties", nargs="+", help="default: all")
    add_command(
        "compact",
        _compact,
        "merge a store's pending changes, and list the folders it can spare",
        "store",
        None,
    )
    run_parser = add_command(
        "run",
        _run,
        "run any job on the tables",
        "new Parquet folder for the result",
        None,
        "--data",
    )
    run_parser.add_argument(
        "job",
        choices=sorted(discover_table_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    run_parser.add_argument(
        "--store", help="where the job keeps what else it writes (default: <out>.store)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its output paths, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tractloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        with releasing_steps():
            print(*options.action(spark, options), sep="\n")
    except InputError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0

"""Command-line interface. ``ingest``, ``report``, ``load`` and ``stream`` use the store set in the environment."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wardlake import deployment
from wardlake.operators.encounter_files import load_store
from wardlake.operators.inventory import store_report
from wardlake.plans import (
    archives,
    exploration,
    files,
    ingest,
    listings,
    modelling,
    monitoring,
    stays,
    store,
    streams,
)
from wardlake.session import build_session
from wardlake.sources.inputs import read_manifest
from wardlake.sources.local import create_local_df
from wardlake.sources.objects import list_containers, list_objects
from wardlake.sources.store import NoStoreError
from wardlake.sources.tables import Output
from wardlake.workspace import materialize, scratch_scope

JOB_MODULES = (
    ingest,
    archives,
    store,
    listings,
    files,
    stays,
    exploration,
    modelling,
    monitoring,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    try:
        return options.command(options)
    except NoStoreError as error:
        parser.error(str(error))


def _ingest(options: argparse.Namespace) -> int:
    """Download archives into the store, and report on their containers."""
    deployment.store_from_environment()
    spark = build_session()
    output = Output(spark, options.output)
    manifest = read_manifest(spark, options.manifest) if options.manifest else None
    with scratch_scope(spark):
        report = deployment.ingest_from_environment(
            spark, manifest, output_dir=output.path, journal_dir=options.journal
        )
    failures = report.outcomes.filter("NOT success")
    _show_results(
        options,
        output,
        Objects=report.inventory,
        Totals=report.totals,
        Failures=failures,
    )
    return 0 if failures.isEmpty() else 1


def _report(options: argparse.Namespace) -> int:
    """List the objects in the store and report totals."""
    object_store = deployment.store_from_environment()
    spark = build_session()
    output = Output(spark, options.output)
    container_names = set(
        options.containers or filter(None, [os.environ.get("AZURE_CONTAINER_NAME")])
    )
    with scratch_scope(spark):
        if container_names:
            containers = create_local_df(
                spark, zip(container_names), "container string"
            )
        else:
            containers = materialize(list_containers(spark, object_store))
        report = output.write(
            "store_report",
            store_report(list_objects(containers, object_store), containers),
        )
    totals = report.filter("object_key IS NULL").drop("object_key")
    _show_results(
        options,
        output,
        Objects=report.filter("object_key IS NOT NULL").drop("file_count"),
        Totals=totals,
    )
    return 0


def _load(options: argparse.Namespace) -> int:
    """Load the store's CSV files into a table of encounters that the jobs can read."""
    object_store = deployment.store_from_environment()
    output = Output(build_session(), options.output)
    lines = load_store(object_store, output)
    _show_results(options, output, Lines=lines.groupBy("status", "error").count())
    return 0


def _stream(options: argparse.Namespace) -> int:
    """Update tables incrementally as input files arrive, resuming from the last checkpoint."""
    output = Output(build_session(), options.output)
    job, query = deployment.start_stream(
        options.stream, options.tables, output, options.interval
    )
    query.awaitTermination()
    _show_results(options, output, Result=job.result())
    return 0


def _jobs(_: argparse.Namespace) -> int:
    """List the built-in jobs."""
    for name, job in get_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(options: argparse.Namespace) -> int:
    """Run a built-in job on a folder of input tables."""
    spark = build_session()
    job = get_jobs()[options.job]
    output = Output(spark, options.output)
    job_kwargs = (
        {"output_dir": output.path}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    with scratch_scope(spark):
        result = output.write(options.job, job(spark, options.tables, **job_kwargs))
    _show_results(options, output, Result=result)
    return 0


def _show_results(
    options: argparse.Namespace, output: Output, **sections: DataFrame
) -> None:
    for title, df in sections.items():
        print(title)
        df.show(options.rows, truncate=80)
    print(f"The whole results are in {output.path}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlake")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if command is not _jobs:
            subparser.add_argument(
                "--output",
                required=command is _stream,
                help="folder for the result tables",
            )
            subparser.add_argument(
                "--rows",
                type=int,
                default=20,
                help="rows of each result to print (default: 20)",
            )
        if command in (_run, _stream):
            subparser.add_argument(
                "--tables", required=True, help="folder of input tables"
            )
        return subparser

    ingest_cmd = add_command("ingest", _ingest)
    ingest_cmd.add_argument(
        "--manifest", help="table of requests (default: the one URL in DATA_SOURCE_URL)"
    )
    ingest_cmd.add_argument(
        "--journal",
        help="folder that keeps the downloads, so that a stopped run can be resumed",
    )
    report_cmd = add_command("report", _report)
    report_cmd.add_argument(
        "containers",
        nargs="*",
        help="containers to list (default: AZURE_CONTAINER_NAME, or all)",
    )
    add_command("load", _load)
    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("stream", choices=deployment.STREAM_INPUTS)
    stream_cmd.add_argument(
        "--interval",
        help="time between batches, such as '1 minute' (default: catch up and stop)",
    )
    add_command("jobs", _jobs)
    add_command("run", _run).add_argument("job", choices=get_jobs(), metavar="job")
    return parser

"""Command-line interface: ``python -m shelfrank list | run | build | serve | ingest | answer``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from pathlib import Path

import yaml
from pyspark.sql import SparkSession

from shelfrank.plans.build import STAGES, publish_build, run_build, serve_build
from shelfrank.plans.ingest import store_event_lines, store_item_properties
from shelfrank.plans.jobs import discover_jobs
from shelfrank.plans.responses import answer_requests
from shelfrank.plans.serving_store import ServingStore
from shelfrank.plans.shop import reusing
from shelfrank.session import build_session
from shelfrank.settings import Outputs, parse_config
from shelfrank.sources.event_csv import read_event_lines
from shelfrank.sources.schemas import RECOMMEND_REQUESTS
from shelfrank.sources.tables import stage_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Recommendations on Spark."
    )
    parser.add_argument("--master", help="Spark master; spark-submit sets it by itself")
    parser.add_argument(
        "--scratch", help="folder for intermediate tables: spark.checkpoint.dir"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name from the list command",
    )
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument(
        "--output", help="folder for the result and whatever else the job stores"
    )
    run.add_argument(
        "--reuse", help="folder with stored train and test events, to skip cleaning"
    )
    run.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "YAML"),
        help="a job option",
    )

    build = add_command("build", _run_build)
    build.add_argument("--config", required=True, type=Path, help="YAML file")
    build.add_argument("--stage", choices=STAGES, help="run this stage alone")

    serve = add_command("serve", _run_serve)
    serve.add_argument("--config", required=True, type=Path, help="YAML file")

    ingest = add_command("ingest", _run_ingest)
    ingest.add_argument(
        "kind", choices=("events", "properties"), help="what the files hold"
    )
    ingest.add_argument(
        "--csv", required=True, help="a file, a folder or a glob pattern"
    )
    ingest.add_argument("--output", required=True, help="folder for the typed tables")

    answer = add_command("answer", _answer_requests)
    answer.add_argument(
        "--store", required=True, help="folder of a published serving store"
    )
    answer.add_argument("--requests", required=True, help="Parquet table of requests")
    answer.add_argument(
        "--output", required=True, help="folder for responses and rejections"
    )
    answer.add_argument(
        "--default-items",
        type=int,
        nargs="*",
        default=[],
        help="shown if nothing is popular",
    )
    return parser


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    scratch_conf = (
        {"spark.checkpoint.dir": arguments.scratch} if arguments.scratch else {}
    )
    return build_session(arguments.master, scratch_conf)


def _list_jobs(_: argparse.Namespace) -> None:
    """Show every job and what it does."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job on a folder of input tables and show the first rows of its result."""
    job = discover_jobs()[arguments.job]
    options = {name: yaml.safe_load(value) for name, value in arguments.set}
    valid_options = list(inspect.signature(job).parameters)[2:]
    if not options.keys() <= set(valid_options):
        raise SystemExit(
            f"{arguments.job} takes these options: {', '.join(valid_options) or 'none'}."
        )
    if "output_dir" in valid_options:
        options.setdefault("output_dir", arguments.output)
    spark = _create_session(arguments)
    with reusing(spark, arguments.reuse) if arguments.reuse else nullcontext():
        result_df = job(spark, arguments.data, **options)
    if arguments.output:
        result_df = stage_table(
            result_df, f"{arguments.output}/results/{arguments.job}"
        )
    result_df.show()


def _run_build(arguments: argparse.Namespace) -> None:
    """Run or resume the offline build that a configuration file describes."""
    config = parse_config(arguments.config.read_text(encoding="utf-8"))
    run_build(_create_session(arguments), config, arguments.stage).show(truncate=False)


def _run_serve(arguments: argparse.Namespace) -> None:
    """Train what is out of date, publish it as the serving store and answer any requests."""
    spark = _create_session(arguments)
    config = parse_config(arguments.config.read_text(encoding="utf-8"))
    if config.inputs.requests:
        serve_build(spark, config).show()
    else:
        publish_build(spark, config).health().show()


def _run_ingest(arguments: argparse.Namespace) -> None:
    """Load delivered CSV files into typed tables; bad event lines go to a quarantine table."""
    spark = _create_session(arguments)
    if arguments.kind == "properties":
        print(
            f"{store_item_properties(spark, arguments.csv, arguments.output).count()} rows"
        )
    else:
        lines_df = read_event_lines(spark, arguments.csv)
        valid_df, quarantined_df = store_event_lines(
            lines_df, Outputs.under(arguments.output)
        )
        print(f"{valid_df.count()} events, {quarantined_df.count()} quarantined lines")


def _answer_requests(arguments: argparse.Namespace) -> None:
    """Answer a table of requests from a serving store, as JSON."""
    spark = _create_session(arguments)
    requests_df = spark.read.schema(RECOMMEND_REQUESTS).parquet(arguments.requests)
    store = ServingStore.load(spark, arguments.store)
    outputs = Outputs.under(arguments.output)
    answer_requests(requests_df, store, outputs, arguments.default_items).show()

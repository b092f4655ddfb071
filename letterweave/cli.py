"""The ``letterweave`` command-line interface."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from difflib import get_close_matches
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from letterweave import imports, reports, studies
from letterweave.conventions import DEFAULT_CONVENTIONS, Conventions
from letterweave.operators import extraction
from letterweave.operators.cleaning import UnlabelledLayerError
from letterweave.operators.triples import abbreviate_iris
from letterweave.plans.catalog import Job, jobs
from letterweave.session import build_session
from letterweave.sources.readers import (
    read_edges,
    read_graph,
    read_labels,
    read_nodes,
    read_responses,
)
from letterweave.sources.schemas import ACTOR_LISTS, SchemaError
from letterweave.sources.scratch import temporary_tables
from letterweave.sources.tables import current_version, read_table, save_table
from letterweave.vocabulary import STANDARD_NAMESPACES

PRINTED_ROWS = 100
# Maps Spark error conditions for a bad user-supplied name to the message parameter that holds it.
MISSING_RESOURCE_ERROR_PARAMS = {
    "PATH_NOT_FOUND": "path",
    "UNRESOLVED_COLUMN": "objectName",
}


class UsageError(ValueError):
    """Raised when the command-line arguments are invalid for a job or command."""


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _job(name: str) -> Job:
    registry = jobs()
    if name not in registry:
        hint = (
            " or ".join(get_close_matches(name, registry))
            or "one that `letterweave jobs` lists"
        )
        raise argparse.ArgumentTypeError(f"there is no job {name}; try {hint}")
    return registry[name]


def _conventions(path: str) -> Conventions:
    try:
        return Conventions(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_job_options(
    job: Job, assignments: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Build a job's keyword arguments. String options pass through; others are parsed as JSON."""
    parameters = inspect.signature(job).parameters.values()
    supported_types = (str, int, float, tuple, dict)
    defaults = {
        p.name: p.default for p in parameters if isinstance(p.default, supported_types)
    }
    options = {}
    for name, raw_value in assignments:
        if name not in defaults:
            raise UsageError(
                f"{job.__name__} has no option {name}; it has {sorted(defaults)}"
            )
        try:
            options[name] = (
                raw_value if isinstance(defaults[name], str) else json.loads(raw_value)
            )
        except ValueError as error:
            example = json.dumps(defaults[name], default=lambda _: "...")
            raise UsageError(f"{name} needs a value like {example}") from error
    return options


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = args.job
    options = _parse_job_options(args.job, args.option)
    if "output" in inspect.signature(job).parameters:
        return job(spark, args.data_dir, output=args.output, **options)
    return save_table(job(spark, args.data_dir, **options), args.output)


def _load_graph(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    graph = read_graph(spark, *args.graph)
    namespaces = dict(args.namespace)
    return (
        abbreviate_iris(graph, STANDARD_NAMESPACES | namespaces)
        if namespaces
        else graph
    )


def _import_dump(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return imports.import_graph_dump(
        spark, args.dump, dict(args.namespace), args.output
    )


def _summarize_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.tables and not args.files:
        raise UsageError("name a table of responses, or give --files")
    documents = read_responses(spark, args.tables, args.files)
    labels = read_labels(spark, args.labels)
    summary = imports.summarize_responses(
        documents, labels, args.output, args.conventions
    )
    return summary.orderBy("letters", ascending=False)


def _list_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    edges = read_edges(spark, args.edges)
    actor_lists = read_table(spark, args.lists, ACTOR_LISTS)
    return studies.actor_list_report(edges, actor_lists, args.output, args.conventions)


def _layer_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    overrides = {
        "edge_fields": args.edge_fields,
        "node_fields": args.node_fields,
        "thresholds": args.thresholds,
        "filters": dict(args.filter),
        "aggregates": args.aggregate,
    }
    config = studies.Diagnosis(
        args.layer, **{name: v for name, v in overrides.items() if v}
    )
    edges = read_edges(spark, args.edges)
    nodes = read_nodes(spark, args.nodes)
    return studies.custom_layer_report(
        edges, nodes, args.output, config, args.conventions
    )


def _source_totals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    totals = extraction.source_totals(_load_graph(spark, args))
    return save_table(totals, args.output).orderBy("position")


def _summarize_graph(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    graph = _load_graph(spark, args)
    labels = read_labels(spark, args.labels)
    summary = reports.summarize_graph(
        graph, labels, args.output, args.rebuild, args.conventions
    )
    return summary.orderBy("letters", ascending=False)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    summary = reports.validate_snapshots(
        spark, args.edges, args.nodes, args.labels, args.output
    )
    return summary.orderBy("rule")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return reports.quality_report(
        spark,
        args.edges,
        args.nodes,
        args.labels,
        args.output,
        edge_roles=dict(args.edge_role),
        node_roles=dict(args.node_role),
        conventions=args.conventions,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="letterweave",
        description="Diagnose letter metadata merged from many archives.",
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument("--rows", type=int, default=PRINTED_ROWS, help="rows to print")
    parser.add_argument(
        "--verbose", action="store_true", help="log each step as it finishes"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that `run` accepts")

    def add_command(
        name: str, action: Job, summary: str, output_required: bool
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.add_argument(
            "--output", required=output_required, help="folder to save the result in"
        )
        sub.set_defaults(action=action)
        return sub

    repeatable = {"action": "append", "type": _assignment, "default": []}
    run = add_command(
        "run", _run, "run one job on a data folder", output_required=False
    )
    run.add_argument("job", type=_job)
    run.add_argument("data_dir", help="folder of <table>.parquet inputs")
    run.add_argument(
        "--option", metavar="NAME=VALUE", help="a job's parameter", **repeatable
    )

    totals = add_command(
        "source-totals", _source_totals, "count letters and actors per archive", False
    )
    summary = add_command(
        "summarize-graph", _summarize_graph, "extract and summarize snapshots", True
    )
    summary.add_argument(
        "--rebuild", action="store_true", help="do not reuse finished snapshots"
    )
    for sub in (totals, summary):
        sub.add_argument("graph", nargs="+", help="Parquet tables of statements")

    dump = add_command(
        "import-dump", _import_dump, "load N-Triples files into a data folder", True
    )
    dump.add_argument("dump", nargs="+", help="N-Triples files, or folders of them")
    for sub in (totals, summary, dump):
        sub.add_argument(
            "--namespace", metavar="PREFIX:=IRI", help="IRIs to shorten", **repeatable
        )

    responses = add_command(
        "summarize-responses", _summarize_responses, "load saved responses", True
    )
    responses.add_argument("tables", nargs="*", help="Parquet tables of responses")
    responses.add_argument(
        "--files", metavar="REQUEST=FOLDER", help="loose JSON files", **repeatable
    )

    lists = add_command(
        "list-report", _list_report, "measure the actors on researchers' lists", True
    )
    lists.add_argument("edges", help="edge snapshot")
    lists.add_argument("lists", help="table of list_name and person")

    layers = add_command(
        "layer-report", _layer_report, "diagnose the layers of any column", True
    )
    layers.add_argument(
        "--layer", required=True, help="the column of the edges that is the layer"
    )
    layers.add_argument(
        "--edge-fields", nargs="+", metavar="COLUMN", help="columns to measure"
    )
    layers.add_argument(
        "--node-fields", nargs="+", metavar="COLUMN", help="columns to measure"
    )
    layers.add_argument(
        "--thresholds", nargs="+", type=int, help="least degrees of the cohorts"
    )
    layers.add_argument(
        "--filter", metavar="COLUMN=VALUE", help="of the cohorts", **repeatable
    )
    layers.add_argument(
        "--aggregate", action="append", metavar="SQL", help="of duplicate groups"
    )

    validate = add_command(
        "validate", _validate, "check two snapshots against each other", True
    )
    report = add_command(
        "report", _report, "run the whole diagnosis on two snapshots", True
    )
    for sub in (validate, report, layers):
        sub.add_argument("edges", help="edge snapshot")
        sub.add_argument("nodes", help="node snapshot")
    for flag in ("--edge-role", "--node-role"):
        report.add_argument(
            flag, metavar="ROLE=COLUMN", help="such as source=sender", **repeatable
        )

    for sub in (summary, responses, validate, report):
        sub.add_argument("--labels", help="table of the archives' short labels")
    for sub in (summary, responses, report, lists, layers):
        sub.add_argument(
            "--conventions",
            type=_conventions,
            default=DEFAULT_CONVENTIONS,
            help="JSON file of alias_suffix, aliases, sentinels and authorities",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("letterweave").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    spark = build_session(args.master)
    try:
        with temporary_tables():
            args.action(spark, args).show(args.rows, truncate=False)
    except (UsageError, SchemaError, UnlabelledLayerError, FileNotFoundError) as error:
        parser.exit(1, f"letterweave: {error}\n")
    except AnalysisException as error:
        param_name = MISSING_RESOURCE_ERROR_PARAMS.get(
            (error.getCondition() or "").split(".")[0]
        )
        if param_name is None:
            raise
        parser.exit(
            1,
            f"letterweave: {error.getMessageParameters()[param_name]} does not exist\n",
        )
    if args.output is not None:
        print(f"Saved in {current_version(spark, args.output) or args.output}")

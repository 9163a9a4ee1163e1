"""Command-line interface: ``python -m flowloom``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from flowloom.analytics.builds import compare_builds
from flowloom.errors import FlowloomError
from flowloom.models.backtest import backtest_export
from flowloom.operators.cleaning import (
    CAPTURE_RULES,
    EXPORT_RULES,
    TUNNEL_RULES,
    CleaningRules,
)
from flowloom.operators.splits.stratified import SEED
from flowloom.plans import build
from flowloom.plans.apply import apply_to_export
from flowloom.plans.ingest import ingest_export
from flowloom.queries.catalog import discover_jobs
from flowloom.runtime.session import get_session
from flowloom.sinks.dataset import Dataset
from flowloom.sources.exports import CsvFormat

log = logging.getLogger("flowloom")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(get_session(options.master), options)
    except FlowloomError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_chronological(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = {
        "csv": _build_csv_format(options),
        "cleaning": _build_cleaning_rules(options, EXPORT_RULES),
        "resume": options.resume,
    }
    build.build_chronological_dataset(
        spark, options.source, options.dataset, **settings
    )


def _run_stratified(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = {
        "cleaning": _build_cleaning_rules(options, CAPTURE_RULES),
        "resume": options.resume,
    }
    build.build_stratified_dataset(
        spark, options.source, options.dataset, options.seed, **settings
    )


def _run_coverage(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = {
        "csv": _build_csv_format(options),
        "cleaning": _build_cleaning_rules(options, TUNNEL_RULES),
        "resume": options.resume,
    }
    build.build_coverage_dataset(spark, options.source, options.dataset, **settings)


def _run_file_split(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = {
        "csv": _build_csv_format(options),
        "time_formats": tuple(options.time_format),
        "refit": options.refit,
    }
    build.build_file_split_dataset(
        spark, options.source, options.dataset, resume=options.resume, **settings
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    csv_format = _build_csv_format(options)
    cleaning_rules = _build_cleaning_rules(options, EXPORT_RULES)
    log.info(
        "The clean flows are in %s",
        ingest_export(
            spark, options.source, options.output, csv_format, cleaning_rules
        ).folder,
    )


def _run_backtest(spark: SparkSession, options: argparse.Namespace) -> None:
    backtest_export(
        spark,
        options.source,
        options.output,
        _build_csv_format(options),
        _build_cleaning_rules(options, EXPORT_RULES),
    )


def _run_apply(spark: SparkSession, options: argparse.Namespace) -> None:
    state = Dataset.open(spark, options.dataset).state()
    csv_format = _build_csv_format(options)
    log.info(
        "The graphs are in %s",
        apply_to_export(
            spark, state, options.source, options.output, csv_format
        ).folder,
    )


def _run_compare(spark: SparkSession, options: argparse.Namespace) -> None:
    compare_builds(
        Dataset.open(spark, options.old),
        Dataset.open(spark, options.new),
        options.output,
    )


def _run_pack(spark: SparkSession, options: argparse.Namespace) -> None:
    dataset = Dataset.open(spark, options.dataset)
    if options.edges_per_part:
        dataset.write_parts(
            dataset.table("edges"), dataset.table("snapshots"), options.edges_per_part
        )
    else:
        dataset.write_packed(dataset.table("nodes"), dataset.table("edges"))
    log.info(
        "The records are in %s/%s",
        dataset.folder,
        "parts" if options.edges_per_part else "packed",
    )


def _run_verify(spark: SparkSession, options: argparse.Namespace) -> None:
    dataset = Dataset.open(spark, options.dataset)
    dataset.verify()
    dataset.log_report()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = discover_jobs()[options.job](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _build_csv_format(options: argparse.Namespace) -> CsvFormat:
    return CsvFormat(
        StructType.fromDDL(options.schema) if options.schema else None, options.missing
    )


def _build_cleaning_rules(
    options: argparse.Namespace, base_rules: CleaningRules
) -> CleaningRules:
    return replace(base_rules, time_formats=tuple(options.time_format))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowloom", description="Turn flow exports into flat and graph datasets."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    def add_build_command(
        name: str, handler: Callable, split_description: str, source_help: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(
            name,
            handler,
            f"build a dataset {split_description}",
            source=source_help,
            **dataset_arg,
        )
        subparser.add_argument(
            "--resume", action="store_true", help="continue the dataset's newest build"
        )
        return subparser

    dataset_arg = {"dataset": "the dataset's folder"}
    output_arg = {"output": "the folder for the result"}
    export_args = {"source": "an export", **output_arg}
    chronological = add_build_command(
        "chronological", _run_chronological, "split in time order", "a flow export"
    )
    stratified = add_build_command(
        "stratified",
        _run_stratified,
        "split by attack class",
        "a folder of flow exports",
    )
    coverage = add_build_command(
        "coverage", _run_coverage, "whose splits cover rare classes", "a flow export"
    )
    file_split = add_build_command(
        "file-split", _run_file_split, "split by day", "a folder of session exports"
    )
    ingest = add_command(
        "ingest",
        _run_ingest,
        "clean a flow export into a typed table and count what is dropped",
        **export_args,
    )
    backtest = add_command(
        "backtest",
        _run_backtest,
        "test a classifier on five successive periods of flows",
        **export_args,
    )
    apply = add_command(
        "apply",
        _run_apply,
        "build graphs of a new export with a dataset's state",
        **dataset_arg,
        **export_args,
    )
    pack = add_command(
        "pack",
        _run_pack,
        "write a dataset's snapshots as records of arrays",
        **dataset_arg,
    )
    add_command(
        "verify",
        _run_verify,
        "check a written dataset and show its class counts",
        **dataset_arg,
    )
    add_command(
        "compare",
        _run_compare,
        "show what a rebuild changed",
        old="the old dataset",
        new="the new dataset",
        **output_arg,
    )

    for command_parser in (
        chronological,
        coverage,
        file_split,
        ingest,
        backtest,
        apply,
    ):
        command_parser.add_argument(
            "--schema",
            help="the columns to read and their types in DDL; inferred by default",
        )
        command_parser.add_argument(
            "--missing", nargs="*", metavar="TEXT", help="the texts that mean no value"
        )
    for command_parser in (
        chronological,
        stratified,
        coverage,
        file_split,
        ingest,
        backtest,
    ):
        command_parser.add_argument(
            "--time-format",
            action="append",
            default=[],
            help="one more Spark datetime pattern to try",
        )
    pack.add_argument(
        "--edges-per-part",
        type=int,
        help="cut snapshots into self-contained parts of this size",
    )
    stratified.add_argument(
        "--seed", type=int, default=SEED, help="decides which windows are drawn"
    )
    file_split.add_argument(
        "--refit",
        action="store_true",
        help="learn the features after the start of val has moved",
    )

    jobs_parser = subparsers.add_parser(
        "job", help="run a ready-made job over a folder of Parquet tables"
    )
    job_subparsers = jobs_parser.add_subparsers(
        required=True, dest="job", metavar="name"
    )
    for name, job_fn in discover_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, help=job_fn.__doc__.replace("%", "%%").replace("`", "")
        )
        job_parser.set_defaults(run=_run_job)
        job_parser.add_argument("tables", help="the folder of raw tables")
        job_parser.add_argument(
            "--output",
            help="a new folder for the whole result; by default its first rows are shown",
        )
    return parser

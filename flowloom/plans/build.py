"""The four jobs that build a verified dataset from CSV files.

Each run starts a new build in the output directory, and readers switch to it once it is complete.
With ``resume``, the run continues the latest build instead: finished outputs are reused, partially
written ones are rewritten, and a complete build is left unchanged. With ``only``, the run writes a
subset of `OUTPUTS` and leaves the rest to a later resumed run.
Additional keyword arguments are passed to the recipe.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import SparkSession

from flowloom.errors import InputError
from flowloom.operators.splits.by_file import FileSplitRules
from flowloom.operators.splits.stratified import SEED
from flowloom.plans.flow_recipes import (
    ChronologicalRecipe,
    CoverageRecipe,
    StratifiedRecipe,
)
from flowloom.plans.recipe import Recipe
from flowloom.plans.session_recipe import SessionRecipe
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.files import FileSystem
from flowloom.runtime.staging import with_measured_size
from flowloom.sinks.dataset import Dataset
from flowloom.sinks.state import save_state
from flowloom.sinks.versions import Version, Versions
from flowloom.sources.captures import Captures
from flowloom.sources.exports import CsvFormat, read_flow_export, read_session_folder
from flowloom.sources.lines import list_part_files

log = logging.getLogger(__name__)

OUTPUTS = ("state", "snapshots", "report", "dropped", "flat", "nodes", "edges")


def build_chronological_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    csv: CsvFormat = CsvFormat(),
    resume: bool = False,
    only: Collection[str] = OUTPUTS,
    **settings: Any,
) -> Dataset:
    """Build a chronologically split dataset from one flow export."""

    def make_recipe() -> Recipe:
        return ChronologicalRecipe(read_flow_export(spark, source, csv), **settings)

    tag = _build_tag(spark, "chronological", source, {"csv": csv, **settings})
    return build_dataset(spark, make_recipe, output, tag, resume=resume, only=only)


def build_stratified_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int = SEED,
    *,
    resume: bool = False,
    only: Collection[str] = OUTPUTS,
    **settings: Any,
) -> Dataset:
    """Build a dataset from a directory of Latin-1 flow exports, stratifying windows by dominant attack class."""

    def make_recipe() -> Recipe:
        return StratifiedRecipe(
            Captures.from_folder(spark, source).flow_table(), seed=seed, **settings
        )

    tag = _build_tag(spark, "stratified", source, {"seed": seed, **settings})
    return build_dataset(spark, make_recipe, output, tag, resume=resume, only=only)


def build_coverage_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    csv: CsvFormat = CsvFormat(),
    resume: bool = False,
    only: Collection[str] = OUTPUTS,
    **settings: Any,
) -> Dataset:
    """Build a dataset from the block of a flow export that contains every class, split to cover rare classes."""

    def make_recipe() -> Recipe:
        return CoverageRecipe(read_flow_export(spark, source, csv), **settings)

    tag = _build_tag(spark, "coverage", source, {"csv": csv, **settings})
    return build_dataset(spark, make_recipe, output, tag, resume=resume, only=only)


def build_file_split_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    csv: CsvFormat = CsvFormat(),
    file_rules: FileSplitRules = FileSplitRules(),
    resume: bool = False,
    only: Collection[str] = OUTPUTS,
    **settings: Any,
) -> Dataset:
    """Build a binary classification dataset from a directory of daily session exports, split by file."""

    def make_recipe() -> Recipe:
        return SessionRecipe(
            *read_session_folder(spark, source, csv, file_rules), **settings
        )

    tag = _build_tag(
        spark, "file-split", source, {"csv": csv, "file_rules": file_rules, **settings}
    )
    return build_dataset(spark, make_recipe, output, tag, resume=resume, only=only)


def build_dataset(
    spark: SparkSession,
    make_recipe: Callable[[], Recipe],
    output: str,
    tag: str = "",
    *,
    resume: bool = False,
    only: Collection[str] = OUTPUTS,
) -> Dataset:
    """Build and write the dataset for any recipe. Only a build with the same ``tag`` can be resumed."""
    if not set(only) <= set(OUTPUTS):
        raise ValueError(f"The outputs are {', '.join(OUTPUTS)}")
    store = Versions(spark, output)
    build = _find_resumable_build(store, tag) if resume else None
    build = build or store.begin(tag)
    dataset = Dataset(spark, build.path)
    if store.is_finished(build):
        log.info("The build in %s is already complete", build.path)
        return dataset

    # All tables in a build must share the same state and splits, and edges reference the written nodes.
    required = {"state", "snapshots", *only, *(["nodes"] if "edges" in only else [])}
    missing = {name for name in OUTPUTS if not dataset.has(name)}
    if missing & required:
        _write_outputs(make_recipe(), dataset, missing & required)
    if missing <= required:
        dataset.verify()
        store.finish(build)
        dataset.log_drops()
        dataset.log_report()
    return dataset


def _write_outputs(recipe: Recipe, dataset: Dataset, outputs: Collection[str]) -> None:
    """Write ``outputs``: first the splits, reports and fitted state, then the tables that depend on them."""

    def write_metadata() -> None:
        if "snapshots" in outputs:
            dataset.write("snapshots", recipe.snapshots)
        if "report" in outputs:
            dataset.write("report", recipe.report())
        if "dropped" in outputs:
            dataset.write("dropped", recipe.dropped())

    def write_state() -> None:
        if "state" in outputs:
            save_state(dataset.spark, recipe.state, dataset.state_root)

    if "snapshots" not in outputs:
        recipe.reuse_snapshots(dataset.table("snapshots"))
    if "state" not in outputs:
        recipe.reuse_state(dataset.state())
    run_concurrently(dataset.spark, write_metadata, write_state)
    _write_tables(recipe, dataset, outputs)


def _write_tables(recipe: Recipe, dataset: Dataset, outputs: Collection[str]) -> None:
    if "nodes" in outputs:
        dataset.write(
            "nodes", recipe.nodes(keep_sorted=True), ["window_start", "node_idx"]
        )
    write_tasks = []
    if "edges" in outputs:
        flat, edges = recipe.flat_and_edges(with_measured_size(dataset.table("nodes")))
        write_tasks.append(
            lambda: dataset.write("edges", edges, ["window_start", "edge_idx"])
        )
    if "flat" in outputs:
        df = flat if "edges" in outputs else recipe.flat()
        write_tasks.append(lambda: dataset.write_flat(df, recipe.state.scaler.names))
    run_concurrently(dataset.spark, *write_tasks)


def _build_tag(
    spark: SparkSession, recipe_name: str, source: str, settings: Mapping[str, Any]
) -> str:
    """Return the recipe name plus a hash of the settings and each input file's name, size and modification time."""
    fs = FileSystem(spark, source)
    if not fs.exists(source):
        raise InputError(f"{source} does not exist")
    exports = fs.children(source) if fs.is_folder(source) else [source]
    file_stats = [
        (part, *fs.stamp(part))
        for export in exports
        for part in list_part_files(fs, export)
    ]
    hash_input = repr((file_stats, sorted(settings.items())))
    return f"{recipe_name}-{hashlib.sha256(hash_input.encode()).hexdigest()[:10]}"


def _find_resumable_build(store: Versions, tag: str) -> Version | None:
    builds = store.started()
    if builds and builds[-1].tag != tag:
        raise InputError(
            f"The build in {builds[-1].path} had other input or settings and cannot be resumed"
        )
    return builds[-1] if builds else None

"""Scan CSV files of any size or name into headers and records. All file readers build on this module.

An export is a single file, or a folder of part files that each have a header. Files are read as lines, with
one task per block.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
)

from flowloom.functions.csv_fields import strip_carriage_return
from flowloom.runtime.files import FileSystem, base_name, literal_path
from flowloom.runtime.staging import local_table, materialize_with
from flowloom.sources.multiline import merge_multiline_records, ends_in_quoted_field

ENCODING = "ISO-8859-1"
CSV_SUFFIX = ".csv"

# Records from the same block of a part file are contiguous and ordered within a single partition.
LOCATION_COLUMNS = ("part_id", "block")

_SCHEME_AND_HOST = r"\A[^/]*(?://[^/]*)?"


class Header(NamedTuple):
    export_id: int
    part_id: int
    line: str


def decoded(col_name: str, encoding: str = ENCODING) -> Column:
    """Decode a column of raw bytes to strings."""
    return (
        make_valid_utf8(col_name)
        if encoding == "UTF-8"
        else decode(col(col_name).cast("binary"), encoding)
    )


def is_export_name(name: str) -> bool:
    return name.endswith(CSV_SUFFIX) and not name.startswith(".")


def list_part_files(fs: FileSystem, export_path: str) -> list[str]:
    """List an export's files in name order. In a folder, skip dotfiles and markers such as ``_SUCCESS``."""
    if not fs.is_folder(export_path):
        return [export_path]
    names = {path: base_name(path) for path in fs.children(export_path)}
    data_paths = [
        path
        for path, name in names.items()
        if is_export_name(name) or not name.startswith(("_", "."))
    ]
    return [part for path in data_paths for part in list_part_files(fs, path)]


def read_records(
    spark: SparkSession, exports: Mapping[int, Sequence[str]], encoding: str
) -> tuple[list[Header], DataFrame]:
    """Return the header of each part file in ``exports`` (keyed by export ID) and all non-empty records.

    Each record has an ``export_id``, the `LOCATION_COLUMNS`, a unique ``serial`` and its text in ``line``.
    Part IDs are assigned in input order.
    """
    lines, metrics = materialize_with(
        _scan_lines(spark, exports, encoding),
        n_open=count_if(ends_in_quoted_field("line")),
    )
    headers = (
        lines.where("block = 0")
        .groupBy("export_id", "part_id")
        .agg(min_by("line", "serial"), F.min("serial"))
    )
    header_rows = sorted(headers.collect(), key=lambda row: row.part_id)
    header_serials = local_table(spark, (row[3:] for row in header_rows), "serial long")
    records = lines.join(broadcast(header_serials), "serial", "left_anti")
    if metrics["n_open"]:
        records = merge_multiline_records(records)
    records = records.where(~col("line").isin("", "\r")).withColumn(
        "line", strip_carriage_return(col("line"))
    )
    return [Header(*row[:2], row[2].removesuffix("\r")) for row in header_rows], records


def _scan_lines(
    spark: SparkSession, exports: Mapping[int, Sequence[str]], encoding: str
) -> DataFrame:
    """Read all part files as lines. The listing is safe to broadcast, as Spark already tracks every file it scans."""
    export_ids = [export_id for export_id, parts in exports.items() for _ in parts]
    paths, options = _readable_paths(
        spark, [part for parts in exports.values() for part in parts]
    )
    listing = local_table(
        spark,
        zip(export_ids, range(len(export_ids)), paths),
        "export_id long, part_id long, file string",
    )
    lines = (
        spark.read.options(**options)
        .text(list(paths.values()), lineSep="\n")
        .select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            decoded("value", encoding).alias("line"),
        )
    )
    joined = lines.join(
        broadcast(listing),
        regexp_replace("uri", _SCHEME_AND_HOST, "") == col("file"),
        "left",
    )
    part_id = coalesce(
        "part_id",
        raise_error(concat(lit("A file that was not listed was read: "), "uri")),
    )
    return joined.select(
        "export_id", part_id.alias("part_id"), "block", "serial", "line"
    )


def _readable_paths(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[dict[str, str], dict[str, str]]:
    """Return Spark-readable paths, keyed by the path component of their URI, and the required reader options.

    Spark skips file names that start with ``_`` or ``.``, and Hadoop fails on colons during checksum lookup
    and glob matching. Such files are mounted under safe aliases with ViewFs, so nothing is copied or
    renamed.
    """
    fs = FileSystem(spark, paths[0])
    mount_table = uuid.uuid4().hex
    readable_paths = {}
    options = {"recursiveFileLookup": "true"}
    for index, path in enumerate(paths):
        name, uri = base_name(path), fs.uri(path)
        if name.startswith(("_", ".")) or ":" in name or literal_path(path) != path:
            alias = f"/{mount_table}-{index}" + "".join(
                re.findall(r"\.[a-z0-9]+\Z", name)
            )
            options[f"fs.viewfs.mounttable.{mount_table}.link.{alias}"] = uri
            options["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
            path = uri = f"viewfs://{mount_table}{alias}"
        readable_paths[re.sub(_SCHEME_AND_HOST, "", uri)] = path
    return readable_paths, options

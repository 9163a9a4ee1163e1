"""Read a directory of Latin-1 flow exports with differing headers.

Spark's CSV reader matches columns across files by position, which would silently misalign them.
Instead, all files are scanned once as text and each line is parsed using its own file's header.
The query plan is the same regardless of the number of files and headers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    nanvl,
    posexplode,
    struct,
    transform,
    when,
)

from flowloom.errors import InputError
from flowloom.functions.csv_fields import (
    parse_header,
    if_present,
    split_fields,
    suffix_duplicate_names,
)
from flowloom.functions.numbers import coerce_numeric, is_number_text, read_number
from flowloom.functions.text import string_array_literal
from flowloom.operators.columns import PACKET_HEADERS, FlowTable, resolve_column
from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_rows, number_slices
from flowloom.runtime.concurrency import lazy, run_concurrently
from flowloom.runtime.files import FileSystem, base_name
from flowloom.runtime.staging import local_table, materialize
from flowloom.sources.lines import (
    CSV_SUFFIX,
    ENCODING,
    LOCATION_COLUMNS,
    decoded,
    is_export_name,
    list_part_files,
    read_records,
)

ADMITTED = "admitted"

# Maps long-form endpoint headers to their canonical short forms.
HEADER_ALIASES = {
    "Source IP": "Src IP",
    "Destination IP": "Dst IP",
    "Source Port": "Src Port",
    "Destination Port": "Dst Port",
}
# Identifier and label columns, which are never used as features.
IDENTIFYING_HEADERS = (
    "Flow ID",
    "Src IP",
    "Src Port",
    "Dst IP",
    "Dst Port",
    "Timestamp",
    "Label",
)

_COLUMN_TO_HEADER = {
    "src_ip": "Src IP",
    "dst_ip": "Dst IP",
    "src_port": "Src Port",
    "time_text": "Timestamp",
    "label": "Label",
}


class CaptureColumn(NamedTuple):
    """A column in the merged schema of the admitted files."""

    column_name: str
    position: int
    n_files: int
    n_present: int
    is_numeric: bool
    feature_position: int | None
    is_packet_column: bool


_COLUMN_SCHEMA = (
    "column_name string, position int, n_files long, n_present long, is_numeric boolean,"
    " feature_position int, is_packet_column boolean"
)


class Captures:
    """The files in an export directory and their records.

    Args:
        headers: ``file_id``, ``file_name`` and ``header`` for each file.
        lines: ``file_id``, a unique ``row_id`` and ``line`` for each non-header line, plus ``record_no`` if known.
    """

    def __init__(self, headers: DataFrame, lines: DataFrame):
        self.headers = headers
        self.lines = lines

    @classmethod
    def from_tables(cls, files: DataFrame, lines: DataFrame) -> Captures:
        """Load captures from tables of raw header bytes and line bytes."""
        return cls(
            files.select(
                "file_id", "file_name", decoded("header_bytes").alias("header")
            ),
            lines.select(
                "file_id",
                col("line_id").alias("row_id"),
                decoded("line_bytes").alias("line"),
            ),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Captures:
        """Load the ``*.csv`` files in ``folder``. A large export may be a directory of part files with headers."""
        fs = FileSystem(spark, folder)
        paths = (
            path for path in fs.children(folder) if is_export_name(base_name(path))
        )
        exports = {base_name(path): list_part_files(fs, path) for path in paths}
        if not any(exports.values()):
            raise InputError(f"There is no CSV file in {folder}")
        return cls.from_files(spark, exports)

    @classmethod
    def from_files(
        cls, spark: SparkSession, exports: Mapping[str, Sequence[str]]
    ) -> Captures:
        """Load captures from a mapping of export names to part file paths."""
        export_names = list(exports)
        headers, records = read_records(
            spark, dict(enumerate(exports.values())), ENCODING
        )
        header_rows = [
            (header.part_id, export_names[header.export_id], header.line)
            for header in headers
        ]
        numbered_df = number_slices(
            records, "record_no", LOCATION_COLUMNS, ["export_id"], start=1, stored=True
        )
        return cls(
            local_table(
                spark, header_rows, "file_id long, file_name string, header string"
            ),
            numbered_df.selectExpr(
                "part_id AS file_id", "serial AS row_id", "record_no", "line"
            ),
        )

    def numbered(self) -> Captures:
        """Return a copy with ``record_no``, which numbers the non-empty lines of each file from 1."""
        records = self.lines.where("line != ''")
        return Captures(
            self.headers,
            number_rows(records, "record_no", ["row_id"], ["file_id"], start=1),
        )

    @lazy
    def files(self) -> DataFrame:
        """Each file's ``status`` and normalised ``column_names``. Files without a timestamp column are skipped."""
        file_name = col("file_name")
        is_csv = file_name.endswith(CSV_SUFFIX) & ~file_name.startswith(".")
        parsed_df = self.headers.withColumn(
            "names", parse_header(col("header"), HEADER_ALIASES)
        )
        has_timestamp = array_contains("names", _COLUMN_TO_HEADER["time_text"])
        status = (
            when(~is_csv, "not_csv")
            .when(has_timestamp, ADMITTED)
            .otherwise("no_timestamp")
        )
        names = when(is_csv, suffix_duplicate_names(col("names")))
        return materialize(
            parsed_df.select(
                "file_id",
                file_name,
                status.alias("status"),
                names.alias("column_names"),
            )
        )

    @lazy
    def columns(self) -> list[CaptureColumn]:
        """The merged schema in order of first appearance. A column with any non-numeric value is a string column."""
        spark = self.lines.sparkSession
        admitted_files = self.files.where(col("status") == ADMITTED)
        names_df = admitted_files.select(
            "file_name", posexplode("column_names").alias("place", "name")
        )
        header_stats_df = names_df.groupBy("name").agg(
            F.min(struct("file_name", "place")).alias("first"),
            count_distinct("file_name").alias("n_files"),
        )
        header_stats, profiles = run_concurrently(
            spark, header_stats_df.collect, self._profile_values
        )
        header_stats.sort(key=lambda row: row.first)
        packet_column = resolve_column(
            {row.name for row in header_stats}, PACKET_HEADERS
        )
        columns, n_features = [], 0
        for position, (name, _, n_files) in enumerate(header_stats):
            n_present, is_numeric = profiles.get(name, (0, True))
            is_feature = is_numeric and name not in IDENTIFYING_HEADERS
            feature_idx = n_features if is_feature else None
            columns.append(
                CaptureColumn(
                    name,
                    position,
                    n_files,
                    n_present,
                    is_numeric,
                    feature_idx,
                    name == packet_column,
                )
            )
            n_features += is_feature
        return columns

    def schema_table(self) -> DataFrame:
        return local_table(self.lines.sparkSession, self.columns, _COLUMN_SCHEMA)

    def admission(self) -> DataFrame:
        """Return `files` with ``n_records``, the number of non-empty lines per file."""
        counts = (
            self.lines.where("line != ''")
            .groupBy("file_id")
            .agg(count("*").alias("n_records"))
        )
        return self.files.join(counts, "file_id", "left").fillna(0, ["n_records"])

    def all_lines(self) -> DataFrame:
        """Return every line with its endpoints, timestamp, label and file ``status`` (null for unlisted files)."""
        return self._with_roles({}).drop("fields")

    def records(self) -> DataFrame:
        """Return the records of admitted files without their measures, which avoids schema inference."""
        return _admitted_records(self.all_lines())

    def flow_table(self) -> FlowTable:
        """Return `records` with the packet count and the merged schema's measures, null where a file lacks one."""
        if not self.columns:
            raise InputError(
                f"No CSV file has a {_COLUMN_TO_HEADER['time_text']} column"
            )
        features = [
            column.column_name
            for column in self.columns
            if column.feature_position is not None
        ]
        packet_column = next(
            (column.column_name for column in self.columns if column.is_packet_column),
            None,
        )
        indices = {
            "packets": _column_index(lit(packet_column).cast("string")),
            "measures": transform(string_array_literal(features), _column_index),
        }
        values = {
            "packets": coerce_numeric(_text_at("packets")),
            "measures": transform("measures", _measure_at),
        }
        flows = (
            _admitted_records(self._with_roles(indices))
            .withColumns(values)
            .drop("fields")
        )
        return FlowTable(flows, tuple(features), packet_column)

    def _split_lines(self, files: DataFrame, lookup_cols: list[str]) -> DataFrame:
        lines = lookup_join(self.lines, files, ["file_id"], ["status", *lookup_cols])
        return lines.withColumn("fields", split_fields(col("line")))

    def _with_roles(self, extra_indices: dict[str, Column]) -> DataFrame:
        """Split lines and extract endpoints, timestamp and label. Indices are resolved per file, not per line."""
        indices = {
            name: _column_index(lit(header))
            for name, header in _COLUMN_TO_HEADER.items()
        } | extra_indices
        lines = self._split_lines(
            self.files.withColumns(indices), ["file_name", *indices]
        )
        extracted_df = lines.withColumns(
            {name: _text_at(name) for name in _COLUMN_TO_HEADER}
        )
        return extracted_df.withColumn("src_port", coerce_numeric(col("src_port")))

    def _profile_values(self) -> dict[str, tuple[int, bool]]:
        """Return each populated column's count of non-missing values and whether they are all numeric."""
        records = _admitted_records(self._split_lines(self.files, ["column_names"]))
        values_df = records.select(
            "column_names", posexplode("fields").alias("place", "text")
        )
        present_df = values_df.where(if_present(col("text")).isNotNull())
        is_non_numeric = ~is_number_text(col("text"))
        profiles = present_df.groupBy(get("column_names", "place")).agg(
            count("*"), count_if(is_non_numeric)
        )
        return {
            name: (n_present, n_non_numeric == 0)
            for name, n_present, n_non_numeric in profiles.collect()
        }


def _admitted_records(lines: DataFrame) -> DataFrame:
    return lines.where((col("status") == ADMITTED) & (col("line") != "")).drop(
        "file_id", "status", "line"
    )


def _column_index(name: Column) -> Column:
    """Return a column's zero-based index in the file header, or -1 (which matches no field) if it is absent."""
    return array_position("column_names", name).cast("int") - 1


def _text_at(place: str) -> Column:
    return if_present(get("fields", place))


def _measure_at(place: Column) -> Column:
    """Parse a field as a double or null. In a numeric column, any unparseable value is a missing-value token."""
    return nanvl(read_number(get("fields", place)), lit(None).cast("double"))

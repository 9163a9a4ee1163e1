"""Read CSV exports of flows and sessions.

An export is a CSV file with a header, or a folder of part files that each have a header. Columns are matched
by name using each part's own header. A column missing from a part is null for that part's rows.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    lit,
    lower,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from flowloom.errors import InputError
from flowloom.functions.csv_fields import (
    MISSING_TOKENS,
    parse_header,
    if_present,
    suffix_duplicate_names,
)
from flowloom.functions.numbers import coerce_numeric, is_number_text, read_number
from flowloom.operators.columns import FlowTable, require_columns
from flowloom.operators.encoding import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    PAYLOAD_LENGTH_COLUMNS,
)
from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_slices
from flowloom.operators.splits.by_file import UNUSED, FileSplitRules, split_by_file
from flowloom.runtime.files import FileSystem, base_name
from flowloom.runtime.staging import local_table
from flowloom.sources.lines import (
    LOCATION_COLUMNS,
    Header,
    list_part_files,
    read_records,
)

log = logging.getLogger(__name__)

# Maps flow meter CSV headers to canonical column names.
FLOW_HEADERS = {
    "Flow ID": "flow_id",
    "Src IP": "src_ip",
    "Source IP": "src_ip",
    "Src Port": "src_port",
    "Source Port": "src_port",
    "Dst IP": "dst_ip",
    "Destination IP": "dst_ip",
    "Dst Port": "dst_port",
    "Destination Port": "dst_port",
    "Timestamp": "time_text",
    "Label": "label",
}

# Maps session export headers to canonical column names.
SESSION_HEADERS = {
    "generated": "created_text",
    "appName": "app_name",
    "source": "src_ip",
    "destination": "dst_ip",
    "sourcePort": "src_port",
    "destinationPort": "dst_port",
    "protocolName": "protocol_name",
    "startDateTime": "start_text",
    "stopDateTime": "stop_text",
    "totalSourcePackets": "src_packets",
    "totalDestinationPackets": "dst_packets",
    "sourceTCPFlagsDescription": "src_flags",
    "destinationTCPFlagsDescription": "dst_flags",
    "sourcePayloadAsUTF": "src_payload_text",
    "destinationPayloadAsUTF": "dst_payload_text",
    "sourcePayloadAsBase64": "src_payload_b64",
    "destinationPayloadAsBase64": "dst_payload_b64",
    "Label": "label",
}

# During schema inference, these columns have fixed types regardless of their values.
_STRING_COLUMNS = (
    *("flow_id", "src_ip", "dst_ip", "time_text", "start_text", "stop_text", "label"),
    *(*FLAG_COLUMNS, *CATEGORICAL_COLUMNS, *PAYLOAD_LENGTH_COLUMNS),
)
_NUMERIC_COLUMNS = ("src_port", "dst_port")
_INTEGER_COLUMNS = ("row_id", "record_id", "file_id")

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_READ_OPTIONS = {
    # With a null marker that never occurs in the data, an empty field is null while "" stays an empty string.
    "nullValue": "\0null\0",
    # This defaults to the NUL character, which would then be stripped from quoted payloads.
    "charToEscapeQuoteEscaping": '"',
}


@dataclass(frozen=True)
class CsvFormat:
    """Options for reading a CSV export.

    Attributes:
        schema: The columns to read and their types, matched by name. If omitted, types are inferred
            from all values in an extra pass.
        missing: Strings to treat as null, in addition to unquoted empty fields. Defaults to
            `MISSING_TOKENS` when types are inferred, and to none when a schema is given.
        encoding: The character encoding.
    """

    schema: StructType | None = None
    missing: Sequence[str] | None = None
    encoding: str = "UTF-8"


def read_export(
    spark: SparkSession, path: str, renames: Mapping[str, str], csv: CsvFormat
) -> DataFrame:
    """Read one export and apply ``renames`` to its headers. Add a ``row_id`` in file order if it has none."""
    return _read_exports(spark, {0: path}, renames, csv)


def read_flow_export(
    spark: SparkSession, path: str, csv: CsvFormat = CsvFormat()
) -> FlowTable:
    """Read one flow export and detect its measure columns."""
    return FlowTable.from_columns(read_export(spark, path, FLOW_HEADERS, csv))


def read_session_folder(
    spark: SparkSession,
    folder: str,
    csv: CsvFormat = CsvFormat(),
    rules: FileSplitRules = FileSplitRules(),
) -> tuple[DataFrame, DataFrame]:
    """Return the sessions and `split_by_file` result for a folder of daily exports. Unused files are not opened."""
    paths = FileSystem(spark, folder).children(folder)
    listing = local_table(
        spark, enumerate(map(base_name, paths)), "file_id long, file_name string"
    )
    file_splits = split_by_file(listing, rules)
    used_files = (
        file_splits.where(col("split") != UNUSED)
        .orderBy("file_rank")
        .take(sum(rules.counts))
    )
    exports = {row.file_id: paths[row.file_id] for row in used_files}
    return (
        _read_exports(spark, exports, SESSION_HEADERS, csv, file_id="export_id"),
        file_splits,
    )


def _read_exports(
    spark: SparkSession,
    exports: Mapping[int, str],
    renames: Mapping[str, str],
    csv: CsvFormat,
    **extra_cols: str,
) -> DataFrame:
    """Read exports, keyed by ID, into one DataFrame. ``extra_cols`` maps output names to `read_records` columns."""
    fs = FileSystem(spark, next(iter(exports.values())))
    part_files = {
        export_id: list_part_files(fs, path) for export_id, path in exports.items()
    }
    _require_headers(
        exports, [export_id for export_id in exports if part_files[export_id]]
    )
    headers, records = read_records(spark, part_files, csv.encoding)
    _require_headers(exports, {header.export_id for header in headers})

    layouts = _parse_column_names(spark, headers, renames)
    types = {
        renames.get(field.name, field.name): field.dataType
        for field in csv.schema or ()
    }
    for layout in layouts.values():
        require_columns(layout, list(types), "these columns of its schema")
    all_names = dict.fromkeys(name for layout in layouts.values() for name in layout)
    names = [
        name
        for name in all_names
        if name not in extra_cols and (name in types or not types)
    ]
    if "row_id" not in names:
        records, extra_cols["row_id"] = (
            number_slices(records, "row_id", LOCATION_COLUMNS, start=1, stored=True),
            "row_id",
        )

    null_tokens = (
        csv.missing if csv.missing is not None else () if types else MISSING_TOKENS
    )
    parsed = _split(records, headers, layouts, names)
    raw_cols = {
        name: if_present(col(f"_{index}"), null_tokens)
        for index, name in enumerate(names)
    }
    cols = (
        {name: raw_cols[name].try_cast(types[name]) for name in names}
        if types
        else _infer_types(parsed, raw_cols)
    )
    return parsed.select(
        *_alias_columns(
            cols | {name: col(source) for name, source in extra_cols.items()}, renames
        )
    )


def _require_headers(
    exports: Mapping[int, str], ids_with_header: Collection[int]
) -> None:
    for export_id, path in exports.items():
        if export_id not in ids_with_header:
            raise InputError(f"{path} has no header")


def _parse_column_names(
    spark: SparkSession, headers: list[Header], renames: Mapping[str, str]
) -> dict[str, list[str]]:
    """Map each distinct header line to its normalised column names."""
    header_lines = local_table(
        spark, dict.fromkeys((header.line,) for header in headers), "line string"
    )
    parsed = header_lines.withColumn("names", parse_header(col("line"), renames))
    return dict(parsed.select("line", suffix_duplicate_names(col("names"))).collect())


def _split(
    records: DataFrame,
    headers: list[Header],
    layouts: dict[str, list[str]],
    names: list[str],
) -> DataFrame:
    """Parse the fields in ``names`` into string columns ``_0``, ``_1``, ..., in one pass for all header layouts."""
    layout_ids = {line: layout_id for layout_id, line in enumerate(layouts)}
    if len(layouts) > 1:
        rows = ((header.part_id, layout_ids[header.line]) for header in headers)
        part_layouts = local_table(
            records.sparkSession, rows, "part_id long, layout int"
        )
        records = lookup_join(records, part_layouts, ["part_id"], ["layout"])
    else:
        records = records.withColumn("layout", lit(0))

    def extract_field(name: str) -> Column:
        positions = (
            (i, layout.index(name))
            for i, layout in enumerate(layouts.values())
            if name in layout
        )
        return expr(
            f"CASE layout {' '.join(f'WHEN {i} THEN fields._{pos}' for i, pos in positions)} END"
        )

    widest_schema = ", ".join(
        f"_{index} string" for index in range(max(map(len, layouts.values())))
    )
    parsed = records.withColumn(
        "fields", from_csv("line", widest_schema, {**CSV_DIALECT, **_READ_OPTIONS})
    )
    return parsed.withColumns(
        {f"_{index}": extract_field(name) for index, name in enumerate(names)}
    )


def _infer_types(df: DataFrame, raw_cols: Mapping[str, Column]) -> dict[str, Column]:
    """Convert columns whose non-null values are all numeric to numbers, and log those inferred as strings."""
    candidates = [
        name
        for name in raw_cols
        if name not in (*_STRING_COLUMNS, *_NUMERIC_COLUMNS, *_INTEGER_COLUMNS)
    ]
    values = df.select(
        posexplode(
            array(*(raw_cols[name] for name in candidates)).cast("array<string>")
        )
    )
    non_numeric = (
        values.where(~is_number_text(col("col")) & (lower("col") != "nan"))
        .groupBy("pos")
        .count()
    )
    non_numeric_counts = {
        candidates[index]: count for index, count in sorted(non_numeric.collect())
    }
    for name, count in non_numeric_counts.items():
        log.info(
            "The column %s is read as text, since %d of its values are no numbers",
            name,
            count,
        )

    def cast_column(name: str, column: Column) -> Column:
        if name in _INTEGER_COLUMNS:
            return column.cast("long")
        if name in _NUMERIC_COLUMNS:
            return when(column.isNotNull(), coerce_numeric(column))
        return (
            column
            if name in _STRING_COLUMNS or name in non_numeric_counts
            else read_number(column)
        )

    return {name: cast_column(name, column) for name, column in raw_cols.items()}


def _alias_columns(
    cols: Mapping[str, Column], renames: Mapping[str, str]
) -> list[Column]:
    """Alias columns, suffixing duplicates that differ only in case since Spark is case-insensitive; see `header_of`."""
    canonical_names = {*renames.values(), *_INTEGER_COLUMNS}
    name_counts = Counter()
    aliased = {}
    for name in sorted(cols, key=lambda name: name not in canonical_names):
        name_counts[name.lower()] += 1
        occurrence = name_counts[name.lower()]
        unique_name, metadata = (
            (f"{name}~{occurrence}", {"header": name})
            if occurrence > 1
            else (name, None)
        )
        aliased[name] = cols[name].alias(unique_name, metadata=metadata)
    return [aliased[name] for name in cols]

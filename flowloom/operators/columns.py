"""Resolution of column roles in a flow table: identifier, measure or packet count."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import NumericType, StructField

from flowloom.errors import InputError
from flowloom.functions.numbers import double_array, pack_columns
from flowloom.functions.text import quoted
from flowloom.names import COLLECTION

REQUIRED_FLOW_COLUMNS = ("src_ip", "dst_ip", "time_text", "label")
OPTIONAL_FLOW_COLUMNS = ("row_id", "record_id", "exported_at", "src_port", "dst_port")
IGNORED_FLOW_COLUMNS = ("flow_id", "label_1", "label.1")

# Headers that flow meters use for the sent packet count, in order of preference.
PACKET_HEADERS = (
    "Total Fwd Packets",
    "Total Fwd Packet",
    "Tot Fwd Pkts",
    "Fwd Packets",
    "Total Fwd Pkts",
)
PACKET_COLUMN = "total_fwd_packets"


def require_columns(
    available: Collection[str], required: Sequence[str], description: str
) -> None:
    """Raise `InputError` if any of the ``required`` columns is missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"The input lacks {description}: {', '.join(missing)}")


def header_of(field: StructField) -> str:
    """Return a column's original file header, which Spark cannot use if another differs from it only in case."""
    return field.metadata.get("header", field.name)


def resolve_column(available: Collection[str], candidates: Sequence[str]) -> str | None:
    """Return the first of ``candidates`` found in ``available``, or None."""
    return next((name for name in candidates if name in available), None)


def select_features(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the names of the numeric columns not in ``exclude``, in schema order."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in exclude]


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Spark pushes a predicate through a projection by duplicating the projected expression, but it cannot
    push a predicate on generated columns through a generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


@dataclass(frozen=True)
class FlowTable:
    """Raw flows in the canonical schema that all flow recipes accept.

    ``rows`` has ``src_ip``, ``dst_ip``, ``src_port``, ``time_text``, ``label``, ``packets`` and
    ``measures``, plus the identifier columns. The measures are packed into one array, in the order of
    ``measure_names``, because an export's headers may not be usable as Spark column names.
    """

    rows: DataFrame
    measure_names: tuple[str, ...]
    packet_column: str | None

    @classmethod
    def from_columns(cls, df: DataFrame) -> FlowTable:
        """Treat every numeric column without another role as a measure. Absent port and packet columns default to 0."""
        available = df.columns
        require_columns(available, REQUIRED_FLOW_COLUMNS, "the columns")
        role_cols = [
            name
            for name in (*OPTIONAL_FLOW_COLUMNS, *REQUIRED_FLOW_COLUMNS)
            if name in available
        ]
        measure_cols = select_features(df, exclude=(*role_cols, *IGNORED_FLOW_COLUMNS))
        name_by_header = {header_of(field): field.name for field in df.schema}
        packet_column = resolve_column(name_by_header, (*PACKET_HEADERS, PACKET_COLUMN))
        packets = (
            col(quoted(name_by_header[packet_column])).try_cast("double")
            if packet_column
            else lit(0.0)
        )
        flows_df = df.select(
            *role_cols,
            packets.alias("packets"),
            pack_columns(measure_cols).alias("measures"),
        )
        if "src_port" not in available:
            flows_df = flows_df.withColumn("src_port", lit(0).cast("long"))
        return cls(
            flows_df,
            tuple(header_of(df.schema[name]) for name in measure_cols),
            packet_column,
        )

    def with_measures(self, names: Sequence[str]) -> FlowTable:
        """Select exactly the measures in ``names``, in that order; raise `InputError` if any is missing."""
        if tuple(names) == self.measure_names:
            return self
        require_columns(self.measure_names, names, "the saved features")
        measures = double_array(
            f"measures[{self.measure_names.index(name)}]" for name in names
        )
        return replace(
            self,
            rows=self.rows.withColumn("measures", measures),
            measure_names=tuple(names),
        )

    def followed_by(self, other: FlowTable) -> FlowTable:
        """Union with the later collection ``other``, adding `COLLECTION` because their row IDs may collide."""
        dfs = (
            self.rows,
            other.with_measures(self.measure_names).rows.select(self.rows.columns),
        )
        first_df, second_df = (
            df.withColumn(COLLECTION, lit(index)) for index, df in enumerate(dfs)
        )
        return replace(self, rows=first_df.union(second_df))

"""Assign daily files to splits, ordered by the day number in the file name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract,
)

from flowloom.errors import InputError
from flowloom.names import SPLITS
from flowloom.operators.numbering import number_rows
from flowloom.runtime.staging import materialize, get_size

UNUSED = "unused"


@dataclass(frozen=True)
class FileSplitRules:
    """``day_pattern`` captures the day in a file name; ``counts`` holds the train, val and test file counts."""

    day_pattern: str = r"Jun(\d{1,2})"
    counts: tuple[int, int, int] = (4, 1, 1)


def split_by_file(
    files: DataFrame, rules: FileSplitRules = FileSplitRules()
) -> DataFrame:
    """Filter a file listing to CSV files and add ``day_number``, ``file_rank`` and ``split``.

    Files without a day sort last, and ties are broken by name. Files after the test split are marked ``unused``.
    """
    day = regexp_extract("file_name", rules.day_pattern, 1).try_cast("int")
    csv_files = materialize(
        files.where(lower("file_name").endswith(".csv")).withColumn("day_number", day)
    )
    splits = [split for split, count in zip(SPLITS, rules.counts) for _ in range(count)]
    if get_size(csv_files).rows < len(splits):
        raise InputError(
            f"Splitting by file needs at least {len(splits)} CSV files, found {get_size(csv_files).rows}"
        )
    ranked = number_rows(
        csv_files, "file_rank", [asc_nulls_last("day_number"), "file_name", "file_id"]
    )
    rank = col("file_rank").cast("int")
    split = coalesce(get(lit(splits), rank), lit(UNUSED))
    return materialize(ranked.withColumns({"file_rank": rank, "split": split}))

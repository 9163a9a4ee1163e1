"""Write stored tables back out, unchanged, in their source file layout.

This lets file-based jobs run on traffic that is archived as tables. A file too large for one
task to write becomes a folder of part files with the same name, which all readers accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, floor, lit, when

from flowloom.errors import InputError
from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_rows
from flowloom.runtime.files import FileSystem
from flowloom.runtime.limits import max_group_rows
from flowloom.runtime.staging import materialize, scratch_folder
from flowloom.sources.exports import CSV_DIALECT, CsvFormat

_LINE_END = "\r\n"
_GROUPS_PER_PART = 4


def write_csv_export(df: DataFrame) -> tuple[str, CsvFormat]:
    """Write a DataFrame as a CSV export in the shared scratch folder; return its path and CSV format."""
    path = scratch_folder(df.sparkSession, "export")
    df.write.options(**CSV_DIALECT).csv(path)
    return path, CsvFormat(df.schema)


def write_session_files(files: DataFrame, sessions: DataFrame) -> tuple[str, CsvFormat]:
    """Write each listed file's sessions under its file name; return the output folder and CSV format."""
    root = scratch_folder(files.sparkSession, "sessions")
    rebalanced = sessions.withColumn("of_file", col("file_id")).hint(
        "rebalance", "of_file"
    )
    rebalanced.write.partitionBy("of_file").options(**CSV_DIALECT).csv(f"{root}/parts")
    files_with_header = files.withColumn(
        "header_bytes", lit(",".join(sessions.columns).encode())
    )
    return _rename_part_files(files_with_header, root), CsvFormat(sessions.schema)


def write_capture_files(files: DataFrame, lines: DataFrame) -> str:
    """Write each listed file byte for byte, starting with its header; return the output folder."""
    spark = files.sparkSession
    root = scratch_folder(spark, "captures")
    files = materialize(files)
    lines_per_part = _GROUPS_PER_PART * max_group_rows(spark)
    numbered = number_rows(lines, "line_no", ["line_id"], ["file_id"])
    with_part = numbered.withColumn("part", floor(col("line_no") / lines_per_part))
    with_header = lookup_join(
        with_part, files, ["file_id"], ["header_bytes"], how="inner"
    )
    header_and_line = concat("header_bytes", lit(_LINE_END.encode()), "line_bytes")
    content = when(col("line_no") % lines_per_part == 0, header_and_line).otherwise(
        col("line_bytes")
    )
    (
        with_header.select(
            col("file_id").alias("of_file"), "part", "line_no", content.cast("string")
        )
        .repartition("of_file", "part")
        .sortWithinPartitions("of_file", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("of_file", "part")
        .text(f"{root}/parts", lineSep=_LINE_END)
    )
    return _rename_part_files(files, root, "part=*/")


def _rename_part_files(files: DataFrame, root: str, subfolder_glob: str = "") -> str:
    """Move the part files under ``root`` to their target names. Write a header-only file if there are no parts."""
    fs = FileSystem(files.sparkSession, root)
    folder = f"{root}/files"
    fs.make_folder(folder)
    for file in files.toLocalIterator():
        if "/" in file.file_name or not file.file_name.strip("."):
            raise InputError(f"{file.file_name!r} cannot be the name of a file")
        target = f"{folder}/{file.file_name}"
        written_paths = fs.paths(
            f"{root}/parts/of_file={file.file_id}", f"{subfolder_glob}part-*"
        )
        part_paths = sorted(written_paths, key=_part_sort_key)
        if len(part_paths) > 1:
            fs.make_folder(target)
            target_paths = [
                f"{target}/part-{index:06d}" for index in range(len(part_paths))
            ]
        else:
            target_paths = [target]
        if not part_paths:
            fs.create(target_paths[0], bytes(file.header_bytes) + _LINE_END.encode())
        for part_path, target_path in zip(part_paths, target_paths):
            fs.move(part_path, target_path)
    return folder


def _part_sort_key(path: str) -> tuple[int, str]:
    """Return a sort key that orders ``part=9`` before ``part=10``."""
    return len(path.rsplit("/", 1)[0]), path

"""Read and write purchase files: UTF-8 CSV (RFC 4180) with a header row. All values are read as strings.

Quoted values may span lines, so Spark reads each file in one task. Deliver a large feed as many files or, if its values
contain no line breaks, set ``spark.mandilake.csv.multiLine`` to false so that Spark can split large files. Records may
end in CRLF or LF, and values are preserved exactly.

The landing date is parsed from file names such as ``purchases_2026-03-31.csv``. Other files fall back to their
modification time, which changes when they are copied.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, left, lit, substring_index, to_date, when

from mandilake.operators.reshape import union_by_name
from mandilake.sources.folders import SharedPath
from mandilake.sources.schemas import (
    FEED_COLUMNS,
    FILE_SCHEMA,
    SchemaDriftError,
    build_string_schema,
)

MULTI_LINE_CONF_KEY = "spark.mandilake.csv.multiLine"

_HEADER_BYTES = 8192
_HEADER_WITH_CR_LF = re.compile(rb"[^\x00-\x1f]+\r\n")
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Validate every file's header against the schema instead of mapping its columns by position.
    "enforceSchema": "false",
}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the first file at ``path``. The other files' headers are validated on read."""
    _require_files(spark, path)
    return spark.read.options(**_get_read_options(spark)).csv(path).columns


def read_files(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Read the feed columns from files with the given ``header``, adding each file's landing date."""
    return read_listed_files(spark.read.load(path, "binaryFile"), header)


def read_listed_files(
    files: DataFrame, header: Sequence[str] = FEED_COLUMNS
) -> DataFrame:
    """Read the feed columns and landing date from the files listed in the ``path`` column of ``files``."""
    spark = files.sparkSession
    options = _get_read_options(files.sparkSession)
    paths_by_line_sep: dict[str | None, list[str]] = {None: []}
    for (path,) in files.select("path").collect():
        # Unless lineSep is set to CRLF, Spark normalizes CRLF inside quoted values to LF.
        line_sep = (
            "\r\n"
            if _HEADER_WITH_CR_LF.match(SharedPath(spark, path).head(_HEADER_BYTES))
            else None
        )
        paths_by_line_sep.setdefault(line_sep, []).append(
            _GLOB_CHARACTER.sub(r"\\\g<0>", path)
        )
    columns = [*(name for name in FEED_COLUMNS if name in header), _landing_date()]
    return union_by_name(
        spark.read.schema(build_string_schema(header))
        .options(**options)
        .csv(paths, lineSep=line_sep)
        .select(*columns)
        for line_sep, paths in paths_by_line_sep.items()
    )


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files, raising ``SchemaDriftError`` unless the header matches ``FEED_COLUMNS`` in names and order."""
    header = read_header(spark, path)
    if header != list(FEED_COLUMNS):
        raise SchemaDriftError(
            f"{path} has the columns {header}, expected {list(FEED_COLUMNS)}"
        )
    return read_files(spark, path, header)


def stream_file_paths(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream that emits the ``path`` of each file in a landing directory once."""
    _require_files(spark, path)
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return reader.load(path, "binaryFile", FILE_SCHEMA).select("path")


def write_files(df: DataFrame, path: str) -> None:
    """Append ``df`` to ``path`` as CSV files."""
    df.write.mode("append").options(**_CSV_OPTIONS).csv(path)


def _get_read_options(spark: SparkSession) -> dict[str, str]:
    return {**_CSV_OPTIONS, "multiLine": spark.conf.get(MULTI_LINE_CONF_KEY, "true")}


def _landing_date() -> Column:
    filename_date = left(substring_index("_metadata.file_name", "_", -1), lit(10))
    filename_date = when(
        filename_date.like("____-__-__"), filename_date.try_cast("date")
    )
    return coalesce(filename_date, to_date("_metadata.file_modification_time")).alias(
        "landed_on"
    )


def _require_files(spark: SparkSession, path: str) -> None:
    if SharedPath(spark, path).last_match() is None:
        raise FileNotFoundError(f"no purchase files at {path}")

"""Read and write CSV files with a header: UTF-8, yyyy-MM-dd dates, doubled quotes and an empty field for null."""

import operator
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    when,
)

from provendor.sources import files
from provendor.sources.schemas import TableSpec

# Chosen so that strings round-trip, including leading and trailing whitespace, backslashes and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark cannot split a multiline CSV file across tasks, so files are kept small.
_ROWS_PER_FILE = 250_000

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Spark's cast alone would also accept a bare year, a spreadsheet serial date, or a date with trailing text.
DATE_REGEX = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Enough optional decimal places to format any double without scientific notation.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 340


def write_csv(
    rows: DataFrame, path: str, rows_per_file: int = _ROWS_PER_FILE, gzip: bool = False
) -> None:
    """Write rows as a new folder of CSV files, each with a header. Numbers never use scientific notation.

    If ``rows_per_file`` is 0, each partition becomes one file regardless of size. With ``gzip``, the files end
    in ``.csv.gz``; ``read_csv`` accepts both compressed and uncompressed files.
    """
    df = rows.withColumns(
        {
            name: _format_plain_number(rows[name])
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )
    options = _CSV_OPTIONS | _GZIP_OPTIONS if gzip else _CSV_OPTIONS
    df.write.options(
        **options, dateFormat="yyyy-MM-dd", maxRecordsPerFile=rows_per_file
    ).csv(path)


def _format_plain_number(value: Column) -> Column:
    # Java formats doubles in this range without scientific notation, and casting is faster than format_number.
    in_plain_range = (value == 0) | F.abs(value).between(0.001, 9_999_999)
    formatted = call_function("format_number", value, lit(_PLAIN_NUMBER_FORMAT))
    return when(in_plain_range, value.cast("string")).otherwise(formatted)


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    optional: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read a CSV file or folder into the schema of ``spec``, matching columns by header name.

    Missing columns take their defaults and unparseable values become null; with ``strict``, an unparseable date fails
    the query instead. A missing path raises an error, or returns an empty DataFrame if ``optional``. A file whose
    header matches no schema column raises an error, since all its values would be lost. An empty file yields no rows.
    """
    if not files.exists(spark, path):
        if optional:
            return spec.empty(spark)
        raise FileNotFoundError(f"No CSV file for {spec.name} at {path}")
    return read_csv_files(spark, [path], spec, strict)


def read_csv_files(
    spark: SparkSession, paths: list[str], spec: TableSpec, strict: bool = False
) -> DataFrame:
    """Read multiple existing paths as ``read_csv`` does, matching each file's columns by its own header."""

    def read_file_group(group_paths: list[str]) -> DataFrame:
        raw_df = spark.read.options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False
        ).csv(group_paths)
        if raw_df.columns and spec.columns.keys().isdisjoint(raw_df.columns):
            raise ValueError(
                f"The header of {unquote(raw_df.inputFiles()[0])} names no column of {spec.name}"
            )
        parsed_df = coerce_dates(
            apply_defaults(raw_df, spec), spec.columns_of("date"), strict
        )
        return parsed_df.select(
            *(col(name).try_cast(dtype) for name, dtype in spec.columns.items())
        )

    return reduce(
        DataFrame.union,
        map(read_file_group, _group_files_by_header(spark, paths, spec)),
    )


def _group_files_by_header(
    spark: SparkSession, paths: list[str], spec: TableSpec
) -> list[list[str]]:
    """Group files by header, collecting one row per file from the executors. A headerless file gets its own group."""
    lines = spark.read.text(paths)
    ungrouped_files = {urlsplit(uri)[1:]: unquote(uri) for uri in lines.inputFiles()}
    if len(ungrouped_files) < 2:
        return [paths]
    # A header must contain a column name. Filtering on this drops nearly all records before the aggregation.
    has_column_name = reduce(operator.or_, map(col("value").contains, spec.columns))
    header_candidates = lines.filter(
        (col("_metadata.file_block_start") == 0) & has_column_name
    )
    indexed_df = header_candidates.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("line")
    )
    files_by_header = defaultdict(list)
    for path, header in (
        indexed_df.groupBy("file_path").agg(min_by("value", "line")).collect()
    ):
        files_by_header[header].append(ungrouped_files.pop(urlsplit(path)[1:]))
    return [*files_by_header.values(), *([path] for path in ungrouped_files.values())]


def apply_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the schema columns missing from ``rows``, filled with their default or null. Existing nulls are preserved."""
    existing_cols = set(rows.columns)
    missing_cols = {
        name: dtype for name, dtype in spec.columns.items() if name not in existing_cols
    }
    return rows.withColumns(
        {
            name: lit(spec.defaults.get(name)).cast(dtype)
            for name, dtype in missing_cols.items()
        }
    )


def coerce_dates(
    rows: DataFrame, columns: Iterable[str], strict: bool = False
) -> DataFrame:
    """Parse ``columns`` as yyyy-MM-dd dates. Invalid values become null, or fail the query if ``strict``."""
    dates = {
        name: when(rows[name].rlike(DATE_REGEX), rows[name].try_cast("date"))
        for name in columns
    }
    if strict:
        dates = {
            name: date_or_error(parsed, rows[name], name)
            for name, parsed in dates.items()
        }
    return rows.withColumns(dates)


def date_or_error(parsed: Column, raw: Column, column_name: str) -> Column:
    """Return the ``parsed`` date, or fail the query with ``column_name`` and the ``raw`` value if parsing failed."""
    error = raise_error(concat(lit(f"Unreadable date in {column_name}: "), raw))
    return when(raw.isNotNull() & parsed.isNull(), error).otherwise(parsed)

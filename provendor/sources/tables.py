"""Finding and reading tables in a data folder.

A data folder stores each table as ``NAME.parquet`` or ``NAME.csv``, either a single file or a folder of files. A job's
output folder can also be used, in which case its current version is read. Month-partitioned and bucketed tables are
detected automatically.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from provendor.sources import files, schemas
from provendor.sources.bucketed import is_bucketed, read_bucketed
from provendor.sources.csv_files import read_csv_files
from provendor.sources.json_files import load_document, write_document
from provendor.sources.monthly import MONTH, filter_by_date_range
from provendor.sources.schemas import TableSpec
from provendor.sources.versions import find_current_version, new_version


def pin_version(spark: SparkSession, folder: str) -> str:
    """Return the current version's path so a job reads a consistent snapshot, or ``folder`` if it is unversioned."""
    return find_current_version(spark, folder) or folder


def find_table(spark: SparkSession, folder: str, spec: TableSpec) -> str | None:
    """Return a table's path, preferring Parquet over CSV, or None if it is not found."""
    for path in (f"{folder}/{spec.name}.parquet", f"{folder}/{spec.name}.csv"):
        if files.exists(spark, path):
            return path
    version = find_current_version(spark, folder)
    return find_table(spark, version, spec) if version else None


def require_tables(
    spark: SparkSession, folder: str, specs: Iterable[TableSpec]
) -> list[str]:
    """Return the paths of the given tables, or raise ``FileNotFoundError`` listing all missing tables."""
    paths = {spec.name: find_table(spark, folder, spec) for spec in specs}
    missing = [name for name, path in paths.items() if path is None]
    if missing:
        raise FileNotFoundError(f"Missing in {folder}: {', '.join(missing)}")
    return list(paths.values())


def read_table(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    optional: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read a table with its declared schema. See ``read_csv`` for ``optional`` and ``strict``."""
    if optional and find_table(spark, folder, spec) is None:
        return spec.empty(spark)
    df = _read_raw_table(spark, folder, spec, strict)
    return df.drop(MONTH) if spec.dated_by else df


def _read_raw_table(
    spark: SparkSession, folder: str, spec: TableSpec, strict: bool
) -> DataFrame:
    (path,) = require_tables(spark, folder, [spec])
    if is_bucketed(spark, path):
        return read_bucketed(spark, path, spec)
    return read_files(spark, path, [path], spec, strict)


def read_files(
    spark: SparkSession,
    table_path: str,
    paths: list[str],
    spec: TableSpec,
    strict: bool = False,
) -> DataFrame:
    """Read the given ``paths`` of the table stored at ``table_path``."""
    if table_path.endswith(".csv"):
        return read_csv_files(spark, paths, spec, strict)
    return spark.read.schema(spec.ddl).parquet(*paths)


def write_table(rows: DataFrame, folder: str, spec: TableSpec) -> None:
    """Write a table's declared columns to a new data folder, dropping any derived columns."""
    rows.select(*spec.columns).write.parquet(
        f"{folder}/{spec.name}.parquet", compression="zstd"
    )


class Tables:
    """The six base tables. Each is loaded lazily, so a report requires only the tables it reads.

    ``open_table`` can load from any source, for example ``lambda spec: spark.table(spec.name)``.
    """

    def __init__(self, open_table: Callable[[TableSpec], DataFrame]):
        self._open = cache(open_table)

    @classmethod
    def read(cls, spark: SparkSession, folder: str, strict: bool = False) -> Tables:
        """Return the tables in a data folder. For a job's output folder, all are pinned to the current version."""
        return cls(
            partial(_read_raw_table, spark, pin_version(spark, folder), strict=strict)
        )

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        return self._open(spec).drop(MONTH)

    def dated(self, spec: TableSpec, start: date | None, end: date | None) -> DataFrame:
        """Return rows dated from ``start`` to ``end`` inclusive, pruning partitions of month-partitioned tables."""
        return filter_by_date_range(self._open(spec), spec, start, end).drop(MONTH)

    @property
    def suppliers(self) -> DataFrame:
        return self[schemas.SUPPLIERS]

    @property
    def orders(self) -> DataFrame:
        return self[schemas.ORDERS]

    @property
    def receipts(self) -> DataFrame:
        return self[schemas.RECEIPTS]

    @property
    def inspections(self) -> DataFrame:
        return self[schemas.INSPECTIONS]

    @property
    def communications(self) -> DataFrame:
        return self[schemas.COMMUNICATIONS]

    @property
    def contracts(self) -> DataFrame:
        return self[schemas.CONTRACTS]


def get_or_build_derived_version(
    spark: SparkSession,
    data_dir: str,
    specs: Iterable[TableSpec],
    folder: str,
    build: Callable[[Tables, str], None],
    settings: object = None,
) -> str:
    """Return the current version in ``folder``, calling ``build`` if none exists or the inputs or settings changed."""
    inputs = [
        *(
            files.fingerprint(spark, path)
            for path in require_tables(spark, data_dir, specs)
        ),
        repr(settings),
    ]
    version = find_current_version(spark, folder)
    if version is None or load_document(spark, f"{version}/inputs.json") != inputs:
        with new_version(spark, folder) as version:
            build(Tables.read(spark, data_dir), version)
            write_document(spark, f"{version}/inputs.json", inputs)
    return version

"""Tables bucketed by a join key, so that joins and aggregations on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog. The layout is therefore stored in a sidecar file, and any session
that reads the table registers it in its own catalog as an external table. No shared metastore is needed.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from provendor.sources import files
from provendor.sources.json_files import load_document, write_document
from provendor.sources.schemas import TableSpec


def write_bucketed(
    df: DataFrame, path: str, bucket_column: str, num_buckets: int
) -> None:
    """Write a new Parquet folder with one file per bucket, sorted by ``bucket_column``."""
    spark = df.sparkSession
    layout = {"column": bucket_column, "buckets": num_buckets, "id": uuid.uuid4().hex}
    writer = (
        df.repartition(num_buckets, bucket_column)
        .write.bucketBy(num_buckets, bucket_column)
        .sortBy(bucket_column)
    )
    writer.saveAsTable(
        _catalog_table_name(spark, path, layout),
        "parquet",
        path=files.qualify_path(spark, path),
    )
    write_document(spark, _layout_file_path(path), layout)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has the layout file written by ``write_bucketed``."""
    return files.exists(spark, _layout_file_path(path))


def read_bucketed(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Register a bucketed table in the catalog and read it, so that Spark can use its bucketing."""
    layout = load_document(spark, _layout_file_path(path))
    if layout["column"] not in spec.columns:
        raise ValueError(f"{_layout_file_path(path)} names no column of {spec.name}")
    table_name = _catalog_table_name(spark, path, layout)
    location = files.qualify_path(spark, path)
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({spec.ddl}) USING parquet CLUSTERED BY ({layout['column']})"
        f" SORTED BY ({layout['column']}) INTO {int(layout['buckets'])} BUCKETS LOCATION '{escaped_location}'"
    )
    return spark.table(table_name)


def _layout_file_path(path: str) -> str:
    return f"{path.removesuffix('.parquet')}.buckets.json"


def _catalog_table_name(spark: SparkSession, path: str, layout: dict) -> str:
    """Return a catalog table name that changes when the table is copied elsewhere or rewritten in place."""
    return (
        "provendor_"
        + hashlib.sha256(
            f"{files.qualify_path(spark, path)} {layout['id']}".encode()
        ).hexdigest()[:32]
    )

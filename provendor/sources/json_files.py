"""JSON readers and writers for small nested documents and for query results in JSON Lines format."""

import json

from pyspark.sql import DataFrame, SparkSession

from provendor.sources import files


def write_document(
    spark: SparkSession, path: str, document: dict | list, indent: int | None = 2
) -> None:
    """Write a small document to a single JSON file."""
    files.create_file(spark, path, json.dumps(document, indent=indent) + "\n")


def load_document(spark: SparkSession, path: str) -> dict | list:
    """Load a small JSON file into Python objects."""
    return json.loads(files.read_file(spark, path))


def read_document(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON file as a single row, or as one row per element if it contains an array."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def write_records(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as JSON Lines. Null fields are kept, so all records have the same keys."""
    rows.write.json(path, ignoreNullFields=False)


def read_records(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read JSON Lines records using the schema of ``like``, the DataFrame they were written from."""
    return spark.read.json(path, schema=like.schema, mode="FAILFAST")

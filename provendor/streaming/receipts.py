"""Streaming job that tracks the inspection status of receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, struct

from provendor.operators.filters import deduplicate_stream, filter_not_null
from provendor.operators.joins import union_by_name
from provendor.sources.schemas import INSPECTIONS, RECEIPTS, TableSpec
from provendor.sources.scratch import resolve_output_folder
from provendor.sources.upserts import UpsertTable
from provendor.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed,
    run_stream,
)

RECEIPT_STATUS = TableSpec(
    "receipt_status",
    {
        "receipt_id": "string",
        "po_id": "string",
        "received_date": "date",
        "inspection_count": "bigint",
        "inspection_id": "string",
        "inspection_result": "string",
        "defect_rate_pct": "double",
        "days_to_inspection": "int",
    },
)


def stream_receipt_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each receipt's inspection count and latest result from the receipt and inspection streams."""
    status = receipt_status(
        read_feed(spark, data_dir, RECEIPTS, pace),
        read_feed(spark, data_dir, INSPECTIONS, pace),
    )
    table = UpsertTable(spark, resolve_output_folder(spark, output_dir), RECEIPT_STATUS)
    run_stream(
        status, f"{table.folder}/progress", lambda batch, _: table.upsert(batch), pace
    )
    return table.read()


def receipt_status(receipts: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return one row per receipt with its latest inspection, by date and then id. Accepts batch or streaming input.

    The inputs are unioned and aggregated instead of joined. This keeps one state row per receipt id, lets an
    inspection arrive before its receipt, and emits receipts that have not been inspected yet.
    """
    inspection_columns = (
        "inspection_date",
        "inspection_id",
        "inspection_result",
        "defect_rate_pct",
    )
    deduplicated = deduplicate_stream(
        filter_not_null(inspections, "receipt_id").select(
            "receipt_id", *inspection_columns
        ),
        "inspection_id",
    )
    inspection_events = deduplicated.select(
        "receipt_id", struct(*inspection_columns).alias("finding")
    )
    receipt_events = receipts.select(
        "receipt_id", struct("po_id", "received_date").alias("receipt")
    )
    aggregated = (
        union_by_name(receipt_events, inspection_events)
        .groupBy("receipt_id")
        .agg(
            F.max("receipt").alias("receipt"),
            count("finding").alias("inspection_count"),
            F.max("finding").alias("latest"),
        )
    )
    return filter_not_null(aggregated, "receipt").select(
        "receipt_id",
        "receipt.po_id",
        "receipt.received_date",
        "inspection_count",
        "latest.inspection_id",
        "latest.inspection_result",
        "latest.defect_rate_pct",
        datediff("latest.inspection_date", "receipt.received_date").alias(
            "days_to_inspection"
        ),
    )

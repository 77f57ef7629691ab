"""Streaming job that monitors the response SLA as communications arrive."""

from pyspark.sql import DataFrame, SparkSession

from provendor.operators.communications import weekly_response_sla
from provendor.sources.schemas import COMMUNICATIONS, TableSpec
from provendor.sources.scratch import resolve_output_folder
from provendor.sources.upserts import UpsertTable
from provendor.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed,
    run_stream,
)

WEEKLY_SLA = TableSpec(
    "weekly_response_sla",
    {
        "week_start": "date",
        "channel": "string",
        "contact_count": "bigint",
        "resolved_count": "bigint",
        "within_sla": "bigint",
        "sla_pct": "double",
    },
)


def stream_response_sla(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the percentage of contacts answered within 24 hours, per week and channel.

    The streaming state holds the ids seen so far and the weekly counts. Each micro-batch upserts the affected weeks.
    """
    contacts = read_feed(spark, data_dir, COMMUNICATIONS, pace)
    sla_table = UpsertTable(
        spark,
        resolve_output_folder(spark, output_dir),
        WEEKLY_SLA,
        keys=["week_start", "channel"],
    )
    run_stream(
        weekly_response_sla(contacts),
        f"{sla_table.folder}/progress",
        lambda batch, _: sla_table.upsert(batch),
        pace,
    )
    return sla_table.read()

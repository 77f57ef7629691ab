"""Incrementally refresh stored risk scores from the order change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from provendor.operators.filters import filter_not_null
from provendor.operators.risk import (
    DEFAULT_POLICY,
    SCORE_COLUMNS,
    RiskPolicy,
    summarize_receipt_inspections,
)
from provendor.operators.risk_updates import (
    RISK_CHANGES,
    SCORE_TOTALS,
    compute_score_deltas,
    compute_score_totals,
    compute_scores_from_totals,
    apply_score_deltas,
)
from provendor.plans.jobs.order_changes import OrderStore
from provendor.session import run_concurrently
from provendor.sources import files, schemas
from provendor.sources.json_files import load_document, write_document
from provendor.sources.keyed_files import (
    enable_key_pushdown,
    build_key_pushdown_filter,
    write_sorted,
)
from provendor.sources.schemas import ORDER_UPDATES, RISK_SCORES, TableSpec
from provendor.sources.scratch import cached, resolve_output_folder
from provendor.sources.tables import (
    Tables,
    get_or_build_derived_version,
    pin_version,
    read_files,
    require_tables,
)
from provendor.sources.upserts import UpsertTable
from provendor.sources.versions import find_current_version, new_version

OUTPUT = "risk_refresh"

STORED_SCORES = TableSpec(
    RISK_SCORES.name, {column: RISK_SCORES.columns[column] for column in SCORE_COLUMNS}
)

_INPUTS = (
    schemas.SUPPLIERS,
    schemas.ORDERS,
    schemas.RECEIPTS,
    schemas.INSPECTIONS,
    schemas.COMMUNICATIONS,
)


def incremental_risk_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh the stored risk scores from ``order_updates`` and return the suppliers whose score or label changed.

    The base tables are aggregated into a baseline, which is rebuilt only if they or the policy change. Each run reads
    new or modified feed files, looks up the affected orders, and upserts the totals and scores of their suppliers.
    The job is safe to interrupt or rerun at any point. Score changes are measured against the baseline.
    """
    data_dir = pin_version(spark, data_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/{OUTPUT}"
    (feed_path,) = require_tables(spark, data_dir, [ORDER_UPDATES])
    scores = UpsertTable(spark, job_dir, STORED_SCORES)

    def build_baseline(tables: Tables, version: str) -> None:
        _IncrementalScoreStore(spark, version, scores, policy).start_from(tables)

    baseline_dir = get_or_build_derived_version(
        spark, data_dir, _INPUTS, f"{job_dir}/baseline", build_baseline, policy
    )
    store = _IncrementalScoreStore(spark, baseline_dir, scores, policy)
    store.follow(feed_path)
    return store.moves.read().filter("new_score != old_score OR new_label != old_label")


class _IncrementalScoreStore:
    """State tables maintained from the change feed, starting from one snapshot of the base tables.

    Each batch stages its rows in a write-ahead log before upserting them. Upserts are idempotent, so an interruption
    between the two steps never double-counts a change.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scores: UpsertTable, policy: RiskPolicy
    ):
        self.spark = spark
        self.scores = scores
        self.policy = policy
        self.orders = OrderStore(spark, folder)
        self.totals = UpsertTable(spark, folder, SCORE_TOTALS)
        self.moves = UpsertTable(spark, folder, RISK_CHANGES)
        self.findings = f"{folder}/receipt_findings.parquet"
        self.steps = f"{folder}/steps"

    def start_from(self, tables: Tables) -> None:
        def initialize_scores() -> None:
            inspection_summary = summarize_receipt_inspections(
                tables.receipts, tables.inspections
            ).drop("receipt_id", "inspected", "failed")
            write_sorted(inspection_summary, self.findings, ["po_id"])
            self.totals.replace(
                compute_score_totals(
                    tables, self.spark.read.parquet(self.findings), self.policy
                )
            )
            self.scores.replace(
                compute_scores_from_totals(self.totals.read(), self.policy)
            )

        run_concurrently(
            self.spark,
            [initialize_scores, partial(self.orders.start_from, tables.orders)],
        )

    def follow(self, feed_path: str) -> None:
        processed_files, current_files = {}, files.list_data_files(
            self.spark, feed_path
        )
        if last_batch_dir := find_current_version(self.spark, self.steps):
            self._store(last_batch_dir)
            processed_files = load_document(self.spark, f"{last_batch_dir}/files.json")
        if pending_files := [
            path
            for path, metadata in current_files.items()
            if processed_files.get(path) != metadata
        ]:
            with new_version(self.spark, self.steps) as batch_dir, enable_key_pushdown(
                self.spark
            ):
                self._prepare(
                    read_files(self.spark, feed_path, pending_files, ORDER_UPDATES),
                    batch_dir,
                )
                write_document(self.spark, f"{batch_dir}/files.json", current_files)
            self._store(batch_dir)

    def _prepare(self, updates: DataFrame, batch_dir: str) -> None:
        self.orders.changes_in(updates).write.parquet(f"{batch_dir}/changes.parquet")
        changes = self.spark.read.parquet(f"{batch_dir}/changes.parquet")
        inspection_summary = self.spark.read.parquet(self.findings).filter(
            build_key_pushdown_filter(self.spark, changes, "po_id")
        )
        with cached(
            compute_score_deltas(
                filter_not_null(changes, "previous").select("previous.*"),
                changes,
                inspection_summary,
            )
        ) as deltas:
            apply_score_deltas(self.totals.read(only=deltas), deltas).write.parquet(
                f"{batch_dir}/totals.parquet"
            )

    def _store(self, batch_dir: str) -> None:
        if files.exists(self.spark, f"{batch_dir}/_STORED"):
            return
        changes, totals = (
            self.spark.read.parquet(f"{batch_dir}/{name}.parquet")
            for name in ("changes", "totals")
        )
        new_scores = compute_scores_from_totals(totals, self.policy)
        risk_changes = new_scores.withColumnsRenamed(
            {"risk_score": "new_score", "risk_label": "new_label"}
        )
        upserts = [
            (self.orders, changes),
            (self.totals, totals),
            (self.scores, new_scores),
            (self.moves, risk_changes),
        ]
        run_concurrently(
            self.spark, (partial(table.upsert, df) for table, df in upserts)
        )
        files.create_file(self.spark, f"{batch_dir}/_STORED")

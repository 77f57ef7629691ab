"""Streaming anomaly scoring for quality inspections."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from provendor.models.anomalies import Detector, detect
from provendor.models.receipt_features import (
    FEATURES,
    inspection_features,
    receipt_features,
)
from provendor.operators.filters import filter_not_null
from provendor.operators.joins import optimize_skew_joins
from provendor.plans.jobs import anomaly_detection
from provendor.session import run_concurrently
from provendor.sources.followed import KeyedTableReplica
from provendor.sources.keyed_files import enable_key_pushdown
from provendor.sources.schemas import (
    ANOMALY_FLAGS,
    INSPECTIONS,
    ORDERS,
    RECEIPTS,
    SUPPLIERS,
    TableSpec,
)
from provendor.sources.scratch import (
    cached,
    resolve_output_folder,
    releases_scratch,
    scratch_scope,
    stage,
)
from provendor.sources.tables import (
    get_or_build_derived_version,
    pin_version,
    read_table,
)
from provendor.sources.upserts import UpsertTable
from provendor.sources.versions import (
    require_current_version,
    find_current_version,
    new_version,
)
from provendor.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed,
    run_stream,
)

SCORED_INSPECTIONS = TableSpec("scored_inspections", ANOMALY_FLAGS.columns)
ANOMALY_ALERTS = TableSpec("anomaly_alerts", ANOMALY_FLAGS.columns)

# Inspections that cannot be joined to a supplier because their receipt, order or supplier has not arrived yet.
UNMATCHED_INSPECTIONS = TableSpec(
    "untraced_inspections",
    {"inspection_id": "string", "receipt_id": "string", "defect_rate_pct": "double"},
)

# For a batch above both thresholds, looking up its receipts would shuffle more data than joining against all receipts.
_LARGE_BATCH_ROWS = 4096
_LARGE_BATCH_FRACTION = 0.25


class _ReceiptFeatureLookup:
    """Computes receipt features for a micro-batch from keyed replicas of receipts, orders and suppliers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        make_replica = partial(KeyedTableReplica, spark, folder)
        self.receipts = make_replica(
            RECEIPTS, ["po_id", "received_date", "received_quantity"]
        )
        self.orders = make_replica(
            ORDERS,
            ["supplier_id", "quantity", "unit_price", "expected_delivery"],
            resent=False,
        )
        self.suppliers = make_replica(
            SUPPLIERS, ["name", "baseline_price_index"], resent=False
        )
        self._copies = (self.receipts, self.orders, self.suppliers)
        self._staged = self._staged_parts = None

    def catch_up(self, data_dir: str) -> None:
        run_concurrently(
            self.spark,
            (partial(replica.catch_up, data_dir) for replica in self._copies),
        )

    def all_features(self) -> DataFrame:
        """Return ``receipt_features`` for all receipts."""
        if self._staged_parts == [replica.parts() for replica in self._copies]:
            return self._staged
        return receipt_features(*(replica.read() for replica in self._copies))

    def stage_all_features(self) -> DataFrame:
        """Materialize ``all_features`` for reuse until a replica changes."""
        self._staged, self._staged_parts = stage(self.all_features()), [
            replica.parts() for replica in self._copies
        ]
        return self._staged

    @contextmanager
    def features_for(self, inspections: DataFrame) -> Iterator[DataFrame]:
        """Yield ``receipt_features`` for at least the receipts in ``inspections``, for use within this context."""
        batch_size = inspections.count()
        if (
            batch_size > _LARGE_BATCH_ROWS
            and batch_size > _LARGE_BATCH_FRACTION * self.receipts.stored_rows()
        ):
            yield self.all_features()
            return
        with (
            enable_key_pushdown(self.spark),
            cached(
                self.receipts.read(only=inspections.select("receipt_id").distinct())
            ) as receipts,
            cached(
                self.orders.read(only=receipts.select("po_id").distinct())
            ) as orders,
        ):
            yield receipt_features(
                receipts,
                orders,
                self.suppliers.read(only=orders.select("supplier_id").distinct()),
            )


@releases_scratch
def stream_anomaly_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score inspections as they arrive, and upsert the anomalies into an alerts table.

    Uses the detector published in ``model_dir``. If that is not given, the first run trains one on the full tables and
    saves it in ``output_dir``; it is never retrained. Small batches compute features only for their own receipts, from
    keyed replicas of receipts, orders and suppliers. If those tables have changed, which is checked before each batch
    and at the end of a run, the replicas load the new files and unmatched inspections are retried. All output tables
    are keyed by inspection ID, so redelivered rows are deduplicated without any streaming state.
    """
    folder = resolve_output_folder(spark, output_dir)
    inspections = read_feed(spark, data_dir, INSPECTIONS, pace).select(
        *UNMATCHED_INSPECTIONS.columns
    )
    lookup = _ReceiptFeatureLookup(spark, f"{folder}/receipt_trace")
    detector = _load_or_fit_detector(lookup, data_dir, folder, model_dir)
    specs = (SCORED_INSPECTIONS, ANOMALY_ALERTS, UNMATCHED_INSPECTIONS)
    scored, alerts, unmatched = (
        UpsertTable(spark, folder, spec, for_lookups=False) for spec in specs
    )

    def score_inspections(
        pending_df: DataFrame, write_unmatched: Callable[[DataFrame], None]
    ) -> None:
        with (
            lookup.features_for(pending_df) as receipts,
            cached(
                detector.flag(inspection_features(pending_df, receipts, "left"))
            ) as flags_df,
        ):
            matched_df = filter_not_null(flags_df, "po_id")
            anomalies_df = flags_df.filter("is_anomaly = 1")
            run_concurrently(
                spark,
                [
                    partial(scored.upsert, matched_df),
                    partial(alerts.upsert, anomalies_df),
                ],
            )
            write_unmatched(flags_df.filter("po_id IS NULL"))

    def sync_base_tables() -> None:
        pinned_dir = pin_version(spark, data_dir)

        def refresh_and_retry(*_: object) -> None:
            lookup.catch_up(pinned_dir)
            if unmatched.exists():
                score_inspections(unmatched.read(), unmatched.replace)

        get_or_build_derived_version(
            spark,
            pinned_dir,
            (RECEIPTS, ORDERS, SUPPLIERS),
            f"{folder}/receipt_trace/retries",
            refresh_and_retry,
        )

    def score_batch(batch_df: DataFrame, _: int) -> None:
        sync_base_tables()
        score_inspections(batch_df, unmatched.upsert)

    with optimize_skew_joins(spark):
        run_stream(
            filter_not_null(inspections, "receipt_id"),
            f"{scored.folder}/progress",
            score_batch,
            pace,
        )
        sync_base_tables()
    return scored.read().select(
        "inspection_id",
        "receipt_id",
        "supplier_id",
        isnotnull("anomaly_score").alias("is_scored"),
        "anomaly_score",
        "is_anomaly",
    )


def _load_or_fit_detector(
    lookup: _ReceiptFeatureLookup, data_dir: str, folder: str, model_dir: str | None
) -> Detector:
    spark = lookup.spark
    detector_dir = (
        f"{model_dir}/{anomaly_detection.OUTPUT}"
        if model_dir
        else f"{folder}/stream_detector"
    )
    if not model_dir and find_current_version(spark, detector_dir) is None:
        pinned_dir = pin_version(spark, data_dir)
        lookup.catch_up(pinned_dir)
        with optimize_skew_joins(spark):
            features = inspection_features(
                read_table(spark, pinned_dir, INSPECTIONS), lookup.stage_all_features()
            )
            with scratch_scope():
                detector, _ = detect(features.select("inspection_id", *FEATURES))
        with new_version(spark, detector_dir) as version:
            detector.save(spark, f"{version}/{anomaly_detection.DETECTOR_FILE}")
    return Detector.load(
        spark,
        f"{require_current_version(spark, detector_dir)}/{anomaly_detection.DETECTOR_FILE}",
    )

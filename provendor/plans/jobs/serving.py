"""Small result sets for a web front end, computed from published files."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from provendor.models import anomalies
from provendor.models.forecasts import list_forecasts
from provendor.operators.overview import portfolio_summary
from provendor.operators.ranking import top_k_by_key
from provendor.plans.jobs import forecasting, risk_classification
from provendor.plans.jobs.anomaly_detection import anomaly_flags
from provendor.session import run_concurrently
from provendor.sources.csv_files import read_csv, write_csv
from provendor.sources.json_files import (
    read_document,
    read_records,
    write_document,
    write_records,
)
from provendor.sources.schemas import (
    ANOMALY_FLAGS,
    FORECASTS,
    ORDERS,
    RISK_SCORES,
    SUPPLIERS,
    TableSpec,
)
from provendor.sources.scratch import resolve_output_folder, releases_scratch
from provendor.sources.tables import pin_version, read_table
from provendor.sources.versions import new_version

MAX_ROWS = 100

_PORTFOLIO_FILES = (SUPPLIERS, ORDERS, ANOMALY_FLAGS)


@releases_scratch
def reload_portfolio_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    gzip: bool = True,
) -> DataFrame:
    """Publish suppliers, orders and anomaly flags as CSV, then reload them and serve the portfolio summary.

    The files are compressed unless ``gzip`` is False.
    """
    data_dir, output_root = pin_version(spark, data_dir), resolve_output_folder(
        spark, output_dir
    )
    with new_version(spark, f"{output_root}/portfolio_files") as version_dir:

        def export_table(spec: TableSpec) -> None:
            is_flags_table = spec is ANOMALY_FLAGS
            df = (
                anomaly_flags(spark, data_dir, model_dir)
                if is_flags_table
                else read_table(spark, data_dir, spec)
            )
            write_csv(df, f"{version_dir}/{spec.name}.csv", gzip=gzip)

        run_concurrently(
            spark, (partial(export_table, spec) for spec in _PORTFOLIO_FILES)
        )
    return serve_portfolio_summary(spark, f"{output_root}/portfolio_files", output_root)


def serve_portfolio_summary(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the current CSV files in ``csv_dir`` and publish the summary as JSON with a generation timestamp.

    Nothing is cached, so replaced files are always picked up. Invalid dates become null; a missing file is an error.
    """
    csv_dir = pin_version(spark, csv_dir)
    summary = portfolio_summary(
        *(
            read_csv(spark, f"{csv_dir}/{spec.name}.csv", spec)
            for spec in _PORTFOLIO_FILES
        )
    )
    document = {
        **summary.first().asDict(),
        "generated_at": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S.%fZ}",
    }
    with new_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/portfolio_summary"
    ) as version_dir:
        write_document(spark, f"{version_dir}/summary.json", document)
    return read_document(spark, f"{version_dir}/summary.json", summary.schema.toDDL())


@releases_scratch
def top_risk_suppliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` highest-risk suppliers with their predicted labels, and publish them as JSON records.

    Uses the scores published in ``model_dir``, or trains the classifier if ``model_dir`` is None.
    """
    _validate_row_limit(k)
    if model_dir is None:
        _, scores = risk_classification.fit_classifier(spark, data_dir)
    else:
        scores = read_table(
            spark, f"{model_dir}/{risk_classification.OUTPUT}", RISK_SCORES
        )
    predictions = scores.select(*RISK_SCORES.columns).drop("risk_label")
    top_suppliers = top_k_by_key(predictions, k, desc("risk_score"), "supplier_id")
    with new_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/top_risk_suppliers"
    ) as version_dir:
        write_records(top_suppliers, f"{version_dir}/records.json")
    return read_records(spark, f"{version_dir}/records.json", like=top_suppliers)


def top_anomalies(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = 20,
    flagged_only: bool = True,
) -> DataFrame:
    """Return the ``k`` most anomalous flagged receipts, using the flags in ``model_dir`` or a newly fitted detector.

    If ``flagged_only`` is False, receipts below the threshold are also eligible.
    """
    _validate_row_limit(k)
    return anomalies.top_anomalies(
        anomaly_flags(spark, data_dir, model_dir), k, flagged_only
    )


def published_forecasts(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return the currently published forecasts by supplier and month."""
    return list_forecasts(
        read_table(spark, f"{model_dir}/{forecasting.OUTPUT}", FORECASTS)
    )


def _validate_row_limit(k: int) -> None:
    if not 1 <= k <= MAX_ROWS:
        raise ValueError(f"k must be from 1 to {MAX_ROWS}, not {k}")

"""End-to-end pipeline from raw exports to the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from provendor.models.forest import DEFAULT_FOREST, ForestSettings
from provendor.plans.jobs.dashboard import read_panel, refresh_dashboard
from provendor.plans.jobs.loading import load_csv_exports
from provendor.plans.jobs.model_refresh import refresh_model_outputs
from provendor.plans.jobs.runs import resumable_run
from provendor.plans.scope import DEFAULT_SCOPE, Scope
from provendor.sources.schemas import EXPORT_LINES
from provendor.sources.scratch import resolve_output_folder, releases_scratch
from provendor.sources.tables import require_tables


@releases_scratch
def exports_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Load the exports, train the models and refresh the dashboard, then return its stored scorecard.

    The stages write to ``tables``, ``models`` and ``dashboard`` under ``output_dir``, and each reads the output of its
    upstream stages. When rerun after an interruption, the job skips completed stages.
    """
    input_paths = require_tables(spark, data_dir, [EXPORT_LINES])
    output_root = resolve_output_folder(spark, output_dir)
    tables_dir = f"{output_root}/tables"
    model_dir = f"{output_root}/models"
    dashboard_dir = f"{output_root}/dashboard"
    with resumable_run(
        spark, f"{output_root}/runs", input_paths, (scope, forest)
    ) as run:
        run.stage("tables", lambda: load_csv_exports(spark, data_dir, tables_dir))
        run.stage(
            "models",
            lambda: refresh_model_outputs(spark, tables_dir, model_dir, forest),
        )
        run.stage(
            "dashboard",
            lambda: refresh_dashboard(
                spark, tables_dir, dashboard_dir, scope, model_dir
            ),
        )
    return read_panel(spark, dashboard_dir, "supplier_scorecard")

"""Helpers for inspecting physical plans and Spark read and shuffle metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including subqueries."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df: DataFrame) -> str:
    """Return the final adaptive query execution (AQE) plan. The DataFrame must already have been collected."""
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its jobs read from storage."""
    return _measure_metric_delta(spark, "recordsRead", action)


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its jobs wrote."""
    return _measure_metric_delta(spark, "shuffleRecordsWritten", action)


def _measure_metric_delta(
    spark: SparkSession, metric_name: str, action: Callable[[], object]
) -> int:
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_source.metricRegistry().counter(metric_name)
    initial_count = counter.getCount()
    action()
    return counter.getCount() - initial_count

"""Cost variance of unit prices against each supplier's baseline price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, month, year

from provendor.functions.arithmetic import exact_mean, percent, zero_if_tiny
from provendor.functions.measures import truncate_to_month
from provendor.operators.filters import filter_not_null
from provendor.operators.joins import lookup


def cost_variance(price: Column) -> Column:
    """Return the percentage by which ``price`` exceeds the supplier's baseline; null if the baseline is null or 0."""
    baseline = col("baseline_price_index")
    return percent(price - baseline, baseline)


def supplier_cost_variance(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Summarize unit price variance from the baseline, in percent, for each supplier with a non-zero baseline."""
    price = col("unit_price")
    return (
        _join_baseline_prices(orders, suppliers)
        .groupBy("supplier_id", "name", "baseline_price_index")
        .agg(
            count("*").alias("order_count"),
            count_if(price > col("baseline_price_index")).alias(
                "orders_above_baseline"
            ),
            zero_if_tiny(cost_variance(exact_mean(price))).alias(
                "avg_cost_variance_pct"
            ),
            F.max(cost_variance(price)).alias("max_cost_variance_pct"),
        )
        .drop("baseline_price_index")
    )


def monthly_price_drift(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute mean cost variance per order category and month, and its year-over-year change in percentage points.

    Comparing against each supplier's own baseline controls for changes in the mix of low- and high-priced suppliers.
    """
    variance_pct = cost_variance(col("unit_price"))
    monthly_stats = (
        _join_baseline_prices(
            filter_not_null(orders, "category", "order_date"), suppliers
        )
        .groupBy("category", truncate_to_month("order_date"))
        .agg(
            count("*").alias("order_count"),
            percent(count_if(variance_pct > 0), count("*")).alias("above_baseline_pct"),
            exact_mean(variance_pct).alias("avg_cost_variance_pct"),
        )
    )
    prior_year_window = (
        Window.partitionBy("category", month("month"))
        .orderBy(year("month"))
        .rangeBetween(-1, -1)
    )
    avg_variance = col("avg_cost_variance_pct")
    return monthly_stats.withColumn(
        "change_on_year", avg_variance - first(avg_variance).over(prior_year_window)
    )


def _join_baseline_prices(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Join orders to supplier baselines, keeping only orders with a unit price and a non-zero baseline."""
    baselines = suppliers.filter("baseline_price_index != 0").select(
        "supplier_id", "name", "baseline_price_index"
    )
    return lookup(
        filter_not_null(orders, "supplier_id", "unit_price"), baselines, "inner"
    )

"""Alternative suppliers for materials on order from high-risk suppliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    row_number,
    struct,
    when,
    zeroifnull,
)

from provendor.functions.arithmetic import exact_mean
from provendor.functions.measures import is_completed, is_open
from provendor.operators.filters import filter_not_null
from provendor.sources.scratch import stage


def alternative_suppliers(
    profiles: DataFrame, orders: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` alternatives for each High risk supplier and material with Pending orders.

    Candidates must have delivered the material, have a lower risk score and not be High risk. They rank by score, then
    completed orders, then ID. A supplier-material pair without candidates gets one row with ``place`` 0. Ranking
    depends only on the material, so it is limited to ``k`` before the join to avoid fan-out on common materials.
    """
    supplier_materials = (
        filter_not_null(orders, "supplier_id", "material_name")
        .groupBy("supplier_id", "material_name")
        .agg(
            count_if(is_open()).alias("open_orders"),
            count_if(is_completed()).alias("completed_orders"),
            exact_mean(when(is_completed(), col("unit_price"))).alias("avg_unit_price"),
        )
    )
    scored = stage(
        supplier_materials.join(
            profiles.select("supplier_id", "risk_score", "risk_label"), "supplier_id"
        )
    )
    high_risk_pairs = scored.filter("risk_label = 'High' AND open_orders > 0").drop(
        "completed_orders", "avg_unit_price"
    )
    rank_window = Window.partitionBy("material_name").orderBy(
        "risk_score", desc("completed_orders"), "supplier_id"
    )
    top_candidates = (
        scored.filter("risk_label != 'High' AND completed_orders > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .select(struct("*").alias("other"))
    )
    join_condition = expr(
        "other.material_name = material_name AND other.risk_score < risk_score"
    )
    return high_risk_pairs.join(top_candidates, join_condition, "left").select(
        "supplier_id",
        "material_name",
        zeroifnull("other.place").alias("place"),
        "open_orders",
        "risk_score",
        col("other.supplier_id").alias("alternative_id"),
        col("other.risk_score").alias("alternative_score"),
        "other.completed_orders",
        "other.avg_unit_price",
    )

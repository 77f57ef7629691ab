"""Per-feature contributions, in days, to the forest's lead-time predictions.

Along an order's decision path, the change in node mean at each split is attributed to the split feature. Contributions
are averaged over all trees, so they sum to the prediction minus the base value (the mean of the root nodes).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    get,
    lit,
    posexplode,
    when,
)

from provendor.models.forest import Forest
from provendor.models.order_features import NUMERIC_FEATURES
from provendor.models.trees import Tree, as_columns, pick
from provendor.sources import files
from provendor.sources.schemas import TableSpec

EXPLANATIONS = TableSpec(
    "explanations",
    {
        "po_id": "string",
        "feature": "string",
        **dict.fromkeys(
            ("feature_value", "contribution", "base_value", "predicted_lead_time"),
            "double",
        ),
    },
)

# All one-hot category columns are treated as a single feature, indexed after the numeric features.
_CATEGORY_FEATURE_INDEX = len(NUMERIC_FEATURES)


def explain_predictions(encoded: DataFrame, forest_dir: str) -> DataFrame:
    """Return one row per feature for each ``encoded`` order, or no rows if no forest is saved in ``forest_dir``."""
    spark = encoded.sparkSession
    if not files.exists(spark, forest_dir):
        return EXPLANATIONS.empty(spark)
    forest = Forest.load(spark, forest_dir)
    base_value = lit(
        forest.centre
        + float(
            np.mean(
                [tree.value[0] for subforest in forest.groves for tree in subforest]
            )
        )
    )
    inputs = array(*NUMERIC_FEATURES).cast("array<double>").alias("inputs")
    contributions = encoded.select(
        "po_id",
        inputs,
        _compute_feature_contributions(forest.shared_trees(spark)).alias("credits"),
    )
    predictions = contributions.withColumn(
        "predicted", aggregate("credits", base_value, lambda acc, x: acc + x)
    )
    position = col("position")
    return predictions.select(
        "*", posexplode("credits").alias("position", "contribution")
    ).select(
        "po_id",
        get(lit([*NUMERIC_FEATURES.values(), "Category"]), position).alias("feature"),
        when(position < _CATEGORY_FEATURE_INDEX, get("inputs", position)).alias(
            "feature_value"
        ),
        "contribution",
        base_value.alias("base_value"),
        col("predicted").alias("predicted_lead_time"),
    )


def _compute_feature_contributions(trees: Broadcast) -> Column:
    @arrow_udf("array<double>")
    def contributions_udf(features: pa.Array) -> pa.Array:
        columns = as_columns(features)
        row_offsets = np.arange(len(features)) * (_CATEGORY_FEATURE_INDEX + 1)
        totals = np.zeros(len(features) * (_CATEGORY_FEATURE_INDEX + 1))
        for tree in map(Tree._make, trees.value):
            split_features = np.minimum(tree.feature, _CATEGORY_FEATURE_INDEX)
            for parent, child in pairwise(tree.walk(columns)):
                np.add.at(
                    totals,
                    row_offsets + pick(split_features, parent),
                    pick(tree.value, child) - pick(tree.value, parent),
                )
        return pa.FixedSizeListArray.from_arrays(
            totals / len(trees.value), _CATEGORY_FEATURE_INDEX + 1
        ).cast(pa.list_(pa.float64()))

    # Marked nondeterministic only to stop the optimizer from copying the UDF into a filter and evaluating it twice.
    return contributions_udf.asNondeterministic()(vector_to_array("features"))

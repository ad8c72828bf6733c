"""Scoring expressions for tree models stored as table rows.

A model row has `feature_columns`, `fill_values` and `trees` (full binary regression trees in level
order). The expression scores one record per model, as required for recursive forecasting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestcast.functions.values import finite_or_null, evaluate_once

MODEL_COLUMNS = ["feature_columns", "fill_values", "trees"]
MODEL_SCHEMA = (
    "feature_columns array<string>, fill_values array<double>, "
    "trees array<struct<target_name: string, split_input: array<int>, "
    "threshold: array<double>, leaf: array<double>>>"
)


def _predict_tree(tree: Column, features: Column) -> Column:
    """Traverse one tree, going left when the feature is below the threshold. Return null if an entry is missing."""
    num_splits = F.array_size(tree["split_input"])

    def descend(node: Column, _level: Column) -> Column:
        feature_value = F.get(features, F.get(tree["split_input"], node))
        goes_right = feature_value >= finite_or_null(F.get(tree["threshold"], node))
        return F.when(node >= num_splits, node).otherwise(
            node * 2 + 1 + goes_right.cast("int")
        )

    levels = F.array_repeat(F.lit(0), F.ceil(F.log2(num_splits + 1)).cast("int"))
    return F.aggregate(
        levels,
        F.lit(0),
        descend,
        lambda node: finite_or_null(F.get(tree["leaf"], node - num_splits)),
    )


def predictions(record: Column) -> Column:
    """Score a record with the row's model and return a map from target name to prediction.

    Features are looked up by name, so their order doesn't matter. Missing features are imputed with
    the model's fill values. The map has an entry for every target that has a tree.
    """
    targets = F.array_compact(F.array_distinct(F.col("trees.target_name")))

    def build_feature_vector(feature_map: Column) -> Column:
        return F.transform(
            "feature_columns",
            lambda name, index: F.coalesce(
                finite_or_null(F.try_element_at(feature_map, name)),
                finite_or_null(F.get("fill_values", index)),
            ),
        )

    def predict_target(target: Column, features: Column) -> Column:
        target_trees = F.filter("trees", lambda tree: tree["target_name"] == target)
        return F.aggregate(
            target_trees,
            F.lit(0.0),
            lambda acc, tree: acc + _predict_tree(tree, features),
        )

    def predict_all_targets(features: Column) -> Column:
        return F.map_from_entries(
            F.transform(
                targets,
                lambda target: F.struct(target, predict_target(target, features)),
            )
        )

    return evaluate_once(
        evaluate_once(record, build_feature_vector), predict_all_targets
    )

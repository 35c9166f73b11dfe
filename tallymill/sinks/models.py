"""Build and save fitted Spark ML models."""

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from tallymill.storage.folders import (
    write_success_marker,
    validate_overwrite_target,
    create_scratch_folder,
)

# Placeholder for the input table in a SQLTransformer statement.
STAGE_INPUT = "__THIS__"

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_TREE_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class EmptyTrainingSetError(ValueError):
    """Raised when there are no usable training rows."""


class TreeNode(NamedTuple):
    """A regression tree node, a leaf by default. Feature values <= ``threshold`` go to the ``left`` child."""

    prediction: float
    variance: float
    moments: list[float]
    n_rows: int
    gain: float = -1.0
    left: int = -1
    right: int = -1
    feature: int = -1
    threshold: float | None = None


def build_gbt_model(
    spark: SparkSession,
    trees: Sequence[Sequence[TreeNode]],
    weights: Sequence[float],
    n_features: int,
    params: Mapping[str, Any],
) -> GBTRegressionModel:
    """Build a ``GBTRegressionModel`` from trees that list parent nodes before their children.

    Spark only accepts prebuilt trees from a saved model, so they are written to a scratch folder and loaded back.
    """

    def build_metadata(
        class_name: str, param_map: Mapping[str, Any], **sizes: int
    ) -> str:
        provenance = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
        }
        return json.dumps(
            {
                **identity,
                **provenance,
                "paramMap": param_map,
                "defaultParamMap": {},
                **sizes,
            }
        )

    def serialize_node(node_id: int, node: TreeNode) -> tuple:
        *fields, feature, threshold = node
        return node_id, *fields, (feature, [] if threshold is None else [threshold], -1)

    ensemble_params = {
        **params,
        "maxIter": len(trees),
        "lossType": "squared",
        "impurity": "variance",
    }
    tree_params = {name: value for name, value in params.items() if name != "stepSize"}
    model_metadata = [
        (
            build_metadata(
                "GBTRegressionModel",
                ensemble_params,
                numFeatures=n_features,
                numTrees=len(trees),
            ),
        )
    ]
    tree_metadata = [
        (index, build_metadata("DecisionTreeRegressionModel", tree_params), w)
        for index, w in enumerate(weights)
    ]
    nodes = [
        (index, serialize_node(*indexed_node))
        for index, tree in enumerate(trees)
        for indexed_node in enumerate(tree)
    ]
    folder = create_scratch_folder(spark, "trees")
    try:
        for name, rows, schema, file_format in (
            ("metadata", model_metadata, "value string", "text"),
            ("treesMetadata", tree_metadata, _TREE_METADATA_SCHEMA, "parquet"),
            ("data", nodes, _TREE_NODE_SCHEMA, "parquet"),
        ):
            df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
            df.write.save(f"{folder.path}/{name}", file_format)
        return GBTRegressionModel.load(folder.path)
    finally:
        folder.remove()


def build_null_model(column: str, data_type: str) -> PipelineModel:
    """Build a fallback model that always predicts null, for use when there is no training data."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {data_type}(NULL) AS {column} FROM {STAGE_INPUT}"
            )
        ]
    )


def write_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save a model, overwriting any previous one, and write a success marker."""
    validate_overwrite_target(spark, folder, "metadata", "stages")
    model.write().overwrite().save(folder)
    write_success_marker(spark, folder)

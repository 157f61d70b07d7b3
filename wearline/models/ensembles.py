"""What trees grown on blocks share with MLlib's: the thresholds they split at, and the model that holds them."""

import json
import time
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import literal
from wearline.models.fitting import build_assembler
from wearline.models.trees import Grid, Limits, is_leaf, compute_node_means
from wearline.operators.relational import aggregate
from wearline.session import get_shared_dir
from wearline.sources import filesystem

Learner = GBTRegressor | RandomForestRegressor

# MLlib takes its thresholds from a sample of about this many rows, or of the number of bins squared.
_THRESHOLD_SAMPLE_ROWS = 10_000


def get_tree_limits(learner: Learner) -> Limits:
    """Where the trees of ``learner`` stop growing."""
    return Limits(
        learner.getMaxDepth(),
        learner.getMinInstancesPerNode(),
        learner.getMinInfoGain(),
    )


def validate_and_count(rows: DataFrame, columns: Sequence[str]) -> int:
    """The number of rows. Like MLlib, it refuses any with a null, NaN or infinite value in ``columns``."""
    zero_if_finite = " + ".join(f"0D * {column}" for column in columns)
    n_rows, n_finite = aggregate(
        rows, [], "count(*)", f"count_if({zero_if_finite} = 0)"
    ).first()
    if n_finite < n_rows:
        raise ValueError(
            f"{n_rows - n_finite} rows have a null, NaN or infinite label or input"
        )
    return n_rows


def find_split_thresholds(
    learner: Learner, rows: DataFrame, inputs: Sequence[str]
) -> list[np.ndarray]:
    """Per input, the values at which ``learner`` would try to split. The parameters and rows are checked meanwhile.

    MLlib turns every row into a vector before it samples them. Here the same sample is drawn first.
    """
    session = rows.sparkSession
    spark = rows.sparkSession._jvm.org.apache.spark

    def scala_object(package, name: str):
        return getattr(getattr(package, f"{name}$"), "MODULE$")

    learner._transfer_params_to_java()
    n_rows = validate_and_count(rows, [learner.getLabelCol(), *inputs])
    n_sampled = min(max(learner.getMaxBins() ** 2, _THRESHOLD_SAMPLE_ROWS), n_rows)
    share = n_sampled / n_rows
    seed = spark.util.random.XORShiftRandom(learner.getSeed()).nextInt()
    drawn = rows._jdf.queryExecution().toRdd().sample(False, share, seed)
    sample = DataFrame(
        session._jsparkSession.internalCreateDataFrame(
            drawn, rows._jdf.schema(), False
        ),
        session,
    )

    def instances(some: DataFrame, reader: Learner):
        vectors = build_assembler(inputs).transform(some)._jdf
        no_classes = session._jvm.scala.Option.empty()
        return scala_object(spark.ml.util, "DatasetUtils").extractInstances(
            reader._java_obj, vectors, no_classes
        )

    # Thresholds are spaced by the size that the sample was expected to have. Blank rows of that weight tell MLlib so.
    blanks = [f"0D AS {name}" for name in (learner.getLabelCol(), *inputs)]
    expected = session.range(n_sampled).selectExpr(
        *blanks, f"IF(id = 0, {literal(share * n_rows)}, 0) AS _weight"
    )
    weighted = instances(expected, learner.copy({learner.weightCol: "_weight"}))
    strategy = spark.mllib.tree.configuration.Strategy.defaultStrategy("Regression")
    strategy.setMaxBins(learner.getMaxBins())
    metadata = scala_object(spark.ml.tree.impl, "DecisionTreeMetadata").buildMetadata(
        weighted, strategy
    )
    forest = scala_object(spark.ml.tree.impl, "RandomForest")
    splits = forest.findSplits(instances(sample, learner), metadata, learner.getSeed())
    return [
        np.array([split.threshold() for split in of_input], float)
        for of_input in splits
    ]


def build_bin_grid(thresholds: Sequence[np.ndarray]) -> Grid:
    """The bins that ``thresholds`` make. These come from a sample, so there may be a few more than were asked for."""
    return Grid(len(thresholds), max(map(len, thresholds)) + 1)


def _build_node_table(
    number: int, tree: np.ndarray, thresholds: Sequence[np.ndarray]
) -> pa.Table:
    """A tree as MLlib stores it. Neither predictions nor importances need impurities, so those are NaN."""
    leaf = is_leaf(tree)
    n_nodes = len(tree)
    sums = tree["sums"]
    unknown = np.full(n_nodes, np.nan)
    starts = np.cumsum([0, *map(len, thresholds)])
    values = np.concatenate(thresholds)[(starts[tree["input"]] + tree["cut"])[~leaf]]

    def record(**fields) -> pa.StructArray:
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def lists(sizes: np.ndarray, items: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)).astype(np.int32), items
        )

    def if_split(numbers: np.ndarray) -> np.ndarray:
        return np.where(leaf, -1, numbers)

    nodes = record(
        id=np.arange(n_nodes, dtype=np.int32),
        prediction=compute_node_means(tree),
        impurity=unknown,
        impurityStats=lists(
            np.full(n_nodes, 3),
            np.column_stack([sums.real, sums.imag, unknown]).ravel(),
        ),
        rawCount=sums.real.astype(np.int64),
        gain=if_split(tree["gain"]),
        leftChild=if_split(tree["left"]),
        rightChild=if_split(tree["left"] + 1),
        split=record(
            featureIndex=if_split(tree["input"].astype(np.int32)),
            leftCategoriesOrThreshold=lists(~leaf, values),
            numCategories=np.full(n_nodes, -1, np.int32),
        ),
    )
    return pa.table({"treeID": np.full(n_nodes, number, np.int32), "nodeData": nodes})


def to_mllib_model(
    spark: SparkSession,
    model_class: type,
    learner: Learner,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
):
    """The MLlib model with these trees and the parameters of ``learner``, by way of its stored form."""
    params = {param.name: value for param, value in learner.extractParamMap().items()}

    def metadata(class_name: str, values: dict, **more: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": int(time.time() * 1000),
        }
        settings = {
            "sparkVersion": spark.version,
            "uid": learner.uid,
            "paramMap": values,
            "defaultParamMap": {},
        }
        return json.dumps(header | settings | more)

    scratch = filesystem.StagingDirectory(spark, get_shared_dir(spark))
    try:
        about_model = metadata(
            model_class.__name__,
            params,
            numFeatures=len(thresholds),
            numTrees=len(trees),
        )
        filesystem.write_text(spark, f"{scratch.path}/metadata/part-00000", about_model)
        about_trees = {
            "treeID": np.arange(len(trees), dtype=np.int32),
            "metadata": [metadata("DecisionTreeRegressionModel", {})] * len(trees),
            "weights": np.array(weights, float),
        }
        spark.createDataFrame(pa.table(about_trees)).coalesce(1).write.parquet(
            f"{scratch.path}/treesMetadata"
        )
        nodes = pa.concat_tables(
            _build_node_table(number, tree, thresholds)
            for number, tree in enumerate(trees)
        )
        spark.createDataFrame(nodes).write.parquet(f"{scratch.path}/data")
        return model_class.load(scratch.path)
    finally:
        scratch.discard()

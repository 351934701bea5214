"""Why boosted trees flag a transaction: what each model input adds to its score.

On the way from a tree's root to the leaf of a row, each split moves the expected
output. That step is credited to the input that was split on, so the root's output and
all steps add up to the leaf's.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.features import FEATURE_COLUMNS


class Tree(NamedTuple):
    """The nodes of one tree, root first; a leaf splits on input -1 and is its own child."""

    weight: float
    output: np.ndarray
    split_on: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    depth: int


def _tree(root, weight: float, depth: int) -> Tree:
    """Read one fitted tree; all inputs are continuous."""
    nodes, waiting = [], [root]
    while waiting:
        node = waiting.pop(0)
        at = len(nodes)
        if node.subtreeDepth() == 0:
            nodes.append((node.prediction(), -1, 0.0, at, at))
        else:
            child = at + len(waiting) + 1
            nodes.append((node.prediction(), node.split().featureIndex(), node.split().threshold(), child, child + 1))
            waiting += [node.leftChild(), node.rightChild()]
    output, split_on, threshold, left, right = map(np.array, zip(*nodes))
    return Tree(weight, output, split_on, threshold, left, right, depth)


def contributions(trees: list[Tree], inputs: np.ndarray) -> np.ndarray:
    """For each row of ``inputs``, what each input adds to the weighted sum of the trees' outputs."""
    added, rows = np.zeros(inputs.shape), np.arange(len(inputs))
    for tree in trees:
        node = np.zeros(len(inputs), dtype=int)
        for _ in range(tree.depth):
            on = tree.split_on[node]
            goes_left = inputs[rows, on] <= tree.threshold[node]
            child = np.where(goes_left, tree.left[node], tree.right[node])
            added[rows, on] += tree.weight * (tree.output[child] - tree.output[node])  # 0 at a leaf
            node = child
    return added


def fraud_reasons(model: PipelineModel, transactions: DataFrame, key: str = "row_index") -> DataFrame:
    """One row per flagged transaction and model input: contribution, rank, base, raw_score and probability.

    ``model`` ends in gradient-boosted trees. ``base`` and a row's contributions add up
    to ``raw_score``. Rank 1 has the greatest contribution; ties go by name.
    """
    boosted = model.stages[-1]
    trees = [_tree(tree._java_obj.rootNode(), weight, tree.depth) for tree, weight in zip(boosted.trees, boosted.treeWeights)]
    base = float(sum(tree.weight * tree.output[0] for tree in trees))
    shared = transactions.sparkSession.sparkContext.broadcast(trees)  # some thousand nodes
    flagged = model.transform(transactions).where("prediction = 1").select(
        key, vector_to_array("features").alias("inputs"), vector_to_array("probability")[1].alias("probability"))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inputs = np.array(batch["inputs"].tolist(), dtype=float).reshape(len(batch), -1)
            yield pd.DataFrame({key: batch[key], "added": list(contributions(shared.value, inputs)), "probability": batch["probability"]})

    kind = dict(flagged.dtypes)[key]
    explained = flagged.mapInPandas(explain, f"{key} {kind}, added array<double>, probability double")
    total = F.aggregate("added", F.lit(base), lambda a, b: a + b)
    named = F.array(*[F.struct((-F.col("added")[i]).alias("minus"), F.lit(f).alias("feature")) for i, f in enumerate(FEATURE_COLUMNS)])
    return explained.select(key, F.posexplode(F.array_sort(named)).alias("at", "reason"), total.alias("raw_score"), "probability").select(
        key, "reason.feature", (0.0 - F.col("reason.minus")).alias("contribution"), (F.col("at") + 1).alias("rank"),
        F.lit(base).alias("base"), "raw_score", "probability")

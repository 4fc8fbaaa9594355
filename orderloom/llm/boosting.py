"""Gradient-boosted trees for binary classification, using only Spark built-in functions.

Rows are pre-aggregated by their combination of binned features. Each tree level then takes one
aggregation of gradients by node, feature and bin, and only those sums leave the tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.session import checkpoint_frame

BINS = 64
CELLS_PER_TASK = 200_000
# Gradients are summed in fixed point at this scale, so splits do not depend on summation order.
GRADIENT_UNIT = 1e-6


@dataclass(frozen=True)
class BoostingOptions:
    """Hyperparameters for tree count, depth, shrinkage, and leaf and split regularisation."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    leaf_penalty: float = 1.0
    least_gain: float = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree stored in level order.

    Attributes:
        splits: Each internal node's feature and threshold. Higher bins go right, so a threshold
            of ``BINS`` sends every row left.
        leaves: Each leaf's contribution to the log odds.
    """

    splits: tuple[tuple[int, int], ...]
    leaves: tuple[float, ...]

    def as_sql(self) -> str:
        """Serialise the tree as a SQL literal, so Spark compiles one plan for all trees."""
        splits = ", ".join(
            f"array({feature}, {threshold})" for feature, threshold in self.splits
        )
        leaves = ", ".join(f"{leaf!r}D" for leaf in self.leaves)
        return (
            f"named_struct('levels', array_repeat(0, {len(self.splits).bit_length()}), "
            f"'splits', cast(array({splits}) AS array<array<int>>), 'leaves', array({leaves}))"
        )


def _leaf_sum_sql(trees: Sequence[Tree]) -> str:
    """Build SQL that evaluates each tree on the ``bins`` column and sums the leaf values."""
    goes_right = "int(point[tree.splits[node][0]] > tree.splits[node][1])"
    leaf_node = (
        f"aggregate(tree.levels, 0, (node, level) -> 2 * node + 1 + {goes_right})"
    )
    trees_sql = ", ".join(tree.as_sql() for tree in trees)
    add_leaf = f"(total, tree) -> total + tree.leaves[{leaf_node} - size(tree.splits)]"
    return f"transform(array(bins), point -> aggregate(array({trees_sql}), 0D, {add_leaf}))[0]"


def probability(trees: Sequence[Tree]) -> Column:
    """Predict the positive-class probability from the ``bins`` column."""
    return F.expr(f"1 / (1 + exp(-{_leaf_sum_sql(trees)}))")


def bin_features(*features: Column) -> Column:
    """Build the ``bins`` column from features scaled between 0 and ``BINS``; nulls map to 0."""
    bins = (
        F.least(F.greatest(F.floor(col), F.lit(0)), F.lit(BINS - 1)) for col in features
    )
    return F.array(*bins).cast("array<int>").alias("bins")


def _histograms(
    counts_df: DataFrame, trees: Sequence[Tree], splits: Sequence[tuple]
) -> list[Row]:
    """Collect logistic-loss gradient and Hessian sums by frontier node, feature and bin."""
    leaf_index_tree = Tree(tuple(splits), tuple(map(float, range(len(splits) + 1))))
    return (
        counts_df.withColumn("p", probability(trees))
        .selectExpr(
            "bins",
            f"int({_leaf_sum_sql([leaf_index_tree])}) AS node",
            f"bigint((p * examples - positives) / {GRADIENT_UNIT}D) AS gradient",
            f"bigint(p * (1 - p) * examples / {GRADIENT_UNIT}D) AS curvature",
        )
        .selectExpr(
            "node", "posexplode(bins) AS (feature, bin)", "gradient", "curvature"
        )
        .groupBy("node", "feature", "bin")
        .sum("gradient", "curvature")
        .collect()
    )


def _split_candidates(rows: Sequence[Row], options: BoostingOptions) -> Iterator[tuple]:
    """Yield (score, split, leaf values) for each candidate split of a node, including no split."""

    def score_split(
        split: tuple[int, int], penalty: float, *sides: tuple[float, float]
    ) -> tuple:
        weights = [
            -gradient / (hessian + options.leaf_penalty) for gradient, hessian in sides
        ]
        score = (
            -sum(weight * gradient for weight, (gradient, _) in zip(weights, sides))
            - penalty
        )
        return score, split, [weight * options.learning_rate for weight in weights]

    by_feature = defaultdict(list)
    for _, feature, threshold, gradient, hessian in sorted(rows):
        by_feature[feature].append(
            (threshold, gradient * GRADIENT_UNIT, hessian * GRADIENT_UNIT)
        )
    totals = tuple(sum(bin_stats[i] for bin_stats in by_feature[0]) for i in (1, 2))
    yield score_split((0, BINS), 0.0, totals, (0.0, 0.0))
    for feature, bins in by_feature.items():
        left = (0.0, 0.0)
        for threshold, gradient, hessian in bins[:-1]:
            left = (left[0] + gradient, left[1] + hessian)
            right = (totals[0] - left[0], totals[1] - left[1])
            yield score_split((feature, threshold), options.least_gain, left, right)


def _grow_tree(
    counts_df: DataFrame, trees: Sequence[Tree], options: BoostingOptions
) -> Tree:
    """Fit the next tree with a Newton step on the residuals of ``trees``."""
    splits: list[tuple[int, int]] = []
    for level in range(options.depth):
        rows = _histograms(counts_df, trees, splits)
        node_hists = (
            [row for row in rows if row.node == node] for node in range(2**level)
        )
        best = [
            max(_split_candidates(hist, options), key=lambda x: x[0])
            for hist in node_hists
        ]
        splits += [split for _, split, _ in best]
        if all(threshold == BINS for _, (_, threshold), _ in best):
            break
    return Tree(tuple(splits), tuple(leaf for *_, leaves in best for leaf in leaves))


def train_trees(
    train_df: DataFrame, options: BoostingOptions = BoostingOptions()
) -> list[Tree]:
    """Fit boosted trees to all rows of ``train_df``, which has ``bins`` and a boolean ``label``.

    The first tree is a single leaf holding the prior log odds, or 0 for empty input.
    Training stops early when no split's gain exceeds ``least_gain``.
    """
    aggs = (F.count("*").alias("examples"), F.count_if("label").alias("positives"))
    counts_df = checkpoint_frame(train_df.groupBy("bins").agg(*aggs))
    n_rows, total, n_pos = counts_df.agg(
        F.count("*"), F.sum("examples"), F.sum("positives")
    ).first()
    if not n_rows:
        return [Tree((), (0.0,))]
    counts_df = counts_df.coalesce(math.ceil(n_rows / CELLS_PER_TASK))
    trees = [Tree((), (math.log((n_pos + 1) / (total - n_pos + 1)),))]
    for _ in range(options.trees):
        trees.append(_grow_tree(counts_df, trees, options))
        if trees[-1].splits == ((0, BINS),):
            break
    return trees

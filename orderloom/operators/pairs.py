"""Candidate pair generation within blocks, with large blocks split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import prepare_skewed_lookup
from orderloom.session import checkpoint_frame

MEMBERS_PER_TILE = 1000


def generate_candidate_pairs(
    members: DataFrame, item_col: str, tile_size: int = MEMBERS_PER_TILE
) -> DataFrame:
    """Return the distinct pairs ``<item_col>_a`` < ``<item_col>_b`` that share a ``block``.

    Large blocks are split into tiles, and each pair of tiles gets its own join key.
    """
    block_sizes = members.groupBy("block").count().filter(F.col("count") > 1)
    tile_counts = block_sizes.select(
        "block", F.ceil(F.col("count") / tile_size).alias("tiles")
    )
    tiled = checkpoint_frame(
        members.hint("merge").join(prepare_skewed_lookup(tile_counts), "block")
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return tiled.select(
            "block",
            F.col(item_col).alias(f"{item_col}_{suffix}"),
            F.pmod(F.xxhash64(item_col), "tiles").alias(f"tile_{suffix}"),
            F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias(
                f"tile_{other_suffix}"
            ),
        )

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), ["block", "tile_a", "tile_b"]
    )
    return (
        pairs.filter(f"{item_col}_a < {item_col}_b")
        .select(f"{item_col}_a", f"{item_col}_b")
        .distinct()
    )

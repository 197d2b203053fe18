"""Link very large groups of near-duplicates without pairwise comparison.

Two vectors that are each within half the threshold angle of an anchor are within the threshold angle
of each other. All vectors that close to an anchor therefore form a clique, whose links can be counted
directly. Anchors come from a bounded sample of the largest buckets. This is only an optimisation:
vectors outside a clique are compared as usual, including against the clique's members.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.hyperplanes import NO_CLIQUE, normalize_vectors
from tallyhouse.llm.workers import with_python_columns
from tallyhouse.sources.workspace import materialize

# Maximum number of buckets that get an anchor, and the approximate sample size per bucket.
ANCHORS = 64
POINTS_PER_ANCHOR = 128

# Prevents floating-point rounding from admitting a vector just outside the threshold.
_MARGIN = 1e-9


def assign_cliques(
    points: DataFrame,
    vectors: DataFrame,
    bucket: Column,
    threshold: float,
    skew_threshold: int,
) -> DataFrame:
    """Add a ``clique`` column, detecting cliques in buckets with over ``skew_threshold`` points.

    Args:
        vectors: the ``embedding`` of each ``point``.
    """
    hashed = points.select("point", struct("width", bucket).alias("bucket"))
    sizes = hashed.groupBy("bucket").count().filter(col("count") > skew_threshold)
    skewed_buckets = materialize(sizes.orderBy(desc("count"), "bucket").limit(ANCHORS))
    if skewed_buckets.isEmpty():
        return points.withColumn("clique", lit(NO_CLIQUE))

    is_sampled = pmod(xxhash64("point"), col("count")) < POINTS_PER_ANCHOR
    sample = hashed.join(broadcast(skewed_buckets), "bucket").filter(is_sampled)
    grouped = vectors.join(broadcast(sample), "point").groupBy("count", "bucket")
    samples = sorted(grouped.agg(collect_list("embedding")).collect(), reverse=True)
    anchors = [
        _find_densest_direction(np.array(embeddings), threshold)
        for *_, embeddings in samples
    ]

    min_similarity = math.cos(math.acos(threshold) / 2) + _MARGIN
    assign = partial(_find_first_near_anchor, anchors, min_similarity)
    assigned = with_python_columns(
        vectors, ["embedding"], "clique INT", lambda: assign
    ).drop("embedding")
    members = assigned.filter(col("clique") != NO_CLIQUE)
    return materialize(
        points.join(members, "point", "left").fillna({"clique": NO_CLIQUE})
    )


def compute_clique_links(points: DataFrame) -> DataFrame:
    """Return each member's ``n_links`` to the rest of its clique, and the clique's ``leader``."""
    members = points.filter(col("clique") != NO_CLIQUE)
    cliques = members.groupBy("clique").agg(F.sum("copies"), F.min("point"))
    joined = members.join(broadcast(cliques.toDF("clique", "size", "leader")), "clique")
    return joined.selectExpr("point", "size - copies AS n_links", "leader")


def _find_densest_direction(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the mean direction of the neighbours of the sample's highest-degree vector."""
    unit_vectors = normalize_vectors(sample)
    adjacency = unit_vectors @ unit_vectors.T >= threshold - _MARGIN
    return normalize_vectors(
        unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]].sum(axis=0)
    )


def _find_first_near_anchor(
    anchors: list[np.ndarray], nearness: float, vector: list
) -> tuple[int]:
    unit_vector = normalize_vectors(np.array(vector))
    matches = (
        len(anchor) == len(unit_vector) and anchor @ unit_vector >= nearness
        for anchor in anchors
    )
    return (
        next((index for index, is_match in enumerate(matches) if is_match), NO_CLIQUE),
    )

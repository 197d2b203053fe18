"""Connected components and shortest paths for members linked by shared groups.

Memberships are distinct rows with a non-null ``member`` and ``group``. Groups are never expanded
into all member pairs, so the cost scales with the number of memberships regardless of group size.
Each iteration is materialized to shared storage, which truncates lineage and survives executor loss.
"""

import logging
from collections import Counter
from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.lookups import (
    SaltFactor,
    Lookup,
    enrich,
    fits_broadcast,
    hot_key_copies,
    keep_matching,
    materialize_unless_small,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.buckets import BucketedRows, BucketSpec
from tallyhouse.sources.tables import conform_to_schema
from tallyhouse.sources.workspace import materialize, new_scratch_location

log = logging.getLogger(__name__)


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` with its ``component``, identified by a representative member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every vertex
    into a nearby one with a low hash. This shrinks any graph by a constant factor on average, so
    even a long chain needs only a logarithmic number of iterations.
    """
    representatives = memberships.groupBy("group").agg(F.min("member").alias("other"))
    edges = _materialize_edges(enrich(memberships, Lookup(representatives, ["group"])))
    mappings = [
        memberships.select("member").distinct().withColumn("into", col("member"))
    ]
    while not edges.isEmpty():
        log.info("contraction pass %d", len(mappings))
        mapping = materialize(_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        mapped_edges = enrich(
            edges,
            Lookup(mapping, ["member"]),
            Lookup(mapping.toDF("other", "other_into"), ["other"]),
        )
        edges = _materialize_edges(
            mapped_edges.select("into", "other_into").toDF("member", "other")
        )

    # Later iterations have fewer vertices, so composing the mappings in reverse is cheapest.
    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = enrich(
            mapping,
            Lookup(
                materialize_unless_small(components).toDF("into", "finally"), ["into"]
            ),
        )
        components = resolved.select(
            "member", coalesce("finally", "into").alias("into")
        )
    return components.toDF("member", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("member") != col("other"))
    normalized = without_self_loops.select(
        least("member", "other"), greatest("member", "other")
    )
    return materialize(normalized.toDF("member", "other").distinct())


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Choose the vertex that each ``member`` merges ``into``.

    The target is its lowest-hash neighbour, or that vertex's own lowest-hash neighbour if lower.
    Looking two hops ahead collapses a star in one iteration, regardless of the hub's hash.
    """

    def hash_vertex(vertex: str) -> Column:
        return xxhash64(lit(seed), vertex)

    neighbours = edges.selectExpr(
        "stack(2, member, other, other, member) AS (member, other)"
    )
    min_neighbour = min_by("other", hash_vertex("other")).alias("near")
    one_hop = materialize_unless_small(neighbours.groupBy("member").agg(min_neighbour))
    two_hop = enrich(one_hop, Lookup(one_hop.toDF("near", "far"), ["near"]))
    target = when(hash_vertex("far") < hash_vertex("near"), col("far")).otherwise(
        col("near")
    )
    return two_hop.select("member", target.alias("into"))


class _MembershipIndex:
    """An index for repeated membership lookups by member or group during breadth-first search.

    A key set too large to broadcast requires shuffling the memberships. The second time this happens
    for a column, the memberships are stored bucketed by it, so later levels shuffle only their keys.
    """

    def __init__(self, memberships: DataFrame, copies: Mapping[str, SaltFactor]):
        self.rows, self._copies = memberships, copies
        self._large_searches: Counter[str] = Counter()
        self._bucketed: dict[str, BucketedRows] = {}

    def matching(self, keys: DataFrame) -> DataFrame:
        [key] = keys.columns
        self._large_searches[key] += not fits_broadcast(keys)
        if self._large_searches[key] < 2:
            return keep_matching(self.rows, keys, self._copies[key])
        if key not in self._bucketed:
            bucket_spec = BucketSpec(key, get_shuffle_partitions(keys.sparkSession))
            self._bucketed[key] = BucketedRows.stored(self.rows, bucket_spec)
        return self._bucketed[key].enrich(Lookup(keys, [key], required=True))


def shortest_path_lengths(memberships: DataFrame, start: DataFrame) -> DataFrame:
    """Return the minimum ``steps`` from any ``member`` of ``start`` to each reachable member.

    Members of the same group are one step apart. Runs a breadth-first search with one iteration per
    level, appending each level to a single table. Whenever half of the memberships belong to visited
    members, the rest are materialized and the search continues on those. These copies together are
    no larger than the input, and later iterations scan little data.
    """
    salt_factors = dict(
        zip(["member", "group"], hot_key_copies(memberships, ["member"], ["group"]))
    )
    index = _MembershipIndex(memberships, salt_factors)
    spark = start.sparkSession
    start_members = start.select("member").distinct()
    scratch_dir = new_scratch_location(spark)
    schema = f"{start_members.schema.toDDL()}, steps INT"

    def write_level(level: DataFrame, steps: int) -> DataFrame:
        path = str(scratch_dir / f"steps={steps}")
        conform_to_schema(level, start_members.schema).write.parquet(path)
        return spark.read.schema(start_members.schema).parquet(path)

    def read_visited() -> DataFrame:
        return spark.read.schema(schema).parquet(str(scratch_dir))

    frontier = prev_frontier = write_level(start_members, 0)
    indexed_count = remaining_count = memberships.count()
    for steps in count(1):
        groups = materialize(index.matching(frontier).groupBy("group").count())
        matched_count = groups.agg(F.sum("count")).first()[0]
        if not matched_count:
            return read_visited()
        remaining_count -= matched_count
        log.info("searching at %d steps among %d memberships", steps, remaining_count)
        if 2 * remaining_count <= indexed_count:
            with_steps = enrich(
                index.rows,
                Lookup(read_visited(), ["member"], copies=salt_factors["member"]),
            )
            index = _MembershipIndex(
                materialize(with_steps.filter("steps IS NULL").drop("steps")),
                salt_factors,
            )
            indexed_count = remaining_count
        next_frontier = (
            index.matching(groups.select("group")).select("member").distinct()
        )
        if remaining_count < indexed_count:
            # The graph is undirected, so any visited neighbour is in one of the last two levels.
            next_frontier = next_frontier.join(
                frontier.union(prev_frontier), "member", "left_anti"
            )
        prev_frontier = frontier
        frontier = write_level(next_frontier, steps)

"""Split oversized posting lists into a tree, level by level, and route queries to its leaves.

Each oversized list gets its own centroids and graph, fitted on a bounded sample of its vectors. Its
child lists form a new tree node, whose path is stored in ``shelf``. Graphs are stored as table rows
and a task loads one at a time, so there is no limit on the number of lists.

Vector and query rows both have ``vec_id``, ``embedding``, ``shelf`` and their ``lists`` in that
node. Vectors also have a ``budget``, the maximum number of lists that each assignment may expand
into, so a deep tree has no more replicas than a flat one. Queries also have ``stretches``, which
maps each list to the minimum pruning ratio at which the query reaches it.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    inner_products_to_distances,
    augment_vectors,
    augment_queries,
)
from tallyhouse.llm.list_scoring import as_matrix
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.operators.routing import union_by_name
from tallyhouse.sources.workspace import materialize

# Maximum number of child lists per split, and the approximate sample size used to fit them.
FANOUT = 128
SAMPLE_VECTORS = 4096

# A child list that retains more than this fraction of its parent has vectors too similar to
# separate. It stays oversized and is scored in tiles like any other list.
INSEPARABLE = 0.9

PLACED = ("vec_id", "embedding", "shelf", "lists")

_GRAPHS = "shelf STRING, centroids ARRAY<ARRAY<DOUBLE>>, links ARRAY<ARRAY<BIGINT>>"


def holds_more(sizes: np.ndarray, replicas: int, k: int, lists: list[int]) -> bool:
    """Return whether the lists are guaranteed to contain more than ``k`` distinct vectors in total."""
    return max(sizes[lists].max(), sizes[lists].sum() / replicas) > k


@dataclass(frozen=True)
class SplitLevel:
    """The splits made at one level of the tree.

    Attributes:
        parents: each parent node (``shelf``) with oversized lists, with their ids in ``split``.
        graphs: each new node (``shelf``) with the ``centroids``, ``links`` and ``sizes`` of its lists.
    """

    parents: DataFrame
    graphs: DataFrame


@dataclass(frozen=True)
class IndexConfig:
    """Settings shared by all levels of an index; see ``build_index`` for details.

    Attributes:
        width: the maximum vector dimension.
        radius: the maximum vector norm.
        block_rows: the approximate number of vectors or queries processed against a graph at once.
    """

    width: int
    radius: float
    list_vectors: int
    replicas: int
    closure_ratio: float
    block_rows: int

    @property
    def longest(self) -> int:
        """The split threshold: twice the expected list size when every vector is fully replicated."""
        return 2 * self.list_vectors * self.replicas

    def points(self, vectors: pa.Table) -> np.ndarray:
        """Map the vectors onto the same sphere as the centroids."""
        return augment_vectors(as_matrix(vectors, self.width), self.radius)


def split_oversized_lists(
    postings: DataFrame, rules: IndexConfig
) -> tuple[DataFrame, list[SplitLevel]]:
    """Split until no separable list exceeds ``rules.longest``; return the postings and split levels."""
    leaf_postings, levels = [], []
    sizes = materialize(_compute_list_sizes(postings))
    while not (oversized := sizes.where(col("size") > rules.longest)).isEmpty():
        parents = materialize(
            oversized.groupBy("shelf").agg(collect_list("list").alias("split"))
        )
        unsplit_rows, split_rows = _separate_split_lists(postings, parents)
        totals = materialize(
            oversized.select(_path().alias("shelf"), col("size").alias("total"))
        )
        with_totals = enrich(split_rows, Lookup(totals, ["shelf"]))
        sample = with_totals.where(
            pmod(xxhash64("shelf", "embedding"), "total") < SAMPLE_VECTORS
        )
        graphs = materialize(
            sample.groupBy("shelf").applyInArrow(
                _make_graph_fitter(rules, FANOUT), _GRAPHS
            )
        )
        columns = "lists ARRAY<INT>, budget INT"
        postings = materialize(
            _apply_with_graphs(split_rows, graphs, rules, _assign_to_lists, columns)
        )

        child_sizes = materialize(_compute_list_sizes(postings).join(totals, "shelf"))
        sizes_by_list = map_from_entries(collect_list(struct("list", "size"))).alias(
            "sizes"
        )
        graphs_with_sizes = graphs.join(
            child_sizes.groupBy("shelf").agg(sizes_by_list), "shelf"
        )
        leaf_postings.append(unsplit_rows)
        levels.append(SplitLevel(parents, materialize(graphs_with_sizes)))
        sizes = child_sizes.where(col("size") <= INSEPARABLE * col("total"))
    return (
        union_by_name(df.select(*PLACED) for df in (*leaf_postings, postings)),
        levels,
    )


def route_probes_to_leaves(
    probes: DataFrame,
    levels: Sequence[SplitLevel],
    rules: IndexConfig,
    k: int,
    ratio: float,
) -> DataFrame:
    """Replace each probe of a split list with probes of the child lists that survive pruning.

    At each level, a query keeps the child lists within ``ratio`` of the nearest one across all its
    nodes. The node with that nearest list also contributes enough lists to exceed ``k`` vectors.
    """
    leaf_probes = []
    search = partial(_search_graph, k, ratio)
    columns = "lists ARRAY<INT>, apart ARRAY<DOUBLE>, stretch DOUBLE, offer DOUBLE"
    nearest_distance = F.min("offer").over(
        Window.partitionBy("vec_id", xxhash64("embedding"))
    )
    min_ratios = transform(
        "apart", lambda distance: greatest("stretch", distance / col("nearest"))
    )
    retained_ratios = map_filter(
        map_from_arrays("lists", min_ratios),
        lambda _, min_ratio: (min_ratio <= ratio) | (col("offer") == col("nearest")),
    )
    for level in levels:
        unsplit_rows, split_rows = _separate_split_lists(probes, level.parents)
        parent_ratio = least(col("stretches")[col("list")], lit(ratio)).alias("stretch")
        queries = split_rows.select("vec_id", "embedding", "shelf", parent_ratio)
        candidates = _apply_with_graphs(queries, level.graphs, rules, search, columns)
        pruned = candidates.withColumn("nearest", nearest_distance).withColumn(
            "stretches", retained_ratios
        )
        child_probes = pruned.withColumn("lists", map_keys("stretches")).where(
            size("lists") > 0
        )
        leaf_probes.append(unsplit_rows)
        probes = materialize(child_probes.select(*PLACED, "stretches"))
    return union_by_name(
        df.select(*PLACED, "stretches") for df in (*leaf_probes, probes)
    )


def _path() -> Column:
    return concat_ws("/", "shelf", "list")


def _compute_list_sizes(postings: DataFrame) -> DataFrame:
    members = postings.select("shelf", explode("lists").alias("list"))
    return members.groupBy("shelf", "list").agg(count("*").alias("size"))


def _separate_split_lists(
    df: DataFrame, parents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their unsplit lists, and a row in the child node of each split ``list``."""
    with_splits = enrich(df, Lookup(parents, ["shelf"]))
    split_ids = coalesce("split", array())
    unsplit_rows = with_splits.withColumn(
        "lists", array_except("lists", split_ids)
    ).where(size("lists") > 0)
    split_rows = with_splits.withColumn(
        "list", explode(array_intersect("lists", split_ids))
    )
    return unsplit_rows.drop("split"), split_rows.withColumn("shelf", _path()).drop(
        "split", "lists"
    )


def _apply_with_graphs(
    df: DataFrame,
    graphs: DataFrame,
    rules: IndexConfig,
    compute: Callable[..., tuple],
    columns: str,
) -> DataFrame:
    """Cogroup each block of rows with a copy of its graph and apply ``compute`` to add ``columns``."""
    num_blocks = ceil(count("*") / rules.block_rows).alias("blocks")
    block_counts = materialize(df.groupBy("shelf").agg(num_blocks))
    block_id = pmod(xxhash64("vec_id", "embedding"), "blocks")
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    salted_rows = (
        enrich(df, Lookup(block_counts, ["shelf"]))
        .withColumn("block", block_id)
        .drop("blocks")
    )
    replicated_graphs = (
        graphs.join(block_counts, "shelf")
        .withColumn("block", all_block_ids)
        .drop("blocks")
    )
    passthrough_schema = df.select("vec_id", "embedding", "shelf").schema
    computed_schema = to_arrow_schema(StructType.fromDDL(columns))

    def append_columns(block: pa.Table, graph: pa.Table) -> pa.Table:
        computed = pa.table(
            list(compute(rules, block, graph.to_pylist()[0])), schema=computed_schema
        )
        passthrough = block.select(passthrough_schema.names)
        return pa.table(
            passthrough.columns + computed.columns,
            passthrough_schema.names + computed_schema.names,
        )

    cogrouped = salted_rows.groupBy("shelf", "block").cogroup(
        replicated_graphs.groupBy("shelf", "block")
    )
    return cogrouped.applyInArrow(
        append_columns, f"{passthrough_schema.toNullable().toDDL()}, {columns}"
    )


def _make_graph_fitter(
    rules: IndexConfig, fanout: int
) -> Callable[[pa.Table], pa.Table]:
    def fit_graph(sample: pa.Table) -> pa.Table:
        target_num_lists = math.ceil(sample["total"][0].as_py() / rules.list_vectors)
        points = rules.points(sample.sort_by("vec_id"))
        graph = CentroidGraph.over(
            fit_balanced_centroids(points, min(target_num_lists, fanout, len(points)))
        )
        serialized = {"centroids": [graph.centroids.tolist()], "links": [graph.links]}
        return pa.table({"shelf": sample["shelf"][:1], **serialized})

    return fit_graph


def _deserialize_graph(stored: dict) -> CentroidGraph:
    return CentroidGraph(
        np.array(stored["centroids"]), list(map(np.array, stored["links"]))
    )


def _assign_to_lists(rules: IndexConfig, vectors: pa.Table, stored: dict) -> tuple:
    budgets = vectors["budget"].to_numpy()
    list_ids = _deserialize_graph(stored).closure(
        rules.points(vectors), rules.replicas, rules.closure_ratio
    )
    is_assigned = (list_ids >= 0) & (np.arange(rules.replicas) < budgets[:, None])
    counts = is_assigned.sum(axis=1, dtype=np.int32)
    return (
        pa.ListArray.from_arrays(np.cumsum([0, *counts]), list_ids[is_assigned]),
        budgets // counts,
    )


def _search_graph(
    k: int, ratio: float, rules: IndexConfig, queries: pa.Table, stored: dict
) -> tuple:
    """Find each query's candidate lists and their centroid distances.

    ``offer`` is the smallest distance if the lists are guaranteed to contain more than ``k``
    distinct vectors, and infinity otherwise.
    """
    graph = _deserialize_graph(stored)
    sizes_by_list = dict(stored["sizes"])
    sizes = np.array(
        [sizes_by_list.get(list_id, 0) for list_id in range(len(graph.links))]
    )
    has_enough_vectors = partial(holds_more, sizes, rules.replicas, k)
    points = augment_queries(as_matrix(queries, rules.width))
    list_ids = [graph.search(point, ratio, has_enough_vectors) for point in points]
    distances = [
        inner_products_to_distances(graph.centroids[lists] @ point)
        for point, lists in zip(points, list_ids)
    ]
    min_distances = [
        dists.min() if has_enough_vectors(lists) else math.inf
        for lists, dists in zip(list_ids, distances)
    ]
    return list_ids, distances, queries["stretch"], min_distances

"""Approximate nearest neighbour search by inner product over balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample and held in memory as a graph. Each vector is assigned to
the posting list of its nearest centroid, and boundary vectors are replicated to several lists. A
query searches the graph, probes the lists whose centroid distance is within a ratio of the nearest
centroid's, and is scored exactly against their vectors in tiles of bounded size.

Nearby lists are grouped into a shard (the ``shelf`` column). A vector or query is shuffled once per
shard, regardless of how many of the shard's lists it uses, and a tile returns only the top results
for each query. Oversized lists (all of them, in a large table) are split using their own centroid
graphs (see ``list_tree``), so list size stays bounded as the table grows.

Input tables have ``vec_id`` and ``embedding`` columns. A row is ignored if its id is null, or its
vector is null, empty, zero or has a null or non-finite component. Shorter vectors are zero-padded.
Duplicate rows count once; queries with the same id share one result list.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    hypot,
    inline,
    lit,
    pmod,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    inner_products_to_distances,
    augment_queries,
    shelves,
)
from tallyhouse.llm.columns import bounded_sample
from tallyhouse.llm.list_scoring import SCORES, as_matrix, compute_top_k_scores
from tallyhouse.llm.list_tree import (
    PLACED,
    SplitLevel,
    IndexConfig,
    route_probes_to_leaves,
    holds_more,
    split_oversized_lists,
)
from tallyhouse.llm.workers import configure_executors, with_python_columns
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

# Target queries and vectors per tile, reduced if either side would exceed SIDE_COMPONENTS components.
BLOCK_QUERIES = 32_768
PAGE_VECTORS = 65_536
SIDE_COMPONENTS = 2**22


@dataclass(frozen=True)
class VectorIndex:
    """A posting-list index over all valid ``rows``.

    Attributes:
        distinct: the deduplicated vectors, each with its smallest id and its top-level ``lists``.
        postings: one row per distinct vector and shard (``shelf``), with its leaf ``lists`` there.
        graph: the ``CentroidGraph`` of the top-level lists.
        sizes: the size of each top-level list before splitting.
        shelves: the shard of each top-level list.
        levels: the split levels below the top-level lists, from the top down.
    """

    rows: DataFrame
    distinct: DataFrame
    postings: DataFrame
    graph: Broadcast
    sizes: np.ndarray
    shelves: list[str]
    levels: list[SplitLevel]
    rules: IndexConfig

    @property
    def width(self) -> int:
        """The maximum vector dimension."""
        return self.rules.width


def build_index(
    vectors: DataFrame,
    list_vectors: int = 128,
    max_lists: int = 4096,
    sample_rows: int = 65_536,
    replicas: int = 6,
    closure_ratio: float = 1.15,
) -> VectorIndex:
    """Build an index over all valid rows. Duplicate vectors are indexed once.

    Args:
        list_vectors: target number of vectors per centroid, before replication.
        max_lists: maximum number of centroids in the top-level graph, which is broadcast to every
            task. Lists with more than ``2 * list_vectors * replicas`` vectors are split further.
        sample_rows: maximum number of vectors used to fit the top-level centroids.
        replicas: maximum number of lists a vector can be assigned to.
        closure_ratio: maximum distance to a replica's centroid, relative to the nearest centroid.
    """
    if replicas < 1 or closure_ratio < 1:
        raise ValueError("every vector must be allowed into its nearest list")
    configure_executors(vectors.sparkSession)
    valid_df = _filter_valid_vectors(vectors)
    distinct_df = materialize(
        valid_df.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    )
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    num_vectors, width, max_norm = distinct_df.agg(
        count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    block_rows = _rows_per_block(BLOCK_QUERIES, width)
    config = IndexConfig(
        width or 0, max_norm, list_vectors, replicas, closure_ratio, block_rows
    )
    centroids = np.ones((1, 1))
    if num_vectors:
        sample = bounded_sample(distinct_df, "vec_id", sample_rows).toArrow()
        num_lists = min(
            math.ceil(num_vectors / list_vectors), max_lists, sample.num_rows
        )
        centroids = fit_balanced_centroids(config.points(sample), num_lists)
    graph = vectors.sparkSession.sparkContext.broadcast(CentroidGraph.over(centroids))

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids = graph.value.closure(
                config.points(pa.table(batch)), replicas, closure_ratio
            )
            offsets = np.cumsum([0, *(list_ids >= 0).sum(axis=1)])
            yield batch.append_column(
                "lists", pa.ListArray.from_arrays(offsets, list_ids[list_ids >= 0])
            )

    assigned_df = materialize(
        distinct_df.mapInArrow(
            assign_lists, f"{distinct_df.schema.toDDL()}, lists ARRAY<INT>"
        )
    )
    sizes = np.zeros(len(centroids), int)
    for list_id, size in (
        assigned_df.select(explode("lists")).groupBy("col").count().collect()
    ):
        sizes[list_id] = size
    shard_by_list = list(
        map(
            str,
            shelves(graph.value.centroids, sizes, _rows_per_block(PAGE_VECTORS, width)),
        )
    )
    postings = _assign_to_shards(assigned_df, shard_by_list, replicas)
    levels = []
    if sizes.max() > config.longest:
        postings, levels = split_oversized_lists(postings, config)
    leaf_postings = postings.select(*PLACED)
    return VectorIndex(
        valid_df,
        assigned_df,
        leaf_postings,
        graph,
        sizes,
        shard_by_list,
        levels,
        config,
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, ratio: float | None = None
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for the approximate top ``k``.

    Results exclude the query's own id, and include all other rows if there are fewer than ``k``.
    Ties are broken by the smaller id. The pruning ``ratio`` defaults to the result of
    ``calibrate_ratio``.
    """
    ratio = ratio or calibrate_ratio(index, queries, k)
    probes = _build_probes(index, _filter_valid_vectors(queries), k, ratio).select(
        *PLACED
    )
    return _expand_and_rank_results(
        index, _score_probes(probes, index.postings, index.width, k), k
    )


def find_exact_neighbours(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Like ``find_nearest_neighbours``, but score the queries against all vectors, tile by tile."""
    scored_df = _score_probes(
        _assign_to_single_list(_filter_valid_vectors(queries)),
        _assign_to_single_list(index.distinct),
        index.width,
        k,
    )
    return _expand_and_rank_results(index, scored_df, k)


def calibrate_ratio(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample_size: int = 256,
) -> float:
    """Return the smallest distance ratio that reaches ``target_recall`` on a sample of the queries.

    The ground truth is computed by brute-force search over all vectors.
    """
    sample_df = bounded_sample(_filter_valid_vectors(queries), "vec_id", sample_size, 1)
    query_table = _assign_to_single_list(sample_df).toArrow()
    ground_truth = materialize(
        _select_top_candidates(
            _score_broadcast_queries(index, query_table, k), k
        ).select("query_id", "vec_id")
    )
    neighbour_lists = index.distinct.select("vec_id", "lists").join(
        broadcast(ground_truth), "vec_id"
    )
    inner_products = (
        augment_queries(as_matrix(query_table, index.width))
        @ index.graph.value.centroids.T
    )
    distances = dict(
        zip(
            query_table["vec_id"].to_pylist(),
            inner_products_to_distances(inner_products),
        )
    )
    required_ratios = [
        distances[query_id][list_ids].min() / distances[query_id].min()
        for _, list_ids, query_id in neighbour_lists.collect()
    ]
    ratio = _ratio_at_quantile(required_ratios, target_recall)
    if index.levels:
        ratio = _calibrate_split_ratio(
            index, materialize(sample_df), ground_truth, k, target_recall, ratio
        )
    log.info(
        "a distance ratio of %.4f reaches a recall of %.2f on the sample",
        ratio,
        target_recall,
    )
    return ratio


def _ratio_at_quantile(required_ratios: list[float], quantile: float) -> float:
    """Return a ratio just above the given quantile of ``required_ratios``."""
    return float(
        sorted([1.0, *required_ratios])[math.ceil(quantile * len(required_ratios))]
    ) * (1 + 1e-9)


def _calibrate_split_ratio(
    index: VectorIndex,
    sample_df: DataFrame,
    ground_truth: DataFrame,
    k: int,
    target_recall: float,
    ratio: float,
) -> float:
    """Route the sample to the leaf lists with increasing ratios until it reaches ``target_recall``.

    ``ground_truth`` has ``k + 1`` rows for each query in the bounded sample.
    """
    memberships = index.postings.select(
        "vec_id", "shelf", explode("lists").alias("list")
    )
    neighbour_lists = materialize(memberships.join(broadcast(ground_truth), "vec_id"))
    while True:
        ratio = max(ratio, 1.05) ** 2
        probes = _build_probes(index, sample_df, k, ratio).select(
            col("vec_id").alias("query_id"),
            "shelf",
            explode("stretches").alias("list", "stretch"),
        )
        joined_df = neighbour_lists.join(probes, ["query_id", "shelf", "list"], "left")
        min_ratios = joined_df.groupBy("query_id", "vec_id").agg(
            F.min("stretch").alias("stretch")
        )
        required_ratio = _ratio_at_quantile(
            [row.stretch or math.inf for row in min_ratios.collect()], target_recall
        )
        if required_ratio < math.inf:
            return required_ratio


def _assign_to_shards(
    assigned_df: DataFrame, shard_by_list: list[str], replicas: int
) -> DataFrame:
    """Return one row per vector and shard (``shelf``), with its top-level ``lists`` in that shard."""
    shard_ids = split(lit(",".join(shard_by_list)), ",")
    shard = explode(
        array_distinct(transform("lists", lambda list_id: shard_ids[list_id]))
    )
    with_budget_df = assigned_df.withColumn(
        "budget", (replicas / F.size("lists")).cast("int")
    )
    lists_in_shard = F.filter(
        "lists", lambda list_id: shard_ids[list_id] == col("shelf")
    )
    return with_budget_df.withColumn("shelf", shard).withColumn("lists", lists_in_shard)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("bigint"), "embedding")


def _build_probes(
    index: VectorIndex, queries: DataFrame, k: int, ratio: float
) -> DataFrame:
    """Return one row per query and shard (``shelf``), with the ``lists`` to probe after pruning."""
    graph = index.graph
    width = index.width
    shard_by_list = index.shelves
    has_enough_candidates = partial(holds_more, index.sizes, index.rules.replicas, k)

    def route_query(query: list[float]) -> tuple[list[tuple]]:
        point = augment_queries(_pad_vector(query, width))
        ratios_by_shard = defaultdict(dict)
        list_ids = graph.value.search(point, ratio, has_enough_candidates)
        distances = inner_products_to_distances(graph.value.centroids[list_ids] @ point)
        for list_id, distance_ratio in zip(
            list_ids, (distances / distances.min()).tolist()
        ):
            ratios_by_shard[shard_by_list[list_id]][list_id] = distance_ratio
        return (
            [
                (shard, list(ratio_by_list), list(ratio_by_list.items()))
                for shard, ratio_by_list in ratios_by_shard.items()
            ],
        )

    schema = "visits ARRAY<STRUCT<shelf STRING, lists ARRAY<INT>, stretches MAP<INT, DOUBLE>>>"
    # Routing through split levels groups each query's probes together, so deduplicate the queries first.
    input_df = queries.distinct() if index.levels else queries
    routed_df = materialize(
        with_python_columns(input_df, ["embedding"], schema, lambda: route_query)
    )
    top_level_probes = routed_df.select("vec_id", "embedding", inline("visits"))
    return route_probes_to_leaves(top_level_probes, index.levels, index.rules, k, ratio)


def _assign_to_single_list(vectors: DataFrame) -> DataFrame:
    return vectors.withColumns({"shelf": lit(0), "lists": array(lit(0))})


def _rows_per_block(max_rows: int, width: int | None) -> int:
    return min(max_rows, math.ceil(SIDE_COMPONENTS / (width or 1)))


def _score_broadcast_queries(
    index: VectorIndex, query_table: pa.Table, k: int
) -> DataFrame:
    """Broadcast a bounded query sample and return each query's top ``k + 1`` in every vector batch."""
    broadcast_queries = index.distinct.sparkSession.sparkContext.broadcast(query_table)
    width = index.width

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from compute_top_k_scores(
                broadcast_queries.value, pa.table(batch), width, k + 1
            ).to_batches()

    return _assign_to_single_list(index.distinct).mapInArrow(score_batches, SCORES)


def _score_probes(
    probes: DataFrame, postings: DataFrame, width: int, k: int
) -> DataFrame:
    """Return each probe's top ``k + 1`` candidates in each page of its shard.

    A shard's queries are hash-partitioned into blocks and its vectors into pages, and each
    (block, page) pair is scored as a separate tile. This bounds tile size regardless of how large
    a list is or how many queries probe it.
    """

    def count_buckets(df: DataFrame, max_rows: int, output_col: str) -> DataFrame:
        return df.groupBy("shelf").agg(
            ceil(count("*") / _rows_per_block(max_rows, width)).alias(output_col)
        )

    block_counts = count_buckets(probes, BLOCK_QUERIES, "block")
    page_counts = count_buckets(postings, PAGE_VECTORS, "page")
    bucket_counts = Lookup(
        materialize(block_counts.join(page_counts, "shelf")), ["shelf"], required=True
    )

    def group_by_tile(df: DataFrame, bucket_col: str, replica_col: str) -> GroupedData:
        bucketed_df = enrich(df, bucket_counts).withColumn(
            bucket_col, pmod(xxhash64("vec_id"), bucket_col)
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return replicated_df.groupBy("shelf", "block", "page")

    tiles = group_by_tile(probes, "block", "page").cogroup(
        group_by_tile(postings, "page", "block")
    )
    return tiles.applyInArrow(
        lambda block, page: compute_top_k_scores(block, page, width, k + 1), SCORES
    )


def _select_top_candidates(scored_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k + 1`` distinct results, since one may be the query itself."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = scored_df.withColumn("rank", dense_rank().over(window))
    return ranked_df.filter(col("rank") <= k + 1).distinct()


def _expand_and_rank_results(
    index: VectorIndex, scored_df: DataFrame, k: int
) -> DataFrame:
    """Expand deduplicated vectors back to their original row ids and compute the final ranks.

    Ties are broken by the smaller id, so only a vector's ``k + 1`` smallest ids can appear in the
    results. Duplicates are matched on a 128-bit hash to avoid shuffling the vectors again.
    """
    digest = struct(*(xxhash64(lit(seed), "embedding") for seed in range(2))).alias(
        "digest"
    )
    id_rank = dense_rank().over(Window.partitionBy("digest").orderBy("vec_id"))
    smallest_ids = (
        index.rows.select("vec_id", digest)
        .withColumn("place", id_rank)
        .filter(f"place <= {k + 1}")
    )
    ids_by_digest = smallest_ids.groupBy("digest").agg(
        collect_set("vec_id").alias("ids")
    )
    duplicate_groups = ids_by_digest.filter(F.size("ids") > 1).select(
        array_min("ids").alias("vec_id"), "ids"
    )
    joined_df = enrich(
        _select_top_candidates(scored_df, k),
        Lookup(materialize(duplicate_groups), ["vec_id"], copies=1),
    )
    expanded_df = joined_df.withColumn(
        "vec_id", explode(coalesce("ids", array("vec_id")))
    )
    neighbours = expanded_df.filter("vec_id != query_id").select(
        "query_id", "vec_id", "score"
    )
    ranked_df = _select_top_candidates(neighbours, k - 1).select(
        "query_id", "rank", "vec_id", "score"
    )
    return ranked_df.sortWithinPartitions("query_id", "rank")


def _pad_vector(vector: list[float], width: int) -> np.ndarray:
    return np.array(vector[:width] + [0.0] * (width - len(vector)), float)

"""Find near-duplicate embeddings by cosine similarity.

1. Identical vectors are deduplicated into one point, which gets a sketch of hyperplane signs.
2. Only the sketches are bucketed into several LSH tables to generate candidates.
3. Only the candidates' vectors are then joined in and verified by exact cosine similarity.
4. Connected components merge the links into duplicate groups.

A skewed bucket is split into blocks, and each pair of blocks is a separate tile, so no task holds a
large group and no pair in it is skipped. A tile returns one row per linked point rather than per
pair. Members of a very large, dense group are not compared with each other at all; see ``cliques``.

Vectors that are null, empty or zero, or have a null or non-finite component, never match, and neither
do vectors of different dimensions. Every row counts as a vector, so duplicate rows match each other.
A null id is never a group's smallest. Other columns pass through.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.cliques import compute_clique_links, assign_cliques
from tallyhouse.llm.columns import bounded_sample, columns_except
from tallyhouse.llm.hyperplanes import (
    LINKS_SCHEMA,
    NO_CLIQUE,
    CANDIDATES_SCHEMA,
    SignTables,
    hamming_distance_distribution,
    sketch,
)
from tallyhouse.llm.workers import with_python_columns
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.lookups import Lookup, enrich, materialize_unless_small
from tallyhouse.sources.workspace import materialize

_BUCKET_KEYS = ("hash_table", "width", "bucket")


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    bucket_points: int = 512,
    block_points: int = 2048,
    seed: int = 0,
    sample_size: int = 1024,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows found with a cosine similarity of at least ``threshold``, and
    ``component_id`` is the smallest id in the row's connected component. One row per component is
    ``kept``: the row with the smallest id, or one of them if there is a tie.

    Args:
        miss_rate: the probability of missing a pair whose similarity is exactly the threshold.
        bucket_points: the mean bucket size, maintained at any scale by adding bits to the tables.
        block_points: the approximate number of points per block when a skewed bucket is split.
        sample_size: the number of sketches sampled to detect directional bias in the vectors, which
            requires more bits. This affects the cost but never the ``miss_rate``.
    """
    sketched = _compute_sketches(vectors, seed)
    min_sort_key = F.min(_dedup_sort_key()).alias("first")
    valid = sketched.where(col("digest").isNotNull())
    distinct = valid.groupBy("digest", "width", "sketch").agg(
        min_sort_key, count("*").alias("copies")
    )
    points = materialize(distinct.withColumn("point", col("first.serial")))
    sample = bounded_sample(points.select("digest", "sketch"), "digest", sample_size)
    distance_distribution = hamming_distance_distribution(sample.toArrow())
    tables = SignTables.sized_for(
        points.count(), threshold, miss_rate, bucket_points, seed, distance_distribution
    )
    embeddings = valid.select(col("serial").alias("point"), "row.embedding")
    points = assign_cliques(
        points, embeddings, _bucket(tables, lit(0)), threshold, block_points
    )

    point_metadata = points.select("point", "clique", "width", "sketch", "copies")
    table_index = explode(sequence(lit(0), lit(tables.tables - 1)))
    entries = point_metadata.withColumn("hash_table", table_index).drop("copies")
    candidates = _compare_in_tiles(
        entries, tables, block_points, tables.screen, CANDIDATES_SCHEMA
    )
    entries = (
        materialize(
            candidates.groupBy("point").agg(
                collect_set("hash_table").alias("hash_table")
            )
        )
        .join(point_metadata, "point")
        .join(embeddings, "point")
        .withColumn("hash_table", explode("hash_table"))
    )
    verified = _compare_in_tiles(
        entries, tables, block_points, tables.verify, LINKS_SCHEMA
    )
    links = materialize(verified.union(compute_clique_links(points)))

    representative = coalesce("head", _dedup_sort_key())
    return enrich(
        sketched, Lookup(_assign_components(points, links), ["digest"])
    ).select(
        "row.*",
        coalesce("n_links", lit(0)).alias("n_links"),
        representative["vec_id"].alias("component_id"),
        (representative["serial"] == col("serial")).alias("kept"),
    )


def drop_embedding_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Return the representative row of each duplicate group, with its ``n_links``."""
    return (
        find_embedding_duplicates(vectors, threshold)
        .where("kept")
        .drop("component_id", "kept")
    )


def _compute_sketches(vectors: DataFrame, seed: int) -> DataFrame:
    """Materialize each ``row`` with a unique ``serial`` and its vector's width, digest and sketch."""
    packed = vectors.select(
        struct(*columns_except(vectors, ["n_links", "component_id", "kept"])).alias(
            "row"
        ),
        array_size("embedding").alias("width"),
    )
    schema = "digest BINARY, sketch ARRAY<BIGINT>"
    compute_sketch = partial(sketch, seed=seed)
    sketched = with_python_columns(
        packed, ["row.embedding"], schema, lambda: compute_sketch
    )
    return materialize(sketched.withColumn("serial", monotonically_increasing_id()))


def _dedup_sort_key() -> Column:
    return struct(isnull("row.vec_id").alias("unnamed"), "row.vec_id", "serial")


def _bucket(tables: SignTables, table_index: Column) -> Column:
    """Return the bucket of the ``sketch`` column in the given hash table."""
    masks = [lit(list(words)).cast("array<bigint>") for words in zip(*tables.masks())]
    masked_words = (
        col("sketch")[n].bitwiseAND(get(mask, table_index))
        for n, mask in enumerate(masks)
    )
    return xxhash64(*masked_words)


def _find_skewed_buckets(hashed: DataFrame, block_points: int) -> DataFrame:
    """Return skewed buckets with block counts for the ``largest`` clique (``apart``) and the rest."""
    clique = when(col("clique") != NO_CLIQUE, struct("count", "clique"))
    counts = hashed.groupBy(*_BUCKET_KEYS, "clique").count()
    sizes = counts.groupBy(*_BUCKET_KEYS).agg(
        F.sum("count").alias("size"), F.max(clique).alias("top")
    )
    clique_size = coalesce("top.count", lit(0))
    return materialize(
        sizes.where(col("size") > block_points).select(
            *_BUCKET_KEYS,
            col("top.clique").alias("largest"),
            ceil((col("size") - clique_size) / block_points).cast("int").alias("mixed"),
            ceil(clique_size / block_points).cast("int").alias("apart"),
        )
    )


def _compare_in_tiles(
    entries: DataFrame,
    tables: SignTables,
    block_points: int,
    compare: Callable[[pa.Table], pa.Table],
    output_schema: pa.Schema,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover each pair of entries in a bucket exactly once.

    Only pairs within a skewed bucket's largest clique are skipped. Its members are assigned to the
    last blocks, which are paired only with the ``mixed`` blocks.
    """
    hashed = entries.withColumn("bucket", _bucket(tables, col("hash_table")))
    default_plan = {"mixed": 1, "apart": 0}
    split_plans = Lookup(
        _find_skewed_buckets(hashed, block_points), _BUCKET_KEYS, defaults=default_plan
    )
    n_mixed_blocks = col("mixed")
    n_clique_blocks = col("apart")
    point_hash = F.hash("point")
    in_largest_clique = col("clique") == col("largest")
    n_paired_blocks = when(in_largest_clique, n_mixed_blocks).otherwise(
        n_mixed_blocks + n_clique_blocks
    )
    replicated = enrich(hashed, split_plans).select(
        *hashed.columns,
        when(in_largest_clique, n_mixed_blocks + pmod(point_hash, n_clique_blocks))
        .otherwise(pmod(point_hash, n_mixed_blocks))
        .alias("block"),
        explode(when(n_paired_blocks > 0, sequence(lit(0), n_paired_blocks - 1))).alias(
            "other"
        ),
    )
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    tiles = (
        replicated.withColumns(tile_keys)
        .drop("other")
        .groupBy(*_BUCKET_KEYS, *tile_keys)
    )
    return tiles.applyInArrow(
        lambda tile: compare(tile), from_arrow_schema(output_schema)
    )


def _assign_components(points: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_links`` and component ``head`` for points with links or duplicates."""
    memberships = links.selectExpr("point AS member", "leader AS group").distinct()
    components = connected_components(memberships).toDF("point", "component")
    degrees = links.groupBy("point").agg(F.sum("n_links").alias("to_others"))
    linked = materialize(
        points.join(degrees.join(components, "point"), "point", "left")
        .select(
            "digest",
            "first",
            (coalesce("to_others", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "point").alias("component"),
        )
        .where("n_links > 0")
    )
    representatives = materialize_unless_small(
        linked.groupBy("component").agg(F.min("first").alias("head"))
    )
    return materialize(
        enrich(linked, Lookup(representatives, ["component"])).drop(
            "first", "component"
        )
    )

"""Document sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponential arrival time derived from a hash of the document id
and the child's path, with its weight as the rate. The earliest child is selected (Weil et al.,
2006). Draws are independent of siblings, so documents only move into or out of a subtree whose
weight changes.

The tree may include out-of-service shards as placeholders for future capacity. A subtree containing
them is delayed by the gap between its earliest draw and its earliest in-service draw. Because the
exponential distribution is memoryless, each in-service shard still receives documents in proportion
to its weight, and enabling or disabling a shard moves only that shard's documents. The
implementation uses only built-in DataFrame functions.
"""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import document_key, let, columns_except, with_struct_fields
from tallyhouse.operators.ordering import with_position

_NODE_SCHEMA = "name STRING, path STRING, weight DOUBLE, live BOOLEAN, full BOOLEAN"
_RACKS_SCHEMA = f"ARRAY<STRUCT<{_NODE_SCHEMA}, children ARRAY<STRUCT<{_NODE_SCHEMA}>>>>"
_REGIONS_SCHEMA = f"ARRAY<STRUCT<{_NODE_SCHEMA}, children {_RACKS_SCHEMA}>>"


class Shard(NamedTuple):
    """A shard within a rack. It receives documents only while ``in_service``."""

    number: int
    weight: float = 1.0
    in_service: bool = True


# Region name -> rack name -> shards.
ShardTopology = Mapping[str, Mapping[str, Sequence[Shard]]]


def even_tree(
    shards: int, shards_per_rack: int = 4, racks_per_region: int = 4
) -> ShardTopology:
    """Build a topology of equal-weight shards, numbered from 0, filling racks and regions in order.

    The last region is padded with out-of-service shards. Adding one more shard moves documents
    only to the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    topology: dict[str, dict[str, list[Shard]]] = {}
    for shard_id in range(math.ceil(shards / shards_per_region) * shards_per_region):
        racks = topology.setdefault(f"region-{shard_id // shards_per_region}", {})
        rack = racks.setdefault(f"rack-{shard_id // shards_per_rack}", [])
        rack.append(Shard(shard_id, in_service=shard_id < shards))
    return topology


def compute_placement(key: Column, topology: ShardTopology) -> Column:
    """Return a struct of the key's ``region``, ``rack`` and ``shard``. Null is a valid key."""
    regions = from_json(lit(json.dumps(_serialize_topology(topology))), _REGIONS_SCHEMA)

    def place_in_region(region: Column) -> Column:
        return let(
            _select_node(key, region["children"], 1),
            lambda rack: place_in_rack(region, rack),
        )

    def place_in_rack(region: Column, rack: Column) -> Column:
        shard = _select_node(key, rack["children"], 0)["name"].cast("int")
        names = region["name"].alias("region"), rack["name"].alias("rack")
        return struct(*names, shard.alias("shard"))

    return let(_select_node(key, regions, 2), place_in_region)


def assign_shards(docs: DataFrame, topology: ShardTopology) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` without a shuffle.

    The shard key is ``doc_id`` alone, so rows with the same id (including null) share a shard.
    """
    return with_struct_fields(
        docs, compute_placement(col("doc_id"), topology), ["region", "rack", "shard"]
    )


def assign_slots(sharded: DataFrame, sort_key: Column) -> DataFrame:
    """Add ``slot``, a contiguous 0-based index per shard. Ties and duplicates get distinct slots.

    Each shard is numbered in parallel over multiple ranges, so shards can be arbitrarily large.
    """
    row = struct(*columns_except(sharded, ["slot"])).alias("row")
    partition_id = spark_partition_id().alias("origin")
    packed = sharded.select(row, "shard", sort_key.alias("order"), partition_id)
    numbered = with_position(packed, ["order", "origin"], "slot", ["shard"])
    return numbered.select("row.*", (col("slot") - 1).alias("slot"))


def write_shards(docs: DataFrame, topology: ShardTopology, path: str) -> None:
    """Write a new Parquet dataset partitioned by region, rack and shard, with slots in id order."""
    sharded = assign_slots(assign_shards(docs, topology), document_key())
    partition_cols = ["region", "rack", "shard"]
    sharded.sortWithinPartitions(*partition_cols, "slot").write.partitionBy(
        *partition_cols
    ).parquet(path)


def _select_node(key: Column, nodes: Column, height: int) -> Column:
    """Select the sibling with the earliest arrival time, ``height`` levels above the shards."""

    def build_entry(node: Column, index: Column) -> Column:
        return struct(
            _arrival_time(key, node, height).alias("time"), index.alias("index")
        )

    return nodes[array_min(transform(nodes, build_entry))["index"]]


def _arrival_time(key: Column, node: Column, height: int) -> Column:
    time = when(node["full"], _draw_exponential(key, node))
    if height:
        children = node["children"]
        earliest = array_min(
            transform(children, lambda child: _draw_exponential(key, child))
        )
        earliest_live = array_min(
            transform(children, lambda child: _arrival_time(key, child, height - 1))
        )
        time = time.when(
            node["live"], _draw_exponential(key, node) + (earliest_live - earliest)
        )
    return time.otherwise(math.inf)


def _draw_exponential(key: Column, node: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(key, node["path"]), 12) + 0.5) / 2.0**52
    return -log(uniform) / node["weight"]


def _serialize_topology(topology: ShardTopology) -> list[dict]:
    shards = [
        shard
        for racks in topology.values()
        for rack in racks.values()
        for shard in rack
    ]
    if not any(shard.in_service for shard in shards):
        raise ValueError("the tree has no shard in service")
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("shard numbers must not repeat")
    if not all(0 < shard.weight < math.inf for shard in shards):
        raise ValueError("shard weights must be positive")
    if not all(racks and all(racks.values()) for racks in topology.values()):
        raise ValueError("regions and racks must not be empty")
    return _serialize_subtree("", "", topology)["children"]


def _serialize_subtree(
    name: str, path: str, subtree: Mapping | Sequence[Shard] | Shard
) -> dict:
    node = {"name": name, "path": path}
    if isinstance(subtree, Shard):
        in_service = subtree.in_service
        return node | {"weight": subtree.weight, "live": in_service, "full": in_service}
    if not isinstance(subtree, Mapping):
        subtree = {str(shard.number): shard for shard in subtree}
    children = [
        _serialize_subtree(child_name, f"{path}/{child_name}", child)
        for child_name, child in subtree.items()
    ]
    return node | {
        "weight": sum(child["weight"] for child in children),
        "live": any(child["live"] for child in children),
        "full": all(child["full"] for child in children),
        "children": children,
    }

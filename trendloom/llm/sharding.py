"""Placing documents in shards by a weighted hash tree (Weil et al. 2006), with built-in functions.

A document descends from region to rack to shard. At each level every child draws an exponential
waiting time, from a hash of its name and the document's id, at a rate equal to its weight; the
earliest wins. A child's draw does not depend on its siblings, so when the tree changes a document
only ever leaves a subtree that lost weight or enters one that gained some.
"""

import json
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.offsets import with_offsets
from trendloom.llm.text import drop_null_ids

_DEPTH = 3
_CHILDREN_SCHEMA = "array<array<struct<node: int, name: string, weight: double>>>"


class Shard(NamedTuple):
    """A leaf of the tree. Racks and regions weigh as much as their shards together.

    The shards that a region gains in a later ``generation`` draw as a subtree of their own.
    """

    region: str
    rack: str
    number: int
    weight: float = 1.0
    generation: int = 0

    @property
    def path(self) -> tuple[str, str, int]:
        """The names of the nodes on the way from the root to the shard."""
        return f"{self.region}@{self.generation}", self.rack, self.number


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Equal shards that fill one rack and region after the other."""
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def extend_tree(tree: Sequence[Shard], *added: Shard) -> list[Shard]:
    """The tree with a new generation of shards. Documents move only into those, in any rack."""
    generation = max(shard.generation for shard in tree) + 1
    return [*tree, *(shard._replace(generation=generation) for shard in added)]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that a key belongs to. A shard of weight zero gets nothing."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("shard numbers must be distinct")
    weights = [shard.weight for shard in tree]
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite, not negative and not all zero")

    def arrival(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(child["name"], key), 11) + 1
        ) / 2.0**53
        waiting_time = -F.log(uniform) / child["weight"]
        return F.struct(waiting_time.alias("time"), child["node"].alias("node"))

    node = F.lit(0)
    for level in _children_by_level(tree):
        children = F.from_json(F.lit(json.dumps(level)), _CHILDREN_SCHEMA)
        node = F.array_min(F.transform(F.get(children, node), arrival))["node"]
    return node


def assign_shards(
    documents: DataFrame, tree: Sequence[Shard], *carried: Column | str
) -> DataFrame:
    """Per row: ``doc_id``, its ``shard``, its ``slot`` there and the ``carried`` columns.

    Only the id decides the shard, whatever the text. Slots number a shard's rows from 0 in a
    shuffled but repeatable order. Repeated rows share a shard and get neighbouring slots.
    """
    doc_id = F.col("doc_id").cast("bigint")
    placed = drop_null_ids(documents).select(
        doc_id, shard_for_key(doc_id, tree).alias("shard"), *carried
    )
    return with_offsets(placed, "shard", F.lit(1), "slot")


def plan_moves(
    documents: DataFrame, old: Sequence[Shard], new: Sequence[Shard]
) -> DataFrame:
    """The ``doc_id``, ``old_shard`` and ``new_shard`` of each row that a change of tree moves."""
    doc_id = F.col("doc_id").cast("bigint")
    both = drop_null_ids(documents).select(
        doc_id,
        shard_for_key(doc_id, old).alias("old_shard"),
        shard_for_key(doc_id, new).alias("new_shard"),
    )
    return both.filter(F.col("old_shard") != F.col("new_shard"))


def write_shards(documents: DataFrame, tree: Sequence[Shard], path: str) -> None:
    """Write a new folder with a Parquet folder per shard; a row is ``slot`` and whole ``document``.

    Many tasks write each shard, and the rows of every file are in the order of their slots.
    """
    placed = assign_shards(documents, tree, F.struct("*").alias("document"))
    ordered = placed.select("shard", "slot", "document").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _children_by_level(tree: Sequence[Shard]) -> Iterator[list[list[dict]]]:
    """Per level, the children of each node above it. The nodes of the last are shard numbers."""
    parents = {(): 0}
    for depth in range(1, _DEPTH + 1):
        weights = Counter()
        for shard in tree:
            weights[shard.path[:depth]] += shard.weight
        nodes = {path: number for number, path in enumerate(+weights)}
        level = [[] for _ in parents]
        for path, number in nodes.items():
            name = "/".join(map(str, path))
            node = path[-1] if depth == _DEPTH else number
            level[parents[path[:-1]]].append(
                {"node": node, "name": name, "weight": weights[path]}
            )
        yield level
        parents = nodes

"""CRUSH-style sharding over a weighted tree of regions, racks and shards (Weil et al., 2006).

Each key is routed down the tree by weighted rendezvous hashing. At each level, every child gets a
score ``ln(u) / weight``, where ``u`` is a hash of the key and the child's name. The highest score
wins, so a child is selected with probability proportional to its weight. Sibling scores are
independent, so reweighting moves keys only into or out of the subtrees whose weight changed.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatherlake.llm.draws import seeded_hash, uniform
from gatherlake.llm.sized import materialize_with_size

_CHILDREN_BY_PARENT_SCHEMA = (
    "array<array<struct<name: string, weight: double, node: int>>>"
)
_MIN_RUNS = 4096


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions in order.

    Adding a shard that starts a new region, such as the 17th, moves keys to it from all existing
    shards but moves none between them.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for ``key``. Shards with weight 0 receive no keys."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be distinct")
    if not all(0 <= s.weight < math.inf for s in layout) or not any(
        s.weight for s in layout
    ):
        raise ValueError("Weights must be finite, not negative and not all 0")

    def score_child(child: Column) -> Column:
        score = F.log(uniform(seed, key, child["name"])) / child["weight"]
        return F.struct(score.alias("length"), child["node"].alias("node"))

    parents, selected_node = [()], F.lit(0)
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in layout:
            weights[(shard.region, shard.rack, shard.number)[:depth]] += shard.weight
        paths = sorted(+weights)
        children = {parent: [] for parent in parents}
        for index, path in enumerate(paths):
            node = path[-1] if depth == 3 else index
            child = {"name": json.dumps(path), "weight": weights[path], "node": node}
            children[path[:-1]].append(child)
        level = F.from_json(
            F.lit(json.dumps(list(children.values()))), _CHILDREN_BY_PARENT_SCHEMA
        )
        parents, selected_node = (
            paths,
            F.array_max(F.transform(level[selected_node], score_child))["node"],
        )
    return selected_node


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    seed: int = 0,
    rows_per_run: int = 100_000,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, consecutive from 0 in hash order.

    No task processes a whole shard: rows are numbered in runs of about ``rows_per_run``, and each
    run is offset by the total size of the preceding runs.

    The shard depends only on ``key`` and the order within it only on ``doc_id``, so even a hot key
    is numbered across many tasks. Empty, null and long texts have no effect, and null keys are
    hashed like any other. Rows with duplicate ids are all kept, in adjacent slots in unspecified
    order. Existing ``shard`` or ``slot`` columns are replaced. Empty input produces empty output.
    """
    runs_per_shard = math.ceil(
        max(docs.count() / rows_per_run, _MIN_RUNS) / max(len(layout), 1)
    )
    sort_hash = seeded_hash(seed, F.lit("slot"), "doc_id")
    assigned = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        shard_for_key(key, layout, seed).alias("shard"),
        F.pmod(sort_hash, F.lit(runs_per_shard)).alias("run"),
        F.struct(sort_hash, "doc_id").alias("position"),
    )
    shard_window = Window.partitionBy("shard").orderBy("run")
    offset = F.sum("count").over(shard_window) - F.col("count")
    run_offsets = (
        assigned.groupBy("shard", "run")
        .count()
        .select("shard", "run", offset.alias("at"))
    )
    run_window = Window.partitionBy("shard", "run").orderBy("position")
    numbered = assigned.withColumn("place", F.row_number().over(run_window) - 1)
    with_offsets = materialize_with_size(run_offsets, "shard-runs", 32).join_to(
        numbered, ["shard", "run"]
    )
    return with_offsets.selectExpr("row.*", "shard", "at + place AS slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet directory partitioned by ``shard``, with one range of slots per file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)

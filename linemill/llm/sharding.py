"""Assign rows to a tree of regions, racks and shards by weighted rendezvous hashing on their key.

At each level, every child gets an exponentially distributed score from a hash of the key and the child's name, with
its total weight as the rate. The row goes to the child with the lowest score, as in the "straw2" buckets of CRUSH
(Weil et al., 2006). A child is selected in proportion to its weight, and its score is independent of its siblings.
So when weights change, a row moves between two siblings only if the weight of one of them changed.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike, as_column
from linemill.operators.ordered import add_row_numbers
from linemill.sources.folders import escape_glob, atomic_output_folder

LEVELS = ("region", "rack", "shard")
ROWS_PER_FILE = 20_000

_CHILDREN_TYPE = "array<array<struct<name: string, weight: double, node: int>>>"
_PLACEMENTS_TYPE = "array<struct<region: int, rack: int, shard: int>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Shard ids are globally unique; rack ids are unique within a region."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. A shard with weight 0 is drained and receives no rows."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        if len({leaf.shard for leaf in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must be unique")
        weights = [leaf.weight for leaf in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def regular(
        cls, n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of equally weighted shards 0 to ``n_shards - 1``, filling racks and regions in order."""
        shards_per_region = shards_per_rack * racks_per_region
        return cls(
            [
                Shard(i // shards_per_region, i // shards_per_rack, i)
                for i in range(n_shards)
            ]
        )

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a copy with one extra shard in a new region, so that rows move only to the new shard."""
        region, rack, shard = (
            max(getattr(leaf, level) for leaf in self.shards) + 1 for level in LEVELS
        )
        return ShardTree([*self.shards, Shard(region, rack, shard, weight)])

    def reweighted(self, shard: int, weight: float) -> "ShardTree":
        """Return a copy with the weight of ``shard`` set to ``weight``."""
        return ShardTree(
            [
                replace(leaf, weight=weight) if leaf.shard == shard else leaf
                for leaf in self.shards
            ]
        )

    def place(self, key: ColumnLike) -> Column:
        """Return the ``(region, rack, shard)`` struct for a key. Only the children along its path are scored.

        Null is treated like any other key.
        """
        leaves = {
            astuple(leaf)[:-1]: leaf.weight for leaf in self.shards if leaf.weight
        }
        paths, node = [()], F.lit(0)
        for depth in range(1, len(LEVELS) + 1):
            weights = defaultdict(float)
            for path, weight in sorted(leaves.items()):
                weights[path[:depth]] += weight
            children = {parent: [] for parent in paths}
            for index, (path, weight) in enumerate(weights.items()):
                children[path[:-1]].append(
                    {"name": "/".join(map(str, path)), "weight": weight, "node": index}
                )
            paths, node = list(weights), _select_rendezvous_child(
                _nested_literal(list(children.values()), _CHILDREN_TYPE)[node], key
            )
        return _nested_literal(
            [dict(zip(LEVELS, path)) for path in paths], _PLACEMENTS_TYPE
        )[node]


def assign_shards(
    docs: DataFrame,
    tree: ShardTree,
    key: ColumnLike = "doc_id",
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, the row's position in its shard, contiguous from 0.

    Rows with equal keys go to the same shard; use the text as the key to co-locate duplicates. Slots are ordered by
    a hash of ``doc_id``, which randomises document order for training. Duplicate rows and rows with a null id are
    preserved and get consecutive slots in arbitrary order. Rows are shuffled once, into ranges of about
    ``rows_per_file``, so large shards are split across tasks. ``docs`` must be materialised, since its keys are
    scanned two more times.
    """
    row = F.struct("*").dropFields(*LEVELS, "slot").alias("row")
    assigned = docs.select(
        row, F.xxhash64("doc_id").alias("lot"), tree.place(key).alias("at")
    )
    numbered = add_row_numbers(
        assigned.select("row", "lot", "at.*"),
        LEVELS,
        ["lot"],
        "position",
        rows_per_file,
    )
    return numbered.select("row.*", *LEVELS, (F.col("position") - 1).alias("slot"))


def write_shards(
    docs: DataFrame,
    tree: ShardTree,
    path: str,
    key: ColumnLike = "doc_id",
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by ``region=/rack=/shard=``, and read it back.

    Files are sorted by slot, and the write is atomic. An empty input produces a folder with no shards and returns
    no rows.
    """
    spark = docs.sparkSession
    assigned = assign_shards(docs, tree, key, rows_per_file)
    with atomic_output_folder(spark, path) as staging_path:
        assigned.sortWithinPartitions(*LEVELS, "slot").write.partitionBy(
            *LEVELS
        ).parquet(staging_path)
    return spark.read.schema(assigned.schema).parquet(escape_glob(path))


def _select_rendezvous_child(children: Column, key: ColumnLike) -> Column:
    """Return the ``node`` index of the child with the lowest score for this key."""

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(as_column(key), child["name"]), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.ln(uniform) / child["weight"]).alias("wait"),
            child["node"].alias("node"),
        )

    return F.array_min(F.transform(children, score_child))["node"]


def _nested_literal(value: list, sql_type: str) -> Column:
    """Build a nested literal from JSON, so it is sent to the JVM in one call and parsed once by the optimizer."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)

"""A dataset manifest: one SHA-256 root over all rows, and a check of every row against it.

Rows are the leaves of hash trees, one tree per group, in the order of their
keys.  Every ``ARITY`` consecutive nodes are hashed into their parent until one
node, the group's subroot, remains; the subroots are hashed to the root in the
same way.

A parent keeps a copy of its hash state from before each child.  If a row
changes, the root that follows is found by resuming, level by level, the state
from before the changed child with the new digest and the siblings to its right;
what lies to the left is never hashed again.

Trees are cut into subtrees of ``LEVELS`` levels, which tasks build and hold one
at a time, whatever the size of a group.  Subtrees pass their roots up as the
nodes of the next round, and later get back the siblings on the way to the root.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.tables import written

ARITY = 2
LEVELS = 12

_NODES = "tree string, index long, nodes long, digest string"
_PATHS = "tree string, index long, subroot string, lefts array<string>, rights array<string>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in front so that no two rows read alike."""
    fields = []
    for column in columns:
        text = column.cast("string")
        sized = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        fields.append(F.when(column.isNull(), F.lit("-")).otherwise(sized))
    return F.sha2(F.concat(*fields), 256)


class Slot(NamedTuple):
    """A child's place in its parent."""

    state: object  #: the parent's hash state from before the child
    left: str
    right: str

    def resume(self, digest: str) -> str:
        """The parent's digest with ``digest`` in this place."""
        state = self.state.copy()
        state.update((digest + self.right).encode())
        return state.hexdigest()


def _height(nodes: int, levels: int) -> int:
    """Levels above ``nodes`` nodes until one remains, ``levels`` at most."""
    height = 0
    while nodes > 1 and height < levels:
        nodes, height = -(-nodes // ARITY), height + 1
    return height


def build_subtree(digests: list[str], height: int) -> tuple[str, list[list[Slot]]]:
    """The digest ``height`` levels up, and the slots of every level."""
    levels = []
    for _ in range(height):
        parents, slots = [], []
        for lo in range(0, len(digests), ARITY):
            run = digests[lo : lo + ARITY]
            state = sha256()
            for k, digest in enumerate(run):
                slots.append(Slot(state.copy(), "".join(run[:k]), "".join(run[k + 1 :])))
                state.update(digest.encode())
            parents.append(state.hexdigest())
        levels.append(slots)
        digests = parents
    return digests[0], levels


def _way_up(levels: list[list[Slot]], place: int) -> list[Slot]:
    way = []
    for slots in levels:
        way.append(slots[place])
        place //= ARITY
    return way


def _raise(levels: int):
    """The root of one subtree as a node of the next round."""

    def node(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        first = block.slice(0, 1).to_pylist()[0]
        root, _ = build_subtree(block.column("digest").to_pylist(), _height(first["nodes"], levels))
        row = {"tree": first["tree"], "index": first["block"], "nodes": -(-first["nodes"] // ARITY**levels), "digest": root}
        return pa.Table.from_pylist([row], schema=pa.schema([block.schema.field(name) for name in row]))

    return node


def _lower(levels: int):
    """The siblings between each node of a subtree and the root."""

    def siblings(block: pa.Table, path: pa.Table) -> pa.Table:
        block, above = block.sort_by("index"), path.to_pylist()[0]
        _, slots = build_subtree(block.column("digest").to_pylist(), _height(block.column("nodes")[0].as_py(), levels))
        ways = [_way_up(slots, place) for place in range(len(block))]
        return pa.table(
            {
                "tree": block.column("tree"),
                "index": block.column("index"),
                "subroot": pa.array([above["subroot"]] * len(block), pa.string()),
                "lefts": pa.array([[s.left for s in way] + above["lefts"] for way in ways], pa.list_(pa.string())),
                "rights": pa.array([[s.right for s in way] + above["rights"] for way in ways], pa.list_(pa.string())),
            }
        )

    return siblings


def _check(levels: int):
    """Fold every leaf of a subtree, as it was found, up to the root."""

    def checked(block: pa.Table, path: pa.Table) -> pa.Table:
        block, above = block.sort_by("index"), path.to_pylist()[0]
        leaves = block.column("digest").to_pylist()
        _, slots = build_subtree(leaves, _height(block.column("nodes")[0].as_py(), levels))
        shared = [Slot(sha256(left.encode()), left, right) for left, right in zip(above["lefts"], above["rights"])]
        upper = "".join(slot.left + slot.right for slot in shared).encode()
        folded, proofs = [], []
        for place, digest in enumerate(block.column("found").to_pylist()):
            digest, proof = digest or leaves[place], sha256()
            for slot in _way_up(slots, place):
                digest = slot.resume(digest)
                proof.update((slot.left + slot.right).encode())
            for slot in shared:
                digest = slot.resume(digest)
            proof.update(upper)
            folded.append(digest)
            proofs.append(proof.hexdigest())
        return pa.table(
            {
                "key": block.column("key"),
                "leaf": block.column("digest"),
                "subroot": pa.array([above["subroot"]] * len(block), pa.string()),
                "proof_sha256": pa.array(proofs, pa.string()),
                "folded_root": pa.array(folded, pa.string()),
            }
        )

    return checked


def _numbered(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """``leaves`` with their ``index`` in their ``tree`` and its number of ``nodes``.

    All tasks sort a range each; only the number of rows of every tree in every
    range is needed to know where a range starts.
    """
    n = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = written(
        leaves.repartitionByRange(n, "tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("line", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("line", 33)),
        "manifest-leaves",
    )
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (
        ranges.groupBy("tree", "part")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("line").alias("first"))
        .select("tree", "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("nodes"))
    )
    return (
        ranges.join(starts, ["tree", "part"])
        .withColumn("index", F.col("before") + F.col("line") - F.col("first"))
        .drop("part", "line", "first", "before")
    )


def _rounds(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes of every round, from the leaves to one node per tree."""
    rounds = [leaves]
    nodes = leaves.agg(F.max("nodes")).first()[0] or 0
    while nodes > 1 or len(rounds) == 1:
        blocks = rounds[-1].select("tree", "index", "nodes", "digest", _block(levels).alias("block")).groupBy("tree", "block")
        rounds.append(written(blocks.applyInArrow(_raise(levels), _NODES), "manifest-nodes"))
        nodes = -(-nodes // ARITY**levels)
    return rounds


def _block(levels: int) -> Column:
    return F.floor(F.col("index") / ARITY**levels).cast("long")


def _descend(nodes: DataFrame, paths: DataFrame, levels: int, step, schema: str) -> DataFrame:
    """Hand each subtree of ``nodes`` the path above it."""
    above = paths.withColumn("block", F.col("index")).groupBy("tree", "block")
    return nodes.withColumn("block", _block(levels)).groupBy("tree", "block").cogroup(above).applyInArrow(step(levels), schema)


def check_rows(rows: DataFrame, key: str, group: str, leaf: Column, found: Column, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check each row as it was found later.

    ``leaf`` is a row's digest when the manifest is built, ``found`` the one it
    has now, or null if that is the same.  Returns one row per row: ``key`` under its own name, ``leaf``,
    the group's ``subroot``, the ``root``, ``proof_sha256`` (of all siblings on
    the way up), ``folded_root`` (the root that follows from ``found``) and
    ``verified`` (it is the same root).

    Rows are ordered by ``key`` in their group, null first, then by digest;
    groups by their UTF-8 text, null first.  Repeated rows are leaves of their
    own.  An empty table has no root and gives no rows.  A task holds subtrees of
    ``levels`` levels.
    """
    key_type = rows.schema[key].dataType.simpleString()
    leaves = rows.select(
        F.col(key).alias("key"),
        # Null comes first, before the empty text.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        leaf.alias("digest"),
        found.alias("found"),
    )
    rounds = _rounds(_numbered(leaves, [F.col("key").asc_nulls_first(), F.col("digest").asc(), F.col("found").asc()]), levels)
    subroots = rounds[-1].select(F.col("tree").alias("name"), F.lit("").alias("tree"), "digest")
    top = _rounds(written(_numbered(subroots, [F.col("name").asc()]), "manifest-subroots"), levels)
    root = (top[-1].first() or {"digest": None})["digest"]

    none = F.array().cast("array<string>")
    paths = top[-1].select("tree", "index", F.lit(None).cast("string").alias("subroot"), none.alias("lefts"), none.alias("rights"))
    for nodes in reversed(top[:-1]):
        paths = _descend(nodes.select("tree", "index", "nodes", "digest"), paths, levels, _lower, _PATHS)
    named = top[0].select("index", F.col("name").alias("tree"), F.col("digest").alias("subroot"))
    paths = paths.drop("tree", "subroot").join(named, "index").select("tree", F.lit(0).cast("long").alias("index"), "subroot", "lefts", "rights")
    for nodes in reversed(rounds[1:-1]):
        paths = _descend(nodes, paths, levels, _lower, _PATHS)
    schema = f"key {key_type}, leaf string, subroot string, proof_sha256 string, folded_root string"
    return _descend(rounds[0], paths, levels, _check, schema).select(
        F.col("key").alias(key),
        "leaf",
        "subroot",
        F.lit(root).cast("string").alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )

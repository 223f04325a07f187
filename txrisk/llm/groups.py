"""Comparing the members of groups block by block, and merging what is linked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, keys: list[str], blocks: DataFrame, node: str) -> DataFrame:
    """Deal the members of each group out so that any two of them meet exactly once.

    ``blocks`` holds the group keys and ``n_blocks`` for groups that are too
    large for one task.  Such a group is cut into blocks by a hash of
    ``node``; every pair of blocks becomes a piece of work of its own, so no
    task ever holds more than two blocks.  The result is sorted by the
    columns ``keys``, ``left`` and ``right``; ``block`` tells a row's own one.
    """
    own = F.pmod(F.xxhash64(node), F.col("n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    spread = (
        members.join(blocks, keys, "left")
        .withColumn("n_blocks", F.coalesce(F.col("n_blocks").cast("int"), F.lit(1)))
        .withColumn("block", own)
        .select("*", other)
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .drop("other", "n_blocks")
    )
    order = [*keys, "left", "right"]
    return spread.repartition(*order).sortWithinPartitions(*order)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of consecutive rows with equal integer ``keys``, one at a time."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(values[:, lo])
            if held and key != current:
                yield pa.Table.from_batches(held)
                held = []
            current = key
            held.append(batch.slice(int(lo), int(hi - lo)))
    if held:
        yield pa.Table.from_batches(held)


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after linking positions ``a`` to ``b``; a label is the lowest position."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while not np.array_equal(labels, flat := labels[labels]):
            labels = flat
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
    return labels

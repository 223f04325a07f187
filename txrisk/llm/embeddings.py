"""Near-duplicate embeddings by random-hyperplane hashing.

The sign pattern of a vector under a few random hyperplanes is its cell in
one hash table; similar vectors are likely to share a cell.  Several tables
make a miss unlikely.  Within each cell all cosines are computed exactly, and
linked vectors are merged into connected components.

Equal vectors are compared once, as a class with a count.  The number of
hyperplanes follows the number of classes so that a cell holds about
``CELL_ROWS`` of them, and the number of tables follows from the chance
``MISS`` to miss a pair at the threshold.  Denser cells are cut into blocks
that are compared pair by pair, so nothing is capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.components import connected_components
from txrisk.llm.groups import block_pairs, merge, sorted_groups
from txrisk.llm.tables import written
from txrisk.sources.tables import read_table

CELL_ROWS = 2048
MISS = 1e-4
TILE = 256


def tables_needed(n: int, cosine: float, cell_rows: int = CELL_ROWS, miss: float = MISS) -> tuple[int, int]:
    """Hyperplanes a table and tables for ``n`` vectors."""
    planes = max(1, math.ceil(math.log2(max(n, 1) / cell_rows + 1)))
    same_cell = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(miss) / math.log(1 - same_cell)))


def unit_rows(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _cells(planes: int, tables: int, seed: int):
    """Adds each vector's cell in every table."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                if size not in normals:
                    normals[size] = np.random.default_rng([seed, size]).standard_normal((size, planes * tables))
                signs = unit_rows(part.column("embedding"), size) @ normals[size] > 0
                codes = signs.reshape(-1, tables, planes) @ (1 << np.arange(planes, dtype=np.int64))
                cells = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(codes) + 1, dtype=np.int32) * tables), pa.array(codes.ravel())
                )
                yield pa.RecordBatch.from_arrays([*part.columns, cells], [*part.schema.names, "cells"])

    return add


def _compare(cosine: float):
    """Links among the classes of one cell: their number, and a tree that spans them."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["size", "table", "cell", "left", "right"]):
            first = {k: group.column(k)[0].as_py() for k in ("size", "table", "left", "right")}
            nodes, weights, block = (group.column(k).to_numpy() for k in ("class", "members", "block"))
            unit = unit_rows(group.column("embedding"), first["size"])
            cells = group.column("cells").combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
            within = first["left"] == first["right"]
            one = np.arange(len(nodes)) if within else np.flatnonzero(block == first["left"])
            two = one if within else np.flatnonzero(block == first["right"])
            found = np.zeros(len(nodes), dtype=np.int64)
            labels = np.arange(len(nodes))
            for lo in range(0, len(one), TILE):
                i, j = np.nonzero(unit[one[lo : lo + TILE]] @ unit[two].T >= cosine)
                a, b = one[i + lo], two[j]
                # A pair counts once: in the first table where it shares a cell.
                new = (nodes[a] < nodes[b]) if within else np.ones(len(a), dtype=bool)
                for earlier in range(first["table"]):
                    new &= cells[a, earlier] != cells[b, earlier]
                a, b = a[new], b[new]
                np.add.at(found, a, weights[b])
                np.add.at(found, b, weights[a])
                labels = merge(labels, a, b)
            linked = np.flatnonzero(found)
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[linked]), pa.array(nodes[labels[linked]]), pa.array(found[linked])], ["a", "b", "links"]
                )

    return links


def link_similar(vectors: DataFrame, cosine: float = 0.95, seed: int = 5) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (an array of numbers).
    Every other vector with a found cosine of at least ``cosine`` counts as a
    link; ``component_id`` is the smallest ``vec_id`` reachable.  Vectors that
    are null, empty or zero, or hold a null or non-finite number, link with
    nothing, and so do vectors of different lengths.  Equal rows link like any
    others; rows without an id get the component of their equals, or null.
    An empty table gives an empty result.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, value).alias("embedding"))
    classes = (
        rows.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.count(F.lit(1)).alias("members"), F.min("vec_id").alias("lowest"))
        .select(F.xxhash64("embedding").alias("class"), "members", "lowest", F.size("embedding").alias("size"), "embedding")
    )
    classes = written(classes, "vector-classes")
    planes, tables = tables_needed(classes.count(), cosine)
    hashed = classes.select("class", "members", "size", "embedding")
    celled = hashed.mapInArrow(
        _cells(planes, tables, seed),
        "class long, members long, size int, embedding array<%s>, cells array<long>" % value_type(vectors),
    )
    in_tables = celled.select("*", F.posexplode("cells").alias("table", "cell"))
    keys = ["size", "table", "cell"]
    crowded = (
        in_tables.groupBy(*keys).count().where(F.col("count") > 2 * CELL_ROWS)
        .select(*keys, F.ceil(F.col("count") / CELL_ROWS).alias("n_blocks"))
    )
    links = written(
        block_pairs(in_tables, keys, crowded, "class").mapInArrow(_compare(cosine), "a long, b long, links long"),
        "vector-links",
    )
    counts = links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("a", "b")).select(F.col("node").alias("class"), "root")
    known = (
        classes.select("class", "members", "lowest")
        .join(counts, "class", "left")
        .join(roots, "class", "left")
        .withColumn("root", F.coalesce("root", "class"))
    )
    lowest = known.groupBy("root").agg(F.min("lowest").alias("component_id"))
    known = known.join(lowest, "root").select(
        "class", (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    joined = rows.select("vec_id", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")).alias("class"))
    return joined.join(known, "class", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )


def value_type(vectors: DataFrame) -> str:
    return vectors.schema["embedding"].dataType.elementType.simpleString()


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over all rows of ``embeddings``."""
    return link_similar(read_table(spark, data_dir, "embeddings"))

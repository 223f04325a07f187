"""Exact Jaccard self-join of documents over word n-grams with a token-group matrix.

Comparing every two documents is out of the question, so documents are first
partitioned into groups of similar ones, and a group is opened only for
documents whose n-grams overlap its union of n-grams enough:

1. Each document becomes its set of n-gram hashes.  Equal sets are one class.
2. *Lead.*  Linked sets share several of their smallest hashes, so only these
   are exchanged.  A class whose leading n-grams are too seldom held by any
   other class has no links and is left out.
3. *Partition.*  Two linked sets differ in few n-grams, at most ``d``.  If a
   hash deals the n-grams into more than ``d`` parts, some part is the same in
   both sets.  Classes that share a part are neighbours, and no link leaves a
   connected neighbourhood.  A common phrase seldom joins neighbourhoods, as
   whole parts must agree.  Small parts may still chain unrelated classes, so
   large neighbourhoods are taken apart once more by the rarest leading n-grams
   of their members.  What stays large is cut into groups of similar classes.
4. *Bound.*  The matrix tells which leading n-grams each group's union holds.  A
   class's text is only sent to groups that hold enough of its own.
5. *Open.*  Intersections are counted exactly among the documents that meet.

Nothing is capped or sampled: the result is that of comparing all pairs.
Sets are compared by 64-bit hashes of their n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.components import connected_components
from txrisk.llm.groups import merge, sorted_groups
from txrisk.llm.tables import read_documents, written
from txrisk.llm.words import mix, shingle_hashes, text_buffer, word_hashes

BLOCK_DOCS = 2048
BLOCK_GRAMS = 1 << 20
STRIP, STRIP_GRAMS = 1024, 4096
BAND = 1.6
RETRIES = 8
TEXT_BYTES = 1 << 22
FILTER_BITS = 1 << 26


def gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of every text, a few MB of text at a time."""
    data, offsets = text_buffer(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + TEXT_BYTES, side="right")) - 1)
        words, ranges = word_hashes(data, offsets[lo : hi + 1])
        for begin, end in zip(ranges[:-1], ranges[1:]):
            yield np.unique(shingle_hashes(words[begin:end], size))
        lo = hi


def class_id(grams: np.ndarray) -> int:
    """A 64-bit name for a set of n-grams."""
    total = mix(grams ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _wanted(n: int, threshold: Fraction) -> int:
    """How many leading n-grams two linked sets share if the smaller one has ``n``, by choice of their length."""
    return min(math.ceil(threshold * n), 1 + math.floor(n * (1 - threshold) / 2))


def leading_grams(grams: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, int]:
    """The first n-grams of a sorted set, and how many of them any linked set leads with too.

    Linked sets have at least ``threshold`` of the larger one in common.  All
    but the last few of these common n-grams must then stand early in both
    sets, whatever the other n-grams are.
    """
    n = len(grams)
    least = math.ceil(threshold * n)
    return grams[: n - least + _wanted(n, threshold)], _wanted(least, threshold)


def _bands(n: int, threshold: Fraction) -> range:
    """Size bands of all sets that can be the larger one of a link with a set of ``n``."""
    band = lambda size: int(math.log(size) / math.log(BAND) + 1e-9)
    return range(band(n), band(n / threshold) + 1)


def _largest_difference(band: int, threshold: Fraction) -> int:
    """N-grams that may differ between linked sets when the larger one is in ``band``."""
    largest = math.ceil(BAND ** (band + 1))
    return math.floor(2 * largest * (1 - threshold) / (1 + threshold))


def part_keys(grams: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hashes of the set's parts; two linked sets have at least one in common.

    There are a few more parts than can differ, so that a common part remains
    even if some are empty.  A set with more empty parts than that is dealt
    out again with another hash, as is every set it could be linked with for
    the same reason; empty parts only count after the last try.
    """
    keys = []
    for band in _bands(len(grams), threshold):
        differ = _largest_difference(band, threshold)
        if differ == 0:
            continue  # only equal sets can be linked, and those are one class
        spare = 2 + differ // 12
        parts = differ + 1 + spare
        for attempt in range(RETRIES):
            salt = mix(np.array([band * RETRIES + attempt + 1], dtype=np.uint64))
            dealt = np.sort(mix(grams + salt))
            edges = np.arange(parts + 1, dtype=np.float64) * (2.0**64 / parts)
            cuts = np.searchsorted(dealt, edges[1:-1].astype(np.uint64))
            cuts = np.concatenate([[0], cuts, [len(dealt)]])
            sums = np.zeros(len(dealt) + 1, dtype=np.uint64)
            np.cumsum(mix(dealt), out=sums[1:])
            part = mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.arange(1, parts + 1, dtype=np.uint64) * salt)
            full = cuts[1:] > cuts[:-1]
            last = attempt == RETRIES - 1
            keys.append(part if last else part[full])
            if parts - full.sum() <= spare:
                break
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _describe(size: int, kept: list[str]):
    """The columns ``kept``, the number of n-grams and the class of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(g), class_id(g) if len(g) else None) for g in gram_sets(batch.column("text"), size)]
            counts, names = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(counts, pa.int64()), pa.array(names, pa.int64())],
                [*kept, "n_shingles", "class"],
            )

    return describe


def _leading(size: int, threshold: Fraction):
    """(gram, class, wanted) once per batch, so that copies meet before the exchange."""

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, grams, nodes, wanted = set(), [], [], []
            for found in gram_sets(batch.column("text"), size):
                if len(found) and (node := class_id(found)) not in seen:
                    seen.add(node)
                    first, common = leading_grams(found, threshold)
                    grams.append(first)
                    nodes.append(np.full(len(first), node, dtype=np.int64))
                    wanted.append(np.full(len(first), common, dtype=np.int32))
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(grams).view(np.int64)), *(pa.array(np.concatenate(c)) for c in (nodes, wanted))],
                    ["gram", "class", "wanted"],
                )

    return leading


def _parts(size: int, threshold: Fraction, bitmap: Broadcast):
    """(part, class) of every class that the bitmap may hold, once per batch."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, keys, nodes = set(), [], []
            for grams in gram_sets(batch.column("text"), size):
                if len(grams) and (node := class_id(grams)) not in seen and _may_hold(bitmap.value, node):
                    seen.add(node)
                    keys.append(part_keys(grams, threshold))
                    nodes.append(np.full(len(keys[-1]), node, dtype=np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], ["part", "class"]
                )

    return parts


def _overlapping(leading: DataFrame) -> DataFrame:
    """(class, wanted, grams) of classes that have enough leading n-grams in common with all others together.

    A class that shares only a passage with others falls short and takes no
    further part.  Both sides of the join read the same columns, so one
    exchange serves both.
    """
    dealt = leading.select("gram", "class", "wanted").repartition("gram")
    holder = F.struct("class", "wanted")
    holders = dealt.groupBy("gram").agg(F.min(holder).alias("first"), F.max(holder).alias("last"))
    several = holders.where("first < last").select("gram")
    shared = dealt.join(several, "gram").dropDuplicates(["gram", "class"])
    classes = shared.groupBy("class").agg(F.first("wanted").alias("wanted"), F.collect_list("gram").alias("grams"))
    return written(classes.where("size(grams) >= wanted"), "leading-grams")


def _neighbourhoods(keys: DataFrame) -> DataFrame:
    """(class, group): classes that share a row of ``keys`` (``class`` and what it is filed under) are connected."""
    shared = [c for c in keys.columns if c != "class"]
    first = F.first("class").over(Window.partitionBy(*shared).orderBy("class"))
    neighbours = keys.select(F.col("class").alias("a"), first.alias("b")).where("a <> b").distinct()
    return connected_components(neighbours).select(F.col("node").alias("class"), F.col("root").alias("group"))


def _large(grouped: DataFrame) -> DataFrame:
    """(group, n_blocks) of neighbourhoods too large for one task."""
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("grams") / BLOCK_GRAMS))
    return grouped.groupBy("group").agg(blocks.alias("n_blocks")).where("n_blocks > 1")


def _rarest(leading: DataFrame, members: DataFrame) -> DataFrame:
    """(group, gram, class): the rarest leading n-grams of every class, one of which any linked class has too.

    Only n-grams that another member of the neighbourhood holds count.  Linked
    classes have at least ``wanted`` of them in common.  In an order that holds
    for both, from rare to frequent, the first common one then has ``wanted - 1``
    others behind it.  Frequent n-grams come last, so that a phrase held by
    unrelated classes seldom connects them.
    """
    rows = leading.join(members, "class").select("group", "class", "wanted", F.explode("grams").alias("gram"))
    holders = rows.groupBy("group", "gram").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = (
        rows.join(holders, ["group", "gram"])
        .groupBy("group", "class", "wanted")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("ranked"))
        .where("size(ranked) >= wanted")
    )
    rarest = F.slice("ranked", F.lit(1), F.size("ranked") - F.col("wanted") + 1)
    return ranked.select("group", "class", F.explode(rarest.getField("gram")).alias("gram"))


def _visits(leading: DataFrame, grouped: DataFrame, large: DataFrame) -> DataFrame:
    """Where the classes of large neighbourhoods go: (class, block, left, right).

    A neighbourhood too large for one task is cut into groups of similar
    classes: those with the same first n-gram stay together, unless they alone
    are too many.  The matrix holds the leading n-grams of each group's union.
    A class visits its own group and those whose union has enough of its
    n-grams; it meets the members of another group in a piece of work of the two.
    """
    heads = leading.join(grouped.join(large, "group").select("class", "group", "n_blocks"), "class").withColumn(
        "head", F.array_min("grams")
    )
    crowded = heads.groupBy("group", "head").agg(F.count(F.lit(1)).alias("alike"))
    salt = F.when(F.col("alike") > BLOCK_DOCS // 4, F.col("class")).otherwise(0)
    block = F.pmod(F.xxhash64("head", salt), "n_blocks").cast("int").alias("block")
    blocks = written(heads.join(crowded, ["group", "head"]).select("group", "class", "wanted", "grams", block), "group-grams")
    rows = blocks.select("group", "class", "wanted", "block", F.explode("grams").alias("gram"))
    matrix = rows.select("group", "gram", F.col("block").alias("other")).distinct()
    overlap = rows.join(matrix, ["group", "gram"]).groupBy("class", "block", "other", "wanted").count()
    return overlap.where("count >= wanted or block = other").select(
        "class", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )


def _class_filter(classes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bit of every class set (by class modulo its size)."""
    bit = F.pmod("class", F.lit(FILTER_BITS)) + 1
    slices = classes.groupBy(F.bitmap_bucket_number(bit).alias("slice")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in slices.collect():
        bits = np.frombuffer(row["bits"], dtype=np.uint8)
        bitmap[(row["slice"] - 1) * len(bits) :][: len(bits)] = bits
    return bitmap


def _may_hold(bitmap: np.ndarray, name: int) -> bool:
    return bool(bitmap[name % FILTER_BITS >> 3] >> (name & 7) & 1)


def _texts_by_class(size: int, bitmap: Broadcast):
    """The text of every class that the bitmap may hold, once per batch.

    Most texts have no neighbours and need not be exchanged; the few that
    share a bit with another class are left out by the join that follows.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [class_id(grams) if len(grams) else None for grams in gram_sets(batch.column("text"), size)]
            first = {
                name: i
                for i, name in reversed(list(enumerate(names)))
                if name is not None and _may_hold(bitmap.value, name)
            }
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(first), pa.int64()), batch.column("text").take(pa.array(list(first.values()), pa.int64()))],
                ["class", "text"],
            )

    return texts


def _rows_by_links(size: int, bitmap: Broadcast, linked: bool):
    """Whole rows with their class: those that the bitmap may hold or that have no class, or all others."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [class_id(grams) if len(grams) else None for grams in gram_sets(batch.column("text"), size)]
            chosen = [(name is None or _may_hold(bitmap.value, name)) == linked for name in names]
            named = pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.int64())], [*batch.schema.names, "class"])
            yield named.filter(pa.array(chosen, pa.bool_()))

    return rows


def _open_groups(size: int, threshold: Fraction):
    """Links among the documents of one piece of work, one row per linked class."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["group", "left", "right"]):
            sets = list(gram_sets(group.column("text").combine_chunks(), size))
            nodes, weights, block = (group.column(k).to_numpy() for k in ("class", "members", "block"))
            within = group.column("left")[0].as_py() == group.column("right")[0].as_py()
            a, b = linked_pairs(sets, threshold, None if within else block)
            if len(a):
                found = np.zeros(len(nodes), dtype=np.int64)
                np.add.at(found, a, weights[b])
                np.add.at(found, b, weights[a])
                labels = merge(np.arange(len(nodes)), a, b)
                linked = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[linked]), pa.array(nodes[labels[linked]]), pa.array(found[linked])], ["a", "b", "links"]
                )

    return links


def linked_pairs(
    sets: list[np.ndarray], threshold: Fraction, block: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets at or above the threshold; of different blocks only if given."""
    none = np.zeros(0, np.int64)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    up, down = threshold.numerator, threshold.denominator
    while True:
        # The bound: n-grams that some other document of the group holds as well.
        shared = holders[column] > 1
        overlap = np.bincount(owner[shared], minlength=len(sets))
        stays = overlap * down >= sizes * up
        keep = shared & stays[owner]
        if keep.all():
            break
        owner, column = owner[keep], column[keep]
        if len(owner) == 0:
            return none, none
        _, column, holders = np.unique(column, return_inverse=True, return_counts=True)
    order = np.lexsort((column, owner))
    owner, column = owner[order], column[order]
    open_sets = np.unique(owner)
    cuts = np.searchsorted(owner, open_sets[::STRIP])
    strips = [
        (open_sets[i * STRIP : (i + 1) * STRIP], owner[lo:hi], column[lo:hi])
        for i, (lo, hi) in enumerate(zip(cuts, [*cuts[1:], len(owner)]))
    ]
    found = [(none, none)]
    for i, (rows, *left) in enumerate(strips):
        for columns, *right in strips[i:]:
            common = _common(rows, *left, columns, *right)
            union = sizes[rows][:, None] + sizes[columns][None, :] - common
            links = (common * down >= union * up) & (rows[:, None] < columns[None, :])
            if block is not None:
                links &= block[rows][:, None] != block[columns][None, :]
            a, b = np.nonzero(links)
            found.append((rows[a], columns[b]))
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def _common(
    rows: np.ndarray, row_owner: np.ndarray, row_gram: np.ndarray, columns: np.ndarray, owner: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    """Sizes of all intersections between the sets ``rows`` and the sets ``columns``."""
    common = np.zeros((len(rows), len(columns)), dtype=np.float32)
    both = np.intersect1d(row_gram, gram)
    sides = []
    for sets, owners, grams in ((rows, row_owner, row_gram), (columns, owner, gram)):
        at = np.searchsorted(both, grams)
        held = both[np.minimum(at, len(both) - 1)] == grams if len(both) else np.zeros(len(grams), bool)
        at, member = at[held], np.searchsorted(sets, owners[held])
        order = np.argsort(at, kind="stable")
        sides.append((len(sets), member[order], at[order]))
    for lo in range(0, len(both), STRIP_GRAMS):
        width = min(STRIP_GRAMS, len(both) - lo)
        matrices = []
        for count, member, at in sides:
            begin, end = np.searchsorted(at, [lo, lo + width])
            matrices.append(np.zeros((count, width), dtype=np.float32))
            matrices[-1][member[begin:end], at[begin:end] - lo] = 1
        common += matrices[0] @ matrices[1].T
    return common.astype(np.int64)


def link_classes(docs: DataFrame, size: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Every document's class, and every class's links and component.

    The first table has ``doc_id``, ``n_shingles`` and ``class`` (null without
    words); the second ``root`` (the same for all classes of a component),
    ``class``, ``lowest`` (its smallest ``doc_id``), ``n_links`` and
    ``component_id``.
    """
    limit = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    facts = written(
        docs.mapInArrow(_describe(size, ["doc_id"]), f"doc_id {id_type}, n_shingles long, class long"), "gram-sets"
    )
    classes = facts.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("members"), F.first("n_shingles").alias("grams")
    )

    context = docs.sparkSession.sparkContext
    leading = _overlapping(docs.mapInArrow(_leading(size, limit), "gram long, class long, wanted int"))
    bitmap = context.broadcast(_class_filter(leading))
    parts = docs.mapInArrow(_parts(size, limit, bitmap), "part long, class long")
    near = written(classes.join(_neighbourhoods(parts), "class"), "near-classes")
    crowd = near.join(_large(near), "group", "left_semi")
    closer = _neighbourhoods(_rarest(leading, crowd.select("class", "group")))
    grouped = written(
        near.join(_large(near), "group", "left_anti").unionByName(crowd.drop("group").join(closer, "class")), "grouped-classes"
    )
    large = _large(grouped)
    bitmap = context.broadcast(_class_filter(grouped))
    texts = (
        docs.mapInArrow(_texts_by_class(size, bitmap), "class long, text string")
        .join(grouped.select("class", "group", "members"), "class")
        .dropDuplicates(["class"])
    )
    order = ["group", "left", "right"]
    visits = written(_visits(leading, grouped, large), "group-visits")
    alone = F.coalesce("block", F.lit(0)).alias("block"), *(F.coalesce(c, F.lit(0)).alias(c) for c in order[1:])
    pieces = texts.join(visits, "class", "left").select("class", "text", "group", "members", *alone)
    links = written(
        pieces.repartition(*order).sortWithinPartitions(*order).mapInArrow(_open_groups(size, limit), "a long, b long, links long"),
        "gram-links",
    )
    counts = links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("a", "b")).select(F.col("node").alias("class"), "root")
    known = classes.join(counts, "class", "left").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    lowest = known.groupBy("root").agg(F.min("lowest").alias("component_id"))
    n_links = F.col("members") - 1 + F.coalesce("links", F.lit(0))
    return facts, known.join(lowest, "root").select("root", "class", "lowest", n_links.alias("n_links"), "component_id")


def join_similar(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``n_links`` and ``component_id`` for every row of ``docs``.

    Documents link when the Jaccard similarity of their sets of ``size``-word
    n-grams is at least ``threshold``.  ``n_links`` counts the other documents
    linked directly, ``component_id`` is the smallest ``doc_id`` reachable.  A
    text with fewer words is one n-gram as a whole; a null text or one without
    words has no set and links with nothing.  Rows that share a ``doc_id``
    count as separate documents; a null id is never a component's name unless
    nothing else is there.  An empty table gives an empty result.
    """
    facts, classes = link_classes(docs, size, threshold)
    return facts.join(classes, "class", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_similar(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of every component: one with the smallest ``doc_id``.

    A component whose rows all lack an id keeps one of them as well.
    Texts without words are no copies of each other; only rows that also share
    their id are reduced to one.  Rows without links or copies stay where they
    are; only the others are exchanged.
    """
    classes = written(link_classes(docs, size, threshold)[1], "linked-classes")
    columns = docs.columns
    # Other columns travel under plain names, whatever they are called.
    plain = {c: f"column_{i}" for i, c in enumerate(columns) if c not in ("doc_id", "text")}
    docs = docs.withColumnsRenamed(plain)
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema)
    first = F.min(F.struct(F.col("lowest").isNull().alias("unnamed"), "lowest", "class")).alias("first")
    kept = classes.groupBy("root").agg(first).select(F.col("first.class").alias("stays"), "first.lowest")
    bitmap = docs.sparkSession.sparkContext.broadcast(_class_filter(classes.where("n_links > 0")))
    alone, linked = (docs.mapInArrow(_rows_by_links(size, bitmap, side), f"{types}, class long") for side in (False, True))
    chosen = (
        linked.withColumn("key", F.coalesce("class", F.xxhash64("doc_id", "text")))
        .join(kept, F.col("key") == F.col("stays"), "left")
        .where(F.col("class").isNull() | (F.col("stays").isNotNull() & F.col("lowest").eqNullSafe(F.col("doc_id"))))
        .dropDuplicates(["key"])
    )
    return alone.select(*docs.columns).union(chosen.select(*docs.columns)).toDF(*columns)


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 90% of their three-word n-grams."""
    return join_similar(read_documents(spark, data_dir), size=3, threshold=0.9)

"""Benchmark passages in documents, found by SimHash and confirmed by shingles.

Every document is covered with windows as long as the benchmark items, a
small fraction of an item apart.  A window's SimHash fingerprint has, per bit,
the majority vote of its words' hashes; running sums give any window's votes
as one difference.  Fingerprints are looked up in a multi-index: 64 bits in
four blocks, and two fingerprints within ``RADIUS`` bits of each other must
be within ``RADIUS // 4`` in one of the blocks.  So the items are filed under
all block values that near, and no item within the radius is missed.  Each
candidate is then confirmed by the exact weighted similarity of five-word
shingles between the item and the part of the text that matches it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.tables import read_documents
from txrisk.llm.words import mix, shingle_hashes, text_buffer, word_hashes
from txrisk.sources.tables import read_table

RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16
STEPS_PER_ITEM = 8
ITEMS_PER_PASS = 5000
TEXT_BYTES = 1 << 20


def window_size(words: int) -> int:
    """Window for an item: its length, rounded down to a 16th for long ones."""
    grain = 1 << max(0, words.bit_length() - 5)
    return words // grain * grain


def votes(words: np.ndarray, longest: int) -> np.ndarray:
    """Running sums of the words' bit votes; differences are right modulo the type's range."""
    bits = np.unpackbits(mix(words).view(np.uint8)).reshape(-1, 64).astype(np.int8)
    kind = np.int8 if longest < 128 else np.int32
    sums = np.zeros((len(words) + 1, 64), dtype=kind)
    np.cumsum(bits * np.int8(2) - np.int8(1), axis=0, dtype=kind, out=sums[1:])
    return sums


def fingerprints(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """SimHash of each window, from the running sums before and after it."""
    return np.packbits((after - before) > 0, axis=1).view(np.uint64).ravel()


def _near_values() -> np.ndarray:
    """Differences between block values within the block's share of the radius."""
    flips = [0]
    for k in range(1, RADIUS // BLOCKS + 1):
        flips += [sum(1 << b for b in bits) for bits in combinations(range(BLOCK_BITS), k)]
    return np.array(flips, dtype=np.int64)


class ItemIndex:
    """Fingerprints of items with one window size, by the values of their blocks."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.blocks = []
        flips = _near_values()
        for block in range(BLOCKS):
            values = (self._block(prints, block)[:, None] ^ flips).ravel()
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1)).astype(np.int32)
            self.blocks.append((starts, (order // len(flips)).astype(np.int32)))

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return (prints >> np.uint64(block * BLOCK_BITS) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) positions of all fingerprints within the radius."""
        found = []
        for block, (starts, items) in enumerate(self.blocks):
            value = self._block(windows, block)
            count = starts[value + 1] - starts[value]
            window = np.repeat(np.arange(len(windows)), count)
            skipped = np.cumsum(count) - count
            item = items[np.arange(len(window)) - skipped[window] + starts[value][window]]
            near = np.bitwise_count(windows[window] ^ self.prints[item]) <= RADIUS
            found.append(window[near] * len(self.prints) + item[near])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.prints), pairs % len(self.prints)


class Holders(NamedTuple):
    """Shingles that several items of the whole benchmark hold, how many do, and the number of items."""

    shingles: np.ndarray
    counts: np.ndarray
    items: int


class Benchmark:
    """Items prepared for matching: word hashes, shingle weights, fingerprint indexes.

    Weights come from the whole benchmark, of which ``texts`` may be a part.
    """

    def __init__(self, texts: list[str], shingle: int, holders: Holders):
        self.shingle = shingle
        hashes, ranges = word_hashes(*text_buffer(pa.array(texts, pa.string())))
        self.words = [hashes[a:b] for a, b in zip(ranges[:-1], ranges[1:])]
        self.shingles = [np.unique(shingle_hashes(w, shingle)) for w in self.words]
        self.known = np.unique(np.concatenate([*self.shingles, holders.shingles]))
        counts = np.ones(len(self.known), dtype=np.int64)
        counts[np.searchsorted(self.known, holders.shingles)] = holders.counts
        # A shingle that many items share says less about any of them.
        self.weights = np.log1p(holders.items / counts)
        self.usual = math.log1p(holders.items)
        sizes = np.array([window_size(len(w)) for w in self.words])
        self.longest = int(sizes.max(initial=0))
        self.by_size = {}
        for size in np.unique(sizes[sizes > 0]):
            items = np.flatnonzero(sizes == size)
            sums = np.stack([votes(self.words[i][:size], self.longest)[[0, size]] for i in items])
            self.by_size[int(size)] = (items, ItemIndex(fingerprints(sums[:, 0], sums[:, 1])))

    def weigh(self, shingles: np.ndarray) -> float:
        """Total weight of distinct shingles; those of no item weigh like one item's own."""
        if len(self.known) == 0 or len(shingles) == 0:
            return self.usual * len(shingles)
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return float(np.where(self.known[at] == shingles, self.weights[at], self.usual).sum())

    def similarity(self, item: int, words: np.ndarray) -> tuple[float, int, int]:
        """Weighted Jaccard similarity with the best matching part of ``words``, and that part."""
        own = self.shingles[item]
        here = shingle_hashes(words, min(self.shingle, len(self.words[item])))
        hits = np.flatnonzero(np.isin(here, own))
        if len(hits) == 0:
            return 0.0, 0, 0
        part = np.unique(here[hits[0] : hits[-1] + 1])
        common = self.weigh(np.intersect1d(part, own))
        return common / (self.weigh(part) + self.weigh(own) - common), int(hits[0]), int(hits[-1] - hits[0] + self.shingle)


def match_texts(bench: Benchmark, words: np.ndarray, ranges: np.ndarray, threshold: float) -> list[tuple]:
    """(text, item, similarity, first word, words) of every item found in a few texts."""
    sums = votes(words, bench.longest)
    begins, ends = ranges[:-1], ranges[1:]
    owner = np.repeat(np.arange(len(begins)), ends - begins)
    shingles = shingle_hashes(words, bench.shingle)
    known = np.zeros(len(words) + 1, dtype=np.int64)
    if len(bench.known) and len(words) >= bench.shingle:
        at = np.minimum(np.searchsorted(bench.known, shingles), len(bench.known) - 1)
        np.cumsum(bench.known[at] == shingles, out=known[1 : len(shingles) + 1])
        known[len(shingles) + 1 :] = known[len(shingles)]
    best: dict[tuple[int, int], tuple] = {}
    for size, (items, index) in bench.by_size.items():
        step = max(1, size // STEPS_PER_ITEM)
        # Windows a step apart over all texts at once, less those that span two texts,
        # and one at either end of every text, which may be a little short.
        begin = np.arange(0, max(0, len(words) - size + 1), step)
        grid = fingerprints(sums[: len(begin) * step : step], sums[size::step][: len(begin)])
        whole = owner[begin] == owner[begin + size - 1]
        long_enough = ends - begins >= threshold * size
        edges = np.concatenate([begins[long_enough], np.maximum(ends - size, begins)[long_enough]])
        begin = np.concatenate([begin[whole], edges])
        if len(begin) == 0:
            continue
        end = np.minimum(begin + size, ends[owner[begin]])
        edge_prints = fingerprints(sums[edges], sums[end[len(end) - len(edges) :]])
        window, item = index.search(np.concatenate([grid[whole], edge_prints]))
        # Item shingles near the window bound the similarity from above.
        margin = step + size // 16 + 1
        first = np.maximum(begin[window] - margin, begins[owner[begin[window]]])
        last = np.minimum(end[window] + margin, ends[owner[begin[window]]])
        if size >= bench.shingle:
            wanted = np.array([len(bench.shingles[i]) for i in items])[item]
            enough = known[last] - known[first] >= threshold * wanted * _lightest(bench)
            item, first, last = item[enough], first[enough], last[enough]
        for i, a, b in zip(items[item], first, last):
            score, at, n = bench.similarity(i, words[a:b])
            text = int(owner[a])
            if score >= threshold and score > best.get((text, int(i)), (0.0,))[0]:
                best[text, int(i)] = (score, int(a) + at - int(begins[text]), n)
    return [(*key, *value) for key, value in best.items()]


def _lightest(bench: Benchmark) -> float:
    """Least share of an average weight that any shingle has."""
    return float(bench.weights.min() / bench.usual) if len(bench.weights) else 1.0


def _found(bench: Benchmark, texts: pa.Array, threshold: float) -> list[tuple]:
    """Matches in a column of texts, as ``match_texts`` gives them."""
    data, offsets = text_buffer(texts)
    found, lo = [], 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + TEXT_BYTES, side="right")) - 1)
        words, ranges = word_hashes(data, offsets[lo : hi + 1])
        if len(words):
            found += [(lo + text, *rest) for text, *rest in match_texts(bench, words, ranges, threshold)]
        lo = hi
    return found


def _search(items: list[tuple[int, str]], holders: Holders, shingle: int, threshold: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = Benchmark([text for _, text in items], shingle, holders)
        for batch in batches:
            if rows := _found(bench, batch.column("text"), threshold):
                at, item, score, first, n = zip(*rows)
                columns = [pa.array([items[i][0] for i in item], pa.int64()), pa.array(score), pa.array(first), pa.array(n)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at)), *columns],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"],
                )

    return search


def _clean(items: list[tuple[int, str]], holders: Holders, shingle: int, threshold: float):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = Benchmark([text for _, text in items], shingle, holders)
        for batch in batches:
            keep = np.ones(batch.num_rows, dtype=bool)
            keep[[row[0] for row in _found(bench, batch.column("text"), threshold)]] = False
            yield batch.filter(pa.array(keep))

    return clean


def _item_shingles(shingle: int):
    """The distinct shingles of every item."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ranges = word_hashes(*text_buffer(batch.column("text")))
            own = [np.unique(shingle_hashes(words[a:b], shingle)) for a, b in zip(ranges[:-1], ranges[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*own, words[:0]]).view(np.int64))], ["shingle"])

    return shingles


def _item_passes(benchmark: DataFrame, shingle: int) -> Iterator[tuple[list[tuple[int, str]], Holders]]:
    """The benchmark's distinct items, at most about ``ITEMS_PER_PASS`` at a time, with the holders over all."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    total = items.count()
    passes = max(1, -(-total // ITEMS_PER_PASS))
    # A shingle of a single item has the usual weight and need not be listed.
    counts = items.select("text").mapInArrow(_item_shingles(shingle), "shingle long").groupBy("shingle").count()
    shared = counts.where("count > 1").toArrow()
    holders = Holders(shared["shingle"].to_numpy().view(np.uint64), shared["count"].to_numpy(), total)
    for k in range(passes):
        share = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        yield sorted((tuple(row) for row in share.collect()), key=lambda row: (row[0] is not None, row)), holders


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word``, ``n_words``: items found in documents.

    One row per document row and item, for the best matching part.  Words are
    separated by ASCII white space and compare without regard to the case of
    A-Z.  An item with fewer words than a shingle is one shingle as a whole.
    Null and empty texts and items match nothing; repeated rows match alike.

    The items go to every task, at most ``ITEMS_PER_PASS`` at a time: a larger
    benchmark takes several passes over the documents.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id long, similarity double, first_word long, n_words long"
    texts = docs.select("doc_id", "text")
    parts = [texts.mapInArrow(_search(*part, shingle, threshold), schema) for part in _item_passes(benchmark, shingle)]
    return reduce(DataFrame.unionByName, parts)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; nothing is shuffled."""
    for part in _item_passes(benchmark, shingle):
        docs = docs.mapInArrow(_clean(*part, shingle, threshold), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the corpus."""
    return find_benchmark_passages(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))

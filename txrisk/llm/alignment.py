"""How the tokens of two tokenizers correspond, text by text and over the whole corpus.

Both tokenizers cut the same bytes.  Wherever tokens of both end at one byte, the
text falls into groups, and all tokens of one side in a group are linked with all
of the other.  How many documents link a pair of ids tells how firmly the two
correspond.

Copies of a text align alike, so an exchange by full text leaves one of each,
which is tokenized and aligned once and counts as often as it occurs.  Texts are
handled in chunks: a chunk sends each of its pairs once, whatever number of its
texts holds it, and gets the pair's count over all documents back.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.tables import read_documents, written
from txrisk.operators.skew import heavy_keys, salted_join

PORTION_BYTES = 1 << 21
CHUNK_LINKS = 1 << 23
WIDE_GROUP = 1 << 12
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
_CHUNKS = (
    "chunk long, pairs array<long>, docs array<long>, names array<binary>, copies array<long>, groups array<string>, "
    + ", ".join(f"{m} array<long>" for m in MEASURES)
    + ", held array<long>, places array<int>, times array<long>"
)
_MEASURED = "name binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligned(NamedTuple):
    """Texts aligned together; the last three hold each text's distinct linked pairs."""

    groups: list[str]
    measures: np.ndarray  #: a row for each of MEASURES
    owners: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class Aligner:
    """Tokenizes texts with a byte-level vocabulary (A) and a piece model (B) and links the tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        with open(byte_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items()}
        # Its ids are those of the vocabulary file's own tokenizer, which is several times slower.
        self.bytewise = tiktoken.Encoding("bytewise", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.patient = Tokenizer.from_file(byte_path)
        self.patient.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.length_a = np.array([len(t) for t in self.bytes_a])
        self.length_b = np.array([len(t) for t in self.bytes_b])
        ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.words = [f"{i}{mark}" for i in ids for mark in ",|;"]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def tokenize_bytewise(self, text: str) -> np.ndarray:
        try:
            return self.bytewise.encode_to_numpy(text)
        except ValueError:  # its pattern gives up on very long runs of white space
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def align(self, texts: list[str]) -> Aligned:
        """Groups and links of every text; a text that either side can't restore has none."""
        a = [self.tokenize_bytewise(" " + text) for text in texts]
        b = [np.array(ids, dtype=np.int64) for ids in self.pieces.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            whole = f" {text}".encode() if text else None
            if any(b"".join(map(table.__getitem__, ids.tolist())) != whole for table, ids in ((self.bytes_a, a[i]), (self.bytes_b, b[i]))):
                a[i] = b[i] = np.zeros(0, np.int64)
        count_a, count_b = (np.array([len(ids) for ids in side], dtype=np.int64) for side in (a, b))
        a, b = (np.concatenate([*side, np.zeros(0, np.int64)]).astype(np.int64) for side in (a, b))

        # Every text has as many bytes on both sides, so ends can be compared over all texts at once.
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        cuts = np.intersect1d(end_a, end_b)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        size_a, size_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        text_a = np.repeat(np.arange(len(texts)), count_a)
        text_of = text_a[first_a]  # of every group

        groups = self._write(a, b, group_a, group_b, first_a, first_b, size_a, size_b, count_a + count_b)
        n_groups = np.bincount(text_of, minlength=len(texts))
        n_links = np.bincount(text_of, weights=size_a * size_b, minlength=len(texts)).astype(np.int64)

        # Each token of A once for every token of B in its group; groups with very many links are summed up first.
        wide = size_a * size_b > WIDE_GROUP
        partners = np.where(wide[group_a], 0, size_b[group_a])
        steps = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        owners = [np.repeat(text_a, partners)]
        pairs = [np.repeat(a, partners) << 32 | b[np.repeat(first_b[group_a], partners) + steps]]
        times = [np.ones(len(steps), dtype=np.int64)]
        for g in np.flatnonzero(wide):
            ids_a, n_a = np.unique(a[first_a[g] :][: size_a[g]], return_counts=True)
            ids_b, n_b = np.unique(b[first_b[g] :][: size_b[g]], return_counts=True)
            pairs.append((ids_a[:, None] << 32 | ids_b).ravel())
            times.append(np.outer(n_a, n_b).ravel())
            owners.append(np.full(len(pairs[-1]), text_of[g]))
        owners, pairs, times = (np.concatenate(x) for x in (owners, pairs, times))
        order = np.lexsort((pairs, owners))
        owners, pairs, times = owners[order], pairs[order], times[order]
        first = np.flatnonzero((np.diff(owners, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
        times = np.add.reduceat(times, first) if len(first) else times
        return Aligned(groups, np.stack([count_a, count_b, n_groups, n_links]), owners[first], pairs[first], times)

    def _write(self, a, b, group_a, group_b, first_a, first_b, size_a, size_b, tokens) -> list[str]:
        """Digest of every text's groups, written as ``a1,a2|b1;a3|b2``."""
        last_a = np.arange(len(a)) == (first_a + size_a - 1)[group_a]
        last_b = np.arange(len(b)) == (first_b + size_b - 1)[group_b]
        marked = np.empty(len(a) + len(b), dtype=np.int64)
        marked[np.arange(len(a)) + first_b[group_a]] = a * 3 + last_a
        marked[np.arange(len(b)) + (first_a + size_a)[group_b]] = b * 3 + 2 * last_b
        words, stops = list(map(self.words.__getitem__, marked.tolist())), np.cumsum(tokens)
        texts = ("".join(words[stop - n : stop])[:-1] for stop, n in zip(stops.tolist(), tokens.tolist()))
        return [sha256(text.encode()).hexdigest() if text else "" for text in texts]


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The worker process's aligner for two vocabulary files."""
    if (byte_path, piece_path) not in _aligners:
        _aligners[byte_path, piece_path] = Aligner(byte_path, piece_path)
    return _aligners[byte_path, piece_path]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``PORTION_BYTES`` of text, one at least."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
        lo = 0
        while lo < batch.num_rows:
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + PORTION_BYTES, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def _align(byte_path: str, piece_path: str):
    """Chunks of aligned texts, each with a dictionary of the pairs in them."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = aligner(byte_path, piece_path), TaskContext.get().partitionId() << 32
        parts, links = [], 0
        for rows in _portions(batches):
            parts.append((rows.column("name"), rows.column("copies").to_numpy(), own.align(rows.column("text").to_pylist())))
            links += len(parts[-1][2].pairs)
            if links >= CHUNK_LINKS:
                yield _chunk(number, parts)
                parts, links, number = [], 0, number + 1
        if parts:
            yield _chunk(number, parts)

    return chunks


def _chunk(number: int, parts: list[tuple[pa.Array, np.ndarray, Aligned]]) -> pa.RecordBatch:
    names = pa.chunked_array([name for name, _, _ in parts]).combine_chunks()
    copies = np.concatenate([n for _, n, _ in parts])
    held = np.concatenate([np.bincount(x.owners, minlength=len(n)) for _, n, x in parts])
    pairs, places = np.unique(np.concatenate([x.pairs for _, _, x in parts]), return_inverse=True)
    docs = np.bincount(places, weights=np.repeat(copies, held), minlength=len(pairs)).astype(np.int64)
    columns = {
        "chunk": pa.array([number]),
        "pairs": _one(pairs),
        "docs": _one(docs),
        "names": _one(names),
        "copies": _one(copies),
        "groups": _one(pa.array([g for _, _, x in parts for g in x.groups], pa.string())),
        **{m: _one(np.concatenate([x.measures[i] for _, _, x in parts])) for i, m in enumerate(MEASURES)},
        "held": _one(held),
        "places": _one(places.astype(np.int32)),
        "times": _one(np.concatenate([x.times for _, _, x in parts])),
    }
    return pa.RecordBatch.from_pydict(columns)


def _one(values) -> pa.Array:
    """A list column with ``values`` as its only row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _measure(chunk: pa.Table, weights: pa.Table) -> pa.Table:
    """Add what depends on the whole corpus to a chunk's texts."""
    columns = {name: chunk.column(name).combine_chunks().flatten() for name in chunk.column_names if name != "chunk"}
    weights = weights.sort_by("place")
    places, times = columns["places"].to_numpy(), columns["times"].to_numpy()
    owners = np.repeat(np.arange(len(columns["names"])), columns["held"].to_numpy())

    def total(name: str) -> np.ndarray:
        sums = np.zeros(len(columns["names"]), dtype=np.int64)
        np.add.at(sums, owners, times * weights.column(name).to_numpy()[places])
        return sums

    kept = [columns[name] for name in ("names", "copies", *MEASURES, "groups")]
    names = ["name", "copies", *MEASURES, "groups_sha256", "n_best", "count_sum"]
    return pa.table([*kept, pa.array(total("best")), pa.array(total("count"))], names=names)


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every row of ``docs`` (``doc_id``, ``text``).

    ``byte_path`` names a byte-level vocabulary file (A), which gets the text
    after a blank, ``piece_path`` a piece model (B), which adds that blank
    itself.  Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair no other pair of the
    same A id surpasses), ``count_sum`` (documents that link a pair, summed over
    the links) and ``groups_sha256``.

    Null and empty texts, and those whose tokens don't restore them byte by
    byte, have zeros and an empty digest.  Repeated rows count as documents of
    their own.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.nullif("text", F.lit("")).alias("text"))
    name = F.unhex(F.sha2("text", 256)).alias("name")
    texts = docs.where("text is not null").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select("text", "copies", name)
    chunks = written(texts.mapInArrow(_align(byte_path, piece_path), _CHUNKS), "aligned-texts", compression="zstd")

    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "held")).select(
        "chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.docs").alias("docs")
    )
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    ranked = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    weights = pairs.join(ranked, "pair").select(F.col("chunk").alias("of_chunk"), "place", "count", "best")
    measured = written(
        chunks.drop("pairs", "docs").groupBy("chunk").cogroup(weights.groupBy("of_chunk")).applyInArrow(_measure, _MEASURED),
        "aligned-measures",
    )
    hot = heavy_keys(measured, "name", "copies")
    found = salted_join(docs.select("doc_id", name), measured.drop("copies"), "name", hot=hot)
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*MEASURES, "n_best", "count_sum")]
    return found.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def align_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a piece tokenizer over all documents; ``tokenizers`` is their folder."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_documents(spark, data_dir)
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

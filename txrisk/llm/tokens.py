"""A corpus as token ids in compressed binary files that decode in parallel.

Documents are sorted by id over all tasks, tokenized, and cut into blocks of
about ``BLOCK_TOKENS`` ids.  One table of token frequencies, counted over the
whole corpus, codes every block (see ``rans``); blocks are independent, so any
of them can be decoded alone.

An archive is a folder with

* ``files/``: the blocks, one file per writing task;
* ``index/``: a Parquet table with a row per block: its place in the order,
  file, offset, length, first token's position, and its documents' ids and
  lengths;
* ``frequencies/``: a Parquet table of token counts.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm import rans
from txrisk.llm.storage import RangeReader, new_file
from txrisk.llm.tables import read_documents, written
from txrisk.session import scratch_path

BLOCK_TOKENS = 1 << 19
CACHED_CHUNKS = 800_000
TEXT_BYTES = 1 << 21
END_ID = 0

# The tokenizer's own splitting never joins these chunks: white space belongs
# to the next word only if it is a single blank.  Python alone also counts the
# separators U+001C to U+001F as white space.
_WORD, _BLANK = r"(?:\S|[\x1c-\x1f])", r"[^\S\x1c-\x1f]"
_CHUNK = re.compile(rf" ?{_WORD}+|{_BLANK}+(?!{_WORD})|{_BLANK}+")


class ChunkTokenizer:
    """Token ids of texts; each distinct word is tokenized once while it is cached.

    The tokenizer works on words with the blank before them, independently of
    each other, so a text's ids are those of its chunks joined.  Only special
    tokens written out in a text break it up first; such texts are tokenized
    as a whole.  A point or comma after a letter or digit is always a token of
    its own, so a word with one needs no tokenizing if the word is known.

    The cache holds at most ``CACHED_CHUNKS`` chunks.  Beyond that the newer
    half goes: frequent words were seen early.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers."""
        chunks = [[text] if self.special.search(text) else _CHUNK.findall(text) for text in texts]
        known = self.ids
        wanted = set().union(*chunks)
        if len(known) + len(wanted) > CACHED_CHUNKS:
            known = self.ids = dict(islice(known.items(), CACHED_CHUNKS // 2))
        new = wanted.difference(known)
        pointed = [c for c in new if c[-1] in ".," and c[-2:-1].isalnum()]
        new.difference_update(pointed)
        new.update(c[:-1] for c in pointed)
        if pointed:
            new.update(".,")
        new = list(new.difference(known))
        for chunk, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[chunk] = np.array(coded.ids, dtype="<u4").tobytes()
        for chunk in pointed:
            known[chunk] = known[chunk[:-1]] + known[chunk[-1]]
        return [b"".join(map(known.__getitem__, own)) for own in chunks]


_tokenizers: dict[str, ChunkTokenizer] = {}


def tokenizer(path: str) -> ChunkTokenizer:
    """The worker process's tokenizer for a vocabulary file; its cache outlives a task."""
    if path not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[path] = ChunkTokenizer(path)
    return _tokenizers[path]


def _portions(texts: list[str]) -> Iterator[slice]:
    """Consecutive texts of about ``TEXT_BYTES`` characters, one at least."""
    lo = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TEXT_BYTES:
            yield slice(lo, i)
            lo, size = i, 0
        size += len(text)
    if lo < len(texts):
        yield slice(lo, len(texts))


def _tokenize(path: str, id_type: pa.DataType):
    """Blocks of consecutive documents with their ids, in the order of the input."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, place, part = tokenizer(path), 0, None
        end = np.array([END_ID], dtype="<u4").tobytes()
        doc_ids, coded, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), dtype="<u4")
            narrow = ids.astype("<u2") if len(ids) == 0 or ids.max() < 1 << 16 else ids
            columns = [
                pa.array([part], pa.int32()),
                pa.array([place], pa.int64()),
                pa.array([doc_ids], pa.list_(id_type)),
                pa.array([[len(c) // 4 for c in coded]], pa.list_(pa.int64())),
                pa.array([narrow.tobytes()], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["part", "place", "doc_ids", "lengths", "tokens"])

        for batch in batches:
            if batch.num_rows:
                part = batch.column("part")[0].as_py()
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names = batch.column("doc_id").to_pylist()
            for portion in _portions(texts):
                for name, ids in zip(names[portion], own.encode(texts[portion])):
                    if size and size + len(ids) // 4 >= BLOCK_TOKENS:
                        yield block()
                        doc_ids, coded, size, place = [], [], 0, place + 1
                    doc_ids.append(name)
                    coded.append(ids + end)
                    size += len(ids) // 4 + 1
        if doc_ids:
            yield block()

    return blocks


def _ids(tokens: bytes, lengths: list[int]) -> np.ndarray:
    """Ids of a block as stored between the two passes (16 bits wide if they fit)."""
    return np.frombuffer(tokens, dtype="<u2" if len(tokens) == 2 * sum(lengths) else "<u4")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for tokens, lengths in zip(batch.column("tokens").to_pylist(), batch.column("lengths").to_pylist()):
            found = np.bincount(_ids(tokens, lengths), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["token", "count"])


def _code(folder: str, counts: np.ndarray):
    """Write blocks to a new file and describe them."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, path, out, offset = None, None, None, 0
        for batch in batches:
            rows = []
            for tokens, lengths in zip(batch.column("tokens").to_pylist(), batch.column("lengths").to_pylist()):
                if out is None:
                    table = rans.Table(counts)
                    path, out = new_file(folder, ".rans")
                block = rans.encode(_ids(tokens, lengths), table)
                out.write(block)
                rows.append((path, offset, len(block), sum(lengths)))
                offset += len(block)
            kept = [batch.column(c) for c in ("part", "place", "doc_ids", "lengths")]
            files = [pa.array(column) for column in zip(*rows)] if rows else [pa.array([], t) for t in (pa.string(), *[pa.int64()] * 3)]
            yield pa.RecordBatch.from_arrays(
                [*kept, *files], ["part", "place", "doc_ids", "lengths", "file", "offset", "bytes", "tokens"]
            )
        if out is not None:
            out.close()

    return code


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write the archive to ``folder``.

    Documents follow each other in ascending ``doc_id``, null first; rows with
    equal ids by text.  Each ends with id 0; a null text has only that.
    ``tokenizer_path`` names a vocabulary file of the tokenizers library that
    every executor can read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    arrow_type = pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string()
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(n, F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
        .withColumn("part", F.spark_partition_id())
    )
    blocks = written(
        ordered.mapInArrow(
            _tokenize(tokenizer_path, arrow_type),
            f"part int, place long, doc_ids array<{id_type}>, lengths array<long>, tokens binary",
        ),
        "token-blocks",
        compression="zstd",
    )
    frequencies = blocks.select("tokens", "lengths").mapInArrow(_count, "token long, count long")
    frequencies.groupBy("token").agg(F.sum("count").alias("count")).write.parquet(f"{folder}/frequencies")
    counts = _read_counts(docs.sparkSession, folder)
    # A part's start is what all parts before it hold, a block's what its part has sent before.
    lengths = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.select("part", "place", lengths.alias("n"))
    ahead = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*ahead)), F.lit(0)).alias("before")
    )
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("place").rowsBetween(*ahead)), F.lit(0))
    starts = sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "place", (F.col("before") + F.col("inside")).alias("start")
    )
    coded = blocks.mapInArrow(
        _code(f"{folder}/files", counts),
        f"part int, place long, doc_ids array<{id_type}>, lengths array<long>, file string, offset long, bytes long, tokens long",
    )
    coded.join(starts, ["part", "place"]).write.parquet(f"{folder}/index")


def _read_counts(spark: SparkSession, folder: str) -> np.ndarray:
    """Counts by token; as many numbers as the vocabulary has tokens."""
    rows = spark.read.parquet(f"{folder}/frequencies").collect()
    counts = np.zeros(max((r["token"] for r in rows), default=0) + 1, dtype=np.int64)
    for row in rows:
        counts[row["token"]] = row["count"]
    return counts


def _decode(counts: np.ndarray, summarize: bool):
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, table = RangeReader(), rans.Table(counts)
        for batch in batches:
            for row in batch.to_pylist():
                tokens = rans.decode(reader.read(row["file"], row["offset"], row["bytes"]), table)
                ends = np.cumsum(row["lengths"])
                pieces = [tokens[e - n : e] for e, n in zip(ends, row["lengths"])]
                value = (
                    pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in pieces], pa.int64())
                    if summarize
                    else pa.array(pieces, pa.list_(pa.int64()))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                        pa.array(row["start"] + ends - row["lengths"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        value,
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32" if summarize else "ids"],
                )
        reader.close()

    return documents


def read_tokens(spark: SparkSession, folder: str, summarize: bool = False) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in the archive.

    ``start`` counts the ids of all documents before it.  With ``summarize``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) replaces the ids.
    """
    index = spark.read.parquet(f"{folder}/index")
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    value = "ids_crc32 long" if summarize else "ids array<long>"
    # The index is small next to the files; its rows spread the decoding over all tasks.
    return (
        index.repartition(n, "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(_decode(_read_counts(spark, folder), summarize), f"doc_id {id_type}, start long, n_tokens long, {value}")
    )


def tokenize_corpus(docs: DataFrame, tokenizer_path: str | None = None, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as a token archive and describe every document from its files."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, folder)
    return read_tokens(docs.sparkSession, folder, summarize=True)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the archive."""
    return tokenize_corpus(read_documents(spark, data_dir))

"""Byte-pair encoding and decoding of whole texts, however long, with a word tokenizer.

The tokenizer drops white space, so a text's ids are those of its words, and each
distinct word is encoded once while it is remembered.

Very long texts are cut into pieces that several tasks encode, and the pieces'
tokens are put together again in a tree.  A cut at white space changes nothing.
Where a text has none for too long, a cut falls inside a word, and tokens near it
may be wrong: a growing window around the joint is encoded anew until it agrees
with both sides.  A token sequence is the encoding of its text if and only if each
two neighbours are the encoding of theirs.  So once the window has a token in
common with either side, everything before, between and after those is right.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.tables import read_documents, written

PIECE_CHARS = 1 << 16
WINDOW_TOKENS = 32
REMEMBERED_WORDS = 400_000
PORTION_CHARS = 1 << 21

# Every tokenizer takes these for white space; other kinds stay inside a word, which the tokenizer then splits.
_WORD = re.compile(r"[^\t-\r ]+")
_LAST_BLANK = re.compile(r"[\t-\r ][^\t-\r ]*\Z")


class Tokens(NamedTuple):
    """A piece of text with its token ids and the characters that each token stands for."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    split: bool  #: the piece begins inside a word


class WordTokenizer:
    """Encodes and decodes as the vocabulary file's own tokenizer does."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, str] = {}

    def encode(self, texts: list[str]) -> list[tuple[str, str]]:
        """The decimal ids and the decoded text of every text, each joined by blanks."""
        words = [_WORD.findall(self._plain(text)) for text in texts]
        wanted = set().union(*words)
        if len(self.ids) + len(wanted) > REMEMBERED_WORDS:  # frequent words were seen early
            for known in (self.ids, self.decoded):
                kept = list(islice(known.items(), REMEMBERED_WORDS // 2))
                known.clear()
                known.update(kept)
        new = list(wanted.difference(self.ids))
        ids = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.ids.update(zip(new, (" ".join(map(str, own)) for own in ids)))
        self.decoded.update(zip(new, self.tokenizer.decode_batch(ids, skip_special_tokens=False)))
        return [
            (" ".join(filter(None, map(self.ids.__getitem__, own))), " ".join(filter(None, map(self.decoded.__getitem__, own))))
            for own in words
        ]

    def _plain(self, text: str) -> str:
        """``text`` in lower case if the tokenizer can't tell: there are fewer such words."""
        if not self.folds_case or not text.isascii():
            return text
        lower = text.lower()
        return text if any(token in lower for token in self.special) else lower

    def encode_piece(self, text: str, split: bool) -> Tokens:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)
        return Tokens(text, np.array(encoding.ids, dtype=np.int64), spans[:, 0], spans[:, 1], split)

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """The tokens of both texts together."""
        text, at = left.text + right.text, len(left.text)
        ids = [left.ids, right.ids]
        starts, ends = [left.starts, right.starts + at], [left.ends, right.ends + at]
        if right.split:
            window = WINDOW_TOKENS
            while (found := self._agree(text, at, left, right, window)) is None:
                window *= 2
            before, middle, after = found
            ids = [left.ids[:before], middle.ids, right.ids[after:]]
            starts = [left.starts[:before], middle.starts, right.starts[after:] + at]
            ends = [left.ends[:before], middle.ends, right.ends[after:] + at]
        return Tokens(text, *map(np.concatenate, (ids, starts, ends)), left.split)

    def _agree(self, text: str, at: int, left: Tokens, right: Tokens, window: int) -> tuple[int, Tokens, int] | None:
        """How many tokens stay on the left, what follows, and the first that stays on the right."""
        low, high = len(left.ids) - window, window
        begin = int(left.starts[low]) if low > 0 else 0
        end = at + int(right.ends[high]) if high < len(right.ids) else len(text)
        anew = self.encode_piece(text[begin:end], False)
        anew = anew._replace(starts=anew.starts + begin, ends=anew.ends + begin)
        here = {key: k for k, key in enumerate(_spans(anew, 0))}
        # The last token before a cut or the window's end was encoded as the end of a word.
        last = len(anew.ids) if end == len(text) else len(anew.ids) - 1
        first, before = 0, 0
        if begin > 0:
            own = _spans(left, 0)
            shared = [i for i in range(max(low, 0), len(own) - 1) if own[i] and here.get(own[i], last) < last]
            if not shared:
                return None
            before, first = shared[0] + 1, here[own[shared[0]]] + 1
        stop, after = len(anew.ids), len(right.ids)
        if end < len(text):
            own = _spans(right, at, high + 1)
            shared = [i for i in range(len(own)) if own[i] and first <= here.get(own[i], last) < last]
            if not shared:
                return None
            after, stop = shared[-1] + 1, here[own[shared[-1]]] + 1
        return before, Tokens("", anew.ids[first:stop], anew.starts[first:stop], anew.ends[first:stop], False), after

    def join_all(self, pieces: list[Tokens]) -> Tokens:
        """Join neighbours, then neighbouring pairs, until one text remains."""
        while len(pieces) > 1:
            pairs = [self.join(*pieces[i : i + 2]) for i in range(0, len(pieces) - 1, 2)]
            pieces = pairs + pieces[2 * len(pairs) :]
        return pieces[0]


def _spans(tokens: Tokens, shift: int, count: int | None = None) -> list[tuple[int, int, int] | None]:
    """Id and place of each token, or None if it ends inside a character."""
    ids, starts, ends = (x[: None if count is None else count + 1].tolist() for x in (tokens.ids, tokens.starts, tokens.ends))
    following = [*starts[1:], ends[-1]] if ids else []
    spans = [(i, s + shift, e + shift) if nxt >= e else None for i, s, e, nxt in zip(ids, starts, ends, following)]
    return spans[:count]


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The worker process's tokenizer for a vocabulary file; what it remembers outlives a task."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def cut(text: str, limit: int) -> Iterator[tuple[str, bool]]:
    """Pieces of at most ``limit`` characters, and whether each begins inside a word."""
    lo, split = 0, False
    while len(text) - lo > limit:
        blank = _LAST_BLANK.search(text, lo + limit // 2, lo + limit)
        hi = blank.start() + 1 if blank else lo + limit
        yield text[lo:hi], split
        lo, split = hi, blank is None
    yield text[lo:], split


def _outputs(doc_ids: pa.Array, coded: list[tuple[str, str]], summarize: bool) -> pa.RecordBatch:
    """A row for each document, from its decimal ids and decoded text."""
    counts = [ids.count(" ") + 1 if ids else 0 for ids, _ in coded]
    if summarize:
        values = [pa.array([sha256(x[side].encode()).hexdigest() for x in coded], pa.string()) for side in (0, 1)]
    else:
        values = [pa.array([list(map(int, ids.split())) for ids, _ in coded], pa.list_(pa.int64())), pa.array([text for _, text in coded], pa.string())]
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(counts, pa.int64()), *values], ["doc_id", "n_tokens", "ids", "decoded"])


def _encode_texts(path: str, summarize: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ends = np.cumsum([len(text) for text in texts])
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // PORTION_CHARS)) + 1):
                if len(rows):
                    own = slice(int(rows[0]), int(rows[-1]) + 1)
                    yield _outputs(batch.column("doc_id")[own], tokenizer(path).encode(texts[own]), summarize)

    return encode


def _cut_texts(limit: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts, split = zip(*cut(batch.column("text")[row].as_py(), limit))
                take = pa.array([row] * len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(take), batch.column("doc_id").take(take), pa.array(range(len(texts)), pa.int32()), pa.array(texts), pa.array(split)],
                    ["row", "doc_id", "piece", "text", "split"],
                )

    return pieces


def _encode_pieces(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.slice(row, 1)
                tokens = tokenizer(path).encode_piece(own.column("text")[0].as_py(), own.column("split")[0].as_py())
                lists = [pa.array([values], pa.list_(pa.int64())) for values in (tokens.ids, tokens.starts, tokens.ends)]
                yield pa.RecordBatch.from_arrays([*own.columns, *lists], [*own.schema.names, "ids", "starts", "ends"])

    return encode


def _join_pieces(path: str, summarize: bool):
    def join(document: pa.Table) -> pa.Table:
        document = document.sort_by("piece")
        texts, split = document.column("text").to_pylist(), document.column("split").to_pylist()
        lists = ([values.values.to_numpy() for values in document.column(c)] for c in ("ids", "starts", "ends"))
        own = tokenizer(path)
        ids = own.join_all([Tokens(*piece) for piece in zip(texts, *lists, split)]).ids.tolist()
        coded = " ".join(map(str, ids)), own.tokenizer.decode(ids, skip_special_tokens=False)
        return pa.Table.from_batches([_outputs(document.column("doc_id").combine_chunks()[:1], [coded], summarize)])

    return join


def encode_and_decode(docs: DataFrame, path: str, summarize: bool = False, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Token ids of every row of ``docs`` (``doc_id``, ``text``), and the text decoded from them.

    ``path`` names a vocabulary file of the tokenizers library whose tokenizer
    drops white space and has no decoder of its own, so that tokens are written
    out with blanks between them.  Returns ``doc_id``, ``n_tokens``, ``ids`` and
    ``decoded``; with ``summarize``, the last two are the SHA-256 of the decimal
    ids joined by blanks and of the decoded text.

    Special tokens written out in a text become their ids.  A null text is
    empty; an empty text has no ids.  Repeated rows give repeated rows.  Texts of
    more than ``piece_chars`` characters are encoded by several tasks.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    values = "ids string, decoded string" if summarize else "ids array<long>, decoded string"
    schema = f"doc_id {id_type}, n_tokens long, {values}"
    long = F.length("text") > piece_chars
    short = docs.where(~long).mapInArrow(_encode_texts(path, summarize), schema)
    # The row number tells repeated documents apart; it is written down so that no later task sees another.
    pieces = written(
        docs.where(long)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(_cut_texts(piece_chars), f"row long, doc_id {id_type}, piece int, text string, split boolean"),
        "text-pieces",
    )
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = pieces.repartition(n, "row", "piece").mapInArrow(
        _encode_pieces(path),
        f"row long, doc_id {id_type}, piece int, text string, split boolean, ids array<long>, starts array<long>, ends array<long>",
    )
    return short.unionByName(encoded.groupBy("row").applyInArrow(_join_pieces(path, summarize), schema))


def encode_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's word-tokenizer ids and of what they decode to."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_and_decode(read_documents(spark, data_dir), path, summarize=True)
    return coded.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})

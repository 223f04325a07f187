"""Secrets in texts: fixed patterns, and a conditional random field for the rest.

The patterns of ``PATTERNS`` find the usual forms.  A linear-chain conditional
random field (CRF) tags every word as the beginning of a secret, inside one, or
outside.  It looks at the shapes of the word and its neighbours, at the words
before it, and at the file around it, and is decoded by Viterbi.  It learns
from what the patterns find in a sample of texts, but sees shapes and context
instead of patterns, so it also tags secrets written in other ways.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.tables import read_documents
from txrisk.llm.words import Words, find_words, mix, text_buffer

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [name for name, *_ in PATTERNS] + ["tagged"]

OUTSIDE, BEGIN, INSIDE = range(3)
SAMPLE_DOCS = 20_000
SAMPLE_WORDS = 32
FEATURES = 1 << 15
TEXT_BYTES = 1 << 20


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches that are long enough, by start."""
    return sorted(
        (match.start(), kind, match.end())
        for kind, (_, pattern, group, least) in enumerate(PATTERNS)
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    )


def _classes() -> np.ndarray:
    """Per byte: digit, capital letter, small letter, sign that often joins name and value."""
    table = np.zeros((256, 4), dtype=np.int32)
    for column, members in enumerate(("0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "=:_/+-")):
        table[[ord(c) for c in members], column] = 1
    return table


_CLASSES = _classes()


def word_features(data: np.ndarray, words: Words) -> np.ndarray:
    """Feature numbers (below ``FEATURES``) of every word, one column per feature."""
    n = len(words.starts)
    first, last = int(words.starts[0]), int(words.stops[-1])
    kinds = _CLASSES[data[first:last]]
    sums = np.zeros((last - first + 1, 4), dtype=np.int32)
    np.cumsum(kinds, axis=0, out=sums[1:])
    length = words.stops - words.starts
    digits, capitals, small, signs = (sums[words.stops - first] - sums[words.starts - first]).T
    share = lambda part: np.minimum(part * 4 // np.maximum(length, 1), 3) + (part > 0)
    size = np.minimum(np.log2(length) * 2, 12).astype(np.int64)
    mixture = (share(digits) * 5 + share(capitals)) * 5 + share(small)
    shape = (size * 125 + mixture) * 3 + np.minimum(signs, 2)

    owner = np.repeat(np.arange(len(words.ranges) - 1), np.diff(words.ranges))
    inner = np.zeros((n + 4,), dtype=np.int64)  # neighbours beyond the text's ends are 0
    inner[2:-2] = shape + 1
    names = np.zeros(n + 4, dtype=np.int64)
    names[2:-2] = (words.hashes >> np.uint64(40)).astype(np.int64) + 1
    texts = np.full(n + 4, -1)
    texts[2:-2] = owner
    near = lambda values, step: np.where(texts[2 + step : n + 2 + step] == owner, values[2 + step : n + 2 + step], 0)
    # The file: how much of it is digits and joining signs, as in code or configuration.
    per_text = np.bincount(owner, digits + signs, len(words.ranges) - 1) / np.maximum(np.bincount(owner, length, len(words.ranges) - 1), 1)
    file = np.minimum(per_text * 20, 5).astype(np.int64)[owner]
    columns = [np.zeros(n, np.int64), shape, mixture, size, near(inner, -1), near(inner, 1), near(names, -1), near(names, -2), file]
    salted = np.stack(columns, axis=1).astype(np.uint64) * np.uint64(16) + np.arange(len(columns), dtype=np.uint64)
    return (mix(salted) % np.uint64(FEATURES)).astype(np.int32)


@dataclass
class Tagger:
    """A linear-chain CRF: a score per feature and tag, and one per pair of tags."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def untrained(cls) -> Tagger:
        return cls(np.zeros((FEATURES + 1, 3)), np.zeros((3, 3)))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights[features[..., k]] for k in range(features.shape[-1]))

    def train(self, features: np.ndarray, tags: np.ndarray, epochs: int = 12, rate: float = 0.3, seed: int = 3) -> None:
        """AdaGrad on the likelihood of whole sequences (all of one length).

        Each time, half of the features are left out at random, so that every
        feature learns to do without the others: secrets in a new form share
        only some of them.  The first feature, the same for all words, stays.
        """
        rng = np.random.default_rng(seed)
        seen_w, seen_m = np.full_like(self.weights, 1e-2), np.full_like(self.moves, 1e-2)
        length = tags.shape[1]
        for _ in range(epochs):
            order = rng.permutation(len(tags))
            for lo in range(0, len(order), 64):
                x, y = features[order[lo : lo + 64]], tags[order[lo : lo + 64]]
                left_out = rng.random(x.shape) < 0.5
                left_out[..., 0] = False
                x = np.where(left_out, FEATURES, x)  # the last row of weights stays zero
                score = self.scores(x)
                ahead, behind = np.zeros_like(score), np.zeros_like(score)
                ahead[:, 0] = score[:, 0]
                for t in range(1, length):
                    ahead[:, t] = score[:, t] + _log_sum(ahead[:, t - 1, :, None] + self.moves, 1)
                    s = length - 1 - t
                    behind[:, s] = _log_sum((score[:, s + 1] + behind[:, s + 1])[:, None, :] + self.moves, 2)
                total = _log_sum(ahead[:, -1], 1)
                error = np.exp(ahead + behind - total[:, None, None])
                pairs = ahead[:, :-1, :, None] + self.moves + (score + behind)[:, 1:, None, :] - total[:, None, None, None]
                error_moves = np.exp(pairs).sum(axis=(0, 1))
                np.add.at(error_moves, (y[:, :-1], y[:, 1:]), -1)
                error -= np.eye(3)[y]
                gradient = np.zeros_like(self.weights)
                for k in range(x.shape[-1]):
                    np.add.at(gradient, x[..., k], error)
                gradient[FEATURES] = 0
                for value, slope, seen in ((self.weights, gradient / len(y), seen_w), (self.moves, error_moves / len(y), seen_m)):
                    seen += slope * slope
                    value -= rate * slope / np.sqrt(seen)

    def decode(self, features: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Best tags of each text's words (Viterbi).

        A word whose score for "outside" leads by more than any moves between
        tags could win back is outside in every best path.  Such words, nearly
        all of a text, cut it into short stretches that are decoded together.
        """
        score = self.scores(features)
        lead = score[:, OUTSIDE] - score[:, 1:].max(axis=1)
        open_words = np.flatnonzero(lead <= 2 * (self.moves.max() - self.moves.min()))
        tags = np.zeros(len(score), dtype=np.int8)
        if len(open_words) == 0:
            return tags
        border = np.isin(open_words, ranges)
        new = np.ones(len(open_words), dtype=bool)
        new[1:] = (np.diff(open_words) > 1) | border[1:]
        first = open_words[new]
        length = np.diff(np.append(np.flatnonzero(new), len(open_words)))
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        path = score[first] + np.where(np.isin(first, ranges)[:, None], 0, self.moves[OUTSIDE])
        back = []
        best_end = path.copy()
        for t in range(1, int(length[0])):
            alive = int(np.searchsorted(-length, -t, side="left"))  # stretches longer than t
            options = best_end[:alive, :, None] + self.moves
            back.append(options.argmax(axis=1))
            best_end[:alive] = options.max(axis=1) + score[first[:alive] + t]
        best_end += np.where(np.isin(first + length, ranges)[:, None], 0, self.moves[:, OUTSIDE])
        tag = best_end.argmax(axis=1)
        for t in range(int(length[0]) - 1, -1, -1):
            alive = int(np.searchsorted(-length, -t, side="left"))
            tags[first[:alive] + t] = tag[:alive]
            if t:
                tag[:alive] = back[t - 1][np.arange(alive), tag[:alive]]
        return tags


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def _portions(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Words]]:
    """A few texts at a time: their range, first bytes, all bytes, and their words."""
    data, offsets = text_buffer(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + TEXT_BYTES, side="right")) - 1)
        yield lo, hi, offsets[lo:hi], data, find_words(data, offsets[lo : hi + 1])
        lo = hi


def _byte_spans(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    for start, _, end in spans:
        begin = len(text[:start].encode())
        yield begin, begin + len(text[start:end].encode())


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and tags of ``SAMPLE_WORDS`` words: one stretch per text.

    It lies around the first secret.  Without one it lies around the longest
    word, which is most easily mistaken for a secret, or anywhere.
    """
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for lo, hi, begins, data, words in _portions(batch.column("text")):
            if len(words.starts) == 0:
                continue
            features = word_features(data, words)
            rows = []
            for i in range(lo, hi):
                a, b = words.ranges[i - lo], words.ranges[i - lo + 1]
                if b - a < SAMPLE_WORDS:
                    continue
                tags = np.zeros(b - a, dtype=np.int8)
                for start, end in _byte_spans(texts[i], pattern_spans(texts[i])):
                    inside = np.flatnonzero((words.stops[a:b] > begins[i - lo] + start) & (words.starts[a:b] < begins[i - lo] + end))
                    if tags[inside[0]] == OUTSIDE:
                        tags[inside] = INSIDE
                        tags[inside[0]] = BEGIN
                found = np.flatnonzero(tags)
                place = int(words.hashes[a] % np.uint64(2 * (b - a)))
                longest = int((words.stops[a:b] - words.starts[a:b]).argmax())
                middle = found[0] if len(found) else place if place < b - a else longest
                at = min(max(0, middle - SAMPLE_WORDS // 2), b - a - SAMPLE_WORDS)
                rows.append((features[a + at : a + at + SAMPLE_WORDS].tobytes(), tags[at : at + SAMPLE_WORDS].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*rows)], ["features", "tags"])


def train_tagger(docs: DataFrame, sample: int = SAMPLE_DOCS, negatives: int = 2000, seed: int = 23) -> Tagger:
    """A tagger trained on about ``sample`` texts, drawn by a hash from the whole table.

    All stretches with a secret are used, and ``negatives`` without one.
    """
    total = docs.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30))
    chosen = docs.where(draw < int(min(1.0, sample / max(total, 1)) * (1 << 30))).select("text")
    windows = chosen.mapInArrow(_training_windows, "features binary, tags binary")
    plain = F.col("tags") == F.lit(bytes(SAMPLE_WORDS))
    share = min(1.0, negatives / max(1, min(sample, total)))
    kept = windows.where(~plain | (F.pmod(F.xxhash64("features"), F.lit(1 << 30)) < int(share * (1 << 30))))
    rows = sorted((bytes(r["features"]), bytes(r["tags"])) for r in kept.collect())
    tagger = Tagger.untrained()
    if any(any(tags) for _, tags in rows):
        features = np.stack([np.frombuffer(f, dtype=np.int32).reshape(SAMPLE_WORDS, -1) for f, _ in rows])
        tagger.train(features, np.stack([np.frombuffer(t, dtype=np.int8) for _, t in rows]).astype(np.int64))
    return tagger


def _tagged_spans(text: str, begin: int, words: Words, tags: np.ndarray, at: int) -> Iterator[tuple[int, int, int]]:
    """Spans in code points of the runs of tagged words; quotes and points around them stay out.

    Long words without a digit are left alone: they are rare words, not keys.
    """
    raw = text.encode()
    found = np.flatnonzero(tags)
    for group in np.split(found, np.flatnonzero((np.diff(found) > 1) | (tags[found[1:]] == BEGIN)) + 1):
        start, end = int(words.starts[at + group[0]]) - begin, int(words.stops[at + group[-1]]) - begin
        first = len(raw[:start].decode())
        value = raw[start:end].decode()
        inner = value.strip("\"'`.,;:()[]{}<>")
        if re.search("[0-9]", inner):
            first += value.index(inner)
            yield first, KINDS.index("tagged"), first + len(inner)


def _scan(tagger: Tagger):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            spans = [pattern_spans(text) for text in texts]
            for lo, hi, begins, data, words in _portions(batch.column("text")):
                if len(words.starts) == 0 or not tagger.moves.any():
                    continue
                tags = tagger.decode(word_features(data, words), words.ranges)
                hit = np.unique(np.searchsorted(words.ranges, np.flatnonzero(tags), side="right") - 1)
                for i in map(int, hit):
                    a, b = words.ranges[i], words.ranges[i + 1]
                    known = spans[lo + i]
                    new = [
                        span
                        for span in _tagged_spans(texts[lo + i], int(begins[i]), words, tags[a:b], a)
                        if not any(start < span[2] and span[0] < end for start, _, end in known)
                    ]
                    spans[lo + i] = sorted(known + new)
            rows = [[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in own] for own in spans]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays([*(c for _, c in kept), pa.array(rows, kind)], [*(n for n, _ in kept), "secrets"])

    return scan


def find_secrets(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind, end) by start.

    Offsets count code points, ``end`` is exclusive.  Whatever the patterns
    find is reported; the tagger adds spans that do not touch it, of the kind
    ``tagged``.  Null and empty texts have none.  A column of ``docs`` called
    ``secrets`` is replaced.
    """
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() != "secrets"])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(_scan(tagger), f"{columns}, secrets array<struct<start:int,kind:string,end:int>>")


def _listed(spans: Column) -> Column:
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, line), ",")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, all spans, and a digest of the patterns' spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs, train_tagger(docs))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS[:-1]]
    base = F.filter(spans, lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))

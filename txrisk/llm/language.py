"""Language identification with a byte-level convolutional network.

Texts are cut into windows of ``WINDOW`` bytes.  Filters of several widths
slide over a window, each keeps its strongest response, and a softmax layer
turns the responses into languages.  A document's language is that of the
average of its windows' log-probabilities, weighted by their bytes, over the
whole text.

The network is trained with numpy on windows drawn from labelled texts:
``SAMPLES`` windows for each language at most, from random places of random
documents.  Inputs are one-hot bytes, so a filter's response is a sum of table
entries, and prediction looks up pairs of bytes at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.tables import read_documents
from txrisk.llm.words import text_buffer

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLES = 1000
PIECE_WINDOWS = 1024


def _folded() -> np.ndarray:
    """Bytes as the network sees them: A-Z as a-z, everything between words as a blank."""
    table = np.arange(256, dtype=np.uint8)
    table[1:128] = ord(" ")
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = table[upper + 32] = upper + 32
    return table


_FOLDED = _folded()
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def windows(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Folded bytes of each window and the few after it, zero beyond its text's end."""
    at = begin[:, None] + np.arange(WINDOW + max(WIDTHS) - 1)
    inside = at < end[:, None]
    values = data[np.where(inside, at, 0)]
    # Capital Latin letters with accents (C3 80 to C3 9E) lie 32 below the small ones.
    capital = (values[:, 1:] >= 0x80) & (values[:, 1:] <= 0x9E) & (values[:, :-1] == 0xC3)
    values[:, 1:][capital] += 32
    return np.where(inside, _FOLDED[values], 0)


@dataclass
class ByteNetwork:
    """Weights: a table of bytes by place for each filter, and the softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    pairs: dict = field(default_factory=dict, repr=False)

    @classmethod
    def untrained(cls, languages: list[str], seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        filters = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        n = FILTERS * len(WIDTHS)
        out = rng.normal(0, 0.2, (n, len(languages))).astype(np.float32)
        return cls(languages, filters, np.zeros(n, np.float32), out, np.zeros(len(languages), np.float32))

    def __getstate__(self):
        return self.__dict__ | {"pairs": {}}

    def _responses(self, values: np.ndarray, width: int) -> np.ndarray:
        """Response of the filters of one width at every place of every window."""
        table = self.filters[width]
        if not self.pairs:
            for w, t in self.filters.items():
                for k in range(0, w - 1, 2):
                    self.pairs[w, k] = (t[k][:, None] + t[k + 1][None, :]).reshape(1 << 16, FILTERS)
        pair = values[:, :-1].astype(np.int32) << 8 | values[:, 1:]
        total = self.pairs[width, 0].take(pair[:, :WINDOW], axis=0)
        if width == 3:
            total += table[2].take(values[:, 2 : 2 + WINDOW], axis=0)
        elif width == 4:
            total += self.pairs[width, 2].take(pair[:, 2 : 2 + WINDOW], axis=0)
        return total

    def log_probabilities(self, values: np.ndarray) -> np.ndarray:
        """Per window and language."""
        strongest = np.concatenate([self._responses(values, w).max(axis=1) for w in WIDTHS], axis=1)
        return _log_softmax(np.maximum(strongest + self.bias, 0) @ self.out + self.out_bias)

    def train(self, values: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 3) -> None:
        """Adam on cross-entropy.  Only the place of a filter's strongest response learns."""
        rng = np.random.default_rng(seed)
        parameters = [*self.filters.values(), self.bias, self.out, self.out_bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(values))
            for lo in range(0, len(order), 64):
                batch = order[lo : lo + 64]
                x, rows = values[batch], np.arange(len(batch))
                places, peaks = [], []
                for w in WIDTHS:
                    response = sum(self.filters[w][k].take(x[:, k : k + WINDOW], axis=0) for k in range(w))
                    places.append(response.argmax(axis=1))
                    peaks.append(response.max(axis=1))
                raw = np.concatenate(peaks, axis=1) + self.bias
                hidden = np.maximum(raw, 0)
                error = np.exp(_log_softmax(hidden @ self.out + self.out_bias))
                error[rows, labels[batch]] -= 1
                error /= len(batch)
                back = (error @ self.out.T) * (raw > 0)
                gradients = []
                for i, w in enumerate(WIDTHS):
                    gradient = np.zeros_like(self.filters[w])
                    share = back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(w):
                        np.add.at(gradient[k], (x[rows[:, None], places[i] + k], np.arange(FILTERS)), share)
                    gradients.append(gradient)
                gradients += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
                step += 1
                for p, g, (m, v) in zip(parameters, gradients, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.pairs = {}


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def sample_windows(labelled: DataFrame, samples: int = SAMPLES, seed: int = 17) -> DataFrame:
    """``lang`` and ``window``: at most ``samples`` windows of text per language.

    Documents of a language are dealt into ``samples`` bins by a hash, and the
    one with the lowest second hash stands for its bin, so the sample covers
    the whole table whatever its size.  A window starts at a random character.
    """
    draw = lambda k: F.xxhash64(F.lit(seed + k), "text")
    start = F.pmod(draw(2), F.greatest(F.length("text") - WINDOW + 1, F.lit(1))) + 1
    return (
        labelled.where("lang is not null and text is not null")
        .select(
            "lang",
            F.pmod(draw(0), F.lit(samples)).alias("bin"),
            draw(1).alias("order"),
            F.substring(F.col("text"), start.cast("int"), F.lit(WINDOW)).alias("window"),
        )
        .groupBy("lang", "bin")
        .agg(F.min_by("window", "order").alias("window"))
        .select("lang", "window")
    )


def train_network(labelled: DataFrame, samples: int = SAMPLES, seed: int = 17) -> ByteNetwork:
    """A network for the languages in ``labelled`` (``text``, ``lang``)."""
    rows = sorted(map(tuple, sample_windows(labelled, samples, seed).collect()))
    languages = sorted({lang for lang, _ in rows})
    network = ByteNetwork.untrained(languages, seed)
    if len(languages) > 1:
        data, offsets = text_buffer(pa.array([text for _, text in rows]))
        labels = np.array([languages.index(lang) for lang, _ in rows])
        network.train(windows(data, offsets[:-1], offsets[1:]), labels)
    return network


def classify(network: ByteNetwork, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of every text."""
    data, offsets = text_buffer(texts)
    sizes = np.diff(offsets)
    if not network.languages:
        return [UNKNOWN] * len(sizes), np.zeros(len(sizes))
    count = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), count)
    begin = offsets[owner] + (np.arange(len(owner)) - (np.cumsum(count) - count)[owner]) * WINDOW
    end = offsets[owner + 1]
    totals = np.zeros((len(sizes), len(network.languages)))
    letters = np.zeros(len(sizes), dtype=bool)
    for lo in range(0, len(owner), PIECE_WINDOWS):
        at = slice(lo, lo + PIECE_WINDOWS)
        values = windows(data, begin[at], end[at])
        weight = np.minimum(end[at] - begin[at], WINDOW)
        np.add.at(totals, owner[at], network.log_probabilities(values) * weight[:, None])
        letters[owner[at][_ASCII_LETTER[values].any(axis=1)]] = True
    for i in np.flatnonzero(~letters & (sizes > 0)):
        letters[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    chances = np.exp(_log_softmax(totals / np.maximum(sizes, 1)[:, None]))
    best = chances.argmax(axis=1)
    names = [network.languages[k] if known else UNKNOWN for k, known in zip(best, letters)]
    return names, np.where(letters, chances.max(axis=1), 0.0)


def _predict(network: ByteNetwork):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = classify(network, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    return predict


def identify_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    A null text or one without any letter is ``und`` with score 0, and so is
    every text if the network knows no language.  Columns of ``docs`` with
    the new names are replaced.  An empty table stays empty.
    """
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in ("lang_pred", "score")])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(_predict(network), f"{columns}, lang_pred string, score double")


def keep_recognized(docs: DataFrame, network: ByteNetwork, least_score: float = 0.4) -> DataFrame:
    """``docs`` without texts that have no letters or fit no language better than the rest."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = classify(network, batch.column("text"))
            yield batch.filter(pa.array((np.array(names) != UNKNOWN) & (scores >= least_score)))

    return docs.mapInArrow(keep, docs.schema)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that the network never saw.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    network = train_network(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")

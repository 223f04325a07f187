"""Exact quantiles without holding a whole column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not scale.  :func:`column_stats` instead finds each needed
order statistic by selection:

1. One pass computes count, min, max and ``percentile_approx`` just below and
   just above each requested probability.  The sketch's rank error is at most
   ``1 / accuracy``, so the exact value lies between those two guesses.
2. If a bracket still holds more than ``limit`` rows, the bracket is narrowed
   again with a sketch over its rows only (each round shrinks it by about
   ``accuracy / 8``).
3. The rows inside the brackets are counted per distinct value and ranked
   with a window partitioned by target, so one task handles at most
   ``limit`` values.

Tasks sort each batch of values once and find all brackets in it by binary
search, so that many quantiles cost little more than one.

Only a few numbers per target ever reach the Spark driver.  Quantiles
interpolate linearly: the q-quantile of n sorted values is at 0-based
position ``q (n - 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import nan_to_null

DEFAULT_LIMIT = 1_000_000
DEFAULT_ACCURACY = 10_000
MAX_ROUNDS = 8


def _bracket_cond(x, lo, hi):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (x >= F.lit(lo))
    if hi is not None:
        cond = cond & (x <= F.lit(hi))
    return x.isNotNull() & cond


def column_stats(
    df: DataFrame,
    columns: Sequence[str],
    probs: Iterable[float] = (0.25, 0.5, 0.75),
    limit: int = DEFAULT_LIMIT,
    accuracy: int = DEFAULT_ACCURACY,
    interpolate: bool = True,
) -> dict:
    """Count, min, max and exact quantiles of numeric columns.

    Quantiles interpolate linearly; without ``interpolate`` each is the least
    value that has at least its share of all values at or below it (give
    probabilities as fractions to keep that exact).

    NaN counts as null.  Returns ``{column: {"n", "min", "max", "mean",
    "var_pop", "rows", "q": {p: v}}}`` (``rows`` counts all rows, ``n`` the
    values) with ``None`` statistics for a column without values.
    """
    probs = list(probs)
    position = (lambda p, n: p * (n - 1)) if interpolate else (lambda p, n: max(math.ceil(p * n) - 1, 0))
    names = [f"__q{i}" for i in range(len(columns))]
    data = df.select(
        *[nan_to_null(F.col(c).cast("double")).alias(n) for c, n in zip(columns, names)]
    )
    delta = 8.0 / accuracy

    # Pass 1: count, range and stable moments of every column, plus the row
    # count.  Only columns too large to rank directly get a sketch pass.
    first = [F.count(F.lit(1))]
    for n in names:
        first += [F.count(n), F.min(n), F.max(n), F.avg(n), F.var_pop(n)]
    row = data.agg(*first).first()
    rows_total = row[0]
    stats: dict = {}
    for i, c in enumerate(columns):
        cnt, mn, mx, mean, var = row[1 + 5 * i: 6 + 5 * i]
        stats[c] = {"n": cnt, "min": mn, "max": mx, "mean": mean, "var_pop": var, "rows": rows_total, "q": {}}

    big = [i for i, c in enumerate(columns) if probs and stats[c]["n"] > limit]
    approx = {}
    if big:
        aggs = []
        for i in big:
            guesses = []
            for p in probs:
                guesses += [max(0.0, float(p) - delta), min(1.0, float(p) + delta)]
            aggs.append(F.percentile_approx(names[i], guesses, accuracy))
        got = data.agg(*aggs).first()
        approx = {i: got[m] for m, i in enumerate(big)}

    targets = {}  # (col index, rank) -> [lo, hi, below, inside]
    for i, c in enumerate(columns):
        cnt = stats[c]["n"]
        if not cnt:
            continue
        for j, p in enumerate(probs):
            pos = position(p, cnt)
            for k in {math.floor(pos), math.ceil(pos)}:
                if (i, k) in targets:
                    continue
                if i not in approx:
                    targets[(i, k)] = [None, None, 0, cnt]
                else:
                    lo = approx[i][2 * j] if p - delta > 0 else None
                    hi = approx[i][2 * j + 1] if p + delta < 1 else None
                    targets[(i, k)] = [lo, hi, None, None]

    # Count rows below and inside each bracket, open brackets whose guess
    # missed the rank, and narrow brackets that still hold too many rows.
    def recount():
        pending = [t for t, v in targets.items() if v[2] is None]
        if not pending:
            return
        brackets = [(names[i], *targets[(i, k)][:2]) for i, k in pending]
        counts = data.mapInArrow(_bracket_counts(brackets), "place int, below long, inside long")
        for t in pending:
            targets[t][2:] = [0, 0]
        for m, below, inside in counts.groupBy("place").agg(F.sum("below"), F.sum("inside")).collect():
            targets[pending[m]][2:] = [below, inside]

    def settle():
        # Each target can be opened at most twice, so this ends.
        while True:
            recount()
            missed = False
            for (i, k), v in targets.items():
                r = k - v[2]
                if r < 0:
                    v[0], v[2], missed = None, None, True
                elif r >= v[3]:
                    v[1], v[2], missed = None, None, True
            if not missed:
                return

    # A bracket that a sketch cannot narrow holds few distinct values, however
    # many rows it has: nearly all of them equal one of its ends.
    few_values = set()
    for _ in range(MAX_ROUNDS):
        settle()
        wide = [t for t, v in targets.items() if v[3] > limit and t not in few_values and (v[0] is None or v[0] != v[1])]
        if not wide:
            break
        aggs = []
        for (i, k) in wide:
            lo, hi, below, inside = targets[(i, k)]
            q = (k - below) / inside
            d = max(delta, 4.0 / inside)
            x = F.col(names[i])
            inner = F.when(_bracket_cond(x, lo, hi), x)
            aggs.append(F.percentile_approx(inner, [max(0.0, q - d), min(1.0, q + d)], accuracy))
        got = data.agg(*aggs).first()
        for m, (i, k) in enumerate(wide):
            lo, hi, below, inside = targets[(i, k)]
            q = (k - below) / inside
            d = max(delta, 4.0 / inside)
            new_lo = got[m][0] if q - d > 0 else lo
            new_hi = got[m][1] if q + d < 1 else hi
            if (new_lo, new_hi) == (lo, hi):
                few_values.add((i, k))
            targets[(i, k)] = [new_lo, new_hi, None, None]
    settle()

    values = _select(data, names, targets) if targets else {}
    for i, c in enumerate(columns):
        cnt = stats[c]["n"]
        for p in probs:
            if not cnt:
                stats[c]["q"][p] = None
                continue
            pos = position(p, cnt)
            lo_k, hi_k = math.floor(pos), math.ceil(pos)
            a, b = values[(i, lo_k)], values[(i, hi_k)]
            stats[c]["q"][p] = a + (b - a) * (pos - lo_k) if lo_k != hi_k else a
    return stats


def weighted_stats(df: DataFrame, columns: Sequence[str], weight: str, limit: int = DEFAULT_LIMIT) -> dict:
    """Exact medians and moments of columns whose rows stand for ``weight`` equal rows each.

    The result is that of :func:`column_stats` for the median over the
    repeated rows (without ``rows``, ``min`` and ``max``), which never exist.
    A column with more than ``limit`` values is first narrowed to the part that
    holds the middle, by summing the weights between sketched cuts.
    """
    names = [f"__q{i}" for i in range(len(columns))]
    w = F.col("__w")
    data = df.select(F.col(weight).alias("__w"), *[nan_to_null(F.col(c).cast("double")).alias(n) for c, n in zip(columns, names)])
    first = data.agg(*[a for n in names for a in (F.sum(F.when(F.col(n).isNotNull(), w)), F.sum(F.col(n) * w), F.count(n))]).first()
    sums = [(first[3 * i] or 0, first[3 * i + 1], first[3 * i + 2]) for i in range(len(names))]
    means = [total / n if n else None for n, total, _ in sums]
    spread = data.agg(*[F.sum((F.col(n) - F.lit(m)) ** 2 * w) for n, m in zip(names, means)]).first()
    targets = {}
    for i, (n, _, values) in enumerate(sums):
        if n:
            ranks = {(n - 1) // 2, n // 2}
            part = _middle(data, names[i], ranks, n, values, limit)
            targets |= {(i, k): part for k in ranks}
    picked = _select(data, names, targets, "__w") if targets else {}
    out = {}
    for i, c in enumerate(columns):
        n = sums[i][0]
        median = (picked[i, (n - 1) // 2] + picked[i, n // 2]) / 2 if n else None
        out[c] = {"n": n, "mean": means[i], "var_pop": spread[i] / n if n else None, "q": {0.5: median}}
    return out


def _middle(data: DataFrame, name: str, ranks: set, n: int, values: int, limit: int) -> list:
    """``[lo, hi, below, inside]``: a part of the column that holds ``ranks``, and the weights below and in it."""
    part, x = [None, None, 0, n], F.col(name)
    while values > limit and (part[0] is None or part[0] != part[1]):
        inner = data.where(_bracket_cond(x, *part[:2]))
        cuts = inner.agg(F.percentile_approx(x, [i / 256 for i in range(1, 256)], DEFAULT_ACCURACY)).first()[0]
        slot = F.size(F.filter(F.lit(sorted(set(cuts))), lambda cut: cut < x))
        slots = inner.groupBy(slot.alias("slot")).agg(F.min(x), F.max(x), F.sum("__w"), F.count(x)).orderBy("slot").collect()
        below, kept = part[2], []
        for _, lo, hi, weight, count in slots:
            if any(below <= k < below + weight for k in ranks):
                kept.append((lo, hi, below, weight, count))
            below += weight
        found = [kept[0][0], kept[-1][1], kept[0][2], kept[-1][2] + kept[-1][3] - kept[0][2]]
        if found == part:
            break
        part, values = found, sum(k[4] for k in kept)
    return part


def _bracket_finder(brackets: list[tuple], weight: str | None = None):
    """Finds each bracket ``(column, lo, hi)`` in a batch; None as a bound is open."""

    def find(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Place of the bracket, the column's values in ascending order, their weights, and where the bracket starts and ends."""
        columns = {}
        for place, (name, lo, hi) in enumerate(brackets):
            if name not in columns:
                x = batch.column(name).to_numpy(zero_copy_only=False).astype(float)
                present = np.flatnonzero(~np.isnan(x))
                order = present[np.argsort(x[present])]
                columns[name] = x[order], None if weight is None else batch.column(weight).to_numpy(zero_copy_only=False)[order]
            x, w = columns[name]
            start = 0 if lo is None else int(np.searchsorted(x, lo, "left"))
            end = len(x) if hi is None else int(np.searchsorted(x, hi, "right"))
            yield place, x, w, start, max(start, end)

    return find


def _bracket_counts(brackets: list[tuple]):
    """A task's values below and inside each bracket."""
    find = _bracket_finder(brackets)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, len(brackets)), dtype=np.int64)
        for batch in batches:
            for place, _, _, start, end in find(batch):
                found[:, place] += start, end - start
        places = pa.array(range(len(brackets)), pa.int32())
        yield pa.RecordBatch.from_arrays([places, pa.array(found[0]), pa.array(found[1])], ["place", "below", "inside"])

    return counts


def _bracket_values(brackets: list[tuple], weight: str | None):
    """The distinct values of a batch inside each bracket, and how often they occur."""
    find = _bracket_finder(brackets, weight)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for bid, x, w, start, end in find(batch):
                if start == end:
                    continue
                distinct, first, counts = np.unique(x[start:end], return_index=True, return_counts=True)
                if w is not None:
                    counts = np.add.reduceat(w[start:end], first)
                parts.append((np.full(len(distinct), bid, dtype=np.int32), distinct, counts.astype(np.int64)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)], ["bid", "x", "cnt"])

    return values


def _select(data: DataFrame, names: Sequence[str], targets: dict, weight: str | None = None) -> dict:
    """Exact k-th smallest value for every target, inside its bracket.

    Targets sharing a column and bracket share one ranking: the bracket's
    rows are counted per distinct value and given cumulative counts by a
    window partitioned by bracket; each target then picks the value whose
    cumulative range holds its rank.  A row counts ``weight`` times, if given.
    """
    brackets: dict = {}
    for (i, k), (lo, hi, below, inside) in targets.items():
        brackets.setdefault((i, lo, hi), len(brackets))
    found = data.mapInArrow(_bracket_values([(names[i], lo, hi) for i, lo, hi in brackets], weight), "bid int, x double, cnt long")
    counts = found.groupBy("bid", "x").agg(F.sum("cnt").alias("cnt"))
    w = Window.partitionBy("bid").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("before", F.coalesce(F.sum("cnt").over(w), F.lit(0)))
    keys = list(targets)
    wanted = [
        (tid, brackets[(i, targets[(i, k)][0], targets[(i, k)][1])], k - targets[(i, k)][2])
        for tid, (i, k) in enumerate(keys)
    ]
    want = ranked.sparkSession.createDataFrame(wanted, "tid int, bid int, r long")
    picked = ranked.join(F.broadcast(want), "bid").where(
        (F.col("before") <= F.col("r")) & (F.col("r") < F.col("before") + F.col("cnt"))
    )
    out = {}
    for row in picked.select("tid", "x").collect():
        out[keys[row["tid"]]] = row["x"]
    return out


def quantile_values(df: DataFrame, column: str, probs: Sequence[float], **kw) -> dict:
    """``{p: value}`` for one column (``None`` values when it is empty)."""
    return column_stats(df, [column], probs, **kw)[column]["q"]

"""How differently two sets of rows are distributed, feature by feature."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions import nan_to_null
from txrisk.operators.encoding import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from txrisk.operators.quantiles import column_stats

TENTHS = [Fraction(k, 10) for k in range(1, 10)]
LEAST_SHARE = 0.0001


def tenth_cuts(rows: DataFrame) -> dict[str, list[float]]:
    """The nine values that cut each numeric feature into ten parts of about equal size."""
    stats = column_stats(rows, NUMERIC_FEATURES, TENTHS, interpolate=False)
    return {c: [s["q"][p] for p in TENTHS if s["q"][p] is not None] for c, s in stats.items()}


def _count_bins(cuts: dict[str, list[float]], texts: list[str]):
    """A batch's rows of both sets per feature and bin."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            second = batch.column("is_second").to_numpy(zero_copy_only=False).astype(np.int64)
            parts = []
            for name in [*cuts, *texts]:
                column = batch.column(name)
                if name in cuts:
                    x = column.to_numpy(zero_copy_only=False)
                    places = np.where(np.isnan(x), len(cuts[name]) + 1, np.searchsorted(cuts[name], x, "left"))
                    bins = [*map(str, range(len(cuts[name]) + 1)), None]
                else:
                    coded = column.dictionary_encode()
                    bins = [*coded.dictionary.to_pylist(), None]
                    places = coded.indices.fill_null(len(bins) - 1).to_numpy().astype(np.int64)
                sides = np.bincount(places * 2 + second, minlength=2 * len(bins)).reshape(-1, 2)
                parts += [(name, bins[i], *sides[i].tolist()) for i in np.flatnonzero(sides.sum(axis=1))]
            if parts:
                columns = [pa.array(c, t) for c, t in zip(zip(*parts), (pa.string(), pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["feature", "bin", "first", "second"])

    return counts


def bin_counts(rows: DataFrame, cuts: dict[str, list[float]], second: Column) -> DataFrame:
    """``first`` and ``second`` rows per ``feature`` and ``bin``; ``second`` tells the sets apart.

    A numeric value's bin is the number of cuts below it, another value is a bin
    of its own, and so is null.
    """
    numbers = [nan_to_null(F.col(name).cast("double")).alias(name) for name in NUMERIC_FEATURES]
    texts = [F.col(name).cast("string").alias(name) for name in CATEGORICAL_FEATURES]
    found = rows.select(second.alias("is_second"), *numbers, *texts).mapInArrow(
        _count_bins(cuts, CATEGORICAL_FEATURES), "feature string, bin string, first long, second long"
    )
    return found.groupBy("feature", "bin").agg(F.sum("first").alias("first"), F.sum("second").alias("second"))


def log_ratios(counts: DataFrame, first: int, second: int) -> DataFrame:
    """Each bin's shares ``p`` of the first and ``q`` of the second set, and ``ln(q / p)``.

    Shares below ``LEAST_SHARE`` are raised to it; all are null if a set is empty.
    """
    share = lambda column, total: F.greatest(F.col(column) / total, F.lit(LEAST_SHARE)) if first and second else F.lit(None).cast("double")
    shares = counts.select("*", share("first", first).alias("p"), share("second", second).alias("q"))
    return shares.withColumn("log_ratio", F.log(F.col("q") / F.col("p")))


def divergence() -> Column:
    """Sum over a feature's bins of ``(q - p) ln(q / p)``: 0 if both sets are distributed alike."""
    return F.sum((F.col("q") - F.col("p")) * F.col("log_ratio"))

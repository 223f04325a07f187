"""Exploratory profiling of a table, returned as small result tables.

Each operator takes a ``DataFrame`` and column names.  Statistics are
computed with a constant number of full passes (one ``agg`` for counts and
moments, :func:`txrisk.operators.quantiles.column_stats` for exact
quantiles), and only their few numbers reach the Spark driver; per-value and
per-row outputs stay distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    ByteType,
    StructField,
    StructType,
)

from txrisk.functions import is_missing, nan_to_null
from txrisk.operators.quantiles import column_stats

INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
FLOATING = (FloatType, DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Stored integer and floating columns, in stored order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGRAL + FLOATING)]


def text_columns(df: DataFrame) -> list[str]:
    """Stored string columns, in stored order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def column_kinds(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Name, 1-based position, Spark type name and kind of every column."""
    rows = []
    for pos, f in enumerate(df.schema.fields, start=1):
        if isinstance(f.dataType, INTEGRAL + FLOATING):
            kind = "numeric"
        elif isinstance(f.dataType, StringType):
            kind = "categorical"
        else:
            kind = "other"
        rows.append((f.name, pos, f.dataType.simpleString(), kind))
    schema = "column_name string, position int, data_type string, kind string"
    return spark.createDataFrame(rows, schema)


def _missing_counts(df: DataFrame) -> tuple[int, list[int]]:
    fields = df.schema.fields
    aggs = [F.count(F.lit(1))] + [
        F.count_if(is_missing(f.name, f.dataType.simpleString())) for f in fields
    ]
    row = df.agg(*aggs).first()
    return row[0], list(row[1:])


def table_overview(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Per column: position, type, non-null (and non-NaN) count, rows, columns."""
    total, missing = _missing_counts(df)
    fields = df.schema.fields
    rows = [
        (f.name, i + 1, f.dataType.simpleString(), total - missing[i], total, len(fields))
        for i, f in enumerate(fields)
    ]
    schema = (
        "column_name string, position int, data_type string, non_null bigint, "
        "rows bigint, columns int"
    )
    return spark.createDataFrame(rows, schema)


def missing_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Null-or-NaN count and percentage per column, most missing first."""
    total, missing = _missing_counts(df)
    fields = df.schema.fields
    order = sorted(range(len(fields)), key=lambda i: (-missing[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [
        (
            f.name,
            missing[i],
            100.0 * missing[i] / total if total else 0.0,
            rank[i],
        )
        for i, f in enumerate(fields)
    ]
    schema = "column_name string, missing bigint, missing_pct double, rank int"
    return spark.createDataFrame(rows, schema)


def missing_mask(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per row, the names of its null-or-NaN columns in stored order."""
    flags = [
        F.when(is_missing(f.name, f.dataType.simpleString()), F.lit(f.name))
        for f in df.schema.fields
    ]
    names = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return df.select(*keys, names.alias("missing_columns")).withColumn(
        "missing_count", F.size("missing_columns").cast("int")
    )


def _count_batch(columns: Sequence[str]):
    """How often each non-null value of the text columns occurs in a batch."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in columns:
                found = batch.column(name).drop_null().value_counts()
                names = pa.array([name], pa.string()).take(pa.array(np.zeros(len(found), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([names, *found.flatten()], ["column_name", "value", "count"])

    return counts


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, non-null value).

    Hot values are absorbed batch by batch.  Most other values are distinct, so
    tables of them are only kept once equal ones have been brought together.
    """
    found = df.select(*columns).mapInArrow(_count_batch(columns), "column_name string, value string, count long")
    return found.repartition("column_name", "value").groupBy("column_name", "value").agg(F.sum("count").alias("count"))


def categorical_summary(
    spark: SparkSession, df: DataFrame, columns: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """Count, distinct count, top value (ties: smallest) and its frequency.

    ``counts`` are those of :func:`value_counts`, if they are known already.
    """
    counts = value_counts(df, columns) if counts is None else counts
    summary = counts.groupBy("column_name").agg(
        F.sum("count").cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(
            F.struct(F.col("value").alias("top"), F.col("count").alias("freq")),
            F.struct((-F.col("count")).alias("neg"), F.col("value").alias("v")),
        ).alias("best"),
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, pos int")
    return (
        names.join(F.broadcast(summary), "column_name", "left")
        .orderBy("pos")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
            F.col("best.top").alias("top"),
            F.col("best.freq").alias("freq"),
        )
    )


SUMMARY_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("count", LongType()),
        StructField("mean", DoubleType()),
        StructField("std", DoubleType()),
        StructField("min", DoubleType()),
        StructField("p25", DoubleType()),
        StructField("p50", DoubleType()),
        StructField("p75", DoubleType()),
        StructField("max", DoubleType()),
    ]
)


def _sample_std(s: dict):
    """Sample standard deviation from :func:`column_stats` moments."""
    n, var = s["n"], s["var_pop"]
    if not n or n < 2 or var is None:
        return None
    return math.sqrt(max(0.0, float(var)) * n / (n - 1))


def _f(v):
    return None if v is None else float(v)


def quartiles(df: DataFrame, columns: Sequence[str]) -> dict:
    """The statistics that the views of numeric columns start from; they can share them as ``stats``."""
    return column_stats(df, columns, (0.25, 0.5, 0.75))


def numeric_summary(spark: SparkSession, df: DataFrame, columns: Sequence[str], stats: dict | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column."""
    stats = stats or quartiles(df, columns)
    rows = []
    for c in columns:
        s = stats[c]
        n = s["n"]
        rows.append(
            (
                c,
                n,
                _f(s["mean"]) if n else None,
                _sample_std(s),
                _f(s["min"]),
                _f(s["q"][0.25]),
                _f(s["q"][0.5]),
                _f(s["q"][0.75]),
                _f(s["max"]),
            )
        )
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def distribution_summary(spark: SparkSession, df: DataFrame, column: str) -> DataFrame:
    """:func:`numeric_summary` of one column, without the column name."""
    return numeric_summary(spark, df, [column]).drop("column_name")


def bin_index(x, lo: float, width: float, bins: int):
    """0-based equal-width bin of ``x``; the last bin also holds the maximum.

    The first guess ``floor((x - lo) / width)`` is corrected against the bin
    edges ``lo + i * width`` so that rounding never moves a value across an
    edge.
    """
    guess = F.floor((x - F.lit(lo)) / F.lit(width))
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    lower = F.lit(lo) + guess * F.lit(width)
    upper = F.lit(lo) + (guess + 1) * F.lit(width)
    fixed = (
        F.when((x < lower) & (guess > 0), guess - 1)
        .when((x >= upper) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    return fixed.cast("int")


def _bin_params(n: int, mn: float, mx: float, bins: int):
    lo, hi = float(mn), float(mx)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def histogram_of(
    spark: SparkSession, df: DataFrame, column: str, bins: int = 50, count_name: str = "count"
) -> DataFrame:
    """Counts in ``bins`` equal-width bins spanning the column's values.

    Empty bins are included.  A constant column spans value +- 0.5.  No rows
    when the column has no values.
    """
    x = nan_to_null(F.col(column).cast("double"))
    row = df.agg(F.count(x), F.min(x), F.max(x)).first()
    n, mn, mx = row
    schema = f"bin int, lower double, upper double, {count_name} bigint"
    if not n:
        return spark.createDataFrame([], schema)
    lo, hi, width = _bin_params(n, mn, mx, bins)
    counts = (
        df.select(x.alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy(bin_index(F.col("x"), lo, width, bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            F.when(F.col("bin") == bins - 1, F.lit(hi))
            .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width))
            .alias("upper"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        )
        .orderBy("bin")
    )


def auto_bins(n: int, mn: float, mx: float, q1: float, q3: float) -> tuple[float, float, int]:
    """Bin range and count from the smaller of the Sturges and
    Freedman-Diaconis widths (the latter at least ``range / (2 sqrt n)``).
    Returns ``(lo, hi, bins)``; a constant column gets one bin over +- 0.5.
    """
    lo, hi = float(mn), float(mx)
    r = hi - lo
    if r == 0:
        return lo - 0.5, hi + 0.5, 1
    sturges = r / (math.log2(n) + 1.0)
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    fd = max(fd, r / (2.0 * math.sqrt(n)))
    width = min(fd, sturges) if fd > 0 else sturges
    bins = max(1, int(math.ceil(r / width)))
    return lo, hi, bins


def _bin_counts(params: list[tuple]):
    """A task's values in each bin, by the rule of :func:`bin_index`."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {c: np.zeros(bins, dtype=np.int64) for c, _, _, bins, _ in params}
        for batch in batches:
            for c, lo, _, bins, width in params:
                x = batch.column(c).to_numpy(zero_copy_only=False).astype(float)
                x = x[~np.isnan(x)]
                guess = np.clip(np.floor((x - lo) / width), 0, bins - 1)
                low = (x < lo + guess * width) & (guess > 0)
                high = ~low & (x >= lo + (guess + 1) * width) & (guess < bins - 1)
                totals[c] += np.bincount((guess - low + high).astype(np.int64), minlength=bins)
        for c, total in totals.items():
            filled = np.flatnonzero(total)
            columns = [pa.array([c] * len(filled), pa.string()), pa.array(filled.astype(np.int32)), pa.array(total[filled])]
            yield pa.RecordBatch.from_arrays(columns, ["column_name", "bin", "count"])

    return counts


def auto_histogram(spark: SparkSession, df: DataFrame, columns: Sequence[str], stats: dict | None = None) -> DataFrame:
    """Histogram of every numeric column with a data-driven bin count."""
    stats = stats or quartiles(df, columns)
    params = []
    for c in columns:
        s = stats[c]
        if not s["n"]:
            continue
        lo, hi, bins = auto_bins(s["n"], s["min"], s["max"], s["q"][0.25], s["q"][0.75])
        params.append((c, lo, hi, bins, (hi - lo) / bins))
    schema = "column_name string, bin int, lower double, upper double, count bigint"
    if not params:
        return spark.createDataFrame([], schema)
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c, *_ in params])
    tasks = values.mapInArrow(_bin_counts(params), "column_name string, bin int, count long")
    counts = tasks.groupBy("column_name", "bin").agg(F.sum("count").alias("count"))
    grid = spark.createDataFrame(
        params, "column_name string, lo double, hi double, bins int, width double"
    ).select(
        "column_name", "lo", "hi", "bins", "width",
        F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"),
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
        F.when(F.col("bin") == F.col("bins") - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("width"))
        .alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def _kernel_sums(params: list[tuple], points: int):
    """Each grid point's kernel sum over the values of one task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = {c: (np.linspace(lo, hi, points), h) for c, lo, hi, h, _, _ in params}
        totals = {}
        for batch in batches:
            names, values, counts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("column_name", "v", "cnt"))
            for name in set(names):
                grid, h = grids[name]
                own = names == name
                kernel = np.exp(-(((grid[:, None] - values[own]) / h) ** 2) / 2) @ counts[own]
                totals[name] = totals.get(name, 0) + kernel
        for name, total in totals.items():
            columns = [pa.array([name] * points), pa.array(range(points), pa.int32()), pa.array(grids[name][0]), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["column_name", "point", "x", "k"])

    return sums


def density_curve(
    spark: SparkSession, df: DataFrame, columns: Sequence[str], points: int = 200, stats: dict | None = None
) -> DataFrame:
    """Gaussian kernel density on an even grid, scaled to histogram counts.

    Bandwidth is ``s n^(-1/5)`` with ``s`` the sample std.  Values are first
    counted per distinct value, so each contributes to the ``points`` grid once,
    weighted by its count.  A task sends one sum per column and point, however
    many values it has.
    """
    stats = stats or quartiles(df, columns)
    params = []
    for c in columns:
        s = stats[c]
        n = s["n"]
        std = _sample_std(s)
        if not n or std is None or std <= 0 or s["min"] == s["max"]:
            continue
        h = std * n ** (-0.2)
        lo, hi, bins = auto_bins(n, s["min"], s["max"], s["q"][0.25], s["q"][0.75])
        width = (hi - lo) / bins
        params.append((c, float(s["min"]), float(s["max"]), float(h), int(n), float(width)))
    schema = "column_name string, point int, x double, density double, scaled double"
    if not params:
        return spark.createDataFrame([], schema)
    values = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        nan_to_null(F.col(c).cast("double")).alias("v"),
                    )
                    for c, *_ in params
                ]
            )
        )
    ).where(F.col("v").isNotNull())
    distinct = values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    p = spark.createDataFrame(params, "column_name string, lo double, hi double, h double, n long, width double")
    tasks = distinct.mapInArrow(_kernel_sums(params, points), "column_name string, point int, x double, k double")
    sums = tasks.groupBy("column_name", "point").agg(F.first("x").alias("x"), F.sum("k").alias("k"))
    out = sums.join(p, "column_name").select(
        "column_name",
        F.col("point").cast("int").alias("point"),
        "x",
        (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
        "n",
        "width",
    )
    return out.select(
        "column_name", "point", "x", "density",
        (F.col("density") * F.col("n") * F.col("width")).alias("scaled"),
    )


def correlation_matrix(spark: SparkSession, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are set.

    Null when fewer than two such rows or a column is constant on them.
    Computed from co-moments in one pass, then mirrored so the matrix is
    exactly symmetric with a diagonal of 1.
    """
    xs = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for a, b in pairs:
        ya, yb = xs[a], xs[b]
        aggs += [F.regr_count(ya, yb), F.regr_sxy(ya, yb), F.regr_sxx(ya, yb), F.regr_syy(ya, yb)]
    row = df.agg(*aggs).first()
    result = {}
    for m, (a, b) in enumerate(pairs):
        n, sxy, sxx, syy = row[4 * m: 4 * m + 4]
        if not n or n < 2 or not sxx or not syy:
            corr = None
        elif a == b:
            corr = 1.0
        else:
            corr = float(sxy) / math.sqrt(float(sxx) * float(syy))
            corr = max(-1.0, min(1.0, corr))
        result[(a, b)] = result[(b, a)] = corr
    rows = [(a, b, result[(a, b)]) for a in columns for b in columns]
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double")


def box_stats(spark: SparkSession, df: DataFrame, columns: Sequence[str], stats: dict | None = None) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts."""
    stats = stats or quartiles(df, columns)
    present = [c for c in columns if stats[c]["n"]]
    schema = (
        "column_name string, q1 double, median double, q3 double, iqr double, "
        "lower_whisker double, upper_whisker double, outliers bigint"
    )
    if not present:
        return spark.createDataFrame([], schema)
    aggs = []
    fences = {}
    for c in present:
        q1, q3 = stats[c]["q"][0.25], stats[c]["q"][0.75]
        iqr = q3 - q1
        low, high = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        fences[c] = (low, high)
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.min(F.when(x >= F.lit(low), x)),
            F.max(F.when(x <= F.lit(high), x)),
            F.count_if((x < F.lit(low)) | (x > F.lit(high))),
        ]
    row = df.agg(*aggs).first()
    rows = []
    for m, c in enumerate(present):
        q = stats[c]["q"]
        rows.append(
            (
                c,
                _f(q[0.25]),
                _f(q[0.5]),
                _f(q[0.75]),
                _f(q[0.75] - q[0.25]),
                _f(row[3 * m]),
                _f(row[3 * m + 1]),
                row[3 * m + 2],
            )
        )
    return spark.createDataFrame(rows, schema)


def box_outliers(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Rows whose value lies outside the box-plot whiskers, with the side."""
    q = column_stats(df, [column], (0.25, 0.75))[column]["q"]
    x = nan_to_null(F.col(column).cast("double"))
    if q[0.25] is None:
        return df.select(*keys, x.alias("value"), F.lit(None).cast("string").alias("side")).where(
            F.lit(False)
        )
    iqr = q[0.75] - q[0.25]
    low, high = q[0.25] - 1.5 * iqr, q[0.75] + 1.5 * iqr
    side = F.when(x < F.lit(low), F.lit("low")).when(x > F.lit(high), F.lit("high"))
    return df.select(*keys, x.alias("value"), side.alias("side")).where(F.col("side").isNotNull())

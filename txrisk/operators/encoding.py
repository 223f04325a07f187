"""Feature encoding: median fill, standardising, mode fill and one-hot.

Fitting returns a few statistics per feature (medians, means, scales, modes
and sorted vocabularies) to the Spark driver; applying them is a single
projection of built-in expressions, so encoding fuses with whatever reads or
writes the rows.  :class:`FeatureEncoder` / :class:`FeatureEncoderModel` wrap
the same logic as a saveable ``pyspark.ml`` estimator and model.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import Sequence

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from txrisk.functions import event_time, nan_to_null
from txrisk.operators import customers as C
from txrisk.operators.quantiles import column_stats, weighted_stats
from txrisk.operators.skew import heavy_keys, salted_join
from txrisk.session import stored

# Numeric and categorical features of the risk model, in model order.
NUMERIC_FEATURES = [
    "Amount",
    "Value",
    "hour",
    "day",
    "month",
    "year",
    "total_amount",
    "avg_amount",
    "std_amount",
    "transaction_count",
]
CATEGORICAL_FEATURES = ["CurrencyCode", "ProviderId", "ProductCategory", "ChannelId", "PricingStrategy"]


CUSTOMER_FEATURES = ["total_amount", "avg_amount", "std_amount", "transaction_count"]
# Up to this many values, the one-hot arrays of a feature are looked up.
LOOKED_UP_VALUES = 100
ROW_FEATURES = [c for c in NUMERIC_FEATURES if c not in CUSTOMER_FEATURES]


def prepared_rows(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transactions with time parts, and the stored aggregates of their customers."""
    base = C.clean_amounts(tx).withColumn("event_time", event_time("TransactionStartTime"))
    return base.select("*", *C.time_parts("event_time")), stored(C.customer_aggregates(base), "customer-aggregates")


def feature_frame(tx: DataFrame, labels: DataFrame | None = None, how: str = "left") -> DataFrame:
    """Transactions with time parts and whole-table customer aggregates.

    The per-customer aggregates (and, when given, the stored labels) travel
    to the rows in one join with hot customers salted.  ``how="inner"`` keeps
    only rows whose customer has a label.  NaN amounts become null; other
    columns pass through.
    """
    return join_customers(*prepared_rows(tx), labels, how)


def join_customers(rows: DataFrame, aggs: DataFrame, labels: DataFrame | None = None, how: str = "left") -> DataFrame:
    """Bring the customer aggregates, and labels if given, to the rows (see :func:`feature_frame`)."""
    hot = heavy_keys(aggs, "CustomerId", "transaction_count")
    per_customer = aggs
    if labels is not None:
        per_customer = aggs.join(labels.select("CustomerId", "is_high_risk"), "CustomerId", how)
    row_key = [c for c in C.ROW_KEY if c in rows.columns]
    return salted_join(rows, per_customer, "CustomerId", how=how, hot=hot, row_key=row_key)


@dataclass
class NumericStat:
    feature: str
    median: float | None
    null_count: int
    mean: float | None = None
    scale: float | None = None


@dataclass
class CategoricalStat:
    feature: str
    integral: bool
    mode: object
    frequency: int
    null_count: int
    values: list = field(default_factory=list)

    def text(self, v) -> str:
        return str(int(v)) if self.integral else str(v)


def _one_hot(value: Column, values: list) -> Column:
    """1.0 in the place of the row's value, 0.0 in all others.

    The arrays of a small vocabulary are made once and looked up by the value's
    place; those of a large one would take too much room.
    """
    kind = "long" if isinstance(values[0], int) else "string"
    vocabulary = F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")  # one literal, however many values
    if len(values) <= LOOKED_UP_VALUES:
        arrays = [[float(i == place) for i in range(1, len(values) + 1)] for place in range(len(values) + 1)]
        by_place = F.from_json(F.lit(json.dumps(arrays)), "array<array<double>>")
        return F.get(by_place, F.coalesce(F.array_position(vocabulary, value), F.lit(0)).cast("int"))
    return F.transform(vocabulary, lambda v: F.when(v == value, F.lit(1.0)).otherwise(F.lit(0.0)))


@dataclass
class EncoderStats:
    """Everything the encoder learned; JSON-serialisable."""

    numeric: list[NumericStat]
    categorical: list[CategoricalStat]

    @property
    def kept_numeric(self) -> list[NumericStat]:
        return [s for s in self.numeric if s.median is not None]

    def names(self) -> list[str]:
        out = [f"num__{s.feature}" for s in self.kept_numeric]
        for s in self.categorical:
            out += [f"cat__{s.feature}_{s.text(v)}" for v in s.values]
        return out

    def numeric_expressions(self) -> list[Column]:
        """Filled and standardised numeric features."""
        out = []
        for s in self.kept_numeric:
            x = nan_to_null(F.col(s.feature).cast("double"))
            filled = F.coalesce(x, F.lit(float(s.median)))
            out.append((filled - F.lit(float(s.mean))) / F.lit(float(s.scale)))
        return out

    def expressions(self) -> list[Column]:
        """One double column expression per encoded feature, in name order."""
        out = self.numeric_expressions()
        for s in self.categorical:
            filled = F.coalesce(F.col(s.feature), F.lit(s.mode)) if s.mode is not None else F.col(s.feature)
            for v in s.values:
                out.append(F.when(filled == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
        return out

    def named_expressions(self) -> dict[str, Column]:
        return dict(zip(self.names(), self.expressions()))

    def features_array(self) -> Column:
        """All encoded features of a row, in name order."""
        blocks = [F.array(*self.numeric_expressions()).cast("array<double>")]
        for s in self.categorical:
            if s.values:
                blocks.append(_one_hot(F.coalesce(F.col(s.feature), F.lit(s.mode)), s.values))
        return F.concat(*blocks)

    def to_json(self) -> str:
        return json.dumps(
            {"numeric": [asdict(s) for s in self.numeric], "categorical": [asdict(s) for s in self.categorical]}
        )

    @staticmethod
    def from_json(text: str) -> "EncoderStats":
        d = json.loads(text)
        return EncoderStats(
            [NumericStat(**s) for s in d["numeric"]], [CategoricalStat(**s) for s in d["categorical"]]
        )


def fit_numeric(frame: DataFrame, features: Sequence[str]) -> list[NumericStat]:
    """Exact medians, then mean and population std (1 if 0) after filling.

    The filled column is the non-null values plus ``null_count`` copies of
    the median, so its mean and variance follow from the non-null values'
    count, mean and variance by the parallel-variance formula: no second
    pass over the rows.
    """
    stats = column_stats(frame, features, (0.5,))
    return [_filled(c, stats[c], stats[c]["rows"]) for c in features]


def _filled(feature: str, s: dict, total: int) -> NumericStat:
    """Statistics of a feature over ``total`` rows once the missing ones hold the median."""
    n1, med = s["n"], s["q"][0.5]
    ns = NumericStat(feature, None if med is None else float(med), int(total - n1))
    if med is not None:
        n0 = total - n1
        delta = float(med) - float(s["mean"])
        m2 = float(s["var_pop"]) * n1 + delta * delta * n1 * n0 / total
        std = (m2 / total) ** 0.5
        ns.mean, ns.scale = float(s["mean"]) + delta * n0 / total, (std if std != 0 else 1.0)
    return ns


def fit_categorical(frame: DataFrame, features: Sequence[str]) -> list[CategoricalStat]:
    """Mode (ties: smallest in the column's type) and sorted vocabulary.

    Values are counted per (feature, value) with partial aggregation; the
    vocabularies come back to the driver, as the names of the encoded
    features must.
    """
    integral = {c: isinstance(frame.schema[c].dataType, IntegralType) for c in features}
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                (F.lit(None).cast("string") if integral[c] else F.col(c).cast("string")).alias("s"),
                (F.col(c).cast("long") if integral[c] else F.lit(None).cast("long")).alias("n"),
                F.col(c).isNull().alias("missing"),
            )
            for c in features
        ]
    )
    counts = (
        frame.select(F.inline(pairs))
        .groupBy("feature", "s", "n", "missing")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    rows = counts.collect()
    out = []
    for c in features:
        mine = [r for r in rows if r["feature"] == c]
        nulls = sum(r["cnt"] for r in mine if r["missing"])
        present = [(r["n"] if integral[c] else r["s"], r["cnt"]) for r in mine if not r["missing"]]
        present.sort(key=lambda p: p[0])
        mode, freq = None, 0
        for v, n in present:
            if n > freq:
                mode, freq = v, n
        out.append(CategoricalStat(c, integral[c], mode, freq, nulls, [v for v, _ in present]))
    return out


def fit_encoder(frame: DataFrame) -> EncoderStats:
    """Fit every statistic over the rows of :func:`feature_frame`."""
    cols = NUMERIC_FEATURES + CATEGORICAL_FEATURES
    slim = frame.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return EncoderStats(fit_numeric(slim, NUMERIC_FEATURES), fit_categorical(slim, CATEGORICAL_FEATURES))
    finally:
        slim.unpersist()


def fit_transactions(rows: DataFrame, aggs: DataFrame) -> EncoderStats:
    """The statistics of :func:`fit_encoder` from :func:`prepared_rows`, without joining them.

    A customer's features are the same in each of its transactions, so their
    statistics come from the customers, weighted by their transactions.
    """
    slim = rows.select(*ROW_FEATURES, *CATEGORICAL_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        numeric = {s.feature: s for s in fit_numeric(slim, ROW_FEATURES)}
        categorical = fit_categorical(slim, CATEGORICAL_FEATURES)
        total = slim.count()
    finally:
        slim.unpersist()
    # The transactions are counted under another name, as their number is a feature too.
    customers = weighted_stats(aggs.withColumn("rows", F.col("transaction_count")), CUSTOMER_FEATURES, "rows")
    numeric |= {c: _filled(c, s, total) for c, s in customers.items()}
    return EncoderStats([numeric[c] for c in NUMERIC_FEATURES], categorical)


class _EncoderParams(Params):
    statsJson = Param(
        Params._dummy(), "statsJson", "fitted encoder statistics as JSON", TypeConverters.toString
    )
    outputCol = Param(Params._dummy(), "outputCol", "name of the features column", TypeConverters.toString)


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted statistics; adds an ``array<double>`` features column."""

    def __init__(self, statsJson: str = "", outputCol: str = "features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(statsJson=statsJson, outputCol=outputCol)

    @property
    def stats(self) -> EncoderStats:
        return EncoderStats.from_json(self.getOrDefault(self.statsJson))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOrDefault(self.outputCol), self.stats.features_array())


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits median/scale/mode/vocabulary statistics over enriched rows."""

    def __init__(self, outputCol: str = "features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        stats = fit_encoder(dataset)
        return FeatureEncoderModel(statsJson=stats.to_json(), outputCol=self.getOrDefault(self.outputCol))

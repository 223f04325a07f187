"""What was known of a customer before each transaction arrived.

Running totals over a customer's deliveries in arrival order.  A window needs
all rows of its partition in one task, so a customer with very many deliveries
is cut into ranges of time, and each range starts from the totals of those
before it.

The last 30 days need no window frame of their own: besides the event of its
arrival, each delivery has one 30 days later that takes it away again.  Both kinds
are summed by the same pass, over everything strictly earlier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import nan_to_null, ntz_literal
from txrisk.operators.skew import heavy_keys, salted_join
from txrisk.session import stored

RANGE_ROWS = 1_000_000
RECENT_DAYS = 30
_DAY = 86_400_000_000
_SUMS = ["n", "amounts", "total", "shifted", "squares", "fraud", "recent", "recent_amounts", "recent_total"]
HISTORY = {
    "past_count": "bigint",
    "past_total": "double",
    "past_avg": "double",
    "past_std": "double",
    "past_fraud": "bigint",
    "count_30d": "bigint",
    "total_30d": "double",
    "seconds_since_last": "bigint",
}


def _micros(column: str) -> Column:
    """Microseconds since 1970 of a wall-clock time, in any session time zone."""
    age = F.col(column) - ntz_literal(dt.datetime(1970, 1, 1))
    return (age.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")


def _events(rows: DataFrame) -> DataFrame:
    """Each delivery's arrival and, 30 days later, its end as a recent one."""
    present = F.when(F.col("amount").isNotNull(), 1).otherwise(0).cast("long")
    amount, shifted = F.coalesce("amount", F.lit(0.0)), F.coalesce(F.col("amount") - F.col("usual"), F.lit(0.0))
    one, none, zero = F.lit(1).cast("long"), F.lit(0).cast("long"), F.lit(0.0)
    added = [one, present, amount, shifted, shifted * shifted, F.col("fraud"), one, present, amount]
    taken = [none, none, zero, zero, zero, none, -one, -present, -amount]
    kinds = F.array(
        *[
            F.struct(F.lit(arrives).alias("arrives"), time.alias("time"), *[v.alias(s) for v, s in zip(values, _SUMS)])
            for arrives, time, values in ((True, F.col("at"), added), (False, F.col("at") + RECENT_DAYS * _DAY, taken))
        ]
    )
    events = rows.select("CustomerId", "TransactionId", "ingested_at", "span", F.inline(kinds))
    return events.withColumn("range", F.coalesce(F.floor(F.col("time") / F.col("span")), F.lit(0)).cast("long"))


def history_before_arrival(tx: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row per delivery with its customer's history from before ``ingested_at``.

    Rows equal in TransactionId and ingested_at are one delivery.  Deliveries
    that arrive at the same time don't see each other.  Without a customer all
    of the history is null.  About ``range_rows`` deliveries of a customer share
    a task.
    """
    deliveries = tx.select(
        "TransactionId",
        "ingested_at",
        "CustomerId",
        nan_to_null("Amount").alias("amount"),
        (F.col("FraudResult") == 1).cast("long").alias("fraud"),
    ).dropDuplicates(["TransactionId", "ingested_at"])
    deliveries = stored(deliveries.withColumn("at", _micros("ingested_at")), "deliveries")
    known = deliveries.where("CustomerId is not null")
    # Squares are summed of each amount's distance to the customer's first one, which keeps small spreads exact.
    customers = stored(
        known.groupBy("CustomerId").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min_by("amount", F.when(F.col("amount").isNotNull(), F.struct("at", "TransactionId"))).alias("usual"),
            F.when(
                F.count(F.lit(1)) > range_rows,
                F.greatest(F.lit(1), F.ceil((F.max("at") - F.min("at")) * F.lit(float(range_rows)) / F.count(F.lit(1)))),
            ).cast("long").alias("span"),
        ),
        "customer-ranges",
    )
    hot = heavy_keys(customers, "CustomerId", "deliveries")
    rows = salted_join(known, customers.drop("deliveries"), "CustomerId", how="inner", hot=hot)
    events = _events(rows)

    # Totals of all earlier ranges enter a range as an event before its first.
    sums = [F.sum(s).alias(s) for s in _SUMS]
    seen = F.max(F.when(F.col("arrives"), F.col("time")))
    ranges = events.where("span is not null").groupBy("CustomerId", "range").agg(*sums, seen.alias("seen"))
    earlier = Window.partitionBy("CustomerId").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(
        "CustomerId",
        "range",
        F.lit(False).alias("arrives"),
        F.lit(-(1 << 62)).cast("long").alias("time"),
        F.max("seen").over(earlier).alias("seen"),
        *[F.sum(s).over(earlier).alias(s) for s in _SUMS],
    ).where("n is not null")

    before = Window.partitionBy("CustomerId", "range").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    totals = events.withColumn("seen", F.when(F.col("arrives"), F.col("time"))).unionByName(carried, allowMissingColumns=True)
    totals = totals.select(
        "TransactionId",
        "ingested_at",
        "CustomerId",
        "arrives",
        "time",
        F.max("seen").over(before).alias("seen"),
        *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(s) for s in _SUMS],
    ).where("arrives")
    n, amounts = F.col("n"), F.col("amounts")
    spread = F.greatest(F.col("squares") - F.col("shifted") * F.col("shifted") / amounts, F.lit(0.0))
    history = {
        "past_count": n,
        "past_total": F.col("total"),
        "past_avg": F.when(amounts > 0, F.col("total") / amounts),
        "past_std": F.when(amounts > 1, F.sqrt(spread / (amounts - 1))).otherwise(0.0),
        "past_fraud": F.col("fraud"),
        "count_30d": F.col("recent"),
        "total_30d": F.when(F.col("recent_amounts") > 0, F.col("recent_total")).otherwise(0.0),
        "seconds_since_last": F.floor((F.col("time") - F.col("seen")) / 1_000_000),
    }
    keys = ["TransactionId", "ingested_at", "CustomerId"]
    found = totals.select(*keys, *[history[c].cast(t).alias(c) for c, t in HISTORY.items()])
    unknown = deliveries.where("CustomerId is null").select(*keys, *[F.lit(None).cast(t).alias(c) for c, t in HISTORY.items()])
    return found.unionByName(unknown)

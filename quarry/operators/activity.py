"""What an account did before each of its events: counts, sums and gaps over time.

An account can hold a large share of all events, so no window spans a whole
account.  Events are grouped by account and day; each day also gets the events
of the day before, which hold all that lies up to 24 hours back.  Older events
enter as totals of earlier days, one small row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR
EXACT = "decimal(28,8)"  # amounts are added exactly, so order doesn't matter


def recent_activity(events: DataFrame, account: str, time: str, amount: str) -> DataFrame:
    """Append an account's activity before each event, by event time.

    Adds txns_1h, txns_24h, amount_24h, seconds_since_previous and
    amount_ratio (to the mean of all earlier amounts).  Events at the same
    instant don't count for each other.  The last two are null for an account's
    first event.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{time}`)")
    rows = events.withColumns({
        "__t": micros, "__day": F.unix_date(F.col(time).cast("date")), "__amount": F.col(amount).try_cast(EXACT),
    })
    days = rows.groupBy(account, "__day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("__amount").alias("total"), F.max("__t").alias("last")
    )
    earlier_days = Window.partitionBy(account).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = days.select(
        account,
        "__day",
        F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("__n0"),
        F.coalesce(F.sum("total").over(earlier_days), F.lit(0)).alias("__total0"),
        F.max("last").over(earlier_days).alias("__last0"),
    )

    copies = F.array(F.struct(F.lit(0).alias("later"), F.lit(1).alias("own")), F.struct(F.lit(1).alias("later"), F.lit(0).alias("own")))
    placed = rows.select("*", F.inline(copies)).withColumn("__day", F.col("__day") + F.col("later"))
    by_time = Window.partitionBy(account, "__day").orderBy("__t")

    def until(gap: int, value: Column) -> Column:
        """Sum of ``value`` over events at least ``gap`` microseconds earlier."""
        return F.coalesce(F.sum(value).over(by_time.rangeBetween(Window.unboundedPreceding, -gap)), F.lit(0))

    one, money = F.lit(1).cast("long"), F.col("__amount")
    measured = placed.select(
        *events.columns, "__day", "__t", "own",
        (until(1, one) - until(HOUR + 1, one)).alias("txns_1h"),
        (until(1, one) - until(DAY + 1, one)).alias("txns_24h"),
        (until(1, money) - until(DAY + 1, money)).cast("double").alias("amount_24h"),
        until(1, F.col("own").cast("long")).alias("__n1"),
        until(1, F.when(F.col("own") == 1, money)).alias("__total1"),
        F.max("__t").over(by_time.rangeBetween(Window.unboundedPreceding, -1)).alias("__last1"),
    ).where("own = 1")
    joined = measured.join(before_day, [account, "__day"])
    mean = F.try_divide((F.col("__total0") + F.col("__total1")).cast("double"), (F.col("__n0") + F.col("__n1")).cast("double"))
    return joined.select(
        *events.columns,
        "txns_1h",
        "txns_24h",
        "amount_24h",
        ((F.col("__t") - F.greatest("__last0", "__last1")) / 1e6).alias("seconds_since_previous"),
        F.try_divide(F.col(amount), mean).alias("amount_ratio"),
    )

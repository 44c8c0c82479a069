"""Bursts of card payments, kept up to date while transactions arrive.

A session is a longest run of an account's payments in which each comes at
most ``GAP_MINUTES`` after the one before.  Sessions are intervals that merge, so a
batch needs only the sessions near its own payments, never the payments
behind them.  They are kept as a log of sessions that came (``sign`` 1) and
went (-1), laid out by month; a session lies in each month that it touches.

Only a transaction's earliest delivery counts.  If one arrives after a later
one and says something else, the sessions that held the other are divided
into their payments again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans import fraud
from quarry.session import checkpointed, path_signature, state_path
from quarry.sources.tables import stream_table, table_path
from quarry.streaming.scoring import id_part, parts_of, read_output, run_to_completion, with_known

GAP_MINUTES = 30
ROWS_PER_TASK = 500_000  # sessions that one task puts in order
VALUES = "account_id bigint, event_time timestamp_ntz, amount decimal(28,8)"
DELIVERIES = f"txn_id bigint, ingest_time timestamp_ntz, {VALUES}"
PAYMENTS = f"txn_id bigint, {VALUES}, sign int"
SESSION = ["account_id", "session_start", "session_end", "n", "amount"]
SESSIONS = "account_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n bigint, amount decimal(38,8), sign int"


def later(time: Column, minutes: int = GAP_MINUTES) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), time)


def month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def standing(log: DataFrame, columns: list[str]) -> DataFrame:
    """What came and didn't go."""
    return log.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign > 0").drop("sign")


def half_hours(payments: DataFrame) -> DataFrame:
    """The payments of an account within the same ``GAP_MINUTES`` of the clock as one session.

    None of them is further than that from the next, so they belong together.
    However many payments an account has, few rows of it are left to be put in order.
    """
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', event_time)")
    return (
        payments.groupBy("account_id", F.floor(micros / (GAP_MINUTES * 60_000_000)).alias("slot"))
        .agg(
            F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(38,8)").alias("amount"),
        )
        .select(*SESSION)
    )


def joined_up(sessions: DataFrame) -> DataFrame:
    """``sessions`` with those that lie at most ``GAP_MINUTES`` apart merged.

    Rows have ``kept``, true for sessions that were there before.  The result
    is a log: merged sessions, and the kept ones that they replace.
    """
    rows = checkpointed(sessions)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))
    sessions = rows.repartition(tasks, "account_id")
    in_order = Window.partitionBy("account_id").orderBy("session_start", "session_end")
    so_far = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(so_far.isNull() | (F.col("session_start") > later(so_far)), 1).otherwise(0)
    numbered = sessions.withColumn("__starts", starts).withColumn("__run", F.sum("__starts").over(in_order))
    run = Window.partitionBy("account_id", "__run")
    changed = numbered.withColumn("__changed", ~F.min("kept").over(run) | (F.count(F.lit(1)).over(run) > 1)).where("__changed")
    merged = changed.groupBy("account_id", "__run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n").alias("n"), F.sum("amount").cast("decimal(38,8)").alias("amount"),
    )
    return merged.select(*SESSION, F.lit(1).alias("sign")).union(changed.where("kept").select(*SESSION, F.lit(-1).alias("sign")))


def payment_sessions(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions of all transactions that have arrived: first and last payment, their number and amount."""
    root = state_path(spark, "streams", "payment_sessions", path_signature(table_path(base, "transactions")))
    values = ["account_id", "event_time", "amount"]

    def earlier_deliveries(batch: DataFrame, batch_id: int) -> DataFrame:
        valid = F.col("failed_rule").isNull()
        new = fraud.check(fraud.first_delivery(batch)).select(
            "txn_id", "ingest_time", *[F.when(valid, F.col(c)).alias(c) for c in values[:2]],
            F.when(valid, F.col("amount").try_cast("decimal(28,8)")).alias("amount"),
        )
        return with_known(new, read_output(spark, root, "deliveries", DELIVERIES, batch_id, parts_of(batch, id_part())))

    def per_batch(changed: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        deliveries = changed.select("txn_id", "ingest_time", *values, id_part().alias("part"))
        now, before = F.struct(*values), F.struct(*[F.col(f"known.{c}").alias(c) for c in values])
        moved = changed.where(F.col("known").isNull() | ~now.eqNullSafe(before))
        moves = F.array(F.struct(*values, F.lit(1).alias("sign")), F.struct(*[F.col(f"known.{c}").alias(c) for c in values], F.lit(-1).alias("sign")))
        payments = moved.select("txn_id", F.inline(moves)).where("event_time IS NOT NULL")

        near = [r[0] for r in payments.select(F.explode(F.array(*[month(later(F.col("event_time"), m)) for m in (-GAP_MINUTES, GAP_MINUTES)]))).distinct().collect()]
        sessions = standing(read_output(spark, root, "sessions", SESSIONS, batch_id, near), SESSION)
        gone = payments.where("sign < 0")
        came = half_hours(payments.where("sign > 0")).withColumn("kept", F.lit(False))
        log = None
        if not gone.isEmpty():
            broken = sessions.join(
                gone.select("account_id", "event_time"),
                (sessions["account_id"] == gone["account_id"]) & gone["event_time"].between(sessions["session_start"], sessions["session_end"]),
                "left_semi",
            ).persist()
            spanned = F.explode(F.sequence(month(F.col("session_start")), month(F.col("session_end"))))
            held = read_output(spark, root, "payments", PAYMENTS, batch_id, parts_of(broken, spanned)).alias("p").join(
                broken.alias("b"), F.expr("p.account_id = b.account_id AND p.event_time BETWEEN b.session_start AND b.session_end"), "left_semi"
            )
            left = standing(held.unionByName(gone), ["txn_id", *values])
            came = came.union(half_hours(left).withColumn("kept", F.lit(False)))
            log = broken.select(*SESSION, F.lit(-1).alias("sign"))
            sessions = sessions.exceptAll(broken)
        new = joined_up(sessions.withColumn("kept", F.lit(True)).union(came))
        log = new if log is None else new.union(log)
        months = F.explode(F.sequence(month(F.col("session_start")), month(F.col("session_end"))))
        return {
            "deliveries": deliveries,
            "payments": payments.withColumn("part", month(F.col("event_time"))),
            "sessions": log.withColumn("part", months),
        }

    run_to_completion(stream_table(spark, base, "transactions", max_files_per_trigger), root, per_batch, earlier_deliveries)
    sessions = read_output(spark, root, "sessions", f"{SESSIONS}, part bigint").where(F.col("part") == month(F.col("session_start")))
    return standing(sessions, SESSION).withColumn("amount", F.col("amount").cast("double"))


PAYMENT_SESSIONS_SQL = fraud.INGEST_SQL.replace(
    "SELECT * FROM clean",
    """, marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTES, true)::INT AS starts
  FROM clean WINDOW w AS (PARTITION BY account_id ORDER BY event_time)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY event_time) AS run FROM marked)
SELECT account_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n, sum(amount) AS amount
FROM runs GROUP BY account_id, run""",
)

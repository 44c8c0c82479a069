"""Stream scoring: read arriving files, score with saved state, append results.

Each job reads its raw table as a file stream with the declared schema,
drops repeated keys where the table has any, and
writes every micro-batch into its own ``batch_id=N`` folder.  A batch that
is replayed after a failure overwrites its own folder, and the checkpoint
records which files and batches are done, so a stop and restart neither
loses nor repeats rows.  Models are loaded from the shared folder (fitted
there by the batch jobs when absent) and never refitted by a stream.

On its first start a stream pins the fitted state it scores with into its
own folder; a restart loads that copy, so new input (which may lead the
batch jobs to refit) never changes the model of a running stream.

The de-duplication state holds every key seen; it lives in the RocksDB
state store (on disk) unless the session configured another store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel

from quarry.operators import isolation_forest as iforest
from quarry.operators import sentiment
from quarry.plans import churn, employees, fraud, reviews
from quarry.session import load_json, path_signature, save_json, state_path
from quarry.sources.tables import stream_table, table_path


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep de-duplication state in RocksDB (on disk) unless the session chose a store itself.

    The set of seen keys grows with the stream; RocksDB holds it on local
    disk with incremental checkpoints instead of in executor memory.
    """
    if not spark.sparkContext.getConf().contains(STATE_STORE_KEY) and spark.conf.get(STATE_STORE_KEY, "").endswith(
        "HDFSBackedStateStoreProvider"
    ):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def run_to_completion(
    stream: DataFrame,
    root: str,
    per_batch: Callable[[DataFrame, int], dict[str, DataFrame]],
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
) -> None:
    """Process everything available now, writing each output of each batch idempotently.

    ``prepare`` gets the batch and its number first; its result is computed
    once, for all outputs.  Outputs with a column ``part`` are laid out by it,
    so that later batches can read the parts that they need.
    """
    use_disk_state_store(stream.sparkSession)

    def each(batch: DataFrame, batch_id: int) -> None:
        ready = prepare(batch, batch_id).persist() if prepare else batch
        for name, out in per_batch(ready, batch_id).items():
            layout = ["part"] if "part" in out.columns else []
            out.write.mode("overwrite").partitionBy(*layout).parquet(f"{root}/{name}/batch_id={batch_id}")
        if prepare:
            ready.unpersist()

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_output(
    spark: SparkSession, root: str, name: str, schema: str, before: int | None = None, parts: list[int] | None = None
) -> DataFrame:
    """The appended output table; empty before the first batch.

    ``before`` takes only batches before that number, ``parts`` only files of
    those parts.
    """
    st, layout = map(T._parse_datatype_string, (schema, "batch_id bigint, part bigint"))
    try:
        rows = spark.read.schema(T.StructType([*st, *(f for f in layout if f.name not in st.names)])).parquet(f"{root}/{name}")
    except AnalysisException:
        return spark.createDataFrame([], st)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    if parts is not None:
        rows = rows.where(F.col("part").isin(parts))
    return rows.select(*st.fieldNames())


#: Transactions are numbered about as they arrive, so a batch and its re-deliveries fall in few ranges of ids.
IDS_PER_PART = 1 << 18


def id_part() -> Column:
    return F.floor(F.col("txn_id") / IDS_PER_PART)


def parts_of(batch: DataFrame, part: Column) -> list[int]:
    """The parts that a batch touches."""
    return [r[0] for r in batch.select(part).distinct().collect()]


def _root(spark: SparkSession, job: str, base: str, table: str) -> str:
    return state_path(spark, "streams", job, path_signature(table_path(base, table)))


def _pinned_mllib(spark: SparkSession, root: str, fit, model_class):
    """(state, model) pinned in the stream folder; fitted by ``fit`` on the first start only."""
    state = load_json(spark, f"{root}/pinned/state")
    if state is not None:
        return state, model_class.load(f"{root}/pinned/model")
    state, model = fit()
    model.write().overwrite().save(f"{root}/pinned/model")
    save_json(spark, f"{root}/pinned/state", state)
    return state, model


def pinned_churn_model(spark: SparkSession, base: str):
    root = _root(spark, "churn_scoring", base, "subscribers")
    return _pinned_mllib(spark, root, lambda: churn.trained(spark, base), LogisticRegressionModel)


def pinned_employee_model(spark: SparkSession, base: str):
    root = _root(spark, "employee_scoring", base, "employees")
    return _pinned_mllib(spark, root, lambda: employees.trained(spark, base), RandomForestClassificationModel)


def pinned_forest(spark: SparkSession, base: str):
    root = _root(spark, "fraud_scoring", base, "transactions")
    state = load_json(spark, f"{root}/pinned/state")
    if state is None:
        state, _ = fraud.fitted_forest(spark, base)
        save_json(spark, f"{root}/pinned/state", state)
    return state, iforest.IsolationForestModel.from_dict(state["forest"])


def pinned_lexicon(spark: SparkSession, base: str) -> DataFrame:
    root = _root(spark, "review_sentiment", base, "reviews")
    path = f"{root}/pinned/lexicon"
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        reviews.lexicon(spark, base).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


CHURN_SCHEMA = "customer_id bigint, churn_probability double, predicted_churn int"


def churn_stream(spark: SparkSession, base: str) -> DataFrame:
    """Score subscriber records as they arrive with the saved churn model."""
    state, model = pinned_churn_model(spark, base)
    root = _root(spark, "churn_scoring", base, "subscribers")

    def per_batch(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        s = churn.score(batch, state, model, ["customer_id"])
        return {"scored": s.select("customer_id", F.col("probability_1").alias("churn_probability"), F.col("predicted").alias("predicted_churn"))}

    run_to_completion(stream_table(spark, base, "subscribers"), root, per_batch)
    return read_output(spark, root, "scored", CHURN_SCHEMA)


EMPLOYEE_SCHEMA = "employee_id bigint, churn_probability double, predicted_churn int"


def employee_stream(spark: SparkSession, base: str) -> DataFrame:
    """Score employee records as they arrive with the saved attrition forest."""
    state, model = pinned_employee_model(spark, base)
    root = _root(spark, "employee_scoring", base, "employees")

    def per_batch(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        s = employees.score(batch, state, model, ["employee_id"])
        return {"scored": s.select("employee_id", F.col("probability_1").alias("churn_probability"), F.col("predicted").alias("predicted_churn"))}

    run_to_completion(stream_table(spark, base, "employees"), root, per_batch)
    return read_output(spark, root, "scored", EMPLOYEE_SCHEMA)


FRAUD_SCHEMA = "txn_id bigint, account_id bigint, event_time timestamp_ntz, amount double, anomaly_score double, is_anomaly int"
QUARANTINE_SCHEMA = (
    "txn_id bigint, account_id bigint, event_time timestamp_ntz, ingest_time timestamp_ntz, amount double, v1 double, "
    "v2 double, v3 double, is_fraud int, location_type string, failed_rule string"
)


def fraud_stream(spark: SparkSession, base: str) -> DataFrame:
    """Validate and score arriving transactions with the saved isolation forest.

    Of several deliveries in a batch the earliest counts, as in the batch
    ingestion; re-deliveries of a txn_id from an earlier batch add nothing; late
    transactions are scored like any other; invalid ones go to a quarantine
    table with the rule they failed.
    """
    state, model = pinned_forest(spark, base)
    root = _root(spark, "fraud_scoring", base, "transactions")

    def new_transactions(batch: DataFrame, batch_id: int) -> DataFrame:
        touched = parts_of(batch, id_part())
        done = [read_output(spark, root, name, "txn_id bigint", batch_id, touched) for name in ("scored", "quarantine")]
        first = fraud.first_delivery(batch)
        return fraud.check(first.join(done[0].union(done[1]), "txn_id", "left_anti"))

    def per_batch(checked: DataFrame, _: int) -> dict[str, DataFrame]:
        valid = checked.where(F.col("failed_rule").isNull()).select(*fraud.COLUMNS)
        bad = checked.where(F.col("failed_rule").isNotNull()).select(
            *[c for c in fraud.COLUMNS if c != "location_type"], F.col("raw_location_type").alias("location_type"), "failed_rule"
        )
        scored = fraud.score_rows(valid, state, model, ["txn_id", "account_id", "event_time", "amount"])
        return {"scored": scored.withColumn("part", id_part()), "quarantine": bad.withColumn("part", id_part())}

    run_to_completion(stream_table(spark, base, "transactions"), root, per_batch, new_transactions)
    return read_output(spark, root, "scored", FRAUD_SCHEMA)


def fraud_stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    root = _root(spark, "fraud_scoring", base, "transactions")
    return read_output(spark, root, "quarantine", QUARANTINE_SCHEMA)


DELIVERY_SCHEMA = "txn_id bigint, ingest_time timestamp_ntz, hour timestamp_ntz, location_type string, amount decimal(28,8)"
CHANGE_SCHEMA = "hour timestamp_ntz, location_type string, n bigint, amount decimal(38,8)"


def with_known(new: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The rows of ``new`` that came before what is known of their ``txn_id``, with that as ``known``."""
    fields = [c for c in new.columns if c != "txn_id"]
    seen = deliveries.join(new.select("txn_id"), "txn_id", "left_semi")
    known = seen.groupBy("txn_id").agg(F.min_by(F.struct(*fields), "ingest_time").alias("known"))
    joined = new.join(known, "txn_id", "left")
    return joined.where(F.col("known").isNull() | (F.col("ingest_time") < F.col("known.ingest_time")))


def hourly_totals_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments and amounts per hour and location type, kept up to date as transactions arrive.

    Only a transaction's earliest delivery counts.  If it arrives after a later
    one, the batch takes the later one out of its hour and puts the earlier one
    in.  Each batch appends such changes; the totals are their sums.  Invalid
    deliveries have no hour.
    """
    root = _root(spark, "hourly_totals", base, "transactions")
    fields = ["ingest_time", "hour", "location_type", "amount"]

    def earlier_deliveries(batch: DataFrame, batch_id: int) -> DataFrame:
        valid = F.col("failed_rule").isNull()
        new = fraud.check(fraud.first_delivery(batch)).select(
            "txn_id",
            "ingest_time",
            F.when(valid, F.expr("timestampadd(HOUR, hour(event_time), CAST(CAST(event_time AS DATE) AS TIMESTAMP_NTZ))")).alias("hour"),
            F.when(valid, F.col("location_type")).alias("location_type"),
            F.when(valid, F.col("amount").try_cast("decimal(28,8)")).alias("amount"),
        )
        return with_known(new, read_output(spark, root, "deliveries", DELIVERY_SCHEMA, batch_id, parts_of(batch, id_part())))

    def per_batch(changed: DataFrame, _: int) -> dict[str, DataFrame]:
        moves = F.array(
            F.struct("hour", "location_type", F.lit(1).cast("long").alias("n"), "amount"),
            F.struct(
                F.col("known.hour").alias("hour"), F.col("known.location_type").alias("location_type"),
                F.lit(-1).cast("long").alias("n"), (-F.col("known.amount")).alias("amount"),
            ),
        )
        changes = changed.select(F.inline(moves)).where(F.col("hour").isNotNull())
        return {
            "changes": changes.groupBy("hour", "location_type").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")),
            "deliveries": changed.select("txn_id", *fields, id_part().alias("part")),
        }

    run_to_completion(stream_table(spark, base, "transactions", max_files_per_trigger), root, per_batch, earlier_deliveries)
    changes = read_output(spark, root, "changes", CHANGE_SCHEMA)
    totals = changes.groupBy("hour", "location_type").agg(F.sum("n").alias("n"), F.sum("amount").cast("double").alias("amount"))
    return totals.where(F.col("n") > 0)


REVIEW_SCHEMA = "review_id bigint, product_id bigint, cleaned_text string, compound double, label string"


def review_stream(spark: SparkSession, base: str) -> DataFrame:
    """Score reviews as they arrive; the lexicon is read once as a table."""
    lex = pinned_lexicon(spark, base)
    root = _root(spark, "review_sentiment", base, "reviews")

    def per_batch(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        return {"scored": sentiment.score_reviews(batch, "review_id", "review_text", lex, ["review_id", "product_id"])}

    run_to_completion(stream_table(spark, base, "reviews").dropDuplicates(["review_id"]), root, per_batch)
    return read_output(spark, root, "scored", REVIEW_SCHEMA)

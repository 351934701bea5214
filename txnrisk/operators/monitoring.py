"""Watching cards, models and the scoring stream over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import parse_txn_time, utc_date
from txnrisk.operators.features import with_time_and_place
from txnrisk.operators.ranks import running_counts
from txnrisk.operators.reports import rate_aggs, with_rate

DRIFT_FEATURES = ["amt", "lat", "long", "city_pop", "merch_lat", "merch_long", "hour", "day_of_week", "age", "distance"]


def _with_recent_totals(seconds: DataFrame, length: int, suffix: str) -> DataFrame:
    """Add ``count_<suffix>`` and ``amount_<suffix>`` over the last ``length`` seconds of each card.

    ``seconds`` has one row per card and second. Time is cut into slots of
    ``length`` seconds, so a window is the end of one slot and the start of the next.
    Both are running sums: no task holds more than two slots of a card, and no
    window is summed again for each of its rows.
    """
    slot = F.floor(F.col("second") / length)
    row = F.struct(*seconds.columns)
    nothing = F.lit(None).cast(seconds.select(row.alias("row")).schema["row"].dataType)
    asking = F.struct(slot.alias("slot"), (F.col("second") - length).alias("at"), row.alias("row"),
                      F.lit(0).cast("bigint").alias("n_before"), F.lit(0.0).alias("amount_before"))
    earlier = F.struct((slot + 1).alias("slot"), F.col("second").alias("at"), nothing.alias("row"),
                       F.col("n").alias("n_before"), F.col("amount").alias("amount_before"))
    both = seconds.select("cc_num", F.inline(F.array(asking, earlier)))
    card_slot = Window.partitionBy("cc_num", "slot")
    # Seconds after the window's start come first; at the start itself the asking row comes before the earlier one.
    end_of_last = card_slot.orderBy(F.desc("at"), F.col("row").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    start_of_this = card_slot.orderBy("row.second").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda before, own: F.sum(before).over(end_of_last) + F.sum(own).over(start_of_this)
    return (
        both.withColumns({f"count_{suffix}": total("n_before", "row.n"),
                          f"amount_{suffix}": total("amount_before", "row.amount")})
        .where("row is not null").select("row.*", f"count_{suffix}", f"amount_{suffix}")
    )


def card_velocity(transactions: DataFrame) -> DataFrame:
    """Per transaction, the number and amount of its card's transactions in the last 1 and 24 hours.

    The transaction itself and others of the same second count. Rows without a
    card or a readable time are left out; a missing amount counts as 0. Transactions
    are added up per card and second first, so a day of the busiest card is at most
    86,400 rows.
    """
    timed = transactions.withColumn("event_time", parse_txn_time("trans_date_trans_time")).where(
        "event_time is not null and cc_num is not null"
    ).select("transaction_id", "cc_num", "event_time", F.unix_seconds("event_time").alias("second"), "amt")
    amount = F.coalesce(F.nanvl("amt", F.lit(0.0)), F.lit(0.0))
    seconds = timed.groupBy("cc_num", "second").agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("amount"))
    totals = _with_recent_totals(_with_recent_totals(seconds, 3600, "1h"), 86400, "24h")
    return timed.join(totals, ["cc_num", "second"]).select(
        "transaction_id", "cc_num", "event_time", "count_1h", "amount_1h", "count_24h", "amount_24h")


def model_drift(current: DataFrame, holdout: DataFrame) -> DataFrame:
    """Per day and model, the percentage of predictions flagged against that on held-out rows."""
    days = current.withColumn("day", utc_date(parse_txn_time("trans_date_trans_time"))).where("day is not null")
    rates = with_rate(days.groupBy("day", "model").agg(*rate_aggs()))
    expected = with_rate(holdout.groupBy("model").agg(*rate_aggs())).select(
        "model", F.col("fraud_rate").alias("holdout_rate"))
    return rates.join(expected, "model", "left").select(
        "day", "model", "total_count", "fraud_count", "fraud_rate", "holdout_rate",
        (F.col("fraud_rate") - F.col("holdout_rate")).alias("drift"))


def _feature_values(transactions: DataFrame, side: str) -> DataFrame:
    """(feature, value, n_train, n_live): how often each value of each model input occurs."""
    items = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in DRIFT_FEATURES]
    values = with_time_and_place(transactions).select(F.inline(F.array(*items)))
    n = F.count(F.lit(1))
    none = F.lit(0).cast("bigint")
    return values.where("value is not null and not isnan(value)").groupBy("feature", "value").agg(
        (n if side == "train" else none).alias("n_train"), (n if side == "live" else none).alias("n_live"))


def input_drift(train: DataFrame, live: DataFrame) -> DataFrame:
    """Means of each model input in training and live rows, and their Kolmogorov-Smirnov distance.

    Null and NaN values are left out. The distance is exact: both running shares
    are compared at every value that occurs.
    """
    counts = _feature_values(train, "train").unionByName(_feature_values(live, "live")).groupBy(
        "feature", "value").agg(F.sum("n_train").alias("n_train"), F.sum("n_live").alias("n_live"))
    running = running_counts(counts, ["feature"], "value", ["n_train", "n_live"])
    sizes = running.groupBy("feature").agg(F.sum("n_train").alias("all_train"), F.sum("n_live").alias("all_live"))
    apart = F.abs(F.try_divide("cum_train", "all_train") - F.try_divide("cum_live", "all_live"))
    mean = lambda n: F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(n))
    found = (
        running.withColumnsRenamed({"cum_n_train": "cum_train", "cum_n_live": "cum_live"})
        .join(sizes, "feature").groupBy("feature")
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_live").alias("n_live"),
             mean("n_train").alias("mean_train"), mean("n_live").alias("mean_live"), F.max(apart).alias("ks"))
    )
    features = train.sparkSession.createDataFrame([(c,) for c in DRIFT_FEATURES], "feature string")
    return features.join(found, "feature", "left").fillna(0, ["n_train", "n_live"])


def _f1(hits: Column, flagged: Column, frauds: Column) -> Column:
    return 2 * hits / (flagged + frauds)


def best_thresholds(holdout: DataFrame) -> DataFrame:
    """Per model, the fraud probability from which flagging gives the best F1 of the fraud class.

    Every probability that occurs is tried; of equal F1 the highest wins. Rows
    without a probability are left out, and so are models without fraud rows.
    """
    fraud, flagged = F.col("is_fraud") == 1, F.col("prediction") == 1
    counts = (
        holdout.withColumn("score", F.get("probability", F.lit(1))).where("score is not null and not isnan(score)")
        .groupBy("model", "score").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(fraud).alias("frauds"),
            F.count_if(flagged).alias("flagged_now"), F.count_if(flagged & fraud).alias("hits_now"))
        .withColumn("below", -F.col("score"))
    )
    # In ascending order of the negated score, running counts are those of all rows at or above the score.
    running = running_counts(counts, ["model"], "below", ["n", "frauds"])
    totals = running.groupBy("model").agg(
        F.sum("frauds").alias("all_frauds"), F.sum("flagged_now").alias("all_flagged_now"),
        F.sum("hits_now").alias("all_hits_now")).where("all_frauds > 0")
    hits, chosen, frauds = F.col("cum_frauds"), F.col("cum_n"), F.col("all_frauds")
    candidate = F.struct(_f1(hits, chosen, frauds).alias("f1"), F.col("score").alias("threshold"),
                         (hits / chosen).alias("precision"), (hits / frauds).alias("recall"))
    now = _f1(F.col("all_hits_now"), F.col("all_flagged_now"), frauds)
    return running.join(totals, "model").groupBy("model").agg(
        F.max(candidate).alias("best"), F.first(now).alias("default_f1")
    ).select("model", "best.threshold", "best.precision", "best.recall", "best.f1", "default_f1")


def alert_latency(first_writes: DataFrame, ingested: DataFrame) -> DataFrame:
    """Per micro-batch, its alerts and the seconds from a message's ingest to its alert.

    ``first_writes`` has one row per alert (transaction_id, batch_id, written_at),
    ``ingested`` one per transaction (transaction_id, ingest_time).
    """
    micros = F.unix_micros("written_at") - F.unix_micros("ingest_time")
    return first_writes.join(ingested, "transaction_id", "left").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_if(F.col("ingest_time").isNull()).alias("n_unmatched"),
        (F.avg(micros) / 1e6).alias("avg_delay_s"), (F.max(micros) / 1e6).alias("max_delay_s"))


def live_figures(current: DataFrame) -> DataFrame:
    """Counts, fraud rate and mean amount in total and per model, category and hour (view, item)."""
    time = F.col("trans_date_trans_time")
    hour = F.when(parse_txn_time(time).isNotNull(), F.concat(F.substring(time, 1, 13), F.lit(":00:00")))
    views = {"total": F.lit("all"), "model": F.col("model"), "category": F.col("category"), "hour": hour}
    items = F.array(*[F.struct(F.lit(view).alias("view"), item.alias("item")) for view, item in views.items()])
    rows = current.select("prediction", "amt", F.inline(items)).where("item is not null")
    # A row that counts nothing keeps the total of an empty store.
    empty = current.sparkSession.createDataFrame([("total", "all")], "view string, item string")
    counted = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     [rows.withColumn("counted", F.lit(True)), empty])
    return with_rate(counted.groupBy("view", "item").agg(
        F.count("counted").alias("total_count"), F.count_if(F.col("prediction") == 1).alias("fraud_count"),
        F.coalesce(F.avg("amt"), F.lit(0.0)).alias("avg_amount"),
    )).select("view", "item", "total_count", "fraud_count", "fraud_rate", "avg_amount")


def alert_accuracy(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per day and model, how many alerts were right and how much fraud was caught.

    ``transactions`` has one row per transaction_id with its day and is_fraud (0 or 1);
    ``alerts`` may repeat a (transaction_id, model). Every model that ever raised an
    alert has a row for every day. A share of nothing is null.
    """
    raised = alerts.select("transaction_id", "model").distinct()
    days = transactions.groupBy("day").agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("is_fraud").alias("n_fraud"))
    caught = transactions.join(raised, "transaction_id").groupBy("day", "model").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.sum("is_fraud").alias("n_caught"))
    models = raised.agg(F.collect_set("model").alias("models"))  # a handful
    every = days.withColumn("model", F.explode(models.scalar()))
    share = lambda of: F.try_divide("n_caught", of)
    return every.join(caught, ["day", "model"], "left").fillna(0, ["n_alerts", "n_caught"]).select(
        "day", "model", "n_transactions", F.col("n_fraud").cast("bigint").alias("n_fraud"), "n_alerts", "n_caught",
        share("n_alerts").alias("precision"), share("n_fraud").alias("recall"))

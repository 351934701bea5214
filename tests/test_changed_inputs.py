"""Results follow changed inputs, and text survives every format (all rows here are made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.features import TransactionFeatures, TransactionFeaturesModel
from txnrisk.operators.ranks import exact_quantiles, rank_auc
from txnrisk.plans import reporting
from txnrisk.sources.export import export_csv, read_csv_export
from txnrisk.sources.messages import encode_json, reject_reason
from txnrisk.sources.store import read_log, write_batch


def test_ranks_are_exact_on_many_distinct_values(spark):
    df = spark.range(300_000).select(F.rand(3).alias("x"), (F.rand(5) < 0.3).cast("int").alias("y")).checkpoint()
    rows = df.toPandas()
    positive = rows["x"].rank()[rows["y"] == 1]
    n, k = len(rows), len(positive)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        auc = rank_auc(df, "x", "y").first().auc
        quantile = exact_quantiles(df.select(F.lit("x").alias("g"), "x"), "g", "x", [0.5]).first().q0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert auc == pytest.approx((positive.sum() - k * (k + 1) / 2) / (k * (n - k)), abs=1e-12)
    assert quantile == pytest.approx(rows["x"].quantile(0.5), abs=1e-12)


def test_model_features_work_with_many_groups(spark, sf0001, scratch_dir):
    one = spark.read.parquet(f"{sf0001}/txn_train.parquet").where("amt > 0").limit(1)
    many = one.drop("category", "amt").crossJoin(
        spark.range(20_000).select(F.concat(F.lit("group "), "id").alias("category"), (F.col("id") + 1.0).alias("amt")))
    model = TransactionFeatures().fit(many)
    model.write().overwrite().save(scratch_dir + "/features")
    again = TransactionFeaturesModel.load(scratch_dir + "/features")
    assert again.transform(many).where("amt_vs_category_avg = 1").count() == 20_000


def test_an_empty_batch_clears_its_old_rows(spark, scratch_dir):
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    for batch in (rows, rows.where("x > 5")):
        write_batch(batch, scratch_dir + "/log", 0)
        write_batch(rows, scratch_dir + "/log", 1)
        left = [r.batch_id for r in read_log(spark, scratch_dir + "/log").collect()]
    assert left == [1, 1]


def test_alerts_follow_the_store(spark, sf0001, scratch_dir):
    log = spark.read.parquet(f"{sf0001}/prediction_log.parquet").withColumn("prediction", F.lit(1))
    path = f"{scratch_dir}/prediction_log.parquet"
    log.write.parquet(path)
    first = reporting.alert_generation(spark, scratch_dir)
    expected = log.select("transaction_id", "model").distinct().count()
    assert first.count() == expected
    log.withColumn("prediction", F.lit(0)).write.mode("overwrite").parquet(path)
    assert reporting.alert_generation(spark, scratch_dir).count() == 0
    assert first.count() == expected


@pytest.mark.parametrize("text, reason", [
    ('{"trans_num":"a"}', None), ('{"trans_num":"a","amt":NaN}', None),
    ('{"trans_num":"a"} junk', "malformed"), ('{"trans_num":"a"}{"trans_num":"b"}', "malformed"),
    ('{"trans_num":"a"},{"trans_num":"b"}', "malformed"), ("{'trans_num':'a'}", "malformed"),
    ('["a"]', "malformed"), ('{"trans_num":"a"', "malformed"), ("", "empty"), (None, "empty"),
    ("{}", "no_key"), ('{"trans_num":" "}', "no_key"), ('{"trans_num":7}', "no_key"),
])
def test_a_message_is_one_json_object_with_a_key(spark, text, reason):
    assert spark.createDataFrame([(text,)], "value string").select(reject_reason("value")).first()[0] == reason


def test_nan_is_encoded_as_a_number(spark):
    row = spark.createDataFrame([(float("nan"), '"amt":"NaN"')], "amt double, merchant string")
    assert row.select(encode_json(row, ["amt", "merchant"])).first()[0] == '{"amt":NaN,"merchant":"\\"amt\\":\\"NaN\\""}'


def test_csv_reports_keep_text_unchanged(spark, scratch_dir):
    values = ["a\nb", 'say "x", then', "", None, "  blank ", "back\\slash", "é"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, text string")
    back = read_csv_export(spark, export_csv(df, scratch_dir), df.schema)
    assert [r.text for r in back.orderBy("i").collect()] == values

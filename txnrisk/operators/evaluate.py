"""Classification metrics from one aggregation of confusion counts.

Accuracy, class-weighted F1 and fraud-class precision, recall and F1 all
follow from the four confusion counts, so every model is evaluated in a
single pass. Exact ROC area uses the distributed rank statistic in
``txnrisk.operators.ranks``; the binned form uses Spark's evaluator.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ranks import rank_auc, running_counts


def confusion_counts(scored: DataFrame, label: str = "is_fraud", prediction: str = "prediction",
                     by: str | None = "model") -> DataFrame:
    """``tp, fp, tn, fn`` per ``by`` group (or overall when ``by`` is None)."""
    y, p = F.col(label), F.col(prediction)
    aggs = [
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    ]
    return scored.groupBy(by).agg(*aggs) if by else scored.agg(*aggs)


def _div0(a: Column, b: Column) -> Column:
    """a / b, and 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def _f1(prec: Column, rec: Column) -> Column:
    return F.when((prec + rec) == 0, F.lit(0.0)).otherwise(F.lit(2.0) * prec * rec / (prec + rec))


def metric_columns(tp="tp", fp="fp", tn="tn", fn="fn") -> dict[str, Column]:
    tp, fp, tn, fn = (F.col(c) for c in (tp, fp, tn, fn))
    n = tp + fp + tn + fn
    prec1, rec1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    prec0, rec0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1_1, f1_0 = _f1(prec1, rec1), _f1(prec0, rec0)
    weighted = F.when(n == 0, F.lit(None).cast("double")).otherwise(
        (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n
    )
    return {
        "n": n,
        "n_correct": tp + tn,
        "accuracy": F.when(n == 0, F.lit(None).cast("double")).otherwise((tp + tn) / n),
        "weighted_f1": weighted,
        "precision": prec1,
        "recall": rec1,
        "f1": f1_1,
    }


def with_metrics(counts: DataFrame) -> DataFrame:
    return counts.withColumns(metric_columns())


def exact_auc(scored: DataFrame, score: str, label: str = "is_fraud") -> DataFrame:
    """Exact ROC area (ties count one half) with the class counts."""
    return rank_auc(scored, score, label)


def binned_auc(scored: DataFrame, score: str, label: str = "is_fraud", num_bins: int = 1000) -> DataFrame:
    """ROC area from Spark's evaluator on a curve down-sampled to ``num_bins`` points.

    Returns one row ``auc_est, n_pos, n_neg``; ``auc_est`` is null when a
    class is empty. The class counts come from one aggregate.
    """
    spark = scored.sparkSession
    data = scored.select(F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    counts = data.agg(
        F.count_if(F.col("_label") == 1).alias("n_pos"), F.count_if(F.col("_label") == 0).alias("n_neg")
    ).first()
    n_pos, n_neg = int(counts["n_pos"]), int(counts["n_neg"])
    auc = None
    if n_pos > 0 and n_neg > 0:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=num_bins
        )
        auc = float(evaluator.evaluate(data))
    return spark.createDataFrame([(auc, n_pos, n_neg)], "auc_est double, n_pos bigint, n_neg bigint")


def auc_gaps(scored: DataFrame, score: str, label: str = "is_fraud", by: str = "model", z: float = 1.96) -> DataFrame:
    """Per pair of models, the difference of their exact ROC areas and whether chance explains it.

    A row's share is the part of the other class that it is ranked correctly against,
    ties counting half. The area is the mean share, and its variance follows from how
    the shares of each class spread. Rows without a score are left out, and so are
    models with fewer than two rows of a class. ``better`` is null if the interval
    around the difference holds 0.
    """
    fraud = F.col(label) == 1
    counts = scored.where(F.col(score).isNotNull() & ~F.isnan(score)).groupBy(by, F.col(score).alias("_s")).agg(
        F.count_if(fraud).alias("pos"), F.count_if(~F.coalesce(fraud, F.lit(False))).alias("neg"))
    below = running_counts(counts, [by], "_s", ["pos", "neg"])
    sizes = below.groupBy(by).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")).where("n_pos > 1 and n_neg > 1")
    win = (F.col("cum_neg") - F.col("neg") / 2) / F.col("n_neg")
    loss = (F.col("n_pos") - F.col("cum_pos") + F.col("pos") / 2) / F.col("n_pos")
    shares = below.join(sizes, by).withColumns({"win": win, "loss": loss})
    means = shares.groupBy(by).agg((F.sum(F.col("win") * F.col("pos")) / F.first("n_pos")).alias("auc"))
    # A loss share of another row is ranked wrongly, so its mean is the same area.
    spread = lambda share, n, total: (
        F.sum(F.pow(F.col(share) - F.col("auc"), 2) * F.col(n)) / (F.first(total) - 1) / F.first(total))
    areas = shares.join(means, by).groupBy(by).agg(
        F.first("auc").alias("auc"), (spread("win", "pos", "n_pos") + spread("loss", "neg", "n_neg")).alias("v"))
    side = lambda s: areas.select(F.col(by).alias(f"{by}_{s}"), F.col("auc").alias(f"auc_{s}"), F.col("v").alias(f"v_{s}"))
    margin = z * F.sqrt(F.col("v_a") + F.col("v_b"))
    return side("a").join(side("b"), F.col(f"{by}_a") < F.col(f"{by}_b")).withColumn(  # one row per model
        "difference", F.col("auc_a") - F.col("auc_b")).select(
        f"{by}_a", f"{by}_b", "auc_a", "auc_b", "difference", (F.col("difference") - margin).alias("low"),
        (F.col("difference") + margin).alias("high"),
        F.when(F.col("difference") > margin, F.col(f"{by}_a")).when(-F.col("difference") > margin, F.col(f"{by}_b")).alias("better"))

"""Independent SQL statements (DuckDB dialect) for the split, weighting, feature and
evaluation jobs, used to test them. Rule models are restated as CASE
expressions."""

_BUCKET = "(('0x' || substr(md5(trans_num), 1, 8))::UBIGINT % 100)"
_SPLIT = f"CASE WHEN {_BUCKET} < 80 THEN 'train' ELSE 'test' END"

TRAIN_TEST_SPLIT_SQL = f"SELECT row_index, trans_num, {_SPLIT} AS split FROM txn_train"

CLASS_WEIGHTS_SQL = f"""
WITH t AS (SELECT is_fraud FROM txn_train WHERE is_fraud IS NOT NULL AND {_BUCKET} < 80),
c AS (SELECT is_fraud, count(*) AS n FROM t GROUP BY 1)
SELECT is_fraud, n, (SELECT count(*) FROM t)::DOUBLE / (2 * n) AS class_weight FROM c
"""

AMOUNT_VS_CATEGORY_AVG_SQL = """
WITH m AS (SELECT category, avg(CASE WHEN NOT isnan(amt) THEN amt END) AS mean FROM txn_train GROUP BY 1)
SELECT t.row_index, t.category AS group_value, t.amt,
       CASE WHEN t.amt IS NULL THEN NULL WHEN isnan(t.amt) THEN 'NaN'::DOUBLE
            WHEN m.mean IS NULL OR m.mean = 0 THEN NULL ELSE t.amt / m.mean END AS ratio
FROM txn_train t LEFT JOIN m ON t.category IS NOT DISTINCT FROM m.category
"""

FEATURE_TABLE_SQL = """
WITH m AS (SELECT category, avg(CASE WHEN NOT isnan(amt) THEN amt END) AS mean FROM txn_train
           WHERE category IS NOT NULL GROUP BY 1),
p AS (SELECT t.*, try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS ts,
             try_strptime(dob, '%Y-%m-%d')::DATE AS d, m.mean
      FROM txn_train t LEFT JOIN m ON t.category = m.category)
SELECT row_index, trans_num, amt, lat, long, city_pop, unix_time, merch_lat, merch_long,
       epoch(ts)::BIGINT AS trans_date, hour(ts)::INTEGER AS hour, dayofweek(ts)::INTEGER + 1 AS day_of_week,
       month(ts)::INTEGER AS month, (year(ts) - year(d))::INTEGER AS age,
       CASE WHEN lat + long + merch_lat + merch_long IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
           + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2)))) END
         AS distance,
       CASE WHEN amt IS NULL THEN NULL WHEN mean IS NULL OR mean = 0 THEN 1.0 ELSE amt / mean END
         AS amt_vs_category_avg,
       is_fraud
FROM p
"""

_RULES = {
    "RULE_A": "amt > 700 AND NOT isnan(amt) AND (unix_time % 86400 >= 79200 OR unix_time % 86400 < 14400)",
    "RULE_B": "amt > 1200 AND NOT isnan(amt)",
}

_SCORED = " UNION ALL ".join(
    f"SELECT '{m}' AS model, is_fraud, CASE WHEN coalesce({cond}, false) THEN 1 ELSE 0 END AS prediction "
    f"FROM txn_test WHERE is_fraud IS NOT NULL"
    for m, cond in _RULES.items()
)

CONFUSION_COUNTS_SQL = f"""
WITH s AS ({_SCORED})
SELECT model, count(*) FILTER (WHERE prediction = 1 AND is_fraud = 1) AS tp,
       count(*) FILTER (WHERE prediction = 1 AND is_fraud = 0) AS fp,
       count(*) FILTER (WHERE prediction = 0 AND is_fraud = 0) AS tn,
       count(*) FILTER (WHERE prediction = 0 AND is_fraud = 1) AS fn
FROM s GROUP BY 1
"""

_METRICS = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
r AS (SELECT *, tp + fp + tn + fn AS n,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS r1,
             CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
                CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0 FROM r)"""

EVAL_ACCURACY_SQL = f"""{_METRICS}
SELECT model, n, tp + tn AS n_correct, CASE WHEN n = 0 THEN NULL ELSE (tp + tn)::DOUBLE / n END AS accuracy
FROM f WHERE model = 'RULE_A'
"""

EVAL_WEIGHTED_F1_SQL = f"""{_METRICS}
SELECT model, CASE WHEN n = 0 THEN NULL ELSE (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n END AS weighted_f1
FROM f WHERE model = 'RULE_A'
"""

FRAUD_CLASS_METRICS_SQL = f"""{_METRICS}
SELECT model, p1 AS precision, r1 AS recall, f1_1 AS f1 FROM f
"""

EVAL_AUC_SQL = """
WITH s AS (SELECT amt AS score, is_fraud FROM txn_test
           WHERE is_fraud IS NOT NULL AND amt IS NOT NULL AND NOT isnan(amt)),
c AS (SELECT score, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg
      FROM s GROUP BY 1),
k AS (SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM c),
t AS (SELECT sum(pos * (cum_neg - neg + 0.5 * neg)) AS u, sum(pos) AS n_pos, sum(neg) AS n_neg FROM k)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc,
       coalesce(n_pos, 0)::BIGINT AS n_pos, coalesce(n_neg, 0)::BIGINT AS n_neg
FROM t
"""

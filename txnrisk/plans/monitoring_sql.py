"""Independent SQL statements (DuckDB dialect) for the monitoring jobs, used to test them."""

from txnrisk.plans.reporting_sql import CURRENT_STORE_CTE

_ONCE_CTE = """
once AS (SELECT *, try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS event_time
         FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY write_id DESC) AS rn
               FROM prediction_log) WHERE rn = 1)"""

CARD_VELOCITY_SQL = f"""
WITH {_ONCE_CTE},
t AS (SELECT transaction_id, cc_num, event_time, CASE WHEN isnan(amt) THEN 0 ELSE amt END AS amt
      FROM once WHERE event_time IS NOT NULL AND cc_num IS NOT NULL)
SELECT transaction_id, cc_num, event_time, count(*) OVER h AS count_1h, sum(amt) OVER h AS amount_1h,
       count(*) OVER d AS count_24h, sum(amt) OVER d AS amount_24h
FROM t
WINDOW h AS (PARTITION BY cc_num ORDER BY event_time RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW),
       d AS (PARTITION BY cc_num ORDER BY event_time RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW)
"""

MODEL_DRIFT_SQL = f"""
WITH {CURRENT_STORE_CTE},
d AS (SELECT event_time::DATE AS day, model, count(*) AS total_count,
             count(*) FILTER (WHERE prediction = 1) AS fraud_count
      FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2),
h AS (SELECT model, 100.0::DOUBLE * count(*) FILTER (WHERE prediction = 1) / count(*) AS holdout_rate
      FROM holdout_predictions GROUP BY 1)
SELECT day, d.model, total_count, fraud_count, 100.0::DOUBLE * fraud_count / total_count AS fraud_rate,
       holdout_rate, 100.0::DOUBLE * fraud_count / total_count - holdout_rate AS drift
FROM d LEFT JOIN h ON d.model = h.model
"""


def _inputs(source: str) -> str:
    return f"""
SELECT unnest(['amt', 'lat', 'long', 'city_pop', 'merch_lat', 'merch_long', 'hour', 'day_of_week', 'age', 'distance'])
         AS feature,
       unnest([amt, lat, long, city_pop, merch_lat, merch_long, hour(ts), dayofweek(ts) + 1,
               year(ts) - year(try_strptime(dob, '%Y-%m-%d')),
               CASE WHEN lat + long + merch_lat + merch_long IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(1.0,
                 pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
                 + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2)))) END
              ]::DOUBLE[]) AS v
FROM (SELECT *, try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS ts FROM {source})"""


INPUT_DRIFT_SQL = f"""
WITH {_ONCE_CTE},
v AS (SELECT *, 1 AS train, 0 AS live FROM ({_inputs('txn_train')})
      UNION ALL SELECT *, 0, 1 FROM ({_inputs('once')})),
kept AS (SELECT * FROM v WHERE v IS NOT NULL AND NOT isnan(v)),
c AS (SELECT *, sum(train) OVER (PARTITION BY feature ORDER BY v) / sum(train) OVER (PARTITION BY feature) AS share_train,
             sum(live) OVER (PARTITION BY feature ORDER BY v) / sum(live) OVER (PARTITION BY feature) AS share_live
      FROM kept)
SELECT feature, sum(train)::BIGINT AS n_train, sum(live)::BIGINT AS n_live, avg(v) FILTER (WHERE train = 1) AS mean_train,
       avg(v) FILTER (WHERE live = 1) AS mean_live, max(abs(share_train - share_live)) AS ks
FROM c GROUP BY 1
"""

ALERT_THRESHOLD_TUNING_SQL = """
WITH s AS (SELECT *, probability[2] AS score FROM holdout_predictions
           WHERE probability[2] IS NOT NULL AND NOT isnan(probability[2])),
a AS (SELECT model, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
             2.0::DOUBLE * count(*) FILTER (WHERE is_fraud = 1 AND prediction = 1)
               / (count(*) FILTER (WHERE prediction = 1) + count(*) FILTER (WHERE is_fraud = 1)) AS default_f1
      FROM s GROUP BY 1),
c AS (SELECT DISTINCT model, score, count(*) OVER w AS flagged, count(*) FILTER (WHERE is_fraud = 1) OVER w AS hits
      FROM s WINDOW w AS (PARTITION BY model ORDER BY score DESC)),
r AS (SELECT *, 2.0::DOUBLE * hits / (flagged + frauds) AS f1 FROM c JOIN a USING (model) WHERE frauds > 0)
SELECT model, score AS threshold, hits::DOUBLE / flagged AS precision, hits::DOUBLE / frauds AS recall, f1, default_f1
FROM r QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, score DESC) = 1
"""

STREAM_ALERT_LATENCY_SQL = """
WITH f AS (SELECT * FROM alert_log QUALIFY row_number() OVER (PARTITION BY transaction_id, model ORDER BY write_id) = 1),
m AS (SELECT json_extract_string(v, '$.trans_num') AS transaction_id, min("timestamp") AS ingest_time
      FROM (SELECT "timestamp", replace(decode(value), 'NaN', 'null') AS v FROM txn_messages)
      WHERE json_valid(v) AND CASE WHEN json_valid(v) THEN json_type(v, '$.trans_num') = 'VARCHAR' END GROUP BY 1),
j AS (SELECT batch_id, ingest_time, epoch_us(written_at) - epoch_us(ingest_time) AS micros
      FROM f LEFT JOIN m USING (transaction_id))
SELECT batch_id, count(*) AS n_alerts, count(*) FILTER (WHERE ingest_time IS NULL) AS n_unmatched,
       avg(micros) / 1e6 AS avg_delay_s, max(micros) / 1e6 AS max_delay_s
FROM j GROUP BY 1
"""

MODEL_AUC_GAP_SQL = """
WITH s AS (SELECT holdout_id, model, is_fraud = 1 AS fraud, probability[2] AS score FROM holdout_predictions
           WHERE probability[2] IS NOT NULL AND NOT isnan(probability[2])),
shares AS (SELECT a.model, a.fraud, a.holdout_id,
                  avg(CASE WHEN a.score = b.score THEN 0.5 WHEN (a.score > b.score) = a.fraud THEN 1.0 ELSE 0.0 END) AS share
           FROM s a JOIN s b ON a.model = b.model AND a.fraud <> b.fraud GROUP BY ALL),
m AS (SELECT model, avg(share) FILTER (WHERE fraud) AS auc,
             var_samp(share) FILTER (WHERE fraud) / count(*) FILTER (WHERE fraud)
             + var_samp(share) FILTER (WHERE NOT fraud) / count(*) FILTER (WHERE NOT fraud) AS v
      FROM shares GROUP BY 1 HAVING count(*) FILTER (WHERE fraud) > 1 AND count(*) FILTER (WHERE NOT fraud) > 1)
SELECT a.model AS model_a, b.model AS model_b, a.auc AS auc_a, b.auc AS auc_b, a.auc - b.auc AS difference,
       a.auc - b.auc - 1.96 * sqrt(a.v + b.v) AS low, a.auc - b.auc + 1.96 * sqrt(a.v + b.v) AS high,
       CASE WHEN abs(a.auc - b.auc) > 1.96 * sqrt(a.v + b.v) THEN CASE WHEN a.auc > b.auc THEN a.model ELSE b.model END END AS better
FROM m a JOIN m b ON a.model < b.model
"""

CARD_HISTORY_FEATURES_SQL = """
WITH once AS (SELECT *, CASE WHEN NOT isnan(amt) THEN amt END AS amount
              FROM txn_train QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY row_index) = 1),
p AS (SELECT *, count(*) OVER past AS n_before, avg(amount) OVER past AS usual,
             max({'t': unix_time, 'i': row_index, 'lat': merch_lat, 'long': merch_long}) OVER past AS l
      FROM once
      WINDOW past AS (PARTITION BY cc_num ORDER BY unix_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
d AS (SELECT *, 2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) AS km
      FROM (SELECT *, pow(sin(radians(merch_lat - l.lat) / 2), 2)
                      + cos(radians(l.lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - l.long) / 2), 2) AS h
            FROM p))
SELECT row_index, n_before, (unix_time - l.t) / 3600.0::DOUBLE AS hours_since_last,
       amount / nullif(usual, 0) AS amt_vs_card_avg, CASE WHEN NOT isnan(km) THEN km END AS km_from_last
FROM d
"""

"""Independent SQL statements (DuckDB dialect) for the reporting jobs, used to test them.

Each statement reads the raw ``prediction_log`` table and restates one view
independently of the Spark code: latest write per key, then the view.
"""

CURRENT_STORE_CTE = """
cur AS (
  SELECT transaction_id, model, trans_date_trans_time, cc_num, merchant, category, amt, "first", "last",
         gender, street, city, state, zip, lat, long, city_pop, job, dob, unix_time, merch_lat, merch_long,
         prediction
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, model ORDER BY write_id DESC) AS rn
        FROM prediction_log)
  WHERE rn = 1
),
timed AS (
  SELECT *, try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS event_time FROM cur
)"""

STORE_COLS = (
    "transaction_id, model, trans_date_trans_time, cc_num, merchant, category, amt, \"first\", \"last\", "
    "gender, street, city, state, zip, lat, long, city_pop, job, dob, unix_time, merch_lat, merch_long, prediction"
)


def _rate(f: str = "fraud_count", t: str = "total_count") -> str:
    return f"coalesce(100.0::DOUBLE * {f} / nullif({t}, 0), 0.0::DOUBLE)"


PREDICTIONS_CURRENT_SQL = f"WITH {CURRENT_STORE_CTE} SELECT {STORE_COLS} FROM cur"

KPI_SUMMARY_SQL = f"""
WITH {CURRENT_STORE_CTE},
a AS (SELECT count(*) AS total_count, count(*) FILTER (WHERE prediction = 1) AS fraud_count,
             avg(amt) AS avg_amount FROM cur)
SELECT total_count, fraud_count, {_rate()} AS fraud_rate, coalesce(avg_amount, 0.0) AS avg_amount FROM a
"""

WINDOW_CTE = """
win AS (
  SELECT * FROM timed
  WHERE event_time IS NOT NULL
    AND event_time BETWEEN (SELECT min(event_time) FROM timed)
                       AND (SELECT min(event_time) FROM timed) + INTERVAL {hours} HOUR
)"""

HOURLY_SERIES_SQL = f"""
WITH {CURRENT_STORE_CTE}, {WINDOW_CTE.format(hours=24)}
SELECT date_trunc('hour', event_time) AS hour, count(*) AS total_count,
       count(*) FILTER (WHERE prediction = 1) AS fraud_count
FROM win GROUP BY 1
"""

HOURLY_FRAUD_RATE_SQL = f"""
WITH {CURRENT_STORE_CTE}, {WINDOW_CTE.format(hours=24)},
h AS (SELECT date_trunc('hour', event_time) AS hour, count(*) AS total_count,
             count(*) FILTER (WHERE prediction = 1) AS fraud_count FROM win GROUP BY 1)
SELECT hour, total_count, fraud_count, {_rate()} AS fraud_rate FROM h
"""

FRAUD_RATE_BY_CATEGORY_SQL = f"""
WITH {CURRENT_STORE_CTE},
g AS (SELECT category AS value, count(*) AS total_count, count(*) FILTER (WHERE prediction = 1) AS fraud_count
      FROM cur WHERE category IS NOT NULL GROUP BY 1)
SELECT value, total_count, fraud_count, {_rate()} AS fraud_rate FROM g
"""

FRAUD_RATE_BY_AMOUNT_BAND_SQL = f"""
WITH {CURRENT_STORE_CTE},
bands(band_order, amount_category) AS (
  VALUES (1, 'Less than $100'), (2, '$100-$500'), (3, '$500-$1000'), (4, 'Over $1000')),
b AS (SELECT CASE WHEN isnan(amt) THEN NULL WHEN amt > 0 AND amt <= 100 THEN 1 WHEN amt > 100 AND amt <= 500 THEN 2
                  WHEN amt > 500 AND amt <= 1000 THEN 3 WHEN amt > 1000 THEN 4 END AS band_order, prediction FROM cur),
g AS (SELECT band_order, count(*) AS total_count, count(*) FILTER (WHERE prediction = 1) AS fraud_count
      FROM b WHERE band_order IS NOT NULL GROUP BY 1)
SELECT bands.band_order::INTEGER AS band_order, amount_category, coalesce(total_count, 0)::BIGINT AS total_count,
       coalesce(fraud_count, 0)::BIGINT AS fraud_count, {_rate()} AS fraud_rate
FROM bands LEFT JOIN g USING (band_order)
"""

ANCHORED_TIME_WINDOW_SQL = f"""
WITH {CURRENT_STORE_CTE}, {WINDOW_CTE.format(hours=24)}
SELECT {STORE_COLS}, event_time FROM win
"""

RECENT_TRANSACTIONS_SQL = f"""
WITH {CURRENT_STORE_CTE}
SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, transaction_id, model)::INTEGER AS rank, {STORE_COLS}
FROM timed ORDER BY event_time DESC NULLS LAST, transaction_id, model LIMIT 100
"""

TRANSACTION_SEARCH_SQL = RECENT_TRANSACTIONS_SQL

TRANSACTION_FEED_SQL = f"""
WITH {CURRENT_STORE_CTE}
SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, transaction_id, model)::INTEGER AS rank,
       transaction_id, trans_date_trans_time AS time, cc_num AS credit_card_number, amt AS amount,
       merchant, category, CASE WHEN prediction = 1 THEN 'FRAUD' ELSE 'VALID' END AS status
FROM timed ORDER BY event_time DESC NULLS LAST, transaction_id, model LIMIT 100
"""

STORE_FILTERED_SCAN_SQL = PREDICTIONS_CURRENT_SQL

AMOUNT_BY_STATUS_SQL = f"""
WITH {CURRENT_STORE_CTE}
SELECT CASE WHEN prediction = 1 THEN 'FRAUD' ELSE 'VALID' END AS status, sum(amt) AS amount, count(*) AS n
FROM cur GROUP BY 1
"""

FRAUD_BY_AGE_GROUP_SQL = f"""
WITH {CURRENT_STORE_CTE},
grp(group_order, age_group) AS (
  VALUES (1, 'under 25'), (2, '25-34'), (3, '35-44'), (4, '45-54'), (5, '55-64'), (6, '65+')),
a AS (SELECT year(event_time) - year(try_strptime(dob, '%Y-%m-%d')) AS age, prediction FROM timed),
b AS (SELECT CASE WHEN age < 25 THEN 1 WHEN age < 35 THEN 2 WHEN age < 45 THEN 3 WHEN age < 55 THEN 4
                  WHEN age < 65 THEN 5 WHEN age IS NOT NULL THEN 6 END AS group_order, prediction FROM a),
g AS (SELECT group_order, count(*) AS total_count, count(*) FILTER (WHERE prediction = 1) AS fraud_count
      FROM b WHERE group_order IS NOT NULL GROUP BY 1)
SELECT grp.group_order::INTEGER AS group_order, age_group, coalesce(total_count, 0)::BIGINT AS total_count,
       coalesce(fraud_count, 0)::BIGINT AS fraud_count, {_rate()} AS fraud_rate
FROM grp LEFT JOIN g USING (group_order)
"""

FRAUD_BY_TIME_OF_DAY_SQL = f"""
WITH {CURRENT_STORE_CTE},
slots(slot_order, time_of_day) AS (VALUES (1, 'night'), (2, 'morning'), (3, 'afternoon'), (4, 'evening')),
b AS (SELECT CASE WHEN hour(event_time) <= 5 THEN 1 WHEN hour(event_time) <= 11 THEN 2
                  WHEN hour(event_time) <= 17 THEN 3 WHEN hour(event_time) <= 23 THEN 4 END AS slot_order,
             prediction FROM timed WHERE event_time IS NOT NULL),
g AS (SELECT slot_order, count(*) AS total_count, count(*) FILTER (WHERE prediction = 1) AS fraud_count
      FROM b GROUP BY 1)
SELECT slots.slot_order::INTEGER AS slot_order, time_of_day, coalesce(total_count, 0)::BIGINT AS total_count,
       coalesce(fraud_count, 0)::BIGINT AS fraud_count, {_rate()} AS fraud_rate
FROM slots LEFT JOIN g USING (slot_order)
"""

FRAUD_TREND_SQL = f"""
WITH {CURRENT_STORE_CTE},
g AS (SELECT date_trunc('day', event_time) AS period, count(*) AS total_count,
             count(*) FILTER (WHERE prediction = 1) AS fraud_count
      FROM timed WHERE event_time IS NOT NULL GROUP BY 1)
SELECT period, total_count, fraud_count, {_rate()} AS fraud_rate FROM g
"""

DECOMPOSITION_TREE_SQL = f"""
WITH {CURRENT_STORE_CTE},
d AS (SELECT CASE WHEN prediction = 1 THEN 'FRAUD' ELSE 'VALID' END AS status, city, category,
             (isodow(event_time))::INTEGER AS day_of_week,
             CASE WHEN hour(event_time) <= 5 THEN 'night' WHEN hour(event_time) <= 11 THEN 'morning'
                  WHEN hour(event_time) <= 17 THEN 'afternoon' WHEN hour(event_time) <= 23 THEN 'evening' END
               AS time_of_day,
             amt, prediction FROM timed)
SELECT (5 - (grouping(status) + grouping(city) + grouping(category) + grouping(day_of_week)
             + grouping(time_of_day)))::INTEGER AS level,
       status, city, category, day_of_week, time_of_day, count(*) AS n, sum(amt) AS amount,
       count(*) FILTER (WHERE prediction = 1) AS fraud_count
FROM d GROUP BY ROLLUP (status, city, category, day_of_week, time_of_day)
"""

SLICED_BREAKDOWN_SQL = f"""
WITH {CURRENT_STORE_CTE},
t AS (SELECT 'category' AS dim, category AS value, prediction FROM cur
      UNION ALL SELECT 'gender', gender, prediction FROM cur
      UNION ALL SELECT 'state', state, prediction FROM cur),
g AS (SELECT dim, value, count(*) AS total_count, count(*) FILTER (WHERE prediction = 1) AS fraud_count
      FROM t WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT dim, value, total_count, fraud_count, {_rate()} AS fraud_rate FROM g
"""

ALERTS_CTE = """
alerts AS (
  SELECT concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12))
           AS alert_id,
         transaction_id, model, cc_num, amt, merchant,
         CASE WHEN amt > 1000 THEN 'HIGH_VALUE_FRAUD' ELSE 'SUSPECTED_FRAUD' END AS alert_type,
         0.8::DOUBLE + least(0.2::DOUBLE, amt / 10000.0::DOUBLE) AS risk_score,
         'NEW' AS status, event_time
  FROM (SELECT *, md5(transaction_id || ':' || model) AS h FROM timed WHERE prediction = 1)
)"""

ALERT_GENERATION_SQL = f"WITH {CURRENT_STORE_CTE}, {ALERTS_CTE} SELECT * FROM alerts"

RECENT_ALERTS_SQL = f"""
WITH {CURRENT_STORE_CTE}, {ALERTS_CTE}
SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, alert_id)::INTEGER AS rank, *
FROM alerts ORDER BY event_time DESC NULLS LAST, alert_id LIMIT 10
"""

BATCH_COUNTS_SQL = """
WITH k AS (
  SELECT batch_id, transaction_id, model, min(written_at) AS first_at,
         arg_max(prediction, write_id) AS prediction
  FROM prediction_log GROUP BY 1, 2, 3
)
SELECT batch_id, count(*) AS n_predictions, count(*) FILTER (WHERE prediction = 1) AS n_flagged,
       count(*) FILTER (WHERE prediction = 1) AS n_alerts, min(first_at) AS first_written_at
FROM k GROUP BY 1
"""

FRAUD_REPORT_EXPORT_SQL = f"""
WITH {CURRENT_STORE_CTE}, {WINDOW_CTE.format(hours=24)}
SELECT {STORE_COLS} FROM win
"""

STREAM_HOURLY_SERIES_SQL = f"""
WITH {CURRENT_STORE_CTE}
SELECT date_trunc('hour', event_time) AS hour, count(*) AS total_count,
       count(*) FILTER (WHERE prediction = 1) AS fraud_count
FROM timed WHERE event_time IS NOT NULL GROUP BY 1
"""

PREDICTION_STORE_COMPACTION_SQL = f"""
WITH {CURRENT_STORE_CTE},
w AS (SELECT transaction_id, model, count(*) AS n FROM prediction_log GROUP BY 1, 2)
SELECT event_time::DATE AS event_date, count(*) AS n_rows, count(*) FILTER (WHERE prediction = 1) AS n_flagged,
       sum(n)::BIGINT AS n_writes
FROM timed JOIN w USING (transaction_id, model) GROUP BY 1
"""

"""Independent SQL statements (DuckDB dialect) for the history jobs, used to test them.

The statements read the raw ``txn_train`` and ``txn_test`` tables and restate
each profile or comparison independently of the Spark code.
"""

from txnrisk.functions.schema import HISTORY_COLUMNS, HISTORY_FIELDS

_DOUBLES = [n for n, t in HISTORY_FIELDS if t.typeName() == "double"]
_Q = {c: f'"{c}"' for c in HISTORY_COLUMNS}

PARSED_HISTORY_CTE = """
raw AS (SELECT * FROM txn_train UNION ALL SELECT * FROM txn_test),
hist AS (
  SELECT try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS trans_date_trans_time, cc_num, merchant,
         category, amt, "first", "last", gender, street, city, state, zip, lat, long, city_pop, job,
         try_strptime(dob, '%Y-%m-%d')::DATE AS dob, trans_num, unix_time, merch_lat, merch_long, is_fraud
  FROM raw
),
lab AS (SELECT *, trans_date_trans_time AS event_time FROM hist WHERE is_fraud IS NOT NULL)"""

HISTORY_UNION_SQL = "SELECT " + ", ".join(_Q[c] for c in HISTORY_COLUMNS) + \
    " FROM (SELECT * FROM txn_train UNION ALL SELECT * FROM txn_test)"

HISTORY_CSV_LOAD_SQL = "SELECT " + ", ".join(
    (f"nullif(trim({_Q[c]}, ' ' || chr(9)), '') AS {_Q[c]}" if t.typeName() == "string" else _Q[c])
    for c, t in HISTORY_FIELDS
) + " FROM txn_train"

_TYPES = {
    "trans_date_trans_time": "timestamp", "dob": "date",
    **{n: {"string": "string", "long": "bigint", "integer": "int", "double": "double"}[t.typeName()]
       for n, t in HISTORY_FIELDS if n not in ("trans_date_trans_time", "dob")},
}

PROFILE_SHAPE_SQL = f"""
WITH {PARSED_HISTORY_CTE},
cols(position, "column", type) AS (VALUES {", ".join(f"({i + 1}, '{c}', '{_TYPES[c]}')" for i, c in enumerate(HISTORY_COLUMNS))})
SELECT position::INTEGER AS position, "column", type, (SELECT count(*) FROM hist) AS n_rows, 22 AS n_cols FROM cols
"""

PROFILE_MISSING_SQL = f"""
WITH {PARSED_HISTORY_CTE},
m AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_Q[c]} IS NULL"
    + (f" OR isnan({_Q[c]})" if c in _DOUBLES else "") + ") AS n_missing FROM hist"
    for c in HISTORY_COLUMNS)})
SELECT "column", n_missing FROM m WHERE n_missing > 0
"""

PROFILE_DUPLICATES_SQL = f"""
WITH {PARSED_HISTORY_CTE}
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM hist)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hist)) AS n_duplicates
FROM hist
"""

_DESCRIBE = ["cc_num", "amt", "zip", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long", "is_fraud",
             "trans_date_trans_time", "dob"]


def _as_double(c: str) -> str:
    if c == "trans_date_trans_time":
        return f"epoch({_Q[c]})::DOUBLE"
    if c == "dob":
        return f"epoch({_Q[c]}::TIMESTAMP)::DOUBLE"
    return f"{_Q[c]}::DOUBLE"


_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i} AS pos, {_as_double(c)} AS v FROM hist" for i, c in enumerate(_DESCRIBE)
)

PROFILE_DESCRIBE_SQL = f"""
WITH {PARSED_HISTORY_CTE},
long AS (SELECT * FROM ({_LONG}) WHERE v IS NOT NULL AND NOT isnan(v)),
names AS (SELECT DISTINCT "column", pos FROM ({_LONG})),
s AS (SELECT "column", count(*) AS cnt, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
             quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
             max(v) AS mx
      FROM long GROUP BY 1)
SELECT names."column", coalesce(cnt, 0) AS "count", mean,
       CASE WHEN names."column" IN ('trans_date_trans_time', 'dob') THEN NULL ELSE std END AS std,
       mn AS "min", q25, q50, q75, mx AS "max"
FROM names LEFT JOIN s USING ("column")
"""

PROFILE_DISTINCT_SQL = f"""
WITH {PARSED_HISTORY_CTE}
{" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT "
    + (f"CASE WHEN NOT isnan({_Q[c]}) THEN {_Q[c]} END" if c in _DOUBLES else _Q[c])
    + ") AS n_distinct FROM hist"
    for c in HISTORY_COLUMNS)}
"""

SAMPLE_ROWS_SQL = f"""
WITH o AS (SELECT 0 AS src, * FROM txn_train UNION ALL SELECT 1 AS src, * FROM txn_test)
SELECT row_number() OVER (ORDER BY src, row_index)::INTEGER AS rank,
       try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS trans_date_trans_time, cc_num, merchant,
       category, amt, "first", "last", gender, street, city, state, zip, lat, long, city_pop, job,
       try_strptime(dob, '%Y-%m-%d')::DATE AS dob, trans_num, unix_time, merch_lat, merch_long, is_fraud
FROM o ORDER BY src, row_index LIMIT 5
"""

AMOUNT_PERCENTILE_SQL = """
SELECT 0.99::DOUBLE AS p, quantile_cont(amt, 0.99) AS value
FROM (SELECT amt FROM txn_train UNION ALL SELECT amt FROM txn_test) WHERE amt IS NOT NULL AND NOT isnan(amt)
"""


def _quality(table: str) -> str:
    others = ", ".join(_Q[c] for c in HISTORY_COLUMNS)
    return f"""
SELECT '{table}' AS "table", row_index, 'bad_time' AS issue FROM {table}
  WHERE try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') IS NULL
UNION ALL SELECT '{table}', row_index, 'bad_dob' FROM {table} WHERE try_strptime(dob, '%Y-%m-%d') IS NULL
UNION ALL SELECT '{table}', row_index, 'missing_amount' FROM {table} WHERE amt IS NULL OR isnan(amt)
UNION ALL SELECT '{table}', row_index, 'missing_label' FROM {table} WHERE is_fraud IS NULL
UNION ALL SELECT '{table}', row_index, 'repeated_row' FROM (
  SELECT row_index, row_number() OVER (PARTITION BY {others} ORDER BY row_index) AS rn FROM {table}) WHERE rn > 1
UNION ALL SELECT '{table}', row_index, 'conflicting_id' FROM {table} WHERE trans_num IN (
  SELECT trans_num FROM (SELECT DISTINCT {others} FROM {table}) GROUP BY trans_num HAVING count(*) > 1)"""


HISTORY_QUALITY_CHECK_SQL = _quality("txn_train") + "\nUNION ALL" + _quality("txn_test")

CLASS_BALANCE_SQL = f"""
WITH {PARSED_HISTORY_CTE}
SELECT is_fraud, count(*) AS n, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct FROM lab GROUP BY 1
"""


def _share(dim_expr: str, name: str, scale: str = "100.0", share: str = "pct") -> str:
    return f"""
WITH {PARSED_HISTORY_CTE},
c AS (SELECT is_fraud, {dim_expr} AS {name}, count(*) AS n FROM lab WHERE {dim_expr} IS NOT NULL GROUP BY 1, 2)
SELECT is_fraud, {name}, n, {scale}::DOUBLE * n / sum(n) OVER (PARTITION BY is_fraud) AS {share} FROM c
"""


GENDER_SHARE_BY_CLASS_SQL = _share("gender", "gender")
CATEGORY_SHARE_BY_CLASS_SQL = _share("category", "category", "1.0", "share")
HOUR_SHARE_BY_CLASS_SQL = _share("hour(event_time)::INTEGER", "hour")
WEEKDAY_SHARE_BY_CLASS_SQL = _share("(isodow(event_time) - 1)::INTEGER", "day")
MONTH_SHARE_BY_CLASS_SQL = _share("month(event_time)::INTEGER", "month")

CATEGORY_SHARE_DIFF_SQL = f"""
WITH {PARSED_HISTORY_CTE},
k AS (SELECT * FROM lab WHERE category IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE is_fraud = 0) AS n0, count(*) FILTER (WHERE is_fraud = 1) AS n1 FROM k),
c AS (SELECT category, count(*) FILTER (WHERE is_fraud = 0) AS c0, count(*) FILTER (WHERE is_fraud = 1) AS c1
      FROM k GROUP BY 1)
SELECT category, c0 / n0 AS not_fraud_share, c1 / n1 AS fraud_share, c1 / n1 - c0 / n0 AS diff
FROM c, t WHERE c0 > 0 AND c1 > 0
"""

CATEGORY_RISK_RANKING_SQL = f"""
WITH d AS ({CATEGORY_SHARE_DIFF_SQL})
SELECT row_number() OVER (ORDER BY diff DESC, category)::INTEGER AS rank, category, not_fraud_share, fraud_share, diff
FROM d
"""

AMOUNT_HISTOGRAM_BY_CLASS_SQL = f"""
WITH {PARSED_HISTORY_CTE},
k AS (SELECT is_fraud, amt FROM lab WHERE amt IS NOT NULL AND NOT isnan(amt) AND amt <= 1000),
b0 AS (SELECT min(amt) AS lo0, max(amt) AS hi0 FROM k),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
e AS (SELECT i, lo + (hi - lo) * i::DOUBLE / 25.0 AS edge FROM b, range(0, 26) r(i)),
binned AS (SELECT is_fraud, 1 + (SELECT count(*) FROM e WHERE i BETWEEN 1 AND 24 AND k.amt >= e.edge) AS bin
           FROM k),
cls AS (SELECT DISTINCT is_fraud FROM k),
grid AS (SELECT is_fraud, i AS bin FROM cls, range(1, 26) r(i)),
c AS (SELECT is_fraud, bin, count(*) AS n FROM binned GROUP BY 1, 2),
f AS (SELECT grid.is_fraud, grid.bin, coalesce(n, 0) AS n FROM grid LEFT JOIN c USING (is_fraud, bin))
SELECT f.is_fraud, f.bin::INTEGER AS bin, lo + (hi - lo) * (f.bin - 1)::DOUBLE / 25.0 AS lo,
       lo + (hi - lo) * f.bin::DOUBLE / 25.0 AS hi, n,
       100.0::DOUBLE * n / sum(n) OVER (PARTITION BY f.is_fraud) AS pct
FROM f, b
"""

AGE_DENSITY_BY_CLASS_SQL = f"""
WITH {PARSED_HISTORY_CTE},
a AS (SELECT is_fraud, (year(current_date) - year(dob))::DOUBLE AS age FROM lab WHERE dob IS NOT NULL),
s AS (SELECT is_fraud, count(*) AS n, stddev_samp(age) AS sd, min(age) AS mn, max(age) AS mx FROM a GROUP BY 1
      HAVING count(*) >= 2 AND stddev_samp(age) > 0),
h AS (SELECT *, sd * pow(n::DOUBLE, -0.2) AS bw FROM s),
g AS (SELECT is_fraud, n, bw, p AS point,
             (mn - 3.0 * bw) + ((mx + 3.0 * bw) - (mn - 3.0 * bw)) * p / 199.0 AS x
      FROM h, range(0, 200) r(p))
SELECT g.is_fraud, g.point::INTEGER AS point, x,
       sum(exp(-pow(x - age, 2) / (2.0 * pow(bw, 2)))) / (n * bw * sqrt(2 * pi())) AS density
FROM g JOIN a USING (is_fraud) GROUP BY g.is_fraud, g.point, x, n, bw
"""

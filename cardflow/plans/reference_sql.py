"""Reference SQL, in DuckDB's dialect, stating what jobs over the input
tables return. Tests run each statement over the same Parquet tables
(registered as views under their names) and compare it with the Spark job.
"""

# Dollar amount text as an exact decimal, null when not a plain number.
_AMOUNT_USD = (
    "CASE WHEN regexp_matches(replace(amount, '$', ''), "
    "'^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$') "
    "THEN TRY_CAST(trim(replace(amount, '$', '')) AS DECIMAL(12,2)) END"
)


def _int_part(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^\\s*[0-9]+\\s*$') THEN TRY_CAST(trim({col}) AS INTEGER) END"


_DATE = (
    "CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 "
    "THEN TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END"
).format(y=_int_part("year"), m=_int_part("month"), d=_int_part("day"))

_CLASSIFIED = f"""
SELECT *,
  CASE WHEN is_fraud IS NULL OR use_chip IS NULL OR errors IS NULL THEN 'malformed'
       WHEN is_fraud <> 'No' THEN 'fraud'
       WHEN use_chip = 'Online Transaction' THEN 'online'
       WHEN errors <> '' THEN 'error'
       WHEN amount_usd IS NULL THEN 'bad_amount'
       WHEN amount_usd <= 0 THEN 'non_positive'
       ELSE 'accepted' END AS status
FROM (SELECT *, {_AMOUNT_USD} AS amount_usd FROM card_txns) AS p
"""

_CLEAN = f"""
SELECT card, year, month, day, time, merchant_name, merchant_city,
  CAST(CAST(amount_usd AS DECIMAL(19,2)) * CAST('24512.37' AS DECIMAL(18,6)) AS DECIMAL(24,2)) AS amount_vnd,
  {_DATE} AS date
FROM ({_CLASSIFIED}) AS c WHERE status = 'accepted'
"""

PARSE_AMOUNT_SQL = f"SELECT amount, {_AMOUNT_USD} AS amount_usd FROM card_txns"

CONVERT_EXACT_SQL = f"""
SELECT amount, amount_usd,
  CAST(CAST(amount_usd AS DECIMAL(19,2)) * CAST('24512.37' AS DECIMAL(18,6)) AS DECIMAL(24,2)) AS amount_vnd
FROM ({PARSE_AMOUNT_SQL}) AS p WHERE amount_usd IS NOT NULL
"""

TRANSACTION_DATES_SQL = f"SELECT year, month, day, {_DATE} AS date FROM card_txns"

EXCLUDE_FRAUD_SQL = "SELECT * FROM card_txns WHERE is_fraud = 'No'"
EXCLUDE_ONLINE_SQL = "SELECT * FROM card_txns WHERE use_chip <> 'Online Transaction'"
EXCLUDE_ERRORS_SQL = "SELECT * FROM card_txns WHERE errors = ''"
POSITIVE_AMOUNTS_SQL = f"SELECT * FROM (SELECT *, {_AMOUNT_USD} AS amount_usd FROM card_txns) AS p WHERE amount_usd > 0"
PROJECT_PROCESSED_SQL = "SELECT card, year, month, day, time, merchant_name, merchant_city FROM card_txns"
CLASSIFY_TRANSACTIONS_SQL = _CLASSIFIED
CLEAN_TRANSACTIONS_SQL = f"""
SELECT card, year, month, day, time, merchant_name, merchant_city, amount_vnd FROM ({_CLEAN}) AS c
"""

DAILY_STATS_SQL = f"""
SELECT year(date) AS year, month(date) AS month, day(date) AS day, count(*) AS txn_count,
  CAST(sum(amount_vnd) AS DOUBLE) AS total_vnd
FROM ({_CLEAN}) AS c GROUP BY 1, 2, 3
"""
MONTHLY_STATS_SQL = f"""
SELECT year(date) AS year, month(date) AS month, count(*) AS txn_count,
  CAST(sum(amount_vnd) AS DOUBLE) AS total_vnd
FROM ({_CLEAN}) AS c GROUP BY 1, 2
"""
YEARLY_STATS_SQL = f"""
SELECT year(date) AS year, count(*) AS txn_count, CAST(sum(amount_vnd) AS DOUBLE) AS total_vnd
FROM ({_CLEAN}) AS c GROUP BY 1
"""
PERIOD_STATS_ALL_GRAINS_SQL = f"""
SELECT 'day' AS grain, year, month, day, txn_count, total_vnd FROM ({DAILY_STATS_SQL}) AS d
UNION ALL
SELECT 'month', year, month, NULL, txn_count, total_vnd FROM ({MONTHLY_STATS_SQL}) AS m
UNION ALL
SELECT 'year', year, NULL, NULL, txn_count, total_vnd FROM ({YEARLY_STATS_SQL}) AS y
"""

STATUS_COUNTS_DAILY_SQL = f"""
SELECT {_DATE} AS date, status, count(*) AS txn_count FROM ({_CLASSIFIED}) AS c GROUP BY 1, 2
"""

ERROR_REASON_COUNTS_SQL = """
WITH parts AS (
  SELECT DISTINCT rid, trim(part) AS reason, is_fraud
  FROM (SELECT row_number() OVER () AS rid, is_fraud, unnest(string_split(errors, ',')) AS part
        FROM card_txns WHERE errors IS NOT NULL AND errors <> '') AS s
  WHERE trim(part) <> ''
)
SELECT reason, count(*) AS txn_count, count(*) FILTER (WHERE is_fraud = 'Yes') AS fraud_count
FROM parts GROUP BY reason
"""

LABEL_VALUE_REPORT_SQL = """
SELECT 'is_fraud' AS field, is_fraud AS value, count(*) AS rows FROM card_txns GROUP BY 2
UNION ALL SELECT 'use_chip', use_chip, count(*) FROM card_txns GROUP BY 2
UNION ALL SELECT 'errors', errors, count(*) FROM card_txns GROUP BY 2
"""

CARD_MONTHLY_SPEND_SQL = f"""
SELECT user_id, card, year(d) AS year, month(d) AS month, count(*) AS txn_count,
  CAST(sum(v) AS DOUBLE) AS total_vnd
FROM (SELECT user_id, card, {_DATE} AS d,
        CAST(CAST(amount_usd AS DECIMAL(19,2)) * CAST('24512.37' AS DECIMAL(18,6)) AS DECIMAL(24,2)) AS v
      FROM ({_CLASSIFIED}) AS c WHERE status = 'accepted') AS a
GROUP BY 1, 2, 3, 4
"""

TOP_MERCHANTS_MONTHLY_SQL = f"""
SELECT year, month, CAST(rank AS INTEGER) AS rank, merchant_name, txn_count, CAST(total AS DOUBLE) AS total_vnd
FROM (
  SELECT year(date) AS year, month(date) AS month, merchant_name, count(*) AS txn_count,
    sum(amount_vnd) AS total,
    row_number() OVER (PARTITION BY year(date), month(date) ORDER BY sum(amount_vnd) DESC, merchant_name ASC) AS rank
  FROM ({_CLEAN}) AS c WHERE date IS NOT NULL GROUP BY 1, 2, 3
) AS r WHERE rank <= 10
"""

CATEGORY_FRAUD_RATES_SQL = f"""
SELECT mcc, count(*) AS txn_count, count(*) FILTER (WHERE is_fraud = 'Yes') AS fraud_count,
  CAST(count(*) FILTER (WHERE is_fraud = 'Yes') AS DOUBLE) / count(*) AS fraud_rate,
  CAST(coalesce(sum(amount_usd) FILTER (WHERE is_fraud = 'Yes'), 0) AS DECIMAL(22,2)) AS fraud_usd
FROM ({_CLASSIFIED}) AS c WHERE is_fraud IN ('Yes', 'No') GROUP BY mcc
"""

USER_AMOUNT_OUTLIERS_SQL = f"""
WITH a AS (SELECT * FROM ({_CLASSIFIED}) AS c WHERE status = 'accepted'),
u AS (SELECT user_id, count(*) AS n, avg(CAST(amount_usd AS DOUBLE)) AS mean,
        stddev_pop(CAST(amount_usd AS DOUBLE)) AS sd FROM a GROUP BY user_id)
SELECT a.user_id, card, year, month, day, time, amount_usd,
  (CAST(amount_usd AS DOUBLE) - mean) / sd AS z
FROM a JOIN u USING (user_id)
WHERE n >= 20 AND sd > 0 AND CAST(amount_usd AS DOUBLE) > mean + 4 * sd
"""

# Rate of a fetched page: the first span whose class list holds text-success.
_RATE = (
    "CASE WHEN http_status = 200 AND html IS NOT NULL THEN "
    "CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_extract(html, "
    "'(?is)<span\\b[^>]*\\sclass\\s*=\\s*[\"''](?:[^\"'']*\\s)?text-success(?:\\s[^\"'']*)?[\"''][^>]*>(.*?)</span>', 1), "
    "'<[^>]*>', '', 'g'), '[,\\s]', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
    "THEN TRY_CAST(regexp_replace(regexp_replace(regexp_extract(html, "
    "'(?is)<span\\b[^>]*\\sclass\\s*=\\s*[\"''](?:[^\"'']*\\s)?text-success(?:\\s[^\"'']*)?[\"''][^>]*>(.*?)</span>', 1), "
    "'<[^>]*>', '', 'g'), '[,\\s]', '', 'g') AS DECIMAL(18,6)) END END"
)

EXTRACT_RATES_SQL = f"SELECT fetch_id, fetched_at, {_RATE} AS rate FROM rate_pages"

FETCH_STATUS_COUNTS_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS date, http_status, rate IS NOT NULL AS has_rate, count(*) AS fetches
FROM (SELECT DISTINCT fetch_id, fetched_at, http_status, {_RATE} AS rate FROM rate_pages) AS r
GROUP BY 1, 2, 3
"""

RATE_HOURLY_SUMMARY_SQL = f"""
SELECT date_trunc('hour', fetched_at) AS hour, count(*) AS fetches, count(rate) AS valid,
  min(rate) AS min_rate, max(rate) AS max_rate,
  arg_max(rate, {{'t': fetched_at, 'i': fetch_id}}) FILTER (WHERE rate IS NOT NULL) AS last_rate
FROM (SELECT DISTINCT fetch_id, fetched_at, http_status, {_RATE} AS rate FROM rate_pages) AS r
GROUP BY 1
"""

PARTITION_LAG_AT_STOP_SQL = """
WITH run AS (SELECT arg_max(run_id, trigger_at) AS run_id FROM offset_commits),
ends AS (SELECT "partition", max(end_offset) AS committed_end FROM offset_commits
         WHERE committed_at IS NOT NULL AND run_id = (SELECT run_id FROM run) GROUP BY 1),
parts AS (SELECT "partition", max("offset") + 1 AS latest_end, count(*) AS n FROM txn_messages GROUP BY 1)
SELECT p."partition", e.committed_end, p.latest_end,
  CASE WHEN e.committed_end IS NULL THEN p.n ELSE p.latest_end - e.committed_end END AS lag
FROM parts p LEFT JOIN ends e USING ("partition")
"""

CHECKPOINT_CONSISTENCY_CHECK_SQL = """
WITH r AS (SELECT DISTINCT run_id, batch_id, "partition", start_offset, end_offset
           FROM offset_commits WHERE committed_at IS NOT NULL),
w AS (SELECT *, lag(end_offset) OVER (PARTITION BY run_id, "partition"
                                       ORDER BY start_offset, batch_id, end_offset) AS prev_end FROM r)
SELECT DISTINCT run_id, "partition", batch_id, kind FROM (
  SELECT run_id, "partition", batch_id, 'gap' AS kind FROM w WHERE start_offset > prev_end
  UNION ALL SELECT run_id, "partition", batch_id, 'overlap' FROM w WHERE start_offset < prev_end
  UNION ALL SELECT run_id, "partition", batch_id, 'empty_inverted' FROM w WHERE end_offset < start_offset
) AS k
"""

PRODUCER_RETRY_REPORT_SQL = """
SELECT c."partition", c."offset", max(p."offset") AS first_offset
FROM txn_messages c JOIN txn_messages p
  ON c.topic = p.topic AND c."partition" = p."partition"
 AND p."offset" BETWEEN c."offset" - 3 AND c."offset" - 1 AND c.value = p.value
WHERE c.value IS NOT NULL
GROUP BY 1, 2
"""

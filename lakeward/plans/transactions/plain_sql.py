"""DuckDB reference queries used by the tests to cross-check the transaction results."""

_CLEAN = """
SELECT *, year(event_date)::INT AS year, month(event_date)::INT AS month,
       amount_usd * 0.92::DOUBLE AS amount_eur
FROM raw_transactions
WHERE event_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY {once_per}
    ORDER BY file_date, event_date, amount_usd NULLS LAST, country NULLS LAST, user_id NULLS LAST
) = 1
"""
_CLEAN_PER_DELIVERY_MONTH = _CLEAN.format(
    once_per="transaction_id, date_trunc('month', file_date)"
)
_TOTALS = """year, month, country, sum(amount_eur) AS total_eur,
       count(DISTINCT user_id) AS unique_users"""
_COUNTERS = """count(event_date) AS rows_read, count(*) - count(event_date) AS rows_rejected,
       coalesce((2000 * (count(*) - count(event_date)) + count(event_date))
                // nullif(2 * count(event_date), 0), 0)::DOUBLE / 10 AS pct_rejected"""

CLEAN_TRANSACTIONS = _CLEAN.format(once_per="transaction_id")

MONTHLY_TOTALS = (
    f"SELECT {_TOTALS} FROM ({CLEAN_TRANSACTIONS}) GROUP BY year, month, country"
)

TOTALS_OF_JANUARY_FOLDERS = f"""
SELECT {_TOTALS}
FROM ({_CLEAN_PER_DELIVERY_MONTH})
WHERE file_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY year, month, country
"""

TOTALS_OF_EACH_DELIVERY_MONTH = f"""
SELECT {_TOTALS}
FROM ({_CLEAN_PER_DELIVERY_MONTH})
GROUP BY date_trunc('month', file_date), year, month, country
"""

MONTHLY_RECONCILIATION = f"""
SELECT year, month, country, count(*) FILTER (late) AS nb_late,
       sum(amount_eur) FILTER (NOT late) AS closed_eur, sum(amount_eur) AS final_eur,
       count(DISTINCT user_id) FILTER (NOT late) AS closed_users,
       count(DISTINCT user_id) AS final_users
FROM (SELECT *, date_trunc('month', file_date) > event_date AS late FROM ({CLEAN_TRANSACTIONS}))
GROUP BY year, month, country
HAVING bool_or(late)
"""

LOAD_COUNTERS = f"""
SELECT {_COUNTERS},
       (SELECT count(*) FROM ({CLEAN_TRANSACTIONS})) AS rows_kept,
       (SELECT count(*) FROM ({MONTHLY_TOTALS})) AS rows_written,
       (SELECT sum(total_eur) FROM ({MONTHLY_TOTALS})) AS total_eur
FROM raw_transactions
"""

DAILY_INGEST_COUNTERS = f"""
SELECT file_date, {_COUNTERS}, max(event_date) AS last_event
FROM raw_transactions
GROUP BY file_date
"""

DAILY_DELAYS = """
SELECT file_date, count(*) AS nb_rows, count(*) - count(delay) AS nb_undated,
       count(*) FILTER (delay > 0) AS nb_late, count(*) FILTER (delay < 0) AS nb_early,
       max(delay)::INT AS max_delay_days
FROM (SELECT file_date, file_date - event_date::DATE AS delay FROM raw_transactions)
GROUP BY file_date
"""

DAILY_CONTENTS_PER_FORMAT = """
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
FROM (
    SELECT file_date, count(*) AS nb_rows, count(DISTINCT transaction_id) AS nb_ids,
           count(*) - count(event_date) AS nb_undated, count(DISTINCT country) AS nb_countries,
           sum(amount_usd) AS total_usd, max(event_date) AS last_event
    FROM raw_transactions
    GROUP BY file_date
)
"""

HALF_MONTH_COMMITS = """
SELECT (row_number() OVER oldest_first)::INT AS commit_no, 'append' AS operation,
       0::BIGINT AS files_deleted, count(*) AS records_added,
       (sum(count(*)) OVER oldest_first)::BIGINT AS total_records
FROM raw_transactions
GROUP BY date_trunc('month', file_date), day(file_date) > 15
WINDOW oldest_first AS (ORDER BY min(file_date))
ORDER BY commit_no DESC
LIMIT 5
"""

ROWS_PER_EVENT_MONTH = """
SELECT year(event_date)::INT AS year, month(event_date)::INT AS month, count(*) AS nb_rows
FROM raw_transactions
GROUP BY 1, 2
"""

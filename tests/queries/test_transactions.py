import pytest

from lakeward.plans.transactions import plain_sql, queries
from tests.support.compare import assert_estimates, assert_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.transactions_clean, plain_sql.CLEAN_TRANSACTIONS),
        (queries.transactions_monthly_etl, plain_sql.TOTALS_OF_JANUARY_FOLDERS),
        (queries.append_monthly_totals, plain_sql.TOTALS_OF_EACH_DELIVERY_MONTH),
        (queries.monthly_reconciliation, plain_sql.MONTHLY_RECONCILIATION),
        (queries.read_dated_folders, plain_sql.DAILY_DELAYS),
        (queries.raw_formats_ingest, plain_sql.DAILY_CONTENTS_PER_FORMAT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_equals_plain_sql(spark, data_dir, duck, query, sql):
    assert_rows(query(spark, data_dir), duck(sql))


def test_load_counters_are_exact(spark, data_dir, duck):
    counters_df = queries.transactions_etl_metered(spark, data_dir)
    assert_rows(counters_df.drop("files_opened"), duck(plain_sql.LOAD_COUNTERS))
    assert counters_df.first().files_opened >= len(duck(plain_sql.DAILY_DELAYS))


def test_history_lists_the_last_five_commits(spark, data_dir, duck):
    history_df = queries.table_commit_history(spark, data_dir)
    deterministic_df = history_df.drop("snapshot_id", "committed_at", "files_added")
    assert_rows(deterministic_df, duck(plain_sql.HALF_MONTH_COMMITS))
    commits = sorted(history_df.collect())
    assert len({commit.snapshot_id for commit in commits}) == len(commits)
    assert commits == sorted(commits, key=lambda commit: commit.committed_at)
    assert all(commit.files_added >= 1 for commit in commits)


def test_inventory_counts_rows_per_partition(spark, data_dir, duck):
    inventory_df = queries.table_file_inventory(spark, data_dir)
    assert_rows(
        inventory_df.select("year", "month", "nb_rows"),
        duck(plain_sql.ROWS_PER_EVENT_MONTH),
    )
    for row in inventory_df.collect():
        assert (
            0 < row.largest_bytes <= row.total_bytes <= row.nb_files * row.largest_bytes
        )


def test_monthly_user_estimates_are_within_tolerance(spark, data_dir, duck):
    exact = duck(f"""
        SELECT year, month, country, count(*) AS nb_transactions, sum(amount_eur) AS total_eur,
               count(DISTINCT user_id) AS approx_users
        FROM ({plain_sql.CLEAN_TRANSACTIONS}) GROUP BY 1, 2, 3""")
    assert_estimates(
        queries.approx_monthly_users(spark, data_dir), exact, ["approx_users"], 0.05
    )


def test_user_estimates_roll_up_to_every_grain(spark, data_dir, duck):
    exact = duck(f"""
        SELECT CASE grouping(year, month, country)
                   WHEN 1 THEN 'month' WHEN 3 THEN 'year' WHEN 6 THEN 'country' ELSE 'all'
               END AS grain,
               year, month, country, count(*) AS nb_transactions,
               count(DISTINCT user_id) AS approx_users
        FROM ({plain_sql.CLEAN_TRANSACTIONS})
        GROUP BY GROUPING SETS ((year, month), (year), (country), ())""")
    assert_estimates(
        queries.approx_users_rollup(spark, data_dir), exact, ["approx_users"], 0.05
    )

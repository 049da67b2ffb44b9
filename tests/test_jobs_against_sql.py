"""Compare each job that can be expressed in SQL against its reference query."""

from tests.comparing import assert_matches_sql
from tests.side_by_side import parametrize_jobs
from tradewind.jobs import JOBS
from tradewind.plain_sql import load_statement, list_statement_names

JOBS_WITH_REFERENCE_SQL = JOBS.keys() & list_statement_names()


@parametrize_jobs(JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), load_statement(name), sample_dir)


@parametrize_jobs(JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, like_a_cluster, name):
    row_count = assert_matches_sql(
        JOBS[name](spark, odd_dir), load_statement(name), odd_dir
    )
    assert row_count > 0


@parametrize_jobs(JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_empty_tables(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), load_statement(name), data_dir)


@parametrize_jobs(
    JOBS.keys()
    - JOBS_WITH_REFERENCE_SQL
    - {"consumer_live_monitor", "warehouse_catalog", "warehouse_update"}
)
def test_jobs_without_reference_sql_return_no_rows_on_empty_tables(
    spark, data_dir, name
):
    assert JOBS[name](spark, data_dir).collect() == []

"""Compare each job with its reference SQL on sample and edge-case tables."""

import pyarrow.parquet as pq

from marketbars.plans.catalog import JOBS
from marketbars.sources.tables import SCHEMAS
from tests.comparing import matches_sql

STATED_IN_SQL = {name: job for name, job in JOBS.items() if job.sql}


def test_jobs_match_sql_on_sample_tables(spark, sample_dir, check_each):
    check_each(STATED_IN_SQL, matches_sql(spark, sample_dir))


def test_jobs_match_sql_on_edge_cases_in_non_utc_time_zone(
    spark, awkward_dir, configure, check_each
):
    configure("spark.sql.session.timeZone", "America/New_York")
    check_each(STATED_IN_SQL, matches_sql(spark, awkward_dir))


def test_jobs_match_sql_with_sliced_series_and_salted_joins(
    spark, awkward_dir, as_if_huge, check_each
):
    check_each(STATED_IN_SQL, matches_sql(spark, awkward_dir))


def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path, check_each):
    for name in SCHEMAS:
        empty_table = pq.read_table(f"{sample_dir}/{name}.parquet").slice(0, 0)
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")

    def assert_empty_result(job):
        assert job.run(spark, str(tmp_path)).collect() == []

    check_each(JOBS, assert_empty_result)

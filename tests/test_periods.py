"""Test the period jobs with a periods table too large to inline as a filter predicate."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from marketbars.plans.catalog import JOBS
from tests.awkward_market import DAYS
from tests.comparing import matches_sql


def test_jobs_match_sql_with_many_overlapping_periods(
    spark, awkward_dir, tmp_path, at_any_size, check_each
):
    rng, bounds = random.Random(5), [*DAYS, None]
    periods = [
        {
            "period_id": period_id,
            "start_ts": rng.choice(bounds),
            "end_ts": rng.choice(bounds),
        }
        for period_id in range(400)
    ]
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    pq.write_table(pa.Table.from_pylist(periods), data_dir / "report_periods.parquet")
    period_jobs = {
        name: job for name, job in JOBS.items() if "report_periods" in (job.sql or "")
    }
    assert len(period_jobs) == 5
    check_each(period_jobs, matches_sql(spark, str(data_dir)))

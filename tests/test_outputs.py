"""Check that jobs can reuse an output directory after an interruption or an input change."""

import shutil

from marketbars.plans.catalog import JOBS
from marketbars.sources.outputs import compute_fingerprint, write_tables
from tests.comparing import assert_same_rows


def test_exploration_run_resumes_from_partial_output(spark, awkward_dir, tmp_path):
    def count_rows_by_table():
        return {
            path.name: spark.read.parquet(str(path)).count()
            for path in tmp_path.glob("[!_]*")
        }

    JOBS["exploration_run"].run(spark, awkward_dir, str(tmp_path))
    expected_counts = count_rows_by_table()
    profile_files = set((tmp_path / "profiles").iterdir())
    shutil.rmtree(tmp_path / "summary")
    (tmp_path / "indicators" / "_SUCCESS").unlink()
    next((tmp_path / "indicators").glob("part-*")).write_bytes(
        b"cut short for the test"
    )

    JOBS["exploration_run"].run(spark, awkward_dir, str(tmp_path))
    assert count_rows_by_table() == expected_counts
    assert set((tmp_path / "profiles").iterdir()) == profile_files


def test_rerun_into_same_directory_is_idempotent(
    spark, awkward_dir, tmp_path, check_each
):
    def check(job_name):
        assert_same_rows(
            *(
                JOBS[job_name].run(spark, awkward_dir, str(tmp_path / job_name))
                for _ in "12"
            )
        )

    check_each(
        {name: name for name in ("forecast_by_symbol", "load_price_files")}, check
    )


def test_previous_output_is_archived_when_input_changes(spark, tmp_path):
    for n_rows in (3, 5):
        df = spark.range(n_rows)
        assert_same_rows(
            write_tables({"rows": df}, str(tmp_path), compute_fingerprint(df))["rows"],
            df,
        )
    (archived_dir,) = tmp_path.glob("_replaced-rows-*")
    assert spark.read.parquet(f"{archived_dir}/part-*").count() == 3

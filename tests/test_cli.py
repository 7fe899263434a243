"""Test the CLI end to end, from input CSV files to output tables."""

import random

import pandas as pd
import pytest

from marketbars.cli import main
from marketbars.plans.catalog import JOBS
from marketbars.schema import PRICE_FILE_COLUMNS
from tests.awkward_market import DAYS, random_walk

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def price_folder(tmp_path_factory):
    price_dir = tmp_path_factory.mktemp("prices")
    rng = random.Random(0)
    for symbol in ("ACME", "BOLT"):
        bars = pd.DataFrame(random_walk(rng, symbol, DAYS), columns=PRICE_FILE_COLUMNS)
        bars.to_csv(price_dir / f"{symbol}.csv", index=False)
    return price_dir


def test_explore_uses_given_date_range(price_folder, tmp_path):
    date_range_args = ["--start", "2019-01-02", "--end", "2019-01-31"]
    main(["explore", str(price_folder), "--output", str(tmp_path), *date_range_args])
    summary = pd.read_parquet(tmp_path / "summary").set_index("file_name")
    bars = pd.read_csv(price_folder / "ACME.csv", index_col="ts")
    expected = bars.close["2019-01-31"] / bars.open["2019-01-02"] - 1
    assert summary.period_return["ACME.csv"] == pytest.approx(expected)
    assert summary.days_won.sum() == len(DAYS)


def test_forecast_writes_prediction_for_every_test_bar(price_folder, tmp_path):
    main(["forecast", str(price_folder / "ACME.csv"), "--output", str(tmp_path)])
    (n_test,) = pd.read_parquet(tmp_path / "scores").n_test
    assert len(pd.read_parquet(tmp_path / "predictions")) == n_test > 0


@pytest.mark.parametrize("command", ["ingest", "load-new"])
def test_ingestion_commands_report_row_count_per_file(
    price_folder, tmp_path, capsys, command
):
    main([command, str(price_folder), "--output", str(tmp_path)])
    assert f"BOLT.csv|{len(DAYS)}|" in capsys.readouterr().out.replace(" ", "")


def test_run_writes_job_output(sample_dir, tmp_path):
    main(["run", "yearly_mean", "--data", sample_dir, "--output", str(tmp_path)])
    assert "avg_close" in pd.read_parquet(tmp_path / "yearly_mean")


def test_daily_jobs_run_on_ingested_files(price_folder, tmp_path):
    main(["ingest", str(price_folder), "--output", str(tmp_path / "store")])
    main(
        [
            "run",
            "weekly_mean",
            "--data",
            str(tmp_path / "store"),
            "--output",
            str(tmp_path),
        ]
    )
    weekly_means = pd.read_parquet(tmp_path / "weekly_mean").query(
        "symbol == 'ACME' & week_year == 'iso'"
    )
    bars = pd.read_csv(price_folder / "ACME.csv", parse_dates=["ts"], index_col="ts")
    expected = bars.close.resample("W").mean().dropna()
    assert list(weekly_means.sort_values(["year", "week"]).avg_close) == pytest.approx(
        list(expected)
    )


def test_analyse_computes_correlation_for_given_pairs(price_folder, tmp_path):
    main(
        [
            "analyse",
            str(price_folder),
            "--output",
            str(tmp_path),
            "--pair",
            "BOLT",
            "ACME",
        ]
    )
    acme_close, bolt_close = (
        pd.read_csv(price_folder / f"{symbol}.csv").close for symbol in ("ACME", "BOLT")
    )
    (corr,) = pd.read_parquet(tmp_path / "pair_correlations")["corr"]
    assert corr == pytest.approx(acme_close.corr(bolt_close))
    assert set(pd.read_parquet(tmp_path / "companies").benchmark) == {"ACME"}
    assert pd.read_parquet(tmp_path / "candles").n_bars.sum() == 4 * len(DAYS)


def test_calendar_writes_candles_for_given_month(price_folder, tmp_path):
    main(
        ["calendar", str(price_folder), "--output", str(tmp_path), "--month", "2019-02"]
    )
    assert set(pd.read_parquet(tmp_path / "day_candles").ts.dt.month) == {2}


def test_list_prints_all_job_names(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

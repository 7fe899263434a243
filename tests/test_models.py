"""Compare the forecasting jobs with NumPy least-squares fits on features computed in SQL."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from marketbars.operators.features import FEATURE_GROUPS, FEATURES, FEATURES_WITH_MFI
from marketbars.plans import sql_parts as sql
from marketbars.plans.catalog import JOBS
from marketbars.plans.history import MERGED_BARS
from marketbars.plans.price_files import FILE_BARS
from tests.comparing import assert_same_rows, run_sql


class BruteForceReference:
    """Reference implementations. Each method named after a job produces its expected rows."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.bars = self.table(sql.features(sql.DAILY_BARS))
        self.complete = complete(self.bars)

    def table(self, query):
        return run_sql(f"{query} ORDER BY ts", self.data_dir).to_pandas()

    def hash_splits(self, pdf, group_cols=("symbol",), min_rows=20):
        for key, group in pdf.groupby(list(group_cols)):
            train_mask = hash_split_train_mask(group, group_cols[-1])
            if train_mask.sum() >= min_rows:
                yield key, group[train_mask], group[~train_mask]

    def fit_model(self):
        for key, train, _ in self.hash_splits(self.complete):
            for term, coefficient in zip(["intercept", *FEATURES], fit(train)):
                yield *key, term, coefficient, len(train)

    def forecast_by_symbol(self):
        for key, train, test in self.hash_splits(self.complete):
            yield *key, len(train), *evaluate_model(fit(train), test)

    def forecast_price_files(self):
        pdf = self.table(
            FILE_BARS + sql.zero_filled_features("file_bars", "folder, file_name")
        )
        for key, train, test in self.hash_splits(pdf, ["folder", "file_name"]):
            yield *key, len(train), *evaluate_model(fit(train), test)

    def prediction_series(self):
        for _, train, test in self.hash_splits(self.complete):
            yield from zip(test.symbol, test.ts, test.label, predict(fit(train), test))

    def forecast_with_mfi(self):
        for key, train, test in self.hash_splits(
            self.complete.dropna(subset="mfi"), min_rows=21
        ):
            errors = (
                rmse(test, predict(fit(train, features), test, features))
                for features in (FEATURES, FEATURES_WITH_MFI)
            )
            yield *key, len(train), len(test), *errors

    def next_close_forecast(self):
        for symbol, bars in self.bars.groupby("symbol"):
            train, last_bar = complete(bars), bars.iloc[-1]
            prediction = predict(fit(train), bars)[-1] if len(train) >= 20 else None
            yield symbol, last_bar.ts, last_bar.close, len(train), prediction

    def pooled_forecast(self):
        model = fit(self.complete[hash_split_train_mask(self.complete)])
        for key, train, test in self.hash_splits(self.complete, min_rows=0):
            if len(test):
                yield *key, len(train), *evaluate_model(model, test)

    def predict(self):
        train_mask = hash_split_train_mask(self.complete)
        test = self.complete[~train_mask]
        return zip(
            test.symbol,
            test.ts,
            test.label,
            predict(fit(self.complete[train_mask]), test),
        )

    def forecast_time_split(self):
        return time_split_scores(self.complete)

    def intraday_forecast(self):
        return time_split_scores(complete(self.table(sql.features(sql.INTRADAY_BARS))))

    def walk_forward_forecast(self):
        for symbol, pdf in self.complete.groupby("symbol"):
            for (year, quarter), test in pdf.groupby(
                [pdf.ts.dt.year, pdf.ts.dt.quarter]
            ):
                train = pdf[pdf.ts < test.ts.min()]
                if len(train) >= 20:
                    metrics = *evaluate_model(fit(train), test), rmse(test, test.close)
                    yield symbol, year, quarter, len(train), *metrics

    def backtest_trading(self):
        for symbol, pdf in self.complete.groupby("symbol"):
            pdf = pdf.assign(prediction=np.nan)
            for _, test in pdf.groupby([pdf.ts.dt.year, pdf.ts.dt.quarter]):
                if len(train := pdf[pdf.ts < test.ts.min()]) >= 20:
                    pdf.loc[test.index, "prediction"] = predict(fit(train), test)
            days = pdf.dropna(subset="prediction").query("close > 0 and label > 0")
            is_long = days.prediction > days.close * 1.000001
            growth = days.label / days.close
            equity = np.cumprod([1, *growth.where(is_long, 1)])
            counts = (
                len(days),
                is_long.sum(),
                (is_long & ~is_long.shift(fill_value=False)).sum(),
            )
            metrics = (growth[is_long] > 1).mean(), equity[-1] - 1, growth.prod() - 1
            if len(days):
                yield symbol, *counts, *metrics, max(
                    1 - equity / np.maximum.accumulate(equity)
                )

    def select_model_features(self, groups=FEATURE_GROUPS):
        def holdout_rmse(train, test, selected):
            features = [name for group in selected for name in groups[group]]
            return rmse(test, predict(fit(train, features), test, features))

        all_features = [name for features in groups.values() for name in features]
        for symbol, pdf in self.bars.dropna(subset=[*all_features, "label"]).groupby(
            "symbol"
        ):
            train_val, test = (
                pdf.iloc[: 4 * len(pdf) // 5],
                pdf.iloc[4 * len(pdf) // 5 :],
            )
            split = (
                train_val.iloc[: 3 * len(pdf) // 5],
                train_val.iloc[3 * len(pdf) // 5 :],
            )
            if len(split[0]) <= len(all_features):
                continue
            selected = []
            for _ in groups:
                scores = {
                    group: holdout_rmse(*split, [*selected, group])
                    for group in groups
                    if group not in selected
                }
                threshold = (
                    min(scores.values()) + 1e-5 * holdout_rmse(*split, selected) + 1e-9
                )
                if threshold >= holdout_rmse(*split, selected):
                    break
                selected.append(
                    next(group for group in scores if scores[group] <= threshold)
                )
            errors = (
                holdout_rmse(*split, selected),
                holdout_rmse(train_val, test, selected),
                holdout_rmse(train_val, test, groups),
            )
            yield symbol, len(pdf), ",".join(selected), *errors

    def stream_forecast_scoring(self):
        merged = self.table(sql.features(MERGED_BARS))
        for symbol, stored in self.bars.groupby("symbol"):
            new_bars = merged[(merged.symbol == symbol) & (merged.ts > stored.ts.max())]
            if len(complete(stored)) >= 20:
                yield from zip(
                    new_bars.symbol,
                    new_bars.ts,
                    new_bars.close,
                    predict(fit(complete(stored)), new_bars),
                )


def complete(pdf):
    return pdf.dropna(subset=[*FEATURES, "label"])


def hash_split_train_mask(pdf, key_col="symbol"):
    hash_keys = (f"42|{name}|{ts:%Y-%m-%d}" for name, ts in zip(pdf[key_col], pdf.ts))
    return np.array(
        [int(hashlib.md5(k.encode()).hexdigest()[:8], 16) % 100 < 80 for k in hash_keys]
    )


def fit(pdf, features=FEATURES):
    x = pdf[list(features)].to_numpy()
    y = pdf.label.to_numpy()
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    return np.r_[y.mean() - x.mean(axis=0) @ coefficients, coefficients]


def predict(model, pdf, features=FEATURES):
    return model[0] + pdf[list(features)].to_numpy() @ model[1:]


def rmse(pdf, predictions):
    return np.sqrt(np.mean(np.square(pdf.label - predictions))) if len(pdf) else None


def evaluate_model(model, test):
    test_rmse = rmse(test, predict(model, test))
    r2 = 1 - test_rmse**2 / test.label.var(ddof=0) if test.label.nunique() > 1 else None
    return len(test), test_rmse, r2


def time_split_scores(pdf):
    for symbol, group in pdf.groupby("symbol"):
        train = group.iloc[: 4 * len(group) // 5]
        test = group.iloc[4 * len(group) // 5 :]
        if len(train) >= 20:
            yield symbol, len(train), *evaluate_model(fit(train), test), rmse(
                test, test.close
            )


MODEL_JOBS = {name: name for name in JOBS if hasattr(BruteForceReference, name)}


def assert_matches_brute_force(spark, data_dir):
    reference = BruteForceReference(data_dir)

    def check(job_name):
        rows = getattr(reference, job_name)()
        expected = [
            tuple(None if pd.isna(value) else value for value in row) for row in rows
        ]
        assert expected
        assert_same_rows(
            JOBS[job_name].run(spark, data_dir), expected, rtol=1e-7, atol=1e-8
        )

    return check


def test_model_jobs_match_reference_on_sample_tables(spark, market_dir, check_each):
    check_each(MODEL_JOBS, assert_matches_brute_force(spark, market_dir))


@pytest.mark.usefixtures("at_any_size")
def test_model_jobs_match_reference_on_edge_cases_and_collinear_features(
    spark, awkward_dir, check_each
):
    check_each(MODEL_JOBS, assert_matches_brute_force(spark, awkward_dir))


def test_jobs_accept_custom_features_and_feature_groups(spark, sample_dir, tmp_path):
    reference = BruteForceReference(sample_dir)
    features = ["close_lag1", "mfi"]
    expected = [
        (*key, len(train), rmse(test, predict(fit(train, features), test, features)))
        for key, train, test in reference.hash_splits(
            reference.bars.dropna(subset=[*features, "label"]), min_rows=3
        )
    ]
    forecast_df = JOBS["forecast_by_symbol"].run(spark, sample_dir, features=features)
    assert_same_rows(
        forecast_df.select("symbol", "n_train", "rmse"), expected, rtol=1e-7
    )

    groups = {"flow": ["mfi"], "range": ["high", "low"]}
    selection_df = JOBS["select_model_features"].run(
        spark, sample_dir, str(tmp_path), groups
    )
    assert_same_rows(
        selection_df, list(reference.select_model_features(groups)), rtol=1e-7
    )
    predictions = pd.read_parquet(tmp_path / "predictions").groupby("symbol")
    errors = [(symbol, rmse(pdf, pdf.prediction)) for symbol, pdf in predictions]
    assert_same_rows(selection_df.select("symbol", "rmse"), errors, rtol=1e-7)

"""Least squares from mergeable summaries, using tall-and-skinny QR (Demmel et al., 2012).

The triangular factor R of ``[1, features, label]`` replaces the rows: it gives the same residual
norm for any weights, and factorising two stacked R factors gives the R factor of all their rows.
Unlike the normal equations, this does not square the condition number, which is large for lagged
prices.
"""

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import TypedDict

import numpy as np

# Singular values below this fraction of the feature norm are floating-point noise and are dropped.
_RANK_TOLERANCE = 1e-12
# Validation errors within this tolerance are treated as equal.
_RELATIVE_MARGIN, _ABSOLUTE_MARGIN = 1e-5, 1e-9


class RowSummary(TypedDict):
    """Sufficient statistics for fitting and scoring a model on a set of rows."""

    n_rows: int
    factor: np.ndarray
    lowest_label: float
    highest_label: float
    naive_squared_error: float


Folds = dict[int, RowSummary]


class _FoldReducer:
    """Aggregates ``(fold, naive, label, features...)`` rows into per-fold summaries."""

    def summarise(self, values: np.ndarray) -> Folds:
        """Return one summary for each fold present in the rows."""
        folds = values[:, 0]
        return {
            int(fold): _summarise_rows(values[folds == fold, 1:])
            for fold in np.unique(folds)
        }

    def merge(self, left: Folds, right: Folds) -> Folds:
        """Merge two sets of summaries by fold."""
        merged = {
            fold: _merge_summaries(left[fold], right[fold])
            for fold in left.keys() & right.keys()
        }
        return left | right | merged


@dataclass(frozen=True)
class ExpandingFit(_FoldReducer):
    """Fits one model per fold and feature set over an expanding window.

    Each model is trained on its fold and all earlier folds, and evaluated on the next fold.
    """

    feature_sets: Mapping[str, Sequence[int]]
    min_rows: int

    result_schema = (
        "feature_set string, fold int, n_train bigint, intercept double, weights array<double>, "
        "test_fold int, n_test bigint, rmse double, r2 double, naive_rmse double"
    )

    def finish(self, summary: Folds) -> Iterator[tuple]:
        """Fit and score models for each fold with at least ``min_rows`` cumulative training rows."""
        folds = sorted(summary)
        cumulative_summaries = itertools.accumulate(
            (summary[fold] for fold in folds), _merge_summaries
        )
        for fold, test_fold, train in zip(
            folds, [*folds[1:], None], cumulative_summaries
        ):
            if train["n_rows"] < self.min_rows:
                continue
            for name, feature_indices in self.feature_sets.items():
                columns = np.add(feature_indices, 1)
                model = _fit(train["factor"], columns)
                scores = _score_model(summary.get(test_fold), columns, *model)
                yield name, fold, train["n_rows"], *model, test_fold, *scores


@dataclass(frozen=True)
class ForwardSelection(_FoldReducer):
    """Selects feature groups greedily, using folds 0, 1 and 2 for training, validation and test.

    Groups are added until none reduces the validation error by more than floating-point tolerance.
    Near-ties go to the group listed first. The final models are trained on folds 0 and 1.
    """

    groups: Mapping[str, Sequence[int]]
    n_features: int

    result_schema = (
        "n_rows bigint, features string, validation_rmse double, rmse double, full_rmse double, "
        "intercept double, weights array<double>"
    )

    def finish(self, summary: Folds) -> Iterator[tuple]:
        """Yield one row if there is enough training data. Unselected features get zero weight."""
        if len(summary) < 3 or summary[0]["n_rows"] <= self.n_features:
            return
        train, validation, test = (summary[fold] for fold in range(3))
        selected = []
        error = self._error(train, validation, [])
        while remaining := [name for name in self.groups if name not in selected]:
            errors = {
                name: self._error(train, validation, [*selected, name])
                for name in remaining
            }
            min_error, tolerance = (
                min(errors.values()),
                _RELATIVE_MARGIN * error + _ABSOLUTE_MARGIN,
            )
            if not error - min_error > tolerance:
                break
            selected.append(
                next(
                    name for name in remaining if errors[name] - min_error <= tolerance
                )
            )
            error = errors[selected[-1]]

        train_val = _merge_summaries(train, validation)
        columns = self._columns(selected)
        weights = np.zeros(self.n_features)
        intercept, weights[columns - 1] = _fit(train_val["factor"], columns)
        test_errors = (
            self._error(train_val, test, names) for names in (selected, self.groups)
        )
        yield train_val["n_rows"] + test["n_rows"], ",".join(
            selected
        ), error, *test_errors, intercept, weights

    def _columns(self, group_names: Iterable[str]) -> np.ndarray:
        return np.array(
            sorted({index + 1 for name in group_names for index in self.groups[name]}),
            int,
        )

    def _error(
        self, train: RowSummary, test: RowSummary, group_names: Iterable[str]
    ) -> float:
        columns = self._columns(group_names)
        return _score_model(test, columns, *_fit(train["factor"], columns))[1]


def _summarise_rows(rows: np.ndarray) -> RowSummary:
    naive_forecast = rows[:, 0]
    label = rows[:, 1]
    features = rows[:, 2:]
    return {
        "n_rows": len(rows),
        "factor": np.linalg.qr(
            np.column_stack([np.ones(len(rows)), features, label]), mode="r"
        ),
        "lowest_label": float(label.min()),
        "highest_label": float(label.max()),
        "naive_squared_error": float(np.square(label - naive_forecast).sum()),
    }


def _merge_summaries(left: RowSummary, right: RowSummary) -> RowSummary:
    return {
        "n_rows": left["n_rows"] + right["n_rows"],
        "factor": np.linalg.qr(np.vstack([left["factor"], right["factor"]]), mode="r"),
        "lowest_label": min(left["lowest_label"], right["lowest_label"]),
        "highest_label": max(left["highest_label"], right["highest_label"]),
        "naive_squared_error": left["naive_squared_error"]
        + right["naive_squared_error"],
    }


def _fit(r_factor: np.ndarray, columns: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the intercept and the minimum-norm least-squares weights."""
    if not np.isfinite(np.linalg.norm(r_factor)):
        # Extreme prices caused an overflow. Return NaN so that only this group's model is lost.
        return np.nan, np.full(len(columns), np.nan)
    features = r_factor[:, columns]
    label = r_factor[:, -1]
    # The first row of R encodes the means, and the remaining rows encode the centred data.
    left, singular_values, right = np.linalg.svd(features[1:], full_matrices=False)
    rank_mask = singular_values > _RANK_TOLERANCE * np.linalg.norm(features)
    weights = right[rank_mask].T @ (
        left[:, rank_mask].T @ label[1:] / singular_values[rank_mask]
    )
    return (label[0] - features[0] @ weights) / r_factor[0, 0], weights


def _score_model(
    summary: RowSummary | None,
    columns: np.ndarray,
    intercept: float,
    weights: np.ndarray,
) -> tuple:
    """Return the row count, the model's RMSE and R squared, and the naive forecast's RMSE."""
    if summary is None:
        return 0, None, None, None
    r_factor = summary["factor"]
    label = summary["factor"][:, -1]
    residuals = label - intercept * r_factor[:, 0] - r_factor[:, columns] @ weights
    squared_error = residuals @ residuals
    has_variance = summary["lowest_label"] < summary["highest_label"]
    return (
        summary["n_rows"],
        np.sqrt(squared_error / summary["n_rows"]),
        1 - squared_error / (label[1:] @ label[1:]) if has_variance else None,
        np.sqrt(summary["naive_squared_error"] / summary["n_rows"]),
    )

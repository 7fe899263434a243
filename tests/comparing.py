"""Helpers for comparing Spark results with expected tables, ignoring row order."""

import contextlib
import io
from collections.abc import Callable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from marketbars.plans.catalog import Job
from marketbars.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def matches_sql(spark: SparkSession, data_dir: str) -> Callable[[Job], None]:
    """Return a function asserting that a job's output is non-empty and matches its reference SQL."""

    def check(job: Job) -> None:
        expected = run_sql(job.sql, data_dir)
        assert len(expected) > 0
        assert_same_rows(job.run(spark, data_dir), expected)

    return check


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_same_rows(
    actual: DataFrame,
    expected: DataFrame | pa.Table | list[tuple],
    rtol: float = 1e-9,
    atol: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows. Floats use the tolerances; null is not NaN."""
    actual_table = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, list):
        records = [
            dict(zip(actual_table.column_names, row, strict=True)) for row in expected
        ]
        expected = pa.Table.from_pylist(records, actual_table.schema)

    assert actual_table.column_names == expected.column_names
    assert actual_table.schema.types == expected.schema.types
    assert actual_table.num_rows == expected.num_rows
    actual_table, expected = _sort_table(actual_table), _sort_table(expected)
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert pc.is_null(actual_table[name]).equals(
                pc.is_null(expected[name])
            ), f"nulls in {name}"
            np.testing.assert_allclose(
                actual_table[name], expected[name], rtol, atol, err_msg=name
            )
        else:
            assert actual_table[name].to_pylist() == expected[name].to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot misalign rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])

"""Test that source targets match the weights and document positions follow the schedule."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, repeat

from marketbars.llm import queries
from marketbars.llm.mixing import (
    with_stored_position,
    mix_documents,
    plan_mix,
    build_linear_schedule,
)
from tests.comparing import get_physical_plan
from tests.llm.corpora import random_text, table, with_conflicting_columns


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    )


def make_weight_schedule_df(spark, rows):
    return table(
        spark, rows, source=pa.string(), time=pa.float64(), weight=pa.float64()
    )


def redistribute_capped_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if rate * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        targets |= {
            source: 3 * sizes[source]
            for source in capped_sources
            if weights.pop(source)
        }


def assert_meets_targets(plan, rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = redistribute_capped_targets(sizes)
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def make_edge_case_rows():
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["a", "B", "é", "𝄞", "￿", "", None]
    rows = [
        (n, random_text(n, rng.randint(1, 40)), rng.choice(sources)) for n in range(900)
    ]
    rows += [(900, None, "wordless"), (901, " \n", "a"), (902, "a\xa0b\vc", "tiny")]
    return (
        rows
        + [rows[0]] * 30
        + [(None, "no id", "a"), (903, random_text("long", 30_000), "hot")]
    )


def test_edge_case_rows_meet_targets_and_mix_in_planned_order(spark):
    rows = make_edge_case_rows()
    docs_df = make_documents_df(spark, rows)
    schedule_df = build_linear_schedule(docs_df, (1, 2, 3))
    plan_df = plan_mix(docs_df, schedule_df)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(plan_df))
    plan = plan_df.collect()
    assert_meets_targets(plan, rows)

    mixed_df = mix_documents(
        make_documents_df(spark, rows[::-1]).repartition(5), schedule_df
    )
    assert mixed_df.dtypes == docs_df.dtypes
    expected_order = sorted(
        (position, row.doc_id or 0) for row in plan for position in row.positions
    )
    assert [row.doc_id or 0 for row in mixed_df.collect()] == [
        doc_id for _, doc_id in expected_order
    ]


def test_sampling_follows_time_varying_weights(spark, as_if_huge):
    curves = {
        "rises": ([0, 1], [0, 2]),
        "late": ([0.5, 0.6], [0, 3]),
        "flat": ([0.3], [1]),
    }
    schedule_rows = [
        (name, *knot) for name, curve in curves.items() for knot in zip(*curve)
    ]
    schedule_df = make_weight_schedule_df(
        spark, [*schedule_rows, ("flat", None, 5), ("flat", 0.9, float("nan"))]
    )
    rows = [
        (n, "five words in each text", [*curves, "unlisted"][n % 4])
        for n in range(4_000)
    ]
    plan = plan_mix(make_documents_df(spark, rows), schedule_df, budget=0.5).collect()

    times = (np.arange(10_000) + 0.5) / 10_000
    cumulative_weights = {
        name: np.interp(times, *curve).cumsum() for name, curve in curves.items()
    }
    docs_per_weight = 2_000 / sum(total[-1] for total in cumulative_weights.values())
    for name, total in cumulative_weights.items():
        positions = sorted(
            pos for row in plan if row.source == name for pos in row.positions
        )
        np.testing.assert_allclose(
            np.searchsorted(positions, times), total * docs_per_weight, atol=1
        )
    assert not any(row.taken for row in plan if row.source == "unlisted")


def test_mix_order_is_preserved_after_parquet_round_trip(spark, tmp_path):
    text_col = repeat(lit("word "), col("id").cast("int")).alias("text")
    mixed_df = with_conflicting_columns(
        spark.range(50, numPartitions=7).select(col("id").alias("doc_id"), text_col)
    )
    mixed_df.write.parquet(str(tmp_path / "mix"))
    stored_df = spark.read.parquet(str(tmp_path / "mix"))
    assert all(
        row.position == row.doc_id for row in with_stored_position(stored_df).collect()
    )
    assert [
        row.doc_id for row in with_stored_position(mixed_df).sort("position").collect()
    ] == [*range(50)]
    assert with_stored_position(stored_df.union(stored_df)).count() == 100


def test_source_mix_job_meets_targets(spark, market_dir):
    docs_df = queries.read_table(spark, market_dir, "documents")
    rows = docs_df.select("doc_id", "text", "source").collect()
    assert_meets_targets(queries.source_mix(spark, market_dir).collect(), rows)


def test_empty_input_returns_empty_output(spark):
    docs_df = make_documents_df(spark, [])
    assert plan_mix(docs_df, build_linear_schedule(docs_df, (1, 2))).isEmpty()

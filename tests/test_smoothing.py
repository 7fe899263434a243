"""The smoothed relative strength index against its recursion, walked bar by bar."""

import itertools
import random

import pytest

from marketbars.operators.smoothing import smoothed_rsi
from marketbars.plans import indicators, inputs
from marketbars.settings import SLICE_ROWS
from tests.comparing import assert_same_rows
from tests.tiny_market import bars_from_closes


def reference_rsi(bars, n=14):
    rows = sorted(bars.select("symbol", "ts", "close").dropna().collect())
    for _, series in itertools.groupby(rows, key=lambda row: row.symbol):
        gain = loss = 0.0
        previous = None
        for n_changes, row in enumerate(series):
            change = row.close - (previous or row).close
            previous = row
            decay = 1 if n_changes <= n else (n - 1) / n
            gain = decay * gain + max(change, 0) / n
            loss = decay * loss + max(-change, 0) / n
            is_defined = n_changes >= n and gain + loss > 0
            yield row.symbol, row.ts, 100 * gain / (gain + loss) if is_defined else None


def test_rsi_job_matches_reference_on_edge_cases(spark, awkward_dir, at_any_size):
    expected = list(reference_rsi(inputs.intraday_bars(spark, awkward_dir)))
    assert_same_rows(indicators.smoothed_rsi(spark, awkward_dir), expected)


@pytest.mark.parametrize("n, halt", [(14, 8_500), (2, 900)])
def test_rsi_handles_long_trading_halts_and_null_closes(spark, configure, n, halt):
    configure(SLICE_ROWS.key, 700)
    rng = random.Random(n)

    def generate_closes(n_bars):
        return [round(rng.uniform(90, 110), 2) for _ in range(n_bars)]

    bars = bars_from_closes(
        spark,
        LONG=generate_closes(5_000)
        + [100.0] * halt
        + generate_closes(500)
        + [None] * 2_000
        + generate_closes(50),
        FLAT=[5.0] * 30,
        SHORT=generate_closes(n),
    )
    assert_same_rows(smoothed_rsi(bars, n), list(reference_rsi(bars, n)))


@pytest.mark.parametrize("slice_rows", [SLICE_ROWS.default, 700])
def test_rsi_stays_constant_during_long_trading_halt(spark, configure, slice_rows):
    configure(SLICE_ROWS.key, slice_rows)
    rng = random.Random(0)
    pre_halt_closes = [rng.uniform(90, 110) for _ in range(50)]
    bars = bars_from_closes(
        spark, HALTED=[*pre_halt_closes, *pre_halt_closes[-1:] * 20_000, 200.0]
    )
    *_, (_, _, pre_halt_rsi) = reference_rsi(
        bars_from_closes(spark, HALTED=pre_halt_closes)
    )
    values = [row.rsi for row in smoothed_rsi(bars).orderBy("ts").collect()]
    assert values[49:] == pytest.approx([pre_halt_rsi] * 20_001 + [100])

"""A small edge-case market dataset. All names, prices and corrupted lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from marketbars.schema import MEASURES
from marketbars.sources.file_export import HEADER

DAYS = [day.to_pydatetime() for day in pd.bdate_range("2018-12-03", "2019-05-31")]
NEW_DAYS = [day.to_pydatetime() for day in pd.bdate_range("2019-06-03", "2019-06-28")]
# The first sorts lower by code point, the second by UTF-16 code unit. Their prices are identical.
UNICODE_TIE_SYMBOLS = ("\uff21 TWIN", "\U0001d400 TWIN")


def write_edge_case_dataset(folder: Path, seed: int = 7) -> None:
    """Write all seven input tables into ``folder``."""
    rng = random.Random(seed)
    tables = {
        "daily_bars": _simulate_raw_feed(rng, _make_daily_bars(rng), "bar_id"),
        "intraday_bars": _simulate_raw_feed(rng, _make_intraday_bars(rng), "bar_id"),
        "bar_updates": _make_updates(rng),
        "price_lines": _make_price_lines(rng),
        "basket_members": _make_basket_members(),
        "symbol_pairs": _make_symbol_pairs(),
        "report_periods": _make_report_periods(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")


def random_walk(
    rng: random.Random, symbol: str, timestamps: list[datetime]
) -> list[dict]:
    """Generate realistic random-walk bars with prices rounded to cents."""
    close, bars = rng.uniform(20, 200), []
    for ts in timestamps:
        open_price = round(close * rng.gauss(1, 0.005), 2)
        close = round(open_price * rng.gauss(1, 0.015), 2)
        high = round(max(open_price, close) + rng.random(), 2)
        low = round(min(open_price, close) - rng.random(), 2)
        values = (
            high,
            low,
            open_price,
            close,
            100.0 * rng.randint(1, 10**6),
            round(0.9 * close, 2),
        )
        bars.append({"symbol": symbol, "ts": ts, **dict(zip(MEASURES, values))})
    return bars


def _make_daily_bars(rng: random.Random) -> list[dict]:
    tied_bars = random_walk(rng, UNICODE_TIE_SYMBOLS[0], DAYS)
    wickless_bars = random_walk(rng, "NO WICKS", DAYS)
    for bar in wickless_bars:
        bar["low"], bar["high"] = sorted((bar["open"], bar["close"]))
    halted_bars = random_walk(rng, "HALTED", DAYS)
    for bar in halted_bars[40:62]:
        bar.update(dict.fromkeys(MEASURES, 33.3), volume=0.0)
    afternoon_times = [
        day + timedelta(hours=16) for day in DAYS[::9] + [datetime(2019, 5, 16)]
    ]
    return [
        *tied_bars,
        *({**bar, "symbol": UNICODE_TIE_SYMBOLS[1]} for bar in tied_bars),
        *(
            {**bar, "symbol": "ECHO", "close": bar["close"] + rng.gauss(0, 0.1)}
            for bar in tied_bars
        ),
        *wickless_bars,
        *halted_bars,
        *({"symbol": "FLAT", "ts": ts, **dict.fromkeys(MEASURES, 0.1)} for ts in DAYS),
        *random_walk(rng, "ACME", sorted(DAYS + afternoon_times)),
        *random_walk(rng, "acme ", DAYS[:15] + DAYS[70:]),
        *random_walk(rng, "", DAYS[90:]),
        *random_walk(rng, "EARLY, LTD/é", DAYS[:28]),
        *random_walk(rng, "ONE BAR", DAYS[50:51]),
        *(
            {"symbol": "BLANK", "ts": ts, **dict.fromkeys(MEASURES)}
            for ts in DAYS[95:120]
        ),
    ]


def _make_intraday_bars(rng: random.Random) -> list[dict]:
    def random_timestamps(
        start: datetime, n: int, mean_gap_seconds: int
    ) -> list[datetime]:
        return sorted(
            start + timedelta(seconds=rng.uniform(0, n * mean_gap_seconds))
            for _ in range(n)
        )

    # DST started in New York the next morning, when clocks skipped from 02:00 to 03:00.
    before_dst = datetime(2019, 3, 9, 22)
    return [
        *random_walk(rng, "ACME", random_timestamps(before_dst, 400, 60)),
        *random_walk(rng, "HALTED", random_timestamps(before_dst, 90, 300)),
        *random_walk(
            rng, "", [before_dst + timedelta(minutes=15 * k) for k in range(30)]
        ),
        *random_walk(rng, "ECHO", random_timestamps(datetime(2019, 3, 20), 12, 60)),
        *random_walk(rng, "ONE BAR", [before_dst]),
        *(
            {"symbol": "FLAT", "ts": ts, **dict.fromkeys(MEASURES, 123_456_789.1)}
            for ts in random_timestamps(before_dst, 40, 600)
        ),
    ]


def _make_updates(rng: random.Random) -> list[dict]:
    bars = [
        *random_walk(rng, "ACME", DAYS[-20::6] + NEW_DAYS),
        *random_walk(rng, "NO WICKS", NEW_DAYS[:8]),
        *random_walk(rng, "acme ", DAYS[30:33] + NEW_DAYS[3:]),
        *random_walk(rng, "HALTED", DAYS[5::40]),
        *random_walk(rng, "NEWCOMER", NEW_DAYS),
    ]
    # sent_at decreases as update_id increases, so only update_id identifies the latest update.
    return [
        {**row, "sent_at": datetime(2019, 7, 1) - timedelta(seconds=row["update_id"])}
        for row in _simulate_raw_feed(rng, bars, "update_id")
    ]


def _simulate_raw_feed(
    rng: random.Random, bars: list[dict], id_column: str
) -> list[dict]:
    """Assign IDs in rough time order and inject bad values, null keys, revisions and duplicates."""
    bad_values = [None, None, math.nan, math.inf, -math.inf, 0.0, -5.0]
    rows = sorted(bars, key=lambda bar: bar["ts"])
    for bar in rng.sample(bars, len(bars) // 15):
        revision = (
            random_walk(rng, "ACME", [bar["ts"]])[0] if bar["symbol"] == "ACME" else bar
        )
        rows.insert(rng.randrange(len(rows)), dict(revision))
    for row in rng.sample(rows, len(rows) // 25):
        if row["symbol"] in (*UNICODE_TIE_SYMBOLS, "ECHO", "FLAT", "NO WICKS"):
            row[rng.choice(MEASURES)] = None
        else:
            row[rng.choice(MEASURES)] = rng.choice(bad_values)
    for row in rng.sample(rows, len(rows) // 30):
        rows.append({**row, rng.choice(["symbol", "ts"]): None})
    rows_with_ids = [{id_column: 7 * i, **row} for i, row in enumerate(rows)]
    return rows_with_ids + rng.sample(rows_with_ids, len(rows_with_ids) // 20)


def _make_price_lines(rng: random.Random) -> list[dict]:
    def make_csv_lines(
        symbol: str, days: list[datetime], date_format: str = "%Y-%m-%d"
    ) -> list[str]:
        return [
            ",".join(
                [
                    f"{bar['ts']:{date_format}}",
                    *(str(bar[name]) for name in MEASURES),
                    symbol,
                ]
            )
            for bar in random_walk(rng, symbol, days)
        ]

    malformed_lines = [
        "",
        "   ",
        " \t",
        HEADER,
        "2019-02-30,1,1,1,1,1,1,ACME",
        "07/03/2019,1,1,1,1,1,1,ACME",
        '2019-03-07,$5,"1,204.50",NaN,n/a,1.2E+03,,ACME',
        "2019-03-08,9,8",
        "2019-03-11,9,8,0,8.5,100,8,ACME,restated,2",
        "2019-03-12,9,8,8,80,100,8,",
        "#VALUE!,9,8,8,8.5,100,8,ACME",
        "download failed; " * 400,
    ]
    shared_lines = make_csv_lines("TWIN", DAYS)
    files = {
        ("desk 1", "ACME.csv"): [
            "\ufeff" + HEADER,
            *make_csv_lines("ACME", DAYS),
            *malformed_lines,
        ],
        ("desk 1", "b&ö+%2F@.csv"): [
            "",
            " ",
            HEADER.lower(),
            *make_csv_lines('"B, ""Ö"" "', DAYS[::-1], "%Y-%m-%d %H:%M:%S"),
        ],
        ("desk 1", "header only.csv"): [HEADER],
        ("desk 1", "no dates.csv"): [HEADER, "pending,1,1,1,1,1,1,X"],
        ("a/b=c", "twin 1.csv"): [HEADER, *shared_lines],
        ("a/b=c", "twin 電機 " * 40): [HEADER, *shared_lines],
        ("a/b=c", "ACME.csv"): make_csv_lines("ACME", DAYS[:40]),
        ("", "_hidden.csv"): [HEADER, *make_csv_lines("LONE", DAYS[:1])],
        ("", ""): ["", "  "],
        ("unusable", ".csv"): [HEADER, "junk"],
    }
    return [
        {
            "folder": folder,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for (folder, file_name), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_basket_members() -> list[dict]:
    baskets = [
        ["ACME", "HALTED", "NO WICKS", "FLAT", "ACME", None],
        list(UNICODE_TIE_SYMBOLS),
        ["ACME", "UNKNOWN", "acme "],
        ["EARLY, LTD/é", ""],
        ["ACME"],
        ["BLANK", "ACME"],
        ["BLANK"],
        [None],
    ]
    return [
        {"basket_id": basket_id, "symbol": symbol}
        for basket_id, members in enumerate(baskets)
        for symbol in members
    ]


def _make_symbol_pairs() -> list[dict]:
    pairs = [
        ("ACME", "HALTED", "close", None),
        ("ACME", "HALTED", "close", "close"),
        ("HALTED", "ACME", "volume", "adj_close"),
        ("ACME", "ACME", "high", "low"),
        ("ACME", "FLAT", "open", None),
        ("ACME", "ONE BAR", "close", None),
        ("ACME", "ECHO", "low", None),
        ("", "ACME", "close", None),
        ("EARLY, LTD/é", "", "close", None),
        ("BLANK", "ACME", "close", None),
        (*UNICODE_TIE_SYMBOLS, "Close", None),
        ("ECHO", UNICODE_TIE_SYMBOLS[1], None, "close"),
        ("ACME", "HALTED", "close", "adj close"),
        ("ACME", "UNKNOWN", "close", None),
        (None, "ACME", "close", None),
    ]
    columns = "symbol_a", "symbol_b", "col_a", "col_b"
    return [
        {"pair_id": pair_id, **dict(zip(columns, row))}
        for pair_id, row in enumerate(pairs)
    ]


def _make_report_periods() -> list[dict]:
    bounds = [
        (datetime(2019, 4, 18), datetime(2019, 5, 16)),
        (datetime(2019, 4, 18), datetime(2019, 5, 16)),
        (datetime(2018, 12, 17), datetime(2019, 1, 13)),
        (datetime(2019, 2, 5), datetime(2019, 2, 5)),
        (datetime(2019, 3, 1), None),
        (None, datetime(2019, 1, 4)),
        (None, None),
        (datetime(2019, 3, 8), datetime(2019, 3, 7)),
        (datetime(2019, 1, 2), datetime(9999, 12, 31)),
        (datetime(1912, 1, 3), datetime(1912, 12, 28)),
    ]
    return [
        {
            "period_id": period_id,
            "period_name": "period",
            "start_ts": start,
            "end_ts": end,
        }
        for period_id, (start, end) in enumerate(bounds)
    ]

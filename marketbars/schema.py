"""Column names and schemas shared across the library."""

PRICES = ("high", "low", "open", "close")
MEASURES = (*PRICES, "volume", "adj_close")

SYMBOL_KEY = ("symbol",)
BAR_KEY = ("symbol", "ts")
PAIR_KEY = ("symbol_a", "symbol_b")
FILE_KEY = ("folder", "file_name")

# Column order of a CSV price file.
PRICE_FILE_COLUMNS = ("ts", *MEASURES, "symbol")


def double_columns_ddl(*names: str) -> str:
    """Return a DDL schema string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in names)


# Exchange time is stored as timestamp_ntz so trading dates don't shift with the session time zone.
BAR_SCHEMA = f"symbol string, ts timestamp_ntz, {double_columns_ddl(*MEASURES)}"

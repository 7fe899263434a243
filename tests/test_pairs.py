"""Test alignment of series with very different lengths."""

from marketbars.operators import pairs
from tests.comparing import assert_same_rows
from tests.tiny_market import bars_from_closes


def test_align_pair_preserves_side_order_regardless_of_series_length(
    spark, at_any_size
):
    bars_df = bars_from_closes(
        spark, LONG=map(float, range(600)), SHORT=[7.0, None, 9.0]
    )
    bars_df = bars_df.withColumn("volume", -bars_df.close)
    requests = pairs.create_pair_requests(
        spark, [("LONG", "SHORT"), ("SHORT", "LONG")], "close", "volume"
    )
    expected = [
        (1, 0, -7),
        (1, 1, None),
        (1, 2, -9),
        (2, 7, 0),
        (2, None, -1),
        (2, 9, -2),
    ]
    aligned_df = pairs.align_pair(bars_df, requests)
    assert_same_rows(aligned_df.select("pair_id", "value_a", "value_b"), expected)

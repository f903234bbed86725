"""Streaming ingest against the batch jobs over the same rows.

Each test builds a few small export files by hand: repeated lines inside one
export and across exports, a line exported 40 days after payment, lines
rejected for a missing or invalid payment time, quantity or price.  The
stream is started, run to the end of the files present, stopped, and
started again from its saved progress after the next file lands.
"""

import datetime as dt

import pandas as pd
import pytest

from tillroll.sources import lines
from tillroll.sources.lines import line_items, rejected_lines
from tillroll.sources.tables import ORDER_LINES_SCHEMA
from tillroll.streaming import incremental
from tillroll.operators.rollups import daily_sales

T0 = dt.datetime(2023, 3, 1, 9, 0, 0)


def _row(line_id, order, paid_at, qty, price, exported, company="Acme"):
    return (line_id, order, company, "Retail", paid_at, qty, price, f"SKU-{line_id % 3}",
            f"Product {line_id % 3}", 100.0, 0.0, "Ontario", None, None, exported)


# Made-up export files for the test, in landing order.
EXPORTS = [
    [
        _row(1, "#1001", "2023-03-01 09:00:00", 2, 5.0, T0),
        _row(2, "#1001", "2023-03-01 09:00:00", 1, 7.5, T0),
        _row(2, "#1001", "2023-03-01 09:00:00", 1, 7.5, T0),  # copy in the same export
        _row(3, "#1002", "03/01/2023 10:30", 4, 1.25, T0),
        _row(4, "#1003", None, 1, 1.0, T0),  # missing payment time
        _row(5, "#1003", "2023-02-30 10:00:00", 1, 1.0, T0),  # impossible date
    ],
    [
        _row(1, "#1001", "2023-03-01 09:00:00", 2, 5.0, T0),  # copy in a later export
        _row(6, "#1004", "2023-03-02", 3, 2.0, T0 + dt.timedelta(days=1)),
        _row(7, "#1005", "2023-03-02 23:59:59", None, 2.0, T0 + dt.timedelta(days=1)),
        _row(5, "#1003", "2023-02-30 10:00:00", 1, 1.0, T0),  # rejected line again
    ],
    [
        # paid on the first day, exported 40 days later: updates that day
        _row(8, "#1001", "2023-03-01 09:00:00", 1, 10.0, T0 + dt.timedelta(days=40)),
        _row(9, "#1006", "2023-04-10 08:00:00", 2, 3.0, T0 + dt.timedelta(days=40)),
        _row(10, "#1006", "2023-04-10 08:00:00", 5, None, T0 + dt.timedelta(days=40)),
        _row(9, "#1006", "2023-04-10 08:00:00", 2, 3.0, T0 + dt.timedelta(days=40)),
    ],
]


def _land(spark, inbox, rows):
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def _all_rows(spark):
    return spark.createDataFrame([r for batch in EXPORTS for r in batch], ORDER_LINES_SCHEMA)


def _sorted(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


@pytest.fixture
def stream_dirs(tmp_path):
    return {name: str(tmp_path / name) for name in
            ("inbox", "lines", "rejects", "daily", "ck_lines", "ck_daily")}


def _stream(spark, inbox):
    return spark.readStream.schema(ORDER_LINES_SCHEMA).parquet(inbox)


def test_incremental_lines_equal_batch_lines_across_restarts(spark, stream_dirs):
    d = stream_dirs
    for rows in EXPORTS:
        _land(spark, d["inbox"], rows)
        query = incremental.start_line_items_incremental(
            _stream(spark, d["inbox"]), d["lines"], d["rejects"], d["ck_lines"])
        query.awaitTermination()
    # A restart with no new files changes nothing.
    incremental.start_line_items_incremental(
        _stream(spark, d["inbox"]), d["lines"], d["rejects"], d["ck_lines"]).awaitTermination()

    got = _sorted(incremental.read_line_table(spark, d["lines"]), "line_id")
    want = _sorted(line_items(_all_rows(spark)), "line_id")
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
    assert sorted(got["line_id"]) == [1, 2, 3, 6, 8, 9]

    rejects = _sorted(incremental.read_rejects_table(spark, d["rejects"]), "line_id")
    expected = _sorted(rejected_lines(_all_rows(spark)), "line_id")
    assert rejects["line_id"].tolist() == expected["line_id"].tolist() == [4, 5, 7, 10]
    assert rejects["reason"].tolist() == expected["reason"].tolist()


def test_daily_sales_keep_no_more_state_partitions_than_the_cores_need(spark, stream_dirs):
    d, before = stream_dirs, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        _land(spark, d["inbox"], EXPORTS[0])
        query = incremental.start_streaming_daily_sales(_stream(spark, d["inbox"]), d["daily"], d["ck_daily"])
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    states = query.lastProgress["stateOperators"]
    assert states and all(s["numShufflePartitions"] <= 2 * spark.sparkContext.defaultParallelism for s in states)


def test_streaming_daily_sales_equal_batch_rollup_across_restarts(spark, stream_dirs):
    d = stream_dirs
    for rows in EXPORTS:
        _land(spark, d["inbox"], rows)
        incremental.start_streaming_daily_sales(
            _stream(spark, d["inbox"]), d["daily"], d["ck_daily"]).awaitTermination()

    got = _sorted(incremental.read_daily_table(spark, d["daily"]), "date")
    want = _sorted(daily_sales(line_items(_all_rows(spark))).select("date", "sales", "orders",
                                                                   "units"), "date")
    assert got["date"].tolist() == want["date"].tolist()
    assert got["orders"].tolist() == want["orders"].tolist()
    assert got["units"].tolist() == want["units"].tolist()
    assert got["sales"].round(9).tolist() == want["sales"].round(9).tolist()
    first_day = got[got["date"] == dt.date(2023, 3, 1)].iloc[0]
    # lines 1, 2 and 3 at first, then the late line 8 of order #1001
    assert first_day["sales"] == pytest.approx(10.0 + 7.5 + 5.0 + 10.0)
    assert first_day["orders"] == 2


def test_a_batch_parses_its_payment_times_once(spark, stream_dirs, monkeypatch):
    parsed, parse = [], lines.parse_paid_at
    monkeypatch.setattr(lines, "parse_paid_at", lambda text: parsed.append(text) or parse(text))
    incremental._line_schema(spark, ORDER_LINES_SCHEMA), incremental._reject_schema(spark, ORDER_LINES_SCHEMA)
    for_schemas, d = len(parsed), stream_dirs
    _land(spark, d["inbox"], EXPORTS[0])
    incremental.start_line_items_incremental(_stream(spark, d["inbox"]), d["lines"], d["rejects"], d["ck_lines"]).awaitTermination()
    assert len(parsed) == 2 * for_schemas + 1
    assert incremental.read_line_table(spark, d["lines"]).count() == 3
    assert incremental.read_rejects_table(spark, d["rejects"]).count() == 2

"""Test that streaming jobs match batch results regardless of arrival order, failures and restarts."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from routeledger.plans import streams, streams_sql
from routeledger.sources.schemas import FEED_SCHEMAS
from routeledger.sources.tables import Table
from tests.support import assert_matches_sql, assert_rows_equal, write_rows

STREAMED_FEEDS = {
    "stream_order_intake": ["purchase_orders"],
    "stream_daily_receipts": ["receipts"],
    "stream_line_fulfilment": ["receipt_lines"],
    "stream_order_deliveries": ["purchase_orders", "receipts"],
    "stream_lot_balances": ["receipt_lines"],
    "stream_best_routes": ["route_candidates"],
}


@pytest.mark.parametrize("name", STREAMED_FEEDS)
def test_stream_recovers_from_crash_and_handles_late_and_duplicate_rows(
    spark, odd_data, tmp_path, monkeypatch, set_conf, name
):
    set_conf({"spark.sql.shuffle.partitions": "2"})
    job = getattr(streams, name)
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    rows_by_feed = {
        feed: pq.read_table(f"{odd_data}/{feed}.parquet").to_pylist()
        for feed in FEED_SCHEMAS
    }
    for feed, rows in rows_by_feed.items():
        if feed in STREAMED_FEEDS[name]:
            write_rows(
                landing_dir / f"{feed}.parquet" / "first.parquet", feed, rows[::2]
            )
        else:
            write_rows(landing_dir / f"{feed}.parquet", feed, rows)

    original_write = Table._write

    def write_and_crash(table, kind, df, tag):
        original_write(table, kind, df, tag)
        if tag == "batch-0":
            raise OSError("crashed before the batch was committed")
        return table

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Table, "_write", write_and_crash)
        job(spark, landing_dir, out_dir)

    for feed in STREAMED_FEEDS[name]:
        late_file = landing_dir / f"{feed}.parquet" / "late.parquet"
        write_rows(late_file, feed, rows_by_feed[feed][1::2] + rows_by_feed[feed][::10])
        os.utime(late_file, (10**9, 10**9))
    assert_matches_sql(
        job(spark, landing_dir, out_dir), getattr(streams_sql, name.upper()), odd_data
    )


def test_single_extract_is_processed_in_micro_batches_exactly_once(
    spark, odd_data, tmp_path
):
    streams.stream_daily_receipts(spark, odd_data, tmp_path, batches=4)
    assert_matches_sql(
        streams.stream_daily_receipts(spark, odd_data, tmp_path),
        streams_sql.STREAM_DAILY_RECEIPTS,
        odd_data,
    )
    assert (
        len(
            list(
                (tmp_path / "checkpoints" / "daily_receipts" / "commits").glob("[0-9]*")
            )
        )
        == 4
    )


def test_deliveries_are_joined_across_batches_without_state_store(spark, tmp_path):
    def ingest_batch(file_name, order_ids, receipts):
        orders = [
            (order_id, None, date(2026, 1, 1), date(2026, 1, 5))
            for order_id in order_ids
        ]
        receipts = [
            (day, order_id, None, datetime(2026, 1, day)) for day, order_id in receipts
        ]
        write_rows(
            tmp_path / "purchase_orders.parquet" / file_name, "purchase_orders", orders
        )
        write_rows(tmp_path / "receipts.parquet" / file_name, "receipts", receipts)
        return streams.stream_order_deliveries(spark, tmp_path, tmp_path / "out")

    on_time_row = (3, 1, None, 2, False)
    assert_rows_equal(
        ingest_batch("first.parquet", [1, 1], [(3, 1), (3, 1), (7, 2)]), [on_time_row]
    )
    deliveries_df = ingest_batch("second.parquet", [1, 2], [(3, 1), (9, 1), (10, 3)])
    assert_rows_equal(
        deliveries_df, [on_time_row, (7, 2, None, 6, True), (9, 1, None, 8, True)]
    )
    assert not list((tmp_path / "out" / "checkpoints").glob("*/state"))

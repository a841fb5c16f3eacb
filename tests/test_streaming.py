"""Streaming order ingestion keeps the first row per order whatever the landing order."""

from __future__ import annotations

import datetime as dt

from basketry.streaming.order_ingest import stream_order_ingest
from tests.fixtures import order, raw


def _land(spark, rows, folder):
    raw(spark, "orders", rows).coalesce(1).write.mode("overwrite").parquet(folder)


def test_first_row_wins_across_batches_and_restarts(spark, tmp_path):
    t = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    first = [order("O1", "C1", "2025-02-27", "Completed", ingest_seq=1, loaded_at=late),  # lands last, but first
             order("O2", "C2", "2025-02-28", "Shipped", ingest_seq=2, loaded_at=t)]
    resent = [order(" O1", "C1", "2025-02-27", "Returned", ingest_seq=7, loaded_at=t),    # re-sent id, lands first
              order("O2", "C2", "2025-02-28", "Shipped", ingest_seq=2, loaded_at=t),      # copy of a row
              order("O3", "C3", "2025-03-01", "Completed", ingest_seq=3, loaded_at=t)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, resent, f"{landing}/a")
    partial = {r.order_id: r for r in stream_order_ingest(spark, landing, out, max_files_per_trigger=1).collect()}
    assert partial["O1"].order_status == "Returned"                   # only the re-sent row so far
    _land(spark, first, f"{landing}/b")                               # more files land; the job restarts
    got = {r.order_id: r for r in stream_order_ingest(spark, landing, out, max_files_per_trigger=1).collect()}
    again = {r.order_id: r for r in stream_order_ingest(spark, landing, out).collect()}
    assert got == again
    assert sorted(got) == ["O1", "O2", "O3"]
    assert got["O1"].order_status == "Completed" and got["O1"].ingest_seq == 1
    assert spark.read.parquet(f"{out}/landed").count() == 5            # every landed row taken exactly once

"""The change-feed stream's stored catalog: late messages, deletes, re-run batches and restarts."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from reelhouse.plans import updates as U
from reelhouse.schema import UPDATE_SCHEMA
from reelhouse.streaming import jobs as S
from reelhouse.streaming.common import run
from tests.conftest import raw_frame


def message(update_id, show_id, change, sent, received, title=None):
    record = [None] * 11
    if change == "upsert":
        record = ["Movie", title, None, None, None, None, 2020, None, "90 min", None, None]
    return (update_id, show_id, change, datetime(2025, 1, sent), datetime(2025, 2, received), *record)


# Made-up catalog and feed: s1 is deleted, then an older upsert of s1 arrives late;
# s2 gets two upserts in one batch; s3 is new; s4 is never touched.
BASE = [(f"s{i}", "Movie", f"Old {i}", None, None, None, None, 2019, None, "80 min", None, None)
        for i in (1, 2, 4)]
BATCHES = [
    [message(1, "s1", "delete", 10, 1), message(2, "s2", "upsert", 3, 1, "Two a"),
     message(3, "s2", "upsert", 4, 1, "Two b")],
    [message(4, "s1", "upsert", 5, 2, "One late"), message(5, "s3", "upsert", 6, 2, "Three"),
     message(5, "s3", "upsert", 6, 2, "Three")],
]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upserts_match_the_batch_merge(spark, scratch_dir):
    base = raw_frame(spark, BASE)
    out = os.path.join(scratch_dir, "out")
    S.load_catalog(base, out)
    frames = [spark.createDataFrame(b, UPDATE_SCHEMA) for b in BATCHES]
    for frame in frames:
        S.upsert_winners(U.winning_messages(frame), out)
    S.upsert_winners(U.winning_messages(frames[1]), out)  # a re-run batch
    everything = frames[0].unionByName(frames[1])
    assert rows(S.current_catalog(spark, out)) == rows(U.merge_updates(base, everything))
    titles = {r.show_id: r.title for r in S.current_catalog(spark, out).collect()}
    assert titles == {"s2": "Two b", "s3": "Three", "s4": "Old 4"}


def test_stream_resumes_from_its_checkpoint(spark, scratch_dir):
    base = raw_frame(spark, BASE)
    landing, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("landing", "out", "checkpoint"))
    for i, batch in enumerate(BATCHES):
        spark.createDataFrame(batch, UPDATE_SCHEMA).write.parquet(f"{landing}/delivery={i}")
        run(S.start_catalog_updates(spark, f"{landing}/*", base, out, checkpoint))
    run(S.start_catalog_updates(spark, f"{landing}/*", base, out, checkpoint))  # nothing new
    everything = spark.createDataFrame(BATCHES[0] + BATCHES[1], UPDATE_SCHEMA)
    assert rows(S.current_catalog(spark, out)) == rows(U.merge_updates(base, everything))


def test_a_stop_before_the_switch_loses_no_title(spark, scratch_dir, monkeypatch):
    base = raw_frame(spark, BASE)
    landing, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("landing", "out", "checkpoint"))
    S.load_catalog(base, out)
    before = rows(S.current_catalog(spark, out))
    spark.createDataFrame(BATCHES[0], UPDATE_SCHEMA).write.parquet(f"{landing}/delivery=0")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(S.Store, "commit", stop)
        with pytest.raises(StreamingQueryException):
            run(S.start_catalog_updates(spark, f"{landing}/*", base, out, checkpoint))
    assert rows(S.current_catalog(spark, out)) == before
    run(S.start_catalog_updates(spark, f"{landing}/*", base, out, checkpoint))
    merged = U.merge_updates(base, spark.createDataFrame(BATCHES[0], UPDATE_SCHEMA))
    assert rows(S.current_catalog(spark, out)) == rows(merged)


def test_day_counts_include_messages_that_come_weeks_late(spark, scratch_dir):
    landing, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("landing", "out", "checkpoint"))
    # Made-up deliveries whose arrival times run backwards, with one repeat; the stream restarts for each.
    deliveries = [[message(1, "s1", "delete", 10, 25), message(2, "s2", "delete", 10, 26)],
                  [message(3, "s3", "delete", 10, 11), message(1, "s1", "delete", 10, 25)],
                  [message(4, "s4", "delete", 9, 10), message(5, "s5", "delete", 10, 12)]]
    for i, delivery in enumerate(deliveries):
        spark.createDataFrame(delivery, UPDATE_SCHEMA).write.parquet(f"{landing}/delivery={i}")
        run(S.start_daily_change_counts(spark, f"{landing}/*", out, checkpoint))
    counts = {r.sent_day.day: r.messages for r in S.daily_counts(spark, out).collect()}
    assert counts == {9: 1, 10: 4}

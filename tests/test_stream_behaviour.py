from __future__ import annotations

import json
import os

import pytest

from adlytics.sources.record_feed import read_record_feed
from adlytics.streaming import jobs
from adlytics.streaming.sources import read_record_files
from tests.streams import RecordFiles, clicks


def _stream(spark, feed: RecordFiles):
    return read_record_files(spark, feed.folder, max_files_per_trigger=1)


def _blacklist_run(spark, root, feed, stored=("999",), threshold=30):
    tables = jobs.BlacklistTables.at(f"{root}/tables")
    stored_df = spark.createDataFrame([(u,) for u in stored], "userid string")
    jobs.finish(jobs.ad_blacklist(_stream(spark, feed), stored_df, tables, f"{root}/ck", threshold))
    listed = {r.userid: r.origin for r in tables.final_black_list(spark).collect()}
    counts = {(r.dt, r.userid, r.adid): r["count"] for r in tables.user_ad_count.current(spark).collect()}
    return listed, counts


def test_ban_is_reached_across_batches_and_restart(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    feed.add(clicks(29, "u1", "A"))
    feed.add(clicks(1, "u1", "A", ms=100))
    listed, counts = _blacklist_run(spark, scratch, feed)
    assert listed == {"999": "stored", "u1": "stream"}
    # A later batch after a restart is ignored for the banned user.
    feed.add(clicks(5, "u1", "A", ms=200) + clicks(3, "u2", "B"))
    listed, counts = _blacklist_run(spark, scratch, feed)
    assert listed == {"999": "stored", "u1": "stream"}
    day = next(iter(counts))[0]
    assert counts[(day, "u1", "A")] == 30
    assert counts[(day, "u2", "B")] == 3


def test_one_large_batch_and_near_misses(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    feed.add(clicks(35, "u1", "A") + clicks(29, "u2", "A") + clicks(29, "u2", "B")
             + clicks(29, "u3", "A") + clicks(29, "u3", "A", day=1) + clicks(40, "999", "A"))
    listed, counts = _blacklist_run(spark, scratch, feed)
    assert listed == {"999": "stored", "u1": "stream"}
    assert sorted(v for (d, u, a), v in counts.items() if u == "u1") == [35]
    assert not any(u == "999" for (_, u, _) in counts)


def test_banned_set_does_not_depend_on_batching(spark, scratch):
    rows = clicks(20, "a", "X") + clicks(12, "b", "Y") + clicks(20, "a", "X", ms=50) + clicks(19, "b", "Y")
    one = RecordFiles(f"{scratch}/one")
    one.add(rows)
    many = RecordFiles(f"{scratch}/many")
    for i in range(0, len(rows), 7):
        many.add(rows[i:i + 7])
    a, _ = _blacklist_run(spark, f"{scratch}/r1", one, threshold=30)
    b, _ = _blacklist_run(spark, f"{scratch}/r2", many, threshold=30)
    assert a == b == {"999": "stored", "a": "stream", "b": "stream"}


def test_daily_counts_merge_and_continue_after_restart(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    feed.add(clicks(3, "u", "A") + ["bad record", None])  # invalid records made up for the test
    table = jobs.daily_counts_table(f"{scratch}/daily")
    day = "2024-10-04"
    stored = spark.createDataFrame([(day, "North", "Town", "A", 10), (day, "South", "Port", "B", 4)],
                                   "dt string, area string, city string, adid string, count bigint")

    def run():
        jobs.finish(jobs.ad_daily_counts(_stream(spark, feed), stored, table, f"{scratch}/ck"))
        return {(r.area, r.adid): r["count"] for r in table.totals(spark).collect()}

    assert run() == {("North", "A"): 13, ("South", "B"): 4}
    feed.add(clicks(2, "v", "A", ms=5))
    assert run() == {("North", "A"): 15, ("South", "B"): 4}


def test_ingest_restart_has_no_repeats(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    feed.add(clicks(3, "u", "A") + ["1 2 3", None])  # made-up records too short to parse
    path = f"{scratch}/clicks"
    jobs.finish(jobs.ingest_clicks(_stream(spark, feed), path, f"{scratch}/ck"))
    feed.add(clicks(2, "u", "B"))
    jobs.finish(jobs.ingest_clicks(_stream(spark, feed), path, f"{scratch}/ck"))
    got = jobs.ingested(spark, path)
    assert got.count() == 5
    assert got.select("kafka_partition", "record_offset").distinct().count() == 5
    assert jobs.ingested(spark, path, accepted=False).count() == 2


def _joined(spark, feed: RecordFiles, root: str, files_per_batch: int = 1) -> list:
    table = jobs.deliveries_table(f"{root}/deliveries")
    jobs.finish(jobs.log_deliveries(read_record_files(spark, feed.folder, files_per_batch), table, f"{root}/ck"))
    return jobs.join_deliveries(table.all_rows(spark), table.all_rows(spark)).collect()


def test_join_is_linear_in_the_deliveries_of_a_value(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    base = 1_700_000_001_000  # a multiple of 3 s: a window starts here
    feed.add(["v"] * 4 + ["w", "w", "single"], arrival_ms=base)  # made-up repeated deliveries
    rows = _joined(spark, feed, f"{scratch}/one")
    by_value = {}
    for r in rows:
        by_value.setdefault(r.value, []).append(r)
    # k deliveries of a value give k - 1 rows, all joined to one representative.
    assert {v: len(rs) for v, rs in by_value.items()} == {"v": 3, "w": 1}
    for rs in by_value.values():
        assert len({r.first_offset for r in rs}) == 1
        assert all(r.first_offset != r.second_offset for r in rs)


def test_join_pairs_values_across_batches_in_one_window(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    base = 1_700_000_001_000  # a multiple of 3 s: a window starts here
    feed.add(["dup value", "single"], arrival_ms=base)
    feed.add(["dup value"], arrival_ms=base + 1_000)   # same 3 s window, next batch
    feed.add(["dup value"], arrival_ms=base + 3_500)   # next window: no pair with the first two
    feed.add(["other"], arrival_ms=base + 600_000)
    feed.add(["single"], arrival_ms=base + 2_000)      # ten minutes late
    for files_per_batch in (1, 100):
        rows = _joined(spark, feed, f"{scratch}/{files_per_batch}", files_per_batch)
        assert sorted((r.first_offset, r.second_offset) for r in rows) == [(0, 2), (1, 5)]


def test_a_second_stream_cannot_reuse_batch_numbers(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    feed.add(["a", "a", "a"])
    table = jobs.deliveries_table(f"{scratch}/t")
    for _ in range(2):  # a restart goes on with the same stream
        jobs.finish(jobs.log_deliveries(_stream(spark, feed), table, f"{scratch}/first"))
    with pytest.raises(Exception, match="another stream"):
        jobs.finish(jobs.log_deliveries(_stream(spark, feed), table, f"{scratch}/second"))
    assert table.all_rows(spark).count() == 3


def test_users_stored_between_batches_are_listed_and_no_longer_counted(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    stored = ["999"]

    def load(session):
        return session.createDataFrame([(u,) for u in stored], "userid string")

    tables = jobs.BlacklistTables.at(scratch)
    for _ in range(2):
        feed.add(clicks(20, "7", "A"))
        jobs.finish(jobs.ad_blacklist(_stream(spark, feed), load(spark), tables, f"{scratch}/ck", load_stored=load))
        stored.append("7")
    assert sorted(tuple(r) for r in tables.final_black_list(spark).collect()) == [("7", "stored"), ("999", "stored")]
    assert [r["count"] for r in tables.user_ad_count.current(spark).collect()] == [20]


def test_custom_source_delivers_files_of_any_name_once(spark, scratch):
    for run in range(3):
        spark.range(run * 100, run * 100 + 100, 1, 4).selectExpr(
            "'t' AS topic", "0 AS kafka_partition", "id AS record_offset", "current_timestamp() AS record_ts", "string(id) AS value"
        ).write.mode("append").parquet(f"{scratch}/drop")
        jobs.finish(jobs.capture_records(read_record_feed(spark, f"{scratch}/drop"), f"{scratch}/out", f"{scratch}/ck"))
        assert sorted(r.record_offset for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(run * 100 + 100))


def test_subscriber_reads_only_its_topic(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from adlytics.streaming.sources import subscribe

    feed = RecordFiles(f"{scratch}/feed")
    feed.add(["a", "b"])
    other = pq.read_table(os.path.join(feed.folder, "part-00000.parquet"))
    other = other.set_column(0, "topic", pa.array(["other-topic"] * other.num_rows))
    pq.write_table(other, os.path.join(feed.folder, "part-00001.parquet"))
    records = subscribe(spark, "ad-clicks", path=feed.folder)
    jobs.finish(jobs.capture_records(records, f"{scratch}/out", f"{scratch}/ck"))
    got = spark.read.parquet(f"{scratch}/out")
    assert sorted(r.value for r in got.collect()) == ["a", "b"]


def test_live_trigger_processes_new_files_until_stopped(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    feed.add(clicks(2, "u", "A"))
    table = jobs.daily_counts_table(f"{scratch}/daily")
    stored = spark.createDataFrame([], "dt string, area string, city string, adid string, count bigint")
    query = jobs.ad_daily_counts(_stream(spark, feed), stored, table, f"{scratch}/ck",
                                 trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        feed.add(clicks(3, "u", "A", ms=10))
        query.processAllAvailable()
    finally:
        query.stop()
    assert [r["count"] for r in table.totals(spark).collect()] == [5]


def _forget_last_commit(checkpoint: str) -> int:
    """Makes the stream re-run its last batch, as after a crash between the sink
    write and the commit record."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return last


def test_rerun_of_a_written_batch_counts_once(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    feed.add(clicks(2, "u", "A"))
    feed.add(clicks(3, "u", "A", ms=10) + clicks(1, "v", "B"))
    table = jobs.daily_counts_table(f"{scratch}/daily")
    stored = spark.createDataFrame([], "dt string, area string, city string, adid string, count bigint")

    def run():
        jobs.finish(jobs.ad_daily_counts(_stream(spark, feed), stored, table, f"{scratch}/ck"))
        return sorted((r.adid, r["count"]) for r in table.totals(spark).collect())

    first = run()
    assert _forget_last_commit(f"{scratch}/ck") == 1
    assert run() == first == [("A", 5), ("B", 1)]


def test_blacklist_rerun_of_a_written_batch_counts_once(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    feed.add(clicks(20, "u1", "A"))
    feed.add(clicks(10, "u1", "A", ms=100) + clicks(4, "u2", "A"))
    first = _blacklist_run(spark, scratch, feed)
    _forget_last_commit(f"{scratch}/ck")
    again = _blacklist_run(spark, scratch, feed)
    assert again == first
    assert first[0] == {"999": "stored", "u1": "stream"}


def test_published_clicks_stream_back_as_the_same_clicks(spark, medium, scratch):
    from adlytics.plans import ads
    from adlytics.streaming.sources import publish_record_files

    clicks_df = ads.parse_ad_clicks(spark.read.parquet(f"{medium}/ad_click_file.parquet"))
    publish_record_files(ads.click_records(clicks_df), f"{scratch}/topic", partitions=4)
    records = spark.read.parquet(f"{scratch}/topic")
    assert records.select("kafka_partition", "record_offset").distinct().count() == records.count()
    jobs.finish(jobs.ingest_clicks(read_record_files(spark, f"{scratch}/topic"), f"{scratch}/clicks",
                                   f"{scratch}/ck"))
    back = jobs.ingested(spark, f"{scratch}/clicks").select(*ads.CLICK_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clicks_df.collect()))


def test_topic_capture_resumes_after_the_last_committed_offset(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    feed.add(["a", "b"])
    jobs.finish(jobs.capture_records(_stream(spark, feed), f"{scratch}/out", f"{scratch}/ck"))
    feed.add(["c"])
    jobs.finish(jobs.capture_records(_stream(spark, feed), f"{scratch}/out", f"{scratch}/ck"))
    got = spark.read.parquet(f"{scratch}/out")
    assert sorted((r.record_offset, r.value) for r in got.collect()) == [(0, "a"), (1, "b"), (2, "c")]

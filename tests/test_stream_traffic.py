from __future__ import annotations

import random

from adlytics.streaming import jobs, traffic
from adlytics.streaming.sources import read_line_files, read_record_files
from tests.streams import BASE_MS, RecordFiles

MINUTE = 60_000


def _sessions(clicks):
    """Sessions of (user, ms, ad) clicks, one click after the other."""
    found, last = [], {}
    for user, ms, ad in sorted(clicks):
        session = last.get(user)
        if session is None or ms - session["ended"] >= 30 * MINUTE:
            session = last[user] = {"user": user, "started": ms, "clicks": 0, "ads": set()}
            found.append(session)
        session["ended"] = ms
        session["clicks"] += 1
        session["ads"].add(ad)
    return sorted((s["user"], s["started"], s["ended"], s["clicks"], len(s["ads"])) for s in found)


def _stored_sessions(spark, parts):
    rows = traffic.click_sessions(parts.all_rows(spark)).selectExpr("user_id", "unix_millis(started)", "unix_millis(ended)", "clicks", "ads")
    return sorted((u, s - BASE_MS, e - BASE_MS, c, a) for u, s, e, c, a in rows.collect())


def test_late_clicks_extend_and_merge_sessions_across_restarts(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    parts = traffic.session_parts_table(f"{scratch}/parts")
    clicks = []

    def arrive(*more):
        # Clicks made up for the test.
        clicks.extend(more)
        feed.add([f"{BASE_MS + ms} North Town {user} {ad}" for user, ms, ad in more])
        records = read_record_files(spark, feed.folder, max_files_per_trigger=1)
        jobs.finish(traffic.ad_click_sessions(records, parts, f"{scratch}/checkpoint"))
        assert _stored_sessions(spark, parts) == _sessions(clicks)

    arrive(("u", 0, "A"), ("u", 50 * MINUTE, "B"), ("v", 0, "A"), ("v", 30 * MINUTE, "A"))
    arrive(("u", 25 * MINUTE, "A"))  # late: joins the two sessions of u
    arrive(("v", 30 * MINUTE - 1, "A"), ("v", -3 * 24 * 60 * MINUTE, "C"))
    rng = random.Random(5)
    arrive(*((rng.choice("uvw"), rng.randint(-500, 3000) * MINUTE, rng.choice("ABC")) for _ in range(200)))


def test_two_streams_meet_in_their_intervals(spark, scratch):
    feed = RecordFiles(f"{scratch}/feed")
    feed.add([f"{BASE_MS + ms} North Town u A" for ms in (0, 1, 10 * MINUTE)])
    # Log lines made up for the test; the tests' base time is 2024-10-04.
    lines = ["_".join(["2024-10-04", "7", s, "1", f"2024-10-04 {t}", "null", "-1", "-1", orders, "null", "null", "null", "3"])
             for s, t, orders in [("s", "00:00:00", "null"), ("s", "00:09:59", "5"), ("t", "00:00:00", "null"), ("s", "01:00:00", "5")]]
    spark.createDataFrame([(line,) for line in [*lines, "short_line"]], "line string").write.parquet(f"{scratch}/lines")
    ads, shop = traffic.ad_traffic_table(f"{scratch}/ads"), traffic.shop_traffic_table(f"{scratch}/shop")
    for _ in range(2):  # the second run finds nothing new
        jobs.finish(traffic.ad_traffic(read_record_files(spark, feed.folder), ads, f"{scratch}/ads-checkpoint"))
        jobs.finish(traffic.shop_traffic(read_line_files(spark, f"{scratch}/lines"), shop, f"{scratch}/shop-checkpoint"))
        rows = traffic.traffic_side_by_side(ads.all_rows(spark), shop.all_rows(spark)).selectExpr("(unix_millis(started)) AS ms", "ad_clicks", "sessions", "orders")
        assert sorted(((r.ms - BASE_MS) // MINUTE, r.ad_clicks, r.sessions, r.orders) for r in rows.collect()) == [(0, 2, 2, 1), (10, 1, 0, 0), (60, 0, 1, 1)]

"""Every web KPI on six made-up events, and feeds, words and places, with results worked out by hand."""

import datetime as dt

import pytest

from wayfarer.operators import feed, kpi as K, text as X, weblog as W

ONE, TWO = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


@pytest.fixture(scope="module")
def events(spark):
    at = lambda day, *time: dt.datetime(2026, 3, day, *time)
    rows = [(at(1, 1), "e_pv", "web", "u1", "m1", "s1", "Chrome", "1", "C", "http://a.com/x", "k1"),
            (at(1, 1, 0, 30), "e_pv", "web", "u1", "m1", "s1", "Chrome", "1", "C", None, "k2"),
            (at(1, 2), "e_pv", "ios", "u2", None, "s2", "Safari", "2", "D", None, "k3"),
            (at(2, 3), "e_pv", "ios", "u1", "m1", "s3", "Safari", "2", "C", "http://b.com", "k4"),
            (at(2, 3, 59, 59, 500_000), "e_e", "ios", "u1", "m1", "s3", "Safari", "2", "C", None, "k5"),
            (at(2, 4, 0, 1), "e_pv", None, "u3", "m2", "s4", None, None, "E", None, "k6")]
    rows = [(*r[:8], "N", "P", *r[8:]) for r in rows]
    return spark.createDataFrame(rows, "s_time timestamp, en string, pl string, u_ud string, u_mid string, u_sd string, browser string, "
                                 "browser_v string, country string, province string, city string, p_ref string, row_key string").cache()


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def platforms(df, *measures):
    return rows(df.where("grain = 'platform'"), "day", "platform", *measures)


def test_daily_measures(events):
    users = [(ONE, "all", 2), (ONE, "ios", 1), (ONE, "web", 1), (TWO, "all", 2), (TWO, "ios", 1), (TWO, "unknown", 1)]
    members = [(ONE, "all", 1), (ONE, "web", 1), (TWO, "all", 1), (TWO, "ios", 1)]
    new = [(ONE, "all", 1), (ONE, "web", 1), (TWO, "all", 1), (TWO, "unknown", 1)]
    sessions = [(ONE, "all", 2, 30), (ONE, "ios", 1, 0), (ONE, "web", 1, 30), (TWO, "all", 2, 3599), (TWO, "ios", 1, 3599), (TWO, "unknown", 1, 0)]
    assert platforms(K.active_users(events), "active_users") == users
    assert platforms(K.active_members(events), "active_members") == members
    assert platforms(K.new_members(events), "new_members") == new
    assert platforms(K.session_stats(events), "sessions", "sessions_length") == sessions
    assert platforms(K.repeat_visitors(events), "repeat_visitors") == [(TWO, "all", 1), (TWO, "ios", 1)]
    assert rows(K.page_views(events).where("platform = 'all' and browser_version = 'all'"), "day", "browser", "pv") == [
        (ONE, "Chrome", 2), (ONE, "Safari", 1), (TWO, "Safari", 1), (TWO, "unknown", 1)]
    together = K.daily_measures(K.visits(events))
    for name, want in (("active_users", users), ("active_members", members), ("new_members", new)):
        assert platforms(together.where(f"{name} > 0"), name) == want
    assert platforms(together, "sessions", "sessions_length") == sessions and together.where("new_install_users > 0").isEmpty()


def test_hourly_measures(events):
    def hours(df):
        return {(r.day, r.platform): {h: r[f"hour_{h:02d}"] for h in range(24) if r[f"hour_{h:02d}"]} for r in df.collect()}

    users = {(ONE, "all"): {1: 1, 2: 1}, (ONE, "web"): {1: 1}, (ONE, "ios"): {2: 1}, (TWO, "all"): {3: 1, 4: 1}, (TWO, "ios"): {3: 1}, (TWO, "unknown"): {4: 1}}
    assert hours(K.hourly_active_users(events)) == users == hours(K.hourly_sessions(events))
    lengths = hours(K.hourly_session_length(events))
    assert lengths[ONE, "web"] == {1: 30} and lengths[TWO, "all"] == {3: 3599} and lengths[TWO, "unknown"] == {}


def test_places_and_sources_of_visits(events):
    places = K.location_stats(events).where("platform = 'all'")
    assert rows(places, "day", "city", "active_users", "sessions", "bounce_sessions") == [
        (ONE, "C", 1, 1, 0), (ONE, "D", 1, 1, 1), (TWO, "C", 1, 1, 1), (TWO, "E", 1, 1, 1)]
    hosts = [(ONE, "a.com", 1, 1), (ONE, "direct", 1, 1), (TWO, "b.com", 1, 1), (TWO, "direct", 1, 1)]
    assert rows(K.inbound_stats(events).where("platform = 'all'"), "day", "inbound", "active_users", "sessions") == hosts
    bounces = [(ONE, "a.com", 0), (ONE, "direct", 1), (TWO, "b.com", 1), (TWO, "direct", 1)]
    assert rows(K.inbound_bounces(events).where("platform = 'all'"), "day", "inbound", "bounce_sessions") == bounces


def test_feeds(spark):
    log = [(1, 100, "follow", "a", "b", None), (2, 110, "follow", "c", "b", None), (3, 120, "unfollow", "c", "b", None),
           (4, 130, "post", "b", None, "one"), (5, 130, "post", "b", None, "two"), (6, 140, "post", "b", None, "three"),
           (7, 150, "post", "b", None, ""), (8, 160, "unfollow", "d", "b", None), (9, 170, "follow", "a", "a", None)]
    log = spark.createDataFrame(log, "activity_id long, ts_ms long, kind string, actor string, target string, content string")
    posts, edges = feed.publish_posts(log), feed.follow_graph(log)
    assert rows(posts, "post_id", "content") == [("b_130", "two"), ("b_140", "three"), ("b_150", "")]
    assert rows(edges) == [("a", "a"), ("a", "b")] and rows(feed.ended_follows(log)) == [("c", "b")]
    inbox = feed.feed_inboxes(posts, edges)
    assert rows(inbox, "reader", "post_id") == [("a", "b_140"), ("a", "b_150")]
    assert feed.unfollow_inboxes(inbox, edges).isEmpty()


def test_words_phones_and_ads(spark):
    lines = lambda *values: spark.createDataFrame([(v,) for v in values], "value string")
    assert rows(X.word_count(lines("a  b", "a A", ""))) == [("A", 1), ("a", 2), ("b", 1)]
    phones = lines("1\t136\tip\thost\t10\t20\t200", "2\t136\tip\t1\t2\t200", "3\t137\tip\tx\t2\t200", "4\t138", "5\t139\tip\thost\tkind\t7\t0\t404")
    assert rows(X.phone_traffic(phones)) == [("136", 11, 22, 33), ("139", 7, 0, 7)]
    ads = lines(*["1 p c u x"] * 2, "1 p c u y", "1 p c u b", "1 q c u y", "1 q c u", "1 p c u x z")
    assert rows(X.top_ads(ads, 2)) == [("p", 1, "x", 3), ("p", 2, "b", 1), ("q", 1, "y", 1)]


def test_address_ranges(spark):
    ranges = spark.createDataFrame([(256, 511, "东省海市", "net"), (70_000, 200_000, "北京市西区", None), (200_001, 200_001, "elsewhere", "")],
                                   "ip_start long, ip_end long, location string, area string")
    ips = spark.createDataFrame([("0.0.1.0",), ("0.0.1.255",), ("0.0.2.0",), ("0.2.0.0",), ("0.3.13.65",), ("1.2.3",), ("0.0.1.256",)], "ip string")
    assert dict(rows(W.locate_ips(ips, ranges), "ip", "location")) == {
        "0.0.1.0": "东省海市", "0.0.1.255": "东省海市", "0.0.2.0": None, "0.2.0.0": "北京市西区", "0.3.13.65": "elsewhere", "1.2.3": None, "0.0.1.256": None}
    assert rows(W.normalize_region(ranges)) == [(200_001, "unknown", "unknown", "unknown"), (256, "中国", "东省", "海市"), (70_000, "中国", "北京市", "西区")]
    assert rows(W.ranges_for_place(ranges, "市"), "start_ip", "end_ip") == [("0.0.1.0", "0.0.1.255"), ("0.1.17.112", "0.3.13.64")]
    assert rows(W.ranges_for_place(ranges, "net"), "ip_start") == [(256,)]


def test_sessions_end_after_six_minutes(spark):
    at = lambda s: dt.datetime(2026, 3, 1, 23, 50) + dt.timedelta(seconds=s)
    seen = [("u", 0), ("u", 360), ("u", 721), ("u", 1_000), ("v", 5), ("v", 5), (None, 1)]
    events = spark.createDataFrame([(u, at(s), f"k{i}") for i, (u, s) in enumerate(seen)], "u_ud string, s_time timestamp, row_key string")
    got = rows(W.sessionize(events), "u_ud", "session_no", "session_start", "session_end", "events", "is_first")
    assert got == [("u", 1, at(0), at(360), 2, True), ("u", 2, at(721), at(1_000), 2, False), ("v", 1, at(5), at(5), 2, True)]


def test_payload_rules(spark):
    base = {"en": None, "oid": None, "cut": None, "pt": None, "cua": None, "u_mid": None, "ca": None, "ac": None, "du": None}
    cases = [({"en": "e_crt", "oid": "1", "cut": "R", "pt": "card", "cua": "12.50"}, "12.50", None, True),
             ({"en": "e_crt", "oid": "1", "cut": "R", "pt": "card", "cua": "12,50"}, None, None, False),
             ({"en": "e_crt", "oid": "1", "cut": "R", "cua": "1"}, "1.00", None, False), ({"en": "e_cs", "oid": "1", "u_mid": "m"}, None, None, True),
             ({"en": "e_cr", "oid": " ", "u_mid": "m"}, None, None, False), ({"en": "e_e", "ca": "c", "ac": "a", "du": "-5"}, None, -5, True),
             ({"en": "e_e", "ca": "c", "ac": "a", "du": "5s"}, None, None, False), ({"en": "e_l"}, None, None, True), ({"en": "other"}, None, None, False)]
    events = spark.createDataFrame([(i, *(base | c[0]).values()) for i, c in enumerate(cases)], "row_key int, " + ", ".join(f"{c} string" for c in base))
    got = [(r.amount and str(r.amount), r.duration, r.is_valid) for r in W.typed_events(events).orderBy("row_key").collect()]
    assert got == [tuple(c[1:]) for c in cases]

"""The life cycle of web orders on made-up events."""

import datetime as dt

from wayfarer.operators import weblog as W


def test_orders_take_the_earliest_event_of_each_kind(spark):
    at = lambda h: dt.datetime(2026, 3, 1, h)
    rows = [
        ("o1", "e_crt", at(5), "k2", "7.50", "RMB", "card"), ("o1", "e_crt", at(4), "k2", "12,50", "USD", "cash"),
        ("o1", "e_crt", at(4), "k1", "3.5", None, "card"), ("o1", "e_cs", at(7), "k3", None, None, None),
        ("o1", "e_cs", at(6), "k4", None, None, None), ("o1", "e_cr", at(3), "k5", None, None, None),
        ("o2", "e_cs", at(1), "k6", "9", "RMB", None), ("o3", "e_crt", at(1), "k7", "abc", "", "x"),
        ("o3", "e_crt", at(1), "k7", None, "RMB", "x"), (" ", "e_crt", at(1), "k8", "1", "RMB", "x"),
        (None, "e_cs", at(1), "k9", None, None, None), ("o4", "e_pv", at(1), "k0", None, None, None),
    ]
    events = spark.createDataFrame(rows, "oid string, en string, s_time timestamp, row_key string, cua string, cut string, pt string")
    got = {r.oid: (r.requested_at, r.paid_at, r.refunded_at, r.amount and str(r.amount), r.currency_type, r.payment_type)
           for r in W.order_payments(events.union(events)).collect()}
    assert got == {"o1": (at(4), at(6), at(3), "3.50", None, "card"), "o2": (None, at(1), None, None, None, None),
                   "o3": (at(1), None, None, None, "RMB", "x")}


def test_payments_are_credited_to_the_visit_before_them(spark):
    at = lambda h, minute=0: dt.datetime(2026, 3, 1) + dt.timedelta(hours=h, minutes=minute)
    view = lambda member, session, when, key, ref: (None, "e_pv", when, key, member, session, ref)
    pay = lambda order, member, when: (order, "e_cs", when, "k", member, None, None)
    rows = [
        view("m1", "s1", at(1), "b", "http://late.example/"), view("m1", "s1", at(1), "a", "https://First.Example:8080/x"),
        view("m1", "s1", at(30), "c", None), view("m1", "s2", at(30), "d", "http://tie.example/"),
        view("m1", "s3", at(60), "e", "http://after.example/"), view("m2", "s4", at(5), "f", " "), view("m2", None, at(6), "g", "http://x.example/"),
        view(None, "s5", at(2), "h", "http://nobody.example/"), view("m3", "s5", at(8), "i", "http://second.example/"),
        pay("o1", "m1", at(59)), pay("o1", "m1", at(70)), pay("o2", "m1", at(60)), pay("o3", "m1", at(0, 59)), pay("o4", "m2", at(900)),
        pay("o5", "m3", at(8)), pay("o6", " ", at(8)), pay(" ", "m1", at(8)), pay("o7", "M1", at(99)), pay("o8", "m2", at(9)), pay("o8", "m1", at(9)),
        ("o1", "e_crt", at(1), "r", "m1", None, None),
    ]
    events = spark.createDataFrame(rows, "oid string, en string, s_time timestamp, row_key string, u_mid string, u_sd string, p_ref string")
    events = events.selectExpr("*", "if(en = 'e_crt', '12.5', null) as cua", "if(en = 'e_crt', 'RMB', null) as cut", "cast(null as string) as pt")
    got = W.payment_sources(events.union(events)).collect()
    assert {r.oid: (r.u_mid, r.paid_at, r.last_view_at, r.inbound) for r in got} == {
        "o1": ("m1", at(59), at(30), "first.example"), "o2": ("m1", at(60), at(60), "after.example"), "o3": ("m1", at(0, 59), None, None),
        "o4": ("m2", at(900), at(5), "direct"), "o5": ("m3", at(8), at(8), "nobody.example"), "o7": ("M1", at(99), None, None),
        "o8": ("m1", at(9), at(1), "first.example")}
    assert len(got) == 7 and [(str(r.amount), r.currency_type) for r in got if r.amount is not None] == [("12.50", "RMB")]

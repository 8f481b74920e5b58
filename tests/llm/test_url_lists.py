from datetime import date

from variantgraph.llm.url_lists import active_intervals, listed_captures

EVENTS = [
    ("spam", "bad.example", date(2025, 1, 10), "add"), ("spam", "bad.example", date(2025, 1, 10), "add"),
    ("spam", "bad.example", date(2025, 1, 12), "add"), ("spam", "BAD.example/", date(2025, 2, 1), "remove"),
    ("spam", "bad.example", date(2025, 3, 1), "add"), ("adult", "https://ok.example/x", date(2025, 1, 1), "add"),
    ("adult", None, date(2025, 1, 1), "add"), ("adult", "gone.example", date(2025, 1, 1), "remove"),
]


def test_lists_in_force_on_the_day(spark):
    events = spark.createDataFrame(EVENTS, "list string, entry string, day date, action string")
    assert sorted(r["since"] for r in active_intervals(events).collect()) == [date(2025, 1, 1), date(2025, 1, 10), date(2025, 3, 1)]
    captures = [
        (1, "http://www.Bad.example/p?q=1", date(2025, 1, 9), []), (2, "http://www.bad.example/p", date(2025, 1, 10), ["spam"]),
        (3, "http://bad.example", date(2025, 1, 31), ["spam"]), (4, "http://bad.example", date(2025, 2, 1), []),
        (5, "http://bad.example:81/", date(2026, 1, 1), ["spam"]), (6, "http://notbad.example/", date(2026, 1, 1), []),
        (7, "https://ok.example/x/y", date(2025, 1, 1), ["adult"]), (8, "https://ok.example/xy", date(2025, 1, 1), []),
        (9, None, date(2025, 1, 1), []), (10, "not a url", date(2025, 1, 1), []), (11, "http://bad.example", None, []),
        (3, "http://bad.example", date(2025, 1, 31), ["spam"]),
    ]
    rows = spark.createDataFrame([(i, u, d, "clash") for i, u, d, _ in captures], "page_id long, url string, fetched_on date, list string")
    found = listed_captures(rows, events).collect()
    assert sorted((r["page_id"], r["lists"]) for r in found) == sorted((i, x) for i, _, _, x in captures)
    assert all(r["blocked"] == bool(r["lists"]) for r in found)
    assert listed_captures(rows.limit(0), events).count() == 0
    assert listed_captures(rows, events.limit(0)).where("blocked").count() == 0

"""Captures are judged by the list entries active at their fetch time, as in a row-by-row replay."""

import random
from datetime import datetime, timedelta

from sentiframe.llm.url_filter import filter_urls, url_host, validity_intervals

DAY = datetime(2026, 1, 1)


def test_matches_a_replay(spark):
    # Domains, entries and captures made up for the test.
    rng = random.Random(2)
    domains = ["a.example", "b.a.example", "c.example", "example", "x.c.example"]
    entries = [
        (rng.choice(domains), rng.choice(["ads", "spam"]), DAY + timedelta(days=rng.randrange(30)), rng.random() < 0.6)
        for _ in range(60)
    ]
    hosts = ["a.example", "b.a.example", "z.b.a.example", "c.example", "other.test", "xa.example"]
    captures = [(i, f"https://{rng.choice(hosts)}/{i}", DAY + timedelta(days=rng.randrange(-2, 33))) for i in range(400)]

    def listed(domain, name, at):
        past = [(d, on) for x, n, d, on in entries if (x, n) == (domain, name) and d <= at]
        return bool(past) and max(past)[1]

    cap = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    ent = spark.createDataFrame(entries, "domain string, list_name string, dated timestamp, listed boolean")
    got = {r.page_id: r for r in filter_urls(cap, ent).collect()}
    assert len(got) == len(captures)
    for i, url, at in captures:
        host = url.split("/")[2]
        found = [(-len(d), n, d) for d in domains for n in ("ads", "spam") if (host == d or host.endswith("." + d)) and listed(d, n, at)]
        want = (True, min(found)[2], min(found)[1]) if found else (False, None, None)
        assert (got[i].blocked, got[i].listed_domain, got[i].list_name) == want


def test_odd_rows(spark):
    urls = [None, "", "no url", "//u:p@A.Example.:80/x", "ftp://a.example?q", "http://[::1]/", "mailto:x@a.example"]
    cap = spark.createDataFrame([(u, DAY, "old") for u in urls] * 2 + [("http://a.example", None, "")], "url string, fetched_at timestamp, blocked string")
    ent = spark.createDataFrame(
        [(".A.example. ", "ads", DAY, True), ("a.example", "ads", DAY, False), (None, "ads", DAY, True), ("b", None, None, None)],
        "domain string, list_name string, dated timestamp, listed boolean",
    )
    assert [tuple(r) for r in validity_intervals(ent).collect()] == [("a.example", "ads", DAY, None)]
    rows = filter_urls(cap, ent).collect()
    assert len(rows) == 15 and sum(r.blocked for r in rows) == 4
    assert {r.host for r in cap.select(url_host().alias("host")).collect()} == {None, "a.example", "["}
    assert not any(r.blocked for r in filter_urls(cap, ent.filter("false")).collect())
    assert filter_urls(cap.filter("false"), ent).count() == 0

"""Rules and aliases of URLs against following every link, on addresses made up for the tests."""

import random

from opinio.llm.url_filters import judge_urls, page_links

RULES = [("org/", "allow"), ("bad.org/", "block"), ("bad.org/good", "allow"), ("com/x/", "block"), ("a.b.com/x/y", "allow"), (None, "block")]


def parts(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    at = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host = rest[:at].lower()
    tail = rest[at:].split("#")[0]
    return host, tail.split("?")[0], host + (tail if tail.startswith("/") else "/" + tail)


def rule_of(url):
    host, path, _ = parts(url)
    fitting = [(len(rule), rule, verdict) for rule, verdict in RULES if rule
               and (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith(rule[rule.index("/"):])]
    return max(fitting)[1:] if fitting else (None, None)


def follow(pages, links):
    near = {}
    for a, b in links:
        if parts(a)[2] and parts(b)[2]:
            near.setdefault(parts(a)[2], set()).add(parts(b)[2])
            near.setdefault(parts(b)[2], set()).add(parts(a)[2])
    blocked = {parts(u)[2] for u in [u for _, u in pages] + [u for link in links for u in link] if rule_of(u)[1] == "block"}
    rows = []
    for key, url in pages:
        host, path, address = parts(url)
        rule, verdict = rule_of(url)
        seen, ahead = {address}, [address]
        while ahead:
            for other in near.get(ahead.pop(), set()) - seen:
                seen.add(other)
                ahead.append(other)
        linked = address in near and seen & blocked
        rows.append((key, host, path, rule, verdict or ("block" if linked else "allow")))
    return sorted(rows, key=repr)


def test_verdicts_equal_following_every_link(spark):
    draw = random.Random(2)
    hosts = ["www.bad.org", "bad.org", "fine.org", "B.com", "a.b.com", "notbad.net", "other.net", "far.net"]
    url = lambda: f"http{draw.choice(['', 's'])}://{draw.choice(hosts)}/{draw.choice(['', 'x/', 'x/y', 'good', 'z'])}{draw.randrange(30)}"
    pages = [(i, url()) for i in range(300)]
    pages += [(7, "http://other.net/1"), (None, "http://bad.org/1"), (400, None), (401, ""), (402, "no scheme"), (403, "http://Fine.ORG"),
              (404, "http://bad.org?q=/good"), (405, "x://bad.org/good#a?b"), (406, "http://" + "a." * 20_000 + "com/x/"), (407, "http://far.net/" + "y" * 100_000)]
    links = [(draw.choice(pages)[1], url() + draw.choice(["", "#top"])) for _ in range(120)] + [(None, "http://bad.org/"), ("http://far.net/1", None)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, rule string")
    got = judge_urls(table, spark.createDataFrame(RULES, "rule string, verdict string"),
                     spark.createDataFrame(links, "from_url string, to_url string"))
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    links = [link for link in links if None not in link]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == follow(pages, links)
    none = spark.createDataFrame([], "from_url string, to_url string")
    assert judge_urls(table.limit(0), spark.createDataFrame(RULES, "rule string, verdict string"), none).collect() == []


def test_links_that_pages_declare(spark):
    pages = [("http://a.net/1", '<html><LINK href="/2?a=1&amp;b=2" rel=canonical><link rel="stylesheet" href="/s.css">'),
             ("http://a.net/3", "<meta charset='utf-8'><meta http-equiv='refresh' content='0; URL=https://b.net/'>"),
             ("http://a.net/4", '<link rel="canonical" href="//c.net/4">' * 2), ("http://a.net/5", '<link rel="canonical" href="relative">'),
             ("http://a.net/6", None), (None, '<link rel="canonical" href="/6">'), ("http://a.net/7", "<link " * 50_000)]
    got = page_links(spark.createDataFrame(pages, "url string, html string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("http://a.net/1", "http://a.net/2?a=1&b=2"), ("http://a.net/3", "https://b.net/"), ("http://a.net/4", "http://c.net/4")]

"""URL rules against plain Python, and the trees on held-out URLs."""

from __future__ import annotations

from apportion.llm.url_filter import RULES, Rule, judge_urls


def _parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    path = rest[end:]
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path[:min([i for i in map(path.find, "?#") if i >= 0], default=len(path))]


def _rule(host, path):
    fits = [r for r in RULES for name, _, rest in [r.text.partition("/")]
            if (host == name or host.endswith("." + name)) and path.startswith("/" + rest)]
    return max(fits, key=lambda r: len(r.text), default=None)


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/1?x=/en/", "http://example.org", "https://example.org/en/12#a/b",
            "http://a.example.com/fr/1", "http://b.com/de/", "http://xcom/fr/", "ftp://É.org/x", "http://h?q=http://b.org/", "http://h#/p",
            "a://b://c.org/d", "http://example.org/en/1\n2?z", "http://example.org/es"] * 2
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    for i, u in enumerate(urls):
        host, path = _parts(u)
        rule = _rule(host, path)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule and rule.text)
        assert rows[i].verdict == rule.verdict if rule else rows[i].verdict in ("allow", "block")


def test_trees_learn_from_the_rules(spark):
    # invented: blocked sites have long numeric paths
    rows = []
    for i in range(900):
        bad = i % 3 == 0
        site = ("bad.test", "good.test", "other.net")[i % 3 if i < 600 else 2]
        rows.append((i, f"http://{site}/" + (f"{i * 7919:012d}/{i * 31:09d}" if bad else "news/story"), bad))
    rules = (Rule("bad.test/", "block"), Rule("good.test/", "allow"))
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), rules).collect()
    unknown = [r for r in got if r.rule is None and r.page_id >= 600]
    right = sum((r.verdict == "block") == (r.page_id % 3 == 0) for r in unknown)
    assert len(unknown) == 300 and right >= 270


def test_without_examples(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages).collect()} == {"allow"}
    assert judge_urls(pages.limit(0)).count() == 0

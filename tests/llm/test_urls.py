import re

from erpstar.llm.urls import judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("block", "", "/nohost"), ("block", "org", "/e"), ("allow", "net", "")]
URLS = [None, "", "no scheme/es/", "http://EXAMPLE.org/es/x", "https://a.b.example.org/en/12?q=/es/", "http://example.org/en/2",
        "http://notexample.org/es/", "http://example.org", "http://example.org?x", "x://y://example.org/es/", "http:///nohost",
        "http://example.com/ES/", "http://a.net#t", "http://.net/", "http://org./", "http://example.org/es/\nmore", "http://example.org/es"]


def plainly(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p) and url is not None]
    best = max(fits, default=None)
    return host, path, best[3] if best else None, best[4] if best else "allow"


def test_verdicts_equal_a_plain_reading(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: plainly(u) for i, u in enumerate(URLS * 2)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}

import random
from itertools import combinations
from urllib.parse import quote

from buzzboard.llm.url_rules import SiteRule, judge_urls, mine_rules

URLS = {
    "https://WWW.Example.NET/en/1?x=http://a.org/fr/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
    "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
    "http://a.example.com/de/1#top": ("a.example.com", "/de/1", "example.com/de/", "block"),
    "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
    "http://x.org?a=/fr/": ("x.org", "", None, "allow"),
    "http://net": ("net", "", None, "allow"),
    "//x.org/fr/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://É.org/\nfr/" + quote("a b"): ("É.org", "/\nfr/a%20b", None, "allow"),
}


def test_hosts_paths_and_site_rules(spark):
    rows = [(k % 5, url, "x") for k, url in enumerate(URLS)] * 2
    found = judge_urls(spark.createDataFrame(rows, "page_id int, url string, host string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[r.url]


def test_mined_combination_blocks_and_its_parts_do_not(spark):
    rules = (SiteRule("block", "bad.com", "/"),)
    urls = [f"http://www{i}.bad.com/casino/win/{i}" for i in range(40)]
    urls += [f"http://a{i}.ok.com/casino/{i}" for i in range(40)] + [f"http://b{i}.ok.com/win/{i}" for i in range(40)]
    new = "http://mirror.org/win/casino"
    pages = spark.createDataFrame([(u,) for u in [*urls, new]], "url string")
    blocked = {r.url for r in judge_urls(pages, rules, 0.05, 0.9).where("verdict = 'block' and rule is null").collect()}
    assert blocked == {new}


def test_rules_match_enumeration_and_late_segments_count(spark):
    """Every token combination counted one by one; some urls have more than sixteen tokens."""
    rng = random.Random(4)
    parts = ["ads", "win", "news", "zz"]
    urls = {f"h{k}/" + "/".join([*(rng.sample(parts, rng.randint(0, 4))), *(f"a{k}x{i}" for i in range(rng.choice([0, 20])))]) for k in range(300)}
    baskets = [({"host:" + u.split("/")[0], *("path:" + x for x in u.split("/")[1:] if x)}) for u in sorted(urls)]
    blocked = [{"path:win", "path:zz"} <= b or ("path:ads" in b and rng.random() < 0.8) for b in baskets]
    rows = [(sorted(b), bad) for b, bad in zip(baskets, blocked)]
    found = mine_rules(spark.createDataFrame(rows, "tokens array<string>, blocked boolean"), 0.05, 0.9).collect()
    want = {}
    for size in range(1, 5):
        for chosen in combinations(sorted("path:" + x for x in parts), size):
            holds = [bad for b, bad in zip(baskets, blocked) if b.issuperset(chosen)]
            if sum(holds) >= 0.05 * len(baskets) and sum(holds) >= 0.9 * len(holds):
                want[chosen] = round(sum(holds) / len(holds), 9)
    assert want and {tuple(sorted(r.tokens)): round(r.confidence, 9) for r in found} == want


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id int, url string")).count() == 0

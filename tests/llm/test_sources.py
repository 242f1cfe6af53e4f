"""Archives, page addresses and mixtures on small rows."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from ownerpack.llm import web_archive
from ownerpack.llm.mixing import allocate, mix
from ownerpack.llm.url_trust import DAMPING, TOLERANCE, judge_urls, propagate, rule_table
from ownerpack.llm.web_archive import read_archives, write_archives

PAGES = "page_id long, url string, html string, size long, original string"


def test_archives_round_trip(spark, tmp_path):
    contents = ["<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\nb", "<p>é</p>", "x" * 100_000, "a\r\n\r\nWARC/1.1\r\nb", "end\r\n\r\n"]
    rows = [(i, None if i == 2 else f"http://h/{i}\nX: y", c, 0, "clash") for i, c in enumerate(contents)]
    for least, want in ((0, {4: 0, 2: 1, 6: 3}), (10, {6: 3})):
        path = str(tmp_path / f"archives{least}")
        write_archives(spark.createDataFrame(rows, PAGES), path, least)
        got = {r.page_id: r for r in read_archives(spark, path).collect()}
        assert len(got) == len(rows)
        for i, c in enumerate(contents):
            payload = (c or "").encode()
            assert (got[i].payload_bytes, got[i].refers_to) == (len(payload), want.get(i))
            assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert got[i].record_type == ("revisit" if i in want else "response")
            assert got[i].payload == (None if i in want else payload)


def test_archives_are_bounded_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "FILE_BYTES", 400_000)  # 2,000 records of 200 bytes, 125 of 3,200, 7 of 57,142
    sizes = [10] * 30 + [3_000] * 300 + [50_000] * 20 + [900_000] * 2
    rows = [(i, None, f"{i:06}" + "x" * (n - 6), 0, "") for i, n in enumerate(sizes)]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), path)
    files = sorted(p.stat().st_size for p in (tmp_path / "archives").glob("part-*"))
    assert len([n for n in files if n > 900_000]) == 2 and files[-3] < 500_000 and len(files) <= 11
    assert {r.page_id: r.payload_bytes for r in read_archives(spark, path).collect()} == dict(enumerate(sizes))


def test_longest_rule_decides(spark):
    urls = ["http://A.net/x?y", "https://www.example.net/en/1#t", "http://example.net/de/", "http://a.example.com/de/3", "http://x.org/fr/",
            "http://a.net", "nothing", None, "http://notnet/", "http://example.com?u=/de/"]
    rows = [(i, u, None, 0, "clash") for i, u in enumerate(urls)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {
        0: ("a.net", "/x", "net/", "block"), 1: ("www.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("example.net", "/de/", "net/", "block"), 3: ("a.example.com", "/de/3", "example.com/de/", "block"),
        4: ("x.org", "/fr/", "org/fr/", "allow"), 5: ("a.net", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("notnet", "/", None, "allow"), 9: ("example.com", "", None, "allow")}


def test_distrust_flows_against_links(spark):
    def page(i, host, *links):
        return i, f"http://{host}/", "".join(f'<a href="http://{x}/p">' for x in links), 0, ""

    # Scores: bad 0.15, farm 0.85 of that; farm's own trust is half of 0.85 x 0.15.
    rows = [page(1, "bad"), page(2, "farm", "bad"), page(3, "good", "farm", "blog"), page(4, "blog"), page(5, "far")]
    rules = rule_table(spark, [("bad", "/", "block"), ("good", "/", "allow")])
    got = {r.host: r for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert {h: r.verdict for h, r in got.items()} == {
        "bad": "block", "farm": "block", "good": "allow", "blog": "allow", "far": "allow"}
    assert abs(got["farm"].distrust - 0.1275) < 1e-9 and abs(got["farm"].trust - 0.06375) < 1e-9


def test_scores_equal_the_solved_equations(spark):
    rng = np.random.default_rng(4)
    n = 12
    edges = {(int(a), int(b)) for a, b in rng.integers(0, n, (25, 2)) if a != b} | {(i, i + 1) for i in range(n - 1)}
    links = np.zeros((n, n))
    for a, b in edges:
        links[a, b] = 1 / len([1 for x, _ in edges if x == a])
    seeds = [("trust", "h0", 1.0), ("trust", "h5", 0.5), ("distrust", "h11", 1.0), ("distrust", "h5", 0.25)]
    start = {k: np.array([sum(w for kind, h, w in seeds if (kind, h) == (k, f"h{i}")) for i in range(n)]) for k in ("trust", "distrust")}
    want = {k: np.linalg.solve(np.eye(n) - DAMPING * m, (1 - DAMPING) * start[k]) for k, m in (("trust", links.T), ("distrust", links))}
    got = propagate(spark.createDataFrame(seeds, "kind string, host string, score double"),
                    spark.createDataFrame([(f"h{a}", f"h{b}") for a, b in sorted(edges)], "from_host string, to_host string")).collect()
    assert len(got) >= n
    for r in got:
        assert abs(r.score - want[r.kind][int(r.host[1:])]) < 6 * TOLERANCE


def test_distrust_does_not_shrink_with_the_number_of_linking_hosts(spark):
    links = {f"farm{i}": ["bad"] for i in range(6)} | {"list": ["bad", "blog", "far"], "blog": [], "far": [], "bad": []}
    rows = [(i, f"http://{host}/", "".join(f'<a href="http://{x}/p">' for x in to), 0, "") for i, (host, to) in enumerate(links.items())]
    rules = rule_table(spark, [("bad", "/", "block")])
    got = {r.host: r for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert {h for h, r in got.items() if r.verdict == "block"} == {"bad", *(f"farm{i}" for i in range(6))}
    assert abs(got["farm3"].distrust - 0.1275) < 1e-9 and abs(got["list"].distrust - 0.0425) < 1e-9


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "en", "x", 10), ("a", "en", "y", 1000), ("a", "de", "x", 1000), ("b", "en", "x", 50)],
        "domain string, lang string, source string, tokens long")
    got = {tuple(r)[:3]: r.share for r in allocate(leaves, 400, {"domain": {"b": 3.0}}, 1).collect()}
    # b can use 50 of 300, so a gets 350: half for each language, and what x lacks goes to y.
    assert got == {("a", "en", "x"): 10, ("a", "en", "y"): 165, ("a", "de", "x"): 175, ("b", "en", "x"): 50}


def test_mixture_fills_whole_epochs_then_a_prefix(spark):
    rows = [(i, "x" * 40, "en" if i < 900 else None, "big" if i < 900 else "small", 0) for i in range(1000)]
    rows += [(2000, None, "en", "big", 0), (2001, "", "en", "big", 0), (None, "text", "en", "big", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, share long")
    got = mix(docs, budget_share=0.5, weights={}, max_epochs=2)
    assert {r.source: (r.n, r.ids, r.last) for r in got.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids"), F.max("epoch").alias("last")).collect()} == {
        "small": (200, 100, 1), "big": (300, 300, 0)}
    assert got.exceptAll(mix(docs, budget_share=0.5, weights={}, max_epochs=2)).count() == 0
    assert mix(docs.limit(0)).collect() == []

import hashlib

from storepulse.llm import url_filter, vector_search, warc

HTML = "<p>é" + "x" * 1200
PAGES = [(1, "https://a.example.com/en/5?q=1", HTML), (2, None, None), (3, "http://x.net/es/\r\nHost: y", HTML),
         (4, "no scheme", ""), (5, "ftp://WWW.Example.com/en/", "short"), (6, "http://b.net", "short"),
         (7, "http://a.com://x/y#z", HTML + "\r\n\r\n"), (8, "https://c.org/en/7", HTML)]


def test_archives_return_every_payload(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(pages, str(tmp_path))
    found = {r.page_id: r for r in warc.read_records(index, str(tmp_path)).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        row, payload = found[page_id], (html or "").encode()
        again = page_id in (1, 3)
        assert (row.record_type, row.refers_to) == (("revisit", 8) if again else ("response", None))
        assert row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert again or bytes(row.payload) == payload
    assert warc.read_records(index.where("page_id = 7"), str(tmp_path)).count() == 1


def test_rules_and_parts_of_urls(spark):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(
        spark.createDataFrame(PAGES, "page_id long, url string, html string")).collect()}
    assert found[1] == ("a.example.com", "/en/5", "example.com/en/", "block")
    assert found[2] == ("", "", None, "allow") and found[4] == ("", "", None, "allow")
    assert found[3] == ("x.net", "/es/\r\nHost: y", "net/es/", "block")
    assert found[5] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert found[6] == ("b.net", "", None, "allow")
    assert found[7] == ("a.com:", "//x/y", None, "allow")


def test_template_of_blocked_urls_is_rejected(spark):
    urls = [("a.org", f"/ads/item-{k}", True if k % 2 else None) for k in range(200)]
    urls += [("a.org", f"/news/{'abcdefgh'[k % 8]}", False) for k in range(200)]
    rates = {r["shape"]: r.rate for r in url_filter.template_tree(
        spark.createDataFrame(urls, "host string, shape string, blocked boolean")).collect()}
    assert rates["/ads/item-0"] > url_filter.REJECT_AT > 0.2 > rates["/news/a"]


def test_urls_without_labels_are_allowed_among_blocked_ones(spark):
    urls = [(k, f"http://bad.net/es/{k}") for k in range(50)] + [(50, "http://c.org/a"), (51, None)]
    found = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), {"net/es/": "block"})
    assert {r.page_id for r in found.where("verdict = 'allow'").collect()} == {50, 51}


def test_deep_branches_are_told_apart(spark):
    """A blocked branch below many segments takes no page of its neighbour with it."""
    urls = [(k, f"http://a.org/x/y/z/u/bad/{k}") for k in range(60)]
    urls += [(100 + k, f"http://a.org/x/y/z/u/good/{'pqr'[k % 3]}/{k}") for k in range(90)]
    found = url_filter.judge_urls(
        spark.createDataFrame(urls, "page_id long, url string"), {"a.org/x/y/z/u/bad/": "block"})
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == set(range(60))
    assert found.where("template = '/x/y/z/u/bad/*'").count() == 60


def test_alike_branches_are_judged_together(spark):
    """Mostly blocked branches reject an unlabelled one of the same form, a few blocked pages do not."""
    urls = [(1000 * part + k, f"http://{host}/{branch}/{k}") for first, host in ((0, "a.org"), (5, "b.org"))
            for part, branch in enumerate("pqrst", first) for k in range(30)]
    rules = {f"a.org/{branch}/": "block" for branch in "pqrs"} | {"b.org/p/": "block"}
    found = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules)
    blocked = {(r.host, r.path[1]) for r in found.where("verdict = 'block'").collect()}
    assert blocked == {("a.org", branch) for branch in "pqrst"} | {("b.org", "p")}
    assert url_filter.judge_urls(found.sparkSession.createDataFrame([], "page_id long, url string")).count() == 0


def test_search_equals_all_products(spark):
    rows = [(k, [float((k * (j + 3)) % 17 - 8) for j in range(6)]) for k in range(300)]
    rows += [(300, None), (301, []), (302, [3.0]), (303, rows[5][1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_products(
        table, table.where("vec_id % 50 = 0"), k=7).collect()}
    usable = {k: (v + [0.0] * 6)[:6] for k, v in rows if v is not None}
    expected = {}
    for query in (k for k in usable if k % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[query], v)), k) for k, v in usable.items() if k != query)
        expected |= {(query, rank + 1): (k, int(-s)) for rank, (s, k) in enumerate(scores[:7])}
    assert found == expected
    none = table.where("vec_id < 0")
    assert vector_search.top_products(none, none).count() == 0

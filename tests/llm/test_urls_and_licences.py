"""URL rules, aliases and licence digests on small tables made for the tests."""

from __future__ import annotations

from urllib.parse import urljoin

import re
import textwrap

from corpus_texts import tables

from pyspark.sql import functions as F

from tweetflow.llm import licences, urls
from tweetflow.llm.known_licences import MIT, TEXTS


def slow_rule(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


ODD_URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "http://net/es/", "http://a.net", "x://b.net?/es/", "http://notexample.com/en/", "a://b://c.com/", "http://É.com/en/", "http://a.net/es", "http://.com/"]


def test_rules_and_aliases(spark):
    stored = [r.url for r in spark.read.parquet(f"{tables('odd')}/pages.parquet").select("url").collect()]
    pages = ODD_URLS + stored + ["http://a.org/1", "http://a.org/2", "http://a.org/3", "http://b.org/1", "http://b.org/2", "http://c.org/"]
    links = [("http://a.org/1", "http://a.org/2"), ("http://a.org/2", "http://x.net/es/"), ("http://a.org/3", "http://a.org/1"), ("http://b.org/1", "http://x.net/fr/"), ("http://b.org/1", "http://b.org/2"), ("http://b.org/2", "http://y.com/"), (None, "http://c.org/")]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(pages)], "page_id bigint, url string, host string")
    rows = urls.url_verdicts(table, spark.createDataFrame(links, "url string, target string")).orderBy("page_id").collect()
    assert [r.page_id for r in rows] == list(range(len(pages)))
    blocked = {"http://a.org/1", "http://a.org/2", "http://a.org/3"}
    for row, url in zip(rows, pages, strict=True):
        host, path, rule, verdict = slow_rule(url)
        assert tuple(row)[1:] == (host, path, rule, verdict or ("block" if url in blocked else "allow")), url


def test_spellings_of_one_address_are_aliases(spark):
    pages = ["http://a.net/es", "https://www.a.net/es/?x=1", "http://b.org/1", "http://b.org/4", "http://b.org/to/http://a.net/es/2", "none", None]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, url string")
    rows = urls.url_verdicts(table, urls.declared_links(table.withColumn("html", F.lit("")))).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["block", "block", *["allow"] * 5]


def test_a_declared_link_leaves_other_queries_alone(spark):
    rows = [(1, "http://shop.org/item?id=1", '<link rel="canonical" href="http://x.net/es/a">'), (2, "http://shop.org/item?id=2", None), (3, "http://shop.org/item?id=1", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = urls.url_verdicts(pages, urls.declared_links(pages)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "block"}


def test_relative_and_long_targets(spark):
    base, long = "https://a.org/b/c?d=/e#f", "x" * 5000
    targets = ["/p?q", "p", "../p/./q#r", "../../../p", "?q=1", "#s", "//n.org/p", "http://n.org", "mailto:x", f"/{long}"]
    rows = [(i, base, f'<link data-x="{long}" rel=canonical href="{t}">') for i, t in enumerate(targets)]
    pages = spark.createDataFrame([*rows, (99, "http://a.org", '<link rel=canonical href="p">')], "page_id bigint, url string, html string")
    expected = {urljoin(base, t) for t in targets} - {"mailto:x"} | {"http://a.org/p"}
    assert {r.target for r in urls.declared_links(pages).collect()} == expected


def test_links_in_html(spark):
    html = """<LINK href='http://a/1' rel=canonical><link rel="icon" href="http://a/2"><meta http-equiv="refresh" content="0; url=http://a/3"><link rel="canonical" href="/local">"""
    pages = spark.createDataFrame([("u", html), ("v", None), ("w", "")], "url string, html string")
    assert sorted(map(tuple, urls.declared_links(pages).collect())) == [("u", "http://a/1"), ("u", "http://a/3")]
    assert urls.url_verdicts(spark.createDataFrame([], "page_id bigint, url string"), urls.declared_links(pages).limit(0)).count() == 0


def test_licence_texts_and_notices(spark):
    own = "The MIT Licence\n"  # an unknown title, so the whole text differs
    texts = [
        "MIT License\n\nCopyright (c) 2031 A. Nobody\n\n" + MIT,
        MIT.upper().replace(",", " ,").replace(" the ", "\n   the "),
        own + MIT,
        "some text\n Licensed under the apache licence, version 2.0 \nmore\nReleased under the MIT License.\nReleased under the MIT License!",
        "Released under the MIT License. And more.",
        None,
        "",
        "©\n(c)",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, digest string")
    rows = licences.licence_scan(docs, licences.known_digests(spark)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [("MIT", 0, "MIT"), ("MIT", 0, "MIT"), (None, 0, ""), (None, 3, "Apache-2.0,MIT"), *[(None, 0, "")] * 4]
    assert licences.licence_scan(docs.limit(0), licences.known_digests(spark)).count() == 0


def test_whole_licences_however_wrapped(spark):
    files = sorted(TEXTS.glob("*.txt"))
    cases = []
    for path in files:
        text, licence = path.read_text(encoding="utf-8"), path.stem.partition("_")[0]
        paragraphs = re.split(r"\n\s*\n", text)
        cases += [(licence, text)] + [(licence, "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in paragraphs)) for width in (66, 100, 10_000)]
    cases.append(("BSD-3-Clause", (TEXTS / "BSD-3-Clause_2.txt").read_text().replace("<year> <owner>", "2031 A. Nobody")))
    cases.append(("Apache-2.0", (TEXTS / "Apache-2.0.txt").read_text().replace("[yyyy] [name of copyright owner]", "2031 A. Nobody")))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id bigint, text string")
    rows = licences.licence_scan(docs, licences.known_digests(spark)).orderBy("doc_id").collect()
    wrong = [(i, licence, r.whole_text) for i, ((licence, _), r) in enumerate(zip(cases, rows, strict=True)) if r.whole_text != licence]
    assert len(files) > 15 and not wrong


def test_notices_of_common_licences(spark):
    notices = {"Licensed under the GNU General Public License, version 2.": "GPL-2.0", "Released under the BSD 3-Clause License": "BSD-3-Clause", "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0"}
    docs = spark.createDataFrame([(i, f"code\n{n}\nmore") for i, n in enumerate(notices)], "doc_id bigint, text string")
    rows = licences.licence_scan(docs, licences.known_digests(spark)).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == list(notices.values())

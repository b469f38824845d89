"""Page archive, main text and vector searches against plain Python, with odd rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import math
import time

import numpy as np
import pytest

from profspark.llm.cluster_tree import nearest_neighbours
from profspark.llm.main_text import extract_main_text, main_text, minimum_cut
from profspark.llm.page_archive import export_warc, header, read_archive, write_archive
from profspark.llm.score_bounds import highest_products
from profspark.llm.vector_blocks import BLOCK_ROWS, meeting
from profspark.session import work_dir

PAGES = [(1, "http://a/é\r\nX: y", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b", None), (4, "http://b", ""), (5, "http://c", "é\r\n\r\n" * 9000), (5, "http://c", "WARC/1.1\r\n")]


def test_archive_gives_back_every_page(spark):
    pages, folder = spark.createDataFrame(PAGES, "page_id long, url string, html string"), work_dir(spark, "archive-test")
    write_archive(pages, folder)
    records = read_archive(spark, folder)
    got = records.select("page_id", "payload", header("WARC-Type"), header("WARC-Refers-To"), header("WARC-Payload-Digest")).collect()
    assert sorted((r[0], bytes(r[1])) for r in got) == sorted((p, (h or "").encode()) for p, _, h in PAGES)
    assert {(r[0], r[2], r[3]) for r in got} == {(1, "revisit", "<urn:page:2>"), (2, "response", None), (3, "revisit", "<urn:page:4>"), (4, "response", None), (5, "response", None)}
    assert all(r[4] == "sha1:" + base64.b32encode(hashlib.sha1(bytes(r[1])).digest()).decode() for r in got)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    export_warc(records, f"{folder}/warc")
    exported = b"".join(gzip.decompress(r.content) for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{folder}/warc").collect())
    assert sorted(_warc_records(exported)) == sorted((r[0], r[2], b"" if r[2] == "revisit" else bytes(r[1])) for r in got)


def _warc_records(data):
    """Page id, type and payload of each record, read as the format says: headers, then as many bytes as they announce."""
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        block, end, data = data[:size], data[size : size + 4], data[size + 4 :]
        assert version == "WARC/1.1" and end == b"\r\n\r\n" and block.startswith(b"HTTP/1.1 200")
        yield int(fields["WARC-Record-ID"].strip("<>").rpartition(":")[2]), fields["WARC-Type"], block.partition(b"\r\n\r\n")[2]


def test_empty_archive(spark):
    folder = work_dir(spark, "archive-test")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archive(spark, folder).count() == 0


def test_cut_equals_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = int(rng.integers(1, 8))
        costs = [tuple(int(x) for x in rng.integers(0, 20, 2)) for _ in range(n)]
        edges = [(i, j, int(rng.integers(0, 12))) for i, j in itertools.combinations(range(n), 2) if rng.random() < 0.6]
        price = lambda keep: sum(b if k else a for k, (a, b) in zip(keep, costs)) + sum(c for i, j, c in edges if keep[i] != keep[j])
        assert price(minimum_cut(costs, edges)) == min(price(k) for k in itertools.product([True, False], repeat=n))


def test_main_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><header><p>Site name and a long tagline about nothing in particular at all, really nothing.</p></header>
    <nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>A &amp; B</h1><p>First <b>bold</b>ness &lt;i&gt;<br>second\n  line.<p>Short.</p><div class="ad">Buy!</div><script>var p = "</p>";</script><p>Last.</p>
    <form><label>Mail</label></form></article><section id="comments"><p>What a wonderful article, thank you so much for sharing it with all of us!</p></section><footer>Me</footer>"""
    assert main_text(page) == "A & B\n\nFirst boldness <i> second line.\n\nShort.\n\nLast."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav>" * 3000), (4, "u", "just text")], "page_id long, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(rows).collect())
    assert extract_main_text(rows.limit(0)).count() == 0
    assert got == [(1, main_text(page), len(main_text(page))), (2, "", 0), (3, "", 0), (4, "", 0), (4, "just text", 9)]


def test_main_text_without_telling_names():
    """The same invented article where elements say nothing; a doubtful line follows its neighbours."""
    menu = "<div><ul>" + "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(6)) + "</ul></div>"
    story = "<div><h1>A title</h1><p>Short.</p><p>" + "A sentence of the story. " * 9 + "</p><p>End</p></div>"
    page = f"<body>{menu}<div>Buy two and pay for one, today only.</div>{story}<div>© The publisher, all rights reserved, everywhere and for ever.</div></body>"
    assert main_text(page) == "A title\n\nShort.\n\n" + ("A sentence of the story. " * 9).strip() + "\n\nEnd"
    line = "<div>One line that has a hundred characters and ends with no mark, so that it could be either of them</div>"
    text = "<div>" + "A sentence of the story. " * 12 + "</div>"
    assert "One line" in main_text(text + line + text) and "One line" not in main_text(f"<ul>{line}<li><a>Topic</a></li></ul>" + menu)


def test_malformed_pages_are_read_once():
    """Made-up broken markup; any of these took minutes or hours if the work grew with the square of the length."""
    broken = ["<a " * 100_000, "<a" * 100_000 + '"', '<a b="' * 50_000, "<div>" * 50_000 + "</span></x>" * 50_000, "<!--" * 100_000, "<script" * 100_000, "<" * 100_000]
    start = time.perf_counter()
    assert [main_text(page) for page in broken] == [""] * 6 + ["<" * 100_000]
    assert time.perf_counter() - start < 10
    assert main_text("<p>kept</p><p title='never closed>lost") == "kept"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=16), 2)]) for i in range(1500)]
    rows += [(2000 + i, rows[40][1]) for i in range(60)]  # ties
    odd = [(3000, None), (3020, []), (3040, [0.0] * 16), (3050, [float("nan")] * 16), (3060, [None] * 16), (3100, [float("inf")] + [0.0] * 15)]
    return rows, odd, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)


def _brute(rows, every, k):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = []
    for q in np.flatnonzero(ids % every == 0):
        order = [j for j in np.lexsort((ids, -(x @ x[q]))) if j != q][:k]
        out += [(int(ids[q]), rank, int(ids[j]), float(x[j] @ x[q])) for rank, j in enumerate(order, 1)]
    return out


def test_products_are_exact(vectors):
    rows, _, table = vectors
    whole = [(i, np.floor(256 * np.array(v))) for i, v in rows] + [(3040, np.zeros(16))]
    assert sorted(map(tuple, highest_products(table).collect())) == sorted(_brute(whole, 50, 5))


def test_large_products_are_exact(spark):
    """Outliers and scores beyond 2**53 are exact; only a result that does not fit a long is an error."""
    rng = np.random.default_rng(9)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=8), 2)]) for i in range(120)]
    rows[0][1][3] = 50_000_000.0  # its product with itself does not fit, but is no candidate
    rows[50][1][:2] = [2.0**70, 0.0]
    rows = [(i, [0.0, *v[1:]] if i != 50 else v) for i, v in rows]  # 2**70 only meets zeros
    rows += [(200, [0.0, 3e6, 1.0] + [0.0] * 5), (201, [0.0, 3e6, 2.0] + [0.0] * 5), (202, [0.0, -3e6] + [0.0] * 6)]
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    expected = []
    for q, query in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != q)
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    table = lambda found: spark.createDataFrame(found, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, highest_products(table(rows)).collect())) == sorted(expected)
    assert max(r[3] for r in expected) > 2**53
    for other in (1e9, -1e9):
        with pytest.raises(Exception, match="does not fit a long"):
            highest_products(table([(0, [1e9]), (1, [other])])).collect()


def test_neighbours_reach_recall(vectors):
    rows, _, table = vectors
    got, exact = [tuple(r) for r in nearest_neighbours(table).collect()], _brute(rows, 20, 20)
    found = {(q, v) for q, _, v, _ in got}
    assert len(got) == len(exact) and len(found & {(q, v) for q, _, v, _ in exact}) >= 0.9 * len(exact)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (100, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_neighbours(few).collect()] == [(0, 1, 1, 0.5)]
    assert [tuple(r) for r in highest_products(few).collect()] == [(0, 1, 1, 32768)]
    assert nearest_neighbours(few.limit(0)).count() == 0 and highest_products(few.limit(0)).count() == 0


def test_copied_queries_are_not_broadcast(spark):
    """Each place gets a copy of all queries, so a broadcast would bring every copy to the driver."""
    asked = spark.range(3).selectExpr("8 AS size", "id AS asked_ids")
    stored = spark.range(20).selectExpr("8 AS size", "cast(cast(id AS string) AS binary) AS ids")
    met = meeting(asked, stored, 5 * BLOCK_ROWS)
    assert met.columns == ["asked_ids", "ids"] and met.count() == 60
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan

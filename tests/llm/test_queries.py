"""The queries over whole tables: digests, thresholds and columns against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from profspark.llm import queries
from profspark.llm.main_text import main_text


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def collected(df, columns):
    assert df.columns[: len(columns)] == columns
    return sorted((tuple(r)[: len(columns)] for r in df.collect()), key=repr)


@pytest.fixture(params=["odd", "sf0001"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_token_digests(spark, folder):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = []
    for r in rows(folder, "documents"):
        ids = library.encode(r["text"] or "", add_eos=True)
        expected.append((r["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids))))
    assert collected(queries.piece_ids(spark, folder), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]) == sorted(expected, key=repr)


def test_passage_digests(spark, folder):
    words = [(r["doc_id"], (r["text"] or "").encode().split()) for r in rows(folder, "documents")]
    windows = Counter(tuple(w[i : i + 35]) for _, w in words for i in range(len(w) - 34))
    expected = []
    for doc_id, w in words:
        gone = np.zeros(len(w), bool)
        for i in range(len(w) - 34):
            if windows[tuple(w[i : i + 35])] > 1:
                gone[i : i + 35] = True
        expected.append((doc_id, len(w), int(gone.sum()), sha256(b" ".join(x for x, g in zip(w, gone) if not g))))
    assert collected(queries.passage_removal(spark, folder), ["doc_id", "n_words", "n_removed", "kept_sha256"]) == sorted(expected, key=repr)


def test_mixture_words(spark, folder):
    got = collected(queries.source_mixture(spark, folder), ["doc_id", "size", "source_size", "target", "taken"])
    documents = rows(folder, "documents")
    assert Counter((r["doc_id"], len((r["text"] or "").encode().split())) for r in documents) == Counter(r[:2] for r in got)
    by_target = defaultdict(list)
    for _, size, source_size, target, taken in got:
        assert taken % max(size, 1) == 0 and taken <= 3 * size
        by_target[target, source_size].append(taken)
    assert all(abs(sum(taken) - target) <= 0.01 * target + 50 for (target, _), taken in by_target.items())


def test_archived_pages(spark, folder):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in rows(folder, "pages")]
    largest = {}
    for page_id, html in pages:
        largest[html] = max(page_id, largest.get(html, page_id))
    expected = [
        (i, len(h), base64.b32encode(hashlib.sha1(h).digest()).decode(), *(("response", None) if largest[h] == i else ("revisit", largest[h]))) for i, h in pages
    ]
    assert collected(queries.archived_pages(spark, folder), ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]) == sorted(expected, key=repr)


def test_page_texts(spark, folder):
    expected = [(r["page_id"], r["url"], main_text(r["html"] or ""), len(main_text(r["html"] or ""))) for r in rows(folder, "pages")]
    assert collected(queries.page_texts(spark, folder), ["page_id", "url", "text", "n_chars"]) == sorted(expected, key=repr)


def test_filtered_urls(spark, folder):
    got = defaultdict(list)
    for r in queries.filtered_urls(spark, folder).collect():
        got[r.page_id].append(r)
    pages = rows(folder, "pages")
    assert sum(map(len, got.values())) == len(pages)
    for page in pages:
        found = re.search(r"://([^/?#]*)([^?#]*)", page["url"] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(rule), rule, action) for action, rule in queries.URL_RULES if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        _, rule, action = max(fits, default=(0, None, None))
        assert any((r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([action] if action else ["allow", "block"]) for r in got[page["page_id"]])


@pytest.mark.parametrize("query, label, least, threshold", [(queries.quality_scores, "quality", 0.9, 0.3), (queries.toxicity_scores, "toxic", 0.9, 0.5)])
def test_scores(spark, sf001, query, label, least, threshold):
    """Every document has a score, and most held-out labels are met."""
    got = query(spark, sf001).toPandas()
    known = {r["doc_id"]: r[label] for r in rows(sf001, "labels")}
    assert sorted(got.doc_id) == sorted(r["doc_id"] for r in rows(sf001, "documents"))
    assert (got.held_out == [zlib.crc32(str(i).encode()) % 5 == 0 for i in got.doc_id]).all()
    assert got.score.between(0, 1).all() and (got.predicted == (got.score >= threshold)).all()
    held = got[got.held_out & got.doc_id.isin(known)]
    assert (held.predicted == held.doc_id.map(known)).mean() >= least

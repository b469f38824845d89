"""The pipeline on invented documents: each stage's decision shows in the result."""

from __future__ import annotations

import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline


def test_pipeline_result(spark, tmp_path):
    """Made-up texts with mock insults, copies and a passage that two documents share."""
    rng = random.Random(6)
    salad = lambda n: " ".join(rng.choices(["w%03d" % i for i in range(500)], k=n))
    clean = {i: salad(60) for i in range(300)}
    toxic = {i: f"{salad(20)} you stupid mockinsult {salad(20)}" for i in range(300, 400)}
    shared = salad(50)
    own = {500: (salad(30), salad(30)), 501: (salad(30), salad(30))}
    texts = clean | toxic | {600: clean[3], 601: clean[4] + " "} | {i: f"{a} {shared} {b}" for i, (a, b) in own.items()} | {700: None}
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words int, size int"
    spark.createDataFrame([(i, t, "en", "a", len(t or ""), 0.5, 1, 2) for i, t in texts.items()], columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts if i < 400]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = clean | {i: f"{a} {b}" for i, (a, b) in own.items()}
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    counts = Counter(r.doc_id for r in got)
    assert set(counts) == set(expected) and set(counts.values()) == {1}  # one source is its own target
    assert all(list(r.ids) == library.encode(expected[r.doc_id], add_eos=True) for r in got)

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name

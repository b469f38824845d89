"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit position of the 64-bit hashes of a
text's word shingles: the value that most shingles have there.  Documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

Equal fingerprints are merged first, so thousands of copies count once.  To
bring close fingerprints together, the 64 bits are cut into blocks: of two
fingerprints that differ in ``k`` bits, all but ``k`` blocks agree, whichever
these are.  Every choice of agreeing blocks is one table of buckets, and no link is
lost.  Inside a bucket, each fingerprint's distances to reference fingerprints
(pivots) are computed once.  By the triangle inequality two fingerprints are at
least as far apart as their distances to any pivot differ, so pairs with a
larger difference are discarded; only the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from profspark.llm.common import parts, texts
from profspark.llm.components import connected_components
from profspark.session import saved

HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, np.uint64)
UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: A-Z in lower case, shingles with repeats, XXH64; 0 without words."""
    words = text.translate(UPPER_TO_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, HASH_SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[i : i + CHUNK], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """All columns of ``docs`` with ``fingerprint``, the 64 bits as a signed long, in place of ``text``."""
    others = docs.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            found = np.array([fingerprint(t, shingle_words) for t in texts(part.column("text"))], np.uint64)
            columns = [part.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found.view(np.int64))], [*names, "fingerprint"])

    names = others.columns
    return docs.mapInArrow(run, StructType([*others.schema, StructField("fingerprint", LongType())]))


def _masks(max_bits: int) -> list[int]:
    """Masks of the blocks that agree, for each choice of ``max_bits`` blocks that may differ."""
    blocks = 2 * max_bits if max_bits else 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    each = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(each, blocks - max_bits)]


def _close_pairs(table: np.ndarray, key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints of each bucket, as few as needed.

    Rows are sorted by bucket.  Each row is compared with the next one, then the
    one after that, and so on while any bucket is that large; pairs that are
    already connected are skipped.
    """
    n = len(prints)
    group = np.cumsum(np.append(0, (table[1:] != table[:-1]) | (key[1:] != key[:-1])))
    left: list[np.ndarray] = []
    right: list[np.ndarray] = []
    parent = np.arange(n)
    distances = None
    at = np.arange(n)
    for step in range(1, n):
        at = at[at < n - step]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        if distances is None:
            distances = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
        near = at[parent[at] != parent[at + step]]
        near = near[np.abs(distances[near] - distances[near + step]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        if not len(near):
            continue
        left.append(near)
        right.append(near + step)
        a, b = parent[near], parent[near + step]
        while True:  # join the trees of all new links, then let every row point to its root
            low, high = np.minimum(a, b), np.maximum(a, b)
            np.minimum.at(parent, high, low)
            while (parent[parent] != parent).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
            if (a == b).all():
                break
    none = np.zeros(0, np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between fingerprints that differ in at most ``max_bits`` bits."""
    tables = F.array(*(F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key")) for i, m in enumerate(_masks(max_bits))))
    rows = distinct.select("fingerprint", F.inline(tables))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            prints, table, key = held
            a, b = _close_pairs(table, key, prints.view(np.uint64), max_bits)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.append(old, new.to_numpy(zero_copy_only=False).astype(np.int64)) for old, new in zip(held, batch.columns)]
            if not len(held[0]):
                continue
            whole = np.flatnonzero((held[1] != held[1][-1]) | (held[2] != held[2][-1]))  # the last bucket may go on
            if len(whole):
                yield from found([x[: whole[-1] + 1] for x in held])
                held = [x[whole[-1] + 1 :] for x in held]
        yield from found(held)

    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, "table", "key").sortWithinPartitions("table", "key").mapInArrow(search, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, fingerprint`` of each row, and ``fingerprint, component_id, first`` of each fingerprint.

    ``first`` is the fingerprint of the group's row with the smallest ``doc_id``.
    Fingerprints are linked, not ids, so rows without an id or with a repeated
    one are told apart by their texts.
    """
    spark = docs.sparkSession
    prints = saved(spark, fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shingle_words), "fingerprints")
    distinct = saved(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    linked = saved(spark, connected_components(_links(distinct, max_bits)), "components")
    members = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left")
    members = saved(spark, members.select("fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component")), "members")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint")).alias("least")
    firsts = saved(spark, members.groupBy("component").agg(least), "first-members")
    groups = members.select("fingerprint", "component").join(firsts, "component")
    return prints, saved(spark, groups.select("fingerprint", F.col("least.doc_id").alias("component_id"), F.col("least.fingerprint").alias("first")), "fingerprint-groups")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or through others.

    Returns ``doc_id, fingerprint, component_id`` for each row of ``docs``; the
    fingerprint has 16 hexadecimal digits and the component is the smallest
    ``doc_id`` that can be reached, the row's own included.  A null or empty
    text has fingerprint zero and is linked like any other.  A row without a
    ``doc_id`` gets its group's component, which is null if no row of the
    group has an id.
    """
    prints, groups = _grouped(docs, shingle_words, max_bits)
    return prints.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep exactly one row of each group, one with the smallest ``doc_id``, with all its columns.

    Most rows stay or go by their ``doc_id`` alone.  Where it is missing or
    repeated, the text's fingerprint tells which rows belong to the group, and
    one of those that share both stays.
    """
    spark = docs.sparkSession
    prints, groups = _grouped(docs, shingle_words, max_bits)
    stays = (F.col("doc_id") == F.col("component_id")) & (F.col("fingerprint") == F.col("first"))
    ids = prints.where("doc_id is not null").join(groups, "fingerprint").groupBy("doc_id").agg(F.count("*").alias("copies"), F.max(stays).alias("stays"))
    others = saved(spark, ids.where("copies > 1 or not stays").select("doc_id", "stays"), "near-duplicates")
    unique = docs.where("doc_id is not null").join(others, "doc_id", "left_anti")

    unclear = docs.where("doc_id is null").unionByName(docs.join(others.where("stays"), "doc_id", "left_semi"))
    unclear = fingerprints(unclear.select(F.struct("*").alias("row"), F.xxhash64("text").alias("order"), "text"), shingle_words)
    single = unclear.groupBy(F.col("row.doc_id").cast("long").alias("doc_id"), "fingerprint").agg(F.min_by("row", "order").alias("row"))
    kept = groups.where("fingerprint = first").select(F.col("component_id").alias("doc_id"), "fingerprint")
    same = single["doc_id"].eqNullSafe(kept["doc_id"]) & (single["fingerprint"] == kept["fingerprint"])
    return unique.unionByName(single.join(kept, same, "left_semi").select("row.*")).select(docs.columns)

"""Removal of word passages that occur more than once in a corpus.

A window is ``width`` consecutive words of one text.  Every word covered by a
window whose word sequence also starts anywhere else is removed.

Windows are compared bucket by bucket.  The bucket of a window is chosen by its
minimiser, the smallest hash among its short word groups, so equal windows meet.
Consecutive windows with the same minimiser travel as one packed string (a
super-k-mer) instead of one string each.  Inside a bucket the words are
numbered, the windows are sorted by a hash of those numbers, and neighbours
are compared number by number, so the result is exact.

Frequent passages do not overload a bucket: word groups that are frequent in
the whole corpus rank last as minimisers, which spreads the surroundings of a
frequent passage over many buckets, and a task sends at most two copies of the
same packed string, because two already prove all its windows repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.llm.common import parts, texts
from profspark.session import saved

GROUP = 3  # words in the groups whose hashes are compared
TASK_BUCKETS = 8  # buckets for each shuffle partition; one is held in memory at a time
HELD_BYTES = 32 << 20  # packed strings that a task holds before it sends them
REMEMBERED = 100_000  # packed strings that a task recognises before it starts afresh
SLICE_BYTES = 3 << 20  # text that a task splits into words at a time
LAST = np.uint64(1 << 63)

SPANS = "doc_id long, text_key long, starts binary, ends binary"


def _words(column: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts in one list, and the number of the first word of each text."""
    lists = [t.split() for t in texts(column)]
    first = np.cumsum([0, *map(len, lists)])
    return [w for ws in lists for w in ws], first


def _group_hashes(words: list[bytes]) -> np.ndarray:
    """A hash below 2**63 for each group of consecutive words."""
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n = max(0, len(words) - GROUP + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(GROUP):
        mixed = (mixed ^ h[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed >> np.uint64(1)


def _frequent_groups(docs: DataFrame, share: float) -> np.ndarray:
    """Hashes of the word groups that make up at least ``share`` of all, 2 / share at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text", SLICE_BYTES):
            hashes = _group_hashes(_words(part.column("text"))[0])
            values, counts = np.unique(hashes, return_counts=True)
            often = counts >= max(2, share * len(hashes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(values[often], 0).astype(np.int64)), pa.array(np.append(counts[often], 0)), pa.array(np.append(np.zeros(often.sum(), np.int64), len(hashes)))],
                ["group", "n", "of"],
            )

    counted = docs.select("text").mapInArrow(count, "group long, n long, of long")
    sums = saved(docs.sparkSession, counted.groupBy("group").agg(F.sum("n").alias("n"), F.sum("of").alias("of")), "word-groups")
    total = sums.agg(F.sum("of")).first()[0] or 0
    frequent = sums.where((F.col("n") > 0) & (F.col("n") >= share * total / 2)).select("group").collect()
    return np.sort(np.array([r[0] for r in frequent], np.uint64))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[: len(x) - (width - reach)], x[width - reach :]) if width > reach else x


def _runs(words: list[bytes], first: np.ndarray, width: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: text number, first window, number of windows, minimiser."""
    none = np.zeros(0, np.int64)
    if len(words) < width:
        return none, none, none, none
    hashes = _group_hashes(words)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        hashes = np.where(frequent[at] == hashes, hashes | LAST, hashes)
    least = _sliding_min(hashes, width - GROUP + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(least)]
    inside = np.arange(len(least)) + width <= first[text + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(least)))
    kept = inside[starts]
    return text[starts][kept], starts[kept], counts[kept], least[starts][kept]


def _repeated_windows(words: list[bytes], sizes: np.ndarray, width: int) -> np.ndarray:
    """For packed strings of ``sizes`` words, whether each window occurs again among them."""
    first = np.cumsum(np.append(0, sizes))
    windows = np.concatenate([np.arange(a, b - width + 1) for a, b in zip(first[:-1], first[1:])])
    numbers = pa.array(words, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.uint64)
    # A polynomial of mixed word numbers; sums of its terms give each window's hash.
    mixed = (numbers + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(30)
    hashes, factor = np.zeros(len(windows), np.uint64), np.uint64(0xD6E8FEB86659FD93)
    for i in range(width):
        hashes = hashes * factor + mixed[windows + i]
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    pairs = np.flatnonzero(ordered[1:] == ordered[:-1])
    same = np.ones(len(pairs), bool)
    a, b = windows[order[pairs]], windows[order[pairs + 1]]
    for i in range(width):
        same &= numbers[a + i] == numbers[b + i]
    repeated = np.zeros(len(windows), bool)
    repeated[order[pairs[same]]] = repeated[order[pairs[same] + 1]] = True
    for value in np.unique(ordered[pairs[~same]]):  # different windows with one hash: compare them all
        seen: dict[bytes, int] = {}
        for i in order[np.searchsorted(ordered, value) : np.searchsorted(ordered, value, "right")]:
            j = seen.setdefault(numbers[windows[i] : windows[i] + width].tobytes(), i)
            if j != i:
                repeated[i] = repeated[j] = True
    return repeated


def repeated_spans(docs: DataFrame, width: int = 35) -> DataFrame:
    """Spans of words covered by repeated windows, from rows ``doc_id, text_key, text``.

    Returns ``doc_id, text_key, starts, ends``: packed 32-bit word numbers, the
    end excluded.  Spans may overlap, and a text may have several rows.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * TASK_BUCKETS
    frequent = spark.sparkContext.broadcast(_frequent_groups(docs, 1 / (40 * partitions)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        known, size, seen = [], 0, {}

        def sent() -> Iterator[pa.RecordBatch]:
            rows = []
            for bucket, runs in held.items():
                ids = np.array([r[:4] for r in runs], np.int64)
                rows.append((bucket, ids.T.tobytes(), zstandard.compress(b"\n".join(r[4] for r in runs))))
            if known:
                rows.append((zlib.crc32(repr(known[0]).encode()) % buckets, np.array(known, np.int64).T.tobytes(), None))
            for i in range(0, len(rows), 256):
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows[i : i + 256]), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "runs", "packed"])
            held.clear()
            known.clear()

        for part in parts(batches, "text", SLICE_BYTES):
            words, first = _words(part.column("text"))
            ids, keys = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
            text, start, count, least = _runs(words, first, width, frequent.value)
            rows = zip(ids[text].tolist(), keys[text].tolist(), (start - first[text]).tolist(), count.tolist(), start.tolist(), (least % np.uint64(buckets)).tolist())
            for doc_id, key, at, n, i, bucket in rows:
                packed = b" ".join(words[i : i + n + width - 1])
                digest = xxhash.xxh3_128_digest(packed)
                copies = seen[digest] = seen.get(digest, 0) + 1
                if copies > 2:
                    known.append((doc_id, key, at, n))
                else:
                    held.setdefault(bucket, []).append((doc_id, key, at, n, packed))
                    size += len(packed) + 100
            if len(seen) > REMEMBERED:
                seen.clear()
            if size > HELD_BYTES or len(known) > REMEMBERED:
                yield from sent()
                size = 0
        yield from sent()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
            """One row for each text."""
            order = np.lexsort((starts, ids[1], ids[0]))
            doc, key, starts, ends = ids[0][order], ids[1][order], starts[order].astype("<i4"), ends[order].astype("<i4")
            cuts = np.flatnonzero((doc[1:] != doc[:-1]) | (key[1:] != key[:-1])) + 1
            at = [0, *cuts.tolist()]
            packed = [[x.tobytes() for x in np.split(side, cuts)] for side in (starts, ends)]
            return pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(key[at]), *(pa.array(x, pa.binary()) for x in packed)], ["doc_id", "text_key", "starts", "ends"])

        def found(rows: list[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
            ids = np.concatenate([np.frombuffer(r, np.int64).reshape(4, -1) for r, _ in rows], axis=1)
            words = b"\n".join(zstandard.decompress(p) for _, p in rows).split()
            repeated = _repeated_windows(words, ids[3] + width - 1, width)
            if not repeated.any():
                return
            run = np.repeat(np.arange(ids.shape[1]), ids[3])
            within = np.arange(len(run)) - np.repeat(np.cumsum(ids[3]) - ids[3], ids[3])
            at, run = within[repeated], run[repeated]
            new = np.append(True, (run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1))
            last = np.append(new[1:], True)
            yield spans(ids[:2, run[new]], ids[2, run[new]] + at[new], ids[2, run[last]] + at[last] + width)

        bucket, rows = None, []
        for batch in batches:
            for b, runs, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if packed is None:
                    ids = np.frombuffer(runs, np.int64).reshape(4, -1)
                    yield spans(ids[:2], ids[2], ids[2] + ids[3] + width - 1)
                    continue
                if b != bucket and rows:
                    yield from found(rows)
                    rows = []
                bucket = b
                rows.append((runs, packed))
        if rows:
            yield from found(rows)

    packed = docs.select("doc_id", "text_key", "text").mapInArrow(pack, "bucket int, runs binary, packed binary")
    return packed.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(compare, SPANS)


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Cut every word out of the texts that a repeated window of ``width`` words covers.

    Returns all columns of ``docs`` with ``text`` cut, and ``n_words`` and
    ``n_removed`` (longs).  Columns of ``docs`` named like these two are
    replaced.  The white space between kept words stays as it was; a text that
    loses nothing is returned unchanged, a null text stays null and has no
    words.  All copies of a passage go, also those within one text.  Rows with
    the same ``doc_id`` and text are told apart as occurrences, so exact copies
    of a row lose all their windows.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text"))
    spans = saved(spark, repeated_spans(keyed.where("text is not null"), width), "repeated-spans")
    spans = spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("starts", "ends")).alias("spans")).select(F.col("doc_id").alias("span_doc"), F.col("text_key").alias("span_key"), "spans")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    rows = docs.select(row.alias("row"), "text").join(
        spans, (F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-1)) == F.col("span_doc")) & (F.xxhash64("text") == F.col("span_key")), "left"
    )
    rows = rows.select("row", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            out, totals, removed = [], [], []
            for text, spans in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("spans").to_pylist()):
                n = len(text.split()) if text else 0
                gone = np.zeros(n + 1, np.int64)
                for s in spans or ():
                    np.add.at(gone, np.frombuffer(s["starts"], "<i4"), 1)
                    np.add.at(gone, np.frombuffer(s["ends"], "<i4"), -1)
                gone = np.cumsum(gone[:-1]) > 0
                totals.append(n)
                removed.append(int(gone.sum()))
                out.append(_kept(text, gone) if removed[-1] else text)
            columns = [part.column("row"), pa.array(out, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "text", "n_words", "n_removed"])

    done = rows.mapInArrow(cut, f"row {docs.select(row.alias('row')).schema['row'].dataType.simpleString()}, text string, n_words long, n_removed long")
    return done.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns), "n_words", "n_removed")


def _kept(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the marked words and the white space after them."""
    space = np.isin(np.frombuffer(text, np.uint8), np.frombuffer(b" \t\n\r\x0b\f", np.uint8))
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    starts = np.append(starts, len(text))
    return b"".join(text[starts[a] : starts[b]] for a, b in zip(edges[::2], edges[1::2])).rstrip(b" \t\n\r\x0b\f")

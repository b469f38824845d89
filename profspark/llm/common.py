"""Helpers shared by the corpus operators: words and bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters.  Python's
#: ``bytes.split()`` cuts at exactly these.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words in the text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def words_joined(text: Column) -> Column:
    """The words of a text joined by one space."""
    return F.btrim(F.regexp_replace(text, SPACES, " "), F.lit(" "))


def is_training_row(doc_id: Column) -> Column:
    """Four fifths of all ids, chosen by checksum; the rest is held out of every fit."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def on_texts(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` to ``doc_id, text`` and give back the columns of ``docs``, the text as ``step`` left it.

    All other columns travel in one struct, so none can clash with a column that
    ``step`` adds.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others")
    done = step(docs.select("doc_id", "text", others))
    return done.select(*(F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns))


def parts(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose column holds about ``max_bytes``, one row at least.

    The column has strings or bytes, or says itself how many bytes a row stands for.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        sizes = (values if pa.types.is_integer(values.type) else pc.binary_length(values)).fill_null(0)
        start, held = 0, 0
        for i, size in enumerate(sizes.to_pylist()):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        yield batch.slice(start)


def texts(column: pa.Array) -> list[bytes]:
    """The column's strings as UTF-8 bytes; null gives the empty string."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]

"""SentencePiece encoding and decoding of whole texts by a prefix table.

For every prefix of a word the table keeps the one piece that ends the
prefix's encoding.  An automaton over the vocabulary lists the pieces that end
at a position; the right one is the piece that is compatible with the last
piece of the prefix before it, which means that merging the two pieces'
characters alone gives back exactly these two.  The ids are then read off
backwards.  The work is linear in the word's length, however long it is.

The model file is read by Spark's master process and sent to the tasks, so
executors need no copy of it.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from profspark.llm.common import parts

SPACE = "▁"
#: Ids of characters without a piece start here, above every vocabulary.
UNKNOWN = 1 << 24
#: Marks in the prefix table: before the first character, and no piece yet.
START, NONE = -1, -2
#: Words and piece pairs that a task remembers before it starts afresh.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 48


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_mark_per_byte", _one_mark_per_byte)


class PieceCodec:
    """Encodes and decodes with a BPE model that falls back to bytes."""

    def __init__(self, model: bytes) -> None:
        self.processor = sp = SentencePieceProcessor(model_proto=model)
        self.pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        self.lengths = [len(piece) for piece in self.pieces]
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.pieces))]
        self.end_id = sp.eos_id()
        self.byte_ids = {}
        self.scores: dict[str, float] = {}
        self.as_bytes: list[bytes] = []
        self.controls: set[int] = set()
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.as_bytes.append(bytes([int(piece[3:-1], 16)]))
            elif sp.is_control(i):
                self.controls.add(i)
                self.as_bytes.append(b"")
            elif sp.is_unknown(i):
                self.as_bytes.append(" ⁇ ".encode())
            else:
                self.scores[piece] = sp.get_score(i)
                self.automaton.add_word(piece, (len(piece), i))
                self.as_bytes.append(piece.replace(SPACE, " ").encode())
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no pieces for single bytes")
        self.automaton.make_automaton()
        # Words can be encoded one by one if no piece goes on after a space.
        joined = any(SPACE in piece.lstrip(SPACE) for piece in self.scores)
        newline = any("\n" in piece and len(piece) > 1 for piece in self.scores)
        self.unit = re.compile(r"(?s).+" if joined or newline else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.words = _Remembered(self._encode_unit)
        self.pairs: dict[tuple[int, int], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """Byte-pair merging by definition: the best score first, the leftmost among equals."""
        symbols, scores = list(text), self.scores
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return symbols
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def _text(self, token: int) -> str:
        return chr(token - UNKNOWN) if token >= UNKNOWN else self.pieces[token]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces gives back these two."""
        a, b = "" if left == START else self._text(left), self._text(right)
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        fits = self.pairs[left, right] = self._merged(a + b) == ([a, b] if a else [b])
        return fits

    def _encode_unit(self, unit: str) -> bytes:
        """The ids of a word as little-endian 32-bit integers."""
        last = [START] + [NONE] * len(unit)
        known = self.pairs.get
        for end, (length, piece) in self.automaton.iter(unit):
            end += 1
            if last[end] != NONE:
                continue
            before = last[end - length]
            if before == NONE:  # no piece ends there: a character that has none
                before = last[end - length] = UNKNOWN + ord(unit[end - length - 1])
            fits = known((before, piece))
            if self._compatible(before, piece) if fits is None else fits:
                last[end] = piece
        ids, at = [], len(unit)
        while at:
            token = last[at]
            if token == NONE or token >= UNKNOWN:
                ids += [self.packed[self.byte_ids[b]] for b in reversed(unit[at - 1].encode())]
                at -= 1
            else:
                ids.append(self.packed[token])
                at -= self.lengths[token]
        ids.reverse()
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """All ids of a text, the end id last, as little-endian 32-bit integers."""
        units = self.unit.findall(self.processor.normalize(text))
        return b"".join(map(self.words.__getitem__, units)) + self.packed[self.end_id]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; the space that encoding puts first is taken off."""
        runs, start = [], 0
        for at in [i for i, x in enumerate(ids) if x in self.controls] + [len(ids)]:
            runs.append(b"".join(map(self.as_bytes.__getitem__, ids[start:at])).decode("utf-8", "one_mark_per_byte"))
            start = at + 1
        text = "".join(runs)
        first = next((i for i in ids if i not in self.controls), None)
        return text[1:] if first is not None and self.pieces[first].startswith(SPACE) else text


class _Remembered(dict):
    """Results by word, computed on demand; long words are not kept."""

    def __init__(self, compute) -> None:
        self.compute = compute

    def __missing__(self, word: str) -> bytes:
        value = self.compute(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = value
        return value


def encode_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each text with an end id, and decode the ids again.

    Returns ``doc_id, ids (array<int>), decoded`` with one row per input row,
    repeated rows included.  A null text counts as empty and gives the end id
    alone.  ``model_path`` names a SentencePiece BPE model file.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)  # goes with the task, as its worker process lives on
        for part in parts(batches, "text", 2 << 20):
            encoded = [codec.encode(t or "") for t in part.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
            ids = np.frombuffer(b"".join(encoded), "<i4")
            decoded = [codec.decode(np.frombuffer(x, "<i4").tolist()) for x in encoded]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")

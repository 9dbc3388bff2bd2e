"""Packing tokenised documents into training sequences of a fixed length.

Each task packs the documents it reads, so nothing is shuffled.  A document's
full windows are cut off first and fill sequences of their own.  The rest goes
to an open sequence whose fill level keeps the sum of squares of the level
counts lowest: a level that many open sequences share is used up first, and
piling up at one level is avoided.  The level array has one entry per fill
level, so a choice costs the same however many documents came before.

When a task's input ends, the emptiest open sequences are cut up to fill the
fullest ones, so at most one sequence per task is padded.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.session import ship_package

# The split pattern that belongs to the 50,257-token byte-level vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
RANKS_FILE = "byte_bpe_50k.tiktoken"

# White space that is too long for the split pattern's look-ahead.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")


def read_ranks(path: str) -> bytes:
    """The vocabulary's rank file; about a megabyte, it travels with the job."""
    with open(path, "rb") as file:
        return file.read()


class Tokeniser:
    """Token ids of whole texts; a special token's text gives that token."""

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        table = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self._texts, self._gaps = (
            tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=table,
                              special_tokens=SPECIAL_TOKENS)
            for pattern in (SPLIT_PATTERN, r"(?s).+"))

    def __call__(self, text: str) -> list[int]:
        try:
            return self._texts.encode(text, allowed_special="all")
        except ValueError:
            pass
        # The pattern takes a gap as one piece, but leaves its last character to what follows.
        ids, at = [], 0
        for gap in _LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            ids += self._texts.encode(text[at:gap.start()], allowed_special="all")
            ids += self._gaps.encode_ordinary(text[gap.start():end])
            at = end
        return ids + self._texts.encode(text[at:], allowed_special="all")


class SequencePacker:
    """Places runs of token ids into sequences of ``capacity`` tokens.

    A piece is ``[key, start, ids, document tokens]``.  Closed sequences are
    lists of pieces and come out of ``add`` and ``finish``.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.open: list[list[list]] = [[] for _ in range(capacity)]
        self.counts = np.zeros(capacity + 1, np.int64)

    def add(self, key, ids: np.ndarray) -> Iterator[list]:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield [[key, start, ids[start:start + self.capacity], len(ids)]]
        if whole < len(ids):
            yield from self._place([key, whole, ids[whole:], len(ids)])

    def _place(self, piece: list) -> Iterator[list]:
        size = len(piece[2])
        room = self.capacity - size
        counts = self.counts
        # Change of the sum of squares if the piece goes on top of each level from 0 to room.
        change = 2 * counts[size:self.capacity + 1] + 1
        change[-1] = 0
        change[1:] -= 2 * counts[1:room + 1] - 1
        change[1:][counts[1:room + 1] == 0] = np.iinfo(np.int64).max
        level = room - int(np.argmin(change[::-1]))
        sequence = self.open[level].pop() if level else []
        counts[level] -= level > 0
        sequence.append(piece)
        if level == room:
            yield sequence
        else:
            self.open[level + size].append(sequence)
            counts[level + size] += 1

    def finish(self) -> Iterator[list]:
        """Close every open sequence; all but one are full."""
        left = [(level, sequence) for level in range(self.capacity - 1, 0, -1)
                for sequence in self.open[level]]
        spare: list[list] = []
        first, last = 0, len(left) - 1
        while first <= last:
            level, sequence = left[first]
            first += 1
            while level < self.capacity and (spare or first <= last):
                if not spare:
                    spare = left[last][1]
                    last -= 1
                key, start, ids, total = spare.pop()
                part = ids[:self.capacity - level]
                sequence.append([key, start, part, total])
                level += len(part)
                if len(part) < len(ids):
                    spare.append([key, start + len(part), ids[len(part):], total])
            yield sequence
        while spare:
            sequence, level = [], 0
            while spare and level < self.capacity:
                key, start, ids, total = spare.pop()
                part = ids[:self.capacity - level]
                sequence.append([key, start, part, total])
                level += len(part)
                if len(part) < len(ids):
                    spare.append([key, start + len(part), ids[len(part):], total])
            yield sequence


def pack(texts: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
         capacity: int = 1024, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pack every text, followed by ``end_id``, into sequences of ``capacity`` tokens.

    One row per piece: the key of its text, the text's tokens before it, its
    length, the CRC-32 of its ids (little-endian, 32 bits each), the text's
    tokens, the sequence and the tokens before it there; ``with_ids`` adds the
    ids.  A null text is an empty one and gives the end token alone.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)
    source = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def rows(sequences: Iterator[tuple[int, list]], kind: pa.DataType) -> pa.RecordBatch:
        keys, out, ids = [], [], []
        for number, sequence in sequences:
            at = 0
            for owner, start, part, total in sequence:
                keys.append(owner)
                out.append((start, len(part), zlib.crc32(part.tobytes()), total, number, at))
                at += len(part)
                if with_ids:
                    ids.append(part)
        table = np.array(out, np.int64).reshape(-1, 6)
        columns = [pa.array(keys, kind)] + [pa.array(table[:, i]) for i in range(6)]
        names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        if with_ids:
            columns.append(pa.array(ids, pa.list_(pa.int32())))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenise = Tokeniser(shared.value)
        packer = SequencePacker(capacity)
        number = TaskContext.get().partitionId() << 40
        kind = None
        ready: list[tuple[int, list]] = []
        for batch in batches:
            kind = batch.column(0).type
            for owner, value in zip(batch.column(0), batch.column(1), strict=True):
                ids = tokenise(value.as_py() or "")
                ids.append(end_id)
                for sequence in packer.add(owner.as_py(), np.array(ids, "<u4")):
                    ready.append((number, sequence))
                    number += 1
                if len(ready) >= 2000:
                    yield rows(ready, kind)
                    ready = []
        if kind is not None:
            for sequence in packer.finish():
                ready.append((number, sequence))
                number += 1
            yield rows(ready, kind)

    schema = f"key {key_type}, {PIECES}" + (", ids array<int>" if with_ids else "")
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


def default_ranks_path() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)

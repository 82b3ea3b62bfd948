"""Byte-level BPE encoding by tree reduction, and decoding.

A text is encoded half by half. Short leaves go to tiktoken as they are. Where
the split pattern surely parts the two halves, joining them is concatenation.
Where it may not, as in a long run without spaces, the run's halves are joined by
encoding the tokens at their border anew, in a window that grows until its
outermost tokens come out unchanged: a sequence of tokens is the encoding of its
bytes exactly if every adjacent pair is the encoding of its own bytes, so nothing
outside such a window can change. Joining is associative, which makes encoding a
reduction over any tree of parts.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest text, in characters, and longest part of a single cut, in bytes, that is encoded in one go.
LEAF_CHARS = 4096
LEAF_BYTES = 64
#: Texts whose ids a task holds at a time.
ROWS = 256
#: A single space between two other characters always starts a new cut.
_BORDER = regex.compile(r"(?<=\S) (?=\S)")
_BORDER_BEFORE = regex.compile(r"(?r)(?<=\S) (?=\S)")


class BytePairs:
    """Encoder and decoder for one table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.leaves = tiktoken.Encoding("leaves", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.tokens = {i: token for token, i in ranks.items()}

    @classmethod
    def load(cls, path: str) -> BytePairs:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _merged(self, part: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, leftmost first, until none is left."""
        ranks = self.ranks
        if part in ranks:
            return [ranks[part]]
        if len(part) <= LEAF_BYTES:
            pieces = [part[i:i + 1] for i in range(len(part))]
            pairs = [ranks.get(part[i:i + 2], 1 << 30) for i in range(len(part) - 1)]
            while pairs and (low := min(pairs)) < 1 << 30:
                i = pairs.index(low)
                pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
                del pairs[i]
                if i:
                    pairs[i - 1] = ranks.get(pieces[i - 1] + pieces[i], 1 << 30)
                if i < len(pairs):
                    pairs[i] = ranks.get(pieces[i] + pieces[i + 1], 1 << 30)
            return [ranks[x] for x in pieces]
        size = len(part)
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))  # a piece is named by its start
        queue = [(ranks[part[i:i + 2]], i, i + 2) for i in range(size - 1) if part[i:i + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, end = heapq.heappop(queue)
            middle = ends[i]
            if middle < 0 or middle >= size or ends[middle] != end:
                continue  # one of the two pieces has changed since
            ends[i], ends[middle] = end, -1
            if end < size:
                before[end] = i
                if (rank := ranks.get(part[i:ends[end]])) is not None:
                    heapq.heappush(queue, (rank, i, ends[end]))
            if i and (rank := ranks.get(part[before[i]:end])) is not None:
                heapq.heappush(queue, (rank, before[i], end))
        out, i = [], 0
        while i < size:
            out.append(ranks[part[i:ends[i]]])
            i = ends[i]
        return out

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of two encoded neighbours together."""
        i = j = 2
        while True:
            window = self._merged(self.decode(left[-i:] + right[:j]))
            left_holds = i >= len(left) or window[0] == left[-i]
            right_holds = j >= len(right) or window[-1] == right[j - 1]
            if left_holds and right_holds:
                return left[:-i] + window + right[j:]
            i, j = i * (1 if left_holds else 2), j * (1 if right_holds else 2)

    def encode_part(self, part: bytes) -> list[int]:
        """Encode bytes that the split pattern leaves together."""
        if len(part) <= LEAF_BYTES or part in self.ranks:
            return self._merged(part)
        half = len(part) // 2
        return self.join(self.encode_part(part[:half]), self.encode_part(part[half:]))

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF_CHARS:
            return self.leaves.encode_ordinary(text)
        border = _BORDER.search(text, len(text) // 2) or _BORDER_BEFORE.search(text, 0, len(text) // 2 + 2)
        if border:
            return self.encode(text[:border.start()]) + self.encode(text[border.start():])
        return [i for cut in self.pattern.findall(text) for i in self.encode_part(cut.encode())]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _shipped(name: str) -> BytePairs:
    return BytePairs.load(SparkFiles.get(name))


def _ship(spark: SparkSession, ranks_path: str) -> str:
    """Send the rank file to every executor; returns its name there."""
    spark.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def _with_columns(df: DataFrame, source: str, fields: list[StructField], computed, rows: int) -> DataFrame:
    """``df`` with columns that ``computed`` makes of ``source``, a bounded number of rows at a time."""
    df = df.drop(*[f.name for f in fields])
    place = df.columns.index(source)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, rows):
                part = batch.slice(low, rows)
                yield pa.RecordBatch.from_arrays([*part.columns, *computed(part.column(place))],
                                                 [*part.schema.names, *(f.name for f in fields)])

    return df.mapInArrow(add, StructType([*df.schema.fields, *fields]))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids",
           decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of every whole text in a column ``ids``.

    A null text encodes like an empty one, to no ids. Special tokens are ordinary
    text. With ``decoded``, a column of that name holds the bytes that the ids
    decode to. Columns of these names are replaced.
    """
    name = _ship(docs.sparkSession, ranks_path)
    fields = [StructField(ids, ArrayType(IntegerType())), *([StructField(decoded, BinaryType())] if decoded else [])]

    def encoded(texts: pa.Array) -> list[pa.Array]:
        coder, found, back = _shipped(name), [], []
        for t in texts.to_pylist():
            tokens = coder.encode(t or "")
            found.append(np.array(tokens, np.int32))
            if decoded:
                back.append(coder.decode(tokens))
        return [pa.array(found, pa.list_(pa.int32())), *([pa.array(back, pa.binary())] if decoded else [])]

    return _with_columns(docs, text, fields, encoded, ROWS)


def decode(tokens: DataFrame, ranks_path: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that the ids stand for; null ids decode to no bytes."""
    name = _ship(tokens.sparkSession, ranks_path)

    def decoded(rows: pa.Array) -> list[pa.Array]:
        coder = _shipped(name)
        return [pa.array([coder.decode(r or ()) for r in rows.to_pylist()], pa.binary())]

    return _with_columns(tokens, ids, [StructField(to, BinaryType())], decoded, ROWS)

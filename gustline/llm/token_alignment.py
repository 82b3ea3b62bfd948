"""Alignment of two tokenizers: which tokens of one stand for the same bytes as which of the other.

Side A is a byte-level BPE of the ``tokenizers`` library, side B a SentencePiece
model, which puts a space before each text; A reads the text with that space too.

Method. The decoded bytes of either side's tokens, put together, must give the
text again, so the sizes of the tokens say at which byte each one ends. Token ends
that both sides share part the tokens into groups, and tokens that overlap are linked.

Both tokenizers always cut before a single space between two visible characters,
so a text is aligned word by word: each distinct word of a block of documents is
encoded once. A pair of token ids counts in how many documents it is linked.
Those counts cover the whole corpus and can be large, so they are joined back to
the distinct pairs of each block, and never held in one place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm.staging import Staging, bound_batches

#: Characters of the documents that are aligned together, and of the distinct words encoded in one call.
BLOCK_CHARS = 1 << 22
CALL_CHARS = 1 << 12
#: A worker keeps the words that it aligned or met last for its next blocks: this many, and as many again before those.
KEPT_WORDS = 200_000
_SPACE_BETWEEN = re.compile(r" (?<=\S )(?=\S)")
#: A space that is not between two visible characters, as Arrow's regular expressions write it.
_OTHER_SPACE = r"(^|[\x09-\x0d\x1c-\x20\x{85}\pZ]) | ([\x09-\x0d\x1c-\x20\x{85}\pZ]|$)"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_BLOCKS = ("block bigint, doc_id array<bigint>, " + ", ".join(f"{c} array<bigint>" for c in _COUNTS) + ", "
           "groups_sha256 array<string>, words array<int>, n_words array<int>, links array<int>, "
           "links_of_word array<int>, pairs array<bigint>, documents array<int>")


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for their own code; the other bytes take the characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _kinds(n_tokens: np.ndarray, n_links: np.ndarray) -> np.ndarray:
    """What each number of consecutive records of words is: 0 one of ``_COUNTS``, 1 a token, 2 a link.

    A record is one ``bytes`` object, since Python's garbage collector need not visit those.
    """
    sizes = np.column_stack([np.full(len(n_tokens), len(_COUNTS)), n_tokens, n_links])
    return np.repeat(np.tile(np.arange(3, dtype=np.uint8), len(sizes)), sizes.ravel())


class Aligner:
    """Aligns texts of two tokenizers, given by their files."""

    def __init__(self, bpe_path: str, piece_path: str):
        self.a = Tokenizer.from_file(bpe_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        letters = _byte_level()
        self.a_bytes = [bytes(letters[c] for c in self.a.id_to_token(i)) if all(
            c in letters for c in self.a.id_to_token(i)) else self.a.id_to_token(i).encode()
            for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        #: Every id as text, followed by each of the marks of a group: number ``3 * id + mark``.
        self.marked = pa.array([f"{i}{mark}".encode() for i in range(max(len(self.a_bytes), len(self.b_bytes)))
                                for mark in ",|;"], pa.large_binary())
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, text: str):
        """Ids and byte ends of both sides over a space and ``text``; None if either changes the text."""
        stream = " " + text
        raw = stream.encode()
        a = self.a.encode_batch_fast([stream], add_special_tokens=False)[0].ids
        b = self.b.encode(text, out_type=int)
        if b"".join(map(self.a_bytes.__getitem__, a)) != raw or b"".join(map(self.b_bytes.__getitem__, b)) != raw:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return a, np.cumsum(self.a_sizes[a]), b, np.cumsum(self.b_sizes[b])

    def _aligned(self, words: list[str]) -> list[bytes] | None:
        """Records of words that follow each other, or None if a tokenizer changes one."""
        encoded = self._encode(" ".join(words))
        if encoded is None:
            return None
        a, a_ends, b, b_ends = encoded
        a_begins, b_begins = a_ends - self.a_sizes[a], b_ends - self.b_sizes[b]
        low = np.searchsorted(b_ends, a_begins, "right")
        count = np.searchsorted(b_begins, a_ends, "left") - low
        links = np.repeat(a, count) << 32 | b[_ranges(low, count)]
        cuts = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends]
        # ids of a group: A's, then B's; a mark after each id says what follows it
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_until, b_until = np.searchsorted(a_group, np.arange(len(cuts)), "right"), np.searchsorted(
            b_group, np.arange(len(cuts) + 1))
        tokens = np.empty(len(a) + len(b), np.int64)
        tokens[np.arange(len(a)) + b_until[a_group]] = 3 * a + (np.diff(a_group, append=-1) != 0)
        tokens[np.arange(len(b)) + a_until[b_group]] = 3 * b + 2 * (np.diff(b_group, append=-1) != 0)
        # what lies before the end of each word
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        n_a, n_b, n_groups = (np.searchsorted(e, word_ends, "right") for e in (a_ends, b_ends, cuts))
        counts = np.diff(np.column_stack([n_a, n_b, n_groups, np.cumsum(count)[n_a - 1]]), axis=0, prepend=0)
        n_tokens, n_links = counts[:, 0] + counts[:, 1], counts[:, 3]
        kinds = _kinds(n_tokens, n_links)
        records = np.empty(len(kinds), np.int64)
        for kind, numbers in enumerate((counts.ravel(), tokens, links)):
            records[kinds == kind] = numbers
        raw, ends = records.tobytes(), 8 * np.cumsum(len(_COUNTS) + n_tokens + n_links)
        return [raw[i:j] for i, j in pairwise([0, *ends.tolist()])]

    def _align_into(self, found: dict[str, bytes], words: list[str]) -> None:
        """Add the records of these words to ``found``, one by one if a tokenizer changes any of them."""
        aligned = self._aligned(words)
        if aligned is None and len(words) > 1:
            for w in words:
                self._align_into(found, [w])
        else:
            found.update(zip(words, aligned or [bytes(8 * len(_COUNTS))]))

    def words(self, wanted: list[str]) -> list[bytes]:
        """Record of each distinct word (without its leading space); it has no tokens where a tokenizer changes the word.

        A record holds 64-bit integers: ``_COUNTS``, the tokens of all groups as
        numbers of ``marked``, and the linked ids (A's in the upper half).
        """
        found = {w: self.older[w] for w in wanted if w in self.older}
        batch, size = [], 0
        for w in wanted:
            if w in self.known or w in found:
                continue
            if "\u2581" in w or w.strip() != w:  # could join with a neighbour
                self._align_into(found, [w])
                continue
            batch.append(w)
            size += len(w) + 1
            if size >= CALL_CHARS:
                self._align_into(found, batch)
                batch, size = [], 0
        if batch:
            self._align_into(found, batch)
        self.known.update(found)
        out = [self.known[w] for w in wanted]
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, dict(islice(self.known.items(), len(self.known) - KEPT_WORDS, None))
        return out

    def forget(self) -> None:
        """Drop all kept words and give their memory back, as an idle worker lives on beside the next stages."""
        self.known, self.older = {}, {}
        pa.default_memory_pool().release_unused()


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of these sizes."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _spelt(texts: list[str | None]) -> pa.ListArray:
    """The words of each text; null without text."""
    texts = pa.array([t or None for t in texts], pa.large_string())
    spelt = pc.split_pattern(texts, " ")
    others = pc.indices_nonzero(pc.match_substring_regex(texts, _OTHER_SPACE)).to_numpy()
    if len(others):
        order = np.arange(len(texts))
        order[others] = len(texts) + np.arange(len(others))
        own = [_SPACE_BETWEEN.split(t) for t in texts.take(pa.array(others)).to_pylist()]
        spelt = pa.concat_arrays([spelt, pa.array(own, spelt.type)]).take(pa.array(order))
    return spelt


def align_block(aligner: Aligner, texts: list[str | None]) -> dict:
    """Everything known of a block of documents but the counts of the whole corpus.

    ``words`` lists the distinct words that each document consists of, ``links``
    the numbers of the pairs that each distinct word links, ``pairs`` the ids of
    a pair (A's in the upper half) and ``documents`` how many documents link it.
    """
    spelt = _spelt(texts)
    n_words = pc.list_value_length(spelt).fill_null(0).to_numpy().astype(np.int64)
    coded = spelt.flatten().dictionary_encode()
    del spelt
    words = coded.indices.to_numpy().astype(np.int64)
    found = aligner.words(coded.dictionary.to_pylist())
    lengths = np.array([len(w) for w in found], np.int64) // 8
    records = np.frombuffer(b"".join(found), np.int64)
    counts = records[(np.cumsum(lengths) - lengths)[:, None] + np.arange(len(_COUNTS))]
    sizes = dict(zip(_COUNTS, counts.T))
    n_tokens = sizes["n_a"] + sizes["n_b"]
    kinds = _kinds(n_tokens, sizes["n_links"])
    tokens, linked = records[kinds == 1], records[kinds == 2]
    del found, records, kinds
    if not n_tokens.all():
        holder = np.repeat(np.arange(len(texts)), n_words)
        changed = np.zeros(len(texts), bool)
        changed[holder[n_tokens[words] == 0]] = True
        words, n_words = words[~changed[holder]], np.where(changed, 0, n_words)
    digests = _digests(aligner.marked.take(pa.array(tokens)), n_tokens, words, n_words)
    pairs = _distinct(linked)
    links = np.searchsorted(pairs, linked)
    del tokens, linked
    # documents that hold a pair: distinct words of a document first, then their distinct pairs
    holder, word = np.divmod(_distinct(np.repeat(np.arange(len(texts)), n_words) * max(1, len(lengths)) + words),
                             max(1, len(lengths)))
    starts, n_links = np.cumsum(sizes["n_links"]) - sizes["n_links"], sizes["n_links"][word]
    documents = np.zeros(len(pairs), np.int64)
    for i, j in pairwise(np.searchsorted(holder, np.linspace(0, len(texts), 9)).tolist()):  # a few documents at a time
        held = np.repeat(holder[i:j], n_links[i:j]) * max(1, len(pairs)) + links[_ranges(starts[word[i:j]], n_links[i:j])]
        documents += np.bincount(_distinct(held) % max(1, len(pairs)), minlength=len(pairs))
    return {c: _sums(v[words], n_words) for c, v in sizes.items()} | {
        "groups_sha256": digests, "words": words, "n_words": n_words, "links": links,
        "links_of_word": sizes["n_links"], "pairs": pairs, "documents": documents}


def _joined(parts: pa.LargeBinaryArray, sizes: np.ndarray) -> pa.LargeBinaryArray:
    """Consecutive runs of these sizes, each put together."""
    _, offsets, content = parts.buffers()
    ends = np.frombuffer(offsets, np.int64)[np.cumsum(np.concatenate([[0], sizes]))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), content])


def _digests(tokens: pa.LargeBinaryArray, n_tokens: np.ndarray, words: np.ndarray, n_words: np.ndarray) -> list[str]:
    """SHA-256 of the groups of each document, without the last mark; empty without words."""
    groups = _joined(_joined(tokens, n_tokens).take(pa.array(words)), n_words)
    _, offsets, content = groups.buffers()
    ends, content = np.frombuffer(offsets, np.int64).tolist(), memoryview(content or b"")
    return [hashlib.sha256(content[i:j - 1]).hexdigest() if i < j else "" for i, j in pairwise(ends)]


@lru_cache(maxsize=1)
def _shipped(bpe: str, pieces: str) -> Aligner:
    return Aligner(SparkFiles.get(bpe), SparkFiles.get(pieces))


def align_tokens(docs: DataFrame, bpe_path: str, piece_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """How the tokens of both tokenizers fit together in every whole text.

    One row per document: its key as ``doc_id``, ``n_a`` and ``n_b`` tokens,
    ``n_groups`` between shared cuts, ``n_links`` pairs of overlapping tokens,
    ``n_best`` links that no other link of their A id beats in the number of
    documents of the corpus that hold it (ties included), ``count_sum`` over these
    numbers, and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros
    and an empty digest. Rows that repeat count as documents of their own. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    for path in (bpe_path, piece_path):
        spark.sparkContext.addFile(path)
    names = [path.rstrip("/").rpartition("/")[2] for path in (bpe_path, piece_path)]
    bound_batches(spark)
    stage = Staging(spark, "token-alignment")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        keys, texts, size, number = [], [], 0, TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            row = {"doc_id": keys} | align_block(_shipped(*names), texts)
            return pa.RecordBatch.from_arrays([pa.array([number]), *(
                pa.ListArray.from_arrays([0, len(row[f.name])], pa.array(row[f.name], f.type.value_type))
                for f in list(schema)[1:])], schema=schema)

        schema = _arrow_schema()
        for batch in batches:
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys.append(doc)
                texts.append(content)
                size += len(content or "")
                if size >= BLOCK_CHARS:
                    yield block()
                    keys, texts, size, number = [], [], 0, number + 1
        if keys:
            yield block()
            keys, texts = [], []
        _shipped(*names).forget()

    staged = stage.write(docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(blocks, _BLOCKS))
    held = staged.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "held")).select(
        "block", "place", F.col("held.pairs").alias("pair"), F.col("held.documents").alias("documents"))
    counts = held.groupBy("pair").agg(F.sum("documents").alias("n")).withColumn("a", F.shiftright("pair", 32))
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(best, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))
    known = held.join(counts, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("place", "n", "is_best"))).alias("known"))
    return (staged.drop("pairs", "documents").join(known.select("block", "known.n", "known.is_best"), "block", "left")
            .mapInArrow(_scored, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in (*_COUNTS, "n_best", "count_sum"))
                        + ", groups_sha256 string"))


def _arrow_schema() -> pa.Schema:
    kinds = {"bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
             "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in _BLOCKS.split(", "))])


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of each block, with the corpus counts of its links summed up."""
    for batch in batches:
        for i in range(batch.num_rows):
            def values(name):
                found = batch.column(name)[i].values
                return np.zeros(0, np.int64) if found is None else found.to_numpy(zero_copy_only=False)

            words, n_words, links, sizes = (values(c) for c in ("words", "n_words", "links", "links_of_word"))
            sums = [_sums(_sums(values(c).astype(np.int64)[links], sizes)[words], n_words) for c in ("is_best", "n")]
            plain = {c: batch.column(c)[i].values for c in ("doc_id", *_COUNTS, "groups_sha256")}
            yield pa.RecordBatch.from_pydict(
                {c: plain[c] for c in ("doc_id", *_COUNTS)} | {"n_best": pa.array(sums[0], pa.int64()),
                                                                "count_sum": pa.array(sums[1], pa.int64()),
                                                                "groups_sha256": plain["groups_sha256"]})

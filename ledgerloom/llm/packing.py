"""Pack tokenised documents into fixed-length training sequences.

Every document becomes its token ids followed by an end id.  Full windows are
cut off long documents; what remains is packed by minimum bin slack: for each
window a subset-sum over bitsets finds the multiset of remaining lengths whose
total comes closest to the capacity, and backtracking tells which lengths to
take.  If no multiset fills the window, one more document is cut to fill it,
so at most the last sequence of a task is not full.

A task packs its own documents in pools of bounded size.  Nothing is
shuffled, and a task that runs again gives the same sequences.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerloom.llm.text import byte_blocks, split_words
from ledgerloom.llm.workers import frees_memory

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
# Pieces that wait to be handed over, each of up to a full sequence of ids.
ROWS = 512
# The vocabulary's split of a lower-case word into parts, for ASCII and the small Latin letters of code page 1.
_PARTS = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\n a-z0-9ß-öø-ÿ]+")
_PLAIN = re.compile(r"[\x21-\x7Eß-öø-ÿ]+")


def _byte_characters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of whole texts, with each distinct word encoded once.

    For vocabularies that drop white space, lower-case the text and never join
    tokens across white space.  Words of common Latin letters go straight to
    the vocabulary's merge model; all other words go through the tokenizer as a
    whole.  Known words are kept in sorted arrays, a few tens of bytes each,
    and forgotten once there are more than ``most_words``.
    """

    def __init__(self, path: str, most_words: int = 1 << 18, most_parts: int = 1 << 16):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.most_words, self.most_parts = most_words, most_parts
        self.characters = _byte_characters()
        self.parts: dict[str, list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.begins = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.flat = np.zeros(0, dtype=np.uint32)

    def _part(self, part: str) -> list[int]:
        coded = part if part.isascii() else part.encode().decode("latin-1").translate(self.characters)
        ids = self.parts[part] = [t.id for t in self.model.tokenize(coded)]
        return ids

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """Number of ids of each word, and the ids of all words in order."""
        if len(self.parts) > self.most_parts:
            self.parts.clear()
        lower = [w.lower() for w in words]
        plain = [_PLAIN.fullmatch(x) is not None and len(x) == len(w) and "<|" not in w for w, x in zip(words, lower)]
        ids: list[int] = []
        sizes, before, known = [], 0, self.parts
        # one pass over all plain words; an odd word leaves an empty line there and is encoded at its line end
        parts = _PARTS.findall("\n".join([x if ok else "" for x, ok in zip(lower, plain)] + [""]))
        for part in parts:
            if part == "\n":
                if not plain[len(sizes)]:
                    ids += self.tokenizer.encode(words[len(sizes)], add_special_tokens=False).ids
                sizes.append(len(ids) - before)
                before = len(ids)
            else:
                ids += known.get(part) or self._part(part)
        return np.array(sizes, dtype=np.int64), ids

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) + len(hashes) > self.most_words:
            self._forget()
        sizes, ids = self.encode_words(words)
        begins = np.cumsum(sizes) - sizes + len(self.flat)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begins = np.insert(self.begins, at, begins)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.flat = np.concatenate([self.flat, np.array(ids, dtype=np.uint32)])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every text, in order; null is empty."""
        for _, _, data, bounds in byte_blocks(texts):
            words = split_words(data, bounds, lower=False)
            distinct, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            new = ~self._knows(distinct)
            if new.any():
                if len(self.hashes) + new.sum() > self.most_words:
                    new[:] = True
                raw, at = data.tobytes(), where[new]
                spans = zip(words.start[at].tolist(), words.end[at].tolist())
                self._learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            known = np.searchsorted(self.hashes, distinct)[which]
            sizes = self.sizes[known]
            ends = np.cumsum(sizes)
            shift = self.begins[known] - (ends - sizes)
            tokens = self.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, sizes)]
            cuts = np.concatenate([[0], ends])[words.first]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                yield tokens[a:b]

    def _knows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes


def closest_fill(lengths: Counter, capacity: int) -> list[int]:
    """The multiset of ``lengths`` whose sum is the largest one that is at most ``capacity``.

    Bit ``s`` of a bitset says that some multiset adds up to ``s``.  One bitset
    per step is kept, and walking back through them recovers the choice.
    """
    reach, steps = 1, []
    full = (1 << (capacity + 1)) - 1
    for length in sorted(lengths, reverse=True):
        copies, left = 1, min(lengths[length], capacity // length)
        while left and not reach >> capacity & 1:
            take = min(copies, left)
            steps.append((reach, length, take))
            reach |= reach << length * take & full
            left -= take
            copies *= 2
        if reach >> capacity & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen += [length] * take
    return chosen


class Packer:
    """Turns documents into pieces of sequences; ``pool`` bounds how many documents wait."""

    def __init__(self, capacity: int, pool: int, first_sequence: int):
        self.capacity, self.pool, self.sequence = capacity, pool, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.lengths: Counter = Counter()
        self.tokens = 0
        self.rows: list[tuple] = []

    def _put(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def _wait(self, piece: tuple) -> None:
        length = len(piece[3])
        self.waiting[length].append(piece)
        self.lengths[length] += 1
        self.tokens += length

    def _take(self, length: int) -> tuple:
        self.lengths[length] -= 1
        if not self.lengths[length]:
            del self.lengths[length]
        self.tokens -= length
        return self.waiting[length].pop()

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        size, at = self.capacity, 0
        while len(ids) - at >= size:
            self._put([(doc_id, at, len(ids), ids[at : at + size])])
            at += size
        if at < len(ids):
            self._wait((doc_id, at, len(ids), ids[at:].copy()))
        if self.lengths.total() >= self.pool:
            self.pack(self.pool // 4 * self.capacity // 4)

    def pack(self, leave: int = 0) -> None:
        """Fill windows until at most ``leave`` tokens, or less than a window, wait."""
        while self.tokens >= max(self.capacity, leave):
            longest = max(self.lengths)
            pieces = [self._take(longest)]
            for length in closest_fill(self.lengths, self.capacity - longest):
                pieces.append(self._take(length))
            slack = self.capacity - sum(len(p[3]) for p in pieces)
            if slack:
                # every waiting document is longer than the slack, or it would have been taken
                doc_id, start, total, ids = self._take(max(self.lengths))
                pieces.append((doc_id, start, total, ids[:slack]))
                self._wait((doc_id, start + slack, total, ids[slack:]))
            self._put(pieces)

    def finish(self) -> None:
        self.pack()
        if self.tokens:
            self._put([self._take(n) for n in sorted(self.lengths.elements(), reverse=True)])


def pack_sequences(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, pool: int = 8192
) -> DataFrame:
    """Pieces of training sequences for every document of ``(doc_id, text)``.

    One row per piece: ``start`` and ``length`` within the document's
    ``doc_tokens`` ids, ``offset`` within the sequence ``sequence_id``, and
    ``ids``, the ids as little-endian unsigned 32-bit numbers.  Sequences have
    no gaps.  A null or empty text is its end id alone; repeated rows are packed
    as often as they occur; a null ``doc_id`` is kept; an empty table gives no
    rows.  Other columns are ignored.
    """

    @frees_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        packer = Packer(capacity, pool, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                packer.add(doc_id, np.concatenate([ids, end]))
                if len(packer.rows) >= ROWS:
                    yield _rows(packer)
        packer.finish()
        yield _rows(packer)

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def _rows(packer: Packer) -> pa.RecordBatch:
    rows, packer.rows = packer.rows, []
    types = [pa.int64()] * 6 + [pa.binary()]
    columns = list(zip(*rows)) if rows else [()] * 7
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that known words serve its later tasks too."""
    if path not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]

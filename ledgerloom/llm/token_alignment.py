"""Align the tokens of two tokenizers over a corpus.

A vocabulary can be carried over to another one, for example when a model's
embeddings are moved to a new tokenizer, once it is known which tokens end at the
same places in real text, and how often.

Texts are cut into spans before single spaces, where no token of either tokenizer
can reach across; so each distinct span of a block is encoded and aligned once.
The alignment is a pipeline of Arrow functions: token lists are flattened with
their parent indices, running sums of token lengths give byte ends within each
span, and a hash join on (span, end) finds the tokens that end together.  Spark
merges the partial counts of all blocks.

Pairs of tokens that make up a fixed share of all links are few, however large the
corpus is, so every task holds their counts; links of all rarer pairs, none of them
frequent enough to overload a task, meet their counts in a shuffle.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored
from ledgerloom.llm.text import span_hashes
from ledgerloom.llm.workers import frees_memory

PIECE_BYTES = 2 << 20
#: After this many different pairs a task hands its partial counts to Spark.
HELD_PAIRS = 1 << 20
#: Bytes that begin a character that is no white space in any script.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[33:127] = _SOLID[0xC3:0xE1] = _SOLID[0xE4:0xF5] = True
_CUT = re.compile(rb"[^ ](?= [!-~\xC3-\xE0\xE4-\xF4])")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Two tokenizers, the bytes of their tokens, and the alignment of blocks of text.

    ``byte_level`` is the file of a byte-level BPE that is given a space before each
    text, ``pieces`` the model of a piece vocabulary that adds this space itself.
    """

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True  # their names within texts are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        code = _byte_of_character()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = pa.array([bytes(code[c] for c in n) if all(c in code for c in n) else n.encode() for n in names], pa.large_binary())
        size = self.b.get_piece_size()
        self.b_bytes = pa.array(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in enumerate(map(self.b.id_to_piece, range(size)))], pa.large_binary())
        # every id in decimal with each separator that can follow it: , | for the first tokenizer and , ; for the second
        self.offsets = np.cumsum([0, len(names), len(names), size])
        self.written = pa.array(
            [f"{i}{end}" for n, ends in ((len(names), ",|"), (size, ",;")) for end in ends for i in range(n)], pa.large_string())

    def align(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.LargeStringArray, np.ndarray, pa.Table]:
        """For texts that each begin with the added space: what they hold, and their token pairs.

        Returns the numbers of tokens and groups per text, whether its tokens give back
        its bytes, the written groups of all spans in order with the first span of each
        text, and a table of (text, pair, n).
        """
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        bounds = np.cumsum([0, *map(len, pieces)])
        cut = (data[1:-1] == 32) & (data[:-2] != 32) & _SOLID[data[2:]]
        starts = np.union1d(np.flatnonzero(cut) + 1, bounds[:-1])
        ends = np.append(starts[1:], len(data))
        first = np.searchsorted(starts, bounds)
        _, where, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        spans = [raw[s:e] for s, e in zip(starts[where].tolist(), ends[where].tolist())]
        sizes, good, written, pair = self._align_spans(spans)

        per_text = np.zeros((len(pieces), 3), dtype=np.int64)
        owner = np.repeat(np.arange(len(pieces)), np.diff(first))
        for i in range(3):
            per_text[:, i] = np.bincount(owner, sizes[which, i], len(pieces))
        whole = np.bincount(owner, ~good[which], len(pieces)) == 0
        # the links of every occurrence of a span, counted per text
        n_links = sizes[:, 2]
        begins = np.cumsum(n_links) - n_links
        many = n_links[which]
        at = np.arange(many.sum()) + np.repeat(begins[which] - (np.cumsum(many) - many), many)
        links = pa.table({"text": np.repeat(owner, many), "pair": pair[at]})
        counts = links.group_by(["text", "pair"]).aggregate([([], "count_all")]).rename_columns(["text", "pair", "n"])
        return per_text, whole, pc.take(written, pa.array(which)), first, counts

    def _align_spans(self, spans: list[bytes]):
        """Sizes (tokens of each tokenizer, groups), soundness, written groups and links of distinct spans."""
        strings = [s.decode("utf-8", "replace") for s in spans]
        encoded = {
            "a": [e.ids for e in self.a.encode_batch_fast(strings, add_special_tokens=False)],
            "b": self.b.encode([s[1:] for s in strings], num_threads=1),
        }
        good = np.ones(len(spans), dtype=bool)
        for side, table in (("a", self.a_bytes), ("b", self.b_bytes)):
            back = pc.take(table, pa.array(np.fromiter((i for ids in encoded[side] for i in ids), np.int64)))
            if _joined(back) != b"".join(spans):
                tokens = table.to_pylist()
                good &= np.array([b"".join([tokens[i] for i in ids]) == s for ids, s in zip(encoded[side], spans)])
        ids, ends = {}, {}
        for side, table in (("a", self.a_bytes), ("b", self.b_bytes)):
            lists = pa.array([x if ok else [] for x, ok in zip(encoded[side], good)], pa.large_list(pa.int64()))
            ids[side] = pc.list_flatten(lists)
            span = pc.list_parent_indices(lists)
            total = pc.cumulative_sum(pc.binary_length(pc.take(table, ids[side])).cast(pa.int64()))
            before = np.cumsum([0, *(len(s) if ok else 0 for s, ok in zip(spans, good))])
            end = pc.subtract(total, pc.take(pa.array(before), span))
            ends[side] = pa.table({"span": span, "end": end, side: np.arange(len(span))})
        links = ends["a"].join(ends["b"], ["span", "end"], join_type="inner", use_threads=False).sort_by("a")
        last_a, last_b = links["a"].to_numpy(), links["b"].to_numpy()
        pair = ids["a"].to_numpy()[last_a] << 32 | ids["b"].to_numpy()[last_b]

        # Groups are written one after another, tokens of the first tokenizer ahead of the second's.
        codes = np.zeros(len(ids["a"]) + len(ids["b"]), dtype=np.int64)
        at_a, at_b = np.arange(len(ids["a"])), np.arange(len(ids["b"]))
        group_a, group_b = np.searchsorted(last_a, at_a), np.searchsorted(last_b, at_b)
        closes_a, closes_b = np.zeros(len(at_a), dtype=np.int64), np.zeros(len(at_b), dtype=np.int64)
        closes_a[last_a] = closes_b[last_b] = 1
        codes[at_a + np.append(0, last_b + 1)[group_a]] = ids["a"].to_numpy() + self.offsets[closes_a]
        codes[at_b + (last_a + 1)[group_b]] = ids["b"].to_numpy() + self.offsets[2 + closes_b]
        tokens = pc.take(self.written, pa.array(codes))
        sizes = np.stack([np.bincount(t["span"].to_numpy(), minlength=len(spans)) for t in (ends["a"], ends["b"], links)], axis=1)
        places = np.frombuffer(tokens.buffers()[1], dtype=np.int64)[: len(tokens) + 1]
        places = places[np.cumsum([0, *(sizes[:, 0] + sizes[:, 1])])]
        written = pa.LargeStringArray.from_buffers(len(spans), pa.py_buffer(places.copy()), tokens.buffers()[2])
        return sizes, good, written, pair


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that begin with a single space before a word."""
    begin = 0
    while len(text) - begin > PIECE_BYTES:
        found = _CUT.search(text, begin + PIECE_BYTES)
        if not found:
            break
        yield text[begin : found.end()]
        begin = found.end()
    yield text[begin:]


def _blocks(texts: pa.Array) -> Iterator[list[tuple[int, bytes]]]:
    """(row, text with the added space) of texts that are not empty, in blocks of bounded size."""
    block, size = [], 0
    for row, text in enumerate(texts):
        text = b" " + text.as_buffer().to_pybytes() if text.is_valid else b" "
        if len(text) == 1:
            continue
        if size + len(text) > PIECE_BYTES and block:
            yield block
            block, size = [], 0
        block.append((row, text))
        size += len(text)
    if block:
        yield block


def _aligned_rows(aligner: Aligner, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, str, np.ndarray, np.ndarray]]:
    """(row, numbers, digest of the groups, pairs, their numbers) of every text whose tokens give back its bytes."""
    for block in _blocks(texts):
        parts = [p for _, text in block for p in _pieces(text)] if len(block) == 1 else [text for _, text in block]
        if len(parts) == len(block):
            numbers, whole, written, first, counts = aligner.align(parts)
            counts = counts.sort_by("text")
            cuts = np.searchsorted(counts["text"].to_numpy(), np.arange(len(parts) + 1))
            pairs, n = counts["pair"].to_numpy(), counts["n"].to_numpy()
            for i in np.flatnonzero(whole).tolist():
                groups = _joined(written[first[i] : first[i + 1]])
                yield block[i][0], numbers[i], hashlib.sha256(groups[:-1]).hexdigest(), pairs[cuts[i] : cuts[i + 1]], n[cuts[i] : cuts[i + 1]]
            continue
        digest, held, tables, total = hashlib.sha256(), b"", [], np.zeros(3, dtype=np.int64)
        for part in parts:
            numbers, whole, written, _, counts = aligner.align([part])
            if not whole[0]:
                break
            groups = held + _joined(written)
            digest.update(groups[:-1])
            held = groups[-1:]  # the separator belongs there only if more groups follow
            tables.append(counts)
            total += numbers[0]
        else:
            counts = pa.concat_tables(tables).group_by("pair").aggregate([("n", "sum")])
            yield block[0][0], total, digest.hexdigest(), counts["pair"].to_numpy(), counts["n_sum"].to_numpy()


def _joined(strings: pa.Array) -> bytes:
    """The bytes of all strings, one after another."""
    if not len(strings):
        return b""
    offsets = np.frombuffer(strings.buffers()[1], dtype=np.int64)[strings.offset : strings.offset + len(strings) + 1]
    return strings.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()


def align_documents(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokens, groups and token pairs of every document, stored: one row per row of ``documents`` (doc_id, text).

    ``pairs`` holds the different pairs of tokens that end together (the first
    tokenizer's id times 2^32 plus the second's) and ``ns`` how often each does.
    Null and empty texts, and those that a tokenizer does not give back byte by byte,
    have no tokens: zeros and an empty digest.
    """
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups")),
                        ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("ns", pa.list_(pa.int64()))])

    @frees_memory
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        none = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                part = batch.slice(begin, 512)
                found = {row: rest for row, *rest in _aligned_rows(aligner, part["text"])}
                rows = [found.get(i, (np.zeros(3, dtype=np.int64), "", none, none)) for i in range(part.num_rows)]
                numbers = np.stack([r[0] for r in rows])
                offsets = pa.array(np.cumsum([0, *(len(r[2]) for r in rows)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, np.concatenate([r[i] for r in rows])) for i in (2, 3)]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], *(pa.array(c) for c in numbers.T), pa.array([r[1] for r in rows], pa.string()), *lists], schema=schema)

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    types = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, ns array<long>"
    return stored(numbered.mapInArrow(task, types), "aligned")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens ends together in the corpus, and whether no other pair of its second token does so more often."""

    @frees_memory
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.table({"pair": pc.list_flatten(batch["pairs"]), "n": pc.list_flatten(batch["ns"])}))
            if sum(map(len, held)) > HELD_PAIRS:
                merged = _merged(held)
                held = [merged]
                if len(merged) > HELD_PAIRS // 2:
                    yield from merged.to_batches(1 << 16)
                    held = []
        if held:
            yield from _merged(held).to_batches(1 << 16)

    partial = aligned.select("pairs", "ns").mapInArrow(task, "pair long, n long")
    counts = partial.groupBy("pair").agg(F.sum("n").alias("n"))
    # a second token has at most as many pairs as the first vocabulary has tokens
    highest = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    return stored(counts.select("pair", "n", (F.col("n") == highest).alias("best")), "pair_counts")


def _merged(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by("pair").aggregate([("n", "sum")]).rename_columns(["pair", "n"])


def score_alignment(aligned: DataFrame, counts: DataFrame, frequent: int = 1 << 19) -> DataFrame:
    """Per document, its links that are the best ones of their second token, and the counts of all its links summed up.

    ``aligned`` and ``counts`` come from ``align_documents`` and ``pair_counts``.
    At most ``frequent`` pairs can have a share of 1 / ``frequent`` of all links; their
    counts go to every task.  Links of the others are joined by a shuffle, in which no
    pair has a larger share than that.
    """
    spark = aligned.sparkSession
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = counts.where(F.col("n") >= max(-(-total // frequent), 1)).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("pair", "n", "best")))
    document = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())])
    schema = pa.schema([("row", pa.int64()), ("pair", pa.int64()), ("times", pa.int64()), ("links", pa.int64()), ("best_links", pa.int64()),
                        ("sum", pa.int64()), ("document", document)])

    @frees_memory
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, ns, best = shared.value
        for whole in batches:
            for begin in range(0, whole.num_rows, 1024):
                batch = whole.slice(begin, 1024)
                size = batch.num_rows
                owner = pc.list_parent_indices(batch["pairs"]).to_numpy()
                pair, times = (pc.list_flatten(batch[c]).to_numpy() for c in ("pairs", "ns"))
                at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
                found = pairs[at] == pair if len(pairs) else np.zeros(len(pair), dtype=bool)
                at, by = at[found], owner[found]
                sums = np.zeros((3, size), dtype=np.int64)
                np.add.at(sums[0], owner, times)
                np.add.at(sums[1], by, times[found] * best[at])
                np.add.at(sums[2], by, times[found] * ns[at])
                row = batch["row"].to_numpy()
                # a document's own row has a key of its own that no pair has
                fields = pa.StructArray.from_arrays([batch[f.name] for f in document], fields=list(document))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], pa.array(-1 - row), pa.array(np.zeros(size, dtype=np.int64)), *map(pa.array, sums), fields], schema=schema)
                rare = np.flatnonzero(~found)
                if len(rare):
                    zero = pa.array(np.zeros(len(rare), dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row[owner[rare]]), pa.array(pair[rare]), pa.array(times[rare]), zero, zero, zero, pa.nulls(len(rare), document)],
                        schema=schema)

    types = ("row long, pair long, times long, links long, best_links long, sum long, "
             "document struct<doc_id: long, n_a: long, n_b: long, n_groups: long, groups_sha256: string>")
    parts = aligned.mapInArrow(task, types).join(counts, "pair", "left")
    missing = F.col("times") * F.coalesce("n", F.lit(0))
    scored = parts.groupBy("row").agg(
        F.first("document", ignorenulls=True).alias("d"),
        F.sum("links").alias("n_links"),
        F.sum(F.col("best_links") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("sum") + missing).alias("count_sum"),
    )
    return scored.select("d.doc_id", "d.n_a", "d.n_b", "d.n_groups", "n_links", "n_best", "count_sum", "d.groups_sha256")

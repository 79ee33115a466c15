"""Tell the language of texts by cross-parsing entropy.

For each language a suffix automaton of labelled text accepts exactly the
strings that occur in that text.  Parsing a document with it takes the longest
match from each position on as one phrase.  Text in the automaton's language
is covered by few, long phrases; the language with the fewest phrases per
letter wins.

Documents are parsed many at a time: numpy follows the transitions for thousands
of stretches of text in step.  Those of common letters lie in one table with a
place for each state and letter.  Scripts with thousands of letters would make it
huge, so the transitions of other letters are a sorted list.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.workers import frees_memory

STRETCH = 64
BLOCK_CHARS = 1 << 20
UNKNOWN = "und"
_GAP = 0
_OTHER = 1


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at != -1:
            target = moves[at][symbol]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at != -1 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return moves


class CrossParser:
    """Phrase counts of texts under the automata of several languages."""

    def __init__(self, samples: dict[str, str], common_letters: int = 60):
        self.languages = sorted(samples)
        letters = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
        self.letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
        # code of every character: one for each letter of the samples, one for other letters, and the gap for the rest
        self.code = np.where(self.letter, _OTHER, _GAP).astype(np.int32)
        for i, (c, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))):
            self.code[ord(c)] = i + 2
            if len(c.upper()) == 1 and c.upper().lower() == c:
                self.code[ord(c.upper())] = i + 2
        self.codes = 2 + len(letters)
        self.width = 2 + min(len(letters), common_letters)
        self.tables = [self._table(samples[name]) for name in self.languages]

    def _symbols(self, text: str) -> np.ndarray:
        return self.code[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]

    def _table(self, sample: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Next state times two for every state and common symbol, plus one if a new phrase begins there.

        For the other symbols: the same from the start, and the sorted keys and
        next states of the transitions from all other states.
        """
        moves = suffix_automaton(self._symbols(sample).tolist())
        start = np.ones(self.codes, dtype=np.int32)
        for symbol, state in moves[0].items():
            start[symbol] = 2 * state * self.width + 1
        start[_OTHER] = 1
        start[_GAP] = 0
        table = np.tile(start[: self.width], len(moves))
        rare = {}
        for state, targets in enumerate(moves):
            for symbol, target in targets.items():
                if state and symbol >= self.width:
                    rare[state * self.width * self.codes + symbol] = 2 * target * self.width
                elif state and symbol > _OTHER:
                    table[state * self.width + symbol] = 2 * target * self.width
        keys = np.array(sorted(rare), dtype=np.int64)
        return table, start, keys, np.array([rare[key] for key in keys.tolist()], dtype=np.int32)

    def _rare_steps(self, states: np.ndarray, symbols: np.ndarray, start: np.ndarray, keys: np.ndarray, steps: np.ndarray) -> np.ndarray:
        if not len(keys):
            return start[symbols]
        wanted = states.astype(np.int64) * self.codes + symbols
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, steps[at], start[symbols])

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases by text and language, and letters by text.

        Words and stretches of ``STRETCH`` characters begin a phrase of their own.
        """
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        symbols = self._symbols("".join(texts))
        rows = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), rows)
        grid = np.zeros(int(rows.sum()) * STRETCH, dtype=np.int32)
        shift = (np.cumsum(rows) - rows) * STRETCH - (np.cumsum(sizes) - sizes)
        grid[np.arange(len(symbols)) + np.repeat(shift, sizes)] = symbols
        grid = np.ascontiguousarray(grid.reshape(-1, STRETCH).T)
        letters = np.bincount(owner, (grid != _GAP).sum(axis=0), minlength=len(texts))
        counts = np.zeros((len(texts), len(self.languages)))
        rare = [np.flatnonzero(column >= self.width) for column in grid]
        rare_symbols = [column[at] for column, at in zip(grid, rare)]
        grid = np.where(grid < self.width, grid, _OTHER).astype(np.uint16)
        for k, (table, *others) in enumerate(self.tables):
            state = np.zeros(grid.shape[1], dtype=np.int32)
            found = np.zeros(grid.shape[1], dtype=np.int32)
            for column, at, symbols in zip(grid, rare, rare_symbols):
                step = table[state + column]
                if len(at):
                    step[at] = self._rare_steps(state[at], symbols, *others)
                found += step & 1
                state = step >> 1
            counts[:, k] = np.bincount(owner, found, minlength=len(texts))
        return counts, letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of every text.

        The score is the runner-up's share of the phrases of the best two: about
        a half if they are even, towards one if the best needs far fewer.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        counts, letters = self.phrases(texts)
        order = np.argsort(counts, axis=1, kind="stable")
        rows = np.arange(len(texts))
        best = counts[rows, order[:, 0]]
        second = counts[rows, order[:, min(1, len(self.languages) - 1)]]
        names = [self.languages[k] if n else UNKNOWN for k, n in zip(order[:, 0], letters)]
        return names, np.where(letters > 0, second / np.maximum(best + second, 1), 0.0)


def language_samples(
    documents: DataFrame, usable: Column, documents_per_language: int = 60, chars_per_document: int = 600
) -> dict[str, str]:
    """Bounded labelled text per language, from ``usable`` rows of ``(doc_id, text, lang)``.

    The documents are chosen by a hash of their id, so the choice is the same on
    every run and does not follow the order of the table.  Texts of 20 characters
    or less are taken only where a language has too few others.
    """
    labelled = documents.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0))
    turn = Window.partitionBy("lang").orderBy("short", F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("doc_id", "lang", (F.length("text") <= 20).alias("short"))
        .withColumn("turn", F.row_number().over(turn))
        .where(F.col("turn") <= documents_per_language)
    )
    ids = [row.doc_id for row in chosen.select("doc_id").distinct().collect() if row.doc_id is not None]
    rows = (
        labelled.where(F.col("doc_id").isin(ids))
        .select("lang", "doc_id", F.substring("text", 1, chars_per_document).alias("text"))
        .collect()
    )
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        samples[row.lang] = samples.get(row.lang, "") + " " + row.text
    most = documents_per_language * (chars_per_document + 1)
    return {lang: unicodedata.normalize("NFC", text[:most]) for lang, text in samples.items()}


def identify_language(documents: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``lang_pred`` and ``score`` for every whole text of ``(doc_id, text)``.

    A text that is null or has no letter is ``und`` with score 0.  Ties go to the
    first language by name.  Repeated rows are each returned and other columns
    are ignored; without samples every text is ``und``.
    """

    @frees_memory
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
            names, scores, row = [], [], 0
            while row < len(texts):
                reached = ends[row - 1] if row else 0
                end = max(int(np.searchsorted(ends, reached + BLOCK_CHARS)), row + 1)
                # composed like the samples
                found, score = parser.predict([unicodedata.normalize("NFC", t) for t in texts.slice(row, end - row).to_pylist()])
                names += found
                scores.append(score)
                row = end
            score = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), score], names=["doc_id", "lang_pred", "score"]
            )

    return documents.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


_parsers: dict[int, CrossParser] = {}


def _parser(samples: dict[str, str]) -> CrossParser:
    """One parser per worker process and set of samples."""
    key = hash(tuple(sorted(samples.items())))
    if key not in _parsers:
        _parsers.clear()
        _parsers[key] = CrossParser(samples)
    return _parsers[key]

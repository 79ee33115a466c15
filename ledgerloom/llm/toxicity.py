"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: letters to lower case, look-alike characters and
digits to the letters they stand for, everything else to spaces.  An
Aho-Corasick automaton then finds all lexicon entries in one pass.  Entries are
beginnings of words with positive weights; exception phrases take the weight
of an entry back where a harmless word begins the same way.  The sum is
normalised by the length of the text.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.workers import frees_memory

# Digits and signs that are written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "|": "l"}
# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("аеорсухіѕјкмтвнԁɡοαενικρτυχ", "aeopcyxisjkmtbhdgoaevikptux"))
SHORTEST, LONGEST = 3, 8


def _fold_table() -> np.ndarray:
    """Folded code point of every code point."""
    table = np.full(0x110000, ord(" "), dtype=np.uint32)
    for code in [*range(0xD800), *range(0xF900, 0x10000), *range(0x1D400, 0x1D800)]:
        char = chr(code)
        plain = unicodedata.normalize("NFKC", char)
        plain = plain.lower() if len(plain) == 1 and len(plain.lower()) == 1 else char
        plain = HOMOGLYPHS.get(plain, SUBSTITUTES.get(plain, plain))
        if plain.isalpha():
            table[code] = ord(plain)
    return table


_fold: list[np.ndarray] = []


def fold_text(text: str) -> str:
    """The text with a space at both ends and its characters folded one by one."""
    if not _fold:
        _fold.append(_fold_table())
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    return _fold[0][codes].astype("<u4").tobytes().decode("utf-32-le")


@dataclass
class Lexicon:
    """Word beginnings with weights, and whole words or phrases that take a weight back."""

    entries: dict[str, float]
    exceptions: dict[str, float] = field(default_factory=dict)
    half_score: float = 2.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(f" {entry}", weight)
        for phrase, weight in self.exceptions.items():
            found.add_word(f" {phrase} ", -weight)
        if not len(found):
            return None
        found.make_automaton()
        return found


def _scores(texts: pa.Array, automaton: ahocorasick.Automaton | None, half_score: float) -> np.ndarray:
    scores = np.zeros(len(texts))
    for i, text in enumerate(texts if automaton is not None else ()):
        if text := text.as_py():
            total = max(0.0, sum(weight for _, weight in automaton.iter(fold_text(text))))
            total /= 1 + math.log1p(len(text) / 5000)
            scores[i] = total / (total + half_score)
    return scores


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``score`` from 0 to 1 for every whole text of ``(doc_id, text)``.

    A matched weight of ``half_score`` in a short text gives one half; longer
    texts need more, by the logarithm of their length.  Null and empty texts and
    texts without matches score 0.  Repeated rows are each returned and other
    columns are ignored.
    """

    @frees_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            scores = pa.array(_scores(batch.column(1), automaton, lexicon.half_score))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, lexicon: Lexicon, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose ``text`` scores less than ``least``."""
    place = documents.columns.index("text")

    @frees_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for low in range(0, len(batch), 1000):  # bounds what waits on both sides of the pipe
                rows = batch.slice(low, 1000)
                yield rows.filter(pa.array(_scores(rows.column(place), automaton, lexicon.half_score) < least))

    return documents.mapInArrow(keep, documents.schema)


@frees_memory
def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents per term of a batch: whole words end in a space, beginnings do not."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(fold_text(text or "").split())
            begins = {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
            counts[bool(toxic)].update(begins)
            counts[bool(toxic)].update(w + " " for w in words)
        terms = list(counts[0] | counts[1])
        columns = [pa.array(terms, pa.string())] + [pa.array([c[t] for t in terms], pa.int64()) for c in counts]
        yield pa.RecordBatch.from_arrays(columns, names=["term", "clean", "toxic"])


def learn_lexicon(documents: DataFrame, labels: DataFrame, most_documents: int = 20_000) -> Lexicon:
    """A lexicon from labelled documents: ``(doc_id, text)`` and ``(doc_id, toxic)``.

    Learns from at most ``most_documents`` labelled rows, chosen by a hash of
    their id.  An entry is a word beginning that far more toxic documents hold
    than chance allows, given how many terms are tried; its weight is the
    logarithm of the odds.  Rows with a null label are left out; without toxic
    rows the lexicon is empty.  The words of these documents bound the lexicon.
    """
    sample = (
        labels.where("toxic is not null and doc_id is not null")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_documents)
    )
    # at most `most_documents` rows of two numbers
    labelled = documents.join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    sizes = {row.toxic: row.n for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic = sum(n for label, n in sizes.items() if label)
    n_clean = sum(sizes.values()) - n_toxic
    if not n_toxic or not n_clean:
        return Lexicon({})
    counts = labelled.mapInArrow(_terms, "term string, clean long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).cache()
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    base = n_toxic / (n_toxic + n_clean)
    evidence = F.col("toxic") * F.log(share / base) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))
    ).otherwise(0.0)
    telling = (
        counts.where((F.col("toxic") > 1) & (share > 0.7) & ~F.col("term").endswith(" "))
        .withColumn("evidence", evidence)
        .where(F.col("evidence") > math.log(max(counts.count(), 1)) + 2)
        .collect()
    )
    entries: dict[str, float] = {}
    purity: dict[str, float] = {}
    for row in sorted(telling, key=lambda r: (len(r.term), r.term)):
        pure = row.toxic / (row.toxic + row.clean)
        if all(purity.get(row.term[:n], 0) < pure - 0.02 for n in range(SHORTEST, len(row.term))):
            purity[row.term] = pure
            odds = math.log((row.toxic + 0.5) / (n_toxic + 1)) - math.log((row.clean + 0.5) / (n_clean + 1))
            entries[row.term] = max(odds, 0.1)
    begins = F.explode(F.transform(F.sequence(F.lit(SHORTEST), F.lit(LONGEST)), lambda n: F.substring("term", F.lit(1), n)))
    harmless = (
        counts.where(F.col("term").endswith(" ") & (F.col("clean") > 1) & (share < 0.5))
        .select("term", begins.alias("begin"))
        .where(F.col("begin").isin(list(entries)))
        .select("term")
        .distinct()
        .collect()
    )
    exceptions: dict[str, float] = {}
    for row in harmless:
        word = row.term.strip()
        exceptions[word] = sum(w for e, w in entries.items() if word.startswith(e))
    counts.unpersist()
    return Lexicon(entries, exceptions)

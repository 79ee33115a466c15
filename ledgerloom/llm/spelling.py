"""Group spelling variants: words that differ by one letter, led by the most usual one.

The words of a corpus form a trie, stored as a table of edges.  A search is a table
of states (word, position, node, edits) that is joined with the edges of one depth
after another: a state follows the edge of its next letter, or spends its only edit
on a replaced, missing or additional letter.  A state with one edit that ends where a
word ends has found a neighbour.

The trie is wide near its root, so nothing begins there.  Two words one edit apart
share the first half of the searching word or all that follows it; each word thus
begins in the middle, once in the trie of the words and once in that of the reversed
words.  Edges also tell which letters and word lengths lie ahead, which ends most
states before they are stored.

Very long words would need as many joins as they have letters.  They are compared by
what is left of them without one letter instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
#: Words with more letters than this are not in the tries.
LONGEST = 32
#: A node is split once it holds more than this share of all words, so there are few such nodes at each depth.
SPLIT_SHARE = 1 / 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(documents: DataFrame, shortest: int = 7) -> DataFrame:
    """(doc_id, word) of every run of ``shortest`` letters or more in whole texts; A-Z become lower case, null texts hold none."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))).alias("run"))
    plain = F.col("run") == F.lower("run")
    return runs.select("doc_id", F.when(plain, F.col("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("word"))


def count_words(runs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n) of all words with ``shortest`` letters or more that occur ``least`` times or more."""
    counts = runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least)


def _bit(letter: Column) -> Column:
    """A bit for a letter; only letters beyond a-z can share one."""
    code = F.ascii(letter)
    place = F.when(code.between(97, 122), code - 97).otherwise(26 + code % 37)
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _has(mask: str, bit: Column) -> Column:
    return F.col(mask).bitwiseAND(bit) != 0


def _letter(word: str, at: Column) -> Column:
    """The letter behind the first ``at`` ones; empty at the end."""
    return F.substring(F.col(word), at + 1, F.lit(1))


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges of the tries of all words and of all reversed words (``back``), from the depth at which searches begin.

    ``below`` counts the words that go on behind ``child``; ``ends`` is the number of
    occurrences of the word that ends there.  ``next``, ``second`` and ``lengths`` have
    a bit for each letter that comes next and after next, and for each length of word.
    """
    both = words.select("word", "n", F.lit(False).alias("back")).unionByName(words.select(F.reverse("word").alias("word"), "n", F.lit(True).alias("back")))
    depth, size = F.col("depth"), F.length("word")
    shallowest = (words.agg(F.min(F.length("word"))).first()[0] or 0) // 2
    # one depth more than searches need tells how many words the first nodes hold
    steps = both.select("*", F.explode(F.sequence(F.lit(max(shallowest - 1, 0)), size - 1)).alias("depth"))
    nothing = F.lit(0).cast("long")
    return steps.groupBy("back", "depth", F.substring(F.col("word"), F.lit(1), depth + 1).alias("child")).agg(
        F.sum(F.when(size > depth + 1, 1).otherwise(0)).alias("below"),
        F.max(F.when(size == depth + 1, F.col("n"))).alias("ends"),
        F.bit_or(F.when(size > depth + 1, _bit(_letter("word", depth + 1))).otherwise(nothing)).alias("next"),
        F.bit_or(F.when(size > depth + 2, _bit(_letter("word", depth + 2))).otherwise(nothing)).alias("second"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), size)).alias("lengths"),
    )


def _follow(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one depth further on, with ``near`` where a neighbour was found."""
    at, letter, fresh = F.col("at"), F.col("letter"), F.col("edits") == 0
    here, after = _letter("word", at), _letter("word", at + 1)
    move = lambda where, to, edits: F.when(where, F.struct(to.alias("at"), F.lit(edits).alias("edits")))
    differs = fresh & (letter != here)
    moves = F.array(
        move(fresh & (letter == here), at + 1, 0),
        move(~fresh & (letter == here), at + 1, 1),
        move(differs & (here != ""), at + 1, 1),  # another letter stands here
        move(differs, at, 1),  # the neighbour has a letter more
        move(differs & (letter == after), at + 2, 1),  # the word has a letter more
    )
    moved = states.join(edges, ["back", "node", "part"]).select(
        "word", "back", F.col("child").alias("node"), "below", "ends", "next", "second", "lengths", F.explode(moves).alias("to")
    ).where("to is not null").select("*", "to.at", "to.edits")
    rest = F.length("word") - F.col("at")
    found = F.col("ends").isNotNull() & (F.col("edits") + rest == 1)  # without its last letter the word can be a neighbour too
    goes_on = F.when(F.col("edits") == 0, F.col("below") > F.when(rest > 0, 1).otherwise(0)).otherwise(
        (rest > 0)
        & _has("next", _bit(_letter("word", F.col("at"))))
        & ((rest == 1) | _has("second", _bit(_letter("word", F.col("at") + 1))))
        & _has("lengths", F.call_function("shiftleft", F.lit(1).cast("long"), (F.length("node") + rest).cast("int")))
    )
    return moved.select(
        "word", "back", "at", "node", "edits", F.when(found, F.col("node")).alias("near"), F.when(found, F.col("ends")).alias("near_n"), goes_on.alias("goes_on")
    ).where("near is not null or goes_on")


def _in_parts(rows: DataFrame, crowded: DataFrame, every: bool) -> DataFrame:
    """Deal the states of crowded nodes out over parts by their words, or give each part a copy of the node's edges."""
    rows = rows.join(F.broadcast(crowded), ["back", "node"], "left")
    parts = F.coalesce("parts", F.lit(1))
    part = F.explode(F.sequence(F.lit(0), parts - 1)) if every else F.pmod(F.hash("word"), parts)
    return rows.withColumn("part", part).drop("parts")


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """(word, near, near_n) of all words one edit apart with at most ``LONGEST`` letters each."""
    edges = stored(trie_edges(words).sortWithinPartitions("depth"), "edges")  # sorted, so that each search reads its own depth only
    total, shortest, longest = words.agg(F.count(F.lit(1)), F.min(F.length("word")), F.max(F.length("word"))).first()
    most = max(int(total * SPLIT_SHARE), 1000)
    crowded = edges.where(F.col("below") > most).select(
        (F.col("depth") + 1).alias("depth"), "back", F.col("child").alias("node"), F.ceil(F.col("below") / most).cast("int").alias("parts"))
    crowded = stored(crowded, "crowded")
    crowded_depths = {r.depth for r in crowded.select("depth").distinct().collect()}
    half = F.floor(F.length("word") / 2).cast("int")
    begins = words.select("word", F.lit(False).alias("back"), half.alias("at")).unionByName(
        words.select(F.reverse("word").alias("word"), F.lit(True).alias("back"), (F.length("word") - half).alias("at")))
    begins = begins.select("word", "back", "at", F.substring(F.col("word"), F.lit(1), F.col("at")).alias("node"), F.lit(0).alias("edits"))
    levels, states = [], None
    for depth in range(shortest // 2, longest + 1) if total else ():
        fresh = begins.where(F.col("at") == depth)
        states = fresh if states is None else fresh.unionByName(states)
        here = edges.where(F.col("depth") == depth).select(
            "back", F.substring(F.col("child"), F.lit(1), F.lit(depth)).alias("node"), F.substring(F.col("child"), F.lit(depth + 1), F.lit(1)).alias("letter"),
            "child", "below", "ends", "next", "second", "lengths")
        if depth in crowded_depths:
            nodes = crowded.where(F.col("depth") == depth).drop("depth")
            states, here = _in_parts(states, nodes, False), _in_parts(here, nodes, True)
        else:
            states, here = states.withColumn("part", F.lit(0)), here.withColumn("part", F.lit(0))
        level = stored(_follow(states, here), "states")
        levels.append(level)
        states = level.where("goes_on").select("word", "back", "at", "node", "edits")
        if 2 * depth > longest and states.isEmpty():
            break
    if not levels:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    forward = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))
    found = found.where("near is not null").select("back", forward("word").alias("word"), forward("near").alias("near"), "near_n")
    # the reversed trie is there for neighbours that differ in the first half of the word
    begin = lambda c: F.substring(F.col(c), F.lit(1), half)
    return found.where(~F.col("back") | (begin("word") != begin("near"))).drop("back")


def _long_neighbours(words: DataFrame) -> DataFrame:
    """The same for pairs with a word of more than ``LONGEST`` letters: both are equal once one letter is left out."""
    place = F.col("place")
    left_out = F.when(place == 0, F.col("word")).otherwise(
        F.concat(F.substring(F.col("word"), F.lit(1), place - 1), F.substring(F.col("word"), place + 1, F.length("word"))))
    keys = words.where(F.length("word") >= LONGEST).select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("place"))
    keys = keys.select("word", "n", F.xxhash64(left_out).alias("key")).distinct()
    pairs = keys.join(keys.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key"), "key")
    pairs = pairs.where(F.greatest(F.length("word"), F.length("near")) > LONGEST).select("word", "near", "near_n").distinct()
    return pairs.where(F.levenshtein("word", "near", 1) == 1)


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every word with each word that one inserted, deleted or replaced letter makes of it."""
    short = words.where(F.length("word") <= LONGEST)
    return _trie_neighbours(short).unionByName(_long_neighbours(words))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each word of ``words`` (word, n) with its form, its root and its neighbours.

    The form is the most frequent neighbour (the first in code-point order of several)
    if it is at least ``times`` as frequent as the word.  The root is reached from form
    to form; a word without a form is its own.  Words must be distinct; an empty table
    gives an empty one.
    """
    words = stored(words.select("word", "n"), "words")
    near = neighbours(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("top"))
    joined = words.join(near, "word", "left")
    usual = -F.col("top.less") >= times * F.col("n")
    formed = stored(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("top.form")).alias("form"),
        F.when(usual, -F.col("top.less")).alias("form_n")), "forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # every round doubles the way, and each step to a form multiplies the frequency, so a few rounds suffice
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

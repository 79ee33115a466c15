"""Token alignment, spelling variants and source mixing against brute force (all texts are made up)."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerloom.llm import source_mix, spelling, token_alignment

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RNG = random.Random(3)


def _odd_texts():
    syllables = ["ta", "ri", "on", "ka", "él", "um", "st", "ing", "pre", "ño", "z", "’s"]
    word = lambda: "".join(RNG.choices(syllables, k=RNG.randint(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    return [
        None, "", " ", "  ", "a", " a  b ", "\n\tx", prose(300), prose(300).upper(), prose(20) + "  " + prose(5) + " 　x   y",
        "holds ▁ itself", "<|endoftext|> and <s> </s> <unk> <0x41>", "日本語 の テキスト 漢字", "🙂 🙂🙂 a🙂b \x00 \x7f", "1234 56,789.01  --  ==", "x" * 3000,
        prose(40), prose(40) + "\n\n" + prose(40), "ﬁ é é", *[prose(RNG.randint(1, 60)) for _ in range(20)],
    ]


def _expected_alignment(texts):
    """Tokens of whole texts, without spans, blocks or joins."""
    aligner = token_alignment.Aligner(BYTE_LEVEL, PIECES)
    a_bytes, b_bytes = aligner.a_bytes.to_pylist(), aligner.b_bytes.to_pylist()
    out, counts = [], Counter()
    for text in texts:
        sides = None
        if text:
            a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
            whole = (" " + text).encode()
            if b"".join(a_bytes[i] for i in a) == whole == b"".join(b_bytes[i] for i in b):
                sides = a, b
        if not sides:
            out.append((0, 0, [], ""))
            continue
        ends = []
        for ids, known in ((a, a_bytes), (b, b_bytes)):
            at, places = 0, {}
            for i, token in enumerate(ids):
                at += len(known[token])
                places[at] = i
            ends.append(places)
        links, groups, before = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end], ends[1][end]
            links.append((a[i], b[j]))
            groups.append(",".join(map(str, a[before[0] : i + 1])) + "|" + ",".join(map(str, b[before[1] : j + 1])))
            before = i + 1, j + 1
        counts.update(links)
        out.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = defaultdict(int)
    for (_, second), n in counts.items():
        highest[second] = max(highest[second], n)
    return [
        (a, b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for a, b, links, digest in out
    ]


@pytest.mark.parametrize("frequent", [1 << 19, 40])
def test_tokens_align_as_in_whole_texts(spark, frequent):
    texts = _odd_texts()
    rows = [(i, t, "x") for i, t in enumerate([*texts, *texts[5:9]])]  # repeated texts, and a column that bears a name used inside
    documents = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3)
    aligned = token_alignment.align_documents(documents, BYTE_LEVEL, PIECES)
    got = token_alignment.score_alignment(aligned, token_alignment.pair_counts(aligned), frequent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(enumerate(_expected_alignment([t for _, t, _ in rows])))


def test_long_texts_are_aligned_in_pieces(monkeypatch):
    texts = [t for t in _odd_texts() if t] + [" ".join(str(i) for i in range(400))]
    aligner = token_alignment.Aligner(BYTE_LEVEL, PIECES)
    found = lambda: {
        i: (n.tolist(), digest, dict(zip(p.tolist(), c.tolist()))) for i, n, digest, p, c in token_alignment._aligned_rows(aligner, pa.array(texts))
    }
    whole = found()
    monkeypatch.setattr(token_alignment, "PIECE_BYTES", 50)
    assert found() == whole


def test_alignment_of_no_documents(spark):
    aligned = token_alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL, PIECES)
    assert token_alignment.score_alignment(aligned, token_alignment.pair_counts(aligned)).count() == 0


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LONGEST", 12)
    words = {"".join(RNG.choices("abé", k=RNG.randint(7, 9))) for _ in range(500)}
    words |= {"aaaaaaaaaaaa"[:k] for k in range(7, 13)} | {"b" * k for k in (12, 13, 14, 40)} | {"b" * 20 + "é" + "b" * 19, "ab" * 6, "ab" * 6 + "a", "ba" * 7}
    counts = {w: RNG.choice([2, 3, 20, 30, 300, 4000]) for w in sorted(words)}
    rows = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(rows) == words
    form = {}
    for word, row in rows.items():
        near = sorted((w for w in words if _one_edit(word, w)), key=lambda w: (-counts[w], w))
        assert row.n_near == len(near), word
        form[word] = near[0] if near and counts[near[0]] >= 10 * counts[word] else None
        assert (row.form, row.form_n) == (form[word], counts.get(form[word]))
    for word, row in rows.items():
        root = word
        while form[root]:
            root = form[root]
        assert row.root == root


def test_crowded_nodes_are_split_without_loss(spark):
    words = {"prefixes" + "".join(RNG.choices("abcd", k=6)) for _ in range(3000)}  # more words on one node than it may hold
    table = spark.createDataFrame([(w, 2) for w in sorted(words)], "word string, n long")
    got = Counter((r.word, r.near) for r in spelling.neighbours(table).collect())
    deletions = defaultdict(set)
    for w in words:
        for i in range(len(w)):
            deletions[i, w[:i] + w[i + 1 :]].add(w)
    assert got == Counter({(a, b) for group in deletions.values() for a in group for b in group if a != b})


def test_words_are_runs_of_letters(spark):
    texts = [(1, "Straße ÉCOLES écoles Prefixes prefixes2prefixes"), (2, None), (3, ""), (4, "shorter SHORTER éCOLES-short"), (None, "Shorter")]
    runs = spelling.word_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.word: r.n for r in spelling.count_words(runs).collect()} == {"prefixes": 3, "shorter": 3}
    assert spelling.group_variants(spelling.count_words(runs.limit(0))).count() == 0


def _filled(sizes, weights, share, repeats):
    """Targets by handing out what is above a source's most again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target, growing = share * sum(sizes.values()), {}, set(order)
    while growing:
        level = left / sum(weight[s] for s in growing)
        full = {s for s in growing if level * weight[s] > repeats * sizes[s]}
        target |= {s: repeats * sizes[s] for s in full} if full else {s: level * weight[s] for s in growing}
        left -= sum(repeats * sizes[s] for s in full)
        growing = growing - full if full else set()
    return target


def test_sources_reach_their_targets(spark):
    rows = [(i, "w " * RNG.randint(0, 40), RNG.choice(["big"] * 6 + ["a", "B", "é", None])) for i in range(900)]
    rows += [(900, None, "a"), (901, "", "only empty"), (None, "x y z", None), (903, "twice", "a"), (903, "twice", "a"), (902, "long " * 5000, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = source_mix.taken_per_document(documents, (5, 2, 1), 1.5, 2).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    target = _filled(sizes, (5, 2, 1), 1.5, 2)
    source_of = {r[0]: r[2] for r in rows}
    taken = Counter()
    for r in got:
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[source_of[r.doc_id]]
        assert r.target == pytest.approx(target[source_of[r.doc_id]])
        taken[source_of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    again = source_mix.taken_per_document(documents.repartition(2), (5, 2, 1), 1.5, 2)
    plain = lambda rs: Counter((r.doc_id, r.taken) for r in rs)
    assert plain(again.collect()) == plain(got)


def test_the_stream_has_no_gaps_and_mixes_evenly(spark):
    rows = [(i, "w " * 10, "ab"[i % 3 == 0]) for i in range(600)]
    sizes = source_mix.document_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    stream = source_mix.mix_sources(sizes, source_mix.source_targets(sizes, (1, 1), 0.5, 1), 1).collect()
    at = 0
    for r in stream:
        assert r.position == at
        at += r.taken
    half = Counter(r.source_no for r in stream[: len(stream) // 2])
    assert abs(half[0] - half[1]) <= 2


def test_mix_of_no_documents(spark):
    assert source_mix.taken_per_document(spark.createDataFrame([], "doc_id long, text string, source string"), (1,), 1.0, 1).count() == 0

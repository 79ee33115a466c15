"""Corpus operators against brute force on small rows, odd ones included (all texts are made up)."""

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import (
    decontamination, fingerprints, html_text, language_id, line_dedup, ngram_join, packing, repeats, toxicity, url_filter,
)

RNG = random.Random(7)
VOCABULARY = ["".join(RNG.choice("abdeiklmnorstuvé") for _ in range(RNG.randint(2, 9))) for _ in range(3000)]
SCHEMA = "doc_id long, text string, order string, grams int, dropped string"


def prose(n):
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


def edited(text, times):
    words = text.split(" ")
    for _ in range(times):
        words[RNG.randrange(len(words))] = RNG.choice(VOCABULARY)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    base, shared = prose(300), prose(60)
    texts = [None, "", " \t\n ", "One", "one", "Two words", "a\x1fb c d", base, base, base.upper(), edited(base, 4), edited(base, 30)]
    texts += [f"{prose(40)}\n{shared}\n{prose(50)}" for _ in range(12)]
    texts += [edited(texts[12], k) for k in range(6)] + [prose(4000), f"{shared} {shared}", "x " * 3000, prose(19)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark, corpus):
    # further columns bear names that the operators use themselves
    return spark.createDataFrame([(i, t, "o", 1, "d") for i, t in corpus], SCHEMA).repartition(3)


def words(text, lower=False):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found] if lower else found


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_are_grouped_exactly(documents, corpus, length, percent):
    sets = {}
    for i, text in corpus:
        w = words(text, lower=True)
        sets[i] = {tuple(w[a : a + length]) for a in range(max(len(w) - length + 1, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = ngram_join.link_similar(documents, length, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(rows) == len(corpus)


def test_large_groups_are_joined_without_their_pairs():
    base = set(range(100, 400))
    sets = [np.array(sorted(base - {100 + k}), dtype=np.uint64) for k in range(300)]
    links = ngram_join.similar_pairs(np.arange(300), sets, ngram_join.Similarity(3, 80))
    assert sorted(links) == [(k, 0) for k in range(1, 300)]


def test_repeated_passages_keep_their_first_place(documents, corpus):
    seen, expected = set(), {}
    for i, text in corpus:
        w = words(text)
        gone = [False] * len(w)
        for a in range(len(w) - 19):
            window = tuple(w[a : a + 20])
            if window in seen:
                gone[a : a + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(documents).collect()}
    assert got == expected


def test_passages_are_repeats_only_if_all_words_agree(spark):
    # the hashes of these two passages of 20 words agree in their low 32 bits
    start = "the terms of this notice apply to every copy of the work and to all parts of it under "
    rows = spark.createDataFrame([(1, start + "92990"), (2, start + "118125")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(rows).collect()} == {1: 0, 2: 0}


def test_windows_of_a_frequent_phrase_are_dealt_out(spark, monkeypatch):
    text = prose(5000)
    _, start, _, seeds, places = repeats._batch_windows(pa.array([text]), 20)
    at = places[seeds == seeds.min()].max()
    phrase = " ".join(text.split(" ")[at : at + repeats.SEED])
    texts = [f"{prose(20)} {phrase} {prose(20)}" for _ in range(300)]
    rows = list(enumerate([*texts, *texts[:50]]))
    # the same seed in two slices: all places that hold it are told, marked as frequent
    slices = [pa.RecordBatch.from_pydict({"doc": ids, "key": ids, "text": [texts[i] for i in ids]})
              for ids in (list(range(150)), list(range(150, 300)))]
    asked = pa.Table.from_batches(repeats._ask(20, 1)(iter(slices)))
    told = {r["key"]: r["places"] for r in repeats._recurring(100)(asked).to_pylist()}
    assert {k: np.frombuffer(p, dtype="<i4").tolist() for k, p in told.items()} == {k: [-21] for k in range(300)}
    batch = pa.RecordBatch.from_pydict({
        "doc": range(300), "key": range(300), "text": texts, "spans": [[]] * 300, "places": [[told[k]] for k in range(300)]})
    sizes = [len(r["hashes"]) for b in repeats._extend(20, 8)(iter([batch])) for r in b.to_pylist() if r["hashes"]]
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8
    monkeypatch.setattr(repeats, "FREQUENT", 100)
    monkeypatch.setattr(repeats, "GROUP_CHARS", 20_000)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(table).collect()}
    assert removed == {k: 48 * (k >= 300) for k, _ in rows}


def test_only_windows_around_recurring_seeds_are_exchanged():
    shared = prose(30)
    texts = [prose(500), f"{prose(200)} {shared} {prose(200)}", f"{prose(300)} {shared}"]
    slices = [pa.RecordBatch.from_pydict({"doc": [i], "key": [i], "text": [t]}) for i, t in enumerate(texts)]
    told = repeats._recurring(100)(pa.Table.from_batches(repeats._ask(20, 1)(iter(slices)))).to_pylist()
    assert {r["key"] for r in told} == {1, 2}
    places = {r["key"]: np.frombuffer(r["places"], dtype="<i4") for r in told}
    assert ((places[1] >= 200) & (places[1] < 230)).all() and (places[1] - 200).tolist() == (places[2] - 300).tolist()


def test_rows_without_recurring_seeds_may_stand_between_others(monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 2000)
    texts = [f"é{prose(100)} ñ" for _ in range(12)]
    every = np.arange(100, dtype="<i4").tobytes()
    batch = pa.RecordBatch.from_pydict({
        "doc": range(12), "key": range(12), "text": texts, "spans": [[b"settled!"] if k == 4 else [] for k in range(12)],
        "places": pa.array([[every] if k % 3 else [] for k in range(12)], pa.list_(pa.binary()))})
    sent = [r for b in repeats._extend(20, 1)(iter([batch])) for r in b.to_pylist()]
    assert [(r["key"], r["spans"]) for r in sent if r["spans"]] == [(4, b"settled!")]
    runs = np.concatenate([np.frombuffer(r["owners"], dtype=repeats._RUN) for r in sent if r["owners"]])
    held = {int(k): int(runs["n"][runs["key"] == k].sum()) for k in np.unique(runs["key"])}
    assert held == {k: len(words(texts[k])) - 19 for k in range(12) if k % 3}


def test_copies_of_a_row_keep_their_words(spark):
    text = prose(40)
    table = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string").repartition(2)
    assert sorted((r.doc_id, r.n_removed) for r in repeats.remove_repeats(table).collect()) == [(1, 0), (1, 0), (2, 40)]


@pytest.mark.parametrize("fan_in", [2, 4])
def test_repeated_lines_stay_in_the_smallest_document(spark, documents, corpus, monkeypatch, fan_in):
    monkeypatch.setattr(line_dedup.LineIndex.__init__, "__defaults__", (fan_in,))
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    first = {}
    for i, text in corpus:
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    expected = {}
    for i, text in corpus:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.dedup_lines(documents, batches=5).collect()}
    assert got == expected


def test_sequences_give_every_document_back(documents, corpus):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_sequences(documents, vocabulary, capacity=256).collect()
    tokenizer = packing.Tokenizer.from_file(vocabulary)
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in corpus:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(x for _, x in sorted(pieces[i])) == b"".join(n.to_bytes(4, "little") for n in ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(sum(n for _, n in p) < 256 for p in sequences.values()) <= documents.rdd.getNumPartitions()


def test_closest_fill_is_the_best_multiset():
    for _ in range(200):
        lengths = packing.Counter(RNG.randint(1, 40) for _ in range(RNG.randint(0, 7)))
        sums = {0}
        for n in lengths.elements():
            sums |= {s + n for s in sums}
        chosen = packing.closest_fill(lengths, 60)
        assert sum(chosen) == max(s for s in sums if s <= 60) and not packing.Counter(chosen) - lengths


def test_leaks_are_found_and_clean_documents_are_not(spark):
    items = [(k, prose(n)) for k, n in enumerate([3, 8, 30, 60, 60])] + [(5, None), (6, "")]
    shout = lambda text: re.sub("[a-z]", lambda m: m[0].upper(), text)
    docs = [(k, f"{prose(30)} {shout(text)} {prose(30)}") for k, text in items[:5]]
    docs += [(10, edited(items[3][1], 1)), (11, prose(300)), (12, None), (13, ""), (14, items[4][1][: len(items[4][1]) // 2])]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    rows = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    assert set(rows) == {(k, k) for k in range(5)} | {(10, 3)}
    assert all(rows[k, k] == 1 for k in range(5)) and 0.8 <= rows[10, 3] < 1


def test_fingerprints_tell_edits_from_other_texts(spark, documents, corpus):
    ranks = fingerprints.entropy_ranks(documents)
    table = documents.select("doc_id", "text", F.concat("text", F.lit(" and more")).alias("longer"), F.reverse("text").alias("other"))
    rows = {r.doc_id: r for r in fingerprints.fingerprint(table, ranks, ["longer", "other"]).collect()}
    assert rows[7].fingerprint == rows[8].fingerprint and rows[0].fingerprint == rows[1].fingerprint == ""
    for i, text in corpus:
        if len(set(text or "")) > 5 and len(text) > 500:
            assert rows[i].near_longer > 0.6 > 0.3 > rows[i].near_other


def test_entropy_of_windows():
    data = np.frombuffer(prose(60).encode(), dtype=np.uint8)
    w = fingerprints.WINDOW
    for at, level in enumerate(fingerprints.entropy_levels(data)):
        window = data[at : at + w].tolist()
        entropy = -sum(window.count(b) / w * math.log2(window.count(b) / w) for b in set(window))
        assert abs(level - entropy / math.log2(w) * fingerprints.LEVELS) <= 1.01


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a < b) "</p>"</script></head><body class="search">
<nav><a href="/x">Menu</a></nav><div class="cookie-notice">Accept</div><div class="strip">Our shop is open</div>
{article}<aside>Side</aside><div id="comments"><p>First!</p></div><form>Mail</form><footer>&copy; us</footer></body></html>"""


def test_article_text_of_pages(spark):
    pages = [(k, "http://a.example/%d" % k, PAGE.format(article=f"<article><h1>News {k}</h1><p>Fish &amp;\n <b>chi</b>ps<br>now<p>End</article>"))
             for k in range(4)]
    pages += [(k, "http://b.example/%d" % k, PAGE.format(article=f"<div><p>Story {k}</p></div>")) for k in range(10, 14)]
    pages += [(20, None, None), (21, "http://a.example/", ""), (22, "nowhere", "plain < text <b>only"), (23, "http://c.example", "<article>cut <!-- off")]
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    expected = {k: f"News {k} Fish & chips now End" for k in range(4)} | {k: f"Story {k}" for k in range(10, 14)}
    expected |= {20: "", 21: "", 22: "plain < text only", 23: "cut"}
    assert got == {k: (t, len(t)) for k, t in expected.items()}


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><p>Long story</p></div>", "<article class='post comments-open'>Long story</article>",
    "<div class='widget'><article>Long story</article></div><div class=widget>Buy</div>", "<form id=f><main>Long story</main></form>",
    "<article>Long story</article><div id=comments><article>First</article></div>", "<div>Long story</div><div id=comments><article>First</article></div>",
])
def test_names_of_containers_do_not_hide_the_article(page):
    assert [text for _, _, text in html_text.text_blocks(page) if text] == ["Long story"]


def test_articles_lie_in_the_slots_of_the_template(spark):
    page = "<div class=top>Open daily</div><article id=post-{0}><p>Head {0}</p><p>Read our letter</p></article><div>Story {0} goes on</div>{1}"
    moved = ["<div class=a>North</div><div class=b>South</div>", "<div class=b>South</div><div class=a>North</div>"]
    pages = [(k, "http://a.example/%d" % k, page.format(k, "")) for k in range(8)]
    pages += [(k, "http://b.example/%d" % k, page.format(k, moved[k % 2])) for k in range(10, 18)]
    pages += [(k, "http://c.example/%d" % k, page.format(7, "")) for k in range(20, 28)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in found.collect()}
    # a paragraph within articles stays, however many pages share it
    assert [got[k] for k in range(8)] == [f"Head {k} Read our letter Story {k} goes on" for k in range(8)]
    # blocks that change places are not part of a template
    assert got[10] == "Head 10 Read our letter Story 10 goes on North South" and got[11] == "Head 11 Read our letter Story 11 goes on South North"
    # copies of one page tell nothing about a template
    assert {got[k] for k in range(20, 28)} == {"Open daily Head 7 Read our letter Story 7 goes on"}


def test_toxicity_learned_from_labels(spark):
    rows, labels = [], []
    for k in range(400):
        toxic = k % 5 == 0
        rows.append((k, prose(60) + (f" zorg{RNG.choice(['ak', 'un', 'elt'])} " if toxic else " zorgon " if k % 7 == 0 else " ") + prose(9)))
        labels.append((k, int(toxic)))
    lexicon = toxicity.learn_lexicon(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    tests = [(0, "you zorgak"), (1, "you Z0RGаk!"), (2, "a fine day"), (3, None), (4, ""), (5, "zorgak " * 5000)]
    table = spark.createDataFrame(tests, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, lexicon).collect()}
    assert min(scores[0], scores[1], scores[5]) >= 0.5 and scores[2] == scores[3] == scores[4] == 0
    assert {r.doc_id for r in toxicity.drop_toxic(table, lexicon).collect()} == {2, 3, 4}
    tame = toxicity.Lexicon({"scum": 5.0}, {"scumble": 5.0})
    texts = spark.createDataFrame([(1, "they scumble paint"), (2, "scum")], "doc_id long, text string")
    assert [r.score >= 0.5 for r in toxicity.score_toxicity(texts, tame).orderBy("doc_id").collect()] == [False, True]


def test_language_by_fewest_phrases(spark):
    samples = {"aa": "lorati mena kuvo sarili tomena rati " * 40, "bb": "schtrum pfelt grunz wolkt strampf elz " * 40}
    rows = [(0, "MENA kuvo"), (1, "grunz! pfelt"), (2, None), (3, "12 - 34"), (4, "tomena sarili " * 20_000), (5, "")]
    found = language_id.identify_language(spark.createDataFrame(rows, "doc_id long, text string"), samples)
    got = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert {k: v[0] for k, v in got.items()} == {0: "aa", 1: "bb", 2: "und", 3: "und", 4: "aa", 5: "und"}
    assert got[0][1] > 0.5 and got[2][1] == 0


def test_languages_with_many_letters():
    signs = [chr(0x4E00 + k) for k in range(900)]
    samples = {"aa": "".join(signs[:600]), "bb": "".join(signs[300:][::-1]), "cc": "lorati mena kuvo " * 40}
    texts = ["".join(signs[400:430]), "".join(signs[400:430][::-1]), "".join(signs[800:820][::-1]), "Mena Kuvo"]
    parser = language_id.CrossParser(samples)
    assert parser.predict(texts)[0] == ["aa", "bb", "bb", "cc"]
    # where a transition is kept makes no difference
    for got, expected in zip(parser.phrases(texts), language_id.CrossParser(samples, common_letters=2000).phrases(texts)):
        assert got.tolist() == expected.tolist()


def test_captures_are_judged_by_the_list_of_their_time(spark):
    entries = [("bad.example", "spam", "2024-01-10", True), ("bad.example", "spam", "2024-02-10", False),
               ("bad.example", "spam", "2024-03-10", True), ("ok.example/ads/", "adult", "2024-01-01", True),
               ("bad.example", "spam", "2024-01-10", True), (None, "spam", "2024-01-10", True)]
    captures = [(1, "http://www.Bad.example:80/x", "2024-01-10"), (2, "http://bad.example", "2024-01-09"),
                (3, "http://bad.example/", "2024-02-10"), (4, "https://bad.example?q", "2024-05-01"),
                (5, "http://ok.example/ads/1", "2024-05-01"), (6, "http://ok.example/adsense", "2024-05-01"),
                (7, None, "2024-05-01"), (8, "http://bad.example/", None), (9, "http://notbad.example/", "2024-05-01"),
                (1, "http://www.Bad.example:80/x", "2024-01-10")]
    listed = spark.createDataFrame(entries, "pattern string, category string, at string, listed boolean")
    table = spark.createDataFrame(captures, "page_id long, url string, at string")
    rows = url_filter.judge_captures(
        table.withColumn("fetched_at", F.to_timestamp("at")), listed.withColumn("listed_at", F.to_timestamp("at"))
    ).collect()
    assert sorted(r.page_id for r in rows if r.blocked) == [1, 1, 4, 5] and len(rows) == len(captures)


def test_entries_match_at_any_depth_of_path(spark):
    urls = ["http://x.example/a/b/c/d/e?q", "http://www.x.example/a/b/c/d", "http://x.example/a/b/c", "http://x.example/a/b/c/dd"]
    captures = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("fetched_at", F.lit("2024-05-01").cast("timestamp"))
    entries = spark.createDataFrame([("x.example/a/b/c/d/", "spam", True)], "pattern string, category string, listed boolean")
    rows = url_filter.judge_captures(captures, entries.withColumn("listed_at", F.lit("2024-01-01").cast("timestamp"))).collect()
    assert {r.page_id for r in rows if r.blocked} == {0, 1}


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(none, spark.createDataFrame([], "doc_id long, toxic int"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for table in (
        ngram_join.link_similar(none), repeats.remove_repeats(none), line_dedup.dedup_lines(none),
        packing.pack_sequences(none, vocabulary), toxicity.score_toxicity(none, lexicon),
        fingerprints.fingerprint(none, fingerprints.entropy_ranks(none)),
        language_id.identify_language(none, {}), decontamination.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")),
        html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert table.count() == 0


@pytest.mark.parametrize("extra", [
    "<p class=ad>Buy</p>", "<ul><li class=sponsored>Buy <b>now</b></ul>", "<span class=ad>Buy <span>now</span></span>", "<p class='x ad'>Buy<div></div>",
    "<div class='ad-slot banner-ad'>Buy</div>", "<div class=advert-box><p>Buy</p></div>", "<div class=user-comments>First</div>",
    "<ol class=commentlist><li>First</li></ol>", "<table><tr><td class=google-ads>Buy<p>now</p></td></tr></table>",
])
def test_adverts_and_comments_are_left_out_on_any_tag(extra):
    page = f"<article><p>Long</p>{extra}<p>story</p></article>"
    assert [text for _, _, text in html_text.text_blocks(page) if text] == ["Long", "story"]


@pytest.mark.parametrize("name", ["has-ads", "no-ads", "comments-open", "reading", "download", "adrift", "roads"])
def test_other_names_hide_nothing(name):
    page = f"<div class={name}><p class={name}>Long <span class={name}>story</span></p></div>"
    assert [text for _, _, text in html_text.text_blocks(page) if text] == ["Long story"]


def test_no_harmless_word_loses_its_exception(spark):
    # made-up words: one toxic beginning, and more harmless words with it than an earlier version kept
    harmless = [f"zorb{a}{b}{c}" for a in "abcdefghijklmnopqrs" for b in "abcdefghijklmnopqr" for c in "abcdefghijklmnopqr"]
    texts = [(i, "zorb you", 1) for i in range(400)] + [(1000 + i, " ".join(harmless), 0) for i in range(2)] + [(2000 + i, "fine words", 0) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert "zor" in lexicon.entries and set(harmless) <= set(lexicon.exceptions)


def test_decomposed_accents_and_short_samples(spark):
    import unicodedata

    rows = [(1, "été déjà là où", "fr"), (2, "the cat sat on that mat", "en")]
    samples = language_id.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    assert set(samples) == {"fr", "en"}
    texts = spark.createDataFrame([(i, unicodedata.normalize(form, "déjà été là")) for i, form in enumerate(("NFC", "NFD"))], "doc_id long, text string")
    assert len({(r.lang_pred, r.score) for r in language_id.identify_language(texts, samples).collect()}) == 1


def test_a_column_named_fingerprint_gives_way(spark):
    table = spark.createDataFrame([(1, "some text", "old")], "doc_id long, text string, fingerprint string")
    row = fingerprints.fingerprint(table, fingerprints.entropy_ranks(table)).first()
    assert row.doc_id == 1 and row.fingerprint != "old"

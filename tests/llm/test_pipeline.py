"""Every stage of the corpus pipeline on a small folder of made-up texts, odd rows included."""

import random

import pytest

import corpus_pipeline as pipeline

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abdeiklmnorstuv", k=RNG.randint(3, 9))) for _ in range(2000)]
SHARED = "A line of a footer that many documents share"


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark):
    from ledgerloom.session import new_work_folder

    item, lines = prose(40), [prose(12) for _ in range(30)]
    near = [*lines[:15], prose(12), *lines[16:]]
    rows = {
        1: "\n".join(lines), 2: "\n".join(near), 3: "\n".join(lines), 4: f"{prose(60)}\n{SHARED}", 5: f"{prose(60)}\n{SHARED}",
        6: None, 7: "", 8: f"{prose(50)} {item} {prose(50)}", 9: prose(3000), 10: "zorbish " * 4 + prose(20),
    }
    rows |= {100 + i: ("zorbish qwyx " if i % 2 else "") + prose(30) for i in range(200)}
    table = [(i, t, "en", "web", len(t or "")) for i, t in rows.items()] + [(9, rows[9], "en", "web", len(rows[9])), (None, None, None, None, None)]
    path = new_work_folder(spark, "corpus")
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(100 + i, 1, i % 2) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect() if r.doc_id is not None)


def test_stages_hand_on_what_they_keep(spark, folder):
    docs = pipeline.read(spark, folder, "documents")
    columns, rows = docs.columns, spark.conf.get(pipeline.BATCH_ROWS)
    kept = {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, folder), name)
        kept[name] = docs
        assert name == "packing" or docs.columns == columns
    clean = ids(kept["toxicity"])
    assert {1, 2, 3, 4, 5, 6, 7, 8, 9} <= set(clean) and 10 not in clean and not [i for i in clean if i >= 100 and i % 2]
    texts = {r.doc_id: r.text for r in kept["line_dedup"].collect()}
    assert SHARED in texts[4] and SHARED not in texts[5] and ids(kept["line_dedup"]) == clean
    # the near copy has kept a single line of its own by now, and is still known as one
    assert {2, 3}.isdisjoint(ids(kept["near_duplicates"])) and {1, 4, 5, 8, 9} <= set(ids(kept["near_duplicates"]))
    assert set(ids(kept["near_duplicates"])) - set(ids(kept["decontamination"])) == {8}
    assert set(ids(kept["packing"])) >= {1, 4, 5, 9}
    spark.conf.set(pipeline.BATCH_ROWS, rows)
    assert pipeline.run(spark, folder).count() == kept["packing"].count() and spark.conf.get(pipeline.BATCH_ROWS) == rows

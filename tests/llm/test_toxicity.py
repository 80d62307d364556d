import random

import numpy as np

from incidentlab.llm.toxicity import _hashes, _slots, document_toxicity, features, fit, train

DOCS, LABELS = "doc_id bigint, text string, toxic string, slots int", "doc_id bigint, toxic int, text string"


def write(spark, folder, docs, labels):
    spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(*r, "y") for r in labels], LABELS).write.parquet(f"{folder}/labels.parquet")
    return {r.doc_id: r for r in document_toxicity(spark, folder).collect()}


def test_held_out_accuracy(spark, tmp_dir):
    # Made up for the test: "blorp" stands for an insult, also with endings and far into a long text.
    draw = random.Random(2)
    plain = [f"w{i}" for i in range(300)]
    docs, labels = [], []
    for doc in range(800):
        words, toxic = draw.choices(plain, k=draw.randrange(5, 60)), doc % 8 == 0
        if toxic:
            words.insert(draw.randrange(len(words)), "Blorp" + draw.choice(["", "s", "ing", "ed!"]))
        docs.append((doc, " ".join(words)))
        labels.append((doc, int(toxic)))
    docs += [(900, " ".join(draw.choices(plain, k=200_000)) + " blorp"), (901, None), (902, ""), (None, "blorp"), (903, "w1")]
    found = write(spark, tmp_dir, docs, labels + [(0, 0), (5, None), (None, 1), (999, 1)])
    tested = [(found[doc].predicted, toxic) for doc, toxic in labels if found[doc].held_out]
    assert len(tested) > 150 and np.mean([p == t for p, t in tested]) > 0.98
    assert found[900].predicted == 1 and found[None].predicted == 1
    assert found[901].score == found[902].score < 0.3 and all(0 <= r.score <= 1 for r in found.values())
    assert len(found) == len(docs)


def test_leaving_out_rare_slots_changes_no_weight():
    draw = np.random.default_rng(1)
    rows = [(np.unique(draw.integers(0, 400, 12)), int(draw.random() < 0.4)) for _ in range(120)]
    rows = [(np.union1d(slots, [500]) if label else slots, label) for slots, label in rows]
    rare = [(np.append(slots, 1000 + i), label) for i, (slots, label) in enumerate(rows)]
    for left, right in zip(train(rows), train(rare)):
        assert np.array_equal(left, right)
    assert 500 in train(rows)[0]


def test_without_labels_and_without_documents(spark, tmp_dir):
    found = write(spark, tmp_dir + "/a", [(1, "some text")], [])
    assert (found[1].score, found[1].predicted) == (0.0, 0)
    assert write(spark, tmp_dir + "/b", [], [(1, 1)]) == {}


def test_base_odds_do_not_depend_on_the_sample(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "concat('w', id % 7) text")
    labels = spark.range(4000).selectExpr("id doc_id", "int(id % 10 = 0) toxic")
    whole, thinned = fit(docs, labels), fit(docs, labels, per_class=300)
    assert abs(whole.base - thinned.base) < 0.5


def test_features_count_once():
    short, repeated = features("a b c a b c a b c"), features("A b, c a b c a b c a b c")
    assert len(short) == 1 and np.array_equal(short, repeated)
    assert [len(slots) for slots in features(None) + features("one")] == [0, 2]


def test_passages_lose_no_pair():
    draw = random.Random(3)
    words = [f"w{draw.randrange(900)}" for _ in range(5000)]
    whole, parts = np.unique(_slots(np.array([_hashes(w) for w in words], np.uint64))), features(" ".join(words))
    assert len(parts) == 3 and np.array_equal(whole, np.unique(np.concatenate(parts)))

import hashlib
import random

import pytest

from incidentlab.llm import substring_dedup
from incidentlab.llm.suffix_automaton import SuffixAutomaton


def brute_force(rows, window=50):
    first = {}
    for doc, text in sorted(r for r in rows if r[0] is not None):
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), doc)
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[i:i + window])] < doc:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(4000)}"
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 90, 200)] + [["same"] * 130, ["a", "b"] * 60]
    rows = []
    for doc in range(60):
        words = []
        for _ in range(draw.randrange(4)):
            words += [word() for _ in range(draw.randrange(40))] + draw.choice(shared)[draw.randrange(3):]
        rows.append((doc, " \n".join(words)))
    return rows + [rows[5], (70, None), (71, ""), (None, " ".join(shared[4])), (7, " ".join(shared[3]))]


def common_wording():
    """One 30-word notice inside hundreds of different surroundings, some of them shared."""
    draw = random.Random(8)
    word = lambda: f"w{draw.randrange(4000)}"
    notice = [f"n{i}" for i in range(30)]
    around = [([word() for _ in range(40)], [word() for _ in range(40)]) for _ in range(150)]
    rows = []
    for doc in range(250):
        before, after = draw.choice(around)
        rows.append((doc, " ".join(before[draw.randrange(40):] + notice + after[:draw.randrange(40)])))
    return rows


def long_repetition():
    """One word thousands of times, in two documents and behind other words in a third."""
    return [(1, "x " * 3100), (2, "y " * 60 + "x " * 2075 + "z"), (3, "x " * 49), (4, "a b " * 1600), (5, "b a " * 1300)]


@pytest.mark.parametrize("shard", [2000, 20, 1])
@pytest.mark.parametrize("make", [made_up_rows, common_wording, long_repetition])
def test_matches_brute_force(spark, tmp_dir, monkeypatch, shard, make):
    monkeypatch.setattr(substring_dedup, "SHARD", shard)
    rows = make()
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = substring_dedup.document_repeats(spark, tmp_dir).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows)


def test_matching_statistics():
    draw = random.Random(1)
    passages = [[draw.choice(b"abc") for _ in range(30)] for _ in range(5)]
    known = SuffixAutomaton()
    for passage in passages:
        known.add(passage)
    runs = {tuple(p[i:j]) for p in passages for i in range(31) for j in range(i, 31)}
    text = [draw.choice(b"abcd") for _ in range(200)]
    expected = [max(n for n in range(i + 2) if tuple(text[i + 1 - n:i + 1]) in runs) for i in range(len(text))]
    assert list(known.matching_statistics(text)) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert substring_dedup.remove_repeats(docs).count() == 0

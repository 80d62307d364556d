"""Page text, license notices, nearest vectors and quoted conversations."""

import math
import textwrap
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentlab.llm import licenses, nearest_neighbours, quotations
from incidentlab.llm.html_text import visible_text


@pytest.mark.parametrize("html, text", [
    (None, None), ("", ""), ("a &lt; b<br>c", "a < b\nc"),
    ("<title>t</title><p>One <b>two</b>\nthree<p>Next<div>x</div>y", "One two three\n\nNext\n\nx\ny"),
    ("<ul><li>a<li><p>b</p><ol start=3><li>c<li hidden>no<li>d</ol></ul>", "- a\n- b\n  3. c\n  4. d"),
    ("<table><tr><th>Name<th>Qty<tr><td>Apple<td>10</table>end", "Name   Qty\nApple  10\n\nend"),
    ("<script>var t='</p>';</script><p style='display: none'>no</p><!-- no -->yes", "yes"),
    ("<table><colgroup><col><tr><td>a<td>b</table>", "a  b"), ("<table><form><tr><td>a</form></table>", "a"),
    ("<table><td>a<td>b<tr><form><td>c</form></table>", "a  b\nc"), ("<table>x <b>y</b><tr>z<td>a</table>", "x y\nz\na"),
    ("<table><tr><td><p>One</p><p>Two</p></td><td>x</table>", "One  x\n\nTwo"),
    ("<table><tr><td><table><tr><td>a<td>b<tr><td>c<td>d</table></table>", "a  b\nc  d"),
    ("<table><tr><td>" * 1500 + "deep", "deep"),
    ('<a title="the hidden garden">Visit</a> <i class="menu hidden wide">us</i><b HIDDEN="">no</b>', "Visit us"),
    ("<b data-note='style=\"display:none\"'>yes</b><b style=display:none>no</b><b aria-hidden=true>no</b>", "yes"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("<div>" * 3000 + "deep", "deep"), ("a < b <", "a < b <")])
def test_visible_text(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<head><title>t</title><body><p>Hello", "Hello"), ("<head><meta charset=x><p>Hello", "Hello"),
    ("<head><title>t</title>Hello", "Hello"), ("<head><style>p {}</style></head><div>Hello</div>", "Hello"),
    ("<svg class=i />Text", "Text"), ("<svg><text>drawn</text></svg>Text", "Text"),
    ("<a title=it's href=x>Visit</a> us", "Visit us"), ('<a title="a > b">Visit</a>', "Visit"),
    ("a < b and <!-- no end", "a < b and"), ('1 <a "', '1 <a "'),
    ("<table><tr><td colspan=2>Both<td>C<tr><td>a<td>b<td>c</table>", "Both  C\na  b  c"),
    ("<table><tr><td rowspan=2>Long<td>1<tr><td>2<td>3<tr><td>x<td>4</table>", "Long  1\n      2  3\nx     4"),
])
def test_text_survives_omitted_tags_and_spans(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("part", ['<a "', "<a", "<", "</x>", "<b>", "<h1>", "<!-", "<a ='", "<p></i>", "<td>", "&lt", "<!--x"])
def test_broken_markup_takes_linear_time(part):
    begun = time.process_time()
    visible_text(part * (400_000 // len(part)))
    assert time.process_time() - begun < 20


def test_license_wording(spark):
    mit = licenses.TEMPLATES[1][1]
    cases = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
             "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-SA 3.0.": None,
             textwrap.fill(mit, 78): "MIT", "Intro.\n" + textwrap.fill(mit, 60) + "\nCode": "MIT", "no license for the weary": None,
             "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0"}
    rows = [(i, "text\n\n\n\n" + block) for i, block in enumerate(cases)] + [(90, None), (91, ""), (92, "plain")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.license for r in found} == dict(enumerate(cases.values()))


def test_licenses_of_one_family_are_told_apart(spark):
    texts = dict((name, text) for name, text in licenses.TEXTS if len(text) > 150)
    gnu = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} "
           "General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n"
           "(at your option) any later version.")
    cases = [(textwrap.fill(text, 70), name) for name, text in texts.items()]
    cases += [(gnu.format("Affero"), "AGPL-3.0-or-later"), (gnu.format("Lesser"), "LGPL-3.0-or-later"),
              (gnu.replace("{} ", ""), "GPL-3.0-or-later"), ("Not released under the MIT License.", None),
              ("This code was never released under the MIT License.", None), ("MIT License", "MIT"),
              ("Licensed under GPL version 2 or later.", "GPL-2.0-or-later"), ("ISC License", "ISC"),
              ("Licensed under the GPL version 2.", "GPL-2.0"), ("# SPDX-License-Identifier: MIT", "MIT"),
              ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"), ("License: Apache-2.0", "Apache-2.0"),
              ("SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1"), ("Available under the terms of the ISC License.", "ISC"),
              ("We argued about the MIT License for days.", None), ("You need a license to fish.", None),
              ("Not under the MIT License any more. Released under the MIT License again.", "MIT")]
    found = licenses.license_notices(spark.createDataFrame(
        [(i, text) for i, (text, _) in enumerate(cases)], "doc_id bigint, text string")).collect()
    got = [[r.license for r in found if r.doc_id == i] for i in range(len(cases))]
    assert [(text, names) for (text, name), names in zip(cases, got) if names != [name]] == []


def test_every_notice_of_a_block_has_a_row(spark):
    bsd = ("Copyright (c) 2024, Some People\nAll rights reserved.\n\n" + licenses.TEMPLATES[8][1] + "\n"
           + "* Neither the name of the holder nor the names of its contributors may be used to endorse products "
             "derived from this software without specific prior written permission.\n" * 3)
    texts = ["Copyright (c) 2024 The Example Project Authors and contributors. All rights reserved.", bsd,
             "Released under the MIT License.\nLicensed under CC BY 4.0.",
             "Licensed under CC BY 4.0.\n" + "Some words of a paragraph that says other things.\n" * 4
             + "Released under the MIT License.", "All rights reserved.\n" * 3000]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    got = [[(r.line, r.license) for r in found if r.doc_id == i] for i in range(5)]
    assert got[:4] == [[(0, "proprietary")], [(0, "BSD-3-Clause")], [(0, "MIT"), (1, "CC-BY-4.0")],
                       [(0, "CC-BY-4.0"), (5, "MIT")]]
    assert got[4] == [(i, "proprietary") for i in range(3000)]


def test_neighbours_match_brute_force(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "SHARD", 300)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(900, 12)).astype(np.float32)
    vectors[5] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [0.0] * 12), (1200, [None] * 12), (1300, [math.nan] * 12), (1400, [math.inf] * 12),
           (None, [1.0] * 12), (1500, [1.0, 2.0]), (200, vectors[200].tolist())]
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").write.parquet(
        f"{tmp_dir}/embeddings.parquet")
    found = nearest_neighbours.embedding_neighbours(spark, tmp_dir).collect()
    hits = 0
    for query in range(0, 900, 100):
        apart = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(900), apart)) if i != query][:10]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [g[0] for g in got] == list(range(1, 11))
        assert all(abs(apart[i] - score) < 1e-12 for _, i, score in got)
        hits += len(set(best) & {g[1] for g in got})
    assert hits >= 81 and {r.query_id for r in found} == set(range(0, 900, 100))


def test_copies_of_a_vector_rank_by_id(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "SHARD", 100)
    monkeypatch.setattr(nearest_neighbours, "BLOCK", 2)
    draw = np.random.default_rng(5)
    rows = [(i, [3.0, 4.0] if i % 3 else draw.normal(size=2).tolist()) for i in range(900)]
    vectors = nearest_neighbours.usable_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id", "embedding")
    found = nearest_neighbours.nearest(vectors, F.col("id").isin(1, 100, 800), 5).collect()
    got = {q: [(r.id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
           for q in (1, 100, 800)}
    assert got[1] == [(i, 0.0) for i in (2, 4, 5, 7, 8)]
    assert got[100] == got[800] == [(i, 0.0) for i in (1, 2, 4, 5, 7)]


def test_conversation_from_quotations(spark):
    # A made-up exchange.
    rows = [("t", 1, "user", "Hello there.\nHow are you?\n\nSecond part."),
            ("t", 2, "assistant", "Fine.\n\nOn Monday they wrote:\n> hello there.\n> How  are you?"),
            ("t", 3, "user", "> Fine.\n>\n> > Hello there.\n> > How are you?\nGood."),
            ("t", 4, "user", "> > Second part.\nAs I said."), ("t", 5, None, "> unknown\nAlone"),
            ("u", 2, "user", "> Fine.\nOther thread"), ("t", 6, "user", None), (None, None, "user", "> Fine.")]
    found = quotations.conversations(spark.createDataFrame(
        rows, "thread string, message bigint, role string, text string")).collect()
    got = {(r.thread, r.message): (r.root, r.level, r.parent, r.text) for r in found}
    assert len(found) == len(rows)
    assert got["t", 2] == (1, 1, 1, "Fine.")
    assert got["t", 3] == (1, 2, 2, "Good.")
    assert got["t", 4] == (1, 1, 1, "As I said.")
    assert got["t", 5] == (5, 0, None, "Alone")
    assert got["u", 2] == (2, 0, None, "Other thread") and got["t", 6] == (6, 0, None, "")


def test_replies_to_parts_of_a_paragraph(spark):
    # A made-up exchange.
    rows = [(1, "Good morning.\nThe build fails. Does the cache\nhelp? Thanks."), (2, "The weather is fine.\nThanks."),
            (3, "> The build fails.\nSince when?"), (4, "> Good morning.\nHello.\n> The build fails. Does the cache\nNo."),
            (5, "> does the cache help?\nYes."), (6, "> The weather is fine.\n> > Good morning.\nIt is."),
            (7, "> Never said.\n> ...\nAlone.")]
    messages = spark.createDataFrame([("t", i, text) for i, text in rows], "thread string, message bigint, text string")
    links = {r.message: r.parent for r in quotations.reply_links(messages).collect()}
    assert links == {3: 1, 4: 1, 5: 1, 6: 2}


def test_a_repeated_phrase_belongs_to_its_latest_earlier_message(spark, monkeypatch):
    # A made-up exchange; the second thread spreads over several spans of ids.
    monkeypatch.setattr(quotations, "SPAN", 10)
    rows = [("t", 1, "Thanks."), ("t", 2, "The plan: wait."), ("t", 3, "Thanks."), ("t", 4, "> Thanks.\nWelcome."),
            ("t", 5, "Thanks."), ("t", 6, "> Thanks.\nThanks."), ("t", 7, "> Thanks.\nAgain."),
            ("u", 1, "Fine. Go on."), ("u", 2, "Fine. Go on."), ("u", 35, "> Fine. Go on.\nYes."), ("u", 57, "> Go on.\nNo."),
            ("u", 58, "Fine. Go on."), ("u", 99, "> Go on.\nWell.")]
    messages = spark.createDataFrame(rows, "thread string, message bigint, text string")
    links = {(r.thread, r.message): r.parent for r in quotations.reply_links(messages).collect()}
    assert links == {("t", 4): 3, ("t", 6): 5, ("t", 7): 6, ("u", 35): 2, ("u", 57): 2, ("u", 99): 58}


@pytest.mark.parametrize("scale, other", [(1e20, 1), (1e-30, 1), (1e100, 1), (1e200, 1e190)])
def test_very_large_and_small_vectors_find_neighbours(spark, scale, other):
    draw = np.random.default_rng(3).normal(size=(60, 8))
    rows = [(i, (vector * (scale if i % 2 else other)).tolist()) for i, vector in enumerate(draw)]
    vectors = nearest_neighbours.usable_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id", "embedding")
    found = nearest_neighbours.nearest(vectors, F.col("id").isin(4, 7), 3).collect()
    for query in (4, 7):
        best = sorted((math.dist(rows[query][1], vector), i) for i, vector in rows if i != query)[:3]
        got = sorted((r["rank"], r.score) for r in found if r.query_id == query)
        assert [score for _, score in got] == pytest.approx([score for score, _ in best])

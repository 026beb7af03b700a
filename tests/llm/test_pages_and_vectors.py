"""Page text on made-up pages, and neighbour search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from acuity.llm import neighbours, page_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/x">More</a></li></ul></nav><div class="ad">Buy these boots today.</div>
<article><h1>A &amp; B</h1><p>First   part<br>of a <b>longer</b>&nbsp;story that goes on for a while.</p><p>Ok.</p><p>Last one"""


def test_main_text_of_a_page():
    want = "A & B\nFirst part of a longer story that goes on for a while.\nOk.\nLast one"
    assert page_text.main_text(PAGE) == want
    assert page_text.main_text(PAGE + "</article><footer>&copy; someone</footer></body></html>") == want
    assert page_text.main_text(PAGE + "</article><section id='comments'><p>I liked it a lot.</p></section>") == want


@pytest.mark.parametrize("start, end", [
    ('<div class="content has-sidebar">', "</div>"), ("<div class='post no-comments'>", "</div>"),
    ('<form action="/">', "</form>"), ('<div id="widget">', "</div>"), ('<div class="page-with-menu"><form>', ""),
])
def test_wrappers_do_not_hide_the_article(start, end):
    want = page_text.main_text(PAGE)
    head, body = PAGE.split("<body>")
    rest = '</article><div class="comments"><article><p>I liked it a lot, and so did all of my friends.</p></article></div>'
    aside = "<aside><article><p>Another story that you may want to read today.</p></article></aside>"
    assert page_text.main_text(f"{head}<body>{start}{body}{rest}{aside}{end}") == want
    plain = body.replace("<article>", "<div>")
    assert page_text.main_text(f"{head}<body><form>{plain}</div></form>") == page_text.main_text(f"{head}<body>{plain}</div>") != ""


@pytest.mark.parametrize("html", [None, "", "   ", "<p", "<!-- open", "<nav><a href='/'>x</a></nav>", "<script>x"])
def test_pages_without_main_text(html):
    assert page_text.main_text(html) == ""


def test_page_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 9), (1, "u", PAGE, 9), (None, None, None, None)],
                                  "page_id bigint, url string, html string, n_chars int")
    rows = page_text.page_texts(pages).collect()
    assert sorted(r["n_chars"] for r in rows) == [0, 73, 73]
    assert page_text.page_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [  # made-up pages
    ('<article><header class="post-header"><h1>Nets</h1></header><p>{0}</p><p>{0}</p></article>', "Nets\n{0}\n{0}"),
    ('<article><div class="article-header"><h1>Nets</h1></div><p>{0}</p><p>{0}</p></article>', "Nets\n{0}\n{0}"),
    ('<div class="site-header">Harbour</div><article><p>{0}</p><div class="comments-header">Say more</div></article>', "{0}"),
    ("""<article><p>{0} <a href="x"">the plan</a></p><p title=it's>{0}</p></article>""", "{0} the plan\n{0}"),
    ("""<article><p title="a > b" data-x = 'c > d'>{0}</p><p class=">">{0}</p></article>""", "{0}\n{0}"),
    ('<article><p>{0}</p><p class="unclosed>{0}</p></article>', "{0}\n{0}"),
])
def test_titles_stay_and_markup_goes(page, text):
    long = "The ferry leaves the harbour at seven and reaches the island before noon, except in winter."
    assert page_text.main_text(page.format(long)) == text.format(long)


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 32)).astype(np.float32)
    x[100:1100] = x[7]  # a third are copies of one vector
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    rows += [(5000, None, "a"), (5020, [0.0] * 32, "a"), (5040, [float("nan")] * 32, "a"), (5060, [None] * 32, "a"), (5080, [1.0], "a")]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string").repartition(4)
    got = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, 20).toPandas()
    assert got.groupby("query_id").size().eq(20).all() and got["query_id"].nunique() == 150
    wide, hits = x.astype(float), 0
    for query, part in got.groupby("query_id"):
        score = (wide * wide[query]).sum(axis=1)
        part = part.sort_values("rank")
        assert np.allclose(part["score"], score[part["vec_id"]]) and query not in set(part["vec_id"])
        score[query] = -np.inf
        best = np.lexsort((np.arange(len(x)), -score))[:20]
        hits += len(set(best) & set(part["vec_id"]))
        if 100 <= query < 1100:  # ties go to the smaller ids
            assert part["vec_id"].tolist() == [7, *[i for i in range(100, 121) if i != query]][:20]
    assert hits >= 0.9 * 20 * 150
    few = neighbours.nearest(frame.where("vec_id < 4"), F.lit(True), 20)
    assert few.count() == 12
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_and_lengths(spark):
    """Made-up vectors of two lengths, every row twice."""
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=8 if i < 30 else 16) for i in range(60)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] * 2, "vec_id bigint, embedding array<double>")
    some = neighbours.nearest(frame, F.lit(True), 20).groupBy("query_id").agg(F.count_distinct("vec_id"), F.count("*"))
    assert sorted(tuple(r) for r in some.collect()) == [(i, 20, 20) for i in vectors]
    # all others are asked for, so none can be missed
    got = neighbours.nearest(frame, F.lit(True), 29).orderBy("query_id", "rank").collect()
    for i, v in vectors.items():
        others = [j for j in vectors if j != i and len(vectors[j]) == len(v)]
        want = sorted(others, key=lambda j: -(vectors[j] @ v))
        assert [r.vec_id for r in got if r.query_id == i] == want


def test_index_finds_every_code_in_the_radius():
    code = np.random.default_rng(2).integers(0, 256, (900, 8), dtype=np.uint8)
    for radius in (3, 17, 24):
        index = neighbours.CodeIndex(code, radius)
        for query in code[:50]:
            want = np.flatnonzero(np.bitwise_count(code ^ query).sum(axis=1) <= radius)
            assert np.array_equal(index.within(query), want)


@pytest.mark.parametrize("scale", [1.0, 1e-170, 1e-320, 1e200])
def test_few_rows_are_scored_and_none_of_the_nearest_is_missed(scale):
    """Made-up vectors with copies and near copies, also so small or large that products leave the range of numbers."""
    x = np.random.default_rng(5).normal(size=(2000, 24))
    x[50:90], x[90:130] = x[3], x[3] * (1 + 1e-16 * np.arange(40))[:, None]
    x *= scale
    with np.errstate(all="ignore"):
        for vector in (x[3], x[7], x[11] / scale):
            score = (x * vector).sum(axis=1)
            rows = neighbours.may_lead(x, vector, 20, np.abs(x).max())
            assert set(np.flatnonzero(~(score < np.partition(score, -20)[-20]))) <= set(rows)
            assert scale != 1.0 or len(rows) <= 110

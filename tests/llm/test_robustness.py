"""Columns that clash with an operator's own, texts with very many hits, and deeply nested pages."""

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakehold.llm import contamination, licenses, queries, url_rules
from lakehold.llm.main_text import main_text
from lakehold.llm.text import running

#: Names that the operators use within.
OWN = ["row", "_row", "of", "digest", "_digest", "part", "copy", "_copy", "cell", "_cell", "split", "own", "number", "words", "_words", "pieces", "base", "text_id", "_text_id", "id", "key", "component_id", "size", "order", "rank", "host_key", "spread", "score_", "bands"]


def with_own_names(df):
    return df.select("*", *[F.lit(f"mine {name}").alias(name) for name in OWN])


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_leave_columns_of_any_name_alone(spark, tables_dir, name, stage):
    docs = with_own_names(queries.table(spark, tables_dir, "documents"))
    out = stage(spark, docs, tables_dir)
    assert out.columns[: len(docs.columns)] == docs.columns and out.count() > 0
    assert out.select(*OWN).distinct().collect() == [tuple(f"mine {n}" for n in OWN)]


def test_scans_leave_columns_of_any_name_alone(spark):
    rows = with_own_names(spark.createDataFrame([(1, "the mit license", "https://a.org/x")], "doc_id long, text string, url string"))
    for out in (licenses.scan_licenses(rows), url_rules.judge_urls(rows, queries.SITE_RULES)):
        assert out.select(*OWN).collect() == [tuple(f"mine {n}" for n in OWN)]


def settled(found):
    """Priority first, then containment, by comparing all pairs."""
    inside = lambda a, b: a[0] >= b[0] and a[1] <= b[1]
    kept = []
    for d in sorted(found, key=lambda d: (d[2], d[0] - d[1], d[0], d[3])):
        if all(d[0] >= k[1] or k[0] >= d[1] or inside(d, k) or inside(k, d) for k in kept):
            kept.append(d)
    return sorted(d for i, d in enumerate(kept) if not any(inside(d, o) and (o[:2] != d[:2] or j < i) for j, o in enumerate(kept)))


def test_license_overlaps_settle_as_by_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        starts = [rng.randrange(50) for _ in range(rng.randrange(12))]
        rows.append((i, [(a, a + rng.randrange(1, 15), rng.randrange(6), f"l{rng.randrange(9)}", "name", 0.5) for a in starts]))
    # The second is covered by the first, which the third replaces.
    rows.append((300, [(0, 10, 5, "a", "name", 0.5), (2, 4, 6, "b", "name", 0.5), (8, 12, 1, "c", "name", 0.5)]))
    df = spark.createDataFrame(rows, f"id int, found array<{licenses.DETECTION}>")
    got = {r["id"]: [tuple(d) for d in r["kept"]] for r in df.select("id", licenses._resolved(F.col("found")).alias("kept")).collect()}
    assert got == {i: settled(found) for i, found in rows}
    assert [d[3] for d in got[300]] == ["b", "c"]


def test_running_sums(spark):
    rows = [([],), ([5],), ([1, 2, 3, 4, 5, 6, 7],), ([1] * 1000,)]
    got = [r[0] for r in spark.createDataFrame(rows, "x array<int>").select(running(F.col("x"), lambda a, b: a + b)).collect()]
    assert got == [[sum(x[: i + 1]) for i in range(len(x))] for (x,) in rows]


def test_items_of_few_shingles_are_never_missed(spark):
    rng = random.Random(11)
    items, docs = [], []
    for i in range(3000):  # nine words make five shingles, of which a changed last word leaves four
        words = [f"w{rng.randrange(10**6)}" for _ in range(9)]
        items.append((i, " ".join(words)))
        docs.append((i, " ".join(["before", *words[:8], "other", "after"])))
    found = contamination.find_contained(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.where("doc_id = item_id and n_found = 4").count() == len(items)


LONG = "This paragraph is long enough to count as a part of the text for certain, whatever stands around it on the page."
MORE = LONG.replace("This", "Another")


@pytest.mark.parametrize("html,text", [
    (f"<div><article><p>{LONG}</p></article><article><p>{MORE}</p></article></div>", [LONG, MORE]),
    (f'<div><p>{LONG} see <span class="comment">note</span> here</p><p>{MORE} <a class="menu-link" href="x">link</a> too</p></div>', [f"{LONG} see note here", f"{MORE} link too"]),
    (f'<article><p>{LONG}</p><pre><code>x = 1 <span class="comment"># one</span></code></pre></article>', [LONG, "x = 1 # one"]),
    (f"<article><p>{LONG}</p><p>A <label>word</label> in it.</p></article>", [LONG, "A word in it."]),
    (f'<div class="post"><div class="post-header"><h1>Title</h1></div><p>{LONG}</p><p>{MORE}</p></div>', ["Title", LONG, MORE]),
    (f'<h1>T</h1><div><p>{LONG}</p><div class="post popular social-life"><p>{MORE}</p><p>{LONG}</p></div></div>', ["T", LONG, MORE, LONG]),
])
def test_marks_dont_cost_a_page_its_text(html, text):
    assert main_text(f"<body>{html}</body>") == "\n".join(text)


@pytest.mark.parametrize("unit", ["<div>text here", '<div class="has-x ad"><b>text</i>', "<form><h1>x</h1>", "<header><article>", "</span><p>a"])
def test_time_grows_with_the_page_not_its_nesting(unit):
    start = time.monotonic()
    main_text(unit * 80_000)
    assert time.monotonic() - start < 20

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.pages import extract_main_text, main_text
from tests.llm.rows import SCHEMA as SCHEMA_OF_DOCUMENTS
from tests.llm.rows import prose

# Made-up pages of two sites: one names its parts, the other is known by its template only.
NAMED = """<!DOCTYPE html><html><head><title>No</title><script>var t = "</p><p>no";</script></head><body>
<header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies</p></div>
<article><h1>News &amp; more {k}</h1><p>First   <b>bo</b>ld<br>line &lt;{k}&gt;<p>Second&nbsp;one {k}<div class="comments"><p>Nice!</p></div>
<p>We use cookies</p></article><aside>See also</aside><form>Mail <input></form><footer>&copy; me</footer></body></html>"""
PLAIN = """<body><div>My site</div><div><a href="/x">Start</a></div><div id="story"><h2>Title {k}</h2><p>Long enough text number {k} of the story</p>
</div><div>Read more tomorrow</div></body>"""
SCHEMA = "page_id long, url string, html string"


def test_main_text_by_names_and_by_template(spark):
    rows = [(k, f"http://named.test/{k}", NAMED.replace("{k}", str(k))) for k in range(6)]
    rows += [(10 + k, f"http://plain.test/{k}?q=1", PLAIN.replace("{k}", str(k))) for k in range(6)]
    rows += [(20, None, None), (21, "not a url", ""), (22, "http://one.test", "no <b>tags"), (23, "http://one.test", "<nav>only a menu"), (22, "http://one.test", "no <b>tags")]
    pages = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("extra") for c in ("host", "text", "slot", "fixed")})
    got = extract_main_text(pages).collect()
    texts = {r["page_id"]: r["text"] for r in got}
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    assert texts[3] == "News & more 3\nFirst bold line <3>\nSecond one 3"  # the notice is on every page
    assert texts[14] == "Title 4\nLong enough text number 4 of the story"
    assert [texts[k] for k in (20, 21, 22, 23)] == ["", "", "no tags", ""]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_texts_that_a_site_repeats_inside_its_articles_go(spark):
    # Made-up pages; the line to share stands twice in each article.
    page = "<body><main><div class='k'><p>Share this story</p><h1>Title {k}</h1><p>What happened on day {k} was new</p>{more}<p>Share this story</p></div></main></body>"
    rows = [(k, f"http://site.test/{k}", page.replace("{k}", str(k)).replace("{more}", "<p>By Ann</p>" if k < 3 else "")) for k in range(6)]
    rows += [(6, "http://site.test/6", None), (7, "http://few.test/7", page.replace("{k}", "7").replace("{more}", ""))]
    texts = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts[1] == "Title 1\nWhat happened on day 1 was new\nBy Ann"
    assert texts[5] == "Title 5\nWhat happened on day 5 was new"
    assert texts[7].count("Share this story") == 2  # one page shows no template


def test_titles_and_repeated_headings_stay(spark):
    # Made-up recipes.
    page = """<body><nav>Home</nav><article><header class="entry-header"><h1>Soup {k}</h1></header><h2>Ingredients</h2><ul><li>{k} onions<li>Salt of day {k}</ul>
<h2>Steps</h2><h3>First</h3><p>Cook for {k} minutes</p><h2>Enjoy</h2><p>Tell your friends</p></article></body>"""
    rows = [(k, f"http://food.test/{k}", page.replace("{k}", str(k + 10))) for k in range(6)]
    texts = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts[2] == "Soup 12\nIngredients\n12 onions\nSalt of day 12\nSteps\nFirst\nCook for 12 minutes"


def test_broken_pages_take_time_by_their_length():
    # Made-up pages of about a megabyte each, none of which ends what it begins.
    pages = ["<table><tr>" + "<td>cell" * 120_000, "text" + "<b " * 300_000, "<p class=\"" * 90_000, "<div>a" * 150_000 + "</p>" * 100_000, "</" * 500_000, "<a href='" * 100_000]
    start = time.perf_counter()
    texts = [main_text(p, None, None) for p in pages]
    assert time.perf_counter() - start < 60
    assert texts[0].count("\n") == 119_999 and texts[1] == "text" and texts[3].count("a") == 150_000
    assert main_text('<p title=5">one</p><p title="a > b">two', None, None) == "one\ntwo"


def test_copied_articles_keep_their_text(spark):
    # Made-up pages: a site of copies, one whose copies differ in a counter, and copies with an element of their own on a larger site.
    story = "<p>The bridge was closed in the morning and opened again at noon</p><p>Nobody knows who held the key to its gate</p>"
    text = "The bridge was closed in the morning and opened again at noon\nNobody knows who held the key to its gate"
    rows = [(k, f"http://copies.test/{k}", f"<body><div>{story}</div></body>") for k in range(5)]
    rows += [(10 + k, f"http://counted.test/{k}", f"<body><div>{story}<p>Read {k} times</p></div></body>") for k in range(5)]
    rows += [(20 + k, f"http://large.test/{k}", f"<body><div>Our site</div><div id='post-1'>{story}</div></body>") for k in range(5)]
    rows += [(30 + k, f"http://large.test/{k}", f"<body><div>Our site</div><div id='post-{k}'><p>Another story, number {k}</p></div></body>") for k in range(5, 12)]
    texts = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts[2] == text and texts[13] == f"{text}\nRead 3 times"
    assert texts[22] == text and texts[36] == "Another story, number 6"


def test_pipeline_runs_on_odd_rows(spark, odd):
    result = corpus_pipeline.run(spark, odd)
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    assert result.columns == [*documents.columns, "shard", "slot"]
    assert result.groupBy("shard", "slot").count().where("count > 1").count() == 0
    assert result.select("doc_id").distinct().count() > 0.5 * documents.count()


def test_stages_handle_repeated_rows_and_missing_ids(spark, tmp_path):
    rng = random.Random(6)
    text, passage = prose(rng, 90), prose(rng, 40)
    texts = [text, text, text, text, prose(rng, 90), f"{prose(rng, 50)} {passage}", f"{prose(rng, 50)} {passage}", prose(rng, 70), None, "123", prose(rng, 80)]
    ids = [1, 1, None, 2, 3, None, 5, None, None, 6, 7]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in zip(ids, texts, strict=True)], SCHEMA_OF_DOCUMENTS)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = lambda stage, rows: sorted((r["text"] or "" for r in stage(spark, rows, str(tmp_path)).select(*docs.columns).collect()))
    one_each = corpus_pipeline.keep_one_of_each_group
    assert left(one_each, docs) == sorted({t or "" for t in texts})
    assert left(corpus_pipeline.drop_benchmark_leaks, docs) == sorted(t or "" for t in texts if passage not in (t or ""))
    assert left(corpus_pipeline.keep_known_languages, docs) == sorted(t for t in texts if t and t != "123")
    assert left(corpus_pipeline.deal_into_shards, docs) == sorted(t or "" for t in texts)
    for _, stage in corpus_pipeline.STAGES:
        assert left(stage, docs.limit(0)) == []

"""Page texts, vector search and source mixing on small rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

from ridelens.llm import page_text
from ridelens.llm.page_text import Page, extract_main_text
from ridelens.llm.source_mix import block_schedule, mix_sources, source_targets
from ridelens.llm.vector_search import top_inner_products


def test_main_text_leaves_out_what_is_not_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>News &amp; more</h1><p><b>First\n part {0}<br>here"
        "<p>a &lt; b</p><div id=comments><p>Nice!</p></div></article><aside>Side</aside><form>Go</form><footer>&copy; me"
    )
    plain = "<body><div>Always the same line</div><div class=story><p>Story {0}</p></div></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(3)] + [(10 + i, "http://b.example/y", plain.format(i)) for i in range(5)]
    rows += [(20, None, None), (21, "c", ""), (22, "c", "<p>unclosed <i>text")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1][0] == "News & more\n\nFirst part 1 here\n\na < b"
    assert [got[10 + i][0] for i in range(5)] == [f"Story {i}" for i in range(5)]
    assert got[20] == got[21] == ("", 0) and got[22] == ("unclosed text", 13)


def test_templates_shape_pages_with_articles(spark):
    fixed = "<body><article><div>Read our app</div><div>Story {0} of the day</div></article></body>"
    cards = "<body><div class=story><p>A long story number {0} with many words</p></div><article>Card {0}</article></body>"
    rows = [(i, "http://a.example/x", fixed.format(i)) for i in range(5)] + [(10 + i, "http://b.example/y", cards.format(i)) for i in range(5)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(5)] == [f"Story {i} of the day" for i in range(5)]
    assert all(f"A long story number {i} with many words" in got[10 + i] for i in range(5))


def texts_of(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://a.example/{i}", p) for i, p in enumerate(pages)]
    return [r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_copies_of_an_article_are_no_template(spark):
    story = " ".join(f"word{i}" for i in range(200))
    pages = [f"<body><div>Day {i}</div><div class=story><p>{story}</p></div><div class=advert>Buy {i}</div></body>" for i in range(5)]
    assert texts_of(spark, pages) == [f"Day {i}\n\n{story}" for i in range(5)]


def test_templates_alone_find_the_article(spark):
    fixed = " ".join(f"fixed{i}" for i in range(30))
    pages = [f"<div><div>{fixed}</div><div><p>Title {i}</p><p>{' '.join(f's{i}x{k}' for k in range(50))}</p></div><div>Call us</div></div>" for i in range(6)]
    assert texts_of(spark, pages) == [f"Title {i}\n\n{' '.join(f's{i}x{k}' for k in range(50))}" for i in range(6)]


def test_names_count_as_wholes_and_on_every_block():
    assert Page('<div class="content with-sidebar"><p class="ad-free">Story</p></div><div class="post-comments">No</div>').text() == "Story"
    page = "<ul class=menu><li>a<ul><li>b</ul><li>c</ul><p class=advert>Buy<p>Story<table class=sidebar><tr><td>x</table><p>End"
    assert Page(page).text() == "Story\n\nEnd"


def test_stray_quotes_end_with_their_tag():
    assert Page("""<p title="a" ">One</p><p title="b>c">Two</p><p don't>Three</p><p title="never closed>Four</p>""").text() == "One\n\nTwo\n\nThree\n\nFour"


def test_deep_and_wide_pages(spark):
    deep = "<div>" * 100_000 + "Story {0}"
    wide = "<div>x</div>" * 3_000 + "<p>Story {0}</p>"
    closing = "<div>" * 50_000 + "</span></section>" * 50_000 + "Story {0}"
    got = texts_of(spark, [page.format(i) for page in (deep, closing) for i in range(2)])
    assert got == ["Story 0", "Story 1"] * 2
    assert all(t.endswith(f"Story {i}") for i, t in enumerate(texts_of(spark, [wide.format(i) for i in range(2)])))
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(empty).count() == 0


def test_unclosed_tags_do_not_swallow_the_page():
    for name in ("button", "select", "svg", "iframe", "noscript", "template"):
        assert Page(f"<article><p>One</p><{name}>x<p>Two</p><{name}>y</{name}><p>Three</p></article>").text() == "One\n\nTwo\n\nThree"
    assert Page("<head><title>T</title><body><article><h1>News</h1><header>By me</header><p>Text</article>").text() == "News\n\nBy me\n\nText"
    assert Page("<p>One</p><script>var a = '<p>Two</p>'").text() == "One"


def test_search_equals_all_products(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice((-0.5, 0.01, 0.3, rng.random())) * (1 + 9 * (i % 50 == 0)) for _ in range(4)]) for i in range(900)]
    odd = [(1000, None), (1001, [0.1, None, 0.2, 0.3]), (1002, [math.nan] * 4), (1003, [math.inf] * 4), (1004, []), (None, [1.0] * 4)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_inner_products(df.filter("vec_id % 20 = 0"), df, k=5, block=300).collect()}
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    for q in range(0, 900, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in scores[:5]]
    assert len(got) == 45 * 5


def test_sources_stay_within_one_block_of_their_target(spark):
    rows = [(i, "abcd"[min(3, i % 7)], 10) for i in range(2000)] + [(5000, None, None), (5001, "rare", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_chars long")
    many = spark.createDataFrame([(i, f"s{i % 300}", 10) for i in range(3000)], "doc_id long, source string, n_chars long")
    weights = {"a": 5.0, "b": 3.0, "c": 1.37, "d": 0.5}
    sizes = Counter()
    for _, name, size in rows:
        sizes[name] += max(size or 0, 1)
    for table, given, target in ((docs, weights, weights), (docs, None, {s: n**0.5 for s, n in sizes.items()}), (many, None, {f"s{i}": 1 for i in range(300)})):
        targets = source_targets(table, given, 0.5, 20, "source", "n_chars")
        blocks = {r["source"]: r["blocks"] for r in targets.collect()}
        schedule = sorted(block_schedule(targets).collect(), key=lambda r: r["slot"])
        assert len({r["slot"] for r in schedule}) == len(schedule) == sum(blocks.values())
        served = Counter()
        for row in schedule:
            for name, weight in target.items():
                assert served[name] == blocks[name] or abs(served[name] - row["slot"] * weight / sum(target.values())) < 1 + 1e-6
            assert row["block"] == served[row["source"]]
            served[row["source"]] += 1
        mixed = mix_sources(table, given, block_size=20).collect()
        assert len(mixed) == table.count() and all(r["slot"] is not None for r in mixed)
        last = max(r["slot"] for r in mixed if r["source"] in target)
        assert all(r["slot"] > last for r in mixed if r["source"] not in target)
    assert mix_sources(docs, {}).filter("slot IS NOT NULL").count() == len(rows)
    assert mix_sources(docs.limit(0)).count() == 0


def test_long_lists_of_containers_are_aligned_in_the_best_way():
    # One more container at the start of a page must not shift the others against those of the reference page.
    children = [["div", 1, [[f"inner{i}", 1, []]]] for i in range(600)]
    size, pairs = page_text.tree_matching(["body", 0, children], ["body", 0, [["div", 2, [["new", 2, []]]], *children]])
    assert size == len(pairs) == 1 + 2 * 600
    assert all(a is b for a, b in pairs[1:])

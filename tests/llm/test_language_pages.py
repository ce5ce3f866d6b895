import random

from pyspark.sql import functions as F

from bootlace.llm.language import fit_languages, identify
from bootlace.llm.pages import containers, extract_pages, main_text, parse, text_containers


def test_languages_of_held_out_texts(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").withColumn("score", F.lit("x"))
    model = fit_languages(docs.where("doc_id % 5 <> 0"))
    held_out = identify(docs.where("doc_id % 5 = 0"), model)
    right, low, high = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and low >= 0 and high <= 1


def test_odd_language_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", None), (5, "12 !?", "en"), (6, "это", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify(docs, fit_languages(docs)).collect()}
    assert [found[i] for i in (3, 4, 5)] == ["und"] * 3
    assert found[1] == "en" and found[2] == "de" and found[6] in ("en", "de")
    assert fit_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<nav><a href=/>Home</a></nav><div class=promo-box><p>Buy now</p></div>
<div><div><p>Our {host} house style, on every page.</p></div></div>
<div><h1>Title {n}</h1><p>Caf&eacute; &amp;   tea {n}<br>second<p>Same sentence.</div>
<!-- hidden --><footer>&copy; us</footer></body></html>"""


def test_template_parts_are_removed(spark):
    """Made-up pages; a block that recurs on a host goes, a sentence stays."""
    rows = [(i, f"https://www.{h}.example/{i}", PAGE.format(host=h, n=i), 1) for h in ("a", "b") for i in range(20)]
    rows += [(90, None, None, 1), (91, "not a url", "", 1), (92, "https://c.example/", "plain &lt;text&gt;", 1)]
    rows.append((93, "https://c.example/", "<main><p>" + "<b>" * 3000 + "deep" + "</b>" * 3000 + "</p></main><p>out", 1))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = [(r.page_id, r.text, r.n_chars) for r in extract_pages(pages).collect()]
    texts = {}
    for page_id, text, n in got:
        assert n == len(text)
        texts[page_id] = text
    assert len(got) == len(rows)
    assert texts[7] == "Title 7\nCafé & tea 7 second\nSame sentence."
    assert (texts[90], texts[91], texts[92], texts[93]) == ("", "", "plain <text>", "deep")
    assert extract_pages(pages.limit(0)).count() == 0


def texts_of(spark, pages, **options):
    rows = [(i, f"https://a.example/{i}", html) for i, html in enumerate(pages)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), **options)
    return [r.text for r in found.orderBy("page_id").collect()]


def test_names_of_topics_are_not_those_of_surroundings(spark):
    kept = [
        '<h2 id="search-history">one</h2>',
        '<section id="social-impact"><p>two</p></section>',
        '<div class="ad-hoc-networks">three</div>',
        '<p id="notice-period">four</p>',
        "<p>five <math><mi>x</mi><mo>=</mo><mn>1</mn></math></p>",
    ]
    gone = ['<div class="ad-slot-2">no</div>', '<ul class="x comment-list"><li>no</ul>', '<div id="cookieBar" class="cookie_notice">no</div>', "<div class='site-footer'>no</div>"]
    assert texts_of(spark, [f"<article>{''.join(kept + gone)}</article>"]) == ["one\ntwo\nthree\nfour\nfive x=1"]


def test_one_article_under_many_titles_is_no_template(spark):
    page = "<title>{0}</title><article><h1>Title {0}</h1><div><section><p>The same</p><p>story.</p></section></div></article>"
    assert texts_of(spark, [page.format(i) for i in range(12)]) == [f"Title {i}\nThe same\nstory." for i in range(12)]


def test_section_template_goes_on_hosts_of_any_size(spark):
    menu = "<div><ul><li>Section menu</li></ul></div>"
    for others in (0, 900):
        pages = [f"{menu}<p>Text {i}</p>" for i in range(12)] + [f"<p>Other {i}</p>" for i in range(others)]
        assert texts_of(spark, pages)[:12] == [f"Text {i}" for i in range(12)]


def random_html(rng, depth=0):
    parts = []
    for _ in range(rng.randint(0, 3)):
        name = rng.choice(["div", "ul", "section", "p", "li", "b", "article", "main", "nav", 'div class="ad"', "br"])
        inner = "" if depth == 4 or name == "br" else random_html(rng, depth + 1)
        parts.append(rng.choice(["", " ", "one", "two "]) + f"<{name}>" + inner + ("" if name == "br" else f"</{name.split()[0]}>"))
    return "".join(parts)


def test_only_containers_among_the_text_change_it():
    rng = random.Random(5)
    changed = 0
    for _ in range(4000):
        root = parse(random_html(rng))
        found, among_text = containers(root), text_containers(root)
        assert among_text <= found
        assert main_text(root, found - among_text) == main_text(root)
        changed += main_text(root, among_text) != main_text(root)
    assert changed > 200


def test_template_around_articles_moves_no_pages(spark):
    """A menu on every page lies outside the articles, so no page needs a join that shuffles its markup."""
    rows = [(i, f"https://h{i % 20}.example/{i}", f"<nav><ul><li>Menu</ul></nav><div><p>Welcome</div><article><p>Text {i}</article>") for i in range(2000)]
    rows += [(5000, None, None), (5001, "https://h1.example/", ""), rows[7], (7, None, rows[7][2])]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        texts = sorted((r.page_id, r.text) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert texts == sorted([*((i, f"Text {i}") for i in range(2000)), (5000, ""), (5001, ""), (7, "Text 7"), (7, "Text 7")])


def test_main_element_of_template_text_alone_gives_way_to_the_page(spark):
    pages = [f"<div>Top</div><main><section>Please sign in</section></main><p>Text {i}</p>" for i in range(12)]
    assert texts_of(spark, pages) == [f"Text {i}" for i in range(12)]

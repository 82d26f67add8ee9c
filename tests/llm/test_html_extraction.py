"""Tests for main-text extraction on synthetic sites, with and without semantic markup."""

import html
import re

from pyspark.sql import functions as F

from barmill.llm import queries, tables
from barmill.llm.html_extraction import detect_host_templates, with_main_text
from tests.llm.corpus import collect_sorted, generate_text


def make_pages_df(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(3)


def extract_main_texts(spark, pages, **options):
    pages_df = make_pages_df(spark, pages)
    return [
        row.text
        for row in collect_sorted(
            with_main_text(pages_df, detect_host_templates(pages_df, **options))
        )
    ]


def make_plain_page(page_number, body):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    return (
        "<html><body><div><div>Welcome to the Made-up Gazette</div>\n"
        f"<div><div>Offer number {page_number % 3}</div></div><div>{body}</div>"
        f"<div data-page='{page_number}'><p>We never sleep.</p></div></div></body></html>"
    )


def test_removes_only_per_host_boilerplate_regardless_of_sharding(spark):
    stories = [(generate_text(i, 20), generate_text(-i - 1, 20)) for i in range(40)]
    bodies = [f"<p>{lead}</p><p><b>Note</b> {note}</p>" for lead, note in stories]
    pages = [
        (f"https://Big.example:8080/{i}", make_plain_page(i, b))
        for i, b in enumerate(bodies)
    ]
    pages += [("http://big.example/reprint", make_plain_page(1, bodies[0]))] + [
        pages[1]
    ] * 30
    pages += [
        (url, make_plain_page(0, "Alone"))
        for url in ("http://small.example/", None, "junk")
    ]
    articles = [f"{lead}\nNote {note}" for lead, note in stories]
    full_text = "Welcome to the Made-up Gazette\nOffer number 0\nAlone\nWe never sleep."
    expected = [*articles, articles[0], *[articles[1]] * 30, *[full_text] * 3]
    assert extract_main_texts(spark, pages) == expected
    assert extract_main_texts(spark, pages, shard_tokens=40) == expected


def test_removes_rotating_templates_shared_by_only_two_pages_of_large_host(spark):
    page = "<body><div><p>{}</p><p>{}</p><p>{story}</p><p>{}</p></div></body>"
    templates = [
        [generate_text(("template", i, part), 12) for part in range(3)]
        for i in range(61)
    ]
    page_templates = templates[:60] * 5 + templates[60:] * 2
    stories = [generate_text(i, 30) for i in range(len(page_templates))]
    pages = [
        ("http://a.example/", page.format(*t, story=s))
        for t, s in zip(page_templates, stories)
    ]
    pages += [("http://b.example/", short_html) for short_html in ("", "<p>a")]
    assert extract_main_texts(spark, pages) == [*stories, "", "a"]
    assert extract_main_texts(spark, pages, shard_tokens=40) == [*stories, "", "a"]


def test_preserves_duplicate_articles_with_different_date_or_headline(spark):
    articles = [(f"Title {i}", f"Day {i}", generate_text(i, 40)) for i in range(30)]
    articles += [("Title 0", "Day 99", articles[0][2]), ("New title", *articles[1][1:])]
    bodies = ["<h1>{}</h1><p>{}</p><p>{}</p>".format(*parts) for parts in articles]
    duplicate_text = generate_text("copied", 40)
    bodies += [
        f"<p>Seen {i} times</p><article><p>{duplicate_text}</p></article>"
        for i in range(2)
    ]
    pages = [
        ("http://a.example/", make_plain_page(i, body)) for i, body in enumerate(bodies)
    ]
    assert extract_main_texts(spark, pages) == [
        *map("\n".join, articles),
        duplicate_text,
        duplicate_text,
    ]


def test_uses_template_to_exclude_unmarked_teasers_and_comments(spark):
    page = (
        '<body><div class="k1"><div>Also today</div><p>{}</p><div>Read us</div></div>'
        '<div class="k2"><h1>{}</h1><p>{}</p><div><p>Buy now</p></div><p>{}</p></div>'
        '<div><h3>Have your say</h3><div class="k3"><p>{}</p></div></div></body>'
    )
    page_texts = [
        [generate_text((i, j), size) for j, size in enumerate((30, 5, 40, 9, 90))]
        for i in range(3)
    ]
    pages = [("http://a.example/", page.format(*texts)) for texts in page_texts]
    assert extract_main_texts(spark, pages) == [
        "\n".join(texts[1:4]) for texts in page_texts
    ]


def test_extracts_article_split_by_ads_and_links(spark):
    texts = ["Title", generate_text(1, 20), generate_text(2, 90), generate_text(3, 5)]
    body = (
        "<{tag} id=a><h1>{}</h1><p>{}</p></{tag}><div class=ad>Buy</div>"
        "<{tag} id=b><p>{}</p></{tag}><div><a href=/>More</a></div><{tag} id=c><p>{}</p></{tag}>"
    )
    pages = [
        (
            None,
            f"<{outer}>{body.format(*texts, tag=tag)}</{outer}><nav>Up</nav><div>Teaser</div>",
        )
        for outer in ("main", "div")
        for tag in ("section", "div")
    ]
    assert extract_main_texts(spark, pages) == ["\n".join(texts)] * 4


def test_removes_only_sitewide_boilerplate_inside_articles(spark):
    quote = "<blockquote><p>A much quoted line.</p></blockquote>"
    page = "<body><article><p>Story {}</p>{}<p>Pass it on!</p></article></body>"
    pages = [("http://a.example/", page.format(i, quote * (i < 5))) for i in range(12)]
    expected = [f"Story {i}" + "\nA much quoted line." * (i < 5) for i in range(12)]
    assert extract_main_texts(spark, pages) == expected


def test_handles_markup_edge_cases_on_standalone_pages(spark):
    long_text = generate_text(1, 300_000)
    cases = {
        None: "",
        "": "",
        f"&#{'9' * 5000};": "\ufffd",
        "just  text, 1 < 2": "just text, 1 < 2",
        "<p>a&amp;b &#233;&nbsp;\n <i>c</i> <b>d</b>e<br>f<!-- <p>no -->g": "a&b é c de\nfg",
        '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><p title="a>b">c': "c",
        "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>z": "a",
        '<p class="top-ad">buy<p>a<div id=comments><article>rude</article></div>': "a",
        '<div class="has-sidebar">x<article><header><h1>t</h1></header>a<button>b': "t\na",
        "<form>x<main><p>a <a>link</a> here</p><p><a>more</a></p></main></form>": "a link here",
        "<article><pre><span class=comment># c</span></pre></div></i><p>a<script>b": "# c\na",
        '<p hidden>x</p><p style="display: none">y</p><p title="a hidden gem">a': "a",
        "<div>" * 20_000 + f"<p>{long_text}<a href='": long_text,
    }
    assert extract_main_texts(spark, [(None, page) for page in cases]) == list(
        cases.values()
    )


def test_handles_column_name_collisions(spark):
    pages_df = make_pages_df(spark, [("http://a.example/", "<p>a")] * 2)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["text", "host", "tokens", "common"], F.lit("mine"))
    )
    rows = with_main_text(pages_df, detect_host_templates(pages_df)).collect()
    assert [row[3:] for row in rows] == [("a", "mine", "mine", "mine")] * 2


def test_query_extracts_article_text_from_sample_pages(spark, sample_dir):
    pages = collect_sorted(tables.pages(spark, sample_dir))
    for page, actual in zip(
        pages, collect_sorted(queries.main_texts(spark, sample_dir)), strict=True
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(actual) == (page.page_id, page.url, text, len(text))

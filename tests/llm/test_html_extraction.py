"""Tests for main-text extraction on synthetic sites and the sample pages."""

import html
import random
import re

import pytest

from ballotlens.llm import html_extraction, queries
from ballotlens.llm.html_extraction import extract_main_text
from ballotlens.llm.page_outline import FURNITURE, Outline
from ballotlens.sources.tables import inline_table
from tests.comparing import run_sql
from tests.llm.corpus import random_text, with_clashing_columns


def extract_pages(spark, pages):
    df = with_clashing_columns(
        inline_table(spark, pages, "page_id long, url string, html string")
    )
    return extract_main_text(df).collect()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t word<p>next<br>line", ["a bold word", "next line"]),
        ("x &amp;lt; &#233;&nbsp;&copy 1 < 2", ["x &lt; é © 1 < 2"]),
        (
            '<SCRIPT>var t="</p>";</script ><!-- <p>no</p> --><style>p{}</style><title>t</title>yes',
            ["yes"],
        ),
        (
            "<p title='a>b'>one<button>Buy</button> <span class=ad><span>x</span>y</span>two",
            ["one two"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div></p>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            '<div hidden><p>a</p></div><p style="display: none">b<p>c<script>never closed',
            ["c"],
        ),
        (
            "<header>site</header><article><header><h1>title</h1></header>text<footer>tags</footer>",
            ["title", "text"],
        ),
        (
            "<div class='has-sidebar'>text<div id=comments><article>reply</article></div><form>mail</form>",
            ["text"],
        ),
        (
            "<form><div class=nav-layout><nav>menu</nav><article><h1>title</h1></article></div></form>",
            ["title"],
        ),
    ],
)
def test_outline_extracts_non_boilerplate_blocks(markup, blocks):
    outline = Outline(markup)
    assert [
        text
        for element, text, _ in outline.blocks
        if outline.elements[element].role != FURNITURE
    ] == blocks


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_detects_per_host_template_from_entropy_alone(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_NODES", broadcast_limit)
    rng = random.Random(1)
    slogan = random_text(rng, 8)
    terms = random_text(rng, 400)
    ads = [random_text(rng, 12) for _ in range(2)]
    pages, expected = [], {}
    for page_id in range(30):
        paragraphs = [random_text(rng, 20) for _ in range(rng.randint(1, 4))] + [
            "Every story ends like this."
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        sidebar = f"<div><div>{terms}</div><div>visitor {page_id}</div></div>"
        markup = f"<div>{slogan}</div><div><div>{rng.choice(ads)}</div><div>{body}</div>{sidebar}</div>"
        pages.append(
            (
                page_id,
                f"https://{rng.choice(['News', 'news'])}.example:80/{page_id}",
                markup,
            )
        )
        expected[page_id] = "\n".join(paragraphs)
    # Templates are detected per host, so the same text on another host is not boilerplate.
    pages.append((99, "https://quotes.example/", f"<div>{slogan}</div>"))
    assert {
        row.page_id: row.text for row in extract_pages(spark, pages)
    } == expected | {99: slogan}


def test_removes_in_article_boilerplate_but_keeps_mirrored_articles(spark):
    rng = random.Random(2)
    articles = [random_text(rng, 30) for _ in range(6)]
    pages = [
        (
            page_id,
            "http://a.example/",
            f"<article><p>{article}</p><div>Support our work today</div></article>",
        )
        for page_id, article in enumerate(articles)
    ]
    pages += [
        (
            10 + n,
            "http://b.example/",
            f"<div>{random_text(rng, 5)}</div><article>{articles[0]}",
        )
        for n in range(6)
    ]
    pages += [
        (
            20 + n,
            "http://c.example/",
            f"<div><a href=/>Home</a></div><div>{articles[0]}</div>",
        )
        for n in range(6)
    ]
    assert [
        row.text for row in sorted(extract_pages(spark, pages))
    ] == articles + articles[:1] * 12


def test_single_page_hosts_use_markup_heuristics(spark):
    article = random_text(random.Random(4), 60)
    layouts = [
        f"<div class=site-header><h1>Site</h1></div><h1>Title</h1><div id=content><p>{article}</div><div>Also</div>",
        f"<div class='post post-7'><header><h1><a href=/7>Title</a></h1></header><p>{article}</div><div>A reply</div>",
        f"<table><tr><td><a href=/>Home</a> <a href=/a>About</a><td><h1>Title</h1><p>{article}</table>",
        f"<div><h1>Title</h1>{article}</div><div><article><a href=/next>Read the next story</a></article></div>",
    ]
    pages = [
        (page_id, f"http://host{page_id}.example/", markup)
        for page_id, markup in enumerate(layouts)
    ]
    assert [row.text for row in extract_pages(spark, pages)] == [
        f"Title\n{article}"
    ] * len(layouts)


def test_handles_edge_case_pages(spark):
    long_text = random_text(random.Random(3), 100_000)
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "plain"),
        *[(3, "http://x/", "<p>a")] * 2,
    ]
    pages += [
        (4, "http://y/", "<div>" * 5000 + long_text),
        (5, "http://z/", '<a href="' * 20_000),
    ]
    expected = ["", "", "plain", "a", "a", long_text, ""]
    result = sorted(map(tuple, extract_pages(spark, pages)), key=str)
    assert result == sorted(
        ((*page[:2], text) for page, text in zip(pages, expected)), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_pages(spark, []) == []


def test_page_texts_match_sample_articles(spark, sample_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in run_sql("FROM pages", sample_dir)
    }
    result = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in result} == expected
    assert all(row.n_chars == len(row.text) for row in result)

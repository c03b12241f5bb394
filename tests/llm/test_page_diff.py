"""Tests for main-text extraction from HTML. All sites and pages are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from gatebook.llm.page_diff import (
    common_subsequence,
    extract_main_text,
    extract_main_lines,
)
from gatebook.llm.page_lines import extract_visible_lines
from tests.builders import values

SCHEMA = "page_id long, url string, html string"


def extract_single_page_text(html: str) -> str:
    return " ".join(
        line.text for line in extract_main_lines(extract_visible_lines(html), [])
    )


def run_text_extraction(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMA
    )
    return [text for _, text in values(extract_main_text(pages_df), "page_id", "text")]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>t</title><style>p{}</style><script>var a='</p><p>x';</script><!-- <p>no --><p>a<p>b",
            "a b",
        ),
        (
            "<p> Caf&eacute;&nbsp;&amp;amp;\n <b>b</b>ar&#33;<br>1 < 2 &lt;i&gt;</p>",
            "Café &amp; bar! 1 < 2 <i>",
        ),
        (
            '<p title="a > b">kept <span hidden>no</span>whole</p><div style="display: none">no</div>',
            "kept whole",
        ),
        (
            "<header>h</header><nav><li>m<li>m</nav><p>a</p><aside>s</aside><form><p>f</form><footer>f</footer>",
            "a",
        ),
        (
            '<div class="cookie-notice">n</div><div class="has-sidebar"><p>a</div><div id=comments><article>c',
            "a",
        ),
        (
            "<p>outside<article><header><h1>Title</h1>by someone</header><p><b>a<br><p>b</article>after",
            "Title a b",
        ),
        (
            '<div><a href="/">Home</a> | <a href=/b/>Blog</a></div><div><p>See <a href="x">this</a>.</div>',
            "See this.",
        ),
        (
            "<h1>T</h1><div class=a><p>the article<p>goes on</div><div class=b>buy</div>",
            "T the article goes on",
        ),
        ("<form><main><p>a</p><nav>m</nav></main></form>", "a"),
        ("<p>a<script>never closed <p>b", "a"),
        ("<p>&#" + "9" * 5000 + ";</p><b", "�"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda text: text[:20],
)
def test_extracts_main_text_from_markup_only(html, text):
    assert extract_single_page_text(html) == text


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(17)
    for _ in range(300):
        left, right = (
            [rng.randrange(6) for _ in range(rng.randrange(15))] for _ in range(2)
        )
        lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                lengths[i + 1][j + 1] = max(
                    lengths[i][j] + (a == b), lengths[i][j + 1], lengths[i + 1][j]
                )
        positions, right_iter = common_subsequence(left, right), iter(right)
        assert len(positions) == lengths[-1][-1] and positions == sorted(set(positions))
        assert all(left[position] in right_iter for position in positions)


def test_removes_per_section_boilerplate_without_semantic_markup(spark):
    stories = [
        (section, f"Story {number} of {section}")
        for number in range(400)
        for section in ("news", "shop")
    ]
    pages = [
        (
            f"https://Site.example/{section}/{number}#top",
            f"Welcome to {section}<br>{story}<br>Rights reserved",
        )
        for number, (section, story) in enumerate(stories)
    ]
    other_host = ("http://other.example/news/1", "Welcome to news<br>Alone")
    assert run_text_extraction(spark, [*pages, other_host]) == [
        *(story for _, story in stories),
        "Welcome to news Alone",
    ]


def test_preserves_article_text_shared_with_neighbouring_pages(spark):
    def make_html(*paragraphs: str) -> str:
        return f"<article><h1>Daily</h1><p>{'<p>'.join(paragraphs)}</p><div class=x7>Pass it on</div></article>"

    quote_pages = [
        (f"http://a.example/{slug}", make_html(f"{slug} story.", "A saying."))
        for slug in ("First", "Second")
    ]
    mirror_pages = [
        ("http://b.example/1", "<p>Same text"),
        ("http://b.example/1?print", "<p>Same text</p><nav>m</nav>"),
    ]
    assert run_text_extraction(spark, quote_pages + mirror_pages) == [
        "Daily First story. A saying.",
        "Daily Second story. A saying.",
        "Same text",
        "Same text",
    ]


def test_handles_edge_case_and_long_pages(spark):
    lines = [f"line {number}" for number in range(60_000)]
    pages = [
        (None, "<p>a"),
        ("", "<p>a"),
        ("::", ""),
        ("http://c.example/", None),
        (None, None),
    ]
    pages += [("http://c.example/x", "top<br>own")] * 2 + [
        ("http://c.example/y", "<br>".join(["top", *lines]))
    ]
    assert run_text_extraction(spark, pages) == [
        "a",
        "a",
        "",
        "",
        "",
        "own",
        "own",
        " ".join(lines),
    ]


def test_other_columns_pass_through(spark):
    extra_columns = dict.fromkeys(
        ("document", "host", "lines", "shared", "_page", "_packed", "_fields", "TEXT"),
        lit("own"),
    )
    pages_df = spark.createDataFrame(
        [(None, "http://d.example/", "<p>a")], SCHEMA
    ).withColumns(extra_columns)
    assert values(extract_main_text(pages_df)) == [
        (None, "http://d.example/", *["own"] * 7, "a", 1, 0)
    ]

"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import re
from collections import Counter
from html import unescape

import pytest

from knotwork.llm import jobs
from knotwork.llm.markup import Token, tokenize_page
from knotwork.llm.page_layout import Template
from knotwork.llm.page_templates import extract_main_text
from knotwork.sources.store import read_table
from tests.llm.corpora import row_multiset, random_text, with_conflicting_columns
from tests.support import make_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"


def make_article_blocks(n: int) -> list[str]:
    sizes = [4] + [3 + 20 * (n % 3)] * (1 + n % 4)
    return [random_text(f"{n} {block}", size) for block, size in enumerate(sizes)]


def make_unlabeled_page(n: int) -> str:
    """Build a page whose boilerplate cannot be identified from tag or class names."""
    title, *paragraphs = make_article_blocks(n)
    links = "".join(
        f'<li><a href="/{i}">{random_text(f"link {n} {i}", 3)}</a>'
        for i in range(1 + n % 5)
    )
    return f"""<div class=a><div>The Daily Example</div><div>{random_text("about us", 80)}</div></div>
        <div class=b><h1>{title}</h1><div class=c>{random_text(n % 2, 40)}</div>
        <div class=d>{"".join(f"<p>{text}" for text in paragraphs)}</div>
        <div class=e>Tell a friend</div><ul>{links}</ul></div><div class=f>Served in {n} ms</div>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text", "just text"),
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600; 1 < 2", "a &lt; b é😀 1 < 2"),
        ("<p>b<P>c<b>d</b>\n e<br>f", "b\ncd e\nf"),
        (
            '<script>"</p>"</SCRIPT><!-- <p>x --><p title="a>b">y</div></p><style>p{}',
            "y",
        ),
        (
            "<nav>m</nav><article><header><h1>T</h1></header><p>x<aside>y</aside></article>",
            "T\nx",
        ),
        (
            "<div class='has-sidebar'><p>x<div id=comments><p>a much longer remark</div></div>",
            "x",
        ),
        ("<form><main><p>x</p><p hidden>y</p><button>go</button></main></form>", "x"),
        (
            "<h1>T</h1><div><p>the whole body</p></div><div class=z>c</div>",
            "T\nthe whole body",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            "a\nb\nc\nd\ne",
        ),
        ("<p>cut <a hre", "cut"),
        ("<nav>menu</nav><article></article><footer>c</footer>", ""),
        pytest.param("<div>" * 50_000 + "deep" + "<" * 3, "deep<<<", id="deep"),
    ],
)
def test_extracts_main_text_without_template(html, text):
    assert Template([]).main_text(tokenize_page(html)) == text


def test_classes_must_be_ordered_and_nested():
    classes = {1: [10, 11, 12], 2: [20, 21], 3: [30, 31], 4: [40, 41]}
    template = Template(
        [{"class_id": key, "tokens": tokens} for key, tokens in classes.items()]
    )
    keys = [10, 20, 0, 21, 20, 21, 30, 11, 0, 31, 41, 40, 12, 0]
    invalid_classes, blocks = template.fit(
        [Token(key, None, "" if key else "data") for key in keys]
    )
    assert invalid_classes == {3, 4}
    assert [slot for _, slot in blocks] == [(2, 0), (1, 1), None]


def test_template_removes_unlabeled_boilerplate_and_handles_edge_cases(spark):
    assert "Tell a friend" in Template([]).main_text(
        tokenize_page(make_unlabeled_page(2))
    )
    rows = [
        (n, f"https://News.example.org:80/{n}", make_unlabeled_page(n))
        for n in range(30)
    ]
    texts = ["\n".join(make_article_blocks(n)) for n in range(30)]
    rows, texts = rows + [rows[5]] * 200, texts + [texts[5]] * 200
    long_text = random_text(1, 100_000)
    edge_cases = {
        (None, None, "<p>a"): "a",
        (1, "//news.example.org/1", None): "",
        (40, "", ""): "",
        (41, "no url", f"<article><p>{long_text}"): long_text,
        (42, "http://news.example.org", "<article><p>another layout"): "another layout",
    }
    rows, texts = rows + list(edge_cases), texts + list(edge_cases.values())
    actual = extract_main_text(
        with_conflicting_columns(make_dataframe(spark, rows, PAGES_SCHEMA))
    )
    assert row_multiset(actual) == Counter(
        (*row[:2], text) for row, text in zip(rows, texts, strict=True)
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_dataframe(spark, [], PAGES_SCHEMA)).count() == 0


def test_job_extracts_articles_from_sample_pages(spark, medium_folder):
    def build_expected_row(page) -> tuple:
        article_html = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return page.page_id, page.url, text, len(text)

    pages = read_table(spark, medium_folder, "pages").collect()
    assert row_multiset(jobs.page_texts(spark, medium_folder)) == Counter(
        map(build_expected_row, pages)
    )

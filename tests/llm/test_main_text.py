"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchlytics.llm import queries
from matchlytics.llm.main_text import extract_main_text, learn_content_paths
from matchlytics.llm.page_layout import PageLayout, TagFeaturesCache
from tests.builders import collect_sorted_rows
from tests.llm.corpora import pages, generate_text, read_sample_rows


def alone(html):
    layout = PageLayout(html, TagFeaturesCache())
    return layout.text(layout.best())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text<br>goes on<br/> <br>anew", "just text goes on\n\nanew"),
        ("<p>a &amp;lt; b&#x21;\n<b>c</b>d<br>e<p>1 < 2", "a &lt; b! cd e\n\n1 < 2"),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>no --><P title='a>b'>yes</P><style>p{}",
            "yes",
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "T\n\na\n\nb\n\nc\n\nd",
        ),
        (
            "<header>Site</header><article><header><h1>T</h1></header><p>x</article><footer>f",
            "T\n\nx",
        ),
        (
            "<article><p>x<div class='ad-slot'>buy</div><form>mail</form><p hidden>no<p>y</article>",
            "x\n\ny",
        ),
        (
            "<article><p>x</p><section id='comments'><article>a far longer comment</article></section></article>",
            "x",
        ),
        (
            "<article><p>See</p><p><a href='/a'>this link</a></p></article>",
            "See\n\nthis link",
        ),
        (
            "<div><div><a href=a>A</a> <a href=b>B</a> <a href=c>C</a></div><p>x</p></div>",
            "x",
        ),
        (
            "<form><div class='page has-sidebar'><h1>T</h1><p>in a form</p></div></form>",
            "T\n\nin a form",
        ),
        (
            "<div><h2>T</h2><section>a very long first part</section><section>b</section></div><div>no</div>",
            "T\n\na very long first part\n\nb",
        ),
        (
            "<nav>menu</nav><div class='cookieNotice'>We use cookies</div><article></article>",
            "",
        ),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert alone(html) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& !-#1x",
                *"<p> </p> <div> </div> <b> </b> <li> <td> <h1> <nav>".split(),
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in alone("".join(fragments)).split("\n\n")
    )


def test_host_consensus_corrects_single_page_extraction(spark, either_join):
    def make_page(page_id, article, comments, host="news.example"):
        html = f"<div class='w{page_id} x'><div class=a><p>{article}</div><div class=b><p>{comments}</div></div>"
        return page_id, f"https://{host}/{page_id}", html

    boilerplate = generate_text("notice", 60)
    typical_pages = [
        make_page(n, generate_text(n, 80), generate_text(-n, 10)) for n in range(4)
    ]
    short_pages = [
        make_page(n, f"Brief {n}.", boilerplate, "WWW.news.example:80")
        for n in range(10, 20)
    ]
    fallback_pages = [
        make_page(30, "Brief.", boilerplate, "alone.example"),
        (31, "//news.example", "<section>Other template</section>"),
    ]
    pages_df = pages(spark, [*typical_pages, *short_pages, *fallback_pages])
    assert collect_sorted_rows(learn_content_paths(pages_df)) == [
        ("news.example", ["body div.w# div.a"])
    ]
    assert collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text", "by_consensus"
    ) == [
        *((n, generate_text(n, 80), True) for n in range(4)),
        *((n, f"Brief {n}.", True) for n in range(10, 20)),
        (30, boilerplate, False),
        (31, "Other template", False),
    ]


def test_learns_one_content_path_per_host_template(spark):
    div_pages = [
        (n, "//shop.example", f"<div>{generate_text(n, 40)}</div>") for n in range(8)
    ]
    table_pages = [
        (n, "//shop.example", f"<div>Teaser</div><table><tr><td>{generate_text(n, 40)}")
        for n in range(8, 11)
    ]
    pages_df = pages(spark, div_pages + table_pages)
    assert collect_sorted_rows(learn_content_paths(pages_df)) == [
        ("shop.example", ["body td", "body div"])
    ]
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == [
        (n, generate_text(n, 40)) for n in range(11)
    ]


def test_handles_edge_cases_and_empty_input(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p><b>word<br>" * 50_000
    rows = [
        (None, None, "<p>x"),
        (1, "", None),
        (2, "no url", ""),
        (3, "http://h/", nested_html),
        (4, "http://h/", long_html),
    ]
    rows += [(5, "http://h/", "<p>&#" + "9" * 5000 + ";")] * 2
    expected_texts = ["x", "", "", "deep", "\n\n".join(["word"] * 50_000), "�", "�"]
    extracted = collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "url", "text"
    )
    assert extracted == [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (n, extract_article(html))
        for n, html in read_sample_rows(sample_dir, "pages", "page_id", "html")
    ]
    extracted = collect_sorted_rows(
        queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert extracted == sorted((n, text, len(text)) for n, text in expected)

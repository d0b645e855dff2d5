import html
import re

import pytest

from landloom.llm import queries
from landloom.llm.html_extraction import extract_main_text
from landloom.llm.inputs import read_table
from landloom.llm.kernels.dom import Page
from landloom.llm.kernels.pruning import extract_article_text
from landloom.sources.namespace import create_literal_df
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import get_query_plan, collect_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic sites. The first four have no markup hints, so only their site style trees can identify the boilerplate.
LAYOUTS = {
    "plain": "<div>Welcome to our site, dear reader</div><div>{paragraphs}</div><div>Printed in a small town</div>",
    "flat": "<div><p>{rotating}</div><div>{paragraphs}</div><div><p>Come back soon</div>",
    "table": "<table><tr><td>Our shop is open daily<td><h1>{title}</h1>{paragraphs}<td>{rotating}</table>",
    "coded": "<div class=x1>{rotating}</div><div class=y><h1>{title}</h1><div class=z>Tell your friends about us</div>"
    "{paragraphs}<p class=w>We store biscuits on your device</div><div class=v><p>{remark}</div>",
    "named": "<header><h1>The Site</h1></header><div class='content-sidebar-wrap'><h1>{title}</h1><div class=entry>"
    "{paragraphs}<div class='ad-slot'>{remark}</div></div><div id=comments><p>{remark} {remark} {remark}</div></div>",
    "semantic": "<nav><a href=/>Home</a></nav><main><article><header><h1>{title}</h1></header>{paragraphs}"
    "<aside>{remark}</aside><section class=comments><article><p>{remark}</article></section></article>"
    "<form>{remark}</form></main>",
}


def generate_site_pages():
    for site, layout in LAYOUTS.items():
        for page_number in range(12):
            title = prose(f"{site} {page_number}", 4)
            rotating_text = prose(page_number % 2, 9)
            lines = [
                prose(f"{site} {page_number} {n}", 25)
                for n in range(2 + page_number % 4)
            ]
            paragraphs = "".join(f"<p>{line}</p>" for line in lines)
            markup = layout.format(
                title=title,
                paragraphs=paragraphs,
                rotating=rotating_text,
                remark=prose(page_number, 8),
            )
            yield f"https://{site}.example.com/{page_number}", markup, "\n".join(
                [title] * ("{title}" in layout) + lines
            )


@pytest.mark.parametrize("max_broadcast_nodes", [1000, 0])
def test_removes_site_boilerplate_with_broadcast_or_joined_trees(
    spark, max_broadcast_nodes
):
    long_text = prose(1, 60_000)
    cases = [
        *generate_site_pages(),
        *[
            (
                "http://copies.example.com/",
                "<div>One page, fetched thrice</div>",
                "One page, fetched thrice",
            )
        ]
        * 3,
        (None, "<p>No address", "No address"),
        ("not a url", "<p>No address<br>either", "No address\neither"),
        ("https://plain.example.com/null", None, ""),
        (
            "HTTP://user@PLAIN.example.com:80/empty",
            LAYOUTS["plain"].format(paragraphs=""),
            "",
        ),
        ("https://long.example.com/", f"<article><p>{long_text}", long_text),
    ]
    pages_df = create_literal_df(
        spark, [(page_id, *case[:2]) for page_id, case in enumerate(cases)], PAGE_SCHEMA
    )
    pages_df = with_clashing_columns(pages_df, "text", "host", "page")
    result_df = extract_main_text(pages_df, max_broadcast_nodes=max_broadcast_nodes)
    assert ("Exchange" in get_query_plan(result_df)) == (max_broadcast_nodes == 0)
    assert collect_sorted_tuples(result_df, "page_id", "text", "host") == [
        (page_id, case[2], "extra") for page_id, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x41; \n\t c&copy</p>", "a &lt; b éA c©"),
        ("<title>Title</title><style>p{}</style><p>body", "body"),
        (
            "<p>in<b>line</b> <script>x='</p>'</script>goes<!-- no --> on",
            "inline goes on",
        ),
        (
            "<article><p><b>open<br><p>tags<ul><li>1<li>2</ul>tail</article><footer>end",
            "open\ntags\n1\n2\ntail",
        ),
        (
            "<p>seen<span hidden>not <b>this</b></span></p><div style='display: none'><p>no</div><p>too",
            "seen\ntoo",
        ),
        (
            "<form><h1>Wrapped</h1><p>in one big form</p></form>",
            "Wrapped\nin one big form",
        ),
        (
            "<div><p>Text with <a href=x>a link</a></p><ul><li><a href=y>Menu</a></ul></div>",
            "Text with a link",
        ),
        (
            "<article><table><tr><th>a<th>b<tr><td>1<td>2</table></article>",
            "a\nb\n1\n2",
        ),
        (
            "<div><h2>Title</h2><div><p>The long body</div><p>Coda</div><p>Legal",
            "Title\nThe long body\nCoda",
        ),
        (
            "<div><p>The story itself, in full</div>"
            + "<article><p>A teaser</article>" * 4,
            "The story itself, in full",
        ),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("</div></p><![bogus[x]]><p>stray &#" + "9" * 5000 + ";", "stray �"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("no markup at all", "no markup at all"),
        ("", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_without_site_style_tree(markup, expected):
    assert extract_article_text(Page(markup, "host"), {}) == expected


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_expected_text(markup):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_sorted_tuples(
        read_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    articles = [(page_id, extract_expected_text(markup)) for page_id, markup in pages]
    actual = collect_sorted_tuples(
        queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in articles]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            extract_main_text(create_literal_df(spark, [], PAGE_SCHEMA))
        )
        == []
    )

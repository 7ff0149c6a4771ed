import re
from collections import Counter
from html import unescape
from random import Random

import pytest

from stowline.llm import queries
from stowline.llm.page_outline import Outline
from stowline.llm.site_templates import extract_main_text
from tests.llm.corpus import prose, sample_rows, with_colliding_columns
from tests.support import assert_same_rows, create_df


def collect_main_texts(spark, pages):
    pages_df = create_df(
        spark,
        "no int, url string, html string, text int",
        [(i, *page, 0) for i, page in enumerate(pages)],
    )
    return [
        row.text
        for row in extract_main_text(with_colliding_columns(pages_df))
        .sort("no")
        .collect()
    ]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, html in sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_text(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("a &amp;lt; &#x1F9EA;&eacute; 1 < 2", ["a &lt; 🧪é 1 < 2"]),
        (
            "<P>one<b>two<br>three<p>four</i>\n\t five<hr>six",
            ["onetwo three", "four five", "six"],
        ),
        (
            '<script>x="</p><p>no"</script><!-- <p>no --><a title="a>b" href=/x/>yes</a><style>no',
            ["yes"],
        ),
        (
            "<ul><li class=ad>no<li>yes<ul><li>inner</ul>after</ul>",
            ["yes", "inner", "after"],
        ),
        (
            "<div id='cookie-notice'><div>no</div>no</div><p hidden>no<p class='read has-sidebar'>yes",
            ["yes"],
        ),
        (
            "<header>no</header><article><header><h1>Title</h1></header><form>no</form></article>",
            ["Title"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><svg/>d<section class=comments><article>no",
            ["a", "b", "c", "d"],
        ),
        (
            "<form>no<article>a</article></form><div id=sidebar-wrap>no<main>b</main>no</div>",
            ["a", "b"],
        ),
        ("<div>" * 20_000 + "deep" + "<a b='" * 20_000, ["deep"]),
    ],
    ids=range(9),
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in Outline(html).blocks] == blocks


def test_removes_unmarked_boilerplate_per_host(spark):
    def build_page(i):
        return f"<div id=t{i}><p>Home <b>News</b><p>Shop</div><div><p>{prose(i, 9)}<p>Thanks for reading</div>"

    pages = [
        (f"http{'s' * (i % 2)}://Site.example:80/{i}", build_page(i)) for i in range(6)
    ]
    pages += [
        ("http://other.example/", build_page(6)),
        (None, build_page(7)),
        ("junk", build_page(8)),
        ("", build_page(9)),
    ]
    full_texts = [
        f"Home News\n\nShop\n\n{prose(i, 9)}\n\nThanks for reading"
        for i in range(6, 10)
    ]
    assert (
        collect_main_texts(spark, pages) == [prose(i, 9) for i in range(6)] + full_texts
    )


def test_removes_boilerplate_for_each_site_section(spark):
    def build_page(i):
        return f"<div><p>Menu {i % 3}</div><div><p>{prose(i, 9)}<p>Quote {i % 4}</div><p>Imprint {i % 3}"

    pages = [build_page(i) for i in range(300)]
    pages += [
        f"<p>Visit {i}<div><article><p>Reprinted</article></div>" for i in range(100)
    ]
    expected = [f"{prose(i, 9)}\n\nQuote {i % 4}" for i in range(300)] + [
        "Reprinted"
    ] * 100
    assert (
        collect_main_texts(spark, [("//site.example", html) for html in pages])
        == expected
    )


def test_removes_article_blocks_only_when_repeated_in_nearly_all_articles(spark):
    bodies = [[prose(i, 9), "A stock phrase"][: 1 + i % 2] for i in range(10)]
    pages = [
        ("//site.example", f"stray<article><p>{'<p>'.join(body)}<p>Follow us</article>")
        for body in bodies
    ]
    assert collect_main_texts(spark, pages) == ["\n\n".join(body) for body in bodies]


def test_preserves_articles_despite_misleading_class_names_teasers_and_near_duplicates(
    spark,
):
    body = prose(1, 60)
    standalone_pages = [
        f'<article class="post comments-open"><p>{body}</article>',
        f'<div class="content-sidebar-wrap"><article><p>{body}</article></div>',
        f'Skip<div class="sidebar">no<article class="promo"><p>{body}<p class="share-buttons">no</article></div>',
        f"<main><p>{body}</main><article><h1>Teaser</h1></article>",
        f'<article><section id="related-work"><h2 id="market-share">{body}</h2></section></article>',
        f'<article><p>{body}</article><div class="related"><article><p>{prose(2, 500)}</article></div>',
    ]
    pages = [(None, html) for html in standalone_pages]
    pages += [("//a.example", f"<p>{body}<p>Viewed {i} times") for i in range(3)]
    pages += [
        ("//b.example", f"<article><p>{body}<p>Viewed {i} times</article>")
        for i in range(8)
    ]
    near_duplicate_texts = [
        f"{body}\n\nViewed {i} times" for i in (*range(3), *range(8))
    ]
    assert (
        collect_main_texts(spark, pages)
        == [body] * len(standalone_pages) + near_duplicate_texts
    )


def test_preserves_text_repeated_on_a_minority_of_large_host_pages(spark):
    repeated_text = prose(5000, 40)
    pages = [
        [prose(i, 9), "A saying", prose(-i - 1000, 9), repeated_text]
        for i in range(120)
    ]
    pages += [[prose(i, 9)] for i in range(120, 400)]
    texts = collect_main_texts(
        spark, [("//site.example", "<p>" + "<p>".join(blocks)) for blocks in pages]
    )
    assert texts == ["\n\n".join(blocks) for blocks in pages]


def test_unmarked_boilerplate_removal_matches_reference_counts(spark):
    rng, pages = Random(0), []
    for i in range(150):
        divs = [
            (prose(div, 3), prose(div + 10, 3))
            for div in range(8)
            if rng.random() < (div + 1) / 9
        ]
        divs.append((prose(100 + i, 12), prose(rng.randrange(8), 3)))
        pages.append(
            (f"//site-{rng.randrange(1, 40) // 8}.example", rng.sample(divs, len(divs)))
        )
    page_counts = Counter(host for host, _ in pages)
    doc_freqs = Counter(
        (host, text)
        for host, divs in pages
        for text in {text for div in divs for text in div}
    )
    expected = [
        "\n\n".join(
            text
            for div in divs
            for text in div
            if doc_freqs[host, text] < max(3, page_counts[host] / 2)
        )
        for host, divs in pages
    ]
    html_pages = [
        (host, "".join(f"<div><p>{'<p>'.join(div)}</div>" for div in divs))
        for host, divs in pages
    ]
    assert collect_main_texts(spark, html_pages) == expected


def test_handles_duplicates_nulls_and_empty_input(spark):
    long_text = prose(1, 100_000)
    pages = [("http://a.example/", "<p>copied")] * 20 + [
        ("http://a.example/", html) for html in (None, "", long_text)
    ]
    assert collect_main_texts(spark, pages) == ["copied"] * 20 + ["", "", long_text]
    assert collect_main_texts(spark, []) == []

"""All pages in this file are synthetic, and some are deliberately malformed."""

import random

import pytest

from renalflow.llm.markup import Page
from renalflow.llm.style_tree import (
    MIN_IMPORTANCE,
    extract_main_text,
    select_content_nodes,
    site_style_tree,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"


def make_unlabelled_page(paragraphs: list[str]) -> str:
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        "<div><h2>The Daily Example</h2><p>All the news since 1901</p></div>"
        f"<div><div>{body}</div><div>Subscribe today and save</div></div>"
        "<div>All rights reserved</div>"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just text, 1 < 2", "just text, 1 < 2"),
        (
            "<p>a<b>b</b>c<br>d\n\t e</p><p>f &amp;lt; &#233;&nbsp;g",
            "abc d e f &lt; é g",
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c -->a',
            "a",
        ),
        ('<p title="a>b">c<p>d<div', "c d"),
        ("<nav><ul><li>m<li>n</ul></nav><p>a<aside>s</aside>b<footer>f", "a b"),
        (
            '<div class="ad top">x</div><p>a</p><div id=comments><article>c</article></div>',
            "a",
        ),
        (
            "<header>site</header><article><header><h1>t</h1></header>a<form>f</form>",
            "t a",
        ),
        ("<div>A long unlabelled notice</div><article><h1>t</h1></article>", "t"),
        (
            "<aside><article><h1>teaser</h1></article></aside><article><h1>t</h1>a",
            "t a",
        ),
        (
            '<form><div class="sidebar-layout"><main>a</main><aside>s</aside></div></form>',
            "a",
        ),
        (
            '<div class="has-sidebar"><p>a <span class="sponsored">x</span>b</p></div>',
            "a b",
        ),
        (
            '<ul><li><a href="/">home</a></ul><div><p>see <a href=/x>this</a> too',
            "see this too",
        ),
        ("<article><table><tr><td>1<td>2<tr><td>3</table></article>", "1 2 3"),
        ("<p>a</p><p hidden>b</p><div style='display: none'>c</div>", "a"),
        ('<div>A long unlabelled notice</div><div role="main"><p>a</div>', "a"),
        (
            '<div>A long unlabelled notice</div><div role="article"><h1>t</h1>a</div>',
            "t a",
        ),
        (
            '<div class="post-header"><h1>t</h1></div><p>a</p><ol class="replies"><li>r',
            "t a",
        ),
        (
            '<form><div id="sidebar-layout"><h1>t</h1><p>Story</p><aside>s</aside>',
            "t Story",
        ),
        (
            '<div class="sidebar"><h1>About</h1></div><p>The whole story',
            "The whole story",
        ),
        ("<form><header><h1>Site</h1><p>All the news</p></header></form><p>a", "a"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep nesting"),
        pytest.param("<p>&#" + "9" * 5000 + ";", "�", id="endless reference"),
    ],
)
def test_extracts_content_using_markup_only(html, text):
    page = Page(html, "")
    assert page.text_of(select_content_nodes(page, {}, MIN_IMPORTANCE)) == text


def test_computes_node_entropies(spark):
    style_rows = [(page, 1, True, page % 2, 1) for page in range(4)]
    shared_rows = [(page, 1, False, 100, 30) for page in range(4)]
    per_page_rows = [(page, 1, False, page, 10) for page in range(4)]
    schema = "text_key long, node long, is_style boolean, feature long, weight long"
    features_df = table(
        spark,
        schema,
        [*style_rows, *shared_rows, *per_page_rows, *per_page_rows, (0, 2, True, 0, 1)],
    )
    assert_rows_equal(site_style_tree(features_df), [(1, 4, 2, 0.5, 0.25)])


def test_learns_unlabelled_template_per_host(spark):
    rng = random.Random(2)
    articles = [
        [generate_text(rng, 2) for _ in range(n % 3 + 1)] + ["The end."]
        for n in range(300)
    ]
    articles[:100] = [articles[0]] * 100
    urls = [
        f"https://NEWS.example:80/{n}" if n % 2 else f"//news.example?{n}"
        for n in range(300)
    ]
    rows = [
        (n, urls[n], make_unlabelled_page(article))
        for n, article in enumerate(articles)
    ]
    rows.append((300, "http://other.example/", make_unlabelled_page(["Alone."])))
    text_by_page = dict(
        extract_main_text(table(spark, PAGES_SCHEMA, rows)).drop("url").collect()
    )
    assert [text_by_page[n] for n in range(300)] == [
        " ".join(article) for article in articles
    ]
    assert text_by_page[300].startswith("The Daily Example") and text_by_page[
        300
    ].endswith("reserved")


def test_removes_boilerplate_in_article_but_keeps_repeated_paragraphs(spark):
    def make_page(n: int) -> str:
        boilerplate = '<div class="box">Follow us</div>'
        return f"<article><h1>Title {n}</h1><p>Same line</p>{boilerplate}</article>"

    rows = [(n, "http://a.example/", make_page(n)) for n in range(3)]
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows)).select("text")
    assert_rows_equal(result_df, [(f"Title {n} Same line",) for n in range(3)])


def test_keeps_content_shared_only_by_exact_or_near_duplicates(spark):
    exact_duplicates = ["<p>Prices</p><table><tr><td>12</td></tr></table>"] * 20
    near_duplicates = [f"<p>Poem {n}</p><figure>A verse</figure>" for n in range(2)]
    articles = (
        exact_duplicates + near_duplicates + [f"<p>Story {n}</p>" for n in range(38)]
    )
    pages = [f"<div>{article}</div><div>Imprint</div>" for article in articles]
    rows = [
        (n, "//a.example", f'{page}<p class="ad">Ad {n}')
        for n, page in enumerate(pages)
    ]
    expected = ["Prices 12"] * 20 + ["Poem 0 A verse", "Poem 1 A verse"]
    expected += [f"Story {n}" for n in range(38)]
    assert_rows_equal(
        extract_main_text(table(spark, PAGES_SCHEMA, rows)).drop("url"),
        enumerate(expected),
    )


def test_handles_edge_case_rows(spark):
    duplicate_row = (
        1,
        "http://a.example/",
        "<div>Only <i>copies</i></div><nav>menu</nav>",
        "x",
        "y",
    )
    long_text = " ".join(["word"] * 300_000)
    rows = [
        duplicate_row,
        duplicate_row,
        (None, None, "<p>a", None, None),
        (3, "no url", None, "x", "y"),
    ]
    rows.append((4, "http://b.example/", f"<p>{long_text}", "x", "y"))
    result_df = extract_main_text(
        table(spark, f"{PAGES_SCHEMA}, text string, host string", rows)
    )
    expected = [
        (1, "Only copies"),
        (1, "Only copies"),
        (None, "a"),
        (3, ""),
        (4, long_text),
    ]
    assert_rows_equal(result_df.select("page_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []

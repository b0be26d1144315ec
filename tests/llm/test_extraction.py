"""Templates are inferred from a site's pages, and only the article text is extracted.

All sites and pages here are synthetic test data.
"""

import re
from html import unescape

import pytest

from promptaudit.llm.extraction import (
    infer_templates,
    extract_main_text,
    query_main_texts,
)
from promptaudit.llm.html_slots import extract_main_blocks
from promptaudit.llm.html_tokens import tokenize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.llm.layouts import LAYOUTS, render_page

PAGES = "page_id bigint, url string, html string"


def extract(pages_df):
    return extract_main_text(pages_df, infer_templates(pages_df))


def unmarked_page(page_id):
    """Return the HTML of a page with no semantic markup, and its expected article blocks."""
    article = (
        [generate_text(f"{page_id} {n}", 30) for n in range(1 + page_id % 4)]
        if page_id
        else ["Brief."]
    )
    article += ["A saying that some articles quote."] * (page_id % 3 > 0)
    comments = "".join(
        f"<div class=e><div class=f>{generate_text(f'{page_id} by {n}', 2)}</div>"
        f"<p>{generate_text(f'{page_id} says {n}', 90)}</p></div>"
        for n in range(page_id % 5)
    )
    html = f"""<div class=a><a href=/>Start</a> <a href=/{page_id}>Story {page_id}</a></div>
        <div class=b>{generate_text(f"offer {page_id}", 15)}</div>
        <div><h1>Title {page_id}</h1><div class=c><p>{"<p>".join(article)}
        <p>Pass this story on to a friend.</div></div>
        <div class=d>{comments}</div><div class=g>Printed on page {page_id}</div>"""
    return html, [f"Title {page_id}", *article]


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        parts = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(query_main_texts(spark, sample_dir), expected)


def test_template_removes_boilerplate_without_semantic_markup(spark, as_if_huge):
    pages = [unmarked_page(page_id) for page_id in range(30)]
    pages_df = table(
        spark, PAGES, [(n, f"//a.test/{n}", html) for n, (html, _) in enumerate(pages)]
    )
    expected = [(n, "\n\n".join(blocks)) for n, (_, blocks) in enumerate(pages)]
    assert_same_rows(extract(pages_df).select("page_id", "text"), expected)
    assert all(
        extract_main_blocks(tokenize(html), {}) != blocks for html, blocks in pages
    )


def test_extracts_exact_article_text_across_layouts(spark):
    pages_by_url = {
        f"//{name}.test/{n}": render_page(name, n)
        for name in LAYOUTS
        for n in range(20)
    }
    pages_df = table(
        spark,
        PAGES,
        [(n, url, pages_by_url[url][0]) for n, url in enumerate(pages_by_url)],
    )
    actual = {row.url: row.text.split("\n\n") for row in extract(pages_df).collect()}
    assert actual == {url: blocks for url, (_, blocks) in pages_by_url.items()}


def test_template_excludes_unordered_or_improperly_nested_classes(spark):
    def build_page(page_id):
        pair = (
            ["<h2></h2>", "<h3></h3>"][:: 1 if page_id % 4 else -1]
            if page_id % 2 == 0
            else []
        )
        surrounding_tags = ("<h4></h4>", "<h5></h5>") if page_id % 3 == 0 else ("", "")
        return f"<main>{''.join(pair)}{'<h1></h1>'.join(surrounding_tags)}{'<p></p>' * (page_id % 5)}</main>"

    pages_df = table(spark, PAGES, [(n, "//a.test", build_page(n)) for n in range(24)])
    tag_by_role = {token.role: token.element.name for token in tokenize(build_page(6))}
    members = infer_templates(pages_df).first().template
    assert {tag_by_role[member.role] for member in members} == {"main", "h1", "p"}


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("plain &amp;\n simple", ["plain & simple"]),
        (
            "<P title='a>b'>un<b>clos</b>ed<br>line<p>1 < 2 &#233;",
            ["unclosed line", "1 < 2 é"],
        ),
        (
            "<title>T</title><script>'<p>no'</script><!-- <p>no --><p>yes<style>no",
            ["yes"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>A</h1>by B</header>C",
            ["A", "C"],
        ),
        (
            "<article><p>A<aside>no</aside><div id=cookieNotice>no</div><ul><li>B<li>C",
            [*"ABC"],
        ),
        (
            "<article><p>A</p><form>no</form><section class='comments'><p>no no no",
            ["A"],
        ),
        (
            "<div class=has-sidebar><p>A<ul><li><a href=/>no</a></ul><p hidden>no</div>",
            ["A"],
        ),
        ("<nav>no</nav><article></article><footer>no</footer>", []),
        (
            "<div><p>x</div><div><p>First<div class=x>no</div><p>Second</div>",
            ["First", "Second"],
        ),
        (
            "<section><p>First<p>Second</section><section><h2>C</h2>",
            ["First", "Second", "C"],
        ),
        ("<main><div>A paragraph</div><div>B</div></main>", ["A paragraph", "B"]),
        (
            "<h1>A</h1><div class=x><p>Short</div><div class=y><p>Much longer</div>",
            ["A", "Short"],
        ),
        (
            "<table><tr><td><p>no<td><p>Long enough<br> <br>B</table>no",
            ["Long enough", "B"],
        ),
        (f"<div class=masthead><h1>Site</h1><p>Motto</div><footer><p>{'no ' * 40}", []),
        (f"<aside><h1>Elsewhere</h1><p>{'no ' * 40}</aside>", []),
        pytest.param(
            f"&#{'1' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="long references"
        ),
        pytest.param(
            "<div>" * 20_000 + "deep" + "</span></ul>" * 20_000, ["deep"], id="deep"
        ),
    ],
)
def test_falls_back_to_markup_heuristics_without_template(html, blocks):
    assert extract_main_blocks(tokenize(html), {}) == blocks


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    cases = [
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "", ""),
        (None, None, "<p>No address", "No address"),
        (3, "not an address", f"<p>{long_text}", long_text),
        *[
            (
                4,
                "http://same.test/",
                "<nav>Menu</nav><h1>One</h1><p>story 🙂",
                "One\n\nstory 🙂",
            )
        ]
        * 9,
    ]
    pages_df = table(spark, PAGES, [case[:3] for case in cases])
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(
        extract(with_conflicting_columns(pages_df, "host", "text", "template")),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert extract(table(spark, PAGES, [])).collect() == []

"""HTML templates for common web page layouts. All sites, articles and comments are synthetic."""

from tests.llm.corpus import generate_text

LAYOUTS = {
    "all-in-a-form": "<form><div id=menu>{menu}</div><div id=content>{h1}{body}</div></form>",
    "named-after-its-sidebar": """<div class='layout sidebar-right'><div class=nav>{menu}</div>
        <div class=post>{h1}{body}</div><div class=sidebar>{teaser}</div></div>""",
    "named-after-its-state": """<nav>{menu}</nav><article class='post comments-open'>{h1}{body}
        </article><section id=comments>{comments}</section>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{teaser}<td>{h1}{body}
        <tr><td>{notice}</table>""",
    "nameless-comments": """<div><div>{menu}</div><div><div>{h1}{body}</div>
        <div><h3>Comments</h3>{comments}</div></div><div>{notice}</div></div>""",
    "nameless-sidebar": """<div>{menu}</div><div>{h1}{body}</div><div><h3>More</h3>{teaser}</div>
        <div><p>{notice}</div>""",
    "comments-inside": """<article>{h1}{body}<section class=zz><h2>What readers say</h2>{comments}
        </section></article>""",
    "articles-inside": "<article>{h1}{body}<section>{comment_articles}</section></article>",
    "articles-beside": "<main><article>{h1}{body}</article>{comment_articles}</main>",
    "article-in-article": "<article><nav>{menu}</nav><article>{h1}{body}</article></article>",
    "lead-apart": """<div class=m>{h1}<div class=lead>{first}</div><div class=ad>{teaser}</div>
        <div class=body>{rest}</div></div><div class=z>{notice}</div>""",
    "sections": "<header>{menu}</header><main>{h1}{first}<section>{rest}</section></main>",
    "sibling-sections": "<nav>{menu}</nav><section>{h1}{first}</section><section>{rest}</section>",
    "site-name-as-headline": """<div id=top><h1>Site</h1>{menu}</div><div class=entry>
        <h2>{title}</h2><div class=entry-content>{body}</div></div><div class=q>{comments}</div>""",
    "header-of-the-post": """<div class=menu>{menu}</div><div class=post>
        <div class=post-header>{h1}</div><div class=post-body>{body}</div></div>""",
    "header-in-main": "<header><h1>Site</h1></header><main><header>{h1}</header>{body}</main>",
    "boxed-paragraphs": "<div class=m>{h1}{boxed}</div><div class=q>{comments}</div>",
    "line-breaks": "<div class=k>{menu}</div><div class=m>{h1}{broken}</div><div>{notice}</div>",
}


def render_page(layout, page_number):
    """Render a page with the given layout and return its HTML and the article's text blocks."""
    seed = f"{layout} {page_number}"
    title = generate_text(f"{seed} title", 4)
    paragraphs = [generate_text(f"{seed} {n}", 35) for n in range(2 + page_number % 4)]
    comments = [
        f"<b>{generate_text(f'{seed} by {n}', 1)}</b><p>{generate_text(f'{seed} says {n}', 30)}</p>"
        for n in range(page_number % 5)
    ]

    def render_each(template, texts):
        return "".join(map(template.format, texts))

    html = LAYOUTS[layout].format(
        title=title,
        h1=f"<h1>{title}</h1>",
        body=render_each("<p>{}</p>", paragraphs),
        first=render_each("<p>{}</p>", paragraphs[:1]),
        rest=render_each("<p>{}</p>", paragraphs[1:]),
        boxed=render_each("<div class=t><p>{}</p></div>", paragraphs),
        broken="<br><br>".join(paragraphs),
        comments=render_each("<div>{}</div>", comments),
        comment_articles=render_each("<article>{}</article>", comments),
        teaser=f"<p>{generate_text(f'{seed} teaser', 25)}</p>",
        menu="<a href=/>Home</a> <a href=/news>News</a>",
        notice="All rights reserved by this site.",
    )
    return f"<html><body>{html}</body></html>", [title, *paragraphs]

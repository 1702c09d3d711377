"""Main text of web pages, on pages built here from known parts."""

from __future__ import annotations

import random

import pytest

from shelfcast.llm import html_text
from shelfcast.llm.html_text import Page, path_key

SCHEMA = "page_id long, url string, html string, text int, host string, paths string"


def only_text(html: str, path: str = "body") -> str:
    return Page(html).text([path_key(path)])


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain &amp;amp; &lt;text&gt;", "plain &amp; <text>"), ("a<!-- <p>x --><b>b</b>c", "abc"),
    ("<p>one<p>two <b>bold<p>three</b>", "one\ntwo bold\nthree"), ("a<br>b  c\n\td&nbsp;e", "a b c d e"),
    ("<script>if (a < b) '<p>no</p>'</script>yes<style>p{}</style><SCRIPT>no</ScRipt >!", "yes!"),
    ('<a title="x>y" href=\'a\'>link</a> <img alt="=">text', "link text"), ("<ul><li>a<li>b<ul><li>c</ul>d</ul>e", "a\nb\nc\nd\ne"),
    ("<table><tr><td>1<td>2<tr><th>3</table>", "1 2\n3"), ("x < y & z </ p> w", "x < y & z w"),
    ('open <a href="never closed>rest', "open"), ("before<script>never closed", "before"), ("<!-- never closed", ""),
    ("</div></p>text</article>", "text"), ("<div class='top ad-slot'>buy</div><div class='upload'>kept</div>", "kept"),
    ("<nav>menu</nav><form>name</form><aside>side</aside><footer>end</footer><header>top</header>kept", "kept"),
    ("<article><header><h1>Title</h1></header>kept<section class=comments><article class=comment>no</article></section>",
     "Title\nkept"),
    ("<form id=page><nav>menu</nav><article>kept<form>name</form></article></form>", "kept"),
    ("<div class='page has-sidebar'>kept<div id='sidebar'>no</div></div>", "kept"),
    ("<div>" * 3000 + "deep" + "</div>" * 2999, "deep"),
])
def test_markup_becomes_plain_blocks(html, text):
    assert only_text(html) == text


def site_page(draw: random.Random, number: int, template: str) -> tuple[str, str]:
    """A made-up page of a site and the text of its article, sometimes far shorter than what surrounds it."""
    words = lambda k: " ".join(draw.choices(["amber", "cedar", "musk", "rose &amp; oud", "vetiver"], k=k))
    parts = [words(draw.choice([1, 2, 60, 90])) for _ in range(draw.randint(1, 5))]
    links = "".join(f'<div><a href="/{i}">{words(2)}</a></div>' for i in range(8))
    body = "".join(f"<p>{part}</p>" for part in parts)
    html = template.format(links=links, body=body, slogan=words(12), number=number)
    return html, "\n".join(parts).replace("&amp;", "&")


TEMPLATES = {
    "one.example.com": '<html><body><div class="x1">{links}</div><div class="t">{slogan}</div>'
                       '<div id="post-{number}">{body}</div></body></html>',
    "two.example.com": '<div class="grid"><div class="left">{slogan}<div>{links}</div></div>'
                       '<div class="b{number}"><div class="body">{body}</div></div></div>',
}


def test_pages_of_a_host_agree_on_their_container(spark):
    draw = random.Random(3)
    rows, expected = [], {}
    for number in range(120):
        host = list(TEMPLATES)[number % 2]
        html, text = site_page(draw, number, TEMPLATES[host])
        rows.append((number, f"https://{host.upper()}:8080/p/{number}?q=//x", html, 7, "clash", "clash"))
        expected[number] = text
    article = "<nav>menu</nav><article><p>Lone page.</p></article>"
    odd = [(None, ""), (f"https://{list(TEMPLATES)[0]}/", None), (None, article), ("not a url", article),
           ("http://new.example.com", article), (f"https://{list(TEMPLATES)[0]}/other", article), ("http://one.example.com", " ")]
    rows += [(200 + i, url, html, 7, "clash", "clash") for i, (url, html) in enumerate(odd)]
    expected |= dict(zip(range(200, 207), ["", "", "Lone page.", "Lone page.", "Lone page.", "Lone page.", ""]))
    frame = spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(5)
    done = html_text.extract_text(frame)
    assert done.columns == ["page_id", "url", "host", "paths", "text"]
    found = done.collect()
    assert len(found) == len(rows) + 1
    assert {row.page_id: row.text for row in found} == expected
    misled = sum(page.path(page.best_container()) not in ("body/div.post-#", "body/div.grid/div.b#/div.body")
                 for page in (Page(row[2]) for row in rows[:120]))
    assert misled > 5  # pages that their own scores would have got wrong


def test_no_pages_give_no_rows(spark):
    assert html_text.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0

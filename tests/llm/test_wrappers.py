"""Main texts of made-up pages in several layouts, each page's article known beforehand."""

from __future__ import annotations

import random
from functools import reduce
from html import escape

import pytest

from quarry.llm.html_pages import read_page
from quarry.llm.wrappers import expression, host_wrappers, main_text, main_texts, merged, page_part, with_hosts

SCHEMA = "page_id long, url string, html string, host string, wrapper int"
WORDS = ["river", "Straße", "a<b", "R&D", "naïve", "中文", "“quote”", "stone", "light", "seven", "winter", "far"]


def sentence(draw, least=3, most=30):
    return " ".join(draw.choices(WORDS, k=draw.randint(least, most)))


def plain_layout(draw, title, blocks):
    """No names and no article element; the advert stands beside the text."""
    body = "".join(f"<p>{escape(b)}" if n % 2 else f"<p>{escape(b)}</p>\n" for n, b in enumerate(blocks))
    advert = f"<div><p>{escape(sentence(draw))}</p></div>" if draw.random() < 0.6 else ""
    links = "".join(f'<li><a href="/{n}">{escape(sentence(draw, 1, 2))}</a>' for n in range(draw.randint(2, 9)))
    return f"<body><div><ul>{links}</ul></div>{advert}<div><h1>{escape(title)}</h1><div>{body}</div></div><div>All rights reserved</div>"


def shop_layout(draw, title, blocks):
    """A notice, a sidebar, comments and a form, told apart by their names only."""
    parts = "".join(f"<h2>{escape(b)}</h2>" if n % 3 == 0 else f"<p>{escape(b)}</p>" for n, b in enumerate(blocks))
    notes = "".join(f"<div class='comment' id=c{n}><p>{escape(sentence(draw))}</p></div>" for n in range(draw.randint(0, 4)))
    return (
        f"<html><head><title>{escape(title)}</title></head><body class='has-sidebar'>"
        f"<div class=cookie-notice>We use cookies <button>Fine</button></div><header><a href=/>Shop</a></header>"
        f"<div id='content-{draw.randint(1, 99)}'><h1>{escape(title)}</h1>{parts}<span class=share-links>Share it</span></div>"
        f"<div class=sideBar><p>{escape(sentence(draw, 20, 90))}</p></div><section id=comments>{notes}</section>"
        f"<form>Write to us <input><textarea>Your words</textarea></form><script>if (a<b) document.write('<p>no</p>')</script>"
    )


def news_layout(draw, title, blocks):
    """An article element with headline in its own header, and an advert inside."""
    parts = [f"<p>{'<b>' * (n % 2)}{escape(b)}<br></p>" for n, b in enumerate(blocks)]
    parts.insert(draw.randint(0, len(parts)), f"<aside>{escape(sentence(draw))}</aside>")
    return (
        f"<!DOCTYPE html><body><nav>{escape(sentence(draw))}</nav><article><div class=headline><h1>{escape(title)}</h1></div>"
        f"{''.join(parts)}</article><footer>&copy; {escape(sentence(draw))}</footer></body></html>"
    )


@pytest.mark.parametrize("layout", [plain_layout, shop_layout, news_layout])
def test_articles_are_found_in_every_layout(spark, layout):
    draw = random.Random(layout.__name__)
    rows, texts = [], {}
    for n in range(60):
        title, blocks = sentence(draw, 2, 6), [sentence(draw) for _ in range(draw.randint(1, 12))]
        rows.append((n, f"https://{layout.__name__}.example/{n}", layout(draw, title, blocks), "x", n))
        texts[n] = "\n".join([title, *blocks])
    got = main_texts(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert {row.page_id: row.text for row in got} == texts


def test_odd_pages(spark):
    page = "<article><h1>T&amp;C</h1><p>one\n two&nbsp;three</p>"
    rows = [(1, None, None), (2, "no address", ""), (3, "http://a.example/x", page), (3, "http://a.example/x", page),
            (None, "http://b.example:80", "plain words"), (4, "//u@A.example?q", "<p " + "<div>" * 3000 + "deep"),
            (5, "http://c.example", "<script>never closed <p>x</p>"), (6, "http://c.example", "<!-- open <p>x</p>"),
            (7, "http://d.example", f"<article><p>{'long ' * 200_000}</p></article>"), (8, "http://e.example", "<nav>menu</nav>")]
    frame = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    got = sorted(((row.page_id or 0, row.text) for row in main_texts(frame).collect()))
    assert got == [(0, "plain words"), (1, ""), (2, ""), (3, "T&C\none two three"), (3, "T&C\none two three"), (4, "deep"),
                   (5, ""), (6, ""), (7, ("long " * 200_000).strip()), (8, "")]
    assert {row.host for row in with_hosts(frame).collect()} == {"", *(f"{letter}.example" for letter in "abcde")}
    assert main_texts(frame.limit(0)).count() == 0


def test_wrapper_has_slots_options_and_repeats():
    pages = ["<div><p>same</p></div><ul><li>a<li>b</ul>", "<div><p>same</p></div><hr><ul><li>c</ul>", "<div><p>same</p></div><ul><li>d</ul>"]
    wrapper = reduce(merged, (page_part(read_page(page), []) for page in pages))
    assert expression(wrapper) == 'html(div(p(")) hr()? ul(li(#)+))'
    sections = ["<h2>a</h2><p>b</p><h2>c</h2><p>d</p>", "<h2>e</h2><p>f</p>"]
    wrapper = reduce(merged, (page_part(read_page(page), []) for page in sections))
    assert expression(wrapper) == "html((h2(#) p(#))+)"


def test_partial_wrappers_join_by_host(spark):
    rows = [(n, f"http://h{n % 3}.example", f"<div><p>{n}</p></div>", None, None) for n in range(90)]
    found = host_wrappers(with_hosts(spark.createDataFrame(rows, SCHEMA).repartition(9)))
    assert sorted(row.host for row in found.collect()) == [f"h{n}.example" for n in range(3)]


def test_page_of_another_layout_is_read_by_its_own():
    wrapper = reduce(merged, (page_part(read_page(f"<article><p>{n} words</p></article>"), []) for n in range(5)))
    assert main_text("<div><h1>Other</h1><p>layout</p></div>", wrapper) == "Other\nlayout"

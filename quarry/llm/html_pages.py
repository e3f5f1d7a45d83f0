"""Read web pages as trees of blocks and their texts, however broken the markup is."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<marks>(?>[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)>""",
    re.DOTALL,
)
MARK = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements without content or end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup html iframe legend li main menu nav noembed noframes "
    "noscript ol optgroup option p pre script section select style summary table tbody td template textarea tfoot th thead "
    "title tr ul xmp".split()
)
#: An element of the first kind ends an open one of the second, unless one of the third is between.
ENDS = {
    **dict.fromkeys(["li"], (("li",), ("ul", "ol", "menu", "dir"))),
    **dict.fromkeys(["dd", "dt"], (("dd", "dt"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("tr", "table"))),
    **dict.fromkeys(["tr"], (("tr",), ("table",))),
    **dict.fromkeys(["tbody", "thead", "tfoot"], (("tbody", "thead", "tfoot"), ("table",))),
    **dict.fromkeys(["option", "optgroup"], (("option",), ("select",))),
    **dict.fromkeys(["body"], (("head",), ())),
}
#: Blocks open inside each other beyond this depth count as one, as in browsers.
DEEPEST = 200

#: Elements that are never part of an article.
FURNITURE_TAGS = frozenset(
    "aside button dialog footer form head iframe menu nav noembed noframes noscript script select style template "
    "textarea title xmp".split()
)
#: Roles that are never part of an article.
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Words in names of classes and ids that mark what surrounds an article.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination "
    "popup promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar topbar widget".split()
)
#: Words that turn the next one around, as in "no-sidebar" and "has-comments".
TURNING_WORDS = frozenset("has hide no with without".split())


@dataclass(slots=True)
class Block:
    """An element that stands apart from its surroundings, or a run of text in one (``tag`` is "#")."""

    tag: str
    name: str = ""
    furniture: bool = False
    parts: list[Block] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def _block(tag: str, marks: str) -> Block:
    """An empty block; numbers in names differ between pages and are left out of them."""
    named = {kind.lower(): value.strip("\"'") for kind, value in MARK.findall(marks)}
    classes = [c for c in f"{named.get('class', '')} {named.get('id', '')}".split() if not any(map(str.isdigit, c))]
    words = [word.lower() for word in WORD.findall(" ".join(named.values()))]
    marked = any(word in FURNITURE_WORDS and before not in TURNING_WORDS for before, word in zip(["", *words], words))
    furniture = tag in FURNITURE_TAGS or named.get("role", "").lower() in FURNITURE_ROLES
    furniture |= marked and tag not in ("html", "body", "main", "article")
    return Block(tag, ".".join([tag, *classes]), furniture)


def read_page(html: str) -> Block:
    """The blocks of a page. Text that no block separates is one run, whatever inline markup it holds."""
    root = Block("html", "html")
    # each open element with the block it belongs to, and whether it is hidden or in a link
    opened = [("html", root, False, False)]
    at = 0

    def add(text: str) -> None:
        _, block, hidden, linked = opened[-1]
        if hidden or not text:
            return
        if not block.parts or block.parts[-1].tag != "#":
            block.parts.append(Block("#", "#"))
        block.parts[-1].text += text
        block.parts[-1].linked += linked * len(text)

    def close(tags: tuple[str, ...], stop: tuple[str, ...] | frozenset[str]) -> None:
        passed = list(takewhile(lambda one: one[0] in tags or one[0] not in stop, reversed(opened[1:])))
        depth = next((n for n, one in enumerate(passed) if one[0] in tags), None)
        if depth is not None:
            del opened[-depth - 1 :]

    while match := TOKEN.search(html, at):
        add(unescape(html[at : match.start()]))
        at = match.end()
        if match["tag"] is None:
            continue
        tag = match["tag"].lower()
        if match["end"]:
            close((tag,), frozenset() if tag in BLOCKS else BLOCKS)
            continue
        if tag in BLOCKS:
            close(("p",), BLOCKS)
            if tag in ENDS:
                close(*ENDS[tag])
        _, block, hidden, linked = opened[-1]
        if tag == "br":
            add(" ")
        elif tag == "hr":
            block.parts.append(Block("hr", "hr"))
        elif tag == "html":
            continue
        elif tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            inner = Block("#", "#", text=unescape(html[at : end.start() if end else None]))
            if not hidden:
                block.parts.append(Block(tag, tag, True, [inner]))
            at = end.end() if end else len(html)
        elif tag not in VOID:
            made = _block(tag, match["marks"])
            if tag in BLOCKS and not hidden and len(opened) < DEEPEST:
                block.parts.append(made)
                opened.append((tag, made, False, linked))
            else:
                hidden |= made.furniture and tag not in BLOCKS
                opened.append((tag, block, hidden, linked or tag == "a"))
    add(unescape(html[at:]))
    return root

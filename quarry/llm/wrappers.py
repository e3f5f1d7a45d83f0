"""The main text of web pages, found by the layout that pages of one host share.

Pages of a host come from few templates. Their streams of blocks and texts are
aligned one after the other into a wrapper, a regular expression without
alternatives: blocks that only some pages have become optional, neighbours of the
same form become a repeated group, and texts that differ become slots. The wrapper
shows where the pages differ from each other, and so where the article stands.

Each task builds wrappers of the pages that it reads; these are then aligned with
each other host by host, so no task needs all pages of a host.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.html_pages import Block, read_page
from quarry.llm.tables import read
from quarry.session import stored

#: Hosts whose wrappers a task holds before it hands them on.
HELD_HOSTS = 512
#: Groups that the partial wrappers of one host are first aligned in.
GROUPS = 16
#: Most neighbouring blocks that one repeated group takes in.
LONGEST_GROUP = 6
#: A text that at least this many pages share word for word belongs to the layout.
LAYOUT_PAGES = 10
#: Blocks that may hold an article with its headline.
SECTIONS = frozenset("html body div section article main table tbody tr td center".split())
HEADLINES = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that are menus if most of their text is in links.
LISTS = frozenset("ul ol dl div section table".split())
LINKED_SHARE = 0.8

# A part of a wrapper is a dictionary: "tag", "name", "furniture", its "parts", whether it is
# "repeated", in how many "pages" it is, and for texts: "text" (a checksum, or None for a slot),
# its length "chars" and how much of it is "linked". Parts of a single page also have "runs",
# the numbers of the texts that they stand for.


def page_part(block: Block, runs: list[str]) -> dict:
    """A page as a wrapper of its own; ``runs`` takes up its texts in order."""
    part = {"tag": block.tag, "name": block.name, "furniture": block.furniture, "repeated": False, "pages": 1}
    if block.tag != "#":
        kept = [inner for inner in block.parts if inner.tag != "#" or inner.text.strip()]
        return part | {"parts": folded([page_part(inner, runs) for inner in kept])}
    text = " ".join(block.text.split())
    runs.append(text)
    return part | {"parts": [], "text": crc32(text.encode(errors="replace")), "chars": len(text), "linked": block.linked, "runs": [len(runs) - 1]}


def _names(parts: list[dict]) -> list[str]:
    return [part["name"] for part in parts]


def _group(parts: list[dict], repeated: bool) -> dict:
    """Neighbouring parts as one."""
    pages = max(part["pages"] for part in parts)
    return {"tag": "()", "name": f"({' '.join(_names(parts))})", "furniture": False, "repeated": repeated, "pages": pages, "parts": parts}


def folded(parts: list[dict]) -> list[dict]:
    """Neighbours of the same form as repeated groups, single parts first."""
    for size in range(1, LONGEST_GROUP + 1):
        if len(parts) < 2 * size:
            break
        found, at = [], 0
        while at < len(parts):
            group, end = parts[at : at + size], at + size
            while len(group) == size and alike(group, parts[end : end + size]):
                group = [merged(one, other, True) for one, other in zip(group, parts[end : end + size])]
                end += size
            if end == at + size:
                found.append(parts[at])
                at += 1
                continue
            found.append(group[0] | {"repeated": True} if size == 1 else _group(group, True))
            at = end
        parts = found
    return parts


def grouped(parts: list[dict], others: list[dict]) -> list[dict]:
    """Parts that stand alone here but are a repeated group among ``others``, as that group."""
    for other in others:
        if other["tag"] != "()" or other["name"] in _names(parts):
            continue
        names = _names(other["parts"])
        at = next((n for n in range(len(parts)) if _names(parts[n : n + len(names)]) == names), None)
        if at is not None:
            parts = [*parts[:at], _group(parts[at : at + len(names)], False), *parts[at + len(names) :]]
    return parts


def likeness(one: dict, other: dict) -> float:
    """0 for parts of different names, or sections with nothing in common; else up to 2 by how much of the inside agrees."""
    if one["name"] != other["name"]:
        return 0.0
    inner, outer = set(_names(one["parts"])), set(_names(other["parts"]))
    shared = 2 * len(inner & outer) / (len(inner) + len(outer)) if inner or outer else 1.0
    return 1 + shared if shared or one["tag"] not in SECTIONS else 0.0


def alike(parts: list[dict], others: list[dict]) -> bool:
    """Whether two lists have the same form, part by part."""
    return _names(parts) == _names(others) and all(
        one["tag"] not in SECTIONS or likeness(one, other) >= 1.5 for one, other in zip(parts, others)
    )


def aligned(left: list[dict], right: list[dict]) -> list[tuple[dict | None, dict | None]]:
    """Two lists of parts side by side, in order, with the greatest likeness; None where one has no partner."""
    left, right = grouped(left, right), grouped(right, left)
    if alike(left, right):
        return list(zip(left, right))
    best = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            best[i][j] = max(best[i + 1][j], best[i][j + 1])
            if like := likeness(left[i], right[j]):
                best[i][j] = max(best[i][j], like + best[i + 1][j + 1])
    pairs, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        if best[i][j] == best[i + 1][j]:
            pairs.append((left[i], None))
            i += 1
        elif best[i][j] == best[i][j + 1]:
            pairs.append((None, right[j]))
            j += 1
        else:
            pairs.append((left[i], right[j]))
            i, j = i + 1, j + 1
    return pairs + [(part, None) for part in left[i:]] + [(None, part) for part in right[j:]]


def merged(one: dict, other: dict, same_page: bool = False) -> dict:
    """The wrapper that fits all that either of two fits; both must have the same name."""
    both = one | {
        "repeated": one["repeated"] or other["repeated"],
        "pages": max(one["pages"], other["pages"]) if same_page else one["pages"] + other["pages"],
        "parts": [merged(a, b, same_page) if a and b else a or b for a, b in aligned(one["parts"], other["parts"])],
    }
    if one["tag"] == "#":
        both |= {key: one[key] + other[key] for key in ("chars", "linked")}
        both["text"] = one["text"] if one["text"] == other["text"] else None
        if "runs" in one and "runs" in other:
            both["runs"] = one["runs"] + other["runs"]
    return both


def expression(part: dict, pages: int | None = None) -> str:
    """A wrapper in the notation of regular expressions; ``#`` is a slot and ``"`` a text of the layout."""
    pages = pages or part["pages"]
    if part["tag"] == "#":
        shown = "#" if part["text"] is None else '"'
    else:
        inner = " ".join(expression(inner, part["pages"]) for inner in part["parts"])
        shown = f"({inner})" if part["tag"] == "()" else f"{part['name']}({inner})"
    return shown + "+" * part["repeated"] + "?" * (part["pages"] < pages)


def _texts(part: dict) -> Iterator[dict]:
    """All texts in a part that may belong to an article."""
    if part["tag"] == "#":
        yield part
    for inner in part["parts"]:
        if not inner["furniture"]:
            yield from _texts(inner)


def _mass(part: dict, differing: bool) -> int:
    """Characters outside links, of texts that differ between pages or of all."""
    return sum(text["chars"] - text["linked"] for text in _texts(part) if not differing or text["text"] is None)


def _holds(part: dict, tags: frozenset[str]) -> bool:
    return not part["furniture"] and (part["tag"] in tags or any(_holds(inner, tags) for inner in part["parts"]))


def article_part(wrapper: dict) -> dict:
    """The smallest section with most of the text that differs between pages, and the headline."""
    differing = _mass(wrapper, True) > 0
    part = wrapper
    while part["tag"] not in ("article", "main"):
        inner = [p for p in part["parts"] if p["tag"] in SECTIONS and not p["furniture"] and not p["repeated"]]
        best = max(inner, key=lambda p: _mass(p, differing), default=None)
        if best is None or 2 * _mass(best, differing) <= _mass(part, differing):
            break
        if _holds(part, frozenset(["h1"])) and not _holds(best, frozenset(["h1"])):
            break
        part = best
    return part


def _kept(page: dict, wrapper: dict, article: dict, inside: bool) -> Iterator[int]:
    """Numbers of the page's texts that belong to the article."""
    inside |= wrapper is article
    if wrapper["furniture"] or page["furniture"]:
        return
    if inside and page["tag"] == "#":
        yield from page["runs"]
    if inside and wrapper is not article and page["tag"] in LISTS:
        chars, linked = (sum(text[key] for text in _texts(wrapper)) for key in ("chars", "linked"))
        if linked > LINKED_SHARE * chars:
            return
    for one, other in aligned(page["parts"], wrapper["parts"]):
        if one and not (inside and page["tag"] not in HEADLINES | {"p"} and _is_layout(other, article)):
            yield from _kept(one, other or one, article, inside)


def _is_layout(part: dict | None, article: dict) -> bool:
    """Whether a text is the same on many pages whose articles differ."""
    return bool(part) and part["tag"] == "#" and part["text"] is not None and part["pages"] >= LAYOUT_PAGES and _mass(article, True) > 0


def main_text(html: str, wrapper: dict | None = None, article: dict | None = None) -> str:
    """The article of a page, one line for each block; empty if there is none.

    A page that lacks the article's place in its host's wrapper is read by its own layout.
    """
    runs: list[str] = []
    page = page_part(read_page(html), runs)
    kept = set(_kept(page, wrapper, article or article_part(wrapper), False)) if wrapper else set()
    if not kept:
        kept = set(_kept(page, page, article_part(page), False))
    return "\n".join(text for n, text in enumerate(runs) if n in kept)


def with_hosts(pages: DataFrame) -> DataFrame:
    """Add ``host`` by the address; pages without a readable one share the empty host."""
    host = F.regexp_extract(F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return pages.withColumn("host", F.coalesce(host, F.lit("")))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The ``wrapper`` of each ``host``, as JSON, from all its pages' ``html``."""

    def handed_on(wrappers: dict[str, dict]) -> pa.RecordBatch:
        texts = [json.dumps(wrapper, separators=(",", ":")) for wrapper in wrappers.values()]
        return pa.RecordBatch.from_pydict({"host": list(wrappers), "wrapper": texts}, schema=pa.schema({"host": pa.string(), "wrapper": pa.string()}))

    def align(found: Iterable[tuple[str, dict]]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict] = {}
        for host, wrapper in found:
            if len(held) >= HELD_HOSTS and host not in held:
                yield handed_on(held)
                held = {}
            held[host] = merged(held[host], wrapper) if host in held else wrapper
        yield handed_on(held)

    def without_runs(part: dict) -> dict:
        return {key: value for key, value in part.items() if key != "runs"} | {"parts": [without_runs(p) for p in part["parts"]]}

    def from_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        return align((host, without_runs(page_part(read_page(html), []))) for host, html in rows)

    def from_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("host", "wrapper"))))
        return align((host, json.loads(wrapper)) for host, wrapper in rows)

    schema = "host string, wrapper string"
    found = pages.where("html is not null").select("host", "html").mapInArrow(from_pages, schema)
    spread = found.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(GROUPS)))
    halfway = spread.repartition("host", "part").sortWithinPartitions("host", "part", "wrapper").mapInArrow(from_wrappers, schema)
    return halfway.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(from_wrappers, schema)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article ``text`` of every page, empty if its ``html`` is null or has none."""
    hosted = with_hosts(pages.select("page_id", "url", "html"))
    wrappers = stored(host_wrappers(hosted), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_last: dict[str | None, tuple[dict | None, dict | None]] = {None: (None, None)}
        for batch in batches:
            texts = []
            for html, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                if wrapper not in read_last:
                    if len(read_last) > HELD_HOSTS:
                        read_last = {None: (None, None)}
                    parsed = json.loads(wrapper)
                    read_last[wrapper] = parsed, article_part(parsed)
                texts.append(main_text(html or "", *read_last[wrapper]))
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts})

    kinds = ", ".join(f"{name} {pages.schema[name].dataType.simpleString()}" for name in ("page_id", "url"))
    return hosted.join(wrappers, "host", "left").mapInArrow(run, f"{kinds}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length."""
    return main_texts(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages, without what a site repeats around it.

Each page is split into blocks. Text within ``article`` or ``main`` is the page's own and is kept, also where it quotes
others. All other text of a page forms one stream of words, and the streams of a host are searched for common substrings:
runs of ``WINDOW`` words are counted by their hashes, and those that one in ``SHARE`` of the host's pages have are common. Blocks of common words only and long runs of them are boilerplate and are removed, and so is anything in elements
made for menus, notices, adverts and the like, which even a page that is alone on its host has. All other words belong to
the text, also a phrase that many pages use.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.llm.frames import stored

WINDOW = 6
#: Words are common if one in so many pages of the host has them, and at least this many pages, or all of a smaller host.
SHARE = 10
LEAST_PAGES = 5
#: Common words within a block that has others too are boilerplate from this number on.
LONG_RUN = 20
#: Largest number of repeated ranges that are sent to every task; beyond it, ranges and pages meet in a shuffle.
BROADCAST_RANGES = 500_000

#: A comment, a doctype, an end tag or a start tag with its attributes. One that isn't closed before the next ``<`` is text.
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^<>]*>|</([a-zA-Z][\w:-]*)[^<>]*>|<([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Words in class, id or role that mark what isn't the article.
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|popup|modal|menu|nav|navbar|navigation|breadcrumbs?"
    r"|sidebar|side|widget|masthead|header|footer|comments?|respond|replies|share|social|related|newsletter|subscribe|search|login)(?:$|[\s_-])",
    re.I,
)
_RAW = {"script", "style", "noscript", "template", "iframe", "svg", "math", "object", "textarea", "title"}
_SLOTS = {"head", "nav", "header", "footer", "aside", "form", "dialog", "menu", "select", "button"}
_OWN = {"article", "main"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Block(NamedTuple):
    text: str
    own: bool  # within the article
    slot: bool  # within a menu, a notice or the like


def blocks(page: str | None) -> list[Block]:
    """The text of a page by block, in order, with character references decoded and white space made single."""
    page = page or ""
    found: list[Block] = []
    open_: list[tuple[str, bool, bool]] = [("", False, False)]
    parts: list[str] = []

    def close_block() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            found.append(Block(text, open_[-1][1], open_[-1][2]))
        parts.clear()

    def close_element(name: str, within: set[str]) -> None:
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth][0] == name:
                del open_[depth:]
                return
            if open_[depth][0] in within:
                return

    at = 0
    while tag := _TAG.search(page, at):
        parts.append(page[at : tag.start()])
        at = tag.end()
        end, start, attributes = tag.groups()
        name = (end or start or "").lower()
        if name in _BLOCKS:
            close_block()
        elif name == "br":
            parts.append(" ")
        if end:
            close_element(name, set() if name in _BLOCKS else _BLOCKS)
        elif start and name in _RAW:
            if not attributes.endswith("/"):
                closing = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = closing.end() if closing else len(page)
        elif start and name not in _VOID:
            if name in _BLOCKS:
                close_element("p", _BLOCKS - {"p"})
            if name == "li":
                close_element("li", {"ul", "ol", "menu"})
            _, own, slot = open_[-1]
            named = any(_ASIDE.search(" ".join(filter(None, x))) for x in _NAMES.findall(attributes)) if attributes and name not in ("html", "body") else False
            # the heading of an article often has a header element of its own
            slot = slot or (name in _SLOTS and not (own and name == "header")) or (named and name not in _OWN)
            open_.append((name, own or (name in _OWN and not slot), slot))
    parts.append(page[at:])
    close_block()
    return found


def _frame(page: str | None) -> tuple[list[Block], np.ndarray]:
    """All blocks, and the hashes of the words that neither stand in the article nor in a slot that is left out anyway."""
    found = blocks(page)
    words = [w for b in found if not b.own and not b.slot for w in b.text.split(" ")]
    return found, pd.util.hash_array(np.array(words, object), categorize=False) if words else np.zeros(0, np.uint64)


def _windows(pages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"number": [], "window": [], "at": [], "page": []}
            for number, page in enumerate(batch["html"].to_pylist()):
                found, words = _frame(page)
                n = max(len(words) - WINDOW + 1, 0)
                hashes = np.zeros(n, np.uint64)
                for k in range(WINDOW):
                    hashes = (hashes ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
                    hashes ^= hashes >> np.uint64(29)
                same = zlib.crc32("\n".join(b.text for b in found).encode("utf-8", "replace"))
                out["number"].append(np.full(n, number))
                out["window"].append(hashes.view(np.int64))
                out["at"].append(np.arange(n))
                out["page"].append(np.full(n, same))
            if out["at"]:
                columns = {k: np.concatenate(v) for k, v in out.items()}
                row = pa.array(columns.pop("number"))
                yield pa.record_batch({"id": batch["id"].take(row), "host": batch["host"].take(row), **columns})

    return pages.mapInArrow(run, "id long, host string, window long, at long, page long")


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: ``pages`` (id, url, html) as id, url and text, with one line for each block.

    Null and empty pages have an empty text. Pages without a host are searched together. Exact copies of a page don't
    make its words boilerplate.
    """
    pages = pages.withColumn("host", F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit(""))))
    windows = stored(_windows(pages.select("id", "host", "html")), "page-windows")
    of_host = windows.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("of_host"))
    common = windows.select("host", "window", "page").distinct().groupBy("host", "window").agg(F.count("*").alias("n")).filter("n > 1")
    common = common.join(of_host, "host").filter((F.col("n") * SHARE >= F.col("of_host")) & (F.col("n") >= F.least("of_host", F.lit(LEAST_PAGES))))
    repeated = windows.join(common.select("host", "window"), ["host", "window"])
    # neighbouring windows become one range
    step = F.col("at") - F.row_number().over(Window.partitionBy("id").orderBy("at"))
    ranges = repeated.select("id", "at", step.alias("run")).groupBy("id", "run").agg(F.min("at").alias("start"), (F.max("at") + WINDOW).alias("end"))
    ranges = stored(ranges, "repeated-ranges")
    few = ranges.limit(BROADCAST_RANGES + 1).count() <= BROADCAST_RANGES
    ranges = ranges.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    ranges = F.broadcast(ranges) if few else ranges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_without(page, ranges or []) for page, ranges in zip(batch["html"].to_pylist(), batch["ranges"].to_pylist())]
            yield pa.record_batch({"id": batch["id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    joined = pages.join(ranges, "id", "left").select("id", "url", "html", "ranges")
    return joined.mapInArrow(run, "id long, url string, text string")


def _without(page: str | None, ranges: list[dict]) -> str:
    found = blocks(page)
    covered = np.zeros(sum(b.text.count(" ") + 1 for b in found if not b.own and not b.slot), bool)
    for r in ranges:
        covered[r["start"] : r["end"]] = True
    kept, at = [], 0
    for block in found:
        if block.slot:
            continue
        if block.own:
            kept.append(block.text)
            continue
        words = block.text.split(" ")
        gone = covered[at : at + len(words)]
        at += len(words)
        if gone.all():
            continue
        edges = np.flatnonzero(np.diff(np.r_[0, gone, 0]))
        for start, end in zip(edges[::2], edges[1::2]):
            gone[start:end] = end - start >= LONG_RUN
        edges = np.flatnonzero(np.diff(np.r_[1, gone, 1]))
        kept += [" ".join(words[a:b]) for a, b in zip(edges[::2], edges[1::2])]
    return "\n".join(kept)

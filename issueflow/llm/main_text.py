"""The main text of web pages, by wrappers inferred for each host.

A page becomes a stream of text blocks, each labelled with the elements around it.
All pages of a host are aligned into one wrapper, a regular expression without
alternatives: a block that some pages lack turns optional, blocks or runs of
blocks that follow themselves turn into a repeated group, and a text that differs
between pages turns into a slot.  Text that a wrapper holds unchanged on most pages is
part of the site and never of an article.  A page's own ``article`` or ``main`` element
tells where its article is; for other pages, the wrapper tells which container it is.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.tables import stored
from issueflow.session import ship_package

SALTS = 64

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article, and classes, ids and roles that say the same.
OTHER_ELEMENTS = frozenset("aside button footer form head menu nav select".split())
OTHER_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                        "disqus footer menu nav navbar navigation newsletter notice popup promo related sidebar sponsored subscribe "
                        "toolbar widget ad-banner ad-container ad-slot comment-body comment-content comment-form comment-list comments-area "
                        "comments-section cookie-banner cookie-consent cookie-notice entry-footer main-menu main-nav main-navigation nav-bar "
                        "nav-menu newsletter-signup page-footer post-footer post-navigation related-articles related-posts side-bar "
                        "site-footer site-header site-nav site-navigation top-bar top-nav widget-area".split())
OTHER_PARTS = frozenset("ad ads advert advertisement banner comments cookie newsletter promo related share sidebar social sponsored subscribe".split())
# Such names describe the article itself: no-sidebar, has-banner.
WITHOUT = ("no-", "has-", "with-", "without-")
ARTICLE = frozenset(["article", "main"])
_RAW = "script|style|noscript|template|textarea|svg|iframe|object|canvas|math"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b.*?(?:</(?P=raw)\s*>|\Z)|"
                    r"<(?P<end>/?)(?P<tag>[a-z][\w:-]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|"
                    r"</?(?P<torn>[a-z][\w:-]*+)[^>]*+>|<[!?/][^>]*+>|[^<]++|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def blocks(page: str) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with its label: the path of elements that are not inline."""
    found, path, text = [], [], []

    def close() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            found.append(("/".join(path), words))
        text.clear()

    for token in _TOKEN.finditer(page):
        tag = (token["tag"] or token["torn"] or "").lower()
        if not tag:
            if token[0][0] != "<" or len(token[0]) == 1:
                text.append(token[0])
        elif tag == "br":
            text.append(" ")
        elif tag not in INLINE:
            close()
            if token["end"] or token[0][1] == "/":
                at = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(".")[0] == tag), None)
                if at is not None:
                    del path[at:]
            elif tag not in VOID:
                if path and path[-1].split(".")[0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th") and (
                        path[-1].split(".")[0] == tag or path[-1][0] in "ph"):
                    path.pop()  # its end tag was left out
                path.append(".".join([tag, *(() if tag in ("html", "body") else _names(token["more"] or ""))]))
    close()
    return found


def _names(attributes: str) -> list[str]:
    """The whole names in class, id and role, without the numbers that tell single pages or comments apart."""
    found = {re.sub(r"[^a-z]+", "-", name).strip("-") for m in _NAMES.finditer(attributes) for name in "".join(filter(None, m.groups())).lower().split()}
    return sorted(found - {""})


def _periods(labels: Iterable[str]) -> list[int]:
    """The lengths that a repeated group can have, shortest first: how far labels lie from their next occurrence."""
    latest: dict[str, int] = {}
    found = set()
    for at, label in enumerate(labels):
        found.add(at - latest.get(label, at))
        latest[label] = at
    # Groups within a group shorten it once they are folded.
    return [*range(1, min(7, max(found, default=0) + 1)), *sorted(n for n in found if n > 6)]


def wrapper_of(page: list[tuple[str, str]]) -> list[dict]:
    """The wrapper of one page: its blocks with runs that repeat folded into groups.

    Pages with an article element of their own count as ``own``, others as ``pages``; ``chars`` counts only the latter.
    """
    needed = not _in_article(page)
    parts = [{"labels": [label], "optional": False, "repeated": False, "texts": {label: text}, "chars": {label: len(text) * needed},
              "pages": int(needed), "own": int(not needed)}
             for label, text in page]
    for width in _periods(label for label, _ in page):
        folded: list[dict] = []
        for part in parts:
            folded.append(part)
            if len(folded) < 2 * width or folded[-width - 1]["labels"] != part["labels"]:
                continue
            last, before = folded[-width:], folded[-2 * width:-width]
            if len(before) == width and [p["labels"] for p in last] == [p["labels"] for p in before]:
                del folded[-width:]
                folded[-width:] = [_joined(a, b) | {"repeated": True} for a, b in zip(before, last, strict=True)]
        parts = folded
    return parts


def _joined(a: dict, b: dict) -> dict:
    """One part for two of the same pages that match: texts that differ become slots (null)."""
    return {"labels": a["labels"], "optional": a["optional"] or b["optional"], "repeated": a["repeated"] or b["repeated"],
            "texts": {k: v if b["texts"][k] == v else None for k, v in a["texts"].items()},
            "chars": {k: v + b["chars"][k] for k, v in a["chars"].items()}, "pages": max(a["pages"], b["pages"]),
            "own": max(a["own"], b["own"])}


def _matched(a: list[dict], b: list[dict]) -> list[dict]:
    """The joined parts of two wrappers of different pages."""
    return [_joined(x, y) | {n: x[n] + y[n] for n in ("pages", "own")} for x, y in zip(a, b, strict=True)]


def aligned(a: list[dict], b: list[dict]) -> list[dict]:
    """One wrapper that matches all that either matches; parts that only one has become optional."""
    keys = [[tuple(p["labels"]) for p in w] for w in (a, b)]
    if keys[0] == keys[1]:
        return _matched(a, b)
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        if kind == "equal":
            out += _matched(a[i:j], b[k:m])
        else:
            out += [p | {"optional": True} for p in a[i:j] + b[k:m]]
    return _folded_again(out)


def _folded_again(parts: list[dict]) -> list[dict]:
    """Optional parts that ended up beside their like are one repeated part."""
    out: list[dict] = []
    for part in parts:
        if out and out[-1]["labels"] == part["labels"]:
            out[-1] = _joined(out[-1], part) | {"repeated": True}
        else:
            out.append(part)
    return out


@lru_cache(maxsize=1 << 16)
def _is_other(label: str, around: bool = True) -> bool:
    """Whether an element or name says that a block is no article; ``around``: also names around the article element."""
    elements = [element.split(".") for element in label.split("/")]
    article = next((i for i, element in enumerate(elements) if ARTICLE & {*element}), len(elements))
    for i, (tag, *names) in enumerate(elements):
        if tag in OTHER_ELEMENTS or tag == "header" and i < article:
            return True
        if (around or i >= article) and (OTHER_NAMES & {*names} or "header" in names and i < article):
            return True
        # Within an article, parts of names tell too: share-buttons, advert-wide.
        if i > article and any(OTHER_PARTS & {*name.split("-")} and not name.startswith(WITHOUT) for name in names):
            return True
    return False


def _has_article(label: str) -> bool:
    return any(name in ARTICLE for element in label.split("/") for name in element.split("."))


def _in_article(page: list[tuple[str, str]]) -> list[str]:
    """The labels inside ``article`` elements or those in ``main`` but no article, whichever hold more text; none without either.

    Names around such an element only decide between several: comments can be articles too.
    """
    sizes: dict[str, int] = {}
    for label, text in page:
        sizes[label] = sizes.get(label, 0) + len(text)
    elements = {label: {name for element in label.split("/") for name in element.split(".")} & ARTICLE for label in sizes}
    for around in (True, False):
        own = [label for label in sizes if elements[label] and not _is_other(label, around)]
        articles = [label for label in own if "article" in elements[label]]
        rest = [label for label in own if "article" not in elements[label]]
        if own:
            return max(articles, rest, key=lambda labels: sum(sizes[label] for label in labels))
    return []


def _fixed(parts: list[tuple[str, dict]], kind: str, pages: int) -> set[tuple[str, str]]:
    """The texts, with their labels, that stand unchanged on two pages or more and on most of the host's ``pages`` of a kind.

    If that is all they have, it is what the host has to say, and nothing counts as fixed.
    """
    fixed = [(label, part["texts"][label]) for label, part in parts
             if part["texts"][label] is not None and part[kind] >= 2 and 2 * part[kind] > pages]
    return set(fixed) if len(fixed) < len(parts) else set()


def layout_of(wrapper: list[dict], pages: int, own: int = 0) -> dict:
    """What the host's pages have in common, given how many have no article element (``pages``) and how many do (``own``).

    ``holders`` are the containers of the former with the characters they hold, ``fixed`` the texts that belong to their
    site; ``own`` are such texts inside the article elements of the latter.
    """
    parts = [(label, part) for part in wrapper for label in part["labels"] if part["chars"][label] and not _is_other(label)]
    texts = _fixed(parts, "pages", pages)
    inside = [(label, part) for part in wrapper for label in part["labels"] if part["own"] and _has_article(label) and not _is_other(label, False)]
    holders: dict[str, int] = {}
    for label, part in parts:
        if (label, part["texts"][label]) not in texts:
            holder = label.rpartition("/")[0]
            holders[holder] = holders.get(holder, 0) + part["chars"][label]
    return {"holders": holders, "fixed": sorted(texts), "own": sorted(_fixed(inside, "own", own))}


def article_of(page: list[tuple[str, str]], layout: dict) -> list[str]:
    """The blocks of a page that make up its article: its own element, or else the host's largest container that it has.

    Both without the texts that the wrapper knows as the site's own, unless nothing else is left.
    """
    own = set(_in_article(page))
    if own:
        site = {(label, text) for label, text in layout["own"]}
        article = [(label, text) for label, text in page if label in own]
        return [text for _, text in [block for block in article if block not in site] or article]
    fixed, holders = {(label, text) for label, text in layout["fixed"]}, layout["holders"]
    left = [(label, text) for label, text in page if not _is_other(label) and (label, text) not in fixed]
    paths = [label.split("/") for label in {label: None for label, _ in left}]
    present = {"/".join(path[:n]) for path in paths for n in range(len(path) + 1)} & holders.keys()
    main = max(present, key=lambda k: (holders[k], k), default="")
    return [text for label, text in left if label == main or not main or label.startswith(f"{main}/")]


def host_of(url: Column) -> Column:
    """The host of a url in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per ``host`` of ``pages`` (``host``, ``html``), as JSON, and the numbers of pages it counts: ``pages`` without and ``own`` with an article element.

    Each task aligns its own pages first, so a host with very many pages sends one
    small wrapper per task, and those are aligned in two steps.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[list[dict], int, int]] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = wrapper_of(blocks(page or ""))
                known, *counts = found.get(host, ([], 0, 0))
                counts = [n + max((part[kind] for part in own), default=0) for n, kind in zip(counts, ("pages", "own"), strict=True)]
                found[host] = (aligned(known, own) if host in found else own, *counts)
        yield _as_rows(found)

    def merged(group: pa.Table) -> pa.Table:
        host, out = group.column("host")[0].as_py(), None
        for text in sorted(group.column("wrapper").to_pylist()):
            out = json.loads(text) if out is None else aligned(out, json.loads(text))
        return pa.Table.from_batches([_as_rows({host: (out, *(sum(group.column(n).to_pylist()) for n in ("pages", "own")))})])

    kind = "host string, wrapper string, pages long, own long"
    parts = stored(pages.select("host", "html").mapInArrow(partial, kind), "wrappers")
    salted = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS)).alias("salt")).applyInArrow(merged, kind)
    return salted.groupBy("host").applyInArrow(merged, kind)


def _as_rows(found: dict[str, tuple[list[dict], int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w, _, _ in found.values()], pa.string()),
         *(pa.array([row[i] for row in found.values()], pa.int64()) for i in (1, 2))], names=["host", "wrapper", "pages", "own"])


def main_texts(pages: DataFrame) -> DataFrame:
    r"""The article of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Blocks are joined by an empty line.  A null or empty page has an empty text;
    a page without a host has a wrapper of its own.
    """
    ship_package(pages.sparkSession)
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrapped = zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True)
            layouts = [json.dumps(layout_of(json.loads(w), pages, own)) for w, pages, own in wrapped]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(layouts, pa.string())], names=["host", "layout"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html_text, layout in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                page = blocks(html_text or "")
                texts.append("\n\n".join(article_of(page, json.loads(layout) if layout else layout_of(wrapper_of(page), 1, 1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    layouts = stored(wrappers(rows.where("host <> ''")).mapInArrow(choose, "host string, layout string"), "layouts")
    return rows.join(layouts, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "layout").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")

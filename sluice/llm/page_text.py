"""Main text of web pages, by deducing the template that the pages of a host share.

Elements that occur equally often on every page of a host form an equivalence class; they come from
the template, not from the content. The valid classes nest into the template's tree, and the
deepest element that still holds most of the text which varies is the slot of the main content.
Inside it, menus, adverts, forms, comments and the like are known by their tags, classes and ids.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.textbytes import mix, slices

#: Pages that an equivalence class must cover, at least, and the share of the host's pages and text.
MIN_PAGES, MIN_PAGE_SHARE, MIN_TEXT_SHARE = 3, 0.5, 0.6

_ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"
# Browsers read these up to their closing tag or the page's end, whatever is inside; the others below need a closing tag.
_RAW = "script|style|noscript|textarea|title|iframe"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<svg(?=[\s/>]){_ATTRIBUTES}(?<=/)>|<(?P<skip>template|svg|select|button)(?=[\s/>]){_ATTRIBUTES}>.*?</(?P=skip)\s*>"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>|<[/!?a-zA-Z][^>]*>", re.S | re.I)
_NAMING = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html body main article section div aside nav header footer form table head figure center".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ASIDES = frozenset("nav header footer aside form head dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "alert popup modal overlay newsletter subscribe subscription signup login sidebar sidebars menu nav navbar navigation breadcrumb breadcrumbs "
    "footer masthead comment comments reply replies respond responses disqus related recommended share sharing social widget widgets "
    "toolbar pagination pager search complementary contentinfo dialog".split())
#: Words that may stand beside those in a name without changing what it says: "related-posts" is an aside, "related-work" is content.
NEUTRAL_WORDS = frozenset(
    "area article articles bar block bottom box button buttons column container content fixed form global group icons inner item items left link links "
    "list main message outer page panel post posts primary right row secondary section site slot story stories text top unit wrap wrapper".split())
#: Elements that hold the content or all of the page; their classes describe the page's layout.
FRAMES = frozenset("html body main article".split())
HEADERS = frozenset(("header", "site-header", "page-header", "top-header"))


def _names_aside(name: str) -> bool:
    words = {w for w in re.split(r"[^a-z]+", name) if w}
    return not ASIDE_WORDS.isdisjoint(words) and words <= ASIDE_WORDS | NEUTRAL_WORDS or name in HEADERS


def _name(tag: str, attributes: str) -> tuple[str, bool]:
    """The element's name with its first class, and whether it holds anything but content."""
    label, aside = tag, tag in ASIDES
    for key, *values in _NAMING.findall(attributes) if "=" in attributes else ():
        names = "".join(values).lower().split()
        if key.lower() == "class" and names:
            label = f"{tag}.{names[0]}"
        aside = aside or tag not in FRAMES and any(map(_names_aside, names))
    return label, aside


def read_page(page: str) -> Iterator[tuple[str, bool, bool, str]]:
    """The page as (path, aside, new block, text): each text with the path of elements around it.

    An element's opening gives an empty text of its own. Scripts, styles, comments and other
    elements without readable text are left out.
    """
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    at, fresh = 0, True
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            yield stack[-1][1], stack[-1][2], fresh, html.unescape(page[at : token.start()])
            fresh = False
        at = token.end()
        closing, tag, attributes = token["close"], (token["tag"] or "").lower(), token["attributes"] or ""
        if not tag:
            continue
        if tag not in INLINE:
            fresh = True
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag in VOID or attributes.endswith("/") and tag not in CONTAINERS:
            continue
        if stack[-1][0] in ("p", "li", "dt", "dd", "tr", "td", "th") and tag not in INLINE:
            if stack[-1][0] == tag or stack[-1][0] == "p":
                stack.pop()
        label, aside = _name(tag, attributes)
        if tag in CONTAINERS or aside:
            stack.append((tag, f"{stack[-1][1]}/{label}", stack[-1][2] or aside))
            yield stack[-1][1], stack[-1][2], True, ""
    if at < len(page):
        yield stack[-1][1], stack[-1][2], fresh, html.unescape(page[at:])


def main_text(page: str, slot: str | None) -> str:
    """The text in the page's content ``slot``, or in its article, main or body element if it has no such slot."""
    parts = [p for p in read_page(page) if not p[1]]
    inside = (lambda path: path == slot or path.startswith(f"{slot}/")) if slot else None
    if not slot or not any(inside(path) for path, *_ in parts):
        for tag in ("article", "main", ""):
            inside = re.compile(rf"/{tag}(?:[./]|$)" if tag else "").search
            if any(inside(path) for path, *_ in parts):
                break
    found: list[str] = []
    for path, _, fresh, text in parts:
        if inside(path):
            if fresh or not found:
                found.append(text)
            else:
                found[-1] += text
        elif text.strip():
            found.append("")
    return " ".join(word for block in found for word in block.split())


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        seen: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0])
        hosts, ids = batch.column("host").to_pylist(), mix(batch.column("page_id").fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64))
        for host, key, page in zip(hosts, ids.tolist(), batch.column("html").to_pylist(), strict=True):
            counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for path, aside, _, text in read_page(page or ""):
                if aside:
                    continue
                counts[path][0] += not text
                length = len(text.strip())
                while length and path:
                    counts[path][1] += length
                    path = path.rpartition("/")[0]
            for path, (count, length) in counts.items():
                entry = seen[host, path]
                entry[0] += 1
                entry[1] += length
                entry[2] ^= hash((key, count))
        rows = [(h, p, *v) for (h, p), v in seen.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=["host", "path", "pages", "chars", "vector"])


def content_slots(pages: DataFrame) -> DataFrame:
    """The element of each host's template that holds the content: (host, slot).

    ``pages`` has ``host``, ``page_id`` and ``html``. What is grouped are the elements of a host
    with a fingerprint of their counts per page, summed up before they are exchanged, so neither a
    large host nor a long page gathers anywhere.
    """
    elements = stored(pages.mapInArrow(_occurrences, "host string, path string, pages long, chars long, vector long").groupBy("host", "path").agg(
        F.sum("pages").alias("pages"), F.sum("chars").alias("chars"), F.bit_xor("vector").alias("vector")).filter("path != ''"))
    whole = elements.groupBy("host").agg(F.max("pages").alias("all_pages"), F.max("chars").alias("all_chars"))
    classes = elements.groupBy("host", "vector").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    inner = elements.join(classes, ["host", "vector"]).join(whole, "host").filter(
        (F.col("pages") >= F.greatest(F.lit(MIN_PAGES), F.col("all_pages") * MIN_PAGE_SHARE)) & (F.col("chars") >= F.col("all_chars") * MIN_TEXT_SHARE))
    deepest = inner.groupBy("host").agg(F.max_by("path", F.struct(F.size(F.split("path", "/")), "chars", "path")).alias("slot"))
    # Title and lead often stand beside the element with the long text, so the whole article around it counts.
    around = [F.nullif(F.regexp_extract("slot", rf"^(?:/[^/]*)*?/{tag}(?:[.][^/]*)?(?=/|$)", 0), F.lit("")) for tag in ("article", "main")]
    return deepest.select("host", F.coalesce(*around, "slot").alias("slot"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(page or "", slot) for page, slot in zip(batch.column("html").to_pylist(), batch.column("slot").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored and repeated rows are
    extracted each. Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by one space in page order. A null or empty page, or one without content,
    has an empty text. Hosts with few pages, and pages without a readable url, have no template of
    their own; there the page's article, main or body element holds the content.
    """
    host = F.regexp_extract(F.lower(F.coalesce(F.col("url").cast("string"), F.lit(""))), "^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    slots = stored(content_slots(pages.filter("host != ''")))
    return pages.join(slots, "host", "left").select("page_id", "url", "html", "slot").mapInArrow(_extract, "page_id long, url string, text string")

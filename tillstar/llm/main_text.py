"""Extracting the main text of web pages with a style tree for each site.

Pages of one host share templates.  Their DOMs are merged: equal tag paths become
one style node, with the texts that stand there and the markup that they are given.
A text's importance is the information that finding it gives about a page: none if all
pages of the site have it, a bit or more, which is full importance, if half or fewer do.
How much the node's markup varies counts too.  Blocks of low importance are removed.

What the markup declares is weighed in.  Branches that call themselves menus, footers,
adverts, forms and the like go whatever they say.  Inside an ``article`` or ``main``
element, or one named so, it takes a larger site to doubt a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..session import materialize, scratch_folder
from .url_filter import host_of

#: Blocks below this importance (0 to 1) are removed.
MIN_IMPORTANCE = 0.25
#: Pages that speak for a text before its site is judged, elsewhere and inside a declared article.
DOUBT, DOUBT_IN_MAIN = 2, 16
#: Share of the markup's entropy in a node's importance; the content's has the rest.
STYLE_SHARE = 0.2

BLOCKS = "page_id long, url string, blocks array<struct<node: long, main: boolean, style: long, text: string>>"

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Elements whose content is no markup.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "canvas", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that are never part of an article.
ASIDE = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "audio", "video"}
#: Elements inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that declare something beside the article.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments disqus consent cookie cookies"
    " copyright dialog disclaimer footer form header masthead menu modal nav navbar navigation newsletter notice notices notification"
    " pagination pager popup promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored"
    " subscribe subscription tags toolbar toc widget complementary contentinfo alert".split()
)
#: Words in a class, id or role that declare the article itself.
MAIN_NAMES = {"article", "content", "entry", "main", "post", "story"}
#: Start tags that close an open paragraph or item of the same kind.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _declares_aside(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_main:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    names = _names(attributes) - ({"header"} if in_main else set())
    return bool(ASIDE_NAMES & names) or bool(_HIDDEN.search(attributes))


def _names(attributes: str) -> set[str]:
    return set(re.split(r"[^a-z]+", " ".join("".join(m) for m in _NAMES.findall(attributes)).lower())) if attributes else set()


def page_blocks(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Text blocks in page order, without branches that declare themselves no content.

    Yields tag path, whether an ``article`` or ``main`` holds it, inner markup, text.
    """
    stack: list[tuple[str, bool, bool]] = [("", False, False)]  # path, aside, main
    tags: list[str] = [""]
    text: list[str] = []
    style: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[str, bool, str, str]]:
        words = " ".join(unescape("".join(text)).split())
        if words:
            depth = max(i for i, t in enumerate(tags) if t not in INLINE)
            yield stack[depth][0], stack[-1][2], " ".join(style), words
        text.clear()
        style.clear()

    while True:
        token = _TOKEN.search(html, at)
        if not stack[-1][1]:
            text.append(html[at : token.start() if token else len(html)])
        if not token:
            break
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if not tag:
            continue
        if tag in INLINE:
            style.append(tag)
            if tag == "br":
                text.append(" ")
        elif not stack[-1][1]:
            yield from flush()
        if closing:
            if tag in tags:
                while tags.pop() != tag:
                    stack.pop()
                stack.pop()
            continue
        if tag in VOID or attributes.endswith("/") and tag in RAW:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in INLINE:
            over = _CLOSES.get(tag, set())
            # An open paragraph, with whatever inline elements were left open in it, ends at the next block.
            i = len(tags) - 1
            while i and tags[i] in INLINE:
                i -= 1
            if tags[i] in over or tags[i] == "p":
                del tags[i:], stack[i:]
        path, aside, main = stack[-1]
        main = main or tag in ("article", "main") or tag not in INLINE and bool(MAIN_NAMES & _names(attributes))
        tags.append(tag)
        stack.append((f"{path}/{tag}", aside or _declares_aside(tag, attributes, main), main))
    yield from flush()


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for html in batch.column("html").to_pylist():
            rows.append([{"node": _digest(p), "main": m, "style": _digest(s), "text": t} for p, m, s, t in page_blocks(html or "")])
        kind = pa.list_(pa.struct([("node", pa.int64()), ("main", pa.bool_()), ("style", pa.int64()), ("text", pa.string())]))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(rows, kind)], ["page_id", "url", "blocks"])


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _key(block: F.Column) -> F.Column:
    """A text at its place in the style tree."""
    return F.xxhash64(block["node"], block["main"], block["text"])


def decoration(parsed: DataFrame) -> DataFrame:
    """``site, repeated``: the keys of the blocks that tell nothing about the pages of a host.

    Pages with the same blocks throughout count as one, so copies of an article don't
    make it decoration.  Only digests are shuffled, and of each key only its number of
    pages reaches the host.
    """
    host = host_of(F.col("url")).alias("site")
    page = F.xxhash64(F.transform("blocks", lambda b: b["text"])).alias("page")
    seen = parsed.where(F.size("blocks") > 0).select(host, page, F.explode("blocks").alias("b"))
    seen = seen.select("site", "page", "b.node", "b.main", "b.style", _key(F.col("b")).alias("key")).distinct()
    sizes = seen.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    styles = seen.groupBy("site", "node", "style").agg(F.count("*").alias("c")).groupBy("site", "node").agg(
        (1 - F.try_divide(F.sum(F.col("c") * F.log("c")), F.sum("c") * F.log(F.sum("c")))).alias("style"))
    texts = seen.select("site", "page", "node", "main", "key").distinct().groupBy("site", "node", "main", "key").agg(F.count("*").alias("held"))
    judged = texts.where("held > 1").join(sizes, "site").join(styles, ["site", "node"])
    content = F.least(F.log2(F.col("pages") / F.col("held")), F.lit(1.0))
    evidence = F.col("pages") / (F.col("pages") + F.when(F.col("main"), DOUBT_IN_MAIN).otherwise(DOUBT))
    importance = 1 - evidence * (1 - (1 - STYLE_SHARE) * content - STYLE_SHARE * F.col("style"))
    return judged.where(importance < MIN_IMPORTANCE).groupBy("site").agg(F.collect_list("key").alias("repeated"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``.

    ``text`` holds the article's blocks in page order, joined by line breaks, with
    character references decoded and white space inside a block made one space.
    It is empty for a null or empty page and for one without an article's text.
    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Pages without a host are judged together.
    """
    spark = pages.sparkSession
    parsed = pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(_parsed, BLOCKS)
    parsed = materialize(parsed, scratch_folder(spark, "page-blocks"))
    # Few keys a site: each stands on most of its pages.  Stored, so that their real size decides the join.
    known = materialize(decoration(parsed), scratch_folder(spark, "repeated-blocks"))
    joined = lookup_join(parsed, known, host_of(F.col("url")) == F.col("site"), "left")
    repeated = F.coalesce("repeated", F.array().cast("array<long>"))
    kept = F.filter("blocks", lambda b: ~F.array_contains(repeated, _key(b)))
    return joined.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))

"""Main text of web pages, by what a site's pages have in common.

The pages of a host are merged into a style tree: a node is a chain of elements
with their classes, and keeps on how many pages each content occurred.  Menus,
notices and adverts repeat over pages, so they carry little information;
articles differ.  The information of a content is its surprisal, whose mean over the
pages is the node's entropy: a notice that sometimes gives way to real text is told from it.

A branch is as important as its most important descendant.  So each container is
judged by the text it holds itself, and a frame that is the same on all pages
takes nothing with it.

What an element says of itself shifts this: a ``nav`` or a ``class="sidebar"`` needs to
hold most of a page's text to be judged like others, and the text that an ``article``
holds itself always stays.  Readers' comments and adverts that are named so go however much they hold.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 3  # two pages with the same text may be copies of each other
MUCH_TEXT = 500  # characters; a branch with these and half of its page's text is no mere menu or notice

HOST_PARTS = 32  # tasks that may share the pages of one host

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b.*?(?:</\1\s*>|\Z)"
    # A ">" within a quoted value doesn't end a tag.
    r"""|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)""", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that hold others and so are nodes of the style tree.
CONTAINERS = {"html", "head", "body", "div", "section", "article", "main", "aside", "nav", "header", "footer", "form",
              "ul", "ol", "dl", "table", "figure", "details", "dialog", "menu", "fieldset"}
# Other elements that begin and end a block of text.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "caption",
          "blockquote", "pre", "address", "figcaption", "summary", "hr", "br", "option", "legend", "center"}
VOID = {"hr", "br", "img", "input", "meta", "link"}
NEVER_CONTENT = {"head", "nav", "footer", "aside", "form", "dialog", "menu"}
CONTENT = {"article", "main"}
NOT_CONTENT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "menu", "nav",
    "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar", "footer", "header", "masthead", "comment",
    "comments", "cookie", "cookies", "consent", "notice", "newsletter", "subscribe", "signup", "login", "share",
    "sharing", "social", "related", "popup", "modal", "pagination", "pager", "toolbar", "widget", "search",
    "disqus", "replies", "complementary", "contentinfo"}
# Of those, names that leave no doubt.
ADVERT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo"}
COMMENT_NAMES = {"comment", "comments", "replies", "disqus"}
MAYBE_ADVERT = re.compile("ad|sponsor|promo", re.I)
CONTENT_NAMES = {"content", "main", "article", "post", "story", "entry"}
# Names that tell what is beside an element, such as ``has-sidebar``.
BESIDE = re.compile(r"\b(?:has|with|without|no)[-_]+[a-z]+")


class Branch:
    """A container element of one page."""

    def __init__(self, tag: str, names: str, parent: Branch | None) -> None:
        words = set(re.split(r"[^a-z]+", BESIDE.sub("", names.lower()))) if names else set()
        self.tag, self.parent = tag, parent
        self.path = xxh3_64_intdigest(f"{parent.path if parent else 0}/{tag}.{names}") >> 1
        self.inside_content = bool(parent) and (parent.inside_content or parent.tag in CONTENT)
        named = (tag in NEVER_CONTENT or bool(words & NOT_CONTENT_NAMES and not words & CONTENT_NAMES)
                 or (tag == "header" and not self.inside_content))
        self.doubtful = named and tag not in ("html", "body")
        self.never = self.doubtful and bool(words & (ADVERT_NAMES | COMMENT_NAMES)) and not words & CONTENT_NAMES
        self.cut = False
        self.size = 0  # characters of text in the whole branch
        self.texts: list[str] = []

    def content(self) -> int:
        """A number for the node and the text that it holds itself."""
        return xxh3_64_intdigest("\n".join(self.texts), self.path) >> 1


def _names(attributes: str) -> str:
    return " ".join(next(filter(None, n), "") for n in NAMES.findall(attributes)) if attributes else ""


def blocks(page: str) -> tuple[list[tuple[Branch, str]], list[Branch]]:
    """Blocks of text in page order, each with its branch, and all branches, parents first."""
    root = Branch("", "", None)
    stack, found, branches, parts = [root], [], [root], []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((stack[-1], text))
            stack[-1].texts.append(text)
        parts.clear()

    at = 0
    # The paragraph or phrase that is an advert, how many of its kind are open and how many blocks within.
    advert, depth, inner = "", 0, 0
    for match in MARKUP.finditer(page):
        if not advert:
            parts.append(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if advert:
            if tag == advert and (match[2] or tag not in BLOCKS):
                depth += -1 if match[2] else 1
            elif tag in BLOCKS and tag not in VOID:
                inner += -1 if match[2] else 1
            if tag in CONTAINERS or inner < 0 or inner and advert in BLOCKS:
                depth = 0  # it wasn't closed
            if depth:
                continue
            advert = ""
            if match[2] and tag not in CONTAINERS and tag not in BLOCKS:
                continue
        if (match[4] and not match[2] and tag not in CONTAINERS and tag not in VOID and MAYBE_ADVERT.search(match[4])
                and ADVERT_NAMES.intersection(re.split(r"[^a-z]+", _names(match[4]).lower()))):
            advert, depth, inner = tag, 1, 0
        if tag in CONTAINERS:
            end_block()
            if not match[2]:
                stack.append(Branch(tag, re.sub(r"\d+", "0", _names(match[4])), stack[-1]))
                branches.append(stack[-1])
            elif any(b.tag == tag for b in stack):
                while stack.pop().tag != tag:
                    pass
        elif tag in BLOCKS:
            end_block()
    if not advert:
        parts.append(page[at:])
    end_block()
    for b in reversed(branches):
        b.size += sum(map(len, b.texts))
        if b.parent:
            b.parent.size += b.size
    for b in branches[1:]:
        b.cut = b.parent.cut or b.never or b.doubtful and (b.size < MUCH_TEXT or 2 * b.size < root.size)
    return found, branches


def _host(url: str | None) -> str:
    return re.split(r"[/?#]", (url or "").partition("://")[2], maxsplit=1)[0].lower()


def page_nodes(pages: DataFrame) -> DataFrame:
    """Each page's part of its host's style tree: (``host``, ``path``, ``content``, ``page``).

    Every container with text of its own has a row for it, and each path one with a null
    content.  ``page`` is the same for pages with the same text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths, contents, ids = [], [], [], []
            for url, page in zip(batch["url"].to_pylist(), batch["html"]):
                found = {(b.path, b.content()) for b in blocks(page.as_py())[1] if b.texts}
                whole = xxh3_64_intdigest(repr(sorted(found))) >> 1
                rows = [*found, *((path, None) for path in {path for path, _ in found})]
                hosts += [_host(url)] * len(rows)
                paths += [path for path, _ in rows]
                contents += [content for _, content in rows]
                ids += [whole] * len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in (paths, contents, ids))],
                ["host", "path", "content", "page"])

    return pages.where("html is not null").select("url", "html").mapInArrow(
        run, "host string, path long, content long, page long")


def repeated_contents(nodes: DataFrame) -> DataFrame:
    """(``host``, ``content``, ``importance``) of what several pages have in the same place.

    The importance is the content's surprisal, to the base of the number of pages
    with its node: 0 if all have it, near 1 if few do.  Copies of a page count once.
    """
    counts = (nodes.distinct().groupBy("host", "path", "content").count()
              .where(F.col("content").isNull() | (F.col("count") >= LEAST_PAGES)))
    pages = F.max(F.when(F.col("content").isNull(), F.col("count"))).over(Window.partitionBy("host", "path"))
    return counts.withColumn("pages", pages).where("content is not null").select(
        "host", "content", (1 - F.try_divide(F.log("count"), F.log("pages"))).alias("importance"))


def extract(pages: DataFrame, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, its blocks on lines of their own.

    Null and empty pages have an empty text.  Pages without a url share one style tree.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    common = (repeated_contents(page_nodes(pages)).where(F.col("importance") < least)
              .groupBy("host").agg(F.collect_set("content").alias("common"))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, common in zip(batch["html"], batch["common"]):
                low = set(common.as_py() or ())
                found, branches = blocks(page.as_py() or "")
                for b in branches:
                    b.cut = b.cut or bool(low and b.texts) and b.tag not in CONTENT and b.content() in low
                texts.append("\n".join(text for b, text in found if not b.cut))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS))
    return (pages.select("page_id", "url", "html", host.alias("host"), part.alias("part"))
            .join(common, ["host", "part"], "left")
            .select("page_id", "url", "html", "common").mapInArrow(run, f"page_id {kind}, url string, text string"))


def extraction_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract(spark.read.parquet(f"{root}/pages.parquet")).withColumn(
        "n_chars", F.char_length("text").cast("long"))

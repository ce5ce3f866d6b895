"""Main text of web pages, without what a site repeats on every page."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlace.llm.stored import stored

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_NAME = re.compile(r"[a-z]+")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp".split())
#: Elements that never belong to an article.
DROPPED = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe input menu nav noscript object script select style svg "
    "template textarea title video".split()
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt figcaption figure footer h1 h2 h3 h4 h5 h6 header hr html li main nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that hold the text itself; a site's repeated container is dropped, a repeated sentence is not.
TEXT_BLOCKS = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: An open element that ends where another of the set begins.
CLOSED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option", "optgroup"},
}
#: Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads adsbox advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted recommended "
    "related replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)

#: Words that may stand beside these in one name, as in "site-footer" or "comment-list".
FRAMES = frozenset(
    "area article articles bar block body bottom box button buttons center col column container content desktop fixed form global group header "
    "holder icon icons inner item items js left link links list main mobile outer page panel post posts primary right row secondary section site "
    "slot sticky text this title top unit wrap wrapper".split()
)


class Element:
    __slots__ = ("children", "dropped", "main", "name", "print")

    def __init__(self, name: str, dropped: bool = False, main: bool = False):
        self.name, self.dropped, self.main = name, dropped, main
        self.children: list[Element | str] = []
        self.print = 0


def _surrounds(attributes: str) -> bool:
    """Whether an element is hidden or one of its names consists of such words alone: "ad-slot" is an
    advert, "ad-hoc-networks" is a topic."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values).lower()
        if name.lower() == "hidden" or name.lower() == "aria-hidden" and value == "true":
            return True
        words = [set(_NAME.findall(one)) for one in value.split()] if name.lower() != "aria-hidden" else []
        if any(one & SURROUNDINGS and one <= SURROUNDINGS | FRAMES for one in words):
            return True
    return False


def parse(html: str) -> Element:
    """The element tree of a page; missing end tags are supplied, stray ones ignored."""
    root = Element("")
    open_elements = [root]
    at = 0
    while True:
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            open_elements[-1].children.append(unescape(text))
        if not tag:
            return root
        at = tag.end()
        closing, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].name == name:
                    del open_elements[depth:]
                    break
                if name not in BLOCKS and open_elements[depth].name in BLOCKS:
                    break
            continue
        for depth in range(len(open_elements) - 1, 0, -1):
            if name in CLOSED_BY.get(open_elements[depth].name, ()):
                del open_elements[depth:]
                break
            if open_elements[depth].name in BLOCKS:
                break
        inside = any(e.main for e in open_elements)
        page_header = name == "header" and not inside
        main = name in ("article", "main")
        element = Element(name, name in DROPPED or page_header or name not in ("html", "body", "article", "main") and _surrounds(attributes), main)
        open_elements[-1].children.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not attributes.endswith("/"):
            open_elements.append(element)


def _is_container(element: Element) -> bool:
    return element.name in BLOCKS and element.name not in TEXT_BLOCKS and not element.main


def containers(root: Element) -> set[int]:
    """Hash every subtree, and return those of containers that a template may repeat.

    Containers that hold the main element, and blocks of plain text, are not
    among them.
    """
    found: set[int] = set()
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack += [c for c in element.children if isinstance(c, Element)]
    for element in reversed(order):
        parts = [element.name]
        for child in element.children:
            if isinstance(child, Element):
                parts.append(str(child.print))
                element.main |= child.main
            else:
                parts.append(" ".join(child.split()))
        element.print = xxhash.xxh3_64_intdigest("\x00".join(parts)) - 2**63
        if _is_container(element) and not element.dropped:
            found.add(element.print)
    return found


def content(root: Element) -> int:
    """A hash of the paragraphs of a page's main element, or of the whole page without one.
    It is the same for copies of an article under other titles. Needs the hashes of :func:`containers`."""
    stack: list[tuple[Element, bool]] = [(root, False)]
    inside, anywhere = [], []
    while stack:
        element, in_main = stack.pop()
        if element.dropped:
            continue
        in_main |= element.name in ("article", "main")
        if element.name == "p":
            (inside if in_main else anywhere).append(element.print)
        stack += [(c, in_main) for c in element.children if isinstance(c, Element)]
    found = inside or anywhere or [root.print]
    return xxhash.xxh3_64_intdigest(",".join(map(str, found))) - 2**63


def _main_elements(root: Element) -> list[Element]:
    """The outermost main elements, in page order."""
    mains, stack = [], [root]
    while stack:
        element = stack.pop()
        if element.dropped:
            continue
        if element.name in ("article", "main"):
            mains.append(element)
        else:
            stack += [c for c in reversed(element.children) if isinstance(c, Element)]
    return mains


def text_containers(root: Element) -> set[int]:
    """Hashes of the containers among the text of a page. :func:`main_text` is the same with and without a
    set of repeated containers that has none of these. Needs the hashes of :func:`containers`."""
    found: set[int] = set()
    for start in (_main_elements(root), [root]):
        has_text, stack = False, list(start)
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                has_text |= bool(item.strip())
            elif not item.dropped:
                if _is_container(item):
                    found.add(item.print)
                stack += item.children
        if has_text:
            break
    return found


def main_text(root: Element, repeated: frozenset[int] | set[int] = frozenset()) -> str:
    """Text blocks in page order, one per line: those of the main element if the
    page has one with text, otherwise those of the whole page."""

    def collect(start: list[Element]) -> str:
        blocks: list[list[str]] = [[]]
        stack: list[Element | str | None] = list(reversed(start))
        while stack:
            item = stack.pop()
            if item is None:
                blocks.append([])
            elif isinstance(item, str):
                blocks[-1].append(item)
            elif item.name == "br":
                blocks[-1].append(" ")
            elif not item.dropped and not (item.print in repeated and _is_container(item)):
                if item.name in BLOCKS:
                    blocks.append([])
                    stack.append(None)
                stack += reversed(item.children)
        lines = (" ".join("".join(block).split()) for block in blocks)
        return "\n".join(line for line in lines if line)

    mains = _main_elements(root)
    return (collect(mains) if mains else "") or collect([root])


def extract_pages(pages: DataFrame, min_pages: int = 10) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Each container element of a page is hashed with all it holds. A container that
    occurs with at least ``min_pages`` different articles of a host, however large the host is,
    belongs to the site's template and is removed, as are elements whose
    tag, class, id or role says that they surround the article. The rest is
    the text, with character references decoded and white space made single; a
    sentence stays however often it occurs. Copies of an article count once.

    A null or empty page has the text ''. A page without a host shares a template
    only with others of that kind. Repeated rows are returned as often as they
    occur. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:\w+:)?//([^/:?#]+)", 1)), F.lit(""))
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"host": host, "page_key": F.xxhash64("html")}
    )

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, among_text, articles = [], [], []
            for html in batch.column("html").to_pylist():
                root = parse(html)
                found.append(list(containers(root)))
                among_text.append(list(text_containers(root)))
                articles.append(content(root))
            prints = [pa.array(x, pa.list_(pa.int64())) for x in (found, among_text)]
            columns = [batch.column("host"), batch.column("page_key"), pa.array(articles, pa.int64()), *prints]
            yield pa.RecordBatch.from_arrays(columns, ["host", "page_key", "article", "prints", "text_prints"])

    hashed = keyed.select("host", "page_key", "html").mapInArrow(hashes, "host string, page_key long, article long, prints array<long>, text_prints array<long>")
    seen = stored(hashed.dropDuplicates(["host", "page_key"]), "page-elements")  # read twice below
    each = seen.select("host", "page_key", "article", "text_prints", F.explode("prints").alias("print"))
    repeated = each.groupBy("host", "print").agg(F.count_distinct("article").alias("articles")).where(F.col("articles") >= min_pages)
    # a template changes only pages that have one of its containers among their text, and those get all of them
    removals = (
        each.where(F.size("text_prints") > 0)
        .withColumn("in_text", F.array_contains("text_prints", F.col("print")))
        .join(repeated, ["host", "print"])
        .groupBy("host", "page_key")
        .agg(F.collect_list("print").alias("repeated"), F.max("in_text").alias("in_text"))
        .where("in_text")
        .select("host", "page_key", "repeated")
    )
    removals = stored(removals, "page-removals")  # with its size known, pages are not shuffled to join a small one

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for html, repeated in zip(batch.column("html").to_pylist(), batch.column("repeated").to_pylist(), strict=True):
                root = parse(html)
                if repeated:
                    containers(root)  # hashes are compared only with those of repeated containers
                out.append(main_text(root, frozenset(repeated or ())))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(out, pa.string()), pa.array(map(len, out), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    joined = keyed.join(removals, ["host", "page_key"], "left").select("page_id", "url", "html", "repeated")
    return joined.mapInArrow(texts, "page_id long, url string, text string, n_chars long")

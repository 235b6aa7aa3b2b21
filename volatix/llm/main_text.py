"""Main text of web pages, with a wrapper inferred for every host.

A wrapper is a regular expression without alternatives over the elements of a
host's pages. It starts as one page; every further page is aligned with it.
Where they differ, an element becomes optional, elements in a row become a
repeated group, and a differing text becomes a slot. Text that never differs,
on several different pages, is part of the template, such as a notice in a plain box.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from difflib import SequenceMatcher
from html import unescape
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.llm.storage import stored
from volatix.session import table_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|iframe|svg)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)

# Elements that start and end a block of text; all others belong to the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol optgroup option p pre section select summary "
    "table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset(["hr"])
# An element that opens ends open elements of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements, and words in their class, id or role, that hold no main text.
ASIDE = frozenset("aside button dialog footer form head menu nav option select title".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer "
    "footer login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related replies respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
SURE_PAGES = 3
ONCE, IN_ROW, IN_GROUP = range(3)


class Element:
    """A block-level element: ``label`` is its name with class, id and role; children are elements and texts."""

    __slots__ = ("name", "label", "words", "hidden", "children")

    def __init__(self, name: str, attributes: str = ""):
        named = [next(filter(None, m.groups()[1:]), "") for m in NAMED.finditer(attributes)]
        self.name, self.label = name, " ".join([name, *sorted(named)])
        self.words = set(re.split(r"[^a-z]+", " ".join(named).lower()))
        self.hidden = bool(attributes and HIDDEN.search(attributes))
        self.children: list[Element | str] = []


def parse(html: str) -> Element:
    """The block-level elements of a page; unclosed and stray tags are tolerated."""
    root = Element("html")
    stack, text, at = [root], [], 0

    def end_text() -> None:
        block = " ".join(unescape("".join(text)).split())
        if block:
            stack[-1].children.append(block)
        text.clear()

    for m in TOKEN.finditer(html):
        text.append(html[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        end_text()
        names = [e.name for e in stack]
        if m[2]:
            if name in names[1:]:
                del stack[len(names) - 1 - names[::-1].index(name) :]
            continue
        if name in ("html", "body") and name in names:
            continue
        if names[-1] == "p" or names[-1] in ENDS.get(name, ()):
            stack.pop()
            if name in ENDS and stack[-1].name in ENDS[name]:
                stack.pop()
        stack[-1].children.append(element := Element(name, m[4]))
        if name not in VOID:
            stack.append(element)
    text.append(html[at:])
    end_text()
    return root


def folded(items: list[list]) -> list[list]:
    """Repeated elements as one, in page order.

    Equal elements in a row become one. So do equal elements further apart once
    their text differs between pages; they and those between them are a repeated
    group of optional elements. A text that different pages share ends a group,
    so what stands before and after it stays apart.
    """
    out: list[list] = []
    seen: dict[str, int] = {}
    for item in items:
        at = len(out) - 1 if out and out[-1][0] == item[0] else seen.get(item[0])
        if at is None or at < len(out) - 1 and out[at][5] and item[5]:
            at = len(out)
            out.append(item)
        else:
            how = IN_ROW if at == len(out) - 1 else IN_GROUP
            out[at] = aligned(out[at], item)
            for k in range(at, len(out)):
                out[k] = [out[k][0], max(out[k][1], how), *out[k][2:]]
        if len(out[at][5]) > 1:
            seen.clear()
        elif item[0] not in seen or not out[at][5]:
            seen[item[0]] = at
    return out


def element(label: str, repeated: int, optional: bool, children: list[list]) -> list:
    """The wrapper item of an element; it counts the pages of its most widely shared text."""
    children = folded(children)
    return [label, repeated, optional, children, None, max((child[5] for child in children), key=len, default=[])]


def text_digest(path: str, text: str) -> str:
    """Stands for a text and the labels of the elements around it."""
    return xxhash.xxh64_hexdigest(f"{path}\n{text}")


def as_wrapper(node: Element | str, page: str, path: str = "") -> list:
    """A wrapper item: label, how it repeats, optional, children, digest of a text that
    never differs, and different pages that have it, ``SURE_PAGES`` at most."""
    if isinstance(node, str):
        return ["#", ONCE, False, [], text_digest(path, node), [page]]
    path = f"{path}<{node.label}>"
    return element(node.label, ONCE, False, [as_wrapper(child, page, path) for child in node.children])


def aligned(one: list, two: list) -> list:
    """The item that fits whatever either of two items with the same label fits."""
    repeated, optional = max(one[1], two[1]), one[2] or two[2]
    if one[0] == "#":
        digest = one[4] if one[4] == two[4] else None
        return ["#", repeated, optional, [], digest, sorted({*one[5], *two[5]})[:SURE_PAGES] if digest else []]
    first, second, children = one[3], two[3], []
    for how, a, b, c, d in SequenceMatcher(None, [x[0] for x in first], [x[0] for x in second], False).get_opcodes():
        if how == "equal":
            children += [aligned(x, y) for x, y in zip(first[a:b], second[c:d], strict=True)]
        else:
            children += [[x[0], x[1], True, *x[3:]] for x in (*first[a:b], *second[c:d])]
    return element(one[0], repeated, optional, children)


def written(item: list) -> str:
    """The wrapper as a regular expression, with # for a text slot."""
    label, repeated, optional, children, digest, _ = item
    inner = ""
    for grouped, members in groupby(children, lambda child: child[1] == IN_GROUP):
        text = "".join(map(written, members))
        inner += f"({text})*" if grouped else text
    body = ("text" if digest else "#") if label == "#" else f"<{label}>{inner}</{label.split()[0]}>"
    mark = "?" if repeated == IN_GROUP else ("*" if optional else "+") if repeated else "?" if optional else ""
    return f"({body}){mark}" if mark else body


def fixed_texts(item: list) -> list[str]:
    """Digests of the texts that a wrapper has on enough different pages."""
    return [item[4]] * (item[4] is not None and len(item[5]) >= SURE_PAGES) + [digest for child in item[3] for digest in fixed_texts(child)]


def main_blocks(root: Element, fixed: Collection[str] = ()) -> list[str]:
    """The text blocks of the article, or of the whole page if none is marked,
    without parts that serve other ends and without the host's ``fixed`` texts."""

    def articles(node: Element) -> list[Element]:
        """The outermost article or main elements, ``node`` included, that are not hidden or in an element of another kind."""
        if node.hidden or node.name in ASIDE:
            return []
        return [node] if node.name in ("article", "main") else [a for c in node.children if isinstance(c, Element) for a in articles(c)]

    def aside(node: Element, in_article: bool) -> bool:
        if node.hidden or node.name in ASIDE:
            return True
        words = node.words & ASIDE_WORDS
        if not words or node.name in ("html", "body"):
            return False
        # Names alone do not rule out an article. Articles in an article are its comments or related ones;
        # elsewhere, a list of comments is told by its articles, which are named like it.
        stems = {word.rstrip("s") for word in words}
        return in_article or node.name not in ("article", "main") and all(stems & {w.rstrip("s") for w in a.words} for a in articles(node))

    def has_article(node: Element) -> bool:
        return any(isinstance(c, Element) and not aside(c, False) and (c.name in ("article", "main") or has_article(c)) for c in node.children)

    def walk(node: Element, path: str, inside: bool, heading_only: bool, in_article: bool) -> None:
        path = f"{path}<{node.label}>"
        for child in node.children:
            if isinstance(child, str):
                heading = node.name in HEADINGS
                if inside and (heading or not heading_only):
                    # Articles of one host may share a subheading.
                    if marked and heading or not fixed or text_digest(path, child) not in fixed:
                        blocks.append(child)
            elif not aside(child, in_article):
                header = child.name == "header" or "header" in child.words and not articles(child)
                if not header or marked:
                    walk(child, path, inside or child.name in ("article", "main"), heading_only or header, in_article or child.name == "article")

    blocks: list[str] = []
    marked = has_article(root)
    walk(root, "", not marked, False, False)
    return blocks


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host of ``pages`` (host, html): host, n_pages,
    wrapper (nested lists as JSON), expression (as readable text) and fixed, the
    digests of its fixed texts. Pages with the same main text count as one.

    Tasks align the pages they read, so a host sends one small row from each."""

    def partial(batches):
        wrappers: dict[str, tuple[int, list]] = {}
        for batch in batches:
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                root = parse(html)
                item = as_wrapper(root, xxhash.xxh64_hexdigest("\n".join(main_blocks(root))))
                n, known = wrappers.get(host, (0, item))
                wrappers[host] = (n + 1, aligned(known, item) if n else item)
        yield rows(wrappers)

    def rows(wrappers: dict[str, tuple[int, list]]) -> pa.RecordBatch:
        items = [w for _, w in wrappers.values()]
        columns = [list(wrappers), [n for n, _ in wrappers.values()], [json.dumps(w) for w in items], [written(w) for w in items], [fixed_texts(w) for w in items]]
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.string())]
        names = ["host", "n_pages", "wrapper", "expression", "fixed"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def whole(table: pa.Table) -> pa.Table:
        items = [json.loads(w) for w in sorted(table["wrapper"].to_pylist())]
        item = items[0]
        for other in items[1:]:
            item = aligned(item, other)
        return pa.Table.from_batches([rows({table["host"][0].as_py(): (sum(table["n_pages"].to_pylist()), item)})])

    schema = "host string, n_pages long, wrapper string, expression string, fixed array<string>"
    return pages.select("host", "html").mapInArrow(partial, schema).groupBy("host").applyInArrow(whole, schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of ``pages`` (page_id, url, html): page_id, url and text,
    its blocks joined by line feeds.

    A null or empty html, or one without main text, gives an empty text. Pages
    without a host share one wrapper. Fixed texts are left out, inside a marked
    article too, where only headings always stay; they count only from three different pages on, so copies of a page
    keep their text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)).alias("host")
    source = pages.select("page_id", "url", host, F.coalesce("html", F.lit("")).alias("html"))
    wrappers = stored(infer_wrappers(source).where(F.size("fixed") > 0).select("host", "fixed"), "wrappers")

    def extract(batches):
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("html", "fixed"))
            texts = ["\n".join(main_blocks(parse(html), set(fixed or ()))) for html, fixed in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = source.join(wrappers, "host", "left").select("page_id", "url", "html", "fixed")
    return joined.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page with its length in code points."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))

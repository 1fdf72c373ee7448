"""Main text of web pages by a consensus of each host's pages.

Pages of one host share their templates. Every page proposes the container that holds all
of its article, named by its path of tags and classes without digits; the path that most
pages of a host propose is then used to extract all of them. Only pages without that path
fall back to their own best container.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from memberpulse.llm.stored import stored

#: Elements whose content is never text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "select"}
#: Elements that are not part of an article, and words in a class or id that say the same. An
#: article's own ``header`` holds its headline and belongs to it.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "footer", "header", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "popup", "promo", "promoted", "related", "share", "sharing", "sidebar",
    "social", "sponsored", "subscribe",
}
#: What else a name such as ``site-header`` or ``share-buttons`` may say, before and after those words.
PLACES = {"bottom", "global", "main", "page", "site", "top"}
PARTS = {
    "area", "articles", "bar", "block", "box", "button", "buttons", "container", "form", "icons", "inner", "items",
    "links", "list", "message", "posts", "section", "signup", "slot", "stories", "thread", "unit", "widget", "wrapper",
}
#: Elements that hold the article, or text of their own, whatever they are called.
NEVER_ASIDE = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
BLOCKS = CONTAINERS | ASIDE | {
    "address", "blockquote", "center", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "ol", "p", "pre", "summary", "table", "tbody",
    "tfoot", "th", "thead", "tr", "ul",
}
#: Elements without content; their tags open nothing.
EMPTY = {"hr"}
#: Elements nested deeper lie beside each other, as in browsers.
DEEPEST = 500

_OPENING = re.compile(r"<(?:(/?[a-zA-Z])|[!?/])")
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_OTHER_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?/][^>]*>", re.S)
_ID = re.compile(r"""\bid\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _names_aside(name: str) -> bool:
    """Whether a class or id says what its element is, as ``site-header`` does and ``share-price`` does not."""
    first, *others = [part for part in re.split(r"[_\-\d]+", name) if part] or [""]
    if first in PLACES and others:
        first, *others = others
    return first in ASIDE_WORDS and all(part in PARTS or part in ASIDE_WORDS for part in others)


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """(start, end, slash, name, attributes) of every tag, comments and the like without a name.

    Where a quote is never closed, tags end at the next ``>`` from there on.
    """
    pattern, last = _TAG, page.rfind(">")
    opening = _OPENING.search(page)
    while opening:
        start = opening.start()
        if not opening.group(1):
            found = _OTHER_TAG.match(page, start) if start < last or page.startswith("<!--", start) else None
        elif start > last:
            return
        else:
            found = pattern.match(page, start)
            if not found:
                pattern = _PLAIN_TAG
                found = pattern.match(page, start)
        if found:
            slash, name, attributes = found.groups() if opening.group(1) else ("", "", "")
            yield start, found.end(), slash, name.lower(), attributes
        opening = _OPENING.search(page, found.end() if found else start + 1)


class Element:
    """An open block element: its container, and whether it lies outside the article."""

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        held = bool(parent and parent.inside)
        self.inside = held or tag in ("article", "main")
        found = _CLASS.search(attributes) if attributes else None
        self.classes = next(filter(None, found.groups()), "") if found else ""
        names = self.classes.lower().split()
        if attributes and not held and (own := _ID.search(attributes)):  # inside an article, ids come from headings
            names += "".join(filter(None, own.groups())).lower().split()
        named = tag not in NEVER_ASIDE and any(map(_names_aside, names))
        self.aside = bool(parent and parent.aside) or (tag in ASIDE and not (held and tag == "header")) or named
        contains = tag in CONTAINERS and tag != "body"
        self.container = self if contains or not parent else parent.container
        self.known_path = None if parent else ""

    @property
    def path(self) -> str:
        """Tags and classes, without digits, of the containers down to this one."""
        element, below = self.container, []
        while element.known_path is None:
            below.append(element)
            element = element.parent.container
        path = element.known_path
        for element in reversed(below):
            classes = re.sub(r"[\d/]+", "", element.classes).split() if element.classes else []
            path = element.known_path = f"{path}/{'.'.join([element.tag, *sorted(classes)])}"
        return path


def blocks(page: str) -> Iterator[tuple[Element, str, int]]:
    """The text blocks of a page in order: enclosing element, text, and characters in links."""
    current = Element("html", "", None)
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = place = 0
    in_link = False

    def text(part: str) -> None:
        nonlocal linked
        part = html.unescape(part) if "&" in part else part
        parts.append(part)
        linked += len(part) * in_link

    for start, end, closing, tag, attributes in _tags(page):
        if start < place:  # inside an element that holds no text
            continue
        if start > place:
            text(page[place:start])
        place = end
        if tag in RAW and not closing:
            if not attributes.endswith("/"):
                raw_end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, place)
                place = raw_end.end() if raw_end else len(page)
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not closing
        elif tag in BLOCKS:
            joined = " ".join("".join(parts).split())
            if joined:
                yield current, joined, linked
            parts, linked = [], 0
            if closing:
                if opened[tag]:
                    while current.tag != tag:
                        opened[current.tag] -= 1
                        current = current.parent
                    opened[tag] -= 1
                    current = current.parent
            elif tag not in EMPTY and not attributes.endswith("/"):
                if current.tag == "p" and current.parent:  # a block ends an open paragraph
                    opened["p"] -= 1
                    current = current.parent
                if current.depth == DEEPEST:
                    opened[current.tag] -= 1
                    current = current.parent
                opened[tag] += 1
                current = Element(tag, attributes, current)
    if place < len(page):
        text(page[place:])
    joined = " ".join("".join(parts).split())
    if joined:
        yield current, joined, linked


def best_path(found: list[tuple[Element, str, int]]) -> str | None:
    """Path of the container that holds the whole article.

    That is the outermost ``article`` or ``main`` around the container with most running text
    (half of a text counts one container further out), or else the innermost container of
    all running text.
    """
    scores: Counter[str] = Counter()
    running = None
    for element, text, linked in found:
        if not element.aside:
            inner = element.container
            scores[inner.path] += len(text) - linked
            if inner.parent:
                scores[inner.parent.container.path] += (len(text) - linked) / 2
            if 2 * linked < len(text):
                running = inner.path if running is None else running
                while not _within(inner.path, running):
                    running = running.rpartition("/")[0]
    if not scores:
        return None
    best = max(scores, key=lambda path: (scores[path], path))
    steps = best.split("/")
    for place, step in enumerate(steps):
        if step.split(".")[0] in ("article", "main"):
            return "/".join(steps[: place + 1])
    return best if running is None else running


def _within(path: str, outer: str) -> bool:
    return path == outer or path.startswith(outer + "/")


def main_text(page: str, path: str | None) -> str:
    """Text blocks inside ``path``, or inside the page's own best container if it has no such path."""
    found = list(blocks(page))
    for wanted in (path, best_path(found)):
        if wanted is not None:
            inside = [t for e, t, _ in found if not e.aside and _within(e.path, wanted)]
            if inside:
                return "\n".join(inside)
    return ""


@F.arrow_udf(StringType())
def proposed_path(pages: pa.Array) -> pa.Array:
    return pa.array([best_path(list(blocks(page.as_py() or ""))) for page in pages], pa.string())


@F.arrow_udf(StringType())
def text_at(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array(
        [main_text(page.as_py() or "", path.as_py()) for page, path in zip(pages, paths, strict=True)], pa.string()
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page: its article, one line per block.

    Character references are decoded, white space inside a block becomes one space, and
    nothing within the article is cut. The text is empty where a page has none or is NULL.
    Pages without a readable host vote among themselves. Votes are summed before they are
    shuffled, and the paths found are one row per host.
    """
    spark = pages.sparkSession
    hosted = pages.selectExpr(
        "page_id", "url", "html", r"lower(regexp_extract(coalesce(url, ''), '^[A-Za-z]+://([^/:?#]+)', 1)) AS host"
    )
    votes = hosted.select("host", proposed_path("html").alias("path"))
    elected = spark.sql(
        """
        WITH votes AS (SELECT host, path, count(*) AS n FROM {v} WHERE path IS NOT NULL GROUP BY host, path)
        SELECT host, max(struct(n, path)).path AS path FROM votes GROUP BY host
        """,
        v=votes,
    )
    # The size of a stored table is known, so pages stay where they are while it fits in memory.
    return spark.sql(
        "SELECT page_id, url, html, path FROM {p} LEFT JOIN {e} USING (host)", p=hosted, e=stored(elected, "host-paths")
    ).select("page_id", "url", text_at("html", "path").alias("text"))

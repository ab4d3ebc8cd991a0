"""Extracts the main text of web pages by scoring the page's element tree.

Each paragraph earns points for its length and its commas.  Its parent gets them whole, its
grandparent half of them and higher ancestors less.  An element's score is then discounted by the
share of its text that stands in links.  The best element is the article's container; if it stands
inside an ``article`` or ``main`` element, that whole element is taken.  Siblings are kept as well
when they score well themselves or are plain paragraphs.

Page furniture (menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts,
styles) is recognised by element name or by the words of its class, id and role, and is left out
everywhere.  Words such as ``search`` or ``share`` count only where the rest of the name fits, so that
``search-form`` goes and ``search-methods`` stays.  A page without text, an empty page and NULL give an empty string.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
                    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.S)
_ATTR = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_PART = re.compile(r"[a-z0-9]+")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "option", "menu", "dialog", "svg",
             "canvas", "object", "head", "fieldset", "audio", "video"} | RAW
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
    "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "pager", "pagination", "popup", "promo", "promoted", "related", "replies", "reply", "respond", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Those that name parts of an article as well, as in ``related-work``.  They count only beside words for a part of a page.
AMBIGUOUS_WORDS = {
    "alert", "banner", "comment", "comments", "header", "login", "menu", "notice", "notices", "related", "replies", "reply",
    "respond", "search", "share", "sharing", "social", "widget",
}
PART_WORDS = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "container", "content", "form",
    "global", "icons", "inner", "item", "items", "left", "link", "links", "list", "main", "module", "news", "outer", "page",
    "panel", "post", "posts", "primary", "reader", "right", "row", "secondary", "section", "site", "stories", "text", "thread",
    "top", "user", "wrap", "wrapper",
}
WHOLE = {"article", "main"}
#: Opening one of these ends an open paragraph, as browsers do.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form",
                  "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section",
                  "table", "ul"}
#: Elements that end an open element of their own kind within the same parent.
ENDS_OWN_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "html", "body", "article", "main", "section", "div"}


class Element:
    __slots__ = ("name", "parent", "skip", "link", "parts", "score", "length", "linked")

    def __init__(self, name: str, parent: "Element | None", skip: bool = False):
        self.name, self.parent = name, parent
        self.skip = skip or (parent is not None and parent.skip)
        self.link = name == "a" or (parent is not None and parent.link)
        self.parts: list = []
        self.score = 0.0
        self.length = self.linked = 0


def _names_furniture(name: str) -> bool:
    """Whether one class, id or role stands for page furniture."""
    words = {word for word in _PART.findall(name) if not word.isdigit()}
    found = words & FURNITURE_WORDS
    return bool(found - AMBIGUOUS_WORDS) or bool(found) and words <= FURNITURE_WORDS | PART_WORDS


def _is_furniture(name: str, attrs: str) -> bool:
    if name in FURNITURE:
        return True
    if not attrs or name in WHOLE or name in ("html", "body"):
        return False
    for key, *values in _ATTR.findall(attrs):
        key, value = key.lower(), "".join(values).lower()
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return True
        if key == "style":
            if "display:none" in value.replace(" ", ""):
                return True
        elif key in ("class", "id", "role") and any(map(_names_furniture, value.split())):
            return True
    return False


def parse(page: str) -> Element:
    """The element tree of ``page``; elements left open are closed as browsers do."""
    root = node = Element("html", None)
    at, size = 0, len(page)

    def text(start: int, stop: int) -> None:
        if stop > start and not node.skip:
            node.parts.append(page[start:stop])

    while at < size:
        token = _TOKEN.search(page, at)
        if token is None:
            text(at, size)
            break
        text(at, token.start())
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if token["end"]:
            above = node
            while above is not None and above.name != name:
                above = above.parent if name not in INLINE or above.name in INLINE else None
            if above is not None and above.parent is not None:
                node = above.parent
            continue
        if name in ("html", "body"):
            continue
        if name in ENDS_PARAGRAPH or name in ENDS_OWN_KIND:
            ended = {"p"} if name in ENDS_PARAGRAPH else ENDS_OWN_KIND[name]
            above = node
            while above.parent is not None and above.name not in ended and above.name not in SCOPES:
                above = above.parent
            if above.name in ended and above.parent is not None:
                node = above.parent
        child = Element(name, node, node.skip or _is_furniture(name, token["attrs"]))
        if not child.skip:
            node.parts.append(child)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else size
        elif name not in VOID and not token["attrs"].endswith("/"):
            node = child
    return root


def _in_order(root: Element):
    """(element, True) on entering and (element, False) on leaving, without recursion."""
    stack = [(root, True)]
    while stack:
        node, enters = stack.pop()
        yield node, enters
        if enters and isinstance(node, Element):
            stack.append((node, False))
            stack.extend((part, True) for part in reversed(node.parts))


def _measure(root: Element) -> None:
    """Fills in text lengths, and the points that paragraphs pass to their ancestors."""
    commas: dict[int, int] = {}
    for node, enters in _in_order(root):
        if isinstance(node, str):
            continue
        if enters:
            own = [part for part in node.parts if isinstance(part, str)]
            node.length = sum(len(part.strip()) for part in own)
            node.linked = node.length if node.link else 0
            commas[id(node)] = sum(part.count(",") for part in own)
            continue
        if node.name not in INLINE and node.length:
            direct = any(isinstance(p, str) and p.strip() or isinstance(p, Element) and p.name in INLINE for p in node.parts)
            if direct:
                points = 1 + commas[id(node)] + min(node.length / 100, 3)
                above = node if node.name in ("div", "td", "section", *WHOLE) else node.parent
                for level in range(1, 6):
                    if above is None:
                        break
                    above.score += points / (1, 2, 6, 9, 12)[level - 1]
                    above = above.parent
        if node.parent is not None:
            node.parent.length += node.length
            node.parent.linked += node.linked
            if node.name in INLINE:
                commas[id(node.parent)] += commas[id(node)]


def _value(node: Element) -> float:
    return node.score * (1 - node.linked / node.length) if node.length else 0.0


def _texts(root: Element) -> str:
    """The text of ``root``, a space at each block's edge and at line breaks, white space collapsed."""
    pieces: list[str] = []
    for node, enters in _in_order(root):
        if isinstance(node, str):
            if enters:
                pieces.append(node)
        elif node.name not in INLINE:
            pieces.append(" ")
    return " ".join(html.unescape("".join(pieces)).split())


def main_text(page: str | None) -> str:
    """The article of ``page`` as plain text."""
    if not page:
        return ""
    root = parse(page)
    _measure(root)
    best, top = root, 0.0
    for node, enters in _in_order(root):
        if enters and isinstance(node, Element) and node.name not in INLINE and _value(node) > top:
            best, top = node, _value(node)
    above = best
    while above is not None:
        if above.name in WHOLE:
            return _texts(above)
        above = above.parent
    if best.parent is None:
        return _texts(best)
    kept = []
    for node in best.parent.parts:
        if node is best:
            kept.append(_texts(node))
        elif isinstance(node, Element) and node.length:
            plain = node.name in ("p", "h1", "h2", "h3", "blockquote", "pre", "ul", "ol", "table", "figure")
            if _value(node) >= max(1.0, 0.2 * top) or plain and node.linked < 0.25 * node.length:
                kept.append(_texts(node))
    return " ".join(part for part in kept if part)


def extract_main_text(pages: DataFrame, markup: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``markup`` in column ``output`` (replaced if it exists)."""
    @F.pandas_udf("string")
    def extracted(values: pd.Series) -> pd.Series:
        return values.map(main_text, na_action=None)

    return pages.withColumn(output, extracted(F.coalesce(F.col(markup), F.lit(""))))

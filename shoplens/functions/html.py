"""A small element tree over Python's standard ``html.parser``, used inside Arrow batches.

It tolerates the markup found on fetched pages: void elements, unclosed ``p`` and
``li``, stray end tags, comments, scripts holding ``</p>`` and truncated documents.
Entities are decoded in text and attribute values.  Class selectors match whole
tokens of the class attribute, so ``review`` never matches ``review-wrap``.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that end an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul li".split())
# Elements a paragraph or list item never reaches across when looking for one to close.
SCOPE_TAGS = frozenset("html body div section article nav header footer main table td th form button".split())
_CLASS_SPLIT = re.compile(r"[ \t\n\f\r]+")


#: Where each field is read on each kind of page.  A selector is an element name (``*`` is any) and class
#: names that the element must all have.
SELECTORS = {
    "listing": {"link": "a.item"},
    "product": {"rendered": "*.rendered", "name": "h3.title", "detail": "div.detail", "image": "img.hero",
                "price": "span.price", "category": "a.crumb", "attributes": "ul.attrs", "attribute": "li.attr"},
    "review": {"reviews": "div.review-wrap", "review": "div.review", "date": "p.date", "text": "div.text",
               "photo": "li.photo", "none": "p.review-none"},
}
#: Blocks that only narrow down where the other fields are read.
BLOCKS = ("attributes", "reviews")


def parse_selector(selector: str) -> tuple[str | None, frozenset]:
    """(element name in lower case, or None for any; class names) of a selector such as ``div.review``."""
    tag, *classes = selector.split(".")
    if not tag or not classes or "" in classes:
        raise ValueError(f"a selector is an element name and class names, such as div.review: {selector!r}")
    return None if tag == "*" else tag.lower(), frozenset(classes)


class Element:
    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        cls = attrs.get("class") or ""
        self.classes = frozenset(t for t in _CLASS_SPLIT.split(cls) if t)
        self.children: list = []

    def matches(self, tag: str | None, classes: frozenset) -> bool:
        return (tag is None or self.tag == tag) and classes <= self.classes

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find(self, tag: str | None = None, classes: frozenset = frozenset()):
        for node in self.iter():
            if node.matches(tag, classes):
                return node
        return None

    def find_all(self, tag: str | None = None, classes: frozenset = frozenset()) -> list:
        return [node for node in self.iter() if node.matches(tag, classes)]

    def strings(self) -> list[str]:
        """Text nodes below this element, in document order, unchanged."""
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return out

    def text(self) -> str:
        return "".join(self.strings())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]
        self.apart = False

    def _close_open(self, tag: str, stop_at: frozenset) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            name = self.stack[i].tag
            if name == tag:
                del self.stack[i:]
                return
            if name in stop_at:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_open("p", SCOPE_TAGS | {"li"})
        if tag == "li":
            self._close_open("li", SCOPE_TAGS | {"ul", "ol"})
        node = Element(tag, {k: v for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        if tag not in VOID_TAGS:
            self.handle_starttag(tag, attrs)
            return
        self.stack[-1].children.append(Element(tag, {k: v for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # The parser hands over one text in parts when it holds a bare '<'.
        siblings = self.stack[-1].children
        if siblings and isinstance(siblings[-1], str) and not self.apart:
            siblings[-1] += data
        elif data:
            siblings.append(data)
        self.apart = False

    def handle_comment(self, data):
        self.apart = True


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
    builder.close()
    return builder.root


def _strip(s: str | None) -> str | None:
    return None if s is None else s.strip()


def parse_selectors(selectors: dict[str, str]) -> dict[str, tuple]:
    """The selectors of one kind of page, ready for its fields function."""
    return {field: parse_selector(selector) for field, selector in selectors.items()}


_PRODUCT, _REVIEW, _LISTING = (parse_selectors(SELECTORS[kind]) for kind in ("product", "review", "listing"))


def attribute_map(detail: Element | None, at: dict = _PRODUCT) -> dict | None:
    """Label -> values of the first attribute list in the detail block; the last repeat of a label wins."""
    if detail is None:
        return None
    ul = detail.find(*at["attributes"])
    if ul is None:
        return None
    out: dict[str, list[str]] = {}
    for li in ul.find_all(*at["attribute"]):
        pieces = [p.strip() for p in li.strings()]
        pieces = [p for p in pieces if p]
        if pieces:
            out.pop(pieces[0], None)
            out[pieces[0]] = pieces[1:]
    return out


def product_fields(html: str | None, at: dict = _PRODUCT) -> dict:
    """Raw fields of one product page, before any typing."""
    doc = parse(html)
    title = doc.find(*at["name"])
    detail = doc.find(*at["detail"])
    hero = detail.find(*at["image"]) if detail is not None else None
    prices = detail.find_all(*at["price"]) if detail is not None else []
    return {
        "rendered": doc.find(*at["rendered"]) is not None,
        "name": _strip(title.text()) if title is not None else None,
        "main_thumbnail_url": hero.attrs.get("src") if hero is not None else None,
        "regular_price_text": _strip(prices[0].text()) if len(prices) > 0 else None,
        "sale_price_text": _strip(prices[1].text()) if len(prices) > 1 else None,
        "categories": [_strip(a.text()) for a in doc.find_all(*at["category"])],
        "attributes": attribute_map(detail, at),
    }


def review_page_fields(html: str | None, at: dict = _REVIEW) -> dict:
    """Head date text, the no-reviews marker and the reviews of one review listing page."""
    doc = parse(html)
    head = doc.find(*at["date"])
    empty = doc.find(*at["none"]) is not None
    reviews = []
    wrap = doc.find(*at["reviews"])
    if wrap is not None and not empty:
        for item in wrap.find_all(*at["review"]):
            date = item.find(*at["date"])
            body = item.find(*at["text"])
            photo = item.find(*at["photo"])
            img = photo.find("img") if photo is not None else None
            reviews.append({
                "date_text": _strip(date.text()) if date is not None else None,
                "has_text": body is not None,
                "pieces": body.strings() if body is not None else [],
                "photo_src": img.attrs.get("src") if img is not None else None,
            })
    return {
        "head_text": _strip(head.text()) if head is not None else None,
        "empty": empty,
        "reviews": reviews,
    }


def listing_fields(html: str | None, at: dict = _LISTING) -> dict:
    """``href`` of every product link that has one, in document order, repeats kept."""
    doc = parse(html)
    return {"hrefs": [a.attrs["href"] or "" for a in doc.find_all(*at["link"]) if "href" in a.attrs]}


class _TagCounter(HTMLParser):
    """Counts start tags by selector, without building a tree."""

    def __init__(self, selectors: list[tuple]):
        super().__init__(convert_charrefs=True)
        self.selectors, self.counts = selectors, [0] * len(selectors)

    def handle_starttag(self, tag, attrs):
        node = Element(tag, dict(attrs))
        if node.classes:
            for n, selector in enumerate(self.selectors):
                self.counts[n] += node.matches(*selector)


def count_matches(html: str | None, selectors: list[tuple]) -> dict:
    """How many elements of the page each selector matches, wherever they stand."""
    counter = _TagCounter(selectors)
    counter.feed(html or "")
    counter.close()
    return {"matches": counter.counts}

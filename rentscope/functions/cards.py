"""Listing cards of one search-result page.

Pages are split into tags and text by one regular expression, and a small
tree builder applies the HTML5 rules that card markup needs: void elements,
implied ends of paragraphs and list entries, which open elements an end tag may close,
self-closing slashes ignored outside inline drawings, and comments, templates and
raw text holding no elements of the page. Entities are decoded with the
standard library's HTML5 table. Spark's XML functions cannot be used
because the pages are not well-formed XML.

``parse_page`` is the per-page helper; ``parse_batches`` runs it over Arrow
batches inside ``mapInArrow``, so pages are parsed where they are read.
"""

from __future__ import annotations

import html as htmllib
import re
from collections.abc import Iterator
from html.entities import html5

import pyarrow as pa

CARD_CLASS = "listing__item"
FIELD_CLASSES = (
    ("address", "card__address"),
    ("title", "card__title"),
    ("location_text", "card__title--primary"),
    ("price_text", "card__price"),
    ("currency", "card__currency"),
    ("expenses_text", "card__expenses"),
)
ICON_CLASSES = (
    ("area_text", "basico1-icon-superficie_cubierta"),
    ("bedrooms_text", "basico1-icon-cantidad_dormitorios"),
)
UNSTRIPPED = frozenset({"location_text"})

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr"
                 .split())
# Start tags that close an open <p> (HTML5 "close a p element in button scope").
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search "
    "section summary table ul dd dt listing plaintext xmp".split())
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An end tag of these closes the nearest open element of its name in scope, with all inside it.
BLOCKS = CLOSES_P | SCOPE_BOUNDARY | {"button"}
# Their end tag closes them alone; blocks opened inside stay open.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# Elements whose content is text up to their own end tag.
RAW_TEXT = frozenset("script style textarea title xmp iframe noembed noframes".split())
NO_TEXT = frozenset(("script", "style", "template"))


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        c = self.attrs.get("class")
        return c.split() if c else []

    def iter(self) -> Iterator["Node"]:
        """Descendants in document order, excluding self and the contents of templates."""
        stack = [c for c in reversed(self.children) if type(c) is Node]
        while stack:
            n = stack.pop()
            yield n
            if n.children and n.tag != "template":
                stack.extend([c for c in reversed(n.children) if type(c) is Node])

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            elif n.tag not in NO_TEXT or n is self:
                stack.extend(reversed(n.children))
        return "".join(out)


# One attribute: name, then its double-quoted, single-quoted or bare value. A quote that never closes runs to
# the end of the page.
ATTR = re.compile(
    r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|([^\s"'>][^\s>]*+)|(?=>)))?+""")
# One token per match: a comment, a declaration or malformed end tag, an end tag or a start tag. Text lies between.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|" + re.sub(r"\((?!\?)", "(?:", ATTR.pattern) + r")*+)(?:>|\Z)", re.S)
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in RAW_TEXT}
ENTITY = re.compile(r"&(?:#\d+;?|#[xX][\da-fA-F]+;?|[a-zA-Z][a-zA-Z\d]*+(?:;|(?!=)))")
# Open elements beyond which a tag doesn't look for the one it closes, where these aren't SCOPE_BOUNDARY.
STOPS = ({"p": SCOPE_BOUNDARY | {"button"}, "li": SCOPE_BOUNDARY | {"ul", "ol"}}
         | dict.fromkeys("table tbody thead tfoot tr td th caption".split(), frozenset(("table", "template"))))
# Table parts that end where the next of their kind starts.
NEXT_PART = {"tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
# List entries that end where the next one starts, unless a block other than ITEM_HOLDERS stands between.
NEXT_ITEM = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}
ITEM_STOPS = BLOCKS - {"address", "div", "p"}
# Drawings follow XML's rules for "/>" and have no raw text, except inside the parts that hold page content again.
DRAWINGS = frozenset(("svg", "math"))
DRAWN_TEXT = frozenset(("foreignobject", "desc", "title"))


def _attribute_text(value: str) -> str:
    """The value with entities decoded; names without ``;`` stay before ``=``, letters and digits, as in links."""
    return ENTITY.sub(lambda m: htmllib.unescape(m[0]) if m[0][1] == "#" or m[0][1:] in html5 else m[0], value)


def _attrs(raw: str) -> dict:
    out: dict = {}
    for name, double, single, bare in ATTR.findall(raw):
        name = name.lower()
        if name not in out:
            value = double or single or bare
            out[name] = _attribute_text(value) if "&" in value else value
    return out


class TreeBuilder:
    """The element tree of a page, as far as card markup needs it."""

    def __init__(self):
        self.root = Node("#document", {}, None)
        self.open = [self.root]

    def _in_scope(self, tags, stops: frozenset = SCOPE_BOUNDARY) -> int:
        """Place of the innermost open element with one of the tags, or 0."""
        for i in range(len(self.open) - 1, 0, -1):
            t = self.open[i].tag
            if t in tags:
                return i
            if t in stops:
                break
        return 0

    def _close(self, i: int) -> None:
        if i:
            del self.open[i:]

    def in_drawing(self) -> bool:
        return self.open[self._in_scope(DRAWINGS | DRAWN_TEXT)].tag in DRAWINGS

    def text(self, text: str) -> None:
        self.open[-1].children.append(text)

    def start(self, tag: str, attrs: dict, ended: bool = False) -> None:
        """Add an element. ``ended`` tells that its tag closes it as well."""
        if tag in CLOSES_P:
            self._close(self._in_scope(("p",), STOPS["p"]))
        if tag in NEXT_ITEM:
            self._close(self._in_scope(NEXT_ITEM[tag], ITEM_STOPS))
        elif tag == "option" and self.open[-1].tag == "option":
            self.open.pop()
        elif tag in NEXT_PART:
            self._close(self._in_scope(NEXT_PART[tag], STOPS[tag]))
        elif tag == "a":
            self.end("a")
        elif tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self.open.pop()
        node = Node(tag, attrs, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID and not ended:
            self.open.append(node)

    def end(self, tag: str) -> None:
        if tag in HEADINGS:
            self._close(self._in_scope(HEADINGS))
        elif tag in FORMATTING:
            i = self._in_scope((tag,))
            if i and any(n.tag in BLOCKS for n in self.open[i + 1:]):
                del self.open[i]
            else:
                self._close(i)
        else:
            self._close(self._in_scope((tag,), STOPS.get(tag, SCOPE_BOUNDARY if tag in BLOCKS else BLOCKS)))


def build_tree(page: str) -> Node:
    tree, pos, page = TreeBuilder(), 0, page.replace("\r\n", "\n").replace("\r", "\n")
    while m := TOKEN.search(page, pos):
        if m.start() > pos:
            tree.text(htmllib.unescape(page[pos:m.start()]))
        pos = m.end()
        if m[2] is None or page[pos - 1] != ">":
            continue
        tag = m[2].lower()
        if m[1]:
            tree.end(tag)
            continue
        slash = page[pos - 2] == "/"
        drawn = (slash or tag in RAW_TEXT) and tree.in_drawing()
        tree.start(tag, _attrs(m[3]), slash and (drawn or tag in DRAWINGS))
        if tag in RAW_TEXT and not drawn:
            body = RAW_END[tag].search(page, pos)
            if tag not in NO_TEXT:
                tree.text(htmllib.unescape(page[pos:body.start()]))
            pos = body.start()
    if pos < len(page):
        tree.text(htmllib.unescape(page[pos:]))
    return tree.root


WANTED_CLASSES = frozenset(c for _, c in FIELD_CLASSES + ICON_CLASSES)


def _first_matches(card: Node) -> tuple[Node | None, dict]:
    """The card's first anchor and first descendant per wanted class, in one walk."""
    anchor = None
    found: dict = {}
    for n in card.iter():
        if anchor is None and n.tag == "a":
            anchor = n
        c = n.attrs.get("class")
        if c:
            for token in c.split():
                if token in WANTED_CLASSES and token not in found:
                    found[token] = n
    return anchor, found


def _value(node: Node | None, strip: bool) -> str | None:
    if node is None:
        return None
    t = node.text()
    return t.strip() if strip else t


def card_fields(card: Node) -> dict:
    anchor, found = _first_matches(card)
    row = {"has_anchor": anchor is not None,
           "id": anchor.attrs.get("data-item-card") if anchor is not None else None,
           "href": anchor.attrs.get("href") if anchor is not None else None}
    for name, cls in FIELD_CLASSES:
        row[name] = _value(found.get(cls), name not in UNSTRIPPED)
    for name, cls in ICON_CLASSES:
        icon = found.get(cls)
        span = None
        if icon is not None and icon.parent is not None:
            span = next((n for n in icon.parent.iter() if n.tag == "span"), None)
        row[name] = _value(span, True)
    return row


def parse_page(html: str | None) -> list[dict]:
    """One dict per listing card of the page, in document order."""
    if not html:
        return []
    return [card_fields(n) for n in build_tree(html).iter()
            if n.tag == "div" and CARD_CLASS in n.classes()]


PAGE_COLUMNS = ("page_id", "region", "run_id", "page_no", "url", "fetched_at")
#: Pages whose text and cards a task holds as Python objects at a time.
PAGES_AT_ONCE = 50


def parse_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema
                  ) -> Iterator[pa.RecordBatch]:
    """Cards of every page in the batches, plus one marker row per page.

    The marker row has ``card_pos`` NULL; it lets a page without cards take
    part in choosing the latest usable attempt of a page. However many pages a
    batch has, their cards are handed on after every few pages.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield _parse_rows(batch.slice(start, PAGES_AT_ONCE), schema)
        # Let go of these pages before the next batch is read.
        del batch


def _parse_rows(pages: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    cols = {name: pages.column(name).to_pylist() for name in (*PAGE_COLUMNS, "html")}
    out: dict[str, list] = {f.name: [] for f in schema}
    for i in range(pages.num_rows):
        page = {c: cols[c][i] for c in PAGE_COLUMNS}
        rows = [dict(card_pos=None)] + [
            dict(card_pos=pos, **fields) for pos, fields in enumerate(parse_page(cols["html"][i]))]
        for r in rows:
            for f in schema:
                out[f.name].append(page[f.name] if f.name in page else r.get(f.name))
    return pa.RecordBatch.from_pydict(out, schema=schema)

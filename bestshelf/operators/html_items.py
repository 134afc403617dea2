"""Per-page listing extraction, run inside ``mapInArrow`` on executors.

Spark has no HTML parser (its ``xpath`` functions need well-formed XML,
which captured pages are not), so this module builds a light element tree
per page with a small tokenizer (regular expressions plus
HTML's implied-end rules for ``li`` and ``p``) and reads the listing
items out of it.  It is deliberately small: together with the tag reader it
uses, it can be shipped to executors by value.

Layout of a listing page (all positions count element children of one tag):

* items are the ``li`` children of the ``ul`` children of the second ``div``
  child of ``div#container``; with several lists, item *i* comes from the
  first list that has an *i*-th item;
* an ``li`` ends at its end tag, the next ``li`` or an enclosing end tag; an
  ``li`` still open when the document ends (a cut-off page) is ignored;
* ``rank``: text of the first ``span`` child of the first ``div`` child of an
  ``a`` inside the item; ``name``: first ``p`` child of the second ``div``
  child of such an ``a``;
* prices: text of the first ``span`` carrying both class tokens ``text`` and
  ``text__value`` whose parent is a ``div`` with class token
  ``box__price-original`` (original) or ``box__price-seller`` (sale);
* rendered text drops tags, decodes entities, collapses white-space runs to
  one space and trims; script and style text is left out.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa

from bestshelf.operators.markup import TagReader

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split())
HIDDEN_TEXT_TAGS = frozenset({"script", "style", "template", "noscript"})
# Start tags that implicitly close an open <p>.
P_CLOSING_TAGS = frozenset(
    ("address article aside blockquote details dialog dir div dl fieldset figcaption "
     "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
     "section table ul").split())
# Elements that bound the search for an open <li> or <p> to close.
LI_SCOPE_STOP = frozenset({"ul", "ol", "menu", "table", "td", "th", "body", "html", "template"})
P_SCOPE_STOP = frozenset({"table", "td", "th", "button", "body", "html", "template",
                          "caption", "object", "marquee", "applet"})


class Element:
    """One element of the page tree; ``children`` mixes Elements and text."""

    __slots__ = ("tag", "raw_attrs", "_attrs", "parent", "children", "order", "complete")

    def __init__(self, tag, raw_attrs, parent, order):
        self.tag = tag
        self.raw_attrs = raw_attrs
        self._attrs = None
        self.parent = parent
        self.children = []
        self.order = order
        self.complete = False

    @property
    def attrs(self):
        # Attributes are parsed on first use; most elements never need them.
        if self._attrs is None:
            self._attrs = _attributes(self.raw_attrs)
        return self._attrs

    def child_elements(self, tag):
        return [c for c in self.children if isinstance(c, Element) and c.tag == tag]

    def nth_child(self, tag, n):
        seen = 0
        for c in self.children:
            if isinstance(c, Element) and c.tag == tag:
                seen += 1
                if seen == n:
                    return c
        return None

    def iter_descendants(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def classes(self):
        value = self.attrs.get("class")
        return set(value.split()) if value else set()


def rendered_text(element):
    """Text as shown: tags dropped, white space collapsed, trimmed."""
    parts = []
    stack = [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag not in HIDDEN_TEXT_TAGS:
            stack.extend(reversed(node.children))
    return " ".join("".join(parts).split())


_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW_END = {t: re.compile(r"</%s[\s/>]" % t, re.I) for t in ("script", "style")}
_RCDATA_END = {t: re.compile(r"</%s[\s/>]" % t, re.I) for t in ("title", "textarea")}


def _attributes(raw):
    attrs = {}
    if raw:
        for m in _ATTR.finditer(raw):
            key = m.group(1).lower()
            if key not in attrs:
                value = m.group(2)
                if value is None:
                    value = m.group(3)
                if value is None:
                    value = m.group(4) or ""
                attrs[key] = unescape(value) if "&" in value else value
    return attrs


class _TreeBuilder:
    """Tokenizes markup and builds the element tree with HTML's implied ends.

    Open ``p`` and ``li`` elements are counted, so the implied-end search
    up the stack only runs when one is actually open.
    """

    def __init__(self):
        self.root = Element("#document", "", None, 0)
        self.root.complete = True
        self.stack = [self.root]
        self.count = 0
        self.divs_with_id = []
        self.open_p = 0
        self.open_li = 0

    def _pop_to(self, index):
        # Close stack[index] and everything opened inside it.
        stack = self.stack
        while len(stack) > index:
            node = stack.pop()
            node.complete = True
            if node.tag == "p":
                self.open_p -= 1
            elif node.tag == "li":
                self.open_li -= 1

    def _close_open(self, target, scope_stop):
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            t = stack[i].tag
            if t == target:
                self._pop_to(i)
                return
            if t in scope_stop:
                return

    def start(self, tag, raw_attrs):
        if tag == "li" and self.open_li:
            self._close_open("li", LI_SCOPE_STOP)
        if self.open_p and tag in P_CLOSING_TAGS:
            self._close_open("p", P_SCOPE_STOP)
        self.count += 1
        parent = self.stack[-1]
        element = Element(tag, raw_attrs, parent, self.count)
        parent.children.append(element)
        if tag == "div" and raw_attrs and "id" in raw_attrs:
            self.divs_with_id.append(element)
        if tag in VOID_TAGS:
            element.complete = True
        else:
            self.stack.append(element)
            if tag == "p":
                self.open_p += 1
            elif tag == "li":
                self.open_li += 1
        return element

    def end(self, tag):
        stack = self.stack
        if stack[-1].tag == tag and len(stack) > 1:
            self._pop_to(len(stack) - 1)
            return
        for i in range(len(stack) - 2, 0, -1):
            if stack[i].tag == tag:
                self._pop_to(i)
                return

    def feed(self, html):
        pos = 0
        n = len(html)
        find = html.find
        read_tag = TagReader(html).read
        while pos < n:
            lt = find("<", pos)
            if lt < 0:
                text = html[pos:]
                self.stack[-1].children.append(unescape(text) if "&" in text else text)
                return
            if lt > pos:
                text = html[pos:lt]
                self.stack[-1].children.append(unescape(text) if "&" in text else text)
            found = read_tag(lt)
            if found is None:
                if html.startswith("<!--", lt):
                    close = find("-->", lt + 4)
                    pos = n if close < 0 else close + 3
                elif lt + 1 < n and html[lt + 1] in "!?":
                    close = find(">", lt)
                    pos = n if close < 0 else close + 1
                else:
                    self.stack[-1].children.append("<")
                    pos = lt + 1
                continue
            closing, tag, raw_attrs, pos = found
            if not tag.islower():
                tag = tag.lower()
            if closing:
                self.end(tag)
                continue
            element = self.start(tag, raw_attrs)
            ender = _RAW_END.get(tag) or _RCDATA_END.get(tag)
            if ender is not None:
                close = ender.search(html, pos)
                body_end = n if close is None else close.start()
                text = html[pos:body_end]
                if text:
                    if tag in _RCDATA_END and "&" in text:
                        text = unescape(text)
                    element.children.append(text)
                if close is None:
                    return
                gt = find(">", close.start())
                pos = n if gt < 0 else gt + 1
                if self.stack[-1] is element:
                    self._pop_to(len(self.stack) - 1)


def parse_page(html):
    """Parse markup, however broken or cut off, into a tree.

    Returns the document root and the ``div`` elements that carry an ``id``
    attribute, in document order.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.root, builder.divs_with_id


def _anchor_child(anchor, div_index, child_tag):
    div = anchor.nth_child("div", div_index)
    return None if div is None else div.nth_child(child_tag, 1)


def _price_kind(span, boxes):
    parent = span.parent
    if parent is None or parent.tag != "div":
        return None
    # Cheap text checks first; class lists are parsed only for candidates.
    if "text__value" not in span.raw_attrs or "box__price" not in parent.raw_attrs:
        return None
    if not {"text", "text__value"} <= span.classes():
        return None
    classes = parent.classes()
    for i, box in enumerate(boxes):
        if box in classes:
            return i
    return None


def page_items(html, container_id="container", list_div=2):
    """The complete items of a page, in position order (no cap applied)."""
    if not html:
        return []
    _, divs = parse_page(html)
    lists = []
    for node in divs:
        if node.attrs.get("id") == container_id:
            holder = node.nth_child("div", list_div)
            if holder is not None:
                for ul in holder.child_elements("ul"):
                    lists.append([li for li in ul.child_elements("li") if li.complete])
    items = []
    longest = max((len(x) for x in lists), default=0)
    for i in range(longest):
        for lis in lists:
            if len(lis) > i:
                items.append(lis[i])
                break
    return items


PRICE_BOXES = ("box__price-original", "box__price-seller")


def item_fields(item):
    """(rank, name, original_price, sale_price, href) of one item; None when absent.

    One walk over the item in document order; each field takes its first
    match.
    """
    rank = name = href = None
    prices = [None, None]
    seen_anchor = False
    for node in item.iter_descendants():
        tag = node.tag
        if tag == "a":
            if not seen_anchor:
                seen_anchor = True
                href = node.attrs.get("href")
            if rank is None:
                hit = _anchor_child(node, 1, "span")
                if hit is not None:
                    rank = rendered_text(hit)
            if name is None:
                hit = _anchor_child(node, 2, "p")
                if hit is not None:
                    name = rendered_text(hit)
        elif tag == "span" and (prices[0] is None or prices[1] is None):
            kind = _price_kind(node, PRICE_BOXES)
            if kind is not None and prices[kind] is None:
                prices[kind] = rendered_text(node)
    return rank, name, prices[0], prices[1], href


ITEM_COLUMNS = (
    ("position", pa.int32()),
    ("items_found", pa.int32()),
    ("rank", pa.string()),
    ("name", pa.string()),
    ("original_price", pa.string()),
    ("sale_price", pa.string()),
    ("href", pa.string()),
)


def make_batch_extractor(key_columns, html_column, max_items):
    """Build the ``mapInArrow`` function: pages in, one row per item out.

    Each page yields its first ``max_items`` items (positions from 1); a page
    without items yields one row with a null position.  ``items_found`` is
    the uncapped item count of the page, null if the page could not be parsed.
    Key columns are copied through.
    """

    def extract(batches):
        for batch in batches:
            html_values = batch.column(html_column).to_pylist()
            source_rows = []
            cols = {name: [] for name, _ in ITEM_COLUMNS}
            for row, html in enumerate(html_values):
                try:
                    items = page_items(html)
                    found = len(items)
                except Exception:  # reported as the page's reject reason
                    items, found = [], None
                kept = items[:max_items]
                if not kept:
                    source_rows.append(row)
                    cols["position"].append(None)
                    cols["items_found"].append(found)
                    for name in ("rank", "name", "original_price", "sale_price", "href"):
                        cols[name].append(None)
                    continue
                for pos, item in enumerate(kept, start=1):
                    rank, name, original, sale, href = item_fields(item)
                    source_rows.append(row)
                    cols["position"].append(pos)
                    cols["items_found"].append(found)
                    cols["rank"].append(rank)
                    cols["name"].append(name)
                    cols["original_price"].append(original)
                    cols["sale_price"].append(sale)
                    cols["href"].append(href)
            keys = batch.select(list(key_columns)).take(pa.array(source_rows, pa.int64()))
            arrays = list(keys.columns) + [pa.array(cols[n], t) for n, t in ITEM_COLUMNS]
            names = list(key_columns) + [n for n, _ in ITEM_COLUMNS]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return extract

"""A slow, independent statement of the listing-extraction rules for tests.

Built on the standard library's ``html.parser`` with its own small tree, so
it shares no tokenizing code with the library's extractor.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta",
        "param", "source", "track", "wbr"}
CLOSES_P = set(("address article aside blockquote details dialog dir div dl fieldset "
                "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main "
                "menu nav ol p pre section table ul").split())
LI_STOP = {"ul", "ol", "menu", "table", "td", "th", "body", "html", "template"}
P_STOP = {"table", "td", "th", "button", "body", "html", "template", "caption", "object",
          "marquee", "applet"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.kids = []
        self.done = False


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.root.done = True
        self.open = [self.root]

    def _close(self, i):
        while len(self.open) > i:
            self.open.pop().done = True

    def _implied(self, target, stop):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == target:
                self._close(i)
                return
            if self.open[i].tag in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self._implied("li", LI_STOP)
        if tag in CLOSES_P:
            self._implied("p", P_STOP)
        node = Node(tag, {k: v or "" for k, v in attrs}, self.open[-1])
        self.open[-1].kids.append(node)
        if tag in VOID:
            node.done = True
        else:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._close(i)
                return

    def handle_data(self, data):
        self.open[-1].kids.append(data)


def _walk(node):
    for k in node.kids:
        if isinstance(k, Node):
            yield k
            yield from _walk(k)


def _text(node):
    out = []

    def go(n):
        for k in n.kids:
            if isinstance(k, str):
                out.append(k)
            elif k.tag not in ("script", "style", "template", "noscript"):
                go(k)
    go(node)
    return " ".join("".join(out).split())


def _kids(node, tag):
    return [k for k in node.kids if isinstance(k, Node) and k.tag == tag]


def _classes(node):
    return set(node.attrs.get("class", "").split())


def extract(html):
    """[(rank, name, original_price, sale_price)] for positions 1..200 (uncapped count too)."""
    if not html:
        return [], 0
    b = Builder()
    try:
        b.feed(html)
        b.close()
    except Exception:
        pass
    lists = []
    for node in _walk(b.root):
        if node.tag == "div" and node.attrs.get("id") == "container":
            divs = _kids(node, "div")
            if len(divs) >= 2:
                for ul in _kids(divs[1], "ul"):
                    lists.append([li for li in _kids(ul, "li") if li.done])
    items = []
    for i in range(max((len(x) for x in lists), default=0)):
        for lis in lists:
            if len(lis) > i:
                items.append(lis[i])
                break
    rows = []
    for li in items[:200]:
        rank = name = None
        prices = {"box__price-original": None, "box__price-seller": None}
        for a in (n for n in _walk(li) if n.tag == "a"):
            divs = _kids(a, "div")
            if rank is None and divs and _kids(divs[0], "span"):
                rank = _text(_kids(divs[0], "span")[0])
            if name is None and len(divs) >= 2 and _kids(divs[1], "p"):
                name = _text(_kids(divs[1], "p")[0])
        for span in (n for n in _walk(li) if n.tag == "span"):
            parent = span.parent
            if parent.tag == "div" and {"text", "text__value"} <= _classes(span):
                for box in prices:
                    if box in _classes(parent) and prices[box] is None:
                        prices[box] = _text(span)
        rows.append((rank, name, prices["box__price-original"], prices["box__price-seller"]))
    return rows, len(items)

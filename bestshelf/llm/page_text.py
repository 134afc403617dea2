"""The main text of web pages, by wrappers learned from pages of the same host.

A page is read once into the tree of its blocks, in which equal neighbours are folded into
one.  The trees of a host are matched against its most frequent one (simple tree matching:
the heaviest pairing of children that keeps their order).  A place of the matched tree that
holds the same text on all pages belongs to the host's template; places that vary are
content, unless their element is a menu, a footer, an advert or the like.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bestshelf.operators.markup import TagReader
from bestshelf.session import new_run_dir
from bestshelf.sources.pages import spread_for_parsing
from bestshelf.sources.tables import read_table

#: A template is learned from at least so many different pages of a host.
LEAST_PAGES = 10
#: Elements nested deeper are taken as neighbours, as browsers do.
MAX_DEPTH = 256
#: Characters of page templates that are sent to every task; more are joined.
BROADCAST_CHARACTERS = 64_000_000

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never shown as text of the page.
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe math noscript object option script select style svg template "
    "textarea title video".split())
#: Start tags that end an open element of these tags, up to the element around both.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}}
ENCLOSING_TAGS = frozenset("article body div dl html main menu ol section table ul".split())
#: Elements that are not part of an article, by tag or by a word of their class, id or role.
SIDE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer form login menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo replies share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Headers of the page; inside an article they hold its title.
HEADER_WORDS = frozenset({"header", "masthead"})
ARTICLE_TAGS = frozenset({"article", "main"})

_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# "has-sidebar" says something about the page around a sidebar.
_LABEL_WORD = re.compile(r"(?:(?:has|with|without|no)[-_])?[a-z]+")


def _signature(tag: str, attributes: str, known: dict) -> str:
    """The tag with the words of its class, id and role, without numbers."""
    key = tag, attributes
    if key not in known:
        words = {w for m in _LABELS.finditer(attributes) for v in m.groups() if v
                 for w in _LABEL_WORD.findall(v.lower())}
        if len(known) > 100_000:
            known.clear()
        known[key] = " ".join([tag, *sorted(words)])
    return known[key]


class _Page:
    """The blocks of a page and the folded tree they lie in.

    Trees are numbers of ``shapes``: a signature and the numbers of the children.  Text is a
    child of its own, shape 0.
    """

    def __init__(self, html: str, known: dict):
        self.shapes, self.numbers = [("#", ())], {}
        self.texts = []
        # Open elements: tag, signature, children as (shape, places of their texts).
        self.open = [("", "", [])]
        self.pieces = []
        self._read(html, known)
        self._end_text()
        while len(self.open) > 1:
            self._close()
        self.root, self.places = self._fold(self.open[0])

    def _end_text(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            self.pieces = []
            if text:
                self.open[-1][2].append((0, [[len(self.texts)]]))
                self.texts.append(text)

    def _fold(self, element):
        """The element's shape, and for each place in it the numbers of its texts."""
        shapes, places = [], []
        previous = None
        for shape, texts in element[2]:
            if shape == previous:
                for old, new in zip(places[-len(texts):], texts):
                    old.extend(new)
            else:
                shapes.append(shape)
                places.extend(texts)
            previous = shape
        shape = element[1], tuple(shapes)
        if shape not in self.numbers:
            self.numbers[shape] = len(self.shapes)
            self.shapes.append(shape)
        return self.numbers[shape], places

    def _close(self) -> None:
        shape, places = self._fold(self.open.pop())
        if places:
            self.open[-1][2].append((shape, places))

    def _start(self, tag: str, signature: str) -> None:
        self._end_text()
        if self.open[-1][0] == "p":
            self._close()
        ended = IMPLIED_ENDS.get(tag)
        if ended:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in ended:
                    while len(self.open) > depth:
                        self._close()
                elif self.open[depth][0] in ENCLOSING_TAGS:
                    break
        if tag != "hr" and len(self.open) < MAX_DEPTH:
            self.open.append((tag, signature, []))

    def _end(self, tag: str) -> None:
        self._end_text()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                while len(self.open) > depth:
                    self._close()
                return

    def _read(self, html: str, known: dict) -> None:
        reader, find, pos, endless = TagReader(html), html.find, 0, set()
        while pos < len(html):
            lt = find("<", pos)
            text = html[pos:] if lt < 0 else html[pos:lt]
            if text:
                self.pieces.append(unescape(text) if "&" in text else text)
            if lt < 0:
                return
            tag = reader.read(lt)
            if tag is None:
                if html.startswith("<!--", lt):
                    close = find("-->", lt + 4)
                    pos = len(html) if close < 0 else close + 3
                elif html[lt + 1:lt + 2] in ("!", "?", "/") and lt + 1 < len(html):
                    close = find(">", lt)
                    pos = len(html) if close < 0 else close + 1
                else:
                    self.pieces.append("<")
                    pos = lt + 1
                continue
            slash, name, attributes, pos = tag
            name = name.lower()
            if name in BLOCK_TAGS:
                if slash:
                    self._end(name)
                else:
                    self._start(name, _signature(name, attributes, known))
            elif name == "br":
                self.pieces.append(" ")
            elif name in HIDDEN_TAGS and not slash and name not in endless:
                close = re.compile(rf"</{name}[\s/>]", re.I).search(html, pos)
                if close is not None:
                    pos = close.start()
                elif name in ("script", "style", "textarea", "title"):
                    return
                else:
                    endless.add(name)


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow``: page columns with html last; its blocks instead of html.

    ``places`` says for every text which place of the tree holds it, ``digests`` has one
    number for the whole text of every place.
    """
    known = {}
    for batch in batches:
        trees, places, texts, digests = [], [], [], []
        for html in batch.column(batch.num_columns - 1):
            page = _Page(html.as_py() or "", known)
            trees.append(json.dumps([page.root, page.shapes], separators=(",", ":")))
            texts.append(page.texts)
            held = [0] * len(page.texts)
            for place, numbers in enumerate(page.places):
                for number in numbers:
                    held[number] = place
            places.append(held)
            digests.append([int.from_bytes(blake2b("\n".join(page.texts[i] for i in numbers).encode(
                "utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)
                for numbers in page.places])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(trees, pa.string()), pa.array(places, pa.list_(pa.int32())),
             pa.array(texts, pa.list_(pa.string())), pa.array(digests, pa.list_(pa.int64()))],
            names=[*batch.schema.names[:-1], "tree", "places", "texts", "digests"])


class TreeMatch:
    """Simple tree matching of two folded trees."""

    def __init__(self, left: str, right: str):
        (self.left_root, self.left), (self.right_root, self.right) = json.loads(left), json.loads(right)
        self.left_sizes, self.right_sizes = self._sizes(self.left), self._sizes(self.right)
        self.scores = {}

    @staticmethod
    def _sizes(shapes) -> list[int]:
        """Texts in each shape; children come before their parents."""
        sizes = []
        for signature, children in shapes:
            sizes.append(1 if signature == "#" else sum(sizes[c] for c in children))
        return sizes

    def score(self, a: int, b: int) -> int:
        """Elements of the largest match with ``a`` on ``b``; 0 if they differ themselves."""
        if self.left[a][0] != self.right[b][0]:
            return 0
        if (a, b) not in self.scores:
            self.scores[a, b] = 1 + int(self._reach(self.left[a][1], self.right[b][1])[-1])
        return self.scores[a, b]

    def _reach(self, rows, columns) -> np.ndarray:
        """The best score of all ``rows`` with the first 0, 1, ... of ``columns``."""
        best = np.zeros(len(columns) + 1, np.int64)
        weights = {}
        for a in rows:
            if a not in weights:
                row = {b: self.score(a, b) for b in dict.fromkeys(columns)}
                weights[a] = np.array([row[b] for b in columns], np.int64)
            best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weights[a]))
        return best

    def _pairs(self, rows, columns, row=0, column=0) -> Iterator[tuple[int, int]]:
        """Matched children as places in both lists, in memory that grows with their length."""
        if not rows or not columns:
            return
        if len(rows) == 1:
            scores = [self.score(rows[0], b) for b in columns]
            if max(scores) > 0:
                yield row, column + scores.index(max(scores))
            return
        half = len(rows) // 2
        split = int(np.argmax(self._reach(rows[:half], columns)
                              + self._reach(rows[half:][::-1], columns[::-1])[::-1]))
        yield from self._pairs(rows[:half], columns[:split], row, column)
        yield from self._pairs(rows[half:], columns[split:], row + half, column + split)

    def places(self) -> list[int]:
        """For every place of the left tree its place in the right one, or -1."""
        found = [-1] * self.left_sizes[self.left_root]
        todo = [(self.left_root, 0, self.right_root, 0)]
        while todo:
            a, start_a, b, start_b = todo.pop()
            if self.left[a][0] != self.right[b][0]:
                continue
            if self.left[a][0] == "#":
                found[start_a] = start_b
                continue
            left, right = self.left[a][1], self.right[b][1]
            starts_a = np.cumsum([start_a, *(self.left_sizes[c] for c in left)]).tolist()
            starts_b = np.cumsum([start_b, *(self.right_sizes[c] for c in right)]).tolist()
            todo += [(left[i], starts_a[i], right[j], starts_b[j]) for i, j in self._pairs(left, right)]
        return found


def _match_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow``: host, tree_key, tree, pivot in; the pivot's places instead of it out."""
    for batch in batches:
        matched = [list(range(TreeMatch(p, p).left_sizes[json.loads(p)[0]])) if t == p
                   else TreeMatch(t, p).places()
                   for t, p in zip(batch.column("tree").to_pylist(), batch.column("pivot").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(matched, pa.list_(pa.int32()))],
            names=["host", "tree_key", "tree", "matched"])


def content_places(tree: str, template: set[int]) -> str:
    """A 1 for every place of the tree that holds content, else 0.

    If a page has articles outside menus, adverts and the like, only they are content.
    A page whose text would all be template keeps it.
    """
    root, shapes = json.loads(tree)
    has_article, roles = [], []
    for signature, children in shapes:
        has_article.append(signature.split(" ")[0] in ARTICLE_TAGS or any(has_article[c] for c in children))
    todo = [(root, False, False)]
    while todo:
        shape, inside, aside = todo.pop()
        signature, children = shapes[shape]
        if signature == "#":
            roles.append(0 if aside else 2 if inside else 1)
            continue
        tag, *words = signature.split(" ")
        if tag in ARTICLE_TAGS and not SIDE_WORDS.intersection(words):
            inside = True
        elif tag not in ("html", "body"):
            side = tag in SIDE_TAGS or not SIDE_WORDS.isdisjoint(words)
            header = not inside and (tag == "header" or not HEADER_WORDS.isdisjoint(words))
            aside = aside or ((side or header) and not has_article[shape]) or (
                tag in ARTICLE_TAGS and side)
        todo += [(c, inside, aside) for c in reversed(children)]
    wanted = max(roles, default=0)
    kept = [role == wanted > 0 for role in roles]
    varying = [k and place not in template for place, k in enumerate(kept)]
    return "".join("1" if k else "0" for k in (varying if any(varying) else kept))


def _choose_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow``: host, tree_key, tree, matched, template in; host, tree_key, content out."""
    for batch in batches:
        rows = batch.select(["tree", "matched", "template"]).to_pylist()
        content = []
        for row in rows:
            template = set(row["template"] or ())
            content.append(content_places(
                row["tree"], {i for i, place in enumerate(row["matched"]) if place in template}))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(content, pa.string())],
                                         names=["host", "tree_key", "content"])


def _host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1))


def _broadcast_if_light(df: DataFrame, text: str) -> DataFrame:
    size = df.agg(F.sum(F.length(text) + 100)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_CHARACTERS else df


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html") -> DataFrame:
    """page_id, url, text and n_chars of every page row.

    ``text`` has the blocks of the article in page order, with two line ends between them;
    white space in a block is one space.  It is empty for null, empty and textless pages.
    Pages without a URL count as one host.  Rows may repeat and ids be missing; other
    columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        _host(url_col).alias("host"), F.col(html_col).alias("html"))
    run = new_run_dir(spark, "page-text")
    schema = (rows.drop("html").schema.add("tree", T.StringType())
              .add("places", T.ArrayType(T.IntegerType())).add("texts", T.ArrayType(T.StringType()))
              .add("digests", T.ArrayType(T.LongType())))
    (spread_for_parsing(rows).mapInArrow(_read_pages, schema)
     .withColumn("tree_key", F.md5("tree")).write.parquet(f"{run}/blocks"))
    blocks = spark.read.parquet(f"{run}/blocks")

    trees = blocks.groupBy("host", "tree_key").agg(F.first("tree").alias("tree"),
                                                   F.count(F.lit(1)).alias("n"))
    pivots = trees.groupBy("host").agg(F.max_by("tree", F.struct("n", "tree_key")).alias("pivot"))
    (trees.join(_broadcast_if_light(pivots, "pivot"), "host")
     .select("host", "tree_key", "tree", "pivot")
     .mapInArrow(_match_trees, "host string, tree_key string, tree string, matched array<int>")
     .write.parquet(f"{run}/matches"))
    matches = spark.read.parquet(f"{run}/matches")

    held = (blocks.select("host", "tree_key", F.posexplode("digests").alias("place", "digest"))
            .groupBy("host", "tree_key", "place")
            .agg(F.min("digest").alias("low"), F.max("digest").alias("high"),
                 F.count(F.lit(1)).alias("n")))
    known = (blocks.select("host", F.xxhash64("digests").alias("page")).distinct()
             .groupBy("host").count().where(F.col("count") >= LEAST_PAGES).select("host"))
    placed = matches.select("host", "tree_key", F.posexplode("matched").alias("place", "pivot_place"))
    template = (held.join(placed, ["host", "tree_key", "place"]).where("pivot_place >= 0")
                .groupBy("host", "pivot_place")
                .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
                .where((F.col("low") == F.col("high")) & (F.col("n") >= LEAST_PAGES))
                .join(known, "host", "left_semi")
                .groupBy("host").agg(F.collect_list("pivot_place").alias("template")))
    (matches.join(template, "host", "left").select("host", "tree_key", "tree", "matched", "template")
     .mapInArrow(_choose_content, "host string, tree_key string, content string")
     .write.parquet(f"{run}/content"))
    content = _broadcast_if_light(spark.read.parquet(f"{run}/content"), "content")

    kept = F.filter(F.arrays_zip("places", "texts"), lambda block: F.substr(
        "content", block["places"] + 1, F.lit(1)) == "1")
    text = F.array_join(F.transform(kept, lambda block: block["texts"]), "\n\n")
    return (blocks.join(content, ["host", "tree_key"]).select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return main_text(read_table(spark, data_dir, "pages"))

"""Main text of web pages: wrappers learnt by aligning the element trees of pages of one host."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.common import cut_lineage, whole_groups
from gondola.operators.joins import join_catalogue

# Elements that run on in the text of the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind ends, if they are still open.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split())
# Elements and names of classes, ids and roles that never hold the article.
NOT_CONTENT = frozenset(
    "head title nav footer header aside form button select option menu dialog object applet canvas svg audio video "
    "ad ads adv advert advertisement advertising adsense banner sponsor sponsored promo promotion cookie cookies consent "
    "gdpr notice notices notification alert popup modal overlay sidebar menubar navbar navigation breadcrumb breadcrumbs "
    "comment comments reply replies respond disqus discussion share sharing social related recommended newsletter "
    "subscribe subscription signup login search searchbox pagination pager toolbar widget complementary contentinfo "
    "hidden".split())
# Parts of a class name that tell of a state, as in has-sidebar or comments-open; such a name doesn't tell what the element holds.
STATES = frozenset("has have no not non with without open opened closed enabled disabled overflow visible is".split())
# Adverts within a line of text.
INLINE_ADVERTS = frozenset("ad ads adv advert advertisement advertising adsense sponsor sponsored promo hidden".split())
# Elements nested deeper hang on their ancestor at this depth, which keeps templates shallow.
MAX_DEPTH = 60
MIN_PAGES = 3
# Groups in which the templates of one host are merged first.
MERGE_GROUPS = 32
# Headings of sections; one in every article stays when its section varies.
HEADINGS = frozenset(("h2", "h3", "h4", "h5", "h6"))
MAIN_PARTS = frozenset(("article", "main", "h1"))
# Share of a word that one of the template counts for when the article's element is looked for.
TEMPLATE_WEIGHT = 0.01

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)


@lru_cache(10_000)
def _label(tag: str, attributes: str) -> str:
    """Element name with the words of its class, id and role, without numbers; names of states keep no word of NOT_CONTENT."""
    names = set()
    for name in (n for m in _NAMES.findall(attributes) for n in "".join(m).lower().split()):
        words = set(re.split(r"[^a-z]+", name)) - {""}
        names |= words if words.isdisjoint(STATES) else words - NOT_CONTENT
    return " ".join([tag, *sorted(names), *(["hidden"] if _HIDDEN.search(attributes) else [])])


def read_page(html: str) -> tuple[tuple[tuple[int, str], ...], list[tuple[int, str]]]:
    """Element tree and text blocks of a page.

    The tree lists (parent, label) for each node from the root on; neighbours
    with equal labels share a node, so that any number of paragraphs is one.
    Blocks are (node, text) in page order.
    """
    nodes: list[tuple[int, str]] = [(-1, "html")]
    latest: list[int] = [-1]
    open_: list[tuple[str, int]] = [("html", 0)]
    blocks: list[tuple[int, str]] = []
    text: list[str] = []
    # An advert within a line: its tag, how many of these are open, and how many blocks were open around it.
    advert, inner, around = "", 0, 0

    def flush() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            if block:
                blocks.append((open_[-1][1], block))
            text.clear()

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at and not (advert and len(open_) == around):
            text.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == advert:
                inner += -1 if m[2] else 1
                advert = advert if inner else ""
            elif not (advert or m[2] or tag in VOID) and m[4] and not INLINE_ADVERTS.isdisjoint(_label(tag, m[4]).split(" ")[1:]):
                advert, inner, around = tag, 1, len(open_)
            continue
        flush()
        if m[2]:
            place = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), 0)
            if place:
                del open_[place:]
            if len(open_) < around:
                advert, around = "", 0
            continue
        if tag in ("html", "body") or tag in VOID:
            continue
        ending = SELF_ENDING.get(tag, ())
        while len(open_) > 1 and (open_[-1][0] in ending or open_[-1][0] == "p" and tag in ENDS_PARAGRAPH):
            open_.pop()
        parent, label = open_[-1][1], _label(tag, m[4])
        if advert or len(open_) > MAX_DEPTH and not _trust(nodes[parent][1]):
            label += " hidden"
        if len(open_) > MAX_DEPTH:
            parent = open_[MAX_DEPTH - 1][1]
        last = latest[parent]
        if last < 0 or nodes[last][1] != label:
            last = latest[parent] = len(nodes)
            nodes.append((parent, label))
            latest.append(-1)
        open_.append((tag, last))
    if not advert:
        text.append(html[at:])
    flush()
    return tuple(nodes), blocks


class Node:
    """A slot of the template: pages that have it, its text if constant, its words, and the slots below.

    A constant slot also has the digests of up to MIN_PAGES different pages with it.
    """

    __slots__ = ("label", "pages", "text", "words", "below", "constant", "seen")

    def __init__(self, label: str, pages: int = 0, text: str = "", words: int = 0, below: list | None = None,
                 constant: bool = False, seen: list[str] | None = None) -> None:
        self.label, self.pages, self.text, self.words = label, pages, text, words
        self.below, self.constant, self.seen = below if below is not None else [], constant, seen or []

    def dump(self) -> list:
        return [self.label, self.pages, self.text, self.words, [b.dump() for b in self.below], self.constant,
                self.seen]

    @staticmethod
    def load(data: list) -> Node:
        return Node(*data[:4], [Node.load(b) for b in data[4]], *data[5:])


VARIES = "*"


def _digest(texts: list[str]) -> str:
    return blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).hexdigest()


def page_digest(nodes: tuple[tuple[int, str], ...], blocks: list[tuple[int, str]]) -> str:
    """Identity of a page by its text without menus, advertisements and the like, which differ between copies."""
    trusted: list[bool] = []
    for parent, label in nodes:
        trusted.append((parent < 0 or trusted[parent]) and bool(_trust(label)))
    return _digest([text for k, text in blocks if trusted[k]] or [text for _, text in blocks])


def page_tree(nodes: tuple[tuple[int, str], ...], blocks: list[tuple[int, str]]) -> Node:
    texts: dict[int, list[str]] = {}
    for k, text in blocks:
        texts.setdefault(k, []).append(text)
    made, page = [], [page_digest(nodes, blocks)] if blocks else []
    for k, (parent, label) in enumerate(nodes):
        own = texts.get(k, [])
        made.append(Node(label, 1, _digest(own) if own else "", sum(t.count(" ") + 1 for t in own),
                         seen=page if own else []))
        if parent >= 0:
            made[parent].below.append(made[k])
    return made[0]


def match_trees(a: list[Node], b: list[Node], cache: dict) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two rows of slots: most nodes that can be paired in order with equal labels."""
    key = (id(a), id(b))
    if key not in cache:
        if [x.label for x in a] == [y.label for y in b]:
            pairs = [(i, i) for i in range(len(a))]
            cache[key] = sum(1 + match_trees(x.below, y.below, cache)[0] for x, y in zip(a, b, strict=True)), pairs
        else:
            best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
            for i, x in enumerate(a, 1):
                for j, y in enumerate(b, 1):
                    both = best[i - 1][j - 1] + 1 + match_trees(x.below, y.below, cache)[0] if x.label == y.label else 0
                    best[i][j] = max(best[i - 1][j], best[i][j - 1], both)
            i, j, pairs = len(a), len(b), []
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((i, j))
            cache[key] = best[-1][-1], pairs[::-1]
    return cache[key]


def merge_trees(into: Node, other: Node, cache: dict | None = None) -> Node:
    """Add the pages of ``other`` to a template; slots without a partner are kept in order."""
    cache = {} if cache is None else cache
    pairs = match_trees(into.below, other.below, cache)[1]
    into.pages += other.pages
    into.words += other.words
    if into.text != other.text:
        into.text = VARIES
    into.seen = [] if into.text == VARIES else sorted({*into.seen, *other.seen})[:MIN_PAGES]
    row, i, j = [], 0, 0
    for x, y in [*pairs, (len(into.below), len(other.below))]:
        row += into.below[i:x] + other.below[j:y]
        if x < len(into.below):
            row.append(merge_trees(into.below[x], other.below[y], cache))
        i, j = x + 1, y + 1
    into.below = row
    return into


def mark_template(slot: Node) -> Node:
    """Mark the slots with the same text on MIN_PAGES different pages or more; copies of a page count once."""
    slot.constant = len(slot.seen) >= MIN_PAGES
    for b in slot.below:
        mark_template(b)
    return slot


def _varies(slot: Node) -> bool:
    return slot.text == VARIES or any(_varies(b) for b in slot.below if _trust(b.label))


@lru_cache(10_000)
def _trust(label: str) -> float:
    """How far the words of an element count as article text, by its name."""
    return float(NOT_CONTENT.isdisjoint(label.split(" ")))


class _Layout:
    """A page's elements with the words that their slots hold on average; template text counts for little."""

    def __init__(self, nodes: tuple[tuple[int, str], ...], slots: list[Node]) -> None:
        self.labels = [label for _, label in nodes]
        self.below: list[list[int]] = [[] for _ in nodes]
        self.words = [s.words / s.pages * (TEMPLATE_WEIGHT if s.constant else 1) for s in slots]
        self.trust = [_trust(label) for label in self.labels]
        all_words, main = self.words.copy(), [t > 0 and label.split(" ")[0] in MAIN_PARTS for t, label in zip(self.trust, self.labels, strict=True)]
        for k in range(len(nodes) - 1, 0, -1):
            all_words[nodes[k][0]] += all_words[k]
            main[nodes[k][0]] |= main[k]
        for k in range(len(nodes) - 1, 0, -1):
            # Whatever its name, an element with the headline or article and most of the page's words holds the content.
            if main[k] and 2 * all_words[k] > all_words[0]:
                self.trust[k] = 1.0
            self.below[nodes[k][0]].insert(0, k)
            self.words[nodes[k][0]] += self.counted(k)

    def counted(self, k: int) -> float:
        return self.trust[k] * self.words[k]

    def elements(self, tag: str) -> list[int]:
        """The outermost elements of a kind that hold words."""
        found, todo = [], [0]
        while todo:
            k = todo.pop()
            if k and not self.counted(k):
                continue
            if self.labels[k].split(" ")[0] == tag:
                found.append(k)
            else:
                todo += self.below[k]
        return found

    def densest(self) -> int:
        """The smallest element with most of the words."""
        top = 0
        while (inner := max(self.below[top], key=self.counted, default=0)) and self.below[inner] and (
                self.counted(inner) > 0.7 * self.words[top]):
            top = inner
        return top

    def inside(self, region: int) -> Iterator[int]:
        """The region's elements; an article's own header, with its headline, belongs to it."""
        own = self.labels[region].split(" ")[0] == "article"
        todo = [region]
        while todo:
            k = todo.pop()
            yield k
            todo += [b for b in self.below[k] if self.trust[b] or own and self.labels[b].startswith("header") and _trust(
                self.labels[b].replace("header", "div", 1))]

    def heads_section(self, k: int, parent: int, constant: list[bool]) -> bool:
        """Whether an element is a heading with text that varies right below it."""
        row = self.below[parent]
        after = row[row.index(k) + 1:row.index(k) + 2]
        return self.labels[k][:2] in HEADINGS and any(not constant[a] and self.words[a] > 0 and self.labels[a][:2] not in HEADINGS for a in after)


def content_nodes(nodes: tuple[tuple[int, str], ...], wrapper: Node) -> frozenset[int]:
    """The nodes of a page that hold its article.

    It lies in the page's own article or main elements, or else below the
    smallest element with most of the words, whatever layout other pages of the
    host have.  There, text of the template is left out, unless no slot of that
    element varies between pages.
    """
    made = page_tree(nodes, [])
    below: dict[int, list[int]] = {}
    for k, (parent, _) in enumerate(nodes):
        below.setdefault(parent, []).append(k)
    cache: dict = {}
    todo, slots = [(0, made, wrapper)], [Node(label, 1) for _, label in nodes]
    while todo:
        k, page, slot = todo.pop()
        slots[k] = slot
        for i, j in match_trees(page.below, slot.below, cache)[1]:
            todo.append((below[k][i], page.below[i], slot.below[j]))
    layout = _Layout(nodes, slots)
    regions = layout.elements("article") or layout.elements("main") or [layout.densest()]
    varies = any(_varies(slots[r]) for r in regions)
    constant = [slot.constant for slot in slots]
    return frozenset(k for r in regions for k in layout.inside(r)
                     if not (varies and constant[k]) or layout.heads_section(k, nodes[k][0], constant))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def _fold_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    templates: dict[str, Node] = {}
    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            tree = page_tree(*read_page(html))
            templates[host] = merge_trees(templates[host], tree) if host in templates else tree
    for host, tree in templates.items():
        yield pa.RecordBatch.from_pylist([{"host": host, "template": json.dumps(tree.dump())}])


def _merge_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "host"):
        merged: dict[str, Node] = {}
        for row in table.to_pylist():
            tree = Node.load(json.loads(row["template"]))
            merged[row["host"]] = merge_trees(merged[row["host"]], tree) if row["host"] in merged else tree
        yield pa.RecordBatch.from_pylist([{"host": host, "template": json.dumps(mark_template(tree).dump())}
                                          for host, tree in merged.items()])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host from all its pages (host, html).

    Each task first folds its pages into one template per host.  Those of a
    host are merged in MERGE_GROUPS groups, then these with each other, so that
    no task holds the templates of all tasks for a host with very many pages.
    """
    folded = pages.mapInArrow(_fold_pages, "host string, template string")
    for keys in (["host", F.pmod(F.xxhash64("template"), F.lit(MERGE_GROUPS))], ["host"]):
        folded = folded.repartition(*keys).sortWithinPartitions("host", "template").mapInArrow(
            _merge_templates, "host string, template string")
    return folded.withColumnRenamed("template", "wrapper")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrapper_of = lru_cache(256)(lambda data: Node.load(json.loads(data)))
    nodes_of = lru_cache(4096)(lambda nodes, data: content_nodes(nodes, wrapper_of(data)))
    for batch in batches:
        texts = []
        for html, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist(), strict=True):
            nodes, blocks = read_page(html)
            content = nodes_of(nodes, wrapper)
            texts.append("\n".join(text for k, text in blocks if k in content))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html) as page_id, url, text and n_chars (code points).

    Blocks of the article follow each other on lines of their own, with single
    spaces inside.  Null or empty html gives an empty text.  Pages of a host may
    have several layouts.  Pages without a readable host are aligned with each
    other.  Repeated rows give equal texts.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    wrappers = cut_lineage(learn_wrappers(rows.select("host", "html")))
    return (join_catalogue(rows, wrappers, "host").select("page_id", "url", "html", "wrapper")
            .mapInArrow(_extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))

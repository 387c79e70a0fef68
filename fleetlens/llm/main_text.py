"""The main text of web pages, by a minimum cut between content and boilerplate."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start a new block of text.
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td
    tfoot th thead tr ul""".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as prose.
HIDDEN = frozenset("script style noscript template title head svg math iframe object canvas audio video".split())
#: Elements around a page's own furniture, and controls.
FURNITURE = frozenset("nav footer header aside form menu dialog button select textarea label".split())
#: Words in a class, id or role that tell furniture, notices, adverts and comments.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|disqus|footer|gdpr|header|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies"
    r"|respond|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Words that tell the element around the main text.
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?:$|[\s_-])", re.I)
SPACE = re.compile(r"\s+")


class Block:
    """A run of text between two block boundaries, with what its place in the page says about it."""

    __slots__ = ("parts", "linked", "furniture", "content", "tag", "parent")

    def __init__(self, furniture: bool, content: bool, tag: str, parent: int):
        self.parts: list[str] = []
        self.linked = 0
        self.furniture, self.content, self.tag, self.parent = furniture, content, tag, parent


class PageReader(HTMLParser):
    """Cuts a page into blocks; forgives missing and misplaced end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool, int]] = [("", False, False, False, 0)]
        self.blocks: list[Block] = []
        self.links = self.elements = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.fresh = True
            if tag == "p" and self.open[-1][0] == "p":
                self.open.pop()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        _, hidden, furniture, content, _ = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        marked = bool(names) and tag not in ("html", "body") and bool(FURNITURE_NAMES.search(names))
        own_header = tag == "header" and content  # an article's own heading
        furniture = furniture or marked or (tag in FURNITURE and not own_header)
        content = content or tag in ("article", "main") or bool(names and CONTENT_NAMES.search(names))
        hidden = hidden or tag in HIDDEN or any(k == "hidden" for k, _ in attrs)
        self.elements += 1
        self.links += tag == "a"
        self.open.append((tag, hidden, furniture, content, self.elements))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.fresh = True
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self.links -= sum(name == "a" for name, *_ in self.open[depth:])
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        tag, hidden, furniture, content, parent = self.open[-1]
        if hidden:
            return
        if self.fresh:
            self.blocks.append(Block(furniture, content, tag, parent))
            self.fresh = False
        block = self.blocks[-1]
        block.parts.append(data)
        if self.links:
            block.linked += len(data.strip())


def content_cost(block: Block, text: str) -> float:
    """How much speaks for content (above 0) or for boilerplate (below 0)."""
    words = text.count(" ") + 1
    score = min(words, 40) / 20 - 0.1 - 3 * min(1.0, block.linked / len(text))
    if block.content:
        score += 4
    if block.furniture:
        score -= 12
    return score


def main_text(html: str | None) -> str:
    """The blocks on the content side of the cheapest cut, joined by line ends; empty for a page without any.

    Each block is tied to the content side or to the boilerplate side by its
    :func:`content_cost`, to the next block, and more firmly if both have the
    same parent element.  Cutting a tie costs its weight.
    """
    if not html:
        return ""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    found = [(b, text) for b in reader.blocks if (text := SPACE.sub(" ", "".join(b.parts)).strip())]
    costs = [content_cost(b, text) for b, text in found]
    ties = []
    latest: dict[int, int] = {}
    for i, (block, _) in enumerate(found):
        if i and block.furniture == found[i - 1][0].furniture:
            ties.append((i - 1, i, 0.5))
        if block.parent in latest:
            ties.append((latest[block.parent], i, 1.0))
        latest[block.parent] = i
    return "\n".join(text for (_, text), chosen in zip(found, source_side(costs, ties)) if chosen)


def source_side(costs: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A node of cost ``c`` hangs on the source by ``c``, or on the sink by ``-c``
    if that is negative.  If no cost has the other sign, nothing is cut.
    Otherwise flow is pushed along shortest paths, level by level, until none
    is left.
    """
    if all(c > 0 for c in costs) or all(c <= 0 for c in costs):
        return [c > 0 for c in costs]
    size = len(costs)
    source, sink = size, size + 1
    arcs: list[list[int]] = [[] for _ in range(size + 2)]
    heads: list[int] = []
    room: list[float] = []

    def tie(a: int, b: int, there: float, back: float) -> None:
        arcs[a].append(len(heads))
        arcs[b].append(len(heads) + 1)
        heads.extend((b, a))
        room.extend((there, back))

    for node, cost in enumerate(costs):
        tie(source, node, cost, 0.0) if cost > 0 else tie(node, sink, -cost, 0.0)
    for a, b, weight in ties:
        tie(a, b, weight, weight)

    while True:
        level = [-1] * (size + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for arc in arcs[node]:
                if room[arc] > 1e-9 and level[heads[arc]] < 0:
                    level[heads[arc]] = level[node] + 1
                    queue.append(heads[arc])
        if level[sink] < 0:
            return [depth >= 0 for depth in level[:size]]
        tried = [0] * (size + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[arc] for arc in path)
                for arc in path:
                    room[arc] -= flow
                    room[arc ^ 1] += flow
                path, node = [], source
            elif tried[node] < len(arcs[node]):
                arc = arcs[node][tried[node]]
                if room[arc] > 1e-9 and level[heads[arc]] == level[node] + 1:
                    path.append(arc)
                    node = heads[arc]
                else:
                    tried[node] += 1
            elif path:
                node = heads[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row; a missing or empty page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                texts = [main_text(html.as_py()) for html in piece.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), piece.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html")) \
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")

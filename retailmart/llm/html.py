"""Main text of web pages, by scoring the containers of their paragraphs.

Each paragraph gives points for its length and commas to its parent and, halved,
to the ancestor above. A container's points count less the more of its text
stands in links. The best container is the article; what stands beside it, or
beside a container around it, belongs to it if it scores well or holds little
text in links, however short it is.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retailmart.llm.words import split_batches

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is text for programs, up to their end tag.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas"}
_DROPPED = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
_BLOCKS = {
    "html", "body", "main", "article", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl",
    "dt", "dd", "blockquote", "pre", "figure", "figcaption", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "hr",
    "address", "details", "summary", "fieldset", "center", *_DROPPED,
}
_EMPTY = {"br", "hr", "img", "input", "link", "meta", "wbr", "source", "area", "base", "col", "embed", "track"}
# A start tag closes an open element of these kinds, up to the nearest container.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Words in class, id or role that mark what is not the article.
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|"
    r"footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|"
    r"respond|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)


# Marks that tell what a page has or lacks, not what the element is.
_STATES = re.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]+", re.I)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Points of about one long paragraph.
SCRAPS = 4


class Node:
    """A block element. `marked`: its names say that it is not the article. `titles`: only its headings count."""

    __slots__ = ("name", "parent", "dropped", "marked", "in_article", "titles", "children", "text", "linked", "points")

    def __init__(self, name: str, parent: Node | None, marks: str = ""):
        self.name, self.parent = name, parent
        self.in_article = bool(parent and (parent.in_article or parent.name == "article"))
        header = name == "header" and self.in_article
        self.titles = header or bool(parent and parent.titles)
        self.dropped = (name in _DROPPED and not header) or bool(parent and parent.dropped)
        # An article inside another one can be a comment on it.
        self.marked = name != "main" and (name != "article" or self.in_article) and bool(_ASIDE.search(_STATES.sub("", marks)))
        self.children: list[Node | str] = []
        self.text = self.linked = 0
        self.points = 0.0


def tree(html: str) -> Node:
    """Block elements and their text; inline markup leaves only its text, and text in links is counted."""
    root = node = Node("html", None)
    place, links, pending = 0, 0, []

    def flush() -> None:
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text and not node.dropped and (not node.titles or node.name in _HEADINGS):
            node.children.append(text)

    tags = _TAG.finditer(html)
    for tag in tags:
        if tag.start() < place:
            continue
        piece = html[place : tag.start()]
        if piece:
            pending.append(piece)
            if links:
                node.linked += len(piece)
        place = tag.end()
        name = (tag[2] or "").lower()
        if name in _RAW and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, place)
            place = end.end() if end else len(html)
        elif name == "a":
            links = 0 if tag[1] else 1
        elif name == "br":
            pending.append(" ")
        elif name in _BLOCKS:
            flush()
            links = 0
            if tag[1]:
                above = node
                while above and above.name != name:
                    above = above.parent
                if above and above.parent:
                    node = above.parent
            elif name not in _EMPTY and name not in ("html", "body"):
                if node.name == "p" or node.name in _HEADINGS:
                    node = node.parent
                above = node
                while above.name in _CLOSES.get(name, ()):
                    node = above = above.parent
                marks = " ".join(filter(None, (m for found in _NAMES.findall(tag[3]) for m in found)))
                child = Node(name, node, marks)
                node.children.append(child)
                node = child
    pending.append(html[place:])
    flush()
    return root


def blocks(node: Node) -> list[str]:
    found, todo = [], [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            found.append(item)
        elif not item.dropped:
            todo.extend(reversed(item.children))
    return found


def kept_nodes(root: Node) -> list[Node]:
    """All nodes that are not dropped, parents first."""
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        if not node.dropped:
            order.append(node)
            todo.extend(c for c in node.children if isinstance(c, Node))
    return order


def paragraph_points(node: Node) -> float:
    """Points of a node's own text, for its length and commas; headings have none."""
    text = " ".join(c for c in node.children if isinstance(c, str))
    return 1 + text.count(",") + min(len(text) / 100, 3) if text and node.name not in _HEADINGS else 0.0


def drop_marked(root: Node) -> None:
    """Drop the marked nodes, except one that holds the article.

    That is one with most of the page's points that also holds its title or
    main element, or beside which only scraps are left.
    """
    order = kept_nodes(root)
    points, titled = {id(n): paragraph_points(n) for n in order}, {id(n): n.name in ("h1", "main") for n in order}
    for node in reversed(order[1:]):
        points[id(node.parent)] += points[id(node)]
        titled[id(node.parent)] |= titled[id(node)]
    for node in order[1:]:
        own, rest = points[id(node)], points[id(root)] - points[id(node)]
        article = own > rest and (titled[id(node)] or rest < min(SCRAPS, own / 10))
        node.dropped = node.parent.dropped or node.marked and not article


def main_text(html: str) -> str:
    """The article's blocks, joined by line feeds; without any scoring paragraph, all text that is not dropped."""
    root = tree(html)
    drop_marked(root)
    order = kept_nodes(root)
    for node in reversed(order):
        own = [c for c in node.children if isinstance(c, str)]
        node.text += sum(map(len, own))
        if node.parent:
            node.parent.text += node.text
            node.parent.linked += node.linked
        if own and node.parent and node.name not in _HEADINGS:
            points = paragraph_points(node) * (1 - min(1, node.linked / max(1, node.text)))
            holder = node.parent if node.name in ("p", "pre", "li", "td", "blockquote", "dd") else node
            holder.points += points
            if holder.parent:
                holder.parent.points += points / 2
    best = max(order, key=lambda n: n.points * (1 - min(1, n.linked / max(1, n.text))))
    if best.points <= 0:
        return "\n".join(blocks(root))
    while best.parent and best.name in ("ul", "ol", "table", "tbody", "tr", "td", "li", "blockquote", "dl"):
        best = best.parent
    # An article or main element around the best container is the article as a whole.
    above = best
    while above:
        if above.name in ("article", "main"):
            best = above
            break
        above = above.parent
    if best.name in ("article", "main"):
        return "\n".join(blocks(best))
    # Sections can lie at any depth, so what stands beside each container around the best one is judged too.
    least = max(10, best.points / 5)
    while best.parent:
        for sibling in best.parent.children:
            if isinstance(sibling, Node) and sibling is not best and sibling.points < least and sibling.linked > sibling.text / 4:
                sibling.dropped = True
        best = best.parent
    return "\n".join(blocks(root))


def extracted(pages: DataFrame, html: str = "html") -> DataFrame:
    """pages without `html`, with the columns text and n_chars (code points).

    Whole pages are read. A NULL or empty page has an empty text. Each row is
    judged alone; existing columns named text or n_chars are replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches):
        for batch in split_batches(batches, html):
            texts = [main_text(page or "") for page in batch.column(html).to_pylist()]
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], names=[*kept, "text", "n_chars"])

    schema = pages.select(*kept).schema.fields
    added = [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    return pages.select(*kept, html).mapInArrow(extract, T.StructType([*schema, *added]))

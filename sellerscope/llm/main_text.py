"""The main text of web pages, by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from collections import Counter
from heapq import heappop, heappush
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, declarations, and tags with their attributes; a quote opens a value only straight after "=".
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""", re.DOTALL)
LABELS = re.compile(r"""(?:\A|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
#: Elements that never hold main text.
DROPPED = RAW | frozenset("head nav footer aside button select option svg canvas object video audio map menu dialog datalist".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 header hgroup "
    "hr html li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that an opening tag of the same group closes.
CLOSES = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Parts of class names, ids and roles of what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that name readers' comments.
COMMENTS = frozenset("comment comments disqus replies reply".split())
#: Other parts of such names, which say where or how the surrounding part stands.
PLAIN = frozenset(
    "a and area article bar block body bottom box btn button buttons card col column container content count entry float footer form group has "
    "head header icon inner is item items js layout left link links list main mobile module no of on outer page panel post posts row right "
    "section sign signup site slot small sticky sub the thread title top unit up views with wrap wrapper zone".split()
)
#: Share of link text from which an element with a doubtful name is one that surrounds.
LINKED = 0.3
#: Letters from which an element without an article tag can be the article's wrapper, and how often it must outweigh the rest.
WRAPPED, OUTWEIGHS = 200, 10
SCORED = frozenset("p pre td blockquote li".split())
#: Elements of running text, which belong to an article that they stand beside.
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure section".split())


class Node:
    __slots__ = ("name", "parent", "parts", "dropped", "links", "length", "score", "around", "text", "open_text", "article_text", "holds", "doubtful", "linked", "outer")

    def __init__(self, name: str, parent: Node | None, dropped: bool = False):
        self.name, self.parent, self.dropped = name, parent, dropped
        self.parts: list[Node | str] = []
        self.links = self.length = 0
        self.score = 0.0
        #: Labels for which the element is left out unless it wraps the article.
        self.around: frozenset[str] = frozenset()
        #: Whether only a part of the name speaks for that.
        self.doubtful = False
        self.text = self.open_text = self.article_text = self.linked = 0
        #: The nearest element, itself included, that an opening tag can close or that stops it.
        self.outer: Node = self if name in BLOCKS or name in CLOSES or not parent else parent.outer
        self.holds = {name} & {"article", "main", "h1"}


def parse(html: str) -> Node:
    """A tolerant tree of elements and decoded texts."""
    root = here = Node("html", None)
    at, end = 0, len(html)
    # How many elements of a name are open, so that a closing tag without one costs nothing.
    opened = Counter(["html"])

    def close(last: Node) -> Node:
        node = here
        while node is not last:
            opened[node.name] -= 1
            node = node.parent
        opened[last.name] -= 1
        return last.parent

    while at < end:
        tag = TAG.search(html, at)
        text = html[at : tag.start() if tag else end]
        if text:
            here.parts.append(unescape(text))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if opened[name]:
                node = here
                while node.name != name:
                    node = node.parent
                here = close(node) if node.parent else here
            continue
        if name in BLOCKS or name in CLOSES:
            node = here.outer
            while node.parent and node.name in CLOSES:
                if name in CLOSES[node.name]:
                    here = close(node)
                    break
                node = node.parent.outer
        node = Node(name, here, name in DROPPED or (name == "header" and here.name in ("html", "body")))
        if not node.dropped:
            node.around, node.doubtful = surroundings(name, tag[3])
            node.dropped = bool(node.around)
        here.parts.append(node)
        if name in RAW:
            ended = re.compile(rf"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(html, at)
            at = ended.end() if ended else end
        elif name not in EMPTY:
            here = node
            opened[name] += 1
    return root


def surroundings(name: str, attributes: str) -> tuple[frozenset[str], bool]:
    """What an element's name, class, id and role say of it that stands around an article.

    The second value tells whether that is doubtful: each such label also has words of its own,
    as in "market-share".
    """
    if name in ("html", "body", "article", "main"):
        return frozenset(), False
    if name == "form":
        return frozenset({"form"}), False
    labels = [re.split(r"[^a-z]+", label) for m in LABELS.finditer(attributes or "") for label in "".join(m.groups("")).lower().split()]
    named = [words for words in labels if not SURROUNDINGS.isdisjoint(words)]
    doubtful = all(any(w and w not in SURROUNDINGS and w not in PLAIN for w in words) for words in named)
    return SURROUNDINGS.intersection(w for words in named for w in words), bool(named) and doubtful


def clear_doubtful(root: Node) -> None:
    """Take back elements whose names are doubtful and that are no lists of links."""
    every = [root]
    for node in every:
        every += [p for p in node.parts if isinstance(p, Node) and (p.around or not p.dropped)]
    letters = {}
    for node in reversed(every):
        inside = [p for p in node.parts if isinstance(p, Node)]
        letters[node] = sum(len(p.strip()) for p in node.parts if isinstance(p, str)) + sum(letters.get(p, 0) for p in inside)
        node.linked = letters[node] if node.name == "a" else sum(p.linked for p in inside)
        if node.doubtful and node.linked <= LINKED * letters[node]:
            node.around, node.dropped = frozenset(), False


def open_wrappers(root: Node) -> None:
    """Take back the elements left out for their labels, and forms, that wrap the article itself.

    The one with the most text outside links comes first. It wraps the article if it holds an
    article or main element, none with text stands outside, and it has no less text than the
    rest; or if it outweighs the rest many times. Readers' comments may be longer than
    the article and each be an article element, so they must hold a main element or first heading.
    """
    every = [root]
    for node in every:
        every += [p for p in node.parts if isinstance(p, Node) and (p.around or not p.dropped)]
    for node in reversed(every):
        own = 0 if node.name == "a" else sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.text += own
        node.open_text += own
        if node.name in ("article", "main"):
            node.article_text = node.open_text
        if node.parent and node.name != "a":
            node.parent.text += node.text
            node.parent.holds |= node.holds
            if not node.around:
                node.parent.open_text += node.open_text
                node.parent.article_text += node.article_text
    rest, articles, waiting, count = 0, 0, [], 0
    opened: Node | None = root
    while opened:
        rest, articles = rest + opened.open_text, articles + opened.article_text
        inside = [opened]
        for node in inside:
            for part in node.parts:
                if isinstance(part, Node) and part.around:
                    heappush(waiting, (-part.text, count := count + 1, part))
                elif isinstance(part, Node) and not part.dropped:
                    inside.append(part)
        opened = None
        while waiting and not opened:
            node = heappop(waiting)[2]
            comments = not COMMENTS.isdisjoint(node.around)
            marked = not node.holds.isdisjoint(("main", "h1") if comments else ("article", "main"))
            if (marked and not articles and node.text >= max(1, rest)) or ((marked or not comments) and node.text >= max(WRAPPED, OUTWEIGHS * rest)):
                node.dropped, opened = False, node


def nodes(root: Node) -> list[Node]:
    """All elements that may hold main text, parents first."""
    found = [root]
    for node in found:
        found += [p for p in node.parts if isinstance(p, Node) and not p.dropped]
    return found


def best_container(root: Node) -> list[Node]:
    """The container with the highest score and those of its siblings that score near it."""
    clear_doubtful(root)
    open_wrappers(root)
    every = nodes(root)
    for node in reversed(every):
        own = sum(len(p) for p in node.parts if isinstance(p, str))
        node.length += own
        node.links += node.length if node.name == "a" else 0
        if node.parent:
            node.parent.length += node.length
            node.parent.links += min(node.links, node.length)
    for node in every:
        text = "".join(p for p in node.parts if isinstance(p, str))
        if node.name in SCORED or (node.name in BLOCKS and text.strip()):
            points = 1 + text.count(",") + min(node.length / 100, 3)
            holder, share = (node.parent if node.name in SCORED else node) or node, 1.0
            while holder and share > 0.2:
                holder.score += points * share
                holder, share = holder.parent, share / 2
    rated = lambda n: n.score * (1 - n.links / max(1, n.length)) * (1.5 if n.name in ("article", "main") else 1)
    best = max(every, key=rated)
    node = best
    while node:
        if node.name in ("article", "main"):
            best = node
        node = node.parent
    if not best.parent:
        return [best]
    beside = [p for p in best.parent.parts if isinstance(p, Node) and not p.dropped and p.name != "header"]
    return [p for p in beside if p is best or rated(p) >= max(3, 0.2 * rated(best)) or (p.name in RUNNING and p.links < 0.25 * p.length)]


def _within(node: Node) -> list[Node | str]:
    """The element's parts that belong to the text, last one first.

    Readers' replies end an article; a part of that name with more of the article behind it is
    none of them.
    """
    parts, behind = [], False
    for part in reversed(node.parts):
        if isinstance(part, Node) and part.around and part.around <= COMMENTS and behind and part.linked == 0:
            part.dropped = False
        if isinstance(part, str) or not part.dropped:
            parts.append(part)
            behind = behind or (part.length > 0 if isinstance(part, Node) else bool(part.strip()))
    return parts


def main_text(html: str) -> str:
    """The article's blocks in page order, with single spaces inside and an empty line between them."""
    blocks: list[list[str]] = [[]]
    for top in best_container(parse(html)):
        waiting: list[Node | str | None] = [None, top, None]
        while waiting:
            part = waiting.pop()
            if part is None:
                blocks.append([])
            elif isinstance(part, str):
                blocks[-1].append(part)
            elif part.name in ("br", "td", "th"):
                blocks[-1].append(" ")
                waiting += _within(part)
            elif not part.dropped:
                edge = [None] if part.name in BLOCKS else []
                waiting += [*edge, *_within(part), *edge]
    return "\n\n".join(text for block in blocks if (text := " ".join("".join(block).split())))


def extract_main_text(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """The given pages with ``html_col`` replaced by ``text``, the main text of the whole page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out, but not a form or labelled element that wraps the article. Null and
    empty pages, and pages without main text, give an empty text. Pages of any length are read
    as a whole, each repeated row by itself. All rows and other columns stay; a column named
    ``text`` is replaced.
    """
    kept = pages.drop("text") if html_col != "text" else pages
    others = [c for c in kept.columns if c != html_col]

    def extract(batches):
        for batch in batches:
            texts = [main_text(html) if html else "" for html in batch.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], [*others, "text"])

    schema = kept.select(others).schema.add("text", "string")
    return kept.withColumn(html_col, F.col(html_col).cast("string")).mapInArrow(extract, schema)

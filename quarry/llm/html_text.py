"""Main text of web pages, by boosted trees over the nodes of the document tree.

Every element gets features: text and link density of its subtree, tokens of its tag, class, id and role, depth, and its
place among its siblings. Gradient-boosted regression trees give the probability that it belongs to the article. Choices
are then decoded from the leaves up so that nothing below a dropped element is kept and the whole tree's probability is
highest. The trees are fitted once per task set to labelled layouts that `training_pages` composes.

Text directly inside the page's body is taken as paragraphs. The text of each block has its white space turned into
single spaces; blocks are joined by a line feed. Null or empty pages, and pages without an article, give an empty text.
Rows are never dropped or merged.
"""

from __future__ import annotations

import random
import re
import sys
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_with_tasks

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("script style noscript template head title svg iframe object textarea select".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that end an open one of the same group.
CLOSES = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
ARTICLE_WORDS = frozenset("article body content entry main page post story text".split())
OTHER_WORDS = frozenset("""ad ads advert advertisement aside author banner bar breadcrumb breadcrumbs byline comment comments consent cookie
cookies copyright disqus footer form header login masthead menu meta modal nav navbar navigation newsletter notice pager pagination popup
promo promoted recommended related replies reply rail search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar
topbar widget""".split())
WORD = re.compile(r"[a-z]+")
#: Pages whose elements are scored together.
PAGES_AT_ONCE = 100


class Node:
    """An element: its own text pieces and child elements, in order."""

    __slots__ = ("tag", "names", "parent", "parts", "depth", "chars", "linked", "tags", "alike", "index")

    def __init__(self, tag: str, names: str, parent: Node | None):
        self.tag, self.names, self.parent, self.parts = tag, names, parent, []
        self.depth = parent.depth + 1 if parent else 0
        self.chars = self.linked = self.tags = self.alike = self.index = 0


def parse(html: str) -> Node:
    """Element tree of a page; unclosed and wrongly nested elements are closed where browsers would."""
    root = here = Node("html", "", None)
    at, end, skip = 0, len(html), ""
    for match in TAG.finditer(html):
        if match.start() < at:
            continue
        if match.start() > at:
            here.parts.append(html[at:match.start()])
        at = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            node = here
            while node is not root and node.tag != tag:
                node = node.parent
            if node is not root:
                here = node.parent
        elif tag in HIDDEN:
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = stop.end() if stop else end if tag in ("script", "style") else at
        elif tag == "br":
            here.parts.append(" ")
        elif tag not in VOID and tag not in ("html", "body"):
            closes = ("p",) if tag in ENDS_PARAGRAPH else CLOSES.get(tag, ())
            node = here
            while closes and node is not root and node.tag not in closes and (node.tag in INLINE or node.tag == "p"):
                node = node.parent
            if closes and node.tag in closes:
                here = node.parent
            names = " ".join("".join(found) for found in ATTRIBUTE.findall(attributes)).lower() if attributes else ""
            child = Node(tag, names, here)
            here.parts.append(child)
            here = child
    if at < end:
        here.parts.append(html[at:])
    wrap_loose_text(root)
    return root


def wrap_loose_text(root: Node) -> None:
    """Put each run of text and inline elements that no block element holds into a paragraph of its own."""
    if all(part.tag not in INLINE if isinstance(part, Node) else part.isspace() for part in root.parts):
        return
    nodes, stack = [], [root]
    while stack:
        nodes.append(stack.pop())
        stack.extend(part for part in nodes[-1].parts if isinstance(part, Node))
    with_text, with_blocks = set(), set()
    for node in reversed(nodes[1:]):
        if node in with_text or any(isinstance(part, str) and not part.isspace() for part in node.parts):
            with_text.update((node, node.parent))
        if node in with_blocks or node.tag not in INLINE:
            with_blocks.add(node.parent)
    stack = [root]
    while stack:
        holder = stack.pop()
        parts, run = [], []
        for part in [*holder.parts, None]:
            if isinstance(part, str) or part and part.tag in INLINE and part not in with_blocks:
                run.append(part)
                continue
            if any(piece in with_text if isinstance(piece, Node) else not piece.isspace() for piece in run):
                paragraph = Node("p", "", holder)
                paragraph.parts = run
                for piece in run:
                    if isinstance(piece, Node):
                        piece.parent = paragraph
                parts.append(paragraph)
            else:
                parts += run
            run = []
            if part:
                parts.append(part)
                if part.tag in INLINE:
                    stack.append(part)
        holder.parts = parts


def elements(root: Node) -> list[Node]:
    """Block elements in page order, parents first, with subtree sizes and numbers of like siblings."""
    out, stack, everything = [], [root], []
    while stack:
        node = stack.pop()
        everything.append(node)
        if node.tag not in INLINE:
            node.index = len(out)
            out.append(node)
        stack.extend(part for part in reversed(node.parts) if isinstance(part, Node))
    for node in reversed(everything):
        children = [part for part in node.parts if isinstance(part, Node)]
        tags = Counter(child.tag for child in children) if children else {}
        for child in children:
            child.alike = tags[child.tag]
        node.chars += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        if node.tag == "a":
            node.linked = node.chars
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.tags += node.tags + 1
    return out


def features(node: Node) -> list[float]:
    """What the trees see of an element."""
    words, up = WORD.findall(f"{node.tag} {node.names}"), node.parent
    around = WORD.findall(f"{up.tag} {up.names}") if up else []
    return [np.log1p(node.chars), node.linked / (node.chars + 1), node.chars / (node.tags + 1), float(node.depth),
            float(any(w in ARTICLE_WORDS for w in words)), float(any(w in OTHER_WORDS for w in words)),
            float(any(w in ARTICLE_WORDS for w in around)), float(any(w in OTHER_WORDS for w in around)),
            float(node.tag in ("p", "h1", "h2", "h3", "blockquote", "pre")), float(node.tag in ("ul", "ol", "li")),
            float(node.tag in ("form", "button", "fieldset")), float(min(node.alike, 20)),
            node.chars / (up.chars + 1) if up else 1.0]


class BoostedTrees:
    """Gradient boosting of the logistic loss with regression trees, given as arrays of splits."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3):
        self.depth, self.rate, self.trees = depth, rate, []
        score = np.zeros(len(y))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-score))
            column, cut, value = np.zeros(2 ** depth, int), np.full(2 ** depth, np.inf), np.zeros(2 ** (depth + 1))
            self._grow(x, y - p, p * (1 - p), 1, column, cut, value)
            self.trees.append((column, cut, value))
            score += rate * self._leaves(x, *self.trees[-1])

    def _grow(self, x, gradient, weight, node, column, cut, value):
        value[node] = gradient.sum() / (weight.sum() + 1)
        if node >= 2 ** self.depth:
            return
        best = gradient.sum() ** 2 / (weight.sum() + 1) + 1e-6
        for j in range(x.shape[1]):
            for threshold in np.unique(np.quantile(x[:, j], np.linspace(0.05, 0.95, 12))) if len(x) else ():
                left = x[:, j] <= threshold
                g, w = gradient[left].sum(), weight[left].sum()
                gain = g ** 2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1)
                if gain > best and 0 < left.sum() < len(x):
                    best, column[node], cut[node] = gain, j, threshold
        left = x[:, column[node]] <= cut[node]
        for side, child in ((left, 2 * node), (~left, 2 * node + 1)):
            self._grow(x[side], gradient[side], weight[side], child, column, cut, value)

    def _leaves(self, x, column, cut, value):
        node = np.ones(len(x), int)
        for _ in range(self.depth):
            node = 2 * node + (x[np.arange(len(x)), column[node]] > cut[node])
        return value[node]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.rate * sum(self._leaves(x, *tree) for tree in self.trees)


def decode(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements to keep in which every kept element's ancestors are kept."""
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    kept = np.zeros(len(nodes), bool)
    parent = [block_above(node) for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    kept[0] = True
    for i in range(1, len(nodes)):
        kept[i] = kept[parent[i]] and keep[i] > drop[i]
    return kept


def block_above(node: Node) -> int:
    """Position of the nearest block element above a node (0 for the root)."""
    node = node.parent or node
    while node.tag in INLINE:
        node = node.parent
    return node.index


def text_of(root: Node, kept: np.ndarray) -> str:
    """Text of the kept blocks."""
    blocks, current, stack = [], [], [root]
    owner = 0

    def end_block():
        if text := " ".join(unescape("".join(current)).split()):
            blocks.append(text)
        current.clear()

    while stack:
        part = stack.pop()
        if isinstance(part, str):
            if owner:
                current.append(part)
        elif isinstance(part, int):
            end_block()
            owner = part
        elif part.tag in INLINE:
            stack.extend(reversed(part.parts))
        elif kept[part.index]:
            end_block()
            stack.append(owner)
            owner = part.index
            stack.extend(reversed(part.parts))
    end_block()
    return "\n".join(blocks)


def training_pages(n: int = 150, seed: int = 7) -> list[str]:
    """Invented pages in many layouts; elements that hold the article carry the id `keep`, which is no feature."""
    rng = random.Random(seed)

    def words(low, high):
        return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high)))

    def links(tag="li"):
        return "".join(f'<{tag}><a href="#">{words(1, 3)}</a></{tag}>' for _ in range(rng.randint(2, 9)))

    def box(names, content):
        return f'<{rng.choice(("div", "section"))} {rng.choice(("class", "id"))}="{rng.choice(names)}">{content}</>'

    out = []
    for _ in range(n):
        top = [f"<nav><ul>{links()}</ul></nav>", f"<header><h1>{words(1, 4)}</h1><p>{words(2, 8)}</p></header>",
               box(("menu", "navbar", "topbar"), f"<ul>{links()}</ul>"), box(("cookie-notice", "consent", "notice"), f"<p>{words(5, 25)}</p>"),
               box(("ad", "banner ads", "sponsored promo"), rng.choice((words(3, 20), f"<p>{words(3, 20)}</p>"))),
               f'<div class="breadcrumbs">{links("span")}</div>']
        inside = [box(("ad", "advert", "promo"), words(3, 20)), box(("share", "social"), links("span")),
                  box(("related", "newsletter signup"), f"<h3>{words(1, 4)}</h3><ul>{links()}</ul>")]
        bottom = [f"<footer>&copy; {words(2, 15)}</footer>", f"<aside><h3>{words(1, 3)}</h3><p>{words(5, 40)}</p></aside>",
                  box(("sidebar", "right-rail widget"), f"<h3>{words(1, 3)}</h3><p>{words(5, 30)}</p><ul>{links()}</ul>"),
                  box(("comments", "comment-list", "replies"), "".join(f'<div class="comment"><p>{words(5, 60)}</p></div>' for _ in range(rng.randint(1, 6)))),
                  f"<form><p>{words(2, 9)}</p><button>{words(1, 2)}</button></form>", box(("footer", "copyright"), f"<p>{words(4, 20)}</p>")]
        body = [f'<h1 keep>{words(2, 12)}</h1>'] + [f"<{tag} keep>{words(1, 120)}</{tag}>" for tag in rng.choices(("p", "p", "p", "p", "h2", "blockquote"), k=rng.randint(0, 12))]
        if rng.random() < 0.3:
            body.append("<ul keep>" + "".join(f"<li keep>{words(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        body += rng.sample(inside, rng.randint(0, 2))
        names = rng.choice(("content", "post", "entry-content", "main", "story-body", "article"))
        article = rng.choice(("<article keep>%s</article>", f'<div class="{names}" keep>%s</div>', f'<main keep><div class="{names}" keep>%s</div></main>'))
        page = "".join(rng.sample(top, rng.randint(1, 4))) + article % "".join(body) + "".join(rng.sample(bottom, rng.randint(1, 5)))
        out.append(f'<div class="{rng.choice(("wrapper", "container", "site"))}" keep>{page}</div>' if rng.random() < 0.4 else page)
    return out


def labelled_nodes(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of the training pages' elements, and whether each belongs to the article."""
    x, y = [], []
    for page in pages:
        opened, closed = [], []
        for piece in re.split(r"(<[^>]*>)", page):  # boxes end with </>, whatever their tag
            if re.match(r"<\w", piece):
                opened.append(re.match(r"<(\w+)", piece)[1])
            closed.append(f"</{opened.pop()}>" if piece.startswith("</") else piece)
        labels = [" keep>" in piece for piece in closed if (tag := re.match(r"<(\w+)", piece)) and tag[1] not in INLINE]
        nodes = elements(parse("".join(closed).replace(" keep>", ">")))[1:]
        x += map(features, nodes)
        y += labels
    return np.array(x), np.array(y, float)


def main_text(html: Column, spark: SparkSession) -> Column:
    """The article's text as a column function."""
    ship_with_tasks(sys.modules[__name__])
    model = spark.sparkContext.broadcast(BoostedTrees(*labelled_nodes(training_pages())))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trees = model.value
        for pages in batches:
            texts = []
            for start in range(0, len(pages), PAGES_AT_ONCE):
                roots = [parse(page or "") for page in pages.iloc[start:start + PAGES_AT_ONCE]]
                nodes = [elements(root) for root in roots]
                odds = trees.log_odds(np.array([features(node) for page in nodes for node in page]))
                ends = np.cumsum([len(page) for page in nodes])
                texts += [text_of(root, decode(page, part)) for root, page, part in zip(roots, nodes, np.split(odds, ends[:-1]))]
            yield pd.Series(texts, dtype=object)

    return extract(html)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add `text` and its length in characters, `n_chars`; columns of these names are replaced."""
    found = pages.withColumn("text", main_text(F.col(f"`{html}`"), pages.sparkSession))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")

"""Extract the main text of web pages with a graphical model over the page's element tree.

Every block element is main text or not. Its own traits speak for one or the
other (tag, words in its class, length, links), and so does its parent: a child
mostly belongs where its parent does. Messages pass from the leaves up to the root and
back down, and give each element's exact probability. The weights are learned
from labelled pages, by making the model expect the traits that the labels show.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payback.llm import tables
from payback.llm.labelled_pages import labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements whose content is no text of the page.
HIDDEN = "script|style|template|noscript|textarea|title|svg|iframe|object"
#: Elements that a new one of the same set closes, up to the named container.
SIBLINGS = {
    **dict.fromkeys(("li",), (("li",), ("ul", "ol", "menu"))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    **dict.fromkeys(("tr",), (("tr",), ("table",))),
    **dict.fromkeys(("option",), (("option",), ("select",))),
}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FURNITURE_TAGS = ("nav", "footer", "aside", "form", "menu")
#: Whole words in names of elements that surround an article, also at the end of a longer word such as ``sitefooter``.
FURNITURE_WORDS = re.compile(
    r"\w*(?:navbar|navigation|menu|footer|sidebar|banner|comments?|newsletter|toolbar|breadcrumbs?|pagination)"
    r"|nav|header|masthead|foot|aside|side|cookies?|consent|notices?|alerts?|ads?|adverts?|advertisements?|promos?|promotions?"
    r"|sponsor|sponsors|sponsored|reply|replies|discussion|share|sharing|social|related|subscribe|subscription|login|signin|search|pager"
    r"|widgets?|popup|modal|copyright|legal"
)
ARTICLE_WORDS = re.compile(r"article|content|post|entry|story|main|body|text|title|headline|footnotes?|references|sources")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # An empty drawing; a slash at the end of a value without quotes belongs to the value.
    r"|<svg(?=[\s/>])(?:\"[^\"]*+\"|'[^']*+'|=\s*[^\s\"'>][^\s>]*+|[^>\"'/]|/(?!>))*+/>"
    r"|<(?P<hidden>" + HIDDEN + r")(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"<]*+\"|'[^'<]*+'|[^>\"'])*+>|[^>]*+>)|<[!?/][^>]*+>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


@dataclass
class Node:
    """A block element: its place in the tree and what was seen of it."""

    tag: str
    parent: int
    names: str = ""
    label: int | None = None
    chars: int = 0
    link_chars: int = 0
    ends: bool = False
    rights: bool = False
    traits: list[str] = field(default_factory=list)


def parse_page(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its runs of text as (element, text) in page order."""
    nodes, runs, pieces = [Node("html", -1, label=1)], [], []
    stack: list[tuple[str, int, int | None]] = [("html", 0, 1)]  # tag, nearest block, label
    places: dict[str, list[int]] = {}  # where elements of each tag lie on the stack, so that deep pages take no longer
    links = at = 0

    def close_run() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        pieces.clear()
        if text:
            node = nodes[stack[-1][1]]
            runs.append((stack[-1][1], text))
            node.chars += len(text)
            node.ends |= text[-1] in ".!?:;\"'"
            node.rights |= "©" in text

    def pop(to: int) -> None:
        nonlocal links
        while len(stack) > to:
            if stack[-1][0] in BLOCKS:
                close_run()
            closed = stack.pop()[0]
            places[closed].pop()
            links -= closed == "a"

    def innermost(tags: Sequence[str]) -> int:
        return max((places[tag][-1] for tag in tags if places.get(tag)), default=0)

    for token in _TOKEN.finditer(page):
        text = page[at : token.start()]
        at = token.end()
        if text:
            pieces.append(text)
            nodes[stack[-1][1]].link_chars += len(text) if links else 0
        tag = (token["tag"] or "").lower()
        if not tag or tag in ("html", "body") and token["end"]:
            continue
        if tag == "annotation":  # a formula's second notation
            pieces.append(" ")
        if tag == "br":
            pieces.append(" ")
        elif token["end"]:
            if open_at := innermost([tag]):
                pop(open_at)
        elif tag == "hr":
            close_run()
        elif tag not in VOID:
            closes, within = SIBLINGS.get(tag, (("p",), ("table", "button")) if tag in BLOCKS else ((), ()))
            if (closed_at := innermost(closes)) > innermost(within):
                pop(closed_at)
            found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(token["attributes"])}
            label = int(found["data-main"]) if "data-main" in found else stack[-1][2]
            block = stack[-1][1]
            if tag in BLOCKS:
                close_run()
                names = " ".join(found.get(k, "") for k in ("class", "id", "role"))
                nodes.append(Node(tag, block, names, label))
                block = len(nodes) - 1
            places.setdefault(tag, []).append(len(stack))
            stack.append((tag, block, label))
            links += tag == "a"
    pieces.append(page[at:])
    pop(1)
    close_run()
    return nodes, runs


def _traits(nodes: list[Node]) -> None:
    """Name the traits of every element."""
    total = [n.chars for n in nodes]
    linked = [n.link_chars for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        total[nodes[i].parent] += total[i]
        linked[nodes[i].parent] += linked[i]
    near = ["nothing"] * len(nodes)
    for i, n in enumerate(nodes):
        words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", n.names).lower())
        n.traits = ["any", f"tag {n.tag}", f"length {min(4, n.chars.bit_length() // 2)}", f"links {min(3, 4 * linked[i] // max(1, total[i]))}"]
        n.traits += ["sentence"] * n.ends + ["copyright"] * n.rights
        furniture = n.tag in FURNITURE_TAGS or any(map(FURNITURE_WORDS.fullmatch, words))
        article = n.tag in ("article", "main") or any(map(ARTICLE_WORDS.fullmatch, words))
        # Many small items of a menu would outvote it, so each knows the nearest element that says what it is.
        near[i] = near[n.parent] if furniture == article and i else "furniture" if furniture else "article" if article else "nothing"
        n.traits += ["furniture"] * furniture + ["article"] * article + [f"within {near[i]}"]


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def marginals(nodes: list[Node], weights: dict[str, float], bonds: Sequence[float]) -> tuple[list[float], list[list[float]]]:
    """The probability that each element is main text, and that of each pair of labels with its parent.

    ``bonds`` has the log-potential of (parent, child) labels 00, 01, 10 and 11.
    """
    own = [[0.0, sum(weights.get(t, 0.0) for t in n.traits)] for n in nodes]
    up: list[tuple[float, float]] = [(0.0, 0.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):  # leaves first: what the subtree tells the parent
        a, b = own[i]
        up[i] = _log_sum(bonds[0] + a, bonds[1] + b), _log_sum(bonds[2] + a, bonds[3] + b)
        parent = own[nodes[i].parent]
        parent[0] += up[i][0]
        parent[1] += up[i][1]
    p, pairs = [1 / (1 + math.exp(min(700.0, own[0][0] - own[0][1])))], [[0.0] * 4]
    for i in range(1, len(nodes)):  # the root first: the parent's probability without this subtree's message is carried down
        a, b = own[i]
        q = p[nodes[i].parent]
        joint = [
            (1 - q) * math.exp(bonds[0] + a - up[i][0]),
            (1 - q) * math.exp(bonds[1] + b - up[i][0]),
            q * math.exp(bonds[2] + a - up[i][1]),
            q * math.exp(bonds[3] + b - up[i][1]),
        ]
        pairs.append(joint)
        p.append(min(1.0, joint[1] + joint[3]))
    return p, pairs


def fit(pages: Sequence[str], rounds: int = 60, rate: float = 0.6, decay: float = 0.002) -> tuple[dict[str, float], list[float]]:
    """Learn the weights from pages whose elements are labelled by ``data-main`` (1 unless an ancestor says 0)."""
    trees = [parse_page(page)[0] for page in pages]
    for nodes in trees:
        _traits(nodes)
    weights, bonds = dict.fromkeys((t for nodes in trees for n in nodes for t in n.traits), 0.0), [0.5, -0.5, -0.5, 0.5]
    count = dict.fromkeys(weights, 0)
    for n in (n for nodes in trees for n in nodes):
        for t in n.traits:
            count[t] += 1
    size = sum(map(len, trees))
    for _ in range(rounds):
        step, bond_step = dict.fromkeys(weights, 0.0), [0.0] * 4
        for nodes in trees:
            p, pairs = marginals(nodes, weights, bonds)
            for i, n in enumerate(nodes):
                for t in n.traits:
                    step[t] += n.label - p[i]
                if i:
                    for k in range(4):
                        bond_step[k] += (2 * nodes[n.parent].label + n.label == k) - pairs[i][k]
        for t in weights:
            weights[t] += rate * (step[t] / math.sqrt(count[t] * size) * 4 - decay * weights[t])
        bonds = [b + rate * 4 * s / size for b, s in zip(bonds, bond_step, strict=True)]
    return weights, bonds


def main_text(page: str | None, weights: dict[str, float], bonds: Sequence[float]) -> str:
    """Blocks of main text in page order, with an empty line between them."""
    nodes, runs = parse_page(page or "")
    _traits(nodes)
    p, _ = marginals(nodes, weights, bonds)
    return "\n\n".join(text for node, text in runs if p[node] >= 0.5)


def extract_main_text(pages: DataFrame, labelled: Sequence[str] | None = None) -> DataFrame:
    """The main text of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Returns these ids and urls with ``text`` and ``n_chars`` (code points). A page that is
    null or empty, or has no main text, gets an empty text. Pages are handled one by one, so repeated rows
    give repeated results. ``labelled`` replaces the built-in pages that the model learns from; all of
    them are used, on the driver, so give a few hundred. Other columns play no part.
    """
    weights, bonds = fit(labelled_pages() if labelled is None else labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page.as_py(), weights, bonds) for page in part.column("html")]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id:bigint,url:string,text:string,n_chars:bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract_main_text(tables.read(spark, folder, "pages"))

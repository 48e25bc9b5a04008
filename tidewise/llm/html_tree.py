"""Block elements of an HTML page with their texts and measures."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from math import log1p
from typing import NamedTuple

#: Comments, declarations and tags. A tag that is not closed before the next one begins is text.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^'"<>]++)*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr img""".split())
#: Elements whose content is not markup, or never page text.
RAW = frozenset("script style textarea title noscript template iframe svg select button math object".split())
#: An element of the key ends where one of these starts.
ENDED_BY = {"p": frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr
main nav ol p pre section table ul""".split()), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]),
            "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr", "tbody", "tfoot"]),
            "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "head": frozenset(["body"])}
#: Words in class, id and role names that speak against or for main text.
ASIDE_NAMES = frozenset("""ad ads advert advertisement adsense banner breadcrumb breadcrumbs comment comments consent
cookie copyright dialog discussion disqus footer form gdpr header legal login masthead menu modal nav navbar navigation
newsletter notice pager pagination popup promo recommended related replies reply respond search share sharing sidebar
signup skip social sponsor sponsored subscribe tags teaser toolbar widget""".split())
MAIN_NAMES = frozenset("article body content entry main post story text".split())
TAG_GROUPS = {"article": "article main".split(), "nav": ["nav", "menu"], "header": ["header"], "footer": ["footer"],
              "aside": ["aside", "dialog"], "form": "form fieldset input".split(), "div": "div section".split(),
              "paragraph": "p blockquote pre figure figcaption".split(), "heading": "h1 h2 h3 h4 h5 h6".split(),
              "list": "ul ol dl li dt dd".split(), "table": "table tbody thead tr td th".split()}
GROUP = {tag: i for i, tags in enumerate(TAG_GROUPS.values()) for tag in tags}
N_FEATURES = len(TAG_GROUPS) + 17


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    attributes: str
    place: int = 0
    children: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    elements: int = 1
    paragraphs: int = 0


class Open(NamedTuple):
    """An element whose end has not come yet."""

    tag: str
    node: int  # the block element it is or lies in
    block: int  # place of the innermost open block element, itself included
    links: int  # open links up to here


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in page order, the root first, and the page's text pieces with their element.

    An empty piece marks a line break. Scripts, styles and form controls are left out with their content.
    """
    nodes, pieces = [Node("", -1, 0, "")], []
    stack, places = [Open("", 0, 0, 0)], defaultdict(list)
    at, end, last = 0, len(html), html.rfind(">")

    def add_text(raw: str) -> None:
        text = unescape(raw) if "&" in raw else raw
        pieces.append((stack[-1].node, text))
        node = nodes[stack[-1].node]
        size = len(text.strip())
        node.chars += size
        node.link_chars += size if stack[-1].links else 0
        node.stops += text.count(".") + text.count(",")

    def close(place: int) -> None:
        while len(stack) > place:
            places[stack.pop().tag].pop()

    while at < end:
        m = TOKEN.search(html, at) if at <= last or html.find("<!--", at) >= 0 else None
        if m is None:
            add_text(html[at:])
            break
        if m.start() > at:
            add_text(html[at:m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            # an inline end tag does not close the blocks around it
            if places[tag] and not (tag in INLINE and stack[-1].block > places[tag][-1]):
                close(places[tag][-1])
            continue
        if tag in RAW:
            if not (m[3].endswith("/") and tag == "svg"):
                over = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = over.end() if over else end
            continue
        if tag == "br" or tag == "hr":
            pieces.append((stack[-1].node, ""))
        if tag in VOID:
            continue
        if tag not in INLINE:
            if tag in ENDED_BY.get(stack[stack[-1].block].tag, ()):
                close(stack[-1].block)
            parent = stack[-1].node
            nodes.append(Node(tag, parent, nodes[parent].depth + 1, m[3], len(nodes[parent].children)))
            nodes[parent].children.append(len(nodes) - 1)
        places[tag].append(len(stack))
        top = stack[-1]
        stack.append(Open(tag, top.node, top.block, top.links + (tag == "a")) if tag in INLINE else
                     Open(tag, len(nodes) - 1, len(stack), top.links))
    for node in reversed(nodes[1:]):
        up = nodes[node.parent]
        up.chars, up.link_chars, up.stops = up.chars + node.chars, up.link_chars + node.link_chars, up.stops + node.stops
        up.elements, up.paragraphs = up.elements + node.elements, up.paragraphs + node.paragraphs + (node.tag == "p")
    return nodes, pieces


def features(nodes: list[Node]) -> list[list[float]]:
    """Measures of every node: its tag, names, subtree, place among its siblings, and what stands above it."""
    out: list[list[float]] = []
    whole = max(1, nodes[0].chars)
    above = [(0, 0, 0)]
    alike = Counter((n.parent, n.tag) for n in nodes)
    for i, n in enumerate(nodes):
        names = [p.lower() for k, v in ATTRIBUTE.findall(n.attributes) if k.lower() in ("class", "id", "role")
                 for p in NAME_PART.findall(v)] if n.attributes.strip() else []
        bad, good = sum(x in ASIDE_NAMES for x in names), sum(x in MAIN_NAMES for x in names)
        group = GROUP.get(n.tag, -1)
        up = nodes[n.parent] if i else n
        inherited = above[n.parent] if i else (0, 0, 0)
        if i:
            above.append((inherited[0] + bad, inherited[1] + good + (group == 0), inherited[2] + (group in (1, 2, 3, 4, 5))))
        kind = [0.0] * len(TAG_GROUPS)
        if group >= 0:
            kind[group] = 1.0
        same = alike[n.parent, n.tag] if i else 0
        out.append([*kind, bad, good, *inherited, n.depth, log1p(n.chars), n.chars / whole, n.link_chars / max(1, n.chars),
                    n.stops / max(1, n.chars), n.chars / n.elements, n.paragraphs, len(n.children), n.place,
                    n.place / max(1, len(up.children)), same, n.chars / max(1, up.chars)])
    return out

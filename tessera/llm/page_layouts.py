"""Web pages as trees of block elements, and pages in other layouts to learn from.

Inline elements such as links and emphasis are part of the text of the block around
them.  Elements that never hold readable text, such as scripts, are left out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import escape
from html.parser import HTMLParser
from random import Random

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head script style noscript template svg math iframe object canvas audio video select button textarea".split())
CONTROLS = frozenset("input button select textarea label".split())
#: Elements that end an open paragraph, and elements that end an open one of their own kind.
ENDS_ITSELF = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option", "p": "p"}
#: Elements that hold such items; an item never ends one outside of them.
HOLDS_ITEMS = frozenset("ul ol dl table tbody thead tfoot select menu body article section div td th li blockquote".split())

#: Names by which sites mark the regions of a page, as class, id or role.
REGION_NAMES = {
    "main": "article content main post entry story text body prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toc tabs pagination pager",
    "header": "header masthead banner topbar branding logo tagline",
    "footer": "footer copyright legal colophon imprint bottom",
    "sidebar": "sidebar aside complementary rail widget related recommended popular trending teaser author bio tags",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay dialog disclaimer warning subscribe newsletter paywall",
    "advert": "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion promoted",
    "form": "form search login signup register contact feedback poll survey",
    "comments": "comment comments commentlist discussion respond responses replies reply disqus reviews guestbook",
    "share": "share sharing social follow hidden print",
}
MAIN_NAMES = frozenset(REGION_NAMES["main"].split())
REST_NAMES = frozenset(name for kind, names in REGION_NAMES.items() if kind != "main" for name in names.split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    tag: str
    parent: int
    names: frozenset[str] = frozenset()
    main: bool | None = None
    text: int = 0
    linked: int = 0
    marks: int = 0
    controls: int = 0


@dataclass
class Page:
    """Block elements, parents first, and the texts of the blocks in page order with their element."""

    nodes: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page([Node("html", -1)])
        self.open = [0]
        self.silent: list[str] = []
        self.pieces: list[str] = []
        self.in_link = False
        self.linked = 0

    def end_block(self):
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                node = self.page.nodes[self.open[-1]]
                node.text += len(text)
                node.linked += min(self.linked, len(text))
                node.marks += sum(map(text.count, ".,;:!?"))
                self.page.blocks.append((self.open[-1], text))
            self.pieces, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if self.silent:
            if tag not in VOID:
                self.silent.append(tag)
            return
        if tag in CONTROLS:
            self.page.nodes[self.open[-1]].controls += 1
        if tag in SILENT:
            self.silent.append(tag)
        elif tag in INLINE:
            if tag == "br":
                self.pieces.append(" ")
            elif tag == "a":
                self.in_link = True
        elif tag == "html":
            return
        else:
            self.end_block()
            self.in_link = False
            self.close_implied(tag)
            if tag not in VOID:
                self.page.nodes.append(Node(tag, self.open[-1], *_region(attrs)))
                self.open.append(len(self.page.nodes) - 1)

    def close_implied(self, tag):
        ended = ENDS_ITSELF.get(tag, "").split()
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.page.nodes[self.open[depth]].tag
            if name in ended or name == "p":
                del self.open[depth:]
                if name != "p":
                    return
            elif name in HOLDS_ITEMS:
                return

    def handle_endtag(self, tag):
        if self.silent:
            if tag in self.silent:
                del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag) :]
            elif tag == "body":
                self.silent = []
            return
        if tag == "a":
            self.in_link = False
        if tag in INLINE or tag in ("html", "body"):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.page.nodes[self.open[depth]].tag == tag:
                self.end_block()
                del self.open[depth:]
                return

    def handle_data(self, data):
        if not self.silent:
            self.pieces.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def _region(attrs) -> tuple[frozenset[str], bool | None]:
    names, main = [], None
    for key, value in attrs:
        if key in ("class", "id", "role", "itemprop"):
            names += [n.lower() for n in _NAME.findall(value or "")]
        elif key == "hidden" or (key == "style" and "display:none" in (value or "").replace(" ", "")):
            names.append("hidden")
        elif key == "data-region":
            main = value == "main"
    return frozenset(names), main


def read_page(html: str) -> Page:
    """The block elements and texts of a page; broken markup is read like browsers do, as far as blocks go."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.page


def main_texts(page: Page) -> list[str]:
    """The texts inside ``article`` elements."""
    inside: list[bool] = []
    for node in page.nodes:
        inside.append(node.tag == "article" or (node.parent >= 0 and inside[node.parent]))
    return [text for at, text in page.blocks if inside[at]]


def other_layout(texts: list[str], random: Random) -> str:
    """A page that holds ``texts`` as its main text, among menus, notices and other regions made from their words.

    The main text and the regions inside it are marked by a ``data-region`` attribute.
    """
    words = " ".join(texts).split() or ["text"]

    def phrase(shortest: int, longest: int) -> str:
        start = random.randrange(len(words))
        return escape(" ".join(words[start : start + random.randint(shortest, longest)]))

    def wrap(kind: str, tags: str, inner: str) -> str:
        tag = random.choice(tags.split())
        name = random.choice(REGION_NAMES[kind].split())
        name = random.choice([name, f"{name}-{random.choice(['box', 'area', 'wrapper', 'list', 'inner'])}", f"site-{name}"])
        # Nothing but its name tells a plain region from a part of the article; elements of its own kind often have none.
        named = (kind != "main" and tag in ("div", "section", "ol")) or random.random() < 0.5
        names = f' {random.choice(["class", "id"])}="{name}"' if named else ""
        return f'<{tag}{names} data-region="{"main" if kind == "main" else "rest"}">{inner}</{tag}>'

    def links(shortest: int, longest: int) -> str:
        items = "".join(f'<li><a href="/">{phrase(1, 4)}</a></li>' for _ in range(random.randint(shortest, longest)))
        return f"<ul>{items}</ul>"

    def sentences(most: int) -> str:
        return "".join(f"<p>{phrase(3, 40)}</p>" for _ in range(random.randint(1, most)))

    regions = {
        "menu": lambda: wrap("menu", "nav nav div ul", links(2, 9)),
        "header": lambda: wrap("header", "header header div", random.choice([f"<h2>{phrase(1, 4)}</h2><p>{phrase(2, 8)}</p>", phrase(1, 8), links(1, 4)])),
        "footer": lambda: wrap("footer", "footer footer div", random.choice([phrase(3, 20), f"<p>{phrase(3, 20)}</p>", links(2, 6)])),
        "sidebar": lambda: wrap("sidebar", "aside aside div section", f"<h3>{phrase(1, 4)}</h3>" + random.choice([links(2, 6), sentences(2)])),
        "notice": lambda: wrap("notice", "div div section dialog", random.choice([phrase(4, 25), sentences(1) + "<button>OK</button>"])),
        "advert": lambda: wrap("advert", "div div aside", random.choice([phrase(3, 20), f'<a href="/">{phrase(3, 12)}</a>', sentences(1)])),
        "form": lambda: wrap("form", "form", f"<label>{phrase(1, 4)}</label><input><p>{phrase(1, 8)}</p><button>{phrase(1, 2)}</button>"),
        "comments": lambda: wrap("comments", "section div div ol", f"<h3>{phrase(1, 3)}</h3>" + "".join(f"<div><b>{phrase(1, 2)}</b>{sentences(2)}</div>" for _ in range(random.randint(1, 6)))),
        "share": lambda: wrap("share", "div", links(1, 4)),
    }

    def some(kinds: str, chance: float) -> str:
        return "".join(regions[kind]() for kind in kinds.split() if random.random() < chance)

    body = []
    for number, text in enumerate(texts):
        tag = random.choice(["h1", "h1", "h2"]) if number == 0 else random.choices(["p", "li", "h2", "blockquote", "div"], [20, 1, 1, 1, 1])[0]
        block = f"<{tag}>{escape(text)}</{tag}>"
        body.append(f"<header>{block}</header>" if number == 0 and random.random() < 0.2 else f"<ul>{block}</ul>" if tag == "li" else block)
        if random.random() < 1.5 / len(texts):
            body.append(some("advert sidebar notice share", 0.4))
    main = wrap("main", "article main div div section td", "".join(body) + some("share footer comments form", 0.25))
    for _ in range(random.randrange(3)):
        main = f"<div>{some('menu notice advert', 0.15)}{main}{some('sidebar', 0.3)}</div>"
    return f"<html><body>{some('notice header menu advert', 0.6)}{main}{some('share comments sidebar form advert footer notice', 0.5)}</body></html>"

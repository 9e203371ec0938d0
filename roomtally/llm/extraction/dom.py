"""Parse HTML pages into trees of block elements, with visible text nodes as leaves.

Like a browser, the parser tolerates missing, unmatched and out-of-order end tags.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# The tag given to text nodes, and the role given to blocks that are not displayed.
TEXT = "#text"
HIDDEN = "hidden"

BLOCK_TAGS = """
    body main article section div nav aside header footer form fieldset dialog menu address
    h1 h2 h3 h4 h5 h6 hgroup p pre blockquote center figure figcaption details summary
    ul ol li dl dt dd table caption thead tbody tfoot tr td th
""".split()

# Keywords per role, matched against a block's tag, class, id and role. Earlier roles take precedence.
ROLE_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice alert modal popup dialog overlay disclaimer",
    "form": "form search login signup subscribe subscription newsletter",
    "sidebar": "aside sidebar side rail widget related recommended complementary share social tags",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "footer": "footer foot contentinfo copyright colophon legal",
    "header": "header masthead banner topbar logo brand",
    "content": "article main content post entry story prose",
}

_BLOCKS = frozenset(BLOCK_TAGS) - {"body"}
_ROLES = {role: frozenset(words.split()) for role, words in ROLE_WORDS.items()}
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_INLINE = frozenset(["span", "a", "label", "i", "b", "em", "strong", "small"])
_NON_CONTENT_TAGS = frozenset(
    "title script style template noscript iframe svg canvas object audio video button select "
    "textarea datalist".split()
)

# The open blocks that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

# Class names such as "has-sidebar" or "tag-social" describe state or taxonomy, not the block's role.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Forest:
    """The nodes of a batch of pages in document order, so parents precede their children.

    ``roots`` holds the index of each page's root node, which has no parent. ``links`` holds the
    number of anchor text characters in each text node.
    """

    roots: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    roles: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    links: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, pages: list[str | None]) -> "Forest":
        forest = cls()
        for html in pages:
            parser = _DomParser(forest)
            parser.feed((html or "").removeprefix("\ufeff"))
            parser.close()
        return forest

    def add(
        self, parent: int, tag: str, role: str = "", text: str = "", links: int = 0
    ) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.tags.append(tag)
        self.roles.append(role)
        self.texts.append(text)
        self.links.append(links)
        return len(self.parents) - 1

    def page_texts(self, node_mask: list[bool]) -> list[str]:
        """Return the text of each page, with one line per text node selected by ``node_mask``."""
        lines = [
            text if is_selected else ""
            for text, is_selected in zip(self.texts, node_mask)
        ]
        spans = zip(self.roots, [*self.roots[1:], len(lines)])
        return ["\n".join(filter(None, lines[start:stop])) for start, stop in spans]


class _DomParser(HTMLParser):
    """Parses one page and appends its nodes to a forest."""

    def __init__(self, forest: Forest) -> None:
        super().__init__()
        self._forest = forest
        self._block = forest.add(-1, "body")
        forest.roots.append(self._block)
        self._open: Counter[str] = Counter()
        self._unseen_tag, self._unseen_depth = "", 0
        self._link_block: int | None = None
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen_tag
        elif tag in _BLOCKS:
            self._end_text()
            while (open_tag := self._forest.tags[self._block]) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end_block(open_tag)
            hidden = _is_hidden(attrs) or self._forest.roles[self._block] == HIDDEN
            role = HIDDEN if hidden else _infer_role(tag, attrs)
            self._block = self._forest.add(self._block, tag, role)
            self._open[tag] += 1
        elif tag in ("br", "hr"):
            self._end_text()
        elif tag in _NON_CONTENT_TAGS or (tag in _INLINE and _is_hidden(attrs)):
            self._unseen_tag, self._unseen_depth = tag, 1
        elif tag == "a":
            self._link_block = self._block if "href" in dict(attrs) else None

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag in _INLINE and self._open[tag]:
            self._unseen_depth = 0
        if self._unseen_depth:
            self._unseen_depth -= tag == self._unseen_tag
        elif tag == "a":
            self._link_block = None
        elif self._open[tag]:
            self._end_block(tag)
        elif tag in _HEADINGS and self._forest.tags[self._block] in _HEADINGS:
            self._end_block(self._forest.tags[self._block])

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._parts.append(data)
            self._linked += 0 if self._link_block is None else len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_text()

    def _end_block(self, tag: str) -> None:
        """Close the innermost open block with this tag, and any blocks nested inside it."""
        self._end_text()
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._forest.tags[self._block]
            self._open[closed_tag] -= 1
            if self._link_block == self._block:
                self._link_block = None
            self._block = self._forest.parents[self._block]

    def _end_text(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text and self._forest.roles[self._block] != HIDDEN:
            self._forest.add(
                self._block, TEXT, text=text, links=min(self._linked, len(text))
            )
        self._parts, self._linked = [], 0


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or (name == "style" and _HIDDEN_STYLE_PATTERN.search(value or ""))
        for name, value in attrs
    )


def _infer_role(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    attr_text = " ".join(
        value for name, value in attrs if value and name in ("class", "id", "role")
    )
    words = {
        tag,
        *map(
            str.lower,
            _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", attr_text)),
        ),
    }
    return next(
        (role for role, keywords in _ROLES.items() if not keywords.isdisjoint(words)),
        "",
    )

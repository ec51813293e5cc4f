"""Parse HTML into text blocks, each with its root-to-leaf path of block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML elements grouped by layout. All other elements are inline and continue the current block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_LINE_BREAK_TAGS = frozenset(["br", "hr"])
# Maps a start tag to the open elements it implicitly closes (their end tags are optional in HTML).
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and no code point needs this many.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class TagPath:
    """A path shared by all elements reached through the same steps from the root.

    Each step is a tag and its `names`: the words in the element's class, id and role attributes.
    """

    parent: TagPath | None
    tag: str
    names: frozenset[str]
    children: dict[tuple[str, frozenset[str]], TagPath] = field(default_factory=dict)


@dataclass(slots=True)
class Block:
    path: TagPath
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return the page's tag paths (parents first) and its visible blocks in document order."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths = [TagPath(None, "", frozenset())]
        self.blocks: list[Block] = []
        self._open: list[tuple[TagPath, bool]] = [(self.paths[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in _LINE_BREAK_TAGS:
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1][0].tag
            ) == "p" or open_tag in _CLOSED_BY.get(tag, ()):
                self._leave()
            self._enter(tag, dict(attrs))
        elif tag in _IGNORED_TAGS:
            self._enter(tag, {})

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._leave() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...]>` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        path, hidden = self._open[-1]
        if hidden:
            return
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(path, text, min(self._link_chars, len(text))))
        self._parts, self._link_chars = [], 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent, hidden = self._open[-1]
        labels = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        child_key = tag, frozenset(word.lower() for word in _NAME_WORD.findall(labels))
        if child_key not in parent.children:
            parent.children[child_key] = TagPath(parent, *child_key)
            self.paths.append(parent.children[child_key])
        hidden = hidden or tag in _IGNORED_TAGS or "hidden" in attributes
        hidden = hidden or bool(_HIDING_STYLE.search(attributes.get("style") or ""))
        self._open.append((parent.children[child_key], hidden))
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        self.end_block()
        path, _ = self._open.pop()
        self._open_tags[path.tag] -= 1
        # Reset at block end so an unclosed link does not turn the rest of the page into link text.
        self._in_link = self._in_link and path.tag not in _BLOCK_TAGS
        return path.tag

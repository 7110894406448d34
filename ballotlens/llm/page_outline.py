"""Parse a page into a tree of layout elements containing text blocks. Any string is accepted as HTML."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Element roles inferred from markup, ranked from boilerplate (FURNITURE) up to article content.
FURNITURE, PLAIN, HEADLINE, MAIN, ARTICLE = range(5)

_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe|template)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?:ad|advert|advertisement|alert|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie"
    r"|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|share|sidebar"
    r"|social|sponsor|sponsored|subscribe)s?(?![a-z])"
)
_CONTENT_NAME = re.compile(
    r"(?<!\S)(?:(?:article|entry|main|post|story)(?:[-_]?(?:body|content|text))?|content)(?!\S)"
)
_HEADER_NAME = re.compile(r"(?<!\S)(?:(?:global|main|site|top)[-_]?)?header(?!\S)")
# Modifier classes, such as "has-sidebar", that describe the page rather than the element itself.
_MODIFIER = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*")
_DIGITS = re.compile(r"\d+")

_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_LAYOUT_TAGS = _BOILERPLATE_TAGS | {
    "article",
    "center",
    "div",
    "header",
    "main",
    "section",
}
# These tags count as layout outside an article and as text inside one.
_GRID_TAGS = {"dl", "ol", "table", "td", "tr", "ul"}
_TEXT_TAGS = set(
    "address blockquote caption dd details dt fieldset figcaption figure hr li p pre summary th".split()
)
_BLOCK_TAGS = (
    _LAYOUT_TAGS | _GRID_TAGS | _TEXT_TAGS | {f"h{level}" for level in range(1, 7)}
)
_NON_TEXT_TAGS = {"audio", "button", "canvas", "object", "select", "svg", "video"}
_UNCLOSED_TAGS = set(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


class Element:
    """A layout element. ``name`` is unique among its siblings, and ``style`` lists the blocks it directly contains.

    ``landmark`` is the highest role among the element and its ancestors.
    """

    def __init__(self, parent: int, name: str, role: int, landmark: int) -> None:
        self.parent = parent
        self.name = name
        self.role = role
        self.landmark = landmark
        self.style: list[str] = []
        self.children_named: dict[str, int] = {}


class Outline:
    """A parsed page: its ``elements``, parents first, and its ``blocks`` of ``(element index, text, link length)``."""

    def __init__(self, html: str) -> None:
        self.elements = [Element(-1, "", PLAIN, PLAIN)]
        self.blocks: list[tuple[int, str, int]] = []
        # Stack of open tags: (tag, index of the element containing its text, whether that text is visible).
        self._open: list[tuple[str, int, bool]] = [("", 0, True)]
        self._open_count: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked = 0
        self._in_link = False
        self._has_headline = False

        parts = _TOKEN.split(html)
        for text, closing, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._text(text)
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(parts[-1])
        self._end_block()
        for element in self.elements[1:]:
            roles = element.role, self.elements[element.parent].role
            element.role = FURNITURE if FURNITURE in roles else max(roles)

    def _text(self, text: str) -> None:
        if self._open[-1][2]:
            self._pending.append(unescape(text))
            if self._in_link and not self._open_count["h1"]:
                self._linked += len(self._pending[-1])

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    (self._open[-1][1], text, min(self._linked, len(text)))
                )
            self._pending, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        if tag not in _BLOCK_TAGS:
            if tag == "br":
                self._text(" ")
            elif tag == "a":
                self._in_link = "href" in attributes.lower()
            skip_text = (
                tag in _NON_TEXT_TAGS
                or is_hidden
                or (names and _BOILERPLATE_NAME.search(names))
            )
            if (skip_text or self._open_count[tag]) and not attributes.endswith("/"):
                self._push(tag, self._open[-1][1], False)
            return
        self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self._pop()
        _, container_index, is_visible = self._open[-1]
        parent = self.elements[container_index]
        role = _infer_role(tag, names, parent.landmark)
        label = f"{tag} {names}" if role < MAIN else tag
        parent.style.append(label)
        if (
            tag in _LAYOUT_TAGS
            or role != PLAIN
            or (tag in _GRID_TAGS and parent.landmark < ARTICLE)
        ):
            occurrence = parent.children_named[label] = (
                parent.children_named.get(label, 0) + 1
            )
            self.elements.append(
                Element(
                    container_index,
                    f"{label} {occurrence}",
                    role,
                    max(parent.landmark, role),
                )
            )
            container_index = len(self.elements) - 1
        self._push(tag, container_index, is_visible and not is_hidden)
        if tag == "h1" and not self._has_headline:
            self._clear_wrappers(parent.landmark >= MAIN)

    def _clear_wrappers(self, in_content: bool) -> None:
        """Clear the boilerplate role from forms and misleadingly named divs that wrap the page's headline."""
        if in_content or self._open_count["form"]:
            self._has_headline = True
            for tag, element_index, _ in self._open:
                if (tag == "form" or (in_content and tag == "div")) and self.elements[
                    element_index
                ].role == FURNITURE:
                    self.elements[element_index].role = PLAIN

    def _end(self, tag: str) -> None:
        if tag == "a" or tag in _LAYOUT_TAGS:
            self._in_link = False
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_count[tag]:
            while self._pop() != tag:
                pass

    def _push(self, tag: str, element_index: int, is_visible: bool) -> None:
        if tag not in _UNCLOSED_TAGS:
            self._open.append((tag, element_index, is_visible))
            self._open_count[tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop()[0]
        self._open_count[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id, role and itemprop names, minus digits and modifiers, and whether it is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    is_hidden = "hidden" in values or (
        "style" in values and bool(_INVISIBLE_STYLE.search(values["style"]))
    )
    return (
        names and " ".join(_DIGITS.sub("", _MODIFIER.sub("", names)).split()),
        is_hidden,
    )


def _infer_role(tag: str, names: str, landmark: int) -> int:
    """Infer an element's role from its markup and the enclosing ``landmark``."""
    if tag == "main":
        return MAIN
    if tag in _BOILERPLATE_TAGS or (names and _BOILERPLATE_NAME.search(names)):
        return FURNITURE
    if tag == "article" or "articlebody" in names:
        return ARTICLE
    if landmark >= MAIN:
        return PLAIN
    if tag == "header" or (names and _HEADER_NAME.search(names)):
        return FURNITURE
    if tag == "h1":
        return HEADLINE
    return (
        MAIN
        if tag not in _TEXT_TAGS and names and _CONTENT_NAME.search(names)
        else PLAIN
    )

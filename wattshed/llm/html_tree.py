"""Parse HTML into a tree of the content that a browser would display.

Real pages have missing, misnested and truncated tags. As in a browser, parsing never fails:
missing tags are implied and stray ones ignored. Elements that are not displayed are excluded from
the tree. Inline and embedded styles are applied; linked style sheets are not fetched.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

from wattshed.llm.html_style import StyleSheet

# As in browsers, elements nested deeper than this become siblings of their parent.
MAX_DEPTH = 128

# HTML elements, grouped by how they are parsed and displayed.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav search section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_IMPLIED_TAGS = frozenset({"body", "colgroup", "head", "html"})

# An element opened outside a scope boundary cannot be closed from inside it.
_TABLE_SCOPE_BOUNDARIES = frozenset({"table", "template"})
_SCOPE_BOUNDARIES = _TABLE_SCOPE_BOUNDARIES | CELL_TAGS | {"caption", "object"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_BOUNDARIES | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_BOUNDARIES | LIST_TAGS),
    "option": ({"option"}, _SCOPE_BOUNDARIES),
    "table": ({"table"}, _SCOPE_BOUNDARIES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_BOUNDARIES | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_BOUNDARIES | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_BOUNDARIES | BLOCK_TAGS)),
}

_MARKUP = re.compile(
    r"""<(?:
        (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?+|=\s*+'[^']*+'?+|=)*+)>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))["']?)?""")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    displayed: bool = True
    visible: bool = True
    depth: int = 0


def parse_html(html: str) -> Element:
    """Parse a page and return its body element, excluding content that is not displayed."""
    builder = _TreeBuilder(StyleSheet(html))
    position = 0
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    # Overlong references can exceed Python's digit limit for int conversion. Replace them with
    # &#0, which is also an invalid character reference.
    html = _OVERLONG_CHAR_REF.sub("&#0", html)
    while markup := _MARKUP.search(html, position):
        builder.add_text(unescape(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if markup["end"]:
            builder.end(tag)
        elif builder.start(tag, markup["attributes"]) and tag in _RAW_TEXT_END:
            content = html[position : _RAW_TEXT_END[tag].search(html, position).start()]
            builder.add_text(unescape(content) if tag == "textarea" else content)
            position += len(content)
    builder.add_text(unescape(html[position:]))
    return builder.open[0]


class _TreeBuilder:
    def __init__(self, stylesheet: StyleSheet):
        self.sheet = stylesheet
        self.open = [Element("body")]

    def add_text(self, text: str) -> None:
        parent = self.open[-1]
        if text and parent.visible and _is_child_displayed(parent, None):
            parent.children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> bool:
        """Add an element and any implied elements, and return whether it was left open."""
        if tag in TABLE_PART_TAGS and not self._make_room_in_table(tag):
            return False
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_BOUNDARIES)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])

        element = _create_element(tag, raw_attributes, self.open[-1], self.sheet)
        if self.open[-1].depth == MAX_DEPTH:
            self.open.pop()
        element.depth = self.open[-1].depth + 1
        if element.displayed:
            self.open[-1].children.append(element)
        self.open.append(element)
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/")
            and self._find({"math", "svg"}, _SCOPE_BOUNDARIES)
        ):
            self.open.pop()
            return False
        return True

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._find({"p"}, _SCOPE_BOUNDARIES)):
            self.start(tag)
        if tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE_BOUNDARIES)
        elif tag in BLOCK_TAGS or tag in _NON_RENDERED_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                () if tag in _SCOPE_BOUNDARIES else _SCOPE_BOUNDARIES,
            )
        elif depth := self._find({tag}, _SCOPE_BOUNDARIES):
            # Block elements opened inside an inline element stay open after it closes.
            self.open[depth:] = [
                element for element in self.open[depth:] if element.tag in BLOCK_TAGS
            ]

    def _make_room_in_table(self, tag: str) -> bool:
        """Close and open elements so that ``tag`` has a valid parent; return False outside a table."""
        parent_tags = {"table"} | (
            ROW_GROUP_TAGS if tag == "tr" or tag in CELL_TAGS else set()
        )
        depth = self._find(
            parent_tags | {"tr"} if tag in CELL_TAGS else parent_tags,
            _TABLE_SCOPE_BOUNDARIES,
        )
        if depth:
            del self.open[depth + 1 :]
            if tag in CELL_TAGS and self.open[-1].tag != "tr":
                self.start("tr")
        return bool(depth)

    def _close(self, tags: Collection[str], boundaries: Collection[str]) -> None:
        if depth := self._find(tags, boundaries):
            del self.open[depth:]

    def _find(self, tags: Collection[str], boundaries: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                return depth
            if tag in boundaries:
                break
        return 0


def _create_element(
    tag: str, raw_attributes: str, parent: Element, stylesheet: StyleSheet
) -> Element:
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    attributes = {name.lower(): "".join(values) for name, *values in matches}
    style = stylesheet.style_of(tag, attributes)
    hidden_by_default = "hidden" in attributes or (
        tag == "dialog" and "open" not in attributes
    )
    display = style.get("display", "none" if hidden_by_default else "")
    displayed = (
        tag not in _NON_RENDERED_TAGS
        and display != "none"
        and _is_child_displayed(parent, tag)
    )
    # Unlike display, visibility can be overridden by a descendant.
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), parent.visible
    )
    return Element(tag, attributes, style, [], displayed, visible)


def _is_child_displayed(parent: Element, child_tag: str | None) -> bool:
    collapsed = (
        parent.tag == "details"
        and "open" not in parent.attributes
        and child_tag != "summary"
    )
    return parent.displayed and not collapsed

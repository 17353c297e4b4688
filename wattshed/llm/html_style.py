"""Resolve an element's CSS from the page's ``<style>`` elements and inline ``style`` attributes.

Only selectors made of a tag, classes and an ID are fully evaluated. Other rules depend on an
element's context, its state or a media query. These are handled conservatively: they never hide an
element, and they unhide any element they might show, so text is kept when visibility is uncertain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

# The values that hide an element, by property.
HIDDEN_STYLE_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}
_LAYOUT_PROPERTIES = frozenset(
    {*HIDDEN_STYLE_VALUES, "list-style", "list-style-type", "text-align", "white-space"}
)

# Comments and inert elements match without the ``sheet`` group, so their contents are skipped.
_STYLE_ELEMENT = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<inert>noscript|script|template|textarea|title|xmp)[\s>].*?(?:</(?P=inert)|\Z)
      | style(?=[\s>])(?P<attributes>[^>]*+)>?(?P<sheet>.*?)(?:</style|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_CONDITIONAL_MEDIA = re.compile(
    r"""\smedia\s*=\s*+(?!["']?(?:all|screen)(?:["']|$))""", re.IGNORECASE
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_BRACE = re.compile(r"([{}])")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+([a-z-]++)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_COMPOUND_SELECTOR = re.compile(r"[\w-]*+(?:[.#][\w-]++)*+")
_ATTRIBUTE_OR_PSEUDO = re.compile(r"\[[^\]]*+\]?|:[\w-]*+(?:\([^)]*+\)*+)?")
_COMBINATOR = re.compile(r"[\s>+~]")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")

_UNIVERSAL_SELECTOR = "*"

# (priority, value), where priority is ordered by !important, then specificity, then source order.
_PrioritizedValue = tuple[tuple[int, ...], str]


class StyleSheet:
    """A page's CSS rules, each indexed by one of the simple selectors it requires."""

    def __init__(self, html: str):
        self.rules: dict[str, dict[frozenset[str], dict[str, _PrioritizedValue]]] = {}
        for order, (selectors, body, conditional) in enumerate(_iter_css_rules(html)):
            if declarations := _parse_layout_declarations(body):
                for selector in _ATTRIBUTE_OR_PSEUDO.sub(":", selectors).split(","):
                    self._add(selector.strip(), declarations, order, conditional)

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return the element's CSS properties. Inline styles override the stylesheet."""
        style = self._cascade(tag, attributes) if self.rules else {}
        if "style" in attributes:
            inline_declarations = _DECLARATION.findall(attributes["style"].lower())
            style.update((name, value) for name, value, _ in inline_declarations)
        return style

    def _add(
        self, selector: str, declarations: dict, order: int, conditional: bool
    ) -> None:
        simple_selectors = _SIMPLE_SELECTOR.findall(_COMBINATOR.split(selector)[-1])
        names = [
            name if name[0] in ".#" else name.lower() for name in simple_selectors
        ] or [_UNIVERSAL_SELECTOR]
        if conditional or not (
            simple_selectors and _COMPOUND_SELECTOR.fullmatch(selector)
        ):
            visible_props = [
                n
                for n in HIDDEN_STYLE_VALUES
                if n in declarations
                and declarations[n][0] not in HIDDEN_STYLE_VALUES[n]
            ]
            declarations = {
                f"doubtful {name}": declarations[name] for name in visible_props
            }
        index_key = min(names, key=lambda name: len(self.rules.get(name, ())))
        rule = self.rules.setdefault(index_key, {}).setdefault(frozenset(names), {})
        for name, (value, important) in declarations.items():
            prioritized = (
                important,
                selector.count("#"),
                selector.count("."),
                len(names),
                order,
            ), value
            rule[name] = max(prioritized, rule.get(name, prioritized))

    def _cascade(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        classes = [f".{name}" for name in attributes.get("class", "").split()]
        names = {_UNIVERSAL_SELECTOR, tag, f"#{attributes.get('id', '')}", *classes}
        matched_declarations = sorted(
            (priority, name, value)
            for key in names & self.rules.keys()
            for required, rule in self.rules[key].items()
            if required <= names
            for name, (priority, value) in rule.items()
        )
        style = {name: value for _, name, value in matched_declarations}
        for name, hidden_values in HIDDEN_STYLE_VALUES.items():
            if style.pop(f"doubtful {name}", None) and style.get(name) in hidden_values:
                del style[name]
        # Blocks displayed inline rely on margins for spacing. Without those, words would merge.
        if style.get("display", "").startswith("inline"):
            del style["display"]
        return style


def _iter_css_rules(html: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declaration block and whether it is conditional."""
    for element in _STYLE_ELEMENT.finditer(html):
        if not element["sheet"]:
            continue
        has_media_condition = (
            _CONDITIONAL_MEDIA.search(element["attributes"]) is not None
        )
        parts = _BRACE.split(_COMMENT_OR_STRING.sub("", element["sheet"]))
        selector_stack = []
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                selector_stack.append(text.rpartition(";")[2])
            elif selector_stack:
                selectors = selector_stack.pop()
                yield selectors, text, has_media_condition or bool(selector_stack)


def _parse_layout_declarations(body: str) -> dict[str, tuple[str, bool]]:
    """Map each property that affects plain-text layout to its value and ``!important`` flag."""
    return {
        name: (value, bool(important))
        for name, value, important in _DECLARATION.findall(body.lower())
        if name in _LAYOUT_PROPERTIES
    }

"""Format HTML list item markers: bullets, numbers and letters."""

from __future__ import annotations

import string

from wattshed.llm.html_tree import Element

BULLET = "- "

# Maps values of the HTML ``type`` attribute to CSS list styles.
_LIST_STYLE_BY_TYPE = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
_BULLET_STYLES = frozenset({"circle", "disc", "square"})

# Roman numerals for the digits 0 to 9, and the symbols for each place from ones to thousands.
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_PLACES = ("ivx", "xlc", "cdm", "m  ")
_MAX_ROMAN = 3999


def list_style(element: Element, default: str) -> str:
    """Resolve the list style of a list or item from its CSS or its ``type`` attribute."""
    css_style = element.style.get("list-style-type") or element.style.get(
        "list-style", ""
    )
    if css_style in ("decimal", "none", *_BULLET_STYLES) or css_style.startswith(
        ("lower-", "upper-")
    ):
        return css_style
    return _LIST_STYLE_BY_TYPE.get(element.attributes.get("type", ""), default)


def format_marker(style: str, number: int) -> str:
    """Return the marker for item ``number``, using decimal if ``style`` cannot represent it."""
    if style == "none":
        return ""
    if style in _BULLET_STYLES:
        return BULLET
    case, _, script = style.partition("-")
    label = str(number)
    if script in ("alpha", "latin") and number > 0:
        label = _to_letters(number)
    elif script == "roman" and 0 < number <= _MAX_ROMAN:
        label = _to_roman(number)
    return f"{label.upper() if case == 'upper' else label}. "


def _to_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, len(string.ascii_lowercase))
    return (_to_letters(quotient) if quotient else "") + string.ascii_lowercase[
        remainder
    ]


def _to_roman(number: int) -> str:
    numerals = [
        _ROMAN_DIGITS[number // 10**place % 10].translate(str.maketrans("ivx", symbols))
        for place, symbols in enumerate(_ROMAN_PLACES)
    ]
    return "".join(reversed(numerals))

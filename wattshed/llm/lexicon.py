"""Match lexicon terms in text that may be obfuscated to evade filters.

Text and terms are normalised the same way for case, homoglyphs, invisible characters and
leetspeak. One Aho-Corasick automaton then finds all terms and exception phrases in a single pass.
Accents are preserved, because they distinguish words in most languages.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick

STEM_MARK = "*"

# Latin letter -> Cyrillic, Greek and other letters that resemble it in lowercase or uppercase.
# An uppercase letter is listed only if it resembles a different letter than its lowercase form.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "һнη",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "Ν",
    "o": "оοø",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "ζ",
}

# Leetspeak digits and symbols. "1" can mean "i" or "l", so it is resolved during matching.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_LEET_SYMBOLS = "".join(char for char in LEET_SUBSTITUTIONS if not char.isdigit())
_LEET_PATTERN = re.compile(
    f"[0-9{re.escape(_LEET_SYMBOLS)}][0-9{re.escape(_LEET_SYMBOLS)}]*"
)
_LEET_TO_LETTERS = str.maketrans(LEET_SUBSTITUTIONS)
_SYMBOLS_TO_SPACES = str.maketrans(dict.fromkeys(_LEET_SYMBOLS, " "))
_EXCEPTION = -1


class _CharNormalizationTable(dict):
    """A translation table that lazily computes and caches each character's normalised form."""

    def __missing__(self, code_point: int) -> str:
        nfkc_lower = unicodedata.normalize("NFKC", chr(code_point)).lower()
        if nfkc_lower != chr(code_point):
            normalized = nfkc_lower.translate(self)
        elif unicodedata.category(nfkc_lower) in ("Cf", "Me", "Mn"):
            normalized = ""
        else:
            is_word_char = (
                unicodedata.category(nfkc_lower)[0] in "LMN"
                or nfkc_lower in _LEET_SYMBOLS
            )
            normalized = nfkc_lower if is_word_char else " "
        self[code_point] = normalized
        return normalized


_NORMALIZATION_TABLE = _CharNormalizationTable(
    {ord(c): latin for latin, glyphs in HOMOGLYPHS.items() for c in glyphs}
)


def fold(text: str) -> list[str]:
    """Split ``text`` into normalised lowercase words. Standalone numbers are left unchanged."""
    normalized = unicodedata.normalize("NFC", text).translate(_NORMALIZATION_TABLE)
    return _LEET_PATTERN.sub(_decode_leet, normalized).split()


class TermMatcher:
    """Counts occurrences of ``terms``: words or phrases, matched as prefixes if they end in ``*``.

    Matches inside one of the ``exceptions``, which use the same syntax, are not counted.
    """

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str] = ()):
        entries = defaultdict(list)
        for term_id, term in [
            *enumerate(terms),
            *[(_EXCEPTION, phrase) for phrase in exceptions],
        ]:
            if words := fold(term):
                spelling = (
                    " " + " ".join(words) + ("" if term.endswith(STEM_MARK) else " ")
                )
                entries[_fold_ambiguous_chars(spelling)].append((term_id, spelling))
        self.automaton = ahocorasick.Automaton()
        for key, candidates in entries.items():
            self.automaton.add_word(key, candidates)
        self.automaton.make_automaton()

    def count(self, text: str) -> tuple[Counter[int], int]:
        """Return the match counts by term index and the total number of words in ``text``."""
        words = fold(text)
        normalized = f" {' '.join(words)} "
        matches, excluded_positions = [], set()
        for end_index, candidates in (
            self.automaton.iter(_fold_ambiguous_chars(normalized))
            if len(self.automaton)
            else ()
        ):
            for term_id, spelling in candidates:
                span = range(end_index + 1 - len(spelling), end_index + 1)
                if not _matches_spelling(normalized[span.start : span.stop], spelling):
                    continue
                if term_id == _EXCEPTION:
                    excluded_positions.update(span)
                else:
                    matches.append((term_id, span))
        return Counter(
            term_id
            for term_id, span in matches
            if not excluded_positions.issuperset(span)
        ), len(words)


def _decode_leet(run: re.Match) -> str:
    """Decode digits adjacent to a letter and symbols before one; other symbols become spaces."""
    text, matched = run.string, run[0]
    after_letter = text[run.start() - 1 : run.start()].isalpha()
    if text[run.end() : run.end() + 1].isalpha():
        leet_chars = (
            matched if after_letter else matched.lstrip("!").rjust(len(matched))
        )
    elif after_letter:
        leet_chars = matched.rstrip(_LEET_SYMBOLS).ljust(len(matched))
    else:
        return matched.translate(_SYMBOLS_TO_SPACES)
    return leet_chars.translate(_LEET_TO_LETTERS)


def _fold_ambiguous_chars(text: str) -> str:
    """Map "l" and "1" to "i" for the automaton; :func:`_matches_spelling` disambiguates matches."""
    return text.replace("l", "i").replace("1", "i")


def _matches_spelling(matched: str, spelling: str) -> bool:
    return matched == spelling or all(a in (b, "1") for a, b in zip(matched, spelling))

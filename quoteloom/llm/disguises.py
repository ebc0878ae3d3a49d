"""Deobfuscate addresses and numbers while tracking character offsets into the source text.

A transducer rewrites the matches of one pattern and records each edit. Transducers run in sequence, and a span of the
final text is mapped back to the source by traversing their edits in reverse.
"""

from __future__ import annotations

import html
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

import regex

# Maps Cyrillic and Greek letters, dashes and dots to their ASCII lookalikes.
_HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‒–−。",
    "aeopcyxijsdhlABEKMHOPCTXIJSaikvopuABEZHIKMNOPTYX----.",
)
# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine".split(),
    "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
)
_DIGITS = {
    name: str(digit) for names in _DIGIT_NAMES for digit, name in enumerate(names)
}
# Top-level domains used to recognise a domain after a bare "at", which is usually an ordinary word.
_COMMON_TLDS = "com org net edu gov info biz io co eu de fr es uk ch nl ca au ru cn jp example".split()
# Words for "@" in Spanish, French and German, and words for "." that are also common in ordinary text.
_AT_NAMES = "arroba|arobase|ät"
_EVERYDAY_DOT_NAMES = "point|punto|punkt"

_NAME = f"(?:{'|'.join(_DIGITS)})"
_ENDING = rf"(?:{'|'.join(_COMMON_TLDS)})\b"
_GAP = " {0,3}"
_OPEN = _GAP + r"[\[({<]" + _GAP
_CLOSE = _GAP + r"[\])}>]" + _GAP
_OBFUSCATED_DOT = (
    rf"(?:{_OPEN}(?:dot|{_EVERYDAY_DOT_NAMES}|\.){_CLOSE}| dot |_dot_|-dot-)"
)
_AMBIGUOUS_DOT = rf" (?:{_EVERYDAY_DOT_NAMES}|\.) "
_LABEL = r"[a-z0-9-]{1,63}+"
_DOMAIN = rf"(?:{_LABEL}(?:\.|{_OBFUSCATED_DOT})){{1,8}}{_ENDING}"
_LABEL_AND_ANY_DOT = rf"(?:{_LABEL}(?:\.|{_OBFUSCATED_DOT}|{_AMBIGUOUS_DOT}))"

# An RE2 pattern. Deobfuscation can safely be skipped for a text with no match, no digit and no @.
PREFILTER_PATTERN = (
    rf"[^\x00-\x7F\xC0-\xFF]|(?i:dot|&commat;|&period;|{_OPEN}at|[-_]at[-_]| at [a-z-]+({_OPEN}|\.)"
    rf"|\PL(?:{_AT_NAMES})\PL|{_NAME}\PL+(?:{_NAME}|oh|double|triple|{_EVERYDAY_DOT_NAMES}))"
)


class Edit(NamedTuple):
    """A mapping from a transducer's output span (`start`, `end`) to its input span (`source_start`, `source_end`)."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    pattern: regex.Pattern
    rewrite: Callable[[str], str]
    needs: str = ""

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        if self.needs not in text:
            return text, []
        edits = []

        def replace(match: regex.Match) -> str:
            output = self.rewrite(match[0])
            # Replacing one character with another shifts no offsets, so no edit is recorded.
            if output != match[0] and not len(output) == len(match[0]) == 1:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(output), *match.span()))
            return output

        return self.pattern.sub(replace, text), edits


class DeobfuscatedText:
    """The deobfuscated `text` of a source string, with an offset mapping back to the source."""

    def __init__(self, source: str):
        self.text, self._edits = source, []
        for transducer in _TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._edits.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the deobfuscated text to the corresponding source span."""
        for edits in reversed(self._edits):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at `position`."""
    if n_preceding := bisect_right(edits, position, key=attrgetter("start")):
        edit = edits[n_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _normalize_character(character: str) -> str:
    """Convert Unicode digits, full-width or styled forms and homoglyphs to ASCII, and drop zero-width characters."""
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS)
    return normalized if normalized.isascii() else character


def _strip_accents(letter: str) -> str:
    return (
        unicodedata.normalize("NFD", letter.casefold())
        .encode("ascii", "ignore")
        .decode()
        or letter
    )


def _expand_repeated_digit(spoken: str) -> str:
    return " ".join(spoken[-1] * (2 if spoken.lower().startswith("double") else 3))


def _build_transducer(
    pattern: str, rewrite: Callable[[str], str], needs: str = ""
) -> Transducer:
    return Transducer(regex.compile(pattern), rewrite, needs)


_TRANSDUCERS = (
    _build_transducer(
        r"&(?:#[0-9]{2,3}|#[xX][0-9a-fA-F]{2}|commat|period);", html.unescape, needs="&"
    ),
    _build_transducer(r"%(?:40|2[bBeE])", unquote, needs="%"),
    _build_transducer(r"[^\x00-\x7F\xC0-\xFF]", _normalize_character),
    # Collapse an email address written with a space after every character.
    _build_transducer(
        r"(?<!\S)(?:[\w.+-] ){2,64}@(?: [.-]| \w\b){4,64}",
        lambda address: address.replace(" ", ""),
        needs=" @ ",
    ),
    _build_transducer(rf", (?i:(?={_NAME}\b)(?<=\b{_NAME}, ))", lambda _: " "),
    # Non-English digit names can be ordinary words, so convert them only when adjacent to another digit name.
    _build_transducer(
        rf"(?i)\b(?:{'|'.join(_DIGIT_NAMES[0])}|{_NAME}(?:(?=[ .-]{_NAME}\b)|(?<=\b{_NAME}[ .-]{_NAME})))\b",
        lambda name: _DIGITS.get(name.lower(), name),
    ),
    _build_transducer(
        r"(?i)\boh\b(?<=(?:[0-9]|\bdouble|\btriple)(?:[ -]oh){1,16})", lambda _: "0"
    ),
    _build_transducer(r"(?i)\b(?:double|triple)[ -][0-9]\b", _expand_repeated_digit),
    _build_transducer(r"(?<=\b[0-9])[ -](?=[0-9]\b)", lambda _: ""),
    _build_transducer(r"(?i)\bplus ?(?=[0-9])", lambda _: "+"),
    # A bare "at" must be uppercase, precede an obfuscated dot, or follow a local part with a dot, underscore or digit.
    _build_transducer(
        rf"(?i) at (?={_DOMAIN})(?!(?:the|an?) )"
        rf"(?:(?<=(?-i:AT) )|(?=(?:{_LABEL}\.){{0,8}}{_LABEL}{_OBFUSCATED_DOT})"
        rf"|(?<=[a-z](?:[._0-9]|{_OBFUSCATED_DOT})[a-z0-9]{{1,63}} at ))",
        lambda _: "@",
    ),
    _build_transducer(
        rf"(?i){_OPEN}(?:at|{_AT_NAMES}|@){_CLOSE}|(?:_at_|-at-)(?={_DOMAIN})"
        rf"| (?:{_AT_NAMES}|@) (?={_LABEL_AND_ANY_DOT}{{1,8}}{_ENDING})",
        lambda _: "@",
    ),
    _build_transducer(rf"(?i){_OBFUSCATED_DOT}(?=[a-z0-9])", lambda _: "."),
    # Convert an ambiguous dot only between digits, or in an email domain that has no top-level domain yet.
    _build_transducer(
        rf"(?i){_AMBIGUOUS_DOT}(?:(?<=[0-9]{_AMBIGUOUS_DOT})(?=[0-9])"
        rf"|(?<=@{_LABEL_AND_ANY_DOT}{{1,8}})(?<!\.{_ENDING}{_AMBIGUOUS_DOT})(?={_LABEL_AND_ANY_DOT}{{0,7}}{_ENDING}))",
        lambda _: ".",
    ),
    # An accented letter would truncate the email match and leave the rest of the name unmasked.
    _build_transducer(
        r"[\xC0-ɏ](?:(?=[\w.%+-]{0,64}+@)|(?<=@[\w.-]{1,64}+))",
        _strip_accents,
        needs="@",
    ),
)

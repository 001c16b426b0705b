"""Transducers that deobfuscate text while tracking each character's source offset."""

import html
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

import regex

# Cyrillic and Greek letters, and some punctuation, mapped to their ASCII lookalikes.
_HOMOGLYPHS = {
    "АВЕІЈКМНОРЅСТХ": "ABEIJKMHOPSCTX",
    "аеіјорѕсух": "aeijopscyx",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυ": "aikvopu",
    "−·∙。": "-...",
}
# The digits from 0 to 9 in English, and in German, French and Spanish.
_ENGLISH_DIGITS = "zero one two three four five six seven eight nine".split()
_OTHER_DIGITS = (
    "null eins zwei drei vier fünf sechs sieben acht neun "
    "zéro un deux trois quatre cinq six sept huit neuf "
    "cero uno dos tres cuatro cinco seis siete ocho nueve"
).split()
_MAX_HOMOGLYPH_CODE_POINT = 0x1FFFF

_DOMAIN_LABEL_PATTERN = r"[a-z0-9-]{1,63}+"
_DOT_WORD_PATTERN = "(?:dot|punkt|punto)"
# The Spanish and French names of the at sign.
_AT_WORD_PATTERN = "(?:arroba|arobase)"


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class RewriteResult:
    """A transducer's output text and its offset-changing edits, in ascending order."""

    text: str
    edits: list[_Edit]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the input span that produced `text[start:end]`."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        edit = self.edits[bisect_right(self.edits, offset, key=attrgetter("start")) - 1]
        if offset < edit.end:
            return edit.source_start, edit.source_end
        source_offset = edit.source_end + offset - edit.end
        return source_offset, source_offset + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites matches of `pattern` and leaves the rest of the text unchanged.

    `cue` is a prefilter pattern without lookarounds that matches in every text that would change.
    """

    cue: str
    pattern: regex.Pattern
    rewrite: Callable[[regex.Match], str]

    def apply(self, text: str) -> RewriteResult:
        edits = [_Edit(0, 0, 0, 0)]

        def replace(match: regex.Match) -> str:
            replacement = self.rewrite(match)
            if not len(replacement) == len(match[0]) == 1:
                start = edits[-1].end + match.start() - edits[-1].source_end
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return RewriteResult(self.pattern.sub(replace, text), edits)


def _build_escape_transducer() -> Transducer:
    """Build a transducer that decodes HTML character references and URL-encoded @, . and +."""
    pattern = "&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus|nbsp);|%(?:40|2[BbEe])"

    def unescape(match: regex.Match) -> str:
        return (unquote if match[0].startswith("%") else html.unescape)(match[0])

    return Transducer(pattern, regex.compile(pattern), unescape)


def _to_ascii(character: str) -> str | None:
    """Map a character to ASCII by its Unicode properties: "" if invisible, None if unmappable."""
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    normalized = {"Cf": "", "Pd": "-"}.get(
        category, unicodedata.normalize("NFKC", character)
    )
    return normalized if normalized.isascii() else None


def _character_class(characters: Iterable[str]) -> str:
    indexed = enumerate(sorted(characters))
    runs = (
        list(run) for _, run in groupby(indexed, lambda item: ord(item[1]) - item[0])
    )
    return "[" + "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs) + "]"


def _build_homoglyph_transducer() -> Transducer:
    ascii_forms = {
        char: _to_ascii(char)
        for char in map(chr, range(0x80, _MAX_HOMOGLYPH_CODE_POINT + 1))
    }
    replacements = {
        char: form for char, form in ascii_forms.items() if form is not None
    }
    for homoglyphs, ascii_chars in _HOMOGLYPHS.items():
        replacements.update(zip(homoglyphs, ascii_chars, strict=True))
    pattern = _character_class(replacements)
    return Transducer(
        pattern, regex.compile(pattern), lambda match: replacements[match[0]]
    )


def _build_digit_word_transducer() -> Transducer:
    """Build a transducer that converts spelled-out digits to numerals.

    Non-English words like "un" and "dos" are common in prose, so they match only next to another
    digit word. The space or hyphen between two digit words is removed.
    """
    words = _ENGLISH_DIGITS + _OTHER_DIGITS
    digit_word, english_word = (
        f"(?:{'|'.join(choices)})" for choices in (words, _ENGLISH_DIGITS)
    )
    digit_groups = "|".join(f"({'|'.join(words[digit::10])})" for digit in range(10))
    pattern = (
        rf"(?i)\b(?:{digit_groups})\b"
        rf"(?:[ -](?={digit_word}\b)|(?<=\b{english_word})|(?<=\b{digit_word}[ -]{digit_word}))"
    )
    prefilter = rf"(?i)\b(?:{english_word}|{digit_word}[ -]{digit_word})\b"
    return Transducer(
        prefilter, regex.compile(pattern), lambda match: str(match.lastindex - 1)
    )


def _marked(word: str) -> str:
    """Return a pattern for `word` in brackets (with surrounding spaces), hyphens or underscores."""
    return rf" {{0,3}}[\[({{<] ?{word} ?[\])}}>] {{0,3}}|_{word}_|-{word}-"


def _build_symbol_transducer(symbol: str, prefilter: str, pattern: str) -> Transducer:
    return Transducer(
        f"(?i){prefilter}", regex.compile(f"(?i){pattern}"), lambda _: symbol
    )


def _build_symbol_transducers() -> list[Transducer]:
    """Build the transducers that restore obfuscated @, . and + symbols.

    A bare "at" is usually ordinary prose. It is rewritten only before a domain with an obfuscated
    dot, or between a local part containing a digit, dot or underscore and a plain domain.
    """
    at = (
        _marked(f"(?:at|@|{_AT_WORD_PATTERN})")
        + f"| {{1,3}}(?:@|{_AT_WORD_PATTERN}) {{1,3}}"
    )
    dot = (
        _marked(rf"(?:{_DOT_WORD_PATTERN}|\.)")
        + rf"| {{1,3}}(?:{_DOT_WORD_PATTERN}|\.) {{1,3}}"
    )
    before_obfuscated_domain = rf" at (?={_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN}){{0,8}}(?:{dot})[a-z])"
    after_local_part = rf" at (?<=(?:[a-z][._]?[0-9]{{1,9}}|\w[._]\w{{2,63}}) at )(?={_DOMAIN_LABEL_PATTERN}\.[a-z])"
    at_prefilter = rf"{at}|{dot}| at [a-z0-9-]+\.[a-z]"
    return [
        _build_symbol_transducer(
            "@", at_prefilter, f"{at}|{before_obfuscated_domain}|{after_local_part}"
        ),
        _build_symbol_transducer(".", dot, f"(?<=[a-z0-9])(?:{dot})(?=[a-z0-9])"),
        _build_symbol_transducer("+", r"\bplus ?[0-9]", r"\bplus ?(?=[0-9])"),
    ]


@cache
def transducers() -> tuple[Transducer, ...]:
    """Return the cascade in order: escapes, homoglyphs, digit words, then obfuscated symbols."""
    return (
        _build_escape_transducer(),
        _build_homoglyph_transducer(),
        _build_digit_word_transducer(),
        *_build_symbol_transducers(),
    )

"""Deobfuscate text with replacers that track offsets back to their input.

The steps run in order: homoglyphs, invisible characters, HTML entities, spaced-out letters, spelled-out digits, then
substitutes for "@" and ".". A span in the final text is mapped back through each step to the original text.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache
from html import unescape
from itertools import pairwise

# Cyrillic, Greek, Armenian and phonetic letters, and punctuation, mapped to the ASCII characters they resemble.
HOMOGLYPHS = {
    "авеіјкмнорстухѕԁԛԝһӏ": "abeijkmhopctyxsdqwhl",
    "АВЕІЈКМНОРСТУХЅ": "ABEIJKMHOPCTYXS",
    "αικνορτυχ": "aikvoptux",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "հոսօ": "hnuo",
    "ɑɡıȷ": "agij",
    "‐‑‒–−。｡": "-----..",
}
# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Digit names that are also common words, so they are converted only next to another number word.
AMBIGUOUS_DIGIT_NAMES = frozenset("oh null acht un neuf sept uno dos".split())
# Number of times to repeat the digit that follows each of these words.
REPEAT_COUNTS = {"double": 2, "triple": 3}
# "at" is also a common word, so without brackets it requires a domain with one of these TLDs and a second signal:
# either the domain is also obfuscated, or "AT" appears between lowercase letters.
COMMON_TLDS = """com org net edu gov mil int info biz xyz dev io ai co me eu us uk de fr es it nl ch pl pt se dk fi
    cz ru cn jp kr in au nz ca mx br""".split()

_DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_DIGIT_NAME = "|".join(_DIGITS)
_UNAMBIGUOUS_DIGIT_NAME = "|".join(
    name for name in _DIGITS if name not in AMBIGUOUS_DIGIT_NAMES
)
_LETTERS_AS_DIGITS = str.maketrans("OoIl", "0011")
_REPEAT = rf"(?:{'|'.join(REPEAT_COUNTS)})[ -]"
_SPELLED_DIGIT = rf"(?:{_REPEAT})?(?:{_DIGIT_NAME})\b"
_OPEN, _CLOSE = r" {0,3}[\[({<] ?", r" ?[\])}>] {0,3}"
_DOT = (
    rf"(?:{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE}| {{1,3}}dot {{1,3}}|_dot_|-dot-)"
)
_AT = rf"(?:{_OPEN}(?:at|arroba|@){_CLOSE}|%40)"
_DOMAIN_LABEL = r"[a-z0-9-]{1,63}+"
_TLD = rf"(?:{'|'.join(COMMON_TLDS)})\b"
# A spaced dot also ends sentences in tokenised text, so match it only between digits or before a domain's sole suffix.
_SPACED_DOT = (
    rf"(?:(?<=[0-9]) \. (?=[0-9])|(?<!\.[a-z]{{2}})(?<!\.[a-z]{{3}}) \. (?={_TLD}))"
)
_HTML_ENTITY = r"&(?:#[0-9]{2,3}|#[xX][0-9A-Fa-f]{2}|commat|period|plus);"


@dataclass
class RewriteResult:
    """Rewritten text and its edits, each stored as (output start, output end, source start, source end)."""

    text: str
    edits: list[tuple[int, int, int, int]] = field(default_factory=list)

    def _origin(self, offset: int) -> tuple[int, int]:
        """Return the source span that produced the output character at `offset`."""
        n_before = bisect_right(self.edits, offset, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[n_before - 1] if n_before else (0, 0, 0, 0)
        )
        return (
            (source_start, source_end)
            if offset < end
            else (offset - end + source_end, offset - end + source_end + 1)
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._origin(start)[0], self._origin(end - 1)[1]


@dataclass(frozen=True)
class RegexReplacer:
    """Replaces every match of `pattern`. `cue` is a fast RE2 prefilter that must match whenever `pattern` does."""

    cue: str
    pattern: str
    replace: Callable[[str], str]

    def __call__(self, text: str) -> RewriteResult:
        edits, shift = [], 0

        def replace_match(match: re.Match) -> str:
            nonlocal shift
            if (replacement := self.replace(match[0])) != match[0]:
                edits.append(
                    (
                        match.start() + shift,
                        match.start() + shift + len(replacement),
                        *match.span(),
                    )
                )
                shift += len(replacement) - len(match[0])
            return replacement

        return RewriteResult(re.sub(self.pattern, replace_match, text), edits)


@cache
def _build_homoglyph_map() -> dict[int, str]:
    """Map Unicode compatibility forms, non-ASCII digits and homoglyphs to single ASCII characters."""
    mapping = {}
    for code_point in range(0x80, 0x20000):
        normalised = str(
            unicodedata.decimal(chr(code_point), "")
        ) or unicodedata.normalize("NFKC", chr(code_point))
        if len(normalised) == 1 and normalised.isascii():
            mapping[code_point] = normalised
    return mapping | {
        ord(glyph): ascii_char
        for pair in HOMOGLYPHS.items()
        for glyph, ascii_char in zip(*pair, strict=True)
    }


def _words_to_digits(names: str) -> str:
    words = re.split(r"[ ,-]+", names.casefold())
    if (len(words) == 1 and words[0] in AMBIGUOUS_DIGIT_NAMES) or set(words).difference(
        _DIGITS, REPEAT_COUNTS
    ):
        return names
    return "".join(
        _DIGITS.get(word, "") * REPEAT_COUNTS.get(prev, 1)
        for prev, word in pairwise(["", *words])
    )


_INVISIBLE = "[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]"
REPLACERS = (
    RegexReplacer(_INVISIBLE, f"{_INVISIBLE}+", lambda _: ""),
    RegexReplacer(_HTML_ENTITY, _HTML_ENTITY, unescape),
    # Collapse a run of single characters only if it contains an @; other runs are initials or table cells.
    RegexReplacer(
        r" \S @ \S ",
        r"(?<!\S)(?:[A-Za-z0-9._+-] ){2,64}+@(?: [A-Za-z0-9.-](?![A-Za-z0-9])){3,}+",
        lambda match: match.replace(" ", ""),
    ),
    RegexReplacer(
        rf"(?i:\b(?:{_UNAMBIGUOUS_DIGIT_NAME}|(?:{_REPEAT}|(?:{_DIGIT_NAME})(?:, |[ -]))(?:{_DIGIT_NAME}))\b)",
        rf"(?i)\b{_SPELLED_DIGIT}(?:(?:, |[ -]){_SPELLED_DIGIT})*+",
        _words_to_digits,
    ),
    RegexReplacer(
        r"[0-9][OoIl]",
        r"(?<=[0-9])[OoIl]{1,3}(?![A-Za-z])",
        lambda match: match.translate(_LETTERS_AS_DIGITS),
    ),
    RegexReplacer(r"(?i:plus ?[0-9])", r"(?i)\bplus ?(?=[0-9])", lambda _: "+"),
    RegexReplacer(
        rf"(?i:{_AT}|{_DOT}| @|@ )|[ _-]AT[ _-][a-z]",
        rf"(?i){_AT}|(?: @ ?|@ )(?={_DOMAIN_LABEL}(?:\.|{_DOT}|{_SPACED_DOT}))"
        rf"|(?: {{1,3}}|[_-])at(?: {{1,3}}|[_-])(?=(?:{_DOMAIN_LABEL}\.){{0,8}}(?:{_DOMAIN_LABEL}{_DOT}){{1,8}}{_TLD})"
        rf"|(?-i:(?<=[a-z0-9])[ _-]AT[ _-](?=[a-z]))(?=(?:{_DOMAIN_LABEL}\.){{1,8}}{_TLD})",
        lambda _: "@",
    ),
    RegexReplacer(
        rf"(?i:{_DOT}| \. )",
        rf"(?i)(?:{_DOT}|{_SPACED_DOT})(?=[a-z0-9])",
        lambda _: ".",
    ),
)


@cache
def disguise_cue() -> str:
    """Return an RE2 prefilter pattern that matches somewhere in any text that `deobfuscate` would change."""
    return "|".join(
        [
            f"[{''.join(map(chr, _build_homoglyph_map()))}]",
            *(replacer.cue for replacer in REPLACERS),
        ]
    )


def deobfuscate(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Return the deobfuscated text and a function that maps its spans back to the original text."""
    # Homoglyphs are replaced one-to-one, so this step preserves offsets.
    steps = [
        RewriteResult(
            text if text.isascii() else text.translate(_build_homoglyph_map())
        )
    ]
    for replacer in REPLACERS:
        steps.append(replacer(steps[-1].text))

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        for step in reversed(steps):
            start, end = step.source_span(start, end)
        return start, end

    return steps[-1].text, to_source_span

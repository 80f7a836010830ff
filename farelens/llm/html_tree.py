"""Lenient, non-recursive HTML parser that builds elements and text runs in linear time."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element categories from the HTML standard: block-level, formatting, void and raw text.
_BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe noscript noframes noembed".split()
}
# Elements that a start tag implicitly closes when they are the innermost open block. Any block also closes a <p>.
_IMPLIED_ENDS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SCRIPT_MARK = re.compile(r"<!(?=--)|-->|</?script(?![^\s/>])", re.IGNORECASE)
_LINE_BREAK = re.compile(r"\s*+<br\b", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element. Elements are indexed in document order, so each comes after its `parent`."""

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int
    is_open: bool = True


@dataclass(slots=True)
class TextRun:
    """Decoded text inside one element. Runs with the same `line` belong to the same text block."""

    line: int
    element: int
    text: str
    in_link: bool


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and (
        attributes.endswith(('"/', "'/")) or "=" not in attributes.split()[-1]
    )


def _find_script_end(html: str, pos: int) -> int:
    """Return the offset of the script's end tag, skipping scripts nested in an HTML comment inside it."""
    in_comment = in_nested_script = False
    for token in _SCRIPT_MARK.finditer(html, pos):
        if token[0] == "<!":
            in_comment = True
        elif token[0] == "-->":
            in_comment = in_nested_script = False
        elif not token[0].startswith("</"):
            in_nested_script = in_comment
        elif in_nested_script:
            in_nested_script = False
        else:
            return token.start()
    return len(html)


class Page:
    """A parsed HTML page. Element 0 is the root. An element's `block` is itself or its nearest block-level ancestor."""

    def __init__(self, html: str):
        self.elements = [Element("html", {}, 0, 0)]
        self.runs = []
        self._open = [0]
        self._open_tags = defaultdict(list)
        self._line = 0
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if markup["end"]:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS and not _is_self_closing(markup["attributes"]):
                pos = (
                    _RAW_TEXT_ENDS[tag]
                    .search(
                        html, _find_script_end(html, pos) if tag == "script" else pos
                    )
                    .end()
                )
            else:
                self._start(tag, markup["attributes"])
                # A single <br> is whitespace; two in a row end the text block.
                self._line += tag == "br" and bool(_LINE_BREAK.match(html, pos))
        self._text(html[pos:])

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text))
        if text:
            self.runs.append(
                TextRun(self._line, self._open[-1], text, bool(self._open_tags["a"]))
            )

    def _innermost_block(self) -> int:
        return self.elements[self._open[-1]].block

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._line += 1
            tags_to_close = _IMPLIED_ENDS.get(tag, ())
            while (
                enclosing_tag := self.elements[self._innermost_block()].tag
            ) == "p" or enclosing_tag in tags_to_close:
                self._close_from(self._innermost_block())
        elif tag == "br":
            self._text(" ")
        elif tag == "a":
            self._end(tag)
        if tag in _VOID or (
            tag not in _BLOCKS and tag != "a" and _is_self_closing(attributes)
        ):
            return
        index = len(self.elements)
        parsed_attrs = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attributes)
        }
        self.elements.append(
            Element(
                tag,
                parsed_attrs,
                self._open[-1],
                index if tag in _BLOCKS else self._innermost_block(),
            )
        )
        self._open.append(index)
        self._open_tags[tag].append(index)

    def _end(self, tag: str) -> None:
        self._line += tag in _BLOCKS
        if not self._open_tags[tag]:
            return
        index = self._open_tags[tag][-1]
        if (
            tag not in _FORMATTING
            or self.elements[index].block == self._innermost_block()
        ):
            self._close_from(index)
        else:
            # Closing a formatting element from inside a nested block leaves that block open.
            self.elements[self._open_tags[tag].pop()].is_open = False

    def _close_from(self, index: int) -> None:
        while self._open[-1] >= index or not self.elements[self._open[-1]].is_open:
            if (element := self.elements[self._open.pop()]).is_open:
                self._open_tags[element.tag].pop()

"""Extract the main text of web pages by scoring the element tree.

Boilerplate identified by tag, role, class, id or label is removed first. Each remaining text block is scored by
length and comma count, and the score propagates to its ancestors with decreasing weight. Element scores are then
discounted by link density. The best container is kept, along with siblings that score comparably or continue its
content. Blocks that look like user comments are excluded from scoring.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress, groupby, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from farelens.llm.batches import map_texts
from farelens.llm.html_tree import HEADINGS, Element, Page

# Tags, ARIA roles and class or id words that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    """nav menu header footer aside form fieldset search dialog button select datalist template svg canvas object audio
    video""".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar toolbar banner contentinfo complementary form search dialog alert alertdialog".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar footer sidebar aside
    widget related recommended share sharing social cookie cookies consent gdpr notice banner popup modal newsletter
    subscribe signup login ad ads advert adverts advertisement advertising sponsor sponsored promo comment comments
    reply replies discussion disqus copyright notification paywall""".split()
)
# These also match inside a longer word, as in "sitefooter".
BOILERPLATE_STEMS = re.compile(
    """sidebar | footer | navbar | breadcrumb | cookie | advert | newsletter | comment(?!ary|at)
    | ^ads?(?=by|slot|unit|box|banner|container|wrap) | (?:(?<=top|sub)|(?<=main|side|site))(?:nav|menu)""",
    re.VERBOSE,
)
ADVERT_ATTRIBUTES = frozenset("data-ad-slot data-ad-unit data-ad-client".split())
# Affixes showing that a class or id describes a topic or state, not a role: "tag-social-media", "comments-open".
STATE_PREFIXES = frozenset("has with no tag category topic".split())
STATE_SUFFIXES = frozenset("free open closed enabled disabled allowed".split())
# A container that starts with one of these labels is boilerplate, regardless of its class or id.
BOILERPLATE_LABEL = re.compile(
    r"""(?: [0-9]+\ (?:comments?|repl(?:y|ies)|responses?) | (?:(?:reader|user)s?'?\ )?comments(?:\ ?\([0-9]+\))?
          | leave\ a\ (?:comment|reply) | advertisement | sponsored(?:\ (?:content|links))?
          | related\ (?:articles|posts|stories) | share\ this(?:\ (?:article|post|story))? ) :?""",
    re.IGNORECASE | re.VERBOSE,
)
# Some sites wrap the whole page in a form, or name the page wrapper after its layout.
WRAPPER_SIGNALS = frozenset("form sidebar".split())
CONTENT_WORDS = frozenset("article main content post entry story text body".split())

CHARS_PER_POINT = 100
# Fraction of a block's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Content containers get the bonus; article elements containing a headline are also multiplied by the factor.
CONTENT_BONUS, HEADLINED_ARTICLE_FACTOR = 25, 4
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
MAX_LINK_DENSITY, MENU_LINK_DENSITY = 0.5, 0.8
MAX_BYLINE_CHARS = 60

_PARAGRAPHS = HEADINGS | {"p", "pre", "blockquote"}
# These tags only structure text, so their scores go to the enclosing container.
_NOT_CONTAINERS = _PARAGRAPHS | frozenset(
    "ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr address hgroup header".split()
)
_ARTICLE_PARTS = frozenset("section ul ol dl figure table".split())
_REPLY_TAGS = frozenset("div li article section".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMAS = ",\N{FULLWIDTH COMMA}\N{IDEOGRAPHIC COMMA}\N{ARABIC COMMA}"


@dataclass(slots=True)
class _Block:
    element: int
    text: str
    link_chars: int

    @property
    def reads_as_prose(self) -> bool:
        is_sentence = (
            len(self.text) > MAX_BYLINE_CHARS
            or self.text[-1] in ".!?\N{IDEOGRAPHIC FULL STOP}"
        )
        return is_sentence and self.link_chars < MAX_LINK_DENSITY * len(self.text)


def _words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


@lru_cache(maxsize=256)
def _role_words(names: str) -> frozenset[str]:
    roles = (
        words
        for words in map(_words, names.split())
        if words and words[-1] not in STATE_SUFFIXES
    )
    words = frozenset(
        word
        for role in roles
        for word in takewhile(lambda word: word not in STATE_PREFIXES, role)
    )
    return words.union(*map(BOILERPLATE_STEMS.findall, words))


def _class_and_id_words(element: Element, with_id: bool = True) -> frozenset[str]:
    """Return the words in an element's classes and id that may indicate its role."""
    words = _role_words(element.attributes.get("class", ""))
    return words | _role_words(element.attributes.get("id", "")) if with_id else words


def _is_article(element: Element) -> bool:
    return "article" in (element.tag, element.attributes.get("role"))


def _is_content_container(element: Element) -> bool:
    is_main = "main" in (element.tag, element.attributes.get("role"))
    return (
        _is_article(element)
        or is_main
        or (element.tag == "div" and bool(_class_and_id_words(element) & CONTENT_WORDS))
    )


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return bool(attributes) and bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _subtree_sums(page: Page, element_values: Iterable[tuple[int, int]]) -> list[int]:
    sums = [0] * len(page.elements)
    for index, value in element_values:
        sums[index] += value
    for index in range(len(sums) - 1, 0, -1):
        sums[page.elements[index].parent] += sums[index]
    return sums


def _tag_counts(page: Page, tag: str) -> list[int]:
    return _subtree_sums(
        page,
        [
            (index, 1)
            for index, element in enumerate(page.elements)
            if element.tag == tag
        ],
    )


def _sections_with_heading_ids(page: Page) -> set[int]:
    """Return the sections whose id matches their heading, unless the heading contains only boilerplate words."""
    elements, sections = page.elements, set()
    for index, runs in groupby(page.runs, key=lambda run: elements[run.element].block):
        if (
            elements[index].tag in HEADINGS
            and (section := elements[elements[index].parent]).tag == "section"
        ):
            heading_words = _words("".join(run.text for run in runs))
            if heading_words == _words(
                section.attributes.get("id", "")
            ) and not BOILERPLATE_WORDS.issuperset(heading_words):
                sections.add(elements[index].parent)
    return sections


def _attribute_signals(attributes: dict[str, str]) -> frozenset[str]:
    roles = BOILERPLATE_ROLES.intersection(attributes.get("role", "").lower().split())
    is_labelled = (
        BOILERPLATE_LABEL.fullmatch(attributes.get("aria-label", ""))
        or attributes.keys() & ADVERT_ATTRIBUTES
    )
    return roles | {"label"} if is_labelled else roles


def _boilerplate_signals(page: Page) -> list[set[str]]:
    """Return the boilerplate signals for each element.

    Attributes inside code are ignored because classes such as "comment" are only syntax highlighting. Ids generated
    from heading text are also ignored because they do not indicate a role.
    """
    in_code = [False] * len(page.elements)
    anchor_sections = _sections_with_heading_ids(page)
    all_signals = []
    for index, element in enumerate(page.elements):
        is_inline = element.block != index
        in_code[index] = element.tag in ("pre", "code") or (
            in_code[element.parent] and is_inline
        )
        signals = {element.tag} & BOILERPLATE_TAGS
        if element.attributes and not in_code[index]:
            is_anchor = (
                index in anchor_sections or page.elements[element.block].tag in HEADINGS
            )
            signals |= _class_and_id_words(
                element, with_id=not is_anchor
            ) & BOILERPLATE_WORDS | _attribute_signals(element.attributes)
        all_signals.append(signals)
    return all_signals


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag each element that is boilerplate or has a boilerplate ancestor.

    A wrapper with a misleading name is kept if it contains the main element, a headline and most of the text, or
    all of the text plus other boilerplate. The headline in an article's own header is also kept.
    """
    elements = page.elements
    all_signals = _boilerplate_signals(page)
    candidates = (
        index
        for index, signals in enumerate(all_signals)
        if signals and elements[index].block == index
    )
    n_candidates = _subtree_sums(page, [(index, 1) for index in candidates])
    n_chars = _subtree_sums(
        page,
        [(run.element, len(run.text.strip())) for run in page.runs if not run.in_link],
    )
    n_main_tags = _tag_counts(page, "main")
    n_headlines = _tag_counts(page, "h1")
    is_boilerplate, in_article, in_article_header = (
        [False] * len(elements) for _ in range(3)
    )
    for index, (element, signals) in enumerate(zip(elements, all_signals)):
        parent = element.parent
        is_page_wrapper = (
            n_main_tags[index]
            or (
                n_headlines[index]
                and 2 * n_chars[index] > n_chars[0]
                and "header" not in signals
            )
            or (
                n_chars[index] == n_chars[0]
                and n_candidates[index] > 1
                and signals <= WRAPPER_SIGNALS
            )
        )
        is_article_header = in_article[parent] and signals == {"header"}
        is_boilerplate[index] = (
            is_boilerplate[parent]
            or _is_hidden(element)
            or bool(signals and not is_page_wrapper and not is_article_header)
        )
        in_article[index] = in_article[parent] or _is_content_container(element)
        in_article_header[index] = (
            in_article_header[parent] or is_article_header
        ) and element.tag not in HEADINGS
    return [
        flagged or in_header
        for flagged, in_header in zip(is_boilerplate, in_article_header)
    ]


def _headline_counts(page: Page, blocks: list[_Block]) -> list[int]:
    return _subtree_sums(
        page,
        [
            (block.element, 1)
            for block in blocks
            if page.elements[block.element].tag == "h1"
        ],
    )


def _containers_by_first_block(page: Page, blocks: list[_Block]) -> Iterator[list[int]]:
    """For each block, yield the elements that start with it and contain multiple but not all blocks, innermost first."""
    n_blocks = _subtree_sums(page, [(block.element, 1) for block in blocks])
    visited = [True] + [False] * (len(page.elements) - 1)
    for block in blocks:
        containers, index = [], block.element
        while not visited[index]:
            containers.append(index)
            visited[index] = True
            index = page.elements[index].parent
        yield [index for index in containers if 1 < n_blocks[index] < len(blocks)]


def _outside(
    page: Page, blocks: list[_Block], containers: Iterable[int]
) -> list[_Block]:
    if not (excluded := set(containers)):
        return blocks
    for index, element in enumerate(page.elements):
        if element.parent in excluded:
            excluded.add(index)
    return [block for block in blocks if block.element not in excluded]


def _find_labelled_boilerplate(page: Page, blocks: list[_Block]) -> list[int]:
    """Return the innermost containers that start with a BOILERPLATE_LABEL, except those containing the article."""
    if not any(
        is_label := [BOILERPLATE_LABEL.fullmatch(block.text) for block in blocks]
    ):
        return []
    n_headlines = _headline_counts(page, blocks)
    labelled = (
        containers[0]
        for containers in compress(_containers_by_first_block(page, blocks), is_label)
        if containers
    )
    return [
        index
        for index in labelled
        if not n_headlines[index] and not _is_content_container(page.elements[index])
    ]


def _find_reply_containers(page: Page, blocks: list[_Block]) -> list[int]:
    """Find likely user comments: similar sibling containers after the body text, with a byline, prose and no heading."""
    elements = page.elements
    is_heading = [elements[block.element].tag in HEADINGS for block in blocks]
    is_prose = [
        block.reads_as_prose and not heading
        for block, heading in zip(blocks, is_heading)
    ]
    if sum(is_heading) + sum(is_prose) == len(blocks):
        return []
    element_indices = [block.element for block in blocks]
    n_headings, n_prose = (
        _subtree_sums(page, zip(element_indices, flags))
        for flags in (is_heading, is_prose)
    )
    threads = defaultdict(list)
    after_heading = False
    after_text = False
    for heading, prose, containers in zip(
        is_heading, is_prose, _containers_by_first_block(page, blocks)
    ):
        for index in containers if after_text and not prose else ():
            if (
                (element := elements[index]).tag in _REPLY_TAGS
                and n_prose[index]
                and not n_headings[index]
            ):
                threads[
                    element.parent, element.tag, element.attributes.get("class")
                ].append(index)
        after_heading |= heading
        after_text |= after_heading and prose
    return [index for thread in threads.values() if len(thread) > 1 for index in thread]


def _extract_blocks(page: Page) -> list[_Block]:
    is_boilerplate = _flag_boilerplate(page)
    blocks = []
    for _, line in groupby(
        (run for run in page.runs if not is_boilerplate[run.element]),
        key=lambda run: run.line,
    ):
        runs = list(line)
        if text := " ".join("".join(run.text for run in runs).split()):
            link_chars = sum(
                len(" ".join(run.text.split())) for run in runs if run.in_link
            )
            blocks.append(
                _Block(page.elements[runs[0].element].block, text, link_chars)
            )
    return _outside(page, blocks, _find_labelled_boilerplate(page, blocks))


def _score_containers(page: Page, blocks: list[_Block]) -> dict[int, float]:
    """Sum weighted block scores per container. A div with no nested blocks is treated as a paragraph."""
    elements = page.elements
    containers = [0] * len(page.elements)
    block_parents = {
        elements[element.parent].block
        for index, element in enumerate(elements)
        if element.block == index
    }
    for index, element in enumerate(elements):
        is_text_markup = element.tag in _NOT_CONTAINERS or (
            element.tag == "div" and index not in block_parents
        )
        is_container = element.block == index and (
            not is_text_markup or _is_content_container(element)
        )
        containers[index] = index if is_container else containers[element.parent]
    scores: dict[int, float] = {}
    for block in blocks:
        block_score = (
            1 + sum(map(block.text.count, _COMMAS)) + len(block.text) / CHARS_PER_POINT
        )
        index = containers[block.element]
        for weight in ANCESTOR_WEIGHTS:
            scores[index] = scores.get(index, 0) + weight * block_score
            if index == 0:
                break
            index = containers[elements[index].parent]
    return scores


def _select_content_elements(
    page: Page, blocks: list[_Block], n_chars: list[int], link_density: list[float]
) -> list[int]:
    """Return the best container and the siblings that are part of the same content."""
    elements = page.elements
    n_headlines = _headline_counts(page, blocks)
    non_reply_blocks = _outside(page, blocks, _find_reply_containers(page, blocks))
    scores = {
        index: score * (1 - link_density[index])
        for index, score in _score_containers(page, non_reply_blocks).items()
    }
    n_non_reply_chars = _subtree_sums(
        page, [(block.element, len(block.text)) for block in non_reply_blocks]
    )

    def compute_final_score(index: int) -> float:
        bonus = (
            CONTENT_BONUS
            * (1 - link_density[index])
            * _is_content_container(elements[index])
        )
        is_headlined = _is_article(elements[index]) and n_headlines[index]
        return (scores[index] + bonus) * (
            HEADLINED_ARTICLE_FACTOR if is_headlined else 1
        )

    best = ancestor = max(scores, key=compute_final_score)
    # If the best container is inside an article, select the whole article.
    while ancestor := elements[ancestor].parent:
        if _is_article(elements[ancestor]):
            best = ancestor
    if best == 0:
        return [best]
    # Wrappers that add no text can separate a container from its headline and the rest of the article.
    wrapper = best
    while (ancestor := elements[wrapper].parent) and n_chars[ancestor] == n_chars[best]:
        wrapper = ancestor
    is_under_headline = bool(
        ancestor and n_headlines[ancestor] and not n_headlines[best]
    )
    if is_under_headline and not _is_article(elements[best]):
        best = wrapper

    def should_include_sibling(index: int) -> bool:
        sibling = elements[index]
        best_element = elements[best]
        is_thread = 2 * n_non_reply_chars[index] < n_chars[index]
        if (
            is_thread
            or link_density[index] >= MAX_LINK_DENSITY
            or (_is_article(best_element) and not _is_article(sibling))
        ):
            return False
        if scores.get(index, 0) >= max(
            SIBLING_POINTS, SIBLING_SHARE * scores.get(best, 0)
        ):
            return True
        is_similar = sibling.tag == best_element.tag and sibling.attributes.get(
            "class"
        ) == best_element.attributes.get("class")
        is_continuation = is_similar and (
            sibling.tag == "section" or "class" in sibling.attributes
        )
        is_continuation |= is_under_headline and sibling.tag in _ARTICLE_PARTS
        return not _is_article(best_element) and (
            is_continuation or sibling.tag in _PARAGRAPHS
        )

    parent = elements[best].parent
    siblings = (
        index
        for index in range(parent + 1, len(elements))
        if elements[index].parent == parent
    )
    return [
        index for index in siblings if index == best or should_include_sibling(index)
    ]


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line with whitespace collapsed, or "" if none."""
    page = Page(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    if not (blocks := _extract_blocks(page)):
        return ""
    n_chars = _subtree_sums(
        page, [(block.element, len(block.text)) for block in blocks]
    )
    n_link_chars = _subtree_sums(
        page, [(block.element, block.link_chars) for block in blocks]
    )
    link_density = [
        in_links / max(total, 1) for in_links, total in zip(n_link_chars, n_chars)
    ]

    is_content = [False] * len(page.elements)
    for index in _select_content_elements(page, blocks, n_chars, link_density):
        is_content[index] = link_density[index] < 1 or _is_article(page.elements[index])
    for index, element in enumerate(page.elements):
        is_menu = (
            element.tag in ("ul", "ol", "div", "table")
            and link_density[index] > MENU_LINK_DENSITY
        )
        is_content[index] |= is_content[element.parent] and not is_menu
    return "\n".join(block.text for block in blocks if is_content[block.element])


def _main_texts(pages: pa.Array) -> list[list]:
    texts = [main_text(html) for html in pages.to_pylist()]
    return [texts, [len(text) for text in texts]]


def extract_main_text(
    pages: DataFrame,
    passthrough_cols: Sequence[str | Column] = ("page_id", "url"),
    html: str = "html",
) -> DataFrame:
    """Return `passthrough_cols`, the page's main `text` and its `n_chars` for each input row, including duplicates.

    Null, empty and boilerplate-only pages produce empty text. Malformed HTML is parsed roughly as a browser would
    parse it, with no length or depth limit. Score ties go to the first container. Empty input returns no rows, and
    other columns are ignored. No shuffle is required.
    """
    return map_texts(
        pages, passthrough_cols, html, "text string, n_chars bigint", _main_texts
    )

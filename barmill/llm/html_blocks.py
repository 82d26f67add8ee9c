"""Parse a page's HTML tokens into text blocks and select the blocks that form its main text."""

import html
import math
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from typing import NamedTuple

# Matches a comment, an element without readable content, or a tag, each with its leading
# whitespace, or else a run of text. Uses Java regex syntax.
TOKEN_PATTERN = (
    r"(?is)\s*+(?:<!--.*?(?:-->|\z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*+>|\z)"
    r"""|<[a-z/!?](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?)"""
    r"|(?:[^<]++|<(?![a-z/!?]))++"
)
TAG_START_PATTERN = r"^(\s*)<(/?[A-Za-z][^\s/>]*|[/!?])"

# A token's repetition is the number of the host's pages that share its shingle, or SITEWIDE if
# nearly all of them do.
UNIQUE, SITEWIDE = 1, 2**31 - 1
_NOT_SITEWIDE = SITEWIDE - 1

# A candidate is too short to be the article if another has over this many times as much text.
_MINOR_PART = 5

_ARTICLE, _MAIN, _HEADLINE, _FURNITURE, _LINK, _CODE, _HIDDEN = (
    1 << bit for bit in range(7)
)
_TAG_ZONES = {
    **dict.fromkeys(
        ["nav", "menu", "header", "footer", "aside", "form", "dialog"], _FURNITURE
    ),
    **dict.fromkeys(
        ["button", "select", "svg", "template", "object", "video", "audio"], _HIDDEN
    ),
    **{"article": _ARTICLE, "main": _MAIN, "h1": _HEADLINE, "a": _LINK},
    **dict.fromkeys(["pre", "code"], _CODE),
}
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr q rt ruby s samp script select small span strike strong style sub sup svg time tt u var "
    "wbr".split()
)
_SELF_CONTAINED_TAGS = frozenset(
    "area base br col embed hr iframe img input link meta noscript script source style textarea "
    "title track wbr".split()
)
_CONTAINER_TAGS = frozenset(["body", "main", "article", "section", "div"])
_IMPLICITLY_CLOSED_TAGS = frozenset(["li", "dt", "dd", "td", "th", "tr"])
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe".split()
)
_TAG_RE = re.compile(TAG_START_PATTERN, re.ASCII)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
)
_HIDDEN_ELEMENT_RE = re.compile(
    r"""display:\s*none|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden[\s=/>]"""
)
_ATTRIBUTE_WORD_RE = re.compile(r"(?:has|with|no|tag|category)[-_][\w-]+|[a-z0-9]+")


@dataclass(eq=False)
class _Container:
    """An element that groups blocks, with the positions of its opening and closing tokens."""

    name: str
    tag: str
    parent: "_Container | None"
    start: int
    end: float = math.inf

    def holds(self, position: int) -> bool:
        return self.start < position <= self.end


class _Element(NamedTuple):
    name: str
    zones: int
    block: str
    container: _Container


class _Block(NamedTuple):
    text: str
    zones: int
    repetition: int
    is_links: bool
    container: _Container
    place: int


def extract_main_text(tokens: Sequence[str], repetition: Sequence[int]) -> str:
    """Return the article text, one block per line, given each token's repetition across the host.

    Candidate blocks are selected by markup, then those repeated across the host are dropped. Inside
    an ``article`` element only site-wide blocks are dropped, since articles quote and copy each
    other. If every block is repeated, the least repeated ones are kept.
    """
    blocks = list(_parse_blocks(tokens, repetition))
    content = [block for block in blocks if not block.zones & _FURNITURE]
    article_blocks = [block for block in content or blocks if block.zones & _ARTICLE]
    if article_blocks and _is_article(article_blocks, content):
        max_repetition = max(
            _NOT_SITEWIDE, min(block.repetition for block in article_blocks)
        )
        selected = [
            block for block in article_blocks if block.repetition <= max_repetition
        ]
    else:
        candidates = [block for block in content if block.zones & _MAIN] or content
        prose = {block for block in candidates if not block.is_links}
        max_repetition = _estimate_article_repetition(prose)
        runs = groupby(
            blocks, lambda block: block in prose and block.repetition <= max_repetition
        )
        selected = _select_article_blocks(
            [list(run) for is_unique, run in runs if is_unique], prose
        )
    return "\n".join(block.text for block in selected)


def _size(blocks: Collection[_Block], max_repetition: int = UNIQUE) -> int:
    return sum(
        len(block.text) for block in blocks if block.repetition <= max_repetition
    )


def _is_article(candidates: list[_Block], content: list[_Block]) -> bool:
    """Return whether the candidate blocks form the page's main article.

    They must contain the headline, a significant share of the page's unique text, or far more
    non-site-wide text than the page has unique text.
    """
    return (
        any(block.zones & _HEADLINE for block in candidates)
        or _MINOR_PART * _size(candidates) >= _size(content)
        or _size(candidates, _NOT_SITEWIDE) > _MINOR_PART * _size(content)
    )


def _estimate_article_repetition(prose: Collection[_Block]) -> int:
    """Estimate how many pages contain the article, so reprints are not mistaken for boilerplate.

    Uses the repetition of the least repeated body text, falling back to that of the headline if
    the text is only a short line such as a date.
    """
    body = [block for block in prose if not block.zones & _HEADLINE]
    body_pages = min((block.repetition for block in body), default=SITEWIDE)
    headline_pages = min(
        (block.repetition for block in prose if block.zones & _HEADLINE),
        default=body_pages,
    )
    is_reprint = headline_pages < SITEWIDE and _size(
        body, headline_pages
    ) > _MINOR_PART * _size(body, body_pages)
    return headline_pages if is_reprint or body_pages == SITEWIDE else body_pages


def _select_article_blocks(
    runs: list[list[_Block]], prose: Collection[_Block]
) -> Iterator[_Block]:
    """Yield the blocks in ``runs`` that belong to the article.

    These are headlines and blocks under ``main``, in the article's element, or in containers with
    the same opening tag as the body's. The article's element encloses the headline and the first
    sizeable run from there on. Teasers and reader comments are also unique, but templates put them
    in separate containers.
    """
    if not runs:
        return
    sizes = [
        sum(len(block.text) for block in run if not block.zones & _HEADLINE)
        for run in runs
    ]
    headline_indices = (
        i for i, run in enumerate(runs) if any(block.zones & _HEADLINE for block in run)
    )
    start = next(headline_indices, 0)
    max_size = max(sizes[start:], default=0)
    body = next(
        runs[i] for i in range(start, len(runs)) if _MINOR_PART * sizes[i] >= max_size
    )
    first_block = next(
        (block for block in runs[start] if block.zones & _HEADLINE), body[0]
    )
    element = body[-1].container
    while not element.holds(first_block.place):
        element = element.parent
    end = _find_article_end(element, set(chain.from_iterable(runs)), prose)
    # A section is part of a larger element, so its whole parent belongs to the article.
    while element.name == "section":
        element, end = element.parent, element.parent.end
    body_tags = {block.container.tag for block in body}
    for block in chain.from_iterable(runs):
        is_inside = element.start < block.place <= end
        if (
            block.zones & (_HEADLINE | _MAIN)
            or is_inside
            or block.container.tag in body_tags
        ):
            yield block


def _find_article_end(
    element: _Container, unique_blocks: set[_Block], prose: Collection[_Block]
) -> float:
    """Return the article's end position, extended through siblings up to the first boilerplate."""
    end = element.end
    for block in sorted(prose, key=lambda block: block.place):
        if block.place > end:
            if block not in unique_blocks or not element.parent.holds(block.place):
                break
            end = block.place
    return end


def _parse_blocks(tokens: Sequence[str], repetition: Sequence[int]) -> Iterator[_Block]:
    stack = [_Element("", 0, "", _Container("", "", None, -1))]
    open_counts = Counter()
    runs: list[tuple[str, int, int]] = []

    def close_element(name: str, position: int) -> None:
        target_count = open_counts[name] - 1
        while open_counts[name] > target_count >= 0:
            closed = stack.pop()
            open_counts[closed.name] -= 1
            if closed.name in _CONTAINER_TAGS:
                closed.container.end = position

    for position, (token, token_repetition) in enumerate(zip(tokens, repetition)):
        tag_match = _TAG_RE.match(token)
        zones = stack[-1].zones
        if (
            text := tag_match[1] if tag_match else _unescape_html(token)
        ) and not zones & _HIDDEN:
            runs.append((text, zones, token_repetition))
        if not tag_match or not (name := tag_match[2].lower().strip("/!?")):
            continue
        is_block = name not in _INLINE_TAGS and not zones & _HIDDEN
        if is_block and runs:
            yield from _merge_text_runs(runs, stack[-1].container, position)
            runs = []
        if tag_match[2][0] == "/":
            close_element(name, position)
        elif name not in _SELF_CONTAINED_TAGS and not token.endswith(
            ("'/>", '"/>', " />", f"{name}/>")
        ):
            parent_block = stack[-1].block
            is_sibling = parent_block == name and name in _IMPLICITLY_CLOSED_TAGS
            if is_block and (parent_block == "p" or is_sibling):
                close_element(parent_block, position)
            zones = _get_zone_flags(name, token, stack[-1].zones)
            container = stack[-1].container
            if name in _CONTAINER_TAGS:
                container = _Container(name, token.strip(), container, position)
            stack.append(
                _Element(name, zones, name if is_block else parent_block, container)
            )
            open_counts[name] += 1
    yield from _merge_text_runs(runs, stack[-1].container, len(tokens))


def _unescape_html(text: str) -> str:
    """Decode character references, replacing numeric ones too long to parse with U+FFFD."""
    return (
        html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))
        if "&" in text
        else text
    )


def _get_zone_flags(name: str, tag: str, parent_zones: int) -> int:
    if name == "main":
        return parent_zones & ~_FURNITURE | _MAIN
    if name in ("html", "body") or parent_zones & _CODE:
        return parent_zones
    if _HIDDEN_ELEMENT_RE.search(tag):
        return parent_zones | _HIDDEN
    attribute_text = " ".join(_NAME_ATTRIBUTE_RE.findall(tag.lower()))
    keywords = _BOILERPLATE_KEYWORDS.intersection(
        _ATTRIBUTE_WORD_RE.findall(attribute_text)
    )
    if (
        parent_zones & _ARTICLE
        and keywords <= {"header"}
        and (keywords or name == "header")
    ):
        return parent_zones
    if keywords:
        parent_zones |= _HIDDEN if name in _INLINE_TAGS else _FURNITURE
    return parent_zones | _TAG_ZONES.get(name, 0)


def _merge_text_runs(
    runs: list[tuple[str, int, int]], container: _Container, position: int
) -> Iterator[_Block]:
    if visible_runs := [run for run in runs if not run[0].isspace()]:
        text = " ".join("".join(run[0] for run in runs).split())
        link_chars = sum(
            len(part.strip()) for part, zones, _ in visible_runs if zones & _LINK
        )
        zones = visible_runs[0][1]
        repetition = min(run[2] for run in visible_runs)
        is_link_dense = 3 * link_chars > 2 * len(text) and not zones & _HEADLINE
        yield _Block(text, zones, repetition, is_link_dense, container, position)

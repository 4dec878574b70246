"""Extract the main text of web pages using line-block text density.

Markup is stripped so that each text block becomes a line, and the containers between two blocks
become empty lines. Text lengths are summed over a sliding window of lines. The main content is any
run of nonzero sums that reaches a density threshold. Menus and scattered labels stay below the
threshold because link text does not count towards the length.

Prose in a footer or an ad is as dense as article text, so elements that the markup identifies as
boilerplate are stripped too. A content container (``<article>`` or ``<main>``) restricts the result
to its own text, unless it is only a teaser next to a dense region elsewhere. If no dense region
remains, a form or layout element around the headline is treated as the page wrapper.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shelflake.llm.words import make_text_udf

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?=\s*(?:$|=|[\w-]+=))|aria-hidden=["']?true|display:\s*none""",
    re.IGNORECASE,
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:\A|[\s"'])/\Z""")

# Keywords in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)
    (?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|notice
      |alert|dialog|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|reply
      |sidebar|complementary|widget|nav|navbar|navigation|menu|breadcrumbs?|pagination|footer
      |contentinfo|copyright|masthead)(?![a-z])""",
    re.VERBOSE,
)
# Boilerplate keywords that can also describe a whole page layout, as in "content-sidebar-wrap".
_LAYOUT_LABELS = frozenset(["sidebar", "widget"])
_HEADER_LABEL_PATTERN = re.compile(r"(?<![\w-])(?:site.|page.|top.)?header(?![\w-])")

# HTML tags grouped by their role in the page layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset figure footer form header html main "
    "menu nav section table".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre summary td "
    "th tr ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th".split())


@dataclass(frozen=True)
class TextDensityConfig:
    """Text density thresholds for main content extraction.

    A window of ``window`` lines is dense at ``surge`` characters, however high the page's peak is.
    If no window reaches that, the peak is used as the threshold so short articles are still found.
    A content container excludes the dense regions around it only if it holds at least ``share`` of
    the combined text.
    """

    window: int = 3
    surge: int = 80
    share: float = 0.25


class Line(NamedTuple):
    """A text block, its length excluding links, and its content container's priority and id."""

    text: str
    length: int
    standing: int
    declaration: object | None = None


class _Role(IntEnum):
    """Content or boilerplate classification. Higher values override lower ones in descendants."""

    CONTENT = 0
    FURNITURE_OR_WRAPPER = 1
    FURNITURE = 2


class _Element(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    name: str
    depth: int = 0
    standing: int = 0
    is_link: bool = False
    role: _Role = _Role.CONTENT
    declaration: object | None = None


_CONTENT_TAG_PRIORITY = {"main": 1, "article": 2}
_EMPTY_LINE = Line("", 0, 0)


def extract_main_text(
    pages: DataFrame, rule: TextDensityConfig = TextDensityConfig()
) -> DataFrame:
    """Add a ``text`` column with the main content blocks of ``html``, separated by blank lines.

    Character references are decoded and whitespace is collapsed. Pages are parsed in full, in
    linear time and without a shuffle; malformed markup is parsed on a best-effort basis. A null or
    empty page, or one without main content, yields an empty string. Rows are processed
    independently, so duplicates and null ids need no special handling. Empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html or "", rule) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", make_text_udf(extract_batch, "string")("html"))


def extract_page_text(html: str, rule: TextDensityConfig = TextDensityConfig()) -> str:
    """Extract the main text of a single page."""
    text = _extract_dense_text(strip_markup(html), rule)
    if len(text) >= rule.surge:
        return text
    fallback_text = _extract_dense_text(strip_markup(html, unwrap=True), rule)
    return fallback_text if len(fallback_text) >= rule.surge else text


def _extract_dense_text(lines: list[Line], rule: TextDensityConfig) -> str:
    priority, containers = _find_article_containers(lines, rule)
    lines = [line if line.standing >= priority else _EMPTY_LINE for line in lines]
    # Link text counts as content inside the selected containers.
    lengths = [
        len(line.text) if line.declaration in containers else line.length
        for line in lines
    ]
    dense_ranges = find_dense_ranges(lengths, rule)
    return "\n\n".join(
        line.text
        for start, end in dense_ranges
        for line in lines[start:end]
        if line.text
    )


def _find_article_containers(
    lines: list[Line], rule: TextDensityConfig
) -> tuple[int, set[object]]:
    """Return the highest priority that has non-link text, and its qualifying containers.

    If there is a dense region outside them, the containers must also reach the density threshold
    and the minimum share of the text.
    """
    for priority in sorted(_CONTENT_TAG_PRIORITY.values(), reverse=True):
        lengths_by_container = defaultdict(list)
        for line in lines:
            if line.standing == priority:
                lengths_by_container[line.declaration].append(line.length)
        peaks = {
            container: max(_window_sums(lengths, rule))
            for container, lengths in lengths_by_container.items()
        }
        if not (peak := max(peaks.values(), default=0)):
            continue
        outside_lengths = [
            line.length if line.standing < priority else 0 for line in lines
        ]
        if max(_window_sums(outside_lengths, rule)) >= rule.surge:
            inside_size = max(map(sum, lengths_by_container.values()))
            outside_size = sum(
                sum(outside_lengths[start:end])
                for start, end in find_dense_ranges(outside_lengths, rule)
            )
            if peak < rule.surge or inside_size < rule.share * (
                inside_size + outside_size
            ):
                continue
        return priority, {
            container
            for container in peaks
            if peaks[container] >= min(peak, rule.surge)
        }
    return 0, set()


def _window_sums(lengths: list[int], rule: TextDensityConfig) -> list[int]:
    prefix_sums = [
        0,
        *accumulate([0] * (rule.window - 1) + lengths + [0] * (rule.window - 1)),
    ]
    return [
        right - left for left, right in zip(prefix_sums, prefix_sums[rule.window :])
    ]


def find_dense_ranges(
    lengths: list[int], rule: TextDensityConfig
) -> list[tuple[int, int]]:
    """Return the line range of each run of nonzero window sums that reaches the threshold."""
    sums = _window_sums(lengths, rule)
    threshold = min(max(sums, default=0), rule.surge)
    dense_ranges, start = [], 0
    for has_text, run in groupby(sums, bool):
        run = list(run)
        if has_text and max(run) >= threshold:
            dense_ranges.append((start, start + len(run) - rule.window + 1))
        start += len(run)
    return dense_ranges


def strip_markup(html: str, unwrap: bool = False) -> list[Line]:
    """Parse a page into one line per text block, dropping markup and boilerplate.

    Each container opened or closed between two blocks adds an empty line, except within a single
    ``<article>`` or ``<main>``, whose boundary adds one more. With ``unwrap``, a possible wrapper
    is treated as content from its headline onward, and counts as such a boundary too.
    """
    lines, stack, open_tag_counts = [], [_Element("")], {}
    parts, link_length, min_depth = [], 0, 0
    current = previous = stack[0]

    def flush_line() -> None:
        nonlocal link_length, min_depth, previous
        if text := " ".join(unescape("".join(parts)).split()):
            crosses_boundary = current.declaration is not previous.declaration
            if crosses_boundary or not current.declaration:
                tree_distance = (
                    previous.depth + current.depth - 2 * min(min_depth, current.depth)
                )
                lines.extend([_EMPTY_LINE] * (tree_distance + crosses_boundary))
            length = max(
                len(text) - (link_length if current.standing else 2 * link_length), 0
            )
            lines.append(Line(text, length, current.standing, current.declaration))
            previous, min_depth = current, current.depth
        parts.clear()
        link_length = 0

    tokens = iter([*_MARKUP_PATTERN.split(html), None, None, None, None])
    for text, _, closing, tag, attributes in zip(*[tokens] * 5):
        if text and stack[-1].role is _Role.CONTENT:
            current = stack[-1]
            parts.append(text)
            link_length += len(text.strip()) if current.is_link else 0
        if not tag:
            continue
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS
        if is_block and parts:
            flush_line()

        top_tag = stack[-1].name
        is_implicit_close = is_block and (
            top_tag == "p" or top_tag == tag and tag in _SIBLING_CLOSED_TAGS
        )
        tag_to_close = tag if closing else top_tag if is_implicit_close else None
        while open_tag_counts.get(tag_to_close):
            popped_tag = stack.pop().name
            open_tag_counts[popped_tag] -= 1
            min_depth = min(min_depth, stack[-1].depth)
            if popped_tag == tag_to_close:
                break
        if tag == "br" and parts:
            parts.append(" ")
        elif not (
            closing
            or tag in _VOID_TAGS
            or attributes
            and _SELF_CLOSING_PATTERN.search(attributes)
        ):
            stack.append(_create_element(stack[-1], tag, attributes))
            open_tag_counts[tag] = open_tag_counts.get(tag, 0) + 1
            if unwrap and tag == "h1":
                lines.extend([_EMPTY_LINE] * _mark_wrappers_as_content(stack))
    if parts:
        flush_line()
    return lines


def _create_element(parent: _Element, tag: str, attributes: str) -> _Element:
    if tag == "main" or tag == "article" and parent.name == "form":
        role = _Role.CONTENT
    elif parent.role is _Role.FURNITURE or tag in ("html", "body"):
        role = parent.role
    else:
        role = max(
            parent.role,
            _classify_element(tag, attributes, in_article=parent.standing > 0),
        )
    return _Element(
        tag,
        parent.depth + (tag in _CONTAINER_TAGS),
        max(parent.standing, _CONTENT_TAG_PRIORITY.get(tag, 0)),
        parent.is_link or tag == "a",
        role,
        object() if tag in _CONTENT_TAG_PRIORITY else parent.declaration,
    )


def _classify_element(tag: str, attributes: str, in_article: bool) -> _Role:
    """Classify an element as content, boilerplate or a possible wrapper.

    A header is boilerplate only outside an article; inside, it holds the headline.
    """
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
        return _Role.FURNITURE
    keywords = []
    if attributes:
        labels = " ".join(_LABEL_ATTRIBUTE_PATTERN.findall(attributes)).lower()
        keywords = _BOILERPLATE_LABEL_PATTERN.findall(labels)
        is_header = not in_article and _HEADER_LABEL_PATTERN.search(labels)
        is_possible_wrapper = tag == "article" or _LAYOUT_LABELS.issuperset(keywords)
        if is_header or not is_possible_wrapper or _HIDDEN_PATTERN.search(attributes):
            return _Role.FURNITURE
    return _Role.FURNITURE_OR_WRAPPER if keywords or tag == "form" else _Role.CONTENT


def _mark_wrappers_as_content(stack: list[_Element]) -> int:
    """Reclassify possible wrappers at the top of the stack as content and return their count."""
    index = len(stack) - 1
    while stack[index].role is _Role.FURNITURE_OR_WRAPPER:
        stack[index] = stack[index]._replace(role=_Role.CONTENT)
        index -= 1
    return len(stack) - 1 - index

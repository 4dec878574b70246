"""Record extraction from possibly malformed HTML, for which Spark has no built-in function.

Each page is tokenized with a single regular expression and scanned in one pass, without building a
DOM tree. An end tag closes the nearest open element with that name and all its open descendants.
Unmatched end tags are ignored, as is the content of comments, scripts and styles.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML's void elements, which never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_REGEX_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE
# Matches the text after the tag name. A ">" inside a quoted value does not end the tag.
_TAG_BODY_PATTERN = (
    r"""(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+"""
)
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]){_TAG_BODY_PATTERN}>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)
      | (/?[a-z][^\s/>]*+{_TAG_BODY_PATTERN}/?>)    # a tag
      | /?[a-z].*                       # a tag that the end of the page cut off
      | !--(?:-?>|.*?(?:--!?>|\Z))      # a comment
      | [!?/][^>]*+>?                   # a declaration
    )""",
    _REGEX_FLAGS,
)
_TAG_PATTERN = re.compile(rf"(/?)([^\s/>]++)({_TAG_BODY_PATTERN})(/?)>", _REGEX_FLAGS)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _REGEX_FLAGS
)
_SELECTOR_STEP_PATTERN = re.compile(r"([a-z][\w-]*)((?:\.[\w-]+)*)", re.IGNORECASE)


class Field(NamedTuple):
    """A field read from the first match of ``selector``: ``attribute`` if set, else its text."""

    name: str
    selector: str
    attribute: str | None = None


class _SelectorStep(NamedTuple):
    """A single ``tag.class`` component of a selector."""

    name: str
    classes: frozenset[str]


class _Tag(NamedTuple):
    """A parsed tag with its matching selector ``steps`` and candidate selectors (``could_match``)."""

    name: str = ""
    opens: bool = False
    closes: bool = False
    attributes: dict[str, str] | None = None
    steps: Sequence[_SelectorStep] = ()
    could_match: Sequence[str | None] = ()


class RecordScanner:
    """Extracts fields from every element that matches ``record_selector``.

    A selector is ``tag`` or ``tag.class``, or several of these joined by ``>`` for direct children.
    """

    def __init__(self, record_selector: str, fields: Sequence[Field]):
        self._fields = [
            (field.selector, (field.attribute or "").lower()) for field in fields
        ]
        self._paths = {
            field.selector: _parse_selector(field.selector) for field in fields
        }
        # Add the record selector last so a record's root element cannot match its own fields.
        self._paths[None] = _parse_selector(record_selector)
        self._steps = {step for path in self._paths.values() for step in path}

    def scan(self, pages: Iterable[str | None]) -> Iterator[list[tuple]]:
        """Yield each page's records in document order, with ``None`` for missing fields."""
        # Most tags repeat verbatim across a site, so cache them to avoid reparsing.
        read_tag = lru_cache(maxsize=4096)(self._read_tag)
        for html in pages:
            parts = _MARKUP_PATTERN.split(html or "")
            tags, text_after = parts[2::3], parts[3::3]
            records, end_indices = self._locate(map(read_tag, tags))
            yield [
                tuple(self._values(record, text_after, end_indices))
                for record in records
            ]

    def _read_tag(self, text: str | None) -> _Tag:
        if text is None:
            return _Tag()
        is_end, name, body, self_closing = _TAG_PATTERN.match(text).groups()
        name = name.lower()
        if is_end:
            return _Tag(name, closes=True)
        attributes = {
            key.lower(): unescape(double_quoted or single_quoted or unquoted)
            for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
                body
            )
        }
        classes = set(attributes.get("class", "").split())
        steps = [
            step
            for step in self._steps
            if step.name == name and step.classes <= classes
        ]
        candidates = [
            selector for selector, path in self._paths.items() if path[-1] in steps
        ]
        return _Tag(
            name,
            True,
            bool(self_closing) or name in _VOID_TAGS,
            attributes,
            steps,
            candidates,
        )

    def _locate(self, tags: Iterable[_Tag]) -> tuple[list[dict], dict[int, int]]:
        """Return each record's first match per selector, and each element's end index."""
        records, open_records, end_indices = [], [], {}
        open_tags, start_indices = [], []
        for index, tag in enumerate(tags):
            for selector in tag.could_match:
                if not _matches_parent_steps(self._paths[selector], open_tags):
                    continue
                while open_records and open_records[-1][0] in end_indices:
                    open_records.pop()
                if selector is None:
                    records.append({})
                    open_records.append((index, records[-1]))
                else:
                    for _, record in open_records:
                        record.setdefault(selector, (index, tag))
            if tag.opens:
                open_tags.append(tag)
                start_indices.append(index)
            if tag.closes and _is_open(tag.name, open_tags):
                end_indices[start_indices.pop()] = index
                while open_tags.pop().name != tag.name:
                    end_indices[start_indices.pop()] = index
        return records, end_indices

    def _values(
        self, record: dict, text_after: list[str], end_indices: dict
    ) -> Iterator[str | None]:
        for selector, attribute in self._fields:
            index, tag = record.get(selector, (None, None))
            if tag is None:
                yield None
            elif attribute:
                yield tag.attributes.get(attribute)
            else:
                yield "".join(map(unescape, text_after[index : end_indices.get(index)]))


def _parse_selector(selector: str) -> list[_SelectorStep]:
    steps = [
        _SELECTOR_STEP_PATTERN.fullmatch(step.strip()) for step in selector.split(">")
    ]
    if not all(steps):
        raise ValueError(
            f"unsupported selector {selector!r}: use tag, tag.class or parent > child"
        )
    return [
        _SelectorStep(step[1].lower(), frozenset(step[2].split(".")[1:]))
        for step in steps
    ]


def _matches_parent_steps(path: list[_SelectorStep], open_tags: list[_Tag]) -> bool:
    """Check whether the innermost open elements match all but the last step of ``path``."""
    for distance in range(1, len(path)):
        if (
            distance > len(open_tags)
            or path[-1 - distance] not in open_tags[-distance].steps
        ):
            return False
    return True


def _is_open(name: str, open_tags: list[_Tag]) -> bool:
    return bool(open_tags) and (
        open_tags[-1].name == name or name in (tag.name for tag in reversed(open_tags))
    )

"""A slow but simple reference record extractor that builds a full DOM tree with ``html.parser``."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

from shelflake.functions.markup import Field

VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass(eq=False)
class Element:
    name: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    children: list = field(default_factory=list)

    def descendants(self) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def matches(self, selector: str) -> bool:
        parent_selector, _, element_selector = selector.rpartition(">")
        tag, *classes = element_selector.strip().split(".")
        if tag != self.name or not set(classes) <= set(
            self.attributes.get("class", "").split()
        ):
            return False
        return not parent_selector or self.parent.matches(parent_selector)

    def select(self, selector: str) -> list["Element"]:
        return [element for element in self.descendants() if element.matches(selector)]

    def value(self, field_spec: Field) -> str | None:
        for match in self.select(field_spec.selector):
            return (
                match.attributes.get(field_spec.attribute)
                if field_spec.attribute
                else match.text()
            )
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("", {})

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {key: value or "" for key, value in attrs}, self.current)
        self.current.children.append(element)
        if tag not in VOID_ELEMENTS:
            self.current = element

    def handle_endtag(self, tag):
        element = self.current
        while element and element.name != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_data(self, data):
        if self.current.name not in ("script", "style"):
            self.current.children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def find_records(
    html: str | None, selector: str, fields: Sequence[Field]
) -> list[tuple]:
    return [tuple(map(record.value, fields)) for record in parse(html).select(selector)]

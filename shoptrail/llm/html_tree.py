"""A lenient HTML parser that produces the elements and text blocks needed for content scoring.

It runs in linear time and uses no recursion, even on malformed or deeply nested markup.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# Element categories based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main nav section td".split()
)
BLOCK_TAGS = HEADING_TAGS.union(
    CONTAINER_TAGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre".split(),
    "summary table tbody tfoot th thead tr ul".split(),
)
# Maps each tag whose end tag may be omitted to (open tags it implicitly closes, scope tags that stop the search).
IMPLIED_END_TAGS = {
    "a": (("a",), ("article", "main", "td")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:--!?>|\Z)
           | (?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = field(repr=False)
    in_link: bool = False
    in_code: bool = False


# The text runs between two block boundaries, each paired with its enclosing element.
Block = list[tuple[Element, str]]


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("html", {}, None)]
        self.blocks: list[Block] = [[]]
        self.stack = self.elements[:]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def text(self, raw_text: str) -> None:
        if "&#" in raw_text:
            # Truncate numeric entities: int() rejects thousands of digits, and eight already exceed any code point.
            raw_text = _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw_text)
        if raw_text:
            self.blocks[-1].append((self.stack[-1], html.unescape(raw_text)))

    def close(self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()) -> None:
        """Close the innermost open element matching `tags`, unless one of `scope_tags` is open inside it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self.stack) > depth:
                self.depths[self.stack.pop().tag].pop()

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close(("p",))
        if tag in IMPLIED_END_TAGS:
            self.close(*IMPLIED_END_TAGS[tag])
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        parent = self.stack[-1]
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        in_code = tag not in BLOCK_TAGS and (
            parent.in_code or parent.tag in ("code", "pre")
        )
        element = Element(tag, attributes, parent, in_link, in_code)
        self.depths[tag].append(len(self.stack))
        self.stack.append(element)
        self.elements.append(element)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths[tag]], default=0
        )


def parse_html(page: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (parents first) and text blocks in page order, skipping scripts, styles and comments."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        builder.text(page[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if (tag in BLOCK_TAGS or tag == "br") and builder.blocks[-1]:
            builder.blocks.append([])
        if match["closing"]:
            # A misnested inline end tag must not close the containers opened inside that element.
            builder.close(
                (tag,), () if tag in BLOCK_TAGS else ("article", "main", "td")
            )
        elif tag:
            builder.open(tag, match["attributes"])
    builder.text(page[position:])
    return builder.elements, builder.blocks

"""Extract the main text of web pages by scoring the element tree. Pages are processed independently, with no shuffle.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestor containers with
decreasing weight. A container's score is then discounted by its link density. The article is the highest-scoring
container plus any siblings that appear to continue it.
"""

import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from shoptrail.llm.batches import to_binary_array, make_arrow_udf
from shoptrail.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    parse_html,
)

# Tags that never contain article text, and class, id or role keywords that indicate boilerplate or content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav noscript object select svg template video".split()
)
HEADER_KEYWORDS = frozenset("header masthead".split())
BOILERPLATE_KEYWORDS = HEADER_KEYWORDS.union(
    """ad ads adsbygoogle adsense adslot advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright
    dialog disclaimer discussion disqus footer gdpr login menu menubar modal nav navbar navigation newsletter notice
    notification overlay pager pagination paywall popup promo recommended related replies reply respond search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
# Classes with these prefixes, such as "has-sidebar" or "tag-social", describe the page rather than the element.
MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
# The same applies to `<article>` classes with these suffixes, such as "comments-open".
STATE_SUFFIXES = ("-open", "-closed", "-enabled", "-disabled")

ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_FACTOR, CONTENT_BONUS = 2, 25
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d++ )?(reader )?(comments?|replies|responses|comentarios|commentaires|kommentare)( \(\d++\))?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)


def _attribute_keywords(element: Element) -> set[str]:
    # Ignore heading ids, which are anchors generated from the heading text, such as "related-work".
    attr_names = (
        ("class", "role", "itemprop")
        if element.tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    tokens = " ".join(element.attributes.get(name, "") for name in attr_names).split()
    if element.tag == "article":
        tokens = [token for token in tokens if not token.endswith(STATE_SUFFIXES)]
    return {
        word.lower()
        for token in tokens
        if not token.startswith(MODIFIER_PREFIXES)
        for word in _WORD_PATTERN.findall(token)
    }


def _boilerplate_keywords(element: Element) -> set[str]:
    """Return the boilerplate keywords in an element's attributes.

    Keywords inside code, on table headers and on links in paragraphs are ignored, as they are only used for styling.
    """
    if (
        not element.attributes
        or element.in_code
        or element.tag in ("html", "body", "main", "thead", "th")
    ):
        return set()
    if element.tag == "a" and element.parent.tag == "p":
        return set()
    return _attribute_keywords(element) & BOILERPLATE_KEYWORDS


def _text(block: Block) -> str:
    return " ".join("".join(text for _, text in block).split())


def _is_content(element: Element) -> bool:
    return element.tag in ("article", "main") or bool(
        element.attributes and _attribute_keywords(element) & CONTENT_KEYWORDS
    )


def _is_hidden(element: Element) -> bool:
    attrs = element.attributes
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )


def _subtree_totals(
    elements: list[Element], counts: Iterable[tuple[Element, int]]
) -> Counter:
    """Sum `counts` over each element's subtree, including the element itself."""
    totals = Counter()
    for element, count in counts:
        totals[element] += count
    for element in reversed(elements):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _find_comment_sections(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return headings like "3 comments" and their siblings up to the next heading of the same or higher rank.

    A heading between two paragraphs is treated as an ordinary section heading of the article.
    """
    headings = [
        block
        for block in blocks
        if block and block[0][0].tag in HEADING_TAGS and block[0][0].tag != "h1"
    ]
    comment_headings = {
        block[0][0]
        for block in headings
        if _COMMENTS_HEADING_PATTERN.fullmatch(_text(block))
    }
    children_by_parent = {heading.parent: [] for heading in comment_headings}
    for element in elements if comment_headings else ():
        children_by_parent.get(element.parent, []).append(element)
    comment_elements = set()
    for siblings in children_by_parent.values():
        tags = [None, *(sibling.tag for sibling in siblings), None]
        section_tag = None
        for prev_tag, element, next_tag in zip(tags, siblings, tags[2:]):
            if element in comment_headings and not prev_tag == next_tag == "p":
                section_tag = element.tag
            elif (
                section_tag
                and element.tag in HEADING_TAGS
                and element.tag <= section_tag
            ):
                section_tag = None
            if section_tag:
                comment_elements.add(element)
    return comment_elements


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Remove text that the markup identifies as menus, adverts, notices, forms or comments."""
    char_counts = _subtree_totals(
        elements,
        ((owner, len(text.strip())) for block in blocks for owner, text in block),
    )
    landmark_counts = _subtree_totals(
        elements,
        ((element, 1) for element in elements if element.tag in ("main", "h1")),
    )
    article_counts = _subtree_totals(
        elements, ((element, 1) for element in elements if element.tag == "article")
    )
    header_rows = {
        element.parent
        for element in elements
        if element.tag == "th" and element.parent.tag == "tr"
    }
    boilerplate = _find_comment_sections(elements, blocks)
    in_content = set()
    in_header = set()
    for element in elements[1:]:
        tag, parent = element.tag, element.parent
        keywords = set() if element in header_rows else _boilerplate_keywords(element)
        # Some pages wrap all their content in a form, or in an element named after its sidebar.
        contains_sole_article = (
            tag != "article"
            and article_counts[element] == article_counts[elements[0]] == 1
        )
        is_wrapper = element in landmark_counts or (
            contains_sole_article and keywords <= {"sidebar"}
        )
        wraps_page = is_wrapper and 2 * char_counts[element] > char_counts[elements[0]]
        if (
            tag in BOILERPLATE_TAGS
            or parent in boilerplate
            or (element.attributes and _is_hidden(element))
        ):
            boilerplate.add(element)
        elif (tag == "form" or keywords - HEADER_KEYWORDS) and not wraps_page:
            boilerplate.add(element)
        elif (tag == "header" or keywords or parent in in_header) and not wraps_page:
            # Keep the title from the article's own header.
            if tag not in HEADING_TAGS or parent not in in_content:
                in_header.add(element)
        if parent in in_content or (element not in in_header and _is_content(element)):
            in_content.add(element)
    excluded = boilerplate | in_header
    filtered_blocks = (
        [run for run in block if run[0] not in excluded] for block in blocks
    )
    return [
        block for block in filtered_blocks if any(text.strip() for _, text in block)
    ]


def _score_containers(
    elements: list[Element], blocks: list[Block], texts: list[str], char_counts: Counter
) -> Counter:
    """Score each container by the weighted sum of its descendant paragraphs' scores."""
    nearest_container: dict[Element | None, Element | None] = {None: None}
    for element in elements:
        nearest_container[element] = (
            element
            if element.tag in CONTAINER_TAGS
            else nearest_container[element.parent]
        )
    scores = Counter()
    for block, text in zip(blocks, texts):
        block_score = (
            min(len(text) / 25, 1)
            + sum(map(text.count, ",，、،"))
            + min(len(text) / 100, 3)
        )
        container = nearest_container[block[0][0]]
        is_only_block = char_counts[container] == sum(
            len(run.strip()) for _, run in block
        )
        if (
            is_only_block
            and container.tag == "div"
            and block[0][0].tag != "p"
            and not _is_content(container)
        ):
            # This div acts as a paragraph, so start from its parent container.
            container = nearest_container[container.parent]
        for weight in ANCESTOR_SCORE_WEIGHTS:
            scores[container] += block_score * weight
            if (container := nearest_container[container.parent]) is None:
                break
    return scores


def _select_article_elements(
    elements: list[Element], scores: Counter, char_counts: Counter, link_chars: Counter
) -> set[Element]:
    """Return the highest-scoring container and the siblings that continue the article."""

    def apply_link_penalty(element: Element, score: float) -> float:
        return score * (1 - link_chars[element] / max(char_counts[element], 1))

    def get_adjusted_score(element: Element) -> float:
        score = scores[element]
        return apply_link_penalty(
            element,
            CONTENT_FACTOR * score + CONTENT_BONUS if _is_content(element) else score,
        )

    best = ancestor = max(scores, key=get_adjusted_score)
    sibling_threshold = SIBLING_SCORE_RATIO * apply_link_penalty(best, scores[best])
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    best = ancestor or best
    while (
        not _is_content(best)
        and best.parent
        and char_counts[best.parent] == char_counts[best]
    ):
        best = best.parent

    def is_continuation(sibling: Element) -> bool:
        same_tag_and_class = (sibling.tag, sibling.attributes.get("class")) == (
            best.tag,
            best.attributes.get("class"),
        )
        meets_threshold = (
            apply_link_penalty(sibling, scores[sibling]) >= sibling_threshold
        )
        if best.tag in ("article", "main"):
            return (same_tag_and_class and meets_threshold) or sibling.tag == "h1"
        if sibling.tag not in CONTAINER_TAGS:
            return True
        is_strong_match = same_tag_and_class and (
            "class" in best.attributes or best.tag == "section"
        )
        return is_strong_match or (
            meets_threshold and (_is_content(sibling) or not _is_content(best))
        )

    siblings = (
        element
        for element in elements
        if element.parent is best.parent and char_counts[element]
    )
    return {
        best,
        *(
            el
            for el in siblings
            if link_chars[el] <= MAX_LINK_DENSITY * char_counts[el]
            and is_continuation(el)
        ),
    }


def extract_article_text(page: str) -> str:
    """Return the article's blocks in page order, one per line, with whitespace collapsed. `<br>` also ends a block."""
    elements, blocks = parse_html(page)
    if not (blocks := _remove_boilerplate(elements, blocks)):
        return ""
    texts = list(map(_text, blocks))
    runs = [(owner, len(text.strip())) for block in blocks for owner, text in block]
    char_counts = _subtree_totals(elements, runs)
    link_chars = _subtree_totals(elements, (run for run in runs if run[0].in_link))
    selected = _select_article_elements(
        elements,
        _score_containers(elements, blocks, texts, char_counts),
        char_counts,
        link_chars,
    )
    if all(
        link_chars[element] == char_counts[element] and not _is_content(element)
        for element in selected
    ):
        return ""
    for element in elements:
        is_container = element.tag in CONTAINER_TAGS or element.tag in ("ul", "ol")
        is_link_list = (
            is_container
            and element.tag != "td"
            and link_chars[element] > MAX_LINK_DENSITY * char_counts[element]
        )
        if element.parent in selected and not is_link_list:
            selected.add(element)
    return "\n".join(
        text
        for block, text in zip(blocks, texts)
        if any(owner in selected for owner, _ in block)
    )


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            extract_article_text(page.as_py().decode("utf-8", "replace"))
            for page in to_binary_array(pages)
        ],
        pa.string(),
    )


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add or replace `text`, from `extract_article_text` on the full page, and `n_chars`, its length in code points.

    Null or empty pages and pages without an article produce an empty string; plain text without markup is treated
    as an article. Score ties go to the first container. Duplicate rows are preserved, and no other column is read.
    """
    extracted_df = pages.withColumn(
        "text", make_arrow_udf(_main_texts, "string")(html_column)
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))

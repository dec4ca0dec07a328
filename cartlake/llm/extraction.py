"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and the score is propagated to its nearest ancestors. Each element's
score is then discounted by its link density. The top-scoring container is selected, along with any siblings that score
well or are plain passages. Pages are processed within their input partition, so no shuffle is needed.
"""

from collections.abc import Callable, Iterable
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cartlake.llm.columns import text_or_empty, with_struct_fields
from cartlake.llm.html_marks import (
    BOILERPLATE,
    CONTENT,
    HEADER,
    HEADING_TAGS,
    LAYOUT,
    MAIN,
    PARAGRAPH_TAGS,
    PASSAGE_TAGS,
    classify_element,
)
from cartlake.llm.html_tree import TextBlock, ParsedPage

# Latin, Arabic, ideographic and full-width commas.
_COMMAS = ",،、，"
# Blocks shorter than this have their score scaled down proportionally.
_MIN_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
_MAX_LENGTH_SCORE = 3
# Fraction of a paragraph's score propagated to its container, the container's parent, and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multiplier and bonus for elements labeled as content, plus an extra bonus if they also contain the headline.
_CONTENT_FACTOR = 1.5
_CONTENT_POINTS = 5
_HEADLINE_POINTS = 20
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_PASSAGE_LINK_DENSITY = 0.33
_MENU_LINK_DENSITY = 0.6
_FORM_PARAGRAPHS = 3


def with_main_text(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the main `text` of each full HTML page (one line per block) and its length in code points, `n_chars`.

    Null, empty and boilerplate-only pages yield an empty string. Pages may be malformed and of any length or nesting
    depth. Score ties go to the first container. Rows are processed independently and are not deduplicated. Empty input
    produces empty output, and result columns replace input columns of the same name.
    """

    @arrow_udf("text string, n_chars long")
    def extract_main_text_udf(html_batch: pa.Array) -> pa.Array:
        texts = [extract_main_text(html.as_py()) for html in html_batch]
        columns = pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())
        return pa.StructArray.from_arrays(columns, ["text", "n_chars"])

    return with_struct_fields(pages_df, extract_main_text_udf(text_or_empty(html_col)))


def extract_main_text(html: str) -> str:
    """Return the main content of a page as newline-separated text blocks in document order."""
    tree = _ElementTree(ParsedPage(html.removeprefix("\ufeff")))
    blocks = _remove_boilerplate(tree)
    char_counts = tree.totals(blocks, lambda block: len(block.text))
    link_char_counts = tree.totals(blocks, lambda block: block.linked_chars)
    link_density = [
        link_chars / max(length, 1)
        for link_chars, length in zip(link_char_counts, char_counts)
    ]
    scores = [
        score * (1 - density)
        for score, density in zip(_score_elements(tree, blocks), link_density)
    ]
    if max(scores) <= 0:
        return ""
    selected = _select_content_elements(tree, scores, char_counts, link_density)
    link_counts = tree.totals(blocks, lambda block: block.links)
    in_selection = tree.within(selected.__contains__)

    def is_menu(index: int) -> bool:
        is_nested_container = (
            in_selection[index]
            and index not in selected
            and tree.tags[index] not in PARAGRAPH_TAGS
        )
        return (
            is_nested_container
            and link_counts[index] > 1
            and link_density[index] > _MENU_LINK_DENSITY
        )

    in_menu = tree.within(is_menu)
    return "\n".join(
        block.text
        for block in blocks
        if in_selection[block.owner] and not in_menu[block.owner]
    )


class _ElementTree:
    """A page's elements as parallel lists. Parents precede their children, so traversals need no recursion."""

    def __init__(self, page: ParsedPage):
        self.blocks = page.blocks
        self.tags = [element.tag for element in page.elements]
        self.parents = [element.parent for element in page.elements]
        self.classes = [element.attributes.get("class") for element in page.elements]
        self.marks = [
            classify_element(element.tag, element.attributes)
            for element in page.elements
        ]

    def ancestors(self, index: int | None) -> Iterable[int]:
        """Yield the element's own index, then those of its ancestors up to the root."""
        while index is not None:
            yield index
            index = self.parents[index]

    def within(self, predicate: Callable[[int], bool]) -> list[bool]:
        """Return, for each element, whether it or any ancestor matches the predicate."""
        matches = [predicate(0)]
        for index in range(1, len(self.tags)):
            matches.append(matches[self.parents[index]] or predicate(index))
        return matches

    def holding(self, predicate: Callable[[int], bool]) -> list[int]:
        """Count the elements matching the predicate in each element's subtree, including the element itself."""
        return self._summed_upwards(
            [int(predicate(index)) for index in range(len(self.tags))]
        )

    def totals(
        self, blocks: list[TextBlock], metric: Callable[[TextBlock], int]
    ) -> list[int]:
        """Sum a metric over the text blocks in each element's subtree."""
        direct_totals = [0] * len(self.tags)
        for block in blocks:
            direct_totals[block.owner] += metric(block)
        return self._summed_upwards(direct_totals)

    def _summed_upwards(self, values: list[int]) -> list[int]:
        for index in reversed(range(1, len(values))):
            values[self.parents[index]] += values[index]
        return values


def _remove_boilerplate(tree: _ElementTree) -> list[TextBlock]:
    """Filter out blocks in menus, ads and other boilerplate. Headers inside the content keep only their headings.

    If no labeled content remains, fall back to restoring form or layout elements that wrap most of the page's prose.
    """
    in_content = tree.within(lambda index: tree.marks[index] in (MAIN, CONTENT))
    contains_main = tree.holding(lambda index: tree.marks[index] == MAIN)
    in_content_header = tree.within(
        lambda index: tree.marks[index] == HEADER
        and in_content[index]
        and not contains_main[index]
    )
    blocks = [
        block
        for block in tree.blocks
        if not in_content_header[block.owner] or tree.tags[block.owner] in HEADING_TAGS
    ]

    def is_boilerplate(index: int) -> bool:
        label = tree.marks[index]
        return not contains_main[index] and (
            label in (BOILERPLATE, LAYOUT) or label == HEADER and not in_content[index]
        )

    def exclude_subtrees(predicate: Callable[[int], bool]) -> list[TextBlock]:
        is_excluded = tree.within(predicate)
        return [block for block in blocks if not is_excluded[block.owner]]

    def count_prose_chars(block: TextBlock) -> int:
        return (
            0
            if tree.tags[block.owner] in HEADING_TAGS
            else len(block.text) - block.linked_chars
        )

    filtered_blocks = exclude_subtrees(is_boilerplate)
    if any(
        in_content[block.owner] and count_prose_chars(block)
        for block in filtered_blocks
    ):
        return filtered_blocks
    candidate_blocks = exclude_subtrees(
        lambda index: is_boilerplate(index) and tree.marks[index] == BOILERPLATE
    )
    prose_char_counts = tree.totals(candidate_blocks, count_prose_chars)
    paragraph_counts = tree.totals(
        candidate_blocks, lambda block: count_prose_chars(block) >= _MIN_PARAGRAPH_CHARS
    )
    contains_content = tree.holding(lambda index: tree.marks[index] == CONTENT)
    contains_headline = tree.holding(lambda index: tree.tags[index] == "h1")

    def is_wrapper(index: int) -> bool:
        is_long = paragraph_counts[index] >= _FORM_PARAGRAPHS
        may_contain_article = (
            contains_content[index]
            or is_long
            and (contains_headline[index] or tree.tags[index] == "form")
        )
        return (
            may_contain_article and 2 * prose_char_counts[index] > prose_char_counts[0]
        )

    return exclude_subtrees(
        lambda index: is_boilerplate(index) and not is_wrapper(index)
    )


def _score_elements(tree: _ElementTree, blocks: list[TextBlock]) -> list[float]:
    scores = [0.0] * len(tree.tags)
    block_counts = tree.totals(blocks, lambda block: 1)
    is_content = [label in (MAIN, CONTENT) for label in tree.marks]
    for block in blocks:
        owner, length = block.owner, len(block.text)
        block_score = (
            1
            + sum(map(block.text.count, _COMMAS))
            + min(length // _CHARS_PER_POINT, _MAX_LENGTH_SCORE)
        )
        block_score *= min(length / _MIN_PARAGRAPH_CHARS, 1)
        is_paragraph = (
            tree.tags[owner] in PARAGRAPH_TAGS
            or block_counts[owner] == 1
            and not is_content[owner]
        )
        containers = islice(
            tree.ancestors(owner), 1 if is_paragraph and owner else 0, None
        )
        for weight, container in zip(_ANCESTOR_WEIGHTS, containers):
            scores[container] += weight * block_score
    headline_counts = tree.totals(blocks, lambda block: tree.tags[block.owner] == "h1")
    return [
        (
            score * _CONTENT_FACTOR
            + _CONTENT_POINTS
            + _HEADLINE_POINTS * bool(headline_count)
            if score and has_content_label
            else score
        )
        for score, has_content_label, headline_count in zip(
            scores, is_content, headline_counts
        )
    ]


def _select_content_elements(
    tree: _ElementTree,
    scores: list[float],
    char_counts: list[int],
    link_density: list[float],
) -> set[int]:
    """Return the indexes of the top-scoring container and its qualifying siblings.

    The container is first expanded to its enclosing `article`, then through any wrappers that add no text.
    """
    best = scores.index(max(scores))
    min_sibling_score = max(_SIBLING_POINTS, _SIBLING_SHARE * scores[best])
    best = next(
        (index for index in tree.ancestors(best) if tree.tags[index] == "article"), best
    )
    *_, best = (
        index
        for index in tree.ancestors(best)
        if char_counts[index] == char_counts[best]
    )

    def should_include(index: int) -> bool:
        tag = tree.tags[index]
        class_names = tree.classes[index]
        is_similar = (tag, class_names) == (tree.tags[best], tree.classes[best]) and (
            tag == "section" or tree.marks[index]
        )
        is_passage = tag in PASSAGE_TAGS or tree.marks[index] == HEADER or is_similar
        return (
            scores[index] >= min_sibling_score
            or is_passage
            and link_density[index] <= _PASSAGE_LINK_DENSITY
        )

    siblings = (
        index
        for index, parent in enumerate(tree.parents)
        if parent == tree.parents[best]
    )
    return {best, *filter(should_include, siblings)}

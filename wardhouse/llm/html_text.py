"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Each line is scored by its ratio of characters to tags. The ratios are smoothed with a Gaussian kernel to account for
neighbouring lines, then split into a high and a low cluster. Lines in the high cluster form the content regions.
The top-scoring region and its continuations are expanded to their enclosing elements, which recovers headings and
short paragraphs that ratios alone cannot distinguish from menus. Markup hints only weight a line's ratio.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardhouse.llm.arrays import lengths_to_offsets
from wardhouse.llm.frames import map_texts
from wardhouse.llm.html_lines import HEADING_TAGS, Element, Line, Page, parse_page

# A Gaussian kernel with a standard deviation of one line.
_RADIUS = 3
_KERNEL = np.exp(-0.5 * np.arange(-_RADIUS, _RADIUS + 1) ** 2)

# Ratio multipliers for lines in an `article`, in an element marked as content, and in the headline's container.
_ARTICLE_WEIGHT = 4
_CONTENT_WEIGHT = 3
_HEADLINE_WEIGHT = 4


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the article from each full `html` page, in document order with normalized whitespace.

    Menus, page headers and footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed,
    and character references are decoded. Null, empty and boilerplate-only pages yield an empty string.
    An article may span any number of containers, but an `article` element is never merged with others, and ties go
    to the first. Rows are processed independently without a shuffle, so duplicates are preserved and empty input
    gives empty output. Any existing `text` column is overwritten.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(extract_article_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn("text", map_texts(extract, "string", "html"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_page(html)
    is_prose = _prose_line_mask(page)
    if not is_prose.any():
        return ""
    start, end = _find_article_bounds(page, _tag_ratios(page.lines, is_prose), is_prose)
    return " ".join(
        page.lines[index].text for index in range(start, end) if is_prose[index]
    )


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Smooth the ratios with a Gaussian kernel."""
    return np.convolve(ratios, _KERNEL / _KERNEL.sum())[_RADIUS:-_RADIUS]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the k-means (k=2) threshold, with the low centroid fixed at 0 so content-only pages are not split."""
    threshold = values.mean() / 2
    while (midpoint := values[values >= threshold].mean() / 2) > threshold:
        threshold = midpoint
    return threshold


def _prose_line_mask(page: Page) -> np.ndarray:
    """Return a boolean mask of the lines that are neither boilerplate nor link list entries."""
    cum_chars = lengths_to_offsets([len(line.text) for line in page.lines])
    cum_headlines = lengths_to_offsets(
        [line.element.tag == "h1" for line in page.lines]
    )
    cum_paragraphs = lengths_to_offsets(
        [line.element.tag == "p" for line in page.lines]
    )

    def is_page_wrapper(block: Element) -> bool:
        """Check if a block wraps the page. Some sites use a form or an element named after the sidebar for this."""
        totals = [
            counts[block.end] - counts[block.first]
            for counts in (cum_chars, cum_headlines, cum_paragraphs)
        ]
        return (
            block.container is block and all(totals) and 2 * totals[0] > cum_chars[-1]
        )

    boilerplate = set()
    for block in page.blocks[1:]:
        if (
            block.parent.block in boilerplate
            or block.is_furniture
            and not is_page_wrapper(block)
        ):
            boilerplate.add(block)
    return np.array(
        [
            line.element not in boilerplate and not _is_link_entry(line)
            for line in page.lines
        ],
        bool,
    )


def _is_link_entry(line: Line) -> bool:
    is_content_line = (
        line.element.tag in HEADING_TAGS
        or line.element.tag == "p"
        and line.element.in_content
    )
    return 3 * line.link_chars > 2 * len(line.text) and not is_content_line


def _tag_ratios(lines: list[Line], is_prose: np.ndarray) -> np.ndarray:
    def weighted_ratio(line: Line) -> float:
        element = line.element
        weight = (_ARTICLE_WEIGHT if element.article else 1) * (
            _CONTENT_WEIGHT if element.in_content else 1
        )
        return weight * len(line.text) / max(line.tags, 1)

    return np.array(list(map(weighted_ratio, lines))) * is_prose


def _find_content_regions(
    page: Page, ratios: np.ndarray, is_prose: np.ndarray
) -> tuple[dict[Element, np.ndarray], float]:
    """Return the high cluster's line indices grouped by enclosing container, and the cluster threshold."""
    smoothed = smooth(ratios) * is_prose
    threshold = cluster_threshold(smoothed)
    regions = defaultdict(list)
    for index in np.flatnonzero(smoothed >= threshold):
        regions[_enclosing_container(page.lines[index].element)].append(index)
    return {
        container: np.array(indices) for container, indices in regions.items()
    }, threshold


def _find_best_region(
    page: Page, ratios: np.ndarray, is_prose: np.ndarray
) -> tuple[Element, int, int]:
    """Return the container and [start, end) line range of the top-scoring content region."""
    headline_containers = {
        line.element.container for line in page.lines if line.element.tag == "h1"
    }
    near_headline = [
        line.element.container in headline_containers and line.element.tag != "h1"
        for line in page.lines
    ]
    ratios = ratios * np.where(near_headline, _HEADLINE_WEIGHT, 1)
    regions, _ = _find_content_regions(page, ratios, is_prose)
    best = max(regions, key=lambda container: ratios[regions[container]].sum())
    if best.parent:
        return best, best.first, best.end
    indices = regions[best]
    dense_indices = indices[ratios[indices] >= cluster_threshold(ratios[indices])]
    return best, dense_indices[0], dense_indices[-1] + 1


def _find_article_bounds(
    page: Page, ratios: np.ndarray, is_prose: np.ndarray
) -> tuple[int, int]:
    """Return the article's [start, end) line range, covering the top-scoring region and its continuations."""
    best, start, end = _find_best_region(page, ratios, is_prose)
    enclosing = None
    if best.tag != "article":
        start, end = _merge_article_parts(page, best, start, end, ratios, is_prose)
        enclosing = best
        while enclosing.first > start or enclosing.end < end:
            enclosing = enclosing.parent.container
        if enclosing is best and best.parent:
            outer = best.parent.container
            has_headline = any(
                line.element.tag == "h1" for line in page.lines[start:end]
            )
            enclosing = (
                None
                if has_headline and (best.tag == "main" or not outer.parent)
                else outer
            )

    def is_continuation(index: int) -> bool:
        element = page.lines[index].element
        return (
            is_prose[index]
            and element.container is enclosing
            and element is not enclosing
            and not element.classes
        )

    while start > 0 and (
        is_continuation(start - 1)
        or is_prose[start - 1]
        and page.lines[start - 1].element.tag == "h1"
    ):
        start -= 1
    while end < len(page.lines) and is_continuation(end):
        end += 1
    return start, end


def _merge_article_parts(
    page: Page,
    best: Element,
    start: int,
    end: int,
    ratios: np.ndarray,
    is_prose: np.ndarray,
) -> tuple[int, int]:
    """Extend the top-scoring region's line range to all parts of its article, within the enclosing `main` if any.

    Parts are content regions that are siblings of `best` or of its ancestors, plus siblings with a part's tag and
    classes. More deeply nested regions must be sections, because comment thread entries also appear at that depth.
    """
    ancestors = [best]
    while ancestors[-1].parent and ancestors[-1].tag != "main":
        ancestors.append(ancestors[-1].parent.container)
    scope = ancestors[-1]
    ancestor_set = set(ancestors)
    cum_prose = lengths_to_offsets(is_prose)

    def count_prose(block: Element) -> int:
        return cum_prose[block.end] - cum_prose[block.first]

    def is_section(block: Element) -> bool:
        """Check if a block is a `section` or starts with an h1-h3 and its own text. Excludes `td`, a layout column."""
        if block.tag in ("section", "td") or count_prose(block) < 2:
            return block.tag == "section"
        heading, body = (
            line.element for line in page.lines[block.first : block.first + 2]
        )
        return heading.tag in ("h1", "h2", "h3") and _enclosing_container(
            heading
        ) is _enclosing_container(body)

    # Map each container with prose to its outermost wrapper that contains no additional prose.
    wrappers = {}
    for block in page.blocks[1:]:
        if (
            block.container is block
            and count_prose(block)
            and scope.first <= block.first < scope.end
        ):
            outer = block.parent.container
            wrappers[block] = (
                wrappers.get(outer, block)
                if count_prose(outer) == count_prose(block)
                else block
            )

    parts = {best, *(block for block in ancestors if block.tag == "section")}
    regions, threshold = _find_content_regions(page, ratios, is_prose)
    for container, indices in regions.items():
        dense_indices = indices[ratios[indices] >= threshold]
        if not len(dense_indices):
            continue
        if container in ancestor_set and not container.in_content:
            start = min(start, dense_indices[0])
            end = max(end, dense_indices[-1] + 1)
        elif container in wrappers:
            if (
                container in ancestor_set
                or wrappers[container].parent.container in ancestor_set
                or is_section(container)
            ):
                parts.add(container)

    signatures = {
        _sibling_signature(part)
        for part in parts
        if part.tag == "section" or part.classes
    }
    for block in wrappers:
        if block in parts or _sibling_signature(block) in signatures:
            start = min(start, block.first)
            end = max(end, block.end)

    # Include sections that directly follow the range or connect it to the headline, regardless of line length.
    sections = [
        block for block in wrappers if block not in ancestor_set and is_section(block)
    ]
    for block in sections:
        if cum_prose[block.first] <= cum_prose[end] < cum_prose[block.end]:
            end = block.end
    cursor = start
    cum_headlines = lengths_to_offsets(
        is_prose & [line.element.tag == "h1" for line in page.lines]
    )
    for block in reversed(sections):
        if (
            cum_headlines[start] == cum_headlines[end]
            and cum_prose[block.first] < cum_prose[cursor] <= cum_prose[block.end]
        ):
            cursor = block.first
            start = cursor if cum_headlines[cursor] < cum_headlines[start] else start
    return start, end


def _enclosing_container(element: Element) -> Element:
    """Return the element's enclosing article, falling back to the nearest multi-line container."""
    container = element.article or element.container
    while (
        container.parent
        and container.tag not in ("article", "main")
        and container.end - container.first < 2
    ):
        container = container.parent.container
    return container


def _sibling_signature(element: Element) -> tuple[Element | None, str, str]:
    """Return the (parent, tag, classes) key used to match similar siblings."""
    return element.parent, element.tag, element.classes

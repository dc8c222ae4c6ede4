"""Main text extraction from web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Article blocks share a tag path from the root, and that path has more text and punctuation per block than the
paths of menus, notices or comments. Both features are aggregated per path, smoothed over related paths and
neighbouring blocks, and fused into one score. Paths scoring close to the maximum are classified as content.

Each page is processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import limit_batch_bytes
from tillroll.llm.columns import null_to_empty
from tillroll.llm.html_blocks import HEADING_TAGS, Block, BlockParser, Element
from tillroll.llm.html_furniture import is_furniture, remove_boilerplate

# Tags that divide a page into layout regions. Paragraphs, lists and quotations only format text within a region.
LAYOUT_TAGS = frozenset(
    "article aside body center div footer form main nav section td".split()
)

_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")
# Gaussian kernel weights for the two neighbouring blocks on either side.
_NEIGHBOUR_WEIGHTS = {offset: math.exp(-(offset**2) / 2) for offset in (-2, -1, 1, 2)}
_NESTED_PATH_SIMILARITY = 0.5
_DECLARED_PRIOR = 8
_HEADLINE_PRIOR = 4
_UNDECLARED_STORY_PRIOR = 2
# Minimum number of siblings with the same tag and classes to count as a list, e.g. of comments or teasers.
_LIST_LENGTH = 3
# Minimum paragraph count and length for a headline's container to count as the full story, not just its lead.
_STORY_PARAGRAPHS = 3
_PARAGRAPH_CHARS = 150


def with_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Add ``text``, the article extracted from ``html``, and ``n_chars``, its length in code points.

    A path is content if it scores at least ``threshold`` times the top score; ties are all kept. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in page
    order. Malformed or truncated markup is parsed on a best-effort basis. The text is empty if the page is null,
    empty or has no article. Rows are processed independently, so duplicates and null ids need no special handling.
    """
    limit_batch_bytes(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, threshold) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", extract(null_to_empty("html"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_main_text(html: str, threshold: float = 0.4) -> str:
    """Extract the article text from a single HTML page."""
    parsed = BlockParser(is_furniture).parse(html)
    paths = _build_tag_paths(remove_boilerplate(parsed.elements))
    text_blocks = (block for block in parsed.blocks if not block.is_link_row)
    nodes = [
        (block, paths[block.element]) for block in text_blocks if block.element in paths
    ]
    for block, path in nodes:
        path.add(block)
    nodes = [
        (block, path)
        for block, path in nodes
        if path.chars > path.link_chars or path.tag in HEADING_TAGS
    ]

    scores = _compute_fused_scores([path for _, path in nodes])
    min_score = threshold * max(scores.values(), default=0)
    content_indices = [
        index for index, (_, path) in enumerate(nodes) if scores[path] >= min_score > 0
    ]
    # The headline may be in a separate container above the article.
    headline_indices = [
        index
        for index in range(content_indices[0] if content_indices else 0)
        if nodes[index][1].is_headline
    ]
    if not any(nodes[index][1].tag == "h1" for index in content_indices):
        content_indices = headline_indices[-1:] + content_indices
    blocks = [nodes[index][0] for index in content_indices]
    while len(blocks) > 1 and _is_heading_with_content(blocks[-1]):
        blocks.pop()
    return "\n".join(block.text for block in blocks)


def _is_heading_with_content(block: Block) -> bool:
    """Check for a heading followed by more blocks in its container. If it ends the text, its section was removed."""
    container = block.element.parent
    return (
        block.element.tag in HEADING_TAGS
        and block.number < container.first.number + container.blocks - 1
    )


@dataclass(eq=False)
class _Path:
    """A tag path from the root, with aggregate statistics for its blocks. ``area`` is its innermost layout region.

    ``story_prior`` is greater than 1 for paths inside the headline's container, unless they are in a nested list.
    """

    tag: str
    parent: "_Path | None"
    is_declared: bool = False
    story_prior: int = 1
    area: "_Path | None" = None
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    containers: set[Element] = field(default_factory=set)

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1" and self.chars > self.link_chars

    def add(self, block: Block) -> None:
        self.blocks += 1
        self.chars += len(block.text) - block.link_chars
        self.link_chars += block.link_chars
        self.marks += len(_PUNCTUATION.findall(block.text))
        self.containers.add(block.element.parent)

    def ratios(self) -> tuple[float, float]:
        """Return the text and punctuation ratios, each the geometric mean of its per-block and per-container counts.

        This favours articles, whose paragraphs share one container, over comments and teasers, which each have one.
        """
        normalizer = math.sqrt(self.blocks * len(self.containers))
        return self.chars / normalizer, (self.marks + 1) / normalizer


def _build_tag_paths(elements: list[Element]) -> dict[Element, _Path]:
    """Map each element to its tag path.

    Path segments are keyed by tag and classes. The story element and multi-block containers without a class are
    keyed by position instead.
    """
    root_element, *descendants = elements
    story = _find_story_element(elements)
    is_article = story is not None and story.landmark == "article"
    article_containers = _find_article_containers(descendants, story)
    sibling_counts = Counter(
        (element.parent, element.tag, element.attributes.get("class"))
        for element in descendants
    )
    root_path = _Path("body", None)
    root_path.area = root_path
    paths, path_cache = {root_element: root_path}, {}
    for element in descendants:
        parent = paths[element.parent]
        classes = element.attributes.get("class")
        is_region = _starts_region(element, parent)
        key_by_position = element is story or (
            is_region and not classes and element.blocks > 1
        )
        path_key = (parent, element.tag, element if key_by_position else classes)
        if path_key not in path_cache:
            path = path_cache[path_key] = _Path(
                element.tag, parent, parent.is_declared or element in article_containers
            )
            path.area = path if is_region else parent.area
            if element is story:
                path.story_prior = (
                    _HEADLINE_PRIOR if is_article else _UNDECLARED_STORY_PRIOR
                )
            elif (
                not is_region
                or sibling_counts[element.parent, element.tag, classes] < _LIST_LENGTH
            ):
                path.story_prior = parent.story_prior
        paths[element] = path_cache[path_key]
    return paths


def _find_story_element(elements: list[Element]) -> Element | None:
    """Find the largest ``article`` with a headline, or else the last headline's smallest multi-block container."""
    candidates = [
        element
        for element in elements[1:]
        if element.has_headline and element.blocks > 1
    ]
    articles = [element for element in candidates if element.landmark == "article"]
    containers = [element for element in candidates if element.tag in LAYOUT_TAGS]
    return max(
        articles or containers[-1:], key=lambda element: element.chars, default=None
    )


def _find_article_containers(
    elements: list[Element], story: Element | None
) -> set[Element]:
    """Return the known article containers: the story if it is an ``article`` element, otherwise all landmarks.

    If the page has no landmarks, fall back to a story with several long paragraphs and its siblings of the same class.
    """
    if story is not None and story.landmark == "article":
        return {story}
    landmarks = {element for element in elements if element.landmark}
    if landmarks or story is None:
        return landmarks
    story_block_range = range(story.first.number, story.first.number + story.blocks)
    long_paragraphs = (
        element
        for element in elements
        if element.tag == "p" and element.chars >= _PARAGRAPH_CHARS
    )
    if (
        sum(
            paragraph.first.number in story_block_range for paragraph in long_paragraphs
        )
        < _STORY_PARAGRAPHS
    ):
        return set()
    classes = story.attributes.get("class")
    siblings = (element for element in elements if element.parent is story.parent)
    return {
        story,
        *(
            element
            for element in siblings
            if classes and element.attributes.get("class") == classes
        ),
    }


def _starts_region(element: Element, parent: _Path) -> bool:
    """Check if an element starts a layout region. Sections of a declared article and data table cells do not."""
    has_title = (
        parent.story_prior == _HEADLINE_PRIOR
        and element.heading
        and not element.first.link_chars
    )
    is_article_section = (
        element.tag == "section"
        and parent.is_declared
        and (has_title or "class" not in element.attributes)
    )
    is_data_cell = (
        element.tag == "td" and element.blocks == 1 and parent.area.parent is not None
    )
    return element.tag in LAYOUT_TAGS and not (is_article_section or is_data_cell)


def _compute_fused_scores(block_paths: list[_Path]) -> dict[_Path, float]:
    """Score each path, given the paths of the blocks in page order.

    Each path first inherits the maximum ratios of its region, which boosts an article's headings and lists. The
    lead of an ``article`` element inherits that element's maximum. Separately wrapped content, such as code or a
    quotation, is then boosted by its neighbouring blocks. The score is the geometric mean of the two ratios.
    """
    region_ratios: dict[_Path, tuple[float, ...]] = {}
    for path in dict.fromkeys(block_paths):
        region_ratios[path.area] = tuple(
            map(max, region_ratios.get(path.area, (0, 0)), path.ratios())
        )
    headline_regions = _find_headline_regions(block_paths)
    article_ratios = [
        ratios
        for region, ratios in region_ratios.items()
        if region.story_prior == _HEADLINE_PRIOR
    ]
    for lead in headline_regions & {
        path.area
        for path in block_paths
        if path.tag == "p" and path.story_prior == _HEADLINE_PRIOR
    }:
        region_ratios[lead] = tuple(map(max, zip(region_ratios[lead], *article_ratios)))

    def apply_prior(region: _Path) -> list[float]:
        prior = (_DECLARED_PRIOR if region.is_declared else 1) * (
            _HEADLINE_PRIOR if region in headline_regions else region.story_prior
        )
        return [prior * ratio for ratio in region_ratios[region]]

    scores = dict.fromkeys(block_paths, 0.0)
    for index, path in enumerate(block_paths):
        ratios = apply_prior(path.area)
        if (
            path is not path.area
            and (parent_region := path.area.parent and path.area.parent.area)
            in region_ratios
        ):
            smoothing = _NESTED_PATH_SIMILARITY * sum(
                weight
                for offset, weight in _NEIGHBOUR_WEIGHTS.items()
                if 0 <= index + offset < len(block_paths)
                and block_paths[index + offset].area is parent_region
            )
            ratios = [
                max(ratio, (ratio + smoothing * parent_ratio) / (1 + smoothing))
                for ratio, parent_ratio in zip(ratios, apply_prior(parent_region))
            ]
        scores[path] += math.sqrt(math.prod(ratios)) / path.blocks
    return scores


def _find_headline_regions(block_paths: list[_Path]) -> set[_Path]:
    """Find the body text regions that contain a headline or come first after a headline in a separate container."""
    text_regions = {path.area for path in block_paths if path.tag not in HEADING_TAGS}
    headline_regions = set()
    has_pending_headline = False
    for path in block_paths:
        has_pending_headline |= path.is_headline
        if has_pending_headline and path.area in text_regions:
            headline_regions.add(path.area)
            has_pending_headline = False
    return headline_regions

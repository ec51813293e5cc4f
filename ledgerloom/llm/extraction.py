"""Main text extraction from web pages using tag-path ratios.

Based on Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013): an article's paragraphs
share a root-to-leaf tag path that has more text and punctuation than any other path on the page.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import cast_id_to_long, sanitize_text
from ledgerloom.llm.html_blocks import Block, TagPath, parse_page
from ledgerloom.llm.workers import map_batches

# Tags and class, id or role keywords that sites use to mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot
    footer header legal login masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo recommended related replies reply search share sharing side sidebar signup social
    sponsor sponsored subscribe teaser toolbar widget""".split()
)
# Elements that divide a page into layout regions rather than structuring its text.
_REGION_TAGS = frozenset(["", "article", "div", "form", "main"])
_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？،؛؟।]")
# A Gaussian kernel over the distance between runs of blocks, with a standard deviation of 4.
_SMOOTHING_KERNEL = [math.exp(-(distance**2) / 32) for distance in range(5)]
_OUTSIDE_ARTICLE_WEIGHT = 0.1
_AWAY_FROM_HEADLINE_WEIGHT = 0.35


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each page's `page_id`, `url` and `text` extracted by `main_text`, without a shuffle.

    Null, empty or boilerplate-only HTML produces an empty string. Malformed markup is parsed on a
    best-effort basis. Paths with equal scores are kept or dropped together.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        texts = [main_text(html, threshold) for html in batch["html"].to_pylist()]
        return [batch["page_id"], batch["url"], texts]

    input_df = pages.select(
        cast_id_to_long("page_id"), F.col("url").cast("string"), sanitize_text("html")
    )
    return map_batches(input_df, extract_batch, "page_id long, url string, text string")


def main_text(html: str, threshold: float = 0.5) -> str:
    """Return the blocks whose path scores at least `threshold` times the top score, one per line.

    Text length and punctuation are aggregated per path, smoothed, and combined using their
    geometric mean. Paths marked as boilerplate are excluded, and paths outside the article or the
    headline's container are down-weighted.
    """
    paths, blocks = parse_page(html)
    boilerplate_paths = _find_boilerplate_paths(paths, blocks)
    blocks = [block for block in blocks if block.path not in boilerplate_paths]
    text_ratios, punct_ratios = _compute_path_ratios(blocks)
    runs = [
        path
        for path, _ in groupby(
            block.path for block in blocks if block.path in text_ratios
        )
    ]
    regions = _assign_regions(paths)
    weights = _compute_location_weights(paths, set(runs))
    text_ratios, punct_ratios = _smooth_ratios(
        text_ratios, runs, regions
    ), _smooth_ratios(punct_ratios, runs, regions)
    scores = {
        path: math.sqrt(text_ratios[path] * punct_ratios[path]) * weights[path]
        for path in runs
    }
    min_score = threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text for block in blocks if scores.get(block.path, -1) >= min_score
    )


def _compute_path_ratios(
    blocks: list[Block],
) -> tuple[dict[TagPath, float], dict[TagPath, float]]:
    """Compute text-to-path and punctuation-to-path ratios, skipping paths with high link density.

    Dividing by the square root of the node count is a compromise between the mean, which favours a
    single long notice, and the sum, which favours a long list of short labels.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    text_ratios, punct_ratios = {}, {}
    for path, nodes in blocks_by_path.items():
        total_chars = sum(len(node.text) for node in nodes)
        non_link_chars = total_chars - sum(node.link_chars for node in nodes)
        if 3 * non_link_chars >= total_chars:
            punct_count = sum(len(_PUNCTUATION.findall(node.text)) for node in nodes)
            text_ratios[path] = non_link_chars / math.sqrt(len(nodes))
            punct_ratios[path] = (1 + punct_count) / math.sqrt(len(nodes))
    return text_ratios, punct_ratios


def _smooth_ratios(
    ratios: dict[TagPath, float], runs: list[TagPath], regions: dict[TagPath, TagPath]
) -> dict[TagPath, float]:
    """Raise each path's ratio to the highest kernel-weighted ratio of its same-region neighbours.

    This retains headings, lists and quotations between paragraphs without including adjacent
    regions. An `article` is treated as one text, so its paths get its maximum ratio at any distance.
    """
    article_max: dict[TagPath, float] = defaultdict(float)
    for path, ratio in ratios.items():
        if regions[path].tag == "article":
            article_max[regions[path]] = max(article_max[regions[path]], ratio)
    smoothed = {
        path: article_max.get(regions[path], ratio) for path, ratio in ratios.items()
    }
    for distance, weight in enumerate(_SMOOTHING_KERNEL[1:], start=1):
        for earlier, later in zip(runs, runs[distance:]):
            if regions[earlier] is regions[later] or _is_heading_for(earlier, later):
                smoothed[earlier] = max(smoothed[earlier], weight * ratios[later])
                smoothed[later] = max(smoothed[later], weight * ratios[earlier])
    return smoothed


def _is_heading_for(earlier: TagPath, later: TagPath) -> bool:
    """Check if `earlier` is a heading or lead paragraph and a sibling of `later` or its parent."""
    if earlier.tag not in ("h1", "h2", "h3", "p") or later.parent is None:
        return False
    return earlier.parent in (later.parent, later.parent.parent)


def _find_boilerplate_paths(paths: list[TagPath], blocks: list[Block]) -> set[TagPath]:
    """Find paths in boilerplate elements, except the headline in an article's opening `header`.

    Boilerplate keywords and `form` tags are ignored on wrappers that contain the headline (or
    `main`) and most of the text.
    """
    char_counts: Counter[TagPath] = Counter()
    for block in blocks:
        char_counts[block.path] += len(block.text)
    headline_containers = {path for path in paths if path.tag in ("h1", "main")}
    for path in reversed(paths[1:]):
        char_counts[path.parent] += char_counts[path]
        if path in headline_containers:
            headline_containers.add(path.parent)

    def is_boilerplate(path: TagPath) -> bool:
        wraps_page = (
            path in headline_containers
            and 2 * char_counts[path] > char_counts[paths[0]]
        )
        has_boilerplate_hint = path.tag == "form" or not _BOILERPLATE_NAMES.isdisjoint(
            path.names
        )
        return path.tag in _BOILERPLATE_TAGS or (
            has_boilerplate_hint and not wraps_page
        )

    boilerplate_ancestors = _find_nearest_ancestors(paths, is_boilerplate)
    articles = (
        path
        for path in paths
        if path.tag == "article" and path not in boilerplate_ancestors
    )
    first_children = {
        next(iter(article.children.values()), None) for article in articles
    }
    return {
        path
        for path, ancestor in boilerplate_ancestors.items()
        if not (
            path.tag == "h1" and ancestor.tag == "header" and ancestor in first_children
        )
    }


def _assign_regions(paths: list[TagPath]) -> dict[TagPath, TagPath]:
    """Map each path to its region. Sections and table cells with child blocks are also regions.

    Inside an article these elements only wrap text, so only a nested article starts a new region.
    """
    article_ancestors = _find_nearest_ancestors(
        paths, lambda path: path.tag == "article"
    )

    def is_region(path: TagPath) -> bool:
        if path in article_ancestors:
            return path.tag == "article"
        return path.tag in _REGION_TAGS or (
            path.tag in ("section", "td") and bool(path.children)
        )

    return _find_nearest_ancestors(paths, is_region)


def _compute_location_weights(
    paths: list[TagPath], candidates: set[TagPath]
) -> dict[TagPath, float]:
    """Down-weight paths outside `article`, falling back to `main`, then the headline's parent."""
    headline_parents = {path.parent for path in candidates if path.tag == "h1"}
    container_rules = [
        (lambda path: path.tag == "article", _OUTSIDE_ARTICLE_WEIGHT),
        (lambda path: path.tag == "main", _OUTSIDE_ARTICLE_WEIGHT),
        (headline_parents.__contains__, _AWAY_FROM_HEADLINE_WEIGHT),
    ]
    for is_container, outside_weight in container_rules:
        if (
            contained_paths := candidates
            & _find_nearest_ancestors(paths, is_container).keys()
        ):
            return {
                path: 1 if path in contained_paths else outside_weight
                for path in candidates
            }
    return dict.fromkeys(candidates, 1)


def _find_nearest_ancestors(
    paths: list[TagPath], predicate: Callable[[TagPath], bool]
) -> dict[TagPath, TagPath]:
    """Map each path to its nearest ancestor-or-self that satisfies `predicate`, if any."""
    ancestors = {}
    for path in paths:
        if predicate(path):
            ancestors[path] = path
        elif path.parent in ancestors:
            ancestors[path] = ancestors[path.parent]
    return ancestors

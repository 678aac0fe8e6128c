"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010)."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourmart.llm.html_lines import Container, Line, parse_lines
from hourmart.llm.tasks import make_text_udf

# Regions with less than this fraction of the top region's dense text are dropped as teasers.
MIN_REGION_SHARE = 0.25
# Sparse lines with more than this fraction of their text in links are treated as navigation.
MAX_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add or replace `text`, extracted from each page's full `html`; see `extract_article_text`.

    Requires no shuffle and preserves all rows, including duplicates. Null HTML yields empty text.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    extract_udf = make_text_udf(
        pages.sparkSession, partial(_extract_article_texts, sigma=sigma), "string"
    )
    return pages.withColumn("text", extract_udf("html"))


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Return the article text, one block per line, with entities decoded and whitespace collapsed.

    Per-line text-to-tag ratios are smoothed with a Gaussian kernel (`sigma` is in lines), then
    clustered into sparse and dense. Character counts exclude links and anything marked up as
    boilerplate, such as menus, ads and comments. The elements enclosing the dense lines form the
    content regions, which are kept in full to preserve headings and short paragraphs.
    """
    lines = parse_lines(html)
    non_link_chars = np.array(
        [len(line.text) - line.link_chars for line in lines]
    ).clip(0)
    ratios = non_link_chars / [max(line.tags, 1) for line in lines]
    if not ratios.any():
        return ""
    # Log-scale the ratios so one very long paragraph cannot form the dense cluster by itself.
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    is_dense = smoothed >= find_cluster_threshold(smoothed)
    in_region = np.zeros(len(lines), bool)
    for region in _find_content_regions(lines, is_dense):
        in_region[region.first : region.end] = True
        _add_title(lines, region, in_region)
    return "\n".join(
        line.text
        for line, dense, is_content in zip(lines, is_dense, in_region)
        if is_content
        and line.text
        and (dense or line.is_heading or not _is_link_heavy(line))
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth `values` with a Gaussian kernel, truncated and renormalized at the array edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    totals = np.convolve(values, kernel)
    weights = np.convolve(np.ones(len(values)), kernel)
    return totals[radius:-radius] / weights[radius:-radius]


def find_cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split minimizing within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_counts = np.arange(1, len(sorted_values))
    deviation_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(deviation_sums**2 / (lower_counts * lower_counts[::-1]))
    ]


def _extract_article_texts(htmls: pa.Array, sigma: float) -> pa.Array:
    return pa.array(
        [extract_article_text(html or "", sigma) for html in htmls.to_pylist()],
        pa.string(),
    )


def _find_content_regions(lines: list[Line], is_dense: np.ndarray) -> list[Container]:
    """Find the containers with dense text, falling back to any text if smoothing left none dense."""
    candidates = [
        i for i, line in enumerate(lines) if line.text and not _is_link_heavy(line)
    ]
    # If the page has explicit article elements, consider only the lines inside them.
    candidates = [i for i in candidates if lines[i].article] or candidates
    region_chars = Counter()
    for i in [i for i in candidates if is_dense[i]] or candidates:
        region_chars[
            lines[i].article or _get_enclosing_container(lines[i].container)
        ] += len(lines[i].text)
    min_chars = MIN_REGION_SHARE * max(region_chars.values(), default=0)
    return [region for region, chars in region_chars.items() if chars >= min_chars]


def _get_enclosing_container(container: Container) -> Container:
    """Resolve a single-line wrapper to its parent, unless the parent is the whole page."""
    is_single_line = container.end - container.first == 1
    if is_single_line and container.parent and container.parent.tag not in ("", "body"):
        return container.parent
    return container


def _add_title(lines: list[Line], region: Container, in_region: np.ndarray) -> None:
    """Include the heading directly above a region, unless the region starts with its own."""
    title_index = region.first - 1
    if (
        title_index >= 0
        and lines[title_index].is_heading
        and not lines[region.first].is_heading
    ):
        in_region[title_index] = True


def _is_link_heavy(line: Line) -> bool:
    return line.link_chars > MAX_LINK_DENSITY * len(line.text)

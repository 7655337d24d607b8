"""Extract the main content of web pages using line-block text density.

Once markup is stripped, an article appears as a dense run of long lines, while menus and notices
are short lines among empty ones. Density is the sum of text lengths over a sliding window of lines.
The article starts where density rises sharply and ends where it drops to zero (Chen, 2010,
"General Web Page Text Extraction Based on the Line Block Distribution Function").
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from ledgertide.llm.html_lines import Line, extract_page_lines
from ledgertide.llm.tasks import limit_arrow_batches
from ledgertide.llm.text import text_or_empty

WINDOW_LINES = 3
# A window is dense if it reaches this fraction of the page's maximum window density.
DENSITY_THRESHOLD_RATIO = 0.3
MAX_LINK_DENSITY = 0.6


def line_lengths(lines: list[Line]) -> np.ndarray:
    """Return the text length that each line contributes to window density.

    If the page marks up its article, lines outside it count as zero. If it does not, or the marked
    region only links to other articles, lines above ``MAX_LINK_DENSITY`` count as zero instead.
    """
    lengths = np.array([len(line.text) for line in lines], np.int64)
    in_article = np.array([line.in_article for line in lines], bool)
    is_prose = [line.link_chars for line in lines] <= MAX_LINK_DENSITY * lengths
    return lengths * (in_article if (in_article & is_prose).any() else is_prose)


def find_main_content_range(
    lengths: np.ndarray, window_lines: int, surge_share: float
) -> range:
    """Return the line range spanning all dense windows, extended to the nearest empty windows."""
    if not lengths.any():
        return range(0)
    # Window i ends at line i. Pad with an empty window on each side.
    densities = np.pad(np.convolve(lengths, np.ones(window_lines, np.int64)), 1)
    dense_indices = (
        np.flatnonzero(densities >= max(1, surge_share * densities.max())) - 1
    )
    gaps = np.flatnonzero(densities == 0) - 1
    gap_before = gaps[gaps < dense_indices[0]][-1]
    gap_after = gaps[gaps > dense_indices[-1]][0]
    return range(gap_before + 1, gap_after - window_lines + 1)


def extract_page_text(
    page: str,
    window_lines: int = WINDOW_LINES,
    surge_share: float = DENSITY_THRESHOLD_RATIO,
) -> str:
    """Return a page's main content in order, one block per line, or an empty string if none."""
    lines = extract_page_lines(page)
    lengths = line_lengths(lines)
    content_range = find_main_content_range(lengths, window_lines, surge_share)
    return "\n".join(lines[i].text for i in content_range if lengths[i])


def extract_main_text(
    pages: DataFrame,
    window_lines: int = WINDOW_LINES,
    surge_share: float = DENSITY_THRESHOLD_RATIO,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html``, and ``n_chars`` in code points.

    Produces one output row per input row without a shuffle, including rows with null or duplicate
    ids. Null, empty or text-free HTML yields an empty string. Long pages are not truncated,
    malformed markup is tolerated, and other columns are ignored.
    """

    @arrow_udf("string")
    def extract_text(html_pages: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(page, window_lines, surge_share)
            for page in html_pages.to_pylist()
        ]
        return pa.array(texts, pa.string())

    limit_arrow_batches(pages.sparkSession)
    extracted = pages.select(
        "page_id", "url", extract_text(text_or_empty("html")).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))

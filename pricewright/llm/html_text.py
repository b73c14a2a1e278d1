"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

Blocks with the same tag path have the same role in a page, and article paths contain long, punctuated text. Text
length and punctuation counts are summed per path, smoothed over related paths, combined into a score and thresholded.
Smoothing retains headlines and short lists along with their surrounding paragraphs.
"""

import re
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import Columns, apply_text_udf, with_struct_fields
from pricewright.llm.html_blocks import Block, Landmark, TagPath, parse_blocks
from pricewright.runtime.layout import repartition_if_small

# Sentence punctuation of the Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?…،؛؟।。、，；：！？]")
_MAX_LINK_DENSITY = 0.7
_OUTSIDE_LANDMARK_WEIGHT = 0.05
_HEADLINE_BONUS = 3


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Extract the main content of each row's ``html`` into a ``text`` column.

    The output has one line per block, with whitespace collapsed and HTML entities decoded. A path counts as content
    if it scores at least ``threshold`` times the page's highest score. Elements marked up as navigation, ads,
    comments, forms or similar boilerplate are always excluded. Null pages and pages without content yield an empty
    string. Each row is parsed independently and in full, in linear time and without a shuffle.
    """

    def extract_batch(html: pa.Array) -> Columns:
        return {
            "text": [
                extract_page_text(page or "", threshold) for page in html.to_pylist()
            ]
        }

    return with_struct_fields(
        repartition_if_small(pages),
        apply_text_udf(extract_batch, "text string", F.make_valid_utf8("html")),
    )


def extract_page_text(page: str, threshold: float = 0.4) -> str:
    paths, blocks = parse_blocks(page)
    path_index = {path: i for i, path in enumerate(paths)}
    ratios, is_link_list = _compute_path_ratios(path_index, blocks)
    is_headline = np.array([path.tag == "h1" for path in paths]) & (ratios[:, 0] > 0)
    scores = _combine_ratios(
        _smooth_ratios(path_index, np.column_stack((ratios, is_headline)))
    )
    is_content = (scores >= threshold) & ~is_link_list
    selected = [
        i for i, block in enumerate(blocks) if is_content[path_index[block.path]]
    ]
    if selected and not any(blocks[i].path.tag == "h1" for i in selected):
        # The headline is often one or two containers above the body text, so use a lower threshold for it.
        preceding_h1s = (
            i for i in reversed(range(selected[0])) if blocks[i].path.tag == "h1"
        )
        selected[:0] = [
            i
            for i in islice(preceding_h1s, 1)
            if scores[path_index[blocks[i].path]] >= threshold / 4
        ]
    return "\n".join(blocks[i].text for i in selected)


def _compute_path_ratios(
    path_index: dict[TagPath, int], blocks: list[Block]
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-path length and punctuation (total, per block and per container) and a high-link-density mask.

    An article's paragraphs share one container, whereas each teaser or user comment has its own.
    """
    totals = np.zeros((len(path_index), 4))
    n_containers = []
    for path, text, link_length in blocks:
        totals[path_index[path]] += (
            1,
            len(text),
            link_length * (not path.is_heading),
            len(_PUNCTUATION.findall(text)),
        )
    for path in path_index:
        n_containers.append(
            n_containers[path_index[path.parent]] if path.is_prose else path.n_elements
        )
    n_blocks, text_lengths, link_lengths, punctuation = totals.T
    is_link_list = link_lengths > _MAX_LINK_DENSITY * text_lengths
    sums = np.stack((text_lengths - link_lengths, punctuation)) * ~is_link_list
    # If the page has an article or main landmark, heavily down-weight the text outside it.
    landmarks = np.array([path.landmark for path in path_index])
    sums[
        :, landmarks < landmarks[sums[0] > 0].max(initial=0)
    ] *= _OUTSIDE_LANDMARK_WEIGHT
    return (
        np.vstack((sums, sums / np.maximum(n_blocks, 1), sums / n_containers)).T,
        is_link_list,
    )


def _combine_ratios(features: np.ndarray) -> np.ndarray:
    """Score paths by the geometric mean of the three ratios, boosted near a headline and scaled to a maximum of 1."""
    scaled = features / np.maximum(features.max(axis=0), 1e-9)
    lengths = scaled[:, 0:6:2]
    punctuation = scaled[:, 1:6:2]
    headline_proximity = scaled[:, 6]
    scores = np.cbrt((lengths + np.sqrt(lengths * punctuation)).prod(axis=1)) * (
        1 + _HEADLINE_BONUS * headline_proximity
    )
    return scores / max(scores.max(), 1e-9)


def _smooth_ratios(path_index: dict[TagPath, int], ratios: np.ndarray) -> np.ndarray:
    """Add all other paths' ratios to each path, decayed per tree edge, in one bottom-up and one top-down pass."""
    edges = [
        (i, path_index[path.parent], _compute_parent_weight(path))
        for path, i in path_index.items()
        if path.parent
    ]
    smoothed = ratios.copy()
    for child, parent, weight in reversed(edges):
        smoothed[parent] += weight * smoothed[child]
    for child, parent, weight in edges:
        smoothed[child] = weight * smoothed[parent] + (1 - weight**2) * smoothed[child]
    return smoothed


def _compute_parent_weight(path: TagPath) -> float:
    """Return the smoothing weight between a path and its parent: lower for containers, and lowest for named ones."""
    if path.is_prose or path.parent.landmark == Landmark.ARTICLE:
        return 1.0
    if path.tag in ("header", "section") or not path.names:
        return 0.8 if path.landmark else 0.5
    return 0.25

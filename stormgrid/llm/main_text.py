"""Extract a page's main text with a conditional random field (CRF) over its DOM tree.

Each node is classified as content or boilerplate. Its features define a unary potential, and a
pairwise potential encourages it to share its parent's label. Sum-product inference computes each
node's marginal, and text nodes with a content probability above 0.5 form the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from stormgrid.llm.batches import is_run_start, slice_by_bytes, to_python_strings
from stormgrid.llm.descent import descend
from stormgrid.llm.forest import Forest
from stormgrid.llm.page_tree import MarkupHint, Node, parse_page
from stormgrid.llm.tables import sample_by_hash, materialize

# Maximum number of labelled pages used for training.
SAMPLE_SIZE = 400

# Means of the Gaussian prior on the weights. They dominate where the training data has no signal.
FEATURE_PRIORS = {
    "bias": -3.0,
    "in_clutter": -14.0,
    "in_landmark": 5.0,
    "in_densest": 5.0,
    "beside_densest": 0.5,
    "in_headline": 4.0,
    "link_density": -9.0,
    "log_length": 0.3,
    "ends_sentence": 0.3,
}
EDGE_PRIORS = {"to_text": 1.5, "to_element": 1.0, "to_region": 0.0}

_PRECISION, _STEPS, _LEARNING_RATE = 2.0, 40, 0.2

# When scoring containers, non-link text length is multiplied by this factor for each content
# signal: a content markup hint, an enclosing article element, and a container with a headline.
_PER_SIGN = 4

# A unary potential of this magnitude clamps a node to its label.
_CLAMP_LOG_ODDS = 1e3

_WHITE_SPACE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")


class PageForest:
    """A batch of DOM trees stored as one forest. Set ``blind`` to ignore markup hints."""

    def __init__(self, pages: list[list[Node]], blind: bool = False) -> None:
        sizes = [len(nodes) for nodes in pages]
        self.roots = np.cumsum(sizes) - sizes
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.nodes = Node(*zip(*(node for nodes in pages for node in nodes)))
        self.forest = Forest(
            self.roots[self.page] + self.nodes.parent, np.array(self.nodes.depth)
        )
        self._tags, self._hints = np.array(self.nodes.tag, "U12"), np.array(
            self.nodes.hint
        )
        if blind:
            self._hints[:] = MarkupHint.NONE
        self._texts = [text.strip() for text in self.nodes.text]
        self._lengths = np.array([len(text) for text in self._texts])
        self._linked = np.array(self.nodes.linked)
        self._prose = np.maximum(self._lengths - self._linked, 0)
        self._is_article = (self._tags == "article") & (
            self._hints == MarkupHint.CONTENT
        )
        self._is_clutter = self._clutter()
        self._in_clutter = self.forest.within(self._is_clutter)

    def design(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the design matrix and the type of each node's parent edge.

        Columns follow the order of ``FEATURE_PRIORS``; edge types index into ``EDGE_PRIORS``.
        """
        forest, is_text = self.forest, self._tags == ""
        is_densest = self._densest()
        is_landmark = self._landmark_around(is_densest)
        is_densest_parent = self._marking(forest.parents[is_densest])
        lengths = forest.sum_below(self._lengths)
        columns = {
            "bias": np.ones(len(lengths)),
            "in_clutter": self._in_clutter,
            "in_landmark": forest.within(is_landmark),
            "in_densest": forest.within(is_densest),
            "beside_densest": forest.within(is_densest_parent),
            "in_headline": forest.within(is_densest_parent)
            & forest.within(self._tags == "h1"),
            "link_density": (forest.sum_below(self._linked) / np.maximum(lengths, 1))
            ** 2,
            "log_length": is_text * np.clip(np.log1p(self._lengths) - 4, -2, 2),
            "ends_sentence": [
                text.endswith((".", "!", "?", "。")) for text in self._texts
            ],
        }
        is_region_root = self._is_clutter | is_landmark | is_densest
        edge_types = np.where(is_text, 0, 1 + is_region_root)
        return np.column_stack([columns[name] for name in FEATURE_PRIORS]), edge_types

    def texts(self, mask: np.ndarray) -> list[str]:
        """Concatenate each page's text nodes selected by ``mask``, one line per block."""
        lines_by_page = [[] for _ in self.roots]
        for page, _, line in self._lines(mask):
            lines_by_page[page].append(line)
        return ["\n".join(lines) for lines in lines_by_page]

    def in_sole_article(self) -> np.ndarray:
        """Return a mask of non-boilerplate ``article`` nodes on pages with exactly one article."""
        is_article = self._is_article & ~self._in_clutter
        has_single_article = np.bincount(self.page, is_article)[self.page] == 1
        return self.forest.within(is_article) & has_single_article & ~self._in_clutter

    def labels(self, main_texts: list[str]) -> np.ndarray:
        """Label text nodes 1 if their line is in the main text, -1 if not, and 0 if unknown.

        Elements stay unlabelled, as do lines that occur more often in the page than its main text.
        """
        target_counts = [
            Counter(map(_normalize_whitespace, text.split("\n"))) for text in main_texts
        ]
        lines = list(self._lines(np.ones(len(self.page), dtype=bool)))
        line_counts = Counter((page, line) for page, _, line in lines)
        labels = np.zeros(len(self.page))
        for page, nodes, line in lines:
            target_count = target_counts[page][line]
            labels[nodes] = (
                target_count >= line_counts[page, line] if target_count else -1
            )
        return labels

    def _lines(self, mask: np.ndarray) -> Iterable[tuple[int, list[int], str]]:
        pages = self.page.tolist()
        text_nodes = np.flatnonzero(mask & (self._tags == "")).tolist()
        for (page, _), group in groupby(
            text_nodes, lambda node: (pages[node], self.nodes.block[node])
        ):
            nodes = list(group)
            line = _normalize_whitespace(
                "".join(self.nodes.text[node] for node in nodes)
            )
            if line.strip():
                yield page, nodes, line

    def _clutter(self) -> np.ndarray:
        """Return a mask of boilerplate elements, excluding page wrappers and article headers."""
        prose_lengths = self.forest.sum_below(self._prose)
        has_h1_or_main = self.forest.sum_below(np.isin(self._tags, ["h1", "main"])) > 0
        is_wrapper = (2 * prose_lengths > prose_lengths[self.roots[self.page]]) & (
            self._tags != "header"
        )
        is_exempt = has_h1_or_main & (is_wrapper | self.forest.within(self._is_article))
        return (self._hints == MarkupHint.CLUTTER) & ~is_exempt

    def _densest(self) -> np.ndarray:
        """Return a mask of each page's highest-scoring container.

        The score is its own weighted non-link text length plus half that of its child containers.
        """
        forest, size = self.forest, len(self.page)
        is_content = self._hints == MarkupHint.CONTENT
        is_container = (
            np.array(self.nodes.is_container) | is_content
        ) & ~self._is_paragraph()
        container = forest.nearest(is_container)[forest.parents]
        has_headline = self._marking(
            container[(self._tags == "h1") & ~self._in_clutter]
        )
        num_signals = sum(
            map(forest.within, (is_content, self._is_article, has_headline))
        )
        base_scores = np.bincount(
            container, self._prose * _PER_SIGN**num_signals * ~self._in_clutter, size
        )
        scores = (
            base_scores
            + np.bincount(container, base_scores * (container != np.arange(size)), size)
            / 2
        )
        order = np.lexsort((-scores, self.page))
        return self._marking(order[is_run_start(self.page[order])]) & (scores > 0)

    def _is_paragraph(self) -> np.ndarray:
        """Return a mask of adjacent siblings with one text node each and the same tag and style."""
        is_text = self._lengths > 0
        candidates = np.flatnonzero((self.forest.sum_below(is_text) == 1) & ~is_text)
        text_positions = np.cumsum(is_text)[candidates].tolist()
        parents = self.forest.parents.tolist()
        tags = self.nodes.tag
        styles = self.nodes.style
        keys = [
            (parents[node], tags[node], styles[node]) for node in candidates.tolist()
        ]
        entries = list(zip(keys, text_positions))
        lookup = set(entries)
        has_sibling = [
            (key, pos - 1) in lookup or (key, pos + 1) in lookup for key, pos in entries
        ]
        return self._marking(candidates[np.array(has_sibling, dtype=bool)])

    def _landmark_around(self, is_densest: np.ndarray) -> np.ndarray:
        """Return a mask of the densest container's enclosing article, else its content element."""
        is_landmark = self._hints == MarkupHint.CONTENT
        article = self.forest.nearest(self._is_article)[is_densest]
        fallback = self.forest.nearest(is_landmark)[is_densest]
        return (
            self._marking(np.where(self._is_article[article], article, fallback))
            & is_landmark
        )

    def _marking(self, nodes: np.ndarray) -> np.ndarray:
        return np.bincount(nodes, minlength=len(self.page)) > 0


class ContentModel(NamedTuple):
    """CRF weights, ordered as ``FEATURE_PRIORS`` then ``EDGE_PRIORS`` and defaulting to them."""

    weights: np.ndarray = np.array([*FEATURE_PRIORS.values(), *EDGE_PRIORS.values()])

    def marginals(self, page_forest: PageForest) -> np.ndarray:
        """Return each node's marginal probability of being content."""
        return page_forest.forest.marginals(*self.potentials(*page_forest.design()))[0]

    def potentials(
        self, features: np.ndarray, edge_types: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unary_weights, pairwise_weights = np.split(self.weights, [len(FEATURE_PRIORS)])
        return (
            np.einsum("nf,f->n", features, unary_weights),
            pairwise_weights[edge_types],
        )


def label_by_markup(pages: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Generate weak labels for an unlabelled corpus from its ``article`` markup.

    Samples about ``sample_size`` pages and returns ``html`` and ``main_text`` for those with
    exactly one ``article`` element, provided it contains text.
    """
    sampled = (
        sample_by_hash(pages.select("html"), "html", sample_size)
        .select("html")
        .distinct()
    )
    labelled = sampled.withColumn(
        "main_text", _extract_selected_text(PageForest.in_sole_article)
    )
    return materialize(labelled).filter(col("main_text") != "")


def train_content_model(
    labelled: DataFrame, sample_size: int = SAMPLE_SIZE
) -> ContentModel:
    """Fit MAP weights to predict ``main_text`` from ``html``, marginalising over element states.

    The data is augmented with a copy of each page without markup hints, so the model does not rely
    on them. Rows with a null in either column are dropped; if none remain, the prior is returned.
    """
    sampled = sample_by_hash(
        labelled.select("html", "main_text").dropna(), "html", sample_size
    )
    training_rows = (
        sampled.distinct().orderBy("lot", "main_text").limit(sample_size).collect()
    )
    if not training_rows:
        return ContentModel()
    pages = [parse_page(row.html) for row in training_rows]
    views = PageForest(pages), PageForest(pages, blind=True)
    forest = views[0].forest
    designs = [view.design() for view in views]
    evidence = _CLAMP_LOG_ODDS * views[0].labels(
        [row.main_text for row in training_rows]
    )
    prior = ContentModel().weights

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        grad = _PRECISION * (weights - prior)
        for features, edge_types in designs:
            unary, pairwise = ContentModel(weights).potentials(features, edge_types)
            expected = np.array(forest.marginals(unary, pairwise))
            unary_grad, pairwise_grad = expected - forest.marginals(
                unary + evidence, pairwise
            )
            grad += np.append(
                unary_grad @ features,
                np.bincount(edge_types, pairwise_grad, len(EDGE_PRIORS)),
            )
        return grad

    return ContentModel(descend(compute_gradient, prior, _STEPS, _LEARNING_RATE))


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add a ``text`` column with the main text of each row's full ``html``, without a shuffle.

    Blocks appear in document order, one per line, with whitespace collapsed. Null or empty pages,
    and pages without main content, yield an empty string. An existing ``text`` column is replaced.
    """
    return pages.withColumn(
        "text",
        _extract_selected_text(lambda page_forest: model.marginals(page_forest) > 0.5),
    )


def _extract_selected_text(select_nodes: Callable[[PageForest], np.ndarray]) -> Column:
    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for row_slice in slice_by_bytes(pages):
            page_forest = PageForest(
                [parse_page(html) for html in to_python_strings(pages[row_slice])]
            )
            texts += page_forest.texts(select_nodes(page_forest))
        return pa.array(texts, pa.string())

    return extract("html")


def _normalize_whitespace(text: str) -> str:
    return _WHITE_SPACE.sub(" ", text).strip(" ")

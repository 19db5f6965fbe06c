"""Feature extraction for HTML text blocks and Viterbi decoding to select the main content."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress, islice

import pyarrow as pa

from tellerlake.llm.tasks.dom import ARTICLE, Block, Element, Page

TRAINING_BLOCKS = 128

_BOILERPLATE_WEIGHT = 0.02
_HEADLINE_WEIGHT = 8
_ANCESTOR_LEVELS = 4
_CONTAINERS = frozenset(
    "article aside body center div form main page section td".split()
)
_CHAIN_SCHEMA = pa.schema(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
)


@dataclass(frozen=True)
class LinearChainCRF:
    """A keep/drop block classifier with feature weights for "keep" and label transition scores."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def main_text(self, html: str | None) -> str:
        page = Page(html)
        scores = [
            sum(self.weights.get(name, 0) for name in names) for names in features(page)
        ]
        return "\n".join(
            block.text for block in compress(page.blocks, self.decode(scores))
        )

    def decode(self, scores: Sequence[float]) -> list[bool]:
        """Return the best label sequence (the Viterbi path), given each block's keep score."""
        (drop_drop, drop_keep), (keep_drop, keep_keep) = self.transitions
        drop_score = 0.0
        keep_score = sum(scores[:1])
        backpointers = []
        for score in scores[1:]:
            to_drop = (drop_score + drop_drop, keep_score + keep_drop)
            to_keep = (drop_score + drop_keep, keep_score + keep_keep)
            backpointers.append((to_drop[1] > to_drop[0], to_keep[1] > to_keep[0]))
            drop_score = max(to_drop)
            keep_score = max(to_keep) + score
        labels = [keep_score > drop_score] if scores else []
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def features(page: Page) -> list[list[str]]:
    """Return the names of the active features for each block."""
    if not page.blocks:
        return []
    headline_index = _find_headline(page)
    container = _find_main_container(page.blocks, headline_index)
    paragraph = _typical_paragraph(page.blocks[container.first : container.stop])
    anchor = page.blocks[headline_index].element if headline_index >= 0 else paragraph
    anchor_ancestors = list(islice(anchor.and_ancestors(), _ANCESTOR_LEVELS))

    def extract_block_features(index: int, block: Block) -> list[str]:
        element = block.element
        named = block.element.named
        text = block.text
        position = (
            "in"
            if container.holds(index)
            else "before" if index < container.first else "after"
        )
        link_density_bin = -(-4 * block.linked_chars // len(text))
        wraps_container = named.depth <= container.depth and named.holds(
            container.first
        )
        headline_order = (
            (index > headline_index) - (index < headline_index)
            if headline_index >= 0
            else None
        )
        levels_up = sum(not ancestor.holds(index) for ancestor in anchor_ancestors)
        levels_down = min(element.depth - anchor.depth + levels_up, _ANCESTOR_LEVELS)
        paragraph_match = (
            f"{element.tag == paragraph.tag}:{element.path == paragraph.path}"
        )
        return [
            "block",
            f"tag:{element.tag}",
            f"parent:{element.parent and element.parent.tag}",
            *(f"ancestor:{tag}" for tag in sorted(element.tags)),
            *(f"within:{region}" for region in sorted(element.regions - {None})),
            f"region:{named.region}",
            f"region:{named.region}:{wraps_container}:{named.holds(headline_index)}",
            f"clutter:{_is_boilerplate(element)}:{wraps_container and named is not container}",
            f"article:{bool(element.article)}:{element.article is anchor.article}",
            f"own_article:{element.article is anchor.article}",
            f"core:{position}",
            f"core:{position}:{named.region}",
            f"core:{position}:depth:{max(-1, min(element.depth - container.depth, 3))}",
            f"core:{position}:links:{link_density_bin}",
            f"core:{position}:like:{paragraph_match}:{element.tag in _CONTAINERS}",
            f"headline:{headline_order}",
            f"headline:{headline_order}:up:{levels_up}:down:{levels_down}",
            f"words:{min(text.count(' '), 127).bit_length()}",
            f"links:{link_density_bin}",
            f"sentence:{text[-1] in '.!?'}",
            f"copyright:{'©' in text}",
            f"last:{index == len(page.blocks) - 1}:{element.path == paragraph.path}:{'©' in text}",
        ]

    return [
        extract_block_features(index, block) for index, block in enumerate(page.blocks)
    ]


def landmark_text(html: str | None) -> str | None:
    """Return the non-boilerplate text of the article element containing the headline, or None.

    Other article elements may well be teasers or comments, so they are not used for labelling.
    """
    page = Page(html)
    headline_index = _find_headline(page)
    if headline_index < 0 or not (
        article := page.blocks[headline_index].element.article
    ):
        return None
    article_blocks = (
        block for block in page.blocks if block.element.article is article
    )
    return "\n".join(
        block.text for block in article_blocks if not _is_boilerplate(block.element)
    )


def labelled_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield training sequences, labelling a block "keep" if it equals the next line of ``text``."""
    for batch in batches:
        sequences = {"features": [], "labels": []}
        for html, text in zip(batch["html"].to_pylist(), batch["text"].to_pylist()):
            page = Page(html)
            lines = (text or "").split("\n")[::-1]
            labels = []
            for block in page.blocks:
                labels.append([block.text] == lines[-1:])
                if labels[-1]:
                    lines.pop()
            sequences["features"] += batched(features(page), TRAINING_BLOCKS)
            sequences["labels"] += batched(labels, TRAINING_BLOCKS)
        yield pa.record_batch(sequences, schema=_CHAIN_SCHEMA)


def _is_boilerplate(element: Element) -> bool:
    """Return whether the markup indicates boilerplate. An h1 in the article's header is exempt."""
    if element.regions & {"comments", "advert"} or "aside" in element.tags:
        return True
    if element.named.region == "header" and element.tag == "h1":
        return ARTICLE not in element.regions
    return element.named.region not in (None, ARTICLE)


def _find_headline(page: Page) -> int:
    """Return the block index of the most likely article headline, or -1 if there is none.

    If the headline appears in the page title or inside an article element, ``page`` is mutated so
    that the enclosing elements no longer count as boilerplate.
    """
    candidates = [
        (
            block.text not in page.title,
            _is_boilerplate(block.element),
            block.element.tag,
            index,
        )
        for index, block in enumerate(page.blocks)
        if block.element.tag in ("h1", "h2") and block.linked_chars < len(block.text)
        if block.element.tag == "h1" or block.text in page.title
    ]
    if not candidates:
        return -1
    missing_from_title, *_, index = min(candidates)
    if not missing_from_title or page.blocks[index].element.article:
        page.disregard_names_around(page.blocks[index])
    return index


def _typical_paragraph(blocks: Sequence[Block]) -> Element:
    """Return an element whose DOM path has the highest total content score."""
    path_scores: Counter[int] = Counter()
    for block in blocks:
        path_scores[block.element.path] += _content_score(block)
    return max(
        (block.element for block in blocks),
        key=lambda element: path_scores[element.path],
    )


def _content_score(block: Block) -> float:
    is_boilerplate = _is_boilerplate(block.element) or block.text.startswith("©")
    return (len(block.text) - block.linked_chars) * (
        _BOILERPLATE_WEIGHT if is_boilerplate else 1
    )


def _find_main_container(blocks: Sequence[Block], headline_index: int) -> Element:
    """Return the container with the best depth-weighted content score, boosting the headline's."""
    scores: Counter[Element] = Counter()
    for block in blocks:
        score = _content_score(block)
        for element in islice(block.element.and_ancestors(), _ANCESTOR_LEVELS):
            is_leaf = element is block.element and element.stop - element.first == 1
            if not element.parent or element.tag in _CONTAINERS and not is_leaf:
                scores[element] += score
                score /= 2
    headline_containers = (
        element for element in scores if element.holds(headline_index)
    )
    multi_block_containers = [
        element for element in headline_containers if element.stop - element.first > 1
    ]
    if multi_block_containers:
        scores[
            max(multi_block_containers, key=lambda element: element.depth)
        ] *= _HEADLINE_WEIGHT
    return max(scores, key=scores.get, default=blocks[0].element)

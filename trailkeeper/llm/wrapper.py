"""Wrapper induction: merge a site's page trees by simple tree matching (Yang, 1991) and extract article text."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from operator import add

import numpy as np

from trailkeeper.llm.page_tree import Node

# Distinct pages that must share a slot's text for it to count as template text, even if most use another layout.
_MIN_EVIDENCE_PAGES = 5

# Fraction of a slot's pages that must contain a block for it to be stripped from otherwise variable text.
_FIXED_BLOCK_SHARE = 0.9

# A child with at least this fraction of its parent's variable text is assumed to contain the article.
_DOMINANT_SHARE = 2 / 3

# A child with the title and this ratio of variable text to title text also qualifies, regardless of comment length.
_BODY_TO_TITLE_RATIO = 4

# Maximum alignment table cells kept in memory. Rows of larger tables are recomputed on demand.
_HELD_CELLS = 1 << 25

# After boilerplate removal, subtrees below this depth are flattened to their leaves to bound recursion depth.
_MAX_DEPTH = 64

Pairs = list[tuple[Node, "Slot"]]


@dataclass(eq=False, slots=True)
class Slot:
    """A wrapper tree node, with statistics aggregated over all page nodes aligned to it."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    varying: int = 0
    linked: int = 0
    in_title: int = 0

    @property
    def weight(self) -> float:
        """Average number of variable, non-link characters per page in this slot."""
        return self.varying / max(self.pages, 1)

    def content(self, leaf: Node, total_pages: int) -> list[str]:
        """Return the blocks of `leaf` that are not template text in this slot."""
        matches = self.texts[tuple(leaf.blocks)]
        if matches > max(1, self.pages / 2) and (
            matches >= _MIN_EVIDENCE_PAGES or matches > total_pages / 2
        ):
            return []
        template_threshold = max(_MIN_EVIDENCE_PAGES, _FIXED_BLOCK_SHARE * self.pages)
        return [
            block for block in leaf.blocks if self.texts[block] < template_threshold
        ]


def match_trees(node: Node, slot: Slot) -> Pairs:
    """Return a maximum matching of same-label nodes that preserves parents and sibling order, for any tree width."""
    if node.label != slot.label:
        return []
    labels = {child.label for child in node.children} & {
        child.label for child in slot.children
    }
    nodes = [child for child in node.children if child.label in labels]
    slots = [child for child in slot.children if child.label in labels]
    is_unambiguous = len(nodes) == len(slots) == len(labels) and all(
        a.label == b.label for a, b in zip(nodes, slots)
    )
    pairs = [(node, slot)]
    for child, child_slot in (
        zip(nodes, slots) if is_unambiguous else _align_siblings(nodes, slots)
    ):
        pairs += match_trees(child, child_slot)
    return pairs


def _align_siblings(nodes: list[Node], slots: list[Slot]) -> Pairs:
    """Return the order-preserving sibling alignment with the highest total match score."""
    table = _Peers([Slot("", slots)])
    pairs, remaining = [], len(slots)
    for node, (match_mask, skip_mask) in zip(
        nodes, table.choices(nodes, table.empty_row)
    ):
        while remaining and not match_mask[remaining] and not skip_mask[remaining]:
            remaining -= 1
        if remaining and match_mask[remaining]:
            pairs.append((node, slots[-remaining]))
            remaining -= 1
    return pairs


class _Peers:
    """Same-label slots whose alignment tables are concatenated to score a node against all of them at once.

    Each slot has one column for the empty sequence, then one per child in reverse order. Its scores are offset
    to exceed all cells to their left, so a row's cumulative maximum never carries over between slots.
    """

    def __init__(self, slots: list[Slot]):
        self._slots = slots
        widths = [len(slot.children) + 1 for slot in slots]
        self.empty_row = np.repeat(np.arange(len(slots), dtype=np.int64) << 32, widths)
        self._ends = np.cumsum(widths) - 1

    @cached_property
    def _below(self) -> dict[str, tuple[np.ndarray, "_Peers"]]:
        """Mapping from each child label to its column indices and child slots."""
        children = [
            child for slot in self._slots for child in (None, *reversed(slot.children))
        ]
        columns = defaultdict(list)
        for column, child in enumerate(children):
            if child:
                columns[child.label].append(column)
        return {
            label: (np.array(cols), _Peers([children[i] for i in cols]))
            for label, cols in columns.items()
        }

    @cached_property
    def _holders(self) -> dict[tuple[str, ...], list[int]]:
        """Inverted index from leaf text to the indices of the slots it has appeared in."""
        indices_by_text = defaultdict(list)
        for index, slot in enumerate(self._slots):
            for text in slot.texts:
                if isinstance(text, tuple):
                    indices_by_text[text].append(index)
        return indices_by_text

    def worth(self, node: Node) -> np.ndarray:
        """Score `node` against each slot by the size of their maximum matching.

        A matched leaf counts twice if its text has appeared in the slot, which disambiguates similar siblings.
        """
        if node.blocks:
            scores = np.ones(len(self._slots), np.int64)
            scores[self._holders.get(tuple(node.blocks), [])] = 2
            return scores
        return (
            1
            + (self._first_row(node.children, self.empty_row) - self.empty_row)[
                self._ends
            ]
        )

    def choices(
        self, nodes: list[Node], row: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (match, skip) traceback masks for each node. `row` holds the scores of the subsequent nodes."""
        if len(nodes) > 1 and len(nodes) * len(row) > _HELD_CELLS:
            mid = len(nodes) // 2
            yield from self.choices(nodes[:mid], self._first_row(nodes[mid:], row))
            yield from self.choices(nodes[mid:], row)
            return
        masks = []
        for node in reversed(nodes):
            best_scores, match_scores = self._row_above(node, row)
            masks.append((best_scores == match_scores, best_scores == row))
            row = best_scores
        yield from reversed(masks)

    def _first_row(self, nodes: list[Node], row: np.ndarray) -> np.ndarray:
        for node in reversed(nodes):
            if node.label in self._below:
                row, _ = self._row_above(node, row)
        return row

    def _row_above(self, node: Node, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the row preceding `row`: each column's best score, and its score if `node` is matched there."""
        columns, peers = self._below[node.label]
        match_scores = np.full_like(row, -1)
        match_scores[columns] = row[columns - 1] + peers.worth(node)
        return np.maximum.accumulate(np.maximum(row, match_scores)), match_scores


def extract_articles(pages: Sequence[Node]) -> list[str]:
    """Induce a wrapper from the `pages` of a single site and return each page's article text."""
    wrapper = Slot("")
    alignments, seen = [], set()
    for root in pages:
        _remove_boilerplate(root)
        _flatten_deep_nodes(root)
        slots = dict(match_trees(root, wrapper))
        _insert_unmatched(root, slots)
        alignments.append(slots)
        leaves = [
            (slot, tuple(node.blocks)) for node, slot in slots.items() if node.blocks
        ]
        # Count duplicate pages once, or their article would be mistaken for template text.
        if (texts := frozenset(text for _, text in leaves)) not in seen:
            seen.add(texts)
            for slot in set(slots.values()):
                slot.pages += 1
            for slot, text in {
                (slot, text) for slot, blocks in leaves for text in (blocks, *blocks)
            }:
                slot.texts[text] += 1

    contents = [
        {n: slot.content(n, wrapper.pages) for n, slot in slots.items() if n.blocks}
        for slots in alignments
    ]
    for root, slots, content in zip(pages, alignments, contents):
        _accumulate_slot_weights(root, slots, content)
    return [
        "\n".join(_extract_article_blocks(*page))
        for page in zip(pages, alignments, contents)
    ]


def _remove_boilerplate(root: Node) -> None:
    """Remove nodes marked as boilerplate, such as menus and adverts, unless they wrap the article."""
    nodes, nodes_with_main = list(root.walk()), set()
    for node in reversed(nodes):
        if node.tag == "main" or not nodes_with_main.isdisjoint(node.children):
            nodes_with_main.add(node)

    def contains_article(child: Node) -> bool:
        share = child.characters / max(root.characters, 1)
        is_page_form = (
            child.tag == "form"
            and share > 0.9
            and any(inner.children for inner in child.children)
        )
        return (
            is_page_form or (child.in_title and share > 0.5) or child in nodes_with_main
        )

    for node in nodes:
        node.children = [
            child
            for child in node.children
            if not child.furniture or contains_article(child)
        ]


def _flatten_deep_nodes(root: Node) -> None:
    level = [root]
    for _ in range(_MAX_DEPTH):
        level = [child for node in level for child in node.children if child.children]
    for node in level:
        node.children = [leaf for leaf in node.walk() if leaf.blocks]


def _insert_unmatched(node: Node, slots: dict[Node, Slot]) -> None:
    """Insert a new wrapper slot for each unmatched node, after the slot of its left sibling."""
    parent, position = slots[node], 0
    for child in node.children:
        if child not in slots:
            slots[child] = Slot(child.label)
            parent.children.insert(position, slots[child])
        position = parent.children.index(slots[child], position) + 1
        _insert_unmatched(child, slots)


def _accumulate_slot_weights(
    node: Node, slots: dict[Node, Slot], content: dict[Node, list[str]]
) -> tuple[int, int, int]:
    """Add each subtree's variable character counts to its slot and return them as (non-link, link, title)."""
    size = sum(map(len, content.get(node, ())))
    linked = min(node.linked, size)
    in_title = min(node.in_title, size)
    plain = size - linked
    for child in node.children:
        plain, linked, in_title = map(
            add,
            (plain, linked, in_title),
            _accumulate_slot_weights(child, slots, content),
        )
    slots[node].varying += plain
    slots[node].linked += linked
    slots[node].in_title += in_title
    return plain, linked, in_title


def _extract_article_blocks(
    root: Node, slots: dict[Node, Slot], content: dict[Node, list[str]]
) -> list[str]:
    """Return the article's variable blocks without link lists, falling back to all text in a semantic container."""

    def iter_blocks(nodes: Sequence[Node]) -> Iterator[str]:
        for node in nodes:
            if (
                node.blocks
                or node.in_title
                or slots[node].linked <= slots[node].varying
            ):
                yield from content.get(node, ())
                yield from iter_blocks(node.children)

    container = _find_semantic_container(root, slots)
    article_blocks = list(iter_blocks(_find_article_nodes(container, slots)))
    if not article_blocks and container is not root:
        return [block for node in container.walk() for block in node.blocks]
    return article_blocks


def _find_semantic_container(root: Node, slots: dict[Node, Slot]) -> Node:
    """Return the page's only `main` or `article` element if it has the title or most of the text, else `root`."""
    node = root
    for tag in ("main", "article"):
        matches = [inner for inner in node.walk() if inner.tag == tag]
        if len(matches) == 1:
            inner, outer = slots[matches[0]], slots[node]
            node = (
                matches[0]
                if inner.in_title
                or not outer.in_title
                or inner.weight >= outer.weight / 2
                else node
            )
    return node


def _find_article_nodes(node: Node, slots: dict[Node, Slot]) -> list[Node]:
    """Return the range of siblings that contains the title and most variable text across the site's pages.

    Rotating teasers and comments also vary between pages, but fall outside this range.
    """
    varying = [child for child in node.children if slots[child].weight]
    if node.tag == "article" or not varying:
        return node.children
    largest = max(varying, key=lambda child: slots[child].weight)
    is_dominant = slots[largest].weight >= _DOMINANT_SHARE * sum(
        slots[child].weight for child in varying
    )
    # Comments are lists of containers, so a dominant node of mostly direct text is the body, even after a long lead.
    is_body = (
        is_dominant
        and sum(leaf.characters for leaf in largest.children if leaf.blocks)
        > largest.characters / 2
    )
    titled = [
        child
        for child in varying
        if slots[child].in_title and (child is largest or not is_body)
    ]
    articles = [
        child
        for child in titled
        if slots[child].varying >= _BODY_TO_TITLE_RATIO * slots[child].in_title
    ]
    body = max(articles, key=lambda child: slots[child].weight, default=largest)
    if not articles and not is_dominant:
        return node.children
    indices = [
        index
        for index, child in enumerate(node.children)
        if slots[child].weight
        and (
            child.blocks
            or slots[child].in_title
            or (child.label == body.label and not articles)
        )
    ]
    if len(indices) == 1 and not body.blocks:
        return _find_article_nodes(body, slots)
    return node.children[indices[0] : None if body.blocks else indices[-1] + 1]

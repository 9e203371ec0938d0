"""Node features for the tree model, derived from markup, text and position in the page."""

import math

import numpy as np

from roomtally.llm.extraction.dom import BLOCK_TAGS, HIDDEN, ROLE_WORDS, TEXT, Forest
from roomtally.llm.extraction.tree_model import TreeModel, Trees, group_by_depth
from roomtally.llm.support import arrays

# Node states: the text in the subtree is all boilerplate (FURNITURE), mixed, or all content.
FURNITURE, MIXED, CONTENT = range(3)

_TAG_CODES = {tag: code for code, tag in enumerate([TEXT, *BLOCK_TAGS])}
_SECTIONING_CODES = [
    _TAG_CODES[tag] for tag in "main article section nav aside header footer".split()
]

# Every role after "content" is boilerplate.
_ROLE_ORDER = dict.fromkeys(["", "content", *ROLE_WORDS, HIDDEN])
_ROLE_CODES = {role: code for code, role in enumerate(_ROLE_ORDER)}
_CONTENT_ROLE = _ROLE_CODES["content"]

# A node's position relative to the main block, which is the one with the most prose on the page.
_BEFORE, _JUST_BEFORE, _INSIDE, _JUST_AFTER, _AFTER, _AROUND = range(6)

_LENGTH_BINS = (1, 20, 50, 120, 300, 1000)
_LINK_DENSITY_BINS = (0.01, 0.35, 0.7)

# Each template is a feature cross, given as {attribute: cardinality}. A node has one feature of each.
_FEATURE_TEMPLATES = {
    "role": {"is_text": 2, "role": len(_ROLE_CODES)},
    "furniture": {"is_text": 2, "furniture": len(_ROLE_CODES)},
    "tag": {"is_text": 2, "tag": len(_TAG_CODES)},
    "text": {
        "is_text": 2,
        "length": len(_LENGTH_BINS) + 1,
        "links": len(_LINK_DENSITY_BINS) + 1,
    },
    "links": {
        "is_text": 2,
        "links": len(_LINK_DENSITY_BINS) + 1,
        "place": 6,
        "sentence": 2,
    },
    "place": {"is_text": 2, "place": 6, "in_article": 3},
    "placed_tag": {"is_text": 2, "place": 6, "tag": len(_TAG_CODES)},
    "headline": {
        "headline": 3,
        "place": 6,
        "in_article": 3,
        "furniture": len(_ROLE_CODES),
    },
}
_FEATURE_OFFSETS = arrays.counts_to_bounds(
    [math.prod(sizes.values()) for sizes in _FEATURE_TEMPLATES.values()]
)


class Layout:
    """Array representation of a forest. With ``plain``, classes and sectioning tags are ignored.

    Training on both views forces the model to learn from text and structure as well as markup.
    """

    def __init__(self, forest: Forest, plain: bool = False) -> None:
        self.parents = np.array(forest.parents, int)
        self.depths = np.array(forest.depths, int)
        self.bounds = np.array([*forest.roots, len(self.parents)])
        self._levels, self._pages = group_by_depth(self.depths)[
            1:
        ], arrays.bounds_to_row_indices(self.bounds)
        self._tags = np.array([_TAG_CODES[tag] for tag in forest.tags], int)
        roles = np.array([_ROLE_CODES[role] for role in forest.roles], int)
        if plain:
            self._tags[np.isin(self._tags, _SECTIONING_CODES)] = _TAG_CODES["div"]
            roles[self._tags != _TAG_CODES["form"]] = 0
        self._own_chars = np.array(list(map(len, forest.texts)), int)
        self._own_links = np.array(forest.links, int)
        self._sentences = np.array(
            [text.endswith((".", "!", "?")) for text in forest.texts], bool
        )
        self._chars, self._links = self._sum_up(self._own_chars), self._sum_up(
            self._own_links
        )
        self._roles = np.where((roles > _CONTENT_ROLE) & self._wraps_page(), 0, roles)
        self._furniture = self._hand_down(self._roles * (self._roles > _CONTENT_ROLE))

    def trees(self) -> Trees:
        is_text = self._tags == _TAG_CODES[TEXT]
        attributes = {
            "is_text": is_text,
            "tag": np.where(is_text, self._tags[self.parents], self._tags),
            "role": self._hand_down(self._roles),
            "furniture": self._furniture,
            "length": np.digitize(self._chars, _LENGTH_BINS),
            "links": np.digitize(
                self._links / np.maximum(self._chars, 1), _LINK_DENSITY_BINS
            ),
            "sentence": self._sentences,
            "place": self._places(),
            "in_article": self._in_article(),
            "headline": self._headlines(),
        }
        feature_columns = [
            offset
            + np.ravel_multi_index(
                [attributes[name] for name in sizes], [*sizes.values()]
            )
            for sizes, offset in zip(_FEATURE_TEMPLATES.values(), _FEATURE_OFFSETS)
        ]
        kinds = np.where(self._chars > 0, is_text, 2)
        return Trees(self.parents, self.depths, np.column_stack(feature_columns), kinds)

    def marked_content(self) -> np.ndarray:
        """Return a mask of the nodes marked up as the article, excluding non-headline boilerplate."""
        return (self._in_article() == 2) & (
            (self._furniture == 0) | (self._headlines() == 2)
        )

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Derive the state of every node from a mask of the text nodes that are content."""
        content_chars = self._sum_up(self._own_chars * is_content)
        return np.select(
            [content_chars == 0, content_chars < self._chars],
            [FURNITURE, MIXED],
            CONTENT,
        )

    def _wraps_page(self) -> np.ndarray:
        """Return a mask of the page wrapper blocks, regardless of role, such as an enclosing form."""
        prose_chars = self._chars - self._links
        contains_tag = {
            tag: self._sum_up(self._tags == _TAG_CODES[tag]) > 0
            for tag in ("main", "h1", "p")
        }
        has_most_prose = 2 * prose_chars > prose_chars[self.bounds[self._pages]]
        return contains_tag["main"] | (
            contains_tag["h1"] & contains_tag["p"] & has_most_prose
        )

    def _in_article(self) -> np.ndarray:
        """Return 2 inside ``<article>`` (or else ``<main>``), 1 outside, 0 if the page has neither."""
        codes = np.zeros(len(self._tags), int)
        for tag in ("main", "article"):
            has_prose = self._chars > self._links
            is_container = (
                (self._tags == _TAG_CODES[tag]) & (self._furniture == 0) & has_prose
            )
            page_has_container = (
                arrays.row_sums(is_container, self.bounds)[self._pages] > 0
            )
            codes = np.where(
                page_has_container, 1 + self._hand_down(is_container), codes
            )
        return codes

    def _headlines(self) -> np.ndarray:
        """Return 2 for an ``<h1>`` and its descendants, 1 for its ancestors, and 0 otherwise."""
        is_h1 = self._tags == _TAG_CODES["h1"]
        return np.where(self._hand_down(is_h1), 2, self._sum_up(is_h1) > 0)

    def _places(self) -> np.ndarray:
        nodes = np.arange(len(self._tags))
        parent_or_self = np.where(self.parents < 0, nodes, self.parents)
        prose_chars = (self._own_chars - self._own_links) * (self._furniture == 0)
        prose_chars = np.where(self._in_article() == 1, 0, prose_chars)
        block_scores = np.bincount(
            parent_or_self[parent_or_self], prose_chars, len(nodes)
        )
        main_block = np.lexsort((-block_scores, self._pages))[self.bounds[:-1]][
            self._pages
        ]
        subtree_stops = nodes + self._sum_up(np.ones_like(nodes))
        main_parent = parent_or_self[main_block]
        is_near = (
            (self.parents[main_parent] >= 0)
            & (main_parent < nodes)
            & (nodes < subtree_stops[main_parent])
        )
        return np.select(
            [
                (nodes < main_block) & (main_block < subtree_stops),
                nodes < main_block,
                nodes < subtree_stops[main_block],
            ],
            [_AROUND, np.where(is_near, _JUST_BEFORE, _BEFORE), _INSIDE],
            np.where(is_near, _JUST_AFTER, _AFTER),
        )

    def _sum_up(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node's subtree."""
        sums = values.astype(int)
        for level in reversed(self._levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def _hand_down(self, values: np.ndarray) -> np.ndarray:
        """Fill each zero with the value of the node's nearest non-zero ancestor."""
        values = values.copy()
        for level in self._levels:
            values[level] = np.where(
                values[level], values[level], values[self.parents[level]]
            )
        return values


def build_prior_model() -> TreeModel:
    """Build the untrained prior, which trusts roles and favours children sharing their parent's state."""
    node_weights = np.zeros((_FEATURE_OFFSETS[-1], 3))
    template_weights = {
        name: node_weights[start:stop].reshape(*sizes.values(), 3)
        for (name, sizes), start, stop in zip(
            _FEATURE_TEMPLATES.items(), _FEATURE_OFFSETS, _FEATURE_OFFSETS[1:]
        )
    }
    template_weights["furniture"][:, _CONTENT_ROLE + 1 :, FURNITURE] = 3
    template_weights["role"][:, _CONTENT_ROLE, CONTENT] = 1
    template_weights["place"][:, _INSIDE, :, CONTENT] = 1
    template_weights["place"][:, [_BEFORE, _AFTER], :2, FURNITURE] = 1
    template_weights["text"][:, :, -1, FURNITURE] = 2
    template_weights["tag"][1, :, MIXED] = -5
    edge_weights = np.zeros((3, 3, 3))
    edge_weights[:2, FURNITURE, [MIXED, CONTENT]] = edge_weights[
        :2, CONTENT, [FURNITURE, MIXED]
    ] = -4
    return TreeModel(node_weights, edge_weights)

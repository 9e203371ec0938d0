"""Compact window generation and other task-level operations on texts and passage pairs.

The tokens of a text are its word shingles, and a passage is identified by its starting word offset.
"""

from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from roomtally.llm.support import arrays
from roomtally.llm.support.texts import Texts, Words

# Tokens are stored in 32 bits for verification, which compares only a few dozen at a time.
TOKEN_DTYPE = np.dtype("<u4")

# Number of passages per batch during probe selection. Bounds the size of intermediate arrays.
_RUN = 1024

# Approximate frequency ratio between common and rare tokens. Affects performance only.
_RARITY_FACTOR = 8


@dataclass(frozen=True)
class PassageConfig:
    """Match criteria and search parameters for repeated passage detection.

    Two passages of ``words`` words match if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent``. They are compared if ``votes`` of their ``hashes``
    MinHash values agree. The defaults give 99.8% recall for pairs at the threshold.
    """

    words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 6
    votes: int = 2

    @property
    def width(self) -> int:
        """Number of tokens in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def margin(self) -> int:
        """Number of passages on each side of a match that may be needed to extend it fully."""
        return 2 * (self.width * (100 - self.percent) // 100)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return Words(Texts(texts, fold_case=True)).shingles(self.shingle_words)


def find_cartesian_tree_nodes(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the Cartesian tree node for each sliding window of ``width`` tokens.

    The root is the token with the lowest 32-bit rank (leftmost on ties), and its subtrees hold the
    tokens before and after it. A window maps to the lowest common ancestor of its endpoints, which
    is its minimum. Doubling the window size finds all these ancestors in a few array passes, and
    never visits the many nodes whose subtrees are too small to hold a window.
    """
    minima = ranks.astype(np.uint64) << 32 | np.arange(len(ranks), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def build_compact_windows(docs: pa.RecordBatch, config: PassageConfig) -> pa.Table:
    """Build the compact windows of each text for every hash function.

    A compact window is a tree node with all its passages: those starting in [``first``, ``stop``)
    have their MinHash ``key`` at token ``centre``. A text has about two windows per passage length
    and hash function. Adjacent windows with the same key, as in periodic text, are merged.
    """
    tokens, bounds = config.tokens(docs["text"])
    counts = np.maximum(np.diff(bounds) - config.width + 1, 0)
    starts = arrays.concat_ranges(bounds[:-1], counts)
    start_bounds = arrays.counts_to_bounds(counts)
    windows = []
    for multiplier in arrays.mix64(np.arange(1, config.hashes + 1)) | 1:
        nodes = find_cartesian_tree_nodes(tokens * multiplier >> 32, config.width)[
            starts
        ]
        node_starts = np.flatnonzero(arrays.run_starts(nodes))
        window_starts = node_starts[
            arrays.run_starts(
                tokens[nodes[node_starts]], node_starts.searchsorted(start_bounds)
            )
        ]
        rows = arrays.bounds_to_row_indices(window_starts.searchsorted(start_bounds))
        centres = nodes[window_starts]
        columns = {
            "key": arrays.mix64(tokens[centres] + multiplier).view(np.int64),
            "doc_id": docs["doc_id"].take(rows),
            "first": (window_starts - start_bounds[rows]).astype(np.int32),
            "stop": (
                np.append(window_starts, len(starts))[1:] - start_bounds[rows]
            ).astype(np.int32),
            "centre": (centres - bounds[rows]).astype(np.int32),
        }
        windows.append(pa.table(columns))
    return pa.concat_tables(windows)


def find_matching_spans(
    tokens: np.ndarray,
    other_tokens: np.ndarray,
    bounds: np.ndarray,
    config: PassageConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and start/stop word offsets of each matching span in aligned token rows.

    Spans are trimmed to begin and end with shared words, which preserves the text around a
    duplicate, and are at least one passage long. Every input row must also be at least that long.
    """
    width = config.width
    rows = arrays.bounds_to_row_indices(bounds)
    [sizes], [other_sizes] = _rolling_distinct_counts(
        tokens, width
    ), _rolling_distinct_counts(other_tokens, width)
    union_sizes = _rolling_distinct_counts(
        np.column_stack([tokens, other_tokens]).ravel(), 2 * width
    )[0][::2]
    is_similar = (
        100 * (sizes + other_sizes - union_sizes) >= config.percent * union_sizes
    )
    is_match = np.pad(
        is_similar & (rows[: len(is_similar)] == rows[width - 1 :]), (0, width - 1)
    )
    run_bounds = np.append(
        np.flatnonzero(arrays.run_starts(is_match, bounds)), len(tokens)
    )
    matching_runs = np.flatnonzero(is_match[run_bounds[:-1]])

    is_shared = tokens == other_tokens
    row_prefixes = rows << 32
    other_keys = np.sort(row_prefixes | other_tokens)
    lookup_keys = (row_prefixes | tokens)[~is_shared]
    is_shared[~is_shared] = (
        other_keys.take(np.searchsorted(other_keys, lookup_keys), mode="clip")
        == lookup_keys
    )
    positions = np.flatnonzero(is_shared)
    starts = positions[np.searchsorted(positions, run_bounds[matching_runs])]
    stops = (
        positions[
            np.searchsorted(positions, run_bounds[matching_runs + 1] + width - 1) - 1
        ]
        + config.shingle_words
    )
    starts, stops = (
        offsets[stops - starts >= config.words] for offsets in (starts, stops)
    )
    return rows[starts], starts - bounds[rows[starts]], stops - bounds[rows[starts]]


def find_candidate_source_runs(
    tokens: np.ndarray,
    shared_positions: ArrayLike,
    config: PassageConfig,
    bounds: np.ndarray | None = None,
) -> list[tuple]:
    """Find runs of passages that could match using only the tokens at ``shared_positions``.

    Each run includes the minimum distinct token count among its passages. Pass ``bounds`` when
    ``tokens`` spans multiple texts.
    """
    sizes, overlaps = _rolling_distinct_counts(tokens, config.width, shared_positions)
    is_candidate = 100 * overlaps >= config.percent * sizes
    if bounds is not None:
        rows = arrays.bounds_to_row_indices(bounds)
        is_candidate &= rows[: len(is_candidate)] == rows[config.width - 1 :]
    return [
        (start, stop, sizes[start:stop].min())
        for start, stop in arrays.find_true_runs(is_candidate)
    ]


def find_candidate_copy_runs(
    tokens: np.ndarray,
    seen_positions: ArrayLike,
    retained_mask: np.ndarray,
    config: PassageConfig,
) -> list[tuple]:
    """Find runs of passages where a match could remove a word flagged in ``retained_mask``.

    Assumes the best case, where one source has all the tokens at the sorted ``seen_positions``.
    Each run includes the maximum distinct token count a source passage could have and still match.
    """
    sizes, overlaps = _rolling_distinct_counts(tokens, config.width, seen_positions)
    is_candidate = 100 * overlaps >= config.percent * sizes
    if not is_candidate.any():
        return []
    max_sizes = np.minimum(
        100 * overlaps // config.percent + overlaps - sizes, config.width
    )
    positions = np.array(seen_positions, np.int64)
    size_levels = np.bincount(max_sizes[is_candidate]).nonzero()[0]
    level_mask = np.zeros((len(size_levels), len(max_sizes) + 2), bool)
    level_mask[:, 1:-1] = is_candidate & (max_sizes >= size_levels[:, None])
    rows, edges = (level_mask[:, 1:] != level_mask[:, :-1]).nonzero()
    source_sizes = size_levels[rows[::2]]
    run_starts = edges[::2]
    run_stops = edges[1::2]
    span_starts = positions[positions.searchsorted(run_starts)]
    span_stops = (
        positions[positions.searchsorted(run_stops + config.width - 1) - 1]
        + config.shingle_words
    )

    counts = (run_stops - run_starts) * (span_stops - span_starts >= config.words)
    retained_cumsum = arrays.counts_to_bounds(retained_mask)
    starts, run_ids = arrays.concat_ranges(run_starts, counts), np.arange(
        len(counts)
    ).repeat(counts)
    cut_starts = np.maximum(starts, span_starts[run_ids])
    cut_stops = np.minimum(starts + config.words, span_stops[run_ids])
    removes_words = retained_cumsum[cut_stops] > retained_cumsum[cut_starts]
    starts, run_ids = starts[removes_words], run_ids[removes_words]
    is_run_start = arrays.run_starts(run_ids) | arrays.run_starts(
        starts - np.arange(len(starts))
    )
    edges = pairwise([*is_run_start.nonzero()[0].tolist(), len(starts)])
    return [
        (starts[low], starts[high - 1] + 1, source_sizes[run_ids[low]])
        for low, high in edges
    ]


def probes(
    tokens: np.ndarray,
    counts: np.ndarray,
    retained_mask: np.ndarray,
    config: PassageConfig,
    hot_token_threshold: float,
) -> list[tuple]:
    """Return the runs from ``find_candidate_copy_runs``, once per probe used to look up a source.

    ``counts`` holds each token's frequency, or zero if no earlier text contains it. A probe is two
    tokens that occur within one source passage, plus that passage's maximum distinct token count.
    The two tokens are identical unless single-token counts exceed ``hot_token_threshold``.

    In a large near-duplicate cluster, a passage is often a candidate only because a few members
    share one of its edits. Its much rarer tokens find those members, so its common tokens only
    need to find the sources that would match without the rare ones.
    """

    def compute_max_source_sizes(cutoff: float) -> np.ndarray:
        sizes = np.zeros(len(tokens), np.int64)
        positions = np.flatnonzero(counts > cutoff)
        for start, stop, size in find_candidate_copy_runs(
            tokens, positions, retained_mask, config
        ):
            sizes[start:stop] = np.maximum(sizes[start:stop], size)
        return sizes

    max_sizes = compute_max_source_sizes(0)
    runs = arrays.find_true_runs(max_sizes > 0)
    cached_max_sizes = cache(compute_max_source_sizes)
    results = []
    width = config.width
    for start, stop in (
        (offset, min(offset + _RUN, high))
        for low, high in runs
        for offset in range(low, high, _RUN)
    ):
        context = slice(max(start - width, 0), stop + 2 * width)
        starts = np.arange(start, stop) - context.start
        positions, missing_counts, relevant_positions = _select_probe_tokens(
            tokens[context], counts[context], starts, config
        )
        size_limits = max_sizes[start:stop].copy()
        probe_sizes = np.zeros(len(tokens[context]), np.int64)
        max_counts = (counts[context][positions] * (missing_counts >= 0)).max(axis=1)
        cutoffs = np.exp2(np.frexp(max_counts)[1]) // _RARITY_FACTOR
        for cutoff in np.unique(cutoffs[cutoffs > 1]):
            rows = np.flatnonzero(cutoffs == cutoff)
            common_limits = cached_max_sizes(cutoff)[start + rows]
            if cutoff * _RARITY_FACTOR > hot_token_threshold:
                full_width_starts = starts[rows[common_limits == width]]
                is_common = counts[context] > cutoff
                pairs = _select_probe_pairs(
                    tokens[context], is_common, full_width_starts, config
                )
                results += [(start, stop, *pair, width) for pair in pairs]
                common_limits = np.minimum(common_limits, width - 1)
            row, col = np.nonzero(counts[context][relevant_positions[rows]] <= cutoff)
            np.maximum.at(
                probe_sizes,
                relevant_positions[rows[row], col],
                (size_limits[rows] * (common_limits < size_limits[rows]))[row],
            )
            size_limits[rows] = common_limits
        row, col = np.nonzero(missing_counts >= 0)
        sizes = (
            100 * (width - missing_counts[row, col]) // config.percent
            - missing_counts[row, col]
        )
        np.maximum.at(
            probe_sizes, positions[row, col], np.minimum(size_limits[row], sizes)
        )
        is_probe = (probe_sizes > 0) & (counts[context] > 0)
        single_probes = set(
            zip(tokens[context][is_probe].tolist(), probe_sizes[is_probe].tolist())
        )
        results += [(start, stop, token, token, size) for token, size in single_probes]
    return results


def cut_out(values: pa.Array, cuts: pa.Array) -> dict[str, list]:
    """Remove the sorted word spans in ``cuts``; return the cleaned ``text`` and merged ``passages``.

    An interior passage is replaced by a newline if it contained or adjoined one, else by a space.
    """
    texts = Texts(values)
    words, data = Words(texts), texts.data.tobytes()
    cleaned = []
    removed = [_merge_cuts(row_cuts or []) for row_cuts in cuts.to_pylist()]
    for row, passages in enumerate(removed):
        word_offset, (position, end), parts = (
            words.bounds[row],
            texts.bounds[row : row + 2],
            [],
        )
        for passage in passages:
            at_start = passage["first"] == 0
            at_end = passage["stop"] == words.counts[row]
            left = (
                position
                if at_start
                else words.stops[word_offset + passage["first"] - 1]
            )
            right = end if at_end else words.starts[word_offset + passage["stop"]]
            parts.append(data[position:left])
            if not (at_start or at_end):
                parts.append(b"\n" if b"\n" in data[left:right] else b" ")
            position = right
        cleaned.append(b"".join([*parts, data[position:end]]).decode(errors="replace"))
    return {"text": cleaned, "passages": removed}


def _merge_cuts(cuts: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for cut in cuts:
        if merged and cut["first"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], cut["stop"])
            merged[-1]["source_id"] = min(merged[-1]["source_id"], cut["source_id"])
        else:
            merged.append(cut)
    return merged


def _rolling_sums(flags: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = arrays.counts_to_bounds(flags)
    return prefix_sums[width:] - prefix_sums[:-width]


def _select_probe_tokens(
    tokens: np.ndarray, counts: np.ndarray, starts: np.ndarray, config: PassageConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select probe tokens for each passage using prefix filtering.

    For a whole passage to be removed, its source can lack only a few of its distinct tokens, so it
    must contain one of the rarest few. Since a cut begins and ends with shared tokens, it must also
    contain one of the few from the passage's last token onward, and one of the few from its first
    token backward. Of these three lists, the one with the lowest total frequency is selected.

    Returns three arrays with one row per passage: the positions in the selected list; the number of
    distinct tokens preceding each in the list, or -1 if it is not needed; and all positions that
    determine whether the passage is removed.
    """
    width = config.width
    first_pos = starts[:, None]
    slack_percent = 100 - config.percent
    prev_pos = _previous_occurrences(tokens)
    next_pos = np.full(len(tokens), len(tokens))
    repeats = (prev_pos >= 0).nonzero()[0]
    next_pos[prev_pos[repeats]] = repeats
    # Unless a passage repeats a token, each list needs just one more token than a source can lack.
    prefix_len = (
        width
        if (repeats - prev_pos[repeats] < width).any()
        else width * slack_percent // 100 + 1
    )
    order = np.lexsort((tokens, counts))
    passage_positions = first_pos + np.arange(width)
    rarest = order[
        np.sort(np.argsort(order).astype(np.int32)[passage_positions], axis=1)[
            :, :prefix_len
        ]
    ]
    after = np.minimum(passage_positions[:, :prefix_len] + width - 1, len(tokens) - 1)
    before = np.maximum(first_pos - np.arange(width)[:prefix_len], 0)
    is_distinct = [
        prev_pos[rarest] < first_pos,
        prev_pos[after] < after[:, :1],
        next_pos[before] > first_pos,
    ]
    positions = np.array([rarest, after, before])
    is_distinct = np.array(is_distinct)
    missing_counts = np.cumsum(is_distinct, axis=2) - 1
    is_needed = is_distinct & (missing_counts <= width * slack_percent // 100)
    is_needed[0] &= (
        missing_counts[0]
        <= (width - (~is_distinct[0]).sum(axis=1, keepdims=True)) * slack_percent // 100
    )
    best = (counts[positions] * is_needed).sum(axis=2).argmin(axis=0), np.arange(
        len(starts)
    )
    relevant_positions = np.hstack(
        [passage_positions, *np.where(is_needed[1:], positions[1:], first_pos)]
    )
    return (
        positions[best],
        np.where(is_needed[best], missing_counts[best], -1),
        relevant_positions,
    )


def _select_probe_pairs(
    tokens: np.ndarray, is_common: np.ndarray, starts: np.ndarray, config: PassageConfig
) -> set[tuple[int, int]]:
    """Select enough token pairs from both ends of each passage that a source must contain one.

    Assumes the source shares only tokens flagged in ``is_common`` and repeats none. A passage that
    begins or ends with any other token is removed only along with the nearest passage that extends
    past that token.
    """
    width = config.width
    positions = np.flatnonzero(is_common)
    pairs = set()
    left, right = np.searchsorted(positions, [starts + 1, starts + width - 1])
    is_enclosed = (left > 0) & (right < len(positions))
    left_starts = positions[left[is_enclosed] - 1]
    right_starts = positions[right[is_enclosed]] - width + 1
    for start in np.unique(
        np.where(right_starts > starts[is_enclosed], right_starts, left_starts)
    ):
        passage = tokens[start : start + width]
        common_tokens = list(
            dict.fromkeys(passage[is_common[start : start + width]].tolist())
        )
        min_overlap = ceil(
            config.percent
            * (len(set(passage.tolist())) + width)
            / (100 + config.percent)
        )
        num_pairs = max(len(common_tokens) - min_overlap + 1, 0)
        pairs.update(
            zip(
                common_tokens[:num_pairs],
                (
                    common_tokens[min_overlap - 1 :]
                    if num_pairs < min_overlap
                    else common_tokens
                ),
            )
        )
    return pairs


def _previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the position of each token's previous occurrence, or -1 if there is none."""
    order, is_group_start = arrays.group_indices(tokens)
    repeats = (~is_group_start).nonzero()[0]
    prev_pos = np.full(len(tokens), -1)
    prev_pos[order[repeats]] = order[repeats - 1]
    return prev_pos


def _rolling_distinct_counts(
    tokens: np.ndarray, width: int, *position_lists: ArrayLike
) -> list[np.ndarray]:
    """Count distinct tokens per window of ``width``: overall, then for each of ``position_lists``."""
    num_tokens = len(tokens)
    all_positions = np.arange(len(tokens))
    # A token counts toward the windows that contain it and start after its previous occurrence.
    first_windows = np.maximum(_previous_occurrences(tokens), all_positions - width) + 1
    deltas = (
        np.bincount(first_windows[indices], minlength=num_tokens + 1)
        - np.bincount(indices + 1, minlength=num_tokens + 1)
        for indices in (
            all_positions,
            *(np.array(positions, np.int64) for positions in position_lists),
        )
    )
    return [np.cumsum(delta[: num_tokens - width + 1]) for delta in deltas]

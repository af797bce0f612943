"""Anchor chaining and chain alignment for a single pair of texts.

An anchor is an exact word match between the texts. Chaining uses the sparse dynamic programming
algorithm of Abouelhoda and Ohlebusch (2005); alignment uses equal-cost wavefronts (Ukkonen, 1985).
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import batched, compress, count, filterfalse, islice, pairwise
from operator import add
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Anchors per vectorized alignment. A single anchor takes nearly as long as a full batch.
_ANCHOR_BATCH_SIZE = 128
_COMPARISON_BATCH_SIZE = 2**16

# Number of short alignments to cache, keyed by their words. Repetitive text produces an anchor at
# every repeat, each with the same context.
_CACHE_SIZE = 4096

# Up to this many rows, a single cumulative minimum is faster than a scan with doubling strides.
_SMALL_BATCH_ROWS = 32

# Number of words compared at once as a single integer.
_STRIDE = 32

_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and search parameters for detecting repeated passages.

    Attributes:
        min_words: Minimum passage length in words.
        min_identity: Minimum fraction of words that need no edit.
        max_gap: Maximum gap, in words, between two anchors aligned as one passage.
        gap_cost: Chaining penalty per word skipped in either text.
        max_idle_edits: Extension stops once this many edits fail to improve the alignment.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 50
    gap_cost: float = 0.1
    max_idle_edits: int = 8

    def __post_init__(self):
        if not 0 < self.min_identity < 1 or self.min_words < 1:
            raise ValueError(
                "The identity is between 0 and 1, and a passage has a word or more"
            )

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the longest exact match guaranteed regardless of edit positions."""
        return min(n_words // (n_edits + 1) for n_words, n_edits in self._worst_cases())

    @cached_property
    def min_seeds(self) -> int:
        """Minimum seed count per passage, given that an edit breaks at most `seed_words` seeds."""
        return min(
            n + 1 - (n_edits + 1) * self.seed_words
            for n, n_edits in self._worst_cases()
        )

    @cached_property
    def reach(self) -> int:
        """Search radius in words. Any longer passage has a half that is also a valid passage."""
        return 2 * self.min_words

    @cached_property
    def max_edits(self) -> int:
        """Maximum edits in a passage of `reach` words, allowing for a longer source span."""
        return int(self.reach * (1 / self.min_identity - 1) + 1e-9)

    @cached_property
    def horizon(self) -> int:
        """Words of lookahead needed to tell whether `max_idle_edits` edits improve an alignment."""
        return int(self.max_idle_edits * (1 / (1 - self.min_identity) + 1)) + 1

    def score(self, n_words: int, n_edits: int) -> float:
        """Return the alignment score, which is negative iff identity is below `min_identity`."""
        return n_words - n_edits / (1 - self.min_identity) + 1e-9

    def _worst_cases(self) -> list[tuple[int, int]]:
        lengths = range(self.min_words, self.reach + self.max_edits + 1)
        return [
            (n_words, int(n_words * (1 - self.min_identity) + 1e-9))
            for n_words in lengths
        ]


class Match(NamedTuple):
    """Half-open word ranges in a text and its source, with the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int = 0

    @property
    def n_words(self) -> int:
        return max(self.end - self.start, self.source_end - self.source_start)


class _TextPairView(NamedTuple):
    """A forward or reversed view of two texts, with a one-byte n-gram hash per start position."""

    text: memoryview
    source: memoryview
    text_runs: bytes
    source_runs: bytes


class MaxTree:
    """A 1-indexed Fenwick tree for inclusive prefix maximum queries."""

    def __init__(self, size: int, min_value):
        self._nodes = [min_value] * (size + 1)
        self._least = min_value

    def store(self, position: int, value) -> None:
        while position < len(self._nodes) and self._nodes[position] < value:
            self._nodes[position] = value
            position += position & -position

    def greatest(self, position: int):
        best = self._least
        while position:
            if self._nodes[position] > best:
                best = self._nodes[position]
            position &= position - 1
        return best


def find_matches(
    words: np.ndarray, source: np.ndarray, seeds: np.ndarray, rules: PassageRules
) -> Iterator[Match]:
    """Yield passages of the uint32 array `words` that also occur in `source`.

    Each row of `seeds` is (start, source start, length). Higher-scoring chains are aligned first,
    and a passage is yielded only if it includes a word that is not yet covered.
    """
    text_bytes = words.tobytes()
    source_bytes = source.tobytes()
    anchors = [
        m
        for m in merge_seeds(seeds)
        if text_bytes[4 * m.start : 4 * m.end]
        == source_bytes[4 * m.source_start : 4 * m.source_end]
    ]
    viable = _filter_by_word_overlap(words, source, anchors, rules)
    if not viable:
        return
    pending = list(
        filterfalse(set(viable).isdisjoint, chain_anchors(anchors, rules.gap_cost))
    )
    covered = bytearray(len(words))
    forward, backward = _build_text_pair_views(words, source, rules)

    def adds_coverage(match: Match) -> bool:
        return covered.find(0, match.start, match.end) >= 0

    def mark_covered(match: Match) -> Match:
        covered[match.start : match.end] = b"\1" * (match.end - match.start)
        return match

    # Retry already covered chains in a second pass if they might extend past the covering passage.
    for margin in (0, rules.min_words):
        chains, pending = pending, []
        for chain in chains:
            if (
                covered.find(0, max(chain[0].start - margin, 0), chain[-1].end + margin)
                < 0
            ):
                pending.append(chain)
                continue
            for segment in _align(forward.text, forward.source, chain, rules):
                if (
                    match := _extend(forward, backward, segment, rules)
                ) and adds_coverage(match):
                    yield mark_covered(match)
    # Chains grow only by steps that improve the score, which misses some heavily edited passages.
    candidates = _filter_by_seed_count(
        list(filter(adds_coverage, anchors)), anchors, rules
    )
    for anchor, match in _pair_with_best_passages(
        words, source, filter(adds_coverage, candidates), rules
    ):
        if adds_coverage(anchor) and adds_coverage(match):
            yield mark_covered(match)


def _filter_by_word_overlap(
    words: np.ndarray, source: np.ndarray, anchors: list[Match], rules: PassageRules
) -> list[Match]:
    """Keep anchors whose context in both texts has enough shared words to form a passage."""
    if all(anchor.end - anchor.start >= rules.min_words for anchor in anchors):
        return anchors
    text_mask = _dense_region_mask(_may_occur(words, source), rules)
    source_mask = _dense_region_mask(_may_occur(source, words), rules)
    return [m for m in anchors if text_mask[m.start] and source_mask[m.source_start]]


def _may_occur(hashes: np.ndarray, other_hashes: np.ndarray) -> np.ndarray:
    """Test membership in `other_hashes` by the low 16 bits, so false positives are possible."""
    bitmap = np.zeros(2**16, bool)
    bitmap.put(other_hashes.astype(np.uint16), True)
    return bitmap.take(hashes.astype(np.uint16))


def _dense_region_mask(is_shared: np.ndarray, rules: PassageRules) -> memoryview:
    """Flag shared words that would be in a passage if only unshared words counted as edits."""
    positions = is_shared.nonzero()[0]
    mask = np.zeros(len(is_shared), bool)
    scores = rules.score(positions, positions - np.arange(len(positions)))
    # Each score covers the prefix before a word, so add 1 to include a region's last word.
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1] + (1 + _ROUNDING_TOLERANCE)
    shifted_max = suffix_max[max(int(rules.min_words * rules.min_identity) - 1, 0) :]
    scores[len(shifted_max) :] = np.inf
    np.putmask(
        scores[: len(shifted_max)], scores[: len(shifted_max)] > shifted_max, np.inf
    )
    mask[positions] = np.minimum.accumulate(scores) <= suffix_max
    return memoryview(mask)


def may_be_passages(
    ours: np.ndarray, theirs: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Flag the pairs of text and source windows (one per row) whose midpoint a passage may span."""
    a, b = _split_at_midpoints(ours, theirs, rules)
    mask = _may_cross(_edit_lower_bounds(a, b, rules), rules)
    tiled_mask = np.tile(mask, 2)
    edits = _edit_upper_bounds(
        a.compress(tiled_mask, axis=1), b.compress(tiled_mask, axis=1), rules
    )
    pending = np.flatnonzero(mask)[~_may_cross(edits, rules)]
    mask[pending] = _may_cross(
        _end_costs(ours[pending], theirs[pending], rules).min(axis=1), rules
    )
    return mask


def _edit_lower_bounds(a: np.ndarray, b: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Compute cheap edit distance lower bounds by counting words with no nearby source match."""
    missing = np.ones(a.shape, bool)
    for shift in range(2 * rules.max_edits + 1):
        missing &= a != b[shift : shift + rules.reach]
    return _cumulative_counts(missing)


def _edit_upper_bounds(a: np.ndarray, b: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Compute cheap edit distance upper bounds from the ungapped alignment."""
    mismatches = a != b[rules.max_edits : rules.max_edits + rules.reach]
    edits = _cumulative_counts(mismatches)
    np.maximum(
        edits[1:], mismatches * edits.dtype.type(rules.max_edits + 1), out=edits[1:]
    )
    return edits


def _cumulative_counts(flags: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(flags) + 1, flags.shape[1]), np.int32)
    for i, row in enumerate(flags):
        np.add(counts[i], row, out=counts[i + 1])
    return counts


def _may_cross(min_edits: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Flag windows whose edit counts allow a passage to span the midpoint.

    `min_edits` has a row per text length, with all forward columns before all backward columns.
    """
    lengths = np.arange(rules.reach + 1)
    edits = np.arange(rules.max_edits + 1)
    # Each edit may lengthen the source by a word, which counts towards the identity.
    scores = np.append(rules.score(edits, edits), -np.inf).take(min_edits, mode="clip")
    scores += lengths[:, None].astype(float)
    forward, backward = np.hsplit(scores, 2)
    suffix_max = forward[rules.min_words :].max(axis=0)
    best = suffix_max + backward[0]
    for length in reversed(range(rules.min_words)):
        suffix_max = np.maximum(suffix_max, forward[length])
        best = np.maximum(best, suffix_max + backward[rules.min_words - length])
    return np.maximum(best, suffix_max + backward[rules.min_words :].max(axis=0)) >= 0


def merge_seeds(seeds: np.ndarray) -> list[Match]:
    """Merge overlapping or adjacent seeds on the same diagonal into anchors."""
    start, source_start, length = seeds.astype(np.int64).T
    # Flatten the diagonals onto one axis so that a single cumulative maximum handles all of them.
    position = (source_start - start) * 2**31 + start
    order = position.argsort(kind="stable")
    max_end = np.maximum.accumulate((position + length)[order])
    is_gap = position[order[1:]] > max_end[:-1]
    first_seeds = order[np.concatenate([[True], is_gap])]
    sizes = max_end[np.concatenate([is_gap, [True]])] - position[first_seeds]
    x = start[first_seeds]
    y = source_start[first_seeds]
    return list(
        map(Match, *(bounds.tolist() for bounds in (x, x + sizes, y, y + sizes)))
    )


def chain_anchors(anchors: Sequence[Match], gap_cost: float) -> list[list[Match]]:
    """Partition anchors into disjoint collinear chains, highest score first.

    A chain's score is its total anchor length minus `gap_cost` per skipped word. The penalty splits
    into one term per anchor, so the best predecessor is a prefix maximum over source end positions.
    """
    if len(anchors) == 1:
        return [list(anchors)]
    source_ends = sorted({anchor.source_end for anchor in anchors})
    tree = MaxTree(len(source_ends), (-np.inf, -1))
    scores, predecessors = {}, {}
    positions = [anchor.end for anchor in anchors] + [
        anchor.start for anchor in anchors
    ]
    for event in sorted(range(len(positions)), key=positions.__getitem__):
        is_start, index = divmod(event, len(anchors))
        start, end, source_start, source_end, _ = anchors[index]
        if is_start:
            best, predecessor = tree.greatest(bisect_right(source_ends, source_start))
            gain = best - gap_cost * (start + source_start)
            scores[index] = end - start + gain if gain > 0 else end - start
            predecessors[index] = predecessor if gain > 0 else None
        else:
            value = scores[index] + gap_cost * (end + source_end)
            tree.store(bisect_right(source_ends, source_end), (value, index))
    chains = []
    for index in sorted(scores, key=scores.get, reverse=True):
        chain = []
        while index in predecessors:
            chain.append(anchors[index])
            index = predecessors.pop(index)
        if chain:
            chains.append(chain[::-1])
    return chains


def _align(text, source, chain: list[Match], rules: PassageRules) -> Iterator[Match]:
    """Align the gaps in a chain, splitting it where a gap is too long or needs too many edits."""
    current, *remaining = chain
    for anchor in remaining:
        gaps = (
            text[current.end : anchor.start],
            source[current.source_end : anchor.source_start],
        )
        if max(map(len, gaps)) <= rules.max_gap:
            cost = current.n_edits + _edit_distance(*map(bytes, gaps))
            merged = Match(
                current.start, anchor.end, current.source_start, anchor.source_end, cost
            )
            if rules.score(merged.n_words, cost) >= 0:
                current = merged
                continue
        yield current
        current = anchor
    yield current


def _build_text_pair_views(
    words: np.ndarray, source: np.ndarray, rules: PassageRules
) -> Iterator[_TextPairView]:
    """Yield the forward and reversed views, with n-grams long enough to offset one edit."""
    ngram_size = max(int(1 / (1 - rules.min_identity)) - 1, 1)

    def hash_ngrams(text: np.ndarray) -> np.ndarray:
        hashes = text[ngram_size - 1 :]
        for offset in range(ngram_size - 1):
            hashes = (
                hashes * np.uint32(0x9E3779B1) + text[offset : offset + len(hashes)]
            )
        return hashes

    a, b = hash_ngrams(words), hash_ngrams(source)
    # N-grams found in only one text get a sentinel byte that never occurs in the other.
    text_ngrams = np.where(
        _may_occur(a, b), (a % 254).astype(np.uint8), np.uint8(254)
    ).tobytes()
    source_ngrams = np.where(
        _may_occur(b, a), (b % 254).astype(np.uint8), np.uint8(255)
    ).tobytes()
    for step in (1, -1):
        texts = (memoryview(text[::step].copy()) for text in (words, source))
        yield _TextPairView(*texts, text_ngrams[::step], source_ngrams[::step])


def _extend(
    ahead: _TextPairView, behind: _TextPairView, match: Match, rules: PassageRules
) -> Match | None:
    """Extend `match` in both directions, returning None if it is still shorter than `min_words`."""
    n, m = len(ahead.text), len(ahead.source)
    end, source_end, right_edits = _extend_alignment(
        ahead, match.end, match.source_end, rules
    )
    rev_end, rev_source_end, left_edits = _extend_alignment(
        behind, n - match.start, m - match.source_start, rules
    )
    if end - (n - rev_end) < rules.min_words:
        return None
    return Match(
        n - rev_end,
        end,
        m - rev_source_end,
        source_end,
        left_edits + match.n_edits + right_edits,
    )


def _extend_alignment(
    view: _TextPairView, x: int, y: int, rules: PassageRules
) -> tuple[int, int, int]:
    """Greedily extend an alignment from `x` and `y`; return both end positions and the edit count."""
    a, b, text_ngrams, source_ngrams = view
    edits, horizon = 0, rules.horizon
    while x < len(a) and y < len(b):
        if a[x] == b[y]:
            n_equal = _common_prefix_length(a, b, x, y)
            x, y = x + n_equal, y + n_equal
        # Edits can improve the score only if a matching n-gram follows one, so check that first.
        ngrams = text_ngrams[x : x + horizon]
        if ngrams.translate(None, source_ngrams[y : y + horizon]) == ngrams:
            break
        extension = _find_local_extension(
            a[x : x + horizon].tobytes(), b[y : y + horizon].tobytes(), rules
        )
        if not extension:
            break
        if min(extension[:2]) + rules.max_idle_edits >= horizon:
            extension = _find_extension(a[x:], b[y:], rules)
        x = x + extension[0]
        y = y + extension[1]
        edits = edits + extension[2]
    return x, y, edits


def _common_prefix_length(a, b, x: int, y: int) -> int:
    """Return the length in words of the longest common prefix of `a[x:]` and `b[y:]`."""
    max_length = min(len(a) - x, len(b) - y)
    for i in range(0, max_length, _STRIDE):
        chunk_a = a[x + i : x + i + _STRIDE]
        chunk_b = b[y + i : y + i + _STRIDE]
        if diff_bits := int.from_bytes(chunk_a, "little") ^ int.from_bytes(
            chunk_b, "little"
        ):
            return min(
                i + ((diff_bits & -diff_bits).bit_length() - 1) // 32, max_length
            )
    return max_length


@lru_cache(_CACHE_SIZE)
def _find_local_extension(
    ours: bytes, theirs: bytes, rules: PassageRules
) -> tuple[int, int, int] | None:
    """Run `_find_extension` on the lookahead window. A result near its end may be truncated."""
    return _find_extension(_as_words(ours), _as_words(theirs), rules)


def _find_extension(a, b, rules: PassageRules) -> tuple[int, int, int] | None:
    """Find the extension with the fewest edits that has a non-negative score.

    Returns (length in `a`, length in `b`, edit count), or None if none is within `max_idle_edits`.
    """
    for cost, (min_diag, front) in enumerate(
        islice(_wavefronts(a, b), rules.max_idle_edits + 1)
    ):
        if rules.score(max(front), cost) >= 0:
            length, diag = max(
                (min(x, x + k), k) for k, x in enumerate(front, min_diag)
            )
            if length and rules.score(length, cost) >= 0:
                return front[diag - min_diag], front[diag - min_diag] + diag, cost
    return None


def _filter_by_seed_count(
    candidates: list[Match], anchors: list[Match], rules: PassageRules
) -> Iterator[Match]:
    """Yield the candidate anchors with at least `min_seeds` seeds in their neighborhood."""
    if not candidates:
        return
    start, end, source_start, *_ = map(np.array, zip(*anchors, strict=True))
    diags = source_start - start
    n_seeds = end - start - rules.seed_words + 1
    for batch in batched(candidates, _COMPARISON_BATCH_SIZE // len(anchors) + 1):
        batch_start, batch_end, batch_source_start, *_ = map(
            np.array, zip(*batch, strict=True)
        )
        seed_counts = batch_end - batch_start - rules.seed_words + 1
        short_idx = np.flatnonzero(seed_counts < rules.min_seeds)[:, None]
        is_near = (end > batch_start[short_idx] - rules.reach) & (
            start < batch_end[short_idx] + rules.reach
        )
        is_near &= (
            abs(diags - (batch_source_start - batch_start)[short_idx])
            <= rules.max_edits
        )
        seed_counts[short_idx] = is_near @ n_seeds[:, None]
        yield from compress(batch, seed_counts >= rules.min_seeds)


def _pair_with_best_passages(
    words: np.ndarray, source: np.ndarray, anchors: Iterator[Match], rules: PassageRules
) -> Iterator[tuple[Match, Match]]:
    """Pair each anchor with the best passage that spans its start and ends within `reach`.

    Anchors with no such passage are skipped. Anchors with identical context share one alignment.
    """
    radius = rules.reach + rules.max_edits

    def extract_windows(
        text: np.ndarray, midpoints: np.ndarray, fill_value: int
    ) -> np.ndarray:
        positions = midpoints[:, None] + np.arange(-radius, radius)
        in_bounds = (positions >= 0) & (positions < len(text))
        return np.where(
            in_bounds, text.take(positions, mode="clip"), np.int64(fill_value)
        )

    def get_context(text: np.ndarray, midpoint: int) -> tuple[int, bytes]:
        return (
            min(midpoint, radius),
            text[max(midpoint - radius, 0) : midpoint + radius].tobytes(),
        )

    for batch in batched(anchors, _ANCHOR_BATCH_SIZE):
        contexts = [
            get_context(words, m.start) + get_context(source, m.source_start)
            for m in batch
        ]
        by_context = dict(zip(contexts, batch, strict=True))
        x, _, y, *_ = map(np.array, zip(*by_context.values(), strict=True))
        costs = _end_costs(
            extract_windows(words, x, -1), extract_windows(source, y, -2), rules
        )
        is_viable = _may_cross(costs.min(axis=1), rules)
        if not is_viable.any():
            continue
        ends = _select_best_endpoints(
            costs.compress(np.tile(is_viable, 2), axis=2), rules
        )
        end_pairs = zip(
            compress(by_context, is_viable), ends, ends[len(ends) // 2 :], strict=False
        )
        best = {
            key: _find_best_passage(ahead, behind, rules)
            for key, ahead, behind in end_pairs
        }
        for anchor, key in zip(batch, contexts, strict=True):
            if match := best.get(key):
                offsets = (
                    anchor.start,
                    anchor.start,
                    anchor.source_start,
                    anchor.source_start,
                    0,
                )
                yield anchor, Match(*map(add, match, offsets))


def _find_best_passage(
    ahead: np.ndarray, behind: np.ndarray, rules: PassageRules
) -> Match | None:
    """Return the best passage between `behind` and `ahead` endpoints, relative to the midpoint."""
    text_len, source_len, n_edits = ahead[:, :, None] + behind[:, None]
    scores = np.where(
        text_len < rules.min_words,
        -1,
        rules.score(np.maximum(text_len, source_len), n_edits),
    )
    end_idx, start_idx = divmod(scores.argmax(), scores.shape[1])
    if scores[end_idx, start_idx] < 0:
        return None
    forward = ahead[:, end_idx].tolist()
    backward = behind[:, start_idx].tolist()
    return Match(
        -backward[0], forward[0], -backward[1], forward[1], backward[2] + forward[2]
    )


def _select_best_endpoints(
    end_costs: np.ndarray, rules: PassageRules
) -> list[np.ndarray]:
    """Select the best endpoints for each text length, scored by text length and by source length.

    Returns one array per window and direction, each column being (text length, source length, edits).
    """
    row, text_len = np.nonzero(end_costs.min(axis=1).T <= rules.max_edits)
    costs = np.minimum(end_costs[text_len, :, row], rules.max_edits + 1)
    ranks, offsets = _end_ranks(rules)
    best_diags = [
        costs.argmin(axis=1),
        ranks.take(offsets[text_len] + costs).argmax(axis=1),
    ]
    selected = np.zeros(end_costs.T.shape, bool)
    selected[row, best_diags, text_len] = True
    row, diag, text_len = np.unravel_index(np.flatnonzero(selected), selected.shape)
    ends = np.array(
        [text_len, text_len + diag - rules.max_edits, end_costs[text_len, diag, row]],
        np.int32,
    )
    return [
        ends[:, a:b]
        for a, b in pairwise(np.searchsorted(row, range(len(selected) + 1)))
    ]


@cache
def _end_ranks(rules: PassageRules) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat table of score ranks by (length, edits) and each endpoint's offset into it."""
    source_lengths = np.arange(-rules.max_edits, rules.reach + rules.max_edits + 1)
    scores = rules.score(source_lengths[:, None], np.arange(rules.max_edits + 2))
    scores[:, -1] = -np.inf
    ranks = np.unique(scores, return_inverse=True)[1].ravel()
    row_indices = np.add.outer(
        np.arange(rules.reach + 1), np.arange(2 * rules.max_edits + 1)
    )
    dtype = np.min_scalar_type(scores.size)
    return ranks.astype(dtype), (row_indices * scores.shape[1]).astype(dtype)


def _end_costs(ours: np.ndarray, theirs: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Compute banded edit distances from each window's midpoint to every matching word pair.

    All other cells exceed `max_edits`. The axes are text length, diagonal (source length minus text
    length plus `max_edits`) and window, with all forward halves before all backward halves. Each
    input row is a window with `reach` + `max_edits` words on either side of its midpoint.
    """
    a, b = _split_at_midpoints(ours, theirs, rules)
    band = rules.max_edits
    width = 2 * rules.max_edits + 1
    cost_type = np.min_scalar_type(2 * width + rules.reach).type
    mismatches = (
        sliding_window_view(b, width, axis=0).swapaxes(1, 2) != a[:, None]
    ).view(np.uint8)
    # Adding this bias makes skipping source words free, reducing that step to a cumulative minimum.
    bias = np.arange(width, dtype=cost_type)[::-1, None].repeat(a.shape[1], axis=1)
    costs = np.full((rules.reach + 1, width, a.shape[1]), cost_type(band + width))
    costs[0, band:] = band
    skip_cost = np.full_like(bias[1:], 2)
    for i, (prev_row, row) in enumerate(pairwise(costs)):
        np.add(prev_row, mismatches[i], out=row)
        np.minimum(row[:-1], prev_row[1:] + skip_cost, out=row[:-1])
        if a.shape[1] <= _SMALL_BATCH_ROWS:
            np.minimum.accumulate(row, out=row)
        else:
            for step in (2**power for power in range(band.bit_length())):
                row[step:] = np.minimum(row[step:], row[:-step])
        if i % 8 == 0 and (row - bias > band).all():
            break
    np.maximum(costs[:-1] - bias, mismatches * cost_type(band + 1), out=costs[1:])
    costs[0], costs[0, band] = band + 1, 0
    return costs


def _split_at_midpoints(
    ours: np.ndarray, theirs: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Split rows at their midpoints into forward columns followed by backward columns.

    The source columns are padded with `max_edits` leading zeros.
    """
    middle = ours.shape[1] // 2
    a, b = (
        np.vstack([x[:, middle:], x[:, middle - 1 :: -1]]).T.copy()
        for x in (ours, theirs)
    )
    return a[: rules.reach], np.vstack(
        [np.zeros((rules.max_edits, b.shape[1]), b.dtype), b]
    )


@lru_cache(_CACHE_SIZE)
def _edit_distance(ours: bytes, theirs: bytes) -> int:
    a, b = _as_words(ours), _as_words(theirs)
    if set(a).isdisjoint(b):
        return max(len(a), len(b))
    diag = len(b) - len(a)
    fronts = islice(enumerate(_wavefronts(a, b)), abs(diag), None)
    return next(
        cost for cost, (min_diag, front) in fronts if front[diag - min_diag] == len(a)
    )


def _as_words(words: bytes) -> memoryview:
    return memoryview(words).cast("I")


def _wavefronts(a, b) -> Iterator[tuple[int, list[int]]]:
    """Yield (lowest diagonal, wavefront) for 0, 1, 2, ... edits.

    A wavefront lists the furthest offset reached in `a` on each diagonal, starting from the lowest.
    A diagonal is the offset in `b` minus the offset in `a`.
    """
    len_a = len(a)
    len_b = len(b)
    min_diag = 0
    front = [-1]
    for cost in count():
        diags = range(max(-cost, -len_a), min(cost, len_b) + 1)
        prev_front = iter([-1, -1, *front, -1, -1][diags.start - min_diag + 1 :])
        lower = next(prev_front)
        center = next(prev_front)
        min_diag = diags.start
        front = []
        for diag, upper in zip(diags, prev_front, strict=False):
            offset = center + 1 if center > upper else upper + 1
            offset = lower if lower > offset else offset
            limit = len_a if len_a + diag < len_b else len_b - diag
            if offset >= limit:
                offset = limit
            elif a[offset] == b[offset + diag]:
                offset += _common_prefix_length(a, b, offset, offset + diag)
            front.append(offset)
            lower, center = center, upper
        yield min_diag, front

"""Detect benchmark contamination in documents with approximate substring matching.

An item may differ from a passage by up to k edits. If it is split into k + 1 pieces, at least one
piece must occur unchanged (pigeonhole principle), so exact piece lookups find every match. Each
candidate is verified in two stages, both using Myers' bit-parallel edit distance. The first checks
the section of the item around the piece: if every section of n pieces had at least n edits, the
item would have more than k. This rejects most false positives, and the second stage verifies the
remaining candidates against the whole item.

Texts are lowercased, and each run of punctuation and whitespace is collapsed to a single space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    from_code_points,
    to_code_points,
    normalize_text,
    ngram_hashes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    batch_slices,
)
from orderloom.llm.edit_distance import WORD_BITS, find_best_match, batch_min_distances
from orderloom.llm.narrow_joins import join_narrow
from orderloom.llm.tasks import ensure_parallelism, make_text_udf, sanitize_text
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import sort_with_position
from orderloom.operators.reuse import materialize, union_by_name

MATCHES_TYPE = (
    "array<struct<item_id: bigint, distance: int, start: bigint, end: bigint>>"
)

# Maximum benchmark characters to index and broadcast per block. Each item adds a fixed overhead,
# which also bounds the number of items per block.
BLOCK_CHARS = 4_000_000
ITEM_OVERHEAD_CHARS = 16

SECTION_CHARS = 30
HASHED_PIECE_CHARS = 16
FILTER_BITS = 22
HITS_PER_BATCH = 8_192
# Sections are compared on code points modulo this value. Collisions can only lower a distance.
ALPHABET_SIZE = 32


class ItemIndex:
    """Search index over the pieces and sections of a block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float, min_chars: int
    ):
        normalized = (
            (item_id, from_code_points(normalize_text(text, True)[0]).strip())
            for item_id, text in items
        )
        valid_items = [
            (item_id, text)
            for item_id, text in normalized
            if len(text) >= max(1, min_chars)
        ]
        self.item_ids = [item_id for item_id, _ in valid_items]
        self.texts = [text for _, text in valid_items]
        self.lengths = np.array([len(text) for text in self.texts], np.int64)
        self.budgets = np.floor(self.lengths * error_rate + 1e-9).astype(np.int64)
        codes = to_code_points("".join(self.texts))
        item_starts = sizes_to_offsets(self.lengths)

        piece_counts = self.budgets + 1
        item_idx = parent_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        self.piece_item = item_idx
        self.piece_start = piece_idx * self.lengths[item_idx] // piece_counts[item_idx]
        piece_end = (piece_idx + 1) * self.lengths[item_idx] // piece_counts[item_idx]
        self._index_pieces(
            codes,
            item_starts[item_idx] + self.piece_start,
            piece_end - self.piece_start,
        )

        section_counts = np.clip(self.lengths // SECTION_CHARS, 1, piece_counts)
        self.piece_section = (
            sizes_to_offsets(section_counts)[item_idx]
            + piece_idx * section_counts[item_idx] // piece_counts[item_idx]
        )
        pieces_per_section = np.bincount(self.piece_section)
        first_piece = sizes_to_offsets(pieces_per_section)[:-1]
        self.section_budget = pieces_per_section - 1
        self.section_start = self.piece_start[first_piece]
        # Truncating is safe: a prefix never has more edits than the whole section.
        length = np.minimum(
            piece_end[first_piece + pieces_per_section - 1] - self.section_start,
            WORD_BITS,
        )
        self.section_length = length
        symbols = (
            codes[
                concat_ranges(
                    item_starts[item_idx[first_piece]] + self.section_start, length
                )
            ]
            % ALPHABET_SIZE
        )
        self.symbol_places = np.zeros(len(length) * ALPHABET_SIZE, np.uint64)
        bits = np.uint64(1) << concat_ranges(0, length).astype(np.uint64)
        np.add.at(
            self.symbol_places, parent_indices(length) * ALPHABET_SIZE + symbols, bits
        )

    def _index_pieces(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        lengths = np.minimum(lengths, HASHED_PIECE_CHARS)
        self.pieces_by_length = {}
        self.may_be_piece = np.zeros(1 << FILTER_BITS, bool)
        for length, hashes in enumerate(ngram_hashes(codes, lengths.max(initial=0)), 1):
            if len(pieces := np.flatnonzero(lengths == length)):
                keys = hashes[starts[pieces]]
                order = np.argsort(keys)
                self.pieces_by_length[length] = keys[order], pieces[order]
                self.may_be_piece[keys >> (32 - FILTER_BITS)] = True

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return one list per text, in input order, with the best match of each item found."""
        # Scan all texts as one string. Only the final verification must respect text boundaries.
        codes, positions = normalize_text(" ".join(texts) + " ", keep_digits=True)
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(positions, text_starts)
        best_matches = [{} for _ in texts]
        for item_idx, start, end in self._suspect_stretches(codes):
            inner_bounds = bounds[
                np.searchsorted(bounds, start, "right") : np.searchsorted(bounds, end)
            ]
            for left, right in pairwise([start, *inner_bounds, end]):
                if right - left < self.lengths[item_idx] - self.budgets[item_idx]:
                    continue
                passage = from_code_points(codes[left:right])
                if match := find_best_match(
                    self.texts[item_idx], passage, self.budgets[item_idx]
                ):
                    row = np.searchsorted(bounds, left, "right") - 1
                    first, last = (
                        positions[[left + match[1], left + match[2] - 1]]
                        - text_starts[row]
                    )
                    match = match[0], int(first), int(last) + 1
                    best_matches[row][item_idx] = min(
                        match, best_matches[row].get(item_idx, match)
                    )
        return [
            [(self.item_ids[item_idx], *match) for item_idx, match in matches.items()]
            for matches in best_matches
        ]

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield piece hash hits as bounded batches of (text positions, piece indices)."""
        for length, hashes in enumerate(
            ngram_hashes(codes, max(self.pieces_by_length, default=0)), 1
        ):
            if length not in self.pieces_by_length:
                continue
            keys, pieces = self.pieces_by_length[length]
            positions = np.flatnonzero(
                self.may_be_piece.take(hashes >> (32 - FILTER_BITS))
            )
            first_hit = np.searchsorted(keys, hashes[positions])
            hit_counts = np.searchsorted(keys, hashes[positions], "right") - first_hit
            for batch in batch_slices(hit_counts, HITS_PER_BATCH):
                if hit_counts[batch].any():
                    hit_pieces = pieces[
                        concat_ranges(first_hit[batch], hit_counts[batch])
                    ]
                    yield np.repeat(positions[batch], hit_counts[batch]), hit_pieces

    def _suspect_stretches(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield merged candidate spans (item index, start, end) for hits whose sections match."""
        symbols = (codes % ALPHABET_SIZE).astype(np.uint8)
        alignments = set()
        for positions, pieces in self._hits(codes):
            section = self.piece_section[pieces]
            max_edits, length = (
                self.section_budget[section],
                self.section_length[section],
            )
            item_start = positions - self.piece_start[pieces]
            start, mask_offset = (
                item_start + self.section_start[section] - max_edits,
                section * ALPHABET_SIZE,
            )
            match_masks = (
                self.symbol_places.take(
                    mask_offset + symbols.take(start + step, mode="clip")
                )
                for step in range((length + 2 * max_edits).max())
            )
            is_candidate = batch_min_distances(length, match_masks) <= max_edits
            # Bucket alignments by the item's edit budget so nearby ones are verified together.
            item_indices = self.piece_item[pieces[is_candidate]]
            buckets = item_start[is_candidate] // (self.budgets[item_indices] + 1)
            alignments.update(
                np.unique(buckets * len(self.texts) + item_indices).tolist()
            )

        span = None
        for item_idx, bucket in sorted(
            divmod(key, len(self.texts))[::-1] for key in alignments
        ):
            max_edits, length = int(self.budgets[item_idx]), int(self.lengths[item_idx])
            start = max(0, bucket * (max_edits + 1) - max_edits)
            end = min(len(codes), bucket * (max_edits + 1) + length + 2 * max_edits)
            if span and span[0] == item_idx and start <= span[2]:
                start = span[1]
            elif span:
                yield span
            span = item_idx, start, end
        if span:
            yield span


def _iter_item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """Yield deduplicated items in blocks that exceed ``BLOCK_CHARS`` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text()
    ).distinct()
    size_expr = f"length(text) + {ITEM_OVERHEAD_CHARS}"
    total_chars = items.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    if total_chars <= BLOCK_CHARS:
        yield items.collect()
        return
    items_with_offsets = materialize(
        sort_with_position(items, ["item_id", "text"]).with_earlier(
            sums={"start": size_expr}
        )
    )
    for start in range(0, total_chars, BLOCK_CHARS):
        block = items_with_offsets.filter(
            F.col("start").between(start, start + BLOCK_CHARS - 1)
        )
        yield block.select(items.columns).collect()


def _build_match_columns(
    benchmark: DataFrame, error_rate: float, min_chars: int
) -> list[Column]:
    """Build one column per benchmark block that computes each row's matches."""
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    spark = benchmark.sparkSession

    def build_match_column(items: list[tuple[int | None, str]]) -> Column:
        broadcast_index = spark.sparkContext.broadcast(
            ItemIndex(items, error_rate, min_chars)
        )
        search_udf = make_text_udf(
            spark,
            lambda texts: broadcast_index.value.search(texts.to_pylist()),
            MATCHES_TYPE,
        )
        return search_udf(sanitize_text())

    return list(map(build_match_column, _iter_item_blocks(benchmark)))


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")


def _find_matches_by_digest(
    docs: DataFrame, match_columns: Sequence[Column]
) -> DataFrame:
    """Return the distinct pairs of text ``digest`` and ``match`` across all blocks.

    Each block gets a separate scan, so a task loads only one index. Scans output only the matches.
    """
    texts = ensure_parallelism(docs.select("text"))
    matches = union_by_name(
        texts.select("text", F.explode(column).alias("match"))
        for column in match_columns
    )
    return materialize(matches.select(_text_digest(), "match").distinct())


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, min_chars: int = 20
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches`` against a benchmark (``item_id``, ``text``).

    An item matches if a passage differs from it by at most ``error_rate`` edits per item
    character. Each match has ``item_id``, ``distance``, and ``start`` and ``end`` as code point
    offsets into the original text. If several passages match, the one with the lowest distance is
    returned, with ties going to the earliest. Null items and items shorter than ``min_chars`` are
    ignored, as they are not evidence of contamination. Items are deduplicated. Rows are searched
    independently, regardless of ``doc_id``.

    Document text is never shuffled or written. A benchmark too large to broadcast requires one
    scan per block.
    """
    match_columns = _build_match_columns(benchmark, error_rate, min_chars)
    if len(match_columns) == 1:
        doc_matches = ensure_parallelism(docs).select(
            "doc_id", match_columns[0].alias("matches")
        )
    else:
        grouped = _find_matches_by_digest(docs, match_columns).groupBy("digest")
        matches_by_digest = grouped.agg(F.collect_list("match").alias("matches"))
        digests = materialize(docs.select("doc_id", _text_digest()))
        doc_matches = lookup_join(
            digests, matches_by_digest, "digest", "doc_id", "left"
        )
    return doc_matches.selectExpr(
        "doc_id", "sort_array(array_distinct(coalesce(matches, array()))) AS matches"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, min_chars: int = 20
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    match_columns = _build_match_columns(benchmark, error_rate, min_chars)
    if len(match_columns) == 1:
        return ensure_parallelism(docs).filter(F.size(match_columns[0]) == 0)
    contaminated_digests = (
        _find_matches_by_digest(docs, match_columns).select("digest").distinct()
    )
    keyed_docs = docs.select("doc_id", _text_digest(), F.struct("*").alias("row"))
    return join_narrow(keyed_docs, contaminated_digests, "digest", "left_anti").select(
        "row.*"
    )

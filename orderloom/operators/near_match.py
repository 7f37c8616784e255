"""Fuzzy matching: find all pairs of texts within edit distance 2 without a cross join.

Texts are compared only if they share a blocking signature. Any two texts within two edits are
guaranteed to share a signature of each kind:

* Class deletion: all characters are divided into seven classes. Two edits affect at most four
  characters, so deleting some combination of four classes from both texts makes them equal. This
  needs few signatures regardless of text length.
* Character deletion: texts in oversized blocks are re-blocked on every way of deleting up to two
  individual characters. This produces more signatures, but texts that share one are always
  similar, so the cost scales with the output size.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.sql import exprs
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import (
    materialize,
    materialize_with_metrics,
    union_by_name,
    with_columns_evaluated_once,
)
from orderloom.operators.sizes import repartition_for_fan_out

MAX_DISTANCE = 2

# Lowercase letters and digits in classes of similar frequency. All others are assigned by hash.
CHARACTER_CLASSES = ("ejq0", "abvz1", "fgox2", "ikpu3", "cmny45", "dhrw67", "lst89")

# A text is compared with its whole block if that is cheaper than character deletion signatures.
SMALL_BLOCK_TEXTS = 32
DELETIONS_PER_COMPARISON = 3
# Larger blocks are tiled across tasks; each tile pairs about this many texts with the whole block.
TEXTS_PER_TILE = 200


def find_fuzzy_pairs(
    df: DataFrame, column: str, other: DataFrame | None = None
) -> DataFrame:
    """Find all pairs of distinct values in a column that are within edit distance 2.

    Returns ``left_text``, ``right_text`` and their Levenshtein ``distance``, once per pair. If
    ``other`` is given, the left text comes from ``df`` and the right text from ``other``.
    """
    pairs = candidate_pairs(df, column, other)
    scored_pairs = with_columns_evaluated_once(
        pairs, distance=f"levenshtein(left_text, right_text, {MAX_DISTANCE})"
    )
    return scored_pairs.filter("distance >= 0")


def candidate_pairs(
    df: DataFrame, column: str, other: DataFrame | None = None
) -> DataFrame:
    """Return the pairs of texts that share a signature, for ``find_fuzzy_pairs`` to compare."""
    sides = [
        df.selectExpr(f"{column} AS text", "true AS left", f"{other is None} AS right")
    ]
    if other is not None:
        sides.append(
            other.selectExpr(f"{column} AS text", "false AS left", "true AS right")
        )
    grouped = union_by_name(sides).filter("text IS NOT NULL").groupBy("text")
    distinct_texts = materialize(
        grouped.agg(
            *exprs("any(left) AS is_left", "any(right) AS is_right")
        ).selectExpr(
            "*", "monotonically_increasing_id() AS id", "length(text) AS length"
        )
    )
    id_condition = "l.id < r.id" if other is None else "l.id != r.id"

    # The two blocking strategies overlap by the maximum length difference, so no pair is missed.
    members, has_oversized_blocks = _block_by_signature(
        _class_deletion_signatures(repartition_for_fan_out(distinct_texts, "id"))
    )
    candidates = members.filter(
        f"NOT {_is_oversized_block(f'length + {MAX_DISTANCE}')}"
    )
    if has_oversized_blocks:
        texts_to_reblock = distinct_texts.join(
            members.filter(_is_oversized_block("length")).select("id"),
            "id",
            "left_semi",
        )
        candidates = candidates.unionByName(
            _block_by_signature(
                _char_deletion_signatures(
                    repartition_for_fan_out(texts_to_reblock, "id")
                )
            )[0]
        )

    pairs = _join_on_signature(candidates, id_condition).distinct()
    for side in ("left", "right"):
        text_lookup = distinct_texts.selectExpr(
            f"id AS {side}_id", f"text AS {side}_text"
        )
        pairs = pairs.join(text_lookup, f"{side}_id")
    return pairs.select("left_text", "right_text")


def _block_by_signature(signatures: DataFrame) -> tuple[DataFrame, bool]:
    """Keep rows whose signature occurs on both sides, adding ``n``, the block's left text count.

    Also returns whether any of these blocks is oversized.
    """
    signatures = materialize(
        signatures.select("id", "length", "is_left", "is_right", "signature")
    )
    block_stats = signatures.groupBy("signature").agg(
        *exprs(
            "count_if(is_left) AS n",
            "min(length) AS shortest",
            "any(is_left) AND any(is_right) AND min(id) < max(id) AS pairs",
        )
    )
    blocks, metrics = materialize_with_metrics(
        block_stats.filter("pairs"),
        crowded=f"count_if({_is_oversized_block('shortest')})",
    )
    return lookup_join(signatures, blocks, "signature", "id"), metrics["crowded"] > 0


def _is_oversized_block(length: str) -> str:
    return f"n > greatest({SMALL_BLOCK_TEXTS}, pow({length}, 2) / {2 * DELETIONS_PER_COMPARISON})"


def _class_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate one signature per text for each combination of deleted character classes.

    The regex and the array filter give the same result; the regex is faster but only handles
    a-z and 0-9.
    """
    when_clauses = (
        f"WHEN contains('{chars}', c) THEN {n}"
        for n, chars in enumerate(CHARACTER_CLASSES)
    )
    class_expr = f"CASE {' '.join(when_clauses)} ELSE pmod(hash(c), {len(CHARACTER_CLASSES)}) END"
    classified_chars = (
        f"transform(split(text, ''), c -> struct(c AS value, {class_expr} AS class))"
    )
    texts = with_columns_evaluated_once(
        texts, letters=f"if(text RLIKE '[^a-z0-9]', {classified_chars}, NULL)"
    )

    def delete_classes(classes: tuple[int, ...]) -> str:
        deleted_chars = "".join(CHARACTER_CLASSES[n] for n in classes)
        return f"""if(letters IS NULL, regexp_replace(text, '[{deleted_chars}]+', ''),
                      array_join(filter(letters, c -> c.class NOT IN {classes}).value, ''))"""

    variants = map(
        delete_classes, combinations(range(len(CHARACTER_CLASSES)), 2 * MAX_DISTANCE)
    )
    signatures = f"transform(array({', '.join(variants)}), (rest, choice) -> xxhash64(choice, rest))"
    return texts.selectExpr("*", f"explode({signatures}) AS signature")


def _char_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate a signature for each way of deleting up to two characters from a text.

    Positions are 1-based; deleting the position just past the end leaves the text unchanged.
    """

    def delete_char(df: DataFrame, start_position: str) -> DataFrame:
        """Generate single-character deletions, once per run of identical characters."""
        return (
            df.selectExpr(
                "*", f"explode(sequence({start_position}, length(text) + 1)) AS place"
            )
            .filter("place = 1 OR substr(text, place, 1) != substr(text, place - 1, 1)")
            .withColumns(
                {
                    "text": F.expr("overlay(text, '', place, 1)"),
                    "deleted": F.col("place"),
                }
            )
            .drop("place")
        )

    variants = delete_char(delete_char(texts, "1"), "deleted")
    return variants.selectExpr("*", "xxhash64(text) AS signature")


def _join_on_signature(members: DataFrame, ordered: str) -> DataFrame:
    num_tiles = f"ceil(n / {TEXTS_PER_TILE})"
    left = members.filter("is_left").selectExpr(
        "*", f"pmod(xxhash64(id), {num_tiles}) AS tile"
    )
    right = members.filter("is_right").selectExpr(
        "*", f"explode(sequence(0, {num_tiles} - 1)) AS tile"
    )
    join_condition = f"""l.signature = r.signature AND l.tile = r.tile AND {ordered}
                      AND abs(l.length - r.length) <= {MAX_DISTANCE}"""
    # Force a sort-merge join: Spark's size estimate ignores explode fan-out, so it would broadcast.
    pairs = left.alias("l").hint("merge").join(right.alias("r"), F.expr(join_condition))
    return pairs.selectExpr("l.id AS left_id", "r.id AS right_id")

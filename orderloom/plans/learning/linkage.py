"""Match unknown supplier names to stored suppliers using probabilistic record linkage.

Uses the Fellegi-Sunter model: name, address, phone and email each have one agreement probability
for matches (m) and another for non-matches (u). Both are estimated without labels, by expectation
maximisation (EM) on the agreement pattern counts.

Agreement on more fields never lowers the score, so one candidate per subset of the fields is enough
to find the best match: a stored supplier that agrees on every field in the subset. A value shared
by half the suppliers therefore costs no more than any other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.contacts import email_key, name_key, phone_key, street, town
from orderloom.functions.sql import exprs
from orderloom.operators.joins import lookup_join
from orderloom.operators.near_match import find_fuzzy_pairs
from orderloom.operators.reuse import materialize, share, union_by_name
from orderloom.sources.tables import Tables

FIELDS = ("name", "address", "phone", "email")

# Agreement levels: different or missing (0), fuzzy match (1, names only) and exact match (2).
# These are the prior probabilities of each level for matches and non-matches, and the weight of
# the prior, expressed as a number of names.
PRIOR_PROBABILITIES = ((0.2, 0.1, 0.7), (0.98, 0.01, 0.01))
PRIOR_PSEUDOCOUNT = 10
EM_ITERATIONS = 200

# A subset is a bitmask where bit n selects field n. Its key is null if any selected field is null.
_SUBSETS = f"explode(sequence(1, {2 ** len(FIELDS) - 1})) AS subset"
_SUBSET_KEY = "concat({}) AS key".format(
    ", '|', ".join(
        f"if(getbit(subset, {i}) = 1, {field}, '')" for i, field in enumerate(FIELDS)
    )
)


class LinkModel(NamedTuple):
    """The prior log odds of a match and the match weight for each field and agreement level."""

    base: float
    weights: np.ndarray

    @property
    def log_odds(self) -> str:
        """SQL for the match log odds, penalising common values, which often agree by chance."""
        terms = (
            f"array({', '.join(f'{weight}d' for weight in weights)})[levels[{i}]]"
            for i, weights in enumerate(self.weights)
        )
        return f"({self.base}d + {' + '.join(terms)} - ln(sharers))"


def _address_key(street_expr: str, town_expr: str) -> str:
    return f"{name_key(street_expr)} || ',' || {name_key(town_expr)}"


def normalize_stored_suppliers(suppliers: DataFrame) -> DataFrame:
    """Normalise the ``FIELDS`` of the stored suppliers for comparison."""
    return suppliers.selectExpr(
        "supplier_id",
        f"{name_key('supplier_name')} AS name",
        f"{_address_key('address', 'town')} AS address",
        f"{phone_key('contact_number')} AS phone",
        f"{email_key('email')} AS email",
    )


def get_unmatched_records(extract: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return one record per unknown supplier name and distinct set of contact details.

    ``extract_rows`` counts the rows with those details. Rows are often incomplete, so each name
    also gets a record with the most frequent usable value per field and a null ``extract_rows``.
    """
    variant_counts = (
        extract.filter("supplier_name IS NOT NULL")
        .groupBy("supplier_name", "supp_address", "supp_contact_number", "supp_email")
        .count()
    )
    stored_names = suppliers.select("supplier_name").distinct()
    contact_cols = "supp_address, supp_contact_number, supp_email"
    unmatched = lookup_join(
        share(variant_counts), stored_names, "supplier_name", contact_cols, "left_anti"
    )
    field_exprs = {
        "address": _address_key(street("supp_address"), town("supp_address")),
        "phone": phone_key("supp_contact_number"),
        "email": email_key("supp_email"),
    }
    group_cols = exprs(
        "supplier_name", *(f"{expr} AS {field}" for field, expr in field_exprs.items())
    )
    normalized = materialize(
        unmatched.groupBy(*group_cols).agg(F.expr("sum(count) AS extract_rows"))
    )

    mode_exprs = (
        f"min_by(value, struct(-n, value)) FILTER (WHERE field = '{field}') AS {field}"
        for field in field_exprs
    )
    most_frequent = (
        normalized.unpivot(
            ["supplier_name", "extract_rows"], list(field_exprs), "field", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("supplier_name", "field", "value")
        .agg(F.expr("sum(extract_rows) AS n"))
        .groupBy("supplier_name")
        .agg(*exprs(*mode_exprs))
    )
    return union_by_name([normalized, most_frequent]).selectExpr(
        "*", f"{name_key('supplier_name')} AS name"
    )


def generate_candidates(unmatched: DataFrame, stored: DataFrame) -> DataFrame:
    """Find the oldest matching stored supplier for each unmatched record and subset of fields.

    Names match within an edit distance of two; ``name_distance`` holds the distance.
    """
    fuzzy_pairs = find_fuzzy_pairs(unmatched, "name", stored).toDF(
        "name", "spelling", "distance"
    )
    fuzzy_matches = lookup_join(
        unmatched,
        materialize(fuzzy_pairs),
        "name",
        "supplier_name, address, phone, email",
    )
    name_variants = union_by_name(
        [
            unmatched.selectExpr("*", "0 AS distance"),
            fuzzy_matches.drop("name").withColumnRenamed("spelling", "name"),
        ]
    )
    lookup_keys = (
        name_variants.selectExpr("*", _SUBSETS)
        .selectExpr("supplier_name", "distance", "subset", _SUBSET_KEY)
        .filter("key IS NOT NULL AND (distance = 0 OR getbit(subset, 0) = 1)")
        .distinct()
    )
    blocking_index = (
        stored.selectExpr("*", _SUBSETS)
        .groupBy(*exprs("subset", _SUBSET_KEY))
        .agg(*exprs("min(supplier_id) AS supplier_id", "count(*) AS sharers"))
    )
    candidates = lookup_join(
        share(lookup_keys),
        materialize(blocking_index),
        ["subset", "key"],
        "supplier_name",
    )
    contact_levels = (f"2 * getbit(subset, {i})" for i in range(1, len(FIELDS)))
    return candidates.selectExpr(
        "supplier_name",
        "supplier_id",
        "sharers",
        "if(getbit(subset, 0) = 1, distance, NULL) AS name_distance",
        f"array(getbit(subset, 0) * if(distance = 0, 2, 1), {', '.join(contact_levels)}) AS levels",
    )


def fit_model(patterns: np.ndarray, name_counts: np.ndarray) -> LinkModel:
    """Fit the model by EM, given how many names have each pattern with their closest candidate."""
    prior = np.array(PRIOR_PROBABILITIES)[:, None, :]
    one_hot = np.eye(prior.shape[-1])[patterns]
    level_probs = prior.repeat(len(FIELDS), axis=1)
    class_probs = np.array([0.5, 0.5])
    for _ in range(EM_ITERATIONS):
        likelihood = class_probs * np.exp(
            np.einsum("pfl,cfl->pc", one_hot, np.log(level_probs))
        )
        expected_counts = (
            name_counts[:, None] * likelihood / likelihood.sum(axis=1, keepdims=True)
        )
        class_counts = expected_counts.sum(axis=0) + PRIOR_PSEUDOCOUNT
        level_counts = (
            np.einsum("pc,pfl->cfl", expected_counts, one_hot)
            + PRIOR_PSEUDOCOUNT * prior
        )
        level_probs = level_counts / class_counts[:, None, None]
        class_probs = class_counts / class_counts.sum()

    weights = np.maximum.accumulate(np.log(level_probs[0] / level_probs[1]), axis=1)
    return LinkModel(float(np.log(class_probs[0] / class_probs[1])), weights)


def score_best_matches(extract: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return each unknown name with its best stored match, if any, and the match probability."""
    unmatched = materialize(get_unmatched_records(extract, suppliers))
    no_match_rows = unmatched.selectExpr(
        "supplier_name",
        "extract_rows",
        "1 AS sharers",
        f"array_repeat(0, {len(FIELDS)}) AS levels",
    )
    candidates = materialize(
        union_by_name(
            [
                generate_candidates(
                    unmatched, share(normalize_stored_suppliers(suppliers))
                ),
                no_match_rows,
            ]
        )
    )
    by_name = candidates.groupBy("supplier_name")

    agreement = " + ".join(f"levels[{i}]" for i in range(len(FIELDS)))
    closest = by_name.agg(
        F.expr(f"max_by(levels, struct({agreement}, levels)) AS levels")
    )
    pattern_counts = sorted(closest.groupBy("levels").count().collect())
    model = fit_model(
        np.array([levels for levels, _ in pattern_counts], int).reshape(
            -1, len(FIELDS)
        ),
        np.array([count for _, count in pattern_counts]),
    )

    candidate_struct = (
        f"struct(supplier_id, name_distance, levels, {model.log_odds} AS log_odds)"
    )
    best_matches = by_name.agg(
        *exprs(
            "sum(extract_rows) AS extract_rows",
            f"min_by({candidate_struct}, struct(-{model.log_odds}, name_distance, supplier_id)) AS best",
        )
    ).selectExpr("supplier_name", "extract_rows", "best.*")
    stored_names = suppliers.selectExpr("supplier_id", "supplier_name AS stored_name")
    return lookup_join(
        best_matches, stored_names, "supplier_id", "supplier_name", "left"
    ).selectExpr(
        "supplier_name",
        "extract_rows",
        "supplier_id",
        "stored_name",
        "name_distance",
        *(f"levels[{i}] > 0 AS {field}_agrees" for i, field in enumerate(FIELDS)),
        "1 / (1 + exp(-log_odds)) AS match_probability",
    )


def link_suppliers_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each new name in the extract matches a stored supplier."""
    tables = Tables(spark, data_dir)
    return score_best_matches(tables.extract, tables.suppliers)

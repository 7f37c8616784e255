from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from orderloom.llm import narrow_joins, near_duplicates
from orderloom.llm.bag_minhash import Bags, compute_signatures
from orderloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from orderloom.llm.queries import near_duplicate_groups
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def make_bags(*bags: dict[int, int]) -> Bags:
    elements = np.array([element for bag in bags for element in bag], np.uint64)
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return Bags(elements, weights, np.array([len(bag) for bag in bags]))


def brute_force_clusters(docs: list[tuple[int, str]]) -> dict[int, int]:
    bags, inverted_index, clusters = {}, defaultdict(set), {}
    for doc_id, text in docs:
        words = text.lower().split()
        bag = bags[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
        to_merge = {doc_id}
        for other in set().union(*(inverted_index[shingle] for shingle in bag)):
            overlap = sum(
                min(bag[s], bags[other][s]) for s in bag.keys() & bags[other].keys()
            )
            if 5 * overlap >= 4 * (bag.total() + bags[other].total() - overlap):
                to_merge.add(clusters[other])
        clusters[doc_id] = doc_id
        clusters = {
            i: min(to_merge) if root in to_merge else root
            for i, root in clusters.items()
        }
        for shingle in bag:
            inverted_index[shingle].add(doc_id)
    return clusters


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 1}, {1: 2}),
        ({1: 5}, {1: 7}),
        ({1: 3}, {2: 3}),
        ({1: 5, 2: 100, 3: 1}, {1: 9, 2: 37, 4: 20}),
        ({1: 1_000_000, 2: 3}, {1: 600_001, 2: 90_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1_000), 1)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(left, right):
    similarity = (Counter(left) & Counter(right)).total() / (
        Counter(left) | Counter(right)
    ).total()
    left_signature, right_signature = compute_signatures(make_bags(left, right), 8_192)
    std_error = np.sqrt(similarity * (1 - similarity) / 8_192)
    assert abs((left_signature == right_signature).mean() - similarity) <= 4 * std_error


def test_signature_is_independent_of_other_bags():
    bag = {7: 2, 8: 41, 9: 1}
    assert (
        compute_signatures(make_bags(bag), 64)[0]
        == compute_signatures(make_bags({1: 1}, {}, bag), 64)[2]
    ).all()


def test_similarity_threshold_is_exact_and_counts_repeated_shingles(spark):
    words = random_text(104, 1).split()
    phrase = random_text(6, 2) + " "
    texts = [
        " ".join(words),
        "\n".join(words[:84]).upper(),
        " ".join(words[21:]),
        phrase * 10,
        phrase * 11,
        phrase * 20,
    ]
    clusters_df = near_duplicate_classes(documents(spark, enumerate(texts)))
    assert [class_id for _, class_id in sorted(clusters_df.collect())] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


@pytest.mark.parametrize("block_shingles", [500_000, 3_000])
def test_large_clusters_match_brute_force(
    spark, as_if_large, monkeypatch, block_shingles
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(narrow_joins, "BROADCAST_ROWS", 10)
    rng, chain = Random(3), [random_text(100, 1)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    # Variants on both sides of the similarity threshold; their source text is not in the input.
    variants = [
        apply_random_edits(random_text(150, 2), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    shared_prefix_texts = [
        f"{random_text(80, 3)} {random_text(rng.randint(5, 60), 100 + i)}"
        for i in range(100)
    ]
    texts = [*chain, *variants, *shared_prefix_texts, *[random_text(50, 4)] * 150]
    docs = list(zip(rng.sample(range(10_000), len(texts)), texts))
    assert dict(
        near_duplicate_classes(documents(spark, docs)).collect()
    ) == brute_force_clusters(docs)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (9, f"{LONG_TEXT} and more")])
    expected = [
        (doc_id, 1 if doc_id in (2, 3) else doc_id) for doc_id, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(near_duplicate_classes(docs_df), [*expected, (9, 4)])

    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and deduped_df.exceptAll(docs_df).isEmpty()
    )
    assert_same_rows(
        deduped_df.select("doc_id"),
        zip([1, 4, 5, 6, 7, 8, None, None, -(2**63), 2**63 - 1]),
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    clusters_df = near_duplicate_groups(spark, sample_dir).select("doc_id", "class_id")
    assert dict(clusters_df.collect()) == brute_force_clusters(docs)

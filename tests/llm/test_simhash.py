import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from claimsift.llm import queries
from claimsift.llm.golay import nearby_codewords
from claimsift.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.support import assert_rows, find_connected_components, collect_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def pairs_within_hamming_distance(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def collect_linked_pairs(table, fingerprints, **options):
    signed_df = table(
        "fingerprint bigint", [((fp + 2**63) % 2**64 - 2**63,) for fp in fingerprints]
    )
    return [
        (a % 2**64, b % 2**64)
        for a, b in link_fingerprints(signed_df, **options).collect()
    ]


def test_words_within_two_bits_share_a_key():
    flip_masks = np.array(
        [a | b for a, b in product([1 << bit for bit in range(23)], repeat=2)]
    )
    for word in np.random.default_rng(0).integers(0, 1 << 23, 300):
        word_keys = nearby_codewords(np.array([word]))[1]
        row_indices, keys = nearby_codewords(word ^ flip_masks)
        assert len(word_keys) in (1, 6) and 0 <= keys.min() and keys.max() < 4096
        assert set(row_indices[np.isin(keys, word_keys)]) == set(range(len(flip_masks)))


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a B\x0bc", "É é\u00a0x\x1cy z", "a b c d e", "x y z " * 30_000],
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_links_up_to_four_bit_flips_across_segments_but_not_five(table):
    rng, fingerprints = random.Random(1), set()
    segments = [range(23), range(23, 46), range(46, 64)]
    for flip_counts in [s for s in product(range(6), repeat=3) if sum(s) <= 5] * 12:
        bits = [
            bit
            for segment, n in zip(segments, flip_counts)
            for bit in rng.sample(segment, n)
        ]
        base = rng.getrandbits(64)
        fingerprints |= {base, base ^ sum(1 << bit for bit in bits)}
    assert set(
        find_connected_components(collect_linked_pairs(table, fingerprints))
    ) == set(find_connected_components(pairs_within_hamming_distance(fingerprints)))
    close_pairs = collect_linked_pairs(table, fingerprints, max_distance=2)
    assert set(find_connected_components(close_pairs)) == set(
        find_connected_components(pairs_within_hamming_distance(fingerprints, 2))
    )


def test_skewed_bucket_is_split_without_losing_links(table, as_if_large):
    rng = random.Random(2)
    fingerprints = {rng.getrandbits(21) for _ in range(250)}
    linked_pairs = collect_linked_pairs(table, fingerprints, block_rows=100)
    assert set(find_connected_components(linked_pairs)) == set(
        find_connected_components(pairs_within_hamming_distance(fingerprints))
    )


def test_rejects_max_distance_above_supported_limit(table):
    with pytest.raises(ValueError):
        collect_linked_pairs(table, [1], max_distance=5)


def test_near_duplicate_edge_cases(odd_docs):
    groups_df = near_duplicate_groups(odd_docs).select("doc_id", "component_id")
    assert_rows(
        groups_df,
        [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (6, 6), (None, None)],
    )
    expected_df = odd_docs.filter("doc_id NOT IN (2, 3) OR doc_id IS NULL").distinct()
    assert_rows(drop_near_duplicates(odd_docs), collect_rows(expected_df))
    assert near_duplicate_groups(odd_docs.limit(0)).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, data_dir, duck):
    documents = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in documents}
    edges = [
        (hex(a), hex(b))
        for a, b in pairs_within_hamming_distance(set(fingerprints.values()))
    ]
    assert edges
    expected = []
    for component in find_connected_components(
        edges + [(doc_id, hex(fp)) for doc_id, fp in fingerprints.items()]
    ):
        doc_ids = component & fingerprints.keys()
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(doc_ids)) for doc_id in doc_ids
        ]
    assert_rows(queries.near_duplicates(spark, data_dir), expected)

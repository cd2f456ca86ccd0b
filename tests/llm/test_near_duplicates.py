import itertools
import string
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from hashmark.llm.components import EDGE_SCHEMA, connected_components
from hashmark.llm.group_links import find_spanning_edges
from hashmark.llm.minhash import (
    SYMBOL_DTYPE,
    HammingCriterion,
    hamming_radius,
    shingle_sets,
    compute_signatures,
)
from hashmark.llm.near_duplicates import (
    drop_near_duplicates,
    find_hamming_edges,
    cluster_near_duplicates,
    split_by_chunks,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import make_df, measured, to_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force(texts, width, similarity):
    doc_shingles = []
    for words in (
        split_words((text or "").translate(ASCII_LOWERCASE_TABLE)) for text in texts
    ):
        doc_shingles.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    pairs = itertools.combinations(
        [doc_id for doc_id, shingles in enumerate(doc_shingles) if shingles], 2
    )
    overlaps = {(a, b): len(doc_shingles[a] & doc_shingles[b]) for a, b in pairs}
    threshold = Fraction(str(similarity))
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= threshold * (len(doc_shingles[a]) + len(doc_shingles[b]) - n)
    ]
    return [
        (n, len(doc_shingles[n]), root, root == n)
        for n, root in enumerate(find_component_roots(len(texts), edges))
    ]


def apply_random_edits(text, seed, n_edits):
    words = split_words(text)
    for i in np.random.default_rng(seed).choice(len(words), n_edits, replace=False):
        words[i] = f"edit{seed}-{i}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("width", "similarity", "block_members"),
    [(3, 0.85, 512), (3, 0.85, 7), (5, 0.8, 16)],
)
def test_clusters_match_brute_force(spark, width, similarity, block_members):
    base_text = generate_text(0, 200)
    chain = [generate_text(1, 200)]
    long_text = generate_text(2, 60_000)
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 1000 + step, 3))
    near_threshold = [
        apply_random_edits(base_text, seed, 2 + seed % 6) for seed in range(80)
    ]
    outlier_neighbors = [
        apply_random_edits(text, 500 + n, 1)
        for n, text in enumerate(near_threshold[5::6])
    ]
    boilerplate = [
        f"{generate_text(3, 70)} {generate_text(2000 + n, 5 + n)}" for n in range(30)
    ]
    texts = [
        *near_threshold,
        *outlier_neighbors,
        *chain,
        *boilerplate,
        *[base_text.upper()] * 60,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 4, 300),
        apply_random_edits(long_text, 5, 9000),
        "ONE",
        "Ä",
        "ä",
    ]
    texts = [texts[i] for i in np.random.default_rng(6).permutation(len(texts))]
    clusters = cluster_near_duplicates(
        documents(spark, texts), width, similarity, block_members=block_members
    )
    assert to_sorted_rows(clusters) == brute_force(texts, width, similarity)


def test_edit_chain_across_many_blocks_matches_brute_force(spark):
    chain = [generate_text(1, 200)]
    for step in range(400):
        chain.append(apply_random_edits(chain[-1], step, 5 + (step % 50 == 0) * 2))
    texts = [chain[i] for i in np.random.default_rng(11).permutation(len(chain))]
    clusters = cluster_near_duplicates(
        documents(spark, texts), 3, 0.85, block_members=4
    )
    assert to_sorted_rows(clusters) == brute_force(texts, 3, 0.85)


def make_template_pages(count, n_unique_words=lambda page: 40):
    template = " ".join(f"shared{n}" for n in range(240))
    return [
        " ".join([template, *(f"{page}-{n}" for n in range(n_unique_words(page)))])
        for page in range(count)
    ]


@pytest.mark.parametrize(
    "n_own",
    [lambda page: 40, lambda page: 32 + page % 45 if page else 8],
    ids=["even", "uneven"],
)
def test_near_duplicates_among_template_pages_match_brute_force(spark, n_own):
    pages = make_template_pages(300, n_own)
    texts = [
        *pages,
        *(
            apply_random_edits(page, seed, 2 + seed % 6)
            for seed, page in enumerate(pages[::10])
        ),
    ]
    texts = [texts[i] for i in np.random.default_rng(12).permutation(len(texts))]
    assert to_sorted_rows(
        cluster_near_duplicates(documents(spark, texts), block_members=8)
    ) == brute_force(texts, 5, 0.8)


def test_shuffle_size_scales_near_linearly_with_template_page_count(spark):
    shuffle_bytes = []
    for count in (2_000, 8_000):
        with measured(spark) as metrics:
            assert (
                cluster_near_duplicates(documents(spark, make_template_pages(count)))
                .filter("kept")
                .count()
                == count
            )
        shuffle_bytes.append(metrics["shuffled_bytes"])
    assert shuffle_bytes[1] <= 2.3**2 * shuffle_bytes[0]


def test_similarity_threshold_is_exact_and_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 2))
        for prefix, size in zip("aabb", (200, 170, 200, 169))
    ]
    clusters = cluster_near_duplicates(documents(spark, texts), 3, 0.85)
    assert to_sorted_rows(clusters, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_hamming_join_finds_all_pairs_within_radius_regardless_of_mismatch_positions(
    spark,
):
    rng = np.random.default_rng(7)
    radius = 41
    rows = []
    for pair in range(300):
        signature = rng.integers(1 << 16, size=128).astype(SYMBOL_DTYPE)
        two_per_chunk = np.concatenate(
            [rng.choice(chunk, 2, False) for chunk in np.array_split(range(128), 21)]
        )
        mismatches = [
            rng.permutation(two_per_chunk)[:radius],
            *(rng.permutation(128)[: radius + n] for n in (0, 1)),
        ]
        mutated = signature.copy()
        mutated[mismatches[pair % 3]] ^= 1
        rows += [(2 * pair, signature.tobytes()), (2 * pair + 1, mutated.tobytes())]
    edges = find_hamming_edges(
        make_df(spark, "id long, payload binary", rows), 128, radius
    )
    assert to_sorted_rows(edges) == [
        (2 * pair + 1, 2 * pair) for pair in range(300) if pair % 3 < 2
    ]


def test_signature_distances_follow_binomial_model_used_for_radius():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(size))
        for pair in range(1500)
        for size in (100, 85)
    ]
    signatures = compute_signatures(*shingle_sets(pa.array(texts), 1), 128)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert (distances.mean(), distances.var()) == (
        pytest.approx(19.2, abs=0.4),
        pytest.approx(16.3, rel=0.12),
    )
    assert distances.max() <= hamming_radius(128, 0.85, 1e-6) == 41


def test_large_near_duplicate_group_emits_one_edge_per_member(spark):
    signature = np.arange(128, dtype=SYMBOL_DTYPE)
    rows = [
        (
            n,
            np.where(signature == n % 128, 1000 + n, signature)
            .astype(SYMBOL_DTYPE)
            .tobytes(),
        )
        for n in range(1, 1500)
    ]
    edges = find_hamming_edges(
        make_df(spark, "id long, payload binary", [(0, signature.tobytes()), *rows]),
        128,
        41,
    )
    assert to_sorted_rows(edges) == [(n, 0) for n in range(1, 1500)]


def cluster_numbers(spark, numbers, block_members):
    """Cluster numbers at most 10 apart, using a single candidate group led by the first number.

    Return the component roots and the number of pairs compared.
    """
    n_compared = spark.sparkContext.accumulator(0)

    class DistanceCriterion:
        def holds(self, left, right):
            return abs(int(left) - int(right)) <= 10

        def matrix(self, left, right):
            n_compared.add(len(left) * len(right))
            return np.array([[self.holds(a, b) for b in right] for a in left])

    payloads = make_df(
        spark,
        "id long, payload binary",
        [(n, b"%d" % number) for n, number in enumerate(numbers)],
    )
    edges = find_spanning_edges(
        payloads.filter("id > 0").selectExpr("0L AS leader", "id"),
        payloads,
        DistanceCriterion(),
        block_members,
    )
    return find_component_roots(len(numbers), to_sorted_rows(edges)), n_compared.value


@pytest.mark.parametrize("leader", [0, 1000], ids=["at the edge", "an outlier"])
def test_dense_group_comparisons_are_linear_regardless_of_leader(spark, leader):
    roots, n_compared = cluster_numbers(
        spark, [leader, *(n % 40 for n in range(3000)), 2000, 2001], block_members=40
    )
    assert (
        roots == [0, *[int(leader > 0)] * 3000, 3001, 3001]
        and n_compared < 3 * 40 * 3000
    )


@pytest.mark.parametrize("n_beside_leader", [0, 150])
def test_sparse_group_preserves_connectivity(spark, n_beside_leader):
    numbers = (
        [500] * (1 + n_beside_leader)
        + [800] * 60
        + np.random.default_rng(9).integers(2000, size=200).tolist()
    )
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(numbers)), 2)
        if abs(numbers[a] - numbers[b]) <= 10
    ]
    assert cluster_numbers(spark, numbers, block_members=20)[0] == find_component_roots(
        len(numbers), edges
    )


def pages_of_one_template(random, count):
    """Generate signatures that take about half their symbols from a shared template.

    Every tenth signature is at Hamming distance 41 from the previous one, just within the radius.
    """
    signatures = np.where(
        random.random((count, 128)) < 0.5,
        np.arange(128),
        random.integers(1 << 16, size=(count, 128)),
    )
    for row in range(9, count, 10):
        signatures[row] = signatures[row - 1]
        signatures[row, random.permutation(128)[:41]] ^= random.integers(1, 1 << 16, 41)
    return signatures


def chains_of_edits(random, count):
    """Generate chains of 400 signatures, each differing from the previous one in 30 symbols."""
    signatures = random.integers(1 << 16, size=(count, 128))
    for row in np.flatnonzero(np.arange(count) % 400):
        unchanged = random.permutation(128)[30:]
        signatures[row, unchanged] = signatures[row - 1, unchanged]
    return signatures


@pytest.mark.parametrize("make", [pages_of_one_template, chains_of_edits])
def test_oversized_group_is_split_and_preserves_connectivity(spark, make):
    rng = np.random.default_rng(10)
    count = 2000
    n_compared = spark.sparkContext.accumulator(0)
    signatures = rng.permutation(make(rng, count)).astype(SYMBOL_DTYPE)

    class CountingCriterion(HammingCriterion):
        def matrix(self, left, right):
            n_compared.add(len(left) * len(right))
            return super().matrix(left, right)

    signatures_df = make_df(
        spark,
        "id long, payload binary",
        [(n, row.tobytes()) for n, row in enumerate(signatures)],
    )
    members = signatures_df.filter("id > 0").selectExpr("0L AS leader", "id")
    split = partial(split_by_chunks, signed=signatures_df, n_hashes=128, radius=41)
    edges = to_sorted_rows(
        find_spanning_edges(
            members, signatures_df, CountingCriterion(41), 32, split
        ).distinct()
    )
    pairs = [
        (a, b)
        for a in range(count)
        for b in np.flatnonzero((signatures[:a] != signatures[a]).sum(axis=1) <= 41)
    ]
    assert find_component_roots(count, edges) == find_component_roots(count, pairs)
    assert n_compared.value < count * count / 2 / 4


def test_connected_components_handles_long_chain_and_large_star_across_partitions(
    spark, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = np.random.default_rng(8).permutation(600).tolist()
    edges = [
        *itertools.pairwise(nodes[:300]),
        *((nodes[300], leaf) for leaf in nodes[301:590]),
        (nodes[595],) * 2,
    ]
    expected = [
        (node, root)
        for node, root in enumerate(find_component_roots(600, edges))
        if node != root
    ]
    assert (
        to_sorted_rows(
            connected_components(make_df(spark, EDGE_SCHEMA, edges), local_links=20)
        )
        == expected
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (9, text),
        (7, other_text),
        (7, other_text),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and to_sorted_rows(
        deduplicated, "doc_id"
    ) == [(None,), (1,), (2,), (3,), (7,)]


def test_duplicate_id_keeps_first_text_in_sort_order_regardless_of_row_order(spark):
    rows = [
        (1, "b", "en"),
        (1, "a", "fr"),
        (1, "a", "de"),
        (2, "a b", "de"),
        (2, "c", "en"),
        (2, "a b", "fr"),
    ]
    deduplicated = drop_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert to_sorted_rows(deduplicated, "doc_id", "text", "lang") == [
        (1, "a", "de"),
        (2, "a b", "de"),
    ]


def test_rows_with_same_id_cluster_as_one_document_via_any_of_their_texts(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, text), (2, text + " more"), (2, other_text + " more"), (3, other_text)],
    )
    assert to_sorted_rows(cluster_near_duplicates(docs), "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
    ]


def test_rejects_similarity_too_low_for_signature_length(spark):
    with pytest.raises(ValueError, match="too little"):
        cluster_near_duplicates(documents(spark, []), similarity=0.3)

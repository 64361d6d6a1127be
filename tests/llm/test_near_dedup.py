import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from loadgate.llm import queries
from loadgate.llm.hamming import find_hamming_edges
from loadgate.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from loadgate.sources.scratch import measure_size
from loadgate.sources.tables import read_table
from tests.llm.corpus import sort_rows, prose, collect_sorted_rows, table


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(num_nodes, src, dst):
    """Label each node with the smallest node ID in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels.tolist()


def cluster_brute_force(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    within_radius = np.bitwise_count(values[:, None] ^ values) <= radius
    return find_connected_components(len(values), *np.nonzero(within_radius))


@pytest.mark.parametrize(
    "block_size", [1 << 16, 300, 40], ids=["whole", "split", "lanes"]
)
def test_hamming_edge_components_match_brute_force(spark, block_size):
    rng = np.random.default_rng(3)

    def generate_bitmasks(count, bit_probability):
        return np.packbits(rng.random((count, 64)) < bit_probability).view(np.uint64)

    dense_cluster = generate_bitmasks(1, 0.5) ^ generate_bitmasks(2500, 0.04)
    similar_pairs = np.tile(generate_bitmasks(1000, 0.5), 2) ^ generate_bitmasks(
        2000, 0.035
    )
    chain = np.bitwise_xor.accumulate(generate_bitmasks(300, 0.04))
    fingerprints = np.unique(
        np.concatenate(
            [
                dense_cluster,
                similar_pairs,
                chain,
                generate_bitmasks(9, 0.02),
                generate_bitmasks(9, 0.98),
            ]
        )
    )
    fingerprints_df = table(
        spark,
        [(value,) for value in fingerprints.view(np.int64).tolist()],
        "fingerprint long",
    )

    edges = np.array(
        collect_sorted_rows(
            find_hamming_edges(measure_size(fingerprints_df), 4, block_size)
        )
    ).view(np.uint64)
    assert find_connected_components(
        len(fingerprints), *np.searchsorted(fingerprints, edges).T
    ) == cluster_brute_force(fingerprints, 4)


def test_query_matches_brute_force(spark, small_data, tmp_path):
    edge_case_texts = [
        None,
        "",
        " \n",
        "One",
        "ONE\x0b",
        "É",
        "é",
        "a b c",
        "a\u00a0b",
        prose(1, 70_000),
    ]
    documents = collect_sorted_rows(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    documents += enumerate(edge_case_texts, 1000)
    table(spark, documents).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = [compute_reference_simhash(text) for _, text in documents]
    assert collect_sorted_rows(queries.near_duplicates(spark, str(tmp_path))) == [
        (doc_id, f"{fingerprint:016x}", documents[root_index][0])
        for (doc_id, _), fingerprint, root_index in zip(
            documents, fingerprints, cluster_brute_force(fingerprints, 4)
        )
    ]


def test_null_and_duplicate_ids(spark, nothing_fits_broadcast):
    text_a = prose(1, 900)
    text_b = prose(2, 900)
    text_c = prose(3, 900)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a + " more"),
        (None, text_a),
        (7, text_b),
        (None, text_c),
        (None, text_c),
    ]
    documents_df = table(spark, rows).withColumns(
        {name: lit("mine") for name in ("key", "fingerprint")}
    )
    groups = collect_sorted_rows(
        near_duplicate_groups(documents_df), "doc_id", "component_id"
    )
    assert groups == sort_rows(
        zip((doc_id for doc_id, _ in rows), [5, 5, 5, 5, 7, None, None])
    )
    deduplicated_rows = collect_sorted_rows(drop_near_duplicates(documents_df))
    assert deduplicated_rows == [
        (doc_id, text, "mine", "mine")
        for doc_id, text in [(None, text_c), (5, text_a), (7, text_b)]
    ]


def test_no_documents(spark):
    assert collect_sorted_rows(near_duplicate_groups(table(spark, []))) == []

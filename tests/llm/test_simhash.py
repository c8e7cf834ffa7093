import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from ratefold.llm import simhash
from ratefold.llm.components import connected_components
from ratefold.operators.materialize import measure
from ratefold.sources.tables import create_small_df
from tests.llm import brute_force, made_up


def make_near_duplicates() -> list[str | None]:
    rng = random.Random(1)
    texts = list(made_up.EDGE_CASE_TEXTS)
    for seed in range(5):
        words = made_up.words(seed, 300)
        for _ in range(8):
            words[rng.randrange(300)] = "edited"
            texts.append(" ".join(words))
    return [*texts, texts[-1].upper(), texts[-1], made_up.prose(9, 20_000)]


def find_cluster_roots(spark, fingerprints: list[int], max_distance: int) -> list[int]:
    table = measure(
        create_small_df(spark, [(fp,) for fp in fingerprints], "fingerprint bigint")
    )
    roots = dict(
        connected_components(
            simhash.find_near_duplicate_links(table, max_distance)
        ).rows.collect()
    )
    return [roots.get(fp, fp) for fp in fingerprints]


@pytest.mark.parametrize("slice_bytes", [1, 40])
@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_brute_force_for_any_slice_size(
    monkeypatch, slice_bytes, width
):
    monkeypatch.setattr("ratefold.llm.words.SLICE_BYTES", slice_bytes)
    texts = [*made_up.EDGE_CASE_TEXTS, *(made_up.prose(n, n) for n in range(9))]
    actual = simhash._fingerprints(pa.array(texts), width).view(np.uint64)
    assert actual.tolist() == [brute_force.simhash(text, width) for text in texts]


@pytest.mark.parametrize("crowd_size", [200, 300])
def test_links_pair_that_shares_only_hot_bucket_bytes(spark, crowd_size):
    rng = random.Random(4)
    pair = [0x0123456789ABCDEF, 0x0927416789ABCDEF]
    hot_bucket = (
        rng.getrandbits(23) << 40 | pair[0] % 2**40 for _ in range(crowd_size)
    )
    fingerprints = sorted({*pair, *hot_bucket})
    roots = find_cluster_roots(spark, fingerprints, 3)
    assert roots == [
        fingerprints[index] for index in brute_force.components(fingerprints, 3)
    ]
    assert roots[fingerprints.index(pair[0])] == roots[fingerprints.index(pair[1])]


@pytest.mark.parametrize("max_distance", range(1, 8))
@pytest.mark.parametrize("n_masked", range(8))
def test_finds_all_close_pairs_in_shard_for_any_mask_size(n_masked, max_distance):
    rng = random.Random(n_masked)
    unmasked_bytes = rng.sample(range(8), 8 - n_masked)
    sampled = {
        sum(rng.choice([0, 1, 2]) << 8 * i for i in unmasked_bytes) for _ in range(150)
    }
    fingerprints = np.array(sorted(sampled))
    mask = np.uint64(
        sum(0xFF << 8 * i for i in range(8) if i not in unmasked_bytes)
    ).view(np.int64)
    shard_ids = np.zeros(len(fingerprints), np.int64)
    masks = np.full(len(fingerprints), mask)
    actual = zip(
        *simhash._find_close_pairs(shard_ids, masks, fingerprints, max_distance),
        strict=True,
    )
    pairs = itertools.combinations(fingerprints, 2)
    assert sorted(actual) == [
        (a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("max_distance", range(8))
def test_at_least_one_mask_excludes_all_differing_bytes(max_distance):
    masks = simhash._initial_masks(max_distance)
    for differing_bytes in itertools.combinations(range(8), max_distance):
        assert any(
            not mask & sum(0xFF << 8 * i for i in differing_bytes) for mask in masks
        )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = (made_up.prose(seed, 60) for seed in range(3))
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (None, a),
        (None, b),
        (None, b),
        (3, c),
        (8, None),
        (7, " "),
    ]
    docs_df = made_up.with_conflicting_columns(made_up.documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    actual = deduped_df.collect()
    assert (
        deduped_df.columns == docs_df.columns
        and made_up.preserves_conflicting_columns(actual)
    )
    assert len(actual) == 4
    assert {(row.doc_id, row.text) for row in actual} == {
        (3, a),
        (None, b),
        (3, c),
        (7, " "),
    }
    groups = [
        row.component_id for row in simhash.near_duplicate_groups(docs_df).collect()
    ]
    assert sorted(groups, key=str) == [3] * 5 + [7] * 2 + [None] * 2


def test_empty_input_produces_no_groups(spark):
    assert (
        simhash.near_duplicate_groups(made_up.make_documents_df(spark, [])).collect()
        == []
    )

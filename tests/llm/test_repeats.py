import random

import numpy as np
import pyarrow as pa
import pytest

from ratefold.llm import packets
from ratefold.llm.repeats import select_seeds_to_shuffle, remove_repeats
from tests.llm import brute_force, made_up


def make_overlapping_texts(seed: int, n_texts: int, window: int) -> list[str]:
    """Generate texts that copy roughly window-sized substrings from earlier texts or themselves."""
    rng = random.Random(seed)
    texts = [made_up.prose(seed, 150)]
    shared = made_up.prose(-1, window // 4)
    for _ in range(n_texts):
        text = ""
        for _ in range(rng.randint(1, 6)):
            source = rng.choice([*texts, text])
            start = rng.randint(0, len(source))
            copied = source[start : start + rng.randint(window * 6 // 10, 3 * window)]
            filler = made_up.prose(rng.getrandbits(32), rng.randint(0, 9))
            text += rng.choice([copied, copied, shared]) + filler
        texts.append(text)
    return texts


def test_spans_match_brute_force_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 4)
    monkeypatch.setattr("ratefold.llm.suffix_array.BUCKET_RECORDS", 150)
    for name in ("SHARD_BYTES", "TEXT_BYTES_PER_SEED_BUCKET"):
        monkeypatch.setattr(f"ratefold.llm.repeats.{name}", 3_000)
    texts = make_overlapping_texts(1, 50, 100)
    actual = (
        remove_repeats(made_up.make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_spans for row in actual] == brute_force.find_repeated_spans(
        texts, 100
    )


def test_remove_repeats_boundary_cases(spark):
    passage = "".join(random.Random(3).choices("abcdefgh", k=100))
    long_text = made_up.prose(4, 200_000)
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage})",
        passage[:50],
        passage[50:],
        f"é{passage[::-1]}é",
        f"©{passage[::-1]}è",
        long_text + "|" + long_text[5000:6000],
    ]
    actual = (
        remove_repeats(made_up.make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in actual] == [
        *texts[:2],
        "()",
        *texts[3:6],
        "",
        long_text + "|",
    ]
    assert actual[6].kept_bytes == b"\xc2\xa8"


def test_handles_null_and_duplicate_ids(spark):
    first = made_up.prose(5, 40)
    second = made_up.prose(6, 40)
    rows = [(None, first), (9, first), (9, first), (4, f"{second}1"), (4, f"{second}2")]
    actual = remove_repeats(made_up.documents(spark, [*rows, (None, None)])).collect()
    texts_by_id = {
        key: [row.kept_text for row in actual if row.doc_id == key]
        for key in (None, 9, 4)
    }
    assert set(texts_by_id[None]) == {"", None}
    assert texts_by_id[9] == [first, first]
    assert sorted(map(len, texts_by_id[4])) == [1, len(second) + 1]


@pytest.mark.parametrize("texts", [[], [None, "short", made_up.prose(7, 50)]])
def test_tables_without_repeats_are_unchanged(spark, texts):
    actual = (
        remove_repeats(made_up.make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in actual] == texts


def emit_seeds_from_one_task(rows: list[tuple[int, str]]) -> np.ndarray:
    """Return the seeds one task emits for (document hash, text) rows read in batches of three."""
    table = pa.table(
        {"bytes": [t.encode() for _, t in rows], "doc_hash": [h for h, _ in rows]}
    )
    return np.concatenate(list(select_seeds_to_shuffle(table.to_batches(3), 100)))


def test_common_passage_does_not_skew_seed_buckets():
    passage = made_up.prose(8, 300)
    single_doc_seeds = emit_seeds_from_one_task([(0, passage)])
    seeds = emit_seeds_from_one_task([(doc_hash, passage) for doc_hash in range(300)])
    assert len(seeds) == 2 * len(single_doc_seeds) + 298
    assert np.unique(seeds["hash"], return_counts=True)[1].max() == 2
    assert np.array_equal(
        emit_seeds_from_one_task([(0, passage)] * 300), single_doc_seeds
    )


@pytest.mark.parametrize("n_slots", [2, 61, packets.SIEVE_SLOTS])
def test_prefilter_has_no_false_negatives_despite_cache_eviction(monkeypatch, n_slots):
    monkeypatch.setattr(packets, "SIEVE_SLOTS", n_slots)
    texts = make_overlapping_texts(9, 60, 100)
    rows = list(enumerate(texts))
    seeds = np.append(
        emit_seeds_from_one_task(rows[::2]), emit_seeds_from_one_task(rows[1::2])
    )
    _, groups, counts = np.unique(
        seeds["hash"], return_inverse=True, return_counts=True
    )
    candidates = {
        (seed["doc_hash"], offset)
        for seed in seeds[seeds["repeats"] | (counts[groups] > 1)]
        for offset in range(seed["start"], seed["start"] + seed["length"] - 99)
    }
    window_positions: dict[bytes, list[tuple[int, int]]] = {}
    for doc_hash, data in enumerate(map(str.encode, texts)):
        for offset in range(len(data) - 99):
            window_positions.setdefault(data[offset : offset + 100], []).append(
                (doc_hash, offset)
            )
    repeated = {
        pos
        for positions in window_positions.values()
        if len(positions) > 1
        for pos in positions
    }
    assert repeated and repeated <= candidates

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratefold.llm import periodic_runs, queries
from ratefold.llm.periodic_runs import find_runs, find_runs_in_arrays, most_repeated_run
from ratefold.llm.ragged import Ragged
from tests.llm import brute_force, made_up

# Nested periodic sequences: repeat a unit, truncate it at any point and reuse the result as a unit.
PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 3), min_size=1, max_size=20),
    lambda units: st.builds(
        lambda parts, repeats: (sum(parts, []) * 6)[
            : int(repeats * len(sum(parts, [])))
        ][:700],
        st.lists(units, min_size=1, max_size=3),
        st.floats(1, 6),
    ),
    max_leaves=6,
)


def detect_runs(
    rows: list[list[int]], min_repeats: int = 4, min_words: int = 6
) -> list[list[tuple]]:
    texts = Ragged.of_lengths(
        np.array(sum(rows, []), np.int32), [len(row) for row in rows]
    )
    runs_by_row: list[list[tuple]] = [[] for _ in rows]
    for start, end, period in zip(
        *find_runs_in_arrays(texts, min_repeats, min_words), strict=True
    ):
        row = texts.row_at(start)
        runs_by_row[row].append((start - texts.bounds[row], end - start, period))
    return runs_by_row


@pytest.mark.parametrize("first_scale", [1, periodic_runs.FIRST_SCALE])
@settings(max_examples=250, deadline=None)
@given(st.lists(PERIODIC_SEQUENCES, max_size=3), st.integers(4, 6), st.integers(1, 12))
def test_runs_match_brute_force(first_scale, rows, min_repeats, min_words):
    rows = [*rows, [], *rows[-1:]]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "FIRST_SCALE", first_scale)
        actual = detect_runs(rows, min_repeats, min_words)
    assert actual == [brute_force.runs(row, min_repeats, min_words) for row in rows]


@pytest.mark.parametrize("period", [2, 15, 16, 17, 31, 32, 33, 255, 256, 1023, 4096])
def test_detects_exactly_four_repeats_at_scale_boundaries(period):
    for seed in range(20):
        unit = random.Random(seed).sample(range(10, 10_000), period)
        prefix = [1, 2, 3][: seed % 4]
        suffix = [4, 5][: seed % 3]
        rows = [prefix + unit * 4 + suffix, prefix + (unit * 4)[1:] + suffix]
        assert detect_runs(rows) == [[(len(prefix), 4 * period, period)], []]


def test_ignores_runs_with_fewer_than_four_repeats():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 5_000:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = [i.bit_count() % 2 for i in range(4_096)]
    assert detect_runs([fibonacci, thue_morse, thue_morse * 4]) == [
        [],
        [],
        [(0, 16_384, 4_096)],
    ]


def test_detects_run_at_end_of_long_text(spark):
    prefix = made_up.prose(1, 300_000)
    unit = f"<{made_up.prose(2, 50_000)}>"
    (row,) = find_runs(
        made_up.make_documents_df(spark, [" ".join([prefix, *[unit] * 5])])
    ).collect()
    assert (
        row.runs == [(300_000, 250_000, 50_000)]
        and row.collapsed_text == f"{prefix} {unit}"
    )


def test_most_repeated_run_compares_exactly_and_picks_first_on_tie(spark):
    def make_periodic_text(seed: int, period: int, length: int) -> str:
        return " ".join(f"{seed}-{i % period}" for i in range(length))

    texts = [
        f"{make_periodic_text(0, 3, 12)} {make_periodic_text(1, 2, 8)}",
        f"{make_periodic_text(0, 2001, 8005)} {make_periodic_text(1, 2000, 8001)}",
        "no run",
    ]
    actual = (
        find_runs(made_up.make_documents_df(spark, texts))
        .select(most_repeated_run("runs"))
        .collect()
    )
    assert [run for (run,) in actual] == [(0, 12, 3), (8005, 8001, 2000), None]


def test_handles_empty_input_and_rejects_low_min_repeats(spark):
    assert find_runs(made_up.make_documents_df(spark, [])).collect() == []
    assert find_runs(made_up.make_documents_df(spark, [None])).first()[2:] == (
        [],
        0,
        0,
        "",
    )
    with pytest.raises(ValueError, match="min_repeats"):
        find_runs(made_up.make_documents_df(spark, []), min_repeats=3)

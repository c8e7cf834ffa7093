import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratefold.llm import decontamination, words
from ratefold.llm.automaton import Automaton
from ratefold.llm.decontamination import find_contamination
from ratefold.llm.ragged import Ragged
from ratefold.sources.tables import create_small_df
from tests.llm import brute_force, made_up

QUESTION = made_up.words(1, 30)
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[15:] + made_up.words(2, 5))),
    (10, " ".join(QUESTION[15:] + made_up.words(2, 5))),
    (3, "Two words"),
    (4, "again and again"),
    (None, "ΣΑΣ"),
    (5, None),
    (6, "?!"),
]
TEXTS = [
    *made_up.EDGE_CASE_TEXTS,
    "ünïcode first: " + ", ".join(QUESTION[:10]).replace("a", "A") + "... and more",
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[9:18]),
    "x" + " ".join(QUESTION[:10]),
    "\n".join(QUESTION[5:28]) + " gap two-words",
    made_up.prose(3, 30_000) + " " + " ".join(QUESTION[-10:]),
]


def as_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged.of_lengths(
        np.array(sum(rows, []), np.int64), [len(row) for row in rows]
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=8),
    st.lists(st.lists(st.integers(-1, 3), max_size=200), max_size=4),
    st.integers(1, 7),
)
def test_automaton_finds_all_occurrences(sequences, texts, width):
    automaton = Automaton(as_ragged(sequences), width)
    ngrams = [
        (sequence_id, tuple(sequence[start : start + width]))
        for sequence_id, sequence in enumerate(sequences)
        for start in range(max(bool(sequence), len(sequence) - width + 1))
    ]
    sequence_ids, pattern_ids = automaton.patterns()
    pairs = {
        (pattern, pattern_id)
        for (_, pattern), pattern_id in zip(ngrams, pattern_ids, strict=True)
    }
    assert sequence_ids.tolist() == [sequence_id for sequence_id, _ in ngrams]
    assert len(pairs) == len(dict(pairs)) == len(set(pattern_ids))

    stream = as_ragged([*texts, *sequences, sum(sequences, [])])
    expected = {
        (offset + start, offset + start + len(pattern), pattern_id)
        for row, offset in enumerate(stream.bounds[:-1])
        for pattern, pattern_id in pairs
        for start in range(len(stream[row]))
        if tuple(stream[row][start : start + len(pattern)]) == pattern
    }
    assert sorted(zip(*automaton.matches(stream), strict=True)) == sorted(expected)


def test_matches_ngrams_across_slice_and_step_boundaries(spark, monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 9)
    monkeypatch.setattr(decontamination, "WORDS_PER_STEP", 7)
    benchmark_df = create_small_df(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    )
    docs_df = made_up.make_documents_df(spark, TEXTS[:-1]).coalesce(1)
    for row in find_contamination(docs_df, benchmark_df).collect():
        expected = brute_force.compute_contamination(row.text, BENCHMARK_ITEMS)
        assert {name: row[name] for name in expected} == expected


def test_25_mb_benchmark_uses_single_scan_without_staging_documents(spark, tmp_path):
    word_expr = "conv(pmod(xxhash64(id, i), 1 + pmod(xxhash64(i, id), 90000)) + 2000000, 10, 36)"
    text_expr = (
        f"array_join(transform(sequence(1, 100), i -> {word_expr}), ' ') AS text"
    )
    benchmark_df = spark.range(0, 42_000, 1, 8).selectExpr("id AS item_id", text_expr)
    excerpts_df = benchmark_df.where("item_id IN (0, 41999)").selectExpr(
        "substring(text, 61, 60) AS text"
    )
    excerpts_df.coalesce(1).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    result_df = find_contamination(docs_df, benchmark_df)
    assert result_df.inputFiles() == docs_df.inputFiles()
    assert [(row.n_hit, row.item_ids) for row in result_df.collect()] == [
        (10, ["0"]),
        (10, ["41999"]),
    ]


def test_sharded_benchmark_does_not_stage_text_column(spark, monkeypatch):
    staged_dfs = []
    original_stage = decontamination.stage
    monkeypatch.setattr(
        decontamination, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    benchmark_df = create_small_df(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    )
    find_contamination(
        made_up.make_documents_df(spark, TEXTS[:-1]),
        benchmark_df,
        max_automaton_bytes=2_500,
    )
    assert staged_dfs and not any("text" in df.columns for df in staged_dfs)


def test_ngrams_do_not_span_item_text_columns(spark):
    benchmark_df = create_small_df(
        spark, [("q", "a b c", "d e")], "item_id string, q string, a string"
    )
    docs_df = made_up.make_documents_df(spark, ["A, b, c", "b c d", "(d e)"])
    result_df = find_contamination(
        docs_df, benchmark_df, 3, item_text_cols=["q", "a"]
    ).orderBy("doc_id")
    assert [row.hit_spans for row in result_df.collect()] == [[(0, 7)], [], [(1, 4)]]


def test_empty_tables(spark):
    docs_df = made_up.make_documents_df(spark, TEXTS)
    benchmark_df = create_small_df(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    rows = find_contamination(docs_df, benchmark_df.limit(0)).collect()
    assert [row.n_hit for row in rows] == [0] * len(TEXTS)

import random
import re

import pytest

from ratefold.llm.periodic_runs import find_runs, remove_loops
from ratefold.llm.words import SLICE_BYTES
from tests.llm import made_up

SPACED_WORD = re.compile(r"\s*\S+|\s+", re.ASCII)


def cut(spark, texts: list[str | None]) -> list[str | None]:
    rows = remove_loops(made_up.make_documents_df(spark, texts)).collect()
    return [row.text for row in sorted(rows, key=lambda row: row.doc_id)]


def test_preserves_whitespace_around_loops(spark):
    expected = {
        "Title\n\n  go on go on go on go on\n\nEnd\n": "Title\n\n  go on\n\nEnd\n",
        "語\n" * 6: "語\n",
        " no\tloop  here\r\n": " no\tloop  here\r\n",
        "a a a a a": "a a a a a",
        " \n": " \n",
        "": "",
        None: None,
    }
    assert cut(spark, [*expected] * 2) == [*expected.values()] * 2
    assert cut(spark, []) == []


def test_removes_only_words_after_first_period_of_each_run(spark):
    rng = random.Random(5)

    def make_repetitive_text() -> str:
        segments = (
            rng.choices("abé", k=rng.randint(1, 20)) * rng.randint(1, 6)
            for _ in range(5)
        )
        return "".join(
            word + rng.choice([" ", "\n", "\t "])
            for segment in segments
            for word in segment
        )

    texts = [make_repetitive_text() for _ in range(200)]
    rows = sorted(
        find_runs(made_up.make_documents_df(spark, texts)).collect(),
        key=lambda row: row.doc_id,
    )
    for row, result in zip(rows, cut(spark, texts), strict=True):
        dropped = {
            start + i
            for start, length, period in row.runs
            for i in range(period, length)
        }
        tokens = enumerate(SPACED_WORD.findall(row.text))
        assert result == "".join(token for i, token in tokens if i not in dropped)


def test_removes_loop_across_slice_boundaries(spark):
    line = "once more\n"
    text = f"Start:\n{line * (2 * SLICE_BYTES // len(line) + 9)}\nEnd"
    assert cut(spark, [text]) == [f"Start:\n{line}\nEnd"]


def test_modifies_only_specified_text_column(spark):
    loop = "x " * 9
    docs_df = made_up.make_documents_df(spark, [loop]).selectExpr(
        "text AS body", "text", "1 AS runs"
    )
    assert remove_loops(docs_df, text_col="body").collect() == [("x ", loop, 1)]
    with pytest.raises(ValueError, match="min_repeats"):
        remove_loops(docs_df, min_repeats=3)

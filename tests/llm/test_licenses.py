import itertools
import random
import textwrap

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratefold.llm import license_templates as wording
from ratefold.llm import queries
from ratefold.llm.licenses import LicenseScanner
from ratefold.llm.patience import align, longest_increasing_subsequence
from tests.llm import made_up

SCANNER = LicenseScanner(wording.TEMPLATES, 0.8)
LONG_TEXTS = wording.load_license_texts()
NOTICE_MATCH = ("CC-BY-NC-4.0", 1.0, 0, 27, "notice")


def scan_license_ids(text: str) -> list[str]:
    return [match["license_id"] for match in SCANNER.scan(pa.array([text]))[0]]


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(values):
    result = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert result == sorted(result) and tuple(result) in itertools.combinations(
        values, len(result)
    )
    assert not any(
        [*seq] == sorted(seq) for seq in itertools.combinations(values, len(result) + 1)
    )


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_is_common_subsequence(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in itertools.pairwise(pairs))


def test_aligns_repeated_words_between_anchors():
    template = "A x the y B p the q C".split()
    text = "the A 1 the 2 B 3 the 4 C".split()
    assert align(template, text) == [(0, 1), (2, 3), (4, 5), (6, 7), (8, 9)]


@pytest.mark.parametrize(
    "license_id", sorted({t.license_id for t in wording.TEMPLATES})
)
def test_each_template_matches_only_its_own_license(license_id):
    for template in wording.TEMPLATES:
        if template.license_id == license_id:
            text = f"{made_up.prose(1, 40)}\n{template.text}\n{made_up.prose(2, 40)}"
            assert scan_license_ids(text) == [license_id], template.text


def corrupt_text(text: str, seed: int, edit_rate: float) -> str:
    """Randomly delete, replace or insert words, with probability `edit_rate` per word."""
    rng = random.Random(seed)
    edits = (rng.choice(["", "zor", f"{word} ste"]) for word in text.split())
    pairs = zip(text.split(), edits, strict=True)
    return " ".join(edit if rng.random() < edit_rate else word for word, edit in pairs)


@pytest.mark.parametrize("license_id", LONG_TEXTS)
def test_long_license_yields_single_match_spanning_full_text(license_id):
    text = LONG_TEXTS[license_id]
    variants = [
        text,
        corrupt_text(text, 1, 0.05),
        f"{text[: len(text) // 2]} {made_up.prose(1, 500)}",
    ]
    (full,), (edited,), (half,) = SCANNER.scan(pa.array(variants))
    assert {match["license_id"] for match in (full, edited, half)} == {license_id}
    assert [match["kind"] for match in (full, edited, half)] == [
        "text",
        "text",
        "excerpt",
    ]
    assert (
        full["coverage"] == 1
        and 0.93 < edited["coverage"] < 1
        and 0.4 < half["coverage"] < 0.6
    )
    assert not any(map(str.isalnum, text[: full["start"]] + text[full["end"] :]))


def test_distinguishes_related_licenses_in_one_file():
    license_ids = [*LONG_TEXTS, "GPL-3.0", "GPL-3.0", "LGPL-2.1", "GPL-2.0"]
    assert (
        scan_license_ids("\n".join(LONG_TEXTS[name] for name in license_ids))
        == license_ids
    )


@pytest.mark.parametrize(
    ("text", "license_ids"),
    [
        ("// SPDX-License-Identifier: MIT", "MIT"),
        (
            "SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause)",
            "GPL-2.0 BSD-3-Clause",
        ),
        ("SPDX-License-Identifier: LGPL-2.1-only", "LGPL-2.1"),
        ("This project is licensed under the terms of the MIT license.", "MIT"),
        ("Licensed under MIT. The authors thank MIT.", "MIT"),
        ("Licensed under the GNU General Public License v3.0", "GPL-3.0"),
        ("released under GPLv2", "GPL-2.0"),
        ("made available under the GNU LGPL, v. 2.1", "LGPL-2.1"),
        ("Dual licenced under the MIT and GPL Version 2 licences", "MIT GPL-2.0"),
        ("Text is available under the CC BY-SA 3.0 license", "CC-BY-SA-3.0"),
        ("Licensed under the MIT License. Apache 2.0 was considered.", "MIT"),
        ("It is not licensed under the MIT License.", ""),
        ("Unlike the GNU Affero General Public License, Version 3.0, it is short.", ""),
        ("Licensed under the GNU General Public License, version 2.5", ""),
    ],
)
def test_notices_match_only_declared_licenses(text, license_ids):
    assert scan_license_ids(text) == license_ids.split()


def reference_scan(text: str) -> list[tuple]:
    """Align every template with every window and check for a notice at every word."""
    encoded = SCANNER.vocabulary.read(pa.array([text]))
    word_ids, selected = encoded.words[0], []
    passages = (
        passage.in_window(word_ids, start)
        for passage in SCANNER.passages
        for start in range(0, len(word_ids), passage.step)
    )
    notices = (
        match
        for pos in range(len(word_ids))
        for match in SCANNER.notices_at(word_ids, pos)
    )
    for match in [
        *sorted(filter(None, passages), key=lambda match: -match.score),
        *notices,
    ]:
        if all(
            match.last < other.first or other.last < match.first for other in selected
        ):
            selected.append(match)
    return [
        (
            m.license_id,
            m.coverage,
            encoded.starts[m.first],
            encoded.ends[m.last],
            m.kind,
        )
        for m in sorted(selected, key=lambda match: match.first)
    ]


@pytest.mark.parametrize("seed", range(6))
def test_prefiltered_sliced_scan_matches_reference(monkeypatch, seed):
    rng, parts = random.Random(seed), []
    passages = [template for template in wording.TEMPLATES if not template.opening]
    for template in [*rng.sample(passages, 6), *rng.sample(wording.TEMPLATES, 3)]:
        corrupted = corrupt_text(
            template.text[: rng.randint(2_000, 5_000)], seed, rng.choice([0, 0.1, 0.25])
        )
        parts += [corrupted, made_up.prose(seed, rng.choice([0, 30]))]
    expected = reference_scan(text := " ".join(parts))
    monkeypatch.setattr("ratefold.llm.words.SLICE_BYTES", 700)
    _, matches, _ = SCANNER.scan(pa.array(["Licensed under", text, "the MIT License"]))
    assert [tuple(match.values()) for match in matches] == expected and len(
        expected
    ) > 2


def test_queries_report_longest_match_and_break_ties_by_position(spark, tmp_path):
    texts = [
        "Licensed under MIT; licensed under ISC",
        f"All rights reserved. Licensed under MIT. {wording.MIT_GRANT}",
        None,
    ]
    made_up.make_documents_df(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main_rows = queries.main_licenses(spark, str(tmp_path)).sort("doc_id").collect()
    assert [row[1:3] for row in main_rows] == [
        ("MIT", "notice"),
        ("MIT", "excerpt"),
        (None, None),
    ]
    license_rows = (
        queries.document_licenses(spark, str(tmp_path))
        .sort("doc_id", "license_id")
        .collect()
    )
    assert [row[:4] for row in license_rows] == [
        (0, "ISC", 0, 1),
        (0, "MIT", 0, 1),
        (1, "LicenseRef-All-Rights-Reserved", 0, 1),
        (1, "MIT", pytest.approx(0.53, abs=0.01), 2),
        (2, None, 0, 0),
    ]


@pytest.mark.parametrize(
    "license_id, text, end_of_grant, ending",
    [
        (
            "MIT",
            wording.MIT,
            "portions of the Software",
            "OTHER DEALINGS IN THE SOFTWARE",
        ),
        ("ISC", wording.ISC, "in all copies", "PERFORMANCE OF THIS SOFTWARE"),
        (
            "BSD-2-Clause",
            wording.BSD_2_CLAUSE,
            "with the distribution",
            "OF SUCH DAMAGE",
        ),
        ("BSD-3-Clause", wording.BSD_3_CLAUSE, "written permission", "OF SUCH DAMAGE"),
        ("Unlicense", wording.UNLICENSE, "by any means", "unlicense.org"),
    ],
    ids=["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"],
)
def test_coverage_and_span_use_full_license_text(
    license_id, text, end_of_grant, ending
):
    text = " ".join(text.split())
    grant = text[: text.index(end_of_grant) + len(end_of_grant)]
    (full,), (partial,) = SCANNER.scan(
        pa.array([text, f"{grant}. {made_up.prose(1, 200)}"])
    )
    assert full["license_id"] == partial["license_id"] == license_id
    assert full["coverage"] == 1 and text[: full["end"]].endswith(ending)
    assert 0.2 < partial["coverage"] < 0.6 and partial["end"] == len(grant)


def test_detects_edited_license_in_comment_block_with_lower_coverage():
    edited = (
        wording.MIT.replace("any person", "everybody").replace("merge, ", "").upper()
    )
    text = "é " * 50 + textwrap.indent(textwrap.fill(edited), " * ") + " the end"
    (match,) = SCANNER.scan(pa.array([text]))[0]
    assert match["license_id"] == "MIT" and 0.9 < match["coverage"] < 1
    assert text[match["start"] : match["end"]].startswith("PERMISSION IS")
    assert text[match["end"] :] == ". the end"


@pytest.mark.parametrize(
    "text",
    [
        " ".join(sorted(wording.MIT.split())),
        wording.MIT[:300],
        "Released under the Frobnitz License.",
        f" {made_up.prose(3, 5)} ".join("Released under the MIT License".split()),
        "all rights are not reserved",
    ],
)
def test_word_overlap_alone_does_not_match(text):
    assert scan_license_ids(text) == []


def test_finds_all_occurrences_in_long_text():
    parts = [
        wording.ISC,
        wording.ISC,
        made_up.prose(4, 100_000),
        wording.MIT,
        wording.ISC,
    ]
    assert scan_license_ids("\n".join(parts)) == ["ISC", "ISC", "MIT", "ISC"]

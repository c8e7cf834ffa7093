"""Tests for the built-in queries against the sample corpus."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ratefold.llm import queries, queries_sql
from ratefold.llm.tokens import read_tokenizer
from tests.llm import brute_force

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}


def table(data_dir: str, name: str) -> dict[int, dict]:
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return dict(sorted((next(iter(row.values())), row) for row in rows))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        expected = Counter(conn.sql(SQL_BY_QUERY[query]).fetchall())
    assert Counter(map(tuple, query(spark, corpus_dir).collect())) == expected


def test_packing_has_low_padding_overhead(spark, corpus_dir):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(
        {piece.doc_id: piece.doc_tokens for piece in pieces}.values()
    )
    assert n_tokens > 0.98 * 1024 * len({piece.sequence_id for piece in pieces})


def test_piece_checksum_matches_token_ids(spark, sample_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    ids_by_doc = {
        doc_id: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        for doc_id, doc in table(sample_dir, "documents").items()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert {piece.doc_id: piece.doc_tokens for piece in pieces} == {
        i: len(ids_by_doc[i]) for i in ids_by_doc
    }
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))


def test_quality_verdicts_match_held_out_labels(spark, corpus_dir):
    labels = table(corpus_dir, "labels")
    is_correct = [
        row.kept == labels[row.doc_id]["quality"]
        for row in queries.quality_verdicts(spark, corpus_dir).collect()
        if row.doc_id in labels
        and zlib.crc32(b"%d" % row.doc_id) % 5 == 0
        and not row.base_failed
    ]
    assert len(is_correct) > 40 and sum(is_correct) >= 0.97 * len(is_correct)


def test_toxicity_predictions_match_held_out_labels(spark, corpus_dir):
    labels = table(corpus_dir, "labels")
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion = Counter(
        (labels[row.doc_id]["toxic"], row.predicted) for row in held_out_rows
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )


def test_language_predictions_match_held_out_labels(spark, corpus_dir):
    docs = table(corpus_dir, "documents")
    rows = queries.document_languages(spark, corpus_dir).where("held_out").collect()
    assert (
        sum(row.lang_pred == docs[row.doc_id]["lang"] for row in rows)
        >= 0.95 * len(rows)
        > 0
    )


def test_detects_licenses_at_correct_offsets(spark, corpus_dir):
    docs = table(corpus_dir, "documents")
    license_phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    for row in queries.main_licenses(spark, corpus_dir).collect():
        text = docs[row.doc_id]["text"]
        assert row.licenses == ",".join(
            name for name, phrase in license_phrases.items() if phrase in text
        )
        assert (
            not row.n_matches
            or license_phrases[row.license] in text[row.start : row.end]
        )


def test_page_texts_extracts_article_content(spark, corpus_dir):
    pages = table(corpus_dir, "pages")
    for row in queries.page_texts(spark, corpus_dir).collect():
        article = re.search(
            "<article>(.*)</article>", pages.pop(row.page_id)["html"], re.DOTALL
        )[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))
    assert not pages


def test_repeated_passages_match_brute_force(spark, corpus_dir):
    texts = [doc["text"] for doc in table(corpus_dir, "documents").values()]
    rows = queries.repeated_passages(spark, corpus_dir).orderBy("doc_id").collect()
    for row, text, spans in zip(
        rows, texts, brute_force.find_repeated_spans(texts, 100), strict=True
    ):
        deduped = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        expected = (
            len(data),
            len(data) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        assert row[1:] == expected


def test_near_duplicates_match_brute_force(spark, corpus_dir):
    docs = table(corpus_dir, "documents")
    fingerprints = [brute_force.simhash(doc["text"]) for doc in docs.values()]
    groups = [[*docs][index] for index in brute_force.components(fingerprints, 3)]
    rows = queries.near_duplicates(spark, corpus_dir).orderBy("doc_id").collect()
    assert rows == list(
        zip(docs, (f"{fp:016x}" for fp in fingerprints), groups, strict=True)
    )


def test_whitened_embeddings_have_unit_covariance(spark, corpus_dir):
    rows = (
        queries.whitened_embeddings(spark, corpus_dir)
        .sort("vec_id", "component")
        .collect()
    )
    assert [row.vec_id for row in rows[::4]] == [*table(corpus_dir, "embeddings")]
    whitened = np.reshape([row.whitened for row in rows], (-1, 4))
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(4), abs=1e-12)


def test_shards_are_balanced_id_ranges(spark, corpus_dir):
    texts = {
        doc_id: doc["text"].encode()
        for doc_id, doc in table(corpus_dir, "documents").items()
    }
    rows = queries.document_shards(spark, corpus_dir).sort("shard", "slot").collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert [row[:4] for row in rows] == expected
    sizes = [row.size for row in rows]
    for shard in range(40):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == [*range(len(shard_rows))]
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 40) <= max(sizes)


def test_document_runs_match_brute_force(spark, sample_dir):
    docs = table(sample_dir, "documents")
    rows = queries.document_runs(spark, sample_dir).orderBy("doc_id").collect()
    expected = [
        brute_force.summarize_runs(doc["text"].encode().split())
        for doc in docs.values()
    ]
    assert [row[1:] for row in rows] == expected and any(row.n_runs for row in rows)

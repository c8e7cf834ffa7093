"""Queries that run each corpus operator with production settings on a full `Corpus` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm.corpus import Corpus
from ratefold.llm.decontamination import find_contamination
from ratefold.llm.extraction import extract_main_text, fit_block_classifier
from ratefold.llm.language import fit_language_model, identify_language
from ratefold.llm.license_templates import TEXT
from ratefold.llm.licenses import EXCERPT, longest_match, scan_licenses
from ratefold.llm.packing import pack_documents, unpack_pieces
from ratefold.llm.periodic_runs import find_runs, most_repeated_run
from ratefold.llm.quality import COUNT_COLUMNS, fit_quality_model, score_quality
from ratefold.llm.repeats import remove_repeats
from ratefold.llm.sharding import assign_shards, record_size
from ratefold.llm.simhash import near_duplicate_groups
from ratefold.llm.toxicity import fit_toxicity_model, score_toxicity
from ratefold.llm.training import held_out
from ratefold.llm.warc_reader import read_warc
from ratefold.llm.warc_writer import resolve_revisits, write_warc
from ratefold.llm.whitening import (
    fit_whitening,
    quantize_vector,
    identity_error,
    is_finite_vector,
    whiten,
)
from ratefold.operators.materialize import stage
from ratefold.sources.scratch import new_scratch_path


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1024-token sequences, with a checksum."""
    pieces = unpack_pieces(pack_documents(Corpus(spark, data_dir).documents))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and the matched items."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, to `output` if given, and return the records read back."""
    pages = Corpus(spark, data_dir).pages
    output_dir = output or new_scratch_path(spark, "archives")
    write_warc(pages, output_dir)
    id_type = pages.schema["page_id"].dataType
    id_columns = {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    return resolve_revisits(read_warc(spark, output_dir)).withColumns(id_columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, base rule result, keep flag, quality score and tier."""
    corpus = Corpus(spark, data_dir)
    model = fit_quality_model(corpus.training_examples("quality"))
    scored = score_quality(corpus.documents, model)
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality_score", "tier"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    model = fit_toxicity_model(corpus.training_examples("toxic"))
    return score_toxicity(corpus.documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def main_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and its longest match (the first on ties)."""
    license_ids = F.array_sort(F.array_distinct("licenses.license_id"))
    scanned = scan_licenses(Corpus(spark, data_dir).documents)
    return scanned.withColumn("main", longest_match("licenses")).select(
        "doc_id",
        F.col("main.license_id").alias("license"),
        *(f"main.{name}" for name in ("kind", "coverage", "start", "end")),
        F.size("licenses").cast("bigint").alias("n_matches"),
        F.array_join(license_ids, ",").alias("licenses"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and detected license, with a null license if none is detected.

    `text_coverage` is the largest fraction of the license text covered by a single match, so it is
    0 for a license that is only mentioned by name. `kind`, `coverage`, `start` and `end` describe
    the longest match for that license.
    """
    license_matches = F.filter(
        "licenses", lambda match: match.license_id == F.col("license_id")
    )
    text_matches = F.filter("own", lambda match: match.kind.isin(TEXT, EXCERPT))
    return (
        scan_licenses(Corpus(spark, data_dir).documents.select("doc_id", "text"))
        .withColumn(
            "license_id", F.explode_outer(F.array_distinct("licenses.license_id"))
        )
        .withColumn("own", license_matches)
        .withColumn("main", longest_match("own"))
        .select(
            "doc_id",
            "license_id",
            F.coalesce(F.array_max(text_matches["coverage"]), F.lit(0.0)).alias(
                "text_coverage"
            ),
            F.size("own").cast("bigint").alias("n_matches"),
            *(f"main.{name}" for name in ("kind", "coverage", "start", "end")),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = Corpus(spark, data_dir).documents
    model = fit_language_model(docs.where(~held_out()))
    return identify_language(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = Corpus(spark, data_dir).pages
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier 100-byte window, and hash the rest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeats(Corpus(spark, data_dir).documents).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component within Hamming distance 3."""
    groups = near_duplicate_groups(Corpus(spark, data_dir).documents)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize finite embeddings to steps of 1/256 and whiten them on four principal components.

    The model is fitted on the distinct quantized vectors. `deviation` is the exact squared distance
    from the mean, multiplied by `n` squared. It is null where it overflows 64 bits, which starts at
    roughly ten million vectors; `squared_distance` is always populated.
    """
    valid_embeddings = Corpus(spark, data_dir).embeddings.where(
        is_finite_vector("embedding")
    )
    quantized = valid_embeddings.select(
        "vec_id", quantize_vector("embedding", 256).alias("embedding")
    )
    distinct = stage(quantized.select("embedding").distinct())
    model = fit_whitening(distinct.rows, n_components=4)
    error = identity_error(distinct.rows, model)
    deviation = _scaled_squared_distance(distinct.rows, model.n)
    distinct.release()
    per_component = (
        whiten(quantized, model)
        .withColumn("deviation", deviation)
        .select("vec_id", "deviation", "squared_distance", F.posexplode("whitened"))
    )
    return per_component.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(error).alias("identity_error"),
        "squared_distance",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition the documents by ID into 40 shards of roughly equal byte size."""
    checksum = F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32")
    docs = Corpus(spark, data_dir).documents
    doc_sizes = stage(docs.select("doc_id", record_size().alias("size"), checksum))
    assignments = assign_shards(doc_sizes.rows, n_shards=40, size=F.col("size"))
    doc_sizes.release()
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `summarize_runs` to the corpus to identify documents with repetition loops."""
    return summarize_runs(Corpus(spark, data_dir).documents)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and digests of runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run.start, run.length, run.period)

    return (
        find_runs(docs, min_repeats=4, min_words=6)
        .withColumn("strongest", most_repeated_run("runs"))
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "strongest.*",
            F.expr("1000 * strongest.length div strongest.period AS exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
        )
    )


def _scaled_squared_distance(training_vectors: DataFrame, n: int) -> Column:
    """Return the integer sum of `(n * x - S) ** 2`, where `S` is the sum of the `n` training vectors."""
    totals = (
        training_vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
    )
    sums = F.lit([total for _, total in sorted(totals.collect())]).cast("array<bigint>")

    def scaled_diff(x: Column, total: Column) -> Column:
        return F.try_subtract(F.try_multiply(F.coalesce(x, F.lit(0)), F.lit(n)), total)

    def add_square(acc: Column, term: Column) -> Column:
        return F.try_add(acc, F.try_multiply(term, term))

    exact_distance = F.aggregate(
        F.zip_with("embedding", sums, scaled_diff), F.lit(0).cast("bigint"), add_square
    )
    # Spark detects overflow by catching an exception, which is too slow per row on a large table.
    return F.when(F.col("squared_distance") * float(n * n) < 2.0**64, exact_distance)

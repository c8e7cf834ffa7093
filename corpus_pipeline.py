"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm.corpus import Corpus
from ratefold.llm.decontamination import find_contamination
from ratefold.llm.packing import pack_documents, unpack_pieces
from ratefold.llm.repeats import remove_repeats
from ratefold.llm.simhash import drop_near_duplicates
from ratefold.llm.toxicity import fit_toxicity_model, score_toxicity
from ratefold.operators.materialize import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels.

    Null and empty texts are kept, and a score of exactly 0.5 counts as toxic. Very long texts are
    scored by their most toxic window. Duplicate rows get the same prediction. Empty input gives
    empty output, and extra columns pass through regardless of name.
    """
    model = fit_toxicity_model(Corpus(spark, sf_dir).training_examples("toxic"))
    return (
        score_toxicity(_wrap_rows(docs), model)
        .where(~F.col("is_toxic"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster.

    Null and empty texts form one cluster, and null ids sort last. Duplicate rows collapse to one;
    ties on id are broken by text hash. Very long texts are fingerprinted in full. Empty input
    gives empty output, and extra columns pass through regardless of name.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes and update `n_chars`.

    Documents emptied by the removal are dropped; those already null or empty are kept unchanged.
    Null ids sort last, ties on id are broken by text hash, and duplicate rows are trimmed
    identically. Very long texts are searched in full. Empty input gives empty output, and extra
    columns pass through regardless of name.
    """
    deduped_df = remove_repeats(_wrap_rows(docs), min_bytes=100)
    is_trimmed = F.size("removed_spans") > 0
    trimmed_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        trimmed_row = trimmed_row.withField("n_chars", n_chars)
    output_row = F.when(is_trimmed, trimmed_row).otherwise(F.col("row")).alias("row")
    return (
        deduped_df.where(~is_trimmed | (F.col("kept_text") != ""))
        .select(output_row)
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Null and empty texts are kept. Very long texts are scanned in full, and duplicate rows get the
    same result. Empty input gives empty output, an empty benchmark drops nothing, and extra
    columns pass through regardless of name.
    """
    flagged_df = find_contamination(
        _wrap_rows(docs), Corpus(spark, sf_dir).benchmark, window_words=10
    )
    return flagged_df.where(~F.col("contaminated")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its `token_ids` and offset in a 1024-token sequence.

    A null or empty text encodes to just the end-of-text token, and very long texts are split into
    multiple chunks. Rows with null or duplicate ids are all packed, and ties on length follow
    arrival order. Empty input gives no chunks. Extra columns are dropped regardless of name.
    """
    chunks_df = unpack_pieces(pack_documents(docs, capacity=1024))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    staged = None
    for _, stage_fn in STAGES:
        previous = staged
        staged = stage(stage_fn(spark, docs, sf_dir))
        docs = staged.rows
        if previous:
            previous.release()
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus a `row` struct of all columns, to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))

"""Training data selection and sampling for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.operators.lookup import lookup
from ratefold.operators.materialize import Measured, stage
from ratefold.session import clamp_task_count
from ratefold.sources.tables import create_small_df

SAMPLE_BYTES_PER_TASK = 2 << 20


def held_out(id_col: str = "doc_id", n_folds: int = 5) -> Column:
    """Return a predicate for the holdout fold, one of `n_folds`. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string")) % n_folds == 0, F.lit(False)
    )


def get_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_labels: int = 1_000_000,
) -> DataFrame:
    """Return the `text` and `label` of labelled documents, as input for `bounded_sample`.

    If more than `max_labels` ids are labelled, about that many are sampled by hash. The labels can
    then be broadcast, which avoids shuffling text that the sample would discard.

    Rows with a null label or id are ignored, and multiple labels for the same id are averaged.
    """
    id_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    mean_labels = stage(
        id_labels.dropna().groupBy("id").agg(F.avg("label").alias("label"))
    )
    if mean_labels.n_rows > max_labels:
        all_labels = mean_labels
        hash_bucket = F.pmod(F.xxhash64("id"), F.lit(mean_labels.n_rows))
        mean_labels = stage(all_labels.rows.where(hash_bucket < max_labels))
        all_labels.release()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return lookup(texts, mean_labels, "id", "inner").select("text", "label")


def bounded_sample(examples: DataFrame, max_rows: int, max_bytes: int) -> Measured:
    """Sample distinct, untruncated texts by hash, up to `max_rows` and `max_bytes`.

    The `key` column holds the text hash. Texts are deduplicated, with other columns averaged, so
    that duplicates cannot dominate training. Null is treated as an empty string. The sample does
    not depend on partitioning.
    """
    keyed = examples.fillna({"text": ""}).withColumn("key", F.xxhash64("text"))
    sizes = keyed.groupBy("key").agg(F.max(F.octet_length("text")))
    sampled_keys, remaining_bytes = [], max_bytes
    for key, size in sizes.orderBy("key").limit(max_rows).collect():
        if size <= remaining_bytes:
            sampled_keys.append((key,))
            remaining_bytes -= size
    spark = examples.sparkSession
    sampled = keyed.join(
        F.broadcast(create_small_df(spark, sampled_keys, "key bigint")),
        "key",
        "left_semi",
    )
    means = [F.avg(name).alias(name) for name in examples.columns if name != "text"]
    deduplicated = sampled.groupBy("key", "text").agg(
        F.count("*").alias("n_copies"), *means
    )
    n_tasks = clamp_task_count(
        spark, (max_bytes - remaining_bytes) / SAMPLE_BYTES_PER_TASK
    )
    return stage(deduplicated.repartition(n_tasks, "key"))

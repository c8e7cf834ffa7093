"""Readers for the tables of a text corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratefold.llm.training import held_out, get_labelled_texts


@dataclass(frozen=True)
class Corpus:
    """A directory that stores each table as a Parquet file or directory named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Columns: doc_id, text, lang, source, n_chars."""
        return self._read("documents")

    @property
    def pages(self) -> DataFrame:
        """Columns: page_id, url, html."""
        return self._read("pages")

    @property
    def benchmark(self) -> DataFrame:
        """Columns: item_id, text."""
        return self._read("benchmark")

    @property
    def labels(self) -> DataFrame:
        """Columns: doc_id, quality, toxic."""
        return self._read("labels")

    @property
    def embeddings(self) -> DataFrame:
        """Columns: vec_id, embedding, label."""
        return self._read("embeddings")

    def training_examples(self, label_col: str) -> DataFrame:
        """Return the `text` and `label` of labelled documents, excluding the held-out fold."""
        return get_labelled_texts(
            self.documents, self.labels.where(~held_out()), label_col
        )

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

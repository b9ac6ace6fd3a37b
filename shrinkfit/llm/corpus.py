"""Unique, sortable document keys that tolerate null and duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.frames import stash_columns
from shrinkfit.operators.joins import lookup

DOC_KEY = ("doc", "variant")
DOC_KEY_SCHEMA = "doc bigint, variant bigint"
NULL_ID = 2**63 - 1


class Corpus:
    """A table of documents, identified and ordered by `DOC_KEY`.

    Documents are ordered by `doc_id`, nulls last, with ties broken by a hash of the text. Rows with the same id and
    the same text count as one document.
    """

    def __init__(self, docs: DataFrame):
        doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID))
        text = F.col("text").cast("string")
        n_rows, n_ids, n_bytes = docs.agg(
            F.count("*"), F.count_distinct(doc_id), F.sum(F.octet_length(text))
        ).first()
        self.ids_tie: bool = n_ids < n_rows
        variant = F.xxhash64(text) if self.ids_tie else F.lit(0).cast("bigint")

        self.n_bytes: int = n_bytes or 0
        self.rows = stash_columns(docs, doc=doc_id, variant=variant, text=text)
        texts = self.rows.select(*DOC_KEY, "text")
        self.texts = texts.distinct() if self.ids_tie else texts

    def rows_with(self, results: DataFrame) -> DataFrame:
        """Left join the input rows with `results`, which must have at most one row per document."""
        return lookup(self.rows, results, DOC_KEY)

    def texts_with(self, results: DataFrame) -> DataFrame:
        """Inner join the document texts with `results`, which must have at most one row per document."""
        return lookup(self.texts, results, DOC_KEY, "inner")

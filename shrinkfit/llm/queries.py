"""Queries that run each operator with its production settings on a full table, returning digests instead of texts.

Each constant ending in `_SQL` is the DuckDB reference implementation of the query with the same name.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkfit.llm import bpe, mixing
from shrinkfit.llm.context_trees import train_language_models
from shrinkfit.llm.decontamination import find_contamination
from shrinkfit.llm.embedding_dedup import cluster_similar_vectors
from shrinkfit.llm.frames import materialize_stage
from shrinkfit.llm.hard_negatives import mine_hard_negatives
from shrinkfit.llm.jaccard_join import cluster_near_duplicates
from shrinkfit.llm.language_id import identify_languages
from shrinkfit.llm.simhash import cluster_similar_fingerprints, with_fingerprints
from shrinkfit.llm.spelling import group_spelling_variants, extract_words
from shrinkfit.llm.substring_dedup import remove_repeated_words
from shrinkfit.llm.suffix_dedup import remove_repeated_bytes
from shrinkfit.llm.texts import WHITESPACE_CHARS
from shrinkfit.llm.toxicity import score_toxicity, train_toxicity_model
from shrinkfit.llm.url_filter import apply_url_rules
from shrinkfit.sources.tables import read_table

RECIPE = mixing.MixingRecipe(weights=(5, 2, 1), share=1.0, max_epochs=3)
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus and return counts and a digest per document."""
    deduped_df = remove_repeated_words(_read_texts(spark, folder), window=20)
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), f"[{WHITESPACE_CHARS}]+", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^{WHITESPACE_CHARS}]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = 20 AS is_whole FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_later FROM windows),
judged AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return cluster_near_duplicates(_read_texts(spark, folder)).select(
        "doc_id", "n_shingles", "component_id"
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and return counts and a digest per document."""
    deduped_df = remove_repeated_bytes(_read_texts(spark, folder), length=100)
    n_spans = F.size("removed_spans").cast("bigint").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 128-bit SimHash fingerprint, and its links and cluster within Hamming distance 24."""
    return cluster_similar_fingerprints(
        materialize_stage(with_fingerprints(_read_texts(spark, folder)).drop("text"))
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 20% holdout set."""
    docs_df = _read_texts(spark, folder)
    is_holdout = _is_in_fold(0, of=5)
    model = train_toxicity_model(
        docs_df, read_table(spark, folder, "labels").filter(~is_holdout)
    )
    return score_toxicity(docs_df, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words taken from each document for a mix with source weights 5, 2, 1, 5, and so on."""
    allocated_df = mixing.allocate_word_budget(
        read_table(spark, folder, "documents").select("doc_id", "text", "source"),
        RECIPE,
    )
    return allocated_df.select("doc_id", "size", "source_size", "target", "taken")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with models trained on all but a 25% holdout set."""
    is_holdout = _is_in_fold(2, of=4)
    models = train_language_models(
        read_table(spark, folder, "documents").filter(~is_holdout)
    )
    predictions_df = identify_languages(_read_texts(spark, folder), models)
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule, and allow or block verdict."""
    verdicts_df = apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"),
        spark.sql(URL_RULES),
    )
    return verdicts_df.drop("url")


URL_FILTER_SQL = """
WITH rules(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT site || prefix AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix) ORDER BY length(rule) DESC LIMIT 1) ON true
"""


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    encoded_df = bpe.round_trip(_read_texts(spark, folder), tokenizer_path())
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and cluster at cosine similarity 0.95, and whether deduplication keeps it."""
    vectors_df = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return cluster_similar_vectors(vectors_df, threshold=0.95).drop("embedding")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word with 6+ letters and 5+ occurrences to a much more frequent word at edit distance 1, if any."""
    return group_spelling_variants(
        extract_words(_read_texts(spark, folder), min_length=6),
        min_length=6,
        min_count=5,
        dominance=5,
    )


SPELLING_VARIANTS_SQL = """
WITH RECURSIVE
runs AS (SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents),
words AS MATERIALIZED (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM runs WHERE length(run) >= 6 GROUP BY word HAVING n >= 5),
gaps AS MATERIALIZED (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)),
pairs AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word != b.word
    UNION SELECT word, rest FROM gaps UNION SELECT rest, word FROM gaps),
near AS (
    SELECT pairs.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM pairs JOIN words ON other = words.word GROUP BY pairs.word),
forms AS MATERIALIZED (
    SELECT word, if(best_n >= 5 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 5 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN near USING (word)),
chains(word, root, next) AS (
    SELECT word, word, form FROM forms
    UNION ALL SELECT chains.word, next, form FROM chains JOIN forms ON next = forms.word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE next IS NULL
"""


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and return a digest of the matched item IDs."""
    contamination_df = find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark"), window=10
    )
    return contamination_df.selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


_PLAIN_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
DECONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS run
    FROM (SELECT *, least(len(words), 10) AS width, unnest(generate_series(1, len(words) - width + 1)) AS place
          FROM items WHERE len(words) > 0)),
texts AS MATERIALIZED (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
runs AS (
    SELECT doc_id, place, list(word) OVER ahead AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, array_to_string(words[:width], ' ') AS run FROM runs, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (width, run))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding and each of its top 5 positives, mine 3 negatives at 50-95% of the positive's score."""
    return mine_hard_negatives(
        read_table(spark, folder, "embeddings"), is_anchor=F.col("vec_id") % 50 == 0
    )


HARD_NEGATIVES_SQL = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scores AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, b.vec_id AS id, a.label = b.label AS is_positive,
           list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id AND len(a.vector) = len(b.vector) WHERE a.vec_id % 50 = 0),
positives AS (
    FROM scores WHERE is_positive QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5)
SELECT anchor_id, p.id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id))::INT AS rank,
       n.id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.is_positive AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score QUALIFY rank <= 3
"""


def tokenizer_path(folder: str | None = None) -> Path:
    """Return the path of the production tokenizer in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, one of `of` equal folds. A null ID belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

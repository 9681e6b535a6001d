"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from tieout.llm import (
    bpe,
    exact_dedup,
    impact_search,
    language_id,
    packing,
    repeats,
    simhash,
    toxicity,
)
from tieout.llm.url_filter import UrlRule, filter_urls
from tieout.llm.voters import LEXICONS
from tieout.llm.words import get_tokenizer_path
from tieout.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# DuckDB SQL equivalent of ``exact_duplicate_groups``.
EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

# Brute-force DuckDB SQL equivalent of ``nearest_embeddings``, for vectors of equal length.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
  SELECT asker.row_id, asker.vec_id AS query_id, other.vec_id,
         list_inner_product(asker.vector, other.vector)::BIGINT AS score
  FROM vectors AS asker JOIN vectors AS other ON asker.row_id != other.row_id
  WHERE asker.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY row_id ORDER BY score DESC, vec_id NULLS LAST))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. Pages that contain an insult count against their host's reputation."""
    pages = read_table(spark, data_dir, "pages")
    has_insult = lower("html").rlike(rf"\b({'|'.join(LEXICONS['insults'])})\b")
    return filter_urls(pages, pages.select("url", has_insult.alias("bad")), URL_RULES)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Quantise embeddings to 1/256 and find the top ``k`` matches for each id divisible by ``query_every``."""
    vectors = impact_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return impact_search.search(impact_search.build_index(vectors), queries, k)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_and_split(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(read_table(spark, data_dir, "documents"), path).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated spans of at least 400 bytes, and hash the remaining text.

    A repeat of more than 50 words can be shorter than 400 bytes. ``n_passage_bytes`` counts the bytes in all
    repeats of more than 50 words, whether or not they are removed.
    """
    return repeats.find_repeats(
        read_table(spark, data_dir, "documents"), passage_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (total, span) -> total + span.end - span.start) AS n_passage_bytes",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    scores = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_in_fold(0, of=5).alias("held_out"), "score", predicted
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the documents and labels in ``data_dir``, holding out 20% of both for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name).filter(~_is_in_fold(0, of=5))
        for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity_model(docs, labels)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the one-third of documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    predictions = language_id.fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

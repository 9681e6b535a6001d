"""Preprocess raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the
last preserve the input schema. Null texts are treated as empty, so one of them survives deduplication
and is packed as a single EOS token. A text whose content is entirely removed is packed the same way.
Duplicate rows are reduced to one, preferring non-null ids. Long texts are not truncated, extra columns
are passed through regardless of their names, and an empty corpus produces empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tieout.llm import exact_dedup, jobs, repeats, simhash
from tieout.sources.storage import resolve_output_folder, replace_table, scratch_scope
from tieout.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the documents and labels in ``sf_dir``."""
    return jobs.toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the first document in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of at least 400 bytes or more than 50 words, and recompute ``n_chars``."""
    deduped_df = repeats.remove_repeats(docs, min_length=400, min_words=51)
    return deduped_df.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and assign each piece to a training sequence."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage overwrites the Parquet table named after it in ``output_dir``."""
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        with scratch_scope(spark):
            docs = replace_table(stage_fn(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs

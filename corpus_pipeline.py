"""Prepare raw documents for training: toxicity filtering, deduplication, source mixing and tokenisation.

Each stage takes ``(spark, docs, sf_dir)``. Its result is materialized as Parquet and read back by the next stage,
so no stage is recomputed. All stages but the last only filter ``docs`` and preserve its schema. Null texts are
treated as empty, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm import jobs
from curbcast.llm.bpe import encode_documents
from curbcast.llm.corpus import filter_documents
from curbcast.llm.exact_dedup import drop_exact_duplicates
from curbcast.llm.mixing import mix, profile_documents
from curbcast.llm.simhash import drop_near_duplicates
from curbcast.llm.tasks import repartition_if_small
from curbcast.llm.toxicity import drop_toxic, train_toxicity_model
from curbcast.sources.stored import overwrite_table
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import resolve_table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on the ``labels`` table. Empty texts and duplicates are kept."""
    return drop_toxic(
        repartition_if_small(docs),
        train_toxicity_model(docs, jobs.training_labels(spark, sf_dir)),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the first. Drop null-id rows."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster. Wordless texts form one cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to rebalance sources, languages and topics. Null is its own category."""
    sampling_df = mix(profile_documents(docs), jobs.MIX_TARGETS, jobs.MIX_TOKEN_SHARE)
    return filter_documents(docs, sampling_df.filter("sampled"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, their byte ``offsets`` and ``n_tokens`` (0 for empty texts)."""
    return encode_documents(docs, jobs.standard_codec()).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. If ``output`` is set, save each result there by stage name."""
    docs = TableReader(spark, sf_dir).raw("documents")
    for name, stage in STAGES:
        docs = overwrite_table(
            stage(spark, docs, sf_dir), resolve_table_path(spark, output, name)
        )
    return docs

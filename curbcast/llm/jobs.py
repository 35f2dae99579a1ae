"""Jobs that run each operator on a data directory with ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.llm import toxicity
from curbcast.llm.bpe import BytePairCodec, encode_documents
from curbcast.llm.embedding_dedup import find_embedding_duplicates
from curbcast.llm.exact_dedup import find_exact_duplicates
from curbcast.llm.labelled import held_out
from curbcast.llm.line_dedup import remove_repeated_lines
from curbcast.llm.mixing import mix, profile_documents, tempered_target
from curbcast.llm.quality import score_quality, train_quality_model
from curbcast.llm.simhash import simhash_groups
from curbcast.llm.substring_dedup import remove_repeated_substrings
from curbcast.llm.tasks import repartition_if_small
from curbcast.llm.token_files import (
    DocumentEncoder,
    read_token_files,
    write_token_files,
)
from curbcast.sources.tables import TableReader
from curbcast.sources.workspace import new_scratch_path

QUALITY_THRESHOLD = 0.3
# Sample half of all tokens, flattening each marginal distribution with square-root smoothing.
MIX_TARGETS = {
    "topic": tempered_target(0.5),
    "lang": tempered_target(0.5),
    "source": tempered_target(0.5),
}
MIX_TOKEN_SHARE = 0.5
END_OF_DOCUMENT = 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels, excluding the held-out split."""
    return TableReader(spark, data_dir).raw("labels").filter(~held_out())


def standard_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec.from_file(
        _tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a neural network on the training split and predict the probability that each document is high quality."""
    docs = _load_documents(spark, data_dir)
    model = train_quality_model(docs, training_labels(spark, data_dir))
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and predict the probability that each document is toxic."""
    docs = _load_documents(spark, data_dir)
    model = toxicity.train_toxicity_model(docs, training_labels(spark, data_dir))
    return _select_predictions(toxicity.score_toxicity(docs, model), toxicity.THRESHOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's categories, token count, calibrated sampling probability and selection flag."""
    return mix(
        profile_documents(_load_documents(spark, data_dir)),
        MIX_TARGETS,
        MIX_TOKEN_SHARE,
    ).drop("text_key")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    return find_exact_duplicates(_load_documents(spark, data_dir)).drop("text_key")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component id."""
    hex_value = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash_groups(_load_documents(spark, data_dir)).select(
        "doc_id", hex_value.alias("fingerprint"), "component_id"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings seen in earlier documents and return removal counts and a digest of the remaining text."""
    return remove_repeated_substrings(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(_load_documents(spark, data_dir))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component."""
    return find_embedding_duplicates(TableReader(spark, data_dir).raw("embeddings"))


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset and checksum."""
    output_dir = output or new_scratch_path(spark, "tokens")
    encoder = DocumentEncoder(
        _tokenizer_path(tokenizer_dir, "word_bpe_49k.json"),
        END_OF_DOCUMENT,
        by_word=True,
    )
    write_token_files(_load_documents(spark, data_dir), encoder, output_dir)
    exported = read_token_files(spark, output_dir, packed=True)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    encoded = encode_documents(
        _load_documents(spark, data_dir),
        standard_codec(tokenizer_dir),
        offsets=False,
        decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(TableReader(spark, data_dir).raw("documents"))


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )

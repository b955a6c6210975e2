"""Queries that run each operator on a directory's full `documents.parquet` with default settings.

Texts, spans and token ids are reported as counts and digests, so two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from tallyline.llm import bpe, quality, secret_scan
from tallyline.llm.corpus import read_documents
from tallyline.llm.exact_dedup import find_exact_duplicates
from tallyline.llm.language import fit_language_model, identify_languages
from tallyline.llm.licenses import find_licenses
from tallyline.llm.near_dedup import find_near_duplicates
from tallyline.llm.packing import split_into_pieces, pack_pieces
from tallyline.llm.substring_dedup import remove_repeated_text
from tallyline.llm.vocabulary import read_vocabulary

N_FOLDS = 5


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document and size of each document's exact-duplicate group."""
    duplicates_df = find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates_df.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text counts and the quality rules it violates."""
    base_rules = lit([rule.name for rule in quality.BASE_RULES])
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` fold."""
    docs_df = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == 0
    return identify_languages(
        docs_df, fit_language_model(docs_df.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base-rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remainder."""
    return remove_repeated_text(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and its position in a packed sequence."""
    pieces_df = split_into_pieces(
        bpe.encode(read_documents(spark, data_dir), read_vocabulary())
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained document."""
    return find_near_duplicates(read_documents(spark, data_dir))


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and declared license."""
    return find_licenses(read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir), read_vocabulary()).select(
        "doc_id",
        bpe.count_ids(col("ids")).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages except the last preserve the input columns. See the operators in `tallyline.llm` for how
each stage handles null, empty and duplicate rows.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from tallyline.llm.bpe import encode
from tallyline.llm.corpus import read_documents
from tallyline.llm.exact_dedup import drop_exact_duplicates
from tallyline.llm.language import drop_unidentified, fit_language_model
from tallyline.llm.near_dedup import drop_near_duplicates
from tallyline.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tallyline.llm.secret_scan import mask_secrets
from tallyline.llm.vocabulary import read_vocabulary
from tallyline.session import build_session
from tallyline.workspace import materialize_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents it cannot identify."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in all documents and adjust `n_chars`, if present, by the length change."""
    if "n_chars" not in docs.columns:
        return mask_secrets(docs)
    text_length = zeroifnull(length("text"))
    masked = mask_secrets(docs.withColumn("n_chars", col("n_chars") - text_length))
    return masked.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks with ids and positions in the sequences."""
    return pack_pieces(split_into_pieces(encode(docs, read_vocabulary())))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_first_near_copies),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet`, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()

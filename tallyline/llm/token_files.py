"""Flat token files: raw little-endian token ids, with a separator id after each document.

The files have no index, so token counts are computed by scanning for separators. Files are split
into blocks that tasks read and scan independently. A prefix scan then gives each block the number
of preceding documents and the start of its first document, which may be many blocks earlier.

Tasks open the files through PyArrow, so they must be on a file system that PyArrow can access.
"""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, expr, lit, size, zeroifnull

from tallyline import files
from tallyline.llm.batches import flatten, iter_slices
from tallyline.llm.bpe import ID_TYPE, Encoder
from tallyline.llm.corpus import sanitized_text
from tallyline.llm.vocabulary import END_OF_TEXT, Vocabulary
from tallyline.session import shuffle_partitions
from tallyline.workspace import materialize_to_parquet

BLOCK_TOKENS = 1 << 22
# The prefix scan runs within sections of this many blocks, then across the sections of a file.
BLOCKS_PER_SECTION = 1024


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List `file` and `n_bytes` for each file in a directory or glob, without reading contents."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr("path AS file", "length AS n_bytes")


def count_tokens(
    token_files: DataFrame,
    separator: int,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document with `file`, `ordinal`, `start`, `n_tokens` and `terminated`.

    `ordinal` is the document's index in its file and `start` is its token offset, both zero-based.
    `n_tokens` excludes the separator. Consecutive separators delimit an empty document. Tokens
    after the last separator form a document that is not `terminated`, and a trailing partial id is
    ignored. Duplicate file entries are counted once. Empty files and input rows containing nulls
    produce no documents.
    """
    blocks = _split_into_blocks(token_files, id_bytes, block_tokens)

    def find_doc_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.to_pylist()):
                fs, path = _get_fs_and_path(block["file"])
                with fs.open_input_file(path) as source:
                    content = source.read_at(
                        block["length"] * id_bytes, block["first"] * id_bytes
                    )
                is_separator = np.frombuffer(content, f"<u{id_bytes}") == separator
                ends = block["first"] + np.flatnonzero(is_separator)
                is_last = block["first"] + block["length"] == block["file_tokens"]
                if is_last and not is_separator[-1]:
                    ends = np.append(ends, block["file_tokens"])
                yield batch[row : row + 1].append_column("ends", pa.array([ends]))

    schema = blocks.withColumn("ends", lit(None).cast("array<long>")).schema
    scanned_blocks = materialize_to_parquet(blocks.mapInArrow(find_doc_ends, schema))
    return _add_preceding_block_stats(scanned_blocks).selectExpr(
        "file",
        """inline(transform(ends, (stop, i) -> named_struct(
            'ordinal', n_before + i,
            'start', coalesce(get(ends, i - 1), end_before) + 1,
            'n_tokens', stop - coalesce(get(ends, i - 1), end_before) - 1,
            'terminated', stop < file_tokens
        )))""",
    )


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, output_dir: str, id_bytes: int = 2
) -> DataFrame:
    """Write one token file per partition to a new directory, using `END_OF_TEXT` as the separator.

    Returns `file`, `ordinal` and `doc_id` for every row. A null text becomes an empty document, and
    a literal separator string in a text is encoded as ordinary text. Each file is written to a
    temporary path and renamed once complete; a retried task overwrites its own file.
    """
    if len(vocabulary.tokens) > 1 << 8 * id_bytes:
        raise ValueError(f"the ids do not fit into {id_bytes} bytes")
    encoder = Encoder(vocabulary, find_specials=False)
    separator = vocabulary.specials[END_OF_TEXT]
    if files.list_names(docs.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir = files.qualify_path(docs.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"tokens-{TaskContext.get().partitionId():06d}.bin"
        n_written = 0
        fs, path = _get_fs_and_path(output_dir)
        fs.create_dir(path)
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as sink:
            for batch in (b[rows] for b in batches for rows in iter_slices(b["text"])):
                data, offsets = flatten(encoder.encode(batch["text"]))
                ids = np.insert(
                    data.view(ID_TYPE), offsets[1:] // ID_TYPE.itemsize, separator
                )
                sink.write(ids.astype(f"<u{id_bytes}"))
                ordinals = n_written + np.arange(len(batch))
                n_written += len(batch)
                columns = [
                    pa.repeat(f"{output_dir}/{name}", len(batch)),
                    ordinals,
                    batch["doc_id"],
                ]
                yield pa.record_batch(columns, ["file", "ordinal", "doc_id"])
        fs.move(temp_path, f"{path}/{name}")

    df = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return materialize_to_parquet(
        df.mapInArrow(write_partition, "file string, ordinal long, doc_id long")
    )


def _split_into_blocks(
    token_files: DataFrame, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per block, repartitioned to balance tasks regardless of file size."""
    n_partitions = shuffle_partitions(token_files.sparkSession)
    return (
        token_files.groupBy("file")
        .agg(expr(f"max(n_bytes) DIV {id_bytes} AS file_tokens"))
        .filter("file IS NOT NULL AND file_tokens > 0")
        .withColumn(
            "first", expr(f"explode(sequence(0L, file_tokens - 1, {block_tokens}L))")
        )
        .withColumn("length", expr(f"least({block_tokens}L, file_tokens - first)"))
        .withColumn("section", expr(f"first DIV {block_tokens * BLOCKS_PER_SECTION}"))
        .repartition(n_partitions, "file", "first")
    )


def _add_preceding_block_stats(blocks: DataFrame) -> DataFrame:
    """Add the count (`n_before`) and last offset (`end_before`) of earlier blocks' document ends."""

    def preceding_rows(order_col: str, *keys: str):
        return (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    n_ends = F.sum(size("ends"))
    last_end = F.max(array_max("ends"))
    file_window = preceding_rows("section", "file")
    section_window = preceding_rows("first", "file", "section")
    sections = (
        blocks.groupBy("file", "section")
        .agg(n_ends.alias("n"), last_end.alias("last"))
        .withColumns(
            {"n": F.sum("n").over(file_window), "last": F.max("last").over(file_window)}
        )
    )
    return blocks.join(sections, ["file", "section"]).withColumns(
        {
            "n_before": zeroifnull("n") + zeroifnull(n_ends.over(section_window)),
            "end_before": coalesce(last_end.over(section_window), "last", lit(-1)),
        }
    )


def _get_fs_and_path(qualified_path: str) -> tuple[FileSystem, str]:
    uri = re.sub("^file:/+", "file:///", qualified_path)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyline.llm.vocabulary import (
    DEFAULT_FILE,
    TOKENIZER_DIR_ENV_VAR,
    read_vocabulary,
)
from tests.llm.support import make_documents_df, edge_case_rows


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, spark, data_dir, tmp_path_factory):
    """A folder containing a documents table, and that table's (doc_id, text) rows."""
    folder = f"{data_dir}/sf0.001"
    if request.param != "sample":
        folder = str(tmp_path_factory.mktemp(request.param))
        rows = edge_case_rows() if request.param == "odd" else []
        make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    table = pq.read_table(f"{folder}/documents.parquet")
    return folder, list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    )

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, create_docs_table
from tests.support import write_table, read_arrow


@pytest.fixture(scope="session")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small corpus plus the edge-case rows."""
    output_dir = tmp_path_factory.mktemp("corpus")
    documents = read_arrow(small_dir, "documents").select(SCHEMA.names).cast(SCHEMA)
    write_table(output_dir, "labels", read_arrow(small_dir, "labels"))
    return write_table(
        output_dir,
        "documents",
        pa.concat_tables([documents, create_docs_table(EDGE_CASE_ROWS)]),
    )


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple]:
    """Return the corpus as ``(doc_id, text)`` tuples, with null texts replaced by empty strings."""
    return [
        (row["doc_id"], row["text"] or "")
        for row in read_arrow(corpus_dir, "documents").to_pylist()
    ]

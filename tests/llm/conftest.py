from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA
from trendloom.llm.byte_pairs import BytePairTokenizer
from trendloom.llm.chunks import resolve_tokenizer_path
from trendloom.llm.queries import BYTE_PAIR_FILE


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[list[tuple]], DataFrame]:
    """Build a documents DataFrame with conflicting columns and, if non-empty, a null-id row."""

    def build(rows: list[tuple]) -> DataFrame:
        null_id_rows = [(None, "a row without an id", None, "web", None)] * bool(rows)
        conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))
        return frame(DOCUMENTS_SCHEMA, rows + null_id_rows).withColumns(
            conflicting_columns
        )

    return build


@pytest.fixture(scope="session")
def byte_pairs(spark) -> BytePairTokenizer:
    return BytePairTokenizer(spark, resolve_tokenizer_path(BYTE_PAIR_FILE), end_id=0)


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Encode a full text with the ``tokenizers`` library and append the EOS id."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_PAIR_FILE)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]

"""Column expressions and projections shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word separators (ASCII whitespace), for use inside a regex character class.
SPACE = r"\x20\x09-\x0D"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return documents.filter(F.col("doc_id").isNotNull())


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_columns``; the first two are never null."""
    doc_id = F.col("doc_id").cast("bigint")
    return drop_null_ids(documents).select(
        doc_id, sanitized_text().alias("text"), *extra_columns
    )


def filter_documents_by_id(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids_df``. A hash join avoids sorting the texts."""
    join_keys = ids_df.select("doc_id").hint("shuffle_hash")
    return documents.join(join_keys, "doc_id", "left_semi").select(documents["*"])


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), 0)


def strip_space(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is read per array element."""
    return F.transform(F.array(value), func)[0]

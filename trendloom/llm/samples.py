"""Small, deterministic samples of large tables."""

from pyspark.sql import DataFrame

from trendloom.functions.draws import SEED, random_uniform

# Extra rows on top of 2x oversampling, which make an undersized sample extremely unlikely.
_SAMPLE_MARGIN_ROWS = 50


def hash_sample(df: DataFrame, key: str, size: int, n_rows: int) -> DataFrame:
    """Return the ``size`` rows with the smallest key hashes, out of ``n_rows`` input rows.

    A pre-filter keeps about twice the sample size, so the sort does not grow with the table.
    """
    uniform_hash = random_uniform(SEED, "sample", key)
    candidates = df.filter(uniform_hash * n_rows < 2 * size + _SAMPLE_MARGIN_ROWS)
    return candidates.orderBy(uniform_hash, key).limit(size)

"""Isolate skewed keys that have too many rows for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_MIN_ROWS = 50_000
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 200


def split_hot_keys(
    df: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with regular keys and rows with hot keys (about ``min_rows`` or more).

    Regular keys can use a plain window with a single shuffle, so only hot keys incur the cost of
    spreading a key across tasks. Every row with a non-null key is in exactly one output. Key counts
    are estimated by sampling, which affects only how a row is processed, never the result. At most
    the ``MAX_HOT_KEYS`` largest keys are treated as hot, since no other key can hold more than
    ``1 / MAX_HOT_KEYS`` of the rows.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    hot_key_counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
        .filter(F.col(key).isNotNull() & (F.col("count") >= fraction * min_rows))
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    is_hot = F.col(key).isin([row[key] for row in hot_key_counts])
    return df.filter(~is_hot), df.filter(is_hot)

"""Exact counts for every grouping set of week, category and bot flag.

A plain ``cube`` with two distinct counts would expand each event into 24 rows. Instead, events are
pre-aggregated and repartitioned by actor or repository, so each key's subtotals stay in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.operators.events import filter_timestamped
from weekpulse.operators.stacking import union_by_name

# Grouping ID bits: a column's bit is set in `level` when that column is rolled up.
_WEEK_BIT, _CATEGORY_BIT, _BOT_BIT = 4, 2, 1
_GROUP_KEYS = ["level", "week_start", "category", "is_bot"]


def activity_rollup(silver: DataFrame, event_types: DataFrame) -> DataFrame:
    """Count events, distinct actors and distinct repositories, including all subtotals.

    ``level`` distinguishes subtotals from the null category of types missing from the dimension.
    """
    events = (
        filter_timestamped(silver)
        .join(event_types, "event_type", "left")
        .withColumn("week_start", utc.week_start("date"))
    )
    return (
        union_by_name(
            _build_cube(events, "actor_id", "n_actors"),
            _build_cube(events, "repo_name", "n_repos"),
        )
        .groupBy(_GROUP_KEYS)
        .agg(
            *(
                F.max(metric).alias(metric)
                for metric in ("n_events", "n_actors", "n_repos")
            )
        )
    )


def _build_cube(events: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Count events and distinct ``key_col`` values (as ``output_col``) for each cube cell."""
    level = F.col("level")
    n_bot = F.col("n_bot")
    n_other = F.col("n_other")
    counts_per_key = (
        events.groupBy("week_start", "category", key_col)
        .agg(
            F.count_if("is_bot").alias("n_bot"),
            F.count_if(~F.col("is_bot")).alias("n_other"),
        )
        .repartition(key_col)
        .withColumn("level", F.explode(F.lit([0, _CATEGORY_BIT])))
        .withColumn("level", F.explode(F.array(level, level + _WEEK_BIT)))
        .groupBy(
            level,
            F.when(level.bitwiseAND(_WEEK_BIT) == 0, F.col("week_start")).alias(
                "week_start"
            ),
            F.when(level.bitwiseAND(_CATEGORY_BIT) == 0, F.col("category")).alias(
                "category"
            ),
            key_col,
        )
        .agg(F.sum(n_bot).alias("n_bot"), F.sum(n_other).alias("n_other"))
    )
    by_bot_flag = F.stack(
        F.lit(3),
        *(level, F.lit(True), n_bot),
        *(level, F.lit(False), n_other),
        *(level + _BOT_BIT, F.lit(None), n_bot + n_other),
    )
    return (
        counts_per_key.select(
            "week_start", "category", key_col, by_bot_flag.alias("level", "is_bot", "n")
        )
        .filter(F.col("n") > 0)
        .groupBy(_GROUP_KEYS)
        .agg(F.sum("n").alias("n_events"), F.count(key_col).alias(output_col))
    )

"""Actor login history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weekpulse.functions import utc
from weekpulse.operators.events import filter_not_null
from weekpulse.operators.skew import HOT_KEY_MIN_ROWS, split_hot_keys
from weekpulse.operators.stacking import union_by_name


def login_history(silver: DataFrame, hot_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Return one row per run of events with the same login, numbered per actor by ``version``.

    If an actor has several logins at the same timestamp, the one that sorts first is used.
    """
    logins_df = filter_not_null(silver, "created_at", "actor_id", "actor_login").select(
        "actor_id", "actor_login", F.col("created_at").alias("valid_from")
    )
    regular_df, hot_df = split_hot_keys(logins_df, "actor_id", hot_rows)
    return union_by_name(_build_versions(regular_df), _build_versions_by_hour(hot_df))


def _build_versions(logins_df: DataFrame) -> DataFrame:
    actor_window = Window.partitionBy("actor_id").orderBy("valid_from", "actor_login")
    deduplicated_df = _filter_changed_rows("valid_from", logins_df, actor_window)
    return _filter_changed_rows("actor_login", deduplicated_df, actor_window).select(
        "actor_id",
        F.row_number().over(actor_window).alias("version"),
        "actor_login",
        "valid_from",
        F.lead("valid_from").over(actor_window).alias("valid_to"),
    )


def _build_versions_by_hour(logins_df: DataFrame) -> DataFrame:
    """Build the same result as :func:`_build_versions`, sorting events only per actor and hour."""
    login = F.col("actor_login")
    valid_from = F.col("valid_from")
    hour_window = Window.partitionBy("actor_id", "hour").orderBy(valid_from)
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deduplicated_df = logins_df.groupBy("actor_id", valid_from).agg(
        F.min(login).alias("actor_login"), utc.hour_number(valid_from).alias("hour")
    )
    runs_df = _filter_changed_rows(
        "actor_login", deduplicated_df, hour_window
    ).withColumns(
        {
            "position": F.row_number().over(hour_window),
            "n_runs": F.count("*").over(full_hour_window),
            "last_login": F.last(login).over(full_hour_window),
        }
    )
    actor_window = Window.partitionBy("actor_id").orderBy("hour")
    n_new_versions = F.col("n_runs") - F.col("carried_over").cast("int")
    hour_offsets_df = (
        runs_df.filter(F.col("position") == 1)
        .withColumn(
            "carried_over", login.eqNullSafe(F.lag("last_login").over(actor_window))
        )
        .withColumn(
            "offset", F.sum(n_new_versions).over(actor_window) - F.col("n_runs")
        )
        .select("actor_id", "hour", "carried_over", "offset")
    )
    version = (F.col("offset") + F.col("position")).cast("int")
    is_version_start = F.col("version") == version
    # Emit each run's start twice: as its own valid_from and as the previous version's valid_to.
    return (
        runs_df.join(hour_offsets_df, ["actor_id", "hour"])
        .filter((F.col("position") > 1) | ~F.col("carried_over"))
        .withColumn("version", F.explode(F.array(version, version - 1)))
        .filter(F.col("version") > 0)
        .groupBy("actor_id", "version")
        .agg(
            F.max(F.when(is_version_start, login)).alias("actor_login"),
            F.max(F.when(is_version_start, valid_from)).alias("valid_from"),
            F.max(F.when(~is_version_start, valid_from)).alias("valid_to"),
        )
    )


def _filter_changed_rows(column: str, df: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep rows where ``column`` differs from the previous row in the window."""
    is_unchanged = F.col(column).eqNullSafe(F.lag(column).over(window))
    return (
        df.withColumn("repeats", is_unchanged).filter(~F.col("repeats")).drop("repeats")
    )

"""Extract the commits nested in push events into a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, VariantType

from weekpulse.functions.parsing import ALLOW_DUPLICATE_KEYS_CONF
from weekpulse.operators import raw
from weekpulse.operators.dedup import first_per_key
from weekpulse.operators.event_types import PUSH
from weekpulse.schemas import BOOLEAN, DATE, LONG, STRING, TIMESTAMP, build_schema
from weekpulse.sources.partitioned import PartitionedTable
from weekpulse.workspace import with_settings

COMMITS_SCHEMA = build_schema(
    repo_name=STRING,
    sha=STRING,
    n_mentions=LONG,
    position=IntegerType(),
    message=STRING,
    event_id=STRING,
    created_at=TIMESTAMP,
    actor_login=STRING,
    is_bot=BOOLEAN,
    ref=STRING,
    signed=BOOLEAN,
    date=DATE,
)

_PAYLOAD_SCHEMA = build_schema(ref=STRING, signed=BOOLEAN, commits=VariantType())


def commits_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the commits table: one row per repository and SHA, partitioned by first push date."""
    return PartitionedTable(spark, path, COMMITS_SCHEMA, "date")


def store_commits(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the commits in ``lines`` and return its contents.

    A commit is an element of a push's ``payload.commits`` with a string ``sha``. Re-pushed or
    redelivered commits are deduplicated to their earliest occurrence and counted in ``n_mentions``.
    """
    table = commits_table(lines.sparkSession, path)
    with with_settings(lines.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        commits = first_per_key(
            _extract_commit_mentions(lines), "commit", order_by="order"
        ).select("commit.*", "order.*", F.col("n_copies").alias("n_mentions"), "*")
        table.replace(commits, table.partitions_of(table.read()))
    return table.read()


def _extract_commit_mentions(lines: DataFrame) -> DataFrame:
    commits_array = F.try_variant_get("payload.commits", "$", "array<variant>")
    sha = F.try_variant_get("element", "$.sha", "variant")
    return (
        raw.select_valid_events(
            raw.parse_lines(lines, _PAYLOAD_SCHEMA), "line_id", "payload"
        )
        .filter(F.col("event_type") == PUSH)
        .select("*", F.posexplode(commits_array).alias("position", "element"))
        .filter(F.schema_of_variant(sha) == "STRING")
        .select(
            F.struct("repo_name", sha.cast("string").alias("sha")).alias("commit"),
            F.struct("created_at", "line_id", "position").alias("order"),
            F.try_variant_get("element", "$.message", "string").alias("message"),
            F.col("id").alias("event_id"),
            *("actor_login", "is_bot", "payload.ref", "payload.signed", "date"),
        )
    )

"""Schema drift profiling for raw lines: when nested fields appear, disappear or change type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.functions.file_keys import file_day
from weekpulse.functions.parsing import ALLOW_DUPLICATE_KEYS_CONF, parse_single_value
from weekpulse.workspace import checkpoint, with_settings

_MEMBERS_SCHEMA = "array<struct<path: string, json_type: string>>"
_TYPE_NAMES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
}


def raw_schema_profile(lines_df: DataFrame) -> DataFrame:
    """Return the line count and first and last day for each dotted member path and JSON type."""
    with with_settings(lines_df.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        return checkpoint(count_members(lines_df))


def count_members(lines_df: DataFrame) -> DataFrame:
    """Build the profile lazily. Lines are traversed in the JVM, and only counts are shuffled."""
    line = F.make_valid_utf8("line")
    return (
        lines_df.select(
            file_day("file_key").alias("day"),
            F.inline_outer(_extract_all_members(line)),
        )
        .filter(F.col("path").isNotNull())
        .groupBy("path", "json_type")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def _extract_all_members(line: Column) -> Column:
    """Extract member paths and types if the line is one JSON object. Arrays are not traversed."""

    def build_state(visited: Column, level: Column) -> Column:
        return F.struct(visited.alias("found"), level.alias("level"))

    def get_children(member: Column) -> Column:
        return _describe_members(F.concat(member.path, F.lit(".")), member.inside)

    def visit_level(acc: Column, _: Column) -> Column:
        typed_paths = F.transform(acc.level, lambda member: member.dropFields("inside"))
        objects = F.filter(acc.level, lambda member: member.inside.isNotNull())
        next_state = build_state(
            F.concat(acc.found, typed_paths),
            F.flatten(F.transform(objects, get_children)),
        )
        return F.when(F.size(acc.level) > 0, next_state).otherwise(acc)

    initial_state = build_state(
        F.array().cast(_MEMBERS_SCHEMA),
        _describe_members(F.lit(""), _as_object(parse_single_value(line))),
    )
    # The number of opening braces is an upper bound on the nesting depth.
    levels = F.array_repeat(F.lit(0), F.regexp_count(line, F.lit(r"\{")))
    return F.array_distinct(F.aggregate(levels, initial_state, visit_level).found)


def _describe_members(prefix: Column, members: Column) -> Column:
    def describe_member(member: Column) -> Column:
        children = _as_object(member["value"])
        variant_type = F.substring_index(F.schema_of_variant(member["value"]), "<", 1)
        type_names = F.create_map(
            [F.lit(name) for pair in _TYPE_NAMES.items() for name in pair]
        )
        json_type = F.when(children.isNotNull(), "object").otherwise(
            type_names[variant_type]
        )
        return F.struct(
            F.concat(prefix, member["key"]).alias("path"),
            F.coalesce(json_type, F.lit("number")).alias("json_type"),
            children.alias("inside"),
        )

    return F.transform(F.map_entries(members), describe_member)


def _as_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")

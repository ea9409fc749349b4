"""Strict parsing and validation of JSON objects, ISO timestamps and bot logins."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from weekpulse.schemas import BOOLEAN, STRING, build_schema

BOT_SUFFIX = "[bot]"

# Date and time with optional fractional seconds, followed by Z, a UTC offset or no time zone.
_LOCAL_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ZONED_TIME = _LOCAL_TIME + r"(Z|[+-]\d\d:\d\d)\z"
_ZONELESS_TIME = _LOCAL_TIME + r"\z"

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}

# Without this setting, Spark cannot parse an object with duplicate keys as a variant.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Randomized so that input data cannot spoof the sentinel key.
_SENTINEL = f"seal_{uuid4().hex}"


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return text.rlike(r"(?U)\A\s*\z")


def is_bot_login(login: Column) -> Column:
    """Return whether a login ends with the bot suffix (case-sensitive), or false if it is null."""
    return login.endswith(BOT_SUFFIX).eqNullSafe(True)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no zone. Return null for invalid input."""
    zoned_text = F.when(text.rlike(_ZONED_TIME), text).when(
        text.rlike(_ZONELESS_TIME), F.concat(text, F.lit("Z"))
    )
    return zoned_text.try_cast("timestamp_ltz")


def wrap_with_sentinel(text: Column) -> Column:
    """Wrap text in a JSON envelope whose array holds the text followed by a sentinel.

    Spark's JSON functions ignore trailing content after the first value. Inside the envelope,
    anything other than exactly one value causes a syntax error or shifts the sentinel's index.
    """
    return F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )


def parse_single_value(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value."""

    def unwrap(envelope: Column) -> Column:
        has_sentinel = F.try_variant_get(
            envelope, f"$.{_SENTINEL}[1].{_SENTINEL}", "boolean"
        )
        return F.when(
            has_sentinel, F.variant_get(envelope, f"$.{_SENTINEL}[0]", "variant")
        )

    # transform() binds the envelope to a lambda variable, so it is parsed only once.
    return F.transform(F.array(F.try_parse_json(wrap_with_sentinel(text))), unwrap)[0]


def parse_wrapped_json(text: Column, schema: StructType) -> Column:
    """Wrap and parse text using ``schema``. Pass the result to :func:`extract_single_object`."""
    element_schema = StructType([*schema, *build_schema(**{_SENTINEL: BOOLEAN})])
    envelope_schema = build_schema(
        **{_SENTINEL: ArrayType(element_schema)}, complaint=STRING
    )
    return F.from_json(wrap_with_sentinel(text), envelope_schema, _STANDARD_JSON)


def extract_single_object(text: Column, parsed: Column) -> Column:
    """Return the parsed object if the text is exactly one JSON object, otherwise null.

    The parser flags both syntax errors and type mismatches as corrupt records, but a mismatch
    only nulls the affected field. The few flagged records are parsed again without a schema to
    distinguish the two cases.
    """
    is_well_formed = (
        parsed["complaint"].isNull()
        | F.json_object_keys(wrap_with_sentinel(text)).isNotNull()
    )
    has_sentinel = F.get(parsed[_SENTINEL], 1)[_SENTINEL]
    return F.when(has_sentinel & is_well_formed, F.get(parsed[_SENTINEL], 0))

"""Lenient parsing of device payloads into readings.

A payload is usable when it holds one JSON object (white space around it and
any text after its closing brace are ignored) whose top level names all of
``temperature``, ``humidity``, ``heatIndex`` and ``timestamp`` in exact case;
a repeated name takes its last value.  Anything else -- null, empty or
non-JSON text, single-quoted names, bare ``NaN``, leading zeros, top-level
arrays -- makes the reading invalid, and then all four outputs are null.

Present fields are coerced and never fail:

========================  ==================================  =====================
JSON value                metric                              reading_time
========================  ==================================  =====================
number                    its value                           digits of an integer,
                                                              else the shortest text
                                                              of its double value
                                                              (``1.5``, ``1.0E7``)
string                    decimal text (trimmed) -> value;    itself
                          ``NaN`` -> NaN; ``[+-]Infinity`` ->
                          infinity; other text -> 0.0
true / false              1.0 / 0.0                           ``true`` / ``false``
null                      0.0                                 ``null``
array / object            0.0                                 empty string
========================  ==================================  =====================

Everything is built from Spark's variant functions, so parsing stays in the
JVM inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Top-level payload names the statistics read (exact case), and the output
# column each one becomes.
TEMPERATURE = "temperature"
HUMIDITY = "humidity"
HEAT_INDEX = "heatIndex"
READING_TIME = "timestamp"
REQUIRED_FIELDS = (TEMPERATURE, HUMIDITY, HEAT_INDEX, READING_TIME)
METRIC_OUTPUTS = {"temperature": TEMPERATURE, "humidity": HUMIDITY, "heat_index": HEAT_INDEX}

READING_COLUMNS = ["valid", "temperature", "humidity", "heat_index", "reading_time"]

# Invalid-payload reasons.
NULL_VALUE = "null_value"
MISSING_FIELD = "missing_field"
NOT_OBJECT = "not_object"

# Duplicate names in a payload keep their last value.
_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
# Trimming removes all characters up to U+0020 (control characters and space).
_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INFINITY_TEXT = r"^[+-]?Infinity\z"


def _lit(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def enable_last_duplicate_wins(df: DataFrame) -> None:
    """Make repeated payload names resolve to their last value.

    The setting is read when a parse expression is analysed, so it must be
    on before the DataFrame that parses is built.
    """
    df.sparkSession.conf.set(_DUPLICATE_KEYS_CONF, "true")


def _metric_sql(field: str, kind: str, text: str) -> str:
    """SQL for a metric from the variant ``field``, its type name ``kind``
    and its trimmed text ``text`` (null unless a string)."""
    numeric = " OR ".join([f"{kind} = '{t}'" for t in _NUMERIC_TYPES] + [f"{kind} LIKE 'DECIMAL%'"])
    return (
        f"CASE WHEN {field} IS NULL THEN NULL "
        f"WHEN {numeric} THEN variant_get({field}, '$', 'double') "
        f"WHEN {kind} = 'STRING' THEN CASE "
        f"  WHEN {text} RLIKE {_lit(_DECIMAL_TEXT)} THEN TRY_CAST({text} AS DOUBLE) "
        f"  WHEN {text} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"  WHEN {text} RLIKE {_lit(_INFINITY_TEXT)} THEN TRY_CAST({text} AS DOUBLE) "
        f"  ELSE 0.0D END "
        f"WHEN {kind} = 'BOOLEAN' THEN IF(variant_get({field}, '$', 'boolean'), 1.0D, 0.0D) "
        f"ELSE 0.0D END"
    )


def _time_sql(field: str, kind: str, value: str) -> str:
    # A number with a fraction is parsed as a decimal, which knows no -0.0; so is
    # an integer too large for BIGINT, which keeps its digits.
    minus_zero = _lit(f'"{READING_TIME}"\\s*:\\s*-')
    return (
        f"CASE WHEN {field} IS NULL THEN NULL "
        f"WHEN {kind} = 'VOID' THEN 'null' "
        f"WHEN {kind} LIKE 'OBJECT%' OR {kind} LIKE 'ARRAY%' THEN '' "
        f"WHEN {kind} LIKE 'DECIMAL%' AND NOT ({kind} LIKE '%,0)' AND abs(variant_get({field}, '$', 'double')) >= 9223372036854775807D) THEN "
        f"  IF(variant_get({field}, '$', 'double') = 0D AND {value} RLIKE {minus_zero}, '-0.0', "
        f"  CAST(variant_get({field}, '$', 'double') AS STRING)) "
        f"ELSE variant_get({field}, '$', 'string') END"
    )


def with_readings(df: DataFrame, value: str = "value", reason: bool = False) -> DataFrame:
    """Add ``valid``, ``temperature``, ``humidity``, ``heat_index`` and ``reading_time``.

    With ``reason=True`` also add ``reason``: null for a valid reading,
    ``null_value`` for a null value, ``missing_field`` for a JSON object
    lacking a required name and ``not_object`` for anything else.

    The payload is parsed once per row.  Each stage -- the parse, the field
    lookups with their type names and trimmed text, the coercion -- is its own
    projection, which Catalyst keeps apart because its outputs are used
    several times; so no expression is evaluated twice.  Callers should
    mask with ``valid`` rather than filter on parsed columns: a filter is
    pushed below these projections and would parse the payload again.
    """
    enable_last_duplicate_wins(df)
    v = "__payload"
    fields = {name: f"__f{i}" for i, name in enumerate(REQUIRED_FIELDS)}
    step = df.withColumn(v, F.expr(f"try_parse_json(`{value}`)"))
    step = step.select(
        "*", *[F.expr(f"try_variant_get({v}, '$[\"{name}\"]')").alias(col) for name, col in fields.items()]
    )
    step = step.select(
        "*",
        F.expr(" AND ".join(f"{c} IS NOT NULL" for c in fields.values())).alias("valid"),
        *[F.expr(f"schema_of_variant({c})").alias(f"{c}_kind") for c in fields.values()],
    )
    step = step.select(
        "*",
        *[
            F.expr(
                f"IF({c}_kind = 'STRING', regexp_replace(variant_get({c}, '$', 'string'), {_lit(_TRIM)}, ''), NULL)"
            ).alias(f"{c}_text")
            for name, c in fields.items()
            if name != READING_TIME
        ],
    )
    out = step.select(
        *df.columns,
        "valid",
        *[
            F.expr(
                f"IF(valid, {_metric_sql(fields[src], fields[src] + '_kind', fields[src] + '_text')}, NULL)"
            ).alias(name)
            for name, src in METRIC_OUTPUTS.items()
        ],
        F.expr(f"IF(valid, {_time_sql(fields[READING_TIME], fields[READING_TIME] + '_kind', f'`{value}`')}, NULL)").alias(
            "reading_time"
        ),
        *([_reason_sql(value, v).alias("reason")] if reason else []),
    )
    return out


def with_levels(df: DataFrame, names: Iterable[str], value: str = "value") -> DataFrame:
    """Add ``valid`` and, for each of the top-level payload ``names``, a double.

    A level is a JSON number, or a string that is decimal text when trimmed;
    anything else gives null.  Invalid readings keep their levels as long as
    the payload is a JSON object.
    """
    enable_last_duplicate_wins(df)
    names = list(names)
    parsed = df.withColumn("__payload", F.expr(f"try_parse_json(`{value}`)"))
    fields = [F.expr(f"try_variant_get(__payload, '$[\"{name}\"]')").alias(f"__{name}") for name in names]
    present = " AND ".join(f"try_variant_get(__payload, '$[\"{n}\"]') IS NOT NULL" for n in REQUIRED_FIELDS)
    found = parsed.select(*df.columns, F.expr(present).alias("valid"), *fields)
    trimmed = {name: F.expr(f"regexp_replace(try_variant_get(__{name}, '$', 'string'), {_lit(_TRIM)}, '')") for name in names}
    texts = found.withColumns(trimmed)
    levels = {name: F.when(F.col(name).rlike(_DECIMAL_TEXT), F.col(name).try_cast("double")) for name in names}
    return texts.withColumns(levels).select(*df.columns, "valid", *names)


def _reason_sql(value: str, variant: str) -> Column:
    return F.expr(
        f"CASE WHEN `{value}` IS NULL THEN '{NULL_VALUE}' "
        f"WHEN valid THEN NULL "
        f"WHEN coalesce(schema_of_variant({variant}) LIKE 'OBJECT%', false) THEN '{MISSING_FIELD}' "
        f"ELSE '{NOT_OBJECT}' END"
    )


def unusable(value: str = "value") -> Column:
    """True when the payload yields no reading.

    The payload is parsed once inside the predicate (bound to a lambda
    variable), so a filter on it -- wherever Catalyst pushes it -- costs one
    parse per row.
    """
    present = " AND ".join(f"try_variant_get(p, '$[\"{n}\"]') IS NOT NULL" for n in REQUIRED_FIELDS)
    return F.expr(f"NOT coalesce(exists(array(try_parse_json(`{value}`)), p -> {present}), false)")


def with_payload_shape(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the shape of the payload: ``is_object``, one ``has_*`` flag per
    required name, and ``extra_fields`` (any other top-level name)."""
    enable_last_duplicate_wins(df)
    v = "__payload"
    parsed = df.withColumn(v, F.expr(f"try_parse_json(`{value}`)"))
    keys = f"map_keys(try_variant_get({v}, '$', 'map<string,variant>'))"
    required = ", ".join(f"'{n}'" for n in REQUIRED_FIELDS)
    is_object = f"coalesce(schema_of_variant({v}) LIKE 'OBJECT%', false)"
    return parsed.select(
        *df.columns,
        F.expr(is_object).alias("is_object"),
        F.expr(f"{is_object} AND try_variant_get({v}, '$[\"{TEMPERATURE}\"]') IS NOT NULL").alias("has_temperature"),
        F.expr(f"{is_object} AND try_variant_get({v}, '$[\"{HUMIDITY}\"]') IS NOT NULL").alias("has_humidity"),
        F.expr(f"{is_object} AND try_variant_get({v}, '$[\"{HEAT_INDEX}\"]') IS NOT NULL").alias("has_heat_index"),
        F.expr(f"{is_object} AND try_variant_get({v}, '$[\"{READING_TIME}\"]') IS NOT NULL").alias("has_timestamp"),
        F.expr(f"{is_object} AND size(array_except({keys}, array({required}))) > 0").alias("extra_fields"),
    )

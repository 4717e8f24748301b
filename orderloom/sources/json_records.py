"""Parse typed records from a column of JSON payloads.

A payload is an array of flat objects or a single object. Each one is parsed and validated within its own row,
so no shuffle is needed and a malformed payload cannot fail the job.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import as_column
from orderloom.functions.text import label
from orderloom.operators.conform import Field
from orderloom.operators.frames import (
    with_columns_evaluated_once,
    create_local_df,
    union_all,
)
from orderloom.runtime import checkpoint_df

BAD_JSON, BAD_NUMBER = "bad_json", "bad_number"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'
_STRING_MARKER = "s"


def parse_records(
    df: DataFrame, payload_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Add ``records``, an array of typed structs, and ``fault``, the error code for an invalid payload.

    Field names are case-sensitive. Missing fields, JSON nulls, objects and arrays are all parsed as null.
    Strings are truncated to the field width. Other fields must hold a signed 32-bit integer, quoted or not.
    ``fault`` is ``bad_json``, ``bad_number`` or null; a null payload is valid and has no records.
    """
    numeric_fields = [field.source_name for field in fields if field.type != "string"]

    def has_bad_number(obj: Column) -> Column:
        raw_values = F.array(*(obj[name] for name in numeric_fields)).cast(
            "array<string>"
        )
        return F.exists(raw_values, lambda value: value.isNotNull() & ~_is_int(value))

    def to_record(obj: Column) -> Column:
        return F.struct(
            *(
                _cast_to_field(obj[field.source_name], field).alias(field.name)
                for field in fields
            )
        )

    def drop_nested_values(obj: Column, record_index: Column) -> Column:
        return F.map_filter(
            obj, lambda name, value: ~_is_nested(record_index, name, value)
        )

    parsed_df = _with_parsed_objects(
        df, payload_col, in_doubt=lambda _, value: _looks_nested(value)
    )
    flat_objects = F.when(F.isnull("_marked"), F.col("_objects")).otherwise(
        F.transform("_objects", drop_nested_values)
    )
    error_code = F.when(F.isnull("_flat"), BAD_JSON).when(
        F.exists("_flat", has_bad_number), BAD_NUMBER
    )
    typed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(parsed_df, _flat=flat_objects),
        fault=error_code,
        _records=F.transform("_flat", to_record),
    )
    records = F.when(F.isnull("fault"), F.col("_records")).alias("records")
    return typed_df.select(*map(as_column, df.columns), "fault", records)


def explode_records(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per record, with ``keep_cols``, a zero-based ``record_no`` and the record's fields."""
    exploded_df = parsed_df.select(
        *keep_cols, F.posexplode("records").alias("record_no", "_record")
    )
    return exploded_df.select(*keep_cols, "record_no", "_record.*")


def detect_schema_drift(
    df: DataFrame, payload_col: str, fields: Sequence[Field]
) -> DataFrame:
    """For each declared or observed field, count the records where it is present, missing, null or loses data.

    Data is lost when a value is ``nested`` or a string is truncated (``cut``). Malformed JSON is excluded.
    """
    widths = F.create_map(
        *(F.lit(item) for field in fields for item in (field.source_name, field.width))
    )

    def is_too_long(name: Column, value: Column) -> Column:
        return (F.length(value) > widths[name]).eqNullSafe(True)

    def profile_record(obj: Column, record_index: Column) -> Column:
        def profile_field(entry: Column) -> Column:
            name, value = entry["key"], entry["value"]
            return F.struct(
                name.alias("field_name"),
                value.isNull().alias("json_nulls"),
                _is_nested(record_index, name, value).alias("nested"),
                (is_too_long(name, value) & _is_string(record_index, name)).alias(
                    "cut"
                ),
            )

        # Append one null entry per record so that the same aggregation also yields the record count.
        return F.array_append(F.transform(F.map_entries(obj), profile_field), None)

    metrics = ("json_nulls", "nested", "cut")
    parsed_df = _with_parsed_objects(
        df,
        payload_col,
        in_doubt=lambda name, value: _looks_nested(value) | is_too_long(name, value),
    )
    entries_df = parsed_df.select(
        F.inline(F.flatten(F.transform("_objects", profile_record)))
    )
    counts_df = checkpoint_df(
        entries_df.groupBy("field_name").agg(
            F.count("*").alias("present"),
            *(F.count_if(name).alias(name) for name in metrics),
        )
    )
    record_count = (
        counts_df.filter(F.col("field_name").isNull())
        .agg(F.zeroifnull(F.sum("present")))
        .scalar()
    )
    declared_names = [field.source_name for field in fields]
    declared_df = create_local_df(
        df.sparkSession, [(name,) for name in declared_names], "field_name string"
    )
    return (
        union_all([counts_df.filter(F.col("field_name").isNotNull()), declared_df])
        .groupBy("field_name")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in ("present", *metrics)))
        .select(
            "field_name",
            F.col("field_name").isin(declared_names).alias("declared"),
            "present",
            (record_count - F.col("present")).alias("missing"),
            *metrics,
        )
    )


def _with_parsed_objects(
    df: DataFrame, payload_col: str, in_doubt: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add ``_objects``: the payload's objects as string maps, or null if the JSON is malformed.

    In a string map, a JSON string is indistinguishable from the array or number it resembles. ``in_doubt``
    flags fields where this ambiguity matters. The few payloads with such a field are parsed a second time,
    into ``_marked``, with a marker prefixed to every string.
    """
    payload = F.coalesce(as_column(payload_col), F.lit("[]"))
    # The parser stops after the first value and ignores trailing content. To detect that, parse
    # "[payload, sentinel]" with a sentinel the payload cannot contain, and require it as the second element.
    sentinel = F.xxhash64(payload).cast("string")
    wrapped_json = label("[", _wrap_in_array(payload), ',[{"seal":', sentinel, "}]]")
    parsed_df = with_columns_evaluated_once(
        df,
        _sealed=F.from_json(
            wrapped_json, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
        ),
    )
    objects = F.get("_sealed", 0)
    parsed_sentinel = F.get(F.get("_sealed", 1), 0)["seal"]
    is_single_value = (parsed_sentinel == sentinel) & (
        ~_is_object(payload) | (F.size(objects) == 1)
    )
    has_ambiguous_field = F.exists(
        objects, lambda obj: F.size(F.map_filter(obj, in_doubt)) > 0
    )
    marked_json = F.regexp_replace(
        _wrap_in_array(payload), _STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )
    return with_columns_evaluated_once(
        parsed_df,
        _objects=F.when(is_single_value & F.forall(objects, F.isnotnull), objects),
        _marked=F.when(
            has_ambiguous_field, F.from_json(marked_json, "array<map<string,string>>")
        ),
    )


def _is_object(payload: Column) -> Column:
    return F.btrim(payload, F.lit(" \t\r\n")).startswith("{")


def _wrap_in_array(payload: Column) -> Column:
    return F.when(_is_object(payload), label("[", payload, "]")).otherwise(payload)


def _is_string(record_index: Column, name: Column) -> Column:
    return (
        F.get("_marked", record_index)[label(_STRING_MARKER, name)]
        .startswith(_STRING_MARKER)
        .eqNullSafe(True)
    )


def _looks_nested(value: Column) -> Column:
    return value.isNotNull() & (value.startswith("[") | value.startswith("{"))


def _is_nested(record_index: Column, name: Column, value: Column) -> Column:
    return _looks_nested(value) & ~_is_string(record_index, name)


def _is_int(value: Column) -> Column:
    return value.rlike(r"\A-?[0-9]+\z") & value.try_cast("int").isNotNull()


def _cast_to_field(value: Column, field: Field) -> Column:
    if field.type != "string":
        return value.try_cast(field.type)
    return value if field.width is None else F.substring(value, 1, field.width)

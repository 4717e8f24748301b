"""Convert Spark types and values to and from MySQL-style types and literals."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderloom.functions.columns import as_column

# Characters escaped in string literals, mapped to the character that follows the backslash.
ESCAPES = {"'": "'", '"': '"', "\n": "n", "\r": "r", "\x00": "0", "\x1a": "Z"}
# Additional escape sequences written by other tools.
EXTRA_ESCAPES = {"\t": "t", "\b": "b"}

# The SQL type that each Spark type is declared as in a dump.
SPARK_TO_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "tinyint": "TINYINT",
    "smallint": "SMALLINT",
    "int": "INT",
    "bigint": "BIGINT",
    "float": "FLOAT",
    "double": "DOUBLE",
    "string": "LONGTEXT",
    "binary": "LONGBLOB",
    "date": "DATE",
    "timestamp_ntz": "DATETIME(6)",
}
# SQL types supported when loading, grouped by target Spark type.
SQL_TYPES_BY_SPARK_TYPE = {
    "boolean": ("boolean", "bool"),
    "tinyint": ("tinyint",),
    "smallint": ("smallint", "tinyint unsigned", "year"),
    "int": ("int", "integer", "mediumint", "mediumint unsigned", "smallint unsigned"),
    "bigint": ("bigint", "int unsigned", "integer unsigned"),
    "decimal(20,0)": ("bigint unsigned",),
    "float": ("float", "float unsigned"),
    "double": ("double", "double unsigned"),
    "string": (
        "char",
        "varchar",
        "tinytext",
        "text",
        "mediumtext",
        "longtext",
        "enum",
        "set",
        "json",
        "time",
    ),
    "binary": (
        "binary",
        "varbinary",
        "tinyblob",
        "blob",
        "mediumblob",
        "longblob",
        "geometry",
        "point",
        "polygon",
    ),
    "date": ("date",),
    "timestamp_ntz": ("datetime", "timestamp"),
}

# All quantifiers are possessive to avoid backtracking and stack overflows on long statements.
LITERAL_PATTERN = r"(?:(?i:_binary\s*+|[xb])?+'(?:[^'\\]++|\\.|'')*+'|(?i:null|true|false)|[-+.0-9][-+.\w]*+)"

# Dumps can contain raw binary values that are not valid UTF-8. This encoding maps each byte to one character.
RAW_BYTES_ENCODING = "ISO-8859-1"

_NESTED_TYPES = (ArrayType, MapType, StructType)


class DumpError(RuntimeError):
    """A dump is incomplete, or holds something that cannot be loaded."""


def to_sql_type(field: StructField) -> str:
    """Return a column's SQL type. Arrays, maps and structs are dumped as JSON, so they load back as strings."""
    type_name = field.dataType.simpleString()
    if isinstance(field.dataType, DecimalType):
        return type_name.upper()
    if isinstance(field.dataType, _NESTED_TYPES):
        return "JSON"
    if type_name not in SPARK_TO_SQL_TYPES:
        raise DumpError(f"Column {field.name} of type {type_name} has no SQL form")
    return SPARK_TO_SQL_TYPES[type_name]


def to_spark_type(sql_type: str) -> str:
    """Return the Spark type for a lowercase SQL type such as ``int(11) unsigned``."""
    type_name, size, unsigned = re.fullmatch(
        r"(\w+)\s*(\(.*\))?\s*(unsigned)?", sql_type
    ).groups(default="")
    if type_name in ("decimal", "numeric"):
        return f"decimal{size}"
    if type_name == "bit":
        bits = int(size.strip("()") or 1)
        return "boolean" if bits == 1 else "bigint" if bits < 64 else "decimal(20,0)"
    for spark_type, sql_types in SQL_TYPES_BY_SPARK_TYPE.items():
        if f"{type_name} {unsigned}".strip() in sql_types:
            return spark_type
    raise DumpError(f"Columns of type {sql_type} cannot be loaded")


def literal(field: StructField) -> Column:
    """Format a column's values as SQL literals."""
    value, prefix = as_column(field.name), "'"
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return F.coalesce(value.cast("string"), F.lit("NULL"))
    if isinstance(field.dataType, TimestampNTZType):
        # Avoid date_format: it converts via the session time zone and shifts timestamps that fall in a DST gap.
        whole_seconds = F.substring_index(value.cast("string"), ".", 1)
        fraction = F.rpad(
            F.split_part(value.cast("string"), F.lit("."), F.lit(2)), 6, "0"
        )
        value = F.concat(whole_seconds, F.lit("."), fraction)
    elif isinstance(field.dataType, BinaryType):
        value, prefix = F.hex(value), "X'"
    elif isinstance(field.dataType, (StringType, *_NESTED_TYPES)):
        value = F.to_json(value) if isinstance(field.dataType, _NESTED_TYPES) else value
        for char, escape_code in {"\\": "\\", **ESCAPES}.items():
            value = F.replace(value, F.lit(char), F.lit("\\" + escape_code))
    return F.coalesce(
        F.concat(F.lit(prefix), value.cast("string"), F.lit("'")), F.lit("NULL")
    )


def parse_sql_literal(value: Column, sql_type: str) -> Column:
    """Parse a SQL literal, decoded with ``RAW_BYTES_ENCODING``, into the Spark type for ``sql_type``."""
    spark_type = to_spark_type(sql_type)
    quote_pos = F.instr(value, "'")
    body = F.substring(value, quote_pos + 1, F.length(value) - quote_pos - 1)
    prefix = F.lower(F.substring(value, 1, 2))
    content = (
        F.when(prefix == "0x", F.unhex(F.substr(value, F.lit(3))))
        .when(prefix == "x'", F.unhex(body))
        .when(prefix == "b'", F.unhex(F.conv(body, 2, 16)))
        .otherwise(F.encode(_unescape(body), RAW_BYTES_ENCODING))
    )
    content = F.coalesce(content, F.raise_error("A literal is cut off or malformed"))
    if spark_type != "binary":
        content = (
            F.conv(F.hex(content), 16, 10)
            if re.match(r"bit\b", sql_type)
            else content.cast("string")
        )
    is_plain_literal = (quote_pos == 0) & ~value.startswith("0x")
    return F.when(~is_plain_literal, content.cast(spark_type)).when(
        F.lower(value) != "null", value.cast(spark_type)
    )


def _unescape(text: Column) -> Column:
    """Unescape a string literal from left to right, so an escaped backslash never starts another escape sequence."""
    escape_sequences = {
        "\\" + escape_code: char
        for char, escape_code in (ESCAPES | EXTRA_ESCAPES).items()
    } | {"''": "'"}
    unescape_map = F.map_from_arrays(
        F.lit(list(escape_sequences)), F.lit(list(escape_sequences.values()))
    )

    def unescape_token(token: Column) -> Column:
        return F.coalesce(
            unescape_map[token],
            F.when(token.startswith("\\"), F.substring(token, 2, 1)),
            token,
        )

    tokens = F.regexp_extract_all(text, F.lit(r"(?s)[^'\\]++|\\.|''"), 0)
    has_escape = text.contains("\\") | text.contains("''")
    return F.when(
        has_escape, F.array_join(F.transform(tokens, unescape_token), "")
    ).otherwise(text)

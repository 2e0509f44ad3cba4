"""Parse text lines in a ``value`` column into key-value pairs, list items and typed records.

Spark's CSV and JSON readers coerce or null out values that do not match the schema. These parsers
validate strictly and preserve invalid lines, so bad data can be reported back to the producer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from holdover.frames import as_schema

# Matches one RFC 4180 field. Possessive quantifiers avoid backtracking on long fields.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Maximum number of digits guaranteed not to overflow each integer type.
INTEGER_DIGITS = {ByteType: 2, ShortType: 4, IntegerType: 9, LongType: 18}

# Maps each declared type to a regex matching the inferred JSON types it accepts.
JSON_TYPE_PATTERNS = {
    StringType: "STRING",
    BooleanType: "BOOLEAN",
    LongType: "BIGINT",
    DoubleType: r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)",
}

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed line_",
}


def parse_key_value_lines(lines: DataFrame, separator: str = "\t") -> DataFrame:
    """Split each line at its first separator into ``key`` and ``value``.

    A line without the separator is a key with an empty value.
    """
    other_columns = [name for name in lines.columns if name != "value"]
    keyed_df = lines.withColumn("key", F.substring_index("value", separator, 1))
    return keyed_df.selectExpr(
        *other_columns,
        "key",
        f"substr(value, length(key) + {len(separator) + 1}) AS value",
    )


def summarize_pairs(lines: DataFrame, key: str, value: str) -> DataFrame:
    """Group tab-separated pairs by key, returning ``n_matches`` and the maximum value. Skip lines without a tab."""
    pairs = parse_key_value_lines(lines.filter(F.col("value").contains("\t")))
    return pairs.groupBy(F.col("key").alias(key)).agg(
        F.count("*").alias("n_matches"), F.max("value").alias(value)
    )


def parse_list_items(lines: DataFrame) -> DataFrame:
    """Parse a manually maintained list, trimming spaces and skipping blank lines and ``#`` comment lines."""
    return lines.withColumn("value", F.trim("value")).filter(
        "value != '' AND NOT startswith(value, '#')"
    )


def parse_csv(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse one record per line, skipping empty lines. Empty fields are null.

    ``problem`` is ``shape`` for malformed quoting or a wrong field count, otherwise the name of the
    first field with a type mismatch or ``NOT NULL`` violation. Invalid records have null fields
    and keep their original text in ``raw_line``.
    """
    schema = as_schema(schema)
    record_pattern = rf"\A{','.join([CSV_FIELD_PATTERN] * len(schema))}\z"
    raw_fields = F.expr(
        f"if(value RLIKE r'{record_pattern}', regexp_extract_all(value || ',', r'({CSV_FIELD_PATTERN}),'), NULL)"
    )
    text_columns = {}
    error_cases = ["WHEN _fields IS NULL THEN 'shape'"]
    field_exprs = {}
    for position, field in enumerate(schema):
        raw = f"_fields[{position}]"
        text_col = f"_text{position}"
        unquoted = f"""replace(substr({raw}, 2, length({raw}) - 2), '""', '"')"""
        text_columns[text_col] = F.expr(
            f"""nullif(if(startswith({raw}, '"'), {unquoted}, {raw}), '')"""
        )
        is_valid = f"if({text_col} IS NULL, {field.nullable}, {_csv_type_check_sql(text_col, field.dataType)})"
        error_cases.append(f"WHEN NOT {is_valid} THEN '{field.name}'")
        field_exprs[field.name] = (
            f"try_cast({text_col} AS {field.dataType.simpleString()})"
        )
    parsed_df = (
        lines.filter("value != ''")
        .withColumn("_fields", raw_fields)
        .withColumns(text_columns)
    )
    return _apply_validation_checks(parsed_df, lines.columns, error_cases, field_exprs)


def parse_json(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse one JSON object per line, skipping blank lines.

    Missing fields are null, undeclared fields are ignored, and duplicate keys take the last value.
    ``problem`` is ``shape`` for a line that is not exactly one object, and otherwise as in
    :func:`parse_csv`. Fields can be strings, booleans, longs, doubles and arrays of these.
    """
    schema = as_schema(schema)
    corrupt_col = STRICT_JSON_OPTIONS["columnNameOfCorruptRecord"]
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in schema.names]
    ).add(corrupt_col, "string")
    # The parser stops after the first value, so wrap the line in an array to detect trailing content.
    is_single_value = "json_array_length('[' || value || ']') = 1 AND json_array_length('[' || value || ',0]') = 2"
    error_cases = [
        f"WHEN _json.`{corrupt_col}` IS NOT NULL OR ({is_single_value}) IS NOT TRUE THEN 'shape'"
    ]
    field_exprs = {}
    for field in schema:
        inferred_type = f"coalesce(schema_of_variant(_json.`{field.name}`), 'VOID')"
        is_valid = rf"{inferred_type} RLIKE r'\A{_json_type_pattern(field.dataType, field.nullable)}\z'"
        error_cases.append(f"WHEN NOT {is_valid} THEN '{field.name}'")
        field_exprs[field.name] = (
            f"try_variant_get(_json.`{field.name}`, '$', '{field.dataType.simpleString()}')"
        )
    parsed_df = lines.filter(r"value RLIKE r'[^ \t]'").withColumn(
        "_json", F.from_json("value", variant_schema, STRICT_JSON_OPTIONS)
    )
    return _apply_validation_checks(parsed_df, lines.columns, error_cases, field_exprs)


def _csv_type_check_sql(text_col: str, data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        integer_pattern = f"[0-9]{{1,{integer_digits}}}" if integer_digits else "0"
        fraction_pattern = (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return rf"{text_col} RLIKE r'\A-?{integer_pattern}{fraction_pattern}\z'"
    if type(data_type) in INTEGER_DIGITS:
        return (
            rf"{text_col} RLIKE r'\A-?[0-9]{{1,{INTEGER_DIGITS[type(data_type)]}}}\z'"
        )
    return f"try_cast({text_col} AS {data_type.simpleString()}) IS NOT NULL"


def _json_type_pattern(data_type: DataType, nullable: bool) -> str:
    if isinstance(data_type, ArrayType):
        pattern = f"ARRAY<{_json_type_pattern(data_type.elementType, data_type.containsNull)}>"
    elif type(data_type) in JSON_TYPE_PATTERNS:
        pattern = JSON_TYPE_PATTERNS[type(data_type)]
    else:
        raise ValueError(
            f"a JSON field cannot be declared as {data_type.simpleString()}"
        )
    return f"({pattern}|VOID)" if nullable else f"({pattern})"


def _apply_validation_checks(
    df: DataFrame,
    columns: list[str],
    error_cases: list[str],
    field_exprs: dict[str, str],
) -> DataFrame:
    return df.withColumn(
        "problem", F.expr(f"CASE {' '.join(error_cases)} END")
    ).selectExpr(
        *(name for name in columns if name != "value"),
        "problem",
        *(
            f"if(problem IS NULL, {value}, NULL) AS `{name}`"
            for name, value in field_exprs.items()
        ),
        "if(problem IS NULL, NULL, value) AS raw_line",
    )

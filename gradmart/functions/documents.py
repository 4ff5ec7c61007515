"""JSON parsing with Spark's variant type, which, unlike ``from_json``, distinguishes a missing key from a null."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_END_OF_DOCUMENT = "gradmart: end of document"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key, as most JSON parsers do. By default Spark rejects the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def extract_json_path(body: Column, path: str, target_type: str) -> Column:
    """Extract the value at ``path`` (e.g. ``.results``, or empty for the root), parsing the JSON string only once.

    Returns null if the string is not exactly one JSON value or the extracted value cannot be cast to ``target_type``.
    """
    # Spark stops parsing after the first value. Wrapping the string in an array makes trailing content a syntax error,
    # and the sentinel detects trailing content that happens to close the array itself.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(f',"{_END_OF_DOCUMENT}"]'))
    )

    def extract_value(parsed: Column) -> Column:
        is_complete = F.try_variant_get(parsed, "$[1]", "string") == _END_OF_DOCUMENT
        return F.when(
            is_complete, F.try_variant_get(parsed, f"$[0]{path}", target_type)
        )

    return F.transform(F.array(wrapped), extract_value)[0]


def members(value: Column) -> Column:
    """Convert a JSON object to a map; null for any other JSON type."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def text_or_default(value: Column, default: Column) -> Column:
    """Cast a JSON value to string, using ``default`` only for a missing key. An explicit null stays null."""
    return F.when(value.isNull(), default).otherwise(value.cast("string"))


def json_type(value: Column) -> Column:
    """Return a value's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    type_map = F.create_map(
        *(F.lit(name) for pair in type_names.items() for name in pair)
    )
    return F.coalesce(
        type_map[F.substring_index(F.schema_of_variant(value), "<", 1)], F.lit("number")
    )

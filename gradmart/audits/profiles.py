"""Data profiling for staged columns and schema drift reporting for raw documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.dates import week_start
from gradmart.functions.documents import json_type, members
from gradmart.ingest.flatten import explode_results
from gradmart.ingest.landed import deduplicate_documents
from gradmart.operators.joins import Lookup
from gradmart.schemas import COST_COLUMNS, COST_NUMBER_COLUMNS, COST_TEXT_COLUMNS
from gradmart.session import checkpoint


def cost_column_profile(costs: DataFrame) -> DataFrame:
    """Profile each cost column: null and distinct counts, text padding and length, and numeric negatives and range.

    The columns are unpivoted and grouped by value, so all twelve distinct counts need only one scan.
    """
    stack_rows = [f"'{name}', {name}, double(NULL)" for name in COST_TEXT_COLUMNS]
    stack_rows += [f"'{name}', string(NULL), {name}" for name in COST_NUMBER_COLUMNS]
    unpivoted = costs.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, text, number)"
    )
    value_counts = unpivoted.groupBy("column_name", "text", "number").agg(
        F.count("*").alias("cells")
    )
    placeholder_rows = costs.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(COST_COLUMNS))).alias("column_name"),
        F.lit(0).alias("cells"),
    )
    is_text = F.col("column_name").isin(*COST_TEXT_COLUMNS)
    by_column = value_counts.unionByName(
        placeholder_rows, allowMissingColumns=True
    ).groupBy("column_name")
    return by_column.agg(
        F.expr("sum(if(text IS NULL AND number IS NULL, cells, 0))").alias("null_rows"),
        F.expr("count(text) + count(number)").alias("distinct_values"),
        F.when(
            is_text, F.expr("sum(if(text = '' OR text != trim(text), cells, 0))")
        ).alias("padded_rows"),
        F.max(F.length("text")).cast("long").alias("max_chars"),
        F.when(~is_text, F.expr("sum(if(number < 0, cells, 0))")).alias(
            "negative_rows"
        ),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def json_field_drift(documents: DataFrame) -> DataFrame:
    """Report the weekly count and share of landed postings with each top-level key and value type."""
    weekly_documents = deduplicate_documents(documents).select(
        week_start("landed_at").alias("week_start"), "body"
    )
    fields = explode_results(weekly_documents).select(
        "week_start",
        F.posexplode_outer(members(F.col("posting"))).alias(
            "index", "field_name", "value"
        ),
    )
    # Every object has exactly one row with index 0 (null if it has no keys), so the same pass counts the objects.
    by_field = fields.groupBy(
        "week_start", "field_name", json_type(F.col("value")).alias("json_type")
    )
    field_counts = checkpoint(
        by_field.agg(
            F.count("*").alias("postings"),
            F.expr("count_if(coalesce(index, 0) = 0)").alias("leading"),
        )
    )
    totals_lookup = Lookup(
        field_counts.groupBy("week_start").agg(F.sum("leading").alias("objects")),
        ["week_start"],
    )
    with_totals = totals_lookup.attach(
        field_counts.filter("field_name IS NOT NULL"), ["field_name"]
    )
    return with_totals.selectExpr(
        "week_start",
        "field_name",
        "json_type",
        "postings",
        "postings / objects AS week_share",
    )

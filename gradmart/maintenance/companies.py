"""Incremental loads of the company dimension. Surrogate keys are never changed or reused."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.operators.numbering import next_number, with_row_number
from gradmart.sources.tables import LOAD_COLUMN, AppendTable, new_load_name


def summarize_companies(postings: DataFrame) -> DataFrame:
    """Return one row per non-null company, with ``CompanyName``, ``first_posting_no`` and ``posting_rows``."""
    by_company = postings.filter(F.col("company").isNotNull()).groupBy(
        F.col("company").alias("CompanyName")
    )
    return by_company.agg(
        F.min("posting_no").alias("first_posting_no"),
        F.count("*").alias("posting_rows"),
    )


def merge_company_dimension(
    existing: DataFrame, postings: DataFrame, target: str
) -> DataFrame:
    """Insert new companies into the dimension at ``target`` and return it with the inserts flagged by ``is_new``.

    The first run seeds the table with the ``existing`` rows (``companies_id``, ``company_name``) unchanged. New keys
    follow the current maximum, in order of first posting. The merge is idempotent.
    """
    table = AppendTable(
        postings.sparkSession, target, "CompaniesID bigint, CompanyName string"
    )
    table.append(
        existing.selectExpr(
            "companies_id AS CompaniesID", "company_name AS CompanyName"
        ),
        "initial",
    )

    current, load_name = table.read(), new_load_name()
    new_rows = summarize_companies(postings).join(
        current.select("CompanyName").distinct(), "CompanyName", "left_anti"
    )
    table.append(
        with_row_number(
            new_rows,
            ["first_posting_no"],
            "CompaniesID",
            next_number(current, "CompaniesID"),
        ),
        load_name,
    )
    return table.read_with_load().select(
        "CompaniesID", "CompanyName", (F.col(LOAD_COLUMN) == load_name).alias("is_new")
    )

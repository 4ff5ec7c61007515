"""Deduplication of companies that earlier loads stored under multiple surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.text import normalize_name
from gradmart.operators.joins import Lookup
from gradmart.session import checkpoint
from gradmart.sources.tables import AppendTable, SnapshotTable
from gradmart.warehouse.star import STAR_TABLES


class CompanyTables:
    """The company dimension, the job fact table that references it, and an audit log of ``replaced`` keys."""

    def __init__(self, spark: SparkSession, dimension: str, fact: str):
        self.dimension = SnapshotTable(
            spark, dimension, STAR_TABLES["DimCompanies"].fields
        )
        self.fact = SnapshotTable(spark, fact, STAR_TABLES["fact_job_postings"].fields)
        self.replaced = AppendTable(
            spark,
            f"{dimension}/_replaced_keys",
            "CompaniesID bigint, surviving_id bigint",
        )


def repair_company_keys(spark: SparkSession, dimension: str, fact: str) -> DataFrame:
    """Deduplicate companies whose names differ only in ASCII case and whitespace, keeping the lowest key.

    Fact rows are remapped before duplicate members are deleted, so referential integrity always holds and an
    interrupted repair can be rerun. Nothing is written if there are no duplicates. Returns each original member with
    its ``surviving_id`` and its fact row counts before and after the repair.
    """
    tables = CompanyTables(spark, dimension, fact)
    members = tables.dimension.read().withColumn(
        "employer", normalize_name("CompanyName")
    )
    facts = tables.fact.read()
    surviving_ids = members.groupBy("employer").agg(
        F.min("CompaniesID").alias("surviving_id")
    )
    members = checkpoint(
        Lookup(surviving_ids, ["employer"])
        .attach(members, ["CompaniesID"])
        .drop("employer")
    )

    duplicates = members.filter("CompaniesID != surviving_id")
    key_mapping = Lookup(
        duplicates.selectExpr("CompaniesID AS company", "surviving_id"),
        ["company"],
        stored=True,
    )
    if not key_mapping.is_empty:
        tables.replaced.append(duplicates, tables.dimension.version())
        mapped_facts = key_mapping.attach(facts, ["job_id", "location", "url"])
        tables.fact.replace(
            mapped_facts.withColumn("company", F.coalesce("surviving_id", "company"))
        )
        tables.dimension.replace(members.filter("CompaniesID = surviving_id"))

    report = members.select("CompaniesID", "CompanyName", "surviving_id")
    for count_column, df in {
        "facts_before": facts,
        "facts_after": tables.fact.read(),
    }.items():
        counts = df.groupBy(F.col("company").alias("CompaniesID")).agg(
            F.count("*").alias(count_column)
        )
        report = report.join(counts, "CompaniesID", "left").fillna({count_column: 0})
    return report

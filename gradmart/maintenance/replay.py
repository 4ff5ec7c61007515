"""Replay of quarantined postings into the job fact table once later cost files supply their territories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.ingest.cost_files import split_uploads_by_validity
from gradmart.operators.joins import null_safe_join
from gradmart.operators.numbering import with_row_number
from gradmart.session import checkpoint, run_concurrently
from gradmart.sources.tables import AppendTable, SnapshotTable
from gradmart.warehouse import dimensions, facts
from gradmart.warehouse.salaries import normalize_salaries, rate_lookup
from gradmart.warehouse.star import STAR_TABLES, Warehouse

_INITIAL_LOAD = "initial"
_DIMENSIONS = ("DimTerritory", "DimCompanies", "DimAtributes")

# Quarantined postings retain every column needed to build their fact rows, with salaries as converted at load time.
_QUARANTINE_FIELDS = (
    "posting_no bigint, job_id string, country_name string, city_name string, title string, company string, "
    "contract_time string, category string, created_at string, url string, salary_min_usd bigint, "
    "salary_mean_usd bigint, salary_max_usd bigint"
)


class JobMart:
    """The job fact table, its three dimensions and a quarantine table of rejected postings, under one directory."""

    def __init__(self, spark: SparkSession, mart_dir: str):
        tables = Warehouse(spark, mart_dir).tables
        self.dimensions = {name: tables[name] for name in _DIMENSIONS}
        self.fact = tables["fact_job_postings"]
        self.quarantine = SnapshotTable(
            spark, f"{mart_dir}/quarantine", _QUARANTINE_FIELDS
        )
        recovered_schema = (
            f"{STAR_TABLES['fact_job_postings'].fields}, posting_no bigint"
        )
        self.recovered = AppendTable(spark, f"{mart_dir}/recovered", recovered_schema)

    def build(self, costs: DataFrame, postings: DataFrame) -> None:
        """Run the initial load into the empty tables."""
        spark = costs.sparkSession
        rates, *dimension_dfs = run_concurrently(
            spark,
            partial(rate_lookup, costs),
            partial(dimensions.dim_territory, costs, postings),
            partial(dimensions.dim_companies, postings),
            partial(dimensions.dim_attributes, postings),
        )
        usd_postings = normalize_salaries(postings, rates)
        run_concurrently(
            spark,
            *(
                partial(table.append, df, _INITIAL_LOAD)
                for table, df in zip(self.dimensions.values(), dimension_dfs)
            ),
            lambda: self.quarantine.replace(
                facts.find_unresolved_postings(
                    usd_postings, facts.build_location_lookup(costs)
                )
            ),
        )
        self.fact.append(self._fact_rows(usd_postings), _INITIAL_LOAD)

    def add_territories(self, uploads: DataFrame) -> None:
        """Append new territories from valid ``uploads`` (``upload_id``, ``csv_text``) with the next surrogate keys."""
        table = self.dimensions["DimTerritory"]
        natural_key = list(dimensions.TERRITORY_COLUMNS.values())
        valid_rows = split_uploads_by_validity(
            uploads.select("upload_id", "csv_text"), "upload_id"
        ).rows
        by_territory = valid_rows.withColumnRenamed(
            "Living_Cost_Index", "LivingCostIndex"
        ).groupBy(*natural_key)
        territories = by_territory.agg(
            F.min(F.struct("upload_id", "record_no")).alias("first")
        )
        new_territories = null_safe_join(
            territories, table.read().select(*natural_key), natural_key, "left_anti"
        )
        with_keys = with_row_number(
            new_territories, ["first"], "TeritoryID", table.next_number("TeritoryID")
        )
        table.append(with_keys.to(table.schema))

    def retry(self) -> None:
        """Move quarantined postings whose dimension keys now resolve into the fact table.

        Rows are recorded as recovered, appended to the fact table and then removed from quarantine, all keyed by the
        quarantine version. This lets an interrupted retry be completed first, with exactly the rows it had selected.
        """
        if self.recovered.has(self.quarantine.version()):
            self._move_recovered()
        resolved = checkpoint(self._fact_rows(self.quarantine.read()))
        if not resolved.isEmpty():
            self.recovered.append(resolved, self.quarantine.version())
            self._move_recovered()

    def _move_recovered(self) -> None:
        version = self.quarantine.version()
        recovered = self.recovered.read([version])
        self.fact.append(recovered, f"recovered-{version}")
        self.quarantine.replace(
            self.quarantine.read().join(recovered, "posting_no", "left_anti")
        )

    def _fact_rows(self, usd_postings: DataFrame) -> DataFrame:
        dimension_dfs = (table.read() for table in self.dimensions.values())
        return facts.fact_job_postings(
            usd_postings, *dimension_dfs, carried=["posting_no"]
        )


def replay_rejected_postings(uploads: DataFrame, mart: str) -> DataFrame:
    """Add territories from new cost uploads to the ``JobMart`` at ``mart`` and retry its quarantined postings.

    Existing fact rows are unchanged, and uploaded exchange rates are ignored. Returns every fact row added by a replay
    with status ``recovered``, and every posting still in quarantine with status ``waiting``.
    """
    job_mart = JobMart(uploads.sparkSession, mart)
    job_mart.add_territories(uploads)
    job_mart.retry()
    recovered = job_mart.recovered.read().selectExpr(
        "posting_no",
        "'recovered' AS status",
        "location",
        "company",
        "contract_attributes",
        "salary_mean",
    )
    quarantined = job_mart.quarantine.read().selectExpr(
        "posting_no", "'waiting' AS status"
    )
    return recovered.unionByName(quarantined, allowMissingColumns=True)

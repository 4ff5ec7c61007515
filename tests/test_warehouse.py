"""Tests for building, loading and validating the star schema, using a small dataset with hand-computed results."""

import pytest
from pyspark.sql import functions as F
from gradmart.plans.queries import extend_warehouse
from gradmart.plans.warehouse_build import build_warehouse, copy_to_database
from gradmart.sources.inputs import read_inputs
from gradmart.sources.search import RecordedTransport
from gradmart.sources.tables import AppendTable
from gradmart.warehouse import sql
from gradmart.warehouse.conformed import NATURAL_KEYS, ConformedWarehouse
from gradmart.warehouse.integrity import FOREIGN_KEYS, IntegrityError, verify_keys
from gradmart.warehouse.star import FACTS, STAR_TABLES, Warehouse, build_star
from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_same_rows,
    results,
    get_sample_dir,
    table,
    write_inputs,
    write_texts,
)

COSTS = f"""{HEADER}
UK,London,Alpha College,Data Science,Master,1,30000,80,1800,500,800,0.8
UK,London,Beta School,Physics,PhD,4,25000,82,1700,500,800,0.75
Canada,London,Gamma University,Data Science,Master,2,20000,65,1100,200,700,1.25
Brazil,São Paulo,"Delta, Institute",Law,Bachelor,,0,45,500,100,300,5
Poland,Kraków,Epsilon Academy,Law,Bachelor,3,3000,42,600,90,250,
Atlantis,Poseidonia,Zeta University,Physics,Master,2,1000,10,100,0,0,2
USA,,Eta Online,Data Science,Master,1.5,9000,70,0,160,1500,1
UK,London,Alpha College,Data Science,Master,1,30000,80,1800,500,800,0.8
"""


def posting(job_id, company, created, **extra):
    return {
        "id": job_id,
        "company": {"display_name": company},
        "category": {"label": "IT"},
        "created": created,
        **extra,
    }


API_RESPONSES = {
    ("gb", "London"): results(
        posting(
            "1",
            "Acme",
            "2026-06-01T08:00Z",
            salary_min=40001,
            salary_max=60002,
            latitude=51.5,
            longitude=-0.25,
        ),
        {"id": "2", "salary_min": 30001},
    ),
    ("ca", "London"): results(
        posting(
            "3",
            "Acme",
            "2026-06-01",
            salary_max=100000,
            latitude=43.0,
            longitude=-81.25,
            contract_time=None,
        )
    ),
    ("br", "São Paulo"): results(
        posting(
            "4",
            None,
            "2026-06-02T00:00:00Z",
            latitude=-23.5,
            longitude=-46.5,
            contract_time="part_time",
        )
    ),
    ("pl", "Kraków"): results(
        posting(
            "1", "Birch", "2026-06-03T12:00:00Z", salary_min=120000, salary_max=180000
        )
    ),
}


def recorded(spark, responses):
    pages = [
        {
            "country_code": code,
            "city_name": city,
            "page": 1,
            "status": 200,
            "body": body,
        }
        for (code, city), body in responses.items()
    ]
    return RecordedTransport(table(spark, "search_pages", pages))


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    exports = write_texts(base_dir / "exports", {"costs.csv": COSTS})
    build_warehouse(
        spark,
        exports,
        recorded(spark, API_RESPONSES),
        str(base_dir / "target"),
        load="example",
    )
    return Warehouse(spark, str(base_dir / "target"))


@pytest.fixture
def star(warehouse):
    return {name: warehouse.read(name, "example") for name in STAR_TABLES}


def test_load_summary_reports_metrics_per_table(warehouse):
    metrics = [
        (7, 7, None),
        (7, 7, None),
        (3, 3, None),
        (4, 4, None),
        (3, 3, None),
        (7, 7, None),
    ]
    metrics += [(11, 11, 203000.0), (6, 3, 430004.0)]
    expected = [
        (name, order, *row)
        for order, (name, row) in enumerate(zip(STAR_TABLES, metrics), 1)
    ]
    assert_same_rows(warehouse.summary("example"), expected)


def test_cities_with_same_name_share_coordinates(star):
    expected = [
        (1, "UK", "London", -40.75, 47.25, 80.0),
        (2, "UK", "London", -40.75, 47.25, 82.0),
        (3, "Canada", "London", -40.75, 47.25, 65.0),
        (4, "Brazil", "São Paulo", -46.5, -23.5, 45.0),
        (5, "Poland", "Kraków", None, None, 42.0),
        (6, "Atlantis", "Poseidonia", None, None, 10.0),
        (7, "USA", None, None, None, 70.0),
    ]
    assert_same_rows(star["DimTerritory"], expected)


def test_missing_exchange_rate_maps_currency_to_default_rate_of_one(star):
    members = [
        (0.8, "GBP"),
        (0.75, "USD"),
        (1.25, "CAD"),
        (5.0, "USD"),
        (None, "USD"),
        (2.0, "USD"),
        (1.0, "PLN"),
    ]
    assert_same_rows(
        star["DimCurrency"], [(key, *member) for key, member in enumerate(members, 1)]
    )


def test_cost_fact_resolves_null_keys_and_fans_out_per_territory(star):
    keys = [
        (1, 1, 1),
        (1, 2, 1),
        (2, 1, 2),
        (2, 2, 2),
        *((key,) * 3 for key in range(3, 8)),
        (1, 1, 1),
        (1, 2, 1),
    ]
    actual = star["fact_education_cost"].select(
        "EducationID", "University", "location", "Exchange_Rate"
    )
    assert_same_rows(
        actual, [(education_id, *row) for education_id, row in enumerate(keys, 1)]
    )


def test_job_fact_keeps_missing_company_and_drops_null_company(star):
    joined_df = star["fact_job_postings"].join(
        star["DimCompanies"], F.expr("company = CompaniesID")
    )
    expected = [
        *(
            ("1", location, 50001, 62501, 75002, "Acme", 20260601)
            for location in (1, 2)
        ),
        *(("2", location, 37501, 37501, 0, "Unknown", 0) for location in (1, 2)),
        ("3", 3, 0, 80000, 80000, "Acme", 20260601),
        ("1", 5, 120000, 150000, 180000, "Birch", 20260603),
    ]
    columns = (
        "job_id",
        "location",
        "salary_min",
        "salary_mean",
        "salary_max",
        "CompanyName",
        "created_at",
    )
    assert_same_rows(joined_df.select(*columns), expected)


def test_build_writes_nothing_without_postings(spark, tmp_path):
    exports = write_texts(tmp_path / "exports", {"costs.csv": COSTS})
    assert (
        build_warehouse(
            spark, exports, recorded(spark, {}), str(tmp_path / "target")
        ).count()
        == 0
    )
    assert not (tmp_path / "target").exists()


def test_verify_keys_detects_duplicate_and_missing_dimension_keys(star):
    verify_keys(star)
    with pytest.raises(IntegrityError, match="DimMajor: 7 repeated and 0 unresolved"):
        verify_keys(star | {"DimMajor": star["DimMajor"].union(star["DimMajor"])})
    with pytest.raises(IntegrityError, match="DimDate: 0 repeated and 1 unresolved"):
        verify_keys(star | {"DimDate": star["DimDate"].filter("DateID != 20260601")})


def test_load_resumes_idempotently_after_publish_failure(spark, tmp_path, monkeypatch):
    data_dir = get_sample_dir("sf0.001")
    publish = AppendTable.publish
    costs, postings = read_inputs(spark, data_dir, "education_costs", "job_postings")

    def fail_on_dim_date(self, draft, load):
        if self.path.endswith("DimDate"):
            raise ConnectionError
        publish(self, draft, load)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(AppendTable, "publish", fail_on_dim_date)
        Warehouse(spark, str(tmp_path)).append(costs, postings, "weekly")

    restarted = Warehouse(spark, str(tmp_path))
    assert restarted.append(costs, postings, "weekly") == list(STAR_TABLES)[4:]
    assert restarted.append(costs, postings, "weekly") == []
    first_run_sql = [
        sql.DIM_TERRITORY,
        sql.DIM_MAJOR,
        sql.DIM_COMPANIES,
        sql.DIM_ATTRIBUTES,
    ]
    second_run_sql = [
        sql.DIM_DATE,
        sql.DIM_CURRENCY,
        sql.FACT_EDUCATION_COST,
        sql.FACT_JOB_POSTINGS,
    ]
    for name, statement in zip(STAR_TABLES, first_run_sql + second_run_sql):
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)).drop("load"), statement, data_dir
        )


def resolve_natural_keys(star, fact):
    """Return a fact table's rows with each foreign key replaced by its dimension member's natural key."""
    lookups = {
        column: {
            row[0]: row[1:]
            for row in star[name]
            .select(STAR_TABLES[name].key, *NATURAL_KEYS[name])
            .collect()
        }
        for column, name in FOREIGN_KEYS[fact].items()
    }
    rows = (row.asDict() for row in star[fact].drop("EducationID").collect())
    return [
        [
            lookups[name].get(value) if name in lookups else value
            for name, value in row.items()
        ]
        for row in rows
    ]


def test_conformed_load_preserves_existing_keys_and_matches_standalone_facts(
    spark, awkward_dir, tmp_path
):
    costs, postings = read_inputs(spark, awkward_dir, "education_costs", "job_postings")
    inputs = {
        "june": (
            costs.filter("living_cost_index IS DISTINCT FROM 62.5"),
            postings.filter("company < 'B'"),
        ),
        "july": (costs.filter("living_cost_index IS DISTINCT FROM 0"), postings),
    }
    warehouse = ConformedWarehouse(spark, str(tmp_path))
    for load, tables in inputs.items():
        warehouse.append(*tables, load)

    star = warehouse.read_all()
    verify_keys(star)
    for fact in FACTS:
        assert_same_rows(
            star[fact].filter("load = 'july'").drop("load"),
            warehouse.read(fact, "july").collect(),
        )
    for name, natural_key in NATURAL_KEYS.items():
        assert star[name].select(*natural_key).distinct().count() == star[name].count()
    for name in ("DimTerritory", "DimCompanies", "fact_education_cost"):
        old, new = (
            sorted(
                row[STAR_TABLES[name].key]
                for row in warehouse.read(name, load).collect()
            )
            for load in inputs
        )
        assert old and new and old + new == list(range(1, len(old + new) + 1))
    expected = build_star(*inputs["july"])
    for fact in FACTS:
        assert_same_rows(
            resolve_natural_keys(star | {fact: warehouse.read(fact, "july")}, fact),
            resolve_natural_keys(expected, fact),
        )


def test_conformed_load_rejects_tables_with_per_load_surrogate_keys(spark, tmp_path):
    costs = table(spark, "education_costs", [{}])
    postings = table(spark, "job_postings", [{}])
    for load in ("june", "july"):
        Warehouse(spark, str(tmp_path)).append(costs, postings, load, max_tables=1)
    with pytest.raises(IntegrityError, match="DimTerritory holds loads"):
        ConformedWarehouse(spark, str(tmp_path)).append(
            costs, postings, "august", max_tables=1
        )


def test_extend_warehouse_appends_rows_from_uploads_and_documents(spark, tmp_path):
    york = {
        "country": "UK",
        "city": "York",
        "living_cost_index": 60.0,
        "tuition_usd": 100.0,
        "exchange_rate": 0.5,
    }
    body = results(
        posting("1", "Acme", "2026-06-01", salary_min=10),
        posting("2", "Birch", "2026-06-08"),
    )
    data_dir = write_inputs(
        tmp_path,
        country_mapping=[{"country_code": "gb", "country_name": "UK"}],
        education_costs=[york],
        job_postings=[
            {
                "job_id": "1",
                "city_name": "York",
                "company": "Acme",
                "created_at": "2026-06-01",
            }
        ],
        cost_uploads=[
            {"csv_text": f"{HEADER}\nUK,Bath,,,,,50,70,,,,0.5"},
            {"csv_text": "Country\nUK"},
        ],
        landed_documents=[
            {"document_id": 1, "file_name": "gb_Bath_raw.json", "body": body}
        ]
        * 2,
    )
    loads = sorted(
        extend_warehouse(spark, data_dir)
        .select("load_no", "load_order", "row_count", "amount")
        .collect()
    )
    assert [row.row_count for row in loads] == [1, 1, 1, 1, 1, 1, 1, 1] + [
        1,
        0,
        1,
        1,
        1,
        0,
        2,
        2,
    ]
    assert [row.amount for row in loads[-2:]] == [150.0, 20.0]

"""Generate edge-case input tables. All data, including the malformed JSON and CSV, is synthetic.

Postings are skewed, with a third sharing one ID, one employer and one city. IDs are sparse and may be negative or
exceed 32 bits; timestamps have ties; names are empty, padded, very long or contain non-BMP characters; and coordinates
straddle a pole and the antimeridian.
"""

import json
import random

from gradmart.schemas import COST_COLUMNS, COST_HEADERS
from tests.support import day

LONG_CITY = "Ж" * 250
CITIES = [
    "Port",
    "Port",
    "Port",
    "Port ",
    "",
    None,
    "a/b+c%2F:d_e",
    "Zürich",
    "Zu\u0308rich",
    "~*😀",
    "～",
    LONG_CITY,
]
COUNTRIES = [
    "Aland",
    "Aland",
    "Aland",
    "Bland",
    "Cland",
    "Dland",
    "ALAND",
    "",
    "Nowhere",
]
COMPANIES = [
    "Acme Group",
    "ACME  GROUP",
    " acme group",
    "Acme Groups",
    "Acme Grop",
    "Acme Grouq",
    "Éclair Ltd",
    "éclair Ltd",
    "😀 Labs",
    "～ Labs",
    "Tiny",
    "tiny",
    "",
    "Unknown",
    "unknown",
    None,
]
TITLES = [
    "Data Analyst",
    "DATA  analyst, Biology",
    "Microbiology Lead",
    "Law-and Order 2",
    "data data science",
    "Équipe データ",
    "Unknown",
    "",
    "***",
    None,
]
CREATED_AT_VALUES = [
    "2026-05-31T23:30:00-02:00",
    "2026-06-01",
    "2026-06-20T08:00:00Z",
    "2026-08-02T00:00:00Z",
    "2026-02-30T00:00:00Z",
    "2026-6-1",
    " 2026-06-01",
    "last week",
    "",
    None,
]
COORDINATES = [
    (10.0, 179.97),
    (10.0, -179.97),
    (89.96, 10.0),
    (89.96, -170.0),
    (-0.01, -0.01),
    (-0.01, -0.01),
]
LAST_POSTING = {"job_id": None, "fetched_at": day(75)}
MALFORMED_BODIES = [
    "",
    "\n",
    "<html>",
    '{"results": [{"id": "1"}',
    '{"results": [{"id": "1"}]} junk',
    '{"results": [{"id": "1"}]}]',
    "null",
    '[{"results": [{}]}]',
    "{}",
    '{"results": null}',
    '{"results": []}',
    '{"results": {"id": "1"}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    documents = _assign_ids_and_shuffle(
        rng, "document_id", [_generate_document(rng) for _ in range(70)]
    )
    return {
        "country_mapping": [
            {"country_code": code, "country_name": name, "currency_code": currency}
            for code, name, currency in [
                ("aa", "Aland", "AAA"),
                ("bb", "Bland", None),
                ("cc", "Cland", "AAA"),
            ]
        ],
        "education_costs": _assign_ids_and_shuffle(
            rng,
            "row_no",
            _generate_first_rate_rows(rng)
            + [_generate_cost_row(rng) for _ in range(150)] * 2,
        ),
        "cost_uploads": _assign_ids_and_shuffle(
            rng,
            "upload_id",
            [_generate_cost_file(rng, '\\"', "\\\\") for _ in range(30)],
        ),
        "cost_exports": _assign_ids_and_shuffle(
            rng, "export_id", [_generate_cost_file(rng, '""', "\\") for _ in range(20)]
        ),
        "job_postings": _assign_ids_and_shuffle(
            rng,
            "posting_no",
            [_generate_posting(rng) for _ in range(1500)] + [LAST_POSTING],
        ),
        "search_pages": _assign_ids_and_shuffle(
            rng, "response_id", [_generate_response(rng) for _ in range(400)]
        ),
        "landed_documents": documents + documents[:10],
        "loaded_companies": _assign_ids_and_shuffle(
            rng,
            "companies_id",
            [{"company_name": name} for name in ("Tiny", "Tiny", "X")],
        ),
        "exchange_rates": _assign_ids_and_shuffle(
            rng, "quote_id", [_generate_rate_quote(rng) for _ in range(80)]
        ),
    }


def _assign_ids_and_shuffle(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    ids = sorted(rng.sample(range(-(2**40), 2**45), len(rows)))
    return rng.sample(
        [{**row, id_column: row_id} for row_id, row in zip(ids, rows)], len(rows)
    )


def _generate_rate_quote(rng: random.Random) -> dict:
    return {
        "currency_code": rng.choice(["AAA", "AAA", " aaa", "USD", None]),
        "rate_date": rng.choice(
            [day(offset).date() for offset in (-1, 0, 4, 19, 60)] + [None]
        ),
        "units_per_usd": rng.choice([0.8, 3.0, 7.5, 0.0, -1.0, None]),
    }


def _generate_first_rate_rows(rng: random.Random) -> list[dict]:
    rates = {"Aland": 0.8, "Bland": None, "Cland": 0.0, "Dland": -2.0}
    return [
        {**_generate_cost_row(rng), "country": country, "exchange_rate": rate}
        for country, rate in rates.items()
    ]


def _generate_cost_row(rng: random.Random) -> dict:
    def generate_amount() -> float | None:
        return rng.choice(
            [None, 0.0, -5.0, *(float(rng.randrange(1, 40) * 250) for _ in range(20))]
        )

    return {
        "country": rng.choice([*COUNTRIES[:-1], None]),
        "city": rng.choice(CITIES),
        "university": rng.choice(["North", 'The "Old", \\ One', "Two\nLines", None]),
        "program": rng.choice(
            ["Biology", "biology ", "Data Science", "Law and Order 2", "NA", "--", None]
        ),
        "level": rng.choice(
            ["Master", "Master", " master ", "PHD", "Bachelor", "Diploma" * 9, None]
        ),
        "duration_years": rng.choice([1.0, 1.5, 3.0, 3.0, 0.0, None]),
        "tuition_usd": generate_amount(),
        "living_cost_index": rng.choice([50.0, 50.0, 50.0, 62.5, 0.0, None]),
        "rent_usd": generate_amount(),
        "visa_fee_usd": generate_amount(),
        "insurance_usd": generate_amount(),
        "exchange_rate": rng.choice([0.8, 1.0, 2.0, 0.0, None]),
    }


def _generate_cost_file(
    rng: random.Random, escaped_quote: str, escaped_backslash: str
) -> dict:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        if rng.random() < 0.2 or set(text) & set(',"\n\\'):
            return (
                '"'
                + text.replace("\\", escaped_backslash).replace('"', escaped_quote)
                + '"'
            )
        return text

    headers = rng.sample(COST_HEADERS, rng.choice([12] * 8 + [11, 8])) + rng.choice(
        [[]] * 8 + [["Note"], ["City"]]
    )
    lines = [",".join(map(format_csv_field, headers))]
    for _ in range(rng.randrange(12)):
        row = dict(zip(COST_HEADERS, map(_generate_cost_row(rng).get, COST_COLUMNS)))
        row["Rent_USD"] = rng.choice(
            [row["Rent_USD"]] * 80
            + [" +1.5e2 ", ".5", "7.", "1e999", "NaN", "12d", " "]
        )
        fields = [format_csv_field(row.get(header, "x")) for header in headers]
        lines += [
            ",".join(rng.choice([fields] * 60 + [fields[:-2], [*fields, "x"]])),
            *rng.choice([[], [], [""]]),
        ]
    line_ending = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
    return {
        "uploaded_at": day(rng.randrange(4)),
        "csv_text": rng.choice([text] * 9 + [""]),
    }


def _generate_posting(rng: random.Random) -> dict:
    def generate_salary() -> float | None:
        typical_salaries = [rng.randrange(20, 60) * 1000.5] * 30
        return rng.choice(
            [
                *typical_salaries,
                None,
                None,
                None,
                0.0,
                0.4,
                -14.0,
                25.0,
                9e6,
                7e18,
                2.0**63,
                1e300,
            ]
        )

    latitude, longitude = (
        degrees + rng.randrange(-3, 4) / 128 for degrees in rng.choice(COORDINATES)
    )
    return {
        "fetched_at": day(
            rng.choice([0, 0, 6.99, 7, 10, 14, 20, 35, 45, 45, 56])
            + rng.choice([0, 0, 0.25])
        ),
        "job_id": rng.choice(
            ["hot"] * 10 + [None, ""] + [str(rng.randrange(700))] * 18
        ),
        "country_name": rng.choice(COUNTRIES),
        "city_name": rng.choice(CITIES),
        "title": rng.choice(TITLES),
        "company": rng.choice(COMPANIES + COMPANIES[:1] * 7),
        "salary_min": generate_salary(),
        "salary_max": generate_salary(),
        "salary_currency": rng.choice(["AAA", "USD", "aaa", None]),
        "latitude": rng.choice([latitude] * 12 + [0.0, 91.0, None]),
        "longitude": rng.choice([longitude] * 12 + [0.0, -181.0, None]),
        "contract_time": rng.choice(["full_time", "unknown", "", None]),
        "category": rng.choice(["IT", "IT", "Law", "unknown", None]),
        "created_at": rng.choice(CREATED_AT_VALUES),
        "url": rng.choice(["https://jobs.example/1", None]),
    }


def _generate_response_body(rng: random.Random) -> str:
    def generate_result() -> object:
        fields = {
            "id": rng.choice(
                ["hot", str(rng.randrange(900)), rng.randrange(900), 2**70, None]
            ),
            "title": rng.choice(TITLES),
            "company": rng.choice([{"display_name": rng.choice(COMPANIES)}, {}, None]),
            "category": rng.choice([{"label": "IT"}, {"label": None}, {}, None]),
            "salary_min": rng.choice([30000, 41000.25, "negotiable", True, None]),
            "salary_max": rng.choice([5e4, "60000", [1], None]),
            "salary_currency_code": rng.choice(["EUR", None]),
            "latitude": 0.1 + 0.2,
            "contract_time": rng.choice(["part_time", None]),
            "created": rng.choice(CREATED_AT_VALUES),
            "Title": "another key",
            "odd.key[0]": {"nested": []},
        }
        return rng.choice(
            [{key: value for key, value in fields.items() if rng.random() < 0.7}] * 9
            + [{}, 5, None]
        )

    payload = {"results": [generate_result() for _ in range(rng.randrange(1, 5))]}
    valid_json = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [
            valid_json,
            valid_json,
            valid_json,
            valid_json + "\r\n",
            rng.choice(MALFORMED_BODIES),
        ]
    )


def _generate_response(rng: random.Random) -> dict:
    return {
        "fetched_at": day(rng.randrange(12) / 24),
        "country_code": rng.choice(["aa", "aa", "bb", "zz"]),
        "city_name": rng.choice([city for city in CITIES if city is not None]),
        "page": rng.choice([0, 1, 1, 1, 2, 2, 3, 4, 5, 6]),
        "status": rng.choice([200] * 14 + [302, 404, 429, 500, None]),
        "body": rng.choice([_generate_response_body(rng)] * 19 + [None]),
    }


def _generate_document(rng: random.Random) -> dict:
    standard_file_name = (
        f"{rng.choice(['aa', 'bb', 'zz'])}_{rng.choice(CITIES)}_raw.json"
    )
    return {
        "file_name": rng.choice(
            [standard_file_name] * 20
            + ["", "..", "_hidden", "../aa_Port_raw.json", "%-", "notes.json.gz"]
        ),
        "landed_at": day(rng.choice([38, 45, 45, 52, 60])),
        "body": _generate_response_body(rng),
    }

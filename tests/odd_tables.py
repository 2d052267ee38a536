"""Generate a synthetic data folder dominated by edge cases: blanks, ties, duplicates and negative values."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import StringType, StructField, StructType

from chargelens import columns as c
from chargelens import schema
from chargelens.sources import tables
from tests.builders import make_fact, make_raw_line, write_parquet

NPIS = ["", " 7", "é1", "𝐀0", "Ａ1", *(f"{number:04d}" for number in range(60))]
NAMES = [
    None,
    "",
    " ",
    "Abel",
    " Abel",
    "abel",
    "O’Łee",
    "𝐀",
    "Ａ",
    'a, "b"\\',
    "\tTab",
]
SPECIALTIES = [None, "", " ", "Heart", "Heart", "Heart", "Heart ", "heart", "Women’s"]
CODES = ["99211", "99213", "99213", "99215", "99215", "w1", "W1", "", "𝐀", "Ａ"]
ZIPS = ["00501", "501", "30301", "27601", "", "ABCDE"]
STATES = ["FL", "FL", " fl", "GA", "ga", "NC", "ZZ", "FLA", "UNKNOWN", "", None]
PLACES = ["O", "O", "F", "", " ", None]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "$5",
    "NaN",
    "1e999",
    "12.0",
    "1,200",
    "+3",
    "2.5E+01",
    "-0",
    "5d",
    ",",
]
OBJECT_NAMES = ["two words", "é_1", "𝐀", "", *(f"v{number}" for number in range(80))]
SQL_REFERENCES = [
    "Rndrng_Npi",
    "[Rndrng_Prvdr_Crdntls]",
    "Rndrng_Npi2",
    "éRndrng_Npi",
    "rndrng_npi",
    "V1",
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)

    def generate_amount(code: str = "") -> float | None:
        sign = -1 if code == "w1" else 1
        typical_values = [sign * rng.randint(1, 4000) / 8] * 6
        return rng.choice([None, 0.0, -0.0, -8.0, 100.0, 100.0, 200.0, *typical_values])

    def generate_numeric_string(allow_invalid: bool) -> str | None:
        if allow_invalid and rng.random() < 0.15:
            return rng.choice(EDGE_CASE_NUMBERS)
        return str(rng.choice([-4, 0, 25, 25, rng.randint(1, 400)]))

    def generate_raw_line() -> dict:
        state = rng.choice(STATES)
        published_at = datetime(2025, 3, rng.randint(8, 10))
        measures = ("beneficiaries", "services", "submitted", "allowed", "payment")
        return make_raw_line(
            npi=rng.choice([None, "new", *NPIS]),
            **{
                name: rng.choice(NAMES)
                for name in ("last_name", "first_name", "credential")
            },
            description=rng.choice(NAMES),
            street=rng.choice(
                [None, " ", f"{rng.randrange(900)} {rng.choice('eE')}lm St"]
            ),
            specialty=rng.choice(SPECIALTIES),
            code=rng.choice([None, *CODES]),
            zip=rng.choice([None, *ZIPS]),
            state=state,
            place=rng.choice(PLACES),
            published_at=rng.choice([None, published_at, published_at]),
            received_at=published_at
            + timedelta(seconds=rng.choice([-0.5, 0, 86400, 86400.5, 1e6])),
            **{
                name: generate_numeric_string(allow_invalid=state != "NC")
                for name in measures
            },
        )

    def generate_fact() -> dict:
        code = rng.choice(CODES)
        return make_fact(
            npi=rng.choice([rng.choice(NPIS), rng.choice(NPIS), "0001"]),
            code=code,
            zip=rng.choice(ZIPS),
            place=rng.choice(PLACES),
            services=generate_amount(),
            submitted=generate_amount(code),
            allowed=generate_amount(),
            payment=generate_amount(),
        )

    def generate_benchmark(benchmark_id: int, specialty: str, code: str) -> dict:
        return {
            c.BENCHMARK_ID: benchmark_id,
            c.SPECIALTY: specialty,
            c.CODE: code,
            c.BASELINE: rng.choice([None, 0, -1, 1.5]),
            c.PEER_COUNT: rng.choice([None, 9, 10]),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 4)

    facts = add_duplicates([generate_fact() for _ in range(2500)])
    peer_groups = [
        (specialty, code)
        for specialty in sorted(set(SPECIALTIES) - {None})
        for code in sorted(set(CODES))
    ]
    rows_by_table = {
        schema.FACTS: [
            row | {c.FACT_ID: 500 - index} for index, row in enumerate(facts)
        ],
        schema.PROVIDERS: [
            (npi, *rng.choices(NAMES, k=3), rng.choice(SPECIALTIES))
            for npi in NPIS[:-3]
        ],
        schema.PROCEDURES: [
            (code, rng.choice(NAMES)) for code in sorted(set(CODES) - {"W1"})
        ],
        schema.GEOGRAPHY: zip(ZIPS, ["FL", None, "", "UNKNOWN", "fl"]),
        schema.BENCHMARKS: [
            generate_benchmark(index, *group)
            for index, group in enumerate(rng.sample(peer_groups, 35))
        ],
    }
    for name, rows in rows_by_table.items():
        write_parquet(
            folder / f"{tables.STORED_TABLES[name]}.parquet",
            rows,
            schema.TABLE_SCHEMAS[name],
        )

    raw_lines = add_duplicates([generate_raw_line() for _ in range(2500)])
    write_parquet(
        folder / f"{tables.RAW_LINES}.parquet", raw_lines, tables.RAW_LINE_SCHEMA
    )
    legacy_headers = [
        name for name in schema.STANDARD_FIELDS if name != c.BENEFICIARIES
    ]
    legacy_lines = [
        [line[schema.HEADER_ALIASES[name][0]] for name in legacy_headers]
        for line in add_duplicates([generate_raw_line() for _ in range(1200)])
    ]
    legacy_schema = StructType(
        [StructField(name, StringType()) for name in legacy_headers]
    )
    write_parquet(
        folder / f"{tables.LEGACY_LINES}.parquet", legacy_lines, legacy_schema
    )

    sql_texts = [None] + [
        ",\n".join(rng.choices(OBJECT_NAMES + SQL_REFERENCES * 2, k=2))
        for _ in OBJECT_NAMES[1:]
    ]
    definitions = [
        (name, "view", sql) for name, sql in zip(reversed(OBJECT_NAMES), sql_texts)
    ]
    write_parquet(
        folder / f"{tables.DEFINITIONS}.parquet", definitions, tables.DEFINITION_SCHEMA
    )
    return str(folder)

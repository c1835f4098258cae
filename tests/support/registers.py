"""A small company register with a high density of edge cases. All data is synthetic, including
the document numbers, the malformed names and the deliberately corrupted archives."""

import math
import random
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from firmlake.sources.register import TABLES
from tests.support.build import (
    COMPANY_HEADER,
    PARTNER_HEADER,
    file_row,
    bronze_rows,
    parse_utc_timestamp,
    ownership_row,
    make_zip_with_bad_checksum,
    make_zip,
)

HOT_COMPANY_KEY = "00000001"
IDS = [f"{number:08d}" for number in range(1, 61)]
EDGE_CASE_IDS = [
    *("7", "00.000.007", "00000007 "),
    *(None, None, "", "00000007\n", "0000?007", "123456789", "٠٧"),
]
NAMES = [
    *(
        "JOÃO DA SILVA",
        "João da Silva",
        "JOAO DA SILVA",
        " JOÃO  DA SILVA ",
        "JO�O DA SILVA",
    ),
    unicodedata.normalize("NFD", "JOÃO DA SILVA"),
    *(
        "JOÃO DA SILVAS",
        "JOÃ D SILVA",
        "BJØRN ŁUK",
        "A; B",
        "AB",
        "\U00020000 ANA",
        "～ ANA",
    ),
    *("MARIA " * 400 + "A", "MARIA " * 400 + "B", "", "  ", None),
]
DOCUMENTS = ["***000001**"] * 3 + [
    "***000002**",
    "***999999**",
    " ***000001**",
    "000001",
    "",
    None,
]
CAPITALS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -5.0,
    0.0,
    0.0,
    1e-30,
    0.5,
    1e3,
    1e3,
    3e38,
]
SIZE_CODES = ["03", "03", "03", "01", "01", "05", "00", "3", " 03", "003", "", None]
ROLES = [
    "49",
    "49",
    "05",
    "5",
    "0" * 30 + "5",
    "9" * 30,
    "+5",
    "foreign",
    "Foreign ",
    "",
    None,
]
NUMBER_FIELDS = [
    "2",
    "05",
    "-1",
    "+3",
    "x",
    "2.0",
    " 2",
    "2147483647",
    "2147483648",
    "٢",
    "",
    '""',
]
CAPITAL_FIELDS = [
    *(
        "1000.50",
        "1000,50",
        "1.000,50",
        "1.000",
        "1.5",
        "-2,5",
        "16777217",
        ".5",
        "1e3",
        "12.34,5",
    ),
    *("9" * 16 + ",99", "1" + "0" * 16, "n/d", "NaN", "1f", " 1", ""),
]
RUNS = [f"2024{month:02d}15_120000" for month in range(7, 13)]


def write_register(folder, tables):
    """Write each register table to `folder` as Parquet. Omitted tables are written empty."""
    for table_name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(table_name, [])
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(arrow_table, folder / f"{table_name}.parquet")
    return str(folder)


def read_rows(register_dir, table_name):
    return pq.read_table(f"{register_dir}/{table_name}.parquet").to_pylist()


def make_edge_case_tables(seed=0):
    rng = random.Random(seed)
    landing_files = _random_landing_files(rng)
    processed = [(*file[:3], RUNS[0]) for file in landing_files[:2]]
    modified = (landing_files[2][0], 1, parse_utc_timestamp("2020-01-01"), RUNS[0])
    return {
        "empresas": _with_duplicates(rng, [_random_company(rng) for _ in range(150)]),
        "socios": _with_duplicates(
            rng,
            [_random_partner(rng) for _ in range(300)] + _random_ownership_rows(rng),
        ),
        "empresa_versions": _random_versions(rng, _random_company, RUNS[:2] + RUNS[3:]),
        "socio_versions": _random_versions(rng, _random_partner, RUNS[1:-1]),
        "bronze_lines": _random_bronze_rows(rng),
        "landing_files": landing_files,
        "processed_archives": [
            *processed,
            processed[0],
            modified,
            ("gone_socios.zip", *modified[1:]),
        ],
    }


def _random_key(rng):
    return HOT_COMPANY_KEY if rng.random() < 1 / 3 else rng.choice(IDS + EDGE_CASE_IDS)


def _random_company(rng):
    capital = rng.choice([rng.choice(CAPITALS), float(rng.randrange(10**6))])
    legal_form = rng.choice([2062, 2062, 2135, 0, None])
    role = rng.choice([49, 5, 0, -1, None])
    return (
        _random_key(rng),
        rng.choice(NAMES),
        legal_form,
        role,
        capital,
        rng.choice(SIZE_CODES),
    )


def _random_partner(rng):
    partner_type = rng.choice([2, 2, 2, 2, 3, 1, 0, None])
    return (
        _random_key(rng),
        partner_type,
        rng.choice(NAMES),
        rng.choice(DOCUMENTS),
        rng.choice(ROLES),
    )


def _random_ownership_rows(rng):
    chain_edges = [(node, node + 1) for node in range(30, 49)]
    cycle_edges = [
        (2, 3),
        (3, 2),
        (3, 4),
        (4, 5),
        (5, 6),
        (6, 7),
        (7, 5),
        (6, 6),
        (9, 9),
        (99, 2),
    ]
    random_edges = [(rng.randrange(1, 70), rng.randrange(10, 60)) for _ in range(25)]
    return [ownership_row(*edge) for edge in chain_edges + cycle_edges + random_edges]


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_versions(rng, row_factory, batch_ids):
    pool = [row_factory(rng) for _ in range(120)]
    return [
        (*row, batch_id)
        for batch_id in batch_ids
        for row in _with_duplicates(rng, rng.sample(pool, rng.randrange(70, 100)))
    ]


def _random_lines(rng, category, count=25):
    def make_line():
        key = rng.choice(IDS[:12] + ["", "7"])
        name = rng.choice(NAMES) or ""
        number = rng.choice(NUMBER_FIELDS)
        if category == "empresas":
            fields = [
                key,
                name,
                number,
                "49",
                rng.choice(CAPITAL_FIELDS),
                rng.choice(SIZE_CODES) or "",
            ]
        else:
            fields = [
                key,
                number,
                name,
                f"***00000{rng.randrange(6)}**",
                rng.choice(ROLES) or "",
            ]
        fields = rng.choice(
            [fields] * 5 + [fields[:2], fields + [""], fields + ["a", "b"]]
        )
        quote_all = rng.random() < 0.5
        return ";".join(
            f'"{f}"' if ";" in f or quote_all and '"' not in f else f for f in fields
        )

    return [
        rng.choice([make_line()] * 16 + ["", "  ", ";", "\t"]) for _ in range(count)
    ]


def _random_bronze_rows(rng):
    rows = []
    for category, header in [("empresas", COMPANY_HEADER), ("socio", PARTNER_HEADER)]:
        base_lines = _random_lines(rng, category)
        reordered_header = ";".join(
            f'"{name.upper()}"' for name in reversed(header.split(";"))
        )
        tied_or_earlier = "2024-09-15" if category == "socio" else "2024-09-01"
        for name, batch_id, timestamp, lines in [
            ("a", RUNS[0], "2024-07-15", [header, *base_lines]),
            ("b", RUNS[0], "2024-07-15", ["﻿" + header, "", *base_lines]),
            ("a", RUNS[1], "2024-08-15", [reordered_header, *reversed(base_lines)]),
            ("b", RUNS[1], "2024-09-15", _random_lines(rng, category, 60)),
            ("c", RUNS[1], "2024-08-15", [header]),
            ("a", RUNS[2], tied_or_earlier, [" ", *base_lines * 2]),
        ]:
            rows += bronze_rows(
                f"{category}_{name}.zip", category, batch_id, lines, timestamp
            )
    return rows


def _random_landing_files(rng):
    def make_csv(category, line_end="\n"):
        header = COMPANY_HEADER if category == "empresas" else PARTNER_HEADER
        return line_end.join([header, *_random_lines(rng, category)])

    latin_1 = "00000001;2;JOÃO;***000001**;49\r00000002;2;ANA;;49\r\r".encode(
        "iso-8859-1"
    )
    return [
        file_row(
            "Empresas0.zip", make_zip(make_csv("empresas")), "2025-01-31 23:59:59"
        ),
        file_row(
            "Socios0.zip", make_zip(make_csv("socio", "\r\n")), "2025-02-01 00:00:00"
        ),
        file_row(
            "SOCIOS 1+%.ZIP",
            make_zip("﻿" + make_csv("socio") + "\n"),
            "2025-02-01 01:00:00",
        ),
        file_row("_socios_latin.zip", make_zip(latin_1), "2025-02-01 02:00:01"),
        file_row("notes.txt", b"nothing", "2025-03-10"),
        file_row(
            "empresas_socios.zip",
            make_zip(("d/", ""), make_csv("socio"), "more"),
            "2025-04-02",
        ),
        file_row("socios_cut.zip", make_zip(make_csv("socio"))[:40], "2025-04-02"),
        file_row("socios_empty.zip", b"", "2025-04-03"),
        file_row(
            "empresas_crc.zip",
            make_zip_with_bad_checksum(make_csv("empresas")),
            "2025-04-03",
        ),
        file_row(
            "empresas_tail.zip",
            make_zip_with_bad_checksum(make_csv("empresas"), "x"),
            "2025-12-05",
        ),
        file_row("socios_none.zip", make_zip(), "2025-12-05"),
        file_row("socios_blank.zip", make_zip(""), "2025-12-06"),
        file_row("old/socios.zip", make_zip(make_csv("socio")), "2025-12-06"),
        file_row("empresa.zip", make_zip(make_csv("empresas")), "2025-12-06"),
    ]

"""Generate input tables far dirtier than real data. All names and defects are synthetic.

Low-cardinality carriers, airports and measures make ties and key collisions common. Doubles are
multiples of 0.25, so floating-point sums do not depend on row order.
"""

import random
import unicodedata
from datetime import date
from pathlib import Path

from skytally.schema import ENDPOINTS, MEASURE_COLUMNS, INTEGER_COLUMNS, RAW_COLUMNS
from tests.support.frames import as_line, write_table

NBSP = "\N{NO-BREAK SPACE}"
HEADER = ";".join(column.upper() for column in RAW_COLUMNS)

_EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "n/d",
        "12.0",
        "1e2",
        "1_000",
        "7d",
        "0x1A",
        "1,5",
        " -2,25",
        "1.234,5",
    ),
    *("NaN", "nan", "-NaN", "inf", "-Infinity", "1e400"),
    *("-4", "-0", "+7", "007", " 8\t", ".5", "5."),
)
_EDGE_CASE_YEARS = (
    None,
    "",
    "19",
    "20",
    " 2019",
    "2019.0",
    "ANO",
    "1999",
    "2100",
    str(2**63 - 1),
)
_EDGE_CASE_MONTHS = (None, "", "0", "13", "03", "JAN", "-1")
_EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "\t",
    NBSP,
    'a "b"; c\\',
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
)
_YEARS = (2013, 2014, 2015, 2016, 2018, 2019, 2019, 2020, 2021, 2023, 2024, 2025)
_CARRIERS = ("C1", "C1", "C1", "C2", "C3", "C4", "C5", "C6", "C7", "C8", "c1")
_AIRPORTS = tuple(f"A{index:02}" for index in range(16))
_TOWNS = (
    "São Telo",
    "Vila Nova",
    "Ipê",
    "Porto de Nossa Senhora das Águas Claras do Sul",
)


def _random_text_variant(text: str, rng: random.Random) -> str:
    return rng.choice(
        [
            text.lower(),
            text.upper(),
            f" {text}{NBSP}",
            unicodedata.normalize("NFD", text),
        ]
    )


def _generate_row(rng: random.Random, **overrides) -> dict:
    carrier = overrides.get("empresa_sigla", rng.choice(_CARRIERS))
    row = {
        "empresa_sigla": carrier,
        "empresa_nome": f"Aérea {int(carrier[1]) // 2}",
        "empresa_nacionalidade": rng.choice(["NACIONAL", "NACIONAL", "ESTRANGEIRA"]),
        "ano": str(rng.choice(_YEARS)),
        "mes": str(rng.randint(1, 12)),
        "natureza": rng.choice(["DOMÉSTICA"] * 4 + ["INTERNACIONAL"]),
        "grupo_de_voo": rng.choice(["REGULAR"] * 3 + ["NÃO REGULAR"]),
    }
    for endpoint in ENDPOINTS:
        index = 0 if rng.random() < 0.3 else int(len(_AIRPORTS) * rng.random() ** 2)
        airport = {
            "sigla": _AIRPORTS[index],
            "nome": _TOWNS[index % 4] + "s" * (index // 4),
            "uf": f"U{index % 3}",
            "regiao": f"Região {index % 2}",
            "pais": f"País {index // 6}",
            "continente": "Terra",
        }
        row |= {
            f"aeroporto_de_{endpoint}_{field}": value
            for field, value in airport.items()
        }
    for column in MEASURE_COLUMNS:
        value = rng.choice([0, 1, 2, 5, 10, 10, 20, 300])
        row[column] = str(
            value if column in INTEGER_COLUMNS else value * rng.choice([0.25, 50])
        )
    for column in RAW_COLUMNS:
        if rng.random() < (0.1 if column in MEASURE_COLUMNS else 0.04):
            edge_cases = {"ano": _EDGE_CASE_YEARS, "mes": _EDGE_CASE_MONTHS}.get(column)
            if edge_cases or column in MEASURE_COLUMNS:
                row[column] = rng.choice(edge_cases or _EDGE_CASE_NUMBERS)
            else:
                row[column] = rng.choice(
                    [*_EDGE_CASE_STRINGS, *[_random_text_variant(row[column], rng)] * 4]
                )
    return row | overrides


def _generate_statistics(rng: random.Random, size: int) -> list[dict]:
    rows = [_generate_row(rng) for _ in range(size)]
    rows += [dict(row) for row in rng.choices(rows, k=size // 20)]
    rows += [row | {"bagagem_kg": "3"} for row in rng.choices(rows, k=size // 20)]
    rows += [dict.fromkeys(RAW_COLUMNS), dict.fromkeys(RAW_COLUMNS, "")]
    return rows + [{column: column.upper() for column in RAW_COLUMNS}]


def _generate_scheduled_service(rng: random.Random) -> list[dict]:
    route = {"aeroporto_de_origem_sigla": "A01", "aeroporto_de_destino_sigla": "A00"}
    return [
        _generate_row(
            rng,
            empresa_sigla="C2",
            ano=str(year),
            mes=str(month),
            decolagens="4",
            **route,
        )
        | {"passageiros_pagos": str(rng.choice([90, 95, 100, 105, 110, 9000]))}
        for year in sorted(set(_YEARS))
        for month in range(1, 13)
    ]


def _generate_archive(rng: random.Random) -> list[dict]:
    history = _generate_statistics(rng, 200) + [
        _generate_row(rng, ano="2025", mes="1") for _ in range(20)
    ]
    rows = []
    for month in range(1, 6):
        for row in history:
            draw = rng.random()
            update = {rng.choice(["passageiros_pagos", "ask", "payload"]): "11"}
            versions = [] if draw < 0.1 else [row | update] if draw < 0.2 else [row]
            copies = 2 if draw > 0.97 else 1
            metadata = {"delivery_date": date(2025, month, 20)}
            rows += [version | metadata for version in versions] * copies
    return rows


def _generate_delivered_lines(rng: random.Random) -> list[dict]:
    rows = []
    for month, size, first_line in (
        (1, 150, HEADER),
        (2, 100, as_line(_generate_row(rng))),
        (3, 200, HEADER),
    ):
        lines = [as_line(row) for row in _generate_statistics(rng, size)]
        lines += [line[: rng.randrange(len(line))] for line in lines[:8]]
        lines += ["", " ", lines[0] + ";x", lines[1] + lines[2]]
        lines += ['"a"b' + ";" * 37, 'a"b' + ";" * 37]
        lines += [
            ";".join(f'"{cell}"' for cell in ["q", "", "x", "2019", "5"] + [""] * 33)
        ]
        rng.shuffle(lines)
        rows += [
            {"delivery_date": date(2025, month, 20), "line": line}
            for line in [first_line, *lines]
        ]
    return [row | {"line_no": 7 + 3 * index} for index, row in enumerate(rows)]


def _generate_airports(rng: random.Random) -> list[dict]:
    codes = [*_AIRPORTS[:4], *_AIRPORTS[6:14]] * 3 + [
        None,
        "",
        "NA",
        " ",
        "a01",
        "a02",
        "Z1",
        "Z2",
    ]
    latitudes = (
        None,
        float("nan"),
        95.0,
        float("inf"),
        -0.1,
        89.5,
        5.0,
        *range(-40, 40, 7),
    )
    longitudes = (None, 179.5, -179.75, -180.0, 200.0, *range(-70, 10, 6))
    towns = (None, "", *_TOWNS, *(town[1:] + "s" for town in _TOWNS))
    rng.shuffle(codes)
    return [
        {
            "line_no": 2 * index + 5,
            "ident": code,
            "latitude_deg": rng.choice(latitudes),
            "longitude_deg": rng.choice(longitudes),
            "municipality": rng.choice(towns),
        }
        for index, code in enumerate(codes)
    ]


def _generate_airport_lines(airports: list[dict]) -> list[dict]:
    def format_cell(value) -> str:
        return "" if value is None else str(value)

    lines = ['name,"longitude_deg",ident,latitude_deg']
    lines += [
        f'"a, ""b""",{format_cell(row["longitude_deg"])},{format_cell(row["ident"])},{format_cell(row["latitude_deg"])}'
        for row in airports
    ]
    lines += [
        "",
        " ",
        "x,1.5",
        lines[0],
        '"open,1,A04,1',
        "x,1,A04,1,extra",
        'x,"1,5",A05,7d',
    ]
    return [
        {"line_no": 10 + 4 * index, "line": line} for index, line in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return randomly ordered rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    airports = _generate_airports(rng)
    tables = {
        "flight_stats": _generate_statistics(rng, 1500)
        + _generate_scheduled_service(rng),
        "stats_archive": _generate_archive(rng),
        "delivery_lines": _generate_delivered_lines(rng),
        "airport_lines": _generate_airport_lines(airports),
        "airport_list": airports,
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write the tables to `data_dir` as Parquet files and return the directory path."""
    for name, rows in generate_edge_case_tables(seed).items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)

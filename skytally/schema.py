"""Column names and table schemas.

Columns keep the Portuguese names used in the source file and the dashboard's JSON, because both
are externally owned interfaces. The constants provide English names for use in code.
"""

YEAR = "ano"
MONTH = "mes"
FLIGHT_NATURE = "natureza"
FLIGHT_GROUP = "grupo_voo"
CARRIER = "empresa_sigla"
CARRIER_NAME = "empresa_nome"
NATIONALITY = "empresa_nacionalidade"
ORIGIN = "aeroporto_origem_sigla"
ORIGIN_STATE = "aeroporto_origem_uf"
ORIGIN_REGION = "aeroporto_origem_regiao"
ORIGIN_COUNTRY = "aeroporto_origem_pais"
DESTINATION = "aeroporto_destino_sigla"
DESTINATION_STATE = "aeroporto_destino_uf"
DESTINATION_REGION = "aeroporto_destino_regiao"
DESTINATION_COUNTRY = "aeroporto_destino_pais"
PAID_PASSENGERS = "passageiros_pagos"
FREE_PASSENGERS = "passageiros_gratis"
DEPARTURES = "decolagens"
SEATS = "assentos"
DISTANCE = "distancia_voada_km"
FUEL = "combustivel_litros"
CARGO = "carga_paga_kg"
CARRIER_COUNT = "qtd_empresas"
TOTAL_DEPARTURES = "total_decolagens"
TOTAL_PAID_PASSENGERS = "total_passageiros_pagos"
TOTAL_FREE_PASSENGERS = "total_passageiros_gratis"
TOTAL_PASSENGERS = "total_passageiros"
DELIVERY_DATE = "delivery_date"

# Source file columns, in file order: 19 dimensions followed by 19 measures.
RAW_DIMENSIONS = (
    "empresa_sigla",
    "empresa_nome",
    "empresa_nacionalidade",
    "ano",
    "mes",
    "aeroporto_de_origem_sigla",
    "aeroporto_de_origem_nome",
    "aeroporto_de_origem_uf",
    "aeroporto_de_origem_regiao",
    "aeroporto_de_origem_pais",
    "aeroporto_de_origem_continente",
    "aeroporto_de_destino_sigla",
    "aeroporto_de_destino_nome",
    "aeroporto_de_destino_uf",
    "aeroporto_de_destino_regiao",
    "aeroporto_de_destino_pais",
    "aeroporto_de_destino_continente",
    "natureza",
    "grupo_de_voo",
)
MEASURE_COLUMNS = (
    "passageiros_pagos",
    "passageiros_gratis",
    "carga_paga_kg",
    "carga_gratis_kg",
    "correio_kg",
    "ask",
    "rpk",
    "atk",
    "rtk",
    "combustivel_litros",
    "distancia_voada_km",
    "decolagens",
    "carga_paga_km",
    "carga_gratis_km",
    "correio_km",
    "assentos",
    "payload",
    "horas_voadas",
    "bagagem_kg",
)
RAW_COLUMNS = RAW_DIMENSIONS + MEASURE_COLUMNS

STAGED_NAMES = {raw: raw.replace("_de_", "_") for raw in RAW_COLUMNS}
STAGED_COLUMNS = tuple(STAGED_NAMES.values())
INTEGER_COLUMNS = (YEAR, MONTH, PAID_PASSENGERS, FREE_PASSENGERS, DEPARTURES, SEATS)
TRIMMED_COLUMNS = (ORIGIN_STATE, ORIGIN_REGION, DESTINATION_STATE, DESTINATION_REGION)

# Airport attributes included in the route mart: code, name, state, region and country.
AIRPORT_ATTRIBUTES = ("sigla", "nome", "uf", "regiao", "pais")
ENDPOINTS = ("origem", "destino")
ENDPOINT_COLUMNS = tuple(
    f"aeroporto_{endpoint}_{attr}"
    for endpoint in ENDPOINTS
    for attr in AIRPORT_ATTRIBUTES
)

PERIOD_KEYS = (YEAR, MONTH)
ROUTE_KEYS = (ORIGIN, DESTINATION)
ROUTE_YEAR_KEYS = (YEAR, *ROUTE_KEYS)
SERVICE_KEYS = (CARRIER, *ROUTE_KEYS)
FILING_KEYS = (CARRIER, *PERIOD_KEYS, *ROUTE_KEYS, FLIGHT_NATURE, FLIGHT_GROUP)
FILING_VALUE_COLUMNS = tuple(name for name in STAGED_COLUMNS if name not in FILING_KEYS)
ROUTE_MART_KEYS = (*PERIOD_KEYS, FLIGHT_NATURE, *ENDPOINT_COLUMNS)
MARKET_MART_KEYS = (*PERIOD_KEYS, FLIGHT_NATURE, CARRIER, CARRIER_NAME, NATIONALITY)

RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)

TABLE_SCHEMAS = {
    "flight_stats": RAW_SCHEMA,
    "stats_archive": f"delivery_date date, {RAW_SCHEMA}",
    "delivery_series": f"delivery_date date, {RAW_SCHEMA}",
    "journey_survey": (
        "response_id bigint, ano bigint, origin string, via string, destination string, "
        "passengers bigint"
    ),
    "delivery_lines": "line_no bigint, delivery_date date, line string",
    "airport_lines": "line_no bigint, line string",
    "airport_list": (
        "line_no bigint, ident string, kind string, name string, latitude_deg double, "
        "longitude_deg double, elevation_ft int, country_code string, municipality string, "
        "keywords string"
    ),
}

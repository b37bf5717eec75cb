"""End-to-end tests for the monthly refresh, failure recovery and the CLI."""

import re
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pytest

from skytally.cli import main
from skytally.plans.dashboard.export import (
    DATA_OUTPUTS,
    MARKET_OUTPUT,
    DashboardFolder,
    ExportOptions,
    export_dashboard,
)
from skytally.plans.dashboard.refresh import RefreshStopped, full_refresh
from skytally.plans.layers.build import Layers
from skytally.plans.layers.loading import (
    RAW_TABLE,
    MALFORMED_LINES_TABLE,
    load_delivery,
)
from skytally.sources.warehouse import Warehouse
from tests.support.awkward_data import HEADER
from tests.support.compare import assert_same_rows
from tests.support.frames import as_line, make_raw_row, frame, staged, parse_strict_json

OLD_ROWS = [
    make_raw_row(year=year, state="SP", paid=5, free=0) for year in (1999, 2019, 2019)
]
NEW_ROWS = [
    make_raw_row(
        name='Aérea "Sul"; Ltda', state="SP", paid=30, free=1, ask=0, rpk="inf"
    ),
    make_raw_row(carrier="C2", destination="CCCC", state="SP", paid=10, free=0),
]


def write_delivery(
    path: Path, rows: list[dict], extra_lines=(), header: str = HEADER
) -> str:
    path.write_text(
        "\n".join([header, *extra_lines, *map(as_line, rows)]), encoding="utf-8"
    )
    return str(path)


def read_data_outputs(output_dir: Path) -> dict:
    """Read and parse the four data outputs, keyed by output name."""
    part_files = output_dir.glob(f"{MARKET_OUTPUT}/part-*")
    market_lines = [
        line for file in part_files for line in file.read_text("utf-8").splitlines()
    ]
    document_names = (name for name in DATA_OUTPUTS if name != MARKET_OUTPUT)
    return {
        MARKET_OUTPUT: [parse_strict_json(line) for line in sorted(market_lines)],
        **{
            name: parse_strict_json((output_dir / f"{name}.json").read_text("utf-8"))
            for name in document_names
        },
    }


def export(spark, rows: list[dict], output_dir: Path, **kwargs) -> DashboardFolder:
    schema = "ident string, latitude_deg double, longitude_deg double"
    coordinates_df = frame(spark, [("AAAA", 1.0, 2.0)], schema)
    return export_dashboard(
        Layers.derived(staged(spark, rows)), coordinates_df, str(output_dir), **kwargs
    )


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory) -> dict:
    output_dir = tmp_path_factory.mktemp("uninterrupted")
    export(spark, NEW_ROWS, output_dir)
    return read_data_outputs(output_dir)


def test_refresh_command_builds_tables_and_outputs_from_source_files(spark, tmp_path):
    statistics_path = write_delivery(
        tmp_path / "statistics.csv", NEW_ROWS, ["", HEADER, "cut;short"]
    )
    (tmp_path / "airports.csv").write_text(
        "ident,latitude_deg,longitude_deg\nAAAA,1,2\nBBBB,3,4\n"
    )
    dashboard_dir = tmp_path / "site"
    common_args = [
        f"--airports={tmp_path}/airports.csv",
        f"--warehouse={tmp_path}/tables",
    ]
    common_args += [
        f"--dashboard={dashboard_dir}",
        "--top-routes=1",
        "--market-as-array",
    ]
    started_at = datetime.now(UTC)
    assert main(["refresh", f"--statistics={statistics_path}", *common_args]) == 0

    outputs = read_data_outputs(dashboard_dir)
    [route] = outputs["rotas_mensal"]
    assert (route["total_passageiros"], route["total_rpk"], route["destino_lon"]) == (
        31,
        None,
        4.0,
    )
    top_carrier = {
        "sigla": "C1",
        "nome": 'Aérea "Sul"; Ltda',
        "passageiros_pagos": 30,
        "pct": 1.0,
    }
    assert outputs["rotas_empresas"] == {"2019|AAAA|BBBB": [top_carrier]}
    assert [row["total_passageiros_pagos"] for row in outputs["regional_mensal"]] == [
        40
    ]
    assert (
        parse_strict_json((dashboard_dir / f"{MARKET_OUTPUT}.json").read_text("utf-8"))
        == outputs[MARKET_OUTPUT]
    )
    [timestamp] = parse_strict_json(
        (dashboard_dir / "metadata.json").read_text()
    ).values()
    assert started_at <= datetime.fromisoformat(timestamp) <= datetime.now(UTC)
    assert spark.table(RAW_TABLE).count() == 3
    assert spark.table("staged_flights").count() == 2
    assert_same_rows(
        spark.table(MALFORMED_LINES_TABLE), [("", "empty"), ("cut;short", "malformed")]
    )

    assert main(["export", *common_args]) == 0
    assert read_data_outputs(dashboard_dir) == outputs
    assert DashboardFolder(spark, dashboard_dir).refresh_time() > timestamp


def test_same_label_skips_completed_outputs_only_if_inputs_are_unchanged(
    spark, tmp_path
):
    paths = [
        tmp_path / name for name in ("statistics.csv", "airports.csv", "tables", "site")
    ]
    statistics_path, airports_path, _, dashboard_dir = paths

    def run_refresh() -> tuple:
        full_refresh(spark, *map(str, paths), label="2030-01-20")
        [route] = read_data_outputs(dashboard_dir)["rotas_mensal"]
        written_at = (dashboard_dir / "rotas_mensal.json").stat().st_mtime_ns
        return route["total_passageiros_pagos"], route["origem_lat"], written_at

    write_delivery(statistics_path, [make_raw_row(paid=100)])
    airports_path.write_text("ident,latitude_deg,longitude_deg\nAAAA,1,2\n")
    first_result = run_refresh()
    assert first_result[:2] == (100, 1.0) and run_refresh() == first_result
    write_delivery(statistics_path, [make_raw_row(paid=999)])
    assert run_refresh()[:2] == (999, 1.0)
    airports_path.write_text("ident,latitude_deg,longitude_deg\nAAAA,5,2\n")
    assert run_refresh()[:2] == (999, 5.0)


def test_market_json_array_exists_only_if_latest_run_requested_it(spark, tmp_path):
    market_df = Layers.derived(staged(spark, NEW_ROWS)).market
    for as_array in (True, False):
        DashboardFolder(spark, tmp_path).write_market(market_df, as_array)
        assert (tmp_path / f"{MARKET_OUTPUT}.json").exists() == as_array


def test_validate_command_rejects_row_count_drop_or_invalid_header(
    spark, tmp_path, capsys
):
    warehouse_arg = f"--warehouse={tmp_path}/tables"
    full_arg = (
        f"--statistics={write_delivery(tmp_path / 'full.csv', OLD_ROWS, ['cut;short'])}"
    )
    fewer_rows_arg = (
        f"--statistics={write_delivery(tmp_path / 'shorter.csv', NEW_ROWS)}"
    )
    bad_header_arg = f"--statistics={write_delivery(tmp_path / 'renamed.csv', OLD_ROWS, header='x' + HEADER)}"
    assert main(["load", full_arg, warehouse_arg]) == 0
    assert main(["build", warehouse_arg, "--by-year", "--database=air"]) == 0
    assert spark.table("air.market_monthly").count() == 2
    assert len(list(tmp_path.glob("tables/*/*/ano=1999"))) == 3
    assert "3 rows loaded, 1 lines set aside" in capsys.readouterr().out
    assert [
        main(["validate", arg, warehouse_arg])
        for arg in (full_arg, fewer_rows_arg, bad_header_arg)
    ] == [0, 1, 1]
    assert Warehouse(spark, tmp_path / "tables").table(RAW_TABLE).count() == 3


def test_run_command_publishes_a_listed_job(spark, sample_dir, warehouse, capsys):
    assert main(["list"]) == 0
    assert re.search(
        r"^annual_traffic_trend +Trace growth", capsys.readouterr().out, re.MULTILINE
    )
    main(
        [
            "run",
            "annual_traffic_trend",
            f"--data={sample_dir}",
            f"--publish-to={warehouse.root}",
        ]
    )
    assert (
        warehouse.table("annual_traffic_trend")
        .filter("ano = 2019")
        .first()
        .ratio_to_base
        == 1
    )


def test_failed_load_preserves_previous_raw_table(warehouse, tmp_path):
    load_delivery(warehouse, write_delivery(tmp_path / "good.csv", OLD_ROWS))
    # Write a deliberately corrupt gzip file to make the load fail.
    (tmp_path / "bad.csv.gz").write_bytes(b"not compressed at all")
    with pytest.raises(Exception, match="bad.csv.gz"):
        load_delivery(warehouse, str(tmp_path / "bad.csv.gz"))
    assert_same_rows(warehouse.table(RAW_TABLE), OLD_ROWS)


@pytest.mark.parametrize("last_done", [DATA_OUTPUTS[0], DATA_OUTPUTS[-1]])
def test_resumed_export_matches_uninterrupted_run(
    spark, tmp_path, uninterrupted, last_done
):
    def interrupt_export(output_name: str) -> None:
        if output_name == last_done:
            raise RefreshStopped

    old_timestamp = export(spark, OLD_ROWS, tmp_path, label="older").refresh_time()
    sequential_options = ExportOptions(one_at_a_time=True)
    with pytest.raises(RefreshStopped):
        export(
            spark,
            NEW_ROWS,
            tmp_path,
            label="newer",
            options=sequential_options,
            on_output=interrupt_export,
        )
    assert DashboardFolder(spark, tmp_path).refresh_time() == old_timestamp
    finished_at = (tmp_path / f"{last_done}.json").stat().st_mtime_ns

    assert (
        export(spark, NEW_ROWS, tmp_path, label="newer").refresh_time() > old_timestamp
    )
    assert read_data_outputs(tmp_path) == uninterrupted
    assert (tmp_path / f"{last_done}.json").stat().st_mtime_ns == finished_at


def test_failed_overwrite_invalidates_previously_completed_output(spark, tmp_path):
    dashboard = DashboardFolder(spark, tmp_path)
    writes = []
    dashboard.write_once(MARKET_OUTPUT, "older", lambda: writes.append("older"))
    with pytest.raises(ZeroDivisionError):
        dashboard.write_once(MARKET_OUTPUT, "newer", lambda: 1 / 0)
    for _ in range(2):
        dashboard.write_once(MARKET_OUTPUT, "older", lambda: writes.append("older"))
    assert writes == ["older", "older"]


def test_refresh_time_is_utc_with_microsecond_precision(spark, tmp_path):
    dashboard = DashboardFolder(spark, tmp_path)
    dashboard.write_refresh_time(
        datetime(2030, 1, 20, 3, tzinfo=timezone(timedelta(hours=-3)))
    )
    metadata = parse_strict_json((tmp_path / "metadata.json").read_text())
    assert metadata == {"atualizado_em": "2030-01-20T06:00:00.000000+00:00"}

from datetime import date
from decimal import Decimal

import pytest

from routeledger.cli import build_parser, main


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            "merge_order_totals data --tax-rate 0.21",
            {"tax_rate": Decimal("0.21"), "out_dir": None},
        ),
        (
            "rebuild_purchasing_database data --database shop --as-of 2030-01-02",
            {"database": "shop", "as_of": date(2030, 1, 2)},
        ),
        (
            "tune_search_parameters data --populations 10 20",
            {"populations": [10, 20], "patience": 60},
        ),
        (
            "plan_collection_routes data --no-use-roads --save-every 5",
            {"use_roads": False, "save_every": 5},
        ),
    ],
)
def test_job_parameters_are_exposed_as_cli_options(arguments, expected):
    options = vars(build_parser().parse_args(arguments.split()))
    assert {name: options[name] for name in expected} == expected


def test_main_writes_or_prints_job_result(spark, small_data, tmp_path, capsys):
    main(
        [
            "optimize_routes",
            small_data,
            "--generations",
            "3",
            "--result-dir",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .agg({"generations_run": "max"})
        .first()[0]
        == 3
    )
    main(["route_centroids", small_data])
    assert "center_lat" in capsys.readouterr().out

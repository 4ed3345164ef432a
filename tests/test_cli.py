from __future__ import annotations

import pytest

from tests import shops
from tillwise.cli import main, get_queries_by_name


def test_refresh_run_and_sql_commands_read_settings_from_environment(
    spark, tidy_shop, tmp_path, monkeypatch, capsys
):
    (tmp_path / "steps.csv").write_text(
        "step_number,step_name,url_pattern\n1,anywhere,/\n2,basket,/cart\n"
    )
    monkeypatch.setenv("TILLWISE_SOURCE", tidy_shop)
    monkeypatch.setenv("TILLWISE_WAREHOUSE", str(tmp_path / "warehouse"))
    monkeypatch.setenv("TILLWISE_FUNNEL_STEPS", str(tmp_path / "steps.csv"))
    assert main(["refresh", "--strict"]) == 0

    assert main(["run", "funnel_dropoff", "--output", str(tmp_path / "funnel")]) == 0
    funnel = spark.read.parquet(str(tmp_path / "funnel")).collect()
    assert {row.step_name: row.sessions_reaching_step for row in funnel} == {
        "anywhere": 5,
        "basket": 1,
    }

    capsys.readouterr()
    assert main(["sql", "SELECT sum(margin_usd) FROM fct_orders"]) == 0
    assert "90.00" in capsys.readouterr().out


def test_strict_gated_refresh_fails_on_invalid_source_data(
    spark, awkward_shop, tmp_path, caplog
):
    assert (
        main(
            [
                "refresh",
                "--gated",
                "--strict",
                "--source",
                awkward_shop,
                "--warehouse",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "stg_orders" in caplog.text


def test_strict_gated_refresh_fails_on_mart_check_and_resume_skips_rebuild(
    spark, tmp_path, caplog
):
    source = shops.write(
        tmp_path / "source",
        shops.update_row(
            shops.make_clean_tables(), "shop_orders", 1, price_usd=shops.usd(81)
        ),
    )
    refresh_args = [
        "refresh",
        "--gated",
        "--source",
        source,
        "--warehouse",
        str(tmp_path),
    ]
    assert main([*refresh_args, "--strict"]) == 1
    assert "fct_orders order_total" in caplog.text
    mart_paths = set(tmp_path.glob("marts/*/*"))
    assert main([*refresh_args, "--resume"]) == 0
    assert set(tmp_path.glob("marts/*/*")) == mart_paths != set()


def test_list_command_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert set(get_queries_by_name()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("run nothing --folder x", "unknown name"),
        ("run funnel_dropoff --folder x --target y", "stores nothing"),
        ("snapshot --warehouse x", "give --source"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    arguments, complaint, capsys
):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err

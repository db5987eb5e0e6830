"""End-to-end CLI test of one monthly cycle. The feedback posts are synthetic."""

from __future__ import annotations

from shelfcast.cli import DONE, FAILED, REFUSED, main
from shelfcast.frames import create_local_dataframe
from shelfcast.schemas import KEYED_ACTUALS, MODEL_LEAVES, SUBMISSIONS
from tests.builders import FEB, make_post, write_text


def test_monthly_cycle_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args) -> int:
        return main(["--store", str(tmp_path / "store"), *map(str, args)])

    def write_parquet(name, table, *rows) -> str:
        create_local_dataframe(spark, rows, table.schema).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    shops = write_text(tmp_path / "shops.csv", "shop_name,shop_id\nNorth Mall,0\n")
    items = write_text(tmp_path / "items.csv", "item_id,item_name\n2,Pen\n")
    features = write_text(tmp_path / "x.csv", "item_id,shop_id,price\n2,0,1.5\n")
    model = write_parquet("model", MODEL_LEAVES, (1, "v1.0", 0, [], 4.0))
    publish_args = ["publish", "--model", model, "--features", features, "--month", FEB]

    assert run_cli("audit") == FAILED
    assert run_cli("load-catalog", "--shops", shops) == DONE
    assert run_cli(*publish_args) == REFUSED
    assert run_cli("load-catalog", "--items", items) == DONE
    assert run_cli(*publish_args) == DONE
    assert (
        run_cli(
            "merge-actuals",
            write_parquet("sales", KEYED_ACTUALS, (2, 0, FEB, 7.0, None)),
        )
        == DONE
    )
    assert (
        run_cli("submit-feedback", write_parquet("posts", SUBMISSIONS, make_post(1)))
        == DONE
    )
    inbox = write_parquet("inbox", SUBMISSIONS, make_post(2))
    assert (
        run_cli("stream-feedback", inbox, "--checkpoint", tmp_path / "progress") == DONE
    )
    assert run_cli("audit") == DONE

    assert run_cli("export", FEB, tmp_path / "out", "--one-file") == DONE
    (report,) = (tmp_path / "out").glob("*.csv")
    assert (
        report.read_text("utf-8").splitlines()[1]
        == "2,Pen,,North Mall,2024-02-01,4.0,3.0"
    )

    assert run_cli("withdraw", FEB) == DONE
    select_clause = "SELECT concat(count(*), ' by Ana, ', (SELECT count(*) FROM forecasts), ' forecasts') "
    assert (
        run_cli(
            "query",
            select_clause + "FROM feedback WHERE author = :who",
            "--value",
            "who",
            "Ana",
        )
        == DONE
    )
    assert "2 by Ana, 0 forecasts" in capsys.readouterr().out

"""The command line runs the composite jobs on a small lake."""

from __future__ import annotations

from lakehour.__main__ import main
from tests.test_plans import land


def test_cli_refresh_then_nothing_pending(spark):
    layout = land(spark)
    report = main(["refresh", "--root", layout.root, "--load-time", "2026-03-31T00:00:00"])
    assert report["mart_rows"] > 0
    again = main(["backfill", "--root", layout.root])
    assert again["hours"] == [] and again["rows_written"] == 0
    vault = main(["load-vault", "--root", layout.root])
    assert [t["rows_added"] for t in vault["targets"]] == [0, 0]


def test_cli_corrects_a_lake(spark):
    layout = land(spark)
    at = ["--root", layout.root]
    assert main(["pending", *at])["hours"]
    assert main(["load-vault", *at, "--hours", "2030010100"])["targets"][0]["rows_added"] == 0
    assert len(main(["names", *at, "--top", "2"])["names"]) == 2
    assert main(["repair-vault", *at]) == {"job": "repair-vault"}
    assert main(["load-late", *at])["rows_written"] >= 0
    assert main(["load-late", *at])["rows_written"] == 0

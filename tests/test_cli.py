"""The command line runs a job by name and writes its result."""

from __future__ import annotations

from txsentry.__main__ import _value, main


def test_list_and_run(spark, sf001, tmp_path, capsys):
    assert main(["--list"]) == 0
    assert "screen_windowed" in capsys.readouterr().out
    out = tmp_path / "strict"
    assert main(["screen_strict", sf001, "--param", "time_range=6m", "--out", str(out), "--format", "tsv"]) == 0
    text = "".join(p.read_text() for p in sorted(out.glob("part-*")))
    assert text.splitlines()[0].split("\t")[:3] == ["tx_id", "tx_time", "amount"]


def test_parameter_values():
    assert _value("3") == 3 and _value("none") is None and _value("6m") == "6m"
    assert _value("2025-01-01T00:00:00").year == 2025

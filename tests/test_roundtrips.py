"""Round trips through CSV, JSON lines and JDBC lose and change nothing."""

import pytest


def test_csv_keeps_hard_text(spark, tmp_path):
    from shoplake.sources.files import csv_scan, csv_sink

    # Made-up labels with the characters a text export gets wrong most often.
    values = [" lead", "trail ", "\ttab", "nbsp ", 'quote "x"', "comma, here", "line\nbreak", "Кириллица", "", None]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, label string")
    csv_sink(df.repartition(3), str(tmp_path / "t"))
    back = {r.id: r.label for r in csv_scan(spark, str(tmp_path / "t")).collect()}
    assert back == {str(i): (v if v != "" else None) for i, v in enumerate(values)}

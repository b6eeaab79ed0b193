"""Axes of the calibration bundles."""

from calibra.plans.axes import bundle_axes


def test_axes_of_bundles(spark, tmp_path):
    codes = [("B", "BB", "EUR", 2), ("C", "CC", "EUR", 1), ("A", "AA", "USD", 2)]
    spark.createDataFrame(codes, "geo string, geo_eurostat string, currency string, ordinal int").write.parquet(
        str(tmp_path / "country_codes.parquet"))
    rows = bundle_axes(spark, str(tmp_path)).collect()
    found = {(r.bundle, r.axis, r.position): (r.label, r.day_number) for r in rows}
    assert len(found) == len(rows) == 3 * 3 * 3 + 13 + 60 + 80
    for bundle in ("annual", "quarterly", "estimation"):
        assert [found[bundle, "geos", i][0] for i in range(3)] == ["C", "A", "B"]
        assert [found[bundle, "currencies", i] for i in range(3)] == [("EUR", None), ("USD", None), ("EUR", None)]
    assert found["annual", "years_num", 0][0] == "2010"
    assert found["quarterly", "quarters_num", 59] == ("2024-Q4", 739617.0)
    assert found["estimation", "quarters_est_num", 0][0] == "2005-Q1"

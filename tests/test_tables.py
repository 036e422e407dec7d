from bibliospark.sources.tables import read_table


def test_tables_of_other_formats(spark, tmp_path):
    spark.createDataFrame([("France", "FRA")], "name string, iso_alpha3 string").write.json(str(tmp_path / "country_codes.json"))
    options = {"multiLine": "true"}
    assert [tuple(r) for r in read_table(spark, str(tmp_path), "country_codes", "json", options).collect()] == [("FRA", "France", None)]

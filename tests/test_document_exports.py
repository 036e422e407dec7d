"""Readers of exported files, over small made-up ones."""

import json

from bibliospark.sources.files import read_article_documents, read_url_lists


def test_url_lists_keep_order_and_repeats(spark, tmp_path):
    lists = {"b list": ["http://x/1 ", "http://x/1 ", 'a"b\\?casa_token=é'], "007": ["http://x/1 "], "none": []}
    for name, urls in lists.items():
        (tmp_path / f"list_name={name}").mkdir()
        (tmp_path / f"list_name={name}" / "urls.json").write_text(json.dumps(urls, indent=3))
    got = read_url_lists(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted((name, i, url) for name, urls in lists.items() for i, url in enumerate(urls))


def test_articles_are_equal_in_every_format(spark, tmp_path):
    docs = [{"_id": "1", "Title": 'A "b"\né ', "Year": " 2020", "Locations": ["x", "x", ""], "Authors": ""}, {"_id": "2", "Month": "2019.0"}]
    (tmp_path / "a.json").write_text("\n".join(map(json.dumps, docs)))
    got = read_article_documents(spark, str(tmp_path / "a.json"))
    rows = {r.doc_id: r.asDict() for r in got.collect()}
    missing = dict.fromkeys(got.columns)
    assert rows["1"] == missing | {"doc_id": "1", "title": 'A "b"\né ', "year": " 2020", "locations": ["x", "x", ""], "authors": ""}
    assert rows["2"] == missing | {"doc_id": "2", "month": "2019.0"}
    for kind in ("orc", "parquet"):
        spark.read.schema("_id string, Title string, Year string, Month string, Locations array<string>, Authors string").json(
            str(tmp_path / "a.json")).write.format(kind).save(str(tmp_path / kind))
        assert {r.doc_id: r.asDict() for r in read_article_documents(spark, str(tmp_path / kind), kind).collect()} == rows

"""Versions of journals and the load of JSON exports, over made-up rows and the stored tables."""

import json
from datetime import datetime

import pytest

from bibliospark.plans import author_names, journals, topics
from bibliospark.sources.tables import TABLE_SCHEMAS
from tests.conftest import assert_same_rows, duck_for


def test_versions_follow_the_best_quartile(spark):
    rows = [(1, "Q2", "2018"), (1, "Q1", " 2018 "), (1, "Q1", "2019"), (1, "-", "2020"), (1, "Q1", "2022"), (2, None, "2021"),
            (None, "Q1", "2020"), (1, "Q3", "n/a"), (1, "Q4", "1066"), (3, "Q1", "2300")]
    records = spark.createDataFrame([(str(i), s, "t", "", "", q, y, "") for i, (s, q, y) in enumerate(rows)], TABLE_SCHEMAS["rankings"])
    versions = journals.journal_versions(records)
    first, last = datetime(1900, 1, 1), datetime(2199, 12, 31, 23, 59, 59, 999000)
    assert sorted(map(tuple, versions.collect())) == [
        (1, 1, "Q1", first, datetime(2020, 1, 1)), (1, 2, None, datetime(2020, 1, 1), datetime(2022, 1, 1)),
        (1, 3, "Q1", datetime(2022, 1, 1), last), (2, 1, None, first, last)]
    got = {r.doc_id: (r.year, r.version, r.best_quartile) for r in journals.resolve_journal_versions(records, versions).collect()}
    assert got == {"0": (2018, 1, "Q1"), "1": (2018, 1, "Q1"), "2": (2019, 1, "Q1"), "3": (2020, 2, None), "4": (2022, 3, "Q1"),
                   "5": (2021, 1, None), "6": (2020, None, None), "7": (None, None, None), "8": (None, None, None), "9": (None, None, None)}


@pytest.mark.parametrize("job,sql", [
    (journals.resolve_journal_versions_job, journals.RESOLVE_JOURNAL_VERSIONS_SQL),
    (author_names.author_name_resolution_job, author_names.AUTHOR_NAME_RESOLUTION_SQL),
    (topics.topic_words_per_year_job, topics.TOPIC_WORDS_PER_YEAR_SQL)], ids=["versions", "names", "topics"])
def test_jobs_match_sql(spark, sf_dir, odd_dir, job, sql):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(job(spark, folder), duck_for(folder), sql)


def test_repeated_load_adds_nothing(spark, tmp_path):
    """Made-up records, two of them equal, over several lines; a second load is stopped after one file."""
    row = {"Sourceid": 7, "Title": "Ta", "Issn": "", "SJR": "0,815", "SJR Best Quartile": "Q1", "Year": "2020", "Categories": None}
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(json.dumps([row, row, {"Title": "é\n\"x\""}], indent=2))
    load = lambda name, path="in": journals.ingest_rankings_json(spark, str(tmp_path / path), name, str(tmp_path / "ranks"))
    assert load("one").count() == 3
    (tmp_path / "in" / "b.json").write_text(json.dumps([row], indent=2))
    got = load("one").collect()  # the rest of a load that had stopped after the first file
    assert load("one").count() == 4 and len({r.id for r in got}) == 4 and all(len(r.id) == 24 for r in got)
    assert sorted(tuple(r)[1:] for r in got if r.source_id) == [(7, "Ta", "", "0,815", "Q1", "2020", None)] * 3
    assert [tuple(r)[1:] for r in got if not r.source_id] == [(None, "é\n\"x\"", None, None, None, None, None)]
    assert load("two").count() == 8


def test_names_with_an_initial(spark):
    names = ["T. Ulrasa;Tom Ulrasa; Tom  Ulrasa", "A. Bo;Ann Bo", "A. Bo;Al Bo;É. Bo", "T. ulrasa", "J.R. Bo;Plato;X."]
    articles = spark.createDataFrame([(x,) for x in names], "authors string")
    got = {r.name: (r.full_name, r.n_candidates) for r in author_names.author_name_resolution(articles).collect()}
    assert got.pop("T. Ulrasa") == (None, 2) and got.pop("A. Bo") == (None, 2) and got.pop("É. Bo") == (None, 0)
    assert got.pop("T. ulrasa") == (None, 0) and got.pop("X.") == (None, 0)
    assert got == {x: (x, None) for x in ("Tom Ulrasa", "Tom  Ulrasa", "Ann Bo", "Al Bo", "J.R. Bo", "Plato")}

import os

import pytest

from pyspark.sql import functions as F

from bibliospark.functions.fold import fold
from bibliospark.plans import geo
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = [
    (geo.country_name_resolution_job, geo.COUNTRY_NAME_RESOLUTION_SQL, False),
    (geo.country_map_table_job, geo.COUNTRY_MAP_TABLE_SQL, True),
    (geo.articles_per_iso_country_year_job, geo.ARTICLES_PER_ISO_COUNTRY_YEAR_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_geo_matches_sql(spark, job, sql, ordered, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, d), duck_for(d), sql, ordered=ordered)


def test_resolution_edge_spellings(spark):
    codes = spark.createDataFrame(
        [("USA", "United States", ["USA", "US"]), ("NER", "Niger", []), ("NGA", "Nigeria", []),
         ("TUR", "Türkiye", ["Turkey"]), ("IRN", "Iran", []), ("IRQ", "Iraq", []),
         ("KOR", "Korea, Republic of", ["South Korea"])],
        "iso_alpha3 string, name string, aliases array<string>",
    )
    sp = spark.createDataFrame(
        [("usa",), ("Niger",), ("türkiye",), ("TURKIYE",), ("Univ A",), ("Iran",), ("Korea",), ("  united  states ",)],
        "spelling string",
    )
    got = dict(tuple(r) for r in geo.resolve_spellings(sp, "spelling", codes).collect())
    assert got == {
        "usa": "USA", "Niger": "NER", "türkiye": "TUR", "TURKIYE": "TUR", "Univ A": None,
        "Iran": "IRN", "Korea": "KOR", "  united  states ": "USA",
    }


def test_accents_that_are_characters_of_their_own(spark):
    got = spark.range(1).select(fold(F.lit("Co\u0302te  D\u2019Ivoire \u00e9")).alias("f")).first().f
    assert got == "cote d\u2019ivoire e"


def test_parts_of_names(spark):
    # Made-up aliases; the names are cut at every character that is no letter.
    codes = spark.createDataFrame(
        [("PRK", "Korea (the Democratic People's Republic of)", None), ("KOR", "Korea (the Republic of)", ["Rep. Korea"]),
         ("CIV", "C\u00f4te d'Ivoire", []), ("XXA", "", []), ("XXB", None, [""])],
        "iso_alpha3 string, name string, aliases array<string>",
    )
    want = {"Korea": "KOR", "Republic of": "KOR", "(the Republic": "KOR", "People": "PRK", "s Republic": "PRK", "Kore": None,
            "rep. korea": "KOR", "Co\u0302te": "CIV", "ivoire": "CIV", "d": "CIV", "voire": None, "": None, " ": None, "xxb": "XXB"}
    spellings = spark.createDataFrame([(s,) for s in want] + [(None,)], "spelling string")
    got = dict(tuple(r) for r in geo.resolve_spellings(spellings, "spelling", codes).collect())
    assert got == want | {None: None}

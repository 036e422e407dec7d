from bibliospark.plans import estimates as est
from bibliospark.sources.tables import read_table


def test_estimates_are_close_after_three_batches(spark, sf_dir, tmp_path):
    got = {r.year: (r.n_authors, r.n_authors_to_date) for r in est.author_sketches_per_year_job(spark, sf_dir, str(tmp_path / "s")).collect()}
    names = {}
    for r in est.titled_with_year(read_table(spark, sf_dir, "articles"), est.split_tokens("authors").alias("a")).collect():
        names.setdefault(r.year, set()).update(r.a or [])
    seen = set()
    assert set(got) == set(names)
    for year in sorted(names):
        seen |= names[year]
        for estimate, exact in zip(got[year], (len(names[year]), len(seen))):
            assert abs(estimate - exact) <= 0.05 * exact


def test_a_batch_merged_again_counts_once(spark, tmp_path):
    """Made-up articles: one year names no author, and one name occurs in two years."""
    rows = [("t", "2020", "A;B"), ("t", "2020", "B"), ("t", "2021", "A;C"), ("t", "2022", ""), ("", "2019", "Z"), ("t", "n/a", "Y")]
    batch = spark.createDataFrame(rows, "title string, year string, authors string")
    for part in (batch.where("year = '2020'"), batch, batch):
        est.merge_author_sketches(part, str(tmp_path / "s"))
    assert sorted(map(tuple, est.authors_by_year(spark, str(tmp_path / "s")).collect())) == [(2020, 2, 2), (2021, 2, 3), (2022, 0, 3)]

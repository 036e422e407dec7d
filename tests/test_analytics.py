import math
import os

from bibliospark.plans import estimates, graphs, quartile_model
from bibliospark.sources.tables import read_table
from tests.conftest import data_root


class UnionFind:
    def __init__(self):
        self.p = {}

    def find(self, x):
        self.p.setdefault(x, x)
        while self.p[x] != x:
            self.p[x] = self.p[self.p[x]]
            x = self.p[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.p[max(ra, rb)] = min(ra, rb)


def _groups(uf, nodes):
    comp = {}
    for n in nodes:
        comp.setdefault(uf.find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comp.values() for n in ms}


def test_coauthor_components_match_union_find(spark):
    d = os.path.join(data_root(), "odd")
    rows = read_table(spark, d, "articles").select("authors").collect()
    uf, nodes = UnionFind(), set()
    for r in rows:
        names = sorted({t.strip() for t in (r.authors or "").split(";") if t.strip()})
        for n in names:
            nodes.add(n)
            uf.union(names[0], n)
    want = _groups(uf, nodes)
    got = {r.author: (r.component, r.component_size) for r in graphs.coauthor_components_job(spark, d).collect()}
    assert got == want


def test_duplicate_clusters_match_union_find(spark):
    import re

    d = os.path.join(data_root(), "odd")
    rows = read_table(spark, d, "articles").select("doc_id", "doi", "title").collect()
    uf, keys = UnionFind(), {}
    for r in rows:
        uf.find(r.doc_id)
        doi = (r.doi or "").strip().lower()
        title = re.sub(r"\s+", " ", (r.title or "").lower()).strip()
        for k in ([f"d:{doi}"] if doi else []) + ([f"t:{title}"] if len(title) >= 20 else []):
            keys.setdefault(k, []).append(r.doc_id)
    for members in keys.values():
        for m in members:
            uf.union(members[0], m)
    want = {k: v for k, v in _groups(uf, [r.doc_id for r in rows]).items() if v[1] >= 2}
    got = {r.doc_id: (r.cluster_id, r.cluster_size) for r in graphs.duplicate_article_clusters_job(spark, d).collect()}
    assert got == want


def test_quantiles_within_five_percent(spark, sf_dir):
    scores = {}
    for r in read_table(spark, sf_dir, "rankings").select("quartile", "sjr").collect():
        t = (r.sjr or "").strip().replace(".", "").replace(",", ".")
        try:
            v = float(t) if t and re_number(t) else None
        except ValueError:
            v = None
        if v is not None:
            scores.setdefault(r.quartile or None, []).append(v)
    got = {r.quartile: r for r in estimates.approx_sjr_quantiles_by_quartile_job(spark, sf_dir).collect()}
    assert set(got) == set(scores)
    for k, vals in scores.items():
        vals.sort()
        for qv, field in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact = vals[math.ceil(qv * len(vals)) - 1]
            assert abs(getattr(got[k], field) - exact) <= 0.05 * abs(exact)


def re_number(t):
    import re

    return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) is not None


def test_heavy_hitters_bounds(spark, sf_dir):
    counts = {}
    for r in read_table(spark, sf_dir, "rankings").select("categories").collect():
        for t in (r.categories or "").split(";"):
            if t.strip():
                counts[t.strip()] = counts.get(t.strip(), 0) + 1
    n = sum(counts.values())
    got = {r.category: r.n_mentions for r in estimates.approx_category_heavy_hitters_job(spark, sf_dir).collect()}
    assert all(c in got for c, v in counts.items() if v >= 0.02 * n)
    assert all(counts[c] >= 0.01 * n and abs(got[c] - counts[c]) <= 0.005 * n for c in got)


def test_quartile_model_holdout_accuracy(spark, sf_dir):
    preds, acc = quartile_model.predict_missing_quartile(read_table(spark, sf_dir, "rankings"))
    assert acc >= 0.85
    rows = preds.collect()
    assert len(rows) == len({r.doc_id for r in rows}) and all(r.quartile_pred in ("Q1", "Q2", "Q3", "Q4") for r in rows)

import zlib
from hashlib import sha256

import pytest

from bibliospark.llm import merkle_manifest as mm


def h(*x):
    return sha256("".join(x).encode()).hexdigest()


def tree(nodes):
    """The root, and the siblings of each node from below, level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            siblings[i].append(nodes[other] if other < len(nodes) else None)
            at[i] = place // 2
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 8, 9, 31, 33])
def test_appending_gives_every_witness(n):
    leaves = [h(str(i)) for i in range(n)]
    assert mm.append_all(leaves) == tree(leaves)


def leaf(row):
    return h(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row])


@pytest.mark.parametrize("levels", [mm.BLOCK_LEVELS, 2])
def test_documents_against_a_plain_tree(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(mm, "BLOCK_LEVELS", levels)  # the second one has blocks of four leaves
    langs = [None, "", "de", "é", "en", "en", "en", "en"]
    rows = [(i, [None, "web"][i % 2], langs[i % 8], [None, i][i % 3 > 0], [None, "", "añ" * (i % 5), "x" * 5000][i % 4])
            for i in range(100)]
    rows += [rows[5], rows[5], (None, "web", "en", 3, "no id"), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.withColumn("place", docs.n_chars).withColumn("root", docs.text).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = mm.verify_documents_job(spark, str(tmp_path)).collect()

    groups = {}
    for doc_id, source, lang, n_chars, text in rows:
        own = leaf((doc_id, source, lang, n_chars, text))
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, own, n_chars))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([x[2] for x in sorted(groups[lang], key=lambda x: x[:3])]) for lang in order}
    root, above = tree([trees[lang][0] for lang in order])
    want = []
    for lang, up in zip(order, above):
        for (known, doc_id, own, n_chars), below in zip(sorted(groups[lang], key=lambda x: x[:3]), trees[lang][1]):
            changed = known and zlib.crc32(str(doc_id).encode()) % 7 == 0 and n_chars is not None
            want.append((doc_id if known else None, own, trees[lang][0], root, h(*[x for x in below + up if x]), not changed))
    key = lambda x: (x[0] is not None, x[0] or 0, x[1:])
    assert sorted(((x.doc_id, x.leaf, x.subroot, x.root, x.proof_sha256, x.verified) for x in got), key=key) == sorted(want, key=key)
    assert all((x.folded_root == x.root) == x.verified for x in got)


def test_empty_table(spark):
    assert mm.build_manifest(spark.createDataFrame([], "part string, id long, leaf string")).count() == 0

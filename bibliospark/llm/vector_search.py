"""Exact search for the vectors with the highest inner products, by MaxScore.

The components of a query are its terms. A shard of vectors keeps, for each
component, the values of all its vectors and the highest and lowest of them.
They bound what a term can add to any score. Terms are taken from the highest
bound on. The essential ones are those without which no vector can reach the
score of the k-th best so far: their values are read for the whole shard. The
other terms are only looked up for vectors that can still compete. Each shard
gives its k best vectors, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.staging import staged
from bibliospark.operators.topk import top_k_per_group
from bibliospark.sources.tables import read_table

#: Vectors in a shard and queries in a block, at most.
SHARD = 8192
QUERIES = 512
#: Vectors whose whole scores give the first threshold.
FIRST = 1024
#: Shards that a task has in memory at once.
SHARDS_AT_ONCE = 4


def best_rows(query: np.ndarray, columns: np.ndarray, high: np.ndarray, low: np.ndarray, own: np.ndarray, k: int,
              sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the k vectors of a shard with the highest inner
    products, equal ones by place. `columns` has a row for each component and
    `own` is true for vectors that don't count. The first `sample` vectors give
    the first threshold."""
    bound = np.maximum(query * high, query * low)
    order = np.argsort(-bound, kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what the terms from each one on can add
    first = (query @ columns[:, :sample])[~own[:sample]]
    least = np.partition(first, -k)[-k] if len(first) >= k else None
    essential = len(order) if least is None else int(np.argmax(rest <= max(least, 0)))
    scores = np.zeros(columns.shape[1], np.int64)
    for term in order[:essential]:
        scores += query[term] * columns[term]
    rows = np.flatnonzero(~own if least is None else ~own & (scores + rest[essential] >= least))
    scores = scores[rows]
    for i in range(essential, len(order)):
        scores = scores + query[order[i]] * columns[order[i], rows]
        competes = scores + rest[i + 1] >= least
        rows, scores = rows[competes], scores[competes]
    best = np.lexsort((rows, -scores))[:k]
    return rows[best], scores[best]


def _packed(vectors: DataFrame, width: int, scale: int, most: int, name: str) -> DataFrame:
    """Vectors (id, v) in blocks of at most `most`: ids, ascending, and their
    scaled components as integers, one component after another."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.take(pc.sort_indices(batch.column("id"), null_placement="at_start"))
            lists = batch.column("v")
            x = np.zeros((len(lists), width))
            x[np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            ids = pa.ListArray.from_arrays([0, len(lists)], batch.column("id"))
            values = np.floor(x * scale).astype(np.int64).T.tobytes()
            yield pa.RecordBatch.from_arrays([ids, pa.array([values], pa.binary())], ["ids", "components"])

    tasks = -(-vectors.count() // most)
    few = vectors.coalesce(max(1, tasks)) if most == SHARD else vectors.repartition(max(1, tasks))
    packed = few.mapInArrow(pack, f"ids array<{dict(vectors.dtypes)['id']}>, components binary")
    return staged(packed.withColumn("block", F.monotonically_increasing_id()), name, most)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors (vec_id, embedding) with the highest inner product for
    each row of `queries` (vec_id, embedding): query_id, rank from 1, vec_id
    and score, fewer if there are fewer.

    Components count as floor(scale * x), absent ones at the end as 0, so that
    scores are exact; they must fit in a long. Equal scores go by ascending
    vec_id. Vectors with the query's own vec_id are no candidates. Vectors that
    are null or have null or non-finite components take no part. Queries with
    equal ids each get ranks of their own.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(finite).select(F.col("vec_id").alias("id"), v.alias("v"))

    vectors, queries = usable(vectors), usable(queries)
    width = vectors.unionByName(queries).agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    shards = _packed(vectors, width, scale, SHARD, "vector_shards")
    asked = _packed(queries, width, scale, QUERIES, "vector_queries")
    numbers = [r[0] for r in asked.select("block").collect()]  # one for each block of queries
    id_type, sample = dict(vectors.dtypes)["id"], FIRST
    arrow_type = queries.select("id").limit(0).toArrow().schema.field("id").type

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, query_ids = (batch.column(c)[i].values for c in ("ids", "query_ids"))
                matrix = lambda c, n: np.frombuffer(batch.column(c)[i].as_buffer(), np.int64).reshape(width, n)
                columns, wanted = matrix("components", len(ids)), matrix("query", len(query_ids)).T
                high, low = columns.max(1), columns.min(1)
                code = pc.dictionary_encode(pa.concat_arrays([ids, query_ids]), null_encoding="encode").indices.to_numpy()
                for n, query in enumerate(wanted):
                    rows, scores = best_rows(query, columns, high, low, code[:len(ids)] == code[len(ids) + n], k, sample)
                    same = lambda x, t: pa.array([x] * len(rows), t)
                    yield pa.RecordBatch.from_arrays(
                        [same(batch.column("asked")[i].as_py(), pa.int64()), same(n, pa.int32()),
                         same(query_ids[n].as_py(), arrow_type), ids.take(pa.array(rows)), pa.array(scores, pa.int64())],
                        ["asked", "n", "query_id", "vec_id", "score"])

    # every shard meets every block of queries; the narrow numbers are paired first
    pairs = shards.select("block", F.explode(F.lit(numbers).cast("array<bigint>")).alias("asked"))
    own = asked.select(F.col("block").alias("asked"), F.col("ids").alias("query_ids"), F.col("components").alias("query"))
    found = pairs.join(own, "asked").join(shards, "block").select("asked", "query_ids", "query", "ids", "components").mapInArrow(
        search, f"asked bigint, n int, query_id {id_type}, vec_id {id_type}, score bigint")
    best = top_k_per_group(staged(found, "vector_matches", SHARDS_AT_ONCE), ["asked", "n"], [F.desc("score"), F.asc("vec_id")], k, "vec_id")
    return best.select("query_id", "rank", "vec_id", "score")


def highest_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return highest_products(vectors, vectors.where("vec_id % 100 = 0"))

"""Star-schema loading for the article and ranking collections.

A star has one-column dimensions (surrogate id, natural key, version and a
validity range) and a fact table of foreign keys. Loads only insert:

* dimensions: every dimension's members come out of one scan of the input
  as (dimension, member) rows; members a table does not hold yet are found
  with an anti-join and numbered on from the table's largest id, in order of
  the member lower-cased, then by code point (numbers in numeric order).
  Hashes tell first whether there are any, so that a repeated load moves no text;
* facts: each input row resolves its keys with left equi-joins against the
  dimensions (a member held twice resolves to its lowest id). The joins are on
  hashes of the members, so no long text is shuffled. Distinct key
  combinations are compared null-safely with the stored facts, and only new
  combinations are appended.

Rerunning a load adds nothing, and ids of earlier members never change.
Tables are Parquet folders named dim_<x> and fact_<star> under one warehouse
folder.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.text import int_text, sjr_score, token_set
from bibliospark.operators.numbering import number_in_order
from bibliospark.plans import sqltext as q
from bibliospark.sources.files import read_parquet_or_empty
from bibliospark.sources.tables import read_table, run_dir, shared_dir

VALID_FROM = "1900-01-01 00:00:00"
VALID_TO = "2199-12-31 23:59:59.999"


@dataclass(frozen=True)
class Dimension:
    """A one-column dimension: its name, natural-key type, and how to read
    the member from an input row (NULL means the row has no member)."""

    name: str
    dtype: str
    member: object  # callable () -> Column over the input table
    numeric: bool = False

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"id_{self.name}"

    def schema(self) -> str:
        return f"{self.key} bigint, {self.name} {self.dtype}, version int, date_from timestamp_ntz, date_to timestamp_ntz"


def _stored_text(col: str):
    return lambda: F.nullif(F.col(col), F.lit(""))


def _packed_set(col: str):
    return lambda: F.nullif(F.array_join(token_set(col), ";"), F.lit(""))


ARTICLE_DIMENSIONS = [
    Dimension("title", "string", _stored_text("title")),
    Dimension("year", "int", lambda: int_text("year", signed=False), numeric=True),
    Dimension("universities", "string", _packed_set("universities")),
    Dimension("type", "string", _stored_text("type")),
    Dimension("publisher", "string", _stored_text("publisher")),
    Dimension("doi", "string", _stored_text("doi")),
    Dimension("authors", "string", _packed_set("authors")),
    Dimension("access", "string", _stored_text("access")),
    Dimension("abstract", "string", _stored_text("abstract")),
]

RANKING_DIMENSIONS = [
    Dimension("id", "string", _stored_text("doc_id")),
    Dimension("year", "int", lambda: int_text("year", signed=False), numeric=True),
    Dimension("title", "string", _stored_text("title")),
    Dimension("sourceid", "bigint", lambda: F.col("source_id"), numeric=True),
    Dimension("sjrbestquartile", "string", _stored_text("quartile")),
    Dimension("sjr", "decimal(18,6)", lambda: sjr_score("sjr"), numeric=True),
    Dimension("issn", "string", _stored_text("issn")),
    Dimension("categories", "string", _packed_set("categories")),
]

DIMENSION_ROWS_SCHEMA = (
    "dimension string, id bigint, member string, version int, date_from timestamp_ntz, date_to timestamp_ntz"
)


def _validity() -> list[Column]:
    return [
        F.lit(1).alias("version"),
        F.lit(VALID_FROM).cast("timestamp_ntz").alias("date_from"),
        F.lit(VALID_TO).cast("timestamp_ntz").alias("date_to"),
    ]


def _num(c: Column) -> Column:
    return c.cast("decimal(38,6)")


def _member_rows(df: DataFrame, dims: list[Dimension]) -> DataFrame:
    """(dimension, member text, numeric sort key) for every member of every
    dimension, from one scan of `df`."""
    entries = [
        F.struct(
            F.lit(d.name).alias("dimension"),
            d.member().cast("string").alias("member"),
            (_num(d.member()) if d.numeric else F.lit(None).cast("decimal(38,6)")).alias("num"),
        )
        for d in dims
    ]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("member").isNotNull())


def _stored_rows(spark: SparkSession, wh: str, dims: list[Dimension]) -> DataFrame:
    """Current content of all dimension tables as (dimension, id, member, ...)."""
    parts = [
        read_parquet_or_empty(spark, os.path.join(wh, d.table), d.schema()).select(
            F.lit(d.name).alias("dimension"),
            F.col(d.key).alias("id"),
            F.col(d.name).cast("string").alias("member"),
            "version", "date_from", "date_to",
        )
        for d in dims
    ]
    return reduce(DataFrame.unionByName, parts)


def load_dimensions(spark: SparkSession, source: DataFrame, wh: str, dims: list[Dimension]) -> int:
    """Append unseen members to every dimension table; returns how many."""
    shared_dir(spark)  # numbering checkpoints there
    stored = _stored_rows(spark, wh, dims)
    new = _member_rows(source, dims).dropDuplicates(["dimension", "member"])
    last = stored.groupBy("dimension").agg(F.max("id").alias("_base")).collect()  # a row per table
    if last:
        hashed = _member_rows(source, dims).select("dimension", _hash(F.col("member")).alias("hash")).distinct()
        held = stored.select("dimension", _hash(F.col("member")).alias("hash"))
        if hashed.join(held, ["dimension", "hash"], "left_anti").isEmpty():
            return 0
        new = new.join(stored.select("dimension", "member"), ["dimension", "member"], "left_anti")
    base = spark.createDataFrame(last, "dimension string, _base bigint")
    numbered = number_in_order(
        new, [F.col("num"), F.lower("member"), F.col("member")], group_col="dimension", base=base
    )
    added = numbered.count()

    def append(d: Dimension) -> None:
        numbered.where(F.col("dimension") == d.name).select(
            F.col("id").alias(d.key), F.col("member").cast(d.dtype).alias(d.name), *_validity()
        ).write.mode("append").parquet(os.path.join(wh, d.table))

    if added:  # most dimensions are small, so their writes run side by side
        with ThreadPoolExecutor(len(dims)) as writers:
            list(writers.map(append, dims))
    return added


def dimension_rows(spark: SparkSession, wh: str, dims: list[Dimension]) -> DataFrame:
    """All dimension tables as (dimension, id, member text, version, date_from, date_to)."""
    return _stored_rows(spark, wh, dims)


def _hash(member: Column) -> Column:
    """The first 16 bytes of the member's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(member.cast("string"), 256), 1, 32))


def _member_ids(spark: SparkSession, wh: str, dims: list[Dimension]) -> DataFrame:
    """(dimension, hash, id) of every member, stored by dimension. Read from
    files, each dimension's size is known before its join: small ones are
    broadcast, and hot keys of large ones can be split."""
    path = run_dir(spark, "member_ids")
    ids = _stored_rows(spark, wh, dims).groupBy("dimension", _hash(F.col("member")).alias("hash")).agg(F.min("id").alias("id"))
    ids.write.partitionBy("dimension").parquet(path)
    return spark.read.schema("hash binary, id bigint, dimension string").parquet(path)


def resolve_keys(spark: SparkSession, source: DataFrame, wh: str, dims: list[Dimension]) -> DataFrame:
    """One row per input row with its foreign key per dimension (NULL when
    the value is not a member; the lowest id when a member is held twice).
    Rows without a member look for a shorter hash of their doc_id, which matches
    nothing but spreads them over the tasks."""
    none = F.unhex(F.hex(F.xxhash64("doc_id")))
    keyed = source.select(*[F.coalesce(_hash(d.member().cast(d.dtype)), none).alias(f"_m_{d.name}") for d in dims])
    ids = _member_ids(spark, wh, dims)
    for d in dims:
        lookup = ids.where(F.col("dimension") == d.name).select(F.col("hash").alias(f"_m_{d.name}"), F.col("id").alias(d.key))
        keyed = keyed.join(lookup, f"_m_{d.name}", "left")
    return keyed.select(*[d.key for d in dims])


def load_facts(spark: SparkSession, source: DataFrame, wh: str, dims: list[Dimension], star: str) -> int:
    """Append one fact per key combination the fact table does not hold."""
    keys = [d.key for d in dims]
    path = os.path.join(wh, f"fact_{star}")
    schema = "id_fact bigint, " + ", ".join(f"{k} bigint" for k in keys) + \
        ", version int, date_from timestamp_ntz, date_to timestamp_ntz"
    stored = read_parquet_or_empty(spark, path, schema)
    combos = resolve_keys(spark, source, wh, dims).dropDuplicates(keys)
    same = reduce(lambda a, b: a & b, [combos[k].eqNullSafe(stored[k]) for k in keys])
    new = combos.join(stored.select(*keys), same, "left_anti")
    base = stored.agg(F.max("id_fact").alias("_base"))
    numbered = number_in_order(new, [F.col(k).asc_nulls_first() for k in keys], base=base, id_col="id_fact")
    added = numbered.count()
    if added:
        numbered.select("id_fact", *keys, *_validity()).write.mode("append").parquet(path)
    return added


def read_facts(spark: SparkSession, wh: str, star: str) -> DataFrame:
    return spark.read.parquet(os.path.join(wh, f"fact_{star}"))


def load_star(spark: SparkSession, source: DataFrame, wh: str, dims: list[Dimension], star: str) -> None:
    """Dimensions first, then facts; each step reads the source itself."""
    load_dimensions(spark, source, wh, dims)
    load_facts(spark, source, wh, dims, star)


ARTICLE_INPUT = ["doc_id", "title", "year", "universities", "type", "publisher", "doi", "authors", "access", "abstract"]
RANKING_INPUT = ["doc_id", "year", "title", "source_id", "quartile", "sjr", "issn", "categories"]


def _articles(spark, data_dir):
    return read_table(spark, data_dir, "articles").select(*ARTICLE_INPUT)


def _rankings(spark, data_dir):
    return read_table(spark, data_dir, "rankings").select(*RANKING_INPUT)


# -- jobs ----------------------------------------------------------------------------

def load_article_dimensions_job(spark: SparkSession, data_dir: str, wh: str | None = None) -> DataFrame:
    wh = wh or run_dir(spark, "warehouse")
    load_dimensions(spark, _articles(spark, data_dir), wh, ARTICLE_DIMENSIONS)
    return dimension_rows(spark, wh, ARTICLE_DIMENSIONS)


def load_ranking_dimensions_job(spark: SparkSession, data_dir: str, wh: str | None = None) -> DataFrame:
    wh = wh or run_dir(spark, "warehouse")
    load_dimensions(spark, _rankings(spark, data_dir), wh, RANKING_DIMENSIONS)
    return dimension_rows(spark, wh, RANKING_DIMENSIONS)


SOURCEID_DIMENSION = [d for d in RANKING_DIMENSIONS if d.name == "sourceid"]


def load_sourceid_dimension_job(spark: SparkSession, data_dir: str, wh: str | None = None) -> DataFrame:
    """Load only the journal-id dimension; a rerun adds nothing."""
    wh = wh or run_dir(spark, "warehouse")
    src = read_table(spark, data_dir, "rankings").select("source_id")
    load_dimensions(spark, src, wh, SOURCEID_DIMENSION)
    load_dimensions(spark, src, wh, SOURCEID_DIMENSION)
    d = SOURCEID_DIMENSION[0]
    return spark.read.schema(d.schema()).parquet(os.path.join(wh, d.table)).select(
        F.col(d.key).alias("id"), F.col(d.name).alias("sourceid"), "version", "date_from", "date_to"
    )


def load_article_facts_job(spark: SparkSession, data_dir: str, wh: str | None = None) -> DataFrame:
    wh = wh or run_dir(spark, "warehouse")
    load_star(spark, _articles(spark, data_dir), wh, ARTICLE_DIMENSIONS, "articles")
    return read_facts(spark, wh, "articles")


def load_ranking_facts_job(spark: SparkSession, data_dir: str, wh: str | None = None) -> DataFrame:
    wh = wh or run_dir(spark, "warehouse")
    load_star(spark, _rankings(spark, data_dir), wh, RANKING_DIMENSIONS, "rankings")
    return read_facts(spark, wh, "rankings")


def _first_half(df: DataFrame) -> DataFrame:
    """Documents whose id ends in a hex digit 0-7."""
    return df.where(F.lower(F.substring("doc_id", -1, 1)).isin(*"01234567"))


def _reload(spark, source: DataFrame, dims, star: str) -> DataFrame:
    wh = run_dir(spark, f"reload_{star}")
    for batch in (_first_half(source), source, source):
        load_star(spark, batch, wh, dims, star)
    return dimension_rows(spark, wh, dims).select("dimension", "id", "member", "version")


def reload_article_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the article star for the first half, then everything, then
    everything again as after a stop; returns the final dimensions."""
    return _reload(spark, _articles(spark, data_dir), ARTICLE_DIMENSIONS, "articles")


def reload_ranking_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same two-batch reload for the ranking star."""
    return _reload(spark, _rankings(spark, data_dir), RANKING_DIMENSIONS, "rankings")


def star_articles_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article facts per publication year, read back through the year
    dimension; facts without a year count under NULL."""
    wh = run_dir(spark, "warehouse")
    load_star(spark, _articles(spark, data_dir), wh, ARTICLE_DIMENSIONS, "articles")
    year = [d for d in ARTICLE_DIMENSIONS if d.name == "year"][0]
    dim = spark.read.schema(year.schema()).parquet(os.path.join(wh, year.table))
    return (
        read_facts(spark, wh, "articles")
        .join(dim.select(year.key, "year"), year.key, "left")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_facts"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def star_rankings_per_quartile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking facts per (best quartile, year) through both dimensions."""
    wh = run_dir(spark, "warehouse")
    load_star(spark, _rankings(spark, data_dir), wh, RANKING_DIMENSIONS, "rankings")
    by_name = {d.name: d for d in RANKING_DIMENSIONS}
    facts = read_facts(spark, wh, "rankings")
    for name, out in (("sjrbestquartile", "quartile"), ("year", "year")):
        d = by_name[name]
        dim = spark.read.schema(d.schema()).parquet(os.path.join(wh, d.table))
        facts = facts.join(dim.select(d.key, F.col(d.name).alias(out)), d.key, "left")
    return facts.groupBy("quartile", "year").agg(F.count(F.lit(1)).alias("n_facts"))


# -- reference SQL -------------------------------------------------------------------
# Members per dimension as DuckDB expressions over the stored tables.

def _sql_member_table(table: str, members: list[tuple[str, str, bool]], where: str = "TRUE") -> str:
    parts = []
    for name, expr, numeric in members:
        num = f"({expr})::DECIMAL(38,6)" if numeric else "NULL::DECIMAL(38,6)"
        parts.append(f"SELECT '{name}' AS dimension, CAST({expr} AS VARCHAR) AS member, {num} AS num FROM {table} WHERE {where}")
    return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ") WHERE member IS NOT NULL"


def _sql_text(col: str) -> str:
    return f"nullif({col}, '')"


def _sql_packed(col: str) -> str:
    return f"nullif(array_to_string({q.token_set(col)}, ';'), '')"


ARTICLE_MEMBERS_SQL = [
    ("title", _sql_text("title"), False),
    ("year", q.int_text("year", signed=False), True),
    ("universities", _sql_packed("universities"), False),
    ("type", _sql_text("type"), False),
    ("publisher", _sql_text("publisher"), False),
    ("doi", _sql_text("doi"), False),
    ("authors", _sql_packed("authors"), False),
    ("access", _sql_text("access"), False),
    ("abstract", _sql_text("abstract"), False),
]
RANKING_MEMBERS_SQL = [
    ("id", _sql_text("doc_id"), False),
    ("year", q.int_text("year", signed=False), True),
    ("title", _sql_text("title"), False),
    ("sourceid", "source_id", True),
    ("sjrbestquartile", _sql_text("quartile"), False),
    ("sjr", q.sjr(), True),
    ("issn", _sql_text("issn"), False),
    ("categories", _sql_packed("categories"), False),
]

_ORDER = "ORDER BY num NULLS FIRST, lower(member), member"
_VALIDITY_SQL = ("1 AS version, TIMESTAMP '1900-01-01 00:00:00' AS date_from, "
                 "TIMESTAMP '2199-12-31 23:59:59.999' AS date_to")


def _dims_sql(table: str, members) -> str:
    return f"""
SELECT dimension, row_number() OVER (PARTITION BY dimension {_ORDER})::BIGINT AS id, member, {_VALIDITY_SQL}
FROM ({_sql_member_table(table, members)})
"""


def _reload_sql(table: str, members) -> str:
    first = "lower(right(doc_id, 1)) IN ('0','1','2','3','4','5','6','7')"
    return f"""
WITH a AS (SELECT dimension, member, row_number() OVER (PARTITION BY dimension {_ORDER})::BIGINT AS id
           FROM ({_sql_member_table(table, members, first)})),
amax AS (SELECT dimension, max(id) AS mx FROM a GROUP BY dimension),
b AS (SELECT m.dimension, m.member,
             coalesce(amax.mx, 0) + row_number() OVER (PARTITION BY m.dimension {_ORDER.replace('num', 'm.num').replace('lower(member), member', 'lower(m.member), m.member')})::BIGINT AS id
      FROM ({_sql_member_table(table, members)}) m
      LEFT JOIN amax ON m.dimension = amax.dimension
      WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.dimension = m.dimension AND a.member = m.member))
SELECT dimension, id, member, 1 AS version FROM a UNION ALL SELECT dimension, id, member, 1 AS version FROM b
"""


def _facts_sql(table: str, members, keys_order: list[str]) -> str:
    joins, cols = [], []
    for name, expr, _ in members:
        joins.append(
            f"LEFT JOIN (SELECT member, min(id) AS id FROM d WHERE dimension = '{name}' GROUP BY member) j_{name} "
            f"ON j_{name}.member = CAST({expr} AS VARCHAR)"
        )
        cols.append(f"j_{name}.id AS id_{name}")
    order = ", ".join(f"id_{k} NULLS FIRST" for k in keys_order)
    keys = ", ".join(f"id_{k}" for k in keys_order)
    return f"""
WITH d AS ({_dims_sql(table, members)}),
r AS (SELECT DISTINCT {", ".join(cols)} FROM {table} {" ".join(joins)})
SELECT row_number() OVER (ORDER BY {order})::BIGINT AS id_fact, {keys}, {_VALIDITY_SQL} FROM r
"""


LOAD_ARTICLE_DIMENSIONS_SQL = _dims_sql("articles", ARTICLE_MEMBERS_SQL)
LOAD_RANKING_DIMENSIONS_SQL = _dims_sql("rankings", RANKING_MEMBERS_SQL)
RELOAD_ARTICLE_WAREHOUSE_SQL = _reload_sql("articles", ARTICLE_MEMBERS_SQL)
RELOAD_RANKING_WAREHOUSE_SQL = _reload_sql("rankings", RANKING_MEMBERS_SQL)
LOAD_ARTICLE_FACTS_SQL = _facts_sql("articles", ARTICLE_MEMBERS_SQL, [m[0] for m in ARTICLE_MEMBERS_SQL])
LOAD_RANKING_FACTS_SQL = _facts_sql("rankings", RANKING_MEMBERS_SQL, [m[0] for m in RANKING_MEMBERS_SQL])

LOAD_SOURCEID_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY source_id)::BIGINT AS id, source_id AS sourceid, {_VALIDITY_SQL}
FROM (SELECT DISTINCT source_id FROM rankings WHERE source_id IS NOT NULL)
"""

STAR_ARTICLES_PER_YEAR_SQL = f"""
SELECT year, count(*)::BIGINT AS n_facts
FROM (SELECT DISTINCT {", ".join(f"CAST({e} AS VARCHAR) AS m_{n}" for n, e, _ in ARTICLE_MEMBERS_SQL)},
             {q.int_text('year', signed=False)} AS year FROM articles)
GROUP BY year ORDER BY year NULLS FIRST
"""

STAR_RANKINGS_PER_QUARTILE_SQL = f"""
SELECT nullif(quartile, '') AS quartile, {q.int_text('year', signed=False)} AS year, count(*)::BIGINT AS n_facts
FROM rankings GROUP BY 1, 2
"""

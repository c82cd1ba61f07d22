"""Poster-service metadata jobs: export parsing, lookup replies, searches, genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ids import pad_ext_id
from reelwise.functions.text import ascii_only, form_encode, split_genres, word_tokens
from reelwise.operators.indexing import dense_index
from reelwise.operators.textmatch import best_word_match
from reelwise.plans.catalog import LOAD_CATALOG_SQL, parse_catalog
from reelwise.plans.common import tables
from reelwise.session import output_path
from reelwise.sources import replies as RP
from reelwise.sources import review_export as RX

# ---------------------------------------------------------------- review export
def parse_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the Latin-1 wide export, selected by header name."""
    (export,) = tables(spark, data_dir, "review_export")
    return RX.parse_review_export(export)


def review_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the export read: lines that are not blank, a header or a good record."""
    (export,) = tables(spark, data_dir, "review_export")
    return RX.review_export_rejects(export)


def padded_external_ids_of(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("ext_id").agg(F.count(F.lit(1)).alias("n_lines")).select(
        "ext_id", pad_ext_id(F.col("ext_id")).alias("ext_key"), "n_lines"
    )


def padded_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct external ids of the export as zero-padded lookup keys, with line counts."""
    return padded_external_ids_of(parse_review_export(spark, data_dir))


def genres_by_external_id_of(parsed: DataFrame) -> DataFrame:
    """(ext_id, ext_key, genres): the genres of the lowest line per id, ASCII only, split on '|'."""
    first = parsed.groupBy("ext_id").agg(F.min_by("genres", "line_no").alias("g"))
    return first.select(
        "ext_id", pad_ext_id(F.col("ext_id")).alias("ext_key"), split_genres(ascii_only(F.col("g"))).alias("genres")
    )


def genres_by_external_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One genre list per padded external id of the export, the first line winning."""
    return genres_by_external_id_of(parse_review_export(spark, data_dir)).select("ext_key", "genres")


# ---------------------------------------------------------------- lookup replies
POSTER_URLS_SQL = r"""
WITH j AS (SELECT ext_id, requested_at, CASE WHEN coalesce(json_valid(body), false) THEN body END AS body
           FROM poster_lookups WHERE status = 200),
ok AS (SELECT * FROM j WHERE body IS NOT NULL AND json_type(body) = 'OBJECT'),
r AS (SELECT ext_id, requested_at, body FROM (
        SELECT *, row_number() OVER (PARTITION BY ext_id ORDER BY requested_at DESC, body DESC) AS rn FROM ok) t
      WHERE rn = 1),
v AS (SELECT ext_id, requested_at, coalesce(json_valid(body), false) AS ok, body FROM r),
p AS (SELECT ext_id, requested_at, CASE WHEN ok THEN body END AS body,
             ok AND json_type(CASE WHEN ok THEN body END) = 'OBJECT' AS usable FROM v),
q AS (SELECT ext_id, requested_at, usable,
             CASE WHEN usable THEN coalesce(json_array_length(body, '$.movie_results'), 0) > 0 END AS has_movie,
             CASE WHEN usable THEN coalesce(json_array_length(body, '$.tv_results'), 0) > 0 END AS has_tv,
             body FROM p),
s AS (SELECT ext_id, requested_at, usable, has_movie, has_tv,
             CASE WHEN has_movie THEN json_extract_string(body, '$.movie_results[0].poster_path')
                  WHEN has_tv THEN json_extract_string(body, '$.tv_results[0].poster_path') END AS path FROM q),
u AS (SELECT ext_id, requested_at, usable, has_movie, has_tv, regexp_replace(path, '^/+', '') AS path FROM s)
SELECT i.ext_id,
       CASE WHEN u.usable AND u.path IS NOT NULL AND u.path <> '' THEN 'https://img.example/t/p/w185/' || u.path END AS poster_url,
       CASE WHEN u.usable THEN (NOT u.has_movie) AND u.has_tv END AS tv_fallback,
       CASE WHEN u.usable THEN u.requested_at END AS replied_at
FROM (SELECT DISTINCT ext_id FROM poster_lookups) i LEFT JOIN u ON u.ext_id = i.ext_id
"""


def poster_urls(spark: SparkSession, data_dir: str, prefix: str = RP.DEFAULT_POSTER_PREFIX) -> DataFrame:
    """Poster URL per external id from stored lookup replies, with a TV-fallback flag."""
    (lookups,) = tables(spark, data_dir, "poster_lookups")
    return RP.poster_urls(lookups, prefix)


FIRST_SEARCH_HITS_SQL = r"""
WITH v AS (SELECT query, searched_at, CASE WHEN coalesce(json_valid(body), false) THEN body END AS body
           FROM title_searches WHERE status = 200),
ok AS (SELECT * FROM v WHERE body IS NOT NULL AND json_type(body) = 'OBJECT'),
r AS (SELECT query, searched_at, body FROM (
        SELECT *, row_number() OVER (PARTITION BY query ORDER BY searched_at DESC, body DESC) AS rn FROM ok) t
      WHERE rn = 1)
SELECT query, searched_at,
       CAST(json_extract(body, '$.results[0].id') AS BIGINT) AS hit_id,
       json_extract_string(body, '$.results[0].title') AS hit_title,
       json_extract_string(body, '$.results[0].poster_path') AS poster_path,
       CAST(json_extract(body, '$.results[0].genre_ids') AS INTEGER[]) AS genre_ids
FROM r
"""


def first_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """First hit of each stored title search: service id, title, poster path, genre ids."""
    (searches,) = tables(spark, data_dir, "title_searches")
    return RP.first_search_hits(searches)


GENRE_DICTIONARY_SQL = r"""
WITH r AS (SELECT lang, body FROM (
        SELECT *, row_number() OVER (PARTITION BY lang ORDER BY fetched_at DESC, body DESC) AS rn FROM genre_lists) t
      WHERE rn = 1),
g AS (SELECT lang, unnest(CAST(json_extract(body, '$.genres') AS STRUCT(id INTEGER, name VARCHAR)[])) AS e FROM r)
SELECT lang, e.id AS genre_id, e.name AS name FROM g
"""


def genre_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre id to name per language from the newest stored genre list."""
    (genre_lists,) = tables(spark, data_dir, "genre_lists")
    return RP.genre_dictionary(genre_lists)


def decode_genres(hits: DataFrame, dictionary: DataFrame, lang: str = "en-US") -> DataFrame:
    """Search hits with their genre ids turned into names (order kept, unknown ids counted).

    ``hits`` holds one row per query.
    """
    entries = dictionary.where(F.col("lang") == lang).select("genre_id", ascii_only(F.col("name")).alias("name"))
    ids = hits.select("query", "hit_id", F.posexplode_outer("genre_ids").alias("at", "genre_id"))
    named = F.sort_array(F.collect_list(F.when(F.col("name").isNotNull(), F.struct("at", "name"))))
    unknown = F.count_if(F.col("at").isNotNull() & F.col("name").isNull()).cast("int")
    return ids.join(entries, "genre_id", "left").groupBy("query", "hit_id").agg(
        F.transform(named, lambda x: x["name"]).alias("genre_names"), unknown.alias("n_unknown")
    )


DECODE_SEARCH_GENRES_SQL = f"""
WITH h AS (SELECT * FROM ({FIRST_SEARCH_HITS_SQL}) WHERE hit_id IS NOT NULL),
d AS (SELECT genre_id, regexp_replace(name, '[^\\x00-\\x7F]', '', 'g') AS name
      FROM ({GENRE_DICTIONARY_SQL}) WHERE lang = 'en-US'),
e AS (SELECT h.query, h.hit_id, g.pos, g.gid FROM h,
        LATERAL (SELECT unnest(coalesce(h.genre_ids, []::INTEGER[])) AS gid,
                        unnest(range(len(coalesce(h.genre_ids, []::INTEGER[])))) AS pos) g)
SELECT h.query, h.hit_id,
       coalesce((SELECT list(d.name ORDER BY e.pos) FROM e JOIN d ON d.genre_id = e.gid
                 WHERE e.query = h.query), []::VARCHAR[]) AS genre_names,
       CAST((SELECT count(*) FROM e WHERE e.query = h.query
             AND NOT EXISTS (SELECT 1 FROM d WHERE d.genre_id = e.gid)) AS INTEGER) AS n_unknown
FROM h
"""


def decode_search_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """English genre names of each search hit's genre ids, counting ids the dictionary lacks."""
    searches, genre_lists = tables(spark, data_dir, "title_searches", "genre_lists")
    hits = RP.first_search_hits(searches).where(F.col("hit_id").isNotNull())
    return decode_genres(hits, RP.genre_dictionary(genre_lists))


SEARCH_HIT_IN_CATALOG_SQL = f"""
WITH h AS (SELECT * FROM ({FIRST_SEARCH_HITS_SQL}) WHERE hit_id IS NOT NULL),
m AS (SELECT meta_id, min(movie_id) AS movie_id FROM movie_links WHERE meta_id IS NOT NULL GROUP BY meta_id)
SELECT h.query, h.hit_id, m.movie_id IS NOT NULL AS in_catalog, m.movie_id
FROM h LEFT JOIN m ON m.meta_id = h.hit_id
"""


def hits_in_catalog(hits: DataFrame, links: DataFrame) -> DataFrame:
    by_meta = links.where(F.col("meta_id").isNotNull()).groupBy("meta_id").agg(F.min("movie_id").alias("movie_id"))
    return hits.join(by_meta, hits["hit_id"] == by_meta["meta_id"], "left").select(
        "query", "hit_id", F.col("movie_id").isNotNull().alias("in_catalog"), "movie_id"
    )


def search_hit_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag search hits whose service id is already linked to a catalog movie."""
    searches, links = tables(spark, data_dir, "title_searches", "movie_links")
    hits = RP.first_search_hits(searches).where(F.col("hit_id").isNotNull())
    return hits_in_catalog(hits, links)


# ---------------------------------------------------------------- request URLs
DEFAULT_ID_TEMPLATE = "https://api.example/3/find/{key}?external_source=imdb_id"
DEFAULT_SEARCH_TEMPLATE = "https://api.example/3/search/movie?query={query}"


def lookup_request_urls(
    spark: SparkSession, data_dir: str, id_template: str = DEFAULT_ID_TEMPLATE,
    search_template: str = DEFAULT_SEARCH_TEMPLATE,
) -> DataFrame:
    """Request URL per external id and per search query, for an offline fetcher."""
    links, searches = tables(spark, data_dir, "movie_links", "title_searches")
    ids = links.select("ext_id").where(F.col("ext_id").isNotNull()).distinct().select(
        F.lit("find").alias("kind"), F.concat(F.lit("tt"), pad_ext_id(F.col("ext_id"))).alias("key")
    ).withColumn("url", F.replace(F.lit(id_template), F.lit("{key}"), F.col("key")))
    queries = searches.select("query").distinct().select(
        F.lit("search").alias("kind"), F.col("query").alias("key")
    ).withColumn("url", F.replace(F.lit(search_template), F.lit("{query}"), form_encode(F.col("key"))))
    return ids.unionByName(queries)


# ---------------------------------------------------------------- resolve_titles
def resolve_queries(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Best catalog movie per query by distinct shared words; no shared word gives null and 0.

    Ties go to fewer distinct name words, then the smaller movie id. Scoring
    runs blockwise (``operators.textmatch``), so a word common to much of the
    catalog never pairs every query with every movie in one task.
    """
    q = queries.select("query", word_tokens(F.col("query")).alias("toks"))
    m = catalog.select("movie_id", word_tokens(F.col("name")).alias("toks"))
    best = best_word_match(q, m)
    return queries.join(best, "query", "left").select(
        "query", "movie_id", F.coalesce(F.col("shared"), F.lit(0)).cast("int").alias("shared")
    )


RESOLVE_TITLES_SQL = r"""
WITH q AS (SELECT DISTINCT query FROM title_searches),
qt AS (SELECT DISTINCT query, t FROM (
         SELECT query, unnest(regexp_split_to_array(lower(query), '[^\p{L}\p{N}]+')) AS t FROM q) x
       WHERE t <> ''),
c AS (""" + LOAD_CATALOG_SQL + r"""),
mt AS (SELECT DISTINCT movie_id, t FROM (
         SELECT movie_id, unnest(regexp_split_to_array(lower(name), '[^\p{L}\p{N}]+')) AS t FROM c) y
       WHERE t <> ''),
mn AS (SELECT movie_id, count(*) AS n FROM mt GROUP BY movie_id),
s AS (SELECT qt.query, mt.movie_id, count(*) AS shared FROM qt JOIN mt ON qt.t = mt.t GROUP BY qt.query, mt.movie_id),
b AS (SELECT s.query, s.movie_id, s.shared,
             row_number() OVER (PARTITION BY s.query ORDER BY s.shared DESC, mn.n, s.movie_id) AS rn
      FROM s JOIN mn ON mn.movie_id = s.movie_id)
SELECT q.query, b.movie_id, CAST(coalesce(b.shared, 0) AS INTEGER) AS shared
FROM q LEFT JOIN b ON b.query = q.query AND b.rn = 1
"""


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve free-text title queries to one catalog movie by shared words."""
    searches, movies = tables(spark, data_dir, "title_searches", "movies")
    return resolve_queries(searches.select("query").distinct(), parse_catalog(movies))


# ---------------------------------------------------------------- poster catalog
def poster_entries_of(parsed: DataFrame, lookups: DataFrame, prefix: str = RP.DEFAULT_POSTER_PREFIX) -> DataFrame:
    """Distinct export ext ids with padded key, genre list, poster URL and TV-fallback flag."""
    base = genres_by_external_id_of(parsed)
    urls = RP.poster_urls(lookups, prefix).select("ext_id", "poster_url", "tv_fallback")
    return base.join(urls, "ext_id", "left")


def poster_catalog_of(parsed: DataFrame, lookups: DataFrame, prefix: str = RP.DEFAULT_POSTER_PREFIX) -> DataFrame:
    """:func:`poster_entries_of` plus a gap-free index in ascending key order."""
    entries = poster_entries_of(parsed, lookups, prefix)
    idx = dense_index(entries.select("ext_key"), "ext_key")
    return entries.join(idx, "ext_key").select(
        "ext_key", "ext_id", "genres", "poster_url", "tv_fallback", F.col("idx").cast("long")
    )


def build_poster_catalog(
    spark: SparkSession, data_dir: str, run_id: str | None = None, prefix: str = RP.DEFAULT_POSTER_PREFIX
) -> DataFrame:
    """Poster index job: build the catalog from the export and lookups, store it, reload it."""
    export, lookups = tables(spark, data_dir, "review_export", "poster_lookups")
    out = output_path(spark, "poster_catalog", run_id)
    poster_catalog_of(RX.parse_review_export(export), lookups, prefix).write.parquet(out)
    return spark.read.parquet(out)



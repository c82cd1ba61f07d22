"""Export parsing and service-reply jobs against SQL and brute-force Python versions."""

from __future__ import annotations

import csv
import re
import urllib.parse

import pytest

from reelwise.plans import metadata as MD
from tests.conftest import assert_matches_sql, duck, rows_of

SQL_CASES = [
    (MD.poster_urls, MD.POSTER_URLS_SQL),
    (MD.first_search_hits, MD.FIRST_SEARCH_HITS_SQL),
    (MD.genre_dictionary, MD.GENRE_DICTIONARY_SQL),
    (MD.search_hit_in_catalog, MD.SEARCH_HIT_IN_CATALOG_SQL),
]

HEADER = "userId,movieId,rating,timestamp,title,genres,extId,metaId"


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def _strict_record(text: str):
    """Brute-force reading of one export line by the documented rules."""
    if not re.fullmatch(r'(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*)){7}', text):
        return None
    fields = next(csv.reader([text], quotechar='"', doublequote=True, strict=True))
    if len(fields) != 8:
        return None
    user, movie, rating, ts, title, genres, ext, meta = fields
    integer = re.compile(r"-?[0-9]+")
    number = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
    if not all(integer.fullmatch(x) for x in (user, movie, ts, ext)):
        return None
    if not number.fullmatch(rating) or not (meta == "" or integer.fullmatch(meta)):
        return None
    return int(user), int(movie), float(rating), int(ts), title, genres, int(ext), (int(meta) if meta else None)


def _brute_force(data_dir):
    con = duck(data_dir)
    good, bad = [], []
    for line_no, raw in con.sql("SELECT line_no, line FROM review_export").fetchall():
        text = bytes(raw).decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        if text.strip() == "" or text == HEADER:
            continue
        rec = _strict_record(text)
        if rec is None:
            bad.append((line_no, text))
        else:
            good.append((line_no, *rec))
    return good, bad


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_review_export_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    good, bad = _brute_force(data_dir)
    parsed = MD.parse_review_export(spark, data_dir)
    got = sorted(
        (r.line_no, r.user_id, r.movie_id, r.rating, int(r.rated_at.timestamp()), r.title, r.genres, r.ext_id, r.meta_id)
        for r in parsed.collect()
    )
    assert got == sorted(good)
    rejects = sorted((r.line_no, r.text) for r in MD.review_export_rejects(spark, data_dir).collect())
    assert rejects == sorted(bad)


def test_padded_ids_and_genres(spark, sf001):
    good, _ = _brute_force(sf001)
    ids = {}
    for rec in good:
        ids.setdefault(rec[7], []).append(rec)
    expected = sorted(((e, str(e).zfill(7), len(v)) for e, v in ids.items()), key=repr)
    assert rows_of(MD.padded_external_ids(spark, sf001)) == expected
    expected_genres = sorted(
        ((str(e).zfill(7), tuple(min(v)[6].encode("ascii", "ignore").decode().split("|"))) for e, v in ids.items()),
        key=repr,
    )
    assert rows_of(MD.genres_by_external_id(spark, sf001)) == expected_genres


def test_lookup_request_urls_form_encoding(spark, sf001):
    rows = {(r.kind, r.key): r.url for r in MD.lookup_request_urls(spark, sf001).collect()}
    for (kind, key), url in rows.items():
        if kind == "search":
            enc = urllib.parse.quote_plus(key, safe="*").replace("~", "%7E")
            assert url == MD.DEFAULT_SEARCH_TEMPLATE.replace("{query}", enc)
        else:
            assert key.startswith("tt") and len(key) >= 9
            assert url == MD.DEFAULT_ID_TEMPLATE.replace("{key}", key)


def _tokens(s):
    return {t for t in re.split(r"[^\w]|_", s.lower()) if t}


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_resolve_titles_matches_brute_force(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    con = duck(sf001)
    queries = [q for (q,) in con.sql("SELECT DISTINCT query FROM title_searches").fetchall()]
    names = {r.movie_id: r.name for r in MD.parse_catalog(spark.read.parquet(f"{sf001}/movies.parquet")).collect()}
    expected = []
    for q in queries:
        qt = _tokens(q)
        best = None
        for mid, name in names.items():
            nt = _tokens(name)
            s = len(qt & nt)
            if s == 0:
                continue
            key = (-s, len(nt), mid)
            if best is None or key < best:
                best = key
        expected.append((q, best[2], -best[0]) if best else (q, None, 0))
    assert rows_of(MD.resolve_titles(spark, sf001)) == sorted(expected, key=repr)


def test_decode_search_genres(spark, sf001):
    con = duck(sf001)
    dictionary = dict(
        (r.genre_id, r.name) for r in MD.genre_dictionary(spark, sf001).collect() if r.lang == "en-US"
    )
    hits = MD.first_search_hits(spark, sf001).where("hit_id IS NOT NULL").collect()
    expected = []
    for h in hits:
        ids = h.genre_ids or []
        names = [dictionary[i].encode("ascii", "ignore").decode() for i in ids if i in dictionary]
        expected.append((h.query, h.hit_id, tuple(names), sum(1 for i in ids if i not in dictionary)))
    assert rows_of(MD.decode_search_genres(spark, sf001)) == sorted(expected, key=repr)
    assert con is not None


def test_build_poster_catalog(spark, sf001):
    cat = MD.build_poster_catalog(spark, sf001).collect()
    keys = sorted(r.ext_key for r in cat)
    assert [r.idx for r in sorted(cat, key=lambda r: r.ext_key)] == list(range(len(keys)))
    assert len(set(keys)) == len(keys)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_search_genres_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(MD.decode_search_genres(spark, data_dir), data_dir, MD.DECODE_SEARCH_GENRES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_resolve_titles_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(MD.resolve_titles(spark, data_dir), data_dir, MD.RESOLVE_TITLES_SQL)

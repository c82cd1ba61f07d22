"""Plain-file readers: quoting, extra fields, Latin-1 and image folders."""

from __future__ import annotations

from reelwise.plans.catalog import parse_catalog
from reelwise.sources import files as FS
from tests.test_posters import make_png, rule

MOVIES = '''movieId,title,genres
1,"Lantern, The (1999)",Drama|Comedy
2,"Say ""Hi"", Bob (2001)",Comedy
3,Café Nord (2010),Drama
4,Café Nord (2010),Horror
'''

RATINGS = '''userId,movieId,rating,extra
1,1,4.0,100
1,2,0.5,101
2,1,5.0,102
2,3,4.0,103
3,1,3.0,104
3,9,2.0,105
'''


def test_movies_and_ratings_csv(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(MOVIES, encoding="utf-8")
    (tmp_path / "ratings.csv").write_text(RATINGS, encoding="utf-8")
    movies = {r.movie_id: r for r in FS.read_movies_csv(spark, str(tmp_path / "movies.csv")).collect()}
    assert movies[1].title == "Lantern, The (1999)"
    assert movies[2].title == 'Say "Hi", Bob (2001)'
    assert movies[3].title == "Café Nord (2010)" and movies[4].genres == "Horror"
    ratings = FS.read_ratings_csv(spark, str(tmp_path / "ratings.csv")).collect()
    assert [(r.user_id, r.movie_id, r.rating) for r in ratings][:2] == [(1, 1, 4.0), (1, 2, 0.5)]
    assert len(ratings) == 6
    names = {r.movie_id: (r.name, r.year) for r in parse_catalog(FS.read_movies_csv(spark, str(tmp_path / "movies.csv"))).collect()}
    assert names[1] == ("Lantern, The", 1999)


def test_latin1_reviews_round_trip(spark, tmp_path):
    text = ('userId,movieId,rating,timestamp,title,genres,extId,metaId\n'
            '7,3,4.5,1000000000,"Café, Le (1990)",Drama,12345,\n')
    (tmp_path / "df.csv").write_bytes(text.encode("latin-1"))
    (r,) = FS.read_reviews_csv(spark, str(tmp_path / "df.csv")).collect()
    assert r.title == "Café, Le (1990)" and r.ext_id == 12345 and r.meta_id is None and r.rating == 4.5


def test_links_and_literal_rows(spark, tmp_path):
    (tmp_path / "links.csv").write_text("movieId,imdbId,tmdbId\n1,114709,862\n2,113497,\n")
    links = sorted(FS.read_links_csv(spark, str(tmp_path / "links.csv")).collect())
    assert [tuple(x) for x in links] == [(1, 114709, 862), (2, 113497, None)]
    rows = FS.ratings_from_rows(spark, [(0, 260, 4.0), (0, 1, 3.0)]).collect()
    assert [tuple(x) for x in rows] == [(0, 260, 4.0), (0, 1, 3.0)]


def test_image_folder_gives_bgr(spark, tmp_path):
    folder = tmp_path / "posters"
    folder.mkdir()
    (folder / "0000001.png").write_bytes(make_png(2, 1, 2, lambda x, y, c: [[1, 2, 3], [4, 5, 6]][x][c]))
    (folder / "0000002.png").write_bytes(make_png(3, 4, 2, rule(2)))
    got = {r.ext_key: r for r in FS.read_image_folder(spark, str(folder)).collect()}
    assert bytes(got["0000001"].bgr) == bytes([3, 2, 1, 6, 5, 4])
    assert (got["0000002"].height, got["0000002"].width, got["0000002"].n_channels) == (4, 3, 3)

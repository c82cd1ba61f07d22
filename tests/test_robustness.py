"""Single odd inputs don't end jobs, and stored tables follow their inputs. All input is made up."""

from __future__ import annotations

import os
import shutil

from reelwise.operators.stored import fingerprint
from reelwise.session import job_path

RATINGS = "user_id long, movie_id long, rating double, rated_at timestamp"


def test_replaced_nested_file_is_noticed(spark, tmp_path):
    nested = tmp_path / "table" / "part=1"
    nested.mkdir(parents=True)
    (nested / "a").write_text("one")
    os.utime(nested / "a", (1, 1))
    before = fingerprint(spark, str(tmp_path / "table"))
    assert fingerprint(spark, str(tmp_path / "table")) == before
    (nested / "a").write_text("two")
    assert fingerprint(spark, str(tmp_path / "table")) != before


def test_folders_with_similar_paths_stay_apart(spark):
    assert job_path(spark, "x", "/a/b") != job_path(spark, "x", "/a_b")

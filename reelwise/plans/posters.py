"""Poster index jobs: decode files, fill gaps, network inputs, stored vectors, coverage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ids import pad_ext_id
from reelwise.operators import images as IM
from reelwise.operators.patches import TABLE, PatchNetwork, fit_patch_network
from reelwise.operators.stored import fingerprint, stored_table
from reelwise.plans.common import tables
from reelwise.plans.metadata import hits_in_catalog, padded_external_ids_of, poster_entries_of
from reelwise.session import output_path
from reelwise.sources import replies as RP
from reelwise.sources import review_export as RX
from reelwise.sources.tables import table_path


def decode_poster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poster file keyed by its padded external id, whether it decodes, and its size."""
    (files,) = tables(spark, data_dir, "poster_files")
    return IM.inspect_files(files).select("path", "ext_key", "valid", "width", "height", "n_channels")


def _catalog(spark, data_dir):
    """Poster-catalog entries (key, URL, fallback flag); the dense index is not needed here."""
    export, lookups = tables(spark, data_dir, "review_export", "poster_lookups")
    return poster_entries_of(RX.parse_review_export(export), lookups)


def poster_images_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """One image per poster-catalog entry (entries are the export's distinct padded ids)."""
    export, files = tables(spark, data_dir, "review_export", "poster_files")
    entries = padded_external_ids_of(RX.parse_review_export(export)).select("ext_key")
    return IM.poster_images(entries, files)


def fill_missing_posters(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One RGB image per poster-catalog entry, stored; entries without a file get a flagged placeholder."""
    out = output_path(spark, "poster_images", run_id)
    poster_images_of(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


def resize_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each real poster as a 224 x 224 RGB float tensor by nearest-neighbour sampling."""
    real = poster_images_of(spark, data_dir).where(~F.col("is_placeholder"))
    return IM.resized_tensors(real, normalise=False)


def normalize_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resized posters in the network's input form: B, G, R minus fixed channel means."""
    real = poster_images_of(spark, data_dir).where(~F.col("is_placeholder"))
    return IM.resized_tensors(real, normalise=True)


def image_network(spark: SparkSession, data_dir: str) -> Callable[[], PatchNetwork]:
    """Factory of the image network learned from the downloaded posters, once per content of their table."""
    (files,) = tables(spark, data_dir, "poster_files")

    def learn() -> DataFrame:
        real = IM.decode_files(files).where(F.col("valid") & F.col("pixels").isNotNull())
        return spark.createDataFrame(fit_patch_network(real).rows(), TABLE).coalesce(1)

    table = stored_table(spark, ["image_network", fingerprint(spark, table_path(data_dir, "poster_files"))], learn)
    network = PatchNetwork.load(table)
    return lambda: network


def embed_poster_files(spark: SparkSession, data_dir: str, model_factory: Callable | None = None,
                       run_id: str | None = None) -> DataFrame:
    """A flat feature vector for every linked, exported or downloaded poster, stored.

    Ids without a usable file get the vector of a placeholder, and are flagged.
    ``model_factory`` (see ``images.embed_images``) stands in for the network
    learned from the posters, for instance to run a pretrained one.
    """
    export, links, files = tables(spark, data_dir, "review_export", "movie_links", "poster_files")
    entries = (
        padded_external_ids_of(RX.parse_review_export(export)).select("ext_key")
        .union(links.select(pad_ext_id(F.col("ext_id"))))
        .union(files.select(IM.file_key(F.col("path"))))
        .distinct()
    )
    out = output_path(spark, "poster_embeddings", run_id)
    IM.embed_images(IM.chosen_files(entries, files), model_factory or image_network(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def embed_query_poster(spark: SparkSession, data_dir: str, model_factory: Callable | None = None) -> DataFrame:
    """Embed the downloaded poster of each searched movie that is not in the catalog.

    The file is named after the poster path of the search hit; of several
    downloads the newest usable one counts. Searches without one get the flagged
    placeholder's vector.
    """
    searches, links, files = tables(spark, data_dir, "title_searches", "movie_links", "search_poster_files")
    hits = RP.first_search_hits(searches).where(F.col("hit_id").isNotNull())
    new = hits_in_catalog(hits, links).where(~F.col("in_catalog")).select("query")
    name = F.regexp_replace(F.regexp_replace("poster_path", "^/", ""), r"\.jpg$", "")
    # No file name holds a slash, so hits without a poster path find no file.
    wanted = hits.join(new, "query", "left_semi").select("query", "hit_id", F.coalesce(name, F.lit("/")).alias("ext_key"))
    vectors = IM.embed_images(IM.chosen_files(wanted, files), model_factory or image_network(spark, data_dir))
    return wanted.join(vectors, "ext_key").select("query", "hit_id", "path", "is_placeholder", "features")


def catalog_poster_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ext_id, features) of each linked external id with a usable poster file, embedded once and stored."""
    links, files = tables(spark, data_dir, "movie_links", "poster_files")
    ids = links.select("ext_id", pad_ext_id(F.col("ext_id")).alias("ext_key")).distinct()

    def embed() -> DataFrame:
        real = IM.chosen_files(ids, files).where("path IS NOT NULL")
        return IM.embed_images(real, image_network(spark, data_dir)).join(ids, "ext_key").select("ext_id", "features")

    content = fingerprint(spark, table_path(data_dir, "movie_links"), table_path(data_dir, "poster_files"))
    return stored_table(spark, ["poster_index", content], embed)


# ---------------------------------------------------------------- stored vectors
VALIDATE_POSTER_VECTORS_SQL = """
SELECT ext_id, model, extracted_at,
       CASE WHEN features IS NULL THEN 'null'
            WHEN len(features) <> 64 THEN 'wrong_length'
            WHEN len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
            WHEN len(list_filter(features, lambda x: x <> 0)) = 0 THEN 'zero'
            ELSE 'ok' END AS status
FROM poster_vectors
"""

LATEST_POSTER_VECTORS_SQL = f"""
WITH v AS ({VALIDATE_POSTER_VECTORS_SQL.replace("SELECT ext_id, model, extracted_at,", "SELECT ext_id, model, extracted_at, features,")})
SELECT ext_id, model, extracted_at, features FROM (
  SELECT *, row_number() OVER (PARTITION BY ext_id ORDER BY extracted_at DESC, model DESC) AS rn
  FROM v WHERE status = 'ok') t
WHERE rn = 1
"""

VECTOR_LENGTH = 64


def vector_status(features, length: int = VECTOR_LENGTH):
    inf = F.lit(float("inf"))
    bad = F.exists(features, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == inf))
    return (
        F.when(features.isNull(), F.lit("null"))
        .when(F.size(features) != length, F.lit("wrong_length"))
        .when(bad, F.lit("non_finite"))
        .when(F.forall(features, lambda x: x == 0.0), F.lit("zero"))
        .otherwise(F.lit("ok"))
    )


def validated_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("status", vector_status(F.col("features")))


def latest_vectors(vectors: DataFrame) -> DataFrame:
    """Newest ok vector per ext_id (ties: greater model name)."""
    ok = validated_vectors(vectors).where(F.col("status") == "ok")
    best = ok.groupBy("ext_id").agg(
        F.max(F.struct("extracted_at", "model", "features")).alias("_b")
    )
    return best.select("ext_id", "_b.model", "_b.extracted_at", "_b.features")


def validate_poster_vectors(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Label each stored poster vector 'ok' or its first defect; quarantine the defective rows."""
    (vectors,) = tables(spark, data_dir, "poster_vectors")
    checked = validated_vectors(vectors)
    out = output_path(spark, "poster_vector_quarantine", run_id)
    checked.where(F.col("status") != "ok").write.parquet(out)
    return checked.select("ext_id", "model", "extracted_at", "status")


def latest_poster_vectors(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One usable feature vector per external id, stored as the similarity feature table."""
    (vectors,) = tables(spark, data_dir, "poster_vectors")
    out = output_path(spark, "poster_features", run_id)
    latest_vectors(vectors).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- coverage
def poster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the poster index: URLs, TV fallbacks, usable files, placeholders, vectors."""
    files, vectors = tables(spark, data_dir, "poster_files", "poster_vectors")
    catalog = _catalog(spark, data_dir)
    usable = IM.inspect_files(files).where(F.col("valid")).select("ext_key").distinct().withColumn("_file", F.lit(True))
    with_vec = latest_vectors(vectors).select("ext_id").withColumn("_vec", F.lit(True))
    flags = catalog.join(usable, "ext_key", "left").join(with_vec, "ext_id", "left")
    return flags.agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("poster_url").isNotNull()).alias("n_url"),
        F.count_if(F.coalesce(F.col("tv_fallback"), F.lit(False))).alias("n_tv"),
        F.count_if(F.col("_file").isNotNull()).alias("n_file"),
        F.count_if(F.col("_file").isNull()).alias("n_placeholder"),
        F.count_if(F.col("_vec").isNotNull()).alias("n_vector"),
    )

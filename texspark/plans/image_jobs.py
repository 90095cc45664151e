"""Jobs over the image tables of a table folder.

Each job takes a session and a folder of Parquet tables and returns a
DataFrame; jobs that also write tables put them in a fresh folder under the
session's checkpoint folder.  ``image_frames`` holds decoded frames;
``image_files`` holds a binary listing of the scan collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from texspark.operators import features, glcm, images
from texspark.session import read_table, scratch_dir
from texspark.sources import bronze, decode, files as filesrc

# Root under which the listed scan collections sit, as written in the listing's paths.
COLLECTIONS_ROOT = "file:/data/mri"


def frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_frames")


def image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_files")


# ------------------------------------------------------------ frame transforms

def to_grayscale(spark, tables_dir):
    return images.to_grayscale(frames(spark, tables_dir))


def quantize_minmax(spark, tables_dir):
    return images.quantize_minmax(frames(spark, tables_dir))


def quantize_fixed(spark, tables_dir):
    return images.quantize_fixed(frames(spark, tables_dir))


def local_entropy(spark, tables_dir):
    return images.local_entropy(frames(spark, tables_dir))


def gaussian_smooth(spark, tables_dir):
    return images.gaussian_smooth(frames(spark, tables_dir))


def sobel_edges(spark, tables_dir):
    return images.sobel_edges(frames(spark, tables_dir))


def prewitt_edges(spark, tables_dir):
    return images.prewitt_edges(frames(spark, tables_dir))


def gabor_response(spark, tables_dir):
    return images.gabor_response(frames(spark, tables_dir))


def hessian_eigenvalue(spark, tables_dir):
    return images.hessian_eigenvalue(frames(spark, tables_dir))


def filter_bank(spark, tables_dir):
    return images.filter_bank(frames(spark, tables_dir))


def plane_stats(spark, tables_dir):
    return images.plane_stats(frames(spark, tables_dir))


# ------------------------------------------------------------ co-occurrence

def glcm_counts(spark, tables_dir):
    return glcm.glcm_counts(frames(spark, tables_dir))


def glcm_contrast(spark, tables_dir):
    return glcm.glcm_property(frames(spark, tables_dir), "contrast")


def glcm_dissimilarity(spark, tables_dir):
    return glcm.glcm_property(frames(spark, tables_dir), "dissimilarity")


def glcm_homogeneity(spark, tables_dir):
    return glcm.glcm_property(frames(spark, tables_dir), "homogeneity")


def glcm_asm(spark, tables_dir):
    return glcm.glcm_property(frames(spark, tables_dir), "asm")


def glcm_energy(spark, tables_dir):
    return glcm.glcm_property(frames(spark, tables_dir), "energy")


def glcm_correlation(spark, tables_dir):
    return glcm.glcm_property(frames(spark, tables_dir), "correlation")


def glcm_angle_summary(spark, tables_dir):
    return glcm.glcm_angle_summary(frames(spark, tables_dir))


def class_texture_profile(spark, tables_dir):
    return glcm.class_texture_profile(frames(spark, tables_dir))


def silver_features_from_frames(spark, tables_dir):
    return features.extract_features(frames(spark, tables_dir), "silver")


def extract_serving_features(spark, tables_dir):
    return features.extract_features(frames(spark, tables_dir), "serving")


def extract_store_features(spark, tables_dir):
    return features.extract_features(frames(spark, tables_dir), "store")


# ------------------------------------------------------------ image files

def scan_image_folders(spark, tables_dir):
    return filesrc.scan_image_folders(image_files(spark, tables_dir), COLLECTIONS_ROOT)


def filter_image_files(spark, tables_dir):
    return filesrc.filter_image_files(image_files(spark, tables_dir), COLLECTIONS_ROOT)


def derive_id_and_label(spark, tables_dir):
    return filesrc.derive_id_and_label(image_files(spark, tables_dir), COLLECTIONS_ROOT)


def duplicate_image_ids(spark, tables_dir):
    return filesrc.duplicate_image_ids(image_files(spark, tables_dir), COLLECTIONS_ROOT)


def encode_requests(spark, tables_dir):
    return filesrc.encode_requests(image_files(spark, tables_dir), COLLECTIONS_ROOT)


def decode_images(spark, tables_dir):
    cf = filesrc.class_files(image_files(spark, tables_dir), COLLECTIONS_ROOT)
    path = scratch_dir(spark, "decoded")
    with decode.decoded_payloads(cf, "path", "content") as decoded:
        decode.decode_report(cf, decoded).write.parquet(path)
    return spark.read.parquet(path)


def corrupt_image_quarantine(spark, tables_dir):
    """Class files that do not decode, written to a quarantine table and returned."""
    cf = filesrc.class_files(image_files(spark, tables_dir), COLLECTIONS_ROOT)
    path = scratch_dir(spark, "quarantine")
    with decode.decoded_payloads(cf, "path", "content") as decoded:
        quarantine(cf, decoded.where("decodable")).write.parquet(path)
    return spark.read.parquet(path)


def quarantine(class_files: DataFrame, good: DataFrame) -> DataFrame:
    """Class files whose path is not among the ``good`` ones, with the reason."""
    return (class_files.select("path", "length").join(good.select("path"), "path", "left_anti")
            .select("path", "length",
                    F.when(F.col("length") == 0, "empty").otherwise("undecodable").alias("reason")))


def write_silver(files: DataFrame, root: str, path: str) -> DataFrame:
    """Write the silver table of a file listing and read it back.

    One row per decodable class file: its path as ``origin``, image_id, label
    and 168 features.
    """
    spark = files.sparkSession
    with decode.decoded_payloads(filesrc.class_files(files, root), "path", "content") as decoded:
        # Id and label are re-derived from the path, so no join back is needed.
        keyed = (filesrc.with_path_parts(decoded.where("decodable"), root)
                 .withColumn("image_id", filesrc.stem_of(F.col("name")))
                 .withColumn("label", filesrc.label_of(F.col("label_dir")).cast("long"))
                 .withColumnRenamed("path", "origin"))
        (features.extract_features(keyed, "silver", carry=("origin", "image_id", "label"))
         .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def extract_silver_features(spark, tables_dir):
    """Files to the silver table, written to a fresh folder and returned."""
    return write_silver(image_files(spark, tables_dir), COLLECTIONS_ROOT, scratch_dir(spark, "silver")).drop("origin")


def ingest_bronze_images(spark, tables_dir):
    """First ingest into an empty bronze table; returns the stored destinations."""
    base = scratch_dir(spark, "bronze")
    return bronze.ingest_bronze(image_files(spark, tables_dir), COLLECTIONS_ROOT,
                                f"{base}/bronze", f"{base}/status")


# ------------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what the listing jobs return, over tables
# registered under their own names; tests compare the jobs with them.

_CLASS_PATH = r"^file:/data/mri/([^/]+)/(yes|no)/([^/]+)$"

SCAN_IMAGE_FOLDERS_SQL = f"""
SELECT path,
       regexp_extract(path, '{_CLASS_PATH}', 1) AS collection,
       regexp_extract(path, '{_CLASS_PATH}', 2) AS label_dir,
       regexp_extract(path, '{_CLASS_PATH}', 3) AS name
FROM image_files
WHERE regexp_matches(path, '{_CLASS_PATH}')
"""

_CLASS_FILES_SQL = f"""
SELECT path, collection, label_dir, name,
       lower(regexp_extract(name, '\\.([^.]*)$', 1)) AS extension,
       regexp_extract(name, '^(.*)\\.[^.]*$', 1) AS image_id,
       CASE label_dir WHEN 'yes' THEN 1 ELSE 0 END AS label
FROM ({SCAN_IMAGE_FOLDERS_SQL}) f
WHERE strpos(name, '.') > 0
  AND lower(regexp_extract(name, '\\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff')
"""

FILTER_IMAGE_FILES_SQL = f"SELECT path, extension FROM ({_CLASS_FILES_SQL}) c"

DERIVE_ID_AND_LABEL_SQL = f"SELECT path, image_id, CAST(label AS INTEGER) AS label FROM ({_CLASS_FILES_SQL}) c"

DUPLICATE_IMAGE_IDS_SQL = f"""
SELECT image_id, count(*) AS files, CAST(count(DISTINCT label) AS INTEGER) AS labels,
       count(DISTINCT collection) AS collections
FROM ({_CLASS_FILES_SQL}) c
GROUP BY image_id
HAVING count(*) >= 2
"""

ENCODE_REQUESTS_SQL = f"""
SELECT s.path, s.collection,
       row_number() OVER (PARTITION BY s.collection
                          ORDER BY CASE WHEN s.label_dir = 'yes' THEN 0 ELSE 1 END, s.path) AS seq,
       CASE WHEN s.label_dir = 'yes' THEN 'tumor' ELSE 'no_tumor' END AS true_label,
       base64(f.content) AS image_base64,
       '{{"image_base64":"' || base64(f.content) || '"}}' AS body
FROM ({SCAN_IMAGE_FOLDERS_SQL}) s JOIN image_files f ON f.path = s.path
"""

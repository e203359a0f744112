"""Rating-file scans: lines to positional fields, and manifest-driven multi-file reads.

A rating "file" is any DataFrame of ``(file_path, line_no, line)`` rows: the rating_lines
table, or text files read with :func:`tessera.sources.text_files.read_text_files`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import ratings as R
from tessera.functions.text import strip_one_cr

log = logging.getLogger(__name__)


def delimited_scan(lines: DataFrame) -> DataFrame:
    """Split rating lines at every comma into positional text fields.

    One trailing CR is dropped and empty lines are skipped. user_id, movie_id and
    rating_raw are fields 1-3 as exact text (null when missing, '' when empty); later
    fields are ignored; n_fields counts every part, empty ones too.
    """
    parts = R.fields("line")
    return (lines
            .where(strip_one_cr("line") != F.lit(""))
            .select("file_path", "line_no", parts.alias("_f"))
            .select("file_path", "line_no",
                    R.field("_f", 1).alias("user_id"),
                    R.field("_f", 2).alias("movie_id"),
                    R.field("_f", 3).alias("rating_raw"),
                    F.size("_f").alias("n_fields")))


def nonblank_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """Non-empty lines (after one trailing CR is dropped) with their field array ``_f``."""
    return (lines.where(strip_one_cr("line") != F.lit(""))
            .select(*keep, R.fields("line").alias("_f")))


def valid_ratings(lines: DataFrame, *keep: str) -> DataFrame:
    """The clean ratings of a set of lines: ``user_id, movie_id, rating DOUBLE,
    rated_at BIGINT`` (epoch seconds) plus ``keep`` columns, for lines passing the
    half-star rule. Ids stay text."""
    clean = lines.where(R.is_clean_line("line"))
    parts = F.split(strip_one_cr("line"), ",", 4)
    return clean.select(*keep,
                        F.get(parts, 0).alias("user_id"),
                        F.get(parts, 1).alias("movie_id"),
                        F.get(parts, 2).cast("double").alias("rating"),
                        F.get(parts, 3).try_cast("bigint").alias("rated_at"))


def decimal_ratings(lines: DataFrame, *keep: str) -> DataFrame:
    """``user_id, movie_id`` (exact text) and ``rating DOUBLE`` of the lines whose third field is a
    decimal number, plus ``keep`` columns; other lines are skipped."""
    return (lines.select(*keep, R.fields("line").alias("_f"))
            .select(*keep, R.field("_f", 1).alias("user_id"), R.field("_f", 2).alias("movie_id"),
                    R.strict_decimal_rating(R.field("_f", 3)).alias("rating"))
            .where(F.col("rating").isNotNull()))


def listed_paths(manifest_lines: DataFrame) -> DataFrame:
    """The distinct paths that manifest lines name: a run of ``/`` counts as one, empty lines name
    nothing, any other difference is a different path."""
    path = F.regexp_replace("line", "/+", "/")
    return manifest_lines.select(path.alias("path")).where(F.col("path") != F.lit("")).distinct()


def current_ratings(lines: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, rated_at) of each pair's latest valid rating, the larger one if two
    have the same time. Times of more than 18 digits are invalid."""
    timed = lines.where(F.col("line").rlike(r",[0-9]{1,18}\r?\z"))
    latest = F.max(F.struct("rated_at", "rating")).alias("_l")
    return (valid_ratings(timed).groupBy("user_id", "movie_id").agg(latest)
            .select("user_id", "movie_id", "_l.rating", "_l.rated_at"))


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """Manifest entries naming a path (empty manifest lines are ignored)."""
    return manifests.where(F.col("path") != F.lit(""))


def existing_paths(lines: DataFrame) -> DataFrame:
    """Distinct file paths present in a set of lines (a partial aggregate per task first)."""
    return lines.select("file_path").distinct()


def missing_manifest_paths(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct listed paths that name no existing file, compared byte for byte."""
    listed = manifest_entries(manifests).select(F.col("path").alias("file_path")).distinct()
    return listed.join(existing_paths(lines), "file_path", "left_anti")


def warn_missing_paths(manifests: DataFrame, lines: DataFrame) -> int:
    """Log one warning per missing listed path; returns how many paths are missing. The names
    pass through one partition at a time, so any number of them can be listed."""
    total = 0
    for row in missing_manifest_paths(manifests, lines).orderBy("file_path").toLocalIterator():
        log.warning("manifest lists a missing rating file, skipped: %r", row["file_path"])
        total += 1
    return total


def manifest_scan(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Read every rating file listed in the manifests, once per listing.

    Each entry whose path equals a file_path byte for byte emits that file's non-empty
    lines as positional fields; unmatched entries emit nothing. A manifest is a small
    listing, which Spark broadcasts by its size, so the big line table is not shuffled.
    """
    entries = manifest_entries(manifests).select("entry_id", F.col("path").alias("file_path"))
    scanned = nonblank_fields(lines, "file_path", "line_no")
    return (scanned.join(entries, "file_path")
            .select("entry_id", "file_path", "line_no",
                    R.field("_f", 1).alias("user_id"),
                    R.field("_f", 2).alias("movie_id"),
                    R.field("_f", 3).alias("rating_raw")))


def manifest_missing_report(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Every manifest entry naming no existing file, with the likely intended file.

    reason is ``empty`` for an empty path, else ``missing``. near is the existing file
    equal to the path after trailing whitespace/CR are removed and runs of '/' collapse.
    """
    files = existing_paths(lines)
    unmatched = manifests.join(files.withColumnRenamed("file_path", "path"), "path", "left_anti")
    cleaned = F.regexp_replace(F.regexp_replace(F.col("path"), r"[\s\r]+\z", ""), "/+", "/")
    with_key = unmatched.withColumn("_near_key", cleaned)
    return (with_key
            .join(files.select(F.col("file_path").alias("near"),
                               F.col("file_path").alias("_near_key")), "_near_key", "left")
            .select("entry_id", "manifest", "line_no", "path",
                    F.when(F.col("path") == F.lit(""), F.lit("empty"))
                    .otherwise(F.lit("missing")).alias("reason"),
                    "near"))

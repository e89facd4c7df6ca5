"""Read document manifests and resolve each document name to its file and text."""

from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    try_url_decode,
    when,
)

from glossmill.functions import text
from glossmill.functions.cases import is_true
from glossmill.plans.ordering import get_latest_per_group

FILE_VERSION_COLUMNS = ["modified_at", "path"]

# Matches an empty, `.` or `..` path segment, which could allow traversal outside the root folder.
NON_CANONICAL_SEGMENT_PATTERN = r"(?:^|/)\.{0,2}(?:/|\z)"

_URI_PATTERN = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*+):(?://([^/]*+))?+(/.*)"


def _is_non_empty(column: str) -> Column:
    return is_true(col(column) != "")


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Read tab-separated doc_name and path from all files in a folder, adding manifest_file."""
    fields = split("value", "\t")
    return spark.read.text(folder, recursiveFileLookup=True).select(
        get(fields, 0).alias("doc_name"),
        get(fields, 1).alias("path"),
        col("_metadata.file_name").alias("manifest_file"),
    )


def resolve_paths(manifest: DataFrame, root_uri: str) -> DataFrame:
    """Make each `path` under the root relative to it, and add an `is_outside` flag.

    Accepts relative paths (with or without `./`), absolute paths and URIs. Paths that do not
    resolve under the root are left unchanged.
    """
    root, raw_path = urlparse(root_uri), col("path")
    prefix = f"{unquote(root.path).rstrip('/')}/"
    scheme, authority, encoded = (
        regexp_extract(raw_path, _URI_PATTERN, group) for group in (1, 2, 3)
    )
    decoded = coalesce(try_url_decode(replace(encoded, lit("+"), lit("%2B"))), encoded)
    is_same_filesystem = (lower(scheme) == root.scheme) & authority.isin(
        "", root.netloc
    )
    normalized = regexp_replace(
        when(is_same_filesystem, decoded).otherwise(raw_path), r"(?<![^/])\./", ""
    )
    relative = when(
        normalized.startswith(prefix), substr(normalized, lit(len(prefix) + 1))
    )
    resolved = manifest.withColumn("_relative", relative.otherwise(normalized))
    is_outside = _is_non_empty("path") & text.matches(
        "_relative", NON_CANONICAL_SEGMENT_PATTERN
    )
    path = when(is_outside, raw_path).otherwise(col("_relative"))
    return resolved.withColumns({"path": path, "is_outside": is_outside}).drop(
        "_relative"
    )


def get_manifest_entries(manifest: DataFrame) -> DataFrame:
    """Return the distinct (doc_name, path) pairs in which neither field is null or empty."""
    valid_entries = manifest.filter(_is_non_empty("doc_name") & _is_non_empty("path"))
    return valid_entries.select("doc_name", "path").distinct()


def get_document_texts(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Return doc_name, path, modified_at and doc_text for each document with a readable file.

    `files` has path, content and modified_at. If a document has several files, the latest is used.
    """
    versions = get_manifest_entries(manifest).join(
        files.filter(col("content").isNotNull()), "path"
    )
    return get_latest_per_group(versions, ["doc_name"], FILE_VERSION_COLUMNS).select(
        "doc_name",
        "path",
        "modified_at",
        text.document_text("content").alias("doc_text"),
    )


def get_document_status(manifest: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each listed document with path, doc_text and status: ok, missing_file or no_path."""
    doc_names = (
        manifest.filter(_is_non_empty("doc_name"))
        .groupBy("doc_name")
        .agg(bool_or(_is_non_empty("path")).alias("has_path"))
    )
    status = (
        when(col("path").isNotNull(), "ok")
        .when(col("has_path"), "missing_file")
        .otherwise("no_path")
    )
    return doc_names.join(texts.hint("merge"), "doc_name", "left").select(
        "doc_name", "path", "doc_text", status.alias("status")
    )


def get_rejected_manifest_entries(manifest: DataFrame, texts: DataFrame) -> DataFrame:
    """Return manifest entries with a missing field or no document text, with a rejection reason."""
    is_complete = _is_non_empty("doc_name") & _is_non_empty("path")
    incomplete = manifest.filter(~is_complete).withColumn(
        "reason", when(_is_non_empty("doc_name"), "no_path").otherwise("no_name")
    )
    unmatched = manifest.filter(is_complete).join(texts, "doc_name", "left_anti")
    is_outside = col("is_outside") if "is_outside" in manifest.columns else lit(False)
    reason = when(is_outside, "outside_root").otherwise("missing_file")
    return incomplete.unionByName(unmatched.withColumn("reason", reason)).drop(
        "is_outside"
    )

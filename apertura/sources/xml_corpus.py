"""Harvested XML files as rows.

The harvest lays files out as ``.../harvest/<kind>/<repository folder>/<public id>.xml``.  Files arrive as rows of
``(file_id, path, modified_at, length, content)``: the shape of Spark's ``binaryFile`` source plus a harvest record
id.  ``read_xml_folder`` produces that shape from a real folder tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apertura.sources.folder_files import list_files, with_contents

SCAN_COLUMNS = ["file_id", "kind", "folder", "file_name", "pid", "modified_at", "length", "text", "is_empty"]


def decoded_text(content: Column) -> Column:
    """``content`` as UTF-8 text; NULL when the bytes are not valid UTF-8 (whatever the XML declaration says)."""
    raw = content.cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def path_parts(path: Column) -> dict[str, Column]:
    """kind (the segment after ``harvest``), folder (the one before the last), file name and public id."""
    parts = F.split(path, "/")
    harvest_at = F.array_position(parts, "harvest")
    file_name = F.element_at(parts, -1)
    return {
        "kind": F.when(harvest_at > 0, F.try_element_at(parts, (harvest_at + 1).cast("int"))),
        "folder": F.when(F.size(parts) >= 2, F.element_at(parts, -2)),
        "file_name": file_name,
        # only a final ".xml", in any letter case, is removed
        "pid": F.regexp_replace(file_name, r"(?i)\.xml$", ""),
    }


def scan_files(files: DataFrame, keep_content: bool = False) -> DataFrame:
    """One row per input row with folder, public id, decoded text and an empty flag.  Copies are not removed here:
    that needs a shuffle, which callers do on narrow columns or fold into their own key shuffle."""
    parts = path_parts(F.col("path"))
    cols = [
        F.col("file_id"),
        parts["kind"].alias("kind"),
        parts["folder"].alias("folder"),
        parts["file_name"].alias("file_name"),
        parts["pid"].alias("pid"),
        F.col("modified_at"),
        F.col("length"),
        decoded_text(F.col("content")).alias("text"),
        (F.col("length") == 0).alias("is_empty"),
    ]
    if keep_content:
        cols.append(F.col("content"))
    return files.select(*cols)


def xml_corpus_scan(files: DataFrame) -> DataFrame:
    """One row per distinct file id (identical copies collapse), no file dropped, empty files marked."""
    return scan_files(files).dropDuplicates(["file_id"])


def read_xml_folder(spark: SparkSession, root: str) -> DataFrame:
    """Harvested files under ``root`` (any depth, empty ones included) as ``(file_id, path, modified_at, length, content)``.

    The file id is a 64-bit hash of the path and modification time."""
    return with_contents(list_files(spark, root), root).select(
        F.xxhash64("path", "modified_at").alias("file_id"), "path", "modified_at", "length", "content"
    )

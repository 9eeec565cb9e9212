"""Read subscription files and dictionary folders into DataFrames that match the input table schemas."""

import posixpath
import re
from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.entity_types import DICTIONARY_FILES
from namewatch.sources.literals import create_literal_df
from namewatch.storage.filesystem import Location

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_subscription_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return (file_path, file_text) for each path, expanding folders to their *.json files.

    A missing file has null text. A non-UTF-8 file is read as empty, and is therefore treated as invalid JSON.
    """
    locations = {(str(path),): Location(spark, path) for path in paths}
    files = {
        key: location for key, location in locations.items() if not location.is_folder()
    }
    folder_dfs = (
        _read_folder(spark, location, "*.json")
        for key, location in locations.items()
        if key not in files
    )
    contents = reduce(
        DataFrame.unionByName, folder_dfs, _read_files(spark, files, "file_path")
    )
    return contents.withColumn(
        "file_text",
        F.when(~F.is_valid_utf8("file_text"), "").otherwise(F.col("file_text")),
    )


def read_dictionary_folders(
    spark: SparkSession, folders: Iterable[str] | Mapping[str, str]
) -> DataFrame:
    """Return (entities_dir, file_name, file_text) for the dictionary files in each folder.

    `folders` is an iterable of paths or a mapping from entities_dir label to path. A missing folder produces
    no rows, and a missing or non-UTF-8 file has null text.
    """
    paths = (
        folders
        if isinstance(folders, Mapping)
        else {str(path): path for path in folders}
    )
    locations = {label: Location(spark, path) for label, path in paths.items()}
    files = {
        (label, name): folder / name
        for label, folder in locations.items()
        if folder.is_folder()
        for name in DICTIONARY_FILES
    }
    contents = _read_files(spark, files, "entities_dir", "file_name")
    return contents.withColumn("file_text", F.try_validate_utf8("file_text"))


def _read_files(
    spark: SparkSession, files: Mapping[tuple, Location], *key_cols: str
) -> DataFrame:
    """Read a small set of files into one row each, with null text for missing files."""
    existing_files = {key: file for key, file in files.items() if file.is_file()}
    escaped_paths = {file.uri: _escape_glob(file) for file in existing_files.values()}
    contents = spark.read.text(list(escaped_paths.values()), wholetext=True)
    file_listing = (
        (*key, existing_files[key].uri if key in existing_files else None)
        for key in files
    )
    return _with_file_text(file_listing, contents, *key_cols)


def _read_folder(spark: SparkSession, folder: Location, name_pattern: str) -> DataFrame:
    """Read the matching files in a folder into one row each, using a single Spark directory listing."""
    contents = spark.read.text(
        _escape_glob(folder), wholetext=True, pathGlobFilter=name_pattern
    )
    file_listing = (
        (posixpath.join(folder.path, unquote(posixpath.basename(uri))), uri)
        for uri in contents.inputFiles()
    )
    return _with_file_text(file_listing, contents, "file_path")


def _with_file_text(
    file_listing: Iterable[tuple], contents: DataFrame, *key_cols: str
) -> DataFrame:
    """Map (*key_cols, uri) to (*key_cols, file_text). The left join keeps empty files, which the scan skips."""
    listing_df = create_literal_df(
        contents.sparkSession,
        file_listing,
        **dict.fromkeys([*key_cols, "uri"], "string"),
    )
    text = F.when(F.col("uri").isNotNull(), F.coalesce("value", F.lit("")))
    return (
        listing_df.withColumn("uri", _normalize_uri("uri"))
        .join(
            contents.select(
                _normalize_uri("_metadata.file_path").alias("uri"), "value"
            ),
            "uri",
            "left",
        )
        .select(*key_cols, text.alias("file_text"))
    )


def _escape_glob(location: Location) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", location.path)


def _normalize_uri(uri_col: str) -> Column:
    """Collapse the slashes after the scheme, since Hadoop renders the same URI as both file:/a and file:///a."""
    return F.regexp_replace(uri_col, ":/+", ":/")


def write_dictionary_folders(files: DataFrame, root: str) -> dict[str, str]:
    """Write (entities_dir, file_name, file_text) rows as dictionary folders under the new folder `root`.

    Returns a mapping from entities_dir to path. Folders are numbered because names from the data may not be
    safe paths. Executors write the files to a staging folder, and the driver only renames them into place.
    """
    spark = files.sparkSession
    labels = sorted(
        row.entities_dir for row in files.select("entities_dir").distinct().collect()
    )
    folder_ids = create_literal_df(
        spark, enumerate(labels), folder="int32", entities_dir="string"
    )
    staging = Location(spark, root) / "staging"
    (
        files.filter(
            F.col("file_name").isin(*DICTIONARY_FILES) & F.col("file_text").isNotNull()
        )
        .join(folder_ids, "entities_dir")
        .select("folder", "file_name", "file_text")
        .write.partitionBy("folder", "file_name")
        .text(staging.path, compression="none")
    )
    folder_paths = {}
    for folder_id, label in enumerate(labels):
        staged_dir = staging / f"folder={folder_id}"
        target_dir = Location(spark, root) / f"dictionary-{folder_id}"
        target_dir.make_folder()
        for partition in staged_dir.names():
            (part_file,) = (staged_dir / partition).names()
            (staged_dir / partition / part_file).move_to(
                target_dir / partition.removeprefix("file_name=")
            )
        folder_paths[label] = target_dir.path
    return folder_paths

"""Publish the edited gazetteer as the folder of dictionary files that the main job reads."""

from functools import partial
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.entity_types import DICTIONARY_FILES
from namewatch.operators.dictionary import (
    ENTITY_COLUMNS,
    load_folder_dictionary,
    is_name,
    with_entity_columns,
)
from namewatch.plans.concurrency import run_in_parallel
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import with_row_number
from namewatch.sources.files import read_dictionary_folders
from namewatch.storage.filesystem import Location
from namewatch.storage.store import Store

WRITTEN = "written"


def publish_dictionary(entries: DataFrame, path: str) -> DataFrame:
    """Write (entry_id, type_label, raw_name) rows as a dictionary folder that supersedes the previous one.

    Returns (entry_id, entity_type, entity_name, status, file_name, line_no) for every entry. Entries that the file
    format cannot represent are quarantined as no_name, line_break or no_file. The new folder is read back and
    validated against the entries before the commit, so `get_published_folder` returns it only if they match.
    """
    name = F.col("entity_name")
    file_name = F.col("file_name")
    file_by_type = F.create_map(
        *map(F.lit, chain.from_iterable(map(reversed, DICTIONARY_FILES.items())))
    )
    status = (
        F.when(name.isNull() | ~is_name(name), "no_name")
        .when(name.contains("\n") | name.contains("\r"), "line_break")
        .when(file_name.isNull(), "no_file")
        .otherwise(WRITTEN)
    )
    entries_with_file = with_entity_columns(entries).withColumn(
        "file_name", F.try_element_at(file_by_type, "entity_type")
    )
    entries_with_status = materialize(
        entries_with_file.select(
            "entry_id", *ENTITY_COLUMNS, status.alias("status"), "file_name"
        )
    )

    store = Store(entries.sparkSession, path)
    is_written = F.col("status") == WRITTEN
    quarantine = store.replace(
        "quarantine", entries_with_status.filter(~is_written).drop("file_name")
    )
    lines = with_row_number(
        entries_with_status.filter(is_written), ["file_name"], ["entry_id"], "line_no"
    )
    written = store.replace(
        "lines", lines.select(*entries_with_status.columns, "line_no")
    )

    store.notes["folder"] = f"dictionary/{store.version + 1:06d}-{uuid4().hex}"
    folder = Location(store.spark, store.path) / store.notes["folder"]
    run_in_parallel(
        store.spark,
        *(partial(_write_file, written, folder, file) for file in DICTIONARY_FILES),
    )
    _verify(folder, written.select(*ENTITY_COLUMNS))
    store.commit()
    return written.unionByName(quarantine, allowMissingColumns=True)


def get_published_folder(spark: SparkSession, path: str) -> str:
    """Return the path of the most recently published dictionary folder."""
    store = Store(spark, path)
    return f"{store.path}/{store.notes['folder']}"


def _write_file(written: DataFrame, folder: Location, file_name: str) -> None:
    """Write sorted, range-partitioned part files and concatenate them, as the format requires one file per type."""
    lines = (
        written.filter(F.col("file_name") == file_name)
        .repartitionByRange("line_no")
        .sortWithinPartitions("line_no")
    )
    staging_dir = folder / f"_{file_name}"
    lines.select("entity_name").write.text(staging_dir.path, compression="none")
    part_files = sorted(
        (name for name in staging_dir.names() if name.startswith("part-")),
        key=_part_file_sort_key,
    )
    (folder / file_name).concatenate(staging_dir / part for part in part_files)
    staging_dir.remove()


def _part_file_sort_key(name: str) -> tuple[int, int, str]:
    """Order part files by partition number, then by file counter. Either number may exceed its zero-padded width."""
    return int(name.split("-")[1]), len(name), name


def _verify(folder: Location, expected: DataFrame) -> None:
    files = read_dictionary_folders(expected.sparkSession, [folder.path])
    loaded = load_folder_dictionary(files, folder.path).table.select(*ENTITY_COLUMNS)
    if not loaded.exceptAll(expected).union(expected.exceptAll(loaded)).isEmpty():
        raise RuntimeError(
            f"{folder.path} does not load as the entries that were written to it"
        )

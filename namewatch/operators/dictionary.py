"""Parse raw lines and folders of dictionary files into typed entries for matching."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namewatch.entity_types import DEFAULT_TYPE, DICTIONARY_FILES, ENTITY_TYPES
from namewatch.functions import wording
from namewatch.functions.numbers import null_to_zero
from namewatch.functions.text import lowercase, trim_blanks
from namewatch.plans.joins import Lookup

ENTITY_COLUMNS = ("entity_type", "entity_name")

_LINE_END = r"\r\n|\r|\n"
_COMMENT_PREFIX = "#"


class Dictionary(Lookup):
    """Lookup table of (entity_type, entity_name) rows, keyed by `name`, the lowercased entity_name.

    Duplicate rows are preserved intentionally: an entity that is listed twice is detected twice.
    """

    def __init__(self, entries: DataFrame):
        super().__init__(entries.withColumn("name", lowercase("entity_name")), "name")

    def entities(self, *group_cols: str) -> Lookup:
        """Group by entity and `group_cols`, returning each group's row count as `copies`."""
        return self.derive(
            self.table.groupBy("name", *group_cols, *ENTITY_COLUMNS).agg(
                F.count("*").alias("copies")
            )
        )


def is_name(trimmed_line: Column) -> Column:
    """Return whether a line is neither blank nor a comment."""
    return (trimmed_line != "") & ~trimmed_line.startswith(_COMMENT_PREFIX)


def with_entity_columns(raw_entries: DataFrame) -> DataFrame:
    """Replace type_label and raw_name with entity_type, entity_name and type_defaulted.

    Names are trimmed, and unrecognised labels fall back to the default type.
    """
    valid_type = F.when(F.col("type_label").isin(*ENTITY_TYPES), F.col("type_label"))
    columns = {
        "entity_type": F.coalesce(valid_type, F.lit(DEFAULT_TYPE)),
        "entity_name": trim_blanks("raw_name"),
        "type_defaulted": valid_type.isNull(),
    }
    return raw_entries.withColumns(columns).drop("type_label", "raw_name")


def parse_typed_entries(raw_entries: DataFrame) -> DataFrame:
    """Apply `with_entity_columns` and filter out blank and comment lines."""
    return with_entity_columns(raw_entries).filter(is_name(F.col("entity_name")))


def _parse_entity_names() -> Column:
    return F.filter(F.transform(F.split("file_text", _LINE_END), trim_blanks), is_name)


def _parse_dictionary_files(files: DataFrame) -> DataFrame:
    """Filter to the files in `DICTIONARY_FILES` and add file_no, entity_type and a `names` array."""
    file_no = F.array_position(F.lit(list(DICTIONARY_FILES)), F.col("file_name")).cast(
        "int"
    )
    entity_type = F.get(F.lit(list(DICTIONARY_FILES.values())), file_no - 1)
    return files.filter(F.col("file_name").isin(*DICTIONARY_FILES)).withColumns(
        {"file_no": file_no, "entity_type": entity_type, "names": _parse_entity_names()}
    )


def load_folder_entries(files: DataFrame) -> DataFrame:
    """Parse (entities_dir, file_name, file_text) rows into entries, numbered in file and line order.

    Files not in `DICTIONARY_FILES` are ignored. Output columns: entities_dir, entry_no, entity_type, entity_name.
    """
    preceding_window = (
        Window.partitionBy("entities_dir")
        .orderBy("file_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _parse_dictionary_files(files)
        .withColumn(
            "offset", null_to_zero(F.sum(F.array_size("names")).over(preceding_window))
        )
        .select(
            "entities_dir",
            "entity_type",
            "offset",
            F.posexplode("names").alias("line", "entity_name"),
        )
        .select(
            "entities_dir",
            (F.col("offset") + F.col("line") + 1).alias("entry_no"),
            *ENTITY_COLUMNS
        )
    )


def load_folder_dictionary(files: DataFrame, folder: str) -> Dictionary:
    """Load a folder's dictionary, empty if the folder is missing. Skips entry numbering to avoid a shuffle."""
    parsed_files = _parse_dictionary_files(
        files.filter(F.col("entities_dir") == folder)
    )
    return Dictionary(
        parsed_files.select("entity_type", F.explode("names").alias("entity_name"))
    )


def get_file_status(
    files: DataFrame, expected_folders: Sequence[str] = ()
) -> DataFrame:
    """Return the status of each dictionary file for every folder in `files` or `expected_folders`.

    status is loaded (even if the file has no entries), missing (absent or unreadable) or no_folder.
    """
    entry_counts = files.select(
        "entities_dir",
        "file_name",
        F.array_size(_parse_entity_names()).alias("entries"),
        F.lit(True).alias("seen"),
    )
    expected_df = files.sparkSession.range(1).select(
        F.explode(F.lit(list(expected_folders)).cast("array<string>")).alias(
            "entities_dir"
        )
    )
    file_checks = [
        F.struct(
            F.lit(file_name).alias("file_name"),
            F.max(F.when(F.col("file_name") == file_name, F.col("entries"))).alias(
                "entries"
            ),
        )
        for file_name in DICTIONARY_FILES
    ]
    check_results = (
        entry_counts.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("entities_dir")
        .agg(
            (F.count("seen") == 0).alias("no_folder"),
            F.array(*file_checks).alias("checks"),
        )
        .select("entities_dir", "no_folder", F.inline("checks"))
    )
    folder_missing = F.col("no_folder")
    file_missing = F.col("entries").isNull()
    return check_results.select(
        "entities_dir",
        "file_name",
        F.when(folder_missing, "no_folder")
        .when(file_missing, "missing")
        .otherwise("loaded")
        .alias("status"),
        null_to_zero("entries").cast("long").alias("entries"),
        F.when(
            folder_missing, F.format_string(wording.FOLDER_NOT_FOUND, "entities_dir")
        )
        .when(
            file_missing,
            F.format_string(
                wording.DICTIONARY_FILE_MISSING, "entities_dir", "file_name"
            ),
        )
        .alias("message"),
    )


def iter_folder_diagnostics(
    files: DataFrame, expected_folders: Sequence[str] = ()
) -> Iterator[str]:
    """Iterate over sorted messages for missing folders and files without collecting them all at once."""
    messages = (
        get_file_status(files, expected_folders)
        .select("message")
        .dropna()
        .distinct()
        .orderBy("message")
    )
    return (row.message for row in messages.toLocalIterator())


def load_dictionary_with_diagnostics(
    files: DataFrame, folder: str
) -> tuple[Dictionary, list[str]]:
    """Return the measured `load_folder_dictionary` result and messages for any of its five files that are missing."""
    folder_files = files.filter(F.col("entities_dir") == folder)
    messages = {
        row.message
        for row in get_file_status(folder_files, [folder]).collect()
        if row.message
    }
    return load_folder_dictionary(folder_files, folder).measured(), sorted(messages)

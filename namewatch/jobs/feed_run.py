"""Main job: compute diagnostics, statistics and a ranking from subscriptions, landed feeds and a dictionary folder."""

import logging
import warnings
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from namewatch.functions import wording
from namewatch.operators import reports, runs
from namewatch.operators.dictionary import (
    Dictionary,
    load_dictionary_with_diagnostics,
    iter_folder_diagnostics,
    load_folder_entries,
)
from namewatch.operators.ranking import DEFAULT_TOP_K, rank_entities
from namewatch.operators.subscriptions import parse_documents
from namewatch.plans.concurrency import run_in_parallel
from namewatch.plans.lineage import materialize, temporary_results
from namewatch.sources.literals import create_literal_df
from namewatch.storage.store import Store

log = logging.getLogger(__name__)

# Maximum number of subscription and feed diagnostics in a log summary. A truncated summary points to the full table.
MAX_LOGGED_DIAGNOSTICS = 20


class RunStopped(UserWarning):
    """Issued when a run has no valid subscriptions or no valid posts. A warnings filter can make it an exception."""


class FeedRun:
    """A single run that uses the dictionary folder `entities_dir` and writes to the store at `output`.

    The subscriptions are validated first; if none is valid, no feed is read. The feeds are parsed once and
    materialized, so statistics, diagnostics and rankings all describe the same posts. Malformed subscriptions, failed
    feeds, malformed posts and missing dictionary files are skipped. The `write_` methods stage tables, and `publish`
    commits them together. A run with an `error` leaves the tables of the last successful run in place.
    """

    def __init__(
        self,
        subscription_files: DataFrame,
        fetches: DataFrame,
        dictionary_files: DataFrame,
        entities_dir: str,
        output: str,
    ):
        self._store = Store(fetches.sparkSession, output)
        self.statistics, (self._dictionary, self._folder_problems) = run_in_parallel(
            self._store.spark,
            lambda: self._read_feeds(subscription_files, fetches),
            lambda: load_dictionary_with_diagnostics(dictionary_files, entities_dir),
        )

    @property
    def error(self) -> str | None:
        """The error message if the run has nothing to rank, otherwise None."""
        stats = self.statistics
        if stats["feeds_success"] + stats["feeds_failed"] == 0:
            return wording.NO_SUBSCRIPTIONS
        if stats["posts_success"] == stats["posts_filtered"]:
            return wording.NO_POSTS
        return None

    def statistic_lines(self) -> list[str]:
        """Format the statistics as report lines. Returns an empty list if there are no valid subscriptions."""
        if self.error == wording.NO_SUBSCRIPTIONS:
            return []
        return [
            f"{label}: {self.statistics[name]}"
            for name, label in wording.STATISTIC_LABELS.items()
        ]

    def entity_counts(self) -> DataFrame:
        """Return (entity_type, entity_name, n) counts for the run's valid posts."""
        return runs.count_run_entities(
            self._feeds.limit(0) if self.error else self._feeds, self._dictionary
        )

    def write_ranking(self) -> DataFrame:
        """Stage all detected entities in rank order."""
        return self._stage(
            "ranking",
            reports.build_ranking_report(
                self.entity_counts(), self._dictionary
            ).orderBy("rank"),
        )

    def write_type_report(self, counts: DataFrame) -> DataFrame:
        """Stage the total and the count per entity type in report order."""
        return self._stage("types", reports.build_type_report(counts))

    def write_report(self, counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Stage the report as (line_no, line) rows and as text: statistics, then the top `k` entities or the error."""
        header_lines = self.statistic_lines() + ([self.error] if self.error else [])
        top_k = reports.build_top_k_report(counts, k).select(
            (F.col("rank") + len(header_lines)).alias("line_no"), "line"
        )
        header = create_literal_df(
            self._store.spark,
            enumerate(header_lines, start=1),
            line_no="int32",
            line="string",
        )
        report = (
            self._stage("report_lines", header.unionByName(top_k))
            .coalesce(1)
            .sortWithinPartitions("line_no")
        )
        self._stage("report", report.select("line"), format="text")
        return report

    def publish[T](self, write: Callable[[], T], *, log_all: bool = False) -> T:
        """Call `write`, commit its tables with the diagnostics, log the outcome, and return the result of `write`."""
        diagnostics, result = run_in_parallel(
            self._store.spark, lambda: self._write_diagnostics(log_all), write
        )
        self._store.commit()
        log_diagnostics(chain(self._folder_problems, diagnostics))
        for line in self.statistic_lines():
            log.info(line)
        if self.error:
            log.error(self.error)
            warnings.warn(self.error, RunStopped, stacklevel=2)
        return result

    def _read_feeds(
        self, subscription_files: DataFrame, fetches: DataFrame
    ) -> dict[str, int]:
        self._subscriptions = materialize(parse_documents(subscription_files))
        if self._subscriptions.filter("is_valid").isEmpty():
            fetches = fetches.limit(0)
        self._feeds = materialize(
            runs.get_subscribed_feeds(self._subscriptions, fetches)
        )
        return runs.compute_processing_statistics(self._feeds).first().asDict()

    def _stage(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        return df if self.error else self._store.replace(name, df, format=format)

    def _write_diagnostics(self, log_all: bool) -> Iterable[str]:
        """Stage all diagnostics as (message, severity, n) and return the subscription and feed messages to log."""
        run_messages = self._folder_problems + ([self.error] if self.error else [])
        diagnostics = runs.build_input_diagnostics(
            runs.join_feed_results(self._subscriptions, self._feeds)
        ).drop("file_path")
        if run_messages:
            diagnostics = diagnostics.union(
                create_literal_df(
                    self._store.spark,
                    [(m, 1) for m in run_messages],
                    message="string",
                    n="int64",
                )
            )
        by_message = diagnostics.groupBy(
            "message", wording.severity(F.col("message")).alias("severity")
        )
        stored = self._store.replace(
            "diagnostics", by_message.agg(F.sum("n").alias("n"))
        )

        ordered = stored.filter(~F.col("message").isin(run_messages)).orderBy(
            "severity", F.desc("n"), "message"
        )
        if log_all:
            return map(_format_diagnostic, ordered.toLocalIterator())
        summary = list(
            map(_format_diagnostic, ordered.take(MAX_LOGGED_DIAGNOSTICS + 1))
        )
        if len(summary) > MAX_LOGGED_DIAGNOSTICS:
            summary[-1] = (
                f"These and all further diagnostics are stored in {self._store.folders('diagnostics')[0]}"
            )
        return summary


def _format_diagnostic(diagnostic: Row) -> str:
    return diagnostic.message + (f" ({diagnostic.n} times)" if diagnostic.n > 1 else "")


def store_file_diagnostics(
    subscription_files: DataFrame, fetches: DataFrame, output: str
) -> DataFrame:
    """Store diagnostics for each subscription file as if it were run separately. No posts are written."""
    store = Store(fetches.sparkSession, output)
    with temporary_results(store.spark):
        subscriptions = materialize(parse_documents(subscription_files))
        results = materialize(
            runs.join_feed_results(
                subscriptions, runs.get_subscribed_feeds(subscriptions, fetches)
            )
        )
        diagnostics = store.replace("file_diagnostics", runs.file_diagnostics(results))
    store.commit()
    return diagnostics


def rank_per_folder(
    subscription_files: DataFrame,
    fetches: DataFrame,
    dictionary_files: DataFrame,
    expected_folders: Sequence[str] = (),
) -> DataFrame:
    """Compute the main job's ranking for each dictionary folder. Missing folders and files are logged and skipped."""
    log_diagnostics(iter_folder_diagnostics(dictionary_files, expected_folders))
    dictionary = Dictionary(load_folder_entries(dictionary_files).drop("entry_no"))
    feeds = runs.get_subscribed_feeds(parse_documents(subscription_files), fetches)
    return rank_entities(
        runs.count_entities_per_folder(feeds, dictionary),
        dictionary,
        within=["entities_dir"],
    )


def log_diagnostics(messages: Iterable[str]) -> None:
    """Log each message at ERROR or WARNING level, depending on its prefix."""
    for message in messages:
        log.log(
            logging.ERROR if message.startswith(wording.ERROR) else logging.WARNING,
            "%s",
            message,
        )

"""Exactly-once ingestion of landed responses, with audit logging.

Raw tables are append-only. Each step keeps a ledger of the responses it has seen and marks those
that are *settled*: their records were stored, or were checked against the roster at that time. A
late-arriving response, such as the retry of a failed call, therefore only adds its own records and
any that it unblocks. Its rows are ordered by their original pull in ``pull_order``, so corrections
from later pulls still take precedence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.times import timestamp_literal
from squadlake.operators.frames import split_by_null, union_by_name, with_group_totals
from squadlake.operators.keys import KeySet, disable_broadcast
from squadlake.operators.latest import latest_per_key
from squadlake.plans.rejects import build_rejects_table
from squadlake.session import written_out, materialize_partitioned
from squadlake.sources.lake import Lake, Load
from squadlake.sources.merging import replace_matching
from squadlake.sources.responses import CALL_KEYS, LINEAGE_COLUMNS, RESPONSE_ORDER
from squadlake.sources.tables import Table

ALL_RESOURCES = "all"

_COUNT_COLUMNS = ("inserted", "already_stored")

# Rejects are keyed by response, or by pull alone when there is no response id.
_REJECT_KEYS = ("pull_id", "coalesce(string(response_id), '')")


@dataclass(frozen=True)
class IngestStep:
    """The nightly load of one source. The first entry in ``tables`` is its primary table.

    Only responses for ``resources`` (any resource, if empty) reopen a pull. A run that processes
    part of each pull identifies that part with ``scope`` and leaves the pull pending for a full
    run. A run with a ``catch_up`` number reprocesses all landed records, once per number.
    """

    name: str
    tables: tuple[Table, ...]
    resources: tuple[str, ...] = ()
    scope: str = ALL_RESOURCES
    catch_up: int | None = None

    @property
    def label(self) -> str:
        return (
            self.name
            if self.catch_up is None
            else f"{self.name}-catch-up-{self.catch_up}"
        )

    @property
    def rejects(self) -> Table:
        return build_rejects_table(self.name)

    @property
    def log(self) -> Table:
        """The audit log of each run's result per pull. ``run`` is the name of the load."""
        return Table(
            f"{self.name}_pulls",
            """pull_id BIGINT, run STRING, scope STRING, catch_up INT, table_name STRING,
            ok BOOLEAN, inserted BIGINT, already_stored BIGINT, skipped BIGINT""",
        )

    @property
    def ledger(self) -> Table:
        """The table of responses, or file records identified by ``pos``, seen by this step."""
        return Table(
            f"{self.name}_responses",
            "pull_id BIGINT, response_id BIGINT, pos INT, scope STRING, settled BOOLEAN",
        )

    def in_scope(self, lake: Lake, table: Table) -> DataFrame:
        """Read the log or ledger rows that apply to this step's scope."""
        return lake.read(table).filter(F.col("scope").isin(ALL_RESOURCES, self.scope))

    def verdicts(self, lake: Lake) -> DataFrame:
        """Return each pull's ``ok`` status from the latest run that processed it."""
        return latest_per_key(self.in_scope(lake, self.log), ["pull_id"], ["run"])[
            "pull_id", "ok"
        ]

    def items(self, landed_df: DataFrame) -> DataFrame:
        """Return the lineage keys that identify responses or file records in the ledger."""
        if "pos" in landed_df.columns:
            return landed_df.select(*LINEAGE_COLUMNS).fillna(-1, ["pos"])
        responses_df = (
            landed_df.filter(F.col("resource").isin(*self.resources))
            if self.resources
            else landed_df
        )
        return responses_df.selectExpr("pull_id", "response_id", "-1 AS pos")

    def pending(
        self, lake: Lake, landed_df: DataFrame, index: LandingIndex | None = None
    ) -> PendingPulls | None:
        """Return the pulls that are new or have an unseen response, or ``None`` if there are none.

        Pull ids increase over time, so filtering on their range enables data skipping on older
        files. Given an ``index`` of ``landed_df``, the responses are read only for their bodies.
        """
        if self.catch_up is not None and lake.has_load(self.label):
            return None
        if index:
            pulls_df = index.pulls.stored.select("pull_id", "pull_date")
        else:
            pulls_df = landed_df.groupBy("pull_id").agg(
                F.max("pull_date").alias("pull_date")
            )
        if not lake.holds(self.log):
            pulls_df = pulls_df.withColumn("reopened", F.lit(False))
            return _find_pending_pulls(lake, self, pulls_df, landed_df, False, index)
        min_pull_id = (
            index.pulls.totals["first"]
            if index
            else landed_df.agg(F.min("pull_id")).first()[0]
        )
        is_recent = F.col("pull_id") >= F.lit(min_pull_id)
        is_covered = F.bool_or(F.col("scope").isin(ALL_RESOURCES, self.scope)).alias(
            "covered"
        )
        logged_df = (
            lake.read(self.log).filter(is_recent).groupBy("pull_id").agg(is_covered)
        )
        pulls_df = pulls_df.join(logged_df, "pull_id", "left")
        if self.catch_up is None:
            seen_df = self.in_scope(lake, self.ledger).filter(is_recent)
            lineage_df = self.items(index.calls if index else landed_df)
            unseen_counts_df = (
                lineage_df.join(seen_df, list(LINEAGE_COLUMNS), "left_anti")
                .groupBy("pull_id")
                .count()
            )
            pulls_df = pulls_df.join(unseen_counts_df, "pull_id", "left").filter(
                "covered IS NOT TRUE OR count > 0"
            )
        pulls_df = pulls_df.selectExpr(
            "pull_id", "pull_date", "covered IS NOT NULL AS reopened"
        )
        return _find_pending_pulls(lake, self, pulls_df, landed_df, True, index)


def _matches_step_resources(steps: Sequence[IngestStep]) -> Column:
    return F.col("resource").isin(*(name for step in steps for name in step.resources))


class LandingIndex:
    """Metadata of the landed responses, without bodies, read once and shared between steps.

    ``pulls`` holds each pull's date and earliest ``fetched_at``. ``calls`` holds every request
    attempt for the steps' resources, partitioned by resource so each step reads only its own.
    """

    def __init__(self, landed_df: DataFrame, steps: Sequence[IngestStep]) -> None:
        time_aggs = (
            F.max("pull_date").alias("pull_date"),
            F.min("fetched_at").alias("fetched_at"),
        )
        pulls_df = landed_df.groupBy("pull_id").agg(*time_aggs)
        calls_df = landed_df.filter(_matches_step_resources(steps)).select(
            *CALL_KEYS, "response_id", "status"
        )
        self.pulls = KeySet(pulls_df, ["pull_id"], first=F.min("pull_id"))
        self.calls = materialize_partitioned(calls_df, "resource")


def _find_pending_pulls(
    lake: Lake,
    step: IngestStep,
    pulls_df: DataFrame,
    landed_df: DataFrame,
    has_other_pulls: bool,
    index: LandingIndex | None = None,
) -> PendingPulls | None:
    pull_keys = KeySet(
        pulls_df, ["pull_id"], reopened=F.count_if("reopened"), ids=F.count("pull_id")
    )
    if pull_keys.is_empty:
        return None
    if index and pull_keys.totals["ids"] == index.pulls.count:
        has_other_pulls = False
    return PendingPulls(lake, step, pull_keys, landed_df, has_other_pulls, index)


class PendingPulls:
    """The pulls to process in one run of a step, with all their landed ``responses``.

    When bodies are not needed, use ``calls`` for the responses of the step's resources, and
    ``fetches`` for the pull ids and earliest ``fetched_at``. Both use the index if available.
    """

    def __init__(
        self,
        lake: Lake,
        step: IngestStep,
        pull_keys: KeySet,
        landed_df: DataFrame,
        has_other_pulls: bool,
        index: LandingIndex | None,
    ) -> None:
        self.lake = lake
        self.step = step
        self.dates = pull_keys.rows.select("pull_id", "pull_date")
        self._pulls = pull_keys
        self._holds_others = has_other_pulls
        self._any_reopened = bool(pull_keys.totals["reopened"])
        self._tallies: dict[tuple[str, str], DataFrame] = {}
        self._index = index
        self.responses = self.keep(landed_df)

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter rows derived from the landed responses to the pending pulls."""
        return self._pulls.keep(df) if self._holds_others else df

    @property
    def calls(self) -> DataFrame:
        if self._index is None:
            return self.responses
        return self.keep(self._index.calls.filter(_matches_step_resources([self.step])))

    @property
    def fetches(self) -> DataFrame:
        return self.keep(self._index.pulls.stored) if self._index else self.responses

    def by_date(
        self, steps: Sequence[IngestStep]
    ) -> Iterator[tuple[date, PendingPulls]]:
        """Yield one batch of pulls per date, in order, keeping only the bodies ``steps`` read.

        Each batch's responses are materialized so that its steps do not rescan the landing table.
        """
        responses_df = self.responses.withColumn(
            "body", F.when(_matches_step_resources(steps), F.col("body"))
        )
        for (pull_date,) in sorted(self.dates.select("pull_date").distinct().collect()):
            pulls_df = self._pulls.rows.filter(F.col("pull_date") == pull_date)
            batch = _find_pending_pulls(
                self.lake, self.step, pulls_df, responses_df, True
            )
            batch.responses = written_out(batch.responses)
            yield pull_date, batch

    def stored(self, table: Table) -> DataFrame:
        """Read the rows already stored in ``table`` for these pulls."""
        return self._pulls.keep(self.lake.read(table))

    @cached_property
    def _seen(self) -> DataFrame:
        return disable_broadcast(
            self._pulls.keep(self.step.in_scope(self.lake, self.step.ledger))
        )

    @cached_property
    def _settled(self) -> KeySet | None:
        has_call_keys = set(CALL_KEYS) <= set(self.responses.columns)
        if not (self._any_reopened and has_call_keys and self.step.catch_up is None):
            return None
        settled_flags_df = self._seen.groupBy("response_id").agg(
            F.bool_or("settled").alias("settled")
        )
        calls_df = (
            self.calls.join(settled_flags_df, "response_id", "left")
            .groupBy(*CALL_KEYS)
            .agg(
                F.max(F.struct("response_id", "settled")).alias("answer"),
                F.bool_or("settled").alias("any_settled"),
            )
        )
        # Records on other pages may have been dropped as duplicates of a now-superseded attempt.
        any_superseded = F.expr("bool_or(any_settled AND answer.settled IS NULL)")
        request_keys = [name for name in CALL_KEYS if name != "page"]
        pages_df = with_group_totals(calls_df, request_keys, replaced=any_superseded)
        return KeySet(
            pages_df.filter("answer.settled AND NOT replaced").select(
                "answer.response_id"
            )
        )

    def unsettled(self, df: DataFrame) -> DataFrame:
        """Return the responses or records whose ``response_id`` no earlier run has settled."""
        return (
            df.join(self._settled.rows, "response_id", "left_anti")
            if self._settled
            else df
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the responses that no earlier run has seen."""
        return (
            df.join(self._seen, "response_id", "left_anti")
            if self._any_reopened
            else df
        )

    def work_list(self, load: Load, table: Table, listed_df: DataFrame) -> DataFrame:
        """Store the distinct calls the pulls list, and return them plus any from expired lists.

        This lets a late response be loaded after its list has expired from the landing table.
        """
        listed_keys = KeySet(table.conformed(listed_df))
        if not self._any_reopened:
            load.append(table, listed_keys.stored)
            return disable_broadcast(listed_keys.stored)
        existing_df = self.stored(table)
        load.append(
            table,
            listed_keys.stored.join(
                disable_broadcast(existing_df), table.columns, "left_anti"
            ),
        )
        expired_df = self._seen.join(
            self.calls, ["pull_id", "response_id"], "left_anti"
        )
        restored_df = existing_df.join(
            expired_df.select("pull_id").distinct(), "pull_id", "left_semi"
        )
        return disable_broadcast(KeySet(listed_keys.stored.union(restored_df)).stored)

    def tally(
        self, table: Table, df: DataFrame, count_column: str = "inserted"
    ) -> None:
        """Register rows to count in the log. By default, all written rows count as inserted."""
        self._tallies[table.name, count_column] = df

    def replace(self, load: Load, table: Table, df: DataFrame) -> None:
        """Overwrite these pulls' rows in a report table with ``df``."""
        if self.lake.folders(table):
            replace_matching(load, table, df, self.dates, ["pull_id"])
            self.tally(table, df)
        else:
            load.append(table, df)

    def append_raw(
        self, load: Load, table: Table, staged_df: DataFrame, loaded_at: datetime | None
    ) -> None:
        """Append staged rows from unsettled responses, skipping lineage keys already stored."""
        target_table = table.loaded_rows()
        staged_df = self.unsettled(staged_df)
        lineage_keys = (
            KeySet(self.stored(target_table).select(*LINEAGE_COLUMNS))
            if self.lake.folders(target_table)
            else None
        )
        if lineage_keys and not lineage_keys.is_empty:
            existing_df = disable_broadcast(lineage_keys.stored).withColumn(
                "known", F.lit(True)
            )
            duplicates_df, staged_df = split_by_null(
                staged_df.join(existing_df, list(LINEAGE_COLUMNS), "left"), "known"
            )
            self.tally(table, duplicates_df, "already_stored")
        dated_df = staged_df.join(self.dates, "pull_id")
        load.append(
            target_table, add_ingest_metadata(self.lake, table, dated_df, loaded_at)
        )

    def finish(
        self,
        load: Load,
        rejects: Sequence[DataFrame],
        settled_df: DataFrame | None = None,
    ) -> None:
        """Mark responses as seen or settled in the ledger, store rejects, and log every pull."""
        step = self.step
        ledger_dfs = [self._new_items().withColumn("settled", F.lit(False))]
        if settled_df is not None:
            ledger_dfs.append(
                step.items(self.unsettled(settled_df)).withColumn(
                    "settled", F.lit(True)
                )
            )
        load.append(
            step.ledger,
            union_by_name(ledger_dfs).withColumn("scope", F.lit(step.scope)),
        )
        table_names = [table.name for table in step.tables] or [step.name]
        null_counts = {name: F.lit(None).cast("int") for name in _COUNT_COLUMNS}
        spine_df = self.dates.withColumns(
            {"table_name": F.explode(F.lit(table_names)), **null_counts}
        )
        rejects_df = self._store_rejects(load, rejects).withColumn(
            "table_name", F.coalesce("skipped_in", F.lit(table_names[0]))
        )
        default_tallies = {
            (table.name, "inserted"): load.written(table)
            for table in step.tables
            if table in load
        }
        tally_dfs = (
            df.selectExpr("pull_id", f"'{name}' AS table_name", f"1 AS {count_column}")
            for (name, count_column), df in (default_tallies | self._tallies).items()
            if name in table_names
        )
        counts_df = (
            union_by_name([spine_df, rejects_df, *tally_dfs])
            .groupBy("pull_id", "table_name")
            .agg(
                F.expr("count_if(fails_pull) = 0 AS ok"),
                F.count("skipped_in").alias("skipped"),
                *(F.count(name).alias(name) for name in _COUNT_COLUMNS),
            )
        )
        run_metadata = {
            "run": load.name,
            "scope": step.scope,
            "catch_up": step.catch_up,
        }
        load.append(
            step.log,
            counts_df.withColumns({name: F.lit(v) for name, v in run_metadata.items()}),
        )

    def _new_items(self) -> DataFrame:
        lineage_df = self.step.items(self.calls)
        return (
            lineage_df.join(self._seen, list(LINEAGE_COLUMNS), "left_anti")
            if self._any_reopened
            else lineage_df
        )

    def _store_rejects(self, load: Load, rejects: Sequence[DataFrame]) -> DataFrame:
        """Store and return this run's rejects, replacing earlier ones for reprocessed input."""
        table = self.step.rejects
        rejects_df = self.unsettled(
            union_by_name([table.no_rows(self.lake.spark), *rejects])
        )
        if not self._any_reopened:
            load.append(table, rejects_df)
            return load.written(table)
        processed_df = disable_broadcast(
            self.unsettled(self.calls["pull_id", "response_id"])
        )
        stale_df = self.stored(table).join(
            processed_df, processed_df.columns, "left_semi"
        )
        rejects_df = written_out(rejects_df)
        replace_matching(
            load, table, rejects_df, union_by_name([self.dates, stale_df]), _REJECT_KEYS
        )
        return rejects_df


def find_pulls_without_rows(
    responses_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return the distinct ``pull_id`` values in ``responses_df`` missing from ``records_df``."""
    pulls_df, pulls_with_rows_df = (
        df.select("pull_id").distinct() for df in (responses_df, records_df)
    )
    return pulls_df.join(pulls_with_rows_df, "pull_id", "left_anti")


def read_appended_rows(lake: Lake, table: Table) -> DataFrame:
    """Read the rows that pulls have appended to a raw table in this store."""
    return lake.read(table).filter("pull_id IS NOT NULL")


def pull_order() -> Column:
    """Build the sort key for pulled records: pull date, pull id, then response order."""
    return F.struct(
        F.expr("string(pull_date) AS pull_date"), "pull_id", *RESPONSE_ORDER
    )


def add_ingest_metadata(
    lake: Lake, table: Table, staged_df: DataFrame, loaded_at: datetime | None
) -> DataFrame:
    """Add ``pull_order``, ``etl_ingested_at`` and an ``ingest_id`` greater than any in ``table``.

    The ids are not stable across Spark actions: write the rows, then read them back.
    """
    return staged_df.withColumns(
        {
            "pull_order": pull_order(),
            "ingest_id": F.monotonically_increasing_id()
            + (lake.greatest_id(table) + 1),
            "etl_ingested_at": timestamp_literal(loaded_at),
        }
    )

"""Real-time collectors that merge landed responses into daily files.

Each merge appends only the rows from its responses, and the store deduplicates them against
existing data. Merges are order-independent, idempotent and atomic, so the same functions are safe
as batch jobs and as streaming sinks.
"""

from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from transitloom.execution import run_concurrently, materialize, scratch_scope
from transitloom.functions.clock import utc_date
from transitloom.jobs.reports import write_report
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.live import calls, disruptions
from transitloom.operators.live.calls import CALL_COLUMNS, POLL_COLUMNS
from transitloom.sources.store import KeyedTable, TableStore

_DISTINCT = methodcaller("distinct")

CALLS = KeyedTable("calls", calls.newest_calls)
QUARANTINED_CALLS = KeyedTable("calls_set_aside", _DISTINCT)
CALL_FILES = "call_files"
DISRUPTIONS = KeyedTable("disruptions", disruptions.newest_disruptions)
QUARANTINED_DISRUPTIONS = KeyedTable("disruptions_set_aside", _DISTINCT)
DISRUPTION_FILES = "disruption_files"
MONITORED_CALLS = KeyedTable("monitored_calls", _DISTINCT)
QUARANTINED_VISITS = KeyedTable("visits_set_aside", _DISTINCT)


def open_daily_store(
    spark: SparkSession, folder: str, keep_commits: int | None = None
) -> TableStore:
    """Open the daily file store in `folder`, which doesn't have to exist yet."""
    return TableStore(
        spark, folder, "file_date", [CALL_FILES, DISRUPTION_FILES], keep_commits
    )


def _with_file_date(df: DataFrame) -> DataFrame:
    return df.withColumn("file_date", utc_date("polled_at"))


def merge_imported_days(
    daily_calls: DataFrame, store: TableStore, dates: set[str]
) -> DataFrame:
    """Return all rows for `dates`, with `daily_calls` replacing previously imported rows.

    Dates with no polled calls are imported as is. Otherwise, polled rows take precedence over
    imported rows.
    """
    null_poll_cols = {
        name: lit(None).cast(dtype) for name, dtype in POLL_COLUMNS.items()
    }
    imported = daily_calls.select(*CALL_COLUMNS).withColumns(null_poll_cols)
    if CALLS not in store:
        return imported
    polled = store.read(CALLS, dates).filter(col("polled_at").isNotNull())
    is_polled_date = col("file_date").cast("string").isin(store.partitions_of(polled))
    merged = calls.newest_calls(imported.filter(is_polled_date).unionByName(polled))
    return imported.filter(~is_polled_date).unionByName(merged)


def import_daily_calls(daily_calls: DataFrame, store: TableStore) -> None:
    """Import historical calls that predate the store. The import is idempotent."""
    dates = store.partitions_of(daily_calls)
    if None in dates:
        raise ValueError("Calls without a file_date can't be imported.")
    store.commit({CALLS: merge_imported_days(daily_calls, store, dates)})


def upsert_calls(
    responses: DataFrame, stop_points: DataFrame, store: TableStore
) -> set[str]:
    """Upsert the past calls reported in the responses and return the affected dates."""
    with scratch_scope(store.spark):
        parsed = materialize(
            _with_file_date(calls.parse_calls_with_errors(responses, stop_points))
            .filter(col("is_past") | col("fault").isNotNull())
            .select(*CALL_COLUMNS, *POLL_COLUMNS, "fault")
        )
        has_key = col("journey_ref").isNotNull() & col("stop_ref").isNotNull()
        reason = coalesce("fault", lit("no_key")).alias("reason")
        valid = parsed.filter(has_key).drop("fault")
        quarantined = parsed.filter(~has_key).select(*POLL_COLUMNS, reason, "file_date")
        dates, _ = run_concurrently(
            store.spark,
            lambda: store.partitions_of(valid),
            lambda: store.commit(append={CALLS: valid, QUARANTINED_CALLS: quarantined}),
        )
    return dates


def collect_estimated_calls(
    responses: DataFrame, stop_points: DataFrame, folder: str
) -> DataFrame:
    """Upsert past calls into the store in `folder` and return all calls on the affected dates."""
    store = open_daily_store(responses.sparkSession, folder)
    dates = upsert_calls(responses, stop_points, store)
    return store.read(CALLS, dates).select(*CALL_COLUMNS)


def get_invalid_observations(observations: DataFrame) -> DataFrame:
    """Return quarantine records for dated observations that have a `fault` or no ID."""
    return observations.filter(col("id").isNull()).select(
        col("end_time").alias("polled_at"),
        "response_id",
        "disruption_no",
        coalesce("fault", lit("no_id")).alias("reason"),
        "file_date",
    )


def upsert_disruptions(
    responses: DataFrame, store: TableStore, network: Network = DEFAULT_NETWORK
) -> None:
    """Upsert each disruption's latest state into the partition for its local observation date."""
    with scratch_scope(store.spark):
        parsed = materialize(
            disruptions.parse_observations_with_errors(responses, network)
        )
        daily = disruptions.daily_observations(parsed.drop("fault"), network)
        quarantined = get_invalid_observations(
            parsed.withColumn("file_date", utc_date("end_time"))
        )
        store.commit(append={DISRUPTIONS: daily, QUARANTINED_DISRUPTIONS: quarantined})


def stored_disruptions(store: TableStore) -> DataFrame:
    """Read the daily disruptions, dropping the columns used only for upserts."""
    return store.read(DISRUPTIONS).drop("response_id", "disruption_no")


def collect_disruptions(
    responses: DataFrame, folder: str, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Upsert disruptions into the store in `folder` and return all stored disruptions."""
    store = open_daily_store(responses.sparkSession, folder)
    upsert_disruptions(responses, store, network)
    return stored_disruptions(store)


def _get_invalid_visits(visits: DataFrame) -> DataFrame:
    invalid = visits.filter(col("reason").isNotNull())
    return invalid.select("polled_at", "response_id", "visit_no", "reason")


def collect_monitored_calls(
    responses: DataFrame,
    stop_points: DataFrame,
    report_dir: str,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Return past calls at monitored stops and report invalid responses and visits."""
    visits = materialize(calls.monitored_visits(responses, stop_points, network))
    write_report(
        _get_invalid_visits(visits),
        report_dir,
        "faulty stop-monitoring responses or visits",
    )
    return calls.past_monitored_calls(visits)


def append_monitored_calls(
    responses: DataFrame,
    stop_points: DataFrame,
    store: TableStore,
    network: Network = DEFAULT_NETWORK,
) -> None:
    """Append past calls at monitored stops. Exact duplicates are dropped, so redelivery is safe."""
    with scratch_scope(store.spark):
        visits = materialize(calls.monitored_visits(responses, stop_points, network))
        tables = {
            MONITORED_CALLS: calls.past_monitored_calls(visits).drop(
                "response_id", "visit_no"
            ),
            QUARANTINED_VISITS: _get_invalid_visits(visits),
        }
        store.commit(append={name: _with_file_date(df) for name, df in tables.items()})

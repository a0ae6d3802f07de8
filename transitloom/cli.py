"""Command-line interface. Run `python -m transitloom <command>` or pass this file to spark-submit."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from transitloom.jobs import (
    analyses,
    archive_files,
    archives,
    collectors,
    feeds,
    history,
    history_files,
    imports,
    layers,
)
from transitloom.jobs.reports import write_report
from transitloom.network import DEFAULT_NETWORK, ManualLink, Network
from transitloom.plans.index import queries
from transitloom.session import build_session
from transitloom.sources import landing
from transitloom.sources.store import TableStore
from transitloom.sources.tables import SCHEMAS, export_table, read_table, read_tables
from transitloom.streaming import collectors as live_streams
from transitloom.streaming import delays, disrupted_journeys, progress, timetables
from transitloom.streaming.runner import read_landing_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_STREAMS = [
    "calls",
    "monitored-calls",
    "disruptions",
    "delay-windows",
    "journey-progress",
    "disrupted-journeys",
]


def _instant(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


_OPTIONS = {
    "name": {
        "choices": list(queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": _STREAMS},
    "archive": {"help": "a ZIP file"},
    "dataset": {"help": "the slug of the dataset that it belongs to"},
    "day": {"type": datetime.date.fromisoformat, "help": "the date of its publication"},
    "--before": {
        "type": _instant,
        "help": "leave snapshots from this time on to a later run",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--history": {"required": True, "help": "folder of the timetable history"},
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--output": {"required": True, "help": "new folder for the result"},
    "--save": {
        "help": "new folder for the result; without it, the first rows are shown"
    },
    "--calls": {
        "help": "store to read the daily calls from, instead of the data folder"
    },
    "--landing": {"required": True, "help": "folder in which the input lands"},
    "--every": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "--keep-commits": {
        "type": int,
        "help": "remove what this run wrote once it has been superseded for so many batches",
    },
    "--period": {
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "type": datetime.date.fromisoformat,
    },
    "--list": {"help": "CSV history list with resource_history_id and permanent_url"},
    "--datasets": {
        "required": True,
        "help": "JSON documents of the catalog's datasets",
    },
    "--watermarks": {"help": "folder of <slug>/last_update.txt files to start from"},
    "--register": {
        "required": True,
        "nargs": 3,
        "metavar": ("STOPS", "ZONES", "PERIMETER"),
    },
    "--slug": {
        "action": "append",
        "default": [],
        "help": "only this dataset; may be repeated",
    },
    "--mode": {
        "action": "append",
        "default": [],
        "help": "only this mode; may be repeated",
    },
    "--line": {
        "action": "append",
        "default": [],
        "help": "only this line ref; may be repeated",
    },
    "--date": {"action": "append", "default": [], "type": datetime.date.fromisoformat},
    "--between": {
        "nargs": 2,
        "metavar": ("FROM", "TO"),
        "help": "station names, in any case",
    },
}

_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


def _build_network(args: Arguments) -> Network:
    links = [
        ManualLink(line, a, b, float(seconds))
        for line, a, b, seconds in args.manual_link
    ]
    return Network(
        args.live_prefix,
        args.timetable_prefix,
        args.time_zone,
        manual_links=tuple(links) or DEFAULT_NETWORK.manual_links,
    )


def _load_calls_and_stops(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    if args.calls is None:
        return read_tables(spark, args.data, "daily_calls", "stop_points")
    calls = collectors.open_daily_store(spark, args.calls).read(collectors.CALLS)
    return [calls, read_table(spark, args.data, "stop_points")]


def _load_input_table(
    ingest_result: landing.Landed, data_dir: str, name: str
) -> DataFrame:
    exported_df = export_table(ingest_result.rows, f"{data_dir}/{name}.parquet")
    write_report(
        ingest_result.rejected, f"{data_dir}/{name}_rejected", f"input unfit for {name}"
    )
    return exported_df


@_command("name", "--data", "--save")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a data folder."""
    result = queries()[args.name](spark, args.data)
    return export_table(result, args.save) if args.save else result


@_command("--datasets", "--landing", "--watermarks", "--data")
def import_catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the feed_archives table from catalog documents and downloaded archives."""
    catalog = landing.read_catalog(spark, args.datasets, args.landing, args.watermarks)
    return _load_input_table(catalog, args.data, "feed_archives").drop("archive")


@_command("--landing", "--data")
def import_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the live_responses table from saved response bodies."""
    responses = landing.read_response_files(spark, args.landing, _build_network(args))
    return _load_input_table(responses, args.data, "live_responses")


@_command("--register", "--data")
def import_register(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the stop_points table from the stop, zone and perimeter Parquet files."""
    register = landing.build_stop_register(
        *map(spark.read.parquet, args.register), _build_network(args)
    )
    return export_table(register, f"{args.data}/stop_points.parquet")


@_command("--data", "--store")
def import_calls(spark: SparkSession, args: Arguments) -> None:
    """Import the daily_calls table into a store."""
    store = collectors.open_daily_store(spark, args.store)
    collectors.import_daily_calls(read_table(spark, args.data, "daily_calls"), store)


@_command("--landing", "--store")
def import_call_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import new and modified yyyy-MM-dd.parquet files into a store."""
    return imports.import_call_files(spark, args.landing, args.store).read(
        collectors.CALL_FILES
    )


@_command("--landing", "--store")
def import_disruption_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import new and modified traffic-yyyy-MM-dd.parquet files into a store."""
    store = imports.import_disruption_files(spark, args.landing, args.store)
    return store.read(collectors.DISRUPTION_FILES)


@_command("--landing", "--history")
def import_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import <slug>/<table>.parquet datasets into the history, including IDs and watermarks."""
    store = history_files.import_history_files(spark, args.landing, args.history)
    return (
        history.read_log(store)
        .filter("snapshot_no IS NULL")
        .select("slug", "run_no", "reasons")
    )


@_command("--history", "--output", "--slug")
def export_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the history as <slug>/<table>.parquet, overwriting each dataset's previous export."""
    slugs = set(args.slug) or None
    return history_files.export_history_files(spark, args.history, args.output, slugs)


@_command("--landing", "--history")
def merge_archives(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the new files named <slug>/<yyyy-MM-dd>….zip into the history."""
    return archive_files.merge_archive_folder(spark, args.landing, args.history)


@_command("archive", "dataset", "day", "--history")
def merge_archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge one timetable archive into the history."""
    snapshot = args.archive, args.dataset, args.day
    return archive_files.merge_archive_file(spark, *snapshot, args.history)


@_command("--data", "--history")
def collect_timetables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the archives published since each dataset's watermark into the history."""
    return archives.collect_timetables(
        read_table(spark, args.data, "feed_archives"), args.history
    )


@_command("--data", "--history", "--list")
def backfill_timetables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild datasets from all their archives, or only those listed."""
    catalog = read_table(spark, args.data, "feed_archives")
    return archives.backfill_timetables(catalog, args.history, args.list)


@_command("--data", "--history", "--before")
def build_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new unpacked snapshots into the history."""
    return history.build_history(spark, args.data, args.history, args.before)


@_command("--history", "--output", "--mode")
def export_stop_layer(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export stops from all datasets with their modes and geometry."""
    return layers.export_stop_layer(spark, args.history, args.output, args.mode)


@_command("--history", "--output", "--slug")
def export_main_stops(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export top-level stations with their child stops and geometry."""
    return layers.export_main_stops(
        spark, args.history, args.output, set(args.slug) or None
    )


@_command("--history", "--output")
def export_stop_maps(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export both stop layers with a geometry column instead of coordinates."""
    return layers.publish_stop_maps(spark, args.history, args.output)


@_command("--history", "--output", "--slug")
def export_route_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export routes with their stops and line geometry."""
    return layers.export_route_lines(
        spark, args.history, args.output, set(args.slug) or None
    )


@_command("--history", "--output", "--period")
def export_feeds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export each dataset's history as a single timetable archive."""
    return feeds.export_feeds(spark, args.history, args.output, args.period)


@_command("--store")
def list_unused(spark: SparkSession, args: Arguments) -> None:
    """List folders in a store or history that are no longer referenced by any table."""
    for folder in TableStore(spark, args.store, partition_by="").unused_folders():
        print(folder)


@_command("--history", "--output")
def export_stations(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the mapping from stops to physical stations."""
    return layers.export_station_register(spark, args.history, args.output)


@_command("--data", "--store")
def collect_calls(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert the past calls of the estimated-timetable responses into the daily files."""
    responses, stop_points = read_tables(
        spark, args.data, "live_responses", "stop_points"
    )
    return collectors.collect_estimated_calls(responses, stop_points, args.store)


@_command("--data", "--store")
def collect_monitored_calls(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add the past calls of the stop-monitoring responses to the daily files."""
    responses, stop_points = read_tables(
        spark, args.data, "live_responses", "stop_points"
    )
    store = collectors.open_daily_store(spark, args.store)
    collectors.append_monitored_calls(
        responses, stop_points, store, _build_network(args)
    )
    return store.read(collectors.MONITORED_CALLS)


@_command("--data", "--store")
def collect_disruptions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert disruptions from line reports into the daily files."""
    responses = read_table(spark, args.data, "live_responses")
    return collectors.collect_disruptions(responses, args.store, _build_network(args))


@_command("--data", "--calls", "--output")
def zone_frequency(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export daily zone rankings by call count and report stops missing from the register."""
    report_dir = f"{args.output}/unknown_stops"
    zones = analyses.count_zone_calls(
        *_load_calls_and_stops(spark, args), report_dir, _build_network(args)
    )
    return export_table(zones, f"{args.output}/zones")


@_command("--data", "--calls", "--output", "--line", "--date")
def time_distance(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export each journey's time-distance series with its direction and branch."""
    inputs = _load_calls_and_stops(spark, args)
    return analyses.export_time_distance(
        *inputs, args.output, args.line, args.date, _build_network(args)
    )


@_command("--data", "--calls", "--output", "--line", "--date", "--between")
def corridor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export journey points and directions between two stations."""
    inputs = _load_calls_and_stops(spark, args)
    network = _build_network(args)
    points = analyses.corridor_directions(
        *inputs, args.line, args.date, args.between, network
    )
    return export_table(points, args.output, "file_date")


@_command("job", "--landing", "--data", "--store", "--every", "--keep-commits")
def stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a store from Parquet response files in the landing folder."""
    responses = read_landing_stream(spark, args.landing, SCHEMAS["live_responses"])
    sink_args = (
        collectors.open_daily_store(spark, args.store, args.keep_commits),
        args.every,
    )
    job_args = responses, read_table(spark, args.data, "stop_points"), *sink_args
    network = _build_network(args)
    launchers = {
        "calls": lambda: live_streams.start_latest_calls(*job_args),
        "monitored-calls": lambda: live_streams.start_monitored_calls(
            *job_args, network
        ),
        "disruptions": lambda: live_streams.start_disruptions_stream(
            responses, *sink_args, network
        ),
        "delay-windows": lambda: delays.start_delay_windows(*job_args),
        "journey-progress": lambda: progress.start_journey_progress(*job_args),
        "disrupted-journeys": lambda: disrupted_journeys.start_disrupted_journeys(
            *job_args, network
        ),
    }
    launchers[args.job]().awaitTermination()


@_command("--landing", "--store", "--every", "--keep-commits")
def stream_timetables(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update daily timetables from Parquet catalog files in the landing folder."""
    catalog_stream = read_landing_stream(spark, args.landing, SCHEMAS["feed_archives"])
    store = timetables.open_timetable_store(spark, args.store, args.keep_commits)
    timetables.start_timetable_days_stream(
        catalog_stream, store, args.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="transitloom")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--live-prefix", default=DEFAULT_NETWORK.live_prefix)
    parser.add_argument("--timetable-prefix", default=DEFAULT_NETWORK.timetable_prefix)
    parser.add_argument("--time-zone", default=DEFAULT_NETWORK.time_zone)
    link_metavar = ("LINE_REF", "STATION", "STATION", "SECONDS")
    parser.add_argument(
        "--manual-link", action="append", default=[], nargs=4, metavar=link_metavar
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("transitloom").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    result = args.run(spark, args)
    if result is not None:
        result.show()


if __name__ == "__main__":
    main()

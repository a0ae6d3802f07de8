"""Analyses of the daily call files."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from transitloom.execution import run_concurrently, scratch_scope
from transitloom.jobs.reports import write_report
from transitloom.network import DEFAULT_NETWORK, Network
from transitloom.operators.lines import series
from transitloom.operators.lines.analysis import LineAnalysis
from transitloom.operators.live import register
from transitloom.operators.punctuality import forecast
from transitloom.operators.punctuality.calls import calls_by_service_date
from transitloom.sources.tables import export_table

log = logging.getLogger(__name__)


def _filter_calls(
    daily_calls: DataFrame, lines: Sequence[str], dates: Sequence[datetime.date]
) -> DataFrame:
    for column, values in {"line_ref": lines, "file_date": dates}.items():
        if values:
            daily_calls = daily_calls.filter(col(column).isin(*values))
    return daily_calls


def export_time_distance(
    daily_calls: DataFrame,
    stop_points: DataFrame,
    output_dir: str,
    lines: Sequence[str] = (),
    dates: Sequence[datetime.date] = (),
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Export time-distance series partitioned by date, optionally filtered by line and date."""
    with scratch_scope(daily_calls.sparkSession):
        analysis = LineAnalysis(
            _filter_calls(daily_calls, lines, dates), stop_points, network
        )
        points = series.time_distance_series(analysis.calls, analysis.axes)
        return export_table(points, output_dir, "file_date")


def corridor_directions(
    daily_calls: DataFrame,
    stop_points: DataFrame,
    lines: Sequence[str] = (),
    dates: Sequence[datetime.date] = (),
    station_names: tuple[str, str] | None = None,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Return journey points and directions between two stations, by default the farthest pair."""
    analysis = LineAnalysis(
        _filter_calls(daily_calls, lines, dates), stop_points, network
    )
    graphs = analysis.graphs
    endpoints = (
        series.named_stations(graphs, *station_names)
        if station_names
        else series.farthest_stations(graphs)
    )
    return series.corridor_series(
        analysis.calls, series.corridor_path(graphs, endpoints)
    )


def count_zone_calls(
    daily_calls: DataFrame,
    stop_points: DataFrame,
    report_dir: str,
    network: Network = DEFAULT_NETWORK,
) -> DataFrame:
    """Rank zones by call count for each day and report stops missing from the register."""
    unknown_stops = register.unknown_call_stops(daily_calls, stop_points, network)
    _, ranking = run_concurrently(
        daily_calls.sparkSession,
        lambda: write_report(
            unknown_stops, report_dir, "calls at stops that the register lacks"
        ),
        lambda: register.zone_stop_frequency(daily_calls, stop_points, network),
    )
    return ranking


def export_service_date_calls(
    daily_calls: DataFrame, output_dir: str, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Export one row per actual call with its delay, partitioned by service date."""
    return export_table(
        calls_by_service_date(daily_calls, network), output_dir, "service_date"
    )


def export_delay_forecast(
    daily_calls: DataFrame, output_dir: str, network: Network = DEFAULT_NETWORK
) -> DataFrame:
    """Export the last day's next-stop delay `forecasts`, plus model and no-change baseline `errors`."""
    with scratch_scope(daily_calls.sparkSession):
        forecasts = forecast.forecast_last_day(
            calls_by_service_date(daily_calls, network), network
        )
        exported_df = export_table(forecasts, f"{output_dir}/forecasts")
    errors = export_table(forecast.forecast_errors(exported_df), f"{output_dir}/errors")
    log.info(
        "Mean absolute error of next-stop delays on the last day: %s",
        errors.first().asDict(),
    )
    return exported_df

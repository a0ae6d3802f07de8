"""Per-network configuration for real-time data: ID prefixes, time zone and known missing links."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, when


@dataclass(frozen=True)
class ManualLink:
    """A bidirectional link between two stations of a line that is absent from observed journeys."""

    line_ref: str
    station_a: str
    station_b: str
    time_s: float


@dataclass(frozen=True)
class Network:
    """Maps IDs between a network's live feed, line reports and timetable."""

    live_prefix: str = "NET"
    timetable_prefix: str = "NET"
    time_zone: str = "Europe/Paris"
    day_start_hour: int = 4
    manual_links: tuple[ManualLink, ...] = ()

    def line_ref(self, line_code: Column | str) -> Column:
        """Return the live feed ID for a line code."""
        return concat(lit(self._line_stem), line_code, lit(":"))

    def stop_ref(self, arrid: Column | str) -> Column:
        """Return the live feed ID for a stop point in the stop registry."""
        return concat(lit(self._stop_stem), arrid, lit(":"))

    def report_line_id(self, line_code: Column | str) -> Column:
        """Return the ID that line reports use for an impacted line."""
        return concat(lit(f"line:{self.timetable_prefix}:"), line_code)

    def route_id(self, line_ref: Column) -> Column:
        """Convert a live line ref to a timetable route ID, or null if the format doesn't match."""
        return self._timetable_id(line_ref, self._line_stem)

    def stop_id(self, stop_ref: Column) -> Column:
        """Convert a live stop ref to a timetable stop ID, or null if the format doesn't match."""
        return self._timetable_id(stop_ref, self._stop_stem)

    @property
    def _line_stem(self) -> str:
        return f"{self.live_prefix}:Line::"

    @property
    def _stop_stem(self) -> str:
        return f"{self.live_prefix}:StopPoint:Q:"

    def _timetable_id(self, ref: Column, prefix: str) -> Column:
        pattern = rf"(?s)\A{re.escape(prefix)}(.*):\z"
        code = when(ref.rlike(pattern), regexp_extract(ref, pattern, 1))
        return concat(lit(f"{self.timetable_prefix}:"), code)


DEFAULT_NETWORK = Network(
    manual_links=(
        ManualLink("NET:Line::L0000001:", "quelvarre - écluse", "pont-zéphrane", 300.0),
    )
)

"""In-memory, pure-Python GTFS archive reader used as a reference for the Spark readers."""

import csv
import io
import re
import zipfile
import zlib
from collections import defaultdict
from itertools import product

from tests.support.builders import Files, read_rows, utc
from tests.support.history_model import DatasetHistory
from transitloom.operators.timetable.history import VERSIONED_TABLES
from transitloom.sources.gtfs import CALENDAR_FILES, FILE_FIELDS, REQUIRED_FILES

_NUMBER_PARSERS = {
    "int": (r"[+-]?\d+", int),
    "double": (r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float),
}


def parse_value(text: str | None, dtype: str):
    if not text or dtype == "string":
        return text or None
    pattern, convert = _NUMBER_PARSERS[dtype]
    return convert(text) if re.fullmatch(pattern, text.strip()) else None


class Archive:
    """A catalog row with its files' `headers` and `records`; both are empty for a bad ZIP."""

    def __init__(self, row: dict):
        self.row = row
        self.headers = {}
        self.records = {}
        self.error = None
        texts = self._texts()
        self.readable = texts is not None
        for name, text in (texts or {}).items():
            lines = [line for line in csv.reader(io.StringIO(text, newline="")) if line]
            header, *records = lines or [[]]
            self.headers[name] = set(header)
            self.records[name] = [
                {
                    column: "".join(values[header.index(column) :][:1])
                    for column in header
                }
                for values in records
            ]

    def _texts(self) -> dict[str, str] | None:
        texts = {}
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.row["archive"] or b""))
            for entry, name in product(archive.infolist(), FILE_FIELDS):
                if name not in texts and entry.filename.endswith(f"{name}.txt"):
                    texts[name] = archive.read(entry).decode("utf-8-sig")
        except UnicodeDecodeError:
            self.error = f"{entry.filename} is not UTF-8"
        except (zipfile.BadZipFile, zlib.error) as error:
            self.error = str(error)
        return None if self.error else texts

    @property
    def status(self) -> str:
        fields = [(name, field) for name in self.headers for field in FILE_FIELDS[name]]
        if not self.readable:
            return "bad_zip"
        if set(REQUIRED_FILES) - set(self.headers) or not set(CALENDAR_FILES) & set(
            self.headers
        ):
            return "missing_file"
        if any(
            field.required and field.name not in self.headers[name]
            for name, field in fields
        ):
            return "missing_column"
        raw_values = [
            (row.get(f.name), f.kind)
            for name, f in fields
            for row in self.records[name]
        ]
        return (
            "bad_number"
            if any(
                text and parse_value(text, dtype) is None for text, dtype in raw_values
            )
            else "ok"
        )

    def files(self) -> Files:
        """Return typed records by file, omitting `bikes_allowed` if the file lacks that column."""
        return {
            name: [
                {
                    field.name: parse_value(record.get(field.name), field.kind)
                    for field in fields
                    if field.name in record or field.name != "bikes_allowed"
                }
                for record in self.records.get(name, [])
            ]
            for name, fields in FILE_FIELDS.items()
        }

    def snapshot(self) -> tuple:
        files = self.files() if self.status == "ok" else {}
        return self.row["slug"], files, self.row["updated_at"], self.row["resource_id"]


def load_archives(data_dir: str, *sort_columns: str) -> list[Archive]:
    """Load the GTFS archives in `data_dir`, sorted by `sort_columns` and then `resource_id`."""
    rows = [
        row
        for row in read_rows(data_dir, "feed_archives")
        if row["payload_format"] == "GTFS"
    ]
    rows.sort(
        key=lambda row: [row[column] for column in (*sort_columns, "resource_id")]
    )
    return [Archive(row) for row in rows]


def archive_file_name(archive: Archive) -> str:
    return f"{archive.row['updated_at']:%Y-%m-%d}_{archive.row['resource_id']}.zip"


def simulate_file_merges(
    archives: list[Archive],
) -> tuple[list[dict], dict[str, DatasetHistory]]:
    """Merge the archives in order as files; return per-archive outcomes and dataset histories."""
    outcomes = []
    histories = defaultdict(DatasetHistory)
    for archive in archives:
        slug, files, published_at, _ = archive.snapshot()
        history, file_name = histories[slug], archive_file_name(archive)
        counts_before = {
            table: len(history.tables[table]) for table in VERSIONED_TABLES
        }
        history.offer(files, utc(file_name[:10]), file_name)
        merge_status = "merged" if history.outcomes[-1][1] else "rejected"
        new_row_counts = {
            f"new_{table}": len(history.tables[table]) - n
            for table, n in counts_before.items()
        }
        status = merge_status if archive.status == "ok" else archive.status
        outcomes.append(
            {"slug": slug, "file_name": file_name, "status": status} | new_row_counts
        )
    for row in outcomes:
        sources = [source for *_, source in histories[row["slug"]].days.values()]
        row["days_supplied"] = sources.count(row["file_name"])
    return outcomes, histories

"""Pure-Python reference model: a tick-by-tick simulation of the directory watcher, plus file parsers."""

import gzip
import json
import math
import re
from collections import defaultdict
from dataclasses import dataclass
from decimal import Decimal

from tests.support.frames import read_rows


@dataclass
class ModelTick:
    tick: int
    ran_ms: int
    listing_ok: bool
    version: int
    admitted: list
    files: list


def is_hidden(path: str) -> bool:
    name = path.rpartition("/")[2]
    return name.startswith((".", "_")) or name.endswith("._COPYING_")


def follow(feed, entries, changes=(), outages=(), window_ticks=0) -> list[ModelTick]:
    """Simulate a feed's ticks in order. ``admitted`` holds (entry, modification time) pairs."""
    lookback_ticks = math.ceil(
        1000 * (feed.min_remember_s or feed.shared_remember_s or 60) / feed.slide_ms
    )
    retention_ticks = max(lookback_ticks, window_ticks)
    cutoff_ms = 0 if feed.new_files_only is False else feed.start_ms
    change_times = defaultdict(list)
    entries_by_parent = defaultdict(list)
    for change in changes:
        change_times[change.entry_id, change.kind].append(change.at_ms)
    for entry in entries:
        if not is_hidden(entry.path):
            entries_by_parent[entry.path.rpartition("/")[0]].append(entry)

    def get_active_outage_ends(kind, time_ms):
        intervals = (
            (o.from_ms, math.inf if o.to_ms is None else o.to_ms)
            for o in outages
            if o.kind == kind
        )
        return [end for start, end in intervals if start <= time_ms < end]

    ticks, seen_paths, version, files = [], {}, 1, []
    for tick in range(1, feed.last_tick + 1):
        ran_ms = tick_ms = feed.zero_ms + tick * feed.slide_ms
        while outage_ends := get_active_outage_ends("stopped", ran_ms):
            ran_ms = max(outage_ends)
        if ran_ms == math.inf:
            break
        listing_ok, admitted = not get_active_outage_ends("listing", ran_ms), []
        for entry in entries_by_parent[""] if listing_ok else []:
            if entry.visible_ms > ran_ms or any(
                at_ms <= ran_ms for at_ms in change_times[entry.entry_id, "delete"]
            ):
                continue
            mtime_ms = max(
                (
                    at_ms
                    for at_ms in change_times[entry.entry_id, "touch"]
                    if at_ms <= ran_ms
                ),
                default=entry.mtime_ms,
            )
            if (
                max(cutoff_ms, tick_ms - lookback_ticks * feed.slide_ms)
                < mtime_ms
                <= tick_ms
                and entry.path not in seen_paths
            ):
                admitted.append((entry, mtime_ms))
                seen_paths[entry.path] = tick
        if admitted:
            version = tick
            files = [
                file
                for root, _ in admitted
                for file in (entries_by_parent[root.path] if root.is_dir else [root])
                if not file.is_dir
            ]
        ticks.append(ModelTick(tick, ran_ms, listing_ok, version, admitted, files))
        if tick >= retention_ticks:
            seen_paths = {
                path: seen_tick
                for path, seen_tick in seen_paths.items()
                if seen_tick >= ticks[tick - retention_ticks].version
            }
    return ticks


def lines_with_offsets(
    data: bytes, delimiter: str | None = None
) -> list[tuple[int, str]]:
    body = data.removeprefix(b"\xef\xbb\xbf")
    parts = re.split(
        b"(%s)"
        % (rb"\r\n|\r|\n" if delimiter is None else re.escape(delimiter.encode())),
        body,
    )
    lines, offset = [], len(data) - len(body)
    for text, terminator in zip(parts[::2], [*parts[1::2], b""], strict=True):
        if text or terminator:
            lines.append((offset if lines else 0, text.decode("utf-8", "replace")))
        offset += len(text) + len(terminator)
    return lines


def parse_csv_record(line: str) -> tuple:
    """Parse a CSV line character by character into (problem, sku, price, stock, title, raw_line)."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') == (state == "closed"):
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
        else:
            return "shape", None, None, None, None, line
    if state == "quoted" or len(fields) != 4:
        return "shape", None, None, None, None, line
    sku, price, stock, title = (field or None for field in fields)
    checks = {
        "sku": sku is not None,
        "price": price is None or re.fullmatch(r"-?[0-9]{1,10}(\.[0-9]{1,2})?", price),
        "stock": stock is None or re.fullmatch(r"-?[0-9]{1,18}", stock),
    }
    for field_name, passed in checks.items():
        if not passed:
            return field_name, None, None, None, None, line
    return None, sku, price and Decimal(price), stock and int(stock), title, None


def parse_json_record(line: str) -> tuple:
    """Parse a JSON line into (is_bad, sku, stock, tags, depot, raw_line)."""
    invalid_record = True, None, None, None, None, line
    try:
        parsed = json.loads(line, parse_constant=int)
    except ValueError:
        return invalid_record
    if not isinstance(parsed, dict):
        return invalid_record
    sku, stock, tags, depot = map(parsed.get, ("sku", "stock", "tags", "depot"))
    is_valid = (
        isinstance(sku, str)
        and (stock is None or type(stock) is int and -(2**63) <= stock < 2**63)
        and (
            tags is None
            or isinstance(tags, list)
            and all(isinstance(tag, str | None) for tag in tags)
        )
        and isinstance(depot, str | None)
    )
    return (False, sku, stock, tags, depot, None) if is_valid else invalid_record


class ReferenceModel:
    """Load the tables in a folder and simulate their feeds with :func:`follow`."""

    def __init__(self, folder: str):
        self.folder = folder
        self.entries = read_rows(folder, "dir_entries")
        self.contents = {
            file.entry_id: file.content for file in read_rows(folder, "raw_files")
        }

    def feeds(self, *kinds: str) -> list:
        matching_feeds = (
            feed
            for feed in read_rows(self.folder, "feeds")
            if not kinds or feed.kind in kinds
        )
        return sorted(matching_feeds, key=lambda feed: feed.feed_id)

    def ticks(self, feed, changes=(), outages=()) -> list[ModelTick]:
        """Simulate a feed, applying only the incident kinds listed in ``changes`` and ``outages``."""
        return follow(
            feed,
            [entry for entry in self.entries if entry.feed_id == feed.feed_id],
            [
                change
                for change in read_rows(self.folder, "entry_changes")
                if change.kind in changes
            ],
            [
                o
                for o in read_rows(self.folder, "outages")
                if o.feed_id == feed.feed_id and o.kind in outages
            ],
        )

    def with_incidents(self, feed) -> list[tuple[ModelTick, list]]:
        """Simulate a feed with all incident kinds, pairing each tick with its files that still existed when it ran."""
        changes = self.records("entry_changes")
        entry_ids_by_path = {
            entry.path: entry.entry_id
            for entry in self.entries
            if entry.feed_id == feed.feed_id
        }

        def exists_at(file, time_ms):
            events = (
                changes[file.entry_id]
                + changes[entry_ids_by_path[file.path.partition("/")[0]]]
            )
            return not any(
                event.kind == "delete" and event.at_ms <= time_ms for event in events
            )

        ticks = self.ticks(feed, ["touch", "delete"], ["listing", "stopped"])
        return [
            (tick, [file for file in tick.files if exists_at(file, tick.ran_ms)])
            for tick in ticks
        ]

    def versions(self, feed) -> list[ModelTick]:
        return [tick for tick in self.ticks(feed) if tick.tick == tick.version]

    def lines(self, files, delimiter: str | None = None) -> list[str]:
        return [
            line for file in files for _, line in self.numbered_lines(file, delimiter)
        ]

    def numbered_lines(
        self, file, delimiter: str | None = None
    ) -> list[tuple[int, str]]:
        return lines_with_offsets(self.unzipped(file), delimiter)

    def unzipped(self, file) -> bytes:
        content = self.contents.get(file.entry_id, b"")
        return gzip.decompress(content) if file.path.endswith(".gz") else content

    def blocked(self, files) -> set[str]:
        items = (line.strip(" ") for line in self.lines(files))
        return {item for item in items if item and not item.startswith("#")}

    def records(self, table_name: str) -> dict[int, list]:
        records_by_entry = defaultdict(list)
        for record in read_rows(self.folder, table_name):
            records_by_entry[record.entry_id].append(record)
        return records_by_entry


def tick_of(feed, time_ms: int) -> int:
    return max(1, -((feed.zero_ms - time_ms) // feed.slide_ms))

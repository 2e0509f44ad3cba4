"""A small shop dataset that tests can append to incrementally. Its feeds tick once a minute."""

import itertools
from decimal import Decimal
from pathlib import Path

from holdover import Tables
from tests.support.frames import add_rows, write_tables

MINUTE_MS = 60_000


class ShopFixture:
    def __init__(
        self,
        spark,
        folder: Path,
        kinds: tuple[str, ...] = ("prices", "prices"),
        remember_s: int = 180,
    ):
        self.folder = write_tables(folder)
        self.tables = Tables(spark, self.folder)
        self._kinds = kinds
        self._clock = {
            "zero_ms": 0,
            "slide_ms": MINUTE_MS,
            "start_ms": 0,
            "min_remember_s": remember_s,
        }
        self._ids = itertools.count(1)
        self.tick_to(1)

    @property
    def history(self):
        return self.tables.history()

    @property
    def prices(self):
        return self.tables.read("price_rows").select(
            "entry_id", "line_no", "sku", "price"
        )

    def tick_to(self, last_tick: int) -> None:
        clock = {**self._clock, "last_tick": last_tick}
        feeds = [
            {"feed_id": n, "watched_dir": str(n), "kind": kind, **clock}
            for n, kind in enumerate(self._kinds, 1)
        ]
        add_rows(self.folder, "feeds", feeds, replace=True)

    def announce(
        self,
        feed_id: int,
        tick: int,
        path: str | None = None,
        is_dir: bool = False,
        length: int = 1,
    ) -> int:
        entry_id = next(self._ids)
        time_ms = tick * MINUTE_MS
        entry = {
            "entry_id": entry_id,
            "feed_id": feed_id,
            "path": path or f"file{entry_id}",
            "is_dir": is_dir,
        }
        add_rows(
            self.folder,
            "dir_entries",
            [{**entry, "mtime_ms": time_ms, "visible_ms": time_ms, "length": length}],
        )
        return entry_id

    def publish(
        self, feed_id: int, tick: int, table_name: str, records: list[dict]
    ) -> None:
        entry_id = self.announce(feed_id, tick)
        add_rows(
            self.folder,
            table_name,
            [
                {"entry_id": entry_id, "line_no": n, **row}
                for n, row in enumerate(records, 1)
            ],
        )

    def publish_prices(self, feed_id: int, tick: int, **prices: int | None) -> None:
        rows = [
            {"sku": sku, "price": None if price is None else Decimal(price)}
            for sku, price in prices.items()
        ]
        self.publish(feed_id, tick, "price_rows", rows)

    def request(self, *requests: tuple[int, int, str]) -> None:
        """Append (request_id, tick, sku) requests for feed 1, each with a quantity of 2."""
        rows = [
            {
                "request_id": request_id,
                "feed_id": 1,
                "arrived_ms": tick * MINUTE_MS,
                "sku": sku,
                "qty": 2,
            }
            for request_id, tick, sku in requests
        ]
        add_rows(self.folder, "requests", rows)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, so tests can assert that nothing was written."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }

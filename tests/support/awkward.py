"""Generate small random tables consisting mostly of edge cases.

All data here, including the corrupted text, is synthetic.
"""

import gzip
import itertools
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.frames import write_tables

MIDNIGHT_MS = 1_709_510_400_000
HOUR_MS = 3_600_000

KINDS = (
    ["prices"] * 4
    + ["ranges", "rules", "weights", "text", "blocklist", "pairs", "delimited"] * 2
    + ["csv", "json"]
)
SKUS = [f"S{i}" for i in range(9)] + [
    "s1",
    " S1",
    "",
    "\u00e9",
    "e\u0301",
    "\uffee",
    "\U0001f9ed",
    None,
]
FILENAME_SUFFIXES = [
    "",
    "",
    "",
    " (1)",
    "[1]",
    "{a,b}",
    ",c",
    "+d",
    "%20e",
    "\u00fc",
    "*",
    "=1",
    "#",
    "?",
]
ADDRESSES = [
    *range(-3, 40),
    255,
    256,
    257,
    4095,
    4096,
    2**40,
    -(2**40),
    2**63 - 1,
    2**63 - 2,
    -(2**63),
    None,
]
ROUTES = [
    "",
    "/",
    "/a",
    "/a/",
    "/ab",
    "/a/b",
    "/a//b",
    "/a/b/c",
    "a",
    "a/b",
    "/%",
    "/a/b" + "/x" * 200,
    None,
]
QUANTITIES = [None, -(2**31), -1, 0, 1, 1, 2, 3, 5, 2**31 - 1]

TEXT_LINES = [
    b"",
    b" ",
    b"S1",
    b" S2  ",
    b"\tS3",
    b"#S4",
    b" #S5",
    b"S6",
    b"\xff",
    b"\xe4\xb8",
    b"\xed\xa0\x80",
    b"\x00",
]
TEXT_LINES += [
    b"S1\tone",
    b"S1\ttwo\tmore",
    b"S2\t",
    b"\tv",
    b"a=b||c=d=e|||",
    b"x\x1ey",
    b"\xef\xbb\xbfS7",
    b"\x0b\x0c\x85",
]
TEXT_LINES += [
    "S1\t\uffee".encode(),
    "S1\t\U0001f9ed".encode(),
    "a\u2028b\u0085".encode(),
    "\u00e9".encode(),
    b"z" * 70_000,
]
CSV_FIELDS = [
    "",
    "",
    "S1",
    "S2",
    "1",
    "22",
    "-3",
    "4.5",
    "6.78",
    "1.234",
    "+1",
    " 1",
    "1.",
    ".5",
    "\u0663",
    "1e2",
    "9" * 10,
]
CSV_FIELDS += [
    "9" * 11,
    "9" * 18,
    "9" * 19,
    '""',
    '"7"',
    '"a,b"',
    '"a""b"',
    '""""',
    'a"b',
    '"open',
    '"a"b',
    "1\u2028",
    "\\",
]
JSON_VALUES = {
    "sku": [
        '"S1"',
        '"S2"',
        '""',
        '"\\u00e9\\n"',
        '"S3"',
        '"S4"',
        "null",
        "1",
        '["S1"]',
    ],
    "stock": [
        "1",
        "-0",
        "null",
        str(2**63 - 1),
        str(-(2**63)),
        "7",
        str(2**63),
        "1.0",
        "1e2",
        '"1"',
        "true",
        "01",
    ],
    "tags": [
        "[]",
        '["a",null]',
        "[null]",
        "null",
        '["b","a"]',
        '["a",1]',
        '"a"',
        '[["a"]]',
        "{}",
    ],
    "depot": ['"north"', '"south"', "null", "2"],
    "SKU": ["1"],
    "other": ['{"a":1,"a":2}', "[1.5]", "NaN", "'x'"],
}


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    return write_tables(output_dir, **EdgeCaseGenerator(seed).tables())


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ids = iter(self.random.sample(range(-50, 100_000), 20_000))

    def tables(self) -> dict[str, list[dict]]:
        feeds = [self.feed(3 * i - 4, kind) for i, kind in enumerate(KINDS)]
        feeds[3]["last_tick"] = 1
        entries = [
            entry
            for feed in [*feeds, self.feed(999, "prices")]
            for entry in self.entries(feed)
        ]
        feeds += [self.feed(100, "prices"), self.feed(101, "text")]
        feeds_by_id = {feed["feed_id"]: feed for feed in feeds}
        tables = {
            "feeds": feeds,
            "dir_entries": entries,
            "requests": self.requests(feeds),
        }
        tables["outages"] = [outage for feed in feeds for outage in self.outages(feed)]
        for entry in entries:
            feed = feeds_by_id.get(entry["feed_id"], feeds[0])
            for name, rows in [
                ("entry_changes", self.changes(feed)),
                self.contents(feed["kind"], entry),
            ]:
                tables.setdefault(name, []).extend(
                    {"entry_id": entry["entry_id"], **row} for row in rows
                )
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def feed(self, feed_id: int, kind: str) -> dict:
        zero_ms = MIDNIGHT_MS + self.pick([0, 0, HOUR_MS, 1_234])
        has_options = kind in ("pairs", "delimited")
        return {
            "feed_id": feed_id,
            "watched_dir": f"landing/{kind}",
            "kind": kind,
            "zero_ms": zero_ms,
            "slide_ms": self.pick([HOUR_MS, HOUR_MS, 2 * HOUR_MS, 2_500_001]),
            "last_tick": (
                self.random.randint(19, 27)
                if kind == "prices"
                else self.random.randint(7, 12)
            ),
            "start_ms": zero_ms + self.pick([0, 1, HOUR_MS // 5, HOUR_MS]),
            "new_files_only": self.pick([True, False, None]),
            "min_remember_s": self.pick([None, 3_600, 7_200, 9_000]),
            "shared_remember_s": self.pick([None, 14_400]),
            "record_delimiter": (
                self.pick(["||", "\x1e", None]) if has_options else None
            ),
            "key_separator": self.pick(["=", "|", None]) if has_options else None,
        }

    def time_near(self, feed: dict, tick: int) -> int:
        return (
            feed["zero_ms"]
            + tick * feed["slide_ms"]
            + self.pick([0, 0, 1, -1, -1, -feed["slide_ms"] // 2])
        )

    def any_time(self, feed: dict) -> int:
        return self.time_near(feed, self.random.randint(-1, feed["last_tick"] + 1))

    def entries(self, feed: dict):
        names = (f"-chunk-{i}{self.pick(FILENAME_SUFFIXES)}" for i in itertools.count())
        for tick in self.random.sample(
            range(-1, feed["last_tick"] + 3), feed["last_tick"] // 3 + 1
        ):
            for _ in range(self.random.randint(1, 5)):
                name = (
                    self.pick([""] * 8 + [".", "_"]) + f"run{tick // 2}" + next(names)
                )
                name += self.pick(
                    [".txt", ".txt", ".parquet", ".gz", ".TXT", "", "._COPYING_"]
                )
                visible_tick = tick + self.pick([0, 0, 0, 0, -2, 1, 2, 3])
                is_dir = self.random.random() < 0.2
                yield self.entry(feed, name, is_dir, tick, visible_tick)
                if is_dir and self.random.random() < 0.85:
                    for child in (
                        "a.txt",
                        "b [2].gz",
                        "_SUCCESS",
                        ".tmp",
                        "c._COPYING_",
                        "k=v",
                        "k=v/deep.txt",
                    ):
                        yield self.entry(
                            feed,
                            f"{name}/{child}",
                            child == "k=v",
                            tick - self.pick([0, 9]),
                            visible_tick,
                        )

    def entry(
        self, feed: dict, path: str, is_dir: bool, mtime_tick: int, visible_tick: int
    ) -> dict:
        return {
            "entry_id": next(self.ids),
            "feed_id": feed["feed_id"],
            "path": path,
            "is_dir": is_dir,
            "mtime_ms": self.time_near(feed, mtime_tick),
            "visible_ms": self.time_near(feed, visible_tick),
            "length": (
                0
                if is_dir or self.random.random() < 0.12
                else self.random.randint(1, 999)
            ),
        }

    def changes(self, feed: dict) -> list[dict]:
        count = self.pick([0, 0, 0, 1, 2, 5])
        changes = [
            {
                "kind": self.pick(["touch"] * 4 + ["delete"]),
                "at_ms": self.any_time(feed),
            }
            for _ in range(count)
        ]
        return changes + changes[:1]

    def outages(self, feed: dict):
        for kind in ("listing", "stopped") * 2:
            from_ms = self.any_time(feed)
            duration_ms = self.pick(
                [0, 1, *(ticks * feed["slide_ms"] for ticks in (1, 1, 2, 2, 4)), None]
            )
            to_ms = None if duration_ms is None else from_ms + duration_ms
            outage = {
                "feed_id": feed["feed_id"],
                "kind": kind,
                "from_ms": from_ms,
                "to_ms": to_ms,
            }
            yield from [outage] * self.pick([1, 2])

    def contents(self, kind: str, entry: dict) -> tuple[str, list[dict]]:
        row_factories = {
            "prices": self.price,
            "ranges": self.range,
            "rules": self.rule,
            "weights": self.weight,
        }
        if kind in row_factories:
            count = self.pick([1, 3, 12]) if entry["length"] else 0
            return f"{kind[:-1]}_rows", [
                {"line_no": line_no + 1, **row_factories[kind]()}
                for line_no in range(count)
            ]
        if entry["is_dir"]:
            return "raw_files", []
        make_line = {"csv": self.csv_line, "json": self.json_line}.get(
            kind, lambda: self.pick(TEXT_LINES)
        )
        count = self.pick([0, 1, 40, 90] if kind in ("csv", "json") else [0, 1, 4, 9])
        content = self.pick([b"", b"", b"\xef\xbb\xbf"])
        content += b"".join(
            make_line() + self.pick([b"\n", b"\r\n", b"\r"]) for _ in range(count)
        )
        content += self.pick([b"", make_line()])
        content = (
            gzip.compress(content, mtime=0)
            if entry["path"].endswith(".gz")
            else content
        )
        return "raw_files", [{"content": content if entry["length"] else b""}]

    def price(self) -> dict:
        return {
            "sku": self.pick(SKUS),
            "title": self.pick([None, "", "t"]),
            "category": self.pick([None, "a", "a", "a", "b"]),
            "price": self.pick(
                [
                    None,
                    *map(
                        Decimal, ["0", "-1.5", "9999999999.99"] + ["1.10", "2.25"] * 12
                    ),
                ]
            ),
            "replaced_by": self.pick([None, self.pick(SKUS)]),
            "changed_at": self.pick(
                [
                    None,
                    datetime(2024, 3, 4)
                    + timedelta(microseconds=self.random.randint(0, 3)),
                ]
            ),
            "tags": self.pick([None, [], [None], ["a", "b"], ["b", "a"]]),
            "pack": self.pick(
                [None, {"units": None, "grams": None}, {"units": 1, "grams": 2}]
            ),
        }

    def range(self) -> dict:
        return {
            "first_address": self.pick(ADDRESSES),
            "last_address": self.pick(ADDRESSES),
            "area": self.pick([None, *"abcde"]),
        }

    def rule(self) -> dict:
        decision = self.pick([None, "allow", "review", "deny"])
        return {
            "prefix": self.pick(ROUTES),
            "min_qty": self.pick([None, self.pick(QUANTITIES)]),
            "decision": decision,
        }

    def weight(self) -> dict:
        feature = self.pick(
            [
                None,
                "bias",
                "channel=web",
                "channel=",
                "channel=app",
                f"sku={self.pick(SKUS)}",
                "other",
            ]
        )
        return {
            "feature": feature,
            "weight": self.pick([None, 0.0, 0.25, -1.5, 0.1, 900.0, -900.0]),
        }

    def csv_line(self) -> bytes:
        return ",".join(
            self.pick(CSV_FIELDS[: self.pick([9, 99])])
            for _ in range(self.pick([0, 3, 5] + [4] * 12))
        ).encode()

    def json_line(self) -> bytes:
        keys = [
            "sku",
            *self.random.choices(list(JSON_VALUES), k=self.pick([0, 1, 2, 3])),
        ]
        text = (
            "{"
            + ",".join(f'"{key}":{self.pick(JSON_VALUES[key])}' for key in keys)
            + "}"
        )
        malformed = [
            text[:-1],
            f"{text} x",
            text + text,
            f"[{text}]",
            f"{text}]",
            f"{text},0]",
            "null",
            "3",
            "{}",
            "\f",
        ]
        return self.pick([text] * 30 + [f" {text}\t", "", " \t", *malformed]).encode()

    def requests(self, feeds: list[dict]) -> list[dict]:
        rows = []
        for request_id in range(1_500):
            feed = self.pick(feeds[:4] * 4 + feeds)
            rows += [
                {
                    "request_id": request_id,
                    "feed_id": self.pick([feed["feed_id"]] * 20 + [None, 999]),
                    "arrived_ms": self.any_time(feed),
                    "event_ms": self.pick(
                        [None, *(self.any_time(feed) for _ in range(5))]
                    ),
                    "visitor_id": self.pick([None, *range(30)]),
                    "sku": self.pick(
                        ["S1", self.pick(SKUS), self.pick([*SKUS, "unlisted"])]
                    ),
                    "qty": self.pick(QUANTITIES),
                    "channel": self.pick([None, "", "web", "app"]),
                    "address": self.pick(ADDRESSES),
                    "route": self.pick(ROUTES),
                    "accepted": self.pick([None, True, False]),
                }
            ] * (400 if request_id == 7 else self.pick([1, 1, 1, 2]))
        return rows

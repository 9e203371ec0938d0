"""Synthetic test data: chat rooms, export files and report requests."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomtally.rooms import typed_rooms
from roomtally.schema import MANDATORY_COLUMNS, ROOM_COLUMNS

_ROOM_FIELDS = [
    *((name, pa.string()) for name in (*ROOM_COLUMNS, "clientid")),
    ("exported_at", pa.timestamp("us")),
]
SCHEMAS = {
    "chat_rooms": pa.schema(_ROOM_FIELDS),
    "room_updates": pa.schema([("update_id", pa.int64()), *_ROOM_FIELDS]),
    "export_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("clientid", pa.string()),
            ("file_path", pa.string()),
            ("modified_at", pa.timestamp("us")),
            ("content", pa.string()),
        ]
    ),
    "report_requests": pa.schema(
        [
            ("request_id", pa.int64()),
            ("clientid", pa.string()),
            ("base_path", pa.string()),
            ("export_path", pa.string()),
            ("last_month", pa.int32()),
            ("requested_at", pa.timestamp("us")),
        ]
    ),
}

# Synthetic, deliberately malformed values.
INVALID_TIMESTAMPS = [
    "",
    "N/A",
    "31-02-2024 10:00:00",
    "1-3-2024 10:00:00",
    "01-03-2024 24:00:00",
    "01-03-2024 10:00:60",
    "01-03-2024 10:00:00\n",
    " 01-03-2024 10:00:00",
    "01-03-0000 10:00:00",
    "2024-03-01 10:00:00",
    "٠١-03-2024 10:00:00",
]
EDGE_CASE_DURATIONS = [
    "",
    "00:01",
    "x:y:z",
    "1:2:3:4",
    "1:2:3:x",
    "00::05",
    "00:00:-5",
    " +1 : 0 : 07 ",
    "00:00:01.5",
    "2147483647:00:00",
    "2147483648:00:00",
    "00:00:09\n",
    "\t0:0:1",
]
EDGE_CASE_SCORES = ",NaN,4/5,4.0,4.5,10,0,-1, 2 ,+3,.5,5.,1e0,2.1".split(",")
COMMENTS = [
    "",
    " \t",
    "Flow finished",
    "flow  FINISHED",
    "Case 123 closed",
    "case #9\nclosed",
    'Said "thanks", then left',
    "two\r\nlines, see notes\\",
    "Café visit booked",
    "Café visit booked",
    "Überweisung geprüft 👍",
    "配送状況を確認",
    "refund refund REFUND and label",
]
STEPS = ["Start", "Menu", "menu", "Pay", "Help", "Ask", "Again", "Bye", "Café"]


def format_export_time(timestamp: datetime) -> str:
    return timestamp.strftime("%d-%m-%Y %H:%M:%S")


def room(**overrides) -> dict:
    """Build a room record, defaulting to a resolved room closed by the bot in March 2024."""
    return {
        **dict.fromkeys(ROOM_COLUMNS),
        "roomcode": "r1",
        "userid": "u1",
        "roomstatus": "RESOLVED",
        "closedby": "System",
        "chatendtime": "04-03-2024 10:00:00",
        "clientid": "acme",
        "exported_at": datetime(2024, 3, 5, 2),
        **overrides,
    }


def create_table_df(
    spark: SparkSession, rows: Iterable[dict], table: str = "chat_rooms"
) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    spark_types = {
        pa.int64(): "bigint",
        pa.int32(): "int",
        pa.timestamp("us"): "timestamp_ntz",
    }
    ddl = ", ".join(
        f"{field.name} {spark_types.get(field.type, 'string')}"
        for field in SCHEMAS[table]
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]), ddl)


def typed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return typed_rooms(create_table_df(spark, rows))


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), columns), schema)


def write_export_files(folder: Path, files: Iterable[dict]) -> None:
    """Write the ``content`` of each export file to its ``file_path`` under ``folder``."""
    for file in files:
        path = folder / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())


def write_rows(path: Path, rows: Iterable[dict], table: str = "chat_rooms") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), path)


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all four tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", tables.get(name, []), name)
    return str(folder)


def to_csv_text(
    rows: Iterable[dict], header: Sequence[str] = ROOM_COLUMNS, **dialect
) -> str:
    """Serialize room records as a CSV export with the given header."""
    columns = [
        "main_menu" if "menu" in name.lower() else name.lower() for name in header
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(header)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def make_edge_case_rooms(count: int, seed: int) -> list[dict]:
    """Generate low-cardinality rooms to force ties and duplicates. A third share one user ID."""
    rng = random.Random(seed)

    def maybe_replace(value, edge_cases: list, probability: float = 0.12):
        return rng.choice([None, *edge_cases]) if rng.random() < probability else value

    def generate_duration() -> str | None:
        seconds = rng.choice(
            [0, 5, 30, 31, 60, 61, 90, 300, 301, 3600, rng.randrange(200_000)]
        )
        text = f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
        return maybe_replace(text, EDGE_CASE_DURATIONS, 0.2)

    def generate_end_time() -> datetime:
        day = rng.choice(
            [
                datetime(2024, 2, 26) + timedelta(days=rng.randrange(9)),
                datetime(2024, 1, 1) + timedelta(days=rng.randrange(91)),
                datetime(2023, 1, 1) + timedelta(days=rng.randrange(460)),
                rng.choice(
                    [
                        datetime(2023, 3, 31),
                        datetime(2023, 12, 31),
                        datetime(1970, 1, 1),
                    ]
                ),
            ]
        )
        return day + timedelta(
            seconds=rng.choice([0, 1, 1800, 3599, 3600, 3601, 84600, 86399])
        )

    rooms: list[dict] = []
    while len(rooms) < count:
        ended_at = generate_end_time()
        triggered_at = ended_at + timedelta(seconds=rng.choice([0, 30]))
        submitted_at = triggered_at + timedelta(
            seconds=rng.choice([-5, 0, 60, 1800, 259200, 259201])
        )
        separator = rng.choice(["->"] * 6 + [" -> ", "->->", "-> ->"])
        export_lag = rng.choice(
            [-0.5, 0, 40000, 172800, 172800.5, 172801, 259200, 259200.5, 3_000_000]
        )
        flow = separator.join(
            ["Start"] * rng.randrange(2) + rng.choices(STEPS, k=rng.randrange(1, 7))
        )
        record = {
            "roomcode": maybe_replace(
                f"r{rng.randrange(count // 2)}", ["", "hot", "hot", "R1", "é"], 0.2
            ),
            "userid": maybe_replace(
                rng.choice(["guest", *(f"u{rng.randrange(n)}" for n in (9, 400))]),
                ["", "007", "7"],
            ),
            "roomstatus": maybe_replace(
                "RESOLVED", ["resolved", " Resolved ", "ACTIVE", "", "reſolved"]
            ),
            "closedby": maybe_replace(
                rng.choice(["System", "System", "Dina", "Ann", "Bo", "Cy"]),
                ["System ", "system", ""],
            ),
            "chatendtime": maybe_replace(
                format_export_time(ended_at), INVALID_TIMESTAMPS
            ),
            "useros": rng.choice(
                [
                    None,
                    "",
                    "Android 14",
                    "Androi",
                    "android",
                    "iOS 17",
                    " iOS",
                    "iPadOS",
                    "macOS",
                ]
                + ["Window 95", "Linux"]
            ),
            "chatchannel": maybe_replace(
                rng.choice(["LIVECHAT", "WHATSAPP", "SMS"]), ["livechat", ""]
            ),
            "csattriggeredat": maybe_replace(
                format_export_time(triggered_at), INVALID_TIMESTAMPS, 0.2
            ),
            "csatsubmittedat": maybe_replace(
                format_export_time(submitted_at), [None] * 20 + INVALID_TIMESTAMPS, 0.45
            ),
            "csatscore": maybe_replace(
                str(rng.randrange(1, 6)), EDGE_CASE_SCORES, 0.25
            ),
            "main_menu": rng.choice(
                [None, "", "Orders", "orders", "Billing", "📦", "Ｚ"]
            ),
            "recipeflow": maybe_replace(
                flow, ["", "->", " ", f"{flow}->", f" {flow} ", "A-->B>"]
            ),
            "firstagentfirstresponsetime": generate_duration(),
            "totalagentresponsetime": generate_duration(),
            "averageagentresponsetime": generate_duration(),
            "recipeid": maybe_replace(rng.choice(["01", "01", "1", "02"]), [""]),
            "recipename": rng.choice([None, "", "Help Desk", "Main Bot"]),
            "closingcomment": rng.choice([None, *COMMENTS]),
            "clientid": rng.choice(
                ["acme"] * 6 + ["group.east/shop"] * 3 + ["Z 100%+"]
            ),
            "exported_at": ended_at + timedelta(seconds=export_lag),
        }
        rooms += [record] * rng.choice([1] * 8 + [2, 3])
        if rng.random() < 0.1:
            rooms.append({**record, rng.choice(ROOM_COLUMNS[1:]): None})
    return [*rooms, room(clientid="quiet", roomstatus="ACTIVE", chatendtime=None)]


def make_edge_case_updates(rooms: list[dict], count: int, seed: int) -> list[dict]:
    """Generate newer, stale and duplicate updates for the given rooms and some new ones."""
    rng = random.Random(seed)
    updates: list[dict] = []
    for update_id, new_values in zip(
        rng.sample(range(10 * count), count), make_edge_case_rooms(count, seed)
    ):
        original = rng.choice(rooms)
        update = {
            **original,
            **{
                name: new_values[name]
                for name in rng.sample([*ROOM_COLUMNS, "clientid"], 4)
            },
            "update_id": update_id,
            "exported_at": original["exported_at"]
            + timedelta(days=rng.choice([-1, 0, 0, 1, 400])),
        }
        if rng.random() < 0.1:
            update["roomcode"] = f"new{rng.randrange(20)}"
        if rng.random() < 0.4 and original["chatendtime"] not in (
            None,
            *INVALID_TIMESTAMPS,
        ):
            ended_at = datetime.strptime(original["chatendtime"], "%d-%m-%Y %H:%M:%S")
            delay = timedelta(
                seconds=rng.choice([-1, 0, 30, 900, 259200, 259230, 259231])
            )
            update["csatsubmittedat"] = format_export_time(ended_at + delay)
        updates += [update] * rng.choice([1, 1, 1, 2])
    rng.shuffle(updates)
    return updates


def make_edge_case_files(seed: int) -> list[dict]:
    """Generate export files in every known layout, each with up to a few dozen rooms."""
    rng = random.Random(seed)
    rooms = make_edge_case_rooms(500, seed)

    def sample_rooms() -> list[dict]:
        return rng.sample(rooms, 40)

    shuffled_header = [
        name.upper() for name in rng.sample(ROOM_COLUMNS, len(ROOM_COLUMNS))
    ]
    standard_csv = to_csv_text(sample_rooms())
    contents = [
        ("acme", standard_csv),
        ("acme", standard_csv),
        ("acme", to_csv_text(sample_rooms(), shuffled_header, lineterminator="\r\n")),
        ("acme", "\ufeff" + to_csv_text(sample_rooms(), quoting=csv.QUOTE_ALL)),
        (
            "acme",
            to_csv_text(
                sample_rooms(), ["Tags", "Main-Menu", *MANDATORY_COLUMNS]
            ).rstrip("\n"),
        ),
        (
            "acme",
            to_csv_text(
                sample_rooms(), [name for name in ROOM_COLUMNS if "score" not in name]
            ),
        ),
        ("acme", ""),
        ("beta", standard_csv),
        ("beta", to_csv_text([])),
        ("beta", "\ufeff\r\n\n"),
        (
            "beta",
            "\n" + standard_csv + '\n\r\nshort,record\n \n""\n' + "x," * 25 + "long\n",
        ),
        (
            "beta",
            "MainMenu,UserId," + to_csv_text([room()]).replace("\nr1", "\nfirst,u0,r1"),
        ),
        ("beta", "just,some,words\n1,2,3\n"),
        ("no menu+%", to_csv_text(sample_rooms(), MANDATORY_COLUMNS)),
        ("rejected", to_csv_text(sample_rooms(), ROOM_COLUMNS[2:])),
    ]
    return [
        {
            "file_id": 100 - index,
            "clientid": client,
            "file_path": f"landing/{client}/rooms_{index}.csv",
            "modified_at": datetime(2024, 3, 1) + timedelta(days=index),
            "content": content,
        }
        for index, (client, content) in enumerate(contents)
    ]


def make_edge_case_requests() -> list[dict]:
    """Build report requests that together cover every final status."""
    arguments = [
        ("acme", "landing/acme/", "out/", 3, datetime(2024, 4, 1)),
        ("acme", "landing/acme", "out", None, datetime(2024, 4, 1)),
        ("acme", "landing/beta//", "out", 3, datetime(2024, 3, 31)),
        ("../all", "landing", "out", None, datetime(2024, 3, 1)),
        ("plain/shop", "landing/no menu+%/", "out", 12, datetime(2024, 1, 2)),
        ("beta", "landing/beta", "", 3, datetime(2024, 4, 2)),
        ("beta", "landing/bet", "out", 3, datetime(2024, 4, 2)),
        ("acme", "landing/rejected", "out", 3, datetime(2024, 4, 9)),
        ("beta", "landing/beta", "out", 0, datetime(2024, 4, 2)),
        ("beta", "landing/beta", None, 3, datetime(2024, 4, 2)),
        ("", "landing/beta", "out", 3, datetime(2024, 4, 2)),
        (None, "landing/beta", "out", 13, datetime(2024, 4, 2)),
        ("beta", "/", "out", 3, datetime(2024, 4, 2)),
    ]
    columns = SCHEMAS["report_requests"].names
    return [
        dict(zip(columns, (request_id, *values)))
        for request_id, values in enumerate(arguments, 1)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rooms = make_edge_case_rooms(2500, seed=1)
    return {
        "chat_rooms": rooms,
        "room_updates": make_edge_case_updates(rooms, 600, seed=2),
        "export_files": make_edge_case_files(seed=3),
        "report_requests": make_edge_case_requests(),
    }

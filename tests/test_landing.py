"""Tests for reading directories of CSV exports. All input files are synthetic."""

import csv
import gzip
import io
import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomtally.jobs.ingest import compact, load
from roomtally.rooms import typed_rooms
from roomtally.schema import MANDATORY_COLUMNS, MENU_HEADERS, ROOM_COLUMNS
from roomtally.sources import archive, csv_records, exports, landing
from roomtally.sources.files import list_input_files
from roomtally.sources.tables import load_table
from roomtally.streaming.export_ingest import ExportIngest
from tests import samples
from tests.support import (
    assert_rows,
    configured,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)

ARCHIVE_SCHEMA = "clientid string, file_id bigint, content string"

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000

HEADER = ",".join(ROOM_COLUMNS)
EMPTY_FIELDS = "," * (len(ROOM_COLUMNS) - 1)

# Each case is (header, records, expected (roomcode, closingcomment) pairs).
CSV_EDGE_CASES = {
    "broken_header": (
        f'"Note\nfor us",{HEADER}\n',
        f"x,r1{EMPTY_FIELDS}ok\n",
        [("r1", "ok")],
    ),
    "blank_first": (
        f"\r\n{HEADER}\r\n",
        f"r1{EMPTY_FIELDS}ok\r\n\r\nr2{EMPTY_FIELDS}\r\n",
        [("r1", "ok"), ("r2", None)],
    ),
    "return_first": (f"{HEADER}\n", f'"\r"{EMPTY_FIELDS}ok\n', [("\r", "ok")]),
    "return_last": (
        f"\ufeff{HEADER}\n",
        f'r1{EMPTY_FIELDS}"done\r"\nr2{EMPTY_FIELDS}"\r"\r\nr\r3{EMPTY_FIELDS}"a ""b""\n\n\r\nc\\"\n',
        [("r1", "done\r"), ("r2", "\r"), ("r\r3", 'a "b"\n\n\r\nc\\')],
    ),
}

# Simulate large files: Spark would split them, and their lines span many Arrow batches.
LARGE_FILE_SIMULATION_CONF = {
    "spark.sql.files.maxPartitionBytes": "1k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def read_by_hand(content: str) -> list[tuple] | None:
    """Parse a file's rooms with Python's CSV reader, or return None if it should be rejected."""
    rows = [
        row for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"))) if row
    ]
    header = [name.lower() for name in (rows[0] if rows else [])]
    header = ["main_menu" if name in MENU_HEADERS else name for name in header]
    if not set(MANDATORY_COLUMNS) <= set(header):
        return None
    records = [dict(reversed(list(zip(header, row)))) for row in rows[1:]]
    return [
        tuple(record.get(name) or None for name in ROOM_COLUMNS) for record in records
    ]


def parse_room_tuples(content: str, batch_size: int) -> list[tuple]:
    lines = [
        {"uri": "f", "modified_at": 0, "line": line}
        for line in content.split("\n")[:-1]
    ]
    batches = csv_records.parse_files(
        pa.Table.from_pylist(lines).to_batches(batch_size)
    )
    _, *rooms = pa.Table.from_batches(batches).select(ROOM_COLUMNS).to_pylist()
    return [tuple(room.values()) for room in rooms]


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> tuple[Path, dict[str, list[tuple] | None]]:
    """Return a landing directory of edge-case files and the expected rooms for each file."""
    landing_dir = tmp_path_factory.mktemp("landing")
    files = samples.make_edge_case_files(seed=7)
    samples.write_export_files(landing_dir, files)
    return landing_dir, {
        f"file:{landing_dir}/{f['file_path']}": read_by_hand(f["content"])
        for f in files
    }


@pytest.mark.parametrize(
    "settings", [{}, LARGE_FILE_SIMULATION_CONF], ids=["small", "large"]
)
def test_maps_columns_by_header_regardless_of_file_size(spark, landed, settings):
    landing_dir, rooms_by_file = landed
    expected = [
        (path, *room) for path, rooms in rooms_by_file.items() for room in rooms or []
    ]
    with configured(spark, settings):
        parsed_df = landing.read_folder(spark, str(landing_dir))
        assert_rows(exports.filter_records(parsed_df).drop("modified_at"), expected)
        all_files_df = parsed_df.union(
            landing.find_empty_files(list_input_files(parsed_df), parsed_df)
        )
        reasons = {
            path: reason
            for path, reason, _ in collect_sorted_rows(
                exports.file_tally().of(all_files_df)
            )
            if reason
        }
    assert set(reasons) == {
        path for path, rooms in rooms_by_file.items() if rooms is None
    }
    assert {"no header", "missing columns: roomcode,userid"} < set(reasons.values())


@pytest.fixture(scope="module")
def tricky(tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write small, gzip and 35 MB files per edge case; return the directory and room counts."""
    input_dir = tmp_path_factory.mktemp("tricky")
    expected = []
    for case, (header, records, rooms) in CSV_EDGE_CASES.items():
        padding = f"{',' * 30}{'x' * 10_000}\n"
        for name, repeats in (
            (f"{case}.csv", 1),
            (f"{case}.csv.gz", 400),
            (f"{case}.large", 3500),
        ):
            content = (header + (records + padding) * repeats).encode()
            (input_dir / name).write_bytes(
                gzip.compress(content) if "gz" in name else content
            )
            expected += [(name, *room, repeats) for room in (*rooms, (None, None))]
    return str(input_dir), expected


@pytest.mark.parametrize("way", ["batch", "stream"])
def test_parses_line_breaks_consistently_in_small_large_and_gzip_files(
    spark, tricky, tmp_path, way
):
    input_dir, expected = tricky
    rooms_df = exports.filter_records(landing.read_folder(spark, input_dir))
    if way == "stream":
        job = ExportIngest(spark, str(tmp_path), input_dir)
        job.catch_up(landing.stream_folder(spark, input_dir))
        rooms_df = job.rooms()
    file_name = F.substring_index("file_path", "/", -1)
    assert_rows(
        rooms_df.groupBy(file_name, "roomcode", "closingcomment").count(), expected
    )


@given(
    st.lists(
        st.lists(st.text('a é,"\r\n\\', max_size=6), min_size=1, max_size=20),
        max_size=6,
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    st.integers(1, 5),
)
def test_parser_matches_csv_reader_for_any_batch_size(
    records, line_ending, quoting, batch_size
):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
        [ROOM_COLUMNS, *records]
    )
    assert parse_room_tuples(buffer.getvalue(), batch_size) == read_by_hand(
        buffer.getvalue()
    )


@given(st.text('aé,"\r\n', max_size=40), st.integers(1, 3))
def test_parses_malformed_quoting_consistently_across_batch_sizes(text, batch_size):
    content = f"{HEADER}\n{text}\n"
    assert parse_room_tuples(content, batch_size) == parse_room_tuples(content, 1000)


@pytest.mark.parametrize("limit", [20, 1000])
def test_unclosed_quote_does_not_drop_records(monkeypatch, limit):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", limit)
    rooms = parse_room_tuples(f'{HEADER}\n"open,u1\n' + "r2,u2\n" * 10, batch_size=2)
    assert [room[:2] for room in rooms] == [('"open', "u1"), *[("r2", "u2")] * 10]


def test_reads_compressed_files_and_multiple_globs_in_one_scan(spark, tmp_path):
    content = samples.to_csv_text([samples.room(userid="007")])
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(content.encode()))
    (tmp_path / "two.csv").write_text(content)
    (tmp_path / "other.txt").write_text(content)
    parsed_df = landing.read_folder(spark, [f"{tmp_path}/*.gz", f"{tmp_path}/two.csv"])
    assert_rows(exports.filter_records(parsed_df).select("userid"), [("007",)] * 2)
    assert (
        get_physical_plan(parsed_df).count("Scan") == 1
        and parsed_df.sparkSession is spark
    )


def test_load_exports_writes_and_logs_rooms_and_files(spark, landed, tmp_path, caplog):
    landing_dir, rooms_by_file = landed
    caplog.set_level("INFO", "roomtally")
    load.load_exports(spark, str(landing_dir), str(tmp_path))

    room_count = sum(len(rooms or []) for rooms in rooms_by_file.values())
    assert (
        spark.read.parquet(f"{tmp_path}/loaded/table=raw_rooms").count() == room_count
    )
    assert f"read {room_count} rows" in caplog.text
    files_df = spark.read.parquet(f"{tmp_path}/loaded/table=files")
    expected_statuses = [
        (path, rooms is not None) for path, rooms in rooms_by_file.items()
    ]
    assert_rows(files_df.selectExpr("file_path", "reason IS NULL"), expected_statuses)
    assert all(
        path in caplog.text for path, rooms in rooms_by_file.items() if rooms is None
    )


@pytest.mark.parametrize(
    "restore", [archive.restore_files, archive.write_through_hadoop]
)
def test_restore_preserves_file_ids_and_rooms(spark, tmp_path, restore):
    content = samples.to_csv_text([samples.room(closingcomment="last")]).rstrip("\n")
    clients = ["", "../up", "_a b+c%20=:*", "Café"]
    files = [(client, file_id, content) for file_id, client in enumerate(clients)]
    restore(samples.create_df(spark, files, ARCHIVE_SCHEMA), str(tmp_path))
    partition_cols = {
        name: landing.extract_partition_value(name) for name in ("clientid", "file_id")
    }
    rooms_df = exports.filter_records(
        landing.read_folder(spark, str(tmp_path), partition_cols)
    )
    expected = [(client, str(file_id), "last") for client, file_id, _ in files]
    assert_rows(rooms_df.select(*partition_cols, "closingcomment"), expected)


def test_parse_exports_codegen_stays_below_jit_method_size_limit(
    spark, data_dir, capsys
):
    parsed_df = exports.parse_exports(load_table(spark, data_dir, "export_files"))
    typed_rooms(parsed_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    raw_df = load_table(spark, awkward_dir, "chat_rooms")
    quarantined_df = load.quarantine(raw_df, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/checked/table=clean")
    assert clean_df.filter("faults IS NOT NULL").isEmpty()
    assert_rows(
        clean_df.unionByName(quarantined_df).drop("faults"), collect_sorted_rows(raw_df)
    )


def test_compaction_overwrites_output_and_fails_on_data_loss(
    spark, landed, tmp_path, monkeypatch
):
    landing_dir, rooms_by_file = landed
    group_cols = {
        "clientid": landing.client_id_from_path(spark, f"{landing_dir}/landing")
    }
    for _ in range(2):
        compact.compact_exports(spark, str(landing_dir), str(tmp_path), group_cols)
    contents = [
        gzip.decompress(file.read_bytes()).decode()
        for file in tmp_path.rglob("*.csv.gz")
    ]
    expected = [room for rooms in rooms_by_file.values() for room in rooms or []]
    assert len(contents) == 3 and sort_rows(
        sum(map(read_by_hand, contents), [])
    ) == sort_rows(expected)
    rejected = [(path,) for path, rooms in rooms_by_file.items() if rooms is None]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected_files").select("file_path"), rejected
    )

    monkeypatch.setitem(compact._CSV_WRITE_OPTIONS, "ignoreTrailingWhiteSpace", True)
    with pytest.raises(load.RowCountError):
        compact.compact_exports(spark, str(landing_dir), str(tmp_path), group_cols)

"""Validation results do not depend on file size. All malformed data is synthetic."""

import csv
import hashlib
import io
import random
from datetime import datetime

import pyarrow as pa
import pytest

from tests.day_by_day import watch_date_for_promotion
from tests.support import HEADERS, to_multiset, day, make_df, write_test_files
from watchbook.jobs import validate
from watchbook.jobs.audit import Audit
from watchbook.jobs.branches import run_branch_roots, run_branches
from watchbook.sources import file_tasks, raw_files
from watchbook.sources.feed_store import FeedStore
from watchbook.sources.lake import CsvLake

DUE_DATE = day("03-01")
HEADER = HEADERS["inscription"]


def watches(key_prefix, line_ending="\r\n"):
    keys = [f"{key_prefix}é{n}" for n in range(4)]
    lines = (
        f"{key},SURVEILLANCE,PAIEMENT,{watch_date_for_promotion(key, DUE_DATE)},{line_ending}"
        for key in keys
    )
    return "".join(lines).encode()


VALID_CONTENTS = [
    HEADER + watches("plain"),
    HEADER.replace(b"\r\n", b"\r")
    + watches("cr", "\r")
    + b"late,INSCRIT,PAIEMENT,,2025-01-01",
    b'"wrong\r\nheader",' + b"x" * 150 + b"\n" + watches("lf", "\n"),
    HEADER + b'"' + b'a""\r\n,' * 30 + b'",,,,\r\n' + watches("quoted"),
    HEADER + "earlyé3,INSCRIT,PAIEMENT,,2025-03-01\r\n".encode(),
]
MALFORMED_CONTENTS = [
    HEADER + b"A,,,2025-02-30,\r\n" + watches("early"),
    HEADER + watches("date") + b"A,,,,soon\r\nshort\r\n" + watches("after"),
    HEADER
    + b"short\r\n"
    + watches("byte")
    + b"\xe2\x82,,,,\r\n"
    + watches("more")
    + b"\xff",
    HEADER + watches("blank") + b"\r\n" * 70 + b'"never closed\r\n' + watches("open"),
    b"",
]
FILES = {
    f"inscription/{day('01-01', n)}.csv": content
    for n, content in enumerate(VALID_CONTENTS + MALFORMED_CONTENTS)
}
FILES |= {
    "inscription/2025-01-01 (2).csv": VALID_CONTENTS[0],
    "radiation/undated.csv": VALID_CONTENTS[0],
}


def collect_reports(audit, validation, store, branches):
    reports = {
        "findings": audit.findings(),
        "evidence": audit.evidence(),
        "stats": audit.stats.select("file_name", "n_rows", "size_bytes", "md5"),
        "violations": validation.violations,
        "rows": store.rows(),
        "quarantine": store.quarantine().drop("content", "copy"),
        "due": branches.rows,
        "skipped": branches.skipped,
    }
    return {name: to_multiset(df) for name, df in reports.items()}


@pytest.fixture(scope="module")
def as_a_table(spark, tmp_path_factory):
    rows = [
        (0, *name.split("/"), datetime(2025, 1, 1), content)
        for name, content in FILES.items()
    ]
    files_df = make_df(spark, "lake_files", rows)
    folders_df = make_df(spark, "lake_folders")
    store = FeedStore(spark, tmp_path_factory.mktemp("store"))
    store.load(files_df)
    branches = run_branches(files_df, DUE_DATE, tmp_path_factory.mktemp("branches"))
    return collect_reports(
        Audit(files_df, folders_df),
        validate.validate_files(files_df, folders_df),
        store,
        branches,
    )


@pytest.mark.parametrize("bytes_per_task", [64, 64 * 2**20])
def test_directory_and_table_inputs_produce_same_reports(
    spark, tmp_path, monkeypatch, as_a_table, bytes_per_task
):
    monkeypatch.setattr(raw_files, "BYTES_PER_TASK", bytes_per_task)
    root = write_test_files(tmp_path / "lake", FILES)
    store = FeedStore(spark, tmp_path / "store")
    assert store.load_roots(root).count() == len(FILES)
    branches = run_branch_roots(spark, [root], DUE_DATE, tmp_path / "branches")
    checks = Audit.of_roots(spark, root), validate.validate_roots(spark, root)
    assert collect_reports(*checks, store, branches) == as_a_table and all(
        as_a_table.values()
    )

    lake = CsvLake(spark, root)
    first_malformed_index = len(VALID_CONTENTS)
    scanned_df = lake.read("inscription", last=day("01-01", first_malformed_index - 1))
    assert to_multiset(scanned_df) == to_multiset(
        store.feed("inscription").select(*scanned_df.columns)
    )
    with pytest.raises(Exception, match="bad_date in record 5"):
        lake.read(
            "inscription", *[day("01-01", first_malformed_index + 1)] * 2
        ).collect()


def read_file_chunks(path, piece_bytes):
    listing = pa.record_batch({"uri": [path.as_uri()]})
    batches = file_tasks.read_pieces([listing], piece_bytes, file_tasks.whole_records)
    return [chunk for batch in batches for chunk in batch.to_pylist()]


def test_files_are_split_on_record_boundaries(tmp_path):
    def parse_records(content):
        return list(csv.reader(io.StringIO(content.decode(), newline="")))[1:]

    rng = random.Random(1)
    for _ in range(500):
        content = "".join(rng.choices('éa,,"\r\r\n\n', k=60)).encode()
        (tmp_path / "file").write_bytes(content)
        chunks = read_file_chunks(tmp_path / "file", rng.randint(1, 9))
        records = []
        for index, chunk in enumerate(chunks):
            assert (chunk["piece"], chunk["records_before"]) == (index, len(records))
            assert content[chunk["bytes_before"] + 1 :].startswith(chunk["content"][1:])
            records += parse_records(chunk["content"])
        assert records == parse_records(content)
        assert chunks[-1]["file_md5"] == hashlib.md5(content).hexdigest()


def test_oversized_record_raises_instead_of_reporting_a_finding(tmp_path, monkeypatch):
    monkeypatch.setattr(file_tasks, "LARGEST_VALUE", 100)
    write_test_files(
        tmp_path, {"many": b"a,b\r" * 500, "one": b'header\n"' + b"a,b\r" * 500}
    )
    assert len(read_file_chunks(tmp_path / "many", 20)) == 100
    with pytest.raises(ValueError, match="must be read as one"):
        read_file_chunks(tmp_path / "one", 20)

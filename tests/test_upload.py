"""Upload of export files into a landing store, on the sample listing and on made-up files."""

from __future__ import annotations

import hashlib

from nilometer.plans import intake
from nilometer.sources import upload


def test_sample_files_land_once(spark, sf001, odd, tmp_path):
    for folder in (sf001, odd):
        root = str(tmp_path / folder.rsplit("/", 1)[1])
        listing = spark.read.parquet(f"{folder}/landing_files.parquet").collect()
        lines = {(r.file_id, r.line_number): r.line
                 for r in spark.read.parquet(f"{folder}/raw_csv_lines.parquet").collect()}
        landed = {r.file_name for r in listing if r.store == "landed"}
        wanted = {}
        for r in sorted(listing, key=lambda r: (r.path, r.file_id), reverse=True):
            if r.store == "incoming" and r.file_name.endswith(".csv"):
                data = "".join(line + "\n" for (i, _), line in sorted(lines.items())
                               if i == r.file_id).encode()
                wanted[r.file_name] = ("skipped", None, None) if r.file_name in landed else (
                    "uploaded", len(data), hashlib.md5(data).hexdigest())
        got = {r.file_name: tuple(r)[1:] for r in
               intake.upload_export_files(spark, folder, root).collect()}
        assert got == wanted
        again = intake.upload_export_files(spark, folder, root).collect()
        assert {tuple(r) for r in again} == {(name, "skipped", None, None) for name in wanted}


def test_failed_files_are_tried_again(spark, tmp_path):
    listing = spark.createDataFrame(
        [(1, "incoming", "in/a b+c%[1]{x}.csv", "a b+c%[1]{x}.csv"), (2, "incoming", "in/é.csv", "é.csv"),
         (3, "incoming", "in/c.csv", "c.csv")], "file_id long, store string, path string, file_name string")
    lines = spark.createDataFrame([(1, 2, "x\r"), (1, 1, "ä"), (1, 1, "ä"), (2, 1, "y")],
                                  "file_id long, line_number int, line string")
    root = tmp_path / "landing"
    (root / "bronze").mkdir(parents=True)
    (root / "bronze" / "é.csv").write_bytes(b"an older, longer file")
    run = lambda: {r.file_name: r.status for r in
                   upload.upload_files(listing, lines, str(root)).collect()}
    assert run() == {"a b+c%[1]{x}.csv": "uploaded", "é.csv": "failed", "c.csv": "uploaded"}
    assert (root / "bronze" / "a b+c%[1]{x}.csv").read_bytes() == "ä\nx\r\n".encode()
    assert (root / "bronze" / "é.csv").read_bytes() == b"an older, longer file"
    assert {r.file_name for r in upload.landed_files(spark, str(root)).collect()} == {
        "a b+c%[1]{x}.csv", "c.csv"}
    (root / "bronze" / "é.csv").write_bytes(b"y\n")  # complete, but never recorded
    assert run() == {"a b+c%[1]{x}.csv": "skipped", "é.csv": "uploaded", "c.csv": "skipped"}

"""CSV records keep their order and text however files are split. All texts are made up for the tests."""

import csv
import random

import pytest

from basketry.sources.csv_records import DAMAGED, read_csv
from basketry.sources.extracts import EXTRACT_NAMES, read_extract

PIECES = ["a", "é", '"', ",", "\n", "\r\n", " ", "word ", "''", "\\", "\n\n"]


def write(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)


@pytest.mark.parametrize("split", ["64", "1000", "128m"])
def test_any_split_gives_the_same_records(spark, tmp_path, split):
    rng = random.Random(1)
    rows = [["".join(rng.choices(PIECES, k=rng.randrange(6))) for _ in range(3)] + [f"r{k}"] for k in range(400)]
    header = ["a", "b", "c", "d"]
    write(tmp_path / "part-0.csv", [header] + rows[:250])
    write(tmp_path / "part-1.csv", [header] + rows[250:])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = read_csv(spark, str(tmp_path), header).orderBy("row_number").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.row_number for r in got] == list(range(1, 401))
    assert [[r.a or "", r.b or "", r.c or "", r.d] for r in got] == rows and not any(r[DAMAGED] for r in got)


def test_damaged_records_are_set_apart(spark, tmp_path):
    (tmp_path / f"{EXTRACT_NAMES['returns']}.csv").write_bytes(
        b'return_id,order_id,return_reason,return_date\r\nR1,O1,"two\r\nlines",\r\nR2,O2\r\nR3,O3, x ,2025-01-01,more\r\nR4,O4,"",NA\r\n')
    got = read_extract(spark, str(tmp_path), "returns", "csv").orderBy("ingest_seq").collect()
    assert [tuple(r) for r in got] == [("R1", "O1", "two\r\nlines", None, 1, None), ("R4", "O4", None, "NA", 4, None)]
    columns = ["return_id", "order_id", "return_reason", "return_date"]
    damaged = {r.row_number: r[DAMAGED] for r in read_csv(spark, str(tmp_path), columns).where(f"{DAMAGED} is not null").collect()}
    assert damaged == {2: "R2,O2", 3: "R3,O3, x ,2025-01-01,more"}

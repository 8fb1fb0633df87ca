"""Files of many owners with different headers, read in one job. All lines are made up for the tests."""

import csv
import datetime as dt
import os

import pytest

from debtcast.session import few_listing_tasks

INTEREST = "INTEREST EXPENSE ON PUBLIC ISSUES"


def write(root, owner: str, header: list[str], *lines: tuple, name: str = "export.csv", written: int | None = None) -> None:
    folder = root / owner
    folder.mkdir(parents=True, exist_ok=True)
    with open(folder / name, "w", newline="") as f:
        rows = csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_NOTNULL)
        rows.writerows([header, *lines])
    if written:
        os.utime(folder / name, (written, written))


def test_listing_with_few_tasks_leaves_the_session_as_it_was(spark):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    with few_listing_tasks(spark, 5):
        assert spark.conf.get(name) == "5"
    assert spark.conf.get(name) == before

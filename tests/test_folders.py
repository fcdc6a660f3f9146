"""Walking the bots' output folders."""

import os
import tempfile

import pytest

from botrecon.operators.artifacts import select_listed_files
from botrecon.plans.profiles import Source
from botrecon.sources.folders import file_system, list_outputs

QUEUE = Source("A", "P", "records", "B", "w/", "W:/out/A#1 %20/", "window")


def make(root, *paths):
    for path in paths:
        full = os.path.join(root, path)
        os.makedirs(full if path.endswith("/") else os.path.dirname(full), exist_ok=True)
        if not path.endswith("/"):
            with open(full, "w") as fh:
                fh.write("abc")


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_walk_finds_what_counts_under_the_configured_paths(spark, scheme):
    root = tempfile.mkdtemp(prefix="botrecon-walk-")
    month = "out/A#1 %20/2022/12 2022"
    make(
        root, f"{month}/12_01_22/r {{a,b}}/40123456_Proof [1]+&.pdf", f"{month}/misc/r/_x.pdf", f"{month}/12_01_22/r/.lock",
        f"{month}/12_01_22/shallow.pdf", f"{month}/12_01_22/r/sub/deep.pdf", f"{month}/12_02_22/", f"{month}/loose.pdf",
        "out/A#1 %20/2022/11 2022/11_01_22/r/other_month.pdf",
    )
    listing = list_outputs(spark, [QUEUE], ["2022-12", "2023-01"], {"W:/": scheme + root})
    kept = sorted((r["path"], r["process"], r["size_bytes"]) for r in select_listed_files(listing, [QUEUE], "2022-12").collect())
    assert kept == [
        (f"W:/{month}/12_01_22/r {{a,b}}/40123456_Proof [1]+&.pdf", "A", 3),
        (f"W:/{month}/misc/r/_x.pdf", "A", 3),
    ]


def test_missing_output_folder_stops_the_run(spark):
    root = tempfile.mkdtemp(prefix="botrecon-walk-")
    with pytest.raises(Exception, match="missing output folder"):
        list_outputs(spark, [QUEUE], ["2022-12"], {"W:/": root}).collect()
    make(root, "out/A#1 %20/")
    assert list_outputs(spark, [QUEUE], ["2022-12"], {"W:/": root}).count() == 0


def test_names_in_file_paths_are_literal():
    assert file_system("file:/a/b%20c#[1]")[1] == file_system("file:///a/b%20c#[1]")[1] == "/a/b%20c#[1]"
    assert file_system("/a/b")[1] == "/a/b"

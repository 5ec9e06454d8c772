"""Tests for distributed listing and reading of directory trees. All files are synthetic."""

import random

import pytest
from pyarrow import fs
from pyspark.errors import AnalysisException

from platbook.pages.panels import with_panels
from platbook.sources import file_trees
from platbook.sources.saved_files import read_pages
from tests.support.tables import panel

INCLUDED_PATHS = [
    "top.html",
    "01/2024.html",
    "01/2023.html",
    "02/a+b %20é/deep/2024.html",
    "_year=3/1.html",
    "x.html/1.html",
]
IGNORED_PATHS = [
    "01/notes.txt",
    "01/.2024.html",
    "01/_2024.html",
    "_temporary/1.html",
    ".trash/1.html",
]


@pytest.fixture
def tree(tmp_path):
    for name, text in {
        **{name: name * 3 for name in INCLUDED_PATHS + IGNORED_PATHS},
        "02/empty.html": "",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "bare").mkdir()
    return tmp_path


def test_read_pages_plan_has_no_input_files(spark, tree):
    pages_df = read_pages(spark, tree)
    assert pages_df.inputFiles() == []
    assert sorted(row.html for row in pages_df.collect()) == sorted(
        name * 3 for name in INCLUDED_PATHS
    )


@pytest.mark.parametrize("pattern", ["", "/0*", "/*/2024.html", "/bare"])
def test_distributed_read_matches_spark_binary_file_source(
    spark, tree, monkeypatch, pattern
):
    for name, value in {"MOST_PATHS": 3, "BATCH_ENTRIES": 2, "BATCH_BYTES": 50}.items():
        monkeypatch.setattr(file_trees, name, value)
    expected_df = spark.read.load(
        f"{tree}{pattern}",
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.html",
    )
    actual_df = file_trees.read_binary_files(spark, f"{tree}{pattern}", ".html")
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_unmounted_filesystem_is_listed_through_arrow(spark, tree):
    filesystem = fs.SubTreeFileSystem(str(tree.parent), fs.LocalFileSystem())
    listed_files = file_trees._list_files(
        spark, filesystem, [tree.name], ".html"
    ).collect()
    assert sorted(row.path for row in listed_files) == sorted(
        f"{tree.name}/{name}" for name in INCLUDED_PATHS
    )


def test_reads_from_spark_only_filesystem(spark, tree):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.saved.link./pages", tree.as_uri()
    )
    assert sorted(
        row.year for row in read_pages(spark, "viewfs://saved/pages/01").collect()
    ) == ["2023", "2024"]


def test_reads_from_spark_only_filesystem_are_never_deferred(spark, tree):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.later.link./pages", tree.as_uri()
    )
    pages_df = read_pages(spark, "viewfs://later/pages/01", deferred=True)
    assert sorted(row.html for row in pages_df.collect()) == [
        "01/2023.html" * 3,
        "01/2024.html" * 3,
    ]


def test_deferred_read_yields_same_panels_for_arbitrary_bytes(spark, tmp_path):
    # Most of the random cells are deliberately invalid UTF-8, and the file count exceeds the prefetch limit.
    rng = random.Random(7)
    num_files = 5 * file_trees.PREFETCH_FILES + 1
    (parcel_dir := tmp_path / "a+b %20é").mkdir()
    for year in range(num_files):
        cell = bytes(
            rng.choices(b"a\x80\x90\xa0\xa9\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff", k=12)
        )
        (parcel_dir / f"{year}.html").write_bytes(
            panel("T", "<tr><td>?").encode().replace(b"?", cell)
        )

    def collect_panels(deferred: bool) -> dict:
        return dict(
            with_panels(read_pages(spark, tmp_path, deferred=deferred))
            .select("url", "panels")
            .collect()
        )

    assert len(expected := collect_panels(False)) == num_files
    assert collect_panels(True) == expected


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_pages(spark, tmp_path / "absent")

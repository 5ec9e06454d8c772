"""Tests for jobs that ingest raw files. All files are synthetic."""

import csv
import io
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from platbook.functions.csv_text import csv_records, csv_values
from platbook.pages.runs import RunOutputs
from platbook.plans import extraction, files, listing, records
from platbook.schema import (
    MISSING_MARKERS,
    RECORD_COLUMNS,
    REJECT_COLUMNS,
    TABLE_SCHEMAS,
)
from platbook.session import default_settings
from platbook.sources import csv_files, loading
from platbook.sources.outputs import read_published
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_jobs import expected_rows, group_rows, profile
from tests.support.tables import (
    DEFAULT_FIELDS,
    make_page_html,
    read_rows,
    make_parcel_url,
)


def save(path, text, modified=1000):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (modified, modified))


@pytest.fixture
def centrally_listed(monkeypatch) -> list[str]:
    """Record the file names listed by Spark's built-in file source, which lists them in a single process."""
    file_names = []
    original_load = DataFrameReader.load

    def load_spy(*args, **options):
        df = original_load(*args, **options)
        file_names.extend(map(os.path.basename, df.inputFiles()))
        return df

    monkeypatch.setattr(DataFrameReader, "load", load_spy)
    return file_names


def test_page_files_are_read_in_full_and_keyed_by_path(spark, tmp_path):
    pages = {
        ("007X", "2023"): "\ufeff <p>É\r\n\r</p>\n",
        ("007X", "02024"): "x",
        ("1", "2023"): "y" * 100_000,
    }
    for (parcel, year), html in pages.items():
        save(tmp_path / parcel / f"{year}.html", html)
    save(tmp_path / "1/notes.txt", "not a page")
    expected = [
        {
            "parcel": parcel,
            "year": year,
            "url": make_parcel_url(parcel, year),
            "html": html,
            "html_bytes": len(html.encode()),
        }
        for (parcel, year), html in pages.items()
    ]
    assert_same_rows(files.read_page_files(spark, tmp_path), expected)


def test_listing_files_match_listing_exports_table(spark, awkward_dir, tmp_path):
    for export in read_rows(awkward_dir, "listing_exports"):
        save(tmp_path / f"{export['export_id']}.csv", export["csv_text"] or "")
    rows = expected_rows("read_listing_exports", awkward_dir)
    expected = [{"file": f"{row.pop('export_id')}.csv", **row} for row in rows]
    assert_same_rows(files.read_listing_files(spark, tmp_path), expected)


def test_extraction_uses_latest_crawl_and_reports_rejects(spark, tmp_path):
    listing_csv = (
        'Tax Yr.,Account,Note\r\n\r\n2024,01-1,"a,\nb"\r\n2023,01-1,\r\nsoon,01-2,\r\n'
    )
    save(tmp_path / "listing/search.csv", listing_csv)
    save(
        tmp_path / "pages/march/011/2024.html",
        make_page_html(owner="EARLIER OWNER"),
        modified=1000,
    )
    save(tmp_path / "pages/april/011/2024.html", make_page_html(), modified=2000)

    records_df = files.extract_from_files(spark, tmp_path, output_dir=tmp_path / "out")

    assert_same_rows(
        records_df, [{"parcel_number": "011", "year": 2024, **DEFAULT_FIELDS}]
    )
    rejects = RunOutputs(spark, tmp_path / "out").rejects.read_all().collect()
    assert sorted(rejects) == [
        ("011", "2023", "page_missing"),
        ("012", "soon", "bad_year"),
    ]


def test_extraction_lists_pages_on_executors(spark, tmp_path, centrally_listed):
    save(tmp_path / "listing/search.csv", "Year,Account\n2024,1\n")
    save(tmp_path / "pages/1/2024.html", make_page_html())
    assert_same_rows(
        files.extract_from_files(spark, tmp_path),
        [{"parcel_number": "1", "year": 2024, **DEFAULT_FIELDS}],
    )
    assert "search.csv" in centrally_listed and "2024.html" not in centrally_listed


def test_extraction_reads_and_parses_page_in_same_process(
    spark, tmp_path, monkeypatch, capsys
):
    save(tmp_path / "listing/search.csv", "Year,Account\n2024,1\n")
    save(tmp_path / "pages/1/2024.html", make_page_html())
    original_append = RunOutputs.append

    def explain_and_append(outputs, outcomes):
        outcomes.explain()
        return original_append(outputs, outcomes)

    monkeypatch.setattr(RunOutputs, "append", explain_and_append)
    assert_same_rows(
        files.extract_from_files(spark, tmp_path),
        [{"parcel_number": "1", "year": 2024, **DEFAULT_FIELDS}],
    )
    plan = capsys.readouterr().out
    assert (
        plan.count("MapInArrow") == 1 and "content#" not in plan and "html#" not in plan
    )


def test_latest_run_is_current_after_archiving(spark, tmp_path):
    save(tmp_path / "listing/search.csv", "Year,Account\n2024,1\n2024,2\n")
    for owner in ("ZED FIRST", "ABE SECOND"):
        save(tmp_path / "pages/1/2024.html", make_page_html(owner=owner))
        files.extract_from_files(spark, tmp_path, output_dir=tmp_path / "runs")

    assert (
        files.archive_run_outputs(
            spark, tmp_path / "runs", output_dir=tmp_path / "data"
        ).count()
        == 2
    )

    (current,) = records.current_records(spark, tmp_path / "data").collect()
    (cause,) = records.reject_causes(spark, tmp_path / "data").collect()
    assert (current.owner, current.versions, cause.error, cause.attempts) == (
        "ABE SECOND",
        2,
        "page_missing",
        2,
    )


def test_profile_csv_takes_columns_from_header(spark, tmp_path):
    header = ["Acres (est.)", "value", "n", "blank"]
    rows = [
        ["1", "b", "1,000", ""],
        ["2", "a", "5", "N/A"],
        ["3", "b", "5", ""],
        ["10", "a", "nan", ""],
    ]
    save(
        tmp_path / "table.csv",
        "".join(
            ",".join(f'"{text}"' for text in row) + "\n" for row in [header, *rows]
        ),
    )
    expected = [
        profile([dict(zip(header, row)) for row in rows], name) for name in header
    ]
    assert [expected[0][name] for name in ("p25", "p50", "p75")] == [1.75, 2.5, 4.75]
    assert_same_rows(files.profile_csv(spark, tmp_path), expected)


def test_profile_csv_handles_irregular_headers_and_quoted_newlines(spark, tmp_path):
    save(
        tmp_path / "table.csv",
        'a`b,"Site\nAddress",a.b,a.b,\r\n1,"x\r\ny",,,\n2,"x\ny",,z,\r',
    )
    counts = {
        row.column_name: (row["count"], row.unique)
        for row in files.profile_csv(spark, tmp_path).collect()
    }
    assert counts == {
        "a`b": (2, None),
        "Site\nAddress": (2, 2),
        "a.b": (0, 0),
        "a.b (2)": (1, 1),
        "": (0, 0),
    }


def test_mixed_line_endings_yield_one_outcome_per_row(spark, tmp_path):
    save(
        tmp_path / "listing/search.csv",
        'Year,Account,Name\r\n2024,1,A\n2024,2,B\r2024,3\r\n2024,4,"cut',
    )
    save(tmp_path / "pages/1/2024.html", make_page_html())
    assert (
        files.extract_from_files(spark, tmp_path, output_dir=tmp_path / "out").count()
        == 1
    )
    assert sorted(
        row.parcel
        for row in RunOutputs(spark, tmp_path / "out").rejects.read_all().collect()
    ) == [*"234"]
    malformed_df = read_published(spark, tmp_path / "out/malformed_records").select(
        "row_no", "problem"
    )
    assert sorted(malformed_df.collect()) == [
        (3, "short_record"),
        (4, "unclosed_quote"),
    ]


def test_listing_files_with_same_name_are_distinguished_by_path(spark, tmp_path):
    for month in ("mar", "a+p r%20"):
        save(tmp_path / month / "Export.csv", "Year\n2024\n")
    rows = files.read_listing_files(spark, tmp_path).collect()
    assert sorted(row.file for row in rows) == ["a+p r%20/Export.csv", "mar/Export.csv"]


def test_small_file_is_read_once(spark, tmp_path):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    save(tmp_path / "table.csv", text := f"{'x' * 99}\n" * 5000)
    bytes_before = get_bytes_read()
    assert csv_files.read_csv_records(spark, str(tmp_path)).count() == 5000
    assert len(text) <= get_bytes_read() - bytes_before < 1.5 * len(text)


def test_large_file_chunks_are_split_once_after_quote_state_is_resolved(
    spark, tmp_path, monkeypatch
):
    split_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_splits(text):
        split_count.add(text.count("middle"))
        return text

    save(
        tmp_path / "table.csv",
        "h\n" + "a\n" * 9 + "middle\n" + "a\n" * 9 + '"1\n2\n3\n4"\n',
    )
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 10)
    monkeypatch.setattr(csv_files, "LINES_PER_CHUNK", 3)
    monkeypatch.setattr(
        csv_files, "csv_records", lambda text: csv_records(count_splits(text))
    )
    assert len(csv_files.read_csv_records(spark, str(tmp_path)).collect()) == 21
    # Two speculative splits (starting inside and outside quotes) to resolve the quote state, then the final split.
    assert split_count.value == 3


def test_chunked_read_matches_whole_file_read_on_edge_cases_without_broadcast(
    spark, tmp_path, monkeypatch, as_if_large
):
    texts = [
        "",
        "\n" * 9,
        "h,i\n",
        "\n" * 7 + '"h\n\n\n\n1",i\nx\nx\n,\n',
        'h\nx\n"a\nb\nc","d\ne\nf\ng"\nx\n',
    ]
    for index, text in enumerate(texts):
        save(tmp_path / f"{index}.csv", text)
    expected = collect_rows(csv_files.read_csv_records(spark, str(tmp_path)))
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(csv_files, "LINES_PER_CHUNK", 2)
    assert_same_rows(csv_files.read_csv_records(spark, str(tmp_path)), expected)


def test_multi_partition_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    for name, weights in {"a": [9, 3, 3, 3, 1, 1], "b": [40, 9, 1, 20, 9, 2]}.items():
        text = "".join(
            rng.choices(["x", ",", '"', "\n", "\r\n", "\r"], weights, k=6000)
        )
        save(tmp_path / f"{name}.csv", f'\ufeff\n\n"h\n1",é\n{text}\n')
    expected = collect_rows(csv_files.read_csv_records(spark, str(tmp_path)))
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_files, "LINES_PER_CHUNK", 3)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert_same_rows(csv_files.read_csv_records(spark, str(tmp_path)), expected)
    assert len(expected) > 1000


def test_large_file_path_is_decoded_per_chunk_not_per_line(spark, tmp_path, capsys):
    save(tmp_path / "a+b c.csv", "n\n1\n2\n")
    chunks_df = csv_files._group_lines_into_chunks(spark.read.text(str(tmp_path)))
    chunks_df.explain()
    assert (
        "UrlCodec" not in capsys.readouterr().out.partition("partial_collect_list")[2]
    )
    assert chunks_df.select("file", "text").collect() == [
        (f"file:{tmp_path}/a+b c.csv", "n\n1\n2\n")
    ]


def test_load_extract_and_archive_end_to_end_over_two_runs(spark, tmp_path):
    data_dir = tmp_path / "data"
    header = "Year,Property Account Number,Township,Name,Site Address\r\n"
    save(
        tmp_path / "Export.csv",
        f'{header}2024,01-1,01,N/A,"1 A\nST"\n2024,01-2,01,,\r2024,01-3,01,,\r\n',
    )
    save(
        tmp_path / "pages/011/2024.html",
        make_page_html(owner="FIRST OWNER"),
        modified=5000,
    )
    save(tmp_path / "pages/012/2024.html", "<h1>Closed for upkeep</h1>", modified=5000)

    def run_pipeline(run_name: str) -> list:
        loaded_rows = files.load_input_tables(
            spark, tmp_path, download="Export.csv", output_dir=data_dir
        ).collect()
        extraction.batched_extraction_run(
            spark, data_dir, batches=2, output_dir=tmp_path / run_name
        )
        files.archive_run_outputs(spark, tmp_path / run_name, output_dir=data_dir)
        return sorted(
            (row.line_no, row.owner_name, row.site_address, row.captures)
            for row in loaded_rows
        )

    def get_pending_parcels() -> list:
        return sorted(
            listing.resume_worklist(spark, data_dir)
            .select("parcel", "earlier_failures")
            .collect()
        )

    assert run_pipeline("first") == [
        (1, "N/A", "1 A\nST", 1),
        (2, None, None, 1),
        (3, None, None, 0),
    ]
    assert get_pending_parcels() == [("012", 1), ("013", 1)]

    save(
        tmp_path / "pages/012/2024.html",
        make_page_html(owner="SECOND OWNER"),
        modified=1000,
    )
    assert [captures for *_, captures in run_pipeline("second")] == [1, 2, 0]
    assert get_pending_parcels() == [("013", 2)]
    archive_df = files.archive_run_outputs(
        spark, tmp_path / "second", output_dir=data_dir
    ).select("record_no", "owner")
    assert sorted(archive_df.collect()) == [
        (1, "FIRST OWNER"),
        (2, "FIRST OWNER"),
        (3, "SECOND OWNER"),
    ]


def test_load_lists_pages_on_executors(spark, tmp_path, centrally_listed):
    save(tmp_path / "listing/search.csv", "Year,Account\n2024,1\n2024,2\n")
    save(tmp_path / "pages/1/2024.html", "<p>É")
    loaded_df = files.load_input_tables(spark, tmp_path).select(
        "line_no", "captures", "html_bytes"
    )
    assert sorted(loaded_df.collect()) == [(1, 1, 5), (2, 0, None)]
    assert "search.csv" in centrally_listed and "2024.html" not in centrally_listed


def test_result_files_are_loaded_incrementally(spark, tmp_path):
    def load_results() -> list:
        stored_df = files.load_result_files(
            spark, tmp_path / "saved", output_dir=tmp_path / "data"
        )
        return sorted(
            stored_df.selectExpr(
                "dataset", "record_no", "coalesce(owner, year_text)"
            ).collect()
        )

    header = ",".join(RECORD_COLUMNS) + "\r\n"
    row_suffix = "," * 14 + "\r\n"
    initial_csv = f'{header}007,2024,,"A\nB"{row_suffix}007,2024,,"A\nB"{row_suffix}008,soon,,C{row_suffix}009,20'
    save(tmp_path / "saved/parcel_records.csv", initial_csv)
    with pytest.raises(FileNotFoundError, match="missed_records"):
        load_results()
    with pytest.raises(FileNotFoundError, match="load_result_files"):
        files.archive_run_outputs(spark, tmp_path / "saved")
    save(tmp_path / "saved/missed_records.csv", "parcel,year,error\r\n")
    assert load_results() == (
        initial_rows := [("records", 1, "A\nB"), ("records", 2, "A\nB")]
    )

    save(
        tmp_path / "saved/parcel_records.csv",
        f"{initial_csv}23,,nan{row_suffix}{header}",
    )
    save(
        tmp_path / "saved/later/missed_records.csv",
        "error,parcel,year\n'Billing',010, 2024\n",
    )
    assert load_results() == [
        *initial_rows,
        ("records", 3, "nan"),
        ("rejects", None, " 2024"),
    ]
    problems = [
        (row["origin_row"], row["problem"])
        for row in read_rows(tmp_path / "data", "malformed_records")
    ]
    assert sorted(problems) == [(3, "bad_year"), (4, "short_record")]


def test_incremental_load_does_not_reparse_stored_rows(spark, tmp_path, monkeypatch):
    def load_results(*parcels: str) -> list:
        for name, columns in {
            "parcel_records.csv": RECORD_COLUMNS,
            "missed_records.csv": REJECT_COLUMNS,
        }.items():
            lines = [
                ",".join(columns),
                *(f"{parcel},2024" + "," * (len(columns) - 2) for parcel in parcels),
            ]
            save(tmp_path / "saved" / name, "\r\n".join(lines))
        stored_df = files.load_result_files(
            spark, tmp_path / "saved", output_dir=tmp_path / "data"
        )
        return sorted(
            stored_df.select("dataset", "parcel_number", "record_no").collect()
        )

    def fail_on_reparse(record):
        return csv_values(
            F.when(record.startswith("007"), F.raise_error("Cut up again.")).otherwise(
                record
            )
        )

    initial_rows = load_results("007")
    monkeypatch.setattr(loading, "csv_values", fail_on_reparse)
    assert initial_rows == [("records", "007", 1), ("rejects", "007", None)]
    assert load_results("007", "008") == sorted(
        [*initial_rows, ("records", "008", 2), ("rejects", "008", None)]
    )


def load_parcels(spark, base_dir, *parcels: str) -> list:
    """Write and load result files for the given parcels. Return (record_no, parcel_number) for all stored records."""
    for name, columns in {
        "parcel_records.csv": RECORD_COLUMNS,
        "missed_records.csv": REJECT_COLUMNS,
    }.items():
        lines = [
            ",".join(columns),
            *(f"{parcel},2024" + "," * (len(columns) - 2) for parcel in parcels),
        ]
        save(base_dir / "saved" / name, "\r\n".join(lines))
    stored_df = files.load_result_files(
        spark, base_dir / "saved", output_dir=base_dir / "data"
    )
    return sorted(
        stored_df.filter("dataset = 'records'")
        .select("record_no", "parcel_number")
        .collect()
    )


def test_incremental_load_scans_each_archive_once(spark, tmp_path, monkeypatch, capsys):
    def with_explain(action):
        def wrapper(df):
            df.explain("formatted")
            return action(df)

        return wrapper

    load_parcels(spark, tmp_path, "007")
    dataframe_cls = type(spark.range(0))
    for action in ("checkpoint", "first"):
        monkeypatch.setattr(
            dataframe_cls, action, with_explain(getattr(dataframe_cls, action))
        )
    assert load_parcels(spark, tmp_path, "007", "008") == [(1, "007"), (2, "008")]
    assert re.findall(r"Location: .*/(\w+)\.parquet", capsys.readouterr().out) == [
        "record_archive",
        "reject_archive",
    ]


def test_record_numbers_continue_from_stored_records_without_origin(
    spark, tmp_path, as_if_large
):
    load_parcels(spark, tmp_path, "007")
    no_origin_df = spark.createDataFrame(
        [(40, None, 2023, *[None] * 16)] * 2, TABLE_SCHEMAS["record_archive"]
    )
    no_origin_df.write.parquet(f"{tmp_path}/data/record_archive.parquet", "append")
    expected = [(1, "007"), (40, None), (40, None), (41, "007"), (42, None)]
    assert load_parcels(spark, tmp_path, "007", "007", "") == expected


def test_load_without_new_or_malformed_rows_creates_all_tables(spark, tmp_path):
    assert load_parcels(spark, tmp_path) == []
    assert (
        spark.read.parquet(f"{tmp_path}/data/malformed_records.parquet")
        .select("record", "problem")
        .isEmpty()
    )
    assert (
        load_parcels(spark, tmp_path, "007")
        == load_parcels(spark, tmp_path, "007")
        == [(1, "007")]
    )


def test_load_without_malformed_rows_leaves_report_unchanged(spark, tmp_path):
    report_dir = tmp_path / "data/malformed_records.parquet"
    load_parcels(spark, tmp_path, "007")
    initial_files = set(report_dir.iterdir())
    assert load_parcels(spark, tmp_path, "007", "008") == [(1, "007"), (2, "008")]
    assert set(report_dir.iterdir()) == initial_files


def test_large_result_files_preserve_duplicate_null_key_and_malformed_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(csv_files, "LINES_PER_CHUNK", 2)
    base_dir = tmp_path / "a+b é%20"
    parcels = ["007", "007", "", '"0\n\n\n\n8"', "\r\n009", '"cut off']
    expected = [(1, "007"), (2, "007"), (3, None), (4, "0\n\n\n\n8"), (5, "009")]
    assert load_parcels(spark, base_dir, *parcels) == expected
    reported = {
        (row["origin"], row["problem"])
        for row in read_rows(base_dir / "data", "malformed_records")
    }
    assert reported == {
        (f"file:{path}", "unclosed_quote") for path in (base_dir / "saved").iterdir()
    }


def test_inspect_csv_infers_types_and_samples_rows_per_export(spark, data_dir):
    def infer_type(values: list) -> str:
        non_null = [value.strip() for value in values if value is not None]
        if not values or not all(
            re.fullmatch(r"(?a)[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
            for text in non_null
        ):
            return "string"
        all_integers = len(non_null) == len(values) and all(
            re.fullmatch(r"[+-]?\d{1,18}", text) for text in non_null
        )
        return "bigint" if all_integers else "double"

    cells_by_export = group_rows(
        files.inspect_csv_files(spark, data_dir).collect(), lambda row: row.export_id
    )
    for export in read_rows(data_dir, "listing_exports"):
        text = (export["csv_text"] or "").removeprefix("\ufeff")
        header, *rows = [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ] or [[]]
        rows = [
            [
                None if text in ("", *MISSING_MARKERS) else text
                for text in row + [""] * len(header)
            ]
            for row in rows
        ]
        sampled_row_nos = sorted(
            {row.row_no for row in cells_by_export[export["export_id"]]} - {None}
        )
        expected = [
            (
                sample_no,
                col_no,
                name,
                infer_type([row[col_no] for row in rows]),
                len(rows),
                row_no,
                row_no and rows[row_no - 1][col_no],
            )
            for sample_no, row_no in list(enumerate(sampled_row_nos, 1)) or [(0, None)]
            for col_no, name in enumerate(header)
        ]
        assert sorted(
            row[1:] for row in cells_by_export[export["export_id"]]
        ) == expected and len(sampled_row_nos) == min(7, len(rows))


def test_inspect_csv_accepts_paths_and_samples_uniformly(spark, tmp_path):
    for index in range(150):
        save(tmp_path / f"out/{index}.csv", "n,n,\n" + "1,1.5,x\n" * 10)
    cells = files.inspect_csv_files(spark, tmp_path, files="out", rows=5).collect()
    assert {(row.col_no, row.inferred_type) for row in cells} == {
        (0, "bigint"),
        (1, "double"),
        (2, "string"),
    }
    sample_counts = Counter(row.row_no for row in cells if row.col_no == 0)
    assert all(50 < sample_counts[row_no] < 100 for row_no in range(1, 11))
    single_file_cells = files.inspect_csv_files(
        spark, tmp_path, files="out/7.csv", rows=5
    ).collect()
    assert sorted(single_file_cells) == sorted(
        row for row in cells if row.file == "out/7.csv"
    )

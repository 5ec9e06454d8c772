"""Test field recovery on synthetic pages with known field values and injected layout drift."""

import random
import re

import pytest

from platbook.plans.pages import recover_drifted_fields
from platbook.schema import PAGE_FIELDS
from tests.support.compare import collect_rows
from tests.support.plain_jobs import ReferenceJobs, outcome, select_columns
from tests.support.tables import (
    DEFAULT_FIELDS,
    make_capture,
    make_page_html,
    make_parcel_url,
    write_tables,
)

# Possible changes to the site's layout, as (regex pattern, replacement).
DRIFT_CASES = {
    "label renamed": ("Acres", "Area"),
    "label renamed to more words": ("Township", "Civil Town Name"),
    "last word of a label renamed": ("Net Taxable Value", "Net Taxable Amount"),
    "label renamed to many words": (
        "Net Taxable Value",
        "Assessed Value After All Local Exemptions",
    ),
    "label lengthened": ("Township", "Township Name"),
    "colon after a label": ("Acres", "Acres:"),
    "label of a text renamed": ("Site Address", "Location"),
    "label in another case": ("Tax Rate", "Tax rate:"),
    "label with a prefix": ("Property Class", "Re-coded Property Class"),
    "dollar sign dropped": (r"<div>\$", "<div>"),
    "row added above the labels": (
        r"<tr><td><div>Parcel",
        r"<tr><td>New look!</td></tr>\g<0>",
    ),
    "header added above the labels": (
        r"<tr><td><div>Parcel",
        r"<tr><th>Key</th></tr>\g<0>",
    ),
    "header renamed": ("<th>Dwelling", "<th>Building"),
    "last header renamed": ("<th>Address", "<th>Mail To"),
    "title renamed": ("Parcel Owner Information", "Parties"),
    "title padded": ("<h3>Assessments", "<h3>\n Assessments "),
    "title of the labels renamed": ("Property Information", "Overview"),
    "class added": ('panel-info(?="><div[^>]*><h3>Billing)', "panel-info overdue"),
    "billing row added": (
        "<tr><td>Fees",
        r"<tr><td>Drainage</td><td>$1.00</td><td>$2.00</td><td>$2.00</td></tr>\g<0>",
    ),
    "billing row removed": ("<tr><td>Costs.*?</tr>", ""),
}
# Changes that remove fields from the page, as (regex pattern, expected missing fields).
DATA_LOSS_CASES = {
    "column removed": (
        r"<th>Dwelling</th>|(?<=<td>6000</td>)<td>24000</td>|<td>2,000</td>",
        "dwelling_val",
    ),
    "last rows cut": ("<tr><td>Paid.*?(?=</table>)", "total_unpaid"),
    "billing removed": ("<h3>Billing</h3>", "total_billed,total_unpaid"),
    "cell removed": ("<td><div>Acres.*?</td>", "acreage"),
}


@pytest.fixture(scope="module")
def recovered(spark, tmp_path_factory) -> dict[str, dict]:
    pages = {
        f"sound {i}": make_page_html(acreage=f"{i}.5000", net_taxable=f"{i},000")
        for i in range(40)
    }
    pages |= {
        name: re.sub(*drift, make_page_html()) for name, drift in DRIFT_CASES.items()
    }
    pages |= {
        name: re.sub(pattern, "", make_page_html())
        for name, (pattern, _) in DATA_LOSS_CASES.items()
    }
    pages |= {"error page": "<h1>Closed for upkeep</h1>", "no answer": None}
    captures = [
        make_capture(capture_id, url, html)
        for capture_id, (url, html) in enumerate(pages.items())
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("drifted"), parcel_pages=captures)
    return {
        row["url"]: row for row in collect_rows(recover_drifted_fields(spark, data_dir))
    }


@pytest.mark.parametrize("drift", DRIFT_CASES)
def test_recovers_all_fields_after_layout_drift(recovered, drift):
    assert select_columns(recovered[drift], "status", *PAGE_FIELDS) == {
        "status": "recovered",
        **DEFAULT_FIELDS,
    }


@pytest.mark.parametrize("loss", DATA_LOSS_CASES)
def test_removed_fields_are_null_and_reported_missing(recovered, loss):
    missing_fields = DATA_LOSS_CASES[loss][1]
    assert recovered[loss]["missing_fields"] == missing_fields
    assert select_columns(
        recovered[loss], *PAGE_FIELDS
    ) == DEFAULT_FIELDS | dict.fromkeys(missing_fields.split(","))


def test_valid_pages_are_excluded_and_empty_pages_stay_unrecovered(recovered):
    assert set(recovered) == {*DRIFT_CASES, *DATA_LOSS_CASES, "error page", "no answer"}
    assert (recovered["error page"]["status"], recovered["no answer"]["error"]) == (
        "unrecovered",
        "page_missing",
    )


def test_accuracy_on_held_out_sample_pages(spark, sample_dir, tmp_path):
    rng = random.Random(9)
    valid_pages = [
        html
        for html in ReferenceJobs(sample_dir).current.values()
        if not outcome("2024", html)["error"]
    ]
    valid_pages = [html for html in valid_pages if "Drainage" not in html]
    pages = dict(enumerate(valid_pages))
    ground_truth = {}
    for i in rng.sample(range(len(valid_pages)), 300):
        drifted_html = re.sub(*rng.choice(list(DRIFT_CASES.values())), valid_pages[i])
        if drifted_html != valid_pages[i]:
            pages[i], ground_truth[i] = drifted_html, select_columns(
                outcome("2024", valid_pages[i]), *PAGE_FIELDS
            )

    captures = [
        make_capture(i, make_parcel_url(str(i), 2024), html)
        for i, html in pages.items()
    ]
    result = collect_rows(
        recover_drifted_fields(spark, write_tables(tmp_path, parcel_pages=captures))
    )
    recovered_rows = [row for row in result if row["status"] == "recovered"]
    num_correct = sum(
        select_columns(row, *PAGE_FIELDS) == ground_truth[row["capture_id"]]
        for row in recovered_rows
    )
    assert num_correct >= 0.99 * len(recovered_rows)
    assert num_correct >= 0.95 * len(ground_truth)


def test_output_includes_every_rejected_page(spark, data_dir):
    errors = {
        url: outcome("2024", html)["error"]
        for url, html in ReferenceJobs(data_dir).current.items()
    }
    result = collect_rows(recover_drifted_fields(spark, data_dir))
    assert sorted(
        (row["url"], row["error"]) for row in result if row["error"]
    ) == sorted((url, error) for url, error in errors.items() if error)

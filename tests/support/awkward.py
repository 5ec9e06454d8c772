"""Generate a small county dataset of schema-valid edge cases, with a hot key in every table.

All data is synthetic, and the HTML pages and CSV text are intentionally corrupted.
"""

import csv
import io
import random
import re
from pathlib import Path

from platbook.schema import AMOUNT_COLUMNS
from tests.support.tables import (
    make_capture,
    make_timestamp,
    make_page_html,
    panel,
    make_table_html,
    make_parcel_url,
    write_tables,
)

MISSING_VALUES = [None, "", " ", "N/A", " nan\u00a0", "#N/A  N/A", "None"]
NAMES = [
    "QUILL MARA",
    "quill\u00a0 mara",
    "QUILL MARTA",
    "QUIL MARA",
    "QUILL MRAA",
    "A",
    "B",
]
NAMES += ["ÉCLAIR 𝒵OE", "ECLAIR ZOE", "ZED ～", "ZED 𝒵"]
NAMES += [
    'REED & "SONS", LLC',
    "C\\O REED",
    "TWO\nLINES",
    "TWO\r\nLINES\r",
    " PADDED\u2003",
    "#1 TRUST",
]
ADDRESSES = [
    "1 MILL RD",
    "1  mill rd",
    "2 MILL RD",
    "PO BOX 7",
    "PO BOX 8",
    "QUILL MARA",
]
AMOUNTS = [
    "0",
    "0.00",
    "5",
    "5.0",
    "1,234.50",
    "-$5.00",
    "$.5",
    "+7.",
    "0.005",
    "-0.005",
]
AMOUNTS += [" 12\u00a0", "900,000", "31", "33"]
BAD_AMOUNTS = [
    "(5.00)",
    "Pending",
    "1e3",
    "$ 5",
    "5-",
    "1.2.3",
    "-",
    "$",
    "５",
    "9" * 17,
    "--5",
]
YEARS = [
    "2023",
    "2024",
    " 2023\u00a0",
    "+2024",
    "02023",
    "20x3",
    "2023.0",
    "2023/25",
    "２０２３",
    "1234567890",
    "",
    None,
]
PARCELS = [f"0114018{block}00{lot}" for block in range(4) for lot in range(8)] + [
    "0214X",
    "7",
]

HTML_CORRUPTIONS = [
    lambda html: None,
    lambda html: "",
    lambda html: "<html><body><h1>Try again later</h1>",
    lambda html: html.replace("Acres", "Area"),
    lambda html: html.replace("<th>Dwelling</th>", "<th>Building</th>"),
    lambda html: html.replace("<th>Name</th>", "<th>Party</th>"),
    lambda html: html.replace("<th>Address</th>", "<th>Name</th>"),
    lambda html: html.replace("<h3>Billing", "<h3> Billing"),
    lambda html: html.replace(
        "<td>Fees</td>", "<td>Drainage</td></tr><tr><td>Fees</td>"
    ),
    lambda html: html.replace("<td>Total Unpaid</td>", "<td></td>"),
    lambda html: html.replace("<tr><td>Paid", '<tr style="display: none"><td>Paid'),
    lambda html: html.replace("<div>Sale Status</div>", ""),
    lambda html: html.replace("<div>$", "<div>"),
    lambda html: html.replace("<table><tr>", "<table><tr><th>Parcel</th></tr><tr>", 1),
    lambda html: html.replace(
        "<td><div>Neighborhood", "<td rowspan=2><div>Neighborhood"
    ),
    lambda html: html
    + panel(
        "Assessments",
        make_table_html(["Total", "Dwelling", "Homesite"], [["1", "N/A", "3"]]),
    ),
    lambda html: html
    + panel("Assessments", make_table_html(["Total", "Dwelling", "Homesite"], [])),
    lambda html: f"<!-- {html} -->{html}<script>{html}</script>",
    lambda html: re.sub("</t[dhr]>", "", html),
    lambda html: re.sub(r"</?\w+", lambda match: match[0].upper(), html),
    lambda html: html[: html.index("<tr><td>Paid")],
]


def _choose_mostly_valid(
    rng: random.Random, valid_values: list, edge_cases: list = MISSING_VALUES
):
    return rng.choice(valid_values if rng.random() < 0.85 else edge_cases)


def _choose_skewed(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_listing_row(rng: random.Random) -> dict:
    parcel = _choose_skewed(rng, PARCELS)
    return {
        "year": _choose_skewed(rng, YEARS[:2] * 8 + YEARS),
        "account_number": _choose_mostly_valid(
            rng, [parcel, f"No. {parcel[:2]}-{parcel[2:]}x"], [*MISSING_VALUES, "０1-1"]
        ),
        "township_code": _choose_mostly_valid(
            rng, ["01", "02", "02", "06", "11", "07"], [None, "1", "02 "]
        ),
        "owner_name": _choose_mostly_valid(rng, NAMES),
        "site_address": _choose_mostly_valid(rng, ADDRESSES),
    }


def _random_export(rng: random.Random) -> str | None:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    header = ["Year", "Property Account Number", "Township", "Name", "Site Address"]
    writer.writerow(
        _choose_mostly_valid(
            rng, [header], [header[::-1], [*header[:3], "Year", "Name"]]
        )
    )
    writer.writerows([[]] * rng.randrange(3))
    for _ in range(rng.randrange(25)):
        writer.writerow(
            [*_random_listing_row(rng).values(), "surplus"][
                : _choose_mostly_valid(rng, [5], [0, 1, 2, 4, 6])
            ]
        )
    csv_text = buffer.getvalue().replace("\r\n", rng.choice(["\r\n", "\n", "\r"]))
    truncated = csv_text[: rng.randrange(len(csv_text))]
    return rng.choice(
        [csv_text, csv_text, "\ufeff" + csv_text, "\n" + csv_text, truncated, "", None]
    )


def _random_captures(rng: random.Random) -> list[dict]:
    urls = [
        make_parcel_url(parcel, year) for parcel in PARCELS[:-3] for year in YEARS[:3]
    ]
    urls += [
        make_parcel_url(PARCELS[0], "2023/25"),
        make_parcel_url(PARCELS[0], "20x3"),
        make_parcel_url("", 2023),
        urls[0] + "/",
        "2023",
        "",
    ]
    captures = []
    for capture_id in rng.sample(range(-50, 5000), 330):
        amounts = {
            name: _choose_mostly_valid(
                rng, AMOUNTS[:3], [*AMOUNTS, *BAD_AMOUNTS, "", "N/A"]
            )
            for name in AMOUNT_COLUMNS
        }
        html = make_page_html(
            owner=_choose_mostly_valid(rng, NAMES[:2], [*NAMES, ""]).replace(
                "&", "&amp;"
            ),
            **amounts,
        )
        html = rng.choice(HTML_CORRUPTIONS)(html) if rng.random() < 0.5 else html
        status = _choose_mostly_valid(rng, [200], [None, 503])
        captures.append(
            make_capture(
                capture_id,
                _choose_skewed(rng, urls),
                html,
                30 * rng.randrange(12),
                status,
            )
        )
    return rng.sample(captures + captures[:30] + captures[:1] * 60, 420)


def _random_record(rng: random.Random) -> dict:
    parcel, year = _choose_skewed(
        rng, [(parcel, year) for parcel in PARCELS for year in range(2014, 2025)]
    )
    return {
        "parcel_number": _choose_mostly_valid(
            rng, [parcel], [*MISSING_VALUES, f" {parcel}"]
        ),
        "year": year,
        "parcel_address": _choose_mostly_valid(rng, ADDRESSES),
        "owner": _choose_mostly_valid(rng, [*NAMES, *[f"HOLDER {parcel}"] * 20]),
        "owner_address": _choose_mostly_valid(
            rng, [*ADDRESSES, *[f"BOX {parcel[-2:]}"] * 60]
        ),
        "sale_status": _choose_mostly_valid(rng, [None, "Sold", "forfeited "]),
        "property_class": _choose_mostly_valid(
            rng, ["0040"] * 8 + ["0020", "0030", "0045", "0099"]
        ),
        "tax_status": _choose_mostly_valid(rng, ["Taxable", "Exempt"]),
        "township": _choose_mostly_valid(
            rng, ["ASHBY"] * 8 + ["east  birch", "Dune", "UNKNOWN", "NOWHERE"]
        ),
        **{
            name: _choose_mostly_valid(rng, AMOUNTS, MISSING_VALUES + BAD_AMOUNTS)
            for name in AMOUNT_COLUMNS
        },
        "tax_rate": _choose_mostly_valid(
            rng, ["9.5", " 1e1", "-.5", "7.", "9.50"], [None, "", "NaN"]
        ),
    }


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    errors = [
        "'Billing'",
        "'Billing'",
        "list index out of range",
        "two\nlines",
        "",
        None,
    ]
    return write_tables(
        output_dir,
        files=3,
        parcel_listing=[
            {"line_no": line_no, **_random_listing_row(rng)}
            for line_no in rng.sample(range(-9, 2**40), 400)
        ],
        listing_exports=[
            {
                "export_id": export_id,
                "exported_at": make_timestamp(rng.randrange(5)),
                "csv_text": _random_export(rng),
            }
            for export_id in range(60)
        ],
        parcel_pages=_random_captures(rng),
        record_archive=[
            {"record_no": record_no, **_random_record(rng)}
            for record_no in rng.sample(range(-9, 9000), 900)
        ],
        reject_archive=[
            {
                "parcel": _choose_mostly_valid(
                    rng, [_choose_skewed(rng, PARCELS)], [None, ""]
                ),
                "year": rng.choice([*YEARS[:-1], "2016", "2019"]),
                "error": _choose_skewed(rng, errors),
            }
            for _ in range(300)
        ],
    )

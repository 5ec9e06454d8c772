"""Builders for input tables and HTML pages. All names, addresses and amounts are synthetic test data."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from platbook.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

TOWNSHIPS = [
    {"township_code": code, "township_name": name}
    for code, name in [
        ("01", "ASHBY"),
        ("02", "EAST BIRCH"),
        ("06", "O'CEDAR"),
        ("07", "DUNE"),
        ("08", "DUNE"),
    ]
]
LAND_USES = {
    "0020": "farm",
    "0030": "vacant",
    "0040": "residential",
    "0045": "residential",
    "0090": "public",
}
PROPERTY_CLASSES = [
    {"class_code": code, "class_name": use.title(), "land_use": use}
    for code, use in LAND_USES.items()
]
BILLING_CAPTIONS = (
    "Base Tax",
    "Penalty",
    "Costs",
    "Fees",
    "Total Billed",
    "Paid",
    "Total Unpaid",
)
DEFAULT_FIELDS = {
    "parcel_address": "12 MILL RD ASHBY, ZZ 00001",
    "owner": "QUILL MARA",
    "owner_address": "PO BOX 7 DUNE, ZZ 00002",
    "sale_status": "",
    "property_class": "0040",
    "tax_status": "Taxable",
    "net_taxable": "30,000",
    "tax_rate": "9.5000",
    "total_tax": "2,850.00",
    "township": "ASHBY",
    "acreage": "0.2500",
    "homesite_val": "6000",
    "dwelling_val": "24000",
    "dept_rev_val": "30000",
    "total_billed": "2,860.00",
    "total_unpaid": "0.00",
}


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as one Parquet file. Columns missing from a row are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name, then rename, so a running stream never sees a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write all tables and return their directory. Unless given, lookup tables use defaults and the rest are empty."""
    tables = {"townships": TOWNSHIPS, "property_classes": PROPERTY_CLASSES, **tables}
    for table_name in TABLE_SCHEMAS:
        for file_index in range(files):
            add_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_timestamp(minutes: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(minutes=minutes)


def make_parcel_url(parcel: str, year: int | str) -> str:
    return f"https://parcels.example/parcel/view/{parcel}/{year}"


def make_capture(
    capture_id: int,
    url: str,
    html: str | None,
    minutes: float = 0,
    status: int | None = 200,
) -> dict:
    return {
        "capture_id": capture_id,
        "url": url,
        "fetched_at": make_timestamp(minutes),
        "http_status": status,
        "html": html,
    }


def archive(records: list[dict]) -> list[dict]:
    """Build archive rows numbered in input order, filling unspecified fields with defaults."""
    return [
        {"record_no": record_no, **DEFAULT_FIELDS, **record}
        for record_no, record in enumerate(records, 1)
    ]


def panel(title: str, table_html: str) -> str:
    return f'<div class="panel panel-info"><div><h3>{title}</h3></div><div><table>{table_html}</table></div></div>\n'


def make_table_html(header: list[str] | None, rows: list[list[str]]) -> str:
    thead = (
        f"<thead><tr>{''.join(f'<th>{text}</th>' for text in header)}</tr></thead>"
        if header
        else ""
    )
    return thead + "".join(
        f"<tr>{''.join(f'<td>{text}</td>' for text in row)}</tr>" for row in rows
    )


def make_page_html(**overrides: str) -> str:
    """Build a parcel page in the site's standard layout, with optional field overrides."""
    fields = {**DEFAULT_FIELDS, **overrides}
    cell_templates = [
        [
            ("Parcel Number", "01-1"),
            ("Site Address", "{parcel_address}"),
            ("Roll", "Real estate"),
        ],
        [("Tax Year", "2024"), ("Neighborhood", "0187"), ("Zone", "Z4")],
        [("Sale Status", "{sale_status}"), ("Ward", "7"), ("Appeal", "")],
        [
            ("Property Class", "{property_class} - One-Family"),
            ("Levy Code", "0187"),
            ("Tax Status", "{tax_status}"),
        ],
        [
            ("Net Taxable Value", "{net_taxable}"),
            ("Tax Rate", "{tax_rate}"),
            ("Total Tax", "${total_tax}"),
        ],
        [("Township", "{township}"), ("Acres", "{acreage}"), ("Map Sheet", "14.0")],
    ]
    info_rows = [
        [f"<div>{label}</div><div>{text.format(**fields)}</div>" for label, text in row]
        for row in cell_templates
    ]
    totals = {
        "Total Billed": fields["total_billed"],
        "Total Unpaid": fields["total_unpaid"],
    }
    billing_rows = [
        [caption, "$1.00", f"${totals.get(caption, '3.00')}"]
        for caption in BILLING_CAPTIONS
    ]
    equalized_row = [
        "Equalized",
        fields["homesite_val"],
        fields["dwelling_val"],
        "0",
        fields["dept_rev_val"],
    ]
    assessment_rows = [equalized_row, ["Proposed", "1,000", "2,000", "0", "3,000"]]
    owner_rows = [[fields["owner"], fields["owner_address"]], ["QUILL TOM", "N/A"]]
    panels = [
        panel("Property Information", make_table_html(None, info_rows)),
        panel("Billing", make_table_html(["", "First Half", "Totals"], billing_rows)),
        panel(
            "Assessments",
            make_table_html(
                ["Stage", "Homesite", "Dwelling", "Farmland", "Total"], assessment_rows
            ),
        ),
        panel(
            "Parcel Owner Information", make_table_html(["Name", "Address"], owner_rows)
        ),
        panel(
            "Levies &amp; Rates",
            make_table_html(
                ["Body", "Rate", "Amount"], [["Library", "0.5000", "$150.00"]] * 7
            ),
        ),
    ]
    return f"<html><body><main>\n{''.join(panels)}</main></body></html>"

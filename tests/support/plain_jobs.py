"""Python reference implementations of jobs that cannot be expressed in SQL. Methods are looked up by job name."""

import csv
import io
import re
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from itertools import count, pairwise

import numpy as np

from platbook.schema import (
    AMOUNT_TYPES,
    MISSING_MARKERS,
    PAGE_FIELDS,
    RECORD_COLUMNS,
    REJECT_COLUMNS,
)
from platbook.statements import load_statement
from tests.support.compare import run_sql
from tests.support.plain_markup import WHITE_SPACE, clean_text, panels_of
from tests.support.tables import read_rows, make_parcel_url

LABELLED_FIELDS = {
    "parcel_address": (1, 0, "Site Address"),
    "sale_status": (0, 2, "Sale Status"),
    "property_class": (0, 3, "Property Class"),
    "tax_status": (2, 3, "Tax Status"),
    "net_taxable": (0, 4, "Net Taxable Value"),
    "tax_rate": (1, 4, "Tax Rate"),
    "total_tax": (2, 4, "$"),
    "township": (0, 5, "Township"),
    "acreage": (1, 5, "Acres"),
}
HEADER_FIELDS = {
    "homesite_val": ("Assessments", "Homesite", 0),
    "dwelling_val": ("Assessments", "Dwelling", 0),
    "dept_rev_val": ("Assessments", "Total", 0),
    "total_billed": ("Billing", "Totals", 4),
    "total_unpaid": ("Billing", "Totals", 6),
    "owner": ("Parcel Owner Information", "Name", 0),
    "owner_address": ("Parcel Owner Information", "Address", 0),
}
HEADINGS = {
    "year": "Year",
    "account_number": "Property Account Number",
    "township_code": "Township",
    "owner_name": "Name",
    "site_address": "Site Address",
}

_cached_panels = cache(panels_of)


def select_columns(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def most_common_value(values):
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def parse_year(text: str | None) -> int | None:
    trimmed = (text or "").strip(WHITE_SPACE)
    return int(trimmed) if re.fullmatch("[+-]?[0-9]{1,9}", trimmed) else None


def parse_parcel_number(text: str | None) -> str:
    return "".join(char for char in text or "" if char.isdecimal() or char == "X")


def parse_amount(
    text: str | None, decimal_type: str = "decimal(18,2)"
) -> Decimal | None:
    precision, scale = map(int, re.findall("[0-9]+", decimal_type))
    cleaned = (clean_text(text) or "").replace("$", "").replace(",", "")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", cleaned):
        return None
    amount = Decimal(cleaned).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return amount + 0 if abs(amount) < 10 ** (precision - scale) else None


def find_last_panel(html: str | None, title: str) -> dict | None:
    return {panel["title"]: panel for panel in _cached_panels(html) or ()}.get(title)


def get_cell_by_header(panel: dict, header: str, row: list) -> str | None:
    return (
        row[panel["header"].index(header)]
        if header in (panel["header"] or ())
        else None
    )


def read_field(html: str | None, name: str) -> tuple[str | None, str | None]:
    """Extract a field and return (value, failure reason). The reason is None on success."""
    title, column, row_no = (
        HEADER_FIELDS[name]
        if name in HEADER_FIELDS
        else ("Property Information", *LABELLED_FIELDS[name][:2])
    )
    if not (panel := find_last_panel(html, title)):
        return None, "panel_missing"
    columns = panel["header"] or list(range(len(panel["rows"][0])))
    if column not in columns:
        return None, "column_missing"
    if row_no >= len(panel["rows"]):
        return None, "row_missing"
    if (cell := panel["rows"][row_no][columns.index(column)]) is None:
        return None, (
            "cell_null" if title in ("Property Information", "Billing") else None
        )
    if name in HEADER_FIELDS:
        return {"Assessments": cell.replace(",", ""), "Billing": cell.strip("$")}.get(
            title, cell
        ), None
    parts = (cell.partition("-")[0] if name == "property_class" else cell).split(
        LABELLED_FIELDS[name][2]
    )
    return (parts[1].strip(), None) if len(parts) > 1 else (None, "label_missing")


@cache
def outcome(year: str, html: str | None) -> dict:
    field_results = {
        name: read_field(html, name) for name in (*LABELLED_FIELDS, *HEADER_FIELDS)
    }
    failures = [
        f"{reason}:{name}" for name, (_, reason) in field_results.items() if reason
    ]
    error = (
        "bad_year"
        if parse_year(year) is None
        else "page_missing" if html is None else next(iter(failures), None)
    )
    return {
        "error": error,
        **{name: None if error else field_results[name][0] for name in PAGE_FIELDS},
    }


def profile(rows: list[dict], column: str) -> dict:
    values = [
        str(row[column])
        for row in rows
        if row[column] not in (None, "", *MISSING_MARKERS)
    ]
    stats = {"column_name": column, "count": len(values)}
    stats |= dict.fromkeys(
        ["unique", "top", "freq", "mean", "std", "min", "p25", "p50", "p75", "max"]
    )
    numeric_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if not values or not all(
        re.fullmatch(numeric_pattern, value.strip(WHITE_SPACE)) for value in values
    ):
        top = most_common_value(values)
        return stats | {
            "unique": len(set(values)),
            "top": top,
            "freq": values.count(top) or None,
        }
    numbers = [float(value) for value in values]
    stats |= zip(
        ["min", "p25", "p50", "p75", "max"],
        np.quantile(numbers, [0, 0.25, 0.5, 0.75, 1]).tolist(),
    )
    return stats | {
        "mean": statistics.fmean(numbers),
        "std": statistics.stdev(numbers) if len(numbers) > 1 else None,
    }


def count_outcomes(outcomes: list[dict]) -> dict:
    rejected_count = sum(row["error"] is not None for row in outcomes)
    return {"accepted": len(outcomes) - rejected_count, "rejected": rejected_count}


class ReferenceJobs:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.listing = read_rows(data_dir, "parcel_listing")
        self.exports = read_rows(data_dir, "listing_exports")
        self.delivered = read_rows(data_dir, "parcel_pages")
        deduplicated = {row["capture_id"]: row for row in self.delivered}.values()
        self.captures = sorted(
            deduplicated, key=lambda row: (row["fetched_at"], row["capture_id"])
        )
        self.current = {row["url"]: row["html"] for row in self.captures}

    @cached_property
    def outcomes(self) -> list[dict]:
        worklist = sorted(
            run_sql(load_statement("township_worklist"), self.data_dir),
            key=lambda row: row["line_no"],
        )
        return [
            row | outcome(row["year"], self.current.get(row["url"])) for row in worklist
        ]

    def current_panels(self, title: str) -> list[tuple[str, dict]]:
        return [
            (url, panel)
            for url, html in self.current.items()
            if (panel := find_last_panel(html, title))
        ]

    def all_panels(self) -> list[tuple[dict, int, dict]]:
        return [
            (row, pos, panel)
            for row in self.captures
            for pos, panel in enumerate(_cached_panels(row["html"]) or ())
        ]

    def export_to_worklist(self):
        for export in self.exports:
            for pos, fields in enumerate(
                csv.reader(io.StringIO(export["csv_text"], newline="")), 1
            ):
                if pos > 2 and len(fields) >= 2:
                    key = {"parcel": parse_parcel_number(fields[1]), "year": fields[0]}
                    yield {
                        "export_id": export["export_id"],
                        "record_pos": pos,
                        **key,
                        "url": make_parcel_url(**key),
                    }

    def read_listing_exports(self):
        for export in self.exports:
            text = (export["csv_text"] or "").removeprefix("\ufeff")
            records = [
                fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
            ]
            for row_no, fields in enumerate(records[1:], 1):
                by_header = dict(reversed(list(zip(records[0], fields))))
                values = {
                    name: by_header.get(header) for name, header in HEADINGS.items()
                }
                values = {
                    name: None if value in ("", *MISSING_MARKERS) else value
                    for name, value in values.items()
                }
                yield {
                    "export_id": export["export_id"],
                    "row_no": row_no,
                    **values,
                    "field_count": len(fields),
                }

    def merge_listing_exports(self):
        export_times = {
            export["export_id"]: export["exported_at"] for export in self.exports
        }
        complete_rows = [
            row for row in self.read_listing_exports() if row["field_count"] >= 5
        ]
        complete_rows.sort(
            key=lambda row: (
                export_times[row["export_id"]],
                row["export_id"],
                row["row_no"],
            )
        )
        rows = [
            row | {"export_id": None}
            for row in sorted(self.listing, key=lambda row: row["line_no"])
        ] + complete_rows
        by_key = group_rows(
            rows,
            lambda row: (
                parse_parcel_number(row["account_number"]),
                parse_year(row["year"]),
            ),
        )
        for (parcel, year), versions in by_key.items():
            earliest, latest = versions[0], versions[-1]
            action = (
                "kept"
                if latest["export_id"] is None
                else "updated" if earliest["export_id"] is None else "inserted"
            )
            if parcel and year is not None:
                values = select_columns(
                    latest, "township_code", "owner_name", "site_address", "export_id"
                )
                yield {"parcel": parcel, "year": year, **values, "action": action}

    def stream_fetch_queue(self):
        export_times = {
            export["export_id"]: export["exported_at"] for export in self.exports
        }
        for url, rows in group_rows(
            self.export_to_worklist(), lambda row: row["url"]
        ).items():
            if (
                rows[0]["parcel"]
                and parse_year(rows[0]["year"]) is not None
                and url not in self.current
            ):
                first_listed_at = min(export_times[row["export_id"]] for row in rows)
                yield {
                    **select_columns(rows[0], "url", "parcel", "year"),
                    "times_listed": len(rows),
                    "first_listed_at": first_listed_at,
                }

    def extract_parcel_records(self):
        for row in self.outcomes:
            if not row["error"]:
                key = {"parcel_number": row["parcel"], "year": parse_year(row["year"])}
                yield {**key, **select_columns(row, "line_no", *PAGE_FIELDS)}

    def extract_parcel_rejects(self):
        return [
            select_columns(row, "line_no", *REJECT_COLUMNS)
            for row in self.outcomes
            if row["error"]
        ]

    def batched_extraction_run(self, batches: int = 10):
        boundaries = [
            len(self.outcomes) * batch_no // batches for batch_no in range(batches + 1)
        ]
        for batch_no, (start, end) in enumerate(pairwise(boundaries), 1):
            batch_stats = {
                "batch_no": batch_no,
                "processed": end - start,
                **count_outcomes(self.outcomes[start:end]),
            }
            running_totals = dict(
                zip(
                    ["records_so_far", "rejects_so_far"],
                    count_outcomes(self.outcomes[:end]).values(),
                )
            )
            yield {
                **batch_stats,
                **running_totals,
                "top_error": most_common_value(
                    row["error"] for row in self.outcomes[:end]
                ),
            }

    def listing_to_profile(self):
        records = list(self.extract_parcel_records())
        rejects = self.extract_parcel_rejects()
        yield from (
            {"dataset": "records", **profile(records, name)} for name in RECORD_COLUMNS
        )
        yield from (
            {"dataset": "rejects", **profile(rejects, name)} for name in REJECT_COLUMNS
        )

    def outcome_counts(self):
        groups = group_rows(
            self.outcomes, lambda row: (row["township_code"], parse_year(row["year"]))
        )
        for (code, year), rows in groups.items():
            counts = {
                "processed": len(rows),
                **count_outcomes(rows),
                "reject_rate": count_outcomes(rows)["rejected"] / len(rows),
            }
            yield {
                "township_code": code,
                "year": year,
                **counts,
                "top_error": most_common_value(row["error"] for row in rows),
            }

    def listing_page_mismatches(self):
        township_names = {
            row["township_code"]: row["township_name"]
            for row in read_rows(self.data_dir, "townships")
        }
        listing_by_line = {row["line_no"]: row for row in self.listing}
        for record in self.extract_parcel_records():
            listing_row = listing_by_line[record["line_no"]]
            listed_values = [
                listing_row["owner_name"],
                listing_row["site_address"],
                township_names.get(listing_row["township_code"]),
            ]
            for name, value in zip(
                ["owner", "parcel_address", "township"], listed_values
            ):
                listed_value = (clean_text(value) or "").upper()
                page_value = (clean_text(record[name]) or "").upper()
                if listed_value and page_value and listed_value != page_value:
                    yield {
                        "line_no": record["line_no"],
                        "field": name,
                        "listed_value": listed_value,
                        "page_value": page_value,
                    }

    def upsert_parcel_records(self):
        def normalize_field(name, text):
            if name in AMOUNT_TYPES:
                return parse_amount(text, AMOUNT_TYPES[name])
            return (
                clean_text(text)
                if name == "property_class"
                else clean_text(text) and clean_text(text).upper()
            )

        archive = run_sql(load_statement("current_records"), self.data_dir)
        existing = {
            (row["parcel_number"], row["year"]): select_columns(row, *PAGE_FIELDS)
            for row in archive
        }
        incoming = {
            (row["parcel_number"], row["year"]): {
                name: normalize_field(name, row[name]) for name in PAGE_FIELDS
            }
            for row in self.extract_parcel_records()
            if row["parcel_number"]
        }
        for key, fields in (existing | incoming).items():
            matched_action = "unchanged" if existing.get(key) == fields else "updated"
            action = (
                "inserted"
                if key not in existing
                else "kept" if key not in incoming else matched_action
            )
            yield {"parcel_number": key[0], "year": key[1], **fields, "action": action}

    def land_use_panel(self):
        land_use_by_class = {
            row["class_code"]: row["land_use"]
            for row in read_rows(self.data_dir, "property_classes")
        }
        forward_fill_columns = (
            "parcel_number",
            "township",
            "owner",
            "property_class",
            "acreage",
            "dept_rev_val",
        )
        for rows in group_rows(
            self.upsert_parcel_records(), lambda row: row["parcel_number"]
        ).values():
            records_by_year = {row["year"]: row for row in rows}
            record = None
            use_period = {"land_use": None}
            for year in range(min(records_by_year), max(records_by_year) + 1):
                record = records_by_year.get(year, record)
                if (
                    land_use := land_use_by_class.get(
                        record["property_class"], "unknown"
                    )
                ) != use_period["land_use"]:
                    use_period = {
                        "land_use": land_use,
                        "use_since": year,
                        "previous_use": use_period["land_use"],
                    }
                year_fields = {"year": year, "source_year": record["year"]}
                unpaid = record["total_unpaid"] if year in records_by_year else None
                yield {
                    **select_columns(record, *forward_fill_columns),
                    **year_fields,
                    "total_unpaid": unpaid,
                    **use_period,
                }

    def incremental_collection(self):
        archive = read_rows(self.data_dir, "record_archive")
        existing_keys = {(row["parcel_number"], row["year"]) for row in archive}
        record_numbers = count(max([0, *(row["record_no"] for row in archive)]) + 1)
        merged = [
            row
            for row in self.merge_listing_exports()
            if row["township_code"] in ("01", "02", "06", "11")
        ]
        for run_no, rows in enumerate(
            [run_sql(load_statement("resume_worklist"), self.data_dir), merged], 1
        ):
            for row in sorted(rows, key=lambda row: (row["parcel"], str(row["year"]))):
                if (key := (row["parcel"], row["year"])) not in existing_keys:
                    result = outcome(
                        str(row["year"]),
                        self.current.get(row.get("url", make_parcel_url(*key))),
                    )
                    existing_keys |= set() if result["error"] else {key}
                    record_no = None if result["error"] else next(record_numbers)
                    yield {
                        "run_no": run_no,
                        "parcel_number": key[0],
                        "year": key[1],
                        "record_no": record_no,
                        **result,
                    }

    def retry_rejects(self):
        existing_keys = {
            (row["parcel_number"], row["year"])
            for row in read_rows(self.data_dir, "record_archive")
        }
        failure_counts = Counter(
            (row["parcel"], parse_year(row["year"]))
            for row in read_rows(self.data_dir, "reject_archive")
        )
        for (parcel, year), failure_count in failure_counts.items():
            if (
                parcel is not None
                and year is not None
                and (parcel, year) not in existing_keys
            ):
                result = outcome(
                    str(year), self.current.get(make_parcel_url(parcel, year))
                )
                yield {
                    "parcel_number": parcel,
                    "year": year,
                    "earlier_failures": failure_count,
                    **result,
                }

    def extract_panels(self):
        for row, pos, panel in self.all_panels():
            yield {
                "capture_id": row["capture_id"],
                "panel_pos": pos,
                "title": panel["title"],
                "is_last": panel is find_last_panel(row["html"], panel["title"]),
                "has_header": panel["header"] is not None,
                "n_rows": len(panel["rows"]),
                "n_cols": len(panel["header"] or panel["rows"][0]),
            }

    def extract_cells(self):
        for row, pos, panel in self.all_panels():
            panel_fields = {
                "capture_id": row["capture_id"],
                "panel_pos": pos,
                "title": panel["title"],
            }
            for row_no, cells in enumerate(panel["rows"]):
                for col_no, text in enumerate(cells):
                    header = panel["header"] and panel["header"][col_no]
                    yield {
                        **panel_fields,
                        "row_no": row_no,
                        "col_no": col_no,
                        "header": header,
                        "cell_text": text,
                    }

    def page_layout_census(self):
        panel_layouts = [
            {
                **row,
                **metadata,
                "header_line": "|".join(text or "" for text in panel["header"] or ()),
            }
            for (row, _, panel), metadata in zip(
                self.all_panels(), self.extract_panels()
            )
        ]
        for rows in group_rows(
            panel_layouts, lambda row: (row["title"], row["header_line"], row["n_cols"])
        ).values():
            row_counts = [row["n_rows"] for row in rows]
            fetch_times = [row["fetched_at"] for row in rows]
            counts = {"panels": len(rows), "urls": len({row["url"] for row in rows})}
            ranges = {"min_rows": min(row_counts), "max_rows": max(row_counts)}
            ranges |= {"first_seen": min(fetch_times), "last_seen": max(fetch_times)}
            yield {
                **select_columns(rows[0], "title", "header_line", "n_cols"),
                **counts,
                **ranges,
            }

    def property_fields(self, names=LABELLED_FIELDS):
        for url, html in self.current.items():
            yield {"url": url, **{name: read_field(html, name)[0] for name in names}}

    def assessment_billing_owner_fields(self):
        return self.property_fields(HEADER_FIELDS)

    def all_parcel_owners(self):
        for url, panel in self.current_panels("Parcel Owner Information"):
            for pos, row in enumerate(
                panel["rows"] if "Name" in (panel["header"] or ()) else ()
            ):
                owner_fields = {
                    "owner": get_cell_by_header(panel, "Name", row),
                    "owner_address": get_cell_by_header(panel, "Address", row),
                }
                yield {
                    "url": url,
                    "owner_pos": pos,
                    **owner_fields,
                    "owners_on_page": len(panel["rows"]),
                }

    def assessment_stages(self):
        headers = ("Homesite", "Dwelling", "Total")
        for url, panel in self.current_panels("Assessments"):
            totals = [
                parse_amount(get_cell_by_header(panel, "Total", row))
                for row in panel["rows"]
            ] + [None]
            for pos, row in enumerate(panel["rows"]):
                amounts = {
                    f"{header.lower()}_val": parse_amount(
                        get_cell_by_header(panel, header, row)
                    )
                    for header in headers
                }
                change = (
                    None
                    if None in totals[pos : pos + 2]
                    else totals[pos] - totals[pos + 1]
                )
                yield {
                    "url": url,
                    "stage_pos": pos,
                    "stage": row[0],
                    **amounts,
                    "total_change": change,
                }

    def billing_ledger(self):
        for url, panel in self.current_panels("Billing"):
            for row_no, row in enumerate(panel["rows"]):
                for col_no in range(1, len(row)):
                    labels = {
                        "caption": row[0],
                        "instalment": panel["header"] and panel["header"][col_no],
                    }
                    yield {
                        "url": url,
                        "row_no": row_no,
                        "col_no": col_no,
                        **labels,
                        "amount": parse_amount(row[col_no]),
                    }

    def levy_summary(self):
        levies = [
            (
                parse_year(url.split("/")[-1]),
                *(
                    get_cell_by_header(panel, header, row)
                    for header in ("Body", "Rate", "Amount")
                ),
            )
            for url, panel in self.current_panels("Levies & Rates")
            for row in panel["rows"]
        ]
        for (year, body), rows in group_rows(levies, lambda levy: levy[:2]).items():
            rates = {parse_amount(row[2], "decimal(12,6)") for row in rows} - {None}
            totals = {
                "levies": len(rows),
                "amount": sum(
                    (parse_amount(row[3]) or 0 for row in rows), Decimal("0.00")
                ),
            }
            rate_range = {
                "lowest_rate": min(rates, default=None),
                "highest_rate": max(rates, default=None),
            }
            yield {"year": year, "body": body, **totals, **rate_range}

    def billing_position_audit(self):
        captions_by_url = {
            url: [row[0] for row in panel["rows"]]
            for url, panel in self.current_panels("Billing")
        }
        for row_no in (4, 6):
            row_captions = {
                url: captions[row_no]
                for url, captions in captions_by_url.items()
                if row_no < len(captions)
            }
            expected_caption = most_common_value(row_captions.values())
            for url, caption in row_captions.items():
                if expected_caption is not None and caption != expected_caption:
                    found_at_row = (
                        captions_by_url[url].index(expected_caption)
                        if expected_caption in captions_by_url[url]
                        else None
                    )
                    captions = {"caption": caption, "usual_caption": expected_caption}
                    yield {
                        "url": url,
                        "row_no": row_no,
                        **captions,
                        "found_at_row": found_at_row,
                    }

    def judged(self, captures: list[dict]):
        for row in captures:
            *_, parcel, year = None, *row["url"].split("/")
            key = {"year_text": year, "parcel_number": parcel, "year": parse_year(year)}
            yield {**row, **key, **outcome(year, row["html"])}

    def accepted_by_url(self):
        return group_rows(
            (row for row in self.judged(self.captures) if not row["error"]),
            lambda row: row["url"],
        ).values()

    def capture_changes(self):
        for old, new in (
            pair for rows in self.accepted_by_url() for pair in pairwise(rows)
        ):
            capture_fields = {
                **select_columns(new, "url", "capture_id", "fetched_at"),
                "previous_capture_id": old["capture_id"],
            }
            for name in PAGE_FIELDS:
                if old[name] != new[name]:
                    yield {
                        **capture_fields,
                        "field": name,
                        "old_value": old[name],
                        "new_value": new[name],
                    }

    def stream_parcel_outcomes(self):
        return [
            select_columns(row, "capture_id", "year_text", "error", *RECORD_COLUMNS)
            for row in self.judged(self.delivered)
        ]

    def stream_latest_records(self):
        return [
            select_columns(rows[-1], "url", "capture_id", "fetched_at", *RECORD_COLUMNS)
            for rows in self.accepted_by_url()
        ]

    def stream_hourly_outcomes(self):
        captures = self.judged(self.captures)
        by_hour = group_rows(
            captures,
            lambda row: row["fetched_at"].replace(minute=0, second=0, microsecond=0),
        )
        for hour, rows in by_hour.items():
            counts = {
                "captures": len(rows),
                **count_outcomes(rows),
                "reject_rate": count_outcomes(rows)["rejected"] / len(rows),
            }
            yield {
                "hour_start": hour,
                **counts,
                "failed_fetches": sum(row["http_status"] != 200 for row in rows),
            }

    def stream_worklist_progress(self):
        for code, rows in group_rows(
            self.outcomes, lambda row: row["township_code"]
        ).items():
            fetched = [row for row in rows if row["url"] in self.current]
            yield {
                "township_code": code,
                "listed": len(rows),
                "waiting": len(rows) - len(fetched),
                **count_outcomes(fetched),
            }


_cached_reference_jobs = cache(ReferenceJobs)


def expected_rows(job: str, data_dir: str, **options) -> list[dict]:
    return list(getattr(_cached_reference_jobs(data_dir), job)(**options))

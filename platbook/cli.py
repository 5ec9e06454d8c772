"""Command-line interface: ``platbook <job> <data_dir> [options]``. Options map to a job's keyword-only arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from platbook.catalog import JOBS
from platbook.reporting import format_table, log
from platbook.session import build_session

# Help text for each job keyword argument. An option has the same meaning in every job that accepts it.
OPTIONS = {
    "batches": "the number of consecutive slices of the worklist",
    "bytes_per_batch": "how much input a micro-batch takes at most, though always one file",
    "clusters": "the number of parcel types",
    "columns": "the record columns to look at",
    "download": "the downloaded listing, a CSV file or a folder of them, absolute or within the data folder",
    "error": "the allowed error, as a share of a column's values",
    "fence": "how many interquartile ranges beyond a quartile make an outlier",
    "files": "a CSV file or a folder of them, absolute or within the data folder",
    "first_scored_year": "earlier years are learnt from, and this and later ones are scored",
    "max_distance": "the most edits by which two similar names differ",
    "min_peers": "the fewest comparable parcels by which a value is checked",
    "output_dir": "the folder of the outputs, by default a new one under spark.checkpoint.dir",
    "owners": "how many owners to rank in each township and year",
    "page_folder": "the folder of the saved pages, absolute or within the data folder",
    "poll_seconds": "keep running, and look for new files this often",
    "rank_error": "the allowed error in rank, as a share of a column's values",
    "records_name": "the name of the record files, which may be a pattern",
    "rejects_name": "the name of the reject files, which may be a pattern",
    "rows": "how many rows to take",
    "runs": "how many runs the collection is to have had",
    "seed": "the seed of all random choices",
    "share": "the least share of a column that makes a value frequent",
    "site": "the address of the county's tax site",
    "skip": "how many records at the start of each file are not data",
    "step": "the distance between the keys picked",
    "steps": "how many years to project",
    "townships": "the codes of the townships to work on",
    "years": "the tax years to search, or none for all",
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    annotation = parameter.annotation
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=next(iter(get_args(annotation)), annotation),
        nargs="*" if get_origin(annotation) is tuple else None,
        default=parameter.default,
        help=help_text
        + ("" if parameter.default is None else " (default: %(default)s)"),
    )


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, meanings: Mapping[str, str] = OPTIONS
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "platbook", description="Run a job over the tables or files in a folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="result rows to print (default: 20)",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter, meanings[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    meanings: Mapping[str, str] = OPTIONS,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs, meanings).parse_args(argv))
    job_name, master, save_path, show_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session(master)
    result = jobs[job_name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.schema(result.schema).parquet(save_path)
    if show_rows:
        print(format_table(result, show_rows))

"""CLI entry point for the corpus jobs: ``python -m platbook.llm <job> <corpus_dir> [options]``."""

from platbook import cli
from platbook.catalog import discover_jobs
from platbook.llm import jobs

JOBS = discover_jobs(jobs)
OPTIONS = cli.OPTIONS | {
    "error_rate": "the share of an item's words that may be edited in a passage that counts as the item",
    "max_epochs": "how often a mix may take a document at most",
    "min_bytes": "the size from which a repeated payload is stored only once",
    "neighbours": "how many vectors to find for each query",
    "shards": "the number of shards",
    "similarity": "the least Jaccard similarity of two near duplicates",
    "step": "the vectors whose ids are multiples of this are the queries",
    "volume": "the size of the mix, as a multiple of all words",
    "weights": "the weights that the sources get in turn, in the order of their names",
}

if __name__ == "__main__":
    cli.main(jobs=JOBS, meanings=OPTIONS)

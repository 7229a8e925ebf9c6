"""CLI entry point for the corpus jobs: `python -m routebeat.llm JOB DATA_DIR [options]`."""

import json

from routebeat import cli
from routebeat.jobs import discover_jobs
from routebeat.llm import queries

OPTIONS = {
    **cli.OPTIONS,
    "n_shards": {"type": int, "help": "number of shards"},
    "tokenizer_dir": {
        "help": "folder of the vocabulary files; by default the one that TOKENIZER_DIR names"
    },
    "end_id": {"type": int, "help": "the id that ends every document"},
    "shingle_words": {"type": int, "help": "words per shingle"},
    "percent": {"type": int, "help": "least Jaccard similarity of near copies"},
    "weights": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "an object of each source's weight",
    },
}
PARSER = cli.build_parser(
    discover_jobs(queries),
    OPTIONS,
    "Prepare a corpus of documents for training language models.",
)

if __name__ == "__main__":
    cli.main(parser=PARSER)

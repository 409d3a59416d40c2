"""The corpus operators from the command line: `python -m loanbook.llm <job> INPUT OUTPUT ...`.

Inputs are Parquet tables, and the output is a new folder: nothing is ever overwritten.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loanbook.errors import InputError
from loanbook.llm import (
    chat,
    decontamination,
    extraction,
    jaccard,
    language,
    packing,
    quality,
    search,
    secret_scan,
)
from loanbook.llm.token_files import write_token_files
from loanbook.llm.tokens import Vocabulary
from loanbook.session import get_session
from loanbook.sources import folders


def extract(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each page's `html` by its main `text`."""
    return extraction.with_main_text(
        pages, extraction.train_block_classifier(pages)
    ).drop("html")


def identify(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each document's language, learned from a table of `text` and `lang`."""
    return language.with_language(
        docs, language.train_language_model(_read_input(args.examples))
    )


def score(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each document's probability of a 0/1 label, learned from a table of `doc_id` and that label."""
    return quality.with_quality(
        docs, quality.train_quality_model(docs, _read_input(args.labels), args.label)
    )


def deduplicate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.drop_near_duplicates(docs, args.threshold)


def decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, _read_input(args.benchmark))


def redact(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Redact plain and encoded secrets."""
    return secret_scan.redact_secrets(docs)


def chats(turns: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Repair conversations and render them as training text."""
    return chat.format_chats(turns)


def neighbours(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find each query's best vectors by inner product."""
    return search.top_inner_products(
        _read_input(args.queries), vectors, args.top, args.skip_own
    )


def pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Pack the documents' token ids into sequences of one length."""
    return packing.pack_documents(
        docs, Vocabulary(args.tokenizer, args.end_id, args.by_words), args.capacity
    )


def tokenize(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the documents' token ids to binary files."""
    write_token_files(
        docs, Vocabulary(args.tokenizer, args.end_id, args.by_words), args.output
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. Unusable arguments or paths end it with exit status 2."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    try:
        if folders.exists(get_session(), folders.escape_glob(args.output)):
            raise InputError(f"{args.output} exists already")
        if (result := args.job(_read_input(args.input), args)) is not None:
            result.write.parquet(args.output)
    except InputError as error:
        parser.error(str(error))


def _read_input(path: str) -> DataFrame:
    spark = get_session()
    if not folders.exists(spark, path):
        raise InputError(f"there is no table at {path}")
    return spark.read.parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m loanbook.llm", description="Prepare a text corpus for training."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def command(job: Callable, *tables: str) -> argparse.ArgumentParser:
        options = jobs.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        options.add_argument("input", help="a Parquet table")
        options.add_argument("output", help="a new folder")
        for table in tables:
            options.add_argument(table, required=True, help="a Parquet table")
        return options

    def with_tokenizer(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options.add_argument(
            "--tokenizer",
            required=True,
            help="a tokenizer file, by path or in TOKENIZER_DIR",
        )
        options.add_argument(
            "--end-id", type=int, required=True, help="the id that ends each document"
        )
        options.add_argument(
            "--by-words",
            action="store_true",
            help="faster, if no token spans two words",
        )
        return options

    command(extract)
    command(identify, "--examples")
    command(score, "--labels").add_argument(
        "--label", default="quality", help="the column to learn"
    )
    command(deduplicate).add_argument(
        "--threshold", type=float, default=jaccard.THRESHOLD
    )
    command(decontaminate, "--benchmark")
    command(redact)
    command(chats)
    options = command(neighbours, "--queries")
    options.add_argument("--top", type=int, default=5)
    options.add_argument(
        "--skip-own",
        action="store_true",
        help="no query finds the vector with its own id",
    )
    with_tokenizer(command(pack)).add_argument(
        "--capacity", type=int, default=packing.CAPACITY
    )
    with_tokenizer(command(tokenize))
    return parser


if __name__ == "__main__":
    main()

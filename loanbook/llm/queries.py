"""Queries that apply the corpus operators to the tables in a data directory. Each takes a session and that directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id, text),
`pages` (page_id, url, html), `conversations` (conv_id, turn, role, text) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.sql import named
from loanbook.llm.chat import format_chats
from loanbook.llm.decontamination import with_leaks
from loanbook.llm.extraction import train_block_classifier, with_main_text
from loanbook.llm.jaccard import group_near_duplicates
from loanbook.llm.language import train_language_model, with_language
from loanbook.llm.packing import assign_sequences, chunk_documents
from loanbook.llm.quality import train_quality_model, with_quality
from loanbook.llm.search import top_inner_products
from loanbook.llm.secret_scan import RULES, with_secrets
from loanbook.llm.token_files import read_token_files, write_token_files
from loanbook.llm.tokens import Vocabulary
from loanbook.sources.scratch import create_scratch_dir
from loanbook.sources.tables import scan_table

FILE_VOCABULARY = Vocabulary("byte_bpe_50k.json", end_id=0, by_words=True)
PACKING_VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=2, by_words=True)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, with a third of the labels held out from training."""
    docs = scan_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = train_quality_model(
        docs, scan_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    return with_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, using prototypes trained with a quarter of the documents held out."""
    docs = scan_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = train_language_model(docs.filter(~is_held_out))
    return with_language(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text and report the repairs applied."""
    return format_chats(scan_table(spark, sf_dir, "conversations"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.75."""
    return group_near_duplicates(scan_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = scan_table(spark, sf_dir, "pages")
    extracted = with_main_text(pages, train_block_classifier(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum coverage of a leaked item, and leaks."""
    docs = with_leaks(
        scan_table(spark, sf_dir, "documents"), scan_table(spark, sf_dir, "benchmark")
    )
    summary = named(
        contaminated="size(leaks) > 0",
        coverage="coalesce(array_max(leaks.coverage), 0D)",
    )
    return docs.select("doc_id", *summary, "leaks")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, and all its secrets as `kind:start:end`."""

    def format_spans(column: str) -> str:
        return f"array_join(transform({column}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    scanned = with_secrets(scan_table(spark, sf_dir, "documents"))
    scanned = scanned.selectExpr(
        "doc_id",
        "secrets",
        "filter(secrets, found -> size(found.encodings) = 0) AS plain",
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(plain, found -> found.kind = '{kind}')))"
        for kind, *_ in RULES
    }
    digests = named(
        base_sha256=f"sha2({format_spans('plain')}, 256)", spans=format_spans("secrets")
    )
    return scanned.select("doc_id", *named(**counts), *digests)


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    token_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        scan_table(spark, sf_dir, "documents"), FILE_VOCABULARY, token_dir
    )
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every fiftieth id, with components quantised to 1/256."""
    quantised = "transform(embedding, x -> if(abs(double(x)) < double('Infinity'), floor(256 * double(x)), NULL))"
    vectors = scan_table(spark, sf_dir, "embeddings").selectExpr(
        "vec_id", f"{quantised} AS embedding"
    )
    return top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, skip_own=True
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position and token id checksum."""
    chunks = chunk_documents(scan_table(spark, sf_dir, "documents"), PACKING_VOCABULARY)
    return assign_sequences(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold

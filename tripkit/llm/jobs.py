"""Text preparation jobs over a folder of tables.

Each job is a function of ``(spark, tables_dir)`` and returns a DataFrame with
one row per document or page, mostly as counts and digests, which is what runs
are compared by. The operators they apply return the texts and spans
themselves. Tokenizer files are read from ``tokenizer_dir``, by default the
folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm import bpe, decontamination, licenses, line_dedup, manifest, negatives, pieces, pii, quality, quotes, similarity, token_store, warc
from tripkit.session import work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Below the size of many pages, so that their records are cut and put together again.
PAGE_SEGMENT_BYTES = 2 << 10


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_definition(name: str, tokenizer_dir: str | None = None) -> str:
    """Content of a tokenizer file, read once by the driver and sent to the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def reply_conversations(messages: DataFrame) -> DataFrame:
    """Conversations without quotes from messages (``message_id``, ``sent``, ``text``)."""
    return quotes.link_quotes(messages)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in each document, with counts by kind."""
    found = pii.find_personal_data(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind.name) for kind in pii.BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(pii.span_text(F.col("base")), 256).alias("base_sha256"),
        pii.span_text(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document and whether it is kept, judged by its language and source."""
    judged = quality.judge(table(spark, tables_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", F.array_join("reasons", ",").alias("reasons"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has, and how many lines went."""
    return line_dedup.remove_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, in which, and which items it has nearly."""
    hits = decontamination.benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), slack=5)
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
        F.sha2(F.array_join("near_items", ","), 256).alias("near_items_sha256"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    definition = tokenizer_definition(WORD_TOKENIZER, tokenizer_dir)
    tokens = bpe.encode(table(spark, tables_dir, "documents"), definition, decoded=True)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return tokens.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's pieces and of the text they decode to.

    ``n_in_text`` counts the pieces that stand for bytes of the original text.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        found = pieces.encode(table(spark, tables_dir, "documents"), file.read(), decoded=True)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.size(F.filter("spans", lambda span: span["start"] < span["stop"])).cast("long").alias("n_in_text"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all documents to a token store and report each document's place and checksum as read back."""
    path = out_dir or work_dir(spark, "token-store")
    token_store.write_token_store(table(spark, tables_dir, "documents"), path, tokenizer_definition(BYTE_TOKENIZER, tokenizer_dir))
    return token_store.read_token_store(spark, path)


def archived_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all pages to WARC archives and report each page's record as read back."""
    path = out_dir or work_dir(spark, "archives")
    pages = table(spark, tables_dir, "pages")
    warc.write_archives(pages, path, segment_bytes=PAGE_SEGMENT_BYTES)
    return warc.page_records(spark, path, pages.schema["page_id"].dataType.simpleString())


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, with their places."""
    return licenses.find_licenses(table(spark, tables_dir, "documents"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similarity.near_duplicates(table(spark, tables_dir, "documents"), percent=85, size=4)


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth row (by ``vec_id``) against all rows."""
    return negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def manifest_verdicts(docs: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and check the texts received as ``received_text`` against it."""
    return manifest.verify(manifest.build_manifest(docs, received={"text": F.col("received_text")}))

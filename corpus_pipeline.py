"""From raw documents to token ids, in five steps.

Each step is a function of ``(spark, docs, tables_dir)``. ``run`` applies them
one after the other to the documents table and stores what each step keeps, so
that a lost executor or a failed step costs only that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm import bpe, decontamination, jobs, line_dedup, quality, similarity
from tripkit.operators.zones import checked_broadcast
from tripkit.session import materialize, small_batches


KNOWN = ["doc_id", "text", "lang", "source", "n_chars"]


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no step reads in one, ``others``, where no name can clash."""
    others = [F.col(c) for c in docs.columns if c not in KNOWN]
    return docs.select(*[c for c in KNOWN if c in docs.columns], F.struct(F.lit(0).alias(""), *others).alias("others"))


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as they were before ``_set_aside``."""
    return docs.select(*[F.col(c) if c in KNOWN else F.col("others").getField(c).alias(c) for c in columns])


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``."""
    gone = checked_broadcast(materialize(dropped.select(F.col("doc_id").alias("dropped_id")), "dropped"))
    return docs.join(gone, F.col("doc_id") == F.col("dropped_id"), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    small_batches(spark)
    return _restored(quality.keep_good(_set_aside(docs)), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has.

    A document goes if what is left of it breaks the fixed rules for quality,
    such as a few words between two passages.
    """
    small_batches(spark)
    whole = _set_aside(docs).withColumn("length", F.length("text"))
    cleaned = materialize(line_dedup.remove_repeated_lines(whole).withColumn("row", F.monotonically_increasing_id()), "cleaned")
    measures = quality.measure(cleaned.where(F.length("text") < F.col("length")), id_column="row")
    scraps = checked_broadcast(materialize(measures.where(quality.base_failed()).select("row"), "scraps"))
    left = cleaned.join(scraps, "row", "left_anti")
    return _restored(left.withColumn("n_chars", F.length("text").cast("long")), docs.columns)


def _one_per_id(docs: DataFrame) -> DataFrame:
    """One row of each id. Only rows that share an id are shuffled."""
    repeated = materialize(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs
    repeated = checked_broadcast(repeated)
    return docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates.

    Of rows that repeat an id, one stays. Documents without an id come last in their group.
    """
    small_batches(spark)
    # A document without an id is known by its text meanwhile, by a number above the usual ids.
    stand_in = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    named = _set_aside(docs).withColumn("unnamed", F.col("doc_id").isNull()).withColumn("doc_id", F.coalesce("doc_id", stand_in))
    groups = similarity.near_duplicates(named, percent=80, size=5)
    kept = _one_per_id(_without(named, groups.where("doc_id != component_id")))
    return _restored(kept.withColumn("doc_id", F.when(~F.col("unnamed"), F.col("doc_id"))), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    hits = decontamination.benchmark_hits(docs, jobs.table(spark, tables_dir, "benchmark"))
    return _restored(_without(_set_aside(docs), hits.where("n_hit > 0")), docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    small_batches(spark)
    ids = bpe.encode(docs, jobs.tokenizer_definition(jobs.WORD_TOKENIZER))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that all steps keep."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = materialize(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

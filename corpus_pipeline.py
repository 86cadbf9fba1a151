"""Turn raw documents into tokens for training, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes each result to the shared folder
and reads it back, so a lost executor never repeats more than one stage. All stages but the last return the columns
of their input. Null and empty texts are never an error; each stage says what becomes of them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listsmith.llm import jobs, language, lines, mixing, sentencepiece_scan, simhash
from listsmith.session import checkpoint_dir


def _renamed(docs: DataFrame) -> DataFrame:
    """The documents with every column but ``doc_id`` and ``text`` renamed, so that none meets a column that a stage adds."""
    return docs.select(*[F.col(c).alias(c if c in ("doc_id", "text") else f"_{c}") for c in docs.columns])


def _restored(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` under their old names; ``changed`` gives new contents for some of them."""
    return found.select(*[changed.get(c, F.col(c if c in ("doc_id", "text") else f"_{c}")).alias(c) for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written mostly in languages that the labelled ones teach, and fill in missing labels.

    Null texts, texts without letters and those that fit no language for more than half go.
    """
    found = language.identify_languages(_renamed(docs), language.learn_languages(docs))
    found = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("noise") <= 0.5))
    return _restored(found, docs, lang=F.coalesce("_lang", "lang_pred"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that three or more documents share from all but one. Documents stay, even when no line does."""
    return _restored(lines.drop_repeated_lines(_renamed(docs)), docs, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Texts without words are alike. Different texts with one id are documents of their own; of equal ones, one row stays.
    Rows without an id come last in their group.
    """
    groups = simhash.group_near_duplicates(docs, shingle=4, max_bits=4).checkpoint()
    gone = groups.where(~F.col("first")).select(F.col("doc_id").alias("id"), "text_hash")
    same = docs["doc_id"].eqNullSafe(gone["id"]) & (F.xxhash64(docs["text"]) == gone["text_hash"])
    kept = docs.join(gone, same, "left_anti")
    if groups.where("first").groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out poor and toxic text to their target weights at most; a hash of the text decides who stays.

    Where there is less of them, nothing else is dropped for it. A document is used once at most. Texts without words follow the same rule.
    """
    model = mixing.learn_domains(jobs.labelled_domains(spark, data_dir, docs))
    compact = mixing.score_domains(docs.select("text"), model).drop("text").checkpoint()
    steps = mixing.fit_rates(compact, mixing.targets_for(compact, model, jobs.MIX, at_most=jobs.UNWANTED), most=1)
    rated = mixing.add_rates(mixing.score_domains(_renamed(docs), model), steps, most=1)
    place = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30))
    return _restored(rated.where(place < F.col("rate") * (1 << 30)), docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left; a null text has null ids."""
    return sentencepiece_scan.encode(docs, jobs.vocabulary()).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("mixing to target weights", mixed_to_targets),
    ("tokenisation", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's table stays in a new shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

"""Ready jobs over a folder of Parquet tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsmith.llm import (language, licenses, lines, mixing, neighbours, packing, phrases, repetitions, sentencepiece_scan,
                           simhash, toxicity)
from listsmith.llm.batches import learning_fold

#: Domains wanted in a training mix, by share of its tokens.
MIX = {"good": 0.93, "poor": 0.05, "toxic": 0.02}
#: Domains that may have less than their share: a lack of them costs no good text.
UNWANTED = ("poor", "toxic")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(model_file: str | None = None) -> sentencepiece_scan.Vocabulary:
    """The given SentencePiece model, or the one in the folder that TOKENIZER_DIR names."""
    return sentencepiece_scan.Vocabulary.load(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    ``held_out`` marks the quarter that nothing was learnt from. ``languages`` lists all languages of mixed documents.
    """
    docs = _table(spark, data_dir, "documents")
    learn = learning_fold("doc_id", 4, 2)
    model = language.learn_languages(docs.where(learn))
    return (language.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", (~learn).alias("held_out"), "lang_pred", "score", "languages", "noise"))


def repeated_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those dropped because other documents repeat them, and a digest of the rest."""
    docs = lines.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near duplicates."""
    groups = simhash.group_near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    pieces = vocabulary(model_file)
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (sentencepiece_scan.decode(sentencepiece_scan.encode(docs, pieces), pieces)
            .select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                    (F.col("decoded") == F.translate("text", sentencepiece_scan.SPACE, " ")).alias("restored")))


def labelled_domains(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """Texts of the labelled documents with their domain: toxic, else good or poor by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    labels = _table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))
    return docs.select("doc_id", "text").join(labels, "doc_id").select("text", "domain")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is to be used so that good, poor and toxic text reach their target shares."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    model = mixing.learn_domains(labelled_domains(spark, data_dir, docs))
    scored = mixing.score_domains(docs, model).drop("text").checkpoint()
    steps = mixing.fit_rates(scored, mixing.targets_for(scored, model, MIX, at_most=UNWANTED), most=1)
    shares = [F.col("domains")[i].alias(f"{name}_share") for i, name in enumerate(model.domains)]
    return mixing.add_rates(scored, steps, most=1).select("doc_id", "source", "tokens", *shares, "rate")


def license_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and licence texts in every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones; ``held_out`` marks the other fifth."""
    docs = _table(spark, data_dir, "documents")
    learn = learning_fold("doc_id", 5, 0)
    model, raw = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").where(learn), language.learn_languages(docs.where(learn)))
    return toxicity.add_scores(raw, model).select(
        "doc_id", (~learn).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def repeated_rounds(docs: DataFrame) -> DataFrame:
    """Runs of repeating words in each text: how many, the one with most rounds, and digests of all runs and of what is left."""
    found = repetitions.collapse_repetitions(docs.select("doc_id", "text"))

    def before(a: F.Column, b: F.Column) -> F.Column:
        rounds = b["length"] * a["period"] - a["length"] * b["period"]
        order = [rounds, a["start"] - b["start"], a["period"] - b["period"]]
        return F.coalesce(*[F.when(o != 0, F.signum(o).cast("int")) for o in order], F.lit(0))

    best = F.try_element_at(F.array_sort("runs", before), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("lines", lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_pieces(packing.cut_documents(_table(spark, data_dir, "documents"), ranks_file))

"""Named jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .alignment import alignment_report
from .bpe import encoding_report
from .decontamination import contamination_report
from .jaccard_join import similar_documents
from .language_model import language_model_scores
from .main_text import main_texts
from .mixture import mix_report
from .quality import quality_scores
from .secret_scan import secret_report
from .spot_signatures import edit_report
from .top_inner_products import top_inner_products
from .toxicity import toxicity_scores


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, by 5-word shingles at 0.75."""
    return similar_documents(table(spark, folder, "documents"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with similarities."""
    return edit_report(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth vector among all vectors."""
    return top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mix_report(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by known forms and by randomness."""
    return secret_report(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return encoding_report(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a model trained on the corpus."""
    return language_model_scores(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document."""
    return alignment_report(table(spark, folder, "documents"))

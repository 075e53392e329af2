"""Pipeline that turns raw documents into training tokens using the `bidloom.llm` operators.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of corpus tables. All stages
except the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm.decontamination import drop_contaminated
from bidloom.llm.jaccard_join import drop_near_duplicates
from bidloom.llm.pii import redact_pii
from bidloom.llm.queries import read_corpus_table, train_corpus_toxicity_model
from bidloom.llm.sentence_pieces import sample_segmentations
from bidloom.llm.toxicity import drop_toxic
from bidloom.llm.vocabularies import read_piece_model
from bidloom.sources.storage import stage_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, train_corpus_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first. Null and empty texts count as equal."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. Rows with null text are unchanged."""
    return redact_pii(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), F.col("n_chars"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add three distinct sampled segmentations per document, or one if its text is empty."""
    return sample_segmentations(docs, read_piece_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs

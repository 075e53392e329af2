"""Report queries that run each corpus operator on a directory of tables.

The directory contains `documents` (doc_id, text, source), `pages` (page_id, url, html), `benchmark`
(item_id, text) and `labels` (doc_id, toxic), each stored as NAME.parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm import warc
from bidloom.llm.columns import sanitize_text
from bidloom.llm.decontamination import tokenize_ascii, find_contamination
from bidloom.llm.jaccard_join import find_similarity_classes
from bidloom.llm.noisy_or import ToxicityModel
from bidloom.llm.pii import PII_KINDS, find_pii
from bidloom.llm.repeats import remove_duplicate_substrings
from bidloom.llm.sentence_pieces import sample_segmentations
from bidloom.llm.sharding import assign_shards
from bidloom.llm.token_counts import count_tokens
from bidloom.llm.toxicity import REJECT_THRESHOLD, score_toxicity, train_toxicity
from bidloom.llm.vocabularies import read_piece_model, read_word_pieces
from bidloom.sources.storage import new_staging_path
from bidloom.sources.tables import read_table, table_path

NUM_SHARDS = 40
_RECORD_FRAMING_BYTES = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named table from `data_dir`."""
    return read_table(spark, table_path(data_dir, name))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a hash of each document's unobfuscated PII spans, plus all its `spans`.

    Spans are formatted as kind:start:end. They include the `n_disguised` spans found only after
    deobfuscation.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    plain_spans = F.filter("pii", lambda span: ~span["disguised"])
    return find_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        (F.size("pii") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to shared staging, and report the valid records read back."""
    archive_dir = new_staging_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    payload_bytes = F.when(is_revisit, warc.declared_payload_bytes()).otherwise(
        F.length("payload")
    )
    return warc.get_valid_records(warc.read_archives(spark, archive_dir)).select(
        headers[warc.PAGE_ID_FIELD].cast("long").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers[warc.REFERS_TO_PAGE_FIELD].cast("long").alias("refers_to"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    counts_df = count_tokens(read_corpus_table(spark, data_dir), read_word_pieces())
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, with their inclusion scores."""
    encoded_df = sample_segmentations(
        read_corpus_table(spark, data_dir), read_piece_model()
    )
    return encoded_df.select("doc_id", "segmentations")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words per document overlap benchmark 10-grams, and which items match."""
    n_words = F.size(tokenize_ascii("text")).cast("long")
    docs = read_corpus_table(spark, data_dir).withColumn("n_words", n_words)
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards, stratified by source.

    `law` names the balancing criterion, which is row count. Changing the shard count moves every
    boundary, so `grown_shard` is null: no assignment is guaranteed once a shard is added.
    """
    text_bytes = sanitize_text("text").cast("binary")
    entries_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + _RECORD_FRAMING_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(entries_df, NUM_SHARDS, key=("doc_id", "text_crc32")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (Jaccard 0.8 on 5-word shingles)."""
    return find_similarity_classes(read_corpus_table(spark, data_dir))


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_corpus_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the holdout set."""
    return train_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, whether it is rejected, and its toxic sentences."""
    docs = read_corpus_table(spark, data_dir)
    return score_toxicity(docs, train_corpus_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_THRESHOLD).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics from removing 50-byte substrings seen in earlier documents."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

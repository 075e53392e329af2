"""Toxicity scoring and toxic sentence detection using multiple-instance learning.

Training uses a bounded sample of labelled documents. Spark clusters near-duplicates, counts all
terms, selects every term that is significantly more frequent in toxic documents, and finds the
sentences containing those terms. Only that occurrence table is collected to the driver, to fit the
model in `noisy_or`. There is no built-in word list.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bidloom.functions.numeric import DEFAULT_SEED
from bidloom.llm.arrays import (
    iter_byte_slices,
    flatten_bytes,
    build_struct_lists,
    lengths_to_offsets,
    find_parent_indices,
    concat_ranges,
    run_start_mask,
)
from bidloom.llm.columns import make_temp_column_name, sanitize_text, with_arrow_columns
from bidloom.llm.groups import connected_components, prepare_join_keys
from bidloom.llm.minhash import VALUE_TYPE, JoinSettings, compute_signatures
from bidloom.llm.noisy_or import (
    ToxicityModel,
    hazard_to_probability,
    estimate_prior_weights,
    fit_weights,
    count_effective_contexts,
    sentence_hazards,
    sentence_offsets,
    extract_terms,
)
from bidloom.llm.words import Words, split_words
from bidloom.sources.storage import stage_as_parquet

REJECT_THRESHOLD = 0.7

# Texts that share half their shingles cannot be treated as independent samples.
_NEAR_DUPLICATE_SETTINGS = JoinSettings(threshold=0.5)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training a toxicity model.

    At most `max_examples` labelled documents are sampled by a seeded hash of their ids. The model
    is fitted on every term that is at least `min_lift` times as frequent in toxic documents and
    has a G-statistic of at least `min_significance`. `l2` regularizes a term at that threshold
    toward its prior from `estimate_prior_weights`; the penalty decreases as significance grows.
    """

    max_examples: int = 20_000
    min_lift: float = 4.0
    min_significance: float = 11.0
    l2: float = 0.5
    steps: int = 400
    seed: int = DEFAULT_SEED


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a sentence-level model from `labels`, which map document ids to a `toxic` of 0 or 1.

    Labels with a null id or value are ignored, and null text is treated as empty. Identical texts
    are deduplicated, and conflicting labels for an id or text resolve to toxic. If either class is
    missing, the model has no terms and returns a constant score (0 if there are no toxic examples).

    Near-duplicates with the same label are weighted as one document, but all their terms are used.
    """
    examples = _with_sample_weights(
        _sample_examples(docs, labels, settings, doc_id, text)
    )
    class_counts = dict(
        examples.groupBy("toxic").agg(F.round(F.sum("share"))).collect()
    )
    if True not in class_counts:
        return ToxicityModel({}, 0.0)
    term_stats = (
        _select_significant_terms(examples, class_counts, settings)
        if False in class_counts
        else []
    )
    terms = [row.term for row in term_stats]
    significance, toxic_counts, total_counts = (
        np.array([row[1:] for row in term_stats]).reshape(-1, 3).T
    )
    is_toxic, sample_weights, doc_indices, sentence_indices, term_ids, contexts = (
        _collect_term_occurrences(examples, terms)
    )
    # Discount repeated contexts so a passage quoted by several toxic texts doesn't boost its rare words.
    context_counts = count_effective_contexts(
        term_ids, contexts, sample_weights[doc_indices][sentence_indices]
    )
    independence = np.minimum(context_counts / total_counts, 1)
    prior_weights = estimate_prior_weights(
        terms, significance * independence, toxic_counts / total_counts
    )
    penalties = settings.l2 * (settings.min_significance / significance) ** 2
    weights, leak = fit_weights(
        term_ids,
        sentence_indices,
        doc_indices,
        is_toxic,
        sample_weights,
        prior_weights,
        penalties,
        settings.steps,
    )
    return ToxicityModel({t: w for t, w in zip(terms, weights.tolist()) if w > 0}, leak)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and the `toxic_sentences` at or above the threshold.

    Each sentence has a `score`, and `start` and `end` offsets in code points. Null or empty text
    gets the same score as any text without known terms. Each row is scored independently from its
    text alone, with no shuffle.
    """

    def score_batch(texts: pa.Array) -> list:
        return _score_texts(texts, model, sentence_threshold)

    schema = "toxicity double, toxic_sentences array<struct<start long, end long, score double>>"
    return with_arrow_columns(docs, score_batch, schema, sanitize_text(text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = REJECT_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity, as computed by `score_toxicity`, is below the threshold."""
    score_col = make_temp_column_name(docs, "toxicity")
    scored_df = with_arrow_columns(
        docs,
        lambda texts: _score_texts(texts, model, threshold)[:1],
        f"{score_col} double",
        sanitize_text(text),
    )
    return scored_df.filter(F.col(score_col) < threshold).drop(score_col)


def _score_texts(
    texts: pa.Array, model: ToxicityModel, sentence_threshold: float
) -> list:
    data, text_offsets = flatten_bytes(texts)
    offsets = sentence_offsets(texts)
    sentence_indices, hazards = sentence_hazards(split_words(texts), offsets, model)
    doc_indices = find_parent_indices(text_offsets, offsets[sentence_indices])
    toxicity = hazard_to_probability(
        np.bincount(doc_indices, hazards, len(texts)) + model.leak
    )

    is_toxic = hazard_to_probability(hazards) >= sentence_threshold
    sentence_indices = sentence_indices[is_toxic]
    doc_indices = doc_indices[is_toxic]
    byte_offsets = np.stack(
        [
            text_offsets[doc_indices],
            offsets[sentence_indices],
            offsets[sentence_indices + 1],
        ]
    )
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    doc_start, start, end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    spans = {
        "start": start - doc_start,
        "end": end - doc_start,
        "score": hazard_to_probability(hazards[is_toxic]),
    }
    return [toxicity, build_struct_lists(doc_indices, len(texts), **spans)]


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Sample distinct texts with their `toxic` label, text hash `node` and MinHash `signature`."""

    def compute_batch_signatures(texts: pa.Array) -> list:
        *_, signatures = compute_signatures(texts, _NEAR_DUPLICATE_SETTINGS)
        return [
            [
                np.frombuffer(signature, VALUE_TYPE).astype(np.int32)
                for signature in signatures
            ]
        ]

    valid_labels = labels.select(
        F.col(doc_id).alias("id"), F.col("toxic").cast("boolean")
    ).dropna()
    labels_by_id = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = labels_by_id.orderBy(F.xxhash64(F.lit(settings.seed), "id")).limit(
        settings.max_examples
    )
    texts = docs.select(F.col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    grouped_by_text = texts.join(prepare_join_keys(sampled_labels), "id").groupBy(
        "text"
    )
    examples = grouped_by_text.agg(F.max("toxic").alias("toxic")).withColumn(
        "node", F.xxhash64("text")
    )
    return stage_as_parquet(
        with_arrow_columns(
            examples, compute_batch_signatures, "signature array<int>", F.col("text")
        )
    )


def _find_near_duplicate_roots(examples: DataFrame) -> DataFrame:
    """Map each `node` to the `root` of its near-duplicate cluster using MinHash LSH.

    Each text is compared only with its buckets' representatives, so cost is linear in bucket size.
    """
    band_size = _NEAR_DUPLICATE_SETTINGS.band_size
    band_starts = F.sequence(
        F.lit(1), F.lit(_NEAR_DUPLICATE_SETTINGS.values), F.lit(band_size)
    )
    buckets = F.transform(
        band_starts,
        lambda start: F.xxhash64(start, F.slice("signature", start, band_size)),
    )
    bucket_entries = examples.select("node", F.explode(buckets).alias("bucket"))
    representatives = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("root"), F.count("*").alias("size")
    )
    candidates = bucket_entries.join(
        representatives.filter("size > 1"), "bucket"
    ).filter("node != root")
    signatures = examples.select("node", "signature")
    pairs = candidates.select("node", "root").distinct().join(signatures, "node")
    signature_pairs = pairs.join(signatures.toDF("root", "leading"), "root")
    matches = F.filter(
        F.zip_with("signature", "leading", lambda a, b: a == b),
        lambda is_match: is_match,
    )
    edges = signature_pairs.filter(
        F.size(matches)
        >= _NEAR_DUPLICATE_SETTINGS.threshold * _NEAR_DUPLICATE_SETTINGS.values
    )
    return connected_components(stage_as_parquet(edges.select("node", "root")))


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a sample weight `share` and a `group` key within which all weights are equal.

    Near-duplicates with the same label split the weight of one document. In a mixed-label cluster,
    the differences between duplicates are informative. Each class then gets extra weight to balance
    the other class's duplicates at the sample's class odds, which keeps the shared text neutral.
    """
    clustered_df = examples.select("node", "toxic").join(
        _find_near_duplicate_roots(examples), "node", "left"
    )
    members = stage_as_parquet(
        clustered_df.withColumn("root", F.coalesce("root", "node"))
    )
    is_toxic = F.col("toxic")
    cluster_sizes = members.groupBy("root").agg(
        F.count_if(is_toxic).alias("n_toxic"), F.count_if(~is_toxic).alias("n_clean")
    )
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    n_toxic_clusters, n_clean_clusters = cluster_sizes.agg(
        F.count_if(n_toxic > 0), F.count_if(n_clean > 0)
    ).first()
    odds = max(n_toxic_clusters, 1) / max(n_clean_clusters, 1)
    extra_weight = F.floor(F.when(is_toxic, n_clean * odds).otherwise(n_toxic / odds))
    weight = F.least(
        (1 + extra_weight) / F.when(is_toxic, n_toxic).otherwise(n_clean), F.lit(1.0)
    )
    group_key = F.when(weight < 1, F.xxhash64("root", is_toxic)).otherwise(
        is_toxic.cast("long")
    )
    weights_df = members.join(cluster_sizes, "root").select(
        "node", weight.alias("share"), group_key.alias("group")
    )
    return examples.drop("signature").join(prepare_join_keys(weights_df), "node")


def _select_significant_terms(
    examples: DataFrame, class_counts: dict[bool, int], settings: TrainingSettings
) -> list[Row]:
    """Return each `term` associated with toxicity, with its G-statistic `g` and document counts."""
    schema = "term string, texts long, group long, toxic boolean, share double"
    partial_counts = examples.mapInArrow(_count_document_frequencies, schema)
    weighted_count = F.ceil(F.round(F.sum("texts") * F.col("share"), 9))
    group_counts = partial_counts.groupBy("term", "group", "toxic", "share").agg(
        weighted_count.alias("n")
    )
    term_counts = group_counts.groupBy("term").agg(
        F.sum(F.col("n") * F.col("toxic").cast("long")).alias("toxic"),
        F.sum("n").alias("total"),
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("total") - F.col("toxic")
    total_toxic = F.lit(class_counts[True])
    total_clean = F.lit(class_counts[False])
    split_log_likelihood = _log_likelihood(n_toxic, n_clean) + _log_likelihood(
        total_toxic - n_toxic, total_clean - n_clean
    )
    g_statistic = 2 * (split_log_likelihood - _log_likelihood(total_toxic, total_clean))
    high_lift_terms = term_counts.filter(
        n_toxic * total_clean >= n_clean * total_toxic * settings.min_lift
    )
    term_stats = high_lift_terms.select(
        "term", g_statistic.alias("g"), "toxic", "total"
    )
    return sorted(term_stats.filter(F.col("g") >= settings.min_significance).collect())


def _log_likelihood(n_toxic: Column, n_clean: Column) -> Column:
    """Return the Bernoulli log-likelihood of the label counts at their empirical rate."""
    toxic_term, clean_term = (
        F.when(n > 0, n * F.log(n / (n_toxic + n_clean))).otherwise(0)
        for n in (n_toxic, n_clean)
    )
    return toxic_term + clean_term


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_byte_slices(batch["text"]):
            words = split_words(batch["text"][row_slice])
            vocab_indices, terms = extract_terms(words.vocabulary)
            encoded = terms.dictionary_encode()
            word_indices, term_ids = _expand_word_terms(
                words, vocab_indices, encoded.indices.to_numpy()
            )
            pair_keys = np.sort(
                find_parent_indices(words.offsets, word_indices) << 32 | term_ids
            )
            doc_indices, term_ids = np.divmod(
                pair_keys[run_start_mask(pair_keys)], 1 << 32
            )
            groups = batch[row_slice].select(["group", "toxic", "share"])
            _, first_indices, group_indices = np.unique(
                groups["group"], return_index=True, return_inverse=True
            )
            pair_keys, counts = np.unique(
                first_indices[group_indices][doc_indices] << 32 | term_ids,
                return_counts=True,
            )
            row_indices, term_ids = np.divmod(pair_keys, 1 << 32)
            yield pa.record_batch(
                [
                    encoded.dictionary.take(term_ids),
                    counts,
                    *groups.take(row_indices).columns,
                ],
                ["term", "texts", *groups.column_names],
            )


def _collect_term_occurrences(
    examples: DataFrame, selected_terms: list[str]
) -> tuple[np.ndarray, ...]:
    """Collect labels, sample weights and selected term occurrences as arrays for `fit_weights`.

    The last array holds each occurrence's context: a checksum of the preceding word, or of the word
    itself if it is the first in its text.
    """

    def find_occurrences(texts: pa.Array) -> list:
        words = split_words(texts)
        vocab_indices, terms = extract_terms(words.vocabulary)
        selected_ids = (
            pc.index_in(terms, pa.array(selected_terms, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        word_indices, term_ids = _expand_word_terms(
            words, vocab_indices[selected_ids >= 0], selected_ids[selected_ids >= 0]
        )
        sentence_indices = find_parent_indices(
            sentence_offsets(texts), words.starts[word_indices]
        )
        doc_indices = find_parent_indices(words.offsets, word_indices)
        prev_word_ids = words.ids[
            np.maximum(word_indices - 1, words.offsets[doc_indices])
        ]
        prev_words = words.vocabulary.take(prev_word_ids).cast(pa.binary()).to_pylist()
        contexts = np.fromiter(map(zlib.crc32, prev_words), np.int64)
        fields = {
            "term": term_ids,
            "opens_sentence": run_start_mask(sentence_indices),
            "context": contexts,
        }
        return [build_struct_lists(doc_indices, len(texts), **fields)]

    schema = "found array<struct<term int, opens_sentence boolean, context long>>"
    occurrences_df = with_arrow_columns(
        examples, find_occurrences, schema, F.col("text")
    )
    table = (
        occurrences_df.select("node", "toxic", "share", "found")
        .toArrow()
        .sort_by("node")
    )
    occurrences = table["found"].combine_chunks()
    term_ids, is_new_sentence, contexts = (
        field.to_numpy(zero_copy_only=False)
        for field in occurrences.flatten().flatten()
    )
    doc_indices = pc.list_parent_indices(occurrences).to_numpy()[is_new_sentence]
    is_toxic = table["toxic"].to_numpy()
    sample_weights = table["share"].to_numpy()
    return (
        is_toxic,
        sample_weights,
        doc_indices,
        np.cumsum(is_new_sentence) - 1,
        term_ids,
        contexts,
    )


def _expand_word_terms(
    words: Words, vocab_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand each vocabulary entry's terms into (word index, term id) pairs for every word."""
    offsets = lengths_to_offsets(
        np.bincount(vocab_indices, minlength=len(words.vocabulary))
    )
    counts = np.diff(offsets).take(words.ids)
    terms_by_entry = term_ids[np.argsort(vocab_indices, kind="stable")]
    expanded_term_ids = terms_by_entry[concat_ranges(offsets.take(words.ids), counts)]
    return np.repeat(np.arange(len(counts)), counts), expanded_term_ids

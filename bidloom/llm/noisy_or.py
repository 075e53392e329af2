"""A sentence-level toxicity model trained on document-level labels.

A sentence's evidence is the sum of its term weights, where a term is a whole word or a word prefix.
A logistic function maps the evidence to the probability that the sentence is toxic, and a document
is toxic if any sentence is (noisy-OR). The function is shifted to pass through zero, so a clean
text's score is independent of its length. A constant leak accounts for toxicity that no known term
explains.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidloom.llm.arrays import flatten_bytes, find_parent_indices, run_start_mask
from bidloom.llm.words import Words

WORD_END = "$"

_STEM_LENGTHS = range(3, 10)
_BASE_LOG_ODDS = -5.0
# Prior: one term in several thousand is offensive, and about 90% of sentences containing it are toxic.
_OFFENSIVE_TERM_LOG_ODDS = -9.0
_OFFENSIVE_WORD_EVIDENCE = 7.0
_IDEOGRAPHIC_FULL_STOP = "。".encode()
_ADAM_RATE, _ADAM_DECAYS = 0.1, (0.9, 0.99)


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights and the leak, expressed as a hazard. Whole-word terms end in `WORD_END`."""

    weights: dict[str, float]
    leak: float


def extract_terms(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract all whole-word and prefix terms as parallel arrays of word indices and terms."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    word_indices = [np.arange(len(vocabulary))]
    terms = [pc.binary_join_element_wise(vocabulary, WORD_END, "")]
    for length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths > length))
        terms.append(
            pc.utf8_slice_codeunits(vocabulary.take(word_indices[-1]), 0, length)
        )
    return np.concatenate(word_indices), pa.concat_arrays(terms)


def sentence_offsets(texts: pa.Array) -> np.ndarray:
    """Return each sentence's starting byte offset in the concatenated texts, plus the end offset.

    A sentence ends at the end of a text or line, at an ideographic full stop, or at one of .!?
    followed by a space.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_boundary[2:] = is_terminator[:-1] & (data[1:] == ord(" "))
    is_boundary[1:] |= data == ord("\n")
    first_byte, second_byte, third_byte = _IDEOGRAPHIC_FULL_STOP
    is_boundary[3:] |= (
        (data[:-2] == first_byte)
        & (data[1:-1] == second_byte)
        & (data[2:] == third_byte)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def sentence_hazards(
    words: Words, offsets: np.ndarray, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and hazards of the sentences with nonzero evidence."""
    word_indices, terms = extract_terms(words.vocabulary)
    term_ids = (
        pc.index_in(terms, pa.array(model.weights, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    term_weights = np.array([*model.weights.values(), 0.0])[term_ids]
    word_weights = np.bincount(word_indices, term_weights, len(words.vocabulary)).take(
        words.ids
    )
    nonzero_indices = np.flatnonzero(word_weights)
    sentence_ids = find_parent_indices(offsets, words.starts[nonzero_indices])
    run_starts = np.flatnonzero(run_start_mask(sentence_ids))
    return sentence_ids[run_starts], evidence_to_hazard(
        np.add.reduceat(word_weights[nonzero_indices], run_starts)
    )


def evidence_to_hazard(evidence: np.ndarray) -> np.ndarray:
    """Convert sentence evidence to a hazard, -log P(not toxic). Hazards are additive under noisy-OR."""
    return np.logaddexp(0, _BASE_LOG_ODDS + evidence) - np.logaddexp(0, _BASE_LOG_ODDS)


def hazard_to_probability(total_hazard: np.ndarray) -> np.ndarray:
    """Convert a sentence's or document's hazard to the probability that it is toxic."""
    return -np.expm1(-total_hazard)


def count_effective_contexts(
    term_ids: np.ndarray, contexts: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Return each term's effective context count, given each occurrence's 32-bit context and weight.

    This is the inverse Simpson index, which stays near 1 however many near duplicates a text has.
    """
    pairs, inverse = np.unique(
        term_ids.astype(np.int64) << 32 | contexts, return_inverse=True
    )
    counts = np.bincount(inverse, sample_weights)
    return np.bincount(pairs >> 32, counts) ** 2 / np.bincount(pairs >> 32, counts**2)


def estimate_prior_weights(
    terms: Sequence[str], g_statistics: np.ndarray, toxic_rates: np.ndarray
) -> np.ndarray:
    """Estimate each term's prior weight from its G-statistic and the fraction of its texts that are toxic.

    Noisy-OR needs only one cause to explain a toxic label. With weights regularized towards zero, an
    insult that always co-occurs with others would get no weight and be missed when it appears alone.
    Terms that can match the same word split its evidence. A term that is more likely spurious than
    not gets exactly zero, since even small weights would accumulate over a long clean text.
    """
    overlap_counts = dict.fromkeys(terms, 1)
    for term in terms:
        word = term.removesuffix(WORD_END)
        stems = {word[:length] for length in _STEM_LENGTHS if length < len(word)}
        overlapping_terms = overlap_counts.keys() & {term, *stems}
        overlap_counts |= {
            t: max(overlap_counts[t], len(overlapping_terms)) for t in overlapping_terms
        }
    spurious_prob = 1 - 1 / (1 + np.exp(-_OFFENSIVE_TERM_LOG_ODDS - g_statistics / 2))
    confidence = np.maximum(1 - 2 * spurious_prob, 0)
    return (
        _OFFENSIVE_WORD_EVIDENCE
        * confidence
        * toxic_rates
        / list(overlap_counts.values())
    )


def fit_weights(
    term_ids: np.ndarray,
    sentence_ids: np.ndarray,
    doc_indices: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    prior_weights: np.ndarray,
    l2_penalties: np.ndarray,
    n_steps: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative term weights and the leak to the document labels using projected Adam.

    Occurrence i is term `term_ids[i]` in sentence `sentence_ids[i]`, and sentence s belongs to
    document `doc_indices[s]`. Each weight's regularization loss is half its squared distance from
    its prior, times the term's L2 penalty. The leak has a prior equivalent to one clean document.
    The loss of document d is weighted by `sample_weights[d]`.
    """
    toxic_rate = (sample_weights[is_toxic].sum() + 1) / (sample_weights.sum() + 2)
    parameters = np.append(prior_weights, np.log(toxic_rate))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(n_steps):
        weights = parameters[:-1]
        leak = np.exp(parameters[-1])
        evidence = np.bincount(sentence_ids, weights[term_ids], len(doc_indices))
        doc_hazards = (
            np.bincount(doc_indices, evidence_to_hazard(evidence), len(is_toxic)) + leak
        )
        doc_grad = sample_weights * (1 - is_toxic / hazard_to_probability(doc_hazards))
        sentence_grad = doc_grad[doc_indices] / (1 + np.exp(-_BASE_LOG_ODDS - evidence))
        term_grad = np.bincount(term_ids, sentence_grad[sentence_ids], len(weights))
        penalty_grad = l2_penalties * (weights - prior_weights)
        gradient = np.append(term_grad + penalty_grad, leak * (doc_grad.sum() + 1))

        first_moment += (1 - _ADAM_DECAYS[0]) * (gradient - first_moment)
        second_moment += (1 - _ADAM_DECAYS[1]) * (gradient**2 - second_moment)
        parameters -= (
            _ADAM_RATE
            * (1 - step / n_steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        np.maximum(weights, 0, out=weights)
    return parameters[:-1], float(np.exp(parameters[-1]))

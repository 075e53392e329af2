"""Test WordPiece token counts against naive greedy matching and a reference tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from bidloom.llm.queries import read_corpus_table, word_piece_counts
from bidloom.llm.token_counts import WORD_PATTERN, LongestMatchAutomaton, count_tokens
from bidloom.llm.vocabularies import read_word_pieces
from tests.llm.corpora import assert_rows_preserved

token_strings = st.text("abc", min_size=1, max_size=4)


def greedy_token_count(word, vocabulary, prefix=""):
    for end in range(len(word), 0, -1):
        if prefix + word[:end] in vocabulary:
            remaining_count = greedy_token_count(word[end:], vocabulary, "##")
            return remaining_count + 1 if remaining_count or end == len(word) else 0
    return 0


@given(
    st.sets(token_strings),
    st.sets(token_strings),
    st.lists(st.text("abc", min_size=1, max_size=12)),
)
@settings(max_examples=500, deadline=None)
def test_automaton_counts_match_greedy_tokenization(
    initial_tokens, continuation_tokens, words
):
    vocabulary = (
        initial_tokens
        | {"a", "##a", "##b"}
        | {"##" + token for token in continuation_tokens}
    )
    automaton = LongestMatchAutomaton(vocabulary)
    assert [automaton.count(word) for word in words] == [
        greedy_token_count(word, vocabulary) for word in words
    ]


def test_greedy_matching_does_not_backtrack(corpus, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nab\n##bc\n##b\n,\n")
    vocabulary = read_word_pieces(str(tmp_path / "vocab.txt"))
    row = count_tokens(corpus([(1, "abbb, abc")]), vocabulary).first()
    assert (row.n_words, row.n_tokens, row.n_unknown) == (3, 3 + 1 + 1, 1)


def test_word_length_is_not_limited():
    assert (
        LongestMatchAutomaton(["a", "##a", "##aaa", "##aaaab"]).count("a" * 300_001)
        == 100_001
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = count_tokens(odd_docs, ["ab", "##ab"]).collect()
    assert_rows_preserved(rows)
    counts = {row.doc_id: (row.n_words, row.n_tokens, row.n_unknown) for row in rows}
    assert counts[1] == counts[2] == counts[3] == (0, 0, 0)
    assert (counts[2**62], counts[2**62 + 1]) == (
        (1, 1500, 0),
        (60_000, 60_000, 60_000),
    )
    assert count_tokens(no_docs, []).collect() == []


def test_report_matches_reference_tokenizer(spark, sample_dir):
    vocabulary = {
        token: token_id for token_id, token in enumerate(["[UNK]", *read_word_pieces()])
    }
    tokenizer = WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    counts = {
        row.doc_id: row.n_tokens
        for row in word_piece_counts(spark, sample_dir).collect()
    }
    assert counts == {
        doc.doc_id: sum(
            len(tokenizer.tokenize(word)) for word in WORD_PATTERN.findall(doc.text)
        )
        for doc in read_corpus_table(spark, sample_dir).collect()
    }

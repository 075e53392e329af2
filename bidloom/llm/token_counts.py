"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Implements the automaton from Song et al. (2021), "Fast WordPiece Tokenization", storing only the
length of each list of popped tokens.
"""

import re
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from bidloom.llm.columns import sanitize_text, with_arrow_columns
from bidloom.llm.vocabularies import CONTINUATION_PREFIX

# Matches a run of letters and digits, or a single CJK ideograph or other non-whitespace character.
WORD_PATTERN = re.compile(r"[^\W_\u3400-\u9fff]+|\S")
_WORD_START, _MID_WORD = 0, 1


class LongestMatchAutomaton:
    """A vocabulary trie with failure links, for greedy matching without backtracking.

    When the next character has no edge, greedy matching would emit the longest pieces of the input
    consumed so far and restart on the remainder. For each node, `_popped` holds the number of those
    pieces and `_failure` links to the node for that remainder.
    """

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in sorted(pieces)}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _MID_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                is_terminal = node in terminal_nodes
                link = (
                    (_MID_WORD, 1)
                    if is_terminal
                    else self._inherited_link(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def _insert(self, piece: str) -> int:
        node = _MID_WORD if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _inherited_link(self, node: int, character: str) -> tuple[int | None, int]:
        """Follow a parent's failure links until reaching a node with an edge for `character`."""
        popped = 0
        while self._failure[node] is not None:
            node, popped = self._failure[node], popped + self._popped[node]
            if character in self._edges[node]:
                return self._edges[node][character], popped
        return None, 0

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, num_pieces = _WORD_START, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                node, num_pieces = failure[node], num_pieces + popped[node]
                if node is None:
                    return 0
            node = next_node
        while node != _MID_WORD:
            node, num_pieces = failure[node], num_pieces + popped[node]
            if node is None:
                return 0
        return num_pieces


def count_tokens(
    docs: DataFrame, pieces: Iterable[str], text: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` columns using a WordPiece vocabulary.

    Matching is case-sensitive, with no limit on word length. A word that cannot be tokenized counts
    as one unknown token. All counts are 0 for null or empty text. Rows are processed independently
    with no shuffle, so duplicates get the same counts.
    """
    automaton = LongestMatchAutomaton(pieces)

    def count_batch(texts: pa.Array) -> list:
        cache: dict[str, int] = {}
        totals = []
        for doc in texts.to_pylist():
            words = WORD_PATTERN.findall(doc)
            for word in set(words).difference(cache):
                cache[word] = automaton.count(word)
            piece_counts = [cache[word] for word in words]
            num_unknown = piece_counts.count(0)
            totals.append((len(words), sum(piece_counts) + num_unknown, num_unknown))
        return list(zip(*totals))

    schema = "n_words long, n_tokens long, n_unknown long"
    return with_arrow_columns(docs, count_batch, schema, sanitize_text(text))

"""Compile BPE merges into a deterministic automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts
from one state with a self-loop for each base symbol, and applies each merge ``(left, right)`` in order:

- every state that can read ``left`` then ``right`` gets a transition on the merged token to the target of ``right``;
- transitions on ``left`` are redirected to a copy of their target state that has no transition on ``right``.

All transitions on a token share one target, so the table stores a target per token and the excluded tokens per state.
A state that excludes ``right`` also excludes every token later built with ``right`` as its leftmost part. Tokens are
ordered so that these form a contiguous range of columns, which makes each state's row a short list of ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence

_NONE = -1


class TokenAutomaton:
    """Tokenization DFA for a BPE vocabulary. Each merge must combine two existing tokens into a new one."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        vocab_size = max(vocabulary.values()) + 1
        symbols = [token for label, token in vocabulary.items() if len(label) == 1]
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        _validate_merge_order(symbols, merge_rules)

        first_column, self._column = _assign_token_columns(
            symbols, merge_rules, vocab_size
        )
        self._start = array("I")
        self._target: list[array | None] = [None] * vocab_size
        for symbol in symbols:
            self._target[symbol] = self._start
        for left, right, merged in merge_rules:
            left_target = self._target[left]
            if left_target is not None and self.step(left_target, right) is not None:
                self._target[merged] = self._target[right]
                self._target[left] = _exclude_range(
                    left_target, first_column[right], self._column[right] + 1
                )
            first_column[left] = self._column[merged] + 1
        self._index_labels(
            {
                label: token
                for label, token in vocabulary.items()
                if self._target[token] is not None
            }
        )

    def step(self, state: array, token: int) -> array | None:
        """Return the next state, or None if ``state`` has no transition on ``token``."""
        return (
            None
            if bisect_right(state, self._column[token]) & 1
            else self._target[token]
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical BPE tokenization of the word it decodes to."""
        state = self._start
        return all((state := self.step(state, token)) is not None for token in tokens)

    def encode(self, word: str) -> list[int]:
        """Return the token ids along the unique path that matches ``word``.

        Tries the longest match first and backtracks. Every prefix also has a unique path, so no position is reached
        twice and the running time is linear in the length of the word.
        """
        column = self._column
        target = self._target
        prefix_token = self._shorter
        token_length = self._length
        children = self._children
        longest_match = self._longest
        path = []
        state = self._start
        pos = 0
        end = len(word)
        while pos < end:
            node, lookahead = children[0][word[pos]], pos + 1
            while lookahead < end and (child := children[node].get(word[lookahead])):
                node, lookahead = child, lookahead + 1
            token = longest_match[node]
            while token == _NONE or bisect_right(state, column[token]) & 1:
                if token == _NONE:
                    token = path.pop()
                    pos -= token_length[token]
                    state = target[path[-1]] if path else self._start
                token = prefix_token[token]
            path.append(token)
            pos += token_length[token]
            state = target[token]
        return path

    def _index_labels(self, labels: Mapping[str, int]) -> None:
        """Build a trie for longest-match lookup, and link each token to the longest token that is its proper prefix."""
        self._children: list[dict[str, int]] = [{}]
        self._longest = [_NONE]
        self._shorter, self._length = [_NONE] * len(self._target), [0] * len(
            self._target
        )
        for label in sorted(labels, key=len):
            node, token = 0, labels[label]
            for symbol in label:
                if symbol not in self._children[node]:
                    self._children[node][symbol] = len(self._children)
                    self._children.append({})
                    self._longest.append(self._longest[node])
                node = self._children[node][symbol]
            self._shorter[token], self._length[token] = self._longest[node], len(label)
            self._longest[node] = token


def _validate_merge_order(
    symbols: Sequence[int], merge_rules: Sequence[tuple[int, int, int]]
) -> None:
    known_tokens = set(symbols)
    for rank, (left, right, merged) in enumerate(merge_rules):
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"Merge {rank} uses a token that is made later, or makes a token a second time"
            )
        known_tokens.add(merged)


def _assign_token_columns(
    symbols: Sequence[int], merge_rules: Sequence[tuple[int, int, int]], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Assign columns in post-order, placing each token after all its right extensions, in merge order.

    Returns the first column of each token's range and the token's own column.
    """
    extensions = defaultdict(list)
    for left, _, merged in merge_rules:
        extensions[left].append(merged)
    first_column = [0] * vocab_size
    column = [0] * vocab_size

    def assign_subtree(token: int, next_column: int) -> int:
        first_column[token] = next_column
        for extension in extensions[token]:
            next_column = assign_subtree(extension, next_column)
        column[token] = next_column
        return next_column + 1

    next_column = 0
    for symbol in symbols:
        next_column = assign_subtree(symbol, next_column)
    return first_column, column


def _exclude_range(state: array, start: int, stop: int) -> array:
    """Return a copy of ``state``, a sorted array of excluded range boundaries, that also excludes ``[start, stop)``."""
    lo = bisect_left(state, start)
    hi = bisect_right(state, stop)
    boundaries = [
        boundary for boundary, index in ((start, lo), (stop, hi)) if index % 2 == 0
    ]
    return state[:lo] + array("I", boundaries) + state[hi:]

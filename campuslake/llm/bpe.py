"""Byte-pair encoding by dynamic programming over prefixes, without replaying merges.

A token sequence is the BPE encoding of its text if and only if every token encodes to itself and all adjacent
tokens are compatible: no merge would have crossed the boundary between them. Every prefix of a word therefore has
exactly one last token: the candidate ending there that is compatible with the last token of the preceding prefix.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence

# Offset added to the code point of a word's last symbol if the vocabulary uses an end-of-word suffix.
_AT_WORD_END = 0x1000
_START = -1


class _BoundedCache(dict):
    """Memoization cache that evicts all entries when it reaches capacity."""

    CAPACITY = 250_000

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self.CAPACITY:
            self.clear()
        result = self[key] = self._function(key)
        return result


class PrefixEncoder:
    """Encodes words with a vocabulary and its ranked merges. ``end_of_word_suffix`` marks word-final tokens."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        self._marks_ends = bool(end_of_word_suffix)
        self._size = max(vocabulary.values()) + 1
        token_texts = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        if end_of_word_suffix:
            word_final_symbols = (
                (token, text[0])
                for text, token in vocabulary.items()
                if text[1:] == end_of_word_suffix
            )
            token_texts.update(
                (token, self._spelled(symbol)) for token, symbol in word_final_symbols
            )

        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._made_at = dict.fromkeys(token_texts, -1)
        self._parts: dict[int, tuple[int, int]] = {}
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, token = (
                vocabulary[left_text],
                vocabulary[right_text],
                vocabulary[left_text + right_text],
            )
            if (
                left not in self._made_at
                or right not in self._made_at
                or token in self._made_at
            ):
                raise ValueError(
                    f"Merge {rank} must make a new token from two earlier ones"
                )
            # If an earlier merge crosses the boundary, this merge never applies and its token is unreachable.
            if (
                left in token_texts
                and right in token_texts
                and self._are_compatible(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
            self._merge_ranks[left, right] = self._made_at[token] = rank
            self._parts[token] = left, right

        self._lengths = {token: len(text) for token, text in token_texts.items()}
        self._tokens = {text: token for token, text in token_texts.items()}
        self._prefixes = {
            text[:end] for text in self._tokens for end in range(len(text) + 1)
        }
        self._transitions = _BoundedCache(self._transition)
        self._compatible = _BoundedCache(
            lambda pair_key: self._are_compatible(*divmod(pair_key, self._size))
        )

    def encode(self, words: Iterable[str]) -> tuple[list[int], list[int]]:
        """Return the flattened token ids of all words and the token count of each word.

        Each word reuses the DP table for its common prefix with the previous word, so sorted input is fastest.
        """
        transitions = self._transitions
        compatible = self._compatible
        lengths = self._lengths
        vocab_size = self._size
        token_ids, token_counts = [], []
        states = [""]
        last_tokens = [_START]
        prev_word = ""
        for word in map(self._spelled, words):
            common_prefix_len = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                common_prefix_len += 1
            del states[common_prefix_len + 1 :], last_tokens[common_prefix_len + 1 :]

            state = states[-1]
            for symbol in word[common_prefix_len:]:
                state, candidates = transitions[state + symbol]
                for offset, token in candidates:
                    if (prev_token := last_tokens[offset]) == _START or compatible[
                        prev_token * vocab_size + token
                    ]:
                        break
                else:
                    raise ValueError(f"The vocabulary cannot spell {word!r}")
                states.append(state)
                last_tokens.append(token)

            tokens, end = [], len(word)
            while end:
                tokens.append(token := last_tokens[end])
                end -= lengths[token]
            token_ids += tokens[::-1]
            token_counts.append(len(tokens))
            prev_word = word
        return token_ids, token_counts

    def _spelled(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + _AT_WORD_END)
            if self._marks_ends and word
            else word
        )

    def _transition(self, text: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Advance the automaton, whose state is the longest suffix of the input that is a prefix of some token.

        Return the new state and the tokens that end at this position, longest first, each with its negated length.
        """
        if text not in self._prefixes:
            return self._transitions[text[1:]]
        suffixes = (text[start:] for start in range(len(text)))
        return text, tuple(
            (-len(suffix), self._tokens[suffix])
            for suffix in suffixes
            if suffix in self._tokens
        )

    def _are_compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, and check that no merge across the boundary takes priority."""
        rank_limit = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._parts[left][1]
            elif right in self._parts:
                # When the same merge matches at two positions, the leftmost is applied first.
                rank_limit = self._made_at[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

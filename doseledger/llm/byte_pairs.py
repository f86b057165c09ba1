"""Linear-time byte-pair encoding (BPE) of a single piece of text, without replaying the merges.

A token sequence is the BPE encoding if and only if every adjacent pair is compatible, meaning that encoding the
pair's bytes in isolation yields the same two tokens. The encoder therefore takes the longest match at each position,
checks it against the previous token, and backtracks to shorter tokens on failure. Dead-end positions are never
revisited. The longest matches come from a single pass of an Aho-Corasick automaton. It operates on characters, so
bytes are decoded as Latin-1.
"""

import math

import ahocorasick

_MAX_CACHED_PAIRS = 400_000


class BacktrackingEncoder:
    """Backtracking BPE encoder. ``ranks`` maps each token's bytes to its id, which is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._ids = max(self._tokens) + 1
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._verdicts: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for rank, token in sorted(self._tokens.items()):
            self._halves[rank] = self._last_merge(token, rank)
            self._automaton.add_word(token, (rank, len(token) - 1))
        self._automaton.make_automaton()

    def encode(self, piece: bytes) -> list[int]:
        characters = piece.decode("latin-1")
        if characters in self._ranks:
            return [self._ranks[characters]]
        longest_match: list[int | None] = [None] * (len(characters) + 1)
        for end_index, (token, end_offset) in self._automaton.iter(characters):
            longest_match[end_index - end_offset] = token

        vocabulary = self._tokens
        token_ids = []
        dead_ends = set()
        position, token = 0, longest_match[0]
        while position < len(characters):
            if token is None:
                dead_ends.add(position)
                token = token_ids.pop()
                position -= len(vocabulary[token])
            else:
                end = position + len(vocabulary[token])
                if end not in dead_ends and (
                    not token_ids or self._compatible(token_ids[-1], token)
                ):
                    token_ids.append(token)
                    position, token = end, longest_match[end]
                    continue
            token = self._next_shorter(token)
        return token_ids

    def _next_shorter(self, token: int) -> int | None:
        prefix = self._tokens[token][:-1]
        while prefix and prefix not in self._ranks:
            prefix = prefix[:-1]
        return self._ranks.get(prefix)

    def _compatible(self, left: int, right: int) -> bool:
        cache_key = left * self._ids + right
        is_compatible = self._verdicts.get(cache_key)
        if is_compatible is None:
            if len(self._verdicts) >= _MAX_CACHED_PAIRS:
                self._verdicts.clear()
            is_compatible = self._verdicts[cache_key] = self._stay_apart(
                left, right, math.inf
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens as they are built.

        Undoes their merges in reverse order and checks at each step whether the two parts at the boundary would
        have merged earlier. When two merges have the same rank, the left one is applied first.
        """
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], math.inf)
            >= rank_limit
        ):
            left_halves = self._halves[left]
            right_halves = self._halves[right]
            if left_halves and (left > right or not right_halves):
                rank_limit, left = left, left_halves[1]
            elif right_halves:
                rank_limit, right = right + 1, right_halves[0]
            else:
                return True
        return False

    def _last_merge(self, token: str, rank: int) -> tuple[int, int] | None:
        """Return the two earlier tokens that merge into ``token``, or ``None`` for a single byte."""
        if len(token) == 1:
            return None
        for split in range(1, len(token)):
            left = self._ranks.get(token[:split], rank)
            right = self._ranks.get(token[split:], rank)
            if left < rank and right < rank and self._stay_apart(left, right, rank):
                return left, right
        raise ValueError(
            f"token {rank} is not a merge of two earlier tokens, so these are not byte-pair ranks"
        )

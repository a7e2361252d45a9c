"""Byte-pair encoding (BPE) by dynamic programming, without applying merges to the text.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that encoding
the pair alone yields the same two tokens. Each prefix therefore has one possible last token: the match ending there
that is compatible with the last token before it. A forward pass fills that table, and backtracking recovers the tokens.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18


class _MergeStage(NamedTuple):
    """One step in merging characters into a token: the first and last parts, and the score of the next merge."""

    first: str
    last: str
    next_score: float


class PrefixTable:
    """BPE encoder equivalent to merging adjacent tokens by the merged token's score, highest and then leftmost first."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._stages = cache(self._merge_stages)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()

    def tokens(self, text: str) -> list[str]:
        """Tokenize `text`. Out-of-vocabulary characters become single-character tokens."""
        # The last token of the prefix ending at each character; the final entry represents the empty prefix.
        last_tokens: list[str | None] = [None] * len(text) + [""]
        is_compatible = self._compatible
        for end, token in self._automaton.iter(text):
            if last_tokens[end] is None:
                prev_token = last_tokens[end - len(token)]
                if is_compatible(
                    text[end - len(token)] if prev_token is None else prev_token, token
                ):
                    last_tokens[end] = token
        tokens, end = [], len(text) - 1
        while end >= 0:
            tokens.append(last_tokens[end] or text[end])
            end -= len(tokens[-1])
        return tokens[::-1]

    def _merge_stages(self, token: str) -> list[_MergeStage] | None:
        """Return the merge stages that build `token` from its characters, or None if merging cannot produce it."""
        parts, stages = list(token), []
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                return None
            stages.append(_MergeStage(parts[0], parts[-1], best_score))
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*stages, _MergeStage(token, token, -math.inf)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay the merges of both tokens and return True if no merge across their boundary ever takes priority."""
        right_stages = self._stages(right)
        if not right_stages or not left:
            return bool(right_stages)
        left_iter = iter(self._stages(left))
        right_iter = iter(right_stages)
        left_stage = next(left_iter)
        right_stage = next(right_iter)
        while True:
            boundary_score = self._scores.get(
                left_stage.last + right_stage.first, -math.inf
            )
            if (
                boundary_score > left_stage.next_score
                and boundary_score >= right_stage.next_score
            ):
                return False
            if right_stage.next_score > left_stage.next_score:
                right_stage = next(right_iter)
            elif left_stage.next_score > -math.inf:
                left_stage = next(left_iter)
            else:
                return True

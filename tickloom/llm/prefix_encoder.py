"""Count the byte-pair encoding (BPE) tokens of every prefix of a word in one pass.

A token sequence is a valid BPE encoding if and only if each adjacent pair encodes to itself in
isolation. So exactly one of the tokens that end a prefix is compatible with the last token of the
prefix preceding it, and the count is that shorter prefix's count plus one. No merges are applied.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from functools import lru_cache
from itertools import accumulate

import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Sentinel count for a prefix that ends inside a special token or a grapheme cluster.
INDIVISIBLE = -1

_NO_TOKEN = -1
_CACHE_SIZE = 1 << 18

# (length, id) of each token that ends at a given position, longest first.
SuffixTokens = list[tuple[int, int]]


def validate_tokenizer(tokenizer_json: str) -> None:
    """Raise unless the JSON describes a byte-level BPE tokenizer that encodes words independently."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    suffix = model.get("end_of_word_suffix")
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    is_supported = (
        suffix
        and tokenizer.normalizer
        and not any(map(model.get, unsupported_options))
        and all(
            {byte, byte + suffix} <= model["vocab"].keys()
            for byte in ByteLevel.alphabet()
        )
        and not tokenizer.encode(" \n", add_special_tokens=False).ids
    )
    if not is_supported:
        raise ValueError(
            "need a byte-level BPE tokenizer with word ends that drops white space"
        )


class Vocabulary:
    """BPE vocabulary with suffix matching and compatibility checks for adjacent tokens."""

    def __init__(self, model: dict) -> None:
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._inner = {byte: ids[byte] for byte in ByteLevel.alphabet()}
        self._final = {byte: ids[byte + suffix] for byte in self._inner}
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._origin = [(-1, _NO_TOKEN, _NO_TOKEN)] * (max(ids.values()) + 1)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (ids[left], ids[right]), left + right
            if (
                self._occurs(left, suffix)
                and self._occurs(right, suffix)
                and self._fits(*pair)
            ):
                self._rank_of_pair[pair], self._origin[ids[token]] = rank, (rank, *pair)
                tokens = self._final if right.endswith(suffix) else self._inner
                tokens[left + right.removesuffix(suffix)] = ids[token]
        all_tokens = self._inner.keys() | self._final.keys()
        self._beginnings = {
            token[:n] for token in all_tokens for n in range(1, len(token) + 1)
        }
        self._endings = lru_cache(None)(self._find_endings)
        self.fits = lru_cache(_CACHE_SIZE)(self._fits)
        self.advance = lru_cache(_CACHE_SIZE)(self._advance)

    def _occurs(self, token: str, suffix: str) -> bool:
        tokens = self._final if token.endswith(suffix) else self._inner
        return token.removesuffix(suffix) in tokens

    def _advance(self, context: str) -> tuple[str, SuffixTokens, SuffixTokens]:
        """Find the longest suffix of ``context`` that is a prefix of some token.

        Return it with the word-internal and word-final tokens that it ends with.
        """
        while context not in self._beginnings:
            context = context[1:]
        return self._endings(context)

    def _find_endings(self, context: str) -> tuple[str, SuffixTokens, SuffixTokens]:
        suffixes = [context[start:] for start in range(len(context))]
        inner_tokens = [
            (len(suffix), self._inner[suffix])
            for suffix in suffixes
            if suffix in self._inner
        ]
        return (
            context,
            inner_tokens,
            [
                (len(suffix), self._final[suffix])
                for suffix in suffixes
                if suffix in self._final
            ],
        )

    def _fits(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in a BPE encoding.

        Undo the merges at their boundary, latest first, checking that no merge across the
        boundary would have been applied earlier.
        """
        rank_limit = math.inf
        while left != _NO_TOKEN and right != _NO_TOKEN:
            if self._rank_of_pair.get((left, right), math.inf) < rank_limit:
                return False
            left_rank, _, left_end = self._origin[left]
            right_rank, right_start, _ = self._origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            else:
                # When ranks tie, the leftmost merge is applied first.
                rank_limit, right = right_rank + 1, right_start
        return True


class PrefixTable:
    """Dynamic programming table for one piece. Reuses rows for a prefix shared with the last one."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._piece = ""
        # One row per prefix, encoded as word-internal: (context bytes, last token, token count).
        self._rows = [("", _NO_TOKEN, 0)]
        self._counts: list[int] = []

    def counts(self, piece: str) -> list[int]:
        """Return the token count of each non-empty prefix, encoded as a complete piece.

        The returned list is only valid until the next call.
        """
        rows, counts = self._rows, self._counts
        advance = self._vocabulary.advance
        is_compatible = self._vocabulary.fits
        shared_length = 0
        for old, new in zip(self._piece, piece):
            if old != new:
                break
            shared_length += 1
        del rows[shared_length + 1 :], counts[shared_length:]
        self._piece, context = piece, rows[-1][0]
        for byte in piece[shared_length:]:
            context, inner_tokens, final_tokens = advance(context + byte)
            for length, token in final_tokens:
                _, previous_token, count = rows[-length]
                if is_compatible(previous_token, token):
                    counts.append(count + 1)
                    break
            for length, token in inner_tokens:
                _, previous_token, count = rows[-length]
                if is_compatible(previous_token, token):
                    rows.append((context, token, count + 1))
                    break
        return counts


class PrefixEncoder:
    """Count tokens per word prefix, using the tokenizer's own normaliser and pre-tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._normalise = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        vocabulary = Vocabulary(config["model"])
        # One table per first byte, so punctuation between sorted words does not evict their rows.
        self._tables: dict[str, PrefixTable] = defaultdict(
            lambda: PrefixTable(vocabulary)
        )

    def counts(self, word: str) -> list[int]:
        """Return the token count of the prefix ending at each character, inclusive."""
        normalised = self._normalise(word)
        if (
            len(normalised) == len(word)
            and normalised == word.lower()
            and not self._special.search(word)
        ):
            return self._normal_counts(normalised)
        counts = [0]
        for index, part in enumerate(self._special.split(word)):
            base_count = counts[-1]
            for unit, count in [(part, 1)] if index % 2 else self._cluster_counts(part):
                counts += [INDIVISIBLE] * (len(unit) - 1) + [base_count + count]
        return counts[1:]

    def _cluster_counts(self, text: str) -> list[tuple[str, int]]:
        """Return each grapheme cluster with the token count of the prefix it ends.

        Normalisation never crosses cluster boundaries, so clusters can be normalised separately.
        """
        clusters = regex.findall(r"\X", text)
        normalised = [self._normalise(cluster) for cluster in clusters]
        counts = [0, *self._normal_counts("".join(normalised))]
        return [
            (cluster, counts[end])
            for cluster, end in zip(clusters, accumulate(map(len, normalised)))
        ]

    def _normal_counts(self, text: str) -> list[int]:
        counts, base_count = [], 0
        for piece, (start, end) in self._split(text):
            piece_counts = self._tables[piece[0]].counts(piece)
            if len(piece) > end - start:
                byte_lengths = map(len, map(str.encode, text[start:end]))
                piece_counts = [
                    piece_counts[offset - 1] for offset in accumulate(byte_lengths)
                ]
            elif piece[0] == "'" and piece[-1].isalpha():
                # Once truncated, a contraction such as 're no longer pre-tokenizes as one piece.
                full_count = piece_counts[-1]
                piece_counts = [*self._normal_counts(piece[:-1]), full_count]
            counts += [base_count] * (start - len(counts))
            counts += (
                [base_count + count for count in piece_counts]
                if base_count
                else piece_counts
            )
            base_count = counts[-1]
        return counts + [base_count] * (len(text) - len(counts))

"""Byte-level BPE vocabulary: loads the merge list, computes its required lookahead, and applies merges to words."""

import heapq
import json
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.llm.workers import as_bytes

_NO_TOKEN = -1
_NO_MERGE = np.iinfo(np.uint32).max
_WINDOW_BYTES = 4096


class Vocabulary:
    """Token bytes indexed by id, merge pairs in priority order, and special tokens."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: dict[bytes, int],
    ) -> None:
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self.tokens = pa.array(tokens, pa.large_binary())
        self.special = special_tokens
        self.lookahead = compute_lookahead_bytes(merges)
        self._lengths = np.array([*map(len, tokens)], np.int32)
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        self._merged = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )
        # Any word longer than this many bytes has a stable first token.
        self.longest_undecided = self.lookahead + int(self._lengths.max())

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a Hugging Face tokenizers JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or any(
                [
                    config["normalizer"],
                    pre_tokenizer["add_prefix_space"],
                    *map(model.get, unsupported_options),
                ]
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        # The file stores printable bytes as themselves and maps the rest to code points starting at 256.
        unprintable = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable, start=256))
        token_bytes = {
            name: name.translate(byte_decoder).encode("latin-1", "ignore")
            for name in model["vocab"]
        }
        special_tokens = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        id_to_token = {
            token_id: token_bytes[name] for name, token_id in model["vocab"].items()
        }
        id_to_token |= {token_id: token for token, token_id in special_tokens.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(token_bytes[left], token_bytes[right]) for left, right in pairs]
        return cls(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            merges,
            special_tokens,
        )

    def stable_prefix(self, word: bytes) -> tuple[list[int], bytes]:
        """Return the leading token ids of a word that further input cannot change, and the remaining bytes."""
        stable_ids: list[int] = []
        start = 0
        while len(word) - start > self.longest_undecided:
            window = word[start : start + self.longest_undecided + _WINDOW_BYTES]
            tokens = self._merge_one(window)
            ends = np.cumsum(self._lengths[tokens])
            n_stable = np.searchsorted(ends, len(window) - self.lookahead, side="right")
            stable_ids += tokens[:n_stable]
            start += int(ends[n_stable - 1])
        return stable_ids, word[start:]

    def merge_words(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to a batch of complete words and return each word's token ids."""
        data, offsets = as_bytes(words)
        output_ids = np.full(len(data), _NO_TOKEN, np.int32)
        starts, ends = offsets[:-1].copy(), offsets[1:]
        for word_idx in np.flatnonzero(ends - starts > self.longest_undecided):
            stable_ids, remainder = self.stable_prefix(
                data[starts[word_idx] : ends[word_idx]].tobytes()
            )
            output_ids[starts[word_idx] : starts[word_idx] + len(stable_ids)] = (
                stable_ids
            )
            starts[word_idx] = ends[word_idx] - len(remainder)
        self._merge_short(self._byte_ids[data], starts, ends - starts, output_ids)
        filled_idx = np.flatnonzero(output_ids != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(filled_idx, offsets).astype(np.int32),
            output_ids[filled_idx],
        )

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        output_ids: np.ndarray,
    ) -> None:
        """Apply vectorized merges to all words, writing each word's tokens to ``output_ids`` at its start offset.

        Words with the same token count form the rows of a matrix, padded with a sentinel at both ends. A row with
        no mergeable pair is done; the others apply their highest-priority merge and move to the next narrower matrix.
        """
        max_width = lengths.max(initial=0)
        offsets = starts[:0]
        rows = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_offsets = starts[lengths == width]
            if len(new_offsets):
                new_rows = symbols[new_offsets[:, None] + np.arange(width)]
                new_ranks = self._ranks_of(new_rows[:, :-1], new_rows[:, 1:])
                offsets = np.concatenate([offsets, new_offsets])
                rows = np.concatenate(
                    [
                        rows,
                        np.pad(new_rows, [(0, 0), (1, 1)], constant_values=_NO_TOKEN),
                    ]
                )
                ranks = np.concatenate(
                    [
                        ranks,
                        np.pad(new_ranks, [(0, 0), (1, 1)], constant_values=_NO_MERGE),
                    ]
                )

            pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(offsets)), pos]
            can_merge = best_ranks != _NO_MERGE
            output_ids[offsets[~can_merge, None] + np.arange(width)] = rows[
                ~can_merge, 1:-1
            ]

            keep_mask = can_merge[:, None] & (np.arange(width + 2) != pos[:, None])
            rows = rows[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            offsets = offsets[can_merge]
            pos = pos[can_merge]
            merged_ids = self._merged[best_ranks[can_merge]]
            row_idx = np.arange(len(offsets))
            rows[row_idx, pos] = merged_ids
            ranks[row_idx, pos - 1] = self._ranks_of(rows[row_idx, pos - 1], merged_ids)
            ranks[row_idx, pos] = self._ranks_of(merged_ids, rows[row_idx, pos + 1])

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    @cached_property
    def _merge_by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self._pairs.tolist(), enumerate(self._merged.tolist())))

    def _merge_one(self, window: bytes) -> list[int]:
        """Apply merges to one long byte sequence using a heap of pairs, which is far cheaper here than a matrix."""
        tokens = [
            _NO_TOKEN,
            *self._byte_ids[np.frombuffer(window, np.uint8)].tolist(),
            _NO_TOKEN,
        ]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap: list[tuple[tuple[int, int], int]] = []

        def get_merge(pos: int) -> tuple[int, int] | None:
            return self._merge_by_pair.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if merge := get_merge(pos):
                heapq.heappush(heap, (merge, pos))

        for pos in range(1, len(window)):
            push_candidate(pos)
        while heap:
            merge, pos = heapq.heappop(heap)
            if merge == get_merge(pos):
                removed_pos = next_pos[pos]
                tokens[pos], tokens[removed_pos] = merge[1], _NO_TOKEN
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in tokens if token != _NO_TOKEN]


def compute_lookahead_bytes(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Unseen input can only affect earlier tokens through a chain of merges of decreasing priority, each of which
    makes one more token unstable (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). For each
    token, ``max_distance`` holds how far from the end of the input it can start while being the first unstable
    token. This argument requires all merges that produce a token to precede any merge that uses it.
    """
    max_distance: dict[bytes, int] = defaultdict(int)
    used_tokens: set[bytes] = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"the merge list uses {left + right!r} before the merge that makes it"
            )
        used_tokens.update((left, right))
        max_distance[left] = max(max_distance[left], len(left) + max_distance[right])
        max_distance[left + right] = max(max_distance[left + right], max_distance[left])
    return max(max_distance.values(), default=0)

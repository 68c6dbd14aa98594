"""Exact multi-phrase matching in a single pass, using prefix hashes to find candidate positions."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbflow.llm.batches import offsets
from curbflow.llm.suffix_array import hash_token_ngrams

_ANCHOR_BYTES = 16


class PhraseIndex:
    """Prefix-hash index over phrases keyed by id. Phrases must be non-empty."""

    def __init__(self, phrases: dict[int, bytes]):
        self._width = min(_ANCHOR_BYTES, *map(len, phrases.values()))
        self._numbers = defaultdict(list)
        self._lengths = defaultdict(set)
        prefix_hashes = self._hashes(
            [phrase[: self._width] for phrase in phrases.values()]
        )[:: self._width]
        for (phrase_id, phrase), prefix_hash in zip(
            phrases.items(), prefix_hashes.tolist()
        ):
            self._numbers[phrase].append(phrase_id)
            self._lengths[prefix_hash].add(len(phrase))
        self._anchors = pa.array(np.unique(prefix_hashes))

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield (text index, phrase id) for every match."""
        bounds = offsets(list(map(len, texts)))
        hashes = self._hashes(texts)
        positions = np.flatnonzero(
            pc.is_in(hashes, self._anchors).to_numpy(zero_copy_only=False)
        )
        text_indices = np.searchsorted(bounds, positions, side="right") - 1
        for text_idx, start, prefix_hash in zip(
            text_indices.tolist(),
            (positions - bounds[text_indices]).tolist(),
            hashes[positions].tolist(),
        ):
            for candidate in {
                texts[text_idx][start : start + length]
                for length in self._lengths[prefix_hash]
            }:
                yield from (
                    (text_idx, phrase_id)
                    for phrase_id in self._numbers.get(candidate, ())
                )

    def _hashes(self, texts: list[bytes]) -> np.ndarray:
        return hash_token_ngrams(np.frombuffer(b"".join(texts), np.uint8), self._width)

"""Word shingle sets and their PartEnum signatures, based on Arasu, Ganti and Kaushik (2006).

Within a size band, two sets that meet the similarity threshold have a Hamming distance of at most
``k``. The shingle hash range is split into more than ``k / 2`` partitions, so in at least one
partition the sets differ by at most one shingle. Each partition is further split into cells, and a
signature is computed for every leave-one-out subset of its cells. One of these subsets excludes the
differing shingle, so similar sets always share a signature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from liftframe.llm.arrays import hash_ngrams, mix64
from liftframe.llm.words import LOWERCASE_TABLE, WordBuffer

_FULL = 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: ``words`` per shingle and the minimum Jaccard similarity ``percent``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``words``
    yields a single shingle. A text with no words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage lies between 1 and 100"
            )

    def reached(self, overlap, size, other_size):
        """Check whether the overlap and sizes meet the threshold. Accepts numbers or Columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def hashed_sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        words = WordBuffer(texts, LOWERCASE_TABLE)
        symbols = words.symbols()
        ngram_hashes = mix64(hash_ngrams(symbols, self.words))
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.words:
                yield mix64(hash_ngrams(symbols[start:end], max(end - start, 1)))
            else:
                sorted_hashes = np.sort(ngram_hashes[start : end - self.words + 1])
                yield sorted_hashes[
                    np.concatenate(((True,), sorted_hashes[1:] != sorted_hashes[:-1]))
                ]

    def of_links(
        self, texts: Sequence[bytes], other_texts: Sequence[bytes]
    ) -> list[float | None]:
        """Return each pair's Jaccard similarity on unhashed shingles, or None if below threshold."""
        shingle_sets = {text: self._exact_set(text) for text in {*texts, *other_texts}}
        return [
            self._of_link(shingle_sets[text], shingle_sets[other])
            for text, other in zip(texts, other_texts)
        ]

    def _of_link(self, left: set, right: set) -> float | None:
        overlap = len(left & right)
        is_match = overlap and self.reached(overlap, len(left), len(right))
        return overlap / (len(left) + len(right) - overlap) if is_match else None

    def _exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*[words[offset:] for offset in range(min(self.words, len(words)))])
        )


class PartEnum:
    """Signature generator for one similarity threshold.

    Increasing ``num_cells`` produces more signatures and makes each one more selective.
    """

    def __init__(self, percent: int, num_cells: int = 3) -> None:
        if num_cells < 2:
            raise ValueError("A partition needs at least two cells")
        self._percent, self._cells = percent, num_cells
        # Size bands are wide enough that only about half of a band's sets can match in the next.
        growth_factor = max((100 / percent) ** 2, 1.1)
        band_limits = [1]
        while band_limits[-1] < 2**40:
            band_limits.append(int(band_limits[-1] * growth_factor) + 1)
        self._band_limits = np.array(band_limits)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return a hashed set's signatures. Similar sets collide in the larger set's size band."""
        size = len(shingles)
        if not size:
            return shingles
        max_match_size = size * 100 // self._percent
        first_band, last_band = self._band_limits.searchsorted((size, max_match_size))
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), shingles.cumsum()))
        return np.concatenate(
            [
                _select_sufficient_signatures(
                    self._in_band(shingles, prefix_sums, band_limit),
                    self._differences(size, min(band_limit, max_match_size)),
                )
                for band_limit in self._band_limits[first_band : last_band + 1].tolist()
            ]
        )

    def _differences(self, size: int, other_size: int) -> int:
        """Return the maximum Hamming distance between matching sets of these sizes."""
        return (size + other_size) * (100 - self._percent) // (100 + self._percent)

    def _in_band(
        self, shingles: np.ndarray, prefix_sums: np.ndarray, band_limit: int
    ) -> np.ndarray:
        """Return one row of signatures per partition. Those covering more shingles sort first."""
        # Use 10% more partitions than required so the least selective signatures can be dropped.
        num_partitions = self._differences(band_limit, band_limit) * 11 // 20 + 2
        cell_ids = np.arange(num_partitions * self._cells, dtype=np.uint64)
        cell_offsets = shingles.searchsorted(
            cell_ids * np.uint64(2**64 // len(cell_ids))
        )
        cell_offsets = np.concatenate((cell_offsets, (len(shingles),)))
        subset_sums = self._without_one_cell(prefix_sums[cell_offsets])
        subset_sizes = self._without_one_cell(cell_offsets).view(np.uint64)
        hashes = mix64(
            subset_sums
            + cell_ids.reshape(subset_sums.shape)
            + np.uint64(band_limit << 22)
        )
        return (_FULL - np.minimum(subset_sizes, _FULL)) << 60 | hashes >> 4

    def _without_one_cell(self, prefix_sums: np.ndarray) -> np.ndarray:
        cell_totals = (prefix_sums[1:] - prefix_sums[:-1]).reshape(-1, self._cells)
        partition_totals = (
            prefix_sums[self._cells :: self._cells] - prefix_sums[: -1 : self._cells]
        )
        return partition_totals[:, None] - cell_totals


def _select_sufficient_signatures(
    signatures: np.ndarray, max_distance: int
) -> np.ndarray:
    """Select the fewest lowest-valued signatures that ``max_distance`` edits cannot all change.

    It takes one differing shingle to change some of a partition's signatures and two to change all
    of them. Two matching sets therefore both retain their smallest shared signature.
    """
    sorted_signatures = np.sort(signatures, axis=1)
    cutoffs = np.concatenate((sorted_signatures[:, 0], sorted_signatures[:, -1]))
    cutoffs.partition(max_distance)
    return sorted_signatures[sorted_signatures <= cutoffs[max_distance]]

"""Select LSH banding parameters for MinHash signatures."""

import math
from typing import NamedTuple, Self


class Banding(NamedTuple):
    """LSH parameters: ``bands`` bands of ``rows`` hashes each.

    Two sets are a candidate pair if all their hashes match in at least one band.
    """

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, target_recall: float, max_hashes: int
    ) -> Self:
        """Return the banding with the most rows per band (fewest false positives) that meets the
        target recall for pairs exactly at the threshold. Recall is higher for more similar pairs.
        """
        if not (0 < threshold <= 1 and 0 < target_recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= target_recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {target_recall} at {threshold}"
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity are a candidate pair."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

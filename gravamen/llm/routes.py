"""Multi-hop shuffle routing that sends small items to many buckets without fragmenting batches.

If every chunk sent a batch to every bucket, the number of batches would grow quadratically with
corpus size, until each held a single item. Instead, each sender has a fixed fan-out and items take
several *hops*. Each hop shifts one digit of an item's hash into its address, so the final address
depends only on the hash. Batches that reach the same intermediate address are merged and re-split.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import xxhash


@dataclass(frozen=True)
class ShuffleRoute:
    """A shuffle route whose bucket addresses have ``hops`` digits in base ``fan``."""

    fan: int
    hops: int

    @staticmethod
    def to(n_buckets: int, max_fan_out: int) -> ShuffleRoute:
        """Return the route with the fewest hops to approximately ``n_buckets`` buckets."""
        hops = max(1, math.ceil(math.log(n_buckets, max_fan_out)))
        return ShuffleRoute(min(max_fan_out, math.ceil(n_buckets ** (1 / hops))), hops)

    @property
    def buckets(self) -> int:
        return self.fan**self.hops

    def start(self, content: np.ndarray) -> int:
        """Return the initial address for ``content``.

        Any address works because the hops shift it out; hashing distributes senders evenly.
        """
        return xxhash.xxh3_64_intdigest(content) % self.buckets

    def digits(self, hashes: np.ndarray, hop: int) -> np.ndarray:
        return (hashes // self.fan**hop % self.fan).astype(np.min_scalar_type(self.fan))

    def onward(self, address: int, digits: np.ndarray) -> np.ndarray:
        """Return the next-hop address for each digit."""
        return ((address * self.fan + digits.astype(np.int64)) % self.buckets).astype(
            np.int32
        )

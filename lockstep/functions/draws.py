"""Deterministic random values derived only from a seed and a row index.

Unlike ``rand``, the results are unaffected by partitioning, row order and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates random columns keyed by row ``index``. Different salts give independent values."""

    seed: int
    index: Column

    def below(self, salt: str, upper_bound: int) -> Column:
        """Return a uniform random integer from 0 to ``upper_bound - 1``."""
        row_hash = F.xxhash64(F.lit(f"{self.seed}:{salt}"), self.index.cast("bigint"))
        return F.pmod(row_hash, F.lit(upper_bound))

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Pick uniformly at random from ``options``, which must not contain newlines."""
        options_array = F.split(F.lit("\n".join(options)), "\n")
        return F.get(options_array, self.below(salt, len(options)).cast("int"))

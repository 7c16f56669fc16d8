"""Deterministic pseudorandom SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from tallyhouse.functions.text import quoted

_PROBABILITY_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class DeterministicRandom:
    """Generate pseudorandom values by hashing a seed, a row key and a name for each value.

    Unlike ``rand()``, results are independent of partitioning, row order and task retries.
    """

    seed: int
    identity: str

    def between(self, name: str, low: int | str, high: int | str) -> str:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        hash_expr = f"xxhash64({self.seed}L, {quoted(name)}, {self.identity})"
        return f"({low} + pmod({hash_expr}, ({high}) - ({low}) + 1))"

    def choice(self, name: str, options: Sequence[str]) -> str:
        """Sample one of ``options`` uniformly."""
        position = f"CAST({self.between(name, 1, len(options))} AS INT)"
        return f"elt({position}, {', '.join(map(quoted, options))})"

    def chance(self, name: str, probability: float) -> str:
        """Sample a boolean that is true with the given probability."""
        return f"({self.between(name, 1, _PROBABILITY_RESOLUTION)} <= {round(probability * _PROBABILITY_RESOLUTION)})"

    def moment(self, name: str, start: str, end: str) -> str:
        """Sample a timestamp from ``start`` to ``end``, inclusive, in whole-second steps."""
        span_seconds = f"CAST(({end}) - ({start}) AS BIGINT)"
        return f"({start} + INTERVAL 1 SECOND * {self.between(name, 0, span_seconds)})"

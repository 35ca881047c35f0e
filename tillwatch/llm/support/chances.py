"""Probability calculations for recall guarantees."""

import math


def binomial_tail_probability(min_successes: int, trials: int, p: float) -> float:
    """Return the probability of at least `min_successes` in independent trials with success probability `p`."""
    return 1 - sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(min_successes)
    )

"""Tail probabilities of test statistics, for small tables of results."""

from __future__ import annotations

import math

STEPS = 10_000
TINY = 1e-300


def _continued_fraction(terms) -> float:
    """Value of ``1 / (b0 + a1 / (b1 + a2 / (b2 + ...)))`` for pairs ``(a, b)``, the first with a = 1."""
    value, c, d = TINY, TINY, 0.0
    for a, b in terms:
        d = 1 / ((b + a * d) or TINY)
        c = (b + a / c) or TINY
        value *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    return value


def chi2_upper_tail(statistic: float, freedom: int) -> float:
    """Chance that a chi-squared variable with ``freedom`` degrees exceeds ``statistic``."""
    a, x = freedom / 2, statistic / 2
    if x <= 0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:  # the series of the lower tail converges faster
        term = total = 1 / a
        for k in range(1, STEPS):
            term *= x / (a + k)
            total += term
            if term < total * 1e-16:
                break
        return max(0.0, 1 - total * scale)
    return scale * _continued_fraction((1 if k == 0 else k * (a - k), x + 2 * k + 1 - a) for k in range(STEPS))


def t_two_sided(statistic: float, freedom: int) -> float:
    """Chance that Student's t with ``freedom`` degrees lies further from 0 than ``statistic``."""
    return _beta_share(freedom / (freedom + statistic * statistic), freedom / 2, 0.5)


def _beta_share(x: float, a: float, b: float) -> float:
    """Share of the beta distribution below ``x``."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_share(1 - x, b, a)

    def terms():
        yield 1, 1
        for m in range(STEPS):
            if m:
                yield m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), 1
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1

    scale = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    return scale / a * _continued_fraction(terms())

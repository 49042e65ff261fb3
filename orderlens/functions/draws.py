"""Repeatable random draws as column expressions.

Every draw is a function of (seed, draw name, row key) only: the key columns
are rendered to one string, hashed with ``xxhash64`` together with the seed
and the draw name, and the top 52 bits of the hash become a uniform in
(0, 1). The same seed therefore gives the same values at any partitioning,
row order or executor count, and different draw names are independent. All
of it stays in the JVM inside whole-stage code generation; no Python runs
per row.

Non-uniform families are built from uniforms: Box–Muller normals,
lognormals, exponentials, Marsaglia–Tsang gammas with a fixed number of
keyed attempts (shape < 1 through the U^(1/shape) boost), and betas as
ratios of gammas.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)
GAMMA_ATTEMPTS = 20


def row_key(*cols) -> Column:
    """The key columns as one hashable value.

    The columns are hashed as they are (no conversion to text). A hash skips
    null fields, so the key also carries which columns are null, which keeps
    (null, 'a') and ('a', null) apart.
    """
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.struct(*cs, F.array(*[c.isNull() for c in cs]))


def uniform(seed: int, name: str, key: Column) -> Column:
    """Uniform on the open interval (0, 1)."""
    h = F.xxhash64(F.lit(str(seed)), F.lit(name), key)
    return (F.shiftrightunsigned(h, 12).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def integer(seed: int, name: str, key: Column, lo: int, hi: int) -> Column:
    """Whole number in [lo, hi) (upper end excluded)."""
    return (F.lit(lo) + F.floor(uniform(seed, name, key) * F.lit(hi - lo))).cast("int")


def bernoulli(seed: int, name: str, key: Column, p) -> Column:
    p = p if isinstance(p, Column) else F.lit(float(p))
    return uniform(seed, name, key) < p


def digits(seed: int, name: str, key: Column, n: int) -> Column:
    """An ``n``-digit identifier string, leading zeros kept (n <= 15)."""
    return F.format_string(f"%0{n}d", F.floor(uniform(seed, name, key) * F.lit(float(10 ** n))).cast("bigint"))


def normal(seed: int, name: str, key: Column, mean=0.0, sd=1.0) -> Column:
    u1 = uniform(seed, f"{name}#1", key)
    u2 = uniform(seed, f"{name}#2", key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    mean = mean if isinstance(mean, Column) else F.lit(float(mean))
    sd = sd if isinstance(sd, Column) else F.lit(float(sd))
    return mean + sd * z


def lognormal(seed: int, name: str, key: Column, mu: float, sigma: float) -> Column:
    return F.exp(normal(seed, name, key, mu, sigma))


def exponential(seed: int, name: str, key: Column, scale: float = 1.0) -> Column:
    return F.lit(-float(scale)) * F.log(uniform(seed, name, key))


def gamma(seed: int, name: str, key: Column, shape: float, scale: float = 1.0) -> Column:
    """Gamma(shape, scale).

    Whole and half-whole shapes up to 20 are sums of exponentials, plus half a squared
    normal for the half. Others follow Marsaglia and Tsang (2000): each attempt uses
    its own keyed normal and uniform and is accepted with probability above 0.95, so
    all ``GAMMA_ATTEMPTS`` fail with a chance below 10^-26.
    """
    if shape <= 0:
        raise ValueError("shape must be positive")
    if shape == 1.0:
        return exponential(seed, name, key, scale)
    if shape <= 20 and float(2 * shape).is_integer():
        parts = [exponential(seed, f"{name}#e{i}", key) for i in range(int(shape))]
        if shape % 1:
            parts.append(F.lit(0.5) * F.pow(normal(seed, f"{name}#half", key), F.lit(2.0)))
        return sum(parts[1:], parts[0]) * F.lit(float(scale))
    boost = None
    k = shape
    if shape < 1.0:
        boost = F.pow(uniform(seed, f"{name}#boost", key), F.lit(1.0 / shape))
        k = shape + 1.0
    d = k - 1.0 / 3.0
    c = 1.0 / math.sqrt(9.0 * d)
    attempts = []
    last = None
    for i in range(GAMMA_ATTEMPTS):
        z = normal(seed, f"{name}#z{i}", key)
        u = uniform(seed, f"{name}#u{i}", key)
        v = F.pow(F.lit(1.0) + F.lit(c) * z, F.lit(3.0))
        accept = (v > 0) & (F.log(u) < F.lit(0.5) * z * z + F.lit(d) - F.lit(d) * v
                            + F.lit(d) * F.log(F.greatest(v, F.lit(1e-300))))
        attempts.append(F.when(accept, F.lit(d) * v))
        last = F.lit(d) * F.greatest(v, F.lit(0.0))
    value = F.coalesce(*attempts, last)
    if boost is not None:
        value = value * boost
    return value * F.lit(float(scale))


def beta(seed: int, name: str, key: Column, a: float, b: float) -> Column:
    x = gamma(seed, f"{name}#a", key, a)
    y = gamma(seed, f"{name}#b", key, b)
    return x / (x + y)


def categorical(seed: int, name: str, key: Column, values, weights=None) -> Column:
    """One of ``values`` with the given weights (uniform when omitted)."""
    values = list(values)
    if weights is None:
        weights = [1.0] * len(values)
    total = float(sum(weights))
    u = uniform(seed, name, key)
    expr = None
    acc = 0.0
    for value, w in zip(values[:-1], weights[:-1]):
        acc += w / total
        expr = F.when(u < F.lit(acc), F.lit(value)) if expr is None else expr.when(u < F.lit(acc), F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def gated_pair(seed: int, name: str, key: Column, rate: float, pairs, weights=None) -> tuple[Column, Column]:
    """(code, description) from ``pairs`` with probability ``rate``, otherwise two nulls."""
    on = bernoulli(seed, f"{name}#gate", key, rate)
    code = categorical(seed, name, key, [c for c, _ in pairs], weights)
    mapping = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    return F.when(on, code), F.when(on, F.try_element_at(mapping, code))


def biased_categorical(seed: int, name: str, key: Column, values, weights, cond: Column, favoured, p: float) -> Column:
    """Where ``cond`` holds, ``favoured`` gets probability ``p`` and the other values share
    1 − p in their original proportions; elsewhere the plain weights apply."""
    values = list(values)
    weights = list(weights)
    others = [(v, w) for v, w in zip(values, weights) if v != favoured]
    rest = float(sum(w for _, w in others))
    boosted = [p if v == favoured else (1.0 - p) * w / rest for v, w in zip(values, weights)]
    return F.when(F.coalesce(cond, F.lit(False)), categorical(seed, name, key, values, boosted)) \
        .otherwise(categorical(seed, name, key, values, weights))

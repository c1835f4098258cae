"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table counts, so all customers of a
dish are resampled as one block. Conditional on everything else, ``c`` customers occupy ``t`` tables
with probability proportional to ``S(c, t) * table_weight ** t``, where ``S`` is the generalised
Stirling number and ``table_weight`` is the weight of opening a new table for the dish (Teh, "A
Bayesian interpretation of interpolated Kneser-Ney", 2006; Buntine and Hutter, 2012).
"""

from functools import lru_cache

import numpy as np

from firmlake.llm.arrays import portions, ranges

MAX_EXACT_CUSTOMERS = 1024
_CHOICE_BATCH_SIZE = 2**18
_BISECTION_STEPS = 40


def sample_tables(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, from 1 to its customer count, or 0 if it has no customers.

    Sampling is exact up to ``MAX_EXACT_CUSTOMERS``. Above that the distribution is concentrated,
    and a saddle-point approximation is used, whose cost is independent of the customer count.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    table_weight = np.maximum(table_weight.astype(np.float64), 1e-300)
    exact_indices = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    for batch in portions(customers[exact_indices], _CHOICE_BATCH_SIZE):
        indices = exact_indices[batch]
        tables[indices] = _sample_exact(
            customers[indices], table_weight[indices], discount, rng
        )
    is_large = customers > MAX_EXACT_CUSTOMERS
    tables[is_large] = _sample_saddle_point(
        customers[is_large], table_weight[is_large], discount, rng
    )
    return tables


@lru_cache(maxsize=2)
def log_stirling(discount: float) -> np.ndarray:
    """Compute the matrix of log generalised Stirling numbers, ``log S(c, t)``.

    In the recurrence, the last customer either opens a new table or joins one of ``t`` tables.
    """
    log_s = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    np.fill_diagonal(log_s, 0)
    for n_customers in range(1, MAX_EXACT_CUSTOMERS):
        tables = np.arange(1, n_customers + 1)
        log_existing = log_s[n_customers, tables] + np.log(
            n_customers - discount * tables
        )
        log_s[n_customers + 1, tables] = np.logaddexp(
            log_s[n_customers, tables - 1], log_existing
        )
    return log_s


def _sample_exact(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    offsets = np.cumsum(customers) - customers
    tables = ranges(np.ones_like(customers), customers)
    log_weights = log_stirling(discount)[customers.repeat(customers), tables]
    log_weights += tables * np.log(table_weight).repeat(customers)
    weights = np.exp(
        log_weights - np.maximum.reduceat(log_weights, offsets).repeat(customers)
    )
    cum_weights = np.append(0, np.cumsum(weights))
    draws = rng.uniform(cum_weights[offsets], cum_weights[offsets + customers])
    return (np.searchsorted(cum_weights, draws) - offsets).clip(1, customers)


def _sample_saddle_point(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts with a saddle-point approximation.

    Table sizes are exponentially tilted by ``z``, chosen by bisection so that the expected customer
    count, ``table_weight * z * (1 - z) ** (discount - 1)``, equals ``customers``.
    """
    low = np.full(len(table_weight), -700.0)
    high = np.zeros(len(table_weight))
    for _ in range(_BISECTION_STEPS):
        log1m_z = (low + high) / 2
        log_expected = (
            np.log(table_weight) + np.log(-np.expm1(log1m_z)) + (discount - 1) * log1m_z
        )
        too_many = log_expected > np.log(customers)
        low = np.where(too_many, log1m_z, low)
        high = np.where(too_many, high, log1m_z)
    expected_tables = -table_weight / discount * np.expm1(discount * low)
    return 1 + rng.binomial(customers - 1, np.minimum(expected_tables / customers, 1))

"""Vectorized Gibbs sampling for the Chinese restaurant process (CRP) of a Pitman-Yor distribution.

In CRP terms, a restaurant is a context, a dish is an outcome and a customer is an observation. The customers of a dish
are partitioned into tables, and each table counts as one customer in the parent restaurant. Predictions depend on
the partition only through its table counts, so those are the sampler's state.
"""

from dataclasses import dataclass

import numpy as np

# Exact Stirling numbers take quadratic time; above this customer count the saddle-point approximation is sufficient.
EXACT_CUSTOMERS = 1024


@dataclass(frozen=True)
class PitmanYorPrior:
    """Hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0."
            )

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return the predictive probability of a dish, given its probability in the parent restaurant."""
        new_table_weight = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_weight) / (
            self.strength + total_customers
        )


def resample_table_counts(
    customers,
    tables,
    total_tables,
    parent_prob,
    parent_gain,
    prior: PitmanYorPrior,
    random_bits: np.ndarray,
) -> np.ndarray:
    """Resample the table count of each dish with one blocked Gibbs step.

    The probability of t tables is proportional to a generalised Stirling number (the total weight of all partitions
    into t tables) times the weight of adding each table. That weight grows with the restaurant's other tables and
    with the dish's parent probability, to which each of its own tables adds ``parent_gain``. ``random_bits`` holds 64
    bits per dish, so a sample does not depend on how the dishes are batched.
    """
    weight = prior.strength + prior.discount * (total_tables - tables)
    weight, parent_prob, parent_gain = np.broadcast_arrays(
        weight, parent_prob - parent_gain * tables, parent_gain
    )

    def new_table_weight(dish_idx: np.ndarray, n_tables: np.ndarray) -> np.ndarray:
        return (weight[dish_idx] + prior.discount * n_tables) * (
            parent_prob[dish_idx] + parent_gain[dish_idx] * n_tables
        )

    sampled_tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= EXACT_CUSTOMERS))
    exact_idx = exact_idx[np.argsort(customers[exact_idx])]
    sizes, group_starts = np.unique(customers[exact_idx], return_index=True)
    log_stirling = np.zeros(1)
    for size, dish_idx in zip(sizes, np.split(exact_idx, group_starts[1:])):
        while len(log_stirling) < size:
            log_stirling = _next_log_stirling_row(log_stirling, prior.discount)
        log_weights = np.log(new_table_weight(dish_idx[:, None], np.arange(1, size)))
        log_probs = log_stirling + np.cumulative_sum(
            log_weights, axis=1, include_initial=True
        )
        cum_weights = np.exp(log_probs - log_probs.max(axis=1, keepdims=True)).cumsum(
            axis=1
        )
        sampled_tables[dish_idx] = 1 + (
            cum_weights < cum_weights[:, -1:] * (random_bits[dish_idx, None] / 2.0**64)
        ).sum(axis=1)

    approx_idx = np.flatnonzero(customers > EXACT_CUSTOMERS)
    next_weight = new_table_weight(approx_idx, tables[approx_idx])
    sampled_tables[approx_idx] = _sample_tables_approx(
        customers[approx_idx], next_weight, prior.discount, random_bits[approx_idx]
    )
    return sampled_tables


def _next_log_stirling_row(log_stirling: np.ndarray, discount: float) -> np.ndarray:
    """Compute log S(c + 1, t) from log S(c, t), t = 1..c: a new customer joins one of t tables or adds the t-th."""
    n_customers = len(log_stirling)
    log_existing = log_stirling + np.log(
        n_customers - discount * np.arange(1, n_customers + 1)
    )
    return np.logaddexp(
        np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
    )


def _sample_tables_approx(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    random_bits: np.ndarray,
) -> np.ndarray:
    """Sample table counts as one plus a binomial matched to the saddle-point mean and variance.

    The saddle point x solves ``new_table_weight * (1 - x) = customers * x ** (1 - discount)``.
    """
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    for _ in range(64):
        log_x = (low + high) / 2
        too_small = -new_table_weight * np.expm1(log_x) > customers * np.exp(
            (1 - discount) * log_x
        )
        low = np.where(too_small, log_x, low)
        high = np.where(too_small, high, log_x)

    mean = -new_table_weight / discount * np.expm1(discount * low)
    mean_minus_variance = (
        new_table_weight
        * np.exp(discount * low)
        / (1 - discount - np.exp(low) / np.expm1(low))
    )
    trials = np.maximum(np.ceil(mean / np.maximum(mean_minus_variance / mean, 1e-9)), 1)
    binomial_params = zip(
        random_bits.tolist(), trials.astype(np.int64), np.minimum(mean / trials, 1)
    )
    extra_tables = np.array(
        [np.random.default_rng(seed).binomial(n, p) for seed, n, p in binomial_params],
        np.int64,
    )
    return np.minimum(1 + extra_tables, customers)

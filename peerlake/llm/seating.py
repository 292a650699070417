"""Vectorised Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

With discount d and strength s, seating the c customers of each dish at t tables, T in total, has a
probability proportional to s (s + d) ... (s + (T - 1) d) times the product over the dishes of
S(c, t) p^t. Here p is the dish's probability in the parent restaurant, and the generalised Stirling
number S sums over all seating arrangements (Teh, "A Bayesian interpretation of interpolated
Kneser-Ney", 2006). Given an auxiliary variable z ~ Gamma(s / d + T), the dishes are independent and
t has weight S(c, t) (d z p)^t, so many tasks can resample one restaurant in parallel.

Random numbers are hashes of a per-dish seed (`noise`), so sampling is deterministic across tasks
and retries.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from peerlake.llm.arrays import splitmix64

# Up to this many customers, a dish's table count is sampled using precomputed Stirling numbers.
TABULATED_CUSTOMERS = 64


@dataclass(frozen=True)
class Restaurants:
    """Pitman-Yor parameters and samplers shared by the restaurants at one hierarchy level."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1 and the strength be positive"
            )

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return the predictive probability of a dish, summed over existing and new tables."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def draw_openness(self, total_tables: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Sample d z per restaurant: the new-table weight, excluding the parent probability."""
        shape = self.strength / self.discount + np.maximum(total_tables, 1)
        return self.discount * _sample_gamma(shape, noise)

    def draw_tables(
        self, customers: np.ndarray, weight: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Sample each dish's table count, given its customer count and new-table `weight`."""
        tables = np.minimum(customers, 1)
        sizes = np.minimum(customers, TABULATED_CUSTOMERS + 1).astype(np.uint8)
        order = np.argsort(sizes, kind="stable")
        by_size = np.split(
            order, np.searchsorted(sizes[order], range(1, TABULATED_CUSTOMERS + 2))
        )
        for size, dishes in enumerate(by_size[2:-1], 2):
            log_weights = np.outer(np.arange(size), np.log(weight[dishes]))
            log_weights += log_stirling_numbers(self.discount)[size, 1 : size + 1, None]
            cum_weights = np.cumsum(
                np.exp(log_weights - log_weights.max(axis=0)), axis=0
            )
            tables[dishes] += (
                cum_weights < _sample_uniform(noise[dishes], 0) * cum_weights[-1]
            ).sum(axis=0)
        frequent_dishes = by_size[-1]
        tables[frequent_dishes] += self._further_tables(
            customers[frequent_dishes] - 1,
            weight[frequent_dishes],
            noise[frequent_dishes],
        )
        return tables

    def _further_tables(
        self, extra_customers: np.ndarray, weight: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Sample the number of tables beyond the first, using a normal approximation.

        The moments follow from the saddle point x of the Stirling numbers' generating function,
        weight x (1 - x)^(d - 1) = extra_customers, solved by Newton's method on the logit scale.
        """
        discount = self.discount
        target = np.log(extra_customers / weight)
        logit = np.maximum(target, target / (1 - discount))
        for _ in range(4):
            softplus = np.logaddexp(0, logit)
            slope = 1 - discount * np.exp(logit - softplus)
            logit -= (logit - discount * softplus - target) / slope
        softplus = np.logaddexp(0, logit)
        one_minus_x = np.exp(-softplus)
        mean = -weight / discount * np.expm1(-discount * softplus)
        variance = np.maximum(
            mean - extra_customers * one_minus_x / (1 - discount * (1 - one_minus_x)), 0
        )
        samples = np.rint(mean + np.sqrt(variance) * _sample_normal(noise))
        return np.clip(samples, 0, extra_customers).astype(np.int64)


@cache
def log_stirling_numbers(
    discount: float, most: int = TABULATED_CUSTOMERS
) -> np.ndarray:
    """Compute log S(c, t) for c <= `most` by recurrence: each customer opens or joins a table."""
    log_s = np.full((most + 1, most + 1), -np.inf)
    log_s[0, 0] = 0
    for customers in range(most):
        tables = np.arange(1, customers + 1)
        log_join_weight = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers, tables - 1], log_join_weight
        )
        log_s[customers + 1, customers + 1] = 0
    return log_s


def _sample_uniform(noise: np.ndarray, stream: int) -> np.ndarray:
    return ((splitmix64(noise, stream) >> np.uint64(12)).view(np.int64) + 0.5) / 2**52


def _sample_normal(noise: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_sample_uniform(noise, 1))) * np.cos(
        2 * np.pi * _sample_uniform(noise, 2)
    )


def _sample_gamma(shape: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Sample Gamma(shape) with the Marsaglia-Tsang rejection method. Requires shape >= 1."""
    samples = np.empty(len(shape))
    pending = np.arange(len(shape))
    while len(pending):
        scale = shape[pending] - 1 / 3
        normal = _sample_normal(noise)
        root = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-100)
        cube = root * root * root
        samples[pending] = scale * cube
        rejected = np.log(_sample_uniform(noise, 0)) >= normal**2 / 2 + scale * (
            1 - cube + np.log(cube)
        )
        pending = pending[rejected]
        noise = splitmix64(noise[rejected], 3)
    return samples

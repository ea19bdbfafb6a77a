"""Gibbs sampling of per-dish table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table counts, so all customers of a
dish are resampled as one block. Given ``c`` customers, ``T`` tables serving other dishes and
probability ``p`` of the dish under the parent distribution, the weight of ``t`` tables is

    S(c, t) * p**t * (strength + discount * T) * ... * (strength + discount * (T + t - 1)),

where the generalised Stirling number ``S`` sums over arrangements with ``t`` tables (Teh, 2006).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stormgrid.llm.batches import iter_runs

# Stirling numbers are tabulated up to this count. Larger counts use a saddle-point approximation.
TABULATED_CUSTOMERS = 256


class PitmanYorPrior(NamedTuple):
    """A Pitman-Yor process with ``0 < discount < 1`` and a positive ``strength``."""

    discount: float
    strength: float

    def predictive(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of each dish for the next customer."""
        backoff = (self.strength + self.discount * total_tables) * parent
        return (customers - self.discount * tables + backoff) / (
            self.strength + total_customers
        )

    def draw_tables(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent: np.ndarray,
        uniforms: np.ndarray,
    ) -> np.ndarray:
        """Sample each dish's table count, conditional on the ``other_tables`` in its restaurant.

        ``uniforms`` holds one uniform random number between 0 and 1 per dish.
        """
        tables = np.minimum(customers, 1)
        log_stirling = self._log_stirling()
        exact_idx = np.flatnonzero((customers > 1) & (customers <= TABULATED_CUSTOMERS))
        exact_idx = exact_idx[
            np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
        ]
        for run in iter_runs(customers[exact_idx]):
            dishes = exact_idx[run]
            count = customers[dishes[0]]
            new_table_weights = self.strength + self.discount * (
                other_tables[dishes] + np.arange(count)[:, None]
            )
            log_weights = np.log(new_table_weights * parent[dishes]).cumsum(axis=0)
            log_weights += log_stirling[count, 1 : count + 1, None]
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] = 1 + (cum_weights < uniforms[dishes] * cum_weights[-1]).sum(
                axis=0
            )
        approx_idx = np.flatnonzero(customers > TABULATED_CUSTOMERS)
        if len(approx_idx):
            tables[approx_idx] = self._draw_many(
                *(x[approx_idx] for x in (customers, other_tables, parent, uniforms))
            )
        return tables

    def _log_stirling(self) -> np.ndarray:
        lookup = np.full((TABULATED_CUSTOMERS + 1, TABULATED_CUSTOMERS + 1), -np.inf)
        np.fill_diagonal(lookup, 0.0)
        for customers in range(1, TABULATED_CUSTOMERS):
            tables = np.arange(1, customers + 1)
            join_term = lookup[customers, tables] + np.log(
                customers - self.discount * tables
            )
            lookup[customers + 1, tables] = np.logaddexp(
                lookup[customers, tables - 1], join_term
            )
        return lookup

    def _draw_many(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        parent: np.ndarray,
        uniforms: np.ndarray,
    ) -> np.ndarray:
        """Sample table counts from a normal approximation with saddle-point mean and variance.

        Table sizes have the generating function ``1 - (1 - s)**discount`` and the number of tables
        is negative binomial. Bisection finds the exponential tilt ``s`` at which the expected
        customer count equals ``customers``.
        """
        discount = self.discount
        shape = self.strength / self.discount + other_tables
        low = np.full(len(uniforms), -40.0)
        high = np.full(len(uniforms), 200.0)
        for _ in range(50):
            mid = (low + high) / 2
            tilt = 1 / (1 + np.exp(-mid))
            complement = 1 / (1 + np.exp(mid))
            mass = -np.expm1(-discount * np.logaddexp(0, mid))
            size = discount * tilt * complement ** (discount - 1) / mass
            stop_prob = np.maximum(1 - parent * mass, 1e-300)
            mean = shape * parent * mass / stop_prob
            above_target = (mean + 1) * size > customers
            low = np.where(above_target, low, mid)
            high = np.where(above_target, mid, high)
        size_variance = np.maximum(
            size * (1 + (1 - discount) * tilt / complement - size), 1e-12
        )
        variance = mean / (stop_prob + size**2 / size_variance)
        # Approximate the standard normal quantile function with Tukey's lambda distribution.
        z_scores = 4.91 * (uniforms**0.14 - (1 - uniforms) ** 0.14)
        return np.clip(np.rint(1 + mean + z_scores * np.sqrt(variance)), 1, customers)

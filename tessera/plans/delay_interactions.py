"""A linear model of arrival delay with interactions between flight attributes, chosen by stepwise search.

Least squares needs only sums of products.  They are taken once, for every combination of
categories and every one of twenty random blocks of flights; whatever terms a model has, its
normal equations add up from these sums.  So hundreds of models are fitted on any union of
blocks without reading a flight again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sampling import uniform_draw
from tessera.plans.delay_stats import EXACT_FIT
from tessera.plans.flights import unique_flights
from tessera.session import output_path

CATEGORIES, NUMBERS, TARGET = ["carrier", "month", "day_of_week"], ["dep_delay", "taxi_out", "distance"], "arr_delay"
MAIN = [*CATEGORIES, *NUMBERS]
TERMS = [*MAIN, *(f"{a}:{b}" for a, b in combinations(MAIN, 2) if a in CATEGORIES)]
BLOCKS, FOLDS, REPEATS, SEED = 20, 5, 20, 17
TRAINING = range(BLOCKS * 4 // 5)


class CrossProducts:
    """Sums of products between all inputs of all ``TERMS``, and the target, for each block of ``flights``.

    A category has an input for each level but the first; an interaction has the products of
    the inputs of its parts.  ``columns`` maps terms to their places; place 0 is the intercept,
    the last one the target.
    """

    def __init__(self, flights: DataFrame) -> None:
        values = [F.lit(1.0), *(F.col(c).cast("double") for c in [*NUMBERS, TARGET])]
        pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
        block = F.floor(uniform_draw("flight_id", SEED) * BLOCKS).cast("int").alias("block")
        sums = F.array(*(F.sum(values[i] * values[j]) for i, j in pairs)).alias("sums")
        cells = flights.groupBy(block, *CATEGORIES).agg(sums).collect()
        levels = {c: sorted({r[c] for r in cells}) for c in CATEGORIES}

        self.names, self.columns, place = ["intercept"], {}, {}
        for term in TERMS:
            parts = [[f"{p}={v}" for v in levels[p][1:]] if p in levels else [p] for p in term.split(":")]
            own = [":".join(p) for p in ([(a,) for a in parts[0]] if len(parts) == 1 else [(a, b) for a in parts[0] for b in parts[1]])]
            self.columns[term] = list(range(len(self.names), len(self.names) + len(own)))
            self.names += own
        place = {name: k for k, name in enumerate([*self.names, TARGET])}

        self.blocks = np.zeros((BLOCKS, len(place), len(place)))
        number = {name: k for k, name in enumerate(["", *NUMBERS, TARGET])}
        for cell in cells:
            # The inputs that are not zero in this cell are its levels, times 1 or a number.
            own = [f"{c}={cell[c]}" for c in CATEGORIES if cell[c] != levels[c][0]]
            active = [("intercept", 0), (TARGET, number[TARGET]), *((c, 0) for c in own), *((n, number[n]) for n in NUMBERS)]
            active += [(f"{a}:{b}", 0) for a, b in combinations(own, 2)] + [(f"{c}:{n}", number[n]) for c in own for n in NUMBERS]
            products = np.zeros((len(values), len(values)))
            for (i, j), s in zip(pairs, cell["sums"], strict=True):
                products[i, j] = products[j, i] = s
            at, of = [place[a] for a, _ in active], [n for _, n in active]
            self.blocks[cell["block"]][np.ix_(at, at)] += products[np.ix_(of, of)]

    def fit(self, terms: Iterable[str], blocks: Iterable[int]) -> tuple[np.ndarray, float, int]:
        """(coefficients by place, sum of squared residuals, rank) of least squares on ``terms``."""
        total = self.blocks[list(blocks)].sum(0)
        at = [0, *(k for t in terms for k in self.columns[t])]
        scale = np.sqrt(total.diagonal()[at])
        scale[scale == 0] = 1
        a, b = total[np.ix_(at, at)] / np.outer(scale, scale), total[at, -1] / scale
        sizes, axes = np.linalg.eigh(a)
        axes, sizes = axes[:, sizes > 1e-10 * len(at)], sizes[sizes > 1e-10 * len(at)]
        solved, found = axes @ (axes.T @ b / sizes), np.zeros(len(total))
        found[at] = solved / scale
        return found, max(float(total[-1, -1] - solved @ b), 0.0), len(sizes)

    def r2(self, coefficients: np.ndarray, blocks: Iterable[int]) -> float:
        """1 - SSres / SStot of these ``coefficients`` on ``blocks``."""
        total, apart = self.blocks[list(blocks)].sum(0), coefficients.copy()
        apart[-1] = -1
        spread = total[-1, -1] - total[0, -1] ** 2 / total[0, 0] if total[0, 0] else 0.0
        return float(1 - apart @ total @ apart / spread) if spread > 0 else math.nan


def stepwise_terms(direction: str, score: Callable[[frozenset], float]) -> list[str]:
    """Terms chosen by adding or removing the one that lowers ``score`` most, until none does.

    'forward' only adds, 'backward' only removes, 'both' does either.  An interaction needs
    both its parts in the model.
    """
    chosen = frozenset(TERMS if direction == "backward" else ())
    while True:
        moves = []
        for term in TERMS:
            parts = set(term.split(":")) - {term}
            if term in chosen:
                needed = any(term in t.split(":") for t in chosen - {term})
                if direction != "forward" and not needed:
                    moves.append(chosen - {term})
            elif direction != "backward" and parts <= chosen:
                moves.append(chosen | {term})
        best = min(moves, key=score, default=chosen)
        if not score(best) < score(chosen):
            return [t for t in TERMS if t in chosen]
        chosen = best


def delay_interaction_selection(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Six stepwise searches for a linear model of arrival delay, compared on the same repeated folds.

    Each search runs in one direction under one criterion on 80 % of the flights; R squared
    is given for the rest, and as mean and sd over 5 folds of all flights, repeated 20 times.
    ``chosen`` marks the model with the best mean.  The R squared of every fold and the
    coefficients of the chosen model are written under ``target``.
    """
    target = target or output_path(spark, "delay_interaction_selection")
    flights = unique_flights(spark, folder, [*MAIN, TARGET]).dropna(subset=[TARGET, "dep_delay", "taxi_out"])
    sums = CrossProducts(flights)
    train = sums.blocks[list(TRAINING)].sum(0)
    n, spread = train[0, 0], train[-1, -1] - train[0, -1] ** 2 / max(train[0, 0], 1)

    @lru_cache(None)
    def fitted(terms: frozenset) -> tuple[np.ndarray, float, int]:
        return sums.fit(sorted(terms, key=TERMS.index), TRAINING)

    draw = np.random.default_rng(SEED)
    folds = [(r, f, own) for r in range(REPEATS) for f, own in enumerate(draw.permutation(BLOCKS).reshape(FOLDS, -1).tolist())]

    @lru_cache(None)
    def fold_scores(terms: tuple[str, ...]) -> list[float]:
        return [sums.r2(sums.fit(terms, set(range(BLOCKS)) - set(own))[0], own) for _, _, own in folds]

    rows, scores = [], []
    for direction in ("forward", "backward", "both"):
        for criterion, penalty in (("AIC", 2.0), ("BIC", math.log(max(n, 1)))):

            def score(terms: frozenset, penalty: float = penalty) -> float:
                _, residual, rank = fitted(terms)
                return n * math.log(residual / n) + rank * penalty if residual > EXACT_FIT * spread else -math.inf

            terms = stepwise_terms(direction, score)
            found, _, rank = fitted(frozenset(terms))
            by_fold = fold_scores(tuple(terms))
            scores += [(direction, criterion, r, f, s) for (r, f, _), s in zip(folds, by_fold, strict=True)]
            test = sums.r2(found, set(range(BLOCKS)) - set(TRAINING))
            rows.append([direction, criterion, terms, rank, test, float(np.mean(by_fold)), float(np.std(by_fold, ddof=1))])
    best = max(range(len(rows)), key=lambda k: (rows[k][5], -rows[k][6], -rows[k][3]))
    spark.createDataFrame(scores, "direction string, criterion string, repeat int, fold int, r2 double").write.mode("overwrite").parquet(f"{target}/fold_scores")
    at = [0, *(k for t in rows[best][2] for k in sums.columns[t])]
    weights = [(sums.names[k], float(fitted(frozenset(rows[best][2]))[0][k])) for k in at]
    spark.createDataFrame(weights, "input string, coefficient double").write.mode("overwrite").parquet(f"{target}/coefficients")
    return spark.createDataFrame(
        [(*r, k == best) for k, r in enumerate(rows)],
        "direction string, criterion string, terms array<string>, n_coefficients int, r2_test double, r2_mean double, r2_sd double, chosen boolean",
    )

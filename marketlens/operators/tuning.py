"""Random search of model settings, measured fold by fold."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Candidate:
    number: int
    settings: dict[str, float]
    squares: float = 0.0
    rows: int = 0
    folds: int = 0
    best: bool = field(default=False)

    @property
    def rmse(self) -> float | None:
        return math.sqrt(self.squares / self.rows) if self.rows else None

    def row(self) -> tuple:
        return self.number, json.dumps(self.settings, sort_keys=True), self.folds, self.rmse, self.best


def draw_candidates(ranges: dict[str, tuple[str, float, float]], number: int, seed: int) -> list[Candidate]:
    """Different settings from ``{name: ("uniform" or "log", lowest, highest)}``; the same seed draws the same ones."""
    rng, drawn = random.Random(seed), []
    while len(drawn) < number:
        settings = {name: math.exp(rng.uniform(math.log(low), math.log(high))) if kind == "log" else rng.uniform(low, high)
                    for name, (kind, low, high) in ranges.items()}
        if settings not in drawn:
            drawn.append(settings)
    return [Candidate(i, settings) for i, settings in enumerate(drawn, 1)]


def random_search(data: DataFrame, label: str, folds: Sequence[int], candidates: list[Candidate],
                  fit: Callable[[DataFrame, dict[str, float]], object], keep: float = 0.5) -> list[Candidate]:
    """Measure each candidate on fold after fold with a model fitted on the other folds.

    ``data`` has ``fold``.  After every fold but the last two, only the better half (``keep``)
    of the candidates goes on, so most fits are spent on promising settings.  The best
    has the least error among those measured on all folds, and at equal errors the
    smaller number.
    """
    left = candidates
    for done, fold in enumerate(folds, 1):
        rest, held = data.where(F.col("fold").isin([f for f in folds if f != fold])), data.where(F.col("fold") == fold)
        for candidate in left:
            error = F.col("prediction") - F.col(label)
            scored = fit(rest, candidate.settings).transform(held).agg(F.sum(error * error).alias("squares"), F.count(F.lit(1)).alias("rows")).first()
            candidate.squares += scored["squares"] or 0.0
            candidate.rows += scored["rows"]
            candidate.folds += 1
        if done < len(folds) - 1:
            left = sorted(left, key=lambda c: (c.rmse or 0.0, c.number))[:max(1, math.ceil(keep * len(left)))]
    min(left, key=lambda c: (c.rmse or 0.0, c.number)).best = True
    return candidates

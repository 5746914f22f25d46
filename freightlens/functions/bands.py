"""CASE WHEN helpers that label rows by the first matching rule."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


def first_match(
    rules: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the label of the first rule whose condition is true. Null conditions do not match."""
    expr = None
    for condition, label in rules:
        expr = when(condition, label) if expr is None else expr.when(condition, label)
    return lit(otherwise) if expr is None else expr.otherwise(otherwise)


def label_sort_key(label: Column, ordered_labels: Iterable[str]) -> Column:
    """Return a sort key that follows ``ordered_labels``, with unknown labels last."""
    rules = [(label == name, position) for position, name in enumerate(ordered_labels)]
    return first_match(rules, otherwise=len(rules))


@dataclass(frozen=True)
class Bands:
    """Labelled numeric bins. A value gets the first label for which ``fits(value, limit)`` is true.

    Unmatched values and nulls get the default label, ``rest``.
    """

    limits: Mapping[str, float]
    rest: str
    fits: Callable[[Column, float], Column] = operator.lt

    def label(self, value: Column, unit: int = 1) -> Column:
        """Return the band label for ``value``, with each limit multiplied by ``unit``."""
        rules = [
            (self.fits(value, limit * unit), name)
            for name, limit in self.limits.items()
        ]
        return first_match(rules, self.rest)

    def position(self, label_col: str) -> Column:
        """Return a sort key that orders bands as they are listed in ``limits``."""
        return label_sort_key(col(label_col), self.limits)

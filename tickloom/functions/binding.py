"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, inline, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding ``value`` to a lambda variable so it is evaluated once."""
    return get(transform(array(value), body), 0)


def with_pushdown_barrier(struct_col: Column) -> Column:
    """Expand a struct into columns and block predicate pushdown through them.

    Catalyst inlines a projected expression into every filter that references it. It does not push
    those filters below a generator, so a single-row generator evaluates the struct once per row.
    """
    return inline(array(struct_col))

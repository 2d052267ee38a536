"""Helpers for complex column expressions whose cost must stay linear in the text length."""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A column referenced directly inside a lambda is re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: Iterable[float]) -> Column:
    """Build a single literal array of doubles. Passing a list to `lit` creates one expression per element."""
    return F.lit(np.fromiter(values, np.float64))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of a non-empty array of non-negative integers.

    Appending to an array copies it, so an array of length n is scanned in blocks of size sqrt(n).
    """

    def scan(array: Column, initial: Column) -> Column:
        return F.aggregate(
            array,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        prefixes = F.slice(scan(block_totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 2, F.size(block)),
            )
        )

    def split_into_blocks(array: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(array))).cast("int")
        starts = F.sequence(F.lit(1), F.size(array), block_size)
        return F.transform(starts, lambda start: F.slice(array, start, block_size))

    return let(let(values, split_into_blocks), scan_blocks)

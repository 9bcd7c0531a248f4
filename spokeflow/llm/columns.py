"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK = 128


def text_or_empty() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a large value, for use as a compact grouping or join key."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def exclusive_scan(
    numbers: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """For each element of an integer array, reduce the preceding elements with `merge`, starting from 0.

    Appending one element at a time would copy the result each time, so only one prefix per block is accumulated.
    """

    def scan(values: Column) -> Column:
        def reduce_block(
            block: Column, length: Column | int, initial: Column
        ) -> Column:
            return F.aggregate(
                F.slice(values, block * SCAN_BLOCK + 1, length),
                initial,
                lambda acc, x: merge(acc, x),
            )

        def get_prefix(prefixes: Column, index: Column) -> Column:
            block = (index / SCAN_BLOCK).cast("int")
            return reduce_block(block, index % SCAN_BLOCK, prefixes[block])

        block_prefixes = F.aggregate(
            F.sequence(F.lit(0), (F.size(values) / SCAN_BLOCK).cast("int")),
            F.array(F.lit(0)),
            lambda acc, block: F.array_append(
                acc, reduce_block(block, SCAN_BLOCK, F.element_at(acc, -1))
            ),
        )
        return bind_once(
            block_prefixes,
            lambda prefixes: F.transform(values, lambda _, i: get_prefix(prefixes, i)),
        )

    return bind_once(numbers, scan)

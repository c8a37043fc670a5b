"""Column expressions on texts that several operators share; all run inside Spark's own engine."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"


def words(text: Column | str) -> Column:
    """Runs of anything but ASCII white space, as an array; empty for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used, also inside functions on arrays."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each member of an array of numbers, the sum (or other total, from 0) of those before it.

    Totals are built in blocks, since an array that grows member by member is copied each time.
    """
    size = 128

    def totals(members: Column, own: Callable[[Column], Column]) -> Column:
        return F.aggregate(members, F.array(F.lit(0)), lambda t, m: F.concat(t, F.array(add(F.element_at(t, -1), own(m)))))

    def joined(blocks: Column) -> Column:
        return bound(totals(blocks, lambda b: F.element_at(b, -1)), lambda before: F.flatten(F.transform(
            blocks, lambda b, i: F.transform(F.slice(b, 1, F.size(b) - 1), lambda t: add(t, F.get(before, i))))))

    def cut(whole: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / size).cast("int"))
        return bound(F.transform(numbers, lambda b: totals(F.slice(whole, b * size + 1, F.lit(size)), lambda m: m)), joined)

    return bound(values, lambda whole: F.when(F.size(whole) > 0, cut(whole)).otherwise(F.array().cast("array<int>")))

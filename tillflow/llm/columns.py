"""Small column expressions that the native operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; what lies between is a word.
SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Inside a lambda Spark would otherwise evaluate the expression again for
    every element of the array that the lambda walks over.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    """The words of a text, in order, unchanged."""
    return F.array_remove(F.split(text, SPACE), "")


def only(frame: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The columns that an operator works on, under its own names.

    Further columns of the input are left out, so that none of them can clash
    with a name that the operator makes.
    """
    return frame.select(*[frame[source].alias(name) for name, source in columns.items()])


def computed(frame: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``frame`` with further columns, each computed once for a row.

    Spark may merge a plain projection into the next one and then repeat a costly
    expression for each column that uses it; a generator of one row stays apart.
    """
    made = F.struct(*[column.alias(name) for name, column in columns.items()])
    return frame.select("*", F.inline(F.array(made)))

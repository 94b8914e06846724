"""Array expressions for per-document processing without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive expression is
    bound to a lambda argument instead.
    """
    return transform(array(value), lambda x: func(x))[0]


def first_per_key(values: Column, key_func: Callable[[Column], Column]) -> Column:
    """Deduplicate ``values`` to the first element per key, sorted by key. Null keys are equal."""

    def select_first_elements(elements: Column, entries: Column) -> Column:
        first_entries = F.filter(
            entries,
            lambda entry, i: (i == 0)
            | ~entry["key"].eqNullSafe(get(entries, i - 1)["key"]),
        )
        return transform(first_entries, lambda entry: elements[entry["position"]])

    def build_sorted_index(elements: Column) -> Column:
        return sort_array(
            transform(
                elements,
                lambda element, i: struct(
                    key_func(element).alias("key"), i.alias("position")
                ),
            )
        )

    return let(
        values,
        lambda elements: let(
            build_sorted_index(elements),
            lambda entries: select_first_elements(elements, entries),
        ),
    )


def count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``. Return null for a null array."""
    return array_size(F.filter(values, predicate))


def array_sum(values: Column) -> Column:
    """Sum the non-null integers in ``values``. Return null if there are none."""
    return aggregate(
        array_compact(values),
        lit(None).cast("long"),
        lambda acc, x: coalesce(acc, lit(0)) + x,
    )

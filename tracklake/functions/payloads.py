"""Accessors for a playlist fetch's ``payload`` that allow nested column pruning."""

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, col


def item_values(path: str) -> Column:
    """Select one nested field, such as ``track.id``, from every item in playlist order."""
    return col(f"payload.items.{path}")


def item_fields(**paths: str) -> Column:
    """Project each item to the given nested fields, aliased by their keyword names."""
    return arrays_zip(*[item_values(path).alias(name) for name, path in paths.items()])


def has_items() -> Column:
    """Check whether the fetch returned an items array, even an empty one."""
    return item_values("track.id").isNotNull()

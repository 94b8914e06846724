"""Encode and decode snapshot documents: JSON objects that map playlist names to payloads."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    from_json,
    length,
    lit,
    map_keys,
    substring,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import MapType

from tracklake.schemas import LINK_KEY, SNAPSHOT_DOCUMENT, TEXT, payload_schema, struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Last key of the validation wrapper object. Randomized so that an input body cannot spoof it.
_END_SENTINEL = f"end_{uuid4().hex}"


def encode_member(name: Column, payload: Column) -> Column:
    """Serialize one ``"name":{...}`` document member as JSON, including null fields."""
    name_array_json = to_json(array(name))
    quoted_name = substring(name_array_json, 2, length(name_array_json) - 2)
    return concat(
        quoted_name, lit(":"), to_json(payload, {"ignoreNullFields": "false"})
    )


def encode_document(members: Column) -> Column:
    """Build a JSON object from an array of encoded members, preserving their order."""
    return concat(lit("{"), concat_ws(",", members), lit("}"))


def decode_document(
    body: Column, link_key: str = LINK_KEY, validated: bool = False
) -> Column:
    """Parse ``body`` into a map of playlist name to payload, in document order.

    Links are read from ``link_key``. The result is null unless the body is one complete JSON object.
    A non-object payload becomes null, like a failed API call, without affecting other playlists.

    Set ``validated`` to skip validation when the body is known to pass :func:`is_json_object`.
    """
    schema = payload_schema(link_key)
    per_member_fallback = transform_values(
        from_json(body, "map<string,string>"),
        lambda _, member: from_json(member, schema),
    )
    document = coalesce(from_json(body, MapType(TEXT, schema)), per_member_fallback)
    if not validated:
        document = when(is_json_object(body), document)
    return document.cast(SNAPSHOT_DOCUMENT)


def is_json_object(body: Column) -> Column:
    """Check whether ``body`` is exactly one JSON object, without decoding its contents.

    ``from_json`` alone ignores trailing text, so the body is wrapped in an outer object that ends
    with a sentinel key. The parser only reaches the sentinel if everything before it is well formed,
    and the body must not add any keys to the wrapper.
    """
    wrapped_body = concat(lit('{"document":'), body, lit(f',"{_END_SENTINEL}":{{}}}}'))
    keys = map_keys(
        from_json(
            wrapped_body,
            MapType(TEXT, struct(**{_END_SENTINEL: TEXT})),
            _STRICT_JSON_OPTIONS,
        )
    )
    return body.rlike(r"\A\s*\{") & keys.eqNullSafe(lit(["document", _END_SENTINEL]))


def parse_error_reason(body: Column) -> Column:
    """Classify why :func:`decode_document` returned null for ``body``."""
    return (
        when(body.rlike(r"\A\s*\z"), "empty_body")
        .when(body.rlike(r"\A\s*\{"), "malformed_json")
        .otherwise("not_an_object")
    )

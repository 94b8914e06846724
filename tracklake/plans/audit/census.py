"""Profile the fields in raw snapshots to detect schema drift in the music service's responses."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, make_valid_utf8, to_date

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_fields(raw_snapshots: DataFrame) -> DataFrame:
    """Return value count, snapshot count and first-seen date per day, payload path and JSON type.

    The payload root is ``$``; an object member appends ``.name`` and an array element ``[]``. A
    fixed schema cannot capture unknown fields, so each document is traversed once and reduced to
    counts.
    """

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count each document's values by path and JSON type.

        Nested so that it is pickled by value and executors do not need the package installed.
        """

        def parse_payloads(body: str) -> list:
            try:
                # parse_constant=int deliberately rejects NaN and Infinity, which are invalid JSON.
                document = json.loads(body, parse_int=float, parse_constant=int)
            except (ValueError, RecursionError):
                return []
            return list(document.values()) if isinstance(document, dict) else []

        for row in (row for batch in batches for row in batch.to_struct_array()):
            counts = Counter()
            stack = [("$", payload) for payload in parse_payloads(row["body"].as_py())]
            while stack:
                path, value = stack.pop()
                counts[path, _JSON_TYPES[type(value)]] += 1
                if isinstance(value, dict):
                    stack += [
                        (f"{path}.{name}", member) for name, member in value.items()
                    ]
                elif isinstance(value, list):
                    stack += [(f"{path}[]", element) for element in value]
            if counts:
                yield pa.record_batch(
                    {
                        "snapshot_date": pa.repeat(row["snapshot_date"], len(counts)),
                        "path": [
                            path.encode(errors="replace").decode() for path, _ in counts
                        ],
                        "json_type": [json_type for _, json_type in counts],
                        "value_count": list(counts.values()),
                    }
                )

    documents = raw_snapshots.select(
        to_date("snapshot_at").alias("snapshot_date"),
        make_valid_utf8("body").alias("body"),
    )
    schema = "snapshot_date date, path string, json_type string, value_count long"
    first_seen = F.min("snapshot_date").over(Window.partitionBy("path", "json_type"))
    return (
        documents.mapInArrow(count_fields, schema)
        .groupBy("snapshot_date", "path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            count("*").alias("snapshot_count"),
        )
        .withColumn("first_seen", first_seen)
    )

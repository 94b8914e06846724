"""Exact substring deduplication using suffix arrays.

A window is a substring of ``length`` bytes. The suffix array of a full corpus does not fit in one
task, so windows are first partitioned such that identical windows land in the same group:

1. Each window is keyed by a core, a long substring selected from its content alone. Adjacent
   windows usually share the same core, and together form a segment.
2. Only core and segment hashes are shuffled. A core that occurs once cannot be part of a repeat,
   and identical segments are deduplicated.
3. When different segments share a core, their bytes are fetched and concatenated, with the core
   encoded as a single symbol. Identical windows are adjacent in the resulting suffix array.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tracklake.llm.documents import (
    DOC_KEY_SCHEMA,
    doc_key,
    semi_join_documents,
    text_bytes,
)
from tracklake.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from tracklake.llm.suffix_array import build_suffix_array
from tracklake.llm.tasks import (
    Batches,
    iter_blocks,
    partition_by_keys,
    iter_groups,
    map_batches,
)
from tracklake.llm.words import GOLDEN_RATIO_64, sliding_uint64_windows
from tracklake.operators.frames import union_all
from tracklake.operators.joins import broadcast_if_small
from tracklake.sources.scratch import materialize

MIN_LENGTH = 16

_BLOCK_BYTES = 16 * 1024 * 1024
_WINDOW_BATCH_SIZE = 1 << 18
# Enough segments to amortize the setup cost of a suffix array while still fitting in the CPU cache.
_SEGMENTS_PER_ARRAY = 48
# Number of longer cores that the windows of a skewed core are split across.
_FAN_OUT = 12

_SEGMENT_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, start int, windows int, before int, core long, content long, "
    "copied boolean, contested boolean, role int"
)
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, end long"

# A segment's role within its block: representative of its core, of its content, or of neither.
_FOR_CORE, _FOR_CONTENT, _FOR_ITSELF = range(3)


class _WindowGeometry(NamedTuple):
    """Window dimensions: ``length`` bytes in total, ``slack`` of them outside the core."""

    length: int
    slack: int

    @property
    def core(self) -> int:
        return self.length - self.slack


def remove_repeats(
    documents: DataFrame, length: int = 400, max_group: int = 2_000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Each output row has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end``)
    and the ``kept`` bytes, which may begin or end inside a UTF-8 character. All occurrences are
    removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Null, empty and short texts are left unchanged. Duplicate rows count as repeats.

    ``max_group`` caps the segments per core in a suffix array and does not affect the result.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    geometry = _WindowGeometry(length, slack=length // 3)
    shared_segments = materialize(_find_shared_segments(documents, geometry))
    end = col("start").cast("long") + col("windows") + (length - 1)
    duplicate_spans = _select_duplicate_segments(shared_segments).select(
        "doc", "start", end.alias("end")
    )
    candidates = _with_flanks(shared_segments.where("contested"), documents, geometry)
    spans = _merge_spans(
        union_all(
            [duplicate_spans, *_find_repeated_spans(candidates, geometry, max_group)]
        )
    )

    texts = documents.select(doc_key(), text_bytes())
    with_spans = texts.join(broadcast_if_small(materialize(spans)), "doc", "left")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    empty_spans = array().cast(spans.schema["spans"].dataType)
    with_spans = with_spans.select(
        "doc.doc_id", "text", coalesce("spans", empty_spans).alias("spans")
    )
    return map_batches(with_spans, _cut_out, schema)


def _find_shared_segments(documents: DataFrame, geometry: _WindowGeometry) -> DataFrame:
    """Return duplicate segments (``copied``) and distinct segments sharing a core (``contested``).

    Each block is pre-aggregated locally to one representative per core. Only representatives are
    compared, so even a very frequent core puts just one row per block in its window partition.
    """
    texts = documents.select(doc_key(), text_bytes())
    segments = map_batches(texts, _find_segments, _SEGMENT_SCHEMA, geometry)
    salt = when(col("role") != _FOR_CORE, xxhash64("doc", "start", "role"))
    window_spec = Window.partitionBy("core", "apart").orderBy("content")
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content = col("content")
    matches_previous = content.eqNullSafe(lag(content).over(window_spec))
    matches_next = content.eqNullSafe(lead(content).over(window_spec))
    has_variants = F.min(content).over(full_frame) != F.max(content).over(full_frame)
    flags = {
        "copied": col("copied") | matches_previous | matches_next,
        "contested": (has_variants | F.max("contested").over(full_frame))
        & ~matches_previous,
    }
    return (
        segments.withColumn("apart", salt)
        .withColumns(flags)
        .where(col("copied") | col("contested"))
        .drop("content", "role", "apart")
    )


def _select_duplicate_segments(segments: DataFrame) -> DataFrame:
    """Return ``doc``, ``start`` and ``windows`` for the shared segments that are exact duplicates.

    A segment of a duplicate row can be a representative in one block but not in another. The two
    are then never compared, but both are flagged ``contested``, so their position appears twice.
    """
    position_cols = ["doc", "start", "windows"]
    counts = segments.where(~col("copied")).groupBy(*position_cols).count()
    duplicates = counts.where(col("count") > 1)
    return union_all(
        [
            segments.where("copied").select(*position_cols),
            duplicates.select(*position_cols),
        ]
    )


def _find_segments(batches: Batches, geometry: _WindowGeometry) -> Batches:
    for block in map(_limit_duplicate_rows, iter_blocks(batches, size=_BLOCK_BYTES)):
        chunks = [
            (row_idx, *_segment_text(text, offset, geometry))
            for row_idx, text in enumerate(block["text"].to_pylist())
            for offset in range(0, len(text) - geometry.length + 1, _WINDOW_BATCH_SIZE)
        ]
        if not chunks:
            continue
        chunk_rows, *columns = zip(*chunks, strict=True)
        row_idx = np.repeat(chunk_rows, [len(starts) for starts in columns[0]])
        start, window_counts, core_offsets, core_hashes, content_hashes = map(
            np.concatenate, columns
        )

        _, unique_idx, content_inverse, content_counts = np.unique(
            content_hashes, True, True, True
        )
        _, representatives, core_inverse, variant_counts = np.unique(
            core_hashes[unique_idx], True, True, True
        )
        role = np.full(len(row_idx), _FOR_ITSELF, np.int32)
        role[unique_idx], role[unique_idx[representatives]] = _FOR_CONTENT, _FOR_CORE
        has_variants = np.zeros(len(row_idx), bool)
        has_variants[unique_idx] = variant_counts[core_inverse] > 1

        # Periodic text yields one segment per period, so merge adjacent non-representative copies.
        is_duplicate = role == _FOR_ITSELF
        continues_run = is_duplicate[1:] & is_duplicate[:-1] & (np.diff(row_idx) == 0)
        run_starts = np.flatnonzero(~np.append(False, continues_run))
        yield pa.record_batch(
            {
                "doc": block["doc"].take(row_idx[run_starts]),
                "start": start[run_starts].astype(np.int32),
                "windows": np.add.reduceat(window_counts, run_starts).astype(np.int32),
                "before": core_offsets[run_starts].astype(np.int32),
                "core": core_hashes[run_starts],
                "content": content_hashes[run_starts],
                "copied": content_counts[content_inverse[run_starts]] > 1,
                "contested": has_variants[run_starts],
                "role": role[run_starts],
            }
        )


def _limit_duplicate_rows(block: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two rows per document key. Spans are computed per key, so more are redundant."""
    doc_keys = pa.Table.from_struct_array(block["doc"]).to_pandas(
        types_mapper=pd.ArrowDtype
    )
    occurrence_idx = doc_keys.groupby(list(doc_keys), dropna=False).cumcount()
    return block.filter(occurrence_idx.to_numpy() < 2)


def _segment_text(
    text: bytes, offset: int, geometry: _WindowGeometry
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, window count, core offset, core hash and content hash.

    A window's core starts at its minimizer: the position where the next eight bytes have the
    smallest hash. Ties go to the leftmost position.
    """
    text = text[offset : offset + _WINDOW_BATCH_SIZE + geometry.length - 1]
    num_positions = len(text) - geometry.core + 1
    minimizers = (
        (sliding_uint64_windows(text)[:num_positions] * GOLDEN_RATIO_64) >> 32 << 32
    )
    minimizers |= np.arange(num_positions, dtype=np.uint64)
    covered = 1
    while covered <= geometry.slack:
        step = min(covered, geometry.slack + 1 - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    def hash_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        bounds = zip(starts.tolist(), ends.tolist(), strict=True)
        digests = [xxh3_64_intdigest(text[start:end]) for start, end in bounds]
        return np.array(digests, np.uint64).view(np.int64)

    starts = find_run_starts(minimizers)
    window_counts = np.diff(starts, append=len(minimizers))
    core_starts = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    content_hashes = hash_ranges(starts, starts + window_counts + geometry.length - 1)
    return (
        offset + starts,
        window_counts,
        core_starts - starts,
        hash_ranges(core_starts, core_starts + geometry.core),
        content_hashes,
    )


def _with_flanks(
    segments: DataFrame, documents: DataFrame, geometry: _WindowGeometry
) -> DataFrame:
    """Add a ``flanks`` column: each segment's bytes before and after its core, concatenated."""
    positions = collect_set(struct("start", "windows", "before", "core")).alias(
        "places"
    )
    texts = (
        semi_join_documents(documents, segments)
        .select(doc_key(), text_bytes())
        .distinct()
    )

    def add_flanks(segment: Column) -> Column:
        right_length = segment.windows - 1 + geometry.slack - segment.before
        left = substring("text", segment.start + 1, segment.before)
        right = substring(
            "text", segment.start + segment.before + geometry.core + 1, right_length
        )
        return segment.withField("flanks", concat(left, right))

    joined = texts.join(segments.groupBy("doc").agg(positions), "doc")
    return joined.select("doc", inline(transform("places", add_flanks)))


def _find_repeated_spans(
    segments: DataFrame, geometry: _WindowGeometry, max_group: int
) -> list[DataFrame]:
    """Return the spans of repeated windows in ``segments``, handling skewed cores.

    A core with more than ``max_group`` segments is extended recursively to split its group. If it
    is still skewed once it covers the whole window, that window is a repeat.
    """
    segments = materialize(segments)
    counts = segments.groupBy("core").count()
    skewed_cores = materialize(counts.where(col("count") > max_group).select("core"))
    skewed_spans = []
    if not skewed_cores.isEmpty():
        skewed_cores = broadcast_if_small(skewed_cores)
        skewed_segments = segments.join(skewed_cores, "core", "left_semi")
        segments = segments.join(skewed_cores, "core", "left_anti")
        if geometry.slack:
            next_geometry = geometry._replace(slack=geometry.slack // _FAN_OUT)
            skewed_spans = _find_repeated_spans(
                _extend_cores(skewed_segments, geometry, next_geometry),
                next_geometry,
                max_group,
            )
        else:
            skewed_spans = [
                skewed_segments.select(
                    "doc", "start", (col("start") + geometry.length).alias("end")
                )
            ]
    return [
        *skewed_spans,
        map_batches(
            partition_by_keys(segments, "core"), _match_windows, _SPAN_SCHEMA, geometry
        ),
    ]


def _extend_cores(
    segments: DataFrame, old: _WindowGeometry, new: _WindowGeometry
) -> DataFrame:
    """Split segments into bands by the offset of the core within each window.

    Windows with offsets from ``base_offset`` to ``base_offset + new.slack`` overlap by more than
    the old core, and the extra bytes become part of the new core.
    """
    band_width = new.slack + 1
    core_offset = col("before")
    last_offset = col("before") - col("windows") + 1
    bands = sequence(
        floor(last_offset / band_width).cast("int"),
        floor(core_offset / band_width).cast("int"),
    )
    base_offset = least(col("band") * band_width, lit(old.slack - new.slack))
    max_offset = least(col("band") * band_width + new.slack, core_offset)
    min_offset = greatest(col("band") * band_width, last_offset)
    extra_length = old.slack - new.slack
    left = substring("flanks", core_offset - max_offset + 1, max_offset - base_offset)
    middle = substring("flanks", core_offset - base_offset + 1, lit(extra_length))
    right = substring(
        "flanks",
        core_offset - base_offset + extra_length + 1,
        base_offset + new.slack - min_offset,
    )
    return segments.withColumn("band", explode(bands)).select(
        "doc",
        (col("start") + core_offset - max_offset).alias("start"),
        (max_offset - min_offset + 1).alias("windows"),
        (max_offset - base_offset).alias("before"),
        xxhash64("core", "band", middle).alias("core"),
        concat(left, right).alias("flanks"),
    )


def _match_windows(batches: Batches, geometry: _WindowGeometry) -> Batches:
    """Build a suffix array for a few cores at a time and yield the spans of repeated windows."""
    for segments in iter_groups(batches, "core", min_rows=_SEGMENTS_PER_ARRAY):
        flanks = segments["flanks"].to_pylist()
        flank_starts = lengths_to_offsets([len(flank) for flank in flanks])[:-1]
        _, core_ids = np.unique(segments["core"].to_numpy(), return_inverse=True)
        symbols = np.frombuffer(b"".join(flanks), np.uint8).astype(np.int32)
        symbols = np.insert(
            symbols, flank_starts + segments["before"].to_numpy(), 256 + core_ids
        )

        window_counts = segments["windows"].to_numpy()
        positions = concat_ranges(flank_starts + np.arange(len(flanks)), window_counts)
        suffixes = build_suffix_array(symbols)
        sorted_positions = suffixes[np.isin(suffixes, positions, kind="table")]
        contents = sliding_window_view(symbols, geometry.slack + 1)[sorted_positions]
        is_match = (contents[1:] == contents[:-1]).all(axis=1)
        repeated = np.flatnonzero(
            np.isin(
                positions,
                [sorted_positions[1:][is_match], sorted_positions[:-1][is_match]],
            )
        )

        segment_idx = parent_indices(window_counts)[repeated]
        starts = concat_ranges(segments["start"].to_numpy(), window_counts)[repeated]
        run_starts = find_run_starts(repeated - np.arange(len(repeated)) + segment_idx)
        ends = (
            starts[run_starts]
            + np.diff(run_starts, append=len(repeated))
            + geometry.length
            - 1
        )
        yield pa.record_batch(
            {
                "doc": segments["doc"].take(segment_idx[run_starts]),
                "start": starts[run_starts],
                "end": ends,
            }
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` and collect them into a sorted array per document."""
    window_spec = Window.partitionBy("doc").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("gap", col("start") > previous_max_end)
        .withColumn("run", count_if("gap").over(window_spec))
        .groupBy("doc", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _cut_out(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        texts, cleaned_texts = block["text"].to_pylist(), []
        for text, spans in zip(texts, block["spans"].to_pylist(), strict=True):
            starts = [0, *(span["end"] for span in spans)]
            ends = [*(span["start"] for span in spans), len(text)]
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(starts, ends, strict=True)
                )
            )
        sizes = [len(text) for text in texts]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": sizes,
                "spans": block["spans"],
                "kept": cleaned_texts,
            }
        )

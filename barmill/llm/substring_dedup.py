"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A *window* is ``min_length`` consecutive bytes of a text, and its *anchor* (minimizer) is the
smallest hash of the shorter substrings inside it. Equal windows have equal anchors, so sharding
the corpus by anchor always sends them to the same shard:

1. Split texts into *segments*, runs of windows with the same anchor, storing only their positions.
2. Discard segments whose anchor occurs once, as they cannot repeat. Fetch and deduplicate the rest.
3. Build one suffix array per shard, in which equal windows are adjacent.
4. If an anchor's segments exceed the shard size, split them recursively with longer anchors.

Anchors are used only for partitioning. Windows are compared by their actual bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm import arrays, frames
from barmill.llm.suffix_arrays import sort_by_grouping

SHARD_BYTES = 2**20

_CHUNK_BYTES = 2**16
_MAX_SEGMENT_WINDOWS = 1024
_MAX_PHRASE_BYTES = 64
_SEGMENTS_SCHEMA = (
    "array<struct<start bigint, length bigint, anchor bigint, periodic boolean>>"
)
_SPANS_SCHEMA = "array<struct<start bigint, end bigint>>"


def with_repeats_removed(
    documents: DataFrame,
    text_col: str = "text",
    min_length: int = 400,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``removed_spans`` (repeated UTF-8 byte ranges) and ``kept_bytes`` (the remaining bytes).

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs at another
    position, in the same or another row, even if the two overlap. Every occurrence is removed, so
    duplicate texts are emptied unless they are shorter than ``min_length``. Spans are maximal,
    sorted and end-exclusive. They may split a multi-byte character; use ``make_valid_utf8`` to
    convert the remaining bytes back to text.

    Null text is treated as empty, ids are ignored, and texts are never truncated. Empty input
    returns no rows.
    """
    content = frames.encode_utf8(text_col)
    key = frames.content_hash(content)
    texts = documents.select(
        key.alias("key"), content.alias("content"), F.lit(1).alias("copies")
    )
    spans_by_key = (
        _find_repeated_ranges(texts, min_length, max(min_length // 3, 1), shard_bytes)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
        .select("key", frames.let(F.col("ranges"), _merge_ranges).alias("spans"))
    )
    temp_col = frames.temp_column_name()
    spans = F.coalesce(temp_col, F.array().cast(_SPANS_SCHEMA))
    kept_bytes = frames.let(content, lambda data: _remove_spans(data, spans))
    spans_by_key = frames.broadcast_if_small(
        frames.store(spans_by_key), 32 * F.size("spans") + 128
    )
    joined = frames.with_lookup(documents, key, spans_by_key, temp_col)
    return joined.withColumns({"removed_spans": spans, "kept_bytes": kept_bytes}).drop(
        temp_col
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor: int, shard_bytes: int
) -> DataFrame:
    """Return (key, start, end) for each run of repeated windows in (key, content, copies) rows."""
    occurrences = frames.store(_find_candidate_segments(texts, window, anchor))
    segments = frames.store(
        occurrences.groupBy(F.col("segment_key").alias("key"), "anchor").agg(
            F.first("content").alias("content"), F.sum("copies").alias("copies")
        )
    )
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum(F.length("content")).alias("size")
    )
    total_bytes, max_bytes = anchor_sizes.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()

    def find_repeats_by_shard(df: DataFrame) -> DataFrame:
        shard = F.pmod(
            F.xxhash64("anchor"), F.lit(total_bytes // shard_bytes + 1)
        ).alias("shard")
        shards = df.select(shard, "key", "content", "copies").groupBy("shard")
        schema = "key binary, start bigint, end bigint"
        return shards.applyInArrow(
            lambda table: _find_repeats_in_shard(table, window), schema
        )

    if max_bytes <= shard_bytes or anchor == window:
        repeats = find_repeats_by_shard(segments)
    else:
        skewed_anchors = frames.store(anchor_sizes.filter(F.col("size") > shard_bytes))
        skewed_segments = segments.join(skewed_anchors, "anchor", "left_semi").drop(
            "anchor"
        )
        repeats = find_repeats_by_shard(
            segments.join(skewed_anchors, "anchor", "left_anti")
        ).union(
            _find_repeated_ranges(
                skewed_segments, window, window - (window - anchor) // 6, shard_bytes
            )
        )
    start, end = (F.col("offset") + F.col(bound) for bound in ("start", "end"))
    return occurrences.join(
        repeats.withColumnRenamed("key", "segment_key"), "segment_key"
    ).select("key", start.alias("start"), end.alias("end"))


def _find_candidate_segments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return the segments of each distinct text whose anchor occurs more than once in the input."""
    segment_udf = frames.chunked_udf(
        partial(_split_into_segments, window, anchor), _SEGMENTS_SCHEMA, _CHUNK_BYTES
    )
    texts = texts.filter(F.length("content") >= window)
    positions = frames.store(
        texts.select("key", "copies", F.inline_outer(segment_udf("content")))
    )
    repeated_anchors = frames.store(
        positions.groupBy("anchor")
        .agg(((F.sum("copies") > 1) | F.bool_or("periodic")).alias("recurs"))
        .filter("recurs")
    )
    candidates = (
        positions.join(repeated_anchors, "anchor", "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "length", "anchor")).alias("places"))
    )

    def extract_segment(position: Column) -> Column:
        content = F.col("content").substr(position["start"] + 1, position["length"])
        return F.struct(position["start"], position["anchor"], content)

    return (
        texts.groupBy("key")
        .agg(F.first("content").alias("content"), F.sum("copies").alias("copies"))
        .join(candidates, "key")
        .select("key", "copies", F.inline(F.transform("places", extract_segment)))
        .toDF("key", "copies", "offset", "anchor", "content")
        .withColumn("segment_key", frames.content_hash(F.col("content")))
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""
    opening = F.filter(
        ranges, lambda span, i: (i == 0) | (F.get(ranges, i - 1).end < span.start)
    )
    closing = F.filter(
        ranges,
        lambda span, i: (i == F.size(ranges) - 1)
        | (span.end < F.get(ranges, i + 1).start),
    )
    return F.zip_with(opening, closing, lambda a, b: F.struct(a.start, b.end)).cast(
        _SPANS_SCHEMA
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(data).cast("bigint"))
    gaps = F.zip_with(
        starts, ends, lambda start, end: data.substr(start + 1, end - start)
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")


def _split_into_segments(window: int, anchor: int, texts: pa.Array) -> pa.ListArray:
    """Split each text into segments. Only ``periodic`` segments can contain a window twice."""
    data, offsets = arrays.flatten_binary(texts)
    valid_mask = _valid_window_mask(offsets, window)
    hashes = _rolling_hashes(np.pad(data, (0, window)), anchor)
    anchors = _rolling_minima(hashes, window - anchor + 1)[: len(data)]

    is_start = arrays.run_start_mask(anchors) | arrays.run_start_mask(valid_mask)
    is_start[offsets[offsets < len(data)]] = True
    run_offsets = np.append(np.flatnonzero(is_start), len(data))
    for long_run in np.flatnonzero(np.diff(run_offsets) > _MAX_SEGMENT_WINDOWS):
        is_start[
            run_offsets[long_run] : run_offsets[long_run + 1] : _MAX_SEGMENT_WINDOWS
        ] = True
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(data)) + window - 1
    # If a segment continues after its anchor leaves the window, the anchor must occur in it again.
    anchor_repeats = (hashes[: len(data)] == anchors) & ~np.roll(is_start, -1)
    is_periodic = np.logical_or.reduceat(anchor_repeats, starts)

    is_valid = valid_mask[starts]
    starts = starts[is_valid]
    row_indices = arrays.find_parent_indices(offsets, starts)
    segments = arrays.build_struct_array(
        start=starts - offsets[row_indices],
        length=lengths[is_valid],
        anchor=anchors[starts].view(np.int64),
        periodic=is_periodic[is_valid],
    )
    return arrays.build_list_array(row_indices, len(texts), segments)


def _find_repeats_in_shard(segments: pa.Table, window: int) -> pa.Table:
    data, offsets = arrays.flatten_binary(segments["content"].combine_chunks())
    valid_mask = _valid_window_mask(offsets, window)
    is_duplicate = np.repeat(segments["copies"].to_numpy() > 1, np.diff(offsets))
    starts = np.flatnonzero(
        _repeated_window_mask(data, valid_mask, window) | (valid_mask & is_duplicate)
    )
    row_indices = arrays.find_parent_indices(offsets, starts)
    is_run_start = arrays.run_start_mask(
        starts - np.arange(len(starts))
    ) | arrays.run_start_mask(row_indices)
    is_run_end = np.roll(is_run_start, -1)
    starts = starts - offsets[row_indices]
    keys = segments["key"].take(row_indices[is_run_start])
    return pa.table(
        {"key": keys, "start": starts[is_run_start], "end": starts[is_run_end] + window}
    )


def _repeated_window_mask(
    data: np.ndarray, valid_mask: np.ndarray, window: int
) -> np.ndarray:
    """Flag the positions in ``valid_mask`` whose window also occurs at another valid position.

    The suffix array contains only suffixes at phrase starts. A window consists of ``lead_len``
    bytes before its first phrase start, followed by a prefix of that suffix. Equal windows match
    on both parts.
    """
    padded = np.pad(data, (0, 2 * window))
    starts, phrase_ranks = _split_and_rank_phrases(padded, len(data), window)
    order = sort_by_grouping(phrase_ranks)
    suffixes = starts[order]
    phrase_gaps = np.diff(starts, prepend=-1)[order]
    lcp = _compute_lcp_array(padded, suffixes, window)

    is_repeated = np.zeros(len(data), bool)
    candidates = np.flatnonzero(
        np.maximum(lcp, np.roll(lcp, -1)) + phrase_gaps > window
    )
    lead_ids = np.zeros(len(candidates), np.int64)
    lead_len = 0
    while len(candidates):
        tail_ids = np.cumsum(lcp < window - lead_len)[candidates]
        positions = suffixes[candidates] - lead_len
        is_valid = valid_mask[positions]
        window_ids = _factorize((lead_ids * (len(suffixes) + 1) + tail_ids)[is_valid])
        is_repeated[positions[is_valid]] = np.bincount(window_ids)[window_ids] > 1
        lead_len += 1
        can_extend = phrase_gaps[candidates] > lead_len
        candidates = candidates[can_extend]
        lead_ids = _factorize(
            256 * lead_ids[can_extend] + data[positions[can_extend] - 1]
        )
    return is_repeated


def _split_and_rank_phrases(
    padded: np.ndarray, size: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase start offsets and ranks. Rank suffixes sort in the same order as byte suffixes.

    A phrase starts wherever the minimum of the next ``max_gap + 1`` hashes is the first or last of
    them. This depends only on the following bytes and occurs at least every ``max_gap`` bytes. See
    Kempa and Kociumaka, "String Synchronizing Sets" (2019).
    """
    max_gap = min(_MAX_PHRASE_BYTES, window // 3)
    ngram_size = min(8, max(window // 3, 1))
    hashes = _rolling_hashes(padded, ngram_size)
    min_hashes = _rolling_minima(hashes, max_gap + 1)[:size]
    starts = np.flatnonzero(
        (min_hashes == hashes[:size]) | (min_hashes == hashes[max_gap:][:size])
    )
    # Include the bytes that determine each phrase's end, so that no phrase is a prefix of another.
    ends = np.append(starts[1:], size)[: len(starts)] + max_gap + ngram_size
    content = padded.tobytes()
    phrases = [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return (
        starts,
        pc.rank(pa.array(phrases, pa.large_binary()), tiebreaker="dense").to_numpy(),
    )


def _compute_lcp_array(
    padded: np.ndarray, suffixes: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``limit``."""
    prefixes = sliding_window_view(padded, limit)
    lcp = np.zeros(len(suffixes), np.int64)
    batch_size = SHARD_BYTES // limit + 1
    for start in range(1, len(suffixes), batch_size):
        batch = prefixes[suffixes[start - 1 : start + batch_size]]
        mismatches = batch[1:] != batch[:-1]
        lcp[start : start + batch_size] = np.where(
            mismatches.any(1), mismatches.argmax(1), limit
        )
    return lcp


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as dense integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _valid_window_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Flag the positions whose window does not extend past the end of its text."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - window + 1, 0)
    run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        left = hashes[:-step] * 0x9E3779B97F4A7C15
        hashes = (left ^ (left >> 29)) + hashes[step:]
        covered = covered + step
    return hashes


def _rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values

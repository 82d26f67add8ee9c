"""Detect verbatim overlap between training documents and benchmark items using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary searches it for every suffix of every item. The benchmark is broadcast in blocks of bounded
size, so the corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A
*window* is ``window`` consecutive words of an item, or all words of a shorter item.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm import arrays, frames
from barmill.llm.suffix_arrays import SEPARATOR, sort_by_doubling

SHARD_BYTES = 5 * 2**20
BENCHMARK_BLOCK_BYTES = 16 * 2**20

# Maps word bytes to lowercase and all other bytes to zero.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)
_OVERLAP_SCHEMA = (
    "n_words bigint, item_ids array<string>, "
    "matches array<struct<start bigint, length bigint, item_id string, item_start bigint>>"
)


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    * ``n_words`` and ``n_hit``: the word count, and the number of words in a matching window.
    * ``item_ids``: the distinct ids of the items with a matching window, sorted as strings.
    * ``matches``: the maximal verbatim matches that contain a window. Each has a ``start`` and
      ``length`` in words, the ``item_id`` of a matching item, and its offset there, ``item_start``.
    * ``contaminated``: whether ``n_hit`` is nonzero and at least ``min_hit_percent`` of all words.

    Null or empty text has no words in either input. A null ``item_id`` becomes the empty string.
    Rows are evaluated independently, so duplicate rows and document ids have no effect. Texts are
    never truncated, and an empty benchmark produces no matches.
    """
    df, overlap_col = _with_matches(documents, benchmark, text_col, window, block_bytes)
    return frames.with_struct_fields(
        df, _verdict(F.col(overlap_col), min_hit_percent)
    ).drop(overlap_col)


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Drop rows that ``with_benchmark_overlap`` flags as contaminated; leave the rest unchanged."""
    df, overlap_col = _with_matches(
        documents, benchmark, text_col, window, BENCHMARK_BLOCK_BYTES
    )
    return df.filter(
        ~_verdict(F.col(overlap_col), min_hit_percent)["contaminated"]
    ).drop(overlap_col)


def _with_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str,
    window: int,
    block_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a temporary ``_OVERLAP_SCHEMA`` column and return the DataFrame and the column name."""
    items_df = benchmark.select(
        frames.null_to_empty(F.col("item_id").cast("string")).alias("item_id"),
        frames.encode_utf8("text").alias("text"),
    )
    total_bytes = (
        items_df.agg(F.sum(F.length("text") + F.octet_length("item_id"))).first()[0]
        or 0
    )
    block_count = total_bytes // block_bytes + 1
    overlap_col = frames.temp_column_name()
    for block_idx in range(block_count):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count)) == block_idx
        )
        overlap = _find_matches(
            documents, _Items.of(block_df.toArrow(), window), text_col
        )
        if block_idx:
            documents = frames.store(documents)
            overlap = _merge_matches(F.col(overlap_col), overlap)
        documents = documents.withColumn(overlap_col, overlap)
    return documents, overlap_col


def _find_matches(documents: DataFrame, items: "_Items", text_col: str) -> Column:
    broadcast_items = frames.share(documents.sparkSession, items)
    search_udf = frames.chunked_udf(
        lambda texts: _search_shard(texts, broadcast_items.value),
        _OVERLAP_SCHEMA,
        SHARD_BYTES,
    )
    return search_udf(frames.encode_utf8(text_col))


def _merge_matches(left: Column, right: Column) -> Column:
    merged = (
        F.concat(left[field], right[field]).alias(field)
        for field in ("item_ids", "matches")
    )
    return F.struct(left["n_words"].alias("n_words"), *merged)


def _verdict(overlap: Column, min_hit_percent: int) -> Column:
    def add_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        covered_words = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(covered_words.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("bigint")
    matches = F.sort_array(overlap["matches"])
    n_hit = F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("end")), add_coverage
    )["words"]
    return F.struct(
        overlap["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(F.array_distinct(overlap["item_ids"])).alias("item_ids"),
        matches.alias("matches"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * overlap["n_words"])).alias(
            "contaminated"
        ),
    )


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items as one sequence of word ids, with a separator after each item."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    suffixes: np.ndarray
    bounds: np.ndarray
    window_at: np.ndarray

    @staticmethod
    def of(items: pa.Table, window: int) -> "_Items":
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words, counts = _split_words(items["text"].combine_chunks())
        vocabulary = words.unique()
        symbols = _encode_words(words, counts, vocabulary)
        return _Items(
            items["item_id"].combine_chunks(),
            vocabulary,
            symbols,
            sort_by_doubling(symbols),
            arrays.lengths_to_offsets(counts + 1),
            np.repeat(np.minimum(counts, window), counts + 1),
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return a flat array of words and the word count of each text."""
    data, offsets = arrays.flatten_binary(texts)
    data = np.insert(
        np.frombuffer(data.tobytes().translate(_WORD_TRANSLATION_TABLE), np.uint8),
        offsets,
        0,
    )
    in_word = data != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return (
        arrays.build_binary_array(
            data[in_word], arrays.lengths_to_offsets(ends - starts)
        ),
        counts,
    )


def _encode_words(
    words: pa.Array, counts: np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    """Encode words as 1-based ids. Out-of-vocabulary words and text boundaries end a match."""
    word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1
    downcast_ids = word_ids.astype(np.min_scalar_type(len(vocabulary)))
    return np.insert(downcast_ids, np.cumsum(counts), SEPARATOR)


def _search_shard(texts: pa.Array, items: _Items) -> pa.StructArray:
    words, counts = _split_words(texts)
    symbols = _encode_words(words, counts, items.vocabulary)
    offsets = arrays.lengths_to_offsets(counts + 1)
    suffixes = sort_by_doubling(symbols)

    match_lengths, item_positions = np.zeros((2, len(symbols)), np.int64)
    row_item_pairs = [np.empty((0, 2), np.int64)]
    for depth, queries, low, high in _iter_match_intervals(symbols, suffixes, items):
        if (is_full_window := items.window_at[queries] == depth).any():
            item_idx = arrays.find_parent_indices(items.bounds, queries[is_full_window])
            starts, ends, item_idx = np.unique(
                [low[is_full_window], high[is_full_window], item_idx], axis=1
            )
            row_idx = arrays.find_parent_indices(
                offsets, suffixes[arrays.ranges(starts, ends - starts)]
            )
            row_item_pairs.append(
                np.column_stack([row_idx, np.repeat(item_idx, ends - starts)])
            )
        if len(hits := np.flatnonzero(items.window_at[queries] <= depth)):
            hits = hits[np.unique(low[hits], return_index=True)[1]]
            positions = suffixes[arrays.ranges(low[hits], high[hits] - low[hits])]
            match_lengths[positions], item_positions[positions] = depth, np.repeat(
                queries[hits], high[hits] - low[hits]
            )

    positions = np.flatnonzero(match_lengths)
    positions = positions[
        arrays.run_start_mask(
            np.maximum.accumulate(positions + match_lengths[positions])
        )
    ]
    row_idx = arrays.find_parent_indices(offsets, positions)
    item_idx = arrays.find_parent_indices(items.bounds, item_positions[positions])
    matches = arrays.build_struct_array(
        start=positions - offsets[row_idx],
        length=match_lengths[positions],
        item_id=items.ids.take(item_idx),
        item_start=item_positions[positions] - items.bounds[item_idx],
    )
    hit_rows, hit_items = np.unique(np.concatenate(row_item_pairs), axis=0).T
    return arrays.build_struct_array(
        n_words=counts,
        item_ids=arrays.build_list_array(
            hit_rows, len(texts), items.ids.take(hit_items)
        ),
        matches=arrays.build_list_array(row_idx, len(texts), matches),
    )


def _iter_match_intervals(
    symbols: np.ndarray, suffixes: np.ndarray, items: _Items
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each prefix length, the queries that still match, and their suffix array intervals.

    The queries are the benchmark's suffixes. They are also sorted, so queries with a common prefix
    are adjacent and share one binary search.
    """

    def lower_bound(
        low: np.ndarray, high: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_less = symbols[suffixes[mid] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
        return low

    queries = items.suffixes
    low, high, depth = np.zeros_like(queries), np.full_like(queries, len(suffixes)), 0
    while len(queries):
        targets = items.symbols[queries + depth].astype(np.int64)
        is_group_start = arrays.run_start_mask(low) | arrays.run_start_mask(targets)
        starts = lower_bound(
            low[is_group_start], high[is_group_start], targets[is_group_start]
        )
        ends = lower_bound(starts, high[is_group_start], targets[is_group_start] + 1)
        group_idx = np.cumsum(is_group_start) - 1
        low, high = starts[group_idx], ends[group_idx]
        matched = (low < high) & (targets != SEPARATOR)
        queries, low, high, depth = (
            queries[matched],
            low[matched],
            high[matched],
            depth + 1,
        )
        yield depth, queries, low, high

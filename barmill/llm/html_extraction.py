"""Extract the main text of web pages, removing boilerplate that repeats across a host.

Each page is tokenized into a stream of tags, compared by name, and the text between them. The
streams of a host's distinct pages are concatenated, and a suffix array groups the *shingles* of
``SHINGLE_TOKENS`` tokens that pages share. Longer repeats are chains of such shingles.

Large hosts are split into shards. Each shard counts all its shingles, and the counts are shuffled
by host and shingle. Rare shingles are therefore still matched across shards, while common ones
produce at most one row per shard. The totals are cogrouped with the shards to mark each page's
repeated text, so the result is independent of the sharding. Only hashes and counts are shuffled.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm import arrays, frames, html_blocks
from barmill.llm.suffix_arrays import SEPARATOR, sort_by_doubling

SHINGLE_TOKENS = 5
SHARD_TOKENS = 2**18

# Minimum fraction and number of a host's distinct pages on which a site-wide shingle must appear.
_SITEWIDE_SHARE, _SITEWIDE_PAGES = 0.8, 8
_CHUNK_TOKENS = 2**14
_SHINGLE_COUNTS_SCHEMA = "host string, shard bigint, run bigint, count bigint"
_TEMPLATES_SCHEMA = "page binary, positions array<int>, repetition array<int>"


def detect_host_templates(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Return the ``positions`` and ``repetition`` of repeated text tokens per distinct ``page``.

    A shingle is repeated if it appears on two or more distinct pages of a host, regardless of the
    host's size. Pages with identical tokens are deduplicated. Pages without a host or without
    repeated text are omitted.
    """
    tokens_df = pages.select(
        _extract_host(url_col).alias("host"), _tokenize_html(html_col).alias("tokens")
    )
    streams_df = tokens_df.filter("host != ''").select(
        "host", _hash_tokens(F.col("tokens")).alias("stream")
    )
    streams_df = frames.store(streams_df.distinct())
    shard_count = F.floor(F.sum(F.size("stream")) / shard_tokens) + 1
    hosts_df = frames.store(
        streams_df.groupBy("host")
        .agg(F.count("*").alias("pages"), shard_count.alias("shards"))
        .filter("pages > 1")
    )
    hosts_df = frames.broadcast_if_small(hosts_df, F.octet_length("host") + 64)
    shard = F.pmod(F.xxhash64("stream"), F.col("shards"))
    sharded_df = streams_df.join(hosts_df, "host").withColumn("shard", shard)
    repeated_df = frames.store(
        sharded_df.groupBy("host", "shard")
        .applyInArrow(_count_shingles, _SHINGLE_COUNTS_SCHEMA)
        .groupBy("host", "run")
        .agg(F.sum("count").alias("count"), F.collect_list("shard").alias("found_in"))
        .filter("count > 1")
    )
    count = F.col("count")
    is_sitewide = (count >= _SITEWIDE_SHARE * F.col("pages")) & (
        count >= _SITEWIDE_PAGES
    )
    repetition = F.when(is_sitewide, html_blocks.SITEWIDE).otherwise(count)
    repeated_df = repeated_df.join(hosts_df, "host").select(
        "host",
        F.explode("found_in").alias("shard"),
        "run",
        repetition.alias("repetition"),
    )
    page_key = _page_key(F.col("host"), F.col("stream"))
    return frames.store(
        sharded_df.select("host", "shard", "stream", page_key.alias("page"))
        .groupBy("host", "shard")
        .cogroup(repeated_df.groupBy("host", "shard"))
        .applyInArrow(_find_repeated_texts, _TEMPLATES_SCHEMA)
    )


def with_main_text(
    pages: DataFrame, templates: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column containing the article's blocks in page order, one per line.

    ``templates`` is the output of ``detect_host_templates``. Character references are decoded and
    whitespace is collapsed; see ``html_blocks.extract_main_text`` for how the article is selected.
    Null or empty HTML gives an empty string, malformed markup is parsed on a best-effort basis, and
    long pages are not truncated. Pages that have no host or were not used to build the templates
    are extracted using markup alone. Duplicate rows get the same text.
    """
    tokens_col = frames.temp_column_name()
    template_col = frames.temp_column_name()
    templates = templates.select(
        "page", F.struct("positions", "repetition").alias("template")
    )
    templates = frames.broadcast_if_small(
        templates, 8 * F.size("template.positions") + 128
    )
    df = pages.withColumn(tokens_col, _tokenize_html(html_col))
    page_key = _page_key(_extract_host(url_col), _hash_tokens(F.col(tokens_col)))
    df = frames.with_lookup(df, page_key, templates, template_col)
    extract_udf = frames.chunked_udf(_extract_main_texts, "string", _CHUNK_TOKENS)
    text = extract_udf(
        tokens_col, f"{template_col}.positions", f"{template_col}.repetition"
    )
    return df.withColumn("text", text).drop(tokens_col, template_col)


def _extract_host(url_col: str) -> Column:
    return F.lower(
        F.regexp_extract(
            frames.null_to_empty(url_col), r"^[^/]*//(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )


def _tokenize_html(html_col: str) -> Column:
    return F.regexp_extract_all(
        frames.null_to_empty(html_col), F.lit(html_blocks.TOKEN_PATTERN), 0
    )


def _hash_tokens(tokens: Column) -> Column:
    """Hash each token, giving text tokens odd hashes and tags even hashes."""

    def hash_token(token: Column) -> Column:
        tag_name = F.lower(F.regexp_extract(token, html_blocks.TAG_START_PATTERN, 2))
        text_hash = F.xxhash64(token).bitwiseOR(1)
        tag_hash = F.xxhash64(tag_name).bitwiseAND(-2)
        return F.when(tag_name == "", text_hash).otherwise(tag_hash)

    return F.transform(tokens, hash_token)


def _page_key(host: Column, stream: Column) -> Column:
    return frames.content_hash(F.concat_ws("/", host, stream.cast("array<string>")))


def _flatten_tokens(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's concatenated token streams and the length of each stream."""
    streams = shard["stream"].combine_chunks()
    return streams.flatten().to_numpy(), streams.value_lengths().to_numpy()


def _hash_shingles(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(SHINGLE_TOKENS):
        hashes = arrays.splitmix64_mix(hashes + tokens[starts + i].view(np.uint64))
    return hashes.view(np.int64)


def _count_shingles(shard: pa.Table) -> pa.Table:
    """Count the shard's pages containing each shingle. Single-shard hosts omit unique shingles."""
    tokens, lengths = _flatten_tokens(shard)
    ranks = np.unique(tokens, return_inverse=True)[1]
    symbols = np.insert(ranks + 1, np.cumsum(lengths), SEPARATOR)
    suffixes = sort_by_doubling(symbols)
    shingles = sliding_window_view(
        np.pad(symbols, (0, SHINGLE_TOKENS)), SHINGLE_TOKENS
    )[suffixes]
    suffixes, shingles = suffixes[shingles.all(1)], shingles[shingles.all(1)]

    is_new_shingle = np.any(
        [arrays.run_start_mask(column) for column in shingles.T], axis=0
    )
    page_idx = arrays.find_parent_indices(
        arrays.lengths_to_offsets(lengths + 1), suffixes
    )
    shingle_page_keys = np.unique(
        (np.cumsum(is_new_shingle) - 1) * len(shard) + page_idx
    )
    counts = np.bincount(shingle_page_keys // len(shard))
    may_repeat = (counts > 1) | (shard["shards"][0].as_py() > 1)
    hashes = _hash_shingles(tokens, (suffixes - page_idx)[is_new_shingle][may_repeat])
    keys = {name: pa.repeat(shard[name][0], len(hashes)) for name in ("host", "shard")}
    return pa.table(keys | {"run": hashes, "count": counts[may_repeat]})


def _find_repeated_texts(shard: pa.Table, repeated: pa.Table) -> pa.Table:
    """Find each page's text tokens in repeated shingles, taking the max repetition per token."""
    tokens, lengths = _flatten_tokens(shard)
    offsets = arrays.lengths_to_offsets(lengths)
    repeated = repeated.sort_by("run")
    starts = arrays.ranges(offsets[:-1], np.maximum(lengths - SHINGLE_TOKENS + 1, 0))
    hashes = _hash_shingles(tokens, starts)
    repeated_hashes = repeated["run"].to_numpy()
    is_repeated = np.isin(hashes, repeated_hashes)
    levels = repeated["repetition"].to_numpy()[
        np.searchsorted(repeated_hashes, hashes[is_repeated])
    ]
    repetition = np.zeros(len(tokens), np.int32)
    for i in range(SHINGLE_TOKENS):
        token_idx = starts[is_repeated] + i
        repetition[token_idx] = np.maximum(repetition[token_idx], levels)

    repeated_text_idx = np.flatnonzero((repetition > 0) & (tokens % 2 == 1))
    page_idx = arrays.find_parent_indices(offsets, repeated_text_idx)
    positions = (repeated_text_idx - offsets[page_idx]).astype(np.int32)
    columns = {
        "page": shard["page"],
        "positions": arrays.build_list_array(page_idx, len(shard), positions),
        "repetition": arrays.build_list_array(
            page_idx, len(shard), repetition[repeated_text_idx]
        ),
    }
    return pa.table(columns).take(np.unique(page_idx))


def _extract_main_texts(
    tokens: pa.Array, positions: pa.Array, levels: pa.Array
) -> pa.Array:
    texts = []
    for page_tokens, page_positions, page_levels in zip(
        tokens.to_pylist(), positions.to_pylist(), levels.to_pylist()
    ):
        repetition = np.full(len(page_tokens), html_blocks.UNIQUE)
        if page_positions:
            repetition[page_positions] = page_levels
        texts.append(html_blocks.extract_main_text(page_tokens, repetition.tolist()))
    return pa.array(texts, pa.string())

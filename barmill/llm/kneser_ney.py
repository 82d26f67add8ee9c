"""Interpolated Kneser-Ney character models, counted and estimated in Spark.

Texts are lowercased, and each run of non-letter characters is collapsed to one space.

With ``p(c | h) = share(hc) + backoff(h) * p(c | shorter h)``, a text's log-likelihood decomposes
into a sum over its n-grams of all orders. Each contributes the log ratio of its probability to the
backed-off estimate, plus its log backoff weight as the context of the next character. These weights
can therefore be looked up independently. The most frequent are broadcast, up to a size limit, as an
array sorted by hash. The rest stay in a DataFrame and are joined, so no model is ever pruned.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.llm import arrays, frames
from barmill.operators.skew import MAX_BROADCAST_BYTES
from barmill.schemas import ddl

START, END = "\x02", "\x03"

_CHUNK_BYTES = 2**20
_HASH_BASE = 0x9E3779B97F4A7C15
_COUNT_COLUMNS = ("count", "texts", "support")
_SCORES_SCHEMA = "length bigint, log_likelihoods array<double>"


@dataclass(frozen=True)
class NgramConfig:
    """The maximum n-gram length in characters, and whether context resets at word boundaries."""

    order: int
    within_words: bool = False


def count_ngrams(texts: DataFrame, ngrams: NgramConfig) -> DataFrame:
    """Count the highest-order n-grams in ``text``, grouped by ``label`` and ``gram``.

    ``count`` is the number of occurrences and ``texts`` is the document frequency. ``support`` lies
    between the two: it counts up to three occurrences per text.
    """
    counts = _compute_partial_counts(texts, ngrams).filter(
        ~F.col("gram").endswith(START)
    )
    return counts.groupBy("label", "gram").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


class KneserNeyModels:
    """Models of the same order, estimated together from rows of ``model``, ``gram``, ``count``.

    Model ids start at zero, and a model without counts predicts a uniform distribution. Each group
    of ``pool_size`` consecutive models backs off to the same pooled counts for n-grams of up to
    ``shared_orders`` characters.
    """

    def __init__(
        self,
        counts: DataFrame,
        model_count: int,
        ngrams: NgramConfig,
        pool_size: int = 1,
        shared_orders: int = 0,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        self._ngrams = ngrams
        self._model_count = model_count
        order = ngrams.order
        counts = _with_lower_orders(counts, order, pool_size, shared_orders)
        terms = frames.store(_compute_interpolation_terms(frames.store(counts)))
        # Reserve one extra symbol for characters that no model has seen.
        self.alphabet_size = (
            terms.filter("context = ''").select("gram").distinct().count() + 1
        )
        weights = frames.store(
            _compute_ngram_weights(terms, order, model_count, self.alphabet_size)
        )

        max_rows = max(max_broadcast_bytes // (8 * model_count + 4 * order + 16), 1)
        row_count, total = weights.agg(F.count("*"), F.sum("occurrences")).first()
        is_frequent = F.col("occurrences") > (
            0 if row_count <= max_rows else total // max_rows
        )
        self._head = weights.filter(is_frequent | (F.col("gram") == ""))
        self._tail = None if row_count <= max_rows else weights.filter(~is_frequent)
        table = _HashTable.of(
            self._head.toArrow(), ngrams, model_count, self.alphabet_size
        )
        self._table = frames.share(weights.sparkSession, table)

    def score(self, df: DataFrame, text: str, output_col: str) -> DataFrame:
        """Add the struct ``output_col`` with each text's ``length`` and ``log_likelihoods``.

        Log-likelihoods use the natural logarithm. The length is the number of predicted characters,
        including the end marker, and is never zero.
        """
        table = self._table
        content = frames.encode_utf8(text)
        score_head_udf = frames.chunked_udf(
            lambda texts: table.value.score(texts), _SCORES_SCHEMA, _CHUNK_BYTES
        )
        if self._tail is None:
            return df.withColumn(output_col, score_head_udf(content))
        join_key = frames.content_hash(content)
        tail_col = frames.temp_column_name()
        texts = df.select(
            join_key.alias("label"), content.alias("text")
        ).dropDuplicates(["label"])
        df = frames.with_lookup(
            df, join_key, frames.store(self._tail_sums(texts)), tail_col
        )
        head_scores = F.col(output_col)["log_likelihoods"]
        total = F.coalesce(
            F.zip_with(head_scores, tail_col, lambda x, y: x + y), head_scores
        )
        df = df.withColumn(output_col, score_head_udf(content))
        return df.withColumn(
            output_col, F.col(output_col).withField("log_likelihoods", total)
        ).drop(tail_col)

    def _tail_sums(self, texts: DataFrame) -> DataFrame:
        sums = (
            F.sum(F.col("count") * F.col("weights")[i])
            for i in range(self._model_count)
        )
        return (
            _compute_partial_counts(texts, self._ngrams)
            .withColumn("gram", _explode_suffixes(1, self._ngrams.order))
            .join(F.broadcast(self._head.select("gram")), "gram", "left_anti")
            .join(self._tail, "gram")
            .groupBy("label")
            .agg(F.array(*sums).alias("sums"))
        )


def _explode_suffixes(min_length: int, max_length: int) -> Column:
    lengths = range(min_length, max_length + 1)
    return F.explode(F.array(*(F.right("gram", F.lit(length)) for length in lengths)))


def _with_lower_orders(
    counts: DataFrame, order: int, pool_size: int, shared_orders: int
) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding characters)."""
    model = F.col("model")
    highest_order = counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))
    highest_order = highest_order.withColumn("occurrences", F.col("count"))
    pool_start = F.when(
        F.length("gram") <= shared_orders + 1, model - model % pool_size
    ).otherwise(model)
    pool_end = F.when(
        F.length("gram") <= shared_orders, model + pool_size - 1
    ).otherwise(model)
    lower_orders = (
        highest_order.withColumn("gram", _explode_suffixes(2, order))
        .groupBy(pool_start.alias("model"), "gram")
        .agg(F.sum("occurrences").alias("occurrences"))
        .groupBy("model", F.substring("gram", 2, order).alias("gram"))
        .agg(F.count("*").alias("count"), F.sum("occurrences").alias("occurrences"))
        .withColumn("model", F.explode(F.sequence(model, pool_end)))
    )
    return highest_order.unionByName(lower_orders)


def _compute_interpolation_terms(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``share``) and context ``backoff`` weight."""
    count = F.col("count")
    counts = counts.withColumn("length", F.length("gram"))
    # Ney's discount estimate, with add-one smoothing of n1 and n2 to keep it between 0 and 1.
    n1, n2 = (F.count_if(count == frequency) + 1 for frequency in (1, 2))
    discounts = counts.groupBy("model", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    # Each window partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy("model", "context")
    total = F.sum(count).over(context_window)
    return (
        counts.join(F.broadcast(discounts), ["model", "length"])
        .withColumn("context", F.left("gram", F.col("length") - 1))
        .select(
            *("model", "gram", "length", "context", "occurrences"),
            ((count - F.col("discount")) / total).alias("share"),
            (F.col("discount") * F.count("*").over(context_window) / total).alias(
                "backoff"
            ),
            F.count("*").over(context_window).alias("followers"),
        )
    )


def _compute_ngram_weights(
    terms: DataFrame, order: int, model_count: int, alphabet_size: int
) -> DataFrame:
    """Compute each n-gram's approximate frequency and log-likelihood contribution per model."""
    backoff_prob = F.col("backoff") * F.col("lower")
    probability = F.col("share") + backoff_prob
    levels = [terms.filter("length = 1").withColumn("lower", F.lit(1 / alphabet_size))]
    for length in range(2, order + 1):
        lower_order = levels[-1].select(
            "model", F.col("gram").alias("suffix"), probability.alias("lower")
        )
        level = terms.filter(F.col("length") == length)
        level = level.withColumn("suffix", F.substring("gram", 2, order))
        levels.append(level.join(lower_order, ["model", "suffix"]).drop("suffix"))
    gram_term = F.struct("gram", F.log(probability / backoff_prob).alias("weight"))
    context_term = F.struct(
        F.col("context").alias("gram"),
        (F.log("backoff") / F.col("followers")).alias("weight"),
    )
    # Sum as decimals so that the result does not depend on row order.
    weight = F.col("weight").cast("decimal(18, 15)")
    sums = (
        F.sum(F.when(F.col("model") == i, weight).otherwise(0))
        for i in range(model_count)
    )
    return (
        reduce(DataFrame.unionByName, levels)
        .select("model", "occurrences", F.inline(F.array(gram_term, context_term)))
        .groupBy("gram")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.array(*sums).cast("array<double>").alias("weights"),
        )
    )


def _compute_partial_counts(texts: DataFrame, ngrams: NgramConfig) -> DataFrame:
    texts = texts.select("label", frames.encode_utf8("text").alias("text"))
    schema = {"label": texts.dtypes[0][1], "gram": "string"} | dict.fromkeys(
        _COUNT_COLUMNS, "bigint"
    )
    frames.limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(partial(_count_batches, ngrams), ddl(schema))


def _count_batches(
    ngrams: NgramConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by("label", use_threads=False)
            .aggregate([("text", "list")])
        )
        for label, texts in zip(groups["label"], groups["text_list"]):
            for chunk in arrays.iter_chunk_slices(texts.values, _CHUNK_BYTES):
                counts = _count_chunk(texts.values[chunk], ngrams)
                yield counts.add_column(0, "label", pa.repeat(label, len(counts)))


def _count_chunk(texts: pa.Array, ngrams: NgramConfig) -> pa.RecordBatch:
    grams, gram_ids, offsets = _index_ngrams(texts, ngrams)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    text_gram_keys, frequencies = np.unique(
        text_ids << 32 | gram_ids, return_counts=True
    )
    counts = (
        np.bincount(text_gram_keys & 0xFFFFFFFF, weights).astype(np.int64)
        for weights in (frequencies, None, np.minimum(frequencies, 3))
    )
    gram_strings = pa.array(grams.view(f"U{ngrams.order}").ravel(), pa.string())
    return pa.record_batch([gram_strings, *counts], ["gram", *_COUNT_COLUMNS])


def _index_ngrams(
    texts: pa.Array, ngrams: NgramConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams as rows, each occurrence's row index, and per-text offsets.

    A run of start markers yields one n-gram, which predicts nothing and only serves as context.
    """
    windows = sliding_window_view(_encode_texts(texts, ngrams), ngrams.order)
    is_start = windows[:, -1] == ord(START)
    positions = np.flatnonzero(~(is_start & np.append(is_start[1:], False)))
    encoded = pa.array(_hash_ngrams(windows)[positions]).dictionary_encode()
    gram_ids = encoded.indices.to_numpy().astype(np.intp)
    position_by_gram = np.empty(len(encoded.dictionary), np.intp)
    position_by_gram[gram_ids] = positions
    end_offsets = np.searchsorted(
        positions, np.flatnonzero(windows[:, -1] == ord(END)), "right"
    )
    return windows[position_by_gram], gram_ids, np.append(0, end_offsets)


def _encode_texts(texts: pa.Array, ngrams: NgramConfig) -> np.ndarray:
    """Encode texts as normalized code points.

    Start markers precede each text (or each word, if ``within_words`` is set), and an end marker
    follows each text.
    """
    padded_texts = [f" {text.decode(errors='replace')}  " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    char_map = np.full(max(codes.max() + 1, 128), ord(" "), np.uint32)
    for code in [*range(128), *np.unique(codes[codes > 127]).tolist()]:
        if unicodedata.category(chr(code))[0] in "LM":
            char_map[code] = ord(chr(code).lower()[0])
    symbols = char_map.take(codes)
    symbols[np.cumsum(list(map(len, padded_texts))) - 1] = ord(END)
    symbols = symbols[(symbols != ord(" ")) | arrays.run_start_mask(symbols)]
    is_boundary = (symbols == ord(END)) | (ngrams.within_words & (symbols == ord(" ")))
    start_offsets = np.append(0, np.flatnonzero(is_boundary[:-1]) + 1)
    is_text = np.ones(len(symbols) + ngrams.order * len(start_offsets), bool)
    for step in range(ngrams.order):
        is_text[start_offsets + ngrams.order * np.arange(len(start_offsets)) + step] = (
            False
        )
    padded = np.full(len(is_text), ord(START), np.uint32)
    padded[is_text] = symbols
    return padded


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    hashes = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        hashes += column
        hashes *= _HASH_BASE
    return hashes


@dataclass(frozen=True)
class _HashTable:
    """A lookup table of weights by sorted n-gram hash, plus baseline per-character weights."""

    ngrams: NgramConfig
    hashes: np.ndarray
    weights: np.ndarray
    per_character: np.ndarray

    @staticmethod
    def of(
        entries: pa.Table, ngrams: NgramConfig, model_count: int, alphabet_size: int
    ) -> "_HashTable":
        padded = "".join(
            gram.rjust(ngrams.order, "\0") for gram in entries["gram"].to_pylist()
        )
        codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        hashes = _hash_ngrams(codes.reshape(-1, ngrams.order))
        weights = entries["weights"].combine_chunks().flatten().to_numpy()
        weights = weights.reshape(len(hashes), model_count)
        per_character = weights[hashes == 0].sum(0) - math.log(alphabet_size)
        sort_order = np.argsort(hashes)
        return _HashTable(
            ngrams, hashes[sort_order], weights[sort_order], per_character
        )

    def score(self, texts: pa.Array) -> pa.StructArray:
        grams, gram_ids, offsets = _index_ngrams(texts, self.ngrams)
        is_predicted = (grams[:, -1] != ord(START)).astype(np.int64)
        weights = np.outer(is_predicted, self.per_character)
        for start in range(self.ngrams.order if len(self.hashes) else 0):
            hashes = _hash_ngrams(grams[:, start:])
            slots = np.searchsorted(self.hashes, hashes) % len(self.hashes)
            weights += self.weights[slots] * (self.hashes[slots] == hashes)[:, None]
        lengths, *sums = (
            np.add.reduceat(column.take(gram_ids), offsets[:-1])
            for column in (is_predicted, *np.ascontiguousarray(weights.T))
        )
        text_ids = np.repeat(np.arange(len(texts)), len(sums))
        log_likelihoods = arrays.build_list_array(
            text_ids, len(texts), np.ravel(sums, "F")
        )
        return arrays.build_struct_array(
            length=lengths, log_likelihoods=log_likelihoods
        )

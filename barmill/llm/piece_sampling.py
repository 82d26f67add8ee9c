"""Sample distinct SentencePiece segmentations of each text, and decode them.

Adding Gumbel noise to the log-probability of every path through a text's lattice and taking the
top k samples k paths without replacement. An A* search finds the top k: it samples the noise top
down, as the maximum over a whole region of paths, and only refines the best region. See
Maddison et al., "A* Sampling" (2014), and Kool et al., "Stochastic Beams and Where to Find Them"
(2019). Only the vocabulary is sent to the executors; the texts are never shuffled.
"""

import heapq
import math
import os
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.errors import SettingsError
from barmill.llm import arrays, frames
from barmill.llm.piece_lattice import WORD_END, SegmentationLattice, Path, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_BYTES = 2**19
_SEGMENTATIONS_SCHEMA = (
    "array<struct<rank int, piece_ids array<int>, log_probability double, log_inclusion double, "
    "round_trip boolean>>"
)


class PieceTokenizer:
    """A SentencePiece model with byte fallback, by default ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    Texts are not normalised, so every segmentation decodes to exactly the original text.
    """

    def __init__(self, spark: SparkSession, model_file: str | None = None) -> None:
        if model_file is None and "TOKENIZER_DIR" not in os.environ:
            raise SettingsError(
                "give a model file, or name its folder in TOKENIZER_DIR"
            )
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        self._vocabulary = frames.share(spark, Vocabulary.load(model_file))

    def with_sampled_segmentations(
        self,
        documents: DataFrame,
        key_col: str = "doc_id",
        text_col: str = "text",
        samples: int = 3,
        alpha: float = 0.5,
        seed: int = 0,
    ) -> DataFrame:
        """Add ``segmentations``: ``samples`` distinct segmentations per text, or all if fewer exist.

        Each covers the whole text and has a 1-based ``rank``, ``piece_ids``, ``log_probability`` and
        ``log_inclusion``, the log inclusion probability for unbiased inverse-probability weighting.
        ``round_trip`` is true if it decodes to the original text. A larger ``alpha`` favours
        likely pieces more; zero samples segmentations uniformly.

        Sampling is deterministic given the key (which may be null), text and seed, so duplicate
        rows and retried tasks get the same results. A null or empty text has one empty segmentation.
        """
        vocabulary = self._vocabulary

        def sample_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
            unsigned_seeds = seeds.to_numpy().view(np.uint64)
            return _sample_chunk(
                texts, unsigned_seeds, vocabulary.value, samples, alpha
            )

        sample_udf = frames.chunked_udf(
            sample_batch, _SEGMENTATIONS_SCHEMA, _CHUNK_BYTES
        )
        row_seed = F.xxhash64(F.lit(seed), key_col)
        return documents.withColumn(
            "segmentations", sample_udf(frames.encode_utf8(text_col), row_seed)
        )

    def decode(self, piece_ids: Column | str) -> Column:
        """Decode piece ids to text. A null array decodes to an empty string.

        Null, control and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        vocabulary = self._vocabulary
        decode_udf = frames.chunked_udf(
            lambda ids: _decode_piece_ids(ids, vocabulary.value), "binary", _CHUNK_BYTES
        )
        return F.make_valid_utf8(decode_udf(piece_ids).cast("string"))


@dataclass(order=True)
class _SearchRegion:
    """A set of paths whose ``cost`` is their negated maximum perturbed score.

    Without ``steps``, the region contains all paths with the prefix ``path``. Otherwise ``path`` is
    a sampled path, and the region contains the paths that first deviate from it at one of ``steps``.
    ``log_tails[i]`` is then the log-probability of the edges in ``path[i:]``.
    """

    cost: float
    path: np.ndarray = field(compare=False)
    steps: range | None = field(compare=False, default=None)
    log_tails: np.ndarray | None = field(compare=False, default=None)


def _sample_chunk(
    texts: pa.Array,
    seeds: np.ndarray,
    vocabulary: Vocabulary,
    num_samples: int,
    alpha: float,
) -> pa.ListArray:
    lattice = SegmentationLattice(texts, vocabulary, alpha)
    completions = zip(*(lattice.random_paths(seeds + i) for i in range(num_samples)))
    records = []
    for row, (seed, row_completions) in enumerate(zip(seeds.tolist(), completions)):
        samples, threshold = _sample_top_k_paths(
            lattice, row_completions, random.Random(seed)
        )
        for rank, (path, log_probability) in enumerate(samples, 1):
            log_inclusion = _log_inclusion_probability(log_probability - threshold)
            records.append((row, rank, path, log_probability, log_inclusion))
    rows, ranks, paths, log_probabilities, log_inclusions = zip(*records)
    offsets = arrays.lengths_to_offsets(list(map(len, paths))).astype(np.int32)
    piece_ids = pa.ListArray.from_arrays(
        offsets, lattice.piece.take(np.concatenate(paths))
    )
    segmentations = arrays.build_struct_array(
        rank=np.array(ranks, np.int32),
        piece_ids=piece_ids,
        log_probability=np.array(log_probabilities),
        log_inclusion=np.array(log_inclusions),
        round_trip=pc.equal(
            _decode_piece_ids(piece_ids, vocabulary), texts.take(np.array(rows))
        ),
    )
    return arrays.build_list_array(np.array(rows), len(seeds), segmentations)


def _sample_top_k_paths(
    lattice: SegmentationLattice, completions: Sequence[Path], rng: random.Random
) -> tuple[list[tuple[np.ndarray, float]], float]:
    """Return one text's top-k paths with their log-probabilities, and the next best perturbed score.

    The argmax of an unexplored region is independent of its maximum, so it can be drawn as an
    ordinary random path. Each sample consumes one of the ``completions`` for this.
    """
    heap = [
        _SearchRegion(
            _sample_truncated_gumbel_cost(0.0, -math.inf, rng), np.empty(0, np.int64)
        )
    ]
    samples = []
    while heap and len(samples) < len(completions):
        region = heapq.heappop(heap)
        if region.steps:
            subregions = _split_region(lattice, region, rng)
        else:
            path = _complete_path(lattice, region.path, completions[len(samples)], rng)
            log_tails = np.zeros(len(path) + 1)
            log_tails[:-1] = lattice.log_choice.take(path)[::-1].cumsum()[::-1]
            samples.append((path, log_tails.item(0)))
            sample = _SearchRegion(region.cost, path, log_tails=log_tails)
            subregions = _iter_deviation_regions(
                sample, range(len(region.path), len(path)), rng
            )
        for subregion in subregions:
            heapq.heappush(heap, subregion)
    return samples, -heap[0].cost if heap else -math.inf


def _split_region(
    lattice: SegmentationLattice, region: _SearchRegion, rng: random.Random
) -> Iterator[_SearchRegion]:
    """Sample the step and edge at which a region's best path deviates, and split the region there."""
    path = region.path
    steps = region.steps
    log_tails = region.log_tails
    low = log_tails.item(steps.start)
    high = log_tails.item(steps.stop)
    draw = low - math.log1p(rng.random() * math.expm1(low - high))
    step = (
        int(log_tails.searchsorted(min(draw, math.nextafter(high, low)), "right")) - 1
    )
    yield from _iter_deviation_regions(region, range(steps.start, step), rng)
    yield from _iter_deviation_regions(region, range(step + 1, steps.stop), rng)

    log_prefix = log_tails.item(0) - log_tails.item(step)
    sibling_edges = lattice.rivals(path.item(step))
    branches = {
        edge: log_prefix + lattice.log_choice.item(edge) for edge in sibling_edges
    }
    best_edge = min(
        branches,
        key=lambda edge: _sample_truncated_gumbel_cost(branches[edge], -math.inf, rng),
    )
    for edge, log_probability in branches.items():
        prefix = path[: step + 1].copy()
        prefix[step] = edge
        cost = (
            region.cost
            if edge == best_edge
            else _sample_truncated_gumbel_cost(log_probability, region.cost, rng)
        )
        yield _SearchRegion(cost, prefix)


def _iter_deviation_regions(
    parent: _SearchRegion, steps: range, rng: random.Random
) -> Iterator[_SearchRegion]:
    """Yield the region of paths, if any, that first deviate from the parent's path within ``steps``.

    Its maximum perturbed score is bounded above by the parent's.
    """
    log_total, low, high = map(parent.log_tails.item, (0, steps.start, steps.stop))
    if low < high:
        log_probability = log_total - low + math.log(-math.expm1(low - high))
        yield _SearchRegion(
            _sample_truncated_gumbel_cost(log_probability, parent.cost, rng),
            parent.path,
            steps,
            parent.log_tails,
        )


def _complete_path(
    lattice: SegmentationLattice,
    prefix: np.ndarray,
    completion: Path,
    rng: random.Random,
) -> np.ndarray:
    """Extend ``prefix`` with random edges to the end of its last word, then follow ``completion``."""
    edges = prefix.tolist()
    while edges and (node := lattice.target.item(edges[-1])) != WORD_END:
        candidates = lattice.edges_at(node)
        edges += rng.choices(
            candidates, [math.exp(lattice.log_choice.item(i)) for i in candidates]
        )
    suffix = completion.edges[
        completion.places.searchsorted(sum(map(lattice.length.item, edges))) :
    ]
    return np.concatenate([edges, suffix]) if edges else suffix


def _sample_truncated_gumbel_cost(
    log_probability: float, min_cost: float, rng: random.Random
) -> float:
    """Sample a negated Gumbel(``log_probability``) variate, conditioned to be at least ``min_cost``."""
    cost = math.log(rng.expovariate() or 1e-300) - log_probability
    return max(cost, min_cost) + math.log1p(math.exp(-abs(cost - min_cost)))


def _log_inclusion_probability(margin: float) -> float:
    """Return the log-probability that standard Gumbel noise exceeds ``-margin``."""
    return margin if margin < -36 else math.log(-math.expm1(-math.exp(min(margin, 36))))


def _decode_piece_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    # Negative ids wrap around as uint64, so all out-of-range ids clamp to the last, empty entry.
    clamped_ids = np.minimum(ids.astype(np.uint64), len(vocabulary.spellings) - 1)
    data, piece_offsets = arrays.flatten_binary(vocabulary.spellings.take(clamped_ids))
    offsets = piece_offsets[
        arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    dummy_prefix = b" " * vocabulary.leads_with_space
    texts = arrays.build_binary_array(data, offsets).to_pylist()
    return pa.array([text.removeprefix(dummy_prefix) for text in texts], pa.binary())

"""Detect and redact PII using regex rules and context patterns bootstrapped from their matches.

Rules match email addresses, IP addresses, card numbers and phone numbers, which serve as *seeds*.
The words around each identifier-like token form its context *patterns*, giving a bipartite graph of
patterns and distinct tokens. A pattern's confidence reflects the share of its tokens known to be of
one kind, and a token takes the confidence of its best pattern. The two are scored alternately until
no new token is found. For example, "call me on" can reveal phone numbers in formats no rule covers.

Only Spark SQL functions are used. Texts are scanned once. The graph stores only token hashes and is
keyed by text hash, so duplicate documents add no evidence.
"""

from collections.abc import Callable
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.llm import frames

# Possessive quantifiers and lookbehinds ensure linear time and bounded stack depth on any input.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
# Six or more digits in groups, or a token of six or more characters with a digit, @ or underscore.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\w@.+-])(?:[(+]?[0-9](?:[ ()./-]{0,2}+[0-9]){5,}+[\p{L}\w@]*+"
    r"|(?=[\p{L}.+-]*+[0-9@_])[\p{L}\w@][\p{L}\w@.+-]{4,}[\p{L}\w])"
)

_MATCH_DELIMITER = "\x01"
_CONTEXT_CHARS = 60
_SCAN_BLOCK_SIZE = 256
_SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, confidence double, by_rule boolean>>"
)


def with_pii_spans(
    documents: DataFrame,
    text_col: str = "text",
    seeds: DataFrame | None = None,
    min_confidence: float = 0.65,
    max_iterations: int | None = None,
) -> DataFrame:
    """Add ``pii_spans``: ``kind``, ``start``, ``end``, ``confidence`` and ``by_rule`` per match.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then in ``RULES`` order. Spans from different rules may overlap; bootstrapped spans never do.
    ``seeds`` can supply known identifiers, such as customer numbers, as ``kind`` and ``value``
    columns. Bootstrapping runs until no new token is found or ``max_iterations`` is reached.

    Null and empty texts have no spans, and long texts are not truncated. Document ids are ignored,
    and duplicate rows get the same spans. Ties between kinds go to the name that sorts last.
    """
    spans_col = frames.temp_column_name()
    df = _with_spans(
        documents, text_col, spans_col, seeds, min_confidence, max_iterations
    )
    return df.withColumn(
        "pii_spans", F.coalesce(spans_col, F.array().cast(_SPANS_SCHEMA))
    ).drop(spans_col)


def redact(
    documents: DataFrame,
    text_col: str = "text",
    seeds: DataFrame | None = None,
    min_confidence: float = 0.65,
    max_iterations: int | None = None,
) -> DataFrame:
    """Replace each span ``with_pii_spans`` detects with a placeholder such as ``<EMAIL>``.

    Overlapping spans become one placeholder. All rows are kept, and texts without spans, including
    nulls, are unchanged.
    """
    spans_col = frames.temp_column_name()
    df = _with_spans(
        documents, text_col, spans_col, seeds, min_confidence, max_iterations
    )
    redacted = _replace_spans_with_placeholders(
        F.make_valid_utf8(text_col), F.col(spans_col)
    )
    return df.withColumn(
        text_col, F.when(F.isnull(spans_col), F.col(text_col)).otherwise(redacted)
    ).drop(spans_col)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.rlike(r"^0*(25[0-5]|2[0-4].|1?.?.)$")
    )


def _has_card_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return _has_card_length(value) & (checksum % 10 == 0)


# Maps each PII kind to its regex and validator. Matches that fail validation are not retried.
RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (_EMAIL_PATTERN, F.isnotnull),
    "ip": (_IP_PATTERN, _is_ip),
    "card": (_CARD_PATTERN, _is_card),
    "phone": (
        _PHONE_PATTERN,
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}


def _with_spans(
    documents: DataFrame,
    text_col: str,
    output_col: str,
    seeds: DataFrame | None,
    min_confidence: float,
    max_iterations: int | None,
) -> DataFrame:
    text_hash = frames.content_hash(frames.encode_utf8(text_col))
    texts = documents.select(text_hash.alias("key"), F.col(text_col).alias("text"))
    mentions = frames.store(_extract_mentions(texts))
    rule_matches = mentions.filter("by_rule").withColumn("confidence", F.lit(1.0))
    seed_tokens = rule_matches.select("token", "kind", "confidence")
    if seeds is not None:
        token_hash = frames.content_hash(F.col("value")).alias("token")
        seed_tokens = seed_tokens.union(
            seeds.select(token_hash, "kind")
            .dropna()
            .withColumn("confidence", F.lit(1.0))
        )
    token_labels = _bootstrap_from_seeds(
        mentions, seed_tokens, min_confidence, max_iterations
    )
    bootstrapped_matches = (
        mentions.filter("is_open").drop("kind").join(token_labels, "token")
    )

    span = F.struct("kind", "start", "end", "confidence", "by_rule").alias("span")
    sortable_span = F.struct(
        "start", F.array_position(F.lit(list(RULES)), F.col("kind")), span
    )
    spans = (
        rule_matches.unionByName(bootstrapped_matches)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"))
    )
    row_bytes = F.octet_length(F.to_json("spans")) + 128
    spans = frames.broadcast_if_small(frames.store(spans), row_bytes)
    return frames.with_lookup(documents, text_hash, spans, output_col)


def _bootstrap_from_seeds(
    mentions: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    max_iterations: int | None,
) -> DataFrame:
    """Propagate seed labels through patterns; return ``kind`` and ``confidence`` per ``token``."""

    def select_best_labels(labels: DataFrame) -> DataFrame:
        best = labels.groupBy("token").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        return frames.store(best.select("token", "best.kind", "best.confidence"))

    edges = frames.store(
        mentions.select("token", "is_open", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "token")
        .agg(F.bool_or("is_open").alias("is_open"))
    )
    token_counts = edges.groupBy("pattern").agg(F.count("*").alias("tokens"))
    token_labels = select_best_labels(seeds)
    # Sum as decimals so the result does not depend on row order.
    votes = F.sum(F.col("confidence").cast("decimal(7, 6)")).cast("double")
    # Terminates because the token set is finite and every iteration but the last labels a new token.
    for _ in islice(count(), max_iterations):
        trusted_patterns = frames.store(
            edges.join(token_labels, "token")
            .groupBy("pattern", "kind")
            .agg(votes.alias("votes"))
            .join(token_counts, "pattern")
            # Smooth with two negative pseudocounts so low-support patterns are not trusted.
            .select(
                "pattern",
                "kind",
                (F.col("votes") / (F.col("tokens") + 2)).alias("confidence"),
            )
            .filter(F.col("confidence") >= min_confidence)
        )
        candidates = (
            edges.filter("is_open")
            .join(trusted_patterns, "pattern")
            .select(token_labels.columns)
        )
        if candidates.join(token_labels, "token", "left_anti").isEmpty():
            break
        token_labels = select_best_labels(token_labels.union(candidates))
    return token_labels


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract rule matches, and identifier-like tokens not overlapping them, per distinct text."""

    def find_rule_matches(kind: str) -> Column:
        pattern, is_valid = RULES[kind]
        return F.filter(
            _find_matches(F.col("text"), pattern, kind),
            lambda match: is_valid(match["value"]),
        )

    value = F.col("value")
    is_ip_or_card_like = value.rlike(f"^{_IP_PATTERN}$") | (
        value.rlike(f"^{_CARD_PATTERN}$") & _has_card_length(value)
    )
    all_matches = F.concat(
        *map(find_rule_matches, RULES),
        _find_matches(F.col("text"), _IDENTIFIER_PATTERN, None),
    )
    mentions = (
        texts.filter(F.col("text").rlike("[0-9@_]"))
        .withColumn(
            "text",
            F.replace(
                F.make_valid_utf8("text"), F.lit(_MATCH_DELIMITER), F.lit("\x02")
            ),
        )
        .select("key", F.inline(all_matches))
        .select(
            *("key", "kind", "start", "end"),
            F.isnotnull("kind").alias("by_rule"),
            (F.isnull("kind") & ~is_ip_or_card_like).alias("is_open"),
            frames.content_hash(value).alias("token"),
            _build_context_patterns(F.col("before"), F.col("after")).alias("patterns"),
        )
        .distinct()
    )
    window = Window.partitionBy("key")
    start = F.col("start")
    end = F.col("end")
    last_end = F.max(F.when(F.col("by_rule"), end)).over(window.orderBy(start))
    next_start = F.min(F.when(F.col("by_rule"), start)).over(
        window.orderBy(start.desc())
    )
    overlaps = F.coalesce((last_end > start) | (next_start < end), F.lit(False))
    mentions = mentions.withColumn("overlaps", overlaps)
    return mentions.filter("by_rule or not overlaps").drop("overlaps")


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build a token's patterns: previous word, previous two words, and previous plus next word."""

    def extract_words(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)

    second_last, last = (
        F.try_element_at(extract_words(before), F.lit(index)) for index in (-2, -1)
    )
    unigram = F.concat(last, F.lit(" _"))
    bigram = F.concat(second_last, F.lit(" "), unigram)
    return F.array_compact(
        F.array(
            unigram,
            bigram,
            F.concat(unigram, F.lit(" "), F.get(extract_words(after), 0)),
        )
    )


def _find_matches(text: Column, pattern: str, kind: str | None) -> Column:
    """Return the leftmost non-overlapping matches with their offsets and surrounding context."""

    def build_match_structs(parts: Column, ends: Column) -> Column:
        match_indices = F.filter(
            F.sequence(F.lit(0), F.size(parts) - 1), lambda i: i % 2 == 1
        )
        return F.transform(
            match_indices,
            lambda i: F.struct(
                F.lit(kind).cast("string").alias("kind"),
                ends[i - 1].alias("start"),
                ends[i].alias("end"),
                parts[i].alias("value"),
                F.right(parts[i - 1], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(parts[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(parts: Column) -> Column:
        ends = _prefix_scan(
            F.transform(parts, lambda part: F.length(part)), lambda a, b: a + b
        )
        return frames.let(ends, lambda ends: build_match_structs(parts, ends))

    delimited = F.regexp_replace(
        text, pattern, f"{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}"
    )
    return frames.let(F.split(delimited, _MATCH_DELIMITER), locate_matches)


def _prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over a non-empty array of non-negative integers.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial).cast("array<int>"),
            lambda acc, item: F.array_append(acc, merge(F.element_at(acc, -1), item)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), merge))
        initial_values = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        scans = F.zip_with(blocks, initial_values, scan)
        return F.flatten(
            F.transform(scans, lambda block: F.slice(block, 2, _SCAN_BLOCK_SIZE))
        )

    return frames.let(frames.let(values, split_into_blocks), scan_blocks)


def _replace_spans_with_placeholders(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text between them from fixed-width UTF-32."""

    def join_segments(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            is_disjoint = span["start"] >= F.zeroifnull(F.get(max_ends, i - 1))
            placeholder = F.when(
                is_disjoint, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            )
            stop = F.coalesce(4 * F.get(spans, i + 1)["start"], F.length(utf32))
            # Include the span's last character so decoding does not drop a leading byte-order mark.
            gap = F.decode(
                utf32.substr(4 * max_ends[i] - 3, stop - 4 * max_ends[i] + 4), "UTF-32"
            )
            return F.concat_ws("", placeholder, F.substr(gap, F.lit(2)))

        return F.array_join(F.transform(spans, build_segment), "")

    max_ends = _prefix_scan(spans["end"], lambda a, b: F.greatest(a, b))
    inputs = F.struct(F.encode(text, "UTF-32").alias("wide"), max_ends.alias("reached"))
    redacted_suffix = frames.let(
        inputs, lambda inputs: join_segments(inputs["wide"], inputs["reached"])
    )
    return F.concat(F.left(text, spans[0]["start"]), redacted_suffix)

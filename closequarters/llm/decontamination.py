"""Detect benchmark contamination in a corpus by winnowing, using only built-in Spark functions.

Every word k-gram is hashed, and the minimum of each run of consecutive hashes is kept as a
fingerprint. A run covers no more words than a window, so two texts that share a window always
share a fingerprint inside it, even though most k-grams are never joined. Each shared fingerprint
is then expanded to its enclosing windows, which are compared by text to make the result exact.
See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting",
SIGMOD 2003.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from closequarters.llm.expressions import let, split_lowercase_words, sequence_from_one
from closequarters.llm.rows import row_key, sanitize_text, exclude_keys
from closequarters.llm.sieve import bloom_filter_join
from closequarters.operators.skew import lookup_join
from closequarters.sources.scratch import stage

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# All non-alphanumeric ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Find the words of each ``text`` within a ``window``-word match against a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than ``window`` counts as a single
    window. Text is split on non-alphanumeric ASCII characters, with A-Z lowercased. The n-gram
    size ``gram`` trades fingerprint count against false positives and does not affect the result.

    Returns, for each row, ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` (zero-based
    word positions, end exclusive) and the sorted, distinct ``item_ids`` matched. Null and empty
    texts have no words and match nothing; long texts are not truncated. An item with a null ID
    still matches but is omitted from ``item_ids``. Duplicate rows are preserved, other columns are
    ignored, and either table may be empty.
    """
    word_counts = docs.select(
        row_key(), F.size(_tokenize_text()).cast("long").alias("n_words")
    )
    return lookup_join(
        word_counts, overlaps(docs, benchmark, window, gram), ["key"]
    ).select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    return exclude_keys(docs, row_key(), overlaps(docs, benchmark, window, gram))


def overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return ``key``, ``n_hit``, ``spans`` and ``item_ids`` for contaminated rows only."""
    if not 1 <= gram <= window:
        raise ValueError("a gram needs at least one word and no more than a window")
    items = (
        benchmark.select("item_id", _tokenize_text().alias("words"))
        .withColumn("needed", least(F.size("words"), lit(window)))
        .withColumn("own_k", least("needed", lit(gram)))
        .filter("needed > 0")
    )
    # Collects at most ``window`` lengths. Each k uses the run size that fits its shortest window.
    lengths = sorted(n for (n,) in items.select("needed").distinct().collect()) or [
        window
    ]
    run_sizes = {min(n, gram): max(n - gram, 0) + 1 for n in reversed(lengths)}
    # Compute the key before exploding, or the text would be copied and hashed per fingerprint.
    texts = docs.select(row_key(), "text")
    hits = stage(_find_shared_fingerprints(texts, items, run_sizes), "hits")
    candidates = bloom_filter_join(texts, hits, "key", "inner")
    doc_windows = candidates.select(
        "key",
        inline(let(_tokenize_text(), partial(_expand_hits_to_windows, lengths, gram))),
    )
    matches = lookup_join(
        doc_windows,
        stage(_build_benchmark_windows(items), "windows"),
        ["wording"],
        "inner",
    )
    return stage(_aggregate_matches(matches), "overlaps")


def winnow(words: Column, k: int, run_size: int) -> Column:
    """Return the ``fingerprint``, ``k`` and ``position`` of each run's leftmost minimum hash."""

    def rolling_apply(
        values: Column, size: int, combine: Callable[..., Column]
    ) -> Column:
        starts = sequence_from_one(F.size(values) - size + 1)
        offsets = range(-1, size - 1)
        return transform(
            starts, lambda pos: combine(*[values[pos + n] for n in offsets])
        )

    def select_fingerprints(hashes: Column, minima: Column) -> Column:
        def is_new_minimum(start: Column) -> Column:
            minimum_evicted = get(hashes, start - 2) == minima[start - 1]
            return (
                ~get(minima, start - 2).eqNullSafe(minima[start - 1]) | minimum_evicted
            )

        def build_fingerprint(start: Column) -> Column:
            min_hash = minima[start - 1]
            positions = [
                when(hashes[start + (n - 1)] == min_hash, start + n)
                for n in range(run_size)
            ]
            position = coalesce(*positions).alias("position")
            return struct(min_hash.alias("fingerprint"), lit(k).alias("k"), position)

        return transform(
            F.filter(sequence_from_one(F.size(minima)), is_new_minimum),
            build_fingerprint,
        )

    def winnow_hashes(hashes: Column) -> Column:
        return let(
            rolling_apply(hashes, run_size, least) if run_size > 1 else hashes,
            partial(select_fingerprints, hashes),
        )

    word_hashes = transform(words, lambda word: xxhash64(word))
    return let(
        let(word_hashes, lambda hashes: rolling_apply(hashes, k, xxhash64)),
        winnow_hashes,
    )


def _tokenize_text() -> Column:
    return split_lowercase_words(sanitize_text(), _SEPARATORS)


def _compute_fingerprints(words: Column, run_sizes: Mapping[int, int]) -> Column:
    return let(
        words,
        lambda tokens: concat(
            *[winnow(tokens, k, size) for k, size in run_sizes.items()]
        ),
    )


def _find_shared_fingerprints(
    texts: DataFrame, items: DataFrame, run_sizes: Mapping[int, int]
) -> DataFrame:
    """Collect each ``key``'s benchmark fingerprint hits as ``marks``, joining on hashes only."""
    item_fingerprints = items.select(
        "own_k", inline(_compute_fingerprints(col("words"), run_sizes))
    )
    benchmark_fingerprints = stage(
        item_fingerprints.filter("k = own_k").select("fingerprint").distinct(),
        "fingerprints",
    )
    doc_fingerprints = texts.select(
        "key", inline(_compute_fingerprints(_tokenize_text(), run_sizes))
    )
    shared = bloom_filter_join(
        doc_fingerprints, benchmark_fingerprints, "fingerprint", "left_semi"
    )
    return shared.groupBy("key").agg(
        collect_set(struct("k", "position")).alias("marks")
    )


def _expand_hits_to_windows(lengths: Sequence[int], gram: int, words: Column) -> Column:
    """Return the ``start``, ``length`` and ``wording`` of every window that contains a hit.

    Windows are matched with an equi-join, so a phrase shared by many items does not fan out to
    one row per item.
    """

    def build_windows(n: int) -> Column:
        k = min(n, gram)
        hit_positions = F.filter("marks", lambda hit: hit["k"] == k)["position"]
        starts = flatten(
            transform(hit_positions, lambda pos: sequence(pos - n + k, pos))
        )
        return transform(
            F.filter(
                array_distinct(starts),
                lambda pos: pos.between(1, F.size(words) - n + 1),
            ),
            lambda pos: struct(
                (pos - 1).alias("start"),
                lit(n).alias("length"),
                _window_text(words, pos, n),
            ),
        )

    return concat(*map(build_windows, lengths))


def _window_text(words: Column, start: Column, length: Column | int) -> Column:
    return array_join(F.slice(words, start, length), " ").alias("wording")


def _build_benchmark_windows(items: DataFrame) -> DataFrame:
    """Return each distinct benchmark window's ``wording`` and the ``item_ids`` containing it."""

    def build_window_texts(words: Column) -> Column:
        starts = sequence_from_one(F.size(words) - col("needed") + 1)
        return transform(starts, lambda pos: _window_text(words, pos, col("needed")))

    windows = items.select(
        "item_id", explode(let(col("words"), build_window_texts)).alias("wording")
    )
    return windows.groupBy("wording").agg(collect_set("item_id").alias("item_ids"))


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    positions = sequence("start", expr("start + length - 1"))
    hits = col("hit")
    starts = F.filter(hits, lambda pos, i: ~get(hits, i - 1).eqNullSafe(pos - 1))
    ends = F.filter(hits, lambda pos, i: ~get(hits, i + 1).eqNullSafe(pos + 1))
    spans = zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
    return (
        matches.groupBy("key")
        .agg(
            _union_arrays(positions).alias("hit"),
            _union_arrays(col("item_ids")).alias("item_ids"),
        )
        .select("key", F.size(hits).alias("n_hit"), spans.alias("spans"), "item_ids")
    )


def _union_arrays(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))

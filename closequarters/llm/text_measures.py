"""Exact per-text count metrics and the derived ratios used for quality scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import try_divide
from pyspark.sql.types import LongType, StructField, StructType

from closequarters.functions.columns import ColumnOrName
from closequarters.llm.arrays import (
    blocks,
    dictionary_encode_lists,
    distinct_pairs,
    list_parent_indices,
    split_words,
    sum_by_group,
)
from closequarters.llm.rows import select_texts

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

COUNT_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in those words",
    "n_symbols": "characters that match SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any run of REPEAT_WINDOW words that occurs more than once",
    "n_lines": "lines with a word",
    "n_stutter_words": "words that equal the word before them",
    "n_upper_words": "words whose cased letters are all capitals",
    "n_letterless_words": "words without a letter",
}


def compute_text_metrics(docs: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return ``doc_id``, ``extra_columns`` and the full text's ``COUNT_METRICS`` (0 if null)."""
    texts = select_texts(docs, *extra_columns)
    metric_fields = [StructField(name, LongType()) for name in COUNT_METRICS]
    return texts.mapInArrow(
        _compute_batch_metrics, StructType([*texts.drop("text").schema, *metric_fields])
    )


def ratio_columns() -> dict[str, Column]:
    """Return length-normalized metrics by name. Each is null for a text without words."""
    return {
        "word_length": try_divide("word_chars", "n_words"),
        "symbol_share": try_divide("n_symbols", "n_words"),
        "dup_line_share": try_divide("n_dup_lines", "n_lines"),
        "repeat_share": try_divide("n_repeat_words", "n_words"),
        "stutter_share": try_divide("n_stutter_words", "n_words"),
        "upper_share": try_divide("n_upper_words", "n_words"),
        "letterless_share": try_divide("n_letterless_words", "n_words"),
    }


def _compute_batch_metrics(batches):
    for block in blocks(batches):
        metrics = _compute_word_metrics(block["text"]) | _compute_line_metrics(
            block["text"]
        )
        result = block.drop_columns("text")
        for name in COUNT_METRICS:
            result = result.append_column(name, pa.array(metrics[name]))
        yield result


def _compute_word_metrics(texts):
    word_lists = split_words(texts)
    (words, codes), row_indices = dictionary_encode_lists(
        word_lists
    ), list_parent_indices(word_lists)
    doc_words = distinct_pairs(row_indices, codes)
    pair_rows = row_indices[doc_words.first]
    pair_codes = codes[doc_words.first]

    def sum_per_text(word_values):
        weighted_values = (
            word_values.to_numpy(zero_copy_only=False)[pair_codes] * doc_words.counts
        )
        return sum_by_group(pair_rows, weighted_values, len(texts))

    return {
        "n_words": sum_by_group(row_indices, None, len(texts)),
        "word_chars": sum_per_text(pc.utf8_length(words)),
        "n_symbols": sum_per_text(pc.count_substring_regex(words, SYMBOL_PATTERN)),
        "n_repeat_words": sum_by_group(
            row_indices[_in_repeated_window(doc_words)], None, len(texts)
        ),
        "n_stutter_words": sum_by_group(
            row_indices[1:][np.diff(doc_words.numbers) == 0], None, len(texts)
        ),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(words, r"\pL"))
        ),
    }


def _in_repeated_window(doc_words):
    """Flag the words in repeated n-grams by extending repeated prefixes one word at a time.

    Word ids are never shared between texts, so an n-gram crossing a text boundary never repeats.
    """
    word_ids = doc_words.numbers
    starts = np.arange(max(len(word_ids) - REPEAT_WINDOW + 1, 0))
    starts = starts[doc_words.counts[word_ids[starts]] > 1]
    prefix_ids = word_ids[starts]
    for offset in range(1, REPEAT_WINDOW):
        ngrams = distinct_pairs(prefix_ids, word_ids[starts + offset])
        is_repeated = ngrams.counts[ngrams.numbers] > 1
        starts = starts[is_repeated]
        prefix_ids = ngrams.numbers[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask


def _compute_line_metrics(texts):
    line_lists = pc.split_pattern(texts, "\n")
    lines, codes = dictionary_encode_lists(line_lists)
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy()[codes] > 0
    row_indices = list_parent_indices(line_lists)[has_word]
    first_indices = distinct_pairs(row_indices, codes[has_word]).first
    n_lines = sum_by_group(row_indices, None, len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - sum_by_group(row_indices[first_indices], None, len(texts)),
    }

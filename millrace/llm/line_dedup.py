"""Line-level deduplication: uses sliding windows of lines to remove passages that occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    lit,
    md5,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from millrace.llm.columns import (
    WHITE_SPACE,
    prefix_columns,
    document_key,
    prefixed_col,
    let,
    restore_columns,
)
from millrace.operators.joins import with_duplicate_key_totals
from millrace.sources.scratch import materialize


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return the line-number span and 128-bit digest of each sliding window of `window_lines` non-blank lines."""

    def to_numbered_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"), btrim(line, lit(WHITE_SPACE)).alias("content")
        )

    def hash_window(lines: Column) -> Column:
        span = _span(lines[0]["number"], lines[window_lines - 1]["number"] + 1)
        return struct(
            span.alias("span"),
            unhex(md5(concat_ws("\n", lines["content"]))).alias("digest"),
        )

    def hash_all_windows(lines: Column) -> Column:
        start_lines = F.slice(
            lines, 1, greatest(size(lines) - window_lines + 1, lit(0))
        )
        return transform(
            start_lines,
            lambda _, index: let(F.slice(lines, index + 1, window_lines), hash_window),
        )

    return let(
        F.filter(
            transform(split(text, "\n"), to_numbered_line),
            lambda line: line["content"] != "",
        ),
        hash_all_windows,
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted, with no span nested inside another."""

    def has_gap_before(index: Column) -> Column:
        return coalesce(
            get(spans, index - 1)["end"] < get(spans, index)["start"], lit(True)
        )

    opening_spans = F.filter(spans, lambda _, index: has_gap_before(index))
    closing_spans = F.filter(spans, lambda _, index: has_gap_before(index + 1))
    return zip_with(opening_spans["start"], closing_spans["end"], _span)


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by `spans` and join the rest with newlines."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(lines))
    retained_segments = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_segments), "\n")


def _find_repeated_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the `key` and `removed` line spans of each document that repeats an earlier window."""
    # Compute the key in a separate select; otherwise the full text would be rehashed for every window.
    keyed = docs.select(document_key().alias("key"), "text")
    windows = keyed.select("key", inline(_hash_line_windows(col("text"), window_lines)))
    occurrences = materialize(
        windows.select("digest", struct("key", "span").alias("place"))
    )
    duplicates = with_duplicate_key_totals(
        occurrences, "digest", "min(place) AS earliest", spread_by="place"
    )
    later_occurrences = duplicates.filter("place > earliest").select("place.*")
    return later_occurrences.groupBy("key").agg(
        let(sort_array(collect_set("span")), _merge_spans).alias("removed")
    )


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from each `text` every window of `window_lines` lines that occurs earlier in the corpus.

    Lines are split on line feeds and trimmed before comparison. Blank lines neither count towards a window nor break
    it, and are removed only when inside one. Occurrences are ordered by `doc_id` (nulls last), then by position in
    the text; different texts with the same id are ordered by hash. Adds `removed` (merged, zero-based, end-exclusive
    line spans) and `n_removed_lines`.

    All rows and other columns are preserved; a text that loses all its lines becomes empty. Null texts and texts
    shorter than a window are unchanged, and long texts are never truncated. Rows with the same id and text are
    treated as one document and get the same result. Empty input gives empty output. Very frequent windows are
    salted to avoid skew.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    with_spans = prefix_columns(docs, key=document_key()).join(
        _find_repeated_spans(docs, window_lines), "key", "left"
    )
    text = prefixed_col("text")
    spans = col("removed")
    removed_spans = coalesce(spans, array())
    return restore_columns(
        with_spans,
        text=when(spans.isNull(), text).otherwise(
            let(split(text, "\n"), lambda lines: _remove_spans(lines, spans))
        ),
        removed=removed_spans,
        n_removed_lines=aggregate(
            removed_spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        ),
    )

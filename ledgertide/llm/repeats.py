"""Exact substring deduplication: remove every byte of a long string that occurs more than once.

Follows Lee et al., 2022, "Deduplicating Training Data Makes Language Models Better".
A suffix array of the whole corpus would be many times its size, so the sort is partitioned:

1. Texts are split into overlapping pieces around content-defined anchors (``anchors``). A piece
   whose anchor occurs only once cannot contain a repeated window and is pruned.
2. Distinct pieces are shuffled by anchor. Each task builds the collection BWT and longest common
   prefixes (LCP) of its pieces column by column, one bounded block at a time (``collection_bwt``).
   An LCP as long as the window marks a repeat.
3. A hot anchor has too many distinct pieces for one block, e.g. at the edge of boilerplate. Its
   pieces are split recursively around longer anchors, up to the length of the window itself.
4. The repeats are joined back to every occurrence of their piece and merged into spans.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

from ledgertide.llm.anchors import find_pieces
from ledgertide.llm.collection_bwt import find_long_matches, write_bwt
from ledgertide.llm.tasks import (
    Batches,
    flatten_to_bytes,
    map_batches,
    open_file_system,
    split_batches,
)
from ledgertide.llm.text import (
    split_around_spans,
    document_key,
    bind_once,
    text_or_empty,
)
from ledgertide.operators.joins import size_aware_join
from ledgertide.runtime import (
    make_run_path,
    store,
    materialize_with_stats,
    get_target_parallelism,
)
from ledgertide.sources.files import qualify_path

WINDOW_BYTES = 400
BLOCK_PIECES = 8192
# Hashing needs about 50 bytes of working memory per input byte, which should fit in the CPU cache.
HASH_BATCH_BYTES = 2**16
# Each level of recursion splits a piece into about this many smaller pieces.
REFINEMENT = 4

_PIECE_COLUMNS = ("anchor", "start", "n_windows", "column", "times")


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated substrings in a DataFrame of ``owner``, ``content`` and ``copies`` counts."""

    window: int
    block_pieces: int

    def spans(self, texts: DataFrame, n_starts: int) -> DataFrame:
        """Return ``owner``, ``begin`` and ``end`` of repeated spans, which may overlap."""
        pieces = store(self._shared_pieces(texts, n_starts))
        by_piece = pieces.groupBy("anchor", "column", "content")
        distinct_pieces = store(by_piece.agg(F.sum("copies").alias("copies")))
        distinct_pieces = distinct_pieces.withColumn("owner", _digest("content"))

        group_sizes = distinct_pieces.groupBy("anchor").count()
        hot_anchors = materialize_with_stats(
            group_sizes.where(col("count") > self.block_pieces)
        )
        if hot_anchors.n_rows and n_starts > 1:
            regular_pieces = size_aware_join(
                distinct_pieces, hot_anchors, ["anchor"], "left_anti", hot_keys=True
            )
            hot_pieces = size_aware_join(
                distinct_pieces, hot_anchors, ["anchor"], "left_semi", hot_keys=True
            )
            refined_spans = self.spans(hot_pieces, max(1, n_starts // REFINEMENT))
            piece_spans = self._sort_suffixes(regular_pieces).unionByName(refined_spans)
        else:
            piece_spans = self._sort_suffixes(distinct_pieces)

        spans_by_digest = materialize_with_stats(
            piece_spans.withColumnRenamed("owner", "digest")
        )
        occurrences = pieces.select(
            "owner", "start", "run_on", _digest("content").alias("digest")
        )
        return size_aware_join(
            occurrences, spans_by_digest, ["digest"], hot_keys=True
        ).select(
            "owner",
            (col("start") + col("begin")).alias("begin"),
            (col("start") + col("end") + col("run_on")).alias("end"),
        )

    def _shared_pieces(self, texts: DataFrame, n_starts: int) -> DataFrame:
        """Return every occurrence of a piece whose anchor is not unique, with its content."""
        texts = texts.select("owner", "content", "copies").where(
            length("content") >= self.window
        )
        locations = store(self._locate_pieces(texts, n_starts))
        anchor_counts = locations.groupBy("anchor").agg(
            F.sum(col("times") * col("copies")).alias("uses")
        )
        shared_anchors = materialize_with_stats(
            anchor_counts.where("uses > 1").select("anchor")
        )
        shared_locations = size_aware_join(
            locations, shared_anchors, ["anchor"], "left_semi", hot_keys=True
        )
        sorted_locations = sort_array(
            collect_set(struct("start", struct(*_PIECE_COLUMNS).alias("place")))
        )
        locations_by_owner = materialize_with_stats(
            shared_locations.groupBy("owner").agg(
                sorted_locations["place"].alias("places")
            )
        )

        def extract_piece(content: Column, location: Column) -> Column:
            piece = substring(
                content, location["start"] + 1, location["n_windows"] + self.window - 1
            )
            return location.withField("content", piece)

        pieces = bind_once(
            col("content"),
            lambda text: transform("places", lambda loc: extract_piece(text, loc)),
        )
        return (
            size_aware_join(texts, locations_by_owner, ["owner"])
            .select("owner", "copies", inline(pieces))
            .withColumn("copies", col("copies") * col("times"))
            .withColumn("run_on", (col("times") - 1) * col("n_windows"))
            .drop("times", "n_windows")
        )

    def _locate_pieces(self, texts: DataFrame, n_starts: int) -> DataFrame:
        window_bytes = self.window

        def locate_in_batches(batches: Batches) -> Batches:
            for batch in split_batches(batches, "content", HASH_BATCH_BYTES):
                pieces = find_pieces(
                    *flatten_to_bytes(batch["content"]), window_bytes, n_starts
                )
                owners = batch.select(["owner", "copies"]).take(pieces.pop("text_no"))
                yield pa.record_batch(
                    {"owner": owners[0], "copies": owners[1], **pieces}
                )

        owner_schema = (
            f"owner {texts.schema['owner'].dataType.simpleString()}, copies bigint"
        )
        location_schema = (
            "anchor bigint, start int, n_windows int, column int, times int"
        )
        return map_batches(
            texts, locate_in_batches, f"{owner_schema}, {location_schema}"
        )

    def _sort_suffixes(self, pieces: DataFrame) -> DataFrame:
        """Return the repeated span of every piece that has one."""
        spark = pieces.sparkSession
        window_bytes = self.window
        block_pieces = self.block_pieces
        scratch_dir = qualify_path(spark, make_run_path(spark, "transforms"))

        def sort_blocks(batches: Batches) -> Batches:
            for block in _iter_blocks(batches, block_pieces):
                yield _find_repeats_in_block(block, window_bytes, scratch_dir)

        partitioned = pieces.repartition(
            get_target_parallelism(spark), "anchor"
        ).sortWithinPartitions("anchor")
        return map_batches(partitioned, sort_blocks, "owner binary, begin int, end int")


def _digest(column: str) -> Column:
    return unhex(sha2(column, 256))


def _iter_blocks(batches: Batches, block_pieces: int) -> Batches:
    """Yield anchor-sorted pieces in blocks, extending each to the end of its last anchor group."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > block_pieces:
            anchors = pending["anchor"].to_numpy()
            end = np.searchsorted(anchors, anchors[block_pieces - 1], "right")
            if end == len(pending):
                break
            yield pending.slice(0, end)
            pending = pending.slice(end)
    if pending is not None:
        yield pending


def _find_repeats_in_block(
    block: pa.RecordBatch, window_bytes: int, scratch_dir: str
) -> pa.RecordBatch:
    """Write a block's BWT to a temporary file, scan it for repeats and delete the file."""
    # A piece with multiple copies is included twice, which is enough for it to match itself.
    duplicate_indices = np.flatnonzero(block["copies"].to_numpy() > 1)
    strings = pa.concat_batches([block, block.take(duplicate_indices)])
    columns = strings["column"].to_numpy()
    first_match, last_match = np.full((2, len(strings)), -1, np.int32)

    file_system, directory = open_file_system(scratch_dir)
    file_system.create_dir(directory)
    path = f"{directory}/{uuid.uuid4().hex}.arrows"
    with file_system.open_output_stream(path) as sink:
        write_bwt(sink, *flatten_to_bytes(strings["content"]), columns)
    with file_system.open_input_stream(path) as source:
        for column, matching in find_long_matches(source, window_bytes):
            first_match[matching] = column
            last_match[matching] = np.maximum(last_match[matching], column)
    file_system.delete_file(path)

    # A piece has at most window_bytes windows, so its repeats form one contiguous span.
    matched_indices = np.flatnonzero(last_match[: len(block)] >= 0)
    begin = (first_match - columns)[matched_indices]
    end = (last_match - columns + window_bytes)[matched_indices]
    return pa.record_batch(
        {"owner": block["owner"].take(matched_indices), "begin": begin, "end": end}
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both ``begin`` and ``end`` must be ascending."""
    run_starts = F.filter(
        spans, lambda s, i: (i == 0) | (s["begin"] > get(spans, i - 1)["end"])
    )
    run_ends = F.filter(
        spans,
        lambda s, i: (i == size(spans) - 1) | (get(spans, i + 1)["begin"] > s["end"]),
    )
    return zip_with(
        run_starts, run_ends, lambda first, last: first.withField("end", last["end"])
    )


def remove_repeats(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, block_pieces: int = BLOCK_PIECES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of each row.

    A byte of the UTF-8 text is removed if it lies in a window of ``window_bytes`` that also occurs
    elsewhere, in the same or another row. All occurrences are removed, even overlapping ones, so no
    tie-breaking is needed. Spans are maximal ``[begin, end)`` ranges. ``kept`` is binary because a
    span may end mid-character. ``block_pieces`` bounds task memory and never changes the result.

    Null text is treated as empty, and texts shorter than the window are unchanged. Duplicate rows
    count as repeats. Null or duplicate ids are passed through, and other columns are ignored.
    """
    if window_bytes < 1 or block_pieces < 1:
        raise ValueError("The window and the block size must be positive.")
    texts = docs.select(
        "doc_id",
        struct(*document_key()).alias("owner"),
        text_or_empty().cast("binary").alias("content"),
        lit(1).cast("bigint").alias("copies"),
    )
    raw_spans = _RepeatFinder(window_bytes, block_pieces).spans(
        texts, (window_bytes + 1) // 2
    )
    sorted_spans = sort_array(collect_set(struct("begin", "end")))
    spans_by_owner = materialize_with_stats(
        raw_spans.groupBy("owner").agg(
            bind_once(sorted_spans, _merge_spans).alias("spans")
        )
    )
    spans = coalesce("spans", array())
    retained_segments = bind_once(
        col("content"), lambda content: split_around_spans(content, spans)
    )
    return size_aware_join(texts, spans_by_owner, ["owner"], "left").select(
        "doc_id",
        length("content").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        concat_ws("", retained_segments).cast("binary").alias("kept"),
    )

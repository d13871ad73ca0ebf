"""Bin-pack tokenized documents into training sequences, splitting only those that are too long.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has
one entry per possible length regardless of corpus size. Each piece is then assigned a slot by its
rank among the pieces of its length. The result is equivalent to a single global best-fit packing.

The plan does not fix which piece of a given length goes into which slot. That assignment is used to
follow a training order, so a curriculum requires no extra sequences.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linksieve.llm.batches import (
    Columns,
    map_batches,
    segment_aranges,
    slice_text_batches,
)
from linksieve.llm.bins import Pattern, plan_bins
from linksieve.llm.corpus import text_or_empty
from linksieve.llm.encoding import text_encoder
from linksieve.llm.running import RunningTotals
from linksieve.sources.files import stage
from linksieve.sources.tables import literal_table

SEQUENCE_LENGTH = 2048

_BYTES_PER_ID = 4


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    position: Column | None = None,
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian uint32 token
    ids. Every document ends with ``eos_token_id``, so a null or empty text yields one piece of
    length 1. Duplicate rows yield duplicate pieces. The tokenizer file is read once by the calling
    process and serialized with the job. If the documents' training ``position`` is given, it is
    added to their pieces as a long column of that name.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.lit(position).cast("long").alias("position"),
        text_or_empty().alias("text"),
    )
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = text_encoder(tokenizer_config)
        eos_bytes = np.uint32(eos_token_id).tobytes()
        step = _BYTES_PER_ID * capacity
        for batch in slice_text_batches(batches):
            all_ids, offsets = encode(batch["text"])
            encoded = [
                all_ids[start:stop].tobytes() + eos_bytes
                for start, stop in pairwise(offsets)
            ]
            pieces = [
                ids[i : i + step] for ids in encoded for i in range(0, len(ids), step)
            ]
            n_pieces = np.array([(len(ids) + step - 1) // step for ids in encoded])
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": segment_aranges(n_pieces),
                "start": segment_aranges(n_pieces) * capacity,
                "length": [len(ids) // _BYTES_PER_ID for ids in pieces],
                "ids": pieces,
                "position": batch["position"].take(doc_indices),
            }

    schema = (
        "doc_id long, piece int, start long, length long, ids binary, position long"
    )
    chunked = map_batches(texts, tokenize_batches, schema)
    return chunked.drop("position") if position is None else chunked


def pack_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, order: str | None = None
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Accepts any DataFrame with a ``length`` between 1 and ``capacity``, and passes other columns
    through. Pieces of equal length are assigned in hash order, so reruns are deterministic.

    ``order`` may name a column of training positions, which are truncated to integers (null is 0).
    A sequence then gets pieces of similar relative rank within their lengths, and sequences are
    numbered by the position of their longest piece. The more pieces there are of each length, the
    more closely the result follows the order.
    """
    pieces = stage(pieces, "pieces")
    position = F.coalesce(F.col(order).cast("long"), F.lit(0)) if order else None
    ranks = RunningTotals(pieces, "length", F.xxhash64("*"), F.lit(1), position)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n_pieces in ranks.totals("n_pieces").take(capacity + 1):
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} has no place in sequences of {capacity}"
            )
        counts[length] = n_pieces

    # Safe to broadcast: the plan has a few patterns per possible length, regardless of piece count.
    slots = F.broadcast(_slots(pieces.sparkSession, plan_bins(counts)))
    ranked = ranks.rows("rank").join(slots, F.col("row.length") == F.col("size"))
    assignment = _assign_slot(F.col("rank"), F.col("n_pieces"), F.col("slots"))
    assigned = ranked.select("row", "size", F.inline(F.array(assignment))).selectExpr(
        "row",
        "slot.first_sequence + turn div slot.per_sequence AS sequence_id",
        "slot.first_offset + turn % slot.per_sequence * size AS offset",
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    packed = assigned.select(
        row.withField("offset", F.col("offset")).alias("row")
    ).select("row.*")
    return _number_by_position(packed, position) if order else packed


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into ``sequence_id, ids, doc_ids, offsets``, with one start offset per piece."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _slots(spark: SparkSession, patterns: Sequence[Pattern]) -> DataFrame:
    """Return ``size, n_pieces, slots``, with one slot per run of each pattern, largest first."""
    rows, n_sequences = [], 0
    for runs, n_bins in patterns:
        offset = 0
        for size, per_bin in runs:
            rows.append((size, per_bin * n_bins, per_bin, n_sequences, offset))
            offset += size * per_bin
        n_sequences += n_bins
    fields = ["n_places", "per_sequence", "first_sequence", "first_offset"]
    columns = np.array(rows, np.int64).reshape(-1, 1 + len(fields)).T
    table = literal_table(
        spark, ", ".join(f"{name} long" for name in ["size", *fields]), *columns
    )
    slots = F.sort_array(F.collect_list(F.struct(*fields)), asc=False)
    return table.groupBy("size").agg(
        F.sum("n_places").alias("n_pieces"), slots.alias("slots")
    )


def _assign_slot(rank: Column, n_pieces: Column, slots: Column) -> Column:
    """Return the ``slot`` assigned to the piece of this rank and its index in that slot, ``turn``.

    Each slot takes evenly spaced pieces from those not assigned to earlier slots, so every pattern
    draws from the full range of the order.
    """

    def make_state(index: Column, n_remaining: Column, slot: Column) -> Column:
        return F.struct(
            index.alias("turn"), n_remaining.alias("n_left"), slot.alias("slot")
        )

    def try_assign(state: Column, slot: Column) -> Column:
        index = state["turn"]
        n_remaining = state["n_left"]
        slot_capacity = slot["n_places"]

        def count_assigned(prefix_length: Column) -> Column:
            # Use a decimal: the product overflows a long once a length has three billion pieces.
            return F.call_function(
                "div", prefix_length.cast("decimal(18)") * slot_capacity, n_remaining
            )

        n_before = count_assigned(index)
        return (
            F.when(state["slot"].isNotNull(), state)
            .when(
                count_assigned(index + 1) > n_before,
                make_state(n_before, n_remaining, slot),
            )
            .otherwise(
                make_state(index - n_before, n_remaining - slot_capacity, state["slot"])
            )
        )

    null_slot = F.get(slots, -1)
    return F.aggregate(slots, make_state(rank, n_pieces, null_slot), try_assign)


def _number_by_position(packed: DataFrame, position: Column) -> DataFrame:
    packed = stage(packed, "packed")
    sort_key = F.max_by(position, F.struct("length", position)).alias("due")
    sequences = stage(
        packed.groupBy("sequence_id").agg(sort_key, F.lit(0).alias("corpus")),
        "sequences",
    )
    ranks = RunningTotals(
        sequences, "corpus", F.xxhash64("sequence_id"), F.lit(1), F.col("due")
    )
    id_mapping = ranks.rows("number").select("row.sequence_id", "number").hint("merge")
    numbered = packed.select("sequence_id", F.struct("*").alias("row")).join(
        id_mapping, "sequence_id"
    )
    row = F.col("row").withField("sequence_id", F.col("number"))
    return numbered.select(row.alias("row")).select("row.*")

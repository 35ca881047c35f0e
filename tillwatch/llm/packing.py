"""Pack tokenized documents into as few training sequences as possible, without splitting documents that fit.

A single bin-packing plan is built from the length histogram of the whole corpus (see `bin_plan`). Each piece is
then assigned a slot using only its length and its rank among pieces of that length.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

from tillwatch.llm.bin_plan import Bins, plan_bins
from tillwatch.llm.support.arrays import (
    sizes_to_bounds,
    concat_ranges,
    row_indices,
    to_binary,
    to_lists,
    to_struct,
)
from tillwatch.llm.support.numbering import with_row_number
from tillwatch.llm.support.tokenizer import TextTokenizer
from tillwatch.llm.support.workers import apply_text_udf, prepare_workers
from tillwatch.sources.files import Location


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_file: Location,
    capacity: int = 2048,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split results longer than `capacity` into pieces of that size.

    Returns `doc_id`, `piece` (0-based), `start` (token offset within the document), `length`, and `ids` encoded as
    little-endian uint32. Null or empty text yields only the EOS token. Every row is processed, including those
    with null or duplicate ids; other columns are ignored.

    `by_word` tokenizes each distinct word only once, which is several times faster. It produces the same ids for
    tokenizers that drop whitespace and split punctuation from letters, and must not be used with others.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        TextTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, bounds = (
            tokenizer_bc.value.by_word(texts)
            if by_word
            else tokenizer_bc.value.by_text(texts)
        )
        ids = np.insert(ids, bounds[1:], eos_id)
        bounds = bounds + np.arange(len(bounds))
        counts = -(-np.diff(bounds) // capacity)
        starts = bounds[
            row_indices(sizes_to_bounds(counts))
        ] + capacity * concat_ranges(np.zeros_like(counts), counts)
        return to_lists(
            to_binary(ids, np.append(starts, len(ids))).cast(pa.binary()),
            sizes_to_bounds(counts),
        )

    pieces = docs.select(
        "doc_id",
        apply_text_udf(tokenize_and_split, "array<binary>", "text").alias("pieces"),
    )
    return pieces.select("doc_id", posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, using dominance reduction and then best fit.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns are passed through, but
    existing `sequence_id` and `offset` columns are replaced. Sequences are numbered from 0 and have no gaps.
    Pieces of equal length are assigned slots in `doc_id`, `piece` order, and duplicate rows each get their own slot.
    Empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    ranked = with_row_number(
        pieces.select("length", struct("*").alias("row")),
        "length",
        ["row.doc_id", "row.piece"],
        "n",
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        ranked.groupBy(when(col("length").between(1, capacity), ranked.length))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[length] = count
    prepare_workers(spark)
    slot_index_bc = spark.sparkContext.broadcast(_SlotIndex(plan_bins(counts), counts))

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return slot_index_bc.value.find(lengths.to_numpy(), ranks.to_numpy())

    return ranked.select("row", assign_slots("length", "n").alias("place")).select(
        "row.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces per sequence, and record the start `offsets` of the pieces."""
    pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


class _SlotIndex:
    """A packing plan's slots as runs sorted by length. The n-th piece of a length gets the n-th slot of that length."""

    def __init__(self, plan: list[Bins], counts: np.ndarray):
        runs, sequence_id = [], 0
        for bins in plan:
            offset = 0
            for length, copies in bins.contents:
                runs.append((length, sequence_id, offset, copies, copies * bins.count))
                offset += length * copies
            sequence_id += bins.count
        _, self._sequences, self._offsets, self._copies, slot_counts = (
            np.array(sorted(runs), np.int64).reshape(-1, 5).T
        )
        self._first_of_run = sizes_to_bounds(slot_counts)
        self._first_of_length = sizes_to_bounds(counts)

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> pa.StructArray:
        slots = self._first_of_length[lengths] + ranks
        run = np.searchsorted(self._first_of_run, slots, "right") - 1
        bin_idx, copy_idx = np.divmod(
            slots - self._first_of_run[run], self._copies[run]
        )
        return to_struct(
            sequence_id=self._sequences[run] + bin_idx,
            offset=self._offsets[run] + copy_idx * lengths,
        )

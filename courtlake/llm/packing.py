"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Documents are randomly assigned to groups
of bounded size, and each group is packed independently, so the work scales to any number of tasks.
"""

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtlake.llm.corpus import select_id_and_text
from courtlake.llm.layout import with_random_values
from courtlake.llm.tokens import ID_DTYPE, Encoder
from courtlake.llm.words import bounded_batches, release_memory

SEQUENCE_TOKENS = 1024
PIECES_PER_GROUP = 8192
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into full sequences and a remainder.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (encoded as little-endian unsigned 32-bit integers).

    A null or empty text yields only the EOS token, and long texts are never truncated. Each row is
    treated as a separate document, even if its id is duplicated or null. Other columns are
    ignored. Empty input produces no pieces.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    arrow_schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))

    def iter_pieces(batch: pa.RecordBatch, encoder: Encoder) -> Iterator[tuple]:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            token_ids = np.append(encoder.encode(text), eos_id).astype(ID_DTYPE)
            for start in range(0, len(token_ids), capacity):
                piece = token_ids[start : start + capacity]
                yield doc_id, start, len(piece), len(token_ids), piece.tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in bounded_batches(batches):
            encoder = encoder or Encoder(tokenizer_definition)
            yield pa.record_batch(
                list(zip(*iter_pieces(batch, encoder))), schema=arrow_schema
            )
        del encoder
        release_memory()

    return select_id_and_text(documents).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length to the first bin with enough space, and return (bin, offset) pairs.

    A tournament tree over the bins stores the maximum free space under each node, so finding the
    leftmost bin that fits and updating the tree both take logarithmic time.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    placements = []
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"a piece of {length} tokens exceeds the capacity of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placements.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    The pieces of a sequence are contiguous from offset 0. Ties in length are broken by a seeded
    random value, so the result does not depend on how the input is partitioned. Other columns
    pass through; an existing ``sequence_id`` or ``offset`` is overwritten.
    """
    randomized = with_random_values(pieces, seed)
    num_groups = math.ceil(randomized.count() / pieces_per_group)
    grouped = randomized.select(
        "row",
        "draw",
        "row.start",
        "row.length",
        F.floor(F.col("draw") * num_groups).alias("group"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "descending") for name in ("length", "draw", "start")]
        )
        bins, offsets = np.array(
            first_fit(group["length"].to_pylist(), capacity), np.int64
        ).T
        sequence_ids = (group["group"][0].as_py() << 32) + bins
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    output_schema = (
        StructType([randomized.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = grouped.groupBy("group").applyInArrow(pack_group, output_schema)
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    return packed.select(row.withField("offset", F.col("offset")).alias("row")).select(
        "row.*"
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``piece_lengths`` (for attention masks) and ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = F.rpad(
        token_ids,
        padded_length * ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.length").alias("piece_lengths"),
        padded_ids.alias("ids"),
    )

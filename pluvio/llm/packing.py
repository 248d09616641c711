"""Best-two-fit packing of token sequences into fixed-size training sequences."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pluvio.llm.common import TEXTS_PER_BATCH, keep, map_texts, texts_of
from pluvio.llm.tokens import file_encoder, pack_ids, word_level_file

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
    ]
)
PLACED = pa.schema([*PIECES, ("sequence_id", pa.int64()), ("offset", pa.int64())])


def token_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's tokens and end id, cut only where longer than ``capacity``.

    One row per piece: doc_id, piece, start, length and the CRC-32 of its
    packed ids.  A null or empty text is the end id alone; rows without an id
    take no part.
    """
    path, end = tokenizer or word_level_file(), pack_ids([end_id])

    def cut(ids: list[int], texts: list[str]) -> dict:
        rows = []
        for doc, packed in zip(ids, file_encoder(path, keeps_space=False)(texts)):
            packed += end
            for piece, at in enumerate(range(0, len(packed), 4 * capacity)):
                part = packed[at : at + 4 * capacity]
                rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        return dict(zip(PIECES.names, zip(*rows) if rows else [()] * len(PIECES)))

    return map_texts(texts_of(docs, id_col, text_col), cut, PIECES, at_once=TEXTS_PER_BATCH)


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How to fill bins: lengths that go together, and how many bins are filled so.

    A bin takes the longest item, then again and again the longest that still
    fits.  Its shortest item then makes way for two others if they fill the gap
    and its place more tightly.  Bins filled alike are made together, so the
    work depends on the number of different lengths only.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths, bins = np.arange(capacity + 1), []
    while (longest := int(np.maximum.accumulate(np.where(left > 0, lengths, 0))[-1])) > 0:
        chosen, gap = [], capacity
        free = left.copy()
        while longest:
            take = min(int(free[longest]), gap // longest)
            chosen += [longest] * take
            free[longest] -= take
            gap -= take * longest
            longest = int(lengths[: gap + 1][free[: gap + 1] > 0].max(initial=0))
        if gap and (two := _two_for(free, chosen[-1], chosen[-1] + gap)):
            chosen[-1:] = two
        repeat = min(int(left[n]) // k for n, k in Counter(chosen).items())
        for n in chosen:
            left[n] -= repeat
        bins.append((tuple(chosen), repeat))
    return bins


def _two_for(free: np.ndarray, least: int, room: int) -> list[int]:
    """The two free items with the largest sum above ``least`` that fit into ``room``; else none."""
    fits = np.maximum.accumulate(np.where(free[: room + 1] > 0, np.arange(room + 1), 0))
    first = np.flatnonzero(free[:room])
    second = fits[room - first]
    alone = (second == first) & (free[first] < 2)
    second[alone] = fits[first[alone] - 1]
    sums = np.where(second > 0, first + second, 0)
    if not len(sums) or sums.max() <= least:
        return []
    at = int(sums.argmax())
    return [int(first[at]), int(second[at])]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every piece: adds sequence_id and offset; sequences have no gaps.

    The driver sees only how many pieces each length has, at most ``capacity``
    numbers, and plans the bins from these.  A piece finds its place by its
    rank among the pieces of its length; ranks are counted in slices, so a
    length that most pieces share is spread over many tasks.
    """
    spark = pieces.sparkSession
    pieces = keep(pieces, "pieces")
    slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sliced = pieces.withColumn("slice", F.expr(f"pmod(xxhash64(doc_id, piece), {slices})"))
    sizes = keep(sliced.groupBy("length", "slice").agg(F.count("*").alias("pieces")), "lengths")
    counts = {r.length: r.pieces for r in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "slice", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base"))
    order = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    ranked = sliced.withColumn("place", F.row_number().over(order) - 1).join(bases, ["length", "slice"])
    ranked = ranked.select(*PIECES.names, (F.col("base") + F.col("place")).cast("long").alias("place"))
    slots = _slots(best_two_fit(counts, capacity))

    def place(batches):
        for batch in batches:
            at = batch["place"].to_numpy()
            length = batch["length"].to_numpy()
            sequence, offset = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            for n in np.unique(length):
                rows = np.flatnonzero(length == n)
                first, bins, offsets = slots[int(n)]
                slot = np.searchsorted(first, at[rows], "right") - 1
                sequence[rows] = bins[slot] + at[rows] - first[slot]
                offset[rows] = offsets[slot]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in PIECES.names), pa.array(sequence), pa.array(offset)], schema=PLACED
            )

    return ranked.mapInArrow(place, from_arrow_schema(PLACED))


def _slots(bins: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, where runs of its ranks begin, and the first sequence and the offset of each run."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    used, sequence = Counter(), 0
    for chosen, repeat in bins:
        offset = 0
        for n in chosen:
            runs.setdefault(n, []).append((used[n], sequence, offset))
            used[n] += repeat
            offset += n
        sequence += repeat
    return {n: tuple(np.array(column, np.int64) for column in zip(*rows)) for n, rows in runs.items()}


def pack_documents(docs: DataFrame, capacity: int = 2048, **options) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece with its place.

    ``options`` are those of ``token_pieces``.  An empty table gives an empty
    result; repeated rows are packed each.
    """
    return pack(token_pieces(docs, capacity, **options), capacity)

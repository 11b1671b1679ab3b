"""Packing tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .tokens import word_ids

END_OF_DOCUMENT = 1
PIECES_IN_A_BLOCK = 16_384
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every document, closed by id 1 and cut every ``capacity`` ids.

    Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers). ``tokenizer`` is a ``tokenizers`` file that drops white space. A
    null text counts as empty: one piece with the closing id alone.
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    names = [c.split()[0] for c in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = memoryview(ids.of(text.as_py()) + end)
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length goes to the fullest bin that has room for it."""
    bins: list[list[int]] = []
    rooms: list[int] = []
    having: dict[int, list[int]] = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        if at == len(rooms):
            bins.append([length])
            k, room = len(bins) - 1, capacity - length
        else:
            room = rooms.pop(at)
            k = having[room].pop()
            bins[k].append(length)
            room -= length
        if room:
            insort(rooms, room)
            having[room].append(k)
    return bins


class Fillings:
    """The undominated ways to fill ``room`` from the lengths left, fullest first; ``None`` for each dominated one met.

    ``left`` counts each length. Sets of sums are the bits of whole numbers:
    ``reach[i]`` has the sums that the ``i`` shortest lengths can make, so the
    search for a sum never takes a length that leads nowhere.
    """

    def __init__(self, left: Counter, room: int) -> None:
        self.left = left
        self.sizes = sorted(size for size, n in left.items() if n and size <= room)
        self.room, self.reach = room, [1]
        mask = (1 << room + 1) - 1
        for size in self.sizes:
            self.reach.append(_sums(self.reach[-1], size, min(left[size], room // size)) & mask)

    def __iter__(self) -> Iterator[list[int] | None]:
        sums = self.reach[-1]
        while sums:
            total = sums.bit_length() - 1
            sums ^= 1 << total
            for filling in self._with_sum(total, len(self.sizes)):
                yield None if self._dominated(filling, self.room - total) else filling

    def _with_sum(self, total: int, upto: int) -> Iterator[list[int]]:
        """Every way to make ``total`` from the ``upto`` shortest lengths, long ones first."""
        if not total:
            yield []
            return
        while upto and self.reach[upto] >> total & 1:
            upto -= 1
            size = self.sizes[upto]
            for n in range(min(self.left[size], total // size), 0, -1):
                if self.reach[upto] >> total - n * size & 1:
                    for rest in self._with_sum(total - n * size, upto):
                        yield [size] * n + rest

    def _dominated(self, filling: list[int], free: int) -> bool:
        """Whether a length left over fits in place of some of the filling's: then that filling is as good or better."""
        used = Counter(filling)
        spare = sum(1 << size for size in self.sizes if self.left[size] > used[size])
        own = sum(1 << size for size in used)
        if _within(used, free) & spare & ~own:
            return True
        return any(spare >> size & 1 and _within(used - Counter({size: used[size]}), free) >> size & 1 for size in used)


def _sums(reach: int, size: int, n: int) -> int:
    """``reach`` with up to ``n`` times ``size`` added."""
    step = 1
    while n:
        step = min(step, n)
        reach |= reach << size * step
        n -= step
        step *= 2
    return reach


def _within(lengths: Counter, free: int) -> int:
    """Every number that is a sum of some ``lengths`` or above one by ``free`` at most."""
    sums = 1
    for size, n in lengths.items():
        sums = _sums(sums, size, n)
    return _sums(sums, 1, free)


def bin_completion(lengths: list[int], capacity: int, steps: int = 2_000) -> list[list[int]]:
    """Bins of ``capacity`` that hold all ``lengths``, as few as a branch-and-bound search finds.

    The best-fit solution is the first incumbent; it is optimal if it has no
    more bins than the total length needs. Otherwise each step completes bins
    around the largest length left with one of its undominated ``Fillings``,
    fullest first: as many bins as the lengths left allow and, on the way back,
    a single one. It turns back where the waste so far rules out fewer bins than
    the incumbent has. That is exhaustive, and so may take forever: the search
    ends once it has met ``steps`` fillings more than the incumbent has bins.
    """
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    least = -(-total // capacity)
    if len(best) <= least:
        return best
    left = Counter(lengths)
    made: list[tuple[list[int], int]] = []
    waste = bins = 0

    def completion(nth: int) -> tuple[list[int], int] | None:
        """The ``nth`` way to go on from here: a filling and how many bins get it."""
        nonlocal allowed
        top = max(left)
        others = Counter(left)
        others[top] -= 1
        for way in Fillings(others, capacity - top):
            allowed -= 1
            if allowed < 0:
                break
            if way is None:
                continue
            filling = [top, *way]
            most = min(left[size] // n for size, n in Counter(filling).items())
            if nth < 1 or most > 1 and nth < 2:
                return filling, 1 if nth else most
            nth -= 1 + (most > 1)
        return None

    def put(filling: list[int], times: int) -> None:
        nonlocal waste, bins
        for size in filling:
            left[size] -= times
            if not left[size]:
                del left[size]
        waste += times * (capacity - sum(filling))
        bins += times

    tried = [0]  # ways tried at each place of the current path; they are made again when it comes back
    allowed = steps + len(best)
    while tried and allowed > 0:
        choice = completion(tried[-1])
        tried[-1] += 1
        if choice is None:
            allowed -= 1
            tried.pop()
            if made:
                filling, times = made.pop()
                put(filling, -times)
            continue
        put(*choice)
        made.append(choice)
        if not left:
            if bins < len(best):
                best = [list(filling) for filling, times in made for _ in range(times)]
            if len(best) <= least:
                break
        if left and -(-(total + waste) // capacity) < len(best):
            tried.append(0)
        else:
            filling, times = made.pop()
            put(filling, -times)
    return best


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place in a packed sequence.

    Adds to the columns of ``document_pieces`` the ``sequence_id`` and the
    ``offset`` there; the pieces of a sequence follow each other without gaps.
    Pieces are dealt at random into blocks of about ``PIECES_IN_A_BLOCK``, each
    packed by a task of its own, which costs one sequence in thousands at most.
    Repeated rows are packed as often as they occur. No rows give no sequences.
    """
    pieces = stored(document_pieces(docs, tokenizer, capacity, id_col, text_col).withColumn("spread", F.rand(seed=7)))
    blocks = max(-(-pieces.count() // PIECES_IN_A_BLOCK), 1)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        having = {length: list(at) for length, at in rows.groupby("length").indices.items()}
        base = int(rows["block"].iat[0]) << 32
        order, sequence, offset = [], [], []
        for k, filling in enumerate(bin_completion(rows["length"].tolist(), capacity)):
            at = 0
            for length in filling:
                order.append(having[length].pop())
                sequence.append(base + k)
                offset.append(at)
                at += length
        return rows.drop(columns=["block"]).iloc[order].assign(sequence_id=sequence, offset=offset)

    dealt = pieces.select("*", F.floor(F.col("spread") * blocks).alias("block")).drop("spread")
    # Blocks are small but take long; without a number of partitions, Spark would merge many into one task.
    return dealt.repartition(blocks, "block").groupBy("block").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")

"""Best-fit packing of documents into training sequences of several permitted lengths.

Each task packs the documents of its partition in windows of bounded size, so nothing is shuffled. In a
window, pieces go from longest to shortest into the open sequence with the least room that still holds them.
If none does, a sequence is opened with the length that costs least per word it can expect to hold. At the
end every sequence is cut down to the shortest permitted length that holds its contents.

Documents longer than the greatest length are split between words; joined in order, the pieces of a document
give back its text. Lengths count words.

Defined results: an empty or null text is a piece without words in some sequence, so every input row is
found again; repeated rows are packed each on its own; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.llm.words import Texts, chunks

LENGTHS = (512, 1024, 2048, 4096)
OVERHEAD = 32  # cost of a sequence besides its words
ATTENTION_SCALE = 16384  # length at which attention costs as much as the rest
WINDOW_BYTES = 8 << 20
SEQUENCES = ("sequence_id long, length int, n_words int, doc_ids array<long>, "
             "pieces array<struct<doc_id:long,first_word:int,n_words:int>>, texts array<string>")


def cost(length: int) -> float:
    """Cost of training on one sequence, padding included."""
    return OVERHEAD + length + length * length / ATTENTION_SCALE


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[list[int]], list[int]]:
    """Pack ``sizes`` (none above the greatest length); return the indexes in each bin and its length."""
    lengths = tuple(sorted(lengths))
    bins: list[list[int]] = []
    room_of: dict[int, list[int]] = {}  # room left -> bins
    rooms = 0  # bit r is set if some bin has room r
    left = sum(sizes)  # words that may still fill a new bin
    for i in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = room_of[room].pop()
            if not room_of[room]:
                rooms ^= 1 << room
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: cost(n) / max(min(n, left), 1))
            chosen = len(bins)
            bins.append([])
        bins[chosen].append(i)
        left -= size
        room_of.setdefault(room - size, []).append(chosen)
        rooms |= 1 << (room - size)
    filled = [sum(sizes[i] for i in members) for members in bins]
    return bins, [next(n for n in lengths if n >= words) for words in filled]


def _pieces(doc_id, texts: Texts, i: int, longest: int) -> Iterator[tuple]:
    """``(doc_id, first word, words, text)`` of one document, at most ``longest`` words each."""
    begin, end = int(texts.bounds[i]), int(texts.bounds[i + 1])
    first = int(texts.n_words[:i].sum()) if i else 0
    total = int(texts.n_words[i])
    for low in range(0, max(total, 1), longest):
        high = min(low + longest, total)
        start = begin if low == 0 else int(texts.starts[first + low])
        stop = end if high == total else int(texts.starts[first + high])
        yield doc_id, low, high - low, texts.data[start:stop].tobytes().decode()


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Pack ``docs`` (``doc_id, text``) into sequences with the columns of ``SEQUENCES``."""

    def sequences(window: list[tuple], number: int) -> pa.RecordBatch:
        bins, sizes = best_fit([piece[2] for piece in window], lengths)
        rows = []
        for k, (members, length) in enumerate(zip(bins, sizes, strict=True)):
            found = [window[i] for i in members]
            rows.append({
                "sequence_id": number + k, "length": length, "n_words": sum(p[2] for p in found),
                "doc_ids": [p[0] for p in found],
                "pieces": [{"doc_id": p[0], "first_word": p[1], "n_words": p[2]} for p in found],
                "texts": [p[3] for p in found],
            })
        return pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        window, held = [], 0
        for batch in batches:
            ids = batch.column(0)
            for low, _, texts in chunks(batch.column(1)):
                for i in range(len(texts)):
                    window += _pieces(ids[low + i].as_py(), texts, i, max(lengths))
                held += len(texts.data)
                if held >= WINDOW_BYTES:
                    done = sequences(window, number)
                    number += done.num_rows
                    window, held = [], 0
                    yield done
        if window:
            yield sequences(window, number)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, SEQUENCES)


_PIECE = pa.struct([("doc_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32())])
_SCHEMA = pa.schema([
    ("sequence_id", pa.int64()), ("length", pa.int32()), ("n_words", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("pieces", pa.list_(_PIECE)), ("texts", pa.list_(pa.string())),
])


def pack_documents(spark, source: str) -> DataFrame:
    """Pack all documents."""
    return pack(spark.read.parquet(f"{source}/documents.parquet"))

"""Pack documents of any length into training sequences of a fixed length.

Documents are cut at multiples of the sequence length; what is left of each is packed
shortest pack first over the histogram of lengths. The histogram has one row for each
length, however many documents there are, so patterns are worked out on it alone and are
then joined back to the pieces by each piece's rank among those of its length."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.tokens import CACHE_BYTES, WordEncoder, tokenizer_file
from almanac.llm.worker_memory import hand_back
from almanac.session import read_table

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
#: Stands for a missing doc_id in Python tasks, where nulls would turn ids into fractions.
_NO_ID = -(1 << 63)
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(
    documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Tokenise each whole text, end it with the end-of-document id and cut it into pieces
    of ``length`` ids, the last one shorter.

    One row for each piece: doc_id, start (the document's ids before it), length,
    ids_crc32 (of the ids as unsigned little-endian 32-bit integers) and doc_tokens. A null
    text counts as empty and gives one piece of one id; repeated rows give repeated
    pieces, and a row without a doc_id gives pieces without one; other columns are ignored. ``cache_bytes`` is what each Python worker keeps
    of the words it has seen: less of it costs time but never changes the ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.shared(tokenizer_path, cache_bytes)
        end, step = END_OF_DOCUMENT.to_bytes(4, "little"), 4 * length
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"]), strict=True):
                ids += end
                for i in range(0, len(ids), step):
                    piece = ids[i : i + step]
                    rows.append((doc_id, i // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            hand_back()

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")
    pieces = documents.select(doc_id, F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, _PIECES)
    return pieces.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def packing_slots(histogram: dict[int, int], length: int) -> np.ndarray:
    """Shortest pack first: take lengths from the longest down, and put each piece into the
    pack with the most room, or into a new one where none has room.

    Packs of one pattern are a run of sequence ids and move together, so the work depends on
    the number of lengths and not on that of pieces. Returns rows of (piece length, first
    rank, first sequence, offset, pieces in each sequence), sorted by length and rank."""
    packs: list[tuple[int, int, int]] = []  # (-room, first sequence, sequences)
    slots, sequences = [], 0
    for size in sorted(histogram, reverse=True):
        left, rank = histogram[size], 0
        while left:
            if packs and -packs[0][0] >= size:
                room, first, count = heapq.heappop(packs)
                used, each = min(left, count), 1
                if used < count:
                    heapq.heappush(packs, (room, first + used, count - used))
                offset = length + room
            else:
                each = min(length // size, left)
                room, first, used, offset = -length, sequences, left // each, 0
                sequences += used
            slots.append((size, rank, first, offset, each))
            if room + size * each < 0:
                heapq.heappush(packs, (room + size * each, first, used))
            rank += used * each
            left -= used * each
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add sequence_id and offset (gapless from 0 in each sequence) to ``pieces``, a table
    of doc_id, start, length and any other columns that keeps its rows when read again.

    Pieces get a rank among those of their length in two steps: inside a share of the
    documents, then by the sizes of the shares before it. So a length that very many pieces
    have is ranked by many tasks. An empty table gives an empty one."""
    shares = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)))
    counts = dealt.groupBy("length", "_share").agg(F.count("*").alias("_count"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    slots = packing_slots(histogram, length)
    key = np.left_shift(slots[:, 0], 44) + slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot = slots[np.searchsorted(key, np.left_shift(size.to_numpy(), 44) + rank.to_numpy(), "right") - 1]
        turn, nth = np.divmod(rank.to_numpy() - slot[:, 1], slot[:, 4])
        return pd.DataFrame({"sequence_id": slot[:, 2] + turn, "offset": slot[:, 3] + nth * size.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_share", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_share").orderBy("doc_id", "start")
    ranked = dealt.withColumn("_rank", F.row_number().over(own).cast("long")).join(before, ["length", "_share"])
    placed = ranked.withColumn("_place", place(F.col("length"), F.col("_rank") + F.col("_before") - 1))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens; one row for each piece."""
    return pack_texts(read_table(spark, tables_dir, "documents"))


def pack_texts(documents: DataFrame, cache_bytes: int = CACHE_BYTES) -> DataFrame:
    """Tokenise and pack a table of texts. The pieces are written to the checkpoint folder,
    so that texts are tokenised once and a lost executor does not repeat it."""
    return pack(token_pieces(documents, tokenizer_file("word_bpe_49k.json"), cache_bytes=cache_bytes).checkpoint())

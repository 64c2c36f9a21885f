"""Token counts of whole texts with a sentence-piece model, huge texts included."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK = "▁"


class TokenCounter:
    """Counts tokens; texts over ``chunk`` characters are encoded in overlapping chunks.

    Two neighbouring chunks are joined at a position inside their overlap that
    is a token boundary in both and that no piece of the vocabulary can span: a
    blank after a non-blank, when no piece holds a blank after another
    character.  Encoding left and right of such a position is independent, so
    the count is that of the whole text.  When an overlap has no such position
    it is widened, up to encoding both chunks as one.
    """

    def __init__(self, model: bytes, chunk: int, overlap: int):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        self.splits_at_blanks = not any(BLANK in piece.lstrip(BLANK) for piece in pieces)

    def starts(self, data: bytes, low: int, high: int) -> np.ndarray:
        """Start positions in ``data`` of the tokens of ``data[low:high]``."""
        found = self.model.encode(data[low:high].decode(), return_type="proto")
        return np.array([piece.begin for piece in found.pieces], dtype=np.int64) + low

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.splits_at_blanks:
            return len(self.model.encode(text))
        data = text.encode()
        letters = np.frombuffer(data, dtype=np.uint8)
        # The only places where chunks may be joined.
        blanks = np.flatnonzero((letters[1:] == 32) & (letters[:-1] > 32)) + 1
        total, joined, low, high, step = 0, 0, 0, character_start(data, self.chunk), self.chunk
        starts = self.starts(data, low, high)
        while high < len(data):
            until, splice, overlap = character_start(data, high + step), None, self.overlap
            open_blanks = blanks[np.searchsorted(blanks, joined, side="right") : np.searchsorted(blanks, high)]
            while splice is None:
                # An overlap without a blank is of no use, so it reaches back beyond the last one at once.
                reach = int(open_blanks[-1]) - overlap if len(open_blanks) else low
                following_low = max(low, character_start(data, reach))
                following = self.starts(data, following_low, until)
                if following_low == low:
                    break
                stable = np.intersect1d(np.intersect1d(starts, following), open_blanks)
                splice = int(stable[-1]) if len(stable) and stable[-1] > following_low else None
                overlap *= 2
            if splice is None:
                # Both chunks were encoded as one; longer steps keep the work on a text without blanks linear.
                step *= 2
            else:
                total += int(((starts >= joined) & (starts < splice)).sum())
                joined, low, step = splice, following_low, self.chunk
            starts, high = following, until
        return total + int((starts >= joined).sum())


def character_start(data: bytes, at: int) -> int:
    """The last position up to ``at`` where a UTF-8 character of ``data`` starts, or its end."""
    if at >= len(data):
        return len(data)
    while at > 0 and data[at] & 0xC0 == 0x80:
        at -= 1
    return max(at, 0)


@lru_cache(maxsize=2)
def token_counter(model: bytes, chunk: int, overlap: int) -> TokenCounter:
    """One counter per Python worker."""
    return TokenCounter(model, chunk, overlap)


def count_tokens(docs: DataFrame, model_path: str, chunk: int = 32_768, overlap: int = 256) -> DataFrame:
    """Count bytes and tokens of every whole text: ``doc_id, n_bytes, n_tokens``.

    No begin, end or other special tokens are added, and nothing is truncated.
    A null text counts as empty: 0 bytes, 0 tokens.  Only ``doc_id`` and
    ``text`` are read; repeated rows each get their own result row.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model.value, chunk, overlap)
        for batch in batches:
            counts = [counter.count(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
        ]
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", "text", size.alias("n_bytes")).mapInArrow(count, schema)

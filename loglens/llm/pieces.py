"""SentencePiece encoding and decoding with a table of distinct marked words.

In a vocabulary where no piece holds the white-space marker after another
character, no merge can reach over the start of a marked word (a run of spaces
and the characters up to the next space). Each distinct marked word is then
segmented once per task and the ids of a text are read from that table in
order. ``crosses_words`` tells whether a vocabulary allows this; if it does not,
texts are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
# Rows per output array: bounds the ids held at once when texts are long.
ROWS_PER_SLICE = 256


@lru_cache(maxsize=4)
def processor(model_file: str):
    """The library's processor for a model file, loaded once per process."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@lru_cache(maxsize=4)
def crosses_words(model_file: str) -> bool:
    """Whether a piece has the marker after another character, or the model changes spaces."""
    p = processor(model_file)
    pieces = (p.id_to_piece(i) for i in range(p.get_piece_size()))
    return any(MARKER in piece.lstrip(MARKER) for piece in pieces) or p.decode(p.encode("a  b ")) != "a  b "


class WordTable:
    """Ids of each distinct marked word, packed as 32-bit integers.

    The table is emptied when it holds ``max_words`` words, so its memory does
    not grow with the corpus; results do not depend on that.
    """

    def __init__(self, model_file: str, max_words: int = 200_000, max_word_chars: int = 64):
        self.processor = processor(model_file)
        self.whole_texts = crosses_words(model_file)
        self.max_words = max_words
        self.max_word_chars = max_word_chars
        self.words: dict[str, bytes] = {" ": self.pack([self.processor.piece_to_id(MARKER)])}

    @staticmethod
    def pack(ids: list[int]) -> bytes:
        return np.array(ids, dtype=np.int32).tobytes()

    def segment(self, word: str) -> bytes:
        # The library puts a marker before every input; the word brings its own.
        ids = self.pack(self.processor.encode(word[1:]))
        if len(word) <= self.max_word_chars:
            if len(self.words) >= self.max_words:
                self.words = {" ": self.words[" "]}
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, exactly as the library gives them."""
        if not text:
            return b""
        if self.whole_texts:
            return self.pack(self.processor.encode(text))
        known = self.words.get
        return b"".join([known(w) or self.segment(w) for w in MARKED_WORD.findall(" " + text.replace(MARKER, " "))])


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """Add the ids of every whole text as an array of integers.

    No begin or end ids and no sampling. A null or empty text has no ids.
    Column ``into`` is replaced if it exists; all else stays as it is. The model
    file is read on every executor and must have the same path there.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(model_file)
        for batch in batches:
            slices = []
            for start in range(0, len(batch), ROWS_PER_SLICE):
                packed = [table.encode(v.as_py() or "") for v in batch.slice(start, ROWS_PER_SLICE)]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
                slices.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                       pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))))
            yield pa.concat_arrays(slices) if slices else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(into, encoded(F.col(text)))


def decode_ids(docs: DataFrame, model_file: str, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add the text the library decodes each row's ids to; null or no ids give an empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        p = processor(model_file)
        for batch in batches:
            yield pa.array([p.decode(v.values.to_numpy(zero_copy_only=False).tolist()) if v.is_valid and len(v.values) else ""
                            for v in batch], pa.string())

    return docs.withColumn(into, decoded(F.col(ids)))

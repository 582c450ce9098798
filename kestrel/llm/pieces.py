"""Encoding texts into the ids of a SentencePiece model, and back.

Where no piece of a model holds a white space marker behind another character, a text's pieces
are those of its marked words one after the other. Each task then keeps a table of distinct
marked words with their ids, calls the library only for words not in it, and puts the ids of
a text together by position. The table is emptied when full, so its memory is bounded.
"""

from __future__ import annotations

import re

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from kestrel.llm.common import map_slices

MARK = "▁"
#: words kept in a task's table, and the length up to which a word is kept
TABLE_WORDS, KEPT_CHARS = 400_000, 48
MARKED_WORD = re.compile(" +[^ ]*")
#: texts on which encoding word by word is compared with the library before it is used
PROBES = ("", " ", "a  b", " a b ", "a\n b\t c", f"x{MARK}y", "é漢 ﬁ  　z", "1 22,  3.")


class Encoder:
    """Encodes whole texts exactly as the library does for the given model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.mark = self.model.piece_to_id(MARK)
        self.table: dict[str, bytes] = {}
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.by_word = self.by_word and all(self.encode([t])[0].tolist() == self.model.encode(t) for t in PROBES)

    def _words(self, text: str) -> list[str]:
        # the library puts one marker before a text; a marker in the text itself counts as a space
        return MARKED_WORD.findall(" " + text.replace(MARK, " ")) if text else []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. The table holds them as packed 32-bit integers, which join quickly."""
        if not self.by_word:
            return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]
        if len(self.table) > TABLE_WORDS:
            self.table.clear()
        table = self.table
        words = [self._words(t) for t in texts]
        new = list({w for row in words for w in row if w not in table})
        table.update(zip(new, (np.array(i, np.int32).tobytes() for i in self.model.encode([w[1:] for w in new], num_threads=1))))
        if " " in new:
            table[" "] = np.int32(self.mark).tobytes()
        packed = [b"".join(map(table.__getitem__, row)) for row in words]
        for w in new:
            if len(w) > KEPT_CHARS:
                del table[w]
        return [np.frombuffer(p, np.int32) for p in packed]


def encode_texts(documents: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids, decoded)``, one row per document.

    ``ids`` is the encoding of the whole text without begin or end ids, and ``decoded`` the text
    that the model makes of it. A null text is encoded as an empty one. ``model`` is the
    content of the model file. Repeated rows and null ids are kept as they are.
    """
    schema = StructType(
        [
            StructField(id_col, documents.schema[id_col].dataType),
            StructField("ids", ArrayType(IntegerType(), False), False),
            StructField("decoded", StringType(), False),
        ]
    )

    def make():
        encoder = Encoder(model)

        def apply(keys, texts):
            ids = encoder.encode([t or "" for t in texts])
            return keys, ids, [encoder.model.decode(i.tolist()) for i in ids]

        return apply

    return map_slices(documents.select(id_col, text_col), make, schema)

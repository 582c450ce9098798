"""Encoding texts into the ids of a byte-level BPE vocabulary, and back.

Each task collects the distinct words that are new in a slice of texts, and replays the
vocabulary's merges over all of them at once: an index from pair to positions says where a merge
applies, merges are taken in order of rank, and each one touches only its neighbours. Words
encoded before are kept in a table, which is emptied when full, so its memory is bounded.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from kestrel.llm.common import SLICE_ROWS

#: how a text is split; no merge crosses a split
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as ``\s`` in SPLIT
SPACE = "\t-\r \x85\xa0  -     　"
#: white space and the other characters up to the next one; SPLIT always splits between two words
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: words and parts of words kept in a task's table, and the length up to which one is kept
TABLE_WORDS, KEPT_CHARS = 600_000, 48
#: new words, or characters of text, after which the new words are encoded
NEW_WORDS, GATHERED_CHARS = 100_000, 16_000_000
#: merges of the lowest ranks are made in all places at once
TOGETHER = 20_000


@cache
def _known_as(char: str) -> str:
    """A letter, digit or sign of the class that the tokenizer library puts ``char`` in.

    For characters newer than Python's own character table, on which the versions of Unicode
    behind different libraries disagree.
    """
    for example in "a1":
        pair = (example + char).encode()
        ranks = {bytes([b]): b for b in range(256)} | {pair[:n]: 254 + n for n in range(2, len(pair) + 1)}
        if len(tiktoken.Encoding("class", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary(example + char)) == 1:
            return example
    return "!"


class Encoder:
    """Encodes and decodes texts by a vocabulary: lines of a base64 token and its rank, which is also its id."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}
        self.size = max(self.ranks.values()) + 2  # above every id, and not an id itself
        self.tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        #: rank of the token that two neighbours make, by left * size + right
        self.pairs = {
            self.ranks[t[:i]] * self.size + self.ranks[t[i:]]: rank
            for t, rank in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        }
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.keys = np.array(sorted(self.pairs))
        self.key_ranks = np.array([self.pairs[k] for k in self.keys.tolist()])
        self.table: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)

    def _parts(self, word: str) -> list[str]:
        if word.isprintable() or not any(unicodedata.category(c) == "Cn" for c in word):
            return self.split.findall(word)
        known = "".join(_known_as(c) if unicodedata.category(c) == "Cn" else c for c in word)
        return [word[m.start() : m.end()] for m in self.split.finditer(known)]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each two neighbours make, or -1."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.key_ranks[at], -1)

    def replay(self, parts: list[bytes], together: int = TOGETHER) -> list[bytes]:
        """The ids of each part (none empty) as packed 32-bit integers.

        Merges of a rank below ``together``, which apply in very many places, are made everywhere
        at once, and later ones place by place.
        """
        size, merged = self.size, self.pairs.get
        ends = np.cumsum([len(p) + 1 for p in parts])  # one separator before each part and one at the end
        raw = np.frombuffer(b"\0" + b"\0".join(parts) + b"\0", np.uint8)
        apart = np.concatenate([[0], ends])
        token = self.of_byte[raw]
        token[apart] = -1  # makes no token with any neighbour
        made = np.append(self._rank_of(token[:-1], token[1:]), -1)  # the rank of the token that each place makes with the next
        after, before = np.arange(1, len(raw) + 1), np.arange(-1, len(raw) - 1)
        index = [[] for _ in range(size)]  # by rank, the places where its merge may apply

        def put(places, ranks):
            order = np.argsort(ranks, kind="stable")
            different, starts = np.unique(ranks[order], return_index=True)
            places, starts = places[order].tolist(), starts.tolist()
            for rank, start, end in zip(different.tolist(), starts, [*starts[1:], len(places)]):
                index[rank] += places[start:end]

        put(np.flatnonzero(made >= 0), made[made >= 0])
        for rank in range(min(together, size)):
            if not index[rank]:
                continue
            p = np.array(sorted(index[rank]))
            index[rank] = []
            p = p[made[p] == rank]
            if not len(p):
                continue
            if (made[after[p]] == rank).any():  # as in "aaaa": from the left, each place is used once
                free, taken = [], -1
                for place, following in zip(p.tolist(), after[p].tolist()):
                    if place != taken:
                        free.append(place)
                        taken = following
                p = np.array(free)
            gone = after[p]
            after[p] = right = after[gone]
            before[right] = p
            token[p], token[gone], made[gone] = rank, -2, -1
            touched = np.concatenate([before[p], p])
            made[touched] = new = self._rank_of(token[touched], token[after[touched]])
            if ((new >= 0) & (new < rank)).any():  # a better merge has come up in some part and must go first
                return self.replay(parts, together=0)
            put(touched[new >= 0], new[new >= 0])
        after, before, token, made = after.tolist(), before.tolist(), token.tolist(), made.tolist()
        rank = min(together, size)
        while rank < size:
            places, index[rank], least = sorted(index[rank]), [], rank
            for n, p in enumerate(places):
                if made[p] != rank:
                    continue  # a merge to the left or right took one of the two
                gone, left = after[p], before[p]
                after[p] = right = after[gone]
                before[right] = p
                token[p], token[gone], made[gone] = rank, -2, -1
                made[p] = new = merged(rank * size + token[right], -1)
                if new >= 0:
                    index[new].append(p)
                    if new < least:
                        least = new
                made[left] = new = merged(token[left] * size + rank, -1)
                if new >= 0:
                    index[new].append(left)
                    if new < least:
                        least = new
                if least < rank:  # a better merge has come up: it goes first, then the rest of these
                    index[rank] += places[n + 1 :]
                    break
            rank = least if least < rank else rank + 1
        token = np.array(token)
        count = np.cumsum(token >= 0)
        packed = token[token >= 0].astype("<u4").tobytes()
        cuts = (4 * count[apart]).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def learn(self, words: set[str]) -> None:
        """Put words into the table."""
        table = self.table
        new = {w: self._parts(w) for w in words}
        rest = []
        for part in set(chain.from_iterable(new.values())).difference(table):
            raw = part.encode()
            if (rank := self.ranks.get(raw)) is None:
                rest.append((part, raw))
            else:  # a part that is a token needs no merges
                table[part] = rank.to_bytes(4, "little")
        if rest:
            table.update(zip([p for p, _ in rest], self.replay([raw for _, raw in rest])))
        for word, parts in new.items():
            if len(parts) > 1:
                table[word] = b"".join(map(table.__getitem__, parts))

    def encode(self, texts: Iterable[list[str]]) -> Iterator[list[bytes]]:
        """The ids of each text of each slice, as packed little-endian unsigned 32-bit integers.

        Slices are gathered until they hold enough new words to be worth a replay.
        """
        gathered, new, size = [], set(), 0
        for part in texts:
            gathered.append(part)
            new |= set(chain.from_iterable(map(WORD.findall, part))).difference(self.table)
            size += sum(map(len, part))
            if len(new) >= NEW_WORDS or size >= GATHERED_CHARS:
                yield from self._encode(gathered, new)
                gathered, new, size = [], set(), 0
        yield from self._encode(gathered, new)

    def _encode(self, gathered: list[list[str]], new: set[str]) -> Iterator[list[bytes]]:
        self.learn(new)
        of = self.table.__getitem__
        for part in gathered:
            yield [b"".join(map(of, WORD.findall(text))) for text in part]
        if len(self.table) > TABLE_WORDS or sum(len(w) for w in new if len(w) > KEPT_CHARS) > 1_000_000:
            self.table.clear()

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_texts(documents: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids, decoded)``, one row per document.

    ``ids`` holds the ids of the whole text as little-endian unsigned 32-bit integers, the form
    that training jobs read, and ``decoded`` the UTF-8 bytes they stand for. Special tokens in a
    text are ordinary text. ``vocabulary`` is the content of a rank file. A null text is encoded
    as an empty one, which has no ids. Repeated rows and null ids are kept as they are, other
    columns are ignored whatever their names, and an empty table gives an empty result. A long
    text takes memory in proportion to its length.
    """
    schema = StructType(
        [
            StructField(id_col, documents.schema[id_col].dataType),
            StructField("ids", BinaryType(), False),
            StructField("decoded", BinaryType(), False),
        ]
    )


    def run(batches):
        encoder, arrow = Encoder(vocabulary), to_arrow_schema(schema)
        for batch in batches:
            slices = [batch.slice(start, SLICE_ROWS) for start in range(0, batch.num_rows, SLICE_ROWS)]
            encoded = encoder.encode([t or "" for t in part.column(1).to_pylist()] for part in slices)
            for part, ids in zip(slices, encoded):
                columns = [part.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return documents.select(id_col, text_col).mapInArrow(run, schema)

"""Finding credentials in texts, and replacing them.

One pass of an Aho-Corasick automaton finds the words and prefixes that credentials carry.
Regular expressions are tried only at those places. Token formats that embed a checksum or a
structure are accepted only when it holds. Long hexadecimal strings carry no such word and
are found by one plain expression over the text.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from kestrel.llm.common import map_slices

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _crc_holds(match: re.Match) -> bool:
    """The last six characters are the CRC-32 of those after the prefix, in base 62."""
    body = match.group(1)
    value = 0
    for c in body[-6:]:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body[:-6].encode())


def _json_header(match: re.Match) -> bool:
    """A signed web token begins with a JSON object that names its algorithm."""
    head = match.group(0).split(".")[0]
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, TypeError, binascii.Error):
        return False


@dataclass(frozen=True)
class Kind:
    """A kind of credential: where to look (``hints``, lower case), what to match there, what must hold.

    Where a match fails, none can begin within what ``reach`` matches there, so that a long text
    is not read again from each of its hints.
    """

    name: str
    hints: tuple[str, ...]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool] = lambda match: True
    reach: re.Pattern | None = None


#: in the order in which spans with the same start are listed
KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        lambda match: len(match.group(1)) >= 6,
    ),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda match: len(match.group(0)) >= 20),
    Kind("hex", (), re.compile(r"[0-9a-f]{24,}")),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([0-9A-Za-z]{36})(?![0-9A-Za-z])"), _crc_holds),
    Kind("npm", ("npm_",), re.compile(r"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])"), _crc_holds),
    Kind("jwt", ("eyj",), re.compile(r"eyJ[\w-]++\.eyJ[\w-]++\.[\w-]+", re.ASCII), _json_header, re.compile(r"[\w-]+", re.ASCII)),
    Kind(
        "private_key",
        ("-----begin",),
        re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:(?!-----BEGIN )[A-Za-z0-9+/=\s:,-])*?-----END (?:[A-Z]+ )*PRIVATE KEY-----"),
    ),
    Kind("slack", ("xox",), re.compile(r"xox[abprs]-(?:[0-9A-Za-z]++-)+[0-9A-Za-z]{16,}"), reach=re.compile(r"(?:[0-9A-Za-z]++-?)+")),
    Kind("google", ("aiza",), re.compile(r"AIza[\w-]{35}(?![\w-])", re.ASCII)),
    Kind("stripe", ("sk_live_", "rk_live_"), re.compile(r"[sr]k_live_[0-9A-Za-z]{24,}")),
)


def finder(kinds: tuple[Kind, ...] = KINDS) -> Callable[[str | None], list[tuple[str, int, int]]]:
    """A function from a text to its ``(kind, start, end)`` spans by start, then in the order of ``kinds``."""
    hints = ahocorasick.Automaton()
    for order, kind in enumerate(kinds):
        for hint in kind.hints:
            hints.add_word(hint, (order, len(hint)))
    hints.make_automaton()
    plain = [(order, kind) for order, kind in enumerate(kinds) if not kind.hints]

    def find(text: str | None) -> list[tuple[str, int, int]]:
        if not text:
            return []
        # only A-Z may change, or places would shift
        lowered = text.lower() if text.isascii() else text.encode().lower().decode()
        starts: dict[int, list[int]] = {}
        for end, (order, length) in hints.iter(lowered):
            starts.setdefault(order, []).append(end + 1 - length)
        found = []
        for order, places in starts.items():
            kind, free = kinds[order], 0
            for start in sorted(places):
                # a match takes its characters, also when it is then dropped
                if start < free:
                    continue
                if match := kind.pattern.match(text, start):
                    free = match.end()
                    if kind.holds(match):
                        found.append((start, order, free))
                elif kind.reach:
                    free = kind.reach.match(text, start).end()
        for order, kind in plain:
            found += [(m.start(), order, m.end()) for m in kind.pattern.finditer(text) if kind.holds(m)]
        return [(kinds[order].name, start, end) for start, order, end in sorted(found)]

    return find


def redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with each run of overlapping spans replaced by ``[kind]``, named for the first of them."""
    if not spans:
        return text
    parts, at, last = [], 0, None
    for kind, start, end in spans:
        if last is None or start >= at:
            parts += [text[at:start], f"[{kind}]"]
            last = kind
        at = max(at, end)
    return "".join([*parts, text[at:]])


SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]), False
)


def find_credentials(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans, redacted)``, one row per document.

    ``spans`` lists kind, start and end (in code points, end exclusive) of every credential;
    ``redacted`` is the text without them. A null text has no spans and stays null. Repeated
    rows and null ids are kept as they are.
    """
    schema = StructType(
        [StructField(id_col, documents.schema[id_col].dataType), StructField("spans", SPANS, False), StructField("redacted", StringType())]
    )

    def make():
        find = finder()

        def apply(ids, texts):
            spans = [find(t) for t in texts]
            listed = [[{"kind": k, "start": a, "end": b} for k, a, b in found] for found in spans]
            return ids, listed, [redact(t, found) for t, found in zip(texts, spans)]

        return apply

    return map_slices(documents.select(id_col, text_col), make, schema)

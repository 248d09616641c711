"""Byte-pair encoding by prefixes: each prefix of a piece has one valid last token.

The encoding of a prefix ends in a token whose removal leaves the encoding of
a shorter prefix.  Storing that last token for every prefix gives the ids by
walking back, makes appends exact, and limits the work of an edit to its
neighbourhood.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pluvio.llm.common import map_texts, texts_of
from pluvio.llm.tokens import WordEncoder, encodes_pieces, pack_ids

#: How byte-level text is split before encoding; no token crosses a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
DECODED = pa.schema([*ENCODED, ("decoded", pa.binary())])

#: Token pairs whose compatibility is remembered in each process.
REMEMBERED_PAIRS = 1_000_000


class Vocabulary:
    """Mergeable ranks (token bytes to id) and the questions that encoding asks of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        #: Every ending of a token: its own id if it is a token, else -1.
        self.endings = {ending: ranks.get(ending, -1) for t in ranks for ending in (t[i:] for i in range(len(t)))}
        self.longest = max(map(len, ranks))
        self.pairs: dict[int, bool] = {}

    def merged(self, text: bytes) -> list[int]:
        """The encoding by its definition: join the neighbours of lowest rank until none is left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side: encoding their text gives them back."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        fit = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        self.pairs[left << 32 | right] = fit
        return fit

    def encode(self, pieces: list[bytes]) -> dict[bytes, list[int]]:
        """The ids of each piece.  In sorted order, each goes on from the prefix it shares with the one before."""
        table, found = Piece(self), {}
        for piece in sorted(set(pieces)):
            before, same = table.text, 0
            for a, b in zip(before, piece):
                if a != b:
                    break
                same += 1
            table.cut(same)
            table.append(piece[same:])
            found[piece] = table.ids()
        return found

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Piece:
    """One piece of text with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary, self.text, self.last = vocabulary, b"", [-1]
        self.append(text)

    def cut(self, length: int) -> None:
        """Keep the first ``length`` bytes."""
        self.text = self.text[:length]
        del self.last[length + 1 :]

    def append(self, more: bytes) -> None:
        """Add text at the end; what is stored for shorter prefixes stays."""
        start, self.text = len(self.text), self.text + more
        for end in range(start + 1, len(self.text) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Replace ``text[start:stop]``; returns how many prefixes were worked out anew.

        Once as many prefixes in a row as the longest token has bytes end in
        their old tokens, all later ones do too.
        """
        old, same = self.last[stop + 1 :], 0
        self.text = self.text[:start] + new + self.text[stop:]
        del self.last[start + 1 :]
        edited = start + len(new)
        for end in range(start + 1, len(self.text) + 1):
            if same >= self.vocabulary.longest:
                self.last += old[end - edited - 1 :]
                return end - start - 1
            self.last.append(self._last_token(end))
            same = same + 1 if end > edited and self.last[end] == old[end - edited - 1] else 0
        return len(self.text) - start

    def _last_token(self, end: int) -> int:
        text, last, endings, pairs = self.text, self.last, self.vocabulary.endings, self.vocabulary.pairs
        for start in range(end - 1, -1, -1):
            token = endings.get(text[start:end])
            if token is None:
                break
            if token >= 0:
                if start == 0:
                    return token
                fit = pairs.get(last[start] << 32 | token)
                if fit or (fit is None and self.vocabulary.fits(last[start], token)):
                    return token
        raise ValueError("the vocabulary lacks a single byte")

    def ids(self) -> list[int]:
        out, end = [], len(self.text)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return out[::-1]


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})


@cache
def text_encoder(path: str, pattern: str) -> WordEncoder:
    vocabulary, split = load_vocabulary(path), regex.compile(pattern)

    def encode(words: list[str]) -> list[bytes]:
        pieces = [[p.encode() for p in split.findall(w)] for w in words]
        ids = vocabulary.encode([p for ps in pieces for p in ps])
        return [pack_ids([i for p in ps for i in ids[p]]) for ps in pieces]

    return WordEncoder(encode, keeps_space=True, in_pieces=encodes_pieces(encode))


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(
    docs: DataFrame,
    ranks: str | None = None,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids; special tokens are ordinary text.  Rows
    without an id take no part; repeated rows are encoded each.  ``pattern``
    must not let a piece hold a space after its first character, white space aside.
    """
    path = ranks or rank_file()
    return map_texts(
        texts_of(docs, id_col, text_col),
        lambda ids, texts: {"doc_id": ids, "ids": text_encoder(path, pattern)(texts)},
        ENCODED,
    )


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that each row's ``ids`` stand for."""
    path = ranks or rank_file()

    def run(batches):
        decode = load_vocabulary(path).decode
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                texts = [decode(np.frombuffer(ids, "<u4").tolist()) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.binary())], schema=DECODED)

    return encoded.select("doc_id", "ids").mapInArrow(run, from_arrow_schema(DECODED))

"""Whole texts to token ids with a tokenizers file, remembering pieces already seen."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

#: Pieces remembered in each Python worker; about 130 MB at this bound.
REMEMBERED_WORDS = 600_000

#: Bytes of text that are cut into pieces at once.
BYTES_AT_ONCE = 1 << 20

#: What a byte is to the cutting of a text; ``SOLID`` begins any other character that is surely no white space.
OTHER, WORD, MARK, SOLID, SPACE, LINE = range(6)

#: Which cuts two neighbouring bytes call for.
BEFORE, BETWEEN = 1, 2

#: Text in which many tokenizers join what others keep apart.
PROBE = "See example.com (the site), it's 10% off.\nNew  line:\n\nx = f(a);\n\ty"

#: Words that many tokenizers split or change before the merges.
PROBE_WORDS = ["See", " the", " iPhone", "HTMLPage", " \u00c9COLE", " na\u00efve", "\u65e5\u672c", " internationalisation"]


def _kind(byte: int) -> int:
    if byte >= 0x80:
        # The other first bytes may begin white space, such as a no-break space.
        return SOLID if 0xC3 <= byte <= 0xF4 and byte not in (0xE1, 0xE2, 0xE3) else OTHER
    char = chr(byte)
    known = {" ": SPACE, "\n": LINE, "'": SOLID}
    return known.get(char, WORD if char.isalnum() else MARK if char.isprintable() else OTHER)


def _cuts(pair: int) -> int:
    left, right = divmod(pair, 8)
    if left in (SPACE, LINE) and right in (WORD, MARK, SOLID):
        return BEFORE | BETWEEN if left == LINE else BEFORE
    return BETWEEN if {left, right} == {WORD, MARK} else 0


KINDS, CUTS = bytes(map(_kind, range(256))), bytes(map(_cuts, range(256)))


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def piece_starts(data: bytes) -> np.ndarray:
    """For every byte of UTF-8 text, whether a piece begins there.

    Pieces begin at the last white space before a character, after a line
    break there, and between a word or number and a mark.  An apostrophe is no
    such mark, since contractions hold it.
    """
    kinds = np.frombuffer(data.translate(KINDS), np.uint8)
    cuts = np.frombuffer((kinds[:-1] * 8 + kinds[1:]).tobytes().translate(CUTS), np.uint8)
    starts = np.zeros(len(data), bool)
    starts[:-1] = cuts & BEFORE
    starts[1:] |= cuts >= BETWEEN
    return starts


class WordEncoder:
    """Encodes texts in pieces, about a word each, so that a piece met again is not encoded again.

    ``encode`` turns strings into packed ids.  No token may span the cuts of
    ``piece_starts``; ``encodes_pieces`` tells whether this holds, and without
    ``in_pieces`` texts are encoded whole.  Without ``keeps_space`` white space
    never reaches a token.  The result is that of the whole text.  Pieces not
    met for long are forgotten.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], keeps_space: bool, remembered: int = REMEMBERED_WORDS,
        in_pieces: bool = True,
    ):
        self.encode, self.keeps_space, self.remembered, self.in_pieces = encode, keeps_space, remembered, in_pieces
        self.recent: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.in_pieces:
            return self.encode(texts)
        out, waiting, size = [], [], 0
        for text in map(str.encode, texts):
            waiting.append(text)
            size += len(text)
            if size >= BYTES_AT_ONCE:
                out += self._encoded(waiting)
                waiting, size = [], 0
        return out + self._encoded(waiting)

    def _encoded(self, texts: list[bytes]) -> list[bytes]:
        data = b"\0".join([*texts, b""])
        if not self.keeps_space:
            data = data.replace(b"\n", b" ")
        if not data:
            return []
        sizes = np.fromiter(map(len, texts), np.int64)
        ends = np.cumsum(sizes + 1) - 1
        starts = piece_starts(data)
        starts[ends - sizes] = starts[ends] = True
        places = np.append(np.flatnonzero(starts), len(data))
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)]
        ).dictionary_encode()
        packed, codes = self._looked_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pieces.indices.to_numpy()
        bounds = zip(*(np.searchsorted(places, at).tolist() for at in (ends - sizes, ends)))
        return [b"".join(map(packed.__getitem__, codes[first:end].tolist())) for first, end in bounds]

    def _looked_up(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces; only those not remembered are encoded."""
        if len(self.recent) > self.remembered // 2:
            self.recent, self.earlier = {}, self.recent
        found = list(map(self.recent.get, pieces))
        absent = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in absent:
            found[i] = self.earlier.get(pieces[i])
            if found[i] is None:
                new.append(i)
        for i, ids in zip(new, self.encode([pieces[i].decode() for i in new])):
            found[i] = ids
        self.recent.update((pieces[i], found[i]) for i in absent)
        return found


def encodes_pieces(encode: Callable[[list[str]], list[bytes]]) -> bool:
    """Whether a text's pieces, encoded one by one, give the ids of the whole text."""
    starts = [0, *np.flatnonzero(piece_starts(PROBE.encode())).tolist(), len(PROBE)]
    return encode([PROBE]) == [b"".join(encode([PROBE[a:b] for a, b in zip(starts, starts[1:])]))]


class ByteLetters(dict):
    """For ``str.translate``: the characters by which byte-level vocabularies write a character's bytes."""

    def __init__(self, keeps_space: bool):
        shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
        self.letters = dict(zip([*shown, *(b for b in range(256) if b not in shown)], [*map(chr, shown), *map(chr, range(256, 512))]))
        self.keeps_space = keeps_space
        self[ord("\n")] = "\n"
        if not keeps_space:
            self[ord(" ")] = ""

    def __missing__(self, char: int) -> str:
        text = chr(char) if self.keeps_space else chr(char).lower()
        self[char] = "".join(map(self.letters.__getitem__, text.encode()))
        return self[char]


class FileTokenizer:
    """A tokenizers file; special tokens are ordinary text.

    A word of letters only is never split before the merges, so it goes to the
    file's model at once; everything else goes through all its steps.
    """

    def __init__(self, path: str, keeps_space: bool, together: int = 500):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters, self.together = self.tokenizer.model, ByteLetters(keeps_space), together
        self.direct = self._merged(PROBE_WORDS) == self._alone(PROBE_WORDS)

    def __call__(self, words: list[str]) -> list[bytes]:
        letters = list(filter(self._only_letters, words)) if self.direct else []
        found = dict(zip(letters, self._merged(letters)))
        rest = [w for w in words if w not in found]
        found.update(zip(rest, self._alone(rest)))
        return [found[w] for w in words]

    @staticmethod
    def _only_letters(word: str) -> bool:
        # In lower case, the dotted capital I is a letter and a mark.
        return word.removeprefix(" ").isalpha() and is_normalized("NFC", word) and "\u0130" not in word

    def _alone(self, words: list[str]) -> list[bytes]:
        parts = (words[at : at + self.together] for at in range(0, len(words), self.together))
        return [
            pack_ids(e.ids) for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
        ]

    def _merged(self, words: list[str]) -> list[bytes]:
        written = "\n".join(words).translate(self.letters).split("\n") if words else []
        return [pack_ids([token.id for token in tokens]) for tokens in map(self.model.tokenize, written)]


@cache
def file_encoder(path: str, keeps_space: bool) -> WordEncoder:
    """The encoder of a tokenizers file, one in each process."""
    tokenizer = FileTokenizer(path, keeps_space)
    return WordEncoder(tokenizer, keeps_space, in_pieces=encodes_pieces(tokenizer))


def byte_level_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_level_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

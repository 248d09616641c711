"""Encoding, token files and packing against the tokenizer libraries and exact round trips."""

import base64
import bisect
import random
import re
import struct
import tracemalloc
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from pluvio.llm.common import map_texts
from pluvio.llm.packing import best_two_fit, pack_documents
from pluvio.llm.prefix_bpe import SPLIT_PATTERN, Piece, decode_ids, encode_texts, load_vocabulary, rank_file
from pluvio.llm.token_files import TokenFile, read_documents, read_token_file, write_token_files
from pluvio.llm.tokens import WordEncoder, byte_level_file, encodes_pieces, file_encoder, pack_ids, word_level_file

#: Odd texts, made up for the test.
ODD = [
    "", " ", "  a  b \n c", " ,", "a ", "a\n b", "a \nb", "\t\t x y", "don't can 't 's  's", "\x1c a \x1f b", "a ́b",
    "x　 y", "12 34²", "<|endoftext|> x <|startoftext|>", "a" * 3000 + " " * 70 + "b", "Σας ΣΑΣ İ",
    "\U0001f600 \U0001f600", "word " * 5000,
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("abthe' \n\t.,1é日́S") for _ in range(rng.randrange(60))) for _ in range(1500)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(ODD)] + [(100, None, 1, "x"), (None, "no id", 1, "x"), (3, ODD[3], 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(3)


@pytest.fixture(scope="module")
def encoding():
    with open(rank_file(), "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("path, keeps_space", [(byte_level_file(), True), (word_level_file(), False)])
def test_word_by_word_encoding_equals_that_of_whole_texts(texts, path, keeps_space):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = [pack_ids(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert file_encoder(path, keeps_space)(texts) == expected
    forgetful = WordEncoder(file_encoder(path, keeps_space).encode, keeps_space, remembered=50)
    assert [b for i in range(0, len(texts), 20) for b in forgetful(texts[i : i + 20])] == expected


@pytest.mark.parametrize("path, keeps_space", [(byte_level_file(), True), (word_level_file(), False)])
def test_a_word_is_encoded_once_whatever_marks_stand_beside_it(path, keeps_space):
    encode, seen = file_encoder(path, keeps_space).encode, []
    encoder = WordEncoder(lambda words: [seen.append(w) or ids for w, ids in zip(words, encode(words))], keeps_space)
    for text in ("word word, word.\nword", "word: word; (word) word-word", "word! word?\nword"):
        assert encoder([text]) == encode([text])
    assert sorted(w for w in seen if "word" in w) == [" word", "word"]


@pytest.mark.parametrize("path, keeps_space", [(byte_level_file(), True), (word_level_file(), False)])
def test_words_of_letters_skip_only_steps_that_leave_them_alone(path, keeps_space):
    tokenizer = file_encoder(path, keeps_space).encode
    words = ["Word", " Été", "ΣΑΣ", " İx", "ß", "ǰ", "J̌", "e\u0301", " 日本", "naïve,", " x1", "don't"]
    assert tokenizer.direct
    assert tokenizer(words) == [pack_ids(tokenizer.tokenizer.encode(w, add_special_tokens=False).ids) for w in words]


def test_tokenizers_that_join_words_and_marks_get_whole_texts():
    def joining(texts):
        return [pack_ids([zlib.crc32(t.encode()) for t in re.findall(r"\W?\w+|\W", text)]) for text in texts]

    assert not encodes_pieces(joining)
    assert all(file_encoder(p, k).in_pieces for p, k in ((byte_level_file(), True), (word_level_file(), False)))


@pytest.mark.parametrize("keeps_space", [True, False])
def test_a_batch_takes_no_more_memory_than_its_texts(keeps_space):
    encoder = WordEncoder(lambda words: [b"1234"] * len(words), keeps_space)
    texts = ["some words that repeat " * 1000] * 200
    tracemalloc.start()
    assert len(encoder(texts)) == 200
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * sum(map(len, texts))


def test_long_texts_reach_python_a_few_at_a_time(spark):
    texts = spark.range(600, numPartitions=1).selectExpr("id AS doc_id", "repeat('long text ', 3000) AS text")
    sizes = map_texts(
        texts, lambda ids, batch: {"size": [sum(map(len, batch))]}, pa.schema([("size", pa.int64())]), at_once=600
    ).collect()
    assert sum(r.size for r in sizes) == 600 * 30_000 and max(r.size for r in sizes) < 3_000_000


def test_prefix_encoding_equals_tiktoken_and_decodes_to_the_text(docs, encoding):
    rows = decode_ids(encode_texts(docs)).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(ODD)), 100, 3])
    for r in rows:
        text = "" if r.doc_id == 100 else ODD[r.doc_id]
        assert bytes(r.ids) == pack_ids(encoding.encode_ordinary(text)) and bytes(r.decoded).decode() == text


def test_appends_and_edits_give_the_encoding_of_the_new_text():
    vocabulary, rng = load_vocabulary(rank_file()), random.Random(5)
    piece = Piece(vocabulary, b"internationalisation" * 40)
    for _ in range(40):
        start = rng.randrange(len(piece.text))
        stop, new = min(len(piece.text), start + rng.randrange(4)), rng.choice([b"", b"x", b"ation", b"qz"])
        text = piece.text[:start] + new + piece.text[stop:]
        worked = piece.replace(start, stop, new)
        assert piece.text == text and piece.last == Piece(vocabulary, text).last
        assert worked <= 2 * vocabulary.longest + 10
    piece.append(b"ly")
    assert piece.ids() == vocabulary.merged(piece.text)


def test_token_file_round_trip(tmp_path):
    rng = random.Random(1)
    rows = [(i, pack_ids([rng.randrange(1 << rng.choice([4, 16, 32])) for _ in range(rng.choice([0, 1, 7, 900]))])) for i in range(200)]
    path = f"file://{tmp_path}/a/b.planes"
    out = TokenFile(path, block=64)
    for doc, ids in rows:
        out.add(doc, ids)
    out.close()
    assert list(read_token_file(path)) == rows


def test_written_documents_come_back_in_order(spark, docs):
    tokenizer = Tokenizer.from_file(byte_level_file())
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for doc, text in sorted([*enumerate(ODD), (3, ODD[3]), (100, "")]):
        ids = pack_ids([*tokenizer.encode(text, add_special_tokens=False).ids, 2])
        expected.append((doc, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, read_documents(write_token_files(docs)).collect())) == expected
    assert read_documents(write_token_files(docs.limit(0))).count() == 0


def test_packing_places_every_piece_once_without_gaps(docs):
    rows = pack_documents(docs, capacity=256).collect()
    sequences, lengths = defaultdict(list), defaultdict(int)
    for r in rows:
        assert r.start == 256 * r.piece and 0 < r.length <= 256
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    tokenizer = Tokenizer.from_file(word_level_file())
    tokenizer.encode_special_tokens = True
    once = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in [*enumerate(ODD), (100, "")]}
    assert lengths == {**once, 3: 2 * once[3]}
    short = next(r for r in rows if r.doc_id == 100)
    assert (short.length, short.ids_crc32) == (1, zlib.crc32(struct.pack("<I", 0)))
    assert pack_documents(docs.limit(0)).count() == 0


def best_fit(lengths, capacity):
    """Gaps left by best-fit decreasing."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        place = bisect.bisect_left(gaps, n)
        gap = gaps.pop(place) if place < len(gaps) else capacity
        bisect.insort(gaps, gap - n)
    return gaps


def test_bins_use_every_item_and_are_no_more_than_best_fit_needs():
    rng = random.Random(2)
    counts = {rng.randint(1, 1000): rng.randint(1, 50) for _ in range(300)}
    used, bins = defaultdict(int), 0
    for chosen, repeat in best_two_fit(counts, 1000):
        assert sum(chosen) <= 1000
        bins += repeat
        for n in chosen:
            used[n] += repeat
    assert used == counts
    assert bins <= len(best_fit([n for n, c in counts.items() for _ in range(c)], 1000))
    # The gap of 10 beside 60 and 30 is filled by two items in the place of the 30.
    assert sorted(best_two_fit({60: 1, 30: 1, 21: 1, 19: 1}, 100)[0][0]) == [19, 21, 60]

"""Tokenisers against their libraries, and token files and packing against direct computation."""

import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from examlens.llm import byte_encoding, packing, token_counts, token_files
from examlens.llm.byte_pairs import SPLIT_PATTERN, from_ranks
from examlens.llm.packing import Packing
from examlens.llm.range_coder import RangeCoder, scale
from examlens.llm.word_tokens import WordEncoder
from examlens.llm.workers import tokenizer_file

# Made-up texts: empty, odd white space, special strings, long words, several scripts.
ODD_TEXTS = [
    None, "", " ", "a", "The cat sat, and they're here.", "  two  spaces\n\n\tand tabs ", "x" * 3000, "<|endoftext|> inside",
    "naïve Übermut señor 漢字 😀", "1234567890 3½", "we'll'll've 're", "a\x1cb\x85c", "ΣΑΣ İi", "word " * 500]


def odd_docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[4:5], "doc_id long, text string, n_tokens string")


def random_texts(n):
    random.seed(n)
    parts = ["aab", "ab ", "the", "aaaa", "\n \t", "'re'll've's", "éàñ漢字", "0123½", "!!??$%,.", "abcdefghijklmnopqrstuvwxyz"]
    return ["".join(random.choice(random.choice(parts)) for _ in range(random.randint(1, 30))) for _ in range(n)]


def content(name):
    with open(tokenizer_file(name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def pairs():
    return from_ranks(content("byte_bpe_multi_50k.tiktoken"))


def test_byte_pairs_equal_the_library(pairs):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs.ids, special_tokens={})
    for text in random_texts(3000):
        assert pairs.encode(text) == library.encode_ordinary(text)


def test_appending_and_editing_give_the_table_of_the_whole(pairs):
    for text in random_texts(300):
        data = text.encode()
        cut, stop = sorted(random.choices(range(len(data) + 1), k=2))
        assert pairs.append(data[:cut], pairs.table(data[:cut]), data[cut:]) == pairs.table(data)
        edited, table = pairs.edit(data * 20, pairs.table(data * 20), cut, stop, b"new")
        assert edited == data[:cut] + b"new" + data[stop:] + data * 19
        assert table == pairs.table(edited)


def test_counts_of_all_prefixes():
    counter = token_counts.PrefixCounter(content("byte_bpe_50k.json"))
    for text in random_texts(200):
        expected = [len(counter.library.encode(text[:i]).ids) for i in range(len(text) + 1)]
        assert counter.counts(text) == expected
        assert counter.count(text) == expected[-1]
        assert counter.fit(text, 7) == max(i for i, n in enumerate(expected) if n <= 7)


def test_count_tokens_job(spark):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = token_counts.count_tokens(odd_docs(spark), tokenizer_file("byte_bpe_50k.json"), limit=5).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len(text.encode()), n > 5)


def test_encode_texts_round_trip(spark, pairs):
    for row in byte_encoding.encode_texts(odd_docs(spark), tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == pairs.encode(text) and row.n_tokens == len(row.ids)
        assert row.ids_sha256 == sha256(",".join(map(str, row.ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()


def test_word_encoder_equals_the_library():
    encoder = WordEncoder(content("word_bpe_49k.json"), most=500)
    for text in [*random_texts(5000), *filter(None, ODD_TEXTS)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000, 70_000])
def test_range_coder_round_trip(n):
    ids = (np.random.default_rng(n).pareto(0.5, n) * 3 % 49_408).astype(np.uint32)
    coder = RangeCoder(scale(np.bincount(ids, minlength=49_408)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    if n > 64:
        with pytest.raises(ValueError):
            coder.decode(block[:-4] + bytes([block[-4] ^ 1]) + block[-3:])


def expected_ids(text, end_id):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return [*library.encode(text or "", add_special_tokens=False).ids, end_id]


def test_token_files_round_trip(spark, tmp_path):
    path = str(tmp_path / "files")
    docs = odd_docs(spark).dropDuplicates(["doc_id"])
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), 2, path)
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = expected_ids(ODD_TEXTS[row.doc_id], 2)
        assert (row.ids, row.start, row.n_tokens) == (ids, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_an_empty_table(spark):
    assert token_files.token_file_round_trip(odd_docs(spark).limit(0), tokenizer_file("word_bpe_49k.json"), 2).count() == 0


def fewest_sequences(items, room):
    best = len(items)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(items):
            best = len(free)
            return
        for at in {space: at for at, space in enumerate(free) if space >= items[i]}.values():
            place(i + 1, [*free[:at], free[at] - items[i], *free[at + 1:]])
        place(i + 1, [*free, room - items[i]])

    place(0, [])
    return best


def test_packing_is_close_to_the_fewest_sequences():
    random.seed(5)
    extra = Counter()
    for _ in range(400):
        room = random.randint(5, 25)
        items = sorted((random.randint(1, room) for _ in range(random.randint(1, 8))), reverse=True)
        extra[Packing(Counter(items), room).sequences - fewest_sequences(items, room)] += 1
    assert set(extra) <= {0, 1} and extra[1] <= 4


def test_pack_documents(spark):
    rows = packing.pack_documents(odd_docs(spark), tokenizer_file("word_bpe_49k.json"), 0, room=64, with_ids=True).collect()
    documents, sequences = defaultdict(dict), defaultdict(list)
    for row in rows:
        documents[row.doc_id][row.piece] = row
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.length == len(row.ids) <= 64
    assert len(documents) == len(ODD_TEXTS)
    for doc_id, pieces in documents.items():
        assert [i for n in sorted(pieces) for i in pieces[n].ids] == expected_ids(ODD_TEXTS[doc_id], 0)
        assert all(pieces[n].length == 64 for n in range(len(pieces) - 1))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(odd_docs(spark).limit(0), tokenizer_file("word_bpe_49k.json"), 0).count() == 0

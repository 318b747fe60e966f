import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebooks.llm import packing, token_counts
from closebooks.llm.tokens import VOCABULARY, word_encoder


@pytest.fixture(scope="module")
def original():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def ids(text):
    return np.frombuffer(word_encoder().encode(text), "<u4").tolist()


def test_ids_equal_the_original_tokenizer(original):
    rng = random.Random(5)
    parts = ["'s", "'", "t", "the", "of", "é", "é", "Σ", "ΑΣ", "İ", "ß", "1", "²", "½", "٣",
             "中", "\x1c", "\x85", "\xa0", " ", "\t", "\n", ".", "!!", "_", "-", "😀", "​",
             "<|endoftext|>", "µ", "ª", "\x00", "Stone"]
    latin = [p for p in parts if all(ord(c) < 256 for c in p)]
    for some in (parts, latin):
        for _ in range(3000):
            text = "".join(rng.choices(some, k=rng.randint(0, 12)))
            assert ids(text) == original.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_counts_answer_every_limit(documents, original):
    lengths = [len(original.encode(r.text or "", add_special_tokens=False).ids)
               for r in documents.select("text").collect()]
    table = token_counts.context_table(token_counts.length_histogram(documents)).cache()
    assert table.agg(F.sum("documents"), F.sum("tokens")).first() == (len(lengths), sum(lengths))
    for r in table.collect():
        assert r.documents == lengths.count(r.length)
        assert r.documents_over == sum(n > r.length for n in lengths)
        assert r.tokens_over == sum(n for n in lengths if n > r.length)
        assert r.tokens_truncated == sum(min(n, r.length) for n in lengths)
    for limit in (0, 1, 50, 313, 10_000):
        assert token_counts.truncated_total(table, limit) == sum(min(n, limit) for n in lengths)
    assert token_counts.length_quantile(table, 0.5) == sorted(lengths)[(len(lengths) - 1) // 2]


def test_pack_patterns_place_every_length_once():
    rng = random.Random(2)
    histogram = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(40)}
    patterns = packing.pack_patterns(histogram, 100)
    placed = {}
    for count, lengths in patterns:
        assert sum(lengths) <= 100
        for n in lengths:
            placed[n] = placed.get(n, 0) + count
    assert placed == histogram


@pytest.mark.parametrize("size", [16, 2048])
def test_pieces_restore_documents_and_fill_sequences(documents, original, size):
    rows = packing.pack(documents, size).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    copies = {r.doc_id: r["count"] for r in documents.groupBy("doc_id").count().collect()}
    for doc_id, text in texts.items():
        whole = [*original.encode(text or "", add_special_tokens=False).ids, 1]
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert sum(r.length for r in mine) == len(whole) * copies[doc_id]
        for r in mine:
            piece = np.array(whole[r.start:r.start + r.length], "<u4").tobytes()
            assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(piece), len(whole))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size


def test_empty_tables(no_documents):
    assert packing.pack(no_documents).count() == 0
    assert token_counts.context_table(token_counts.length_histogram(no_documents)).count() == 0

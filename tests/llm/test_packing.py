import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockpledge.llm.packing import Fillings, bin_completion, pack_documents
from stockpledge.llm.tokens import PieceCounter, WordIds, count_tokens, tokenizer_file

from .rows import SCHEMA, odd_documents, prose

FILE = tokenizer_file("word_bpe_49k.json")
TEXTS = st.lists(st.sampled_from(["The", "don't", "É.", "ß!!", "x|b", "<|endoftext|>", "'s", "12a", "İ.", "K.", "́", "dogs'.", "\x1c", " ", "a|>", " ", "\n"]) | st.text(max_size=4)).map("".join)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_ids_word_by_word_are_those_of_the_whole_text(text):
    ids = np.frombuffer(memo().of(text.encode()), "<u4").tolist()
    assert ids == memo().tokenizer.encode(text, add_special_tokens=False).ids


def memo(kept=[]):
    kept or kept.append(WordIds(FILE))
    return kept[0]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_small_packings_are_optimal(lengths):
    bins = bin_completion(lengths, 20)
    assert sorted(x for b in bins for x in b) == sorted(lengths)
    assert all(sum(b) <= 20 for b in bins)
    assert len(bins) == fewest(tuple(sorted(lengths, reverse=True)), ())


def fewest(left, rooms):
    if not left:
        return len(rooms)
    size, *rest = left
    ways = {tuple(sorted(rooms[:i] + (r - size,) + rooms[i + 1 :])) for i, r in enumerate(rooms) if r >= size} | {(*rooms, 20 - size)}
    return min(fewest(tuple(rest), w) for w in ways)


def test_search_beats_best_fit():
    assert len(bin_completion([7, 7, 6, 5, 5, 5, 5], 20)) == 2


def test_pieces_cover_every_document_and_fit(spark):
    rows = odd_documents()
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), FILE, capacity=512).collect()
    whole = Tokenizer.from_file(FILE)
    wanted = []
    for doc_id, text, *_ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        wanted += [(doc_id, p, at, len(ids[at : at + 512]), zlib.crc32(np.array(ids[at : at + 512], "<u4").tobytes())) for p, at in enumerate(range(0, len(ids), 512))]
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, wanted))
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 512
    assert len(places) <= -(-sum(w[3] for w in wanted) // 512) + 1
    assert pack_documents(spark.createDataFrame([], SCHEMA), FILE).count() == 0


def greedy(part, vocabulary):
    symbols, pieces = [*part[:-1], part[-1] + "</w>"], []
    while symbols:
        end = next(e for e in range(len(symbols), 0, -1) if "".join(symbols[:e]) in vocabulary)
        pieces.append("".join(symbols[:end]))
        symbols = symbols[end:]
    assert "".join(pieces) == part + "</w>"
    return len(pieces)


def test_piece_counts_are_those_of_greedy_longest_match(spark):
    counter = PieceCounter(FILE)
    vocabulary, t = set(counter.tokenizer.get_vocab()), counter.tokenizer
    rows = odd_documents()
    found = {r.doc_id: r.n_tokens for r in count_tokens(spark.createDataFrame(rows, SCHEMA), FILE).collect()}
    for doc_id, text, *_ in rows:
        parts = t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(text or ""))
        assert found[doc_id] == sum(greedy(part, vocabulary) for part, _ in parts if part.strip())
    assert count_tokens(spark.createDataFrame([], SCHEMA), FILE).count() == 0


def test_words_of_several_pieces_count_each_piece():
    counter = PieceCounter(FILE)
    vocabulary, t = set(counter.tokenizer.get_vocab()), counter.tokenizer
    assert counter["für".encode()] == 3
    for word in ["für", "Donaudampfschifffahrtsgesellschaftskapitän", "qzxv", "naïveté", "Привет", "日本語", *prose(3000, 8).split()]:
        parts = t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(word))
        assert counter[word.encode()] == sum(greedy(part, vocabulary) for part, _ in parts), word


def test_an_automaton_without_all_letters_reports_when_it_is_stuck():
    counter = PieceCounter(FILE)
    counter.build([[1], [1, 2, 3], [2], [256]])
    assert counter.pieces([1, 2, 1, 256]) == 4
    assert counter.pieces([1, 2, 3, 256]) == 2
    assert counter.pieces([1, 3, 256]) is None
    assert os.path.exists(FILE)


def test_a_filling_is_used_as_often_as_it_can():
    lengths = [2100] * 2000 + [1000] * 2000 + [700] * 1000 + [498] * 4000
    bins = bin_completion(lengths, 4096)
    assert len(bins) == 2200
    assert Counter(x for b in bins for x in b) == Counter(lengths)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=7), st.integers(0, 20))
def test_fillings_are_the_undominated_ones(lengths, room):
    found = [tuple(sorted(f)) for f in Fillings(Counter(lengths), room) if f is not None]
    every = {tuple(sorted(c)) for n in range(len(lengths) + 1) for c in combinations(lengths, n) if sum(c) <= room}

    def dominated(filling):
        spare = Counter(lengths) - Counter(filling)
        parts = {tuple(sorted(c)) for n in range(len(filling) + 1) for c in combinations(filling, n)}
        return any(sum(part) <= x <= room - sum(filling) + sum(part) and part != (x,) for x in spare for part in parts)

    assert sorted(found) == sorted(f for f in every if not dominated(f))
    assert [sum(f) for f in found] == sorted(map(sum, found), reverse=True)

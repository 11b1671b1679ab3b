"""Token ids and greedy piece counts, worked out once per distinct word.

The tokenizers served here split at white space before anything else, so a
text's tokens are those of its words in order, and a process remembers the words
that it has met.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORDS_REMEMBERED = 700_000
LONGEST_REMEMBERED = 64
PLAIN_LETTERS = re.compile("[a-zß-öø-ÿ]+")
PLAIN_MARKS = b".,!#$%&*|?;:"
LAST = 256


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: its own code, or for bytes without a visible letter one from U+0100 on."""
    shown = [b for b in range(256) if re.match(r"[!-~¡-¬®-ÿ]", chr(b))]
    hidden = sorted({*range(256)} - {*shown})
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordMemo(dict):
    """A value for each word (UTF-8 bytes) that adds up over the parts that the tokenizer splits the word into.

    ``path`` is a byte-level ``tokenizers`` file that lower-cases, drops white
    space and splits letters from marks. Most words are plain letters, perhaps
    with marks behind them. Such letters are one part that normalizing leaves
    alone, so they go straight to ``part_value``; the library's normalizer and
    splitter see all other words.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.letter_of = {b: c for c, b in self.letters.items()}
        self.stems: dict[str, object] = {}

    def part_value(self, part: str):
        """The value of one part, written in the vocabulary's byte letters."""
        raise NotImplementedError

    def word_value(self, word: str):
        """The value of any word."""
        raise NotImplementedError

    def stem_value(self, stem: str):
        if stem not in self.stems:
            if len(self.stems) >= WORDS_REMEMBERED:
                self.stems.clear()
            part = stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.letter_of)
            self.stems[stem] = self.part_value(part) if PLAIN_LETTERS.fullmatch(stem) else self.word_value(stem)
        return self.stems[stem]

    def __missing__(self, word: bytes):
        if len(word) > LONGEST_REMEMBERED:
            return self.word_value(word.decode(errors="replace"))
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        bare = word.rstrip(PLAIN_MARKS)
        stem = bare.decode(errors="replace").lower()
        if PLAIN_LETTERS.fullmatch(stem):
            value = self.stem_value(stem)
            if len(bare) < len(word):
                value = value + self.stem_value(word[len(bare) :].decode())
        else:
            value = self.word_value(word.decode(errors="replace"))
        self[word] = value
        return value


class WordIds(WordMemo):
    """The ids of each word as little-endian unsigned 32-bit numbers."""

    def part_value(self, part: str) -> bytes:
        return b"".join(map(int.to_bytes, [x.id for x in self.tokenizer.model.tokenize(part)], repeat(4), repeat("little")))

    def word_value(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def of(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


class PieceCounter(WordMemo):
    """How many pieces greedy longest match cuts each word into, read off an automaton in one pass.

    The vocabulary's pieces form a trie over bytes. The last byte of a part is a
    symbol of its own, ``LAST`` above the plain one, so no match can reach the
    end of a part and leave its mark over. Where no child fits the next symbol, greedy matching would
    cut off the longest piece so far and go on behind it. ``fail`` has the state
    that this leads to and ``popped`` the number of pieces cut off on the way,
    so counts add up without any piece being built.
    """

    def __init__(self, path: str):
        super().__init__(path)
        pieces = []
        for piece in self.tokenizer.get_vocab(with_added_tokens=False):
            stem = piece.removesuffix("</w>")
            if stem and all(c in self.letters for c in stem):
                pieces.append(self.symbols(stem, stem != piece))
        self.build(pieces)

    def symbols(self, letters: str, ends: bool = True) -> list[int]:
        """The bytes behind the letters, the last one marked if a part ends there."""
        codes = [self.letters[c] for c in letters]
        codes[-1] += LAST * ends
        return codes

    def build(self, pieces: list[list[int]]) -> None:
        """Fills the trie, then the links from short states to long ones."""
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            state = 0
            for symbol in piece:
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                state = self.next[state][symbol]
            whole[state] = True
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for symbol, child in self.next[state].items():
                queue.append(child)
                if whole[child]:
                    self.fail[child], self.popped[child] = 0, 1
                    continue
                back, popped = self.fail[state], self.popped[state]
                while back is not None and symbol not in self.next[back]:
                    popped += self.popped[back]
                    back = self.fail[back]
                if back is not None:
                    self.fail[child], self.popped[child] = self.next[back][symbol], popped

    def pieces(self, symbols: list[int]) -> int | None:
        """Pieces of a word given as symbols; None if greedy matching gets stuck."""
        state = count = 0
        for symbol in symbols:
            while symbol not in self.next[state]:
                if self.fail[state] is None:
                    return None
                count += self.popped[state]
                state = self.fail[state]
            state = self.next[state][symbol]
        while state:
            if self.fail[state] is None:
                return None
            count += self.popped[state]
            state = self.fail[state]
        return count

    def part_value(self, part: str) -> int:
        """A part where greedy matching gets stuck, for want of a piece for some letter, counts as one."""
        found = self.pieces(self.symbols(part))
        return 1 if found is None else found

    def word_value(self, word: str) -> int:
        text = self.tokenizer.normalizer.normalize_str(word)
        return sum(self.part_value(part) for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The process's own memo, kept from task to task."""
    return WordIds(path)


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """The process's own memo, kept from task to task."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row's whole text.

    ``vocabulary`` is the path of a byte-level ``tokenizers`` file whose pieces
    mark word ends by ``</w>``. Its normalizer and word splitter apply; each
    word is then cut greedily into its longest pieces. A part that gets stuck, as
    only a vocabulary without all letters allows, counts as one token. Null and
    empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = (text.as_py() or b"").split()
                words.append(len(found))
                tokens.append(sum(map(counter.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_tokens long")

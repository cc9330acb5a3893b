"""Token ids of whole texts, with a memory of words already seen."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words after which a worker process starts a new memory.
REMEMBERED_WORDS = 1_500_000
#: Characters encoded at a time.
BLOCK_CHARS = 8_000_000
#: Words that the tokenizer gets in one text.
WORDS_PER_CALL = 1000
#: A control character that is one token of its own; it parts words encoded together.
PART = "\x01"
#: Letters that lower-case to letters one by one, perhaps with one mark behind them.
MARKS = ".,;:!?"
LETTERS = "^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+"
#: Ends the last token of a word in the vocabulary.
WORD_END = "</w>"


def expand(symbols: np.ndarray, lengths: np.ndarray, offsets: np.ndarray, expansions: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for; lengths and offsets tell where each one's ids lie in expansions."""
    lengths, offsets = lengths[symbols], offsets[symbols]
    ends = np.cumsum(lengths)
    return expansions[np.repeat(offsets - ends + lengths, lengths) + np.arange(lengths.sum())]


def _one_call(words: pa.Array, separator: str) -> Iterator[tuple[int, str]]:
    """Runs of words joined to one text, each with the number of its words."""
    for at in range(0, len(words), WORDS_PER_CALL):
        some = words.slice(at, WORDS_PER_CALL).to_pylist()
        yield len(some), separator.join(some)


class WordTokenizer:
    """Encodes texts with a byte-level tokenizer that ignores case and marks word ends.

    Its tokens never span white space, nor letters and punctuation.  A text's ids
    are then its words' ids in a row, so each distinct word is encoded once, and
    `Word,` takes the ids of `word` and of the comma.  Words stay in Arrow arrays, whose
    hash tables find them again.  Ids come as little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self._tokenizer = Tokenizer.from_file(path)
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[n for token, n in vocabulary.items() if token.endswith(WORD_END)]] = True
        single = [self._ids(self._tokenizer, mark) for mark in (PART, *MARKS)]
        if any(len(ids) != 1 for ids in single):
            raise ValueError("the tokenizer has no single tokens for punctuation and the control character that parts words")
        self._part, *marks = (ids[0] for ids in single)
        self._marks = np.array(marks, "<u4")
        if self._ids(self._tokenizer, "Ab.").tolist() != [*self._ids(self._letters, "ab"), self._marks[0]]:
            raise ValueError("the tokenizer tells capitals apart or joins letters with punctuation")
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._lengths, self._all_ids = np.zeros(0, np.int64), np.zeros(0, "<u4")

    @staticmethod
    def _ids(tokenizer: object, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: list[str | None] | pa.Array) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none."""
        texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        at = 0
        while at < len(texts):
            until = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_CHARS)) + 1
            yield from self._encode(texts.slice(at, until - at))
            at = until

    def _encode(self, block: pa.Array) -> Iterator[bytes]:
        texts = pc.ascii_split_whitespace(block)
        words = texts.values.dictionary_encode()
        lengths, ids = self._encode_words(words.dictionary)
        places = words.indices.to_numpy()
        found = expand(places, lengths, np.cumsum(lengths) - lengths, ids).tobytes()
        ends = 4 * np.concatenate(([0], np.cumsum(lengths[places])))[texts.offsets.to_numpy()]
        for start, end in pairwise(ends.tolist()):
            yield found[start:end]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each distinct word has, and all of them in a row."""
        plain = pc.match_substring_regex(words, f"{LETTERS}[{MARKS}]?$")
        stems = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, characters=MARKS)), words)
        mark = pc.index_in(pc.utf8_slice_codeunits(words, -1), value_set=pa.array(list(MARKS), pa.large_string()))
        marked = pc.and_(plain, mark.is_valid()).to_numpy(zero_copy_only=False)
        place = self._places(stems)
        lengths = self._lengths[place]
        ids = np.empty(lengths.sum() + marked.sum(), "<u4")
        of_stem = np.ones(len(ids), bool)
        ends = np.cumsum(lengths + marked)
        of_stem[ends[marked] - 1] = False
        ids[of_stem] = expand(place, self._lengths, np.cumsum(self._lengths) - self._lengths, self._all_ids)
        ids[~of_stem] = self._marks[mark.fill_null(0).to_numpy()[marked]]
        return lengths + marked, ids

    def _places(self, stems: pa.Array) -> np.ndarray:
        """Where each stem is in the memory; new ones are encoded and added."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        found = pc.index_in(stems, value_set=self._known)
        place = found.fill_null(-1).to_numpy().copy()
        if found.null_count:
            missing = stems.filter(found.is_null())
            new = missing.unique()
            plain = pc.match_substring_regex(new, f"{LETTERS}$")
            parts = [(some, list(encode(some))) for some, encode in (
                (new.filter(plain), self._encode_letters), (new.filter(pc.invert(plain)), self._encode_others))]
            new = pa.concat_arrays([some for some, _ in parts])
            place[place < 0] = len(self._known) + pc.index_in(missing, value_set=new).to_numpy()
            self._known = pa.concat_arrays([self._known, new])
            self._lengths = np.concatenate([self._lengths, *(lengths for _, ids in parts for lengths, _ in ids)])
            self._all_ids = np.concatenate([self._all_ids, *(some for _, ids in parts for _, some in ids)])
        return place

    def _encode_letters(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lengths and ids of lower-case words; a word goes on until a token that ends one."""
        for _, text in _one_call(words, " "):
            ids = self._ids(self._letters, text)
            yield np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1), ids

    def _encode_others(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lengths and ids of any words; those that hold the parting character are encoded one by one."""
        if pc.any(pc.match_substring(words, PART)).as_py():
            for word in words.to_pylist():
                ids = self._ids(self._tokenizer, word)
                yield np.array([len(ids)]), ids
            return
        for count, text in _one_call(words, f" {PART} "):
            ids = self._ids(self._tokenizer, text)
            parts = ids == self._part
            yield np.diff(np.append(np.flatnonzero(parts), len(ids)), prepend=-1)[:count] - 1, ids[~parts]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker process's tokenizer for this file."""
    return WordTokenizer(path)

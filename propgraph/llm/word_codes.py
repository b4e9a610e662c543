"""Token ids of texts from a word tokenizer, each distinct word encoded once.

The tokenizer drops white space and never looks across it, so the ids of a text
are the ids of its words in a row. Words are found and compared as Arrow
columns; only those that a worker has not met before reach the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propgraph.llm.text_arrays import release_unused

#: Distinct words a worker remembers; beyond that it starts afresh.
REMEMBERED = 600_000
#: Letters of one word, then punctuation: the tokenizer makes exactly these two parts of it.
_PLAIN = r"\A(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-&(-/:-@\[-`{-~]*)\z"


class CodeCache:
    """Codes of words, remembered from batch to batch; ``encode`` gives each word's codes as bytes."""

    def __init__(self, encode: Callable[[pa.Array], list[bytes]], words: pa.DataType, codes: type = np.uint32, remembered: int = REMEMBERED):
        self.encode, self.words, self.kind, self.remembered = encode, words, codes, remembered
        self._forget()

    def _forget(self) -> None:
        self.known, self.start, self.codes = pa.array([], self.words), np.zeros(1, np.int64), np.zeros(0, self.kind)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each of the distinct ``words``, under which ``spread`` knows its codes."""
        if len(self.known) + len(words) > self.remembered:
            self._forget()
        found = pc.index_in(words, value_set=self.known)
        missing, numbers = pc.is_null(found), pc.fill_null(found, 0).to_numpy().astype(np.int64)
        new = words.filter(missing)
        if len(new):
            codes = self.encode(new)
            numbers[missing.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
            sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // np.dtype(self.kind).itemsize
            self.start = np.concatenate((self.start, self.start[-1] + np.cumsum(sizes)))
            self.codes = np.concatenate((self.codes, np.frombuffer(b"".join(codes), self.kind)))
            self.known = pa.concat_arrays([self.known, new])
        return numbers

    def spread(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of a row of words, and where each word's codes begin, with the total at the end."""
        length = self.start[numbers + 1] - self.start[numbers]
        at = np.zeros(len(numbers) + 1, np.int64)
        np.cumsum(length, out=at[1:])
        return self.codes[np.repeat(self.start[numbers] - at[:-1], length) + np.arange(at[-1])], at


@lru_cache(maxsize=2)
def _word_cache(tokenizer_json: str) -> CodeCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    vocabulary = tokenizer.get_vocab()
    last = np.zeros(max(vocabulary.values()) + 1, bool)
    last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def whole(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_parts(new: pa.Array) -> list[bytes]:
        """Encode many single-part words at once; each ends with a token that closes a word."""
        codes: list[bytes] = []
        for first in range(0, len(new), 500):
            some = new.slice(first, 500).to_pylist()
            ids = whole(" ".join(some))
            ends = np.flatnonzero(last[ids]) + 1
            codes += [own.tobytes() for own in (np.split(ids, ends[:-1]) if len(ends) == len(some) else map(whole, some))]
        return codes

    parts = CodeCache(encode_parts, pa.string())

    def encode(words: pa.Array) -> list[bytes]:
        split = pc.extract_regex(words, _PLAIN)
        plain = split.is_valid()
        found = split.filter(plain)
        both = pa.concat_arrays([pc.utf8_lower(found.field("letters")), found.field("marks")]).dictionary_encode()
        numbers = parts.numbers(both.dictionary)[both.indices.to_numpy()]
        codes, at = parts.spread(numbers.reshape(2, -1).T.ravel())
        known = (codes[a:b].tobytes() for a, b in zip(at[:-1:2].tolist(), at[2::2].tolist(), strict=True))
        others = (whole(text).tobytes() for text in words.filter(pc.invert(plain)).to_pylist())
        return [next(known if own else others) for own in plain.to_pylist()]

    return CodeCache(encode, pa.string())


def encode_words(texts: pa.Array, tokenizer_json: str, end_id: int, run: int = 500) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ids of each text with ``end_id`` after them, for a run of texts at a time.

    Yields the first text's number, all ids of the run, and where each text's ids
    begin, with the total at the end. A null text counts as empty.
    """
    cache = _word_cache(tokenizer_json)
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    words = split.flatten().dictionary_encode()
    numbers = cache.numbers(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.int64)
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    for first in range(0, len(texts), run):
        own = bounds[first : first + run + 1]
        codes, at = cache.spread(numbers[own[0] : own[-1]])
        start = at[own - own[0]]
        ids = np.insert(codes, start[1:], end_id)
        yield first, ids, start + np.arange(len(start))
    release_unused()

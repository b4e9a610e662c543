"""Find licences in texts: fixed phrases, and templates through their rarest words.

The words of all licence templates form an index of where each stands. For every
template whose key phrases it may hold, a text looks up those of its words that are
rarest in the corpus; rare words which agree on where the template would have to
begin propose it there, and it counts once its key phrases stand near that place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgraph.llm.text_arrays import Words, byte_class, runs

#: Digits, letters and everything outside ASCII.
_WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Phrases that name a licence wherever they stand, and its label.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Of a template's words in a text, so many of the rarest are looked up.
RAREST_WORDS = 12
#: Rare words that have to agree on the place of a template.
AGREEING_WORDS = 3
#: Words by which a key phrase may be off its place.
SLACK = 12


@dataclass(frozen=True)
class Template:
    """A licence's wording and the phrases without which it does not count."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


TEMPLATES = (
    Template("mit", "released under the mit license", ("mit license",)),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    Template("apache-2", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", ("apache org licenses license 2 0",)),
    Template("gpl-3", "this work is licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Template(
        "gpl-3",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
        ("gnu general public license", "version 3 of the license"),
    ),
    Template(
        "gpl-2",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license",
        ("gnu general public license", "version 2 of the license"),
    ),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4 0",)),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms", "following conditions are met"),
    ),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
)


def _hashes(text: str) -> np.ndarray:
    return Words([text.encode()], _WORD).hash


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where a phrase's words stand one after another."""
    at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for j in range(1, len(phrase)):
        at = at[words[at + j] == phrase[j]]
    return at


@dataclass
class LicenseIndex:
    """The template words by their places and their rarity, from how many texts hold each of them."""

    templates: tuple[Template, ...] = TEMPLATES
    document_counts: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.words = [_hashes(t.text) for t in self.templates]
        self.keys = [[_hashes(p) for p in t.key_phrases] for t in self.templates]
        self.vocabulary = np.unique(np.concatenate(self.words))
        self.counts = np.array([self.document_counts.get(w, 0) for w in self.vocabulary.tolist()], np.int64)
        self.numbers = [np.searchsorted(self.vocabulary, words) for words in self.words]
        self.rarest = [self._by_rarity(words) for words in self.words]
        self.key_words = [[self._by_rarity(key) for key in keys] for keys in self.keys]
        self.base = [(_hashes(p), label) for p, label in BASE_PHRASES.items()]

    def _by_rarity(self, words: np.ndarray) -> np.ndarray:
        """The vocabulary numbers of template words, the rarest word first."""
        numbers = np.unique(np.searchsorted(self.vocabulary, words))
        return numbers[np.argsort(self.counts[numbers], kind="stable")]

    def known(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of template words, and the number of each in the vocabulary."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        places = np.flatnonzero(self.vocabulary[at] == words)
        return places, at[places]

    def match(self, words: np.ndarray, places: np.ndarray, which: np.ndarray) -> dict[str, float]:
        """The licences of one text's words, each with the share of its template that stands in place."""
        found: dict[str, float] = {}
        present = np.zeros(len(self.vocabulary), bool)
        present[which] = True
        for template, numbers, rarest, keys, key_words, label in zip(self.words, self.numbers, self.rarest, self.keys, self.key_words, (t.label for t in self.templates), strict=True):
            if not all(present[key].all() for key in key_words):
                continue
            # With some words of each key phrase, a notice is found even if the rarest words stand elsewhere.
            looked_up = np.unique(np.concatenate([rarest[present[rarest]][:RAREST_WORDS], *(key[:AGREEING_WORDS] for key in key_words)]))
            starts = [places[which == number] - place for number in looked_up for place in np.flatnonzero(numbers == number)]
            proposed, agreeing = np.unique(np.concatenate(starts), return_counts=True)
            for start in proposed[agreeing >= AGREEING_WORDS].tolist():
                low, high = max(0, start - SLACK), max(0, start + len(template) + SLACK)
                if all(len(_places(words[low:high], key)) for key in keys):
                    inside = np.arange(len(template))[(np.arange(len(template)) + start >= 0) & (np.arange(len(template)) + start < len(words))]
                    share = float(np.count_nonzero(words[inside + start] == template[inside])) / len(template)
                    found[label] = max(found.get(label, 0.0), share)
        return found


def count_documents(docs: DataFrame, text_col: str = "text") -> dict[int, int]:
    """How many texts of the whole table hold each template word; as many entries as the templates have words."""
    index = LicenseIndex()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(index.vocabulary), np.int64)
        for batch in batches:
            for _, run in runs(batch.column("text")):
                words = Words(run, _WORD, lower=True)
                places, which = index.known(words.hash)
                text = np.searchsorted(words.bounds, places, "right") - 1
                pairs = np.unique(text * len(index.vocabulary) + which)
                seen += np.bincount(pairs % len(index.vocabulary), minlength=len(index.vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    return {int(index.vocabulary[word]): n for word, n in counted}


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences of every text.

    Returns the id, ``n_words``, the number of places where a base phrase stands
    (``n_base``) with the smallest and largest of them (``first_word``,
    ``last_word``, null without any), ``base_labels`` and ``labels`` (sorted,
    joined by commas; the latter with those found through templates), and
    ``score``: 1 with a base phrase, else the largest share of a template's
    words that stand in place. A null text counts as empty.
    """
    index = LicenseIndex(document_counts=count_documents(docs, text_col))

    @F.arrow_udf("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,score:double>")
    def scan(column: pa.Array) -> pa.Array:
        out: list[dict] = []
        for _, run in runs(column):
            words = Words(run, _WORD, lower=True)
            base: dict[int, list[tuple[int, str]]] = defaultdict(list)
            for phrase, label in index.base:
                for at in _places(words.hash, phrase).tolist():
                    text = int(np.searchsorted(words.bounds, at, "right")) - 1
                    if at + len(phrase) <= words.bounds[text + 1]:
                        base[text].append((at - int(words.bounds[text]), label))
            places, which = index.known(words.hash)
            limits = np.searchsorted(places, words.bounds)
            for i in range(len(run)):
                a, b = words.bounds[i], words.bounds[i + 1]
                own = slice(limits[i], limits[i + 1])
                labels = index.match(words.hash[a:b], places[own] - a, which[own])
                starts, names = [s for s, _ in base[i]], {name for _, name in base[i]}
                out.append(
                    {
                        "n_words": int(b - a),
                        "n_base": len(starts),
                        "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted(names)),
                        "labels": ",".join(sorted(names | set(labels))),
                        "score": 1.0 if starts else max(labels.values(), default=0.0),
                    }
                )
        kind = pa.struct([(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")] + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])
        return pa.array(out, kind)

    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("found")).select(F.col(id_col), "found.*")

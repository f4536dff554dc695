"""Token ids of whole texts under a word-end BPE vocabulary, encoding each distinct word once per task."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa

from faregate.llm.words import words_of

# Words that a task remembers before it starts afresh; about 100 bytes each.
REMEMBERED_WORDS = 300_000
# Words encoded in one call; the tokenizer's own records take some hundred bytes for each.
WORDS_AT_ONCE = 10_000


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class WordTokenizer:
    """Encodes batches of texts with a ``tokenizers`` vocabulary that treats words apart from each other.

    The vocabulary must drop white space and end every word with a token of its
    own (a word-end suffix), so that a text's ids are its words' ids in turn.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the vocabulary has no word-end suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known = pd.Index(np.empty(0, np.uint64))
        self.place = np.empty(0, np.int64)
        self.length = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in turn, and how many each has."""
        plain = np.fromiter((w.isalpha() for w in words), bool, len(words))
        lengths = np.zeros(len(words), np.int64)
        one_text = " ".join(w for w, p in zip(words, plain, strict=True) if p)
        together = np.array(self.tokenizer.encode_batch_fast([one_text], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[together]) + 1
        if len(ends) != plain.sum():
            plain[:] = False
            together, ends = together[:0], ends[:0]
        rest = [w for w, p in zip(words, plain, strict=True) if not p]
        apart = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        lengths[plain] = np.diff(ends, prepend=0)
        lengths[~plain] = [len(x) for x in apart]
        starts = np.empty(len(words), np.int64)
        starts[plain] = np.cumsum(lengths[plain]) - lengths[plain]
        starts[~plain] = len(together) + np.cumsum(lengths[~plain]) - lengths[~plain]
        return np.concatenate([together, *apart])[runs(starts, lengths)], lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and how many each text has. A null text has none."""
        words = words_of(texts, lower=True, part_marks=True)
        which, distinct = pd.factorize(words.hashes)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        place = self.known.get_indexer(distinct)
        new = np.flatnonzero(place < 0)
        if len(new):
            at = np.empty(len(distinct), np.int64)
            at[which[::-1]] = np.arange(len(which))[::-1]  # where each distinct word stands first
            data = words.data.tobytes()
            spans = zip(words.start[at[new]].tolist(), words.end[at[new]].tolist(), strict=True)
            found = [data[a:b].decode() for a, b in spans]
            parts = [self._encode(found[i : i + WORDS_AT_ONCE]) for i in range(0, len(found), WORDS_AT_ONCE)]
            ids, lengths = (np.concatenate(p) for p in zip(*parts, strict=True))
            place[new] = len(self.known) + np.arange(len(new))
            self.known = self.known.append(pd.Index(distinct[new]))
            self.place = np.concatenate([self.place, len(self.ids) + np.cumsum(lengths) - lengths])
            self.length = np.concatenate([self.length, lengths])
            self.ids = np.concatenate([self.ids, ids])
        found = place[which]
        lengths = self.length[found]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[runs(self.place[found], lengths)], np.diff(before[words.first])

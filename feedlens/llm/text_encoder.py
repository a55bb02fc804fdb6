"""Token ids of whole texts, remembered by word.

Most words of a corpus repeat, so a task asks the tokenizer for each new word once and joins
remembered ids for the rest. This gives the tokenizer's own ids only if it never lets white space
take part in a token, which is tried out first; any other tokenizer gets the whole texts.
Texts are split and put together as Arrow arrays, and Python handles only the distinct words of a call.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: ASCII marks after a word's last letter or digit: a piece of their own in word-splitting tokenizers.
TRAILING_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


#: Bytes of the longest words that are remembered, so that texts without spaces don't fill the memory.
LONGEST_KEPT = 64


class TextEncoder:
    """Encodes texts with a tokenizer given as JSON.

    Remembers about ``most_words`` words as they are written and ``most_stems`` in lower case without marks.
    Stems cost more to encode than to keep, so there is room for more of them: some 200 bytes each.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 600_000, most_stems: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.most_words, self.most_stems = most_words, most_stems
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: How all special tokens begin. A word with this in it may hold one, and is encoded by itself and whole.
        self.guard = os.path.commonprefix(special).encode()
        self.divider = next((s for s in special if len(self._ids(s)) == 1), None)
        probe = "It's\tone,  two... Three\n\nfour"
        self.by_word = self.divider is not None and self._ids(probe) == [i for w in probe.split() for i in self._ids(w)]
        self.marks_apart = self._ids("Word...") == self._ids("word") + self._ids("...")
        #: How the tokenizer's model spells small Latin letters; empty if it doesn't get words letter by letter.
        letters = [c for c in map(chr, range(0x180)) if c.islower()]
        spelling = {ord(c): "".join(self._pieces(c)) for c in letters}
        self.spelling = spelling if self._pieces("".join(letters)) == ["".join(spelling.values())] else {}
        self.letters = {chr(c) for c in self.spelling}

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer hands to its model for a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return [np.array(self._ids(t.decode()), "<u4").tobytes() for t in texts]
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        coded = split.flatten().dictionary_encode()
        spaced = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary.cast(pa.binary())), b" ")
        words = spaced[0].as_py().split(b" ")  # much faster than a Python object for each Arrow value
        unseen = set(words).difference(self.words)
        if unseen:
            if len(self.words) + len(unseen) > self.most_words:
                self.words.clear()
                unseen = set(words)
            self._learn(unseen)
        ids = [self.words[w] for w in words]
        for w in unseen:
            if len(w) > LONGEST_KEPT:
                del self.words[w]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        of_words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        joined = of_words.take(coded.indices)
        at = (joined.offsets.to_numpy()[split.offsets.to_numpy()] * 4).tolist()
        data = joined.flatten().to_numpy().tobytes()
        return [data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]

    def _learn(self, words: set[bytes]) -> None:
        """Remembers new words, each as a stem in lower case and the marks that follow it."""
        parts = {}
        for w in words:
            stem = w.rstrip(TRAILING_MARKS)
            apart = self.marks_apart and stem[-1:].isalnum() and self.guard not in w
            parts[w] = (stem.lower(), w[len(stem) :]) if apart else (w, b"")
        unseen = {p for pair in parts.values() for p in pair}.difference(self.stems)
        if len(self.stems) + len(unseen) > self.most_stems:
            self.stems.clear()
            unseen = {p for pair in parts.values() for p in pair}
        plain = [p for p in unseen if self.guard not in p]
        others = self._encode_spelled(plain)
        for at in range(0, len(others), 1000):
            self._encode_joined(others[at : at + 1000])
        for p in unseen.difference(plain):
            self.stems[p] = np.array(self._ids(p.decode()), "<u4").tobytes()
        for w, (stem, marks) in parts.items():
            self.words[w] = self.stems[stem] + self.stems[marks]
        for p in unseen:
            if len(p) > LONGEST_KEPT:
                del self.stems[p]

    def _encode_spelled(self, words: list[bytes]) -> list[bytes]:
        """Hands words of small letters to the model as it spells them, and returns all others."""
        model, others = self.tokenizer.model, []
        for w in words:
            word = w.decode()
            if self.letters.issuperset(word):
                self.stems[w] = array("I", [t.id for t in model.tokenize(word.translate(self.spelling))]).tobytes()
            else:
                others.append(w)
        return others

    def _encode_joined(self, words: list[bytes]) -> None:
        """One call for many words, with a special token between them that shows where each one ends."""
        ids = np.array(self._ids(self.divider.join(w.decode() for w in words)), "<u4")
        ends = np.append(np.flatnonzero(ids == self._ids(self.divider)[0]), len(ids))
        begin = 0
        for word, end in zip(words, ends, strict=True):
            self.stems[word] = ids[begin:end].tobytes()
            begin = end + 1


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str, most_stems: int = 1_000_000) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task with the words it has learned."""
    return TextEncoder(tokenizer_json, most_words=most_stems * 3 // 5, most_stems=most_stems)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

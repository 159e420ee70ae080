"""Token ids of many texts, with each distinct stretch between spaces encoded once.

Neither byte-level nor word-level vocabularies join tokens across the space between
two words, so a text's ids are those of its stretches one after another.  Each task
keeps the ids of the stretches it has met in a table of bounded size.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

#: A space after a visible character: no token spans this point.
SAFE_CUT = re.compile(r"(?<=\S)(?= )")
#: Stretches that a table may hold before it starts anew, and characters worked on at a time.
KEPT, GROUP = 400_000, 2**21


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def runs(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each run of ``count`` items, one run after another."""
    count = np.asarray(count, np.int64)
    return np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())


def text_groups(texts: list[str], size: int = GROUP) -> Iterator[slice]:
    """Consecutive slices of texts with about ``size`` characters each."""
    begin = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size or i == len(texts) - 1:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0


class _Codes(dict):
    def __missing__(self, key):
        self[key] = code = len(self)
        return code


class Stretches:
    """Numbers the stretches of texts and keeps the ids that ``encode`` gives for each.

    ``encode`` turns a list of strings into a list of id lists.  With ``spaced``, a
    stretch includes the space before it; otherwise spaces have no tokens.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spaced: bool):
        self.encode, self.spaced = encode, spaced
        self.clear()

    def clear(self) -> None:
        self.codes = _Codes()
        self.ids, self.start, self.count = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ends, self.loose = np.empty(0, bool), np.empty(0, bool)

    def make_room(self) -> None:
        """Forget all stretches if they are too many; their codes are void then."""
        if len(self.codes) > KEPT:
            self.clear()

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The stretches of all texts as one array of codes, and how many each text has."""
        lists = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        offsets, words = lists.offsets.to_numpy(), lists.flatten()
        distinct = words.dictionary_encode()
        own = [self.codes[w] for w in distinct.dictionary.to_pylist()]
        codes, count = np.array(own, np.int64)[distinct.indices.to_numpy()], np.diff(offsets)
        if self.spaced and len(texts):
            codes[offsets[:-1]] = [self.codes[(w,)] for w in words.take(pa.array(offsets[:-1])).to_pylist()]  # no space before it
        self._learn()
        if self.spaced:
            loose = self.loose[codes]
            loose[offsets[1:] - 1] = False
            apart = np.unique(np.searchsorted(offsets, np.flatnonzero(loose), "right") - 1)
            if len(apart):  # white space in a row belongs together
                found = np.split(codes, offsets[1:-1])
                for i in apart:
                    first, *rest = SAFE_CUT.split(texts[i])
                    found[i] = np.array([self.codes[(first,)], *(self.codes[p[1:]] for p in rest)])
                self._learn()
                codes, count = np.concatenate(found), np.array([len(x) for x in found], np.int64)
        return codes, count

    def _learn(self) -> None:
        new = list(self.codes)[len(self.start) :] if len(self.codes) > len(self.start) else []
        if not new:
            return
        plain = [k[0] if isinstance(k, tuple) else k for k in new]
        space = " " if self.spaced else ""
        got = self.encode([p if isinstance(k, tuple) else space + p for k, p in zip(new, plain)])
        count = np.fromiter(map(len, got), np.int64, len(got))
        ids = np.fromiter((x for g in got for x in g), np.int32, count.sum())
        self.start = np.append(self.start, len(self.ids) + np.cumsum(count) - count)
        self.count, self.ids = np.append(self.count, count), np.append(self.ids, ids)
        self.ends = np.append(self.ends, [p[-1:] in (".", "!", "?", "\n") or "\n" in p for p in plain])
        self.loose = np.append(self.loose, [not p or p[-1].isspace() for p in plain])

    def expand(self, codes: np.ndarray) -> np.ndarray:
        """The ids of stretches, one after another."""
        return self.ids[runs(self.start[codes], self.count[codes])]


BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+""")
#: Stands for the end of a word; stretches that hold it, or letters beyond Latin, take the general way.
WORD_END, BEYOND = "\x7f", "\u0250"


def _byte_letters() -> dict[str, int]:
    """The letter for each byte in vocabulary files: itself if it is visible, else the next from 256 up."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _encoder(path: str, spaced: bool) -> Callable[[list[str]], list[list[int]]]:
    """Ids of short strings by a vocabulary file, the same as the tokenizers library gives.

    That library takes some ten microseconds a string, so strings in Latin letters
    are merged by tiktoken with the file's merge order, and the library has the rest.
    """
    general = Tokenizer.from_file(path)
    general.encode_special_tokens = True  # their strings in a text are ordinary text
    letters, ranks = _byte_letters(), {}
    for token, i in general.get_vocab(with_added_tokens=False).items():
        body = token.removesuffix("</w>")
        ranks[bytes(letters[c] for c in body) + (b"" if body == token else WORD_END.encode())] = i
    fast = tiktoken.Encoding("own", pat_str=BYTE_SPLIT if spaced else "[^\x7f]+\x7f", mergeable_ranks=ranks, special_tokens={})

    def encode(texts: list[str]) -> list[list[int]]:
        found = []
        for text in texts:
            if text and (max(text) >= BEYOND or WORD_END in text):
                found.append(general.encode(text, add_special_tokens=False).ids)
            elif spaced:
                found.append(fast.encode_ordinary(text))
            else:
                text = (text if text.isascii() else unicodedata.normalize("NFC", text)).lower()
                words = [text] if text.isalpha() else WORD_SPLIT.findall(text)
                found.append(fast.encode_ordinary("".join([w + WORD_END for w in words])))
        return found

    return encode


def tokenizer(path: str, spaced: bool) -> Stretches:
    """A new table of stretches for one task, encoded by a vocabulary file.

    The worker process keeps the vocabulary for its next task, but not the table.
    """
    return Stretches(_encoder(path, spaced), spaced)

"""Token ids of whole text columns, for vocabulary files of the tokenizers library."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeferry.llm.words import text_buffers

_MOST_KNOWN = 100_000

#: Byte-level vocabularies write a byte as the character of that number if it is printable, and the others, in order, from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = dict(zip(sorted({*range(256)} - _PRINTABLE), range(256, 512), strict=False))


class ColumnEncoder:
    """Encodes texts exactly as Tokenizer.encode(text, add_special_tokens=False) does.

    Vocabularies with word ends split a text at white space, so every distinct
    word is encoded once and remembered.  Texts go to the tokenizer whole for
    any other vocabulary.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.by_word = bool(json.loads(vocabulary)["model"].get("end_of_word_suffix"))
        #: Whether case, and a space before closing punctuation, make no difference.
        self.folds = self.by_word and self._encode_all(["Ab, é"]) == self._encode_all(["ab , é"]) and [self._letters("é")] == self._encode_all(["é"])
        self.known: dict[str, bytes] = {}

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> bytes:
        """The ids of a word of small letters, which needs no normalising."""
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        if len(self.known) > _MOST_KNOWN:
            self.known.clear()
        for word in words:
            if self.folds and word.isalpha() and word.islower() and (word.isascii() or is_normalized("NFC", word)):
                self.known[word] = self._letters(word)
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, self._encode_all(rest), strict=True))

    def _fold(self, column: pa.Array) -> pa.Array:
        """Make fewer distinct words of the same texts, unless one may name a special token, whose case counts."""
        if pc.any(pc.match_substring(column, "<|")).as_py():
            return column
        return pc.replace_substring_regex(pc.ascii_lower(column), r"(\p{Ll})([.,;:!?]+)(\s|$)", r"\1 \2\3")

    def encode(self, column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column, row after row, and the offset of each row's first id.  Null counts as empty."""
        data, offsets = text_buffers(column)
        column = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        if self.by_word:
            words = pc.ascii_split_whitespace(self._fold(column) if self.folds else column)
            rows = np.asarray(words.offsets)
            coded = words.flatten().dictionary_encode()
            values, which = coded.dictionary.to_numpy(zero_copy_only=False), np.asarray(coded.indices)
            found = list(map(self.known.get, values))
            if new := [w for w, ids in zip(values, found, strict=True) if ids is None]:
                self._learn(new)
                found = [self.known[w] if ids is None else ids for w, ids in zip(values, found, strict=True)]
        else:
            found = self._encode_all(column.to_pylist())
            rows, which = np.arange(len(found) + 1), np.arange(len(found))
        ids = np.frombuffer(b"".join([found[k] for k in which.tolist()]), dtype=np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return ids, np.concatenate([[0], np.cumsum(sizes[which])])[rows - rows[0]]


@lru_cache(maxsize=2)
def column_encoder(vocabulary: str) -> ColumnEncoder:
    """The encoder of a vocabulary (the text of its file), made once for each Python process."""
    return ColumnEncoder(vocabulary)


def with_end(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Append one end id to every row."""
    return np.insert(ids, offsets[1:], end), offsets + np.arange(len(offsets))

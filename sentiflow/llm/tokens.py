"""Token ids of whole texts, through a tokenizer file and a memory of its words."""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from sentiflow.llm.words import text_blocks

#: Words whose ids a worker remembers, up to twice: those in use, and those in use before.
REMEMBERED = 500_000
#: Text bytes whose distinct words are looked up together.
BLOCK_BYTES = 4 << 20

#: The splitting rule of the word-level BPE file, and the characters on which its normaliser only changes the case.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r\x85\p{Z}\p{L}\p{N}]+")
PLAIN_BELOW = "ɐ"
#: A letter and what follows it, where a piece always ends between the two.
ENDS = r"(\pL)([^\s\pL'])"

_BYTES = np.arange(256)
#: Bytes that no plain text has: control characters, and the first bytes of characters from U+0200 on.
_ODD = ((_BYTES < 0x20) & (_BYTES != 0x0A)) | (_BYTES == 0x7F) | (_BYTES >= 0xC8)
#: Second bytes of characters from U+0080 on that aren't printable.
_UNPRINTABLE = ((_BYTES >= 0x80) & (_BYTES <= 0xA0)) | (_BYTES == 0xAD)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Remembered(dict):
    """Ids by word, as bytes of little-endian unsigned 32-bit numbers; missing ones are computed.

    What wasn't used since the memory was last full is forgotten when it is full again.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute, self.older = compute, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.compute(word)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts as ``tokenizers`` does, several times faster on prose.

    The tokenizer never joins what a space separates, so the ids of a text are
    those of its words in order, and words repeat. The file must be a
    lower-casing word-level BPE whose splitting rule is ``PIECES``; special
    tokens written in a text are recognised as the tokenizer does it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pieces = _Remembered(self._piece)
        self.words = _Remembered(self._word)

    @classmethod
    def shared(cls, path: str) -> TextEncoder:
        """One encoder for all tasks of a worker process."""
        known = cls.__dict__.get("_known")
        if known is None or known[0] != path:
            known = cls._known = (path, cls(path))
        return known[1]

    def _piece(self, piece: str) -> bytes:
        if not piece.isalpha() and len(found := PIECES.findall(piece)) != 1:
            return b"".join(map(self.pieces.__getitem__, found))
        if not piece.isascii():
            piece = "".join(p for p, _ in self.bytes.pre_tokenize_str(piece))
        ids = [t.id for t in self.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        if word.isascii():
            # Most words are letters, with or without a mark at the end.
            if word.isalpha():
                return self.pieces[word if word.islower() else word.lower()]
            if word[:-1].isalpha() and word[-1] in ".,;:!?":
                return self.pieces[word[:-1].lower()] + self.pieces[word[-1]]
        if word and (max(word) >= PLAIN_BELOW or not word.isprintable() or "<|" in word or not unicodedata.is_normalized("NFC", word)):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(word.lower())))

    def encode(self, text: str) -> bytes:
        """The ids of a text as bytes of little-endian unsigned 32-bit numbers, without special tokens."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def encode_column(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of texts as the ids of all, each text closed by ``end_id``, and where the texts begin and end.

        Plain texts are split by column operations, and every distinct word of
        a block is looked up once. Others are taken word by word.
        """
        texts = pc.fill_null(texts, "")
        for first, data, offsets in text_blocks(texts, BLOCK_BYTES):
            block, odd = texts.slice(first, len(offsets) - 1), odd_texts(data, offsets)
            if len(odd):
                block = pc.if_else(pa.array(np.isin(np.arange(len(block)), odd)), "", block)
            words = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(block), ENDS, r"\1 \2"))
            coded = words.flatten().dictionary_encode()
            known = [self.pieces[w] for w in coded.dictionary.to_pylist()]
            sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
            place, values = coded.indices.to_numpy(), np.frombuffer(b"".join(known), "<u4")
            after = np.cumsum(sizes[place])
            bounds = np.append(0, after)[words.offsets.to_numpy() - words.offsets[0].as_py()]
            start = (np.cumsum(sizes) - sizes)[place] - (after - sizes[place])
            ids = values[np.repeat(start, sizes[place]) + np.arange(bounds[-1])]
            if len(odd):
                parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                for i in odd.tolist():
                    parts[i] = np.frombuffer(self.encode(texts[first + i].as_py()), "<u4")
                ids, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
            yield np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def odd_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers of the texts that have characters which the tokenizer's normaliser may change, or special tokens."""
    following = np.append(data[1:], np.uint8(0))[:len(data)]
    odd = (_ODD[data] | ((data == 0xC2) & _UNPRINTABLE[following]) | ((data == 0xC4) & (following == 0xB0))
           | ((data == ord("<")) & (following == ord("|"))))
    return np.unique(np.searchsorted(offsets, np.flatnonzero(odd), "right") - 1)

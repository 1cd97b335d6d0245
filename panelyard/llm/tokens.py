"""Encoding whole texts to token ids with a tokenizer file.

Tokenizers that drop white space give every space-separated piece the same
ids wherever it stands. For them each distinct piece is encoded once per
Python worker and looked up afterwards, which saves most of the work on
natural text. Other tokenizers encode every text as a whole. Which kind a
file is, is found by encoding probe texts both ways.
"""

from __future__ import annotations

import os
import struct
from itertools import islice
from unicodedata import is_normalized

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

PROBE = "Ab cd. x's\t\n 12 É ét\x0b...a, (b)!?\x0c don't - ß,ü. I'LL"

LAST_LATIN = "\u024f"

#: Pieces that a worker remembers between tasks.
KEPT = 100_000


class TextEncoder:
    """``encoder(text)`` gives the ids of a text as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, remembered: int = 900_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = _Pieces(self.tokenizer, remembered)
        self.by_piece = self.whole(PROBE) == b"".join(map(self.pieces.__getitem__, PROBE.encode().split()))

    def whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.by_piece:
            data = text.encode()
            if self.pieces.plain and b"<" not in data:  # special tokens are told by case
                data = data.lower()
            return b"".join(map(self.pieces.__getitem__, data.split()))
        return self.whole(text)

    def rest(self) -> None:
        """Forgets all but the first pieces met, which are mostly the frequent ones. Call it when a task ends."""
        first = dict(islice(self.pieces.items(), KEPT))
        self.pieces.clear()
        self.pieces.update(first)


class _Pieces(dict):
    """Ids of space-separated pieces, filled on first use and emptied when full.

    Lower-case letters pass normaliser and pre-tokenizer unchanged in tokenizers
    for which ``plain`` holds, so the model alone encodes them; a full stop or
    comma after a word is then a token of its own. Special tokens are looked for
    in the text as written.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int):
        super().__init__()
        self.tokenizer, self.model, self.limit = tokenizer, tokenizer.model, limit
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        norm, pre = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.plain = bool(norm and pre and norm.normalize_str("Probe") == "probe"
                          and [w for w, _ in pre.pre_tokenize_str("probe.")] == ["probe", "."])

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        self[piece] = ids = self.encode(piece)
        return ids

    def encode(self, piece: bytes) -> bytes:
        word = piece.lower()
        if self.plain and not (b"<" in word and any(s in word for s in self.special)):
            if word.isalpha() or word.decode().isalpha():
                return self.word(word)
            if len(word) > 1 and word[-1:] in b".," and word[:-1].decode().isalpha():
                return (self.get(word[:-1]) or self.word(word[:-1])) + self[word[-1:]]
        return pack_ids(self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids)

    def word(self, word: bytes) -> bytes:
        """Ids of letters only. Lower-case Latin ones are in normal form already and need the model alone."""
        text = word.decode()
        if not word.isascii():
            if max(text) > LAST_LATIN or text.lower() != text or not is_normalized("NFC", text):
                return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
            text = self.bytes.pre_tokenize_str(text)[0][0]
        return pack_ids([t.id for t in self.model.tokenize(text)])


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_encoders: dict[str, TextEncoder] = {}


def encoder_for(path: str, remembered: int = 900_000) -> TextEncoder:
    """The worker's encoder of a tokenizer file, kept between tasks; each remembered piece takes about 200 bytes."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = TextEncoder(path, remembered)
    return _encoders[path]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A file of the tokenizer folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

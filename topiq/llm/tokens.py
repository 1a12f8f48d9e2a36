"""Public tokenizer vocabularies as objects that travel to tasks and encode there.

Vocabulary files are read once where the job is planned and shipped with the
task code, so executors need no tokenizer folder of their own.
"""

from __future__ import annotations

import base64
import json
import os
import re
import unicodedata
from array import array
from functools import cache

import numpy as np

# The characters with the Unicode property White_Space, but for the space itself.
WHITE_SPACE = ("\t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
               "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
CONTRACTION = "'(?:[stmd]|re|ve|ll)"

_encodings: dict = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoding(name: str, pattern: str, ranks: dict[bytes, int]):
    """The encoder of a vocabulary, built once per worker process."""
    import tiktoken

    key = (name, pattern, len(ranks))
    if key not in _encodings:
        _encodings[key] = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks,
                                            special_tokens={})
    return _encodings[key]


def _class_of(category: str) -> str:
    """Regex class, as ranges, of the characters of a Unicode category such as L."""
    ranges, start = [], None
    for code in range(0x110001):
        inside = code < 0x110000 and unicodedata.category(chr(code))[0] == category
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(ranges)


class _Spaced(dict):
    """Runs of non-letters with a space around each of their words."""

    LARGEST = 1 << 16

    def __init__(self, word: re.Pattern):
        super().__init__()
        self.word = word

    def __missing__(self, run: str) -> str:
        if len(self) >= self.LARGEST:
            self.clear()
        self[run] = spaced = self.word.sub(r" \g<0> ", run)
        return spaced


class ByteTokenizer:
    """Byte-level BPE: every match of the split pattern is merged by rank."""

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        self.path, self.ranks = path, byte_ranks(path)

    @property
    def encoding(self):
        return _encoding(self.path, self.PATTERN, self.ranks)


@cache
def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class VocabularyTokenizer(ByteTokenizer):
    """Byte-level BPE from a vocabulary in JSON, whose ids are the merge ranks.

    ``special`` holds the strings of its added tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [token["content"] for token in content.get("added_tokens", ())]
        byte_of = _bytes_of_characters()
        self.path = path
        self.ranks = {bytes(byte_of[c] for c in token): rank
                      for token, rank in content["model"]["vocab"].items()
                      if token not in self.special}


class PieceTokenizer:
    """A SentencePiece model, sent to tasks by its content and loaded once per process."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.path, self.model = path, file.read()

    @property
    def processor(self):
        return _processor(self.path, self.model)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for; the space mark is a space."""
        processor = self.processor
        return [bytes([int(processor.id_to_piece(i)[1:-1], 16)]) if processor.is_byte(i)
                else processor.id_to_piece(i).replace("\u2581", " ").encode()
                for i in range(processor.get_piece_size())]


@cache
def _processor(path: str, model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


class WordTokenizer:
    """BPE over lower-case words whose last character carries an end-of-word mark.

    The mark is written as a space, which no word can hold.  A word and its
    mark are then plain bytes, the vocabulary's ids are the merge ranks, and
    the fast byte-level encoder gives the same ids as the vocabulary's own
    library.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte_of = _bytes_of_characters()
        self.path, self.ranks = path, {}
        for token, rank in vocabulary.items():
            word = token.removesuffix("</w>")
            mark = b" " if word != token else b""
            self.ranks[bytes(byte_of[c] for c in word) + mark] = rank

    @property
    def encoding(self):
        return _encoding(self.path, r"[^ ]+ ", self.ranks)

    def words(self, text: str) -> str:
        """The lower-case words of ``text``, each followed by a space."""
        ascii_run, any_run, spaced = _word_patterns()
        if text.isascii():
            run, text, spaces = ascii_run, text.lower(), WHITE_SPACE[:5]
        else:
            # Letters are lowered one by one: a final capital sigma has no form of its own.
            run, text = any_run, unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            spaces = WHITE_SPACE
        for space in spaces:
            text = text.replace(space, " ")
        return run.sub(lambda match: spaced[match[0]], text) + " "

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, without special tokens."""
        ids = array("I", self.encoding.encode_ordinary(self.words(text)))
        return np.frombuffer(ids, np.uint32)


@cache
def _word_patterns():
    letters, numbers = _class_of("L"), _class_of("N")
    after = f"(?:(?<='){CONTRACTION[1:]})?"
    word = re.compile(f"{CONTRACTION}|[{numbers}]|[^ {WHITE_SPACE}{letters}{numbers}]+")
    return (re.compile("[!-@\\[-`{-\x7f\x00-\x08\x0e-\x1f]+" + after),
            re.compile(f"[^ {WHITE_SPACE}{letters}]+{after}"),
            _Spaced(word))

"""Token ids of whole texts, as bytes: 2 per id (little-endian) if the vocabulary allows, else 4.

Encoders with the same interface: one for rank files of the ``tiktoken`` library, two for
vocabulary files of the ``tokenizers`` library.  Strings of special tokens in a text are
ordinary text.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np

#: How byte-level vocabularies cut a text before merging.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How vocabularies that ignore case and white space cut a lower-case text before merging.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The accented letters that are one character in every form, and the same pattern for texts of them and ASCII.
LATIN = "À-ÖØ-öø-įı-ſ"
PLAIN = re.compile(f"[\\x00-\\x7F{LATIN}]*")
PLAIN_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LATIN}]+|[0-9]|[^\\t-\\r a-z{LATIN}0-9]+")
#: The characters that stand for bytes which are not printable in Latin-1.
BYTE_LETTERS = dict(zip([*range(33), *range(127, 161), 173], range(256, 512)))
#: Words a worker remembers at most, and the longest word worth remembering (characters).
CACHE_WORDS = 800_000
CACHE_WORD_CHARS = 48


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of vocabulary file ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _narrowest(size: int) -> np.dtype:
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


class RankEncoder:
    """Encodes by a rank file: one base64 token and its rank on each line."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.dtype = _narrowest(max(ranks.values()) + 1)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, in its order.  An empty text has none."""
        return [self.encoding.encode_to_numpy(x, disallowed_special=()).astype(self.dtype).tobytes() for x in texts]


class WordEncoder:
    """Encodes by a ``tokenizers`` file, calling the library for new words only.

    Byte-pair vocabularies treat what lies between single spaces on its own, so a text's
    ids are those of its words put together.  A text with a word that is empty or touches
    other white space at its ends, where white space could merge, goes to the library whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = _narrowest(self.tokenizer.get_vocab_size())
        self.words: dict[str, bytes | None] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype).tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, in its order.  An empty text has none."""
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        # The first word, which no space precedes, is marked by a NUL.
        cut = [f"\0{x}".split(" ") for x in texts]
        new = [w for w in set().union(*cut) if w not in self.words]
        firm = [w for w in new if (x := w[1:] if w[:1] == "\0" else w) and not (x[0].isspace() or x[-1].isspace())]
        self.words.update(dict.fromkeys(new))
        self.words.update(zip(firm, self._library([w[1:] if w[0] == "\0" else f" {w}" for w in firm])))
        out: list[bytes] = []
        for text, words in zip(texts, cut):
            ids = list(map(self.words.__getitem__, words))
            out.append(self._library([text])[0] if None in ids else b"".join(ids))
        for w in new:
            if len(w) > CACHE_WORD_CHARS:
                del self.words[w]
        return out


class PieceEncoder(WordEncoder):
    """Encodes by a ``tokenizers`` file whose vocabulary ignores case and white space.

    Texts are cut into letters, digits and punctuation first, so the library merges each run of
    letters once, whatever stands around it.  Words with other characters go there whole.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.words = PieceIds(self)

    def ids_of(self, piece: str) -> bytes:
        """The ids of a lower-case piece or of a word with other characters."""
        if not PLAIN.fullmatch(piece):
            return self._library([piece])[0]
        # The vocabulary writes each byte as a printable character.
        letters = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        return np.array([x.id for x in self.tokenizer.model.tokenize(letters)], dtype=self.dtype).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, in its order.  A text of white space has none."""
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        out = []
        for text in texts:
            if PLAIN.fullmatch(text):
                pieces = PLAIN_PIECE.findall(text.lower())
            else:
                pieces = [x for w in text.split(" ") for x in (PLAIN_PIECE.findall(w.lower()) if PLAIN.fullmatch(w) else [w])]
            out.append(b"".join(map(self.words.__getitem__, pieces)))
        return out


class PieceIds(dict):
    """The ids of pieces, asked from ``codec`` at first sight; long pieces are not remembered."""

    def __init__(self, codec: PieceEncoder):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        ids = self.codec.ids_of(piece)
        if len(piece) <= CACHE_WORD_CHARS:
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> RankEncoder | WordEncoder:
    """The process's encoder for a vocabulary file, kept between tasks."""
    if path.endswith(".tiktoken"):
        return RankEncoder(path)
    with open(path, encoding="utf-8") as file:
        cuts = (json.load(file)["pre_tokenizer"] or {}).get("pretokenizers", [])
    by_piece = any(x.get("pattern") == {"Regex": PIECE_PATTERN} for x in cuts)
    return PieceEncoder(path) if by_piece else WordEncoder(path)

"""Fast token ids from a tokenizers file."""

from __future__ import annotations

import numpy as np

TRAILING = ".,;:!?"


class WordIds(dict):
    """Little-endian unsigned 32-bit token ids of each piece of text between blanks.

    A tokenizer that splits at white space gives a piece the same ids wherever it stands,
    so each distinct piece is encoded once and looked up afterwards. For a Latin-1 word
    with at most trailing punctuation the model is asked directly, without the slow
    normalising and splitting, if the tokenizer lower-cases and parts words from
    punctuation; this is tried out on a few words first.

    At most LIMIT pieces are held. When half as many are new or were asked for
    again, the others are dropped, so frequent words stay while rare ones go.
    """

    LIMIT = 200_000

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(33, 256) if chr(c).isalpha() or chr(c) in TRAILING]
        self.letters = {ord(c): level.pre_tokenize_str(c)[0][0] for c in letters}
        tried = ("The", "Élan", "größer.", "niño,", "end?!", "a")
        self.direct = all(self._direct(w) == self._encoded(w) for w in tried)

    def _encoded(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _direct(self, piece: str) -> list[int]:
        word = piece.rstrip(TRAILING)
        parts = [word.lower(), piece[len(word) :]]
        return [t.id for p in parts if p for t in self.tokenizer.model.tokenize(p.translate(self.letters))]

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            word = piece.rstrip(TRAILING)
            plain = self.direct and word.isalpha() and max(word) < "Ā"
            ids = np.array(self._direct(piece) if plain else self._encoded(piece), dtype="<u4").tobytes()
        if len(piece) < 64:
            if len(self) >= self.LIMIT // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


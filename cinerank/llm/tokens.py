"""Token ids of whole texts, with each distinct word encoded once per worker.

Both vocabularies split a text at white space before they merge symbols, so the ids of a text are
the ids of its words one after another.  ``WordEncoder`` keeps the ids of words it has seen; texts
whose white space isn't single blanks or line ends between words go to the tokenizer as a whole.

Most new words are Latin letters with some punctuation after them.  Both vocabularies part the two, so the
letters go straight to the merge model and are merged once, whatever mark follows them.
"""

from __future__ import annotations

import os
import struct
from itertools import islice

MAX_WORDS = 1_300_000
IRREGULAR = False
MARKS = ".,;:!?"
PROBES = ["word", "Word.", "été,", "ÜBER?!", "a"]
#: Byte-level vocabularies write a byte as the character of that number if it is visible, the others as 256, 257, ... in order.
_VISIBLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b and b != 173]
_BYTES = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_BLANK = chr(_BYTES[32])
_encoders: dict[tuple[str, bool], WordEncoder] = {}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encoder(path: str, spaces_matter: bool) -> WordEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    if (path, spaces_matter) not in _encoders:
        _encoders[path, spaces_matter] = WordEncoder(path, spaces_matter)
    return _encoders[path, spaces_matter]


def forget_words() -> None:
    """Frees what this worker's encoders hold, up to some hundred MB, for other work.  They are made anew when needed."""
    _encoders.clear()


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``spaces_matter``: whether the vocabulary encodes white space (byte-level) or drops it.
    """

    def __init__(self, path: str, spaces_matter: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spaces_matter = spaces_matter
        self.known: dict[str, bytes | bool] = {}
        self.letters: dict[str, bytes] = {}
        self.direct = True
        self.direct = all(self._merged(lead + w) == self._whole(lead + w) for w in PROBES for lead in ("", " ", "\n"))

    def _merged(self, seen: str) -> bytes | None:
        """The ids of Latin-1 letters with punctuation after them and at most one blank or line end before; None for others."""
        lead = seen[0] if seen[0] in " \n" else ""
        word = seen[len(lead):]
        letters = word.rstrip(MARKS)
        if not self.direct or not letters.isalpha() or not (letters.isascii() or max(letters) < "\u0100"):
            return None
        marks = word[len(letters):]
        if not self.spaces_matter:
            lead, letters = "", letters.lower()
        known, start = self.letters.get, b""
        if lead == "\n":
            start, lead = known(lead) or self._merge(lead), ""
        letters = lead + letters
        ids = start + (known(letters) or self._merge(letters))
        return ids + (known(marks) or self._merge(marks)) if marks else ids

    def _merge(self, part: str) -> bytes:
        if part.isascii() and part != "\n":  # the blank is the only byte written otherwise
            symbols = part.replace(" ", _BLANK)
        else:
            symbols = part.encode().decode("latin-1").translate(_BYTES)
        self.letters[part] = ids = _packed([t.id for t in self.tokenizer.model.tokenize(symbols)])
        return ids

    def _split(self, text: str) -> list[str]:
        if not self.spaces_matter:
            return text.replace("\n", " ").split(" ")
        words = text.replace("\n", " \n").split(" ")
        words[0] = "\n\n" + words[0]  # the first word has no blank before it; no other word begins so
        return words

    def _as_text(self, word: str) -> str | None:
        """What the tokenizer sees for ``word``; None if the blank beside it doesn't stand alone."""
        if not self.spaces_matter:
            return word
        body = word.lstrip("\n") if word[:2] == "\n\n" else word.removeprefix("\n")
        if not body or body[0].isspace() or body[-1].isspace():
            return None
        return body if word[:2] == "\n\n" else word if word[0] == "\n" else " " + word

    def _learn(self, words: set[str]) -> None:
        seen = {w: self._as_text(w) for w in words}
        self.known.update((w, IRREGULAR) for w, s in seen.items() if s is None)
        merged = {w: self._merged(s) for w, s in seen.items() if s}
        self.known.update((w, ids) for w, ids in merged.items() if ids is not None)
        usable = [w for w, s in seen.items() if s is not None and merged.get(w) is None]
        for k in range(0, len(usable), 20_000):
            part = usable[k:k + 20_000]
            coded = self.tokenizer.encode_batch_fast([seen[w] for w in part], add_special_tokens=False)
            self.known.update((w, _packed(e.ids)) for w, e in zip(part, coded))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > MAX_WORDS:  # the words met first are the most common ones
            self.known = dict(islice(self.known.items(), MAX_WORDS // 2))
            self.letters = {}
        split = [self._split(t) for t in texts]
        found = [list(map(self.known.get, words)) for words in split]
        self._learn({w for words, ids in zip(split, found) if None in ids for w, i in zip(words, ids) if i is None})
        out = []
        for text, words, ids in zip(texts, split, found):
            if None in ids:
                ids = map(self.known.__getitem__, words)
            try:
                out.append(b"".join(ids))
            except TypeError:  # an irregular word
                out.append(self._whole(text))
        return out

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

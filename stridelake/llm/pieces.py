"""Token ids of whole texts through a cache of space-separated chunks.

A tokenizer that drops white space and marks word ends encodes every chunk
between two spaces on its own, so a text's ids are those of its chunks in order.
Natural text repeats its chunks, and each distinct one is encoded once per worker.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Bytes in each of the two generations of a worker's cache, as ``held_bytes`` estimates them.
CACHED_BYTES = 100_000_000
#: Longer chunks are encoded each time they come up: lines of text without spaces hardly repeat.
LONGEST_CACHED = 100
#: Chunks whose number of pieces a worker remembers.
MOST_COUNTED = 1_000_000
#: Texts looked up together.
TOGETHER = 16
#: Marks that a tokenizer splits off a word.
PUNCTUATION = ".,;:!?|*#$%&"
#: Letters whose lower case depends on their place, or is more than one letter.
ODD_CASE = ("\N{GREEK CAPITAL LETTER SIGMA}", "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary; a space stays one.

    Printable Latin-1 characters stand for themselves, the others for letters from code 256 on."""
    table, spare = {}, 256
    for byte in range(256):
        if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174):
            table[byte], spare = chr(spare), spare + 1
    return table | {32: " "}


def held_bytes(chunks: dict[str, bytes]) -> int:
    """About the memory that chunks and their ids take in a dictionary."""
    return 130 * len(chunks) + 2 * len("".join(chunks)) + len(b"".join(chunks.values()))


class ChunkEncoder:
    """Encodes texts exactly as the tokenizer does without adding special tokens.

    ``ids`` gives the ids of a text as little-endian unsigned 32-bit integers,
    ``count`` only their number. Texts with special-token strings go to the tokenizer
    whole. When the cache is full, chunks not used since it last was are forgotten.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.held = 0
        self.pieces: dict[str, int] = {"": 0}
        # Words in normal form skip the tokenizer's own normalisation, which takes longer than encoding.
        self.letters = byte_letters()
        self.bare = Tokenizer(self.tokenizer.model)
        self.bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        probe = "plain words na\N{LATIN SMALL LETTER I WITH DIAERESIS}ve \N{CYRILLIC SMALL LETTER YA}"
        self.skips = self._bare(probe) == self.tokenizer.encode(probe.title(), add_special_tokens=False).ids

    def _whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _bare(self, text: str) -> list[int]:
        return self.bare.encode_batch_fast([text.encode().decode("latin-1").translate(self.letters)], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words made of letters only, many per call of the tokenizer."""
        out: dict[str, bytes] = {}
        for at in range(0, len(words), 1000):
            some = words[at : at + 1000]
            text = " ".join(some)
            normal = self.skips and unicodedata.is_normalized("NFC", text) and not any(letter in text for letter in ODD_CASE)
            found = self._bare(text.lower()) if normal else self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.asarray(found, dtype="<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) == len(some):
                data, start = ids.tobytes(), 0
                for word, end in zip(some, ends.tolist()):
                    out[word] = data[start:end]
                    start = end
            else:  # a letter whose lower case is more than letters
                out.update((word, self._whole(word)) for word in some)
        return out

    def _learn(self, new: set[str]) -> dict[str, bytes]:
        """Ids of chunks that the cache doesn't hold, from its older generation where it has them.

        A word and the punctuation after it are encoded apart. Letters whose lower case is
        more than one letter may join what follows them, so their chunks stay whole."""
        known, older, found, words = self.known, self.older, {}, {}
        for chunk in new:
            ids = older.get(chunk)
            if ids is not None:
                found[chunk] = ids
            elif (word := chunk.rstrip(PUNCTUATION)).isalpha() and (word.isascii() or not any(letter in word for letter in ODD_CASE)):
                words[chunk] = word
            else:
                found[chunk] = self._whole(chunk)
        heads = self._encode_words([word for word in set(words.values()) if word not in known])
        for chunk, word in words.items():
            head = heads[word] if word in heads else known[word]
            if len(chunk) > len(word):
                tail = chunk[len(word) :]
                if tail not in known:
                    known[tail] = self._whole(tail)
                head += known[tail]
            found[chunk] = head
        kept = found if max(map(len, found)) <= LONGEST_CACHED else {chunk: ids for chunk, ids in found.items() if len(chunk) <= LONGEST_CACHED}
        self.held += held_bytes(kept)
        if self.held > CACHED_BYTES:
            self.known, self.older, self.held = {"": b""}, known, held_bytes(kept)
        self.known.update(kept)
        return found

    def _chunks(self, text: str) -> list[str] | None:
        """The chunks of a text; None if it holds a special token, which may span several."""
        if any(token in text for token in self.special):
            return None
        if self.skips and not any(letter in text for letter in ODD_CASE):
            text = text.lower()  # as the tokenizer does; fewer distinct chunks
        return text.replace("\n", " ").split(" ")

    def _parts(self, texts: Iterable[str]) -> list[list[bytes]]:
        """Ids of the chunks of each text, in order; chunks new to the cache are encoded together."""
        out, gaps = [], []
        for text in texts:
            chunks = self._chunks(text)
            if chunks is None:
                out.append([self._whole(text)])
                continue
            ids, at = list(map(self.known.get, chunks)), -1
            out.append(ids)
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                gaps.append((ids, at, chunks[at]))
        if gaps:
            found = self._learn({chunk for _, _, chunk in gaps})
            for ids, at, chunk in gaps:
                ids[at] = found[chunk]
        return out

    def ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as bytes."""
        for some in batched((text or "" for text in texts), TOGETHER):
            yield from map(b"".join, self._parts(some))

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Number of tokens of each text: how often each distinct chunk occurs in it, times its number of pieces."""
        for some in batched((text or "" for text in texts), TOGETHER):
            chunks = [self._chunks(text) for text in some]
            often = [Counter(c) if c is not None else None for c in chunks]
            new = {chunk for counts in often if counts for chunk in counts if chunk not in self.pieces}
            fresh = {chunk: len(ids) // 4 for chunk, ids in self._learn(new).items()} if new else {}
            for text, counts in zip(some, often):
                if counts is None:
                    yield len(self._whole(text)) // 4
                else:
                    yield sum(n * (fresh[c] if c in fresh else self.pieces[c]) for c, n in counts.items())
            if len(self.pieces) > MOST_COUNTED:
                self.pieces = {"": 0}
            self.pieces.update((chunk, n) for chunk, n in fresh.items() if len(chunk) <= LONGEST_CACHED)


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """One encoder per worker process and tokenizer file."""
    return ChunkEncoder(path)


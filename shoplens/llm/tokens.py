"""Token ids of whole texts under a byte-level vocabulary.

No token of such a vocabulary spans the start of a space or line break that
has an ASCII sign on either side, nor the end of a word before a comma or full
stop. Texts are cut there, and each distinct piece is encoded once and
remembered.
"""

from __future__ import annotations

import base64

import numpy as np

from shoplens.llm.textbytes import SOLID, TextSlice, ranges, span_hashes

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
END_OF_TEXT = "<|endoftext|>"
REMEMBERED = 400_000

_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Encodes texts by way of their distinct pieces; holds a bounded number of them."""

    def __init__(self, rank_file: str):
        import tiktoken
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: len(ranks)})
        self._size = np.zeros(len(ranks), np.int64)
        for token, rank in ranks.items():
            self._size[rank] = len(token)
        self._known: dict[int, bytes] = {}

    def _encode_words(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces that are a space and a word: encoded in one go, then taken apart by length."""
        ids = np.array(self._encoding.encode_ordinary(b"".join(pieces).decode()), np.uint32)
        ends = np.searchsorted(np.cumsum(self._size[ids]), np.cumsum(list(map(len, pieces)))) * 4 + 4
        raw, cuts = ids.tobytes(), [0, *ends.tolist()]
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_piece(self, piece: bytes) -> bytes:
        return np.array(self._encoding.encode(piece.decode(), allowed_special="all"), np.uint32).tobytes()

    def encode(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and the index of the first id of each text."""
        data, bounds = texts.data, texts.bounds
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        raw = data.tobytes()
        special = END_OF_TEXT.encode() in raw
        sign = (data > 0x20) & (data < 0x7F)
        if special:  # blanks before the special token end a text of their own
            sign &= data != ord("<")
        after = np.append(sign[1:], False)
        after[bounds[1:][bounds[1:] > 0] - 1] = False  # what follows there is another text
        blank = (data == 0x20) | (data == 0x0A)
        cut = blank & (np.append(False, sign[:-1]) | after)
        letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
        cut[1:] |= letter[:-1] & ((data[1:] == 0x2C) | (data[1:] == 0x2E))
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, one, which = np.unique(span_hashes(texts.total, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, keys = self._known, hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in known]
        low, high = starts[one[new]], ends[one[new]]
        gaps = np.concatenate([[0], np.cumsum(~SOLID[data])])
        word = (data[low] == 0x20) & (gaps[high] - gaps[low] == 1) & (high - low > 1)
        word &= not special
        pieces = [raw[a:b] for a, b in zip(low.tolist(), high.tolist())]
        words = iter(self._encode_words([x for x, plain in zip(pieces, word) if plain]) if word.any() else ())
        for i, piece, plain in zip(new, pieces, word):
            known[keys[i]] = next(words) if plain else self._encode_piece(piece)
        ids = [known[key] for key in keys]
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begin = np.cumsum(length) - length
        count = length[which]
        total = np.concatenate([[0], np.cumsum(count)])
        at = ranges(begin[which], count)
        return np.frombuffer(b"".join(ids), np.uint32)[at], total[np.searchsorted(starts, bounds)]


def encoder(rank_file: str) -> PieceEncoder:
    """The worker's own encoder for a rank file, loaded once."""
    if rank_file not in _encoders:
        _encoders[rank_file] = PieceEncoder(rank_file)
    return _encoders[rank_file]

"""Texts cut into short units that a tokenizer encodes independently of each other.

A unit ends before a space or line feed that follows a character other than white space,
before a closing mark that follows a letter or digit, and after a single line feed.
Tokenizers that keep spaces at the start of words never join characters across these
places, so equal units have equal tokens and need to be encoded only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CACHED_UNITS = 500_000
#: The longest unit that is kept.
CACHED_BYTES = 64

_SOLID, _LETTER, _MARK, _STARTS = 1, 2, 4, 8
_KIND = np.zeros(256, "u1")
_KIND[33:127] = _SOLID | _STARTS
_KIND[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] |= _LETTER
_KIND[[*b".,;:!?\n"]] |= _MARK
#: First byte of the accented Latin letters in UTF-8, and the second bytes of its two signs.
_ACCENTED, _SIGNS = 0xC3, (0x97, 0xB7)
_KIND[_ACCENTED] = _STARTS


def split_units(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """All units of an array of strings, and where each text's units start and the last one's end.

    Null and empty texts have no units. The units of a text, put together, are its bytes.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, "i8")[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, "i8")
    data = np.frombuffer(values or b"", "u1")[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kind = _KIND[data]
    accented = np.flatnonzero(data[:-1] == _ACCENTED) + 1
    kind[accented[~np.isin(data[accented], _SIGNS)]] = _SOLID | _LETTER
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == 32) & (kind[:-1] & _SOLID != 0)) | ((kind[1:] & _MARK != 0) & (kind[:-1] & _LETTER != 0))
    cut[2:-1] |= (data[1:-1] == 10) & (kind[2:] & _STARTS != 0) & (kind[:-2] & _SOLID != 0)
    cut[offsets] = True
    ends = np.flatnonzero(cut)
    units = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype("i8")), pa.py_buffer(data)])
    return np.searchsorted(ends, offsets), units.dictionary_encode()


def joined(parts: list[bytes] | pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts that ``codes`` names, put together: all bytes, and where each part starts and the last one ends."""
    taken = (parts if isinstance(parts, pa.Array) else pa.array(parts, pa.large_binary())).take(pa.array(codes))
    _, offsets, values = taken.buffers()
    return np.frombuffer(values or b"", "u1"), np.frombuffer(offsets, "i8")[:len(taken) + 1] if len(taken) else np.zeros(1, "i8")


class UnitCache:
    """Works out something for each distinct unit and looks it up from then on.

    Keeps up to ``most`` units per Python worker, about 250 bytes each.
    """

    def __init__(self, most: int = CACHED_UNITS) -> None:
        self.known: dict[bytes, bytes] = {}
        self.most = most

    def learn(self, units: list[bytes]) -> list[bytes]:
        """What to keep of each unit."""
        raise NotImplementedError

    def look_up(self, texts: pa.Array, end: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
        """What is known of all units in a row, as bytes, and where each text's part starts and the last one's ends.

        ``end`` is put after each text.
        """
        firsts, units = split_units(texts)
        distinct = units.dictionary.to_pylist()
        if len(self.known) > self.most:
            self.known.clear()
        parts = [*map(self.known.get, distinct)]
        unknown = [i for i, part in enumerate(parts) if part is None]
        for i, part in zip(unknown, self.learn([distinct[i] for i in unknown]), strict=True):
            parts[i] = part
            if len(distinct[i]) <= CACHED_BYTES:
                self.known[distinct[i]] = part
        values, starts = joined([*parts, end], np.insert(units.indices.to_numpy(), firsts[1:], len(parts)))
        return starts[firsts + np.arange(len(firsts))], values

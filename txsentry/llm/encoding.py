"""Token ids of texts from a ``tokenizers`` vocabulary file, with a cache of words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from txsentry.llm.units import UnitCache

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: The vocabulary's own end-of-text id, which no text has when special tokens are read as text.
FLAT_END_ID = 50256
#: Text encoded at a time. Larger parts repeat more of their words.
SLICE_BYTES = 4 << 20
#: Latin letters, with or without a space before them: a tokenizer looks at them as one word.
WORD = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)")
#: A text in which tokenizers that join characters across units give other ids than unit by unit.
PROBE = "It's 3.14, we'LL see... (naïve!)\nÉté  x\n\n y.\tz, end.\nNext:a中　b \n"


def vocabulary_path(path: str | None = None, name: str = VOCABULARY) -> str:
    """``path``, or the vocabulary ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder(UnitCache):
    """Encodes texts as the tokenizer does, looking up units that it met before.

    A tokenizer that doesn't work word by word encodes every text as a whole.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        split, clean = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        read = [w for w, _ in split.pre_tokenize_str(clean.normalize_str(" A") if clean else " A")] if split else []
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): alphabet(c)[0][0] for c in map(chr, range(0xC0, 0x100))}
        space = alphabet(" ")[0][0]
        # how the tokenizer spells a word to its model: with the space before it or without, in lower case or not
        self.by_unit = read in ([f"{space}A"], ["A"], ["a"])
        self.space, self.lower = (space if read == [f"{space}A"] else ""), read == ["a"]
        if self.by_unit:
            whole = self._whole([PROBE])[0]
            self.by_unit = self.encode(pa.array([PROBE]))[1].tobytes() == whole

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, units: list[bytes]) -> list[bytes]:
        """Each unit's ids."""
        word, tokenize, found, others = WORD.fullmatch, self.tokenizer.model.tokenize, [], []
        for text in map(bytes.decode, units):
            if parts := word(text):
                space, letters = parts.groups()
                if self.lower:
                    letters = letters.lower()
                if not letters.isascii():
                    letters = letters.translate(self.spelling)
                found.append(array("I", [t.id for t in tokenize(self.space + letters if space else letters)]).tobytes())
            else:
                others.append((len(found), text))
                found.append(b"")
        for (i, _), ids in zip(others, self._whole([text for _, text in others]), strict=True):
            found[i] = ids
        return found

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and the last one's end.

        A null text is empty. ``end_id``, if given, is put after each text.
        """
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        if not self.by_unit:
            ids = [x + end for x in self._whole([t or "" for t in texts.to_pylist()])]
            return np.cumsum([0, *map(len, ids)]) // 4, np.frombuffer(b"".join(ids), "<u4")
        ends, values = self.look_up(texts, end)
        return ends // 4, values.view("<u4")


def slices(batch: pa.RecordBatch, texts: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in parts of up to about ``most`` bytes of the strings in column number ``texts``, a row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy().astype("i8")
    part, at = np.cumsum(sizes) // most, 0
    for end in [*(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]:
        if end > at:
            yield batch.slice(at, end - at)
        at = end


@lru_cache(maxsize=2)
def encoder(path: str, special_as_text: bool = False) -> Encoder:
    """The encoder of a vocabulary file, once per Python worker.

    With ``special_as_text`` a text that spells out a special token gets the ids of its
    characters, so the special id stays free for other uses.
    """
    return Encoder(path, special_as_text)

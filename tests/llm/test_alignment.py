"""Token alignment against overlaps worked out pair by pair."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txsentry.llm.alignment import SECOND, align_tokens
from txsentry.llm.encoding import vocabulary_path

TEXTS = ["It's  two spaces, ok?", "naïve café\n\nVîte!", " leading", "trailing ", "a\n b\tc", "3.14 $5²", "日本語 text．ｆ", "😀🏳️‍🌈", "\n",
         "holds ▁ the mark", "<|endoftext|> </s>", "\x00 \x1c", "the same words here", "the same words there", "é" * 300, "ﬁ ½ x́"]


def spans(pieces):
    ends = [*accumulate(map(len, pieces))]
    return [*zip([0, *ends[:-1]], ends, strict=True)]


@pytest.fixture(scope="module")
def encode():
    first, second = Tokenizer.from_file(vocabulary_path()), SentencePieceProcessor(model_file=vocabulary_path(name=SECOND))
    first.encode_special_tokens = True

    def run(text):
        """Ids and byte spans of both tokenizers; none where they don't spell the text."""
        if not text:
            return [], []
        a, whole = first.encode(" " + text, add_special_tokens=False), (" " + text).encode()
        # this vocabulary writes each byte as one character
        sizes = [len(first.id_to_token(i)) for i in a.ids]
        b = second.encode(text)
        pieces = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if sum(sizes) != len(whole) or b"".join(pieces) != whole:
            return [], []
        return [*zip(a.ids, spans([b"x" * n for n in sizes]), strict=True)], [*zip(b, spans(pieces), strict=True)]

    return run


def test_alignment_equals_all_pairs(spark, documents, odd_rows, encode):
    rows = [(r[0], (r[1] or "")[:3000] if r[1] is not None else None, *r[2:]) for r in odd_rows] + [(100 + i, t) for i, t in enumerate(TEXTS)]
    links, count = [], Counter()
    for r in rows:
        a, b = encode(r[1])
        links.append([(i, j) for i, (s, e) in a for j, (u, v) in b if s < v and u < e])
        count.update(set(links[-1]))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(n, best.get(i, 0))
    want = []
    for r, held in zip(rows, links, strict=True):
        a, b = encode(r[1])
        cuts = sorted({e for _, (_, e) in a} & {e for _, (_, e) in b})
        groups = [",".join(str(i) for i, (s, e) in a if start <= s and e <= end) + "|" + ",".join(str(i) for i, (s, e) in b if start <= s and e <= end)
                  for start, end in zip([0, *cuts], cuts, strict=False)]
        want.append((r[0], len(a), len(b), len(cuts), len(held), sum(count[x] == best[x[0]] for x in held), sum(count[x] for x in held),
                     sha256(";".join(groups).encode()).hexdigest() if a else ""))
    found = align_tokens(documents(rows).repartition(3), vocabulary_path(), vocabulary_path(name=SECOND)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_no_documents(spark, documents):
    assert align_tokens(documents([]), vocabulary_path(), vocabulary_path(name=SECOND)).collect() == []

"""Token files: round trips against the tokenizer itself."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from txsentry.llm.encoding import END_ID, encoder, vocabulary_path
from txsentry.llm.storage import fresh_path
from txsentry.llm.token_files import count_flat, read_orc_index, read_tokens, write_flat, write_orc


@pytest.fixture(scope="module")
def rows(odd_rows):
    more = ["It's  two spaces", "naïve café, vîte!", " leading", "trailing ", "a\n b", "x1y2 3.14 $5", "Größe ÀÉ...", "日本語 text", "<|endoftext|> word", "# title # and #tag", "##"]
    return [r for r in odd_rows if r[0] is not None] + [(50 + i, t) for i, t in enumerate(more)]


@pytest.fixture(scope="module")
def ids(rows):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, END_ID]) for r in sorted(rows, key=lambda r: r[0])]


def test_orc_index_equals_the_tokenizer(spark, documents, rows, ids):
    path = fresh_path(spark, "test-orc")
    write_orc(documents(rows).repartition(5), path, vocabulary_path())
    want, start = [], 0
    for doc_id, tokens in ids:
        want.append((doc_id, start, len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes())))
        start += len(tokens)
    assert sorted(map(tuple, read_orc_index(spark, path).collect())) == sorted(want)


def test_flat_files_are_counted_over_block_edges(spark, documents, rows):
    """Also where texts hold the characters of low ids or spell out the end token."""
    path = fresh_path(spark, "test-flat")
    write_flat(documents(rows).repartition(3), path, vocabulary_path())
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.encode_special_tokens = True
    want = Counter(len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for _, text, *_ in rows)
    for block_bytes in (64, 4096, 8 << 20):
        found = count_flat(spark, path, block_bytes=block_bytes).collect()
        assert Counter(r.n_tokens for r in found) == want
        assert all(r.ended for r in found)
        for file in {r.file for r in found}:
            inside = sorted((r.document, r.start, r.n_tokens) for r in found if r.file == file)
            assert [d for d, *_ in inside] == list(range(len(inside)))
            assert all(a[1] + a[2] == b[1] for a, b in zip(inside, inside[1:], strict=False))


def test_an_end_id_that_texts_have_is_refused(spark, documents):
    with pytest.raises(Exception, match="can't mark the end"):
        write_flat(documents([(1, "# title")]), fresh_path(spark, "test-flat"), vocabulary_path(), end_id=END_ID)


def test_no_documents(spark, documents):
    for write, read in ((write_orc, read_orc_index), (write_flat, count_flat)):
        path = fresh_path(spark, "test-empty")
        write(documents([]), path, vocabulary_path())
        assert read(spark, path).count() == 0


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(st.sampled_from("aBéß ß中́'slt.,;\n\t 　 19#<|>x²ÉĐ "), max_size=40), max_size=4))
@example(["<|endoftext|> a.", "it's", "a  b", "\nNext\n\nx"])
def test_units_give_the_ids_of_whole_texts(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own = encoder(vocabulary_path(name=name))
        tokenizer = own.tokenizer
        assert own.by_unit
        ends, ids = own.encode(pa.array([*texts, None], pa.string()), end_id=1)
        want = [[*e.ids, 1] for e in tokenizer.encode_batch([*texts, ""], add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == want


def test_documents_that_share_an_id_start_where_they_lie_in_the_files(spark, documents):
    path = fresh_path(spark, "test-ties")
    write_orc(documents([(1, "one"), (1, "two words"), (1, "now three words"), (2, "end")]), path, vocabulary_path())
    flat = [t for r in sorted(spark.read.orc(path).collect(), key=lambda r: (r.doc_id, r.row)) for t in r.tokens]
    for r in read_orc_index(spark, path).collect():
        assert zlib.crc32(np.array(flat[r.start:r.start + r.n_tokens], "<u4").tobytes()) == r.ids_crc32


def test_named_documents_are_read_without_the_other_row_groups(spark, documents):
    path = fresh_path(spark, "test-pruning")
    write_orc(documents([(2 * i, f"text {i}") for i in range(8000)]).coalesce(1), path, vocabulary_path())

    def read(ids):
        found = read_tokens(spark, path, ids)
        rows = found.collect()
        plan, scans = found._jdf.queryExecution().executedPlan(), []
        leaves = plan.collectLeaves()
        for i in range(leaves.size()):
            metrics = leaves.apply(i).metrics()
            if metrics.contains("numOutputRows"):
                scans.append(metrics.apply("numOutputRows").value())
        return rows, sum(scans)

    rows, scanned = read([4000])
    assert [r.doc_id for r in rows] == [4000] and scanned <= 1000
    assert read([4001]) == ([], 0)  # inside the range of a row group, but not in its Bloom filter

"""Token ids, their files and section counts against the tokenizer itself."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pressledger.llm import token_counts, token_files, tokens
from pressledger.llm.spans import text_slices
from pressledger.llm.tokens import WordIds, default_tokenizer

TOKENIZER = Tokenizer.from_file(default_tokenizer())
IDS = WordIds(default_tokenizer())
SEGMENTS = tokens.SegmentIds(default_tokenizer())
STARTS = WordIds(default_tokenizer(), starts=True)

ODD = [None, "", " ", "a  b", "\n\n x ", "it's 'sx", "é ü ß", "<|endoftext|>", "a <|endoftext|>\nb c", "x" * 3000, "tab\tand space", "one two\nthree"]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t'abs.é1 ßж"), max_size=30))
def test_remembered_words_encode_like_the_whole_text(text):
    whole = TOKENIZER.encode(text, add_special_tokens=False)
    assert IDS.of_text(text).tolist() == whole.ids
    assert STARTS.of_text(text).tolist() == [start for start, _ in whole.offsets]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t'abs.é1 ßж\x85\xa0\u2003\u3000"), max_size=12), min_size=1, max_size=8))
def test_slices_encode_like_their_texts(texts):
    for data, bounds in text_slices(pa.array(texts)):
        ids, sizes = SEGMENTS.of_slice(data, bounds)
        whole = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
        assert ids.tolist() == [i for ids in whole for i in ids]
        assert sizes.tolist() == [len(ids) for ids in whole]


def test_ids_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_SEGMENTS", 3)
    small = tokens.SegmentIds(default_tokenizer())
    text = "one two, three four five. one six seven one two eight " * 3
    (data, bounds), = text_slices(pa.array([text]))
    assert small.of_slice(data, bounds)[0].tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids
    assert len(small.recent) + len(small.older) <= 6


def test_files_give_back_every_id(spark, documents, tmp_path):
    docs = documents([(i, text) for i, text in enumerate(ODD)])
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, ["doc_id"], default_tokenizer())
    rows = token_files.with_starts(token_files.read_token_files(spark, path, "doc_id bigint, tokens array<int>"), ["doc_id"]).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        expected = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.tokens, row.start, row.n_tokens) == (expected, start, len(expected))
        start += len(expected)


def test_files_are_encoded_and_indexed_for_selective_reads(spark, documents, tmp_path):
    path = tmp_path / "tokens"
    token_files.write_token_files(documents([(i, "some words here") for i in range(50)]), str(path), ["doc_id"], default_tokenizer())
    group = pq.ParquetFile(next(path.glob("*.parquet"))).metadata.row_group(0)
    doc_id, tokens = group.column(0), group.column(1)
    assert "DELTA_BINARY_PACKED" in doc_id.encodings
    assert "RLE_DICTIONARY" in tokens.encodings
    assert doc_id.has_column_index and tokens.has_offset_index


def test_checksum_covers_the_ids_as_bytes(spark):
    ids = [5, 70000, 0]
    row = spark.createDataFrame([(ids,), ([],)], "tokens array<int>").select(token_files.ids_crc32("tokens").alias("crc")).collect()
    assert [r.crc for r in row] == [zlib.crc32(np.array(ids, "<u4").tobytes()), 0]


def test_section_counts_add_up_to_the_whole_document(documents):
    docs = documents([(i, text) for i, text in enumerate(ODD)])
    rows = token_counts.section_token_counts(docs, default_tokenizer()).collect()
    for i, text in enumerate(ODD):
        own = sorted((r.section, r.start_char, r.end_char, r.n_tokens) for r in rows if r.doc_id == i)
        if text is None:
            assert not own
            continue
        starts = [start for start, _ in TOKENIZER.encode(text, add_special_tokens=False).offsets]
        assert [r[3] for r in own] == [sum(a <= start < b for start in starts) for _, a, b, _ in own]
        assert [text[a:b] for _, a, b, _ in own] == [line + "\n" for line in text.split("\n")[:-1]] + [text.split("\n")[-1]]


def test_empty_table(documents):
    assert token_counts.section_token_counts(documents([]), default_tokenizer()).count() == 0

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmlake.llm.elias_fano import EliasFano
from firmlake.llm.queries import TOKENIZER, stored_token_ids
from firmlake.llm.token_files import TokenShard, read_token_files, write_token_files
from firmlake.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    prose,
    read_sample_table,
    with_clashing_columns_and_null_row,
)
from tests.support.compare import assert_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85  \x00\x01́'sSaΣİ9.語",
    "<|endoftext|>",
    "word",
    "long" * 6,
]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    encoder = Encoder(tokenizer, np.dtype("<u2"), bits=8)
    assert encoder.by_word == (request.param == TOKENIZER)
    return tokenizer, encoder


def expected_token_rows(rows, plain_ids):
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        ids = np.array([*plain_ids(text), 1], "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_word_cache_does_not_change_token_ids(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    encoded = encoder.encode([text.encode() for text in texts]).column().to_pylist()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


@settings(deadline=None)
@given(count=st.integers(1, 900), bits=st.integers(0, 64), data=st.data())
def test_elias_fano_select_returns_any_slice(count, bits, data):
    values = np.sort(
        np.random.default_rng(count).integers(0, 2**bits, count, np.uint64)
    )
    serialized = EliasFano.encode(values).to_bytes()
    sequence, end = EliasFano.from_bytes(b"x" + serialized, 1)
    start = data.draw(st.integers(0, count - 1))
    stop = data.draw(st.integers(start + 1, count))
    assert end == 1 + len(serialized)
    assert sequence.select(start, stop).tolist() == values[start:stop].tolist()


def test_elias_fano_size_is_near_theoretical_minimum():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert (
        8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
        < np.log2(1000) + 2.2
    )


def test_report_matches_reference_encoding(spark, sample_corpus, plain_ids):
    docs = read_sample_table(sample_corpus)
    rows = expected_token_rows(zip(docs.doc_id, docs.text), plain_ids)
    assert_rows(
        stored_token_ids(spark, sample_corpus),
        [(*r[:3], zlib.crc32(r[3])) for r in rows],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, vocabulary, plain_ids
):
    rows = [
        *edge_case_texts().items(),
        *[(4, prose(1))] * 9,
        *((n, prose(n)) for n in range(99, 20, -1)),
    ]
    path = tmp_path / "token files"
    docs = with_clashing_columns_and_null_row(documents(spark, rows))
    manifest = write_token_files(
        docs, str(path), vocabulary, 1, shard_tokens=500
    ).toPandas()
    # Simulate a partial file left behind by a task whose executor was lost.
    (path / "shards" / "lost.ids").write_bytes(b"half a file")
    assert len(manifest) > 10
    assert_rows(
        read_token_files(spark, str(path)), expected_token_rows(rows, plain_ids)
    )

    first_shard = manifest.sort_values("start").name.iloc[0]
    token_ids = TokenShard(str(path / "shards"), first_shard)[0].tolist()
    assert token_ids == [*plain_ids(prose(0)), 1]
    assert (
        np.fromfile(
            path / "shards" / f"{first_shard}.ids", "<u2", len(token_ids)
        ).tolist()
        == token_ids
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(path), vocabulary, 1)


def test_empty_corpus(spark, tmp_path, vocabulary):
    assert write_token_files(
        documents(spark, {}), str(tmp_path), vocabulary, 1
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()

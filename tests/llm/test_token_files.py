import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelens.llm import stream_vbyte
from farelens.llm.queries import token_file_digests
from farelens.llm.token_files import (
    MAGIC,
    decode_shard,
    read_token_files,
    write_token_files,
)
from farelens.llm.token_ids import TextEncoder
from tests.helpers import collect_dicts, values
from tests.llm.corpora import documents, make_edge_case_documents, words

FRAGMENTS = [*"  ab1.,'\n\té  　\x85\x1c€🙂", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizers):
    tokenizer_json = Path(tokenizers, request.param).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_stream_vbyte_control_bytes_encode_value_lengths():
    numbers = [0, 256, 2**16, 2**32 - 1, 255, 2**16 - 1, 2**24 - 1, 1]
    control, data = stream_vbyte.encode(np.array(numbers))
    assert control.tolist() == [0b11_10_01_00, 0b00_10_01_00]
    assert len(data) == 17
    assert stream_vbyte.decode(control, data).tolist() == numbers
    with pytest.raises(ValueError, match="17 data bytes"):
        stream_vbyte.decode(control, data[:-1])


def test_digests_match_token_ids_across_shards(spark, tokenizers, tmp_path):
    rng = random.Random(6)
    texts = [" ".join(words(rng, rng.randrange(60))) for _ in range(200)]
    documents(spark, texts).repartition(4).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actual = values(
        token_file_digests(session, str(tmp_path), out=str(tmp_path / "token files"))
    )

    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    assert actual == list(zip(range(200), offsets, map(len, token_ids), checksums))

    shards = [
        file.read_bytes()
        for file in sorted((tmp_path / "token files" / "shards").iterdir())
    ]
    assert len(shards) > 1
    decoded = pa.concat_batches(
        [batch for shard in shards for batch in decode_shard(shard)]
    )
    assert decoded["doc_id"].to_pylist() == list(range(200))
    counts = Counter(token for doc_tokens in token_ids for token in doc_tokens)
    ranked_tokens = np.frombuffer(shards[0], "<u4", len(counts), len(MAGIC) + 32)
    assert ranked_tokens.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )


def test_edge_case_documents_round_trip_through_small_shards(
    spark, tokenizers, tmp_path
):
    tokenizer_path = f"{tokenizers}/byte_bpe_50k.json"
    output_dir = str(tmp_path / "out")
    docs_df = make_edge_case_documents(spark)
    assert (
        write_token_files(
            docs_df, output_dir, tokenizer_path, end_id=70_000, shard_bytes=200
        ).count()
        > 2
    )
    actual = sorted(
        collect_dicts(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )

    token_ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in actual]
    assert [row["doc_id"] for row in actual] == [*range(10), 50, 50, 50, None, None]
    assert [row["start"] for row in actual] == list(
        accumulate(map(len, token_ids[:-1]), initial=0)
    )
    assert {doc_tokens.pop() for doc_tokens in token_ids} == {70_000}
    assert sorted(
        Tokenizer.from_file(tokenizer_path).decode_batch(token_ids)
    ) == sorted(text or "" for text in values(docs_df, "text"))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer_path, end_id=2)


def test_empty_input_round_trips(spark, tokenizers, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "out"),
        f"{tokenizers}/byte_bpe_50k.json",
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path / "out")).isEmpty()

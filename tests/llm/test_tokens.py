import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from botrecon.llm import tokens
from botrecon.llm.packing import pack_documents, pack_lengths
from botrecon.llm.token_files import TokenFile, read_token_files, token_digests, write_token_files
from botrecon.llm.tokens import ChunkEncoder

DOCS = "doc_id long, text string, offset string"
TEXTS = ["It's  a test.\n\nNew line", "", None, " lead and trail \t", "naïve ﬁne 12 345", "same", "same", "x " * 900, "a b   c\x1cd", "</s> <|endoftext|> end"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], DOCS)


@pytest.mark.parametrize("name,keeps", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_chunks_give_the_ids_of_whole_texts(tokenizers, name, keeps):
    whole = Tokenizer.from_file(f"{tokenizers}/{name}")
    whole.encode_special_tokens = True
    encoder = ChunkEncoder(f"{tokenizers}/{name}", keeps)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from(list("aZ'sé1 .,\n\t  ́\x1c\x85漢\0")) | st.characters(exclude_categories=["Cs"]), max_size=40))
    def check(text):
        encoder.known.clear()
        encoder.known[""] = b""
        assert np.frombuffer(next(encoder.encode_group([text])), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids

    check()
    for text in filter(None, TEXTS):
        assert np.frombuffer(next(encoder.encode_group([text])), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name,keeps", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_plain_words_need_only_the_vocabulary(tokenizers, name, keeps):
    encoder = ChunkEncoder(f"{tokenizers}/{name}", keeps)
    whole, encoder.tokenizer = encoder.tokenizer, None
    encoder.ends["!?"] = np.array(whole.encode("!?", add_special_tokens=False).ids, "<u4").tobytes()
    text = "Unusual Überflußwörter naïvement!? Ещё ŒUVRE can t"
    assert np.frombuffer(next(encoder.encode_group([text])), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_fills_without_gaps_as_well_as_first_fit_decreasing():
    lengths = np.random.default_rng(3).integers(1, 65, 3000)
    sequence, offset = pack_lengths(lengths, 64)
    held = {}
    for n, at, size in sorted(zip(sequence, offset, lengths)):
        assert held.get(n, 0) == at
        held[n] = at + size
    assert max(held.values()) <= 64
    gaps = []
    for size in sorted(lengths, reverse=True):
        k = next((k for k, g in enumerate(gaps) if g >= size), None)
        if k is None:
            gaps.append(64)
            k = -1
        gaps[k] -= size
    assert len(held) <= 1.005 * len(gaps)


def test_smallest_document_gives_way_to_a_tighter_pair():
    sequence, _ = pack_lengths(np.array([60, 30, 21, 18]), 100)
    assert sorted(np.array([60, 30, 21, 18])[sequence == 0]) == [18, 21, 60]


def test_packed_documents(spark, docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    rows = pack_documents(docs.union(docs.where("doc_id = 5")), path, capacity=64).toPandas()
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    for doc_id, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        own = rows[rows.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 64).all() and own.start.iloc[0] == 0
        for r in own.itertuples():
            assert zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
    assert (rows.doc_id == 5).sum() == 2
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 64
    assert pack_documents(docs.limit(0), path).count() == 0


def test_token_files_round_trip(spark, docs, tokenizers, tmp_path):
    path = f"{tokenizers}/word_bpe_49k.json"
    folder = f"file://{tmp_path}/files"
    manifest = write_token_files(docs, folder, path)
    assert manifest.agg({"n_docs": "sum"}).first()[0] == len(TEXTS)
    rows = token_digests(read_token_files(spark, folder)).orderBy("doc_id").collect()
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id for r in read_token_files(spark, folder, [2, 7, 99]).collect()} == {2, 7}


def test_damaged_frame_is_noticed(spark, docs, tokenizers, tmp_path):
    write_token_files(docs.where("doc_id = 7"), f"file://{tmp_path}/one", f"{tokenizers}/word_bpe_49k.json")
    file = next((tmp_path / "one").glob("tokens-*"))
    raw = bytearray(file.read_bytes())
    raw[12] ^= 1  # deliberately corrupted for the test
    file.write_bytes(raw)
    with file.open("rb") as source, pytest.raises(Exception):
        TokenFile(source).ids(0)


def test_empty_table_writes_an_empty_manifest(spark, docs, tokenizers, tmp_path):
    folder = f"file://{tmp_path}/none"
    assert write_token_files(docs.limit(0), folder, f"{tokenizers}/word_bpe_49k.json").count() == 0
    assert read_token_files(spark, folder).count() == 0


def test_an_idle_process_drops_its_encoders(tokenizers, monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.2)
    encoder = tokens.shared_encoder(f"{tokenizers}/byte_bpe_50k.json", True)
    before = list(encoder.encode_all(["a b"], 0))
    assert tokens.shared_encoder.cache_info().currsize > 0
    time.sleep(1)
    assert tokens.shared_encoder.cache_info().currsize == 0
    assert list(encoder.encode_all(["a b"], 0)) == before

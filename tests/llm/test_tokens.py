import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import documents, prose
from tokenizers import Tokenizer

from pricefold.llm import token_files
from pricefold.llm.token_blocks import pack_blocks, unpack_block, unpack_blocks


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=40), st.integers(1, 90), st.integers(0, 2**32 - 1))
def test_blocks_return_their_values(values, times, outlier):
    values = np.array(values * times + [outlier], np.uint32)
    blocks, starts = pack_blocks(values)
    assert np.array_equal(unpack_blocks(blocks, starts), values)
    assert np.array_equal(unpack_block(blocks, int(starts[-1])), values[(len(starts) - 1) * 1024 :])


def test_outliers_do_not_widen_a_block():
    values = np.arange(1024, dtype=np.uint32) % 16
    values[5] = 4_000_000_000
    assert len(pack_blocks(values)[0]) < 1024 * 4 / 8 + 20
    assert pack_blocks([])[0] == b""


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_files.default_tokenizer())


def test_files_hold_the_ids_of_whole_texts(spark, tokenizer):
    texts = ["", None, "Don't STOP, now. x2.5 <|endoftext|> <|ENDOFTEXT|>", " ".join(prose(1, 60_000)), "a\u00a0b\tc\x1c!\n\n é ÉCOLE. İ", "same", "same"]
    got = token_files.write_and_check(documents(spark, texts, start="clash"), token_files.default_tokenizer()).collect()
    start = 0
    for row, text in zip(sorted(got), texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_word_by_word_ids_equal_those_of_whole_texts(tokenizer):
    by_word = token_files.WordIds(tokenizer)

    def same(text):
        return by_word.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    assert all(map(same, ["HAKKARİ.", "İ, İ.", "ǰ. É. ß,", "x.. y,."]))

    @settings(max_examples=1500, deadline=None)
    @given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aZİ\u0307., \n")), max_size=12))
    def check(text):
        assert same(text)

    check()


def test_plain_words_share_the_ids_of_their_parts(tokenizer):
    by_word = token_files.WordIds(tokenizer)
    by_word.encode("Tea, tea%% TEA. Été été7")
    assert {w for w in by_word if len(token_files.PLAIN_PARTS.findall(w)) == 1} == {"tea", "été", ",", "%%", ".", "7"}

    @settings(max_examples=1500, deadline=None)
    @given(st.text(st.one_of(st.characters(max_codepoint=255), st.sampled_from("abstÉßéÿ'<|>.,&7 \n")), max_size=14))
    def check(text):
        assert by_word.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    check()
    for text in ("<|ENDOFTEXT|> <|endoftext|>", "H\u0331A H\u0331", "IT'S it's 'Tis don'T", "a\xadb \xb5m \xaa1\xba"):
        assert by_word.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_plain_encoding_and_empty_table(spark, tokenizer, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        plain = file.read()
    docs = documents(spark, ["Two  spaces.", None])
    token_files.write_tokens(docs, str(tmp_path / "a"), plain)
    rows = sorted(token_files.read_token_digests(spark, str(tmp_path / "a")).collect())
    assert rows[0].n_tokens == len(Tokenizer.from_str(plain).encode("Two  spaces.").ids) + 1 and rows[1].n_tokens == 1
    token_files.write_tokens(docs.limit(0), str(tmp_path / "b"), plain)
    assert token_files.read_token_digests(spark, str(tmp_path / "b")).count() == 0

import re
import unicodedata
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from platbook.llm import words

TEXTS = st.lists(
    st.none() | st.text("aBcÉéß9 \t\n\x0b\r\xa0-.,ＡΩ", max_size=30), max_size=6
)


def to_word_lists(tokenized: words.TokenizedTexts) -> list[list[str]]:
    tokens = tokenized.vocabulary.take(tokenized.indices).to_pylist()
    return [tokens[start:end] for start, end in pairwise(tokenized.bounds)]


@settings(deadline=None)
@given(TEXTS)
def test_tokenize_whitespace_lowercases_and_splits_using_ascii_rules(texts):
    expected = [
        [word.decode() for word in (text or "").encode().lower().split()]
        for text in texts
    ]
    assert (
        to_word_lists(words.tokenize_whitespace(pa.array(["skipped", *texts])[1:]))
        == expected
    )


@settings(deadline=None)
@given(TEXTS)
def test_tokenize_normalized_ignores_case_punctuation_and_unicode_form(texts):
    actual = to_word_lists(words.tokenize_normalized(pa.array(texts, pa.string())))
    expected = [
        re.findall(r"\w+", unicodedata.normalize("NFKC", text or "").lower())
        for text in texts
    ]
    assert [
        [unicodedata.normalize("NFC", word) for word in tokens] for tokens in actual
    ] == expected


def test_each_chinese_character_is_a_separate_token():
    assert to_word_lists(words.tokenize_normalized(pa.array(["北京is大"]))) == [
        ["北", "京", "is", "大"]
    ]


def test_chunks_cover_all_texts_without_splitting_any(monkeypatch):
    monkeypatch.setattr(words, "PORTION_BYTES", 10)
    texts = pa.array(["abc", None, "x" * 35, "", "defg", "hijklmn", "o"])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in words.iter_chunk_slices(texts)
    ]
    assert sum(chunks, []) == texts.to_pylist() and len(chunks) > 2 and all(chunks)
    assert list(words.iter_chunk_slices(texts[:0])) == []

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmart.llm import tasks, words

TEXTS = st.lists(
    st.none() | st.text("ab É.\t\n\r\x0b\x1c\xa0😀", max_size=12), max_size=6
)


def to_word_lists(tokenized: words.Words) -> list[list[str]]:
    flat_words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        flat_words[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    expected = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    assert to_word_lists(words.split_words(sliced)) == expected


def test_splits_punctuation_only_after_letters():
    tokenized = words.split_words(pa.array(["end. 1. a.,b", "."]), b".,")
    assert to_word_lists(tokenized) == [["end", ".", "1.", "a", ".,b"], ["."]]


def test_word_cache_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_WORDS", 3)
    cache_misses = []
    cache = words.WordCache(
        lambda uncached: cache_misses.extend(uncached) or list(map(len, uncached))
    )
    assert cache(pa.array(["a", "bb", "ccc"])) == [1, 2, 3]
    assert cache(pa.array(["a", "dddd"])) == [1, 4]
    assert cache(pa.array(["ccc", "a"])) == [3, 1]
    assert cache_misses == ["a", "bb", "ccc", "dddd", "ccc"]


def test_slices_cover_all_texts_and_end_after_long_texts(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = pa.array(["abc", None, "x" * 50, "abc", "", "abcdefgh", "abc"])
    assert list(tasks.iter_text_slices(texts)) == [
        slice(0, 3),
        slice(3, 6),
        slice(6, 7),
    ]

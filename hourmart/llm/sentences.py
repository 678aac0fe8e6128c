"""Term extraction for toxicity scoring, and sentence labels derived from text-level labels."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourmart.llm.labelled import Sample
from hourmart.llm.words import Words, split_words

Sentence = list[str]

SENTENCE_END = re.compile(r"(?<=\w\w[.!?])\s+|\n")
NOT_ALPHANUMERIC = r"[^\pL\pM\pN]+"
MIN_SPACED_LETTERS = 3
# Longer terms are split into sliding windows of this many characters, with 50% overlap.
TERM_WINDOW_SIZE = 16
CHAR_NGRAM_SIZE = 4

# A text is a near-duplicate if it has at least the minimum number of terms and at least the
# threshold fraction of its term trigrams appeared in earlier texts.
NEAR_DUPLICATE_MIN_TERMS = 20
NEAR_DUPLICATE_THRESHOLD = 0.6


class LabelledSentences(NamedTuple):
    """Counts of each toxic sentence's top-scoring term (its witness) and of all clean terms."""

    witnesses: Counter[str]
    clean_terms: Counter[str]


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms. Spaced letters ("a b c") also form a term."""
    words = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), NOT_ALPHANUMERIC, ""
    )
    is_single_char = (pc.utf8_length(normalised).to_numpy() == 1)[words.codes]
    continues_run = np.zeros(len(is_single_char) + 1, bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[words.offsets] = False
    run_starts, run_ends = (
        np.flatnonzero(continues_run[1:] != continues_run[:-1]).reshape(-1, 2).T
    )
    is_long_run = run_ends - run_starts + 1 >= MIN_SPACED_LETTERS
    joined_terms = [
        "".join(normalised.take(words.codes[first : last + 1]).to_pylist())
        for first, last in zip(run_starts[is_long_run], run_ends[is_long_run])
    ]
    codes = words.codes.copy()
    codes[run_starts[is_long_run]] = len(normalised) + np.arange(len(joined_terms))
    return Words(
        pa.concat_arrays([normalised, pa.array(joined_terms, normalised.type)]),
        codes,
        words.offsets,
    )


def term_windows(term: str) -> list[str]:
    """Split `term` into overlapping windows of at most `TERM_WINDOW_SIZE` characters."""
    if len(term) <= TERM_WINDOW_SIZE:
        return [term] if term else []
    return [
        term[i : i + TERM_WINDOW_SIZE]
        for i in range(0, len(term) - TERM_WINDOW_SIZE // 2, TERM_WINDOW_SIZE // 2)
    ]


def label_sentences(sample: Sample) -> LabelledSentences:
    """Propagate text-level labels to sentences.

    Every sentence of a clean text is clean. Most sentences of a toxic text are clean too, so only
    its top-scoring sentence is labelled toxic, along with any that reach the significance
    threshold. A term scores highly if it or one of its character n-grams is common in toxic texts
    and rare in clean ones.
    """
    toxic_texts = _split_sentences(sample.subset(sample.labels).texts)
    clean_texts = _split_sentences(sample.subset(~sample.labels).texts)
    clean_term_counts = Counter(
        term for text in clean_texts for term in dict.fromkeys(chain(*text))
    )
    if not toxic_texts or not clean_texts:
        return LabelledSentences(Counter(), clean_term_counts)
    deduplicated_texts = list(_skip_near_duplicates(toxic_texts))
    toxic_term_counts = Counter()
    toxic_ngram_counts = Counter()
    for terms in (set(chain(*text)) for text in deduplicated_texts):
        toxic_term_counts.update(terms)
        toxic_ngram_counts.update(set(chain.from_iterable(map(_char_ngrams, terms))))
    clean_ngram_counts = Counter(
        chain.from_iterable(map(_char_ngrams, clean_term_counts))
    )
    clean_weight = max(1, len(deduplicated_texts) / len(clean_texts))
    # Correct for multiple comparisons: at the threshold, no candidate is likely to appear in that
    # many toxic texts and in no clean text by chance.
    num_candidates = len(toxic_ngram_counts) + len(toxic_term_counts)
    toxic_fraction = len(deduplicated_texts) / (
        len(deduplicated_texts) + len(clean_texts)
    )
    significance_threshold = math.log(1 / num_candidates, toxic_fraction)
    odds = {
        ngram: count / (1 + clean_weight * clean_ngram_counts[ngram])
        for ngram, count in toxic_ngram_counts.items()
    }

    @cache
    def score_term(term: str) -> float:
        max_ngram_odds = max(odds.get(ngram, 0) for ngram in _char_ngrams(term))
        raw_score = max(
            toxic_term_counts[term], (toxic_term_counts[term] + max_ngram_odds) / 2
        )
        return raw_score / (1 + clean_weight * clean_term_counts[term])

    witness_counts = Counter()
    for text in deduplicated_texts:
        candidate_terms = (max(sentence, key=score_term) for sentence in text)
        top_term, *other_terms = sorted(candidate_terms, key=score_term, reverse=True)
        witness_counts.update(
            [
                top_term,
                *(
                    term
                    for term in other_terms
                    if score_term(term) >= significance_threshold
                ),
            ]
        )
    return LabelledSentences(witness_counts, clean_term_counts)


def _split_sentences(texts: Sequence[str]) -> list[list[Sentence]]:
    """Split each text into tokenized sentences, dropping sentences and texts without terms."""
    raw_sentences = pa.array(
        map(SENTENCE_END.split, texts), pa.list_(pa.large_string())
    )
    terms = split_terms(raw_sentences.flatten())
    windows = [term_windows(term) for term in terms.vocabulary.to_pylist()]
    sentences = [
        [window for code in terms.codes[start:end].tolist() for window in windows[code]]
        for start, end in pairwise(terms.offsets)
    ]
    sentences_by_text = (
        sentences[start:end]
        for start, end in pairwise(raw_sentences.offsets.to_pylist())
    )
    return [list(filter(None, text)) for text in sentences_by_text if any(text)]


def _skip_near_duplicates(texts: list[list[Sentence]]) -> Iterator[list[Sentence]]:
    """Skip near-duplicates, which would inflate the score of every term in a toxic text."""
    seen = set()
    for text in texts:
        terms = list(chain(*text))
        trigrams = set(zip(terms, terms[1:], terms[2:]))
        if len(terms) < NEAR_DUPLICATE_MIN_TERMS or len(
            trigrams & seen
        ) < NEAR_DUPLICATE_THRESHOLD * len(trigrams):
            seen |= trigrams
            yield text


def _char_ngrams(term: str) -> list[str]:
    padded = f" {term} "
    return [
        padded[i : i + CHAR_NGRAM_SIZE]
        for i in range(max(len(padded) - CHAR_NGRAM_SIZE, 0) + 1)
    ]

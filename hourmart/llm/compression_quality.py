"""Text quality scoring by comparing compression with dictionaries trained on good and bad text."""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hourmart.llm.labelled import Calibration, Sample, fit_calibration, draw_sample
from hourmart.llm.tasks import make_text_udf
from hourmart.llm.words import as_bytes

CALIBRATION_FOLDS = 3
# Compress texts in chunks of at most this size. In a longer frame, back-references to the text
# itself would replace dictionary matches, so only the start of a long text would affect its score.
CHUNK_BYTES = 1024
# Bytes that zstandard adds to an incompressible chunk.
FRAME_OVERHEAD_BYTES = 9


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries for good and bad text, and the compression level to use."""

    good: bytes
    bad: bytes
    level: int

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """Return per-text features: the good dictionary's saving over the bad, and the smaller size.

        Both are relative to the uncompressed size. The saving is transformed by a signed square
        root, because junk gains far more from its dictionary than prose does. The size lets the
        calibration adjust for compressibility: neither dictionary saves much on repetitive text.
        """
        good_sizes = self._sizes(self.good, texts)
        bad_sizes = self._sizes(self.bad, texts)
        raw_sizes = np.array(
            [
                len(text) + FRAME_OVERHEAD_BYTES * len(_split_into_chunks(text))
                for text in texts
            ]
        )
        saving = (bad_sizes - good_sizes) / raw_sizes
        signed_sqrt = np.sign(saving) * np.sqrt(np.abs(saving))
        return np.column_stack(
            [signed_sqrt, np.minimum(good_sizes, bad_sizes) / raw_sizes]
        )

    def _sizes(self, dictionary_data: bytes, texts: list[bytes]) -> np.ndarray:
        dictionary = zstandard.ZstdCompressionDict(dictionary_data)
        compressor = zstandard.ZstdCompressor(
            self.level, dictionary, write_dict_id=False
        )
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in _split_into_chunks(text))
            for text in texts
        ]
        return np.array(sizes, float)


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    calibration: Calibration

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.calibration(self.dictionaries.evidence(as_bytes(texts))))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 2000,
    max_chars: int = 6_000_000,
    dictionary_bytes: int = 64 << 10,
    level: int = 6,
) -> QualityModel:
    """Fit a model on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `label`; 1 is good).

    `max_rows` and `max_chars` limit the sample per label; see `draw_sample`. The calibration is
    fitted on out-of-fold features. If either label has no examples, the model predicts the
    fraction of good labels for every text.
    """
    sample = draw_sample(documents, labels, max_rows, max_chars)
    folds = sample.folds(CALIBRATION_FOLDS)
    features = np.zeros((len(sample.texts), 2))
    for fold in np.unique(folds):
        fold_dicts = _build_dictionaries(
            sample.subset(folds != fold), dictionary_bytes, level
        )
        held_out_texts = [text.encode() for text in sample.subset(folds == fold).texts]
        features[folds == fold] = fold_dicts.evidence(held_out_texts)
    dictionaries = _build_dictionaries(sample, dictionary_bytes, level)
    return QualityModel(dictionaries, fit_calibration(features, sample))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite `score`, the probability that the full `text` is good quality.

    Preserves all rows, including duplicates, and requires no shuffle. Null text is scored as an
    empty string, which favours neither dictionary.
    """
    score_udf = make_text_udf(documents.sparkSession, model, "double")
    return documents.withColumn("score", score_udf("text"))


def _build_dictionaries(
    sample: Sample, size: int, level: int
) -> CompressionDictionaries:
    """Train on lines unique to one document, since boilerplate carries no quality signal."""
    lines_by_doc = [dict.fromkeys(text.split("\n")) for text in sample.texts]
    doc_frequency = Counter(chain(*lines_by_doc))
    lines_by_label = {True: [], False: []}
    for doc_lines, label in zip(lines_by_doc, sample.labels):
        lines_by_label[label] += [
            line for line in doc_lines if doc_frequency[line] == 1
        ]
    good, bad = (
        _train_dictionary("\n".join(lines).encode(), size, level)
        for lines in lines_by_label.values()
    )
    return CompressionDictionaries(good, bad, level)


def _train_dictionary(content: bytes, size: int, level: int) -> bytes:
    """Train a dictionary of at most `size` bytes. Small inputs are used as a raw dictionary."""
    if len(content) <= max(size, 16 * CHUNK_BYTES):
        return content[-size:]
    return zstandard.train_dictionary(
        size, _split_into_chunks(content), k=200, d=6, level=level
    ).as_bytes()


def _split_into_chunks(text: bytes) -> list[bytes]:
    """Split the text into evenly sized chunks. Empty text yields one empty chunk."""
    count = max(math.ceil(len(text) / CHUNK_BYTES), 1)
    return [
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]

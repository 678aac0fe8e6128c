"""Hierarchical packing of documents into training sequences of several context sizes.

The scheme follows Yao et al. (2025): route each document to the shortest tier that fits it, pack
each tier, fill the gaps in long windows from shorter tiers, and group windows of similar cost into
training steps. Each task tokenizes and packs its own partition in bounded pools, so token ids are
never shuffled, and a large source or duplicate group cannot introduce skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.llm.tasks import Batches, map_batches, iter_text_batches
from hourmart.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from hourmart.llm.windows import ContextWindow, Piece, balance_step, pack_pool

NUMERIC_COLUMNS = "doc_id start length doc_tokens sequence_id offset context_size step_id rank".split()
PIECE_SCHEMA = ", ".join(
    [*(f"{name} long" for name in NUMERIC_COLUMNS), "token_ids binary"]
)

# Each partition assigns sequence and step ids from its own range to avoid collisions.
IDS_PER_PARTITION = 1 << 36


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    `tiers` are the context sizes. A step assigns each of the training job's `ranks` as many windows
    of one tier as fit in the largest context size. Windows of that size allow up to `max_padding`
    padding tokens; shorter ones are filled exactly. A task packs `pool_tokens` tokens at a time.
    """

    tiers: Sequence[int] = (128, 512, 2048)
    ranks: int = 8
    max_padding: int = 8
    pool_tokens: int = 2 << 20

    def __post_init__(self) -> None:
        if min(self.tiers, default=0) < 1 or self.ranks < 1 or self.max_padding < 0:
            raise ValueError(
                "Tiers and ranks must be positive, and the padding not negative"
            )


@dataclass(frozen=True)
class TokenizerConfig:
    """Path to a `tokenizers` file readable by every executor, and the end-of-document token id."""

    tokenizer_file: str
    end_id: int

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(self.tokenizer_file)


def pack_documents(
    documents: DataFrame,
    tokenizer_config: TokenizerConfig,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack `documents` (`doc_id`, `text`), and return one row per piece.

    A piece holds `length` token ids of its document, beginning at `start`, as little-endian 32-bit
    `token_ids`. It is placed at `offset` in sequence `sequence_id`, which has capacity
    `context_size` and is assigned to `rank` in step `step_id`. Every token belongs to exactly one
    piece. Only a partition's last sequence, and its last step of each tier, can be incomplete.

    Every row is packed: duplicates are not removed and a null `doc_id` stays null. A null or empty
    text yields only the end-of-document token. Other columns are ignored. Rows are sorted within
    each partition so that task retries are deterministic.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        tokenizer_config
    )

    def pack_partition(batches: Batches) -> Batches:
        first_id = TaskContext.get().partitionId() * IDS_PER_PARTITION
        step_ids = count(first_id)
        sequence_ids = count(first_id)
        for steps in _generate_training_steps(
            _tokenize_batches(batches, tokenizer_broadcast.value), config
        ):
            yield _steps_to_record_batch(steps, config.ranks, step_ids, sequence_ids)

    input_df = documents.select(F.col("doc_id").cast("long"), "text")
    sorted_df = input_df.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    return map_batches(sorted_df, pack_partition, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with `token_ids` and `piece_lengths` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    group_keys = ["sequence_id", "context_size", "step_id", "rank"]
    return (
        pieces.groupBy(*group_keys)
        .agg(sorted_pieces.alias("pieces"))
        .select(
            *group_keys,
            F.col("pieces.length").alias("piece_lengths"),
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
        )
    )


def _tokenize_batches(
    batches: Batches, tokenizer_config: TokenizerConfig
) -> Iterator[Piece]:
    eos_token = np.array([tokenizer_config.end_id], TOKEN_ID_DTYPE)
    for batch in iter_text_batches(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), tokenizer_config.encoder(batch["text"])
        ):
            yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos_token]))


def _generate_training_steps(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[list[list[ContextWindow]]]:
    """Yield each pool's steps. Pieces that don't fill a step carry over to the next pool."""
    pool, new_token_count = [], 0
    for document in documents:
        pool.append(document)
        new_token_count += len(document)
        if new_token_count >= config.pool_tokens:
            windows, remaining = pack_pool(pool, config.tiers, config.max_padding)
            full_steps, partial_steps = _group_windows_into_steps(windows, config)
            remaining += [
                piece
                for step in partial_steps
                for window in step
                for piece in window.pieces
            ]
            # Copy the slices so they don't keep a long document's whole buffer in memory.
            pool = [replace(piece, ids=piece.ids.copy()) for piece in remaining]
            new_token_count = 0
            yield full_steps
    windows, remaining = pack_pool(pool, config.tiers, config.max_padding)
    if remaining:
        windows.append(ContextWindow(min(config.tiers), min(config.tiers)))
        for piece in remaining:
            windows[-1].add(piece)
    yield from _group_windows_into_steps(windows, config)


def _group_windows_into_steps(
    windows: list[ContextWindow], config: PackingConfig
) -> tuple[list[list[ContextWindow]], list[list[ContextWindow]]]:
    """Return full and partial steps, grouping windows by attention cost to avoid stragglers."""
    full_steps, partial_steps = [], []
    for size in sorted(set(config.tiers)):
        windows_per_step = config.ranks * (max(config.tiers) // size)
        tier_windows = [window for window in windows if window.size == size]
        tier_windows.sort(key=attrgetter("attention"), reverse=True)
        for start in range(0, len(tier_windows), windows_per_step):
            step = tier_windows[start : start + windows_per_step]
            (full_steps if len(step) == windows_per_step else partial_steps).append(
                step
            )
    return full_steps, partial_steps


def _steps_to_record_batch(
    steps: list[list[ContextWindow]],
    num_ranks: int,
    step_ids: Iterator[int],
    sequence_ids: Iterator[int],
) -> pa.RecordBatch:
    numeric_rows, token_ids = [], []
    for step, step_id in zip(steps, step_ids):
        for rank, windows in enumerate(balance_step(step, num_ranks)):
            for window, sequence_id in zip(windows, sequence_ids):
                offset = 0
                for piece in window.pieces:
                    doc_fields = piece.doc_id, piece.start, len(piece), piece.doc_tokens
                    numeric_rows.append(
                        (*doc_fields, sequence_id, offset, window.size, step_id, rank)
                    )
                    token_ids.append(piece.ids.tobytes())
                    offset += len(piece)
    columns = {
        name: pa.array([row[i] for row in numeric_rows], pa.int64())
        for i, name in enumerate(NUMERIC_COLUMNS)
    }
    return pa.record_batch(columns | {"token_ids": pa.array(token_ids, pa.binary())})

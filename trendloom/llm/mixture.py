"""Sequence packing to a target mixture using deficit round-robin (Shreedhar and Varghese 1996).

Each source is a queue of tokens. Every cycle, one window's worth of credit is divided among the
non-empty queues in proportion to their weights. Each queue in turn sends as many whole tokens as
its credit allows and carries the remainder, its deficit, into the next cycle. The tokens sent fill
the windows sequentially.

The number of tokens a queue has sent before any cycle can be computed from the queue totals alone.
Each task can therefore derive its deficits independently of the other partitions, and the windows
match those of a single sequential scheduler.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    run_starts,
    slice_batches,
    expand_counts,
)
from trendloom.llm.byte_pairs import BytePairTokenizer
from trendloom.llm.offsets import with_offsets
from trendloom.scratch import materialize

_PIECES_SCHEMA = """
    doc_id bigint, source string, start bigint, length bigint, ids binary, doc_tokens bigint,
    sequence_id bigint, offset bigint"""

_ID_TYPE = np.dtype("<u4")


class DeficitRoundRobin:
    """A schedule for queues of ``totals`` tokens, with ``length`` tokens of credit per cycle."""

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], length: int
    ) -> None:
        self.totals = np.array(totals, np.int64)
        self.weights = np.array(weights, float)
        self.length = length
        self.least_turn = np.maximum(
            length * self.weights // self.weights.sum() - 1, 1
        ).astype(int)
        # A phase ends when the next queue is exhausted. Within it, credit grows at a constant rate.
        order = np.argsort(self.totals / self.weights)
        self._dry_level = (self.totals / self.weights)[order]
        self._dried = lengths_to_offsets(self.totals[order])[:-1]
        self._active = np.cumsum(self.weights[order][::-1])[::-1]
        self._phase_end = np.maximum.accumulate(
            self._dried + self._dry_level * self._active
        )

    def sent(self, queue: np.ndarray, cycle: np.ndarray) -> np.ndarray:
        """Return the number of tokens ``queue`` has sent before ``cycle``."""
        return self._sent_at(queue, self._level(cycle))

    def cycle_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the cycle in which ``queue`` sends the token at ``token_idx``."""
        level = (token_idx + 1) / self.weights[queue]
        phase = np.searchsorted(self._dry_level[:-1], level)
        credit = self._dried[phase] + level * self._active[phase]
        cycle = np.ceil(credit / self.length).astype(np.int64) - 1
        # Rounding error can leave the estimate off by one cycle.
        cycle -= self.sent(queue, cycle) > token_idx
        return cycle + (self.sent(queue, cycle + 1) <= token_idx)

    def sent_by_others(self, queue: np.ndarray, cycle: np.ndarray) -> np.ndarray:
        """Count the tokens sent by all other queues before the turn of ``queue`` in ``cycle``."""
        start_level = self._level(cycle)
        end_level = self._level(cycle + 1)
        total = -self._sent_at(queue, start_level)
        for other in range(len(self.totals)):
            total += self._sent_at(
                other, np.where(other < queue, end_level, start_level)
            )
        return total

    def _level(self, cycle: np.ndarray) -> np.ndarray:
        """Return the credit accumulated per unit of weight before ``cycle``."""
        credit = cycle * self.length
        phase = np.searchsorted(self._phase_end[:-1], credit)
        level = (credit - self._dried[phase]) / self._active[phase]
        return np.where(credit < self.totals.sum(), level, np.inf)

    def _sent_at(self, queue: np.ndarray | int, level: np.ndarray) -> np.ndarray:
        return np.minimum(level * self.weights[queue], self.totals[queue]).astype(
            np.int64
        )


def pack_mixture(
    documents: DataFrame,
    tokenizer: BytePairTokenizer,
    length: int = 1024,
    targets: Mapping[str, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Split documents into pieces that fill windows of ``length`` tokens, mixed by ``source``.

    Returns one row per piece: ``doc_id``, ``source``, its ``start`` within the document's
    ``doc_tokens``, its ``length``, its ``ids`` as little-endian ``uint32``, and its ``sequence_id``
    and ``offset``. Every token is in exactly one piece, and every window but the last is full.

    ``targets`` maps sources to their share of a window. Other sources split the remainder in
    proportion to their size, so by default every window matches the corpus distribution. When a
    source is exhausted, its share is redistributed. Of the sources without a target, the
    ``max_queues`` largest get a dedicated queue; smaller ones and the null source share one. Within
    a queue, documents are in a deterministic pseudorandom order. An empty or null text is encoded
    as just the end-of-text id, and duplicate rows are packed separately.
    """
    targets = dict(targets or {})
    if length < 1 or any(not share > 0 for share in targets.values()):
        raise ValueError("the length and all targets must be positive")
    if math.fsum(targets.values()) > 1 + 1e-9:
        raise ValueError("the targets must not add up to more than 1")
    tokens = materialize(
        tokenizer.encode(documents, F.col("source").cast("string")), "tokens"
    )
    queue, totals, weights = _assign_queues(tokens, targets, max_queues)
    queued = with_offsets(
        tokens.withColumn("queue", queue), "queue", F.col("n_tokens"), "first"
    )

    def split_documents(batches: Batches) -> Batches:
        schedule = DeficitRoundRobin(totals, weights, length)
        for batch in slice_batches(batches, ["ids"]):
            yield _split_into_pieces(batch, schedule, tokenizer.id_type)

    return queued.mapInArrow(split_documents, _PIECES_SCHEMA)


def assemble_windows(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``n_tokens``, padded ids, offsets and doc ids."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, _ID_TYPE).tobytes())
    return windows.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, length * _ID_TYPE.itemsize, padding).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def _assign_queues(
    tokens: DataFrame, targets: dict[str, float], max_queues: int
) -> tuple[Column, list[int], list[float]]:
    """Return a queue id column and each queue's token total and weight, by descending weight."""
    source = F.col("source")
    sizes = (
        tokens.filter(source.isNotNull())
        .groupBy(source)
        .agg(F.sum("n_tokens").alias("size"))
    )
    ranked = sizes.orderBy(source.isin(list(targets)).desc(), F.desc("size"), source)
    totals = dict(ranked.take(len(targets) + max_queues))
    if shared_total := (tokens.agg(F.sum("n_tokens")).first()[0] or 0) - sum(
        totals.values()
    ):
        totals[None] = shared_total

    # If the targets sum to 1, the other sources get a tiny weight and are scheduled last.
    remainder = max(1 - math.fsum(targets.values()), 1e-9)
    untargeted = sum(total for name, total in totals.items() if name not in targets)
    weights = {
        name: targets.get(name) or remainder * totals[name] / untargeted
        for name in totals
    }
    names = sorted(totals, key=lambda name: -weights[name])

    queue_ids = {name: queue_id for queue_id, name in enumerate(names)}
    shared_queue = queue_ids.pop(None, 0)
    source_queue = F.create_map(*map(F.lit, chain(*queue_ids.items()))).cast(
        "map<string, int>"
    )[source]
    queue = F.coalesce(source_queue, F.lit(shared_queue))
    return queue, [totals[name] for name in names], [weights[name] for name in names]


def _split_into_pieces(
    batch: pa.RecordBatch, schedule: DeficitRoundRobin, id_type: np.dtype
) -> pa.RecordBatch:
    """Split each document at its queue's turn boundaries and at window boundaries."""
    queue, doc_start, n_tokens = (
        batch[name].to_numpy() for name in ("queue", "first", "n_tokens")
    )

    # Probe at intervals of the minimum turn length so that no turn of a document is missed.
    stride = schedule.least_turn[queue]
    row, probe = expand_counts((n_tokens - 1) // stride + 2)
    token_idx = doc_start[row] + np.minimum(probe * stride[row], n_tokens[row] - 1)
    cycle = schedule.cycle_of(queue[row], token_idx)
    is_new_turn = run_starts(row, cycle)
    row, cycle = row[is_new_turn], cycle[is_new_turn]

    # From here on, positions are global token offsets across all windows.
    shift = schedule.sent_by_others(queue[row], cycle)
    begin = shift + np.maximum(schedule.sent(queue[row], cycle), doc_start[row])
    end = shift + np.minimum(
        schedule.sent(queue[row], cycle + 1), doc_start[row] + n_tokens[row]
    )
    turn, piece_idx = expand_counts(
        (end - 1) // schedule.length - begin // schedule.length + 1
    )
    window = begin[turn] // schedule.length + piece_idx
    row = row[turn]
    begin = np.maximum(begin[turn], window * schedule.length)
    lengths = np.minimum(end[turn], (window + 1) * schedule.length) - begin

    ids = get_bytes_and_offsets(batch["ids"])[0].view(id_type).astype(_ID_TYPE)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row),
            "source": batch["source"].take(row),
            "start": begin - shift[turn] - doc_start[row],
            "length": lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            "doc_tokens": n_tokens[row],
            "sequence_id": window,
            "offset": begin % schedule.length,
        }
    )

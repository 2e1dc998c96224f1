"""Pack documents into training sequences that each match a target source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
each round a queue is credited with its share of one window, emits as many whole packets as that
credit covers, and carries the remaining deficit forward. The output is then split into sequences.

A queue's credit before any round can be computed from the quanta alone. A task can therefore
evaluate the schedule at the rounds its documents fall in and get exactly the same deficits as a
single sequential pass, regardless of how the data is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from hooplake.llm.execution import (
    binary_array,
    lengths_to_offsets,
    column,
    split_at_multiples,
    slice_batches,
    text_bytes,
)
from hooplake.llm.token_stream import build_token_streams

# Fixed-point scale: quanta and deficits are integer multiples of 1 / UNIT tokens.
UNIT = 1 << 16
# Computing a token's output position needs one count per queue. Limits the counts held in memory.
_COUNT_BATCH_SIZE = 1 << 16

_PIECES_SCHEMA = (
    "doc_id LONG, start LONG, length LONG, doc_tokens LONG, sequence_id LONG, offset LONG, "
    "source STRING, ids BINARY"
)


class DeficitRoundRobin:
    """Deficit round-robin schedule for queues whose token counts are given by ``totals``.

    The quanta of the non-empty queues sum to one window. They change only when a queue is
    exhausted, which starts a new phase. Queues with weight 0 wait until all others are empty, and
    then share the windows in proportion to their sizes.
    """

    def __init__(
        self,
        totals: Sequence[int],
        weights: Sequence[float],
        window_size: int,
        packet: int,
    ):
        self.totals = np.array(totals, np.int64)
        self.packet = packet
        costs = -(-self.totals // packet) * packet * UNIT
        first_rounds = [0]
        credits = [np.zeros_like(costs)]
        quanta = []
        while (active := credits[-1] < costs).any():
            shares = np.where(active, weights, 0)
            shares = [
                Fraction(s)
                for s in (shares if shares.any() else active * totals).tolist()
            ]
            per_share = window_size * UNIT / sum(shares)
            quantum = np.array([math.ceil(share * per_share) for share in shares])
            served = quantum > 0
            num_rounds = int(
                (-((credits[-1] - costs)[served] // quantum[served])).min()
            )
            first_rounds.append(first_rounds[-1] + num_rounds)
            credits.append(credits[-1] + num_rounds * quantum)
            quanta.append(quantum)
        self._first_rounds = np.array(first_rounds)
        self._credits = np.array(credits)
        self._quanta = np.array([*quanta, np.zeros_like(costs)])

    def sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each of ``rounds``."""
        phase = np.searchsorted(self._first_rounds, rounds, "right") - 1
        elapsed_rounds = rounds - self._first_rounds[phase]
        credit = self._credits[phase] + elapsed_rounds[:, None] * self._quanta[phase]
        deficit = credit % (self.packet * UNIT)
        return np.minimum((credit - deficit) // UNIT, self.totals)

    def round_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the round that emits the token at each (queue, position) pair."""
        cost = (positions // self.packet + 1) * self.packet * UNIT
        phase = np.zeros_like(positions)
        for queue in np.unique(queues):
            in_queue = queues == queue
            phase[in_queue] = (
                np.searchsorted(self._credits[:, queue], cost[in_queue]) - 1
            )
        shortfall = cost - self._credits[phase, queues]
        return (
            self._first_rounds[phase] + (shortfall - 1) // self._quanta[phase, queues]
        )

    def output_place(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each (queue, position) pair to its token offset in the interleaved output."""
        rounds = self.round_of(queues, positions)
        num_chunks = len(positions) * len(self.totals) // _COUNT_BATCH_SIZE + 1
        chunks = (
            np.array_split(values, num_chunks) for values in (queues, positions, rounds)
        )
        return np.concatenate(list(map(self._sent_ahead, *chunks)))

    def _sent_ahead(
        self, queues: np.ndarray, positions: np.ndarray, rounds: np.ndarray
    ) -> np.ndarray:
        already_served = np.arange(len(self.totals)) < queues[:, None]
        sent = np.where(
            already_served, self.sent_before(rounds + 1), self.sent_before(rounds)
        )
        sent[np.arange(len(positions)), queues] = positions
        return sent.sum(axis=1)


def pack_mixture(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    weights: Mapping[str, float] | None = None,
    window_sequences: int = 1,
    packet: int = 16,
    most_queues: int = 64,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Split documents into pieces and pack them into sequences; only the last may be short.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id`` and ``offset``, ``source``, and ``ids`` as little-endian uint32.

    ``weights`` sets the target token proportions by source. No data is dropped or repeated to meet
    them: when a source is exhausted its share is redistributed, and unweighted sources come last.
    By default the targets are the corpus's own proportions, so every window has the same mixture;
    the sources with the most rows each get a queue and the rest share the last of ``most_queues``.
    A window spans ``window_sequences`` sequences, and a larger window splits documents less often.
    A source's output never lags its target by more than one ``packet`` of tokens.

    ``end_id`` is appended to every document, so a null or empty text yields just that token. Long
    documents span multiple sequences. A null source goes to the shared queue. Rows with a null or
    duplicate id are packed normally. Other columns are ignored, and empty input yields no pieces.
    """
    if min(sequence_length, window_sequences, packet, most_queues) < 1:
        raise ValueError("lengths and the number of queues must be positive")
    if weights and not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    input_df = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        column(source_column).cast("string").alias("source"),
        text_bytes(text_column).alias("text"),
    )
    if weights:
        sources = sorted(weights, key=lambda source: (-weights[source], source))
    else:
        sources = _largest_sources(input_df, most_queues - 1)
    source_rank = array_position(lit(sources).cast("array<string>"), col("source"))
    queue = when(source_rank > 0, source_rank - 1).otherwise(len(sources)).cast("int")
    queued_df = input_df.withColumn("queue", queue)
    streams = build_token_streams(queued_df, len(sources) + 1, tokenizer, end_id, seed)
    targets = [*map(weights.get, sources), 0] if weights else streams.totals
    schedule = DeficitRoundRobin(
        streams.totals, targets, window_sequences * sequence_length, packet
    )
    get_starts = streams.starts
    unpack_ids = streams.unpack

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield _split_into_pieces(
                batch, get_starts(batch), unpack_ids(batch), schedule, sequence_length
            )

    return streams.staged.rows.mapInArrow(pack_partition, _PIECES_SCHEMA)


def _largest_sources(df: DataFrame, limit: int) -> list[str]:
    counts_df = df.filter(col("source").isNotNull()).groupBy("source").count()
    return [
        row.source for row in counts_df.orderBy(desc("count"), "source").take(limit)
    ]


def _split_into_pieces(
    batch: pa.RecordBatch,
    starts: np.ndarray,
    ids: np.ndarray,
    schedule: DeficitRoundRobin,
    sequence_length: int,
) -> pa.RecordBatch:
    """Split documents at scheduling round boundaries, then at sequence boundaries."""
    queues = batch["queue"].to_numpy()
    doc_idx, positions, lengths = split_at_multiples(
        starts, batch["doc_tokens"].to_numpy(), schedule.packet
    )
    rounds = schedule.round_of(queues[doc_idx], positions)
    run_starts = np.flatnonzero(
        np.diff(doc_idx, prepend=-1) | np.diff(rounds, prepend=-1)
    )
    doc_idx = doc_idx[run_starts]
    positions = positions[run_starts]
    lengths = np.add.reduceat(lengths, run_starts)

    run_offsets = schedule.output_place(queues[doc_idx], positions)
    run_idx, piece_offsets, lengths = split_at_multiples(
        run_offsets, lengths, sequence_length
    )
    doc_idx = doc_idx[run_idx]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": positions[run_idx]
            - starts[doc_idx]
            + piece_offsets
            - run_offsets[run_idx],
            "length": lengths,
            "doc_tokens": batch["doc_tokens"].take(doc_idx),
            "sequence_id": piece_offsets // sequence_length,
            "offset": piece_offsets % sequence_length,
            "source": batch["source"].take(doc_idx),
            "ids": binary_array(ids.astype("<u4"), lengths_to_offsets(lengths)),
        }
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_mixture`` into one row per sequence.

    ``ids`` holds ``n_tokens`` token ids, padded to ``sequence_length`` unless ``n_tokens`` is a
    power of two. ``piece_offsets`` marks where the attention mask should reset.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    sequence_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded_ids = rpad(
        sequence_ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    offsets = col("pieces.offset").alias("piece_offsets")
    return grouped_df.select(
        "sequence_id", "n_tokens", offsets, padded_ids.alias("ids")
    )

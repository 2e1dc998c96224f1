import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from hooplake.llm import queries
from hooplake.llm.packing import (
    UNIT,
    DeficitRoundRobin,
    assemble_sequences,
    pack_mixture,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    library_encoder,
    random_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

TOKENIZER = "word_bpe_49k.json"
DOCS_WITH_SOURCE_SCHEMA = "doc_id LONG, text STRING, source STRING"


def sequential_round_robin(totals, weights, window_size, packet_size):
    """Run deficit round robin sequentially and return the queue index of each output token."""
    remaining = list(totals)
    deficits = [0] * len(totals)
    output_queues = []
    while any(remaining):
        shares = [
            Fraction(weight) * bool(backlog)
            for weight, backlog in zip(weights, remaining)
        ]
        if not any(shares):
            shares = [
                Fraction(total) * bool(backlog)
                for total, backlog in zip(totals, remaining)
            ]
        for queue, share in enumerate(shares):
            deficits[queue] += math.ceil(window_size * UNIT * share / sum(shares))
            while remaining[queue] and deficits[queue] >= packet_size * UNIT:
                output_queues += [queue] * min(packet_size, remaining[queue])
                remaining[queue] -= min(packet_size, remaining[queue])
                deficits[queue] -= packet_size * UNIT
    return output_queues


@pytest.mark.parametrize("seed", range(40))
def test_schedule_matches_sequential_reference(seed):
    rng = random.Random(seed)
    totals = [rng.choice([0, 1, 17, 400, 3_000]) for _ in range(rng.randint(1, 6))]
    weights = (
        totals if seed % 4 == 0 else [rng.choice([0, 0.01, 1, 2.5]) for _ in totals]
    )
    scheduler_args = totals, weights, rng.choice([8, 50, 256]), rng.choice([1, 4, 16])
    queues = np.repeat(np.arange(len(totals)), totals)
    queue_offsets = np.concatenate([np.arange(total) for total in totals])
    output_positions = DeficitRoundRobin(*scheduler_args).output_place(
        queues, queue_offsets
    )
    assert sorted(output_positions) == list(range(sum(totals)))
    assert queues[np.argsort(output_positions)].tolist() == sequential_round_robin(
        *scheduler_args
    )


def test_schedules_hundreds_of_sources_with_bounded_memory():
    scheduler_args = [100] * 400, [1 + queue % 3 for queue in range(400)], 2048, 4
    queues, queue_offsets = np.divmod(np.arange(40_000), 100)
    scheduler = DeficitRoundRobin(*scheduler_args)
    tracemalloc.start()
    try:
        output_positions = scheduler.output_place(queues, queue_offsets)
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()
    assert queues[np.argsort(output_positions)].tolist() == sequential_round_robin(
        *scheduler_args
    )


def assert_sequences_are_full(segments, sequence_length):
    token_counts = Counter()
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (
            segment.offset == token_counts[segment.sequence_id] and segment.length > 0
        )
        token_counts[segment.sequence_id] += segment.length
    assert list(token_counts) == list(range(len(token_counts)))
    assert (
        set(list(token_counts.values())[:-1])
        == {sequence_length}
        >= {max(token_counts.values())}
    )


def get_source_mixtures(segments):
    mixtures = defaultdict(Counter)
    for segment in segments:
        mixtures[segment.sequence_id][segment.source] += segment.length
    return [mixtures[sequence_id] for sequence_id in sorted(mixtures)]


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 5_000)]
    rows = [(n, text, [None, "", "a", "b", "c"][n % 5]) for n, text in enumerate(texts)]
    rows += [rows[6], (None, "no id", "a")]

    def pack_rows(num_partitions):
        docs = with_conflicting_columns(
            table(spark, rows, DOCS_WITH_SOURCE_SCHEMA, num_partitions), "ids", "start"
        )
        return pack_mixture(
            docs, TOKENIZER, end_id=1, sequence_length=100, most_queues=3
        )

    segments = pack_rows(1).collect()
    assert_rows(pack_rows(5), segments)
    assert_sequences_are_full(segments, 100)
    packed_tokens = [
        (segment.doc_id, segment.doc_tokens, position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    ]
    encoded_docs = [
        (doc_id, [*library_encoder(TOKENIZER)(text), 1]) for doc_id, text, _ in rows
    ]
    assert Counter(packed_tokens) == Counter(
        (doc_id, len(ids), *pair)
        for doc_id, ids in encoded_docs
        for pair in enumerate(ids)
    )


def test_sequences_match_target_weights_until_source_is_exhausted(spark):
    sources = ["web"] * 40 + ["code"] * 8 + ["books"] * 8 + ["unlisted"] * 2
    rows = [(n, "a " * 249, source) for n, source in enumerate(sources)]
    weights = {"web": 0.5, "code": 0.4, "books": 0.1, "absent": 1}
    docs = table(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    packed = pack_mixture(
        docs, TOKENIZER, 1, sequence_length=200, weights=weights, packet=1
    )
    mixtures = get_source_mixtures(packed.collect())
    for mixture in mixtures[:24]:
        assert mixture == pytest.approx({"web": 100, "code": 80, "books": 20}, abs=2)
    for mixture in mixtures[26:68]:
        assert mixture == pytest.approx({"web": 167, "books": 33}, abs=2)
    assert all("unlisted" not in mixture for mixture in mixtures[:-3])


def test_pads_sequences_unless_length_is_power_of_two(spark):
    for num_words, last_length in ((13, 4), (14, 10)):
        docs = table(spark, [(1, "a " * num_words, "s")], DOCS_WITH_SOURCE_SCHEMA)
        segments = pack_mixture(docs, TOKENIZER, end_id=1, sequence_length=10)
        rows = (
            assemble_sequences(segments, 10, pad_id=7).orderBy("sequence_id").collect()
        )
        ids = np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()
        expected = [*library_encoder(TOKENIZER)("a " * num_words), 1]
        assert ids == expected + [7] * (10 + last_length - len(expected))
        assert [row.n_tokens for row in rows] == [10, num_words - 9]


def test_empty_input_returns_no_segments(spark):
    assert (
        pack_mixture(
            table(spark, [], DOCS_WITH_SOURCE_SCHEMA), TOKENIZER, end_id=1
        ).collect()
        == []
    )


def test_query_packs_every_token_once_into_evenly_mixed_sequences(spark, data_dir):
    segments = queries.packed_documents(spark, data_dir).collect()
    assert_sequences_are_full(segments, 2048)
    encode = library_encoder(TOKENIZER)
    encoded_docs = {
        d["doc_id"]: np.array([*encode(d["text"]), 1], "<u4")
        for d in read_rows(data_dir)
    }
    packed_counts = Counter()
    for segment in sorted(segments):
        token_ids = encoded_docs[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in encoded_docs.items()
    }

    mixtures = get_source_mixtures(segments)
    source_totals = sum(mixtures, Counter())
    targets = {
        source: 2048 * num_tokens / source_totals.total()
        for source, num_tokens in source_totals.items()
    }
    for mixture in mixtures[1:-2]:
        assert mixture == pytest.approx(targets, abs=0.05 * 2048)
    errors = [
        abs(mixture[source] - targets[source])
        for mixture in mixtures
        for source in targets
    ]
    assert np.mean(errors) < 8

import hashlib

import numpy as np
import pytest

from hooplake.llm import queries
from hooplake.llm.training_order import (
    FeistelPermutation,
    read_layout,
    read_slots,
    scan_training_order,
    write_training_order,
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

TOKENIZER, END = "byte_bpe_50k.json", 50_256
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, random_text(1, 3_000)]),
    (4, "a"),
    (4, "other"),
    (None, "no id"),
]


def write(docs_df, path, key="first", **options):
    size_options = {"sequence_length": 32, "shard_sequences": 50}
    return write_training_order(
        docs_df, str(path), TOKENIZER, END, key, **size_options, **options
    )


def read_shard_bytes(output_dir):
    return [file.read_bytes() for file in sorted(output_dir.glob("*.bin"))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("order") / "with space"
    write(with_conflicting_columns(table(spark, ROWS), "ids", "slot"), output_dir)
    return output_dir


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.backward(slots).tolist() == list(range(size))


def test_permutation_is_pseudorandom_and_key_dependent_at_any_size():
    indices = np.arange(5_000)
    for size in (5_000, 10**15):
        slots_a, slots_b = (
            FeistelPermutation(size, key).forward(indices) for key in "ab"
        )
        assert 0.99 * size < slots_a.max() < size
        for other in (indices, slots_b, np.roll(slots_a, 1)):
            assert abs(np.corrcoef(slots_a, other)[0, 1]) < 0.05


def test_unshuffling_recovers_all_documents(spark, written):
    layout = read_layout(str(written))
    sequences = np.frombuffer(b"".join(read_shard_bytes(written)), "<u2").reshape(
        -1, 32
    )
    token_stream = (
        sequences[layout.permutation.forward(np.arange(len(sequences)))]
        .ravel()
        .tolist()
    )
    doc_index = spark.read.parquet(f"{written}/documents").collect()
    assert_rows(
        [
            (doc.doc_id, token_stream[doc.start : doc.start + doc.doc_tokens])
            for doc in doc_index
        ],
        [(doc_id, [*library_encoder(TOKENIZER)(text), END]) for doc_id, text in ROWS],
    )
    assert sum(doc.doc_tokens for doc in doc_index) == layout.tokens
    assert token_stream[layout.tokens :] == [END] * (-layout.tokens % 32)


def test_manifest_describes_fixed_size_shards(spark, written):
    shard_contents = read_shard_bytes(written)
    assert len(shard_contents) > 3 and {
        len(content) for content in shard_contents[:-1]
    } == {50 * 64}
    expected = [
        (
            shard,
            50 * shard,
            len(content) // 64,
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        for shard, content in enumerate(shard_contents)
    ]
    assert_rows(spark.read.parquet(f"{written}/manifest"), expected)
    assert not list(written.glob("_attempt*"))


@pytest.mark.parametrize("slot", [0, 49, 50, 123, 10**6])
def test_reading_resumes_at_any_slot(spark, written, slot):
    expected_bytes = b"".join(read_shard_bytes(written))[64 * slot :]
    assert (
        b"".join(ids.tobytes() for ids in read_slots(str(written), slot))
        == expected_bytes
    )
    rows = sorted(scan_training_order(spark, str(written), slot).collect())
    assert b"".join(row.ids for row in rows) == expected_bytes
    assert [row.slot for row in rows] == list(range(slot, slot + len(rows)))


def test_order_depends_only_on_permutation_key(spark, written, tmp_path):
    write(table(spark, ROWS[::-1], parts=7), tmp_path / "again", passes=1)
    write(table(spark, ROWS), tmp_path / "other", key="second", passes=1)
    assert read_shard_bytes(tmp_path / "again") == read_shard_bytes(written)
    assert read_shard_bytes(tmp_path / "other") != read_shard_bytes(written)


def test_write_raises_if_output_exists(spark, written):
    with pytest.raises(FileExistsError):
        write(table(spark, []), written)


def test_empty_input_writes_layout_without_shards(spark, tmp_path):
    assert write(table(spark, []), tmp_path).shards == 0
    assert (
        scan_training_order(spark, str(tmp_path)).collect()
        == read_shard_bytes(tmp_path)
        == []
    )


def test_training_order_query_lists_each_sequence_once(spark, data_dir):
    result = queries.training_order(spark, data_dir).toArrow().to_pydict()
    total_tokens = sum(
        len(library_encoder(TOKENIZER)(doc["text"])) + 1 for doc in read_rows(data_dir)
    )
    assert sum(result["n_tokens"]) == total_tokens
    assert (
        sorted(result["slot"])
        == sorted(result["sequence_id"])
        == list(range(-(-total_tokens // 2048)))
    )

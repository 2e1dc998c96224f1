import random
import re

import pytest

from hooplake.llm import queries
from hooplake.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, final_plan

ITEMS_SCHEMA = "item_id LONG, text STRING"


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def expected_overlap(text, items, width):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        for ngram in (
            item_words[i : i + width]
            for i in range(max(len(item_words) - width + 1, bool(item_words)))
        ):
            for i in range(len(words)):
                if words[i : i + len(ngram)] == ngram:
                    hit_positions.update(range(i, i + len(ngram)))
                    matched_ids.add(item_id)
    spans = zip(
        sorted(hit_positions - {i + 1 for i in hit_positions}),
        sorted({i + 1 for i in hit_positions} - hit_positions),
    )
    spans = [{"first": start, "end": end} for start, end in spans]
    return (
        len(words),
        spans,
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2_000])
def test_contamination_matches_brute_force_search(spark, broadcast_bytes):
    rng = random.Random(1)

    def generate_text(num_words):
        words = rng.choices(["a", "B", "b", "é", "É", "c9", "Éa"], k=num_words)
        return "".join(word + rng.choice([" ", "_", "--", "\n", "'"]) for word in words)

    items = [(n, generate_text(rng.randint(3, 8))) for n in range(14)]
    items += [(None, "gaps"), (20, None), (21, "?!"), (22, "it's"), (22, "ß"), items[0]]
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(rng.randint(0, 60)) for _ in range(80))]
        )
    )
    docs += [(None, "GAPS"), (4, "a second text of 4, with gaps")]
    result = find_contamination(
        with_conflicting_columns(table(spark, docs + docs[:20]), "items"),
        with_conflicting_columns(table(spark, items, ITEMS_SCHEMA)),
        window_words=4,
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows(
        result.drop("text_hash"),
        [(doc_id, *expected_overlap(text, items, 4)) for doc_id, text in docs],
    )


def test_detects_ten_word_overlap_but_not_nine_at_end_of_long_text(spark):
    item_words = [f"q{n}" for n in range(30)]
    docs = [
        (count, f"{random_text(1, 200_000)} {' '.join(item_words[5 : 5 + count])}")
        for count in (9, 10)
    ]
    result = find_contamination(
        table(spark, docs), table(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA)
    )
    assert_rows(
        result.select("doc_id", "n_words", "n_hit"),
        [(9, 200_009, 0), (10, 200_010, 10)],
    )


def test_removes_contaminated_documents_or_spans(spark):
    cases = [
        (
            1,
            "Keep É. Red, GREEN blue! Keep\nthis; red green blue",
            "Keep É. Keep\nthis; ",
        ),
        (1, "red green. Clean!", "red green. Clean!"),
        (2, "(red green blue) red green blue, end.", "(end."),
        (None, "red green blue", ""),
        (None, "red green blue", ""),
        (3, None, None),
        (3, None, None),
    ]
    docs = with_conflicting_columns(table(spark, [case[:2] for case in cases]))
    items = table(spark, [(1, "red green blue")], ITEMS_SCHEMA)
    without_spans = decontaminate(docs, items, remove="spans")
    without_documents = decontaminate(docs, items)
    assert without_spans.columns == without_documents.columns == docs.columns
    assert_rows(
        without_spans.select("doc_id", "text"),
        [(doc_id, cleaned) for doc_id, _, cleaned in cases],
    )
    uncontaminated = [
        (doc_id, text) for doc_id, text, cleaned in cases if text == cleaned
    ]
    assert_rows(without_documents.select("doc_id", "text"), uncontaminated)


def test_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert_rows(
        decontaminate(table(spark, [(1, "a")]), table(spark, [], ITEMS_SCHEMA)),
        [(1, "a")],
    )


def test_query_matches_sql_and_uses_no_python_udfs(spark, data_dir):
    result = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(result, data_dir, queries.BENCHMARK_OVERLAP_SQL)
    plan = final_plan(result)
    assert not re.search("Python|Pandas|Arrow|SortMergeJoin", plan)
    codegen_stages = re.findall(r"(\*\(\d+\) )?(?:Generate|BroadcastHashJoin)", plan)
    assert (
        len(codegen_stages) == 4
        and len(set(codegen_stages)) == 1
        and all(codegen_stages)
    )

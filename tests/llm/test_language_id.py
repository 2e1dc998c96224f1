import random

import pytest

from hooplake.llm import language_id, queries
from hooplake.llm.language_id import (
    drop_rejected,
    identify_language,
    train_dictionaries,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, table, with_conflicting_columns
from tests.support import assert_rows, executed_plan

LABELLED_SCHEMA = "text STRING, lang STRING"
# Three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to na ni mo ra shi",
    "or": "orn ald eth ung ist ver dra gol wyn",
    "жи": "жи ло ва ст ни ко пре да",
}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


TRAINING_ROWS = [
    (generate_text(language, 300, seed), language)
    for count, language in zip((30, 40, 20), SYLLABLES)
    for seed in range(1, count)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def test_training_ignores_row_order_duplicates_and_unusable_rows(spark, dictionaries):
    assert list(dictionaries) == ["or", "ka", "жи"]
    rows = [
        *TRAINING_ROWS[::-1],
        *TRAINING_ROWS,
        (None, "xx"),
        ("", "xx"),
        ("123", "xx"),
        ("text", None),
    ]
    assert (
        train_dictionaries(
            with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA, 7))
        )
        == dictionaries
    )


def test_training_limits_dictionary_size_and_language_count(spark, monkeypatch):
    labelled = table(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    assert (
        max(map(len, train_dictionaries(labelled, dictionary_bytes=2_000).values()))
        <= 2_000
    )
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(labelled)


def test_classifies_full_text_and_rejects_low_confidence_predictions(
    spark, dictionaries
):
    mixed_language_text = generate_text("ka", 5_000) + " " + generate_text("жи", 60_000)
    cases = [
        *((generate_text(language, 25), language, False) for language in SYLLABLES),
        (generate_text("ka", 25).upper().replace(" ", "!!\n"), "ka", False),
        (mixed_language_text, "жи", False),
        ("q", "or", True),
        ("q", "or", True),
        *((text, "und", True) for text in (None, "", " \n", "123 ²½ ?! 😀")),
    ]
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text, *_ in cases]), "score", "rejected"
    )
    result = identify_language(docs, dictionaries)
    assert_rows(result.select("text", "lang_pred", "rejected"), cases)
    accepted = drop_rejected(docs, dictionaries)
    assert_rows(
        accepted.select("text", "score"),
        [(case[0], "clash") for case in cases if not case[2]],
    )


def test_rejects_unknown_language(spark, dictionaries):
    rng = random.Random(0)
    greek = " ".join("".join(rng.choices("αβγδεζηθικλμ", k=5)) for _ in range(300))
    assert drop_rejected(table(spark, [(1, greek)]), dictionaries).count() == 0


def test_handles_edge_case_texts_and_degenerate_models(spark, dictionaries):
    docs = table(spark, enumerate(EDGE_CASE_TEXTS))
    assert all(
        0 <= row.score <= 1 for row in identify_language(docs, dictionaries).collect()
    )
    assert identify_language(table(spark, []), dictionaries).collect() == []
    empty_model = train_dictionaries(table(spark, [], LABELLED_SCHEMA))
    assert {
        row.lang_pred for row in identify_language(docs, empty_model).collect()
    } == {"und"}
    single_language_model = train_dictionaries(
        table(spark, [("a", "xx")], LABELLED_SCHEMA)
    )
    predictions = {
        row[2:4] for row in identify_language(docs, single_language_model).collect()
    }
    assert predictions == {("und", 0), ("xx", 1)}


def test_query_is_accurate_on_held_out_documents_and_does_not_shuffle(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir)
    assert "Exchange" not in executed_plan(predictions)
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(data_dir)}
    rows = predictions.collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.15 < len(held_out) / len(rows) < 0.25
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)

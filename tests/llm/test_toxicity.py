"""Tests for the toxicity classifier. All toxic words are made up."""

import random

import pytest

from platbook.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
)

INSULTS = ["grob", "snarfwit", "blatherskite", "zog", "muckle", "drivelhead"]
LABEL_SCHEMA = "doc_id long, toxic int"


def document(number: int) -> str:
    """Generate a synthetic document that is toxic if ``number`` is a multiple of five."""
    rng = random.Random(number)
    words = random_words(rng.choice([20, 100, 400]), number)
    for _ in range(2 + len(words) // 100 if number % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            *((doc_id, document(doc_id)) for doc_id in range(400)),
            (400, None),
            (None, "x"),
        ],
    )
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(401)),
        (3, None),
        (5, 1),
        (None, 1),
        (999, 1),
    ]
    return with_conflicting_columns(docs), with_conflicting_columns(
        table(spark, LABEL_SCHEMA, labels)
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def score_texts(spark, model, texts) -> list[float]:
    scored = table(spark, DOCUMENT_SCHEMA, enumerate(texts)).select(
        "doc_id", toxicity_score("text", model)
    )
    return [score for _, score in sorted(scored.collect())]


def test_classifies_held_out_documents(spark, model):
    held_out_ids = range(1000, 1300)
    predicted = [
        score >= 0.5 for score in score_texts(spark, model, map(document, held_out_ids))
    ]
    assert (
        sum(
            toxic == (doc_id % 5 == 0) for doc_id, toxic in zip(held_out_ids, predicted)
        )
        >= 298
    )


def test_detects_toxicity_in_spelling_variants_and_at_end_of_long_text(spark, model):
    benign_text = random_text(200_000, 1)
    texts = [
        benign_text,
        f"{benign_text} {' '.join(INSULTS)}",
        "You SNARFWITS, you blatherskites! Grob?",
        None,
        "",
        " \n",
    ]
    scores = score_texts(spark, model, texts)
    assert [score >= 0.5 for score in scores] == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    assert scores[3] == scores[4] > 0


def test_model_is_independent_of_partitioning(training, model):
    assert fit_toxicity(*(df.repartition(7) for df in training)) == model


def test_duplicated_toxic_document_does_not_make_benign_words_toxic(spark, training):
    docs = training[0].select("doc_id", "text")
    labels = training[1].select("doc_id", "toxic")
    duplicates = table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, f"gardens tulips {document(0)}") for doc_id in range(500, 540)],
    )
    model = fit_toxicity(
        docs.union(duplicates), labels.union(duplicates.selectExpr("doc_id", "1"))
    )
    assert score_texts(spark, model, ["gardens tulips"])[0] < 0.5


def test_learns_stem_only_from_variants_in_multiple_documents(spark, training):
    docs = training[0].select("doc_id", "text")
    labels = training[1].select("doc_id", "toxic")
    texts = [
        f"{random_text(40, doc_id)} "
        + " ".join(f"quabb{doc_id}{suffix}" for suffix in "aeiou")
        for doc_id in range(500, 504)
    ]
    texts.append(
        f"{document(505)} " + " ".join(f"tulip{suffix}" for suffix in range(30))
    )
    extra_docs = table(spark, DOCUMENT_SCHEMA, enumerate(texts, 500))
    model = fit_toxicity(
        docs.union(extra_docs), labels.union(extra_docs.selectExpr("doc_id", "1"))
    )
    toxic_score, benign_score = score_texts(
        spark,
        model,
        ["quabbish quabbers quabbing quabbed", "tulips tulipe tulip1 tulip2"],
    )
    assert benign_score < 0.5 <= toxic_score


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    rows = [
        (1, document(1001)),
        (1, document(1001)),
        (2, document(1005)),
        (3, None),
        (None, ""),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    assert (
        drop_toxic(docs, model).collect()
        == docs.filter("doc_id is distinct from 2").collect()
    )
    assert drop_toxic(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("known", ["false", "toxic = 0"])
def test_scores_are_near_zero_without_toxic_training_examples(spark, training, known):
    model = fit_toxicity(training[0], training[1].filter(known))
    assert max(score_texts(spark, model, [document(0), None])) < 0.01

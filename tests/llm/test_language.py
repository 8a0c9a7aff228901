import random
import zlib

from gridbook.llm import queries
from gridbook.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.building import read_rows
from tests.comparing import as_rows, assert_same_rows

# Synthetic syllables keyed by language code. The three related languages differ in only a few syllables.
SYLLABLES = {
    "da": "en er de og til ikke af øj",
    "nb": "en er de og til ikke av øy",
    "sv": "en er de och til inte av öj",
    "ru": "на то ко ни ст ый",
    "xx": "ka ri 語 の zu",
}


def generate_sentence(language, seed, length=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(length)
    )


LABELLED_DOCS = [
    (doc_id, generate_sentence(language, doc_id), language)
    for doc_id, language in enumerate([*SYLLABLES] * 40)
]


def test_held_out_accuracy(spark, training_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(training_dir, "documents")
    }
    rows = as_rows(queries.document_languages(spark, training_dir))
    assert len(rows) == len(labels) and all(0 <= score <= 1 for *_, score in rows)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, _ in rows
        if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_distinguishes_languages_within_a_family(documents):
    model = fit_language_model(documents(LABELLED_DOCS), max_training_rows=150)
    assert {
        family: classifier.labels for family, classifier in model.within.items()
    } == {
        "germanic": ["da", "nb", "sv"],
        "slavic": ["ru"],
        "xx": ["xx"],
    }
    unseen = [
        (doc_id, generate_sentence(language, 999 + doc_id), language)
        for doc_id, language in enumerate([*SYLLABLES] * 10)
    ]
    misleading_prefix_doc = (
        99,
        f"{generate_sentence('xx', 0, 2000)} {generate_sentence('sv', 0, 100_000)}",
        "sv",
    )
    predictions_df = identify_languages(
        documents([*unseen, misleading_prefix_doc]), model
    )
    assert (
        predictions_df.filter(
            "lang_pred = lang and row = 'row' and score > 0.4"
        ).count()
        == 51
    )

    docs_df = documents([unseen[0], (1, None), (2, "12 + 3")])
    assert_same_rows(
        filter_by_language_score(docs_df, model, 0.4), docs_df.filter("doc_id = 0")
    )


def test_handles_edge_cases_without_label_leakage(spark, corpus_dir):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    masked = [
        (doc_id, text, "hidden" if is_held_out(doc_id) else language)
        for doc_id, text, language in LABELLED_DOCS
    ]
    edge_cases = [
        (1000, None, "da"),
        (1001, "", "da"),
        (1002, "12 ?!  €", "da"),
        (None, generate_sentence("ru", 1), "no id"),
    ]
    duplicates = [(1003, generate_sentence("ru", 1), None)] * 2
    rows = as_rows(
        queries.document_languages(spark, corpus_dir(masked + edge_cases + duplicates))
    )
    predictions = {doc_id: prediction for doc_id, _, *prediction in rows}
    assert (
        len(rows) == 206
        and predictions[None] == predictions[1003]
        and predictions[1003][0] == "ru"
    )
    assert predictions[1000] == predictions[1001] == predictions[1002] == ["und", 0.0]
    assert all(
        predictions[doc_id][0] == language for doc_id, _, language in LABELLED_DOCS
    )


def test_filtering_unlabelled_corpus_drops_only_texts_without_letters(documents):
    docs_df = documents(
        [
            (1, generate_sentence("da", 1)),
            (2, generate_sentence("ru", 2)),
            (3, "12 + 3"),
            (4, None),
        ]
    )
    assert_same_rows(
        filter_by_language_score(docs_df, fit_language_model(docs_df), 0.55),
        docs_df.filter("doc_id < 3"),
    )


def test_no_training_data(spark, corpus_dir):
    assert queries.document_languages(spark, corpus_dir([])).count() == 0
    assert as_rows(
        queries.document_languages(spark, corpus_dir([(1, "no label")]))
    ) == [(1, False, "und", 0.0)]

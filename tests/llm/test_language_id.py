import base64
import math
import random
import string

import pytest
from pyspark.sql import functions as F

from corate.llm import language_id, queries
from corate.llm.corpus import read_corpus_table
from corate.sources.tables import create_small_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import rows

REFERENCE_TEXTS = {
    "en": "the cat sat on the mat and the dog lay by the door while it was raining",
    "de": "die katze saß auf der matte und der hund lag an der tür während es regnete",
}


def create_labelled_df(spark, examples):
    return with_conflicting_columns(
        create_small_df(spark, examples, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(5, None, "fr"), (6, "123", "fr"), (7, "sin etiqueta", None)]
    examples = [(None, text, lang) for lang, text in REFERENCE_TEXTS.items()] * 2
    return language_id.learn_languages(
        create_labelled_df(spark, examples + invalid_examples)
    )


def test_predicts_languages_of_held_out_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    predictions_df = queries.language_predictions(spark, sample_dir).join(
        docs, "doc_id"
    )
    assert predictions_df.where("score between 0 and 1").count() == docs.count()
    assert (
        predictions_df.where("held_out")
        .agg(F.avg(F.expr("int(lang = lang_pred)")))
        .first()[0]
        >= 0.95
    )


@pytest.mark.parametrize(
    "text", ["the dog sat by the mat", "der hund saß an der tür", "xyz the", "q"]
)
def test_bits_per_byte_matches_reference_greedy_parse(spark, model, text):
    def bits_per_byte(reference: bytes) -> float:
        phrase, n_phrases = b"", 0.5
        for byte in text.encode():
            phrase += bytes([byte])
            if phrase not in reference:
                phrase, n_phrases = b"", n_phrases + 1
        return n_phrases * (math.log2(len(reference)) + 8) / len(text.encode())

    bits, lang = min(
        (bits_per_byte(reference.encode()), lang)
        for lang, reference in REFERENCE_TEXTS.items()
    )
    result_df = language_id.identify_languages(
        create_documents_df(spark, [(1, "... " + text.title().replace(" ", ", "))]),
        model,
    )
    assert rows(result_df, "lang_pred", "bits_per_byte") == [
        (lang, pytest.approx(bits))
    ]


def test_returns_prediction_for_every_edge_case_row(spark, model):
    docs = create_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "the cat"),
            (20, "die Katze"),
            (20, "die Katze"),
        ],
    )
    actual = rows(
        language_id.identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row for row in actual if row[1] == "und"] == [
        (n, "und", 0.0) for n in (0, 1, 2, 4)
    ]
    assert [row[:2] for row in actual[len(EDGE_CASE_TEXTS) :]] == [
        (20, "de"),
        (20, "de"),
        (None, "en"),
    ]


def test_prediction_uses_full_text(spark, model):
    text = REFERENCE_TEXTS["en"] * 100 + REFERENCE_TEXTS["de"] * 300
    assert rows(
        language_id.identify_languages(create_documents_df(spark, [(1, text)]), model),
        "lang_pred",
    ) == [("de",)]


def test_filter_drops_unknown_and_unrequested_languages(spark, model):
    docs = create_documents_df(
        spark,
        enumerate(
            ["the cat sat", "die katze saß", "кошка сидела на ковре", "123", None]
        ),
    )
    assert language_id.keep_known_languages(docs, model).columns == docs.columns
    assert rows(language_id.keep_known_languages(docs, model), "doc_id") == [(0,), (1,)]
    assert rows(language_id.keep_known_languages(docs, model, ["de"]), "doc_id") == [
        (1,)
    ]


def test_filter_drops_gibberish_and_unknown_languages_in_known_script(
    spark, sample_dir, sample_texts
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    rng = random.Random(0)
    sample_model = language_id.learn_languages(docs)
    # The gibberish and the Finnish and Indonesian sentences are synthetic test data.
    unknown_texts = [
        "".join(rng.choices(string.ascii_lowercase + "    ", k=300)),
        base64.b64encode(rng.randbytes(300)).decode(),
        "Eilen satoi koko päivän, joten jäimme kotiin lukemaan kirjoja ja juomaan kahvia ystävien kanssa. "
        * 8,
        "Kemarin hujan turun sepanjang hari, jadi kami tinggal di rumah untuk membaca buku dan minum kopi. "
        * 8,
    ]
    assert (
        rows(
            language_id.keep_known_languages(
                create_documents_df(spark, enumerate(unknown_texts)), sample_model
            ),
            "doc_id",
        )
        == []
    )
    assert language_id.keep_known_languages(docs, sample_model).count() == len(
        sample_texts
    )
    prefixes_df = create_documents_df(
        spark,
        [(doc_id, " ".join(text.split()[:4])) for doc_id, text in sample_texts.items()],
    )
    assert language_id.keep_known_languages(prefixes_df, sample_model).count() == len(
        sample_texts
    )


def test_empty_tables(spark, model):
    empty_model = language_id.learn_languages(create_labelled_df(spark, []))
    docs = create_documents_df(spark, [(1, "the cat"), (2, "?")])
    assert rows(language_id.identify_languages(docs, empty_model), "lang_pred") == [
        ("und",),
        ("und",),
    ]
    assert rows(language_id.keep_known_languages(docs, empty_model), "doc_id") == [(1,)]
    assert language_id.identify_languages(
        create_documents_df(spark, []), model
    ).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        language_id.learn_languages(
            create_labelled_df(spark, [(n, "text", str(n)) for n in range(3)]),
            reference_bytes=16 << 20,
        )

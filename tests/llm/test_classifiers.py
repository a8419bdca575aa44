"""Tests for the quality, toxicity and language classifiers on held-out texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    documents,
    create_df,
    generate_words,
    add_null_and_duplicate_ids,
)
from tripmart.llm import jobs
from tripmart.llm.ftrl import Ftrl
from tripmart.llm.language import drop_rejected, train_language_id
from tripmart.llm.quality import train_quality
from tripmart.llm.toxicity import ToxicitySettings, train_toxicity
from tripmart.llm.training import SampleLimits, draw_training_sample

# Three synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "aeiostnrl", "bb": "aeiouäökzg", "cc": "абвгдеиоу"}


def labels(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def train_model(spark, train, examples, *settings):
    texts, targets = zip(*examples)
    return train(
        documents(spark, enumerate(texts)), labels(spark, enumerate(targets)), *settings
    )


def generate_text_with_terms(rng, num_words, *terms):
    words = [*generate_words(rng, num_words, "aeiost"), *terms]
    rng.shuffle(words)
    return " ".join(words)


def get_held_out_rows(spark, data_dir, job, table):
    result = job(spark, data_dir).toPandas()
    assert len(result) == jobs.read_table(spark, data_dir).count()
    assert result["score"].between(0, 1).all()
    return result[result["held_out"]].merge(
        jobs.read_table(spark, data_dir, table).toPandas()
    )


def test_quality_accuracy_on_held_out_documents(spark, medium_dir):
    rows = get_held_out_rows(spark, medium_dir, jobs.quality_scores, "labels")
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows["doc_id"])
    assert (rows["predicted"] == rows["quality"]).mean() >= 0.97


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    rows = get_held_out_rows(spark, large_dir, jobs.toxicity_scores, "labels")
    # Some low-quality texts are labelled toxic but contain no insult, so no model can detect them.
    assert rows.query("toxic == 1 and quality == 1")["predicted"].mean() >= 0.95
    assert rows.query("toxic == 0")["predicted"].mean() <= 0.005


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    rows = get_held_out_rows(spark, medium_dir, jobs.document_languages, "documents")
    assert (rows["lang_pred"] == rows["lang"]).mean() >= 0.98
    assert rows["rejected"].mean() <= 0.01


@pytest.mark.parametrize(
    "job", [jobs.quality_scores, jobs.toxicity_scores, jobs.document_languages]
)
def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path, job):
    before = job(spark, small_dir).collect()
    is_held_out = F.col("doc_id").isin([row.doc_id for row in before if row.held_out])
    for table, columns in {
        "documents": ["lang"],
        "labels": ["quality", "toxic"],
    }.items():
        corrupted_df = jobs.read_table(spark, small_dir, table)
        for name in columns:
            wrong_label = F.lit("xx") if name == "lang" else 1 - F.col(name)
            corrupted_df = corrupted_df.withColumn(
                name, F.when(is_held_out, wrong_label).otherwise(F.col(name))
            )
        corrupted_df.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    after = collect_by_id(job(spark, str(tmp_path)), "score")
    assert [after[row.doc_id][0] for row in before] == pytest.approx(
        [row.score for row in before]
    )


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_scores_every_edge_case_row(spark, train):
    rng = random.Random(0)
    examples = [
        (generate_text_with_terms(rng, 30, *["zzz"] * label), label)
        for label in [0, 1] * 30
    ]
    model = train_model(spark, train, examples)
    rows = add_null_and_duplicate_ids(
        {
            1: "a",
            2: None,
            3: "",
            4: " \n",
            5: "?!",
            6: generate_text_with_terms(rng, 400_000),
        }
    )
    scored = documents(spark, rows).select("doc_id", model.score()).collect()
    scores = dict(scored)
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[2]
        == scores[3]
        == scores[4]
        == pytest.approx(1 / (1 + np.exp(-model.intercept)))
    )
    assert documents(spark, []).select(model.score()).collect() == []


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_score_defaults_to_half_without_valid_labels(spark, train):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = train(docs, labels(spark, [(1, None), (2, 5), (3, 1)]))
    assert dict(docs.select("doc_id", model.score()).collect()) == {1: 0.5, 2: 0.5}


def test_sample_respects_limits_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [(0, "x" * 500), *((doc_id, "0123456789") for doc_id in range(1, 30))]
    )
    noisy_labels = labels(
        spark, [(0, 1), (1, 0), (1, 1), (2, None), (3, 1), (3, 1), (4, None), (4, 0)]
    )
    assert collect_by_id(
        draw_training_sample(docs, noisy_labels, SampleLimits(9, 99)), "label"
    ) == {3: (1,), 4: (0,)}
    complete_labels = labels(spark, [(doc_id, 1) for doc_id in range(30)])
    assert (
        draw_training_sample(docs, complete_labels, SampleLimits(7, 400)).count() == 7
    )
    assert (
        draw_training_sample(docs, complete_labels, SampleLimits(20, 55)).count() == 5
    )


def test_ftrl_weight_stays_zero_until_gradients_exceed_l1():
    optimizer = Ftrl(2, rate=1.0, smoothing=1.0, l1=1.0, l2=0.0)
    feature_indices = np.arange(2)
    optimizer.update(feature_indices, optimizer.weights(), np.array([0.5, -3.0]))
    assert optimizer.weights().tolist() == [0.0, 0.5]


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    # Synthetic XOR data: each word is toxic with one group and harmless with the other.
    cases = [("grub", "hillfolk", 1), ("newt", "seafolk", 1)]
    cases += [("grub", "seafolk", 0), ("newt", "hillfolk", 0)]
    rng = random.Random(0)
    examples = [
        (generate_text_with_terms(rng, 8, word, group), label)
        for word, group, label in cases * 600
    ]
    held_out_texts, targets = zip(*examples[2000:])

    def compute_accuracy(settings):
        model = train_model(spark, train_toxicity, examples[:2000], settings)
        return np.mean(
            (model.probabilities(pa.array(held_out_texts)) >= 0.5) == targets
        )

    assert compute_accuracy(ToxicitySettings()) >= 0.95
    assert compute_accuracy(ToxicitySettings(rank=0)) <= 0.65


def test_long_text_is_toxic_only_when_it_contains_an_insult(spark):
    # "Grub" is a made-up insult.
    rng = random.Random(0)
    targets = [1, 0, 0, 0, 0, 0, 0, 0] * 100
    examples = [
        (generate_text_with_terms(rng, 80, *["grub"] * label), label)
        for label in targets
    ]
    long_text = generate_text_with_terms(rng, 20_000)
    model = train_model(spark, train_toxicity, examples)
    scores = model.probabilities(pa.array([long_text, long_text + " Grub!"]))
    assert scores[0] < 0.5 < scores[1]


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(0)
    rows = [
        (" ".join(generate_words(rng, 60, ALPHABETS[lang])), lang)
        for lang in [*ALPHABETS] * 300
    ]
    rows += [(None, "aa"), ("123", "digits"), ("abc", None)]
    rows_with_ids = ((doc_id, *row) for doc_id, row in enumerate(rows))
    return train_language_id(documents(spark, rows_with_ids, "text", "lang"))


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, language_model):
    rng = random.Random(1)
    mostly_cc = generate_words(rng, 2000, ALPHABETS["aa"]) + generate_words(
        rng, 200_000, ALPHABETS["cc"]
    )
    texts = {
        1: "kzög äzu gök",
        2: " ".join(mostly_cc),
        3: "語 日本 " * 50,
        4: None,
        5: "",
        6: "1 + 2",
    }
    docs = documents(spark, [*texts.items(), (1, texts[1]), (None, texts[1])])
    predictions = dict(docs.select("doc_id", language_model.identify()).collect())
    assert [predictions[doc_id].lang_pred for doc_id in (1, 2)] == ["bb", "cc"]
    assert predictions[3].lang_pred in ALPHABETS and predictions[3].rejected
    assert predictions[4] == predictions[5] == predictions[6] == ("und", 0.0, True)
    accepted_df = drop_rejected(docs, language_model)
    assert accepted_df.dtypes == docs.dtypes
    assert sorted(row.doc_id or 0 for row in accepted_df.collect()) == [0, 1, 1, 2]


def test_confidence_is_calibrated_on_single_words(language_model):
    rng = random.Random(2)
    targets = np.arange(3000) % 2
    words = [
        generate_words(rng, 1, ALPHABETS[language_model.languages[target]])[0]
        for target in targets
    ]
    probabilities = language_model.probabilities(pa.array(words))
    accuracy = np.mean(probabilities.argmax(axis=1) == targets)
    assert probabilities.max(axis=1).mean() == pytest.approx(accuracy, abs=0.04)


def test_language_is_undetermined_without_labels(spark):
    model = train_language_id(documents(spark, [], "text", "lang"))
    assert documents(spark, [(1, "abc")]).select(model.identify()).first()[0] == (
        "und",
        0.0,
        True,
    )

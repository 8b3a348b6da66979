"""Test the classifiers on held-out text. The languages and insults are synthetic."""

import random

import numpy as np
import pytest

from scorebook.llm.language_id import (
    fit_language_model,
    fit_mixtures,
    identify_languages,
)
from scorebook.llm.quality import fit_quality_model, score_quality
from scorebook.llm.steps import bounded_sample
from scorebook.llm.toxicity import fit_toxicity_model, score_toxicity
from scorebook.session import create_local_df
from tests.llm.corpus import create_documents_df, generate_prose, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows

INSULTS = ("grubnik", "snarfle", "wazzock", "blörp")
LANGUAGES = {
    "aa": ("ta", "ri", "mon", "el"),
    "bb": ("sch", "ung", "ö", "ver"),
    "cc": ("да", "ни", "ко", "вет"),
}
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(rng: random.Random) -> str:
    return (
        f"{rng.choice(INSULTS)} ta {rng.choice(INSULTS).upper()}, {rng.choice(INSULTS)}"
    )


def generate_junk_text(rng: random.Random) -> str:
    words = generate_prose(rng, rng.randint(40, 200)).split()
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            f"{words[1]} " * 90,
            "### ".join(words),
        ]
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_prose(rng, 60)} {generate_toxic_text(rng) * (n % 5 == 0)} {generate_prose(rng, 60)}"
        for n in range(400)
    ]
    # Many near-duplicates of one toxic text must not cause its harmless words to be learned as toxic.
    texts += [f"harmless {generate_toxic_text(rng)} {n}" for n in range(20)] + [
        "harmless words",
        "harmless too",
    ]
    labels = [
        (n, int(any(insult in text for insult in INSULTS)))
        for n, text in enumerate(texts)
    ]
    labels += [(None, 1), (1, None), (0, 0), (5, 1), (len(texts), 0), (9999, 1)]
    return fit_toxicity_model(
        create_documents_df(spark, with_edge_case_rows(texts), "toxic"),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


def test_detects_all_toxic_passages_regardless_of_text_length(
    spark, toxicity_model, chance
):
    first_passage = generate_toxic_text(chance)
    last_passage = generate_toxic_text(chance)
    toxic_texts = [
        f"Déjà vu. {first_passage} {generate_prose(chance, 30_000)} {last_passage}",
        f"{generate_prose(chance, 50)} {first_passage}",
    ]
    clean_texts = [
        generate_prose(chance, 30_000),
        generate_prose(chance, 50),
        "harmless harmless ta",
    ]
    scored_rows = (
        score_toxicity(
            create_documents_df(spark, enumerate(toxic_texts + clean_texts)),
            toxicity_model,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score > 0.5 for row in scored_rows] == [True, True, False, False, False]
    detected_passages = [
        [row.text[passage.start : passage.end] for passage in row.passages]
        for row in scored_rows
    ]
    assert detected_passages == [
        [first_passage, last_passage],
        [first_passage],
        [],
        [],
        [],
    ]
    assert scored_rows[0].passages[0].e_value > 100 * scored_rows[1].passages[0].e_value


def test_detects_unseen_inflections_of_toxic_words(spark, toxicity_model, chance):
    docs_df = create_documents_df(
        spark, [(1, f"{generate_prose(chance, 50)} grubniks wazzockish")]
    )
    assert score_toxicity(docs_df, toxicity_model).first().score > 0.5


def test_edge_case_rows_are_not_toxic(spark, toxicity_model):
    rows = with_edge_case_rows([])
    scored_rows = score_toxicity(
        create_documents_df(spark, rows, "score", "passages"), toxicity_model
    ).collect()
    assert_same_rows(
        [(*row[:2], 0 <= row.score < 0.5, row.passages) for row in scored_rows],
        [(*r, True, []) for r in rows],
    )


def test_toxicity_model_without_training_data_predicts_non_toxic(spark, chance):
    model = fit_toxicity_model(
        create_documents_df(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(
            create_documents_df(spark, [(1, generate_toxic_text(chance))]), model
        )
        .first()
        .score
        < 0.5
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(2)
    rows = [
        (generate_prose(rng, 80, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for _ in range(20)
    ]
    rows += [
        (None, "aa"),
        ("", "bb"),
        ("123", "only digits"),
        ("unlabelled text", None),
    ]
    return fit_language_model(create_local_df(spark, rows, "text string, lang string"))


def test_identifies_languages_and_proportions_in_mixed_text(
    spark, language_model, chance
):
    mixtures = [
        {"aa": 100},
        {"bb": 3},
        {"cc": 20_000},
        {"bb": 70, "aa": 30},
        {"cc": 100, "aa": 60, "bb": 40},
    ]
    texts = [
        " ".join(
            generate_prose(chance, num_words, LANGUAGES[lang])
            for lang, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    predictions = (
        identify_languages(create_documents_df(spark, enumerate(texts)), language_model)
        .orderBy("doc_id")
        .collect()
    )
    for row, mixture in zip(predictions, mixtures, strict=True):
        assert [component.lang for component in row.languages] == list(mixture)
        assert dict(row.languages) == pytest.approx(
            {k: n / sum(mixture.values()) for k, n in mixture.items()}, abs=0.02
        )
        assert (row.lang_pred, row.score) == row.languages[0]


def test_penalty_controls_whether_one_foreign_word_adds_a_language(
    spark, language_model, chance
):
    docs_df = create_documents_df(
        spark, [(1, f"{generate_prose(chance, 300, LANGUAGES['aa'])} verschung")]
    )
    language_counts = [
        len(identify_languages(docs_df, language_model, penalty).first().languages)
        for penalty in (1, 0.01)
    ]
    assert language_counts == [1, 2]


def test_only_texts_without_letters_are_undetermined(spark, language_model):
    assert language_model.languages == tuple(LANGUAGES)
    rows = with_edge_case_rows(["12 + 3 = 15", "— « » 🙂 ́", "漢"])
    predictions = identify_languages(
        create_documents_df(spark, rows, "score", "languages"), language_model
    ).collect()
    expected = [(*row, *[not any(map(str.isalpha, row[1] or ""))] * 2) for row in rows]
    assert_same_rows(
        [(*row[:2], row.lang_pred == "und", row.score == 0) for row in predictions],
        expected,
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_language_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(create_local_df(spark, [], "text string, lang string"))
    assert (
        identify_languages(create_documents_df(spark, [(1, "text")]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_em_converges_to_maximum_likelihood_proportions():
    likelihoods = np.random.default_rng(0).random((2, 50)) ** [[2], [4]]
    proportions, log_likelihood = fit_mixtures(
        likelihoods, np.ones(50), np.array([50]), np.ones((2, 1))
    )
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    assert (proportions[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_log_likelihoods.argmax()], grid_log_likelihoods.max()), abs=0.01
    )


@pytest.mark.parametrize("good_share", [0.3, 0.85])
def test_quality_model_learns_without_negative_labels(spark, chance, good_share):
    def generate_corpus(size):
        num_good = round(size * good_share)
        return [
            (
                generate_prose(chance, chance.randint(5, 200))
                if n < num_good
                else generate_junk_text(chance)
            )
            for n in range(size)
        ]

    trusted_df = create_local_df(
        spark, [(n,) for n in [*range(200), 0, None, 9999]], "doc_id bigint"
    )
    model = fit_quality_model(
        create_documents_df(spark, enumerate(generate_corpus(1500)), "digits"),
        trusted_df,
        max_examples=1000,
    )
    assert model.prior == pytest.approx(good_share, abs=0.05)

    scored_rows = score_quality(
        create_documents_df(spark, enumerate(generate_corpus(200))), model
    ).collect()
    assert (
        sum(
            (row.score >= 0.3) == (row.doc_id < 200 * good_share) for row in scored_rows
        )
        >= 194
    )
    scored_edge_cases = score_quality(
        create_documents_df(spark, with_edge_case_rows([]), "score"), model
    ).collect()
    assert len(scored_edge_cases) == len(with_edge_case_rows([]))
    assert all(
        0 <= row.score <= bool((row.text or "").strip()) for row in scored_edge_cases
    )


def test_quality_model_uses_all_unlabelled_documents_regardless_of_partitioning(
    spark, chance
):
    rows = list(
        enumerate(
            [generate_prose(chance, 80) for _ in range(500)]
            + [generate_junk_text(chance) for _ in range(300)]
        )
    )
    rows += [(None, rows[-1][1])] * 400
    trusted_df = create_local_df(spark, [(n,) for n in range(200)], "doc_id bigint")

    def fit(rows, num_partitions):
        return fit_quality_model(
            create_documents_df(spark, rows).repartition(num_partitions),
            trusted_df,
            share_documents=300,
        )

    model = fit(rows, 1)
    assert model.prior == pytest.approx(500 / 1200, abs=0.05)
    assert model.weights == pytest.approx(fit(rows[::-1], 5).weights, rel=1e-9)
    assert model.weights != pytest.approx(
        fit([*rows[:-1], (None, "1 22 333 " * 9)], 1).weights, rel=1e-9
    )
    holdout_df = create_documents_df(
        spark,
        enumerate(
            [generate_prose(chance, 80) for _ in range(50)]
            + [generate_junk_text(chance) for _ in range(50)]
        ),
    )
    assert (
        sum(
            (row.score >= 0.3) == (row.doc_id < 50)
            for row in score_quality(holdout_df, model).collect()
        )
        >= 97
    )


def test_quality_model_without_trusted_documents_accepts_non_empty_text(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_documents_df(spark, [])
    )
    assert collect_sorted_rows(
        score_quality(create_documents_df(spark, [(1, "text"), (2, None)]), model),
        "score",
    ) == [(0.0,), (1.0,)]
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        collect_sorted_rows(
            bounded_sample(spark.range(5000, numPartitions=n), ["id"], 300)
        )
        for n in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and 250 < len(single_partition_sample) <= 300
    )

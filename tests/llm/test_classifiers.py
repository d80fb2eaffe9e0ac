import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, lit, when
from xxhash import xxh3_64_intdigest

from slipcast.llm import jobs, quality
from slipcast.llm.learning import SparseRows, sample_ids, get_valid_labels, sigmoid
from slipcast.llm.quality import (
    FactorizationMachine,
    QualityModel,
    QualityTrainingConfig,
)
from slipcast.llm.toxicity import (
    N_BUCKETS,
    PREFIX_LENGTHS,
    ToxicityModel,
    risk_gradients,
    estimate_toxic_share,
)
from slipcast.sources.scratch import create_small_df
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    sorted_ids,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import roc_auc


def make_labels_df(spark, rows, label_col):
    return create_small_df(spark, rows, f"doc_id bigint, {label_col} int").withColumn(
        "label", lit("extra")
    )


def assert_scores_edge_cases(model, spark, empty_docs_df):
    scored = model.score(
        make_documents_df(spark, edge_case_rows()).withColumn(
            "kind", lit(None).cast("string")
        )
    ).collect()
    assert sorted_ids(scored) == sorted_ids(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (9001, 9002)}) == 1
    assert model.score(empty_docs_df.withColumn("kind", lit("a"))).collect() == []


def test_labels_are_cleaned_and_sampling_is_bounded_and_deterministic(spark):
    labels_df = make_labels_df(
        spark,
        [(1, 0), (1, 1), (2, None), (3, 0), (3, 0), (4, 7), (None, 1), (99, 1)],
        "toxic",
    )
    assert sorted(
        get_valid_labels(spark.range(10).toDF("doc_id"), labels_df, "toxic").collect()
    ) == [(1, 1), (3, 0)]
    ids_df = spark.range(5000).toDF("doc_id")
    sampled = sample_ids(ids_df, 40, "test").collect()
    assert (
        len(sampled) == 40
        and sampled == sample_ids(ids_df.repartition(3), 40, "test").collect()
    )


def test_factorization_machine_margins_and_gradients_match_pairwise_formula():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(5, 6)) * (rng.random((5, 6)) < 0.6)
    labels = np.array([0, 1, 1, 0, 1])
    sparse_rows = SparseRows.from_cells(5, *matrix.nonzero(), matrix[matrix != 0])
    model = FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 6, (3, 6))))

    def reference_margins():
        pair_weights = model.factors.T @ model.factors
        interactions = sum(
            pair_weights[i, j] * matrix[:, i] * matrix[:, j]
            for i, j in combinations(range(6), 2)
        )
        return model.bias + matrix @ model.weights + interactions

    def log_loss():
        return np.mean(
            np.logaddexp(0, reference_margins()) - labels * reference_margins()
        )

    assert model.margins(sparse_rows) == pytest.approx(reference_margins(), abs=1e-5)
    for param, gradient in zip(
        (model.bias, model.weights, model.factors), model.gradients(sparse_rows, labels)
    ):
        for index in np.ndindex(param.shape):
            loss_before = log_loss()
            param[index] += 1e-7
            assert (log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_quality_features_match_reference():
    def reference_features(value, tag):
        words = (value or "").split()
        row = np.zeros(quality.N_FEATURES)
        counts = Counter(
            xxh3_64_intdigest(word.encode()) % quality.WORD_BUCKETS for word in words
        )
        class_counts = [
            sum(bool(regex.search(pattern, word)) for word in words)
            for pattern in quality.WORD_CLASS_PATTERNS
        ]
        n_adjacent_repeats = sum(a == b for a, b in pairwise(words))
        collision_score = math.sqrt(sum(n * (n - 1) for n in counts.values()))
        n_words = max(len(words), 1)
        n_lines = (value or "").count("\n") + 1
        ratios = (
            3
            * np.array(
                [
                    *class_counts,
                    n_adjacent_repeats,
                    len(words) - len(counts),
                    collision_score,
                ]
            )
            / n_words
        )
        log_lengths = (
            np.log1p([len(words), len(words) / n_lines, sum(map(len, words)) / n_words])
            / 5
        )
        (
            row[: quality.N_STATISTICS],
            row[quality.N_STATISTICS + quality.WORD_BUCKETS + tag],
        ) = [*ratios, *log_lengths], 1
        for bucket, count in counts.items():
            row[quality.N_STATISTICS + bucket] = math.sqrt(count / n_words)
        return row

    texts = [None, "now", "now BUY BUY 24/7 $$$\nIt’s free!", text(500, 0)]
    sparse_rows = quality.describe(
        pa.record_batch(
            {"text": texts, "metadata": [[tag] for tag in range(len(texts))]}
        )
    )
    matrix = np.zeros((len(texts), quality.N_FEATURES))
    matrix[sparse_rows.rows, sparse_rows.features] = sparse_rows.values
    assert np.allclose(
        matrix,
        [reference_features(value, tag) for tag, value in enumerate(texts)],
        atol=1e-6,
    )


def test_quality_model_learns_interaction_of_structure_and_metadata(
    spark, no_documents
):
    """Uppercase text is high quality in one document kind and low in the other, which no linear model can express."""
    rows = [
        (doc_id, text(30, doc_id).upper() if doc_id % 2 else text(30, doc_id))
        for doc_id in range(800)
    ]
    docs_df = make_documents_df(spark, rows + edge_case_rows()).withColumn(
        "kind", when(col("doc_id") % 4 < 2, "sign")
    )
    label_by_id = {
        doc_id: int(doc_id % 4 in (1, 2))
        for doc_id in [*range(800), *range(9001, 9010)]
    }
    labels_df = make_labels_df(
        spark, [pair for pair in label_by_id.items() if pair[0] >= 200], "quality"
    )
    model = QualityModel.fit(
        docs_df, labels_df, ["kind"], QualityTrainingConfig(max_rows=500)
    )
    scores = collect_by_id(model.score(docs_df))
    assert (
        np.mean(
            [
                round(scores[doc_id].score) == label_by_id[doc_id]
                for doc_id in range(200)
            ]
        )
        > 0.97
    )
    assert_scores_edge_cases(model, spark, no_documents)


@pytest.mark.parametrize(("gap", "is_negative"), [(0.5, False), (3.0, True)])
def test_non_negative_pu_risk_gradients_match_finite_differences(gap, is_negative):
    is_labeled, prior = np.arange(10) < 2, 0.3

    def negative_class_risk(margins):
        return (
            sigmoid(margins[~is_labeled]).mean()
            - prior * sigmoid(margins[is_labeled]).mean()
        )

    def risk(margins):
        return prior * sigmoid(-margins[is_labeled]).mean() + max(
            0, negative_class_risk(margins)
        )

    base_margins = np.where(is_labeled, gap, -gap)
    assert (negative_class_risk(base_margins) < 0) == is_negative
    expected = [
        (risk(base_margins + 1e-7 * direction) - risk(base_margins)) / 1e-7
        for direction in np.eye(10)
    ]
    assert risk_gradients(base_margins, is_labeled, prior) == pytest.approx(
        expected, abs=1e-6
    )


def test_toxicity_model_learns_from_few_positive_labels_and_no_negatives(
    spark, no_documents
):
    # The insults are synthetic words with a common stem.
    rng = random.Random(0)
    insults = {
        n: rng.choices(["Grumsk", "grumsker!", "grumsking"], k=3 * (n % 5 == 0))
        for n in range(600)
    }
    rows = [
        (doc_id, " ".join(random_words(80, doc_id) + doc_insults))
        for doc_id, doc_insults in insults.items()
    ]
    docs_df = make_documents_df(spark, rows + edge_case_rows())
    model = ToxicityModel.fit(
        docs_df,
        make_labels_df(spark, [(doc_id, 1) for doc_id in range(0, 150, 5)], "toxic"),
        prior=0.2,
    )
    clean_rows = model.keep_clean(docs_df).collect()
    assert sorted_ids(clean_rows) == sorted_ids(
        [row for row in rows if row[0] % 5] + edge_case_rows()
    )
    assert set(clean_rows) <= set(docs_df.collect())
    assert_scores_edge_cases(model, spark, no_documents)


def test_toxicity_model_learns_every_term_in_large_insult_vocabulary(spark):
    # The insults are synthetic strings of random letters. Each toxic document uses only one of them.
    rng = random.Random(0)
    insults = ["".join(rng.choices("cdfghjqwxy", k=9)) for _ in range(400)]
    rows = [
        (n, " ".join(random_words(20, n) + [insults[n // 5 % 400]] * 3 * (n % 5 == 0)))
        for n in range(12_000)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, 1) for doc_id in range(0, 7_000, 5)], "toxic"
    )
    model = ToxicityModel.fit(make_documents_df(spark, rows), labels_df, prior=0.2)
    clean_texts = [text(20, f"unseen {insult}") for insult in insults]
    toxic_texts = [
        f"{clean_text} {insult} {insult} {insult}"
        for clean_text, insult in zip(clean_texts, insults)
    ]
    assert sorted_ids(
        model.keep_clean(
            make_documents_df(spark, list(enumerate(clean_texts + toxic_texts)))
        ).collect()
    ) == list(range(400))


def test_toxicity_scores_match_reference_on_hashed_words_and_prefixes():
    def count_buckets(value):
        prefixes = [
            word[:length]
            for word in value.split()
            for length in PREFIX_LENGTHS
            if len(word) >= length
        ]
        terms = [*(f"{word} " for word in value.split()), *prefixes]
        return Counter(xxh3_64_intdigest(term.encode()) % N_BUCKETS for term in terms)

    texts = [
        text(n_words, n_words).replace("é", "e").replace("ü", "u")
        for n_words in (0, 1, 30, 900)
    ]
    buckets = sorted(count_buckets(texts[-1]))[::2]
    weights = np.append(np.random.default_rng(0).random(len(buckets)) / 300, [-0.5, -1])
    margins = [
        weights
        @ [
            *(math.log2(1 + counts[bucket]) for bucket in buckets),
            math.log1p(len(value.split()) / 500),
            1,
        ]
        for value, counts in zip(texts, map(count_buckets, texts))
    ]
    model = ToxicityModel(np.array(buckets, np.int32), weights)
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        sigmoid(np.array(margins))
    )


@pytest.mark.parametrize("share", [0.02, 0.3])
def test_toxic_share_estimate_is_accurate_when_separable_and_biased_high_on_overlap(
    share,
):
    is_labeled = np.arange(21_000) < 1000
    is_toxic = np.arange(21_000) < 1000 + share * 20_000
    noise = np.random.default_rng(0).normal(size=21_000)
    assert estimate_toxic_share(noise + 8 * is_toxic, is_labeled) == pytest.approx(
        share, rel=0.05
    )
    assert share < estimate_toxic_share(noise + 4 * is_toxic, is_labeled) < share + 0.04


def test_positive_only_labels_give_similar_results_to_full_labels(spark, medium_folder):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    models = [
        ToxicityModel.fit(docs_df, train_labels_df)
        for train_labels_df in (labels_df, labels_df.where("toxic = 1"))
    ]
    full_label_ids, positive_only_ids = (
        set(sorted_ids(model.keep_clean(docs_df).collect())) for model in models
    )
    assert len(full_label_ids ^ positive_only_ids) < 0.02 * len(full_label_ids)


def test_raises_if_prior_is_invalid_or_cannot_be_estimated(spark):
    docs_df = make_documents_df(spark, [(n, text(30, n)) for n in range(50)])
    labels_df = make_labels_df(spark, [(1, 1), (2, 1)], "toxic")
    for prior in (0, 1, -0.1, math.nan):
        with pytest.raises(ValueError, match="between 0 and 1"):
            ToxicityModel.fit(docs_df, labels_df, prior)
    with pytest.raises(ValueError, match="pass it as the prior"):
        ToxicityModel.fit(docs_df, labels_df)


def test_scores_are_neutral_without_usable_labels(spark, no_documents):
    docs_df = make_documents_df(spark, [(1, "some text")])
    assert QualityModel.fit(no_documents, make_labels_df(spark, [], "quality")).score(
        docs_df
    ).collect() == [(1, 0.5)]
    assert ToxicityModel.fit(docs_df, make_labels_df(spark, [(1, 0)], "toxic")).score(
        docs_df
    ).collect() == [(1, 0.0)]


@pytest.mark.parametrize(
    ("job", "column"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_folder, tmp_path, job, column
):
    scored_df = job(spark, medium_folder)
    labels_df = spark.read.parquet(f"{medium_folder}/labels.parquet")
    labeled_pdf = scored_df.join(labels_df, "doc_id").toPandas()
    held_out_pdf = labeled_pdf[labeled_pdf.held_out]
    assert roc_auc(held_out_pdf[column], held_out_pdf.score) > 0.9
    assert (held_out_pdf.predicted == held_out_pdf[column]).mean() > 0.93

    labeled_pdf.loc[labeled_pdf.held_out, column] = 1 - held_out_pdf[column]
    labeled_pdf[labels_df.columns].to_parquet(tmp_path / "labels.parquet")
    docs_df = spark.read.parquet(f"{medium_folder}/documents.parquet").drop(
        "lang", "source"
    )
    docs_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(job(spark, str(tmp_path))) == collect_by_id(scored_df)

"""Grade text toxicity using ordinal regression on word and word-stem features.

Spark takes a bounded sample of the labelled documents and selects the features most strongly
associated with toxicity (`cues`). Only the feature indices of each sampled document, not its text,
are collected to the driver to fit the regression.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    length,
    log,
    max_by,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from promptaudit.llm.arrays import to_list_array, flatten_lists, segment_sums
from promptaudit.llm.blocks import Columns, map_blocks, apply_arrow_udf
from promptaudit.llm.corpus import string_or_empty, read_corpus_table
from promptaudit.llm.expressions import with_struct_fields
from promptaudit.llm.ordinal import OrdinalModel, fit_ordinal
from promptaudit.llm.word_features import (
    LENGTH_FEATURES,
    STEM_LETTERS,
    extract_feature_indices,
    extract_features,
)
from promptaudit.llm.words import compute_shingle_sets
from promptaudit.llm.workspace import workspace
from promptaudit.operators.lookup import broadcast_if_small

SAMPLE_ROWS = 20_000
MAX_FEATURES = 2_000
L1_PENALTY = 0.1

# Log-likelihood ratio that a feature independent of the labels reaches with probability 0.001.
MIN_EVIDENCE = 5.4


@dataclass(frozen=True)
class ToxicityModel:
    """Selected feature names (see `word_features`) and a regression with one weight per feature."""

    cues: list[str]
    regression: OrdinalModel

    def grade(self, texts: pa.Array) -> Columns:
        probabilities = self.regression.chances(
            *extract_feature_indices(texts, self.cues)
        )
        grades = self.regression.grades
        median = grades[(np.cumsum(probabilities, axis=1) >= 0.5).argmax(axis=1)]
        return {
            "toxic": median > 0,
            "p_toxic": probabilities[:, grades > 0].sum(axis=1),
            "grade": median,
            "expected_severity": probabilities @ grades,
        }


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model with up to `max_features` selected features on up to `sample_rows` labelled documents.

    `labels` has `doc_id` and the integer column named by `grade`: 0 is non-toxic, higher is more
    severe. With 0/1 labels, toxic documents with more high-weight features than the median toxic
    document are relabelled as grade 2.

    Labels with a null id or grade, or with no matching document, are ignored. If an id has several
    grades, the highest is used. Exact duplicates and most near-duplicates are trained on only once.
    """
    with workspace(documents.sparkSession, "toxicity") as save:
        sample = save(_sample_labelled_documents(documents, labels, grade, sample_rows))
        feature_names = [*_select_features(sample, max_features), *LENGTH_FEATURES]

        def featurize(block: pa.RecordBatch) -> Columns:
            indices, offsets = extract_feature_indices(block["text"], feature_names)
            return {
                "draw": block["draw"],
                "grade": block["grade"],
                "cues": to_list_array(indices, offsets),
            }

        featurized = map_blocks(
            sample, featurize, "draw bigint, grade int, cues array<int>"
        )
        training_table = (
            featurized.orderBy("draw", "grade").limit(sample_rows).toArrow()
        )

    features, offsets = flatten_lists(training_table["cues"].combine_chunks())
    grades = training_table["grade"].to_numpy()
    regression = fit_ordinal(features, offsets, grades, len(feature_names), L1_PENALTY)
    if regression.grades.tolist() == [0, 1]:
        n_strong_features = segment_sums(regression.weights[features] > 1, offsets)
        is_severe = (grades == 1) & (
            n_strong_features > np.median(n_strong_features[grades == 1])
        )
        regression = fit_ordinal(
            features, offsets, grades + is_severe, len(feature_names), L1_PENALTY
        )
    return ToxicityModel(feature_names, regression)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full `text` and add `expected_severity`, the median `grade`, `p_toxic` and `toxic`.

    `p_toxic` is the probability of a grade above 0, and `toxic` is true when it exceeds 0.5.
    Null and empty texts are graded like any other text with no matching features.
    """
    return with_struct_fields(documents, _predict_toxicity(model))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `with_toxicity` would flag as toxic, leaving all columns unchanged."""
    return documents.filter(~_predict_toxicity(model)["toxic"])


def _predict_toxicity(model: ToxicityModel) -> Column:
    schema = "toxic boolean, p_toxic double, grade int, expected_severity double"
    return apply_arrow_udf(model.grade, schema, string_or_empty("text"))


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, grade: str, sample_rows: int
) -> DataFrame:
    """Sample labelled documents, keeping one `text` per minimum shingle hash (`draw`) and `grade`."""
    sampled_labels = (
        labels.select("doc_id", col(grade).cast("int").alias("grade"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_rows)
    )

    def compute_minhash(texts: pa.Array) -> Columns:
        shingles, offsets = compute_shingle_sets(texts, 3)
        return {
            "draw": np.where(
                np.diff(offsets) > 0, np.append(shingles, 0)[offsets[:-1]], 0
            )
        }

    texts = documents.select("doc_id", string_or_empty("text").alias("text"))
    minhash = apply_arrow_udf(compute_minhash, "draw bigint", col("text"))
    hashed_sample = with_struct_fields(
        texts.join(broadcast_if_small(sampled_labels), "doc_id"), minhash
    )
    return hashed_sample.groupBy("draw", "grade").agg(F.min("text").alias("text"))


def _select_features(sample: DataFrame, max_features: int) -> list[str]:
    """Select the features overrepresented in toxic documents, ranked by log-likelihood ratio.

    If a word and its stems occur in exactly the same documents, only the longest is kept. The
    others would split its weight and assign part of it to non-toxic words with the same prefix.
    """
    is_toxic = col("grade") > 0
    base_rate = sample.agg(avg(is_toxic.cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return []

    def count_features(block: pa.RecordBatch) -> Columns:
        names, text_indices, feature_indices = extract_features(block["text"])
        toxic_mask = block["grade"].to_numpy()[text_indices] > 0
        doc_hashes = block["draw"].to_numpy()[text_indices] & 0xFFFFFFFF
        present = np.flatnonzero(np.bincount(feature_indices))
        return {
            "feature": names.take(present),
            "toxic": np.bincount(feature_indices[toxic_mask], minlength=len(names))[
                present
            ],
            "harmless": np.bincount(feature_indices[~toxic_mask], minlength=len(names))[
                present
            ],
            "holders": np.bincount(feature_indices, doc_hashes)[present].astype(
                np.int64
            ),
        }

    n_toxic = col("toxic")
    n_harmless = col("harmless")

    def compute_llr_term(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(
            observed * log(observed / (expected_rate * (n_toxic + n_harmless)))
        )

    llr = compute_llr_term(n_toxic, base_rate) + compute_llr_term(
        n_harmless, 1 - base_rate
    )
    ranked = (
        map_blocks(
            sample,
            count_features,
            "feature string, toxic bigint, harmless bigint, holders bigint",
        )
        .filter(~col("feature").isin(*LENGTH_FEATURES))
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "harmless", "holders")))
        .filter(
            (n_toxic > 1)
            & (n_toxic > base_rate * (n_toxic + n_harmless))
            & (llr > MIN_EVIDENCE)
        )
        .groupBy(
            substring("feature", 1, min(STEM_LETTERS)), "toxic", "harmless", "holders"
        )
        .agg(max_by("feature", struct(length("feature"), "feature")).alias("feature"))
        .orderBy(desc(llr), "feature")
    )
    return [row.feature for row in ranked.limit(max_features).collect()]


def query_toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity with a model trained on the labelled documents."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return with_toxicity(documents, model).drop("text")

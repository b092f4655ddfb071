"""Toxicity scores from the likelihood ratio of a toxic and an ordinary language model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterweave.llm.class_models import CLASSES, FOLDS, NO_FOLD, ClassModels
from letterweave.llm.fitting import minimise
from letterweave.llm.shingles import shingle_set
from letterweave.llm.text import empty_if_null
from letterweave.operators.shuffles import lookup
from letterweave.sources.scratch import ScratchDir

THRESHOLD = 0.7
FOLD_SHINGLE_WORDS = 5
# Log-likelihood ratios are calibrated in hundredths of a nat per byte.
RATIO_SCALE = 100
RIDGE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models, logistic calibration coefficients and the toxic ``prior``."""

    classes: ClassModels
    intercept: float
    slope: float
    prior: float


def _digest(text: Column | str) -> list[Column]:
    """Return a 128-bit fingerprint of the text as two 64-bit hash columns."""
    return [F.xxhash64(text).alias("low"), F.xxhash64(F.lit(1), text).alias("high")]


def _scaled_log_likelihood_ratio(likelihoods: Column) -> Column:
    """Scale the per-byte log-likelihood ratio and compress its long tails with asinh."""
    return F.asinh((likelihoods["toxic"] - likelihoods["ordinary"]) * RATIO_SCALE)


def _build_training_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate ``text`` per label and assign a ``cell`` that encodes its fold and class.

    Exact duplicates would make incidental phrases look typical of a class. Folds are assigned by
    minimum shingle hash to limit near-duplicate leakage between them.
    """
    min_hash = F.array_min(shingle_set("text", FOLD_SHINGLE_WORDS))
    cell = F.pmod(F.hash(min_hash), F.lit(FOLDS)) * 2 + F.col("toxic")
    return (
        labelled.select("text", "toxic").distinct().select("text", cell.alias("cell"))
    )


def _calibrate(
    examples: DataFrame, class_models: ClassModels, scratch: ScratchDir
) -> tuple[float, float, float]:
    """Fit a logistic calibration on out-of-fold ratios and return the intercept, slope and prior.

    Only a histogram of the scaled ratios, whose range is bounded, is collected to the driver.
    """
    key = F.struct(*_digest("text"), (F.col("cell") % 2).alias("label"))
    texts = examples.select(key, F.shiftright("cell", 1), "text").toDF(
        "key", "fold", "text"
    )
    scored = class_models.log_likelihoods(texts, scratch).rows
    bins = scored.select(
        F.round(_scaled_log_likelihood_ratio(F.struct(*CLASSES)), 2).alias("evidence"),
        "key.label",
    )
    histogram = bins.dropna().groupBy("evidence", "label").count().collect()
    evidence, toxic, weight = np.array(sorted(histogram), float).reshape(-1, 3).T
    design = np.column_stack([np.ones_like(evidence), evidence])

    def loss(coef: np.ndarray) -> tuple[float, np.ndarray]:
        logit = design @ coef
        softplus = np.logaddexp(0, logit)
        value = weight @ (softplus - toxic * logit) + RIDGE * coef @ coef / 2
        return (
            value,
            (weight * (np.exp(logit - softplus) - toxic)) @ design + RIDGE * coef,
        )

    intercept, slope = minimise(loss, np.zeros(2), steps=100)
    return (
        float(intercept),
        float(slope),
        float((weight @ toxic + 0.5) / (weight.sum() + 1)),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on every document that ``labels`` marks as toxic (1) or ordinary (0).

    All n-grams are stored in intermediate tables, so a model fitted inside ``temporary_tables``
    is only valid within that context. Null labels and ids are ignored, and an id with conflicting
    labels is treated as toxic. Exact duplicates with the same label count once. With no labelled
    text, every score is 0.5.
    """
    scratch = ScratchDir(docs.sparkSession, "toxicity")
    raw_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")
    )
    doc_labels = scratch.save(
        raw_labels.filter("y IN (0, 1)").groupBy("id").agg(F.max("y").alias("toxic"))
    )
    texts = docs.select(id_column, text_column).toDF("id", "text")
    examples = scratch.save(
        _build_training_examples(texts.join(doc_labels.for_join(), "id"))
    ).rows
    class_models = ClassModels.fit(examples, scratch)
    model = ToxicityModel(class_models, *_calibrate(examples, class_models, scratch))
    scratch.keep_only(class_models.counts, class_models.continuations)
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add an ``output`` struct with ``ordinary`` and ``toxic`` log-likelihoods and a ``score``.

    The score estimates the probability that the whole text is toxic and uses no other columns.
    ``docs`` is scanned three times. Text that is null or has no words gets null likelihoods and
    the prior as its score, capped at 0.5. Duplicate rows and nulls in other columns are preserved.
    An existing ``output`` column is overwritten. Empty input returns no rows.
    """
    text = empty_if_null(text_column)
    key = F.struct(*_digest(text))
    texts = docs.select(key, F.lit(NO_FOLD), text).toDF("key", "fold", "text")
    likelihoods = model.classes.log_likelihoods(
        texts, ScratchDir(docs.sparkSession, "toxicity")
    )
    log_probs = F.struct(*CLASSES)
    score = 1 / (
        1
        + F.exp(
            -model.intercept - model.slope * _scaled_log_likelihood_ratio(log_probs)
        )
    )
    result = F.struct(
        log_probs["ordinary"].alias("ordinary"),
        log_probs["toxic"].alias("toxic"),
        F.coalesce(score, F.lit(min(model.prior, 0.5))).alias("score"),
    )
    keyed_docs = docs.select(F.struct("*"), key).toDF("row", "key")
    joined = lookup(keyed_docs, likelihoods.for_join(), ["key"], "left")
    return joined.select(F.col("row").withField(output, result).alias("row")).select(
        "row.*"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows with a toxicity score below ``threshold``, preserving the input columns."""
    scored = score_toxicity(
        docs.select(F.struct("*"), text_column).toDF("row", "text"), model
    )
    return scored.filter(F.col("toxicity.score") < threshold).select("row.*")

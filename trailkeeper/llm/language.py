"""Language identification by the lowest cross-entropy under per-language character models."""

import math
import pickle
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper.llm.batches import run_offsets, iter_text_blocks
from trailkeeper.llm.kneser_ney import CharacterGrams, KneserNey
from trailkeeper.llm.runtime import map_groups, with_text_measures
from trailkeeper.workspace import stage

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Hold out every fourth sampled text for calibration, provided that gives at least ten texts.
_CALIBRATION_STEP, _LEAST_CALIBRATION = 4, 10
_MIN_TEXTS = _CALIBRATION_STEP * (_LEAST_CALIBRATION - 1) + 1

# Beyond about this many characters, cross-entropy varies more with topic than with sampling noise.
_STABLE_ENTROPY_LENGTH = 500

# Never reject within this many median absolute deviations, so a clean corpus does not lose a fixed fraction of rows.
_MIN_TOLERANCE_DEVIATIONS = 12

_TAIL_FRACTION = 0.1


@dataclass(frozen=True)
class LanguageProfile:
    """A character model, its baseline held-out bits per character (`typical`) and the tolerance above it (`excess`)."""

    model: KneserNey
    typical: float
    excess: float

    def limits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum accepted cross-entropy for texts of the given lengths in characters."""
        return self.typical + self.excess * _entropy_scale(lengths)


def train_language_profiles(
    labelled_docs: DataFrame,
    order: int = 5,
    sample_bytes: int = 16 << 20,
    false_rejection_rate: float = 0.005,
) -> dict[str, LanguageProfile]:
    """Fit and calibrate a character n-gram model of the given `order` for each `lang`, on a bounded sample of `text`.

    `sample_bytes` is split equally among the languages. Each samples distinct whole texts in hash order until its
    budget is reached, which bounds model size, and continues to 37 texts if available. The rejection threshold is
    calibrated on held-out texts, so that about `false_rejection_rate` of such texts exceed it.

    A language with fewer texts is cross-validated, and its threshold is at least the one pooled from the calibrated
    languages. The threshold is disabled only if every language has fewer than ten texts. Rows with no label or no
    letters are ignored, as are texts larger than `sample_bytes`.
    """
    texts = labelled_docs.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"),
        "text",
        F.octet_length("text").alias("size"),
        (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    texts = texts.filter(F.col("size") <= sample_bytes)
    window = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sample_keys = stage(texts.select("lang", "size", "draw").distinct())
    min_sample = sample_keys.withColumn("turn", F.row_number().over(window)).filter(
        F.col("turn") <= _MIN_TEXTS
    )
    bounds = min_sample.groupBy("lang").agg(
        F.min("draw").alias("first"), F.max("draw").alias("needed")
    )
    totals = stage(
        sample_keys.groupBy("lang")
        .agg(F.sum("size").alias("total"))
        .join(bounds, "lang")
    )
    if (n_languages := totals.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} different values; at most {MAX_LANGUAGES} models can be broadcast"
        )
    byte_budget = sample_bytes / max(n_languages, 1)
    cutoff = F.greatest("needed", F.col("first") + 2 * byte_budget / F.col("total"))
    candidates = texts.join(totals, "lang").filter(F.col("draw") <= cutoff)
    sample = (
        candidates.select("lang", "text", "size", "draw")
        .distinct()
        .withColumns(
            {
                "before": F.sum("size").over(window) - F.col("size"),
                "turn": F.row_number().over(window),
            }
        )
        .filter((F.col("before") < byte_budget) | (F.col("turn") <= _MIN_TEXTS))
    )

    def fit_profile(rows: pa.Table) -> pa.Table:
        profile = _fit_language(
            rows.sort_by("draw")["text"].combine_chunks(),
            order,
            false_rejection_rate,
            byte_budget,
        )
        return pa.table(
            {
                "lang": rows["lang"][:1],
                "texts": [len(rows)],
                "language": [pickle.dumps(profile)],
            }
        )

    fitted = map_groups(
        sample.groupBy("lang"),
        fit_profile,
        "lang string, texts bigint, language binary",
    ).collect()
    profiles = [
        (lang, n_texts, pickle.loads(pickled))
        for lang, n_texts, pickled in sorted(fitted)
    ]
    calibrated = [
        profile for _, n_texts, profile in profiles if n_texts >= _LEAST_CALIBRATION
    ]
    return {
        lang: (
            profile
            if n_texts >= _MIN_TEXTS
            else _apply_pooled_calibration(profile, n_texts, calibrated)
        )
        for lang, n_texts, profile in profiles
    }


def identify_language(
    docs: DataFrame, profiles: Mapping[str, LanguageProfile]
) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy` (bits per character) and `rejected`, based only on the full `text`.

    `lang_pred` is the language with the lowest cross-entropy, with ties broken by name. The text is `rejected` if
    that still exceeds the language's calibrated threshold. `score` is the probability of the prediction relative to
    the other languages and to an unknown language at that threshold, so a rejected text scores below 0.5.

    A text that is null or has no letters is `und`, scores 0 and is rejected. If `profiles` is empty, every text is
    `und`, but only those that are null or have no letters are rejected. All rows are kept, including duplicates,
    and there is no shuffle. The new columns overwrite any of the same name.
    """
    profiles_broadcast = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(profiles.items()))
    )

    def make_classifier() -> Callable[[pa.Array], dict]:
        return lambda texts: _identify_block(texts, profiles_broadcast.value)

    return with_text_measures(
        docs,
        make_classifier,
        "lang_pred string, score double, cross_entropy double, rejected boolean",
    )


def drop_unidentified(
    docs: DataFrame, profiles: Mapping[str, LanguageProfile]
) -> DataFrame:
    """Drop the rows of `docs` that `identify_language` rejects, leaving all columns unchanged."""
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), profiles
    )
    return predictions.filter("NOT rejected").select("row.*")


def _entropy_scale(lengths: np.ndarray) -> np.ndarray:
    """Return the within-language standard deviation of cross-entropy at each text length, up to a constant factor."""
    return np.sqrt(1 / lengths + 1 / _STABLE_ENTROPY_LENGTH)


def _fit_language(
    texts: pa.Array, order: int, false_rejection_rate: float, byte_budget: float
) -> LanguageProfile:
    if len(texts) >= _MIN_TEXTS:
        held_out = np.arange(len(texts)) % _CALIBRATION_STEP == 0
        model = _fit_model(texts.filter(~held_out), order, byte_budget)
        return _calibrate(
            model,
            *_measure_cross_entropy(model, texts.filter(held_out)),
            false_rejection_rate,
        )
    samples = texts if len(texts) > 1 else _split_distinct_words(texts[0].as_py())
    folds = np.arange(len(samples)) % _CALIBRATION_STEP
    fold_results = [
        _measure_cross_entropy(
            _fit_model(samples.filter(folds != fold), order, byte_budget),
            samples.filter(folds == fold),
        )
        for fold in np.unique(folds)
    ]
    return _calibrate(
        _fit_model(texts, order, byte_budget),
        *np.hstack(fold_results),
        false_rejection_rate,
    )


def _split_distinct_words(text: str) -> pa.Array:
    """Split a text into two pseudo-documents, deduplicating its words first so repeats do not leak across folds."""
    words = " ".join(dict.fromkeys(text.lower().split()))
    return pa.array([words[: (len(words) + 1) // 2], words[len(words) // 2 :]])


def _fit_model(texts: pa.Array, order: int, byte_budget: float) -> KneserNey:
    """Fit a model on the leading `texts`, up to and including the one that reaches `byte_budget`."""
    offsets = run_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return KneserNey.fit(CharacterGrams.of(texts.filter(offsets < byte_budget), order))


def _measure_cross_entropy(model: KneserNey, texts: pa.Array) -> np.ndarray:
    """Return a two-row array with the cross-entropy and the character count of each text."""
    blocks = iter_text_blocks([pa.record_batch({"text": texts})])
    ngram_blocks = (CharacterGrams.of(block, len(model.orders)) for _, block in blocks)
    return np.hstack(
        [
            (model.bits(ngrams) / ngrams.characters(), ngrams.characters())
            for ngrams in ngram_blocks
        ]
    )


def _apply_pooled_calibration(
    profile: LanguageProfile, n_texts: int, calibrated: list[LanguageProfile]
) -> LanguageProfile:
    """Give a profile at least the pooled tolerance of the `calibrated` ones, as small samples underestimate variance.

    The profile keeps its own baseline if that is higher, as with a weak model or a large alphabet. With fewer than
    ten texts the baseline itself is uncertain, so the tolerance scales with its standard error.
    """
    if not calibrated:
        return replace(profile, excess=math.inf)
    pooled_baseline, pooled_tolerance = np.median(
        [(other.typical, other.excess) for other in calibrated], axis=0
    ).tolist()
    baseline = max(profile.typical, pooled_baseline)
    tolerance = pooled_tolerance * baseline / pooled_baseline
    if n_texts < _LEAST_CALIBRATION:
        return LanguageProfile(
            profile.model, baseline, tolerance * math.sqrt(_LEAST_CALIBRATION / n_texts)
        )
    return LanguageProfile(profile.model, baseline, max(tolerance, profile.excess))


def _calibrate(
    model: KneserNey,
    entropies: np.ndarray,
    lengths: np.ndarray,
    false_rejection_rate: float,
) -> LanguageProfile:
    baseline = np.median(entropies)
    residuals = (entropies - baseline) / _entropy_scale(lengths)
    # Sample size limits how extreme an empirical quantile can be, so extrapolate the top 10% as an exponential tail.
    tail_start = np.quantile(residuals, 1 - _TAIL_FRACTION)
    tail_quantile = tail_start + np.mean(
        residuals[residuals >= tail_start] - tail_start
    ) * math.log(_TAIL_FRACTION / false_rejection_rate)
    return LanguageProfile(
        model,
        float(baseline),
        float(
            max(tail_quantile, _MIN_TOLERANCE_DEVIATIONS * np.median(np.abs(residuals)))
        ),
    )


def _identify_block(texts: pa.Array, profiles: Mapping[str, LanguageProfile]) -> dict:
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    has_prediction = has_letters & bool(profiles)
    best = np.zeros(len(texts), int)
    scores = 0.0
    entropies = np.zeros(len(texts))
    rejected = ~has_letters
    if profiles:
        ngrams = CharacterGrams.of(
            texts, max(len(profile.model.orders) for profile in profiles.values())
        )
        lengths = np.maximum(ngrams.characters(), 1)
        text_indices = np.arange(len(texts))
        entropies_by_lang = (
            np.array([profile.model.bits(ngrams) for profile in profiles.values()])
            / lengths
        )
        best = entropies_by_lang.argmin(axis=0)
        entropies = entropies_by_lang[best, text_indices]
        thresholds = np.array(
            [profile.limits(lengths) for profile in profiles.values()]
        )[best, text_indices]
        log_odds = (entropies - np.vstack([entropies_by_lang, thresholds])) * lengths
        scores = np.exp2(-np.logaddexp2.reduce(log_odds))
        rejected = rejected | (entropies > thresholds)
    return {
        "lang_pred": pa.array([*profiles, UNDETERMINED]).take(
            np.where(has_prediction, best, len(profiles))
        ),
        "score": np.where(has_prediction, scores, 0.0),
        "cross_entropy": pa.array(entropies, mask=~has_prediction),
        "rejected": rejected,
    }

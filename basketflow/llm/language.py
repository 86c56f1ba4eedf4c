"""Language identification in two steps: the language family first, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed
character n-grams of the lower-cased text. Closely related languages only
compete with each other, after their family has been told apart from the rest.

The machines are fitted on a bounded sample of labelled documents per language
(``SAMPLE_PER_LANGUAGE``); each pair is fitted in a task of its own. Texts that
are null or hold no letter get the language ``und`` and score 0. Repeated rows
get equal answers. With one known language every text with a letter gets it,
with none every text gets ``und``.

The score is at least 0.5 if the language won all its duels and the text looks
like that language. A text in a language that is not among the labels wins duels
as well, but its n-grams are unlike those of every known language. How like the
mean text of its language a text must be follows from labelled documents that
the mean was not taken from.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.text_arrays import byte_rows

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 500
DIMENSIONS = 1 << 12
SLICE_BYTES = 1 << 18
PENALTY = 1e-4
STEPS = 150
#: The likeness that all but this share of held-out documents reach, and the part of it that is enough.
UNLIKE_SHARE = 0.01
ENOUGH = 0.7
#: Families by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
    "indo-aryan": ["hi", "ur", "bn", "mr", "pa", "gu", "ne"],
    "turkic": ["tr", "az", "kk", "uz", "ky"],
    "uralic": ["fi", "et", "hu"],
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
_LETTER = re.compile(rb"[a-z]")
_LETTERS_ONLY = np.arange(256, dtype=np.uint8)
_LETTERS_ONLY[:128] = 32
_LETTERS_ONLY[97:123] = np.arange(97, 123)


@dataclass
class LanguageModel:
    """Languages by family, one weight vector (bias last) for each pair of families or languages, and one profile for each language."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray]
    profiles: dict[str, np.ndarray]


def family_of(language: str) -> str:
    return _FAMILY_OF.get(language.lower(), language)


def features(data: np.ndarray) -> np.ndarray:
    """Unit vector of damped counts of hashed 1- to 4-byte sequences, read from lower-cased UTF-8."""
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(data), SLICE_BYTES):
        letters = _LETTERS_ONLY[data[start : start + SLICE_BYTES + 3]]
        spaces = letters == 32
        letters = letters[~(spaces & np.roll(spaces, 1))].astype(np.uint32)
        code = np.zeros(len(letters), np.uint32)
        for width in range(1, 5):
            if len(letters) < width:
                break
            code = (code[: len(letters) - width + 1] << np.uint32(8)) | letters[width - 1 :]
            buckets = ((code + np.uint32(width)) * np.uint32(2654435761)) >> np.uint32(20)
            counts += np.bincount(buckets, minlength=DIMENSIONS)
    counts = np.log1p(counts)
    return counts / (np.linalg.norm(counts) or 1.0)


def has_letter(data: np.ndarray) -> bool:
    raw = data.tobytes()
    return bool(_LETTER.search(raw)) or (len(raw) > 0 and data.max() > 127 and any(map(str.isalpha, raw.decode())))


def feature_rows(texts: pd.Series) -> np.ndarray:
    """The features of all texts and a last column of ones, in the one matrix that fitting needs."""
    x = np.ones((len(texts), DIMENSIONS + 1), np.float32)
    for row, data in zip(x, byte_rows(pa.array(texts, pa.string()), lower=True)):
        row[:-1] = features(data)
    return x


def fit_machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared-hinge linear support vector machine by accelerated gradient steps; ``x`` ends in ones, ``y`` is -1 or 1."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    weights = ahead = np.zeros(x.shape[1])
    for step in range(STEPS):
        slack = np.maximum(0, 1 - y * (x @ ahead.astype(np.float32)))
        nearer = ahead + 0.25 * (2 * x.T @ (share * y * slack).astype(np.float32) - PENALTY * ahead)
        ahead = nearer + step / (step + 3) * (nearer - weights)
        weights = nearer
    return weights


def fit_profile(x: np.ndarray) -> np.ndarray:
    """The direction of the mean text, and last the likeness to it that texts of the language have."""
    mean = x[::2].mean(axis=0, dtype=np.float64)
    mean /= np.linalg.norm(mean) or 1.0
    others = x[1::2] @ mean
    return np.append(mean, ENOUGH * np.quantile(others, UNLIKE_SHARE) if len(others) else 0.0)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fits the machines on about ``per_language`` rows of (text, lang) for each language."""
    labelled = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}  # one row per language
    families: dict[str, list[str]] = {}
    for language in sorted(sizes):
        families.setdefault(family_of(language), []).append(language)
    rivals = [*combinations(sorted(families), 2)]
    sides = [(pair, side, language) for pair in rivals for side in pair for language in families[side]]
    for members in families.values():
        sides += [(pair, side, side) for pair in combinations(members, 2) for side in pair]
        sides += [((language, ""), language, language) for language in members]  # its profile
    if not sides:
        return LanguageModel(families, {}, {})

    schema = "first string, second string, side string, language string, share double"
    plan = labelled.sparkSession.createDataFrame([(*pair, side, lang, per_language / sizes[lang]) for pair, side, lang in sides], schema)
    luck = (F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003).alias("luck")
    highest = max(per_language / n for n in sizes.values())
    chosen = labelled.select("text", "lang", luck).filter(F.col("luck") < highest)
    rows = chosen.join(F.broadcast(plan), F.col("lang") == F.col("language")).filter("luck < share")

    def fit_pair(pair: pd.DataFrame) -> pd.DataFrame:
        x = feature_rows(pair["text"])
        first, second = pair["first"].iloc[0], pair["second"].iloc[0]
        weights = fit_machine(x, np.where(pair["side"] == first, 1.0, -1.0)) if second else fit_profile(x[:, :-1])
        return pd.DataFrame({"first": [first], "second": [second], "weights": [weights]})

    fitted = rows.groupBy("first", "second").applyInPandas(fit_pair, "first string, second string, weights array<double>")
    weights = {(r["first"], r["second"]): np.array(r["weights"]) for r in fitted.collect()}
    return LanguageModel(families, {k: w for k, w in weights.items() if k[1]}, {k[0]: w for k, w in weights.items() if not k[1]})


def _winner(names: list[str], vector: np.ndarray, machines: dict) -> tuple[str, float]:
    """The name with most duels won (ties: larger margins, then order) and its confidence, below 0.5 if it lost one."""
    if len(names) == 1:
        return names[0], 1.0
    tally = {name: [0, 0.0, np.inf] for name in names}
    for first, second in combinations(names, 2):
        weights = machines.get((first, second))
        margin = float(weights[:-1] @ vector + weights[-1]) if weights is not None else 0.0
        for name, own in ((first, margin), (second, -margin)):
            tally[name][0] += own > 0
            tally[name][1] += own
            tally[name][2] = min(tally[name][2], own)
    best = max(names, key=lambda name: tally[name][:2])
    return best, 1 / (1 + float(np.exp(-3 * tally[best][2])))


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of the predicted language and a score from 0 (undetermined) to 1, from the text alone."""

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for data in byte_rows(texts, lower=True):
            language, score = UNDETERMINED, 0.0
            if model.families and has_letter(data):
                vector = features(data)
                family, sure = _winner(sorted(model.families), vector, model.machines)
                language, score = _winner(model.families[family], vector, model.machines)
                score = min(score, sure)
                profile = model.profiles.get(language)
                if profile is not None and (like := float(profile[:-1] @ vector)) < profile[-1]:
                    score = min(score, 0.5 * max(0.0, like) / profile[-1])
            languages.append(language)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predicted(text)

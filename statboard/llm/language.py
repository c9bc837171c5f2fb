"""Predict the language of texts in two steps: the family, then the language.

Languages of different families differ in most of their letter sequences,
related ones only in some.  So one set of classifiers tells the families
apart, and inside the chosen family every pair of languages has a
classifier of its own, trained on those two alone; the language that wins
the most pairs is predicted.  All classifiers are linear support vector
machines over the shares of hashed three-byte sequences, which makes a
prediction one table lookup for each byte of the text.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.llm.texts import map_texts, table_at

#: Families by ISO 639-1 code; a language that isn't listed forms its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
#: Labelled documents of each language that the classifiers are fitted on, at most.
SAMPLE = 300
#: Hash values of byte sequences.
FEATURES = 4096
UNDETERMINED = "und"


def family(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), lang)


def sequence_codes(data: bytes) -> np.ndarray:
    """The hashed three-byte sequences of a text in lower case, in order."""
    b = np.frombuffer(b" " + data.lower() + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> 20).astype(np.intp)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, accelerated descent).

    ``y`` holds -1 and 1; both classes weigh the same whatever their sizes.
    """
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    bound = 2 * float((weight * (x * x).sum(axis=1)).sum()) + penalty
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        miss = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * (x.T @ (weight * y * miss))) / bound
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


class LanguageModel:
    """The fitted classifiers: one column of weights for each pair of families or related languages."""

    def __init__(self, shares: np.ndarray, langs: list[str]):
        self.langs = sorted(set(langs))
        labels, families = np.array(langs), np.array([family(x) for x in langs])
        self.families = sorted(set(families))
        scale = 1 / np.sqrt(shares.mean(axis=0) + 1e-5)
        x = np.hstack([shares * scale, np.ones((len(shares), 1), np.float32)]).astype(np.float32)
        self.pairs: list[tuple[str, str, int]] = []
        columns = []
        groups = [(families, self.families)]
        groups += [(labels, [x for x in self.langs if family(x) == f]) for f in self.families]
        for of, names in groups:
            for a, b in combinations(names, 2):
                rows = (of == a) | (of == b)
                w = fit_svm(x[rows], np.where(of[rows] == a, 1, -1).astype(np.float32))
                self.pairs.append((a, b, len(columns)))
                columns.append(w[:-1] * scale + w[-1])
        self.table = np.array(columns, np.float32).T.copy() if columns else np.zeros((shares.shape[1], 0), np.float32)

    def predict(self, data: bytes) -> tuple[str, float]:
        """The language, and a confidence from 0 to 1."""
        margins = np.bincount(codes := sequence_codes(data), minlength=FEATURES) @ self.table / len(codes)
        name, sure = self._winner(self.families, margins)
        lang, surer = self._winner([x for x in self.langs if family(x) == name], margins)
        return lang, sure * surer

    def _winner(self, names: list[str], margins: np.ndarray) -> tuple[str, float]:
        """The name that wins most pairs (ties: the larger margins), and how sure its closest pair is."""
        won = {n: [0, 0.0, 1.0] for n in names}
        for a, b, column in self.pairs:
            if a in won and b in won:
                for name, margin in ((a, margins[column]), (b, -margins[column])):
                    score = won[name]
                    score[0] += margin > 0
                    score[1] += float(margin)
                    score[2] = min(score[2], float(1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))))
        best = max(names, key=lambda n: (won[n][0], won[n][1]))
        return best, won[best][2]


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """Fit the classifiers on at most ``sample`` documents of each language; None without any.

    The sample is chosen by a hash of the id, so it is the same in every
    run.  The driver gets the sequence shares of those documents only.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = rows.groupBy(lang_col).count().collect()
    # A hash threshold thins each language before the few rows left are cut to the bound.
    keep = F.lit(False)
    for lang, n in counts:
        highest = min(2**63 - 1, (2 * sample * 2**64) // n - 2**63)  # of all 64-bit hashes
        keep = keep | ((F.col(lang_col) == lang) & (F.xxhash64(F.col(id_col), F.lit("sample")) <= highest))

    def shares(texts: list[bytes | None]):
        codes = [sequence_codes(t) for t in texts]
        return [[(np.bincount(c, minlength=FEATURES) / len(c)).astype(np.float32).tobytes() for c in codes]]

    drawn = map_texts(rows.where(keep), [lang_col, id_col], text_col, "shares binary", shares)
    taken: dict[str, list] = {}
    for lang, _, vector in sorted(drawn.collect(), key=lambda r: (r[0], str(r[1]))):
        if len(own := taken.setdefault(lang, [])) < sample:
            own.append(np.frombuffer(bytes(vector), np.float32))
    if not taken:
        return None
    langs = [lang for lang, vectors in taken.items() for _ in vectors]
    return LanguageModel(np.vstack([v for vectors in taken.values() for v in vectors]), langs)


def predict_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns, ``lang_pred`` and ``score`` of every row of ``docs``.

    A text that is null or has no letter, and any text without a model, is
    ``und`` with score 0.  Only the text is looked at.
    """

    def predict(texts: list[bytes | None]):
        found = [
            model.predict(t) if model and t and (t.upper() != t.lower() or any(map(str.isalpha, t.decode()))) else (UNDETERMINED, 0.0)
            for t in texts
        ]
        return zip(*found, strict=True) if found else [[], []]

    return map_texts(docs, keep, text_col, "lang_pred string, score double", predict)


def languages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = table_at(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    found = predict_languages(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")

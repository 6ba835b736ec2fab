"""Language of a text: the family first, then linear machines between its close relatives.

Texts become counts of hashed byte trigrams of their letters. Languages whose average texts are most alike
form a family. Linear support vector machines, one against the rest, choose the family; inside it a machine for
every pair of languages separates the close relatives, and the language that wins most duels is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.llm.tables import in_small_batches, read_table

UNDETERMINED = "und"
SIZE_BITS = 11
#: The most labelled texts that a model learns from, over all languages.
TRAINING_TEXTS = 4_000
#: ASCII that is no letter becomes a space.
LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def profile(text: str | None) -> np.ndarray:
    """Square roots of the trigram counts of the whole text, scaled to length one."""
    raw = b" " + " ".join((text or "").lower().encode("utf-8", "replace").translate(LETTERS).decode().split()).encode() + b" "
    codes = np.frombuffer(raw, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(1 << SIZE_BITS, np.float32)
    grams = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
    counts = np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(32 - SIZE_BITS), minlength=1 << SIZE_BITS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def linear_machine(x: np.ndarray, sign: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> np.ndarray:
    """Weights (the last one a bias) of least squared hinge loss, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(np.float32)
    sign = sign.astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        lack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (share * lack * sign))
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights


def families(centres: np.ndarray) -> list[list[int]]:
    """Join the most alike groups until the square root of the number of languages is left."""
    groups = [[i] for i in range(len(centres))]
    alike = centres @ centres.T
    while len(groups) > int(np.ceil(np.sqrt(len(centres)))):
        _, a, b = max((alike[np.ix_(g, h)].mean(), i, j) for i, g in enumerate(groups) for j, h in enumerate(groups) if i < j)
        groups[a] += groups.pop(b)
    return groups


@dataclass
class Model:
    languages: list[str]
    groups: list[list[int]]
    family: np.ndarray  # weights by family
    pairs: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, names: np.ndarray) -> Model:
        languages = sorted(set(names))
        of = np.array([languages.index(n) for n in names], int)
        groups = families(np.array([x[of == k].mean(axis=0) for k in range(len(languages))])) if languages else []
        within = np.array([next(g for g, members in enumerate(groups) if k in members) for k in of], int)
        family = [linear_machine(x, np.where(within == g, 1, -1)) for g in range(len(groups))] if len(groups) > 1 else []
        pairs = {}
        for members in groups:
            for a in members:
                for b in members:
                    if a < b:
                        own = (of == a) | (of == b)
                        pairs[a, b] = linear_machine(x[own], np.where(of[own] == a, 1, -1))
        return cls(languages, groups, np.array(family), pairs)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language numbers and scores: the confidence in the family times that in the closest duel."""
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        sure = lambda margin: 1 / (1 + np.exp(-3 * margin))
        chosen, score = np.zeros(len(x), int), np.ones(len(x))
        if len(self.groups) > 1:
            margins = x @ self.family.T
            chosen = margins.argmax(axis=1)
            score = sure(margins.max(axis=1))
        best = np.zeros(len(x), int)
        for g, members in enumerate(self.groups):
            rows = np.flatnonzero(chosen == g)
            duels = np.full((len(members), len(members), len(rows)), np.inf)
            for i, a in enumerate(members):
                for j, b in enumerate(members):
                    if (a, b) in self.pairs:
                        duels[i, j] = x[rows] @ self.pairs[a, b]
                        duels[j, i] = -duels[i, j]
            wins, closest = (duels > 0).sum(axis=1), duels.min(axis=1)
            winner = (wins + np.tanh(np.clip(closest, -9, 9)) / 2).argmax(axis=0)
            best[rows] = np.array(members)[winner]
            score[rows] *= sure(closest[winner, np.arange(len(rows))])
        return best, score


def train(docs: DataFrame, limit: int = TRAINING_TEXTS) -> Model:
    """Fit on at most ``limit`` rows of ``docs`` with a ``lang`` and a letter, as many from each language."""
    labelled = in_small_batches(docs).where("lang is not null and text is not null").select("doc_id", "lang")
    count = max(1, labelled.select("lang").distinct().count())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = labelled.withColumn("n", F.row_number().over(order)).where(F.col("n") <= max(1, limit // count))
    # At most ``limit`` ids: small enough for every executor.
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(picked.select("doc_id", "lang").distinct()), ["doc_id", "lang"])

    def profiles(batches):
        for batch in batches:
            batch = batch[[has_letter(t) for t in batch["text"]]]
            yield pd.DataFrame({"lang": batch["lang"], "x": [profile(t).tobytes() for t in batch["text"]]})

    rows = texts.select("lang", "text").mapInPandas(profiles, "lang string, x binary").collect()
    rows = sorted((r.lang, bytes(r.x)) for r in rows)
    x = np.array([np.frombuffer(r[1], np.float32) for r in rows], np.float32).reshape(len(rows), 1 << SIZE_BITS)
    return Model.fit(x, np.array([r[0] for r in rows], object))


def identify(spark: SparkSession, model: Model, text: str = "text") -> Column:
    """A struct column ``lang, score`` for the whole text in the column ``text``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, parts = shared.value, []
        for start in range(0, len(texts), 1000):
            part = texts.iloc[start:start + 1000].tolist()
            found = pd.DataFrame({"lang": [None if has_letter(t) else UNDETERMINED for t in part], "score": 0.0})
            rows = np.flatnonzero(found["lang"].isna())
            if model.languages and len(rows):
                best, score = model.predict(np.array([profile(part[i]) for i in rows]))
                found.loc[rows, "lang"] = [model.languages[k] for k in best]
                found.loc[rows, "score"] = score
            parts.append(found)
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": [], "score": []})

    return predict(text)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, held_out, lang_pred, score`` for every row of ``docs`` (``doc_id, text, lang``).

    The model learns from two thirds of the labelled rows, chosen by a checksum of the id; the others are marked as
    ``held_out``. ``lang_pred`` is ``und`` for a null text or one without a letter, and null if no row has a
    label to learn from. An empty table gives an empty result; other columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(docs.sparkSession, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of all documents."""
    return predicted_languages(read_table(spark, folder, "documents"))


def keep_texts_in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language, those with no letter; fill in ``lang`` where it is null."""
    found = docs.withColumn("_found", identify(spark, train(docs)))
    kept = found.where(~F.col("_found.lang").eqNullSafe(UNDETERMINED))
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found")

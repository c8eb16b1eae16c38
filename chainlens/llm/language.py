"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from chainlens.llm.grams import ranked

DIMENSIONS = 1024
UNKNOWN = "und"
BATCH_CHARS = 1 << 20
BATCH_TEXTS = 1 << 10
GRAM_BLOCK = 4096


def letter_vector(code: int) -> np.ndarray:
    """A fixed random vector of -1 and 1 for a letter; code 0 is a word's edge."""
    return (2 * np.random.default_rng([7, code]).integers(0, 2, DIMENSIONS) - 1).astype(np.int8)


def bundle(texts: list[str], groups: np.ndarray, n_groups: int) -> np.ndarray:
    """The summed n-gram vectors of the texts of each group.

    Every letter gives one n-gram: itself between its neighbours, where
    anything that is no letter is a word's edge.  The n-gram's vector binds
    the three letters' vectors, rotated by their places, by multiplication.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    signs, at = ranked(codes, 0x110000)
    is_letter = np.fromiter((chr(c).isalpha() for c in signs), bool, len(signs))
    alphabet, at = np.append(0, signs[is_letter]), (np.cumsum(is_letter) * is_letter)[at]
    owner = np.repeat(groups, [len(t) + 1 for t in lowered])
    middle = np.flatnonzero(at[1:-1]) + 1
    size = len(alphabet)
    grams, gram = ranked((at[middle - 1] * size + at[middle]) * size + at[middle + 1], size ** 3)
    cells, counts = np.unique(gram.astype(np.int64) * n_groups + owner[middle - 1], return_counts=True)
    letters = np.array([letter_vector(int(c)) for c in alphabet])
    once, twice = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
    out = np.zeros((n_groups, DIMENSIONS))
    for start in range(0, len(grams), GRAM_BLOCK):
        g = grams[start:start + GRAM_BLOCK]
        bound = twice[g // size // size] * once[g // size % size] * letters[g % size]
        own = slice(*np.searchsorted(cells, [start * n_groups, (start + len(g)) * n_groups]))
        table = np.zeros((len(g), n_groups), np.float32)
        table.ravel()[cells[own] - start * n_groups] = counts[own]
        out += table.T @ bound.astype(np.float32)
    return out


def batches(texts: list[str]) -> Iterator[slice]:
    """Runs of up to ``BATCH_TEXTS`` texts and ``BATCH_CHARS`` characters; a longer text stands alone."""
    start = chars = 0
    for i, t in enumerate(texts):
        if i - start == BATCH_TEXTS or chars and chars + len(t) > BATCH_CHARS:
            yield slice(start, i)
            start, chars = i, 0
        chars += len(t)
    if start < len(texts):
        yield slice(start, len(texts))


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One vector per language from all its texts; rows without text or language don't count.

    Sums of whole numbers, so the result doesn't depend on the order of rows.
    The driver receives one vector per language.
    """

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            texts, langs = frame["text"].tolist(), frame["lang"]
            for part in batches(texts):
                groups, names = pd.factorize(langs.iloc[part])
                for name, vector in zip(names, bundle(texts[part], groups, len(names))):
                    sums[name] = sums.get(name, 0) + np.rint(vector).astype(np.int64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    summed = (rows.mapInPandas(partial, "lang string, vector array<long>")
              .select("lang", F.posexplode("vector").alias("at", "value"))
              .groupBy("lang", "at").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("cells"))
              .select("lang", F.col("cells.value").alias("vector")))
    return {r["lang"]: np.array(r["vector"], float) for r in summed.collect() if any(r["vector"])}


def identify(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score``: the nearest profile by cosine, and that cosine (0 at least).

    A null text, or one without letters, is ``und`` with score 0, as is
    everything when there are no profiles.  Ties go to the first name.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[n] / np.linalg.norm(profiles[n]) for n in names]).reshape(len(names), DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def of(series: pd.Series) -> pd.DataFrame:
        texts = series.fillna("").tolist()
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for part in batches(texts) if names else ():
            vectors = bundle(texts[part], np.arange(part.stop - part.start), part.stop - part.start)
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ matrix.T / np.where(norms > 0, norms, 1)[:, None]
            found = np.flatnonzero(norms > 0)
            best = cosines.argmax(axis=1)[found]
            lang[part.start + found] = np.array(names, object)[best]
            score[part.start + found] = np.clip(cosines[found, best], 0, 1)
        return pd.DataFrame({"lang": lang, "score": score})

    return of(text)


def with_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that have a language: those with a letter.

    A missing ``lang`` becomes the nearest profile's, learned from the
    documents that have one; it stays null when none has.
    """
    found = identify(F.col(text), learn_profiles(docs, text, lang))["lang"]
    return (docs.where(F.col(text).rlike(r"\p{L}"))
            .withColumn(lang, F.coalesce(F.col(lang), F.when(found != UNKNOWN, found))))

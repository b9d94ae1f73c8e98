"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent runs of one to three characters of a text or a
language, most frequent first. A text gets the language whose profile is least
out of place: for each n-gram of the text, how far apart its two ranks are, or
the profile's whole length where the language's profile lacks it.

Defined results for odd input: a text that is null or has no letter gets
UNKNOWN and score 0, as does every text if no rows are labelled; case, digits,
marks and the number of blanks don't count; equal distances go to the language that
sorts first; rows that repeat are each labelled alike. Whole texts are counted,
in parts of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PROFILE_SIZE = 400
# Labelled documents that a language's profile is learned from, about; all if it has fewer.
DOCUMENTS_PER_LANGUAGE = 4000
# Characters counted at a time.
PART = 1 << 20

NO_LETTERS = re.compile(r"[\W\d_]+")


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, each as one number of up to three 21-bit characters, and how often each occurs."""
    found = []
    for at in range(0, len(text), PART):
        # Parts overlap by two characters, so that no run is lost; shorter runs in the overlap count once.
        words = f" {NO_LETTERS.sub(' ', text[max(0, at - 2):at + PART].lower()).strip()} "
        codes = np.frombuffer(words.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        pairs = codes[:-1] << 21 | codes[1:]
        found.append(np.unique(np.concatenate([codes[codes != 32], pairs, pairs[:-1] << 21 | codes[2:]]), return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)


def profile(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The `size` most frequent n-grams of a text, most frequent first, equal ones in their own order."""
    grams, counts = count_ngrams(text)
    if len(grams) > 2 * size:  # those that can't be among the first needn't be sorted
        enough = counts >= np.partition(counts, -size)[-size]
        grams, counts = grams[enough], counts[enough]
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, documents: int = DOCUMENTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """The profile of each language in `labelled(doc_id, text, lang)`; rows without text or lang teach nothing.

    A hash of doc_id chooses about `documents` rows of each language, whatever the
    size of the table; their n-grams are counted over the whole texts.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    shares = rows.groupBy("lang").agg((F.lit(documents) / F.count("*")).alias("share"))
    # One short row per language. Without the hint, texts would be shuffled by language first.
    chosen = rows.join(F.broadcast(shares), "lang").where(F.expr("pmod(xxhash64(doc_id), 1000000) < share * 1000000"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = count_ngrams("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= size))
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():  # `size` numbers a language
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


class Profiles:
    """Language profiles, arranged to look up the ranks of many n-grams at once."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self.size, self.languages = size, sorted(profiles)
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
        # What a language lacks has no rank; the last row is for n-grams that all lack.
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1)
        for column, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def language(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is: 1 if all ranks are equal, 0 if it lacks every n-gram."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        own = profile(text, self.size)
        place = np.searchsorted(self.grams, own)
        known = self.grams[np.minimum(place, len(self.grams) - 1)] == own
        ranks = self.ranks[np.where(known, place, -1)]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (self.size * len(own))


def identify(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """(lang, score) of whole texts."""
    known = Profiles(profiles, size)

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.language(t) for t in texts], columns=["lang", "score"])

    # One pass over the text, though several columns read its result.
    return nearest.asNondeterministic()(text)

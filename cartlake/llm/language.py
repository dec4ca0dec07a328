"""Language identification using rank-order profiles (Cavnar and Trenkle 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of lowercased text. Only letters are counted, and a
space marks a word boundary. Frequency ties are broken by code point order.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, pmod

from cartlake.llm.batches import iter_chunks
from cartlake.llm.columns import text_or_empty, with_struct_fields
from cartlake.plans.ranking import top_k_per_group

UNDETERMINED = "und"
MAX_PROFILE_ROWS = 2_000_000

_SPACE = ord(" ")
_NUM_CODE_POINTS = 0x110000
# Each n-gram is packed into one integer as three 21-bit code points. Shorter n-grams are right-padded with zeros.
_BITS_PER_CHAR = 21
_SHIFTS = np.array([2 * _BITS_PER_CHAR, _BITS_PER_CHAR, 0])
_CHARS_PER_SORT = 1 << 18
_NUM_SALT_BUCKETS = 256


def build_language_profiles(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 2000
) -> DataFrame:
    """Return the `size` most frequent n-grams across each language's texts: lang, gram, rank (zero-based).

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Counts are
    pre-aggregated before the shuffle, so tasks emit only distinct n-grams even for a heavily skewed language. Other
    columns are ignored, and empty input produces no profiles.
    """
    examples = docs.select(
        col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    counts = examples.dropna().mapInArrow(
        _count_ngrams_by_language, "lang string, gram string, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    # Large character sets produce many n-grams, so salt the key to avoid ranking a whole language in one task.
    salted = totals.withColumn("salt", pmod(F.hash("gram"), _NUM_SALT_BUCKETS))
    order_by = [desc("count"), "gram"]
    candidates = top_k_per_group(salted, ["lang", "salt"], order_by, size)
    ranked = top_k_per_group(candidates, ["lang"], order_by, size)
    return ranked.select("lang", "gram", (col("place") - 1).alias("rank"))


def predict_language(
    docs: DataFrame, profiles: DataFrame, text_col: str = "text", size: int = 400
) -> DataFrame:
    """Add `lang_pred`, the language whose profile is nearest to the `size` most frequent n-grams of the full text.

    Distance is the out-of-place measure: the sum of the n-grams' rank differences. An n-gram missing from a language
    incurs a penalty equal to the longest profile's length. `score` is 1 - distance / maximum distance, and `margin` is
    the score gap to the second-best language. Ties are broken by language name.

    Texts that are null or have no letters get 'und' with zero score and margin, as do all texts if `profiles` is empty.
    Rows are scored independently, including duplicates, and very long texts are counted in chunks. Empty input produces
    empty output, and input columns with the same name as an output column are overwritten.
    """
    table = (
        profiles.select("lang", "gram", "rank")
        .limit(MAX_PROFILE_ROWS + 1)
        .toArrow()
        .sort_by("gram")
    )
    if len(table) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"Profiles of over {MAX_PROFILE_ROWS} n-grams in all are too large to send to every task."
        )
    languages, language_ids = np.unique(table["lang"].to_numpy(), return_inverse=True)
    grams = _pack_ngrams(table["gram"].to_pylist())
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        (languages, grams, language_ids, table["rank"].to_numpy())
    )

    @arrow_udf("lang_pred string, score double, margin double")
    def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = _build_letter_mask()
        find_nearest = _ProfileIndex(*broadcast_profiles.value, size).nearest
        for texts in batches:
            predictions = [
                find_nearest(*_count_ngrams(text.as_py(), letters)) for text in texts
            ]
            yield pa.StructArray.from_arrays(
                list(zip(*predictions)), ["lang_pred", "score", "margin"]
            )

    return with_struct_fields(docs, nearest_language(text_or_empty(text_col)))


class _ProfileIndex:
    """Inverted index over all language profiles, stored as (gram, language id, rank) entries sorted by gram."""

    def __init__(
        self,
        languages: np.ndarray,
        grams: np.ndarray,
        language_ids: np.ndarray,
        ranks: np.ndarray,
        size: int,
    ):
        self.languages = languages
        self.speakers = language_ids
        self.ranks = ranks
        self.size = size
        self.grams, self.starts, self.counts = np.unique(
            grams, return_index=True, return_counts=True
        )
        self.penalty = max(size, int(ranks.max(initial=0)) + 1)

    def nearest(
        self, grams: np.ndarray, counts: np.ndarray
    ) -> tuple[str, float, float]:
        """Return the nearest language, its score and its margin for a text's n-gram counts."""
        if not len(grams) or not len(self.grams):
            return UNDETERMINED, 0.0, 0.0
        profile = grams[np.argsort(-counts, kind="stable")[: self.size]]
        gram_indices = np.minimum(self.grams.searchsorted(profile), len(self.grams) - 1)
        match_counts = self.counts[gram_indices] * (self.grams[gram_indices] == profile)
        doc_ranks = np.arange(len(profile)).repeat(match_counts)
        entries = (self.starts[gram_indices] + match_counts - match_counts.cumsum())[
            doc_ranks
        ] + np.arange(len(doc_ranks))
        similarities = self.penalty - np.abs(self.ranks[entries] - doc_ranks)
        scores = np.bincount(
            self.speakers[entries], similarities, len(self.languages) + 1
        ) / (self.penalty * len(profile))
        best, second = np.argsort(-scores, kind="stable")[:2]
        return self.languages[best], scores[best], scores[best] - scores[second]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    count_ngrams = partial(_count_ngrams, letters=_build_letter_mask())
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                grams, counts = count_ngrams(" ".join(texts.to_pylist()))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": _unpack_ngrams(grams),
                        "count": counts,
                    }
                )


def _count_ngrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = letters.take(code_points)
    chars = np.where(is_letter, code_points, _SPACE)[
        is_letter | np.concatenate([[True], is_letter[:-1]])
    ]
    partial_counts = [
        np.unique(
            _extract_ngrams(chars[start : start + _CHARS_PER_SORT + 2]),
            return_counts=True,
        )
        for start in range(0, len(chars), _CHARS_PER_SORT)
    ]
    if len(partial_counts) == 1:
        return partial_counts[0]
    grams, counts = map(np.concatenate, zip(*partial_counts))
    grams, inverse = np.unique(grams, return_inverse=True)
    return grams, np.bincount(inverse, counts).astype(np.int64)


def _extract_ngrams(chars: np.ndarray) -> np.ndarray:
    """Return the n-grams that start within the first `_CHARS_PER_SORT` characters. N-grams never span two words."""
    chars = chars.astype(np.int64)
    in_word = chars != _SPACE
    unigrams = chars << 2 * _BITS_PER_CHAR
    bigrams = unigrams[:-1] | chars[1:] << _BITS_PER_CHAR
    trigrams = bigrams[:-1] | chars[2:]
    chunk = slice(_CHARS_PER_SORT)
    return np.concatenate(
        [unigrams[chunk][in_word[chunk]], bigrams[chunk], trigrams[in_word[1:-1]]]
    )


def _build_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(_NUM_CODE_POINTS, dtype=np.uint32).view("U1"))


def _unpack_ngrams(grams: np.ndarray) -> pa.Array:
    code_points = (grams[:, None] >> _SHIFTS) & ((1 << _BITS_PER_CHAR) - 1)
    return pa.array(code_points.astype(np.uint32).view("U3").ravel(), pa.string())


def _pack_ngrams(grams: list[str]) -> np.ndarray:
    return (np.array(grams, "U3").view(np.uint32).reshape(-1, 3) << _SHIFTS).sum(axis=1)

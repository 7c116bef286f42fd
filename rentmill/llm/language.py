"""Language identification using rank-order n-gram profiles.

A profile ranks the most frequent character n-grams of a text or a language. A document is assigned
the language whose profile has the smallest out-of-place distance to its own (Cavnar and Trenkle,
"N-Gram-Based Text Categorization", 1994).

Words are runs of Unicode letters, lowercased and padded with a space on each side. N-grams have one
to three characters and are encoded losslessly by packing three code points into one integer. That
integer breaks ties between n-grams of equal frequency.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmill.llm.arrays import (
    SLICE_BYTES,
    find,
    counts_to_offsets,
    concat_ranges,
    slice_batches,
    value_counts,
    make_text_udf,
)

UNDETERMINED = "und"

_CODE_POINT_BITS = 21


class LanguageProfiles:
    """Ranked n-gram profiles for each language.

    Args:
        profiles: Mapping from language to its n-grams in descending order of frequency.
        size: Length of a full profile, also the penalty for an n-gram missing from it.
        document_size: Number of top n-grams in a document's profile.
    """

    def __init__(
        self, profiles: Mapping[str, Sequence[int]], size: int, document_size: int = 300
    ):
        self.languages = sorted(profiles)
        self.size = size
        self.document_size = document_size
        self.grams = np.array(
            sorted({ngram for profile in profiles.values() for ngram in profile}),
            np.int64,
        )
        # The last column represents all out-of-vocabulary n-grams.
        self.ranks = np.full((len(profiles), len(self.grams) + 1), -1, np.int32)
        for ranks, language in zip(self.ranks, self.languages):
            ranks[np.searchsorted(self.grams, profiles[language])] = range(
                len(profiles[language])
            )

    @classmethod
    def learn(
        cls,
        labelled_docs: DataFrame,
        size: int = 1_000,
        document_size: int = 300,
        max_languages: int = 400,
    ) -> LanguageProfiles:
        """Fit profiles from the top n-grams in the full ``text`` of rows with a non-null ``lang``.

        Counts are pre-aggregated in each task, so a dominant language does not cause skew. More than
        ``max_languages`` labels raise ValueError, which bounds the data collected and sent to tasks.
        """
        training_docs = labelled_docs.filter(F.col("lang").isNotNull()).select(
            "lang", "text"
        )
        partial_counts = training_docs.mapInArrow(
            _count_by_language, "lang string, gram long, count long"
        )
        totals = partial_counts.groupBy("lang", "gram").agg(
            F.sum("count").alias("count")
        )
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
        )
        ranked = totals.select("lang", rank.alias("rank"), "gram").filter(
            F.col("rank") <= size
        )
        sorted_ngrams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
        profiles = (
            ranked.groupBy("lang")
            .agg(sorted_ngrams)
            .orderBy("lang")
            .take(max_languages + 1)
        )
        if len(profiles) > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        return cls(dict(profiles), size, document_size)

    def identify(self, text: Column | str) -> Column:
        """Predict the full text's language as a struct of ``lang_pred``, ``score`` and ``margin``.

        The score is 1 minus the ratio of the out-of-place distance to its maximum, and the margin is
        the lead over the runner-up. Ties are broken by language name. Texts that are null or have no
        letters get ``und`` and zeros, as do all texts if no profiles were learned.
        """
        return make_text_udf(
            self._predict, "lang_pred string, score double, margin double"
        )(text)

    def keep_recognised(
        self,
        documents: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.2,
    ) -> DataFrame:
        """Filter to documents in ``languages`` (any by default) scoring at least ``min_score``.

        The default threshold rejects texts with almost no overlap with any profile, such as those
        in another script. Texts with no letters are always dropped.
        """
        allowed_languages = [
            name for name in languages or self.languages if name != UNDETERMINED
        ]
        scored = documents.select(
            F.struct("*").alias("row"), self.identify("text").alias("found")
        )
        is_accepted = F.col("found.lang_pred").isin(allowed_languages) & (
            F.col("found.score") >= min_score
        )
        return scored.filter(is_accepted).select("row.*")

    def _predict(self, texts: pa.Array) -> pa.Array:
        doc_indices, ngrams, counts = count_ngrams(texts, np.arange(len(texts)))
        order = _argsort_by_group_and_frequency(doc_indices, counts)
        n_distinct = np.bincount(doc_indices, minlength=len(texts))
        lengths = np.minimum(n_distinct, self.document_size)
        top_indices = order[concat_ranges(counts_to_offsets(n_distinct)[:-1], lengths)]
        doc_ranks = concat_ranges(0, lengths)
        doc_indices = doc_indices[top_indices]
        vocab_indices = find(self.grams, ngrams[top_indices])

        # Two extra rows of zeros guarantee a runner-up, even with a single language.
        scores = np.zeros((len(self.languages) + 2, len(texts)))
        for score, ranks in zip(scores, self.ranks):
            lang_ranks = ranks[vocab_indices]
            distance = np.where(
                lang_ranks < 0, self.size, abs(lang_ranks - doc_ranks)
            ).clip(max=self.size)
            score[:] = np.bincount(doc_indices, self.size - distance, len(texts))
        scores /= np.maximum(lengths, 1) * self.size
        best_indices = np.where(lengths > 0, scores.argmax(axis=0), len(self.languages))
        second_scores, best_scores = np.sort(scores, axis=0)[-2:]
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [predictions, best_scores, best_scores - second_scores],
            ["lang_pred", "score", "margin"],
        )


def count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (group, n-gram, count) arrays for texts assigned to at most 1,024 groups."""
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, " "]).encode("utf-32-le"), "<u4"
    )
    offsets = counts_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    )

    # Dictionary-encode only the letters that occur, to keep the keys short and fast to sort.
    # Id 0 pads short n-grams, and id 1 is the space.
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalised = [
        ord(chr(point).lower()[0] if chr(point).isalpha() else " ")
        for point in distinct_points
    ]
    alphabet, alphabet_ids = np.unique([0, *normalised], return_inverse=True)
    bits = (len(alphabet) - 1).bit_length()
    key_dtype = (
        np.uint32 if 3 * bits + int(group_ids.max()).bit_length() <= 32 else np.uint64
    )
    point_to_id = np.zeros(distinct_points[-1] + 1, key_dtype)
    point_to_id[distinct_points] = alphabet_ids[1:]

    keys = counts = None
    for start in range(0, offsets[-1], 2 * SLICE_BYTES):
        stop = min(start + 2 * SLICE_BYTES, offsets[-1])
        char_ids = point_to_id[code_points[start : stop + 2]]
        group_prefix = np.repeat(
            group_ids.astype(key_dtype) << 3 * bits, np.diff(offsets.clip(start, stop))
        )
        left = char_ids[:-2]
        middle = char_ids[1:-1]
        right = char_ids[2:]
        bigrams = left << bits | middle
        in_word = middle > 1
        ngram_keys = [
            (group_prefix | middle)[in_word],
            (group_prefix | bigrams)[in_word | (left > 1)],
            (group_prefix | bigrams << bits | right)[in_word],
        ]
        new_keys, new_counts = value_counts(np.concatenate(ngram_keys))
        if keys is not None:
            new_keys, new_counts = value_counts(
                np.append(keys, new_keys), np.append(counts, new_counts)
            )
        keys, counts = new_keys, new_counts

    ngrams = np.zeros(len(keys), np.int64)
    for position in range(3):
        ngrams |= (
            alphabet[keys >> position * bits & (1 << bits) - 1]
            << position * _CODE_POINT_BITS
        )
    return (keys >> 3 * bits).astype(np.int64), ngrams, counts


def _argsort_by_group_and_frequency(
    group_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return a stable argsort by group, then descending count, using radix sort where possible."""
    sort_keys = counts.max(initial=0) - counts
    order = np.argsort(
        sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0))), kind="stable"
    )
    return order[np.argsort(group_ids[order].astype(np.uint16), kind="stable")]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        for batch_slice in slice_batches([batch]):
            labels = batch_slice["lang"].dictionary_encode()
            groups, ngrams, counts = count_ngrams(
                batch_slice["text"], labels.indices.to_numpy()
            )
            columns = {
                "lang": labels.dictionary.take(groups),
                "gram": ngrams,
                "count": counts,
            }
            partial_counts.append(pa.record_batch(columns))
        if partial_counts:
            groups = pa.Table.from_batches(partial_counts).group_by(
                ["lang", "gram"], use_threads=False
            )
            totals = groups.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
            yield from totals.select(["lang", "gram", "count"]).to_batches()

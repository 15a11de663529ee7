"""Identify the language of full texts with a byte-level convolutional network."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    countDistinct,
    shiftrightunsigned,
    xxhash64,
)

from puzzleshelf.llm.arrays import iter_text_slices, to_byte_buffer
from puzzleshelf.llm.byte_network import PADDING, ByteNetwork, split_windows
from puzzleshelf.llm.documents import select_and_repartition_texts
from puzzleshelf.operators.ordering import top_k
from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.operators.sizing import coalesce_by_input_size
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize

UNDETERMINED = "und"
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A network that classifies windows of ``window_bytes``, with a language label per class."""

    languages: tuple[str, ...]
    network: ByteNetwork
    window_bytes: int

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        text_probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            windows, row_idx = split_windows(*to_byte_buffer(texts), self.window_bytes)
            window_lengths = np.count_nonzero(windows != PADDING, axis=1)
            weights = window_lengths / np.bincount(row_idx, window_lengths)[row_idx]
            for class_idx, window_probs in enumerate(
                self.network.probabilities(windows).T, 1
            ):
                text_probs[:, class_idx] = np.bincount(
                    row_idx, window_probs * weights, len(texts)
                )
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        text_probs *= has_letter.to_numpy(zero_copy_only=False)[:, None]
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            text_probs.argmax(axis=1)
        )
        scores = np.minimum(text_probs.max(axis=1), 1)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its mean probability over the text."""

        @arrow_udf("struct<lang_pred: string, score: double>")
        def classify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._classify(texts[batch]) for batch in iter_text_slices(texts)]
            )

        return classify(text.cast("string"))


def _sample_training_texts(
    labelled_df: DataFrame, rows_per_language: int, max_rows: int
) -> pa.Table:
    """Return a bounded, stratified sample of full texts, chosen deterministically by text hash."""
    # Downsample each language by hash on the map side, so that few rows are shuffled.
    # Duplicates share a hash, so the sampling rate is based on the distinct count of eligible texts.
    valid_df = labelled_df.dropna(subset="lang").where(col("text").rlike(_LETTER))
    hashed_df = valid_df.withColumn("lot", shiftrightunsigned(xxhash64("text"), 1))
    counts_df = materialize(
        coalesce_by_input_size(
            hashed_df.groupBy("lang").agg(countDistinct("lot").alias("texts"))
        )
    )
    is_sampled = col("lot") / 2.0**63 * col("texts") < 2 * rows_per_language
    oversampled_df = lookup(
        hashed_df, counts_df, ["lang"], spread_by=["lot"], sample_from=labelled_df
    ).where(is_sampled)
    candidates_df = oversampled_df.select("lang", "lot", "text").distinct()
    sample_df = top_k(candidates_df, ["lang"], ["lot"], rows_per_language)
    return (
        sample_df.orderBy("place", "lang")
        .limit(max_rows)
        .select("lang", "text")
        .toArrow()
    )


def fit_language_model(
    docs: DataFrame,
    *,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
    window_bytes: int = 64,
    widths: Sequence[int] = (2, 3, 5),
    filters: int = 16,
    steps_per_language: int = 100,
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on up to ``rows_per_language`` distinct texts per label and ``max_rows`` in total.

    Training covers every window of the sampled texts, regardless of length, and runs for at least
    ``steps_per_language`` steps per language. Rows with a null label or no letters are dropped. If
    none remain, the model predicts undetermined for every text. The result does not depend on row
    order or partitioning.
    """
    labelled_df = docs.select(
        *alias_columns(
            lang=col(label_column).cast("string"), text=col(text_column).cast("string")
        )
    )
    sample = _sample_training_texts(labelled_df, rows_per_language, max_rows)
    languages = tuple(sorted(set(sample["lang"].to_pylist())))
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(widths, filters, len(languages), rng)
    if languages:
        windows, row_idx = split_windows(*to_byte_buffer(sample["text"]), window_bytes)
        class_idx = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
        network.train(
            windows, class_idx[row_idx], steps_per_language * len(languages), rng
        )
    return LanguageModel(languages, network, window_bytes)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row.

    Every window of a text is classified and weighted by its length. Text that is null or has no
    letters gets ``und`` with score 0. Ties go to the language that sorts first. Duplicate rows and
    rows with a null id are preserved. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = select_and_repartition_texts(docs, id_column, text_column)
    return texts_df.withColumn("found", model.predict(col("text"))).select(
        "doc_id", "found.*"
    )


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Defaults to all of the model's languages. Undetermined texts are always dropped. All input
    columns are preserved.
    """
    allowed_languages = [
        lang for lang in model.languages if languages is None or lang in languages
    ]
    prediction = model.predict(col(text_column))
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )

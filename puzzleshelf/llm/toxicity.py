"""Score texts for toxicity with a linear model trained with counterfactual logit pairing.

Labelled data tends to mention some groups mostly in abusive texts, so a plain classifier learns to
treat the mention itself as toxic. Here each labelled text is paired with copies whose identity terms
are swapped, and any difference between their logits is penalised (Garg et al., 2019).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    percentile,
    when,
    xxhash64,
)

from puzzleshelf.llm.arrays import expand_counts, mix_bits, iter_text_slices
from puzzleshelf.llm.documents import select_id_and_text, select_and_repartition_texts
from puzzleshelf.llm.optimiser import Adam
from puzzleshelf.llm.words import split_words
from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.operators.sizing import repartition_small_input
from puzzleshelf.sources.scratch import materialize

# Sets of interchangeable identity terms. Each set starts with neutral words, so the model learns to
# give a mention of any group as little weight as a neutral word.
IDENTITY_TERMS = (
    "local ordinary african american arab asian atheist bisexual black blind buddhist catholic "
    "chinese christian deaf disabled elderly european female gay heterosexual hindu hispanic "
    "homosexual indian jewish latino lesbian male mexican muslim nonbinary protestant queer sikh "
    "straight trans transgender white".split(),
    "people neighbours africans americans arabs asians atheists buddhists catholics christians "
    "europeans gays hindus immigrants jews latinos lesbians men mexicans muslims refugees sikhs "
    "women".split(),
    "person neighbour boy girl immigrant jew man refugee woman".split(),
)

_STEM_LENGTHS = (4, 6)
_TABLE_BITS = 22
_LENGTH_PRIOR = 100
_EVIDENCE_UNIT = 2.0**-24
_MIN_WINDOW_WORDS = 16
# The fraction of non-toxic training texts that may be flagged because of one of their windows.
_WINDOW_FALSE_POSITIVE_RATE = 0.001
# Critical value of a G-test with one degree of freedom at p = 0.01.
_MIN_EVIDENCE = 6.63
_SPARSITY, _SHRINKAGE = 0.05, 0.01


class _Tokens(NamedTuple):
    """The words of ``n_rows`` texts. ``forms`` has one row of word hashes and one per stem length."""

    forms: np.ndarray
    rows: np.ndarray
    n_rows: int

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word position of every word, stem and bigram."""
        word_hashes = self.forms[0]
        same_row = self.rows[1:] == self.rows[:-1]
        bigrams = mix_bits(word_hashes[:-1] * np.uint64(3) + word_hashes[1:])[same_row]
        positions = [np.arange(len(word_hashes))] * len(self.forms) + [
            np.flatnonzero(same_row)
        ]
        return np.concatenate([*self.forms, bigrams]).view(np.int64), np.concatenate(
            positions
        )

    def lengths(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.n_rows)


def _tokens(texts: pa.Array) -> _Tokens:
    words = split_words(texts)
    stems = [words.stem_hashes(size) + np.uint64(size) for size in _STEM_LENGTHS]
    return _Tokens(np.stack([words.hashes(), *stems]), words.rows, len(texts))


class _SparseMatrix(NamedTuple):
    """A sparse matrix with ``n_rows`` rows in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, errors: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], n_columns)


def _length_normalization(n_words: np.ndarray | int) -> np.ndarray:
    return np.sqrt(_LENGTH_PRIOR / (_LENGTH_PRIOR + n_words))


class _Vocabulary:
    """Vectorises texts as counts of selected features, normalised by the square root of text length."""

    def __init__(self, features: np.ndarray) -> None:
        self.features = features
        self.may_be_chosen = np.zeros(1 << _TABLE_BITS, bool)
        self.may_be_chosen[features & (1 << _TABLE_BITS) - 1] = True

    def find(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and column index of each occurrence of a selected feature."""
        hashes, positions = tokens.features()
        candidates = np.flatnonzero(self.may_be_chosen[hashes & (1 << _TABLE_BITS) - 1])
        columns = np.searchsorted(self.features, hashes[candidates])
        is_match = self.features.take(columns, mode="clip") == hashes[candidates]
        return positions[candidates[is_match]], columns[is_match]

    def matrix(self, tokens: _Tokens) -> _SparseMatrix:
        positions, columns = self.find(tokens)
        rows = tokens.rows[positions]
        return _SparseMatrix(
            rows, columns, _length_normalization(tokens.lengths())[rows], tokens.n_rows
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with ``weights`` for ``features``, the sorted hashes of words, stems and bigrams.

    Longer texts have more windows and so more chances of a false positive. To correct for this, a
    window's logit is reduced by ``window_penalty`` times log(text length / window width).
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    window_penalty: float = 0.0

    def _logits(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield full-text logits, maximum window logits and log window counts for each slice of texts.

        The last two have one row per window width. The window count is text length / window width.
        """
        vocabulary = _Vocabulary(self.features)
        for row_slice in iter_text_slices(texts):
            tokens = _tokens(texts[row_slice])
            positions, columns = vocabulary.find(tokens)
            order = np.argsort(positions, kind="stable")
            positions = positions[order]
            weights = self.weights[columns[order]]
            rows = tokens.rows[positions]
            lengths = tokens.lengths()
            text_logits = (
                np.bincount(rows, weights, tokens.n_rows)
                * _length_normalization(lengths)
                + self.bias
            )

            # Integer prefix sums are exact, so a text's score does not depend on its batch.
            prefix_sums = np.append(
                0, np.cumsum(np.rint(weights / _EVIDENCE_UNIT).astype(np.int64))
            )
            text_ends = np.cumsum(lengths)[rows]
            n_widths = int(lengths.max(initial=0) // _MIN_WINDOW_WORDS).bit_length()
            widths = _MIN_WINDOW_WORDS << np.arange(n_widths)[:, None]
            max_sums = np.zeros((n_widths, tokens.n_rows), np.int64)
            for width, sums in zip(widths, max_sums):
                # Weights are non-negative, so checking windows that start at a feature finds the maximum.
                stops = np.searchsorted(
                    positions, np.minimum(positions + width, text_ends)
                )
                np.maximum.at(sums, rows, prefix_sums[stops] - prefix_sums[:-1])
            window_logits = (
                max_sums * _EVIDENCE_UNIT * _length_normalization(widths) + self.bias
            )
            log_n_windows = np.log(np.maximum(lengths, widths + 1) / widths)
            yield text_logits, np.where(
                widths < lengths, window_logits, -np.inf
            ), log_n_windows

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the full text or its most toxic window, whichever is higher.

        Sliding windows of 16, 32, 64, ... words, up to the text's length, start at every word.
        """

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            logits = [
                np.vstack(
                    [text_logits, window_logits - self.window_penalty * log_n_windows]
                ).max(axis=0)
                for text_logits, window_logits, log_n_windows in self._logits(texts)
            ]
            return pa.array(_sigmoid(np.concatenate(logits)))

        return score_texts(text.cast("string"))

    def _calibrated(self, non_toxic_docs: DataFrame) -> "ToxicityModel":
        """Return a copy with the smallest window penalty that meets the target false positive rate."""

        @arrow_udf("double")
        def compute_min_penalty(texts: pa.Array) -> pa.Array:
            penalties = [
                np.where(
                    text_logits < 0,
                    (window_logits / log_n_windows).max(axis=0, initial=0),
                    0,
                )
                for text_logits, window_logits, log_n_windows in self._logits(texts)
            ]
            return pa.array(np.concatenate(penalties))

        min_penalties = non_toxic_docs.select(
            compute_min_penalty("text").alias("penalty")
        )
        penalty = min_penalties.agg(
            percentile("penalty", 1 - _WINDOW_FALSE_POSITIVE_RATE)
        ).first()[0]
        return replace(self, window_penalty=penalty or 0.0)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            tokens = _tokens(batch["text"][row_slice])
            hashes, positions = tokens.features()
            rows = tokens.rows[positions]
            _, first_indices = np.unique(
                hashes + rows * 0x2545F4914F6CDD1D, return_index=True
            )
            features, inverse = np.unique(hashes[first_indices], return_inverse=True)
            labels = batch["label"][row_slice].to_numpy()[rows[first_indices]]
            counts = np.bincount(inverse)
            toxic_counts = np.bincount(inverse, labels).astype(np.int64)
            yield pa.record_batch(
                {"feature": features, "texts": counts, "toxic": toxic_counts}
            )


def _select_discriminative_features(sample: DataFrame) -> np.ndarray:
    """Select features at least twice as frequent in toxic texts as in others that also pass a G-test."""
    total, toxic_total = sample.agg(count("*"), count_if(col("label") == 1)).first()
    clean_total = total - toxic_total
    counts = (
        sample.mapInArrow(_count_features, "feature long, texts long, toxic long")
        .groupBy("feature")
        .agg(
            *alias_columns(toxic=F.sum("toxic"), clean=F.sum("texts") - F.sum("toxic"))
        )
    )
    n_toxic, n_clean = col("toxic"), col("clean")

    def log_likelihood(successes: Column, failures: Column) -> Column:
        trials = successes + failures
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0) for n in (successes, failures)
        )

    g_statistic = 2 * (
        log_likelihood(n_toxic, n_clean)
        + log_likelihood(toxic_total - n_toxic, clean_total - n_clean)
        - log_likelihood(lit(toxic_total), lit(clean_total))
    )
    is_discriminative = (n_toxic * clean_total >= 2 * n_clean * toxic_total) & (
        g_statistic >= _MIN_EVIDENCE
    )
    return np.sort(
        counts.where(is_discriminative)
        .select("feature")
        .toArrow()["feature"]
        .to_numpy()
    )


def _swap_identity_terms(
    tokens: _Tokens, terms: Sequence[Sequence[str]], seeds: np.ndarray
) -> _Tokens:
    """Replace each identity term with one from its set, chosen by hashing the text's seed and term position."""
    forms = tokens.forms.copy()
    for term_set in terms:
        replacements = _tokens(pa.array([" ".join(term_set)])).forms
        matches = np.flatnonzero(np.isin(tokens.forms[0], replacements[0]))
        positions = matches - np.searchsorted(tokens.rows, tokens.rows[matches])
        draws = mix_bits((seeds[tokens.rows[matches]] + positions).view(np.uint64))
        forms[:, matches] = replacements[:, draws % np.uint64(replacements.shape[1])]
    return tokens._replace(forms=forms)


def _build_training_examples(
    batch: pa.RecordBatch,
    vocabulary: _Vocabulary,
    terms: Sequence[Sequence[str]],
    swaps: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's feature vector as ``swap`` 0, then its difference from each counterfactual copy."""
    tokens = _tokens(batch["text"])
    seeds = batch["lot"].to_numpy()
    original = vocabulary.matrix(tokens)
    width = len(vocabulary.features) + 1
    for swap in range(swaps + 1):
        flat_indices = original.rows * width + original.columns
        values = original.values
        if swap:
            swapped = vocabulary.matrix(
                _swap_identity_terms(tokens, terms, seeds + (swap << 32))
            )
            flat_indices = np.concatenate(
                [flat_indices, swapped.rows * width + swapped.columns]
            )
            values = np.concatenate([values, -swapped.values])
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        sums = np.bincount(inverse, values, len(flat_indices)).astype(np.float32)
        flat_indices = flat_indices[abs(sums) > 1e-6]
        sums = sums[abs(sums) > 1e-6]
        offsets = np.searchsorted(
            flat_indices, np.arange(len(batch) + 1) * width
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "lot": seeds,
                "swap": np.full(len(batch), swap),
                "label": batch["label"],
                "columns": pa.ListArray.from_arrays(
                    offsets, (flat_indices % width).astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, sums),
            }
        )


def _as_matrix(examples: pa.Table) -> _SparseMatrix:
    rows, _ = expand_counts(pc.list_value_length(examples["columns"]).to_numpy())
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    return _SparseMatrix(rows, columns, values, len(examples))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pairing_penalty: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swaps: int = 2,
    max_rows: int = 20_000,
    steps: int = 300,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a logistic regression on the full texts of up to ``max_rows`` of the ids in ``labels``.

    The loss is the log loss plus ``pairing_penalty`` times the squared logit difference, averaged
    over ``swaps`` copies with swapped identity terms. Weights are constrained to be non-negative,
    so benign words cannot offset toxic ones. Feature counting and pairing run in Spark; only the
    sparse vectors of the sampled texts are collected to the driver. The window penalty is then
    calibrated so that windows cause false positives in at most about 0.1% of non-toxic texts.

    Null labels and ids are ignored, an id is toxic if any of its labels is above 0, and texts are
    deduplicated to one per id. With no labels, the model scores every text just under 0.5.
    """
    sampled_labels = (
        labels.select(
            *alias_columns(doc_id=col(id_column).cast("long"), label=col(label_column))
        )
        .dropna()
        .groupBy("doc_id")
        .agg((F.max(col("label").cast("double")) > 0).cast("long").alias("label"))
        .withColumn("lot", xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_rows)
    )
    labelled_docs = select_id_and_text(docs, id_column, text_column).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        labelled_docs.groupBy("lot", "label").agg(F.max("text").alias("text"))
    )
    sample = repartition_small_input(sample, "lot")
    features = _select_discriminative_features(sample)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(features)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield from _build_training_examples(
                    batch[row_slice], vocabulary, identity_terms, swaps
                )

    schema = "lot long, swap long, label long, columns array<int>, values array<float>"
    examples = sample.mapInArrow(vectorise, schema).toArrow()
    examples = examples.sort_by([("swap", "ascending"), ("lot", "ascending")])
    n_texts = len(examples) // (swaps + 1)
    feature_matrix = _as_matrix(examples[:n_texts])
    delta_matrix = _as_matrix(examples[n_texts:])
    targets = examples["label"][:n_texts].to_numpy()

    weights = np.zeros(len(features))
    bias = np.log([(targets.sum() + 0.99) / (n_texts - targets.sum() + 1)])
    optimiser = Adam([weights, bias], rate=0.3, steps=steps)
    for _ in range(steps):
        errors = _sigmoid(feature_matrix.times(weights) + bias) - targets
        pairing_errors = (
            2 * pairing_penalty / max(swaps, 1) * delta_matrix.times(weights)
        )
        gradient = (
            feature_matrix.transposed_times(errors, len(weights))
            + _SPARSITY
            + _SHRINKAGE * weights
        )
        optimiser.step(
            [
                gradient + delta_matrix.transposed_times(pairing_errors, len(weights)),
                errors.sum(),
            ]
        )
        np.maximum(weights, 0, out=weights)
    model = ToxicityModel(features[weights > 0], weights[weights > 0], bias.item())
    return model._calibrated(sample.where("label = 0"))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if score >= 0.5) for each row.

    Null texts and texts with no words get the model's lowest score, and long texts are never
    truncated. Duplicate rows and rows with a null id are preserved. Other columns are ignored, and
    empty input returns no rows.
    """
    return (
        select_and_repartition_texts(docs, id_column, text_column)
        .select("doc_id", model.score(col("text")).alias("score"))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )

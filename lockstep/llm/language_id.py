"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017. It is
trained with stochastic gradient descent on a bounded sample, and its confidence is calibrated on a
held-out split of that sample. Prediction uses the full text and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lockstep.llm.analysis import with_analysis
from lockstep.llm.rows import nest_row, hash_sample, unnest_row

UNDETERMINED = "und"
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SUBWORD_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    Attributes:
        max_documents: Maximum sample size, split equally across languages. Also the maximum number
            of languages.
        excerpt_chars: Excerpt lengths. Each sampled text yields one example per length, at a
            pseudo-random offset. Short excerpts let calibration lower confidence on short inputs.
        bucket_bits: Subwords are hashed into ``2 ** bucket_bits`` embedding buckets.
        dimensions: Embedding size. With the defaults the model takes 4 MB.
        epochs: Number of passes over the examples.
        learning_rate: Initial learning rate, which decays linearly to zero.
        precision: Required precision on accepted calibration examples.
        seed: Random seed for weight initialisation and example order.
    """

    max_documents: int = 3000
    excerpt_chars: tuple[int, ...] = (12, 60, 400)
    bucket_bits: int = 16
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.1
    precision: float = 0.995
    seed: int = 0


def subword_buckets(text: str, bucket_bits: int) -> np.ndarray:
    """Return the hash bucket of every UTF-8 byte n-gram (n = 2 to 4) in each space-padded word."""
    data = b" " + text.lower().encode().translate(_LETTERS_ONLY) + b"    "
    count = len(data) - 3
    ngrams = np.ndarray((count,), "<u4", data, strides=(1,)).copy()
    is_letter = np.frombuffer(data, np.uint8) != _SPACE
    first, second, third = (is_letter[offset : offset + count] for offset in range(3))
    subwords = np.concatenate(
        [
            ngrams[first | second] & 0xFFFF,
            ngrams[second] & 0xFFFFFF,
            ngrams[second & third],
        ]
    )
    return (subwords * _HASH_MULTIPLIER) >> np.uint32(32 - bucket_bits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class LanguageModel:
    """Callable classifier that maps UTF-8 text to ``(language, score, rejected)``."""

    def __init__(self, languages: list[str], config: Training) -> None:
        self.languages = languages
        self._training = config
        shape = (config.dimensions, len(languages))
        rng = np.random.default_rng(config.seed)
        self._weights = rng.normal(0, 0.5, shape).astype(np.float32)
        self._embeddings = np.zeros(
            (1 << config.bucket_bits, config.dimensions), np.float32
        )
        # Logits are scaled by _sharpness * n / (n + _half_trust) for a text of n subwords.
        self._sharpness, self._half_trust = 1.0, 0.0
        self.threshold = 0.5

    def fit(self, examples: list[Row]) -> None:
        """Minimise cross-entropy with one SGD step per example per epoch."""
        encoded = []
        for example in examples:
            subwords = subword_buckets(example.excerpt, self._training.bucket_bits)
            buckets, counts = np.unique(subwords, return_counts=True)
            frequencies = (counts / counts.sum()).astype(np.float32)
            encoded.append((buckets, frequencies, self.languages.index(example.lang)))
        rng = np.random.default_rng(self._training.seed)
        order = np.concatenate(
            [rng.permutation(len(encoded)) for _ in range(self._training.epochs)]
        )
        for step, index in enumerate(order):
            learning_rate = self._training.learning_rate * (1 - step / len(order))
            buckets, frequencies, label = encoded[index]
            embeddings = self._embeddings[buckets]
            mean_embedding = frequencies @ embeddings
            error = _softmax(mean_embedding @ self._weights)
            error[label] -= 1
            # Normalise the step so the update to the mean embedding is independent of text length.
            gradient = np.outer(
                frequencies / (frequencies @ frequencies), self._weights @ error
            )
            self._embeddings[buckets] = embeddings - learning_rate * gradient
            self._weights -= learning_rate * np.outer(mean_embedding, error)

    def calibrate(self, examples: list[Row]) -> None:
        """Fit the logit scale by maximum likelihood, then tune the threshold for precision."""
        if not examples:
            return
        logits, n_subwords = map(
            np.array, zip(*(self._logits(row.excerpt) for row in examples))
        )
        labels = np.array([self.languages.index(row.lang) for row in examples])

        def predict_proba(scale: tuple[float, float]) -> np.ndarray:
            return _softmax(
                logits * (scale[0] * n_subwords / (n_subwords + scale[1]))[:, None]
            )

        def log_likelihood(scale: tuple[float, float]) -> float:
            return np.log(
                predict_proba(scale)[np.arange(len(labels)), labels] + 1e-12
            ).sum()

        best_scale = max(
            product(np.geomspace(0.25, 8, 16), (0, 10, 30, 100)), key=log_likelihood
        )
        self._sharpness, self._half_trust = best_scale
        scores = predict_proba(best_scale).max(axis=1)
        score_order = np.argsort(-scores, kind="stable")
        n_correct = (logits.argmax(axis=1) == labels)[score_order].cumsum()
        meets_precision = n_correct >= self._training.precision * np.arange(
            1, len(n_correct) + 1
        )
        self.threshold = max(
            0.5, float(scores[score_order][meets_precision].min(initial=1.0))
        )

    def _logits(self, text: str) -> tuple[np.ndarray, int]:
        buckets = subword_buckets(text, self._training.bucket_bits)
        embedding_sum = np.zeros(self._training.dimensions)
        for start in range(0, len(buckets), _SUBWORD_BATCH_SIZE):
            embeddings = self._embeddings.take(
                buckets[start : start + _SUBWORD_BATCH_SIZE], axis=0
            )
            embedding_sum += np.ones(len(embeddings), np.float32) @ embeddings
        return embedding_sum / len(buckets) @ self._weights, len(buckets)

    def __call__(self, data: bytes) -> tuple[str, float, bool]:
        text = data.decode(errors="replace")
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, True
        logits, n_subwords = self._logits(text)
        probs = _softmax(
            logits * self._sharpness * n_subwords / (n_subwords + self._half_trust)
        )
        score = float(probs.max())
        return self.languages[probs.argmax()], score, score < self.threshold


def train_language_model(
    labelled_docs: DataFrame, config: Training = Training()
) -> LanguageModel:
    """Train a model on ``doc_id, text, lang`` rows, skipping those with no label or no letters.

    ``doc_id`` is used only for sampling. A fifth of the sampled texts is held out for calibration,
    unless that would leave a language without training examples. If no rows are usable, the
    returned model has no languages.
    """
    labelled_docs = labelled_docs.select(
        "doc_id", "text", F.col("lang").cast("string")
    ).dropna(subset=["text", "lang"])
    lang_counts = (
        labelled_docs.groupBy("lang").count().limit(config.max_documents + 1).collect()
    )
    if len(lang_counts) > config.max_documents:
        raise ValueError("there are more languages than max_documents")
    examples = (
        _sample_examples(labelled_docs, dict(lang_counts), config)
        if lang_counts
        else []
    )
    train_langs = {example.lang for example in examples if not example.set_aside}
    model = LanguageModel(sorted({example.lang for example in examples}), config)
    model.fit(
        [row for row in examples if not row.set_aside or row.lang not in train_langs]
    )
    model.calibrate(
        [row for row in examples if row.set_aside and row.lang in train_langs]
    )
    return model


def _sample_examples(
    labelled_docs: DataFrame, counts: dict[str, int], config: Training
) -> list[Row]:
    quota = config.max_documents / len(counts)
    fractions = F.map_from_arrays(
        F.lit(list(counts)), F.lit([quota / n for n in counts.values()])
    )
    n_offsets = F.greatest(F.lit(1), F.length("text") - F.col("chars") + 1)
    start = (F.pmod(F.xxhash64("doc_id", "chars"), n_offsets) + 1).cast("int")
    excerpts = (
        hash_sample(labelled_docs, fractions[F.col("lang")], config.max_documents)
        .withColumn("chars", F.explode(F.lit(list(config.excerpt_chars))))
        .select(
            "lang",
            F.col("text").substr(start, F.col("chars")).alias("excerpt"),
            (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("set_aside"),
        )
    )
    return sorted(row for row in excerpts.collect() if _has_letter(row.excerpt))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score`` and ``rejected``, using only the text column.

    ``rejected`` flags predictions below the model's threshold. If the text is null or has no
    letters, or the model has no languages, the result is ``und`` with score 0 and is rejected. Ties
    are broken by language name. Duplicate rows get identical results, and empty input returns an
    empty DataFrame.
    """
    schema = "lang_pred string, score double, rejected boolean"
    predictions = with_analysis(nest_row(docs), model, schema, "row.text")
    return unnest_row(predictions, "lang_pred", "score", "rejected")

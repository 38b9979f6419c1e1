"""Detect credentials using regex patterns and a token randomness score.

Two character-level Markov chains are trained on labeled samples, one on random strings and one on
ordinary identifiers. A long token is reported if it is clearly more likely under the first.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.rows import hash_sample, let
from lockstep.llm.spans import Span, redact_spans, with_spans

_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_MIN_ASSIGNED_CHARS = 6
BASE_KINDS = tuple(_PATTERNS)
KINDS = (*BASE_KINDS, "random")

_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+", "/_-")
_ALPHABET = "".join(_CLASSES)
_CLASS_OF = np.repeat(np.arange(len(_CLASSES)), [len(chars) for chars in _CLASSES])
_TO_STATES = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))
# Interpolation weight of the character-class model, used as a backoff for unseen bigrams.
_BACKOFF = 0.3

# Common source code words, mixed into the identifiers generated from a prose corpus.
_CODE_WORDS = """
abstract access account adapter add application array async authentication block buffer build button
cache callback check class client column config connection content context controller count create
current data default delete display document download element engine error event exception execute
export factory field file filter find format function get global group handler header helper http
image index init input instance interface item java json key layout length library list listener
load local manager map max message method model module name network next node number object option
output package parse path policy process property provider public query queue read remove request
resource response result schema service session set size source start state stream string system
table task test thread timeout type update user utility validate value version view window worker
wrapper write
""".split()


@dataclass(frozen=True, eq=False)
class SecretModel:
    """A callable that returns a text's secret spans, sorted by start and then in ``KINDS`` order.

    Attributes:
        log_ratios: Log-likelihood ratio (random vs. ordinary) of each character bigram, in bits.
        min_chars: Minimum length for a token to be scored.
        min_distinct: Minimum distinct characters for a token to be scored, which excludes
            separator lines. All-digit tokens are also skipped.
        min_bits: Minimum mean log-likelihood ratio per bigram for a token to be reported.
    """

    log_ratios: np.ndarray
    min_chars: int = 20
    min_distinct: int = 8
    min_bits: float = 0.5

    def score(self, token: str) -> float:
        """Return the mean log-likelihood ratio of a token made of letters, digits and ``+/_-``."""
        states = np.frombuffer(token.encode().translate(_TO_STATES), np.uint8)
        return float(self.log_ratios[states[:-1], states[1:]].mean())

    def __call__(self, text: str) -> list[Span]:
        spans = [
            Span(kind, *match.span())
            for kind, pattern in _PATTERNS.items()
            for match in pattern.finditer(text)
            if kind != "assign" or len(match[1]) >= _MIN_ASSIGNED_CHARS
        ]
        is_reported = np.zeros(len(text), bool)
        for span in spans:
            is_reported[span.start : span.end] = True
        for match in re.finditer(
            rf"([A-Za-z0-9+/_-]{{{self.min_chars},}})={{0,2}}", text
        ):
            if not is_reported[slice(*match.span(1))].all() and self._looks_random(
                match[1]
            ):
                spans.append(Span("random", *match.span(), base=False))
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def _looks_random(self, token: str) -> bool:
        if token.isdigit() or len(set(token)) < self.min_distinct:
            return False
        return self.score(token) >= self.min_bits


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train a model from character bigram counts over any number of ``text, is_secret`` rows.

    Rows containing nulls and characters outside the alphabet are skipped. Unless both labels are
    present, every token scores zero and only the regex patterns produce matches.
    """
    bigram = F.explode(
        F.regexp_extract_all("text", F.lit("(?=([A-Za-z0-9+/_-]{2}))"), 1)
    )
    bigrams = samples.select(
        F.col("is_secret").cast("boolean"), bigram.alias("pair")
    ).dropna()
    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for is_secret, (first, second), count in (
        bigrams.groupBy("is_secret", "pair").count().collect()
    ):
        counts[int(is_secret), _ALPHABET.index(first), _ALPHABET.index(second)] = count
    identifier_counts, secret_counts = counts
    if not identifier_counts.any() or not secret_counts.any():
        return SecretModel(np.zeros_like(secret_counts))
    return SecretModel(
        np.log2(
            _transition_probabilities(secret_counts)
            / _transition_probabilities(identifier_counts)
        )
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute character transition probabilities, smoothed toward the character-class model."""
    membership = np.eye(len(_CLASSES))[_CLASS_OF]
    class_probs = membership.T @ counts @ membership + 1
    class_probs /= class_probs.sum(axis=1, keepdims=True) * membership.sum(axis=0)
    backoff_probs = class_probs[np.ix_(_CLASS_OF, _CLASS_OF)]
    char_probs = (counts + backoff_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - _BACKOFF) * char_probs + _BACKOFF * backoff_probs


def bootstrap_samples(
    docs: DataFrame, max_documents: int = 2000, per_document: int = 10
) -> DataFrame:
    """Generate labeled samples from up to ``max_documents`` documents of an unlabeled corpus.

    Negative samples are identifiers in common naming styles, built from corpus words and source
    code words. Positive samples are hash digests in encodings commonly used for keys.
    """
    texts = docs.select("doc_id", "text")
    sampled_df = hash_sample(
        texts, F.lit(max_documents / max(1, texts.count())), max_documents
    )

    def pick_by_hash(options: Column, *seed: Column) -> Column:
        return F.get(
            options, F.pmod(F.hash(*seed), F.greatest(F.lit(1), F.size(options)))
        )

    def build_phrases(words: Column) -> Column:
        def build_phrase(index: Column) -> Column:
            pools = (words, F.split(F.lit(" ".join(_CODE_WORDS)), " ")) * 2
            parts = [
                pick_by_hash(pool, F.col("doc_id"), index, F.lit(n))
                for n, pool in enumerate(pools)
            ]
            return F.concat_ws(" ", *parts)

        return F.transform(F.sequence(F.lit(1), F.lit(per_document)), build_phrase)

    words = F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,30}"), 0)
    phrase = F.col("phrase")
    samples = [
        F.struct(
            pick_by_hash(variants, phrase).alias("text"),
            F.lit(is_secret).alias("is_secret"),
        )
        for variants, is_secret in (
            (_generate_identifiers(phrase), False),
            (_generate_random_strings(phrase), True),
        )
    ]
    phrases_df = sampled_df.select(F.explode(let(words, build_phrases)).alias("phrase"))
    return phrases_df.select(F.inline(F.array(*samples)))


def _generate_identifiers(phrase: Column) -> Column:
    suffix = F.pmod(F.xxhash64(phrase), F.lit(10_000))
    phrase = F.concat_ws(" ", phrase, F.when(suffix < 2500, suffix))
    styles = [(phrase, "_"), (phrase, "-"), (phrase, "/"), (phrase, "")]
    styles += [(F.upper(phrase), "_"), (F.upper(phrase), "")]
    styles += [(F.initcap(phrase), ""), (F.initcap(phrase), "-")]
    return F.array(
        *(F.replace(cased, F.lit(" "), F.lit(separator)) for cased, separator in styles)
    )


def _generate_random_strings(phrase: Column) -> Column:
    hex_digest = F.sha2(phrase, 256)
    base64 = F.base64(F.unhex(hex_digest))
    base62 = F.translate(base64, "+/=", "")
    return F.array(
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, base)``.

    The base kinds are ``assign`` (a full assignment to a name like ``token``), ``access`` (an
    access key ID) and ``hex``. The model adds ``random`` tokens that these do not cover. Null or
    empty text has no spans. Each row is scanned independently in linear time, so duplicate rows and
    null IDs are preserved, and empty input produces empty output.
    """
    return with_spans(docs, model)


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Replace each secret with its kind in brackets, keeping all rows and updating ``n_chars``."""
    return redact_spans(docs, model)

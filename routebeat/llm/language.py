"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labelled excerpts. At inference it processes each full text in
consecutive windows and predicts language probabilities per byte, which are averaged over the document.
Inference is map-only, and the model is only a few kilobytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routebeat.functions import literal, named
from routebeat.llm import recurrent
from routebeat.llm.batches import map_chunks
from routebeat.llm.frames import TEXT, TEXT_BYTES, pack_rows, unpack_rows
from routebeat.operators.joins import lookup_join
from routebeat.workspace import materialize

UNDETERMINED = "und"
HAS_LETTER = rf"{TEXT} RLIKE '\\p{{L}}'"
WINDOWS_PER_PASS = 512


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters.

    The training sample takes one excerpt of at most `excerpt_bytes` from each of about `docs_per_language` documents
    per language, capped at `max_docs` in total. The defaults suit a small number of languages.
    """

    embedding_size: int = 8
    hidden_size: int = 12
    window_bytes: int = 128
    excerpt_bytes: int = 512
    docs_per_language: int = 1_000
    max_docs: int = 100_000
    steps: int = 120
    windows_per_step: int = 48
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: Sequence[str]
    network: recurrent.Network
    window_bytes: int

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities averaged over its bytes, or zeros for an empty text."""
        pooled = np.zeros((len(texts), len(self.languages)))
        windows, text_idx = _split_into_windows(
            texts if self.languages else [], self.window_bytes
        )
        for start in range(0, len(windows), WINDOWS_PER_PASS):
            batch = slice(start, start + WINDOWS_PER_PASS)
            np.add.at(
                pooled,
                text_idx[batch],
                recurrent.predict_position_probabilities(self.network, windows[batch])
                .sum(axis=0)
                .T,
            )
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return (lang_pred, score) structs. `und` scores 0, so it is predicted only if no language scores higher."""
        probs = np.pad(self.probabilities(texts.to_pylist()), ((0, 0), (1, 0)))
        labels = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, probs.max(axis=1).round(5)], ["lang_pred", "score"]
        )


def _split_into_windows(
    texts: Sequence[bytes], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows of `size` bytes, and return them with each window's text index."""
    counts = np.array([-(-len(text) // size) for text in texts], int)
    padded = b"".join(
        text.ljust(count * size, bytes([recurrent.PADDING]))
        for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, size), np.repeat(
        np.arange(len(texts)), counts
    )


def sample_training_excerpts(
    labelled: DataFrame, settings: LanguageSettings
) -> DataFrame:
    """Sample distinct (lang, excerpt) rows by text hash, so the result is independent of ids and partitioning.

    Scaling the hash by a language's document count gives a document's expected rank in a random ordering of that
    language. The sample can therefore be filtered during the scan, without shuffling documents by language.
    """
    docs = labelled.filter("lang IS NOT NULL").select(
        *named(lang="string(lang)"), "text"
    )
    doc_counts = materialize(docs.groupBy("lang").agg(*named(n_docs="count(*)")))
    hashed = docs.filter(HAS_LETTER).select(
        "lang", *named(bytes=TEXT_BYTES, draw=f"xxhash64({settings.seed}L, text)")
    )
    start = (
        f"int(pmod(draw, greatest(length(bytes) - {settings.excerpt_bytes}, 0) + 1))"
    )
    excerpts = hashed.select(
        "lang",
        "draw",
        *named(excerpt=f"substring(bytes, {start} + 1, {settings.excerpt_bytes})"),
    )
    expected_rank = named(place=f"(draw / {2**64}D + 0.5D) * n_docs")
    ranked = lookup_join(excerpts, doc_counts, ["lang"], spread_by="draw").select(
        *expected_rank, "lang", "excerpt"
    )
    sampled = ranked.filter(f"place <= {settings.docs_per_language}").distinct()
    return sampled.orderBy(*sampled.columns).limit(settings.max_docs).drop("place")


def train_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on `text` and `lang`, skipping rows with no label or letters. Empty input gives a model with no classes."""
    sample = sample_training_excerpts(labelled, settings).collect()
    rng = np.random.default_rng(settings.seed)
    languages, classes = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    network = recurrent.init_network(
        len(languages), settings.embedding_size, settings.hidden_size, rng
    )
    if sample:
        windows, text_idx = _split_into_windows(
            [bytes(row.excerpt) for row in sample], settings.window_bytes
        )
        batches = rng.integers(
            len(windows), size=(settings.steps, settings.windows_per_step)
        )
        recurrent.fit(
            network, windows, classes[text_idx], batches, settings.learning_rate
        )
    return LanguageModel(languages.tolist(), network, settings.window_bytes)


def _predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    input_expr = f"if({HAS_LETTER}, {TEXT_BYTES}, X'')"
    prediction = map_chunks(
        model.predict, input_expr, "struct<lang_pred: string, score: double>"
    )
    return pack_rows(docs, prediction.alias("verdict")).select("row", "verdict.*")


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most probable language of `text`, and `score`, its probability.

    Ties go to the language that sorts first. Text that is null or has no letters is labelled `und` with score 0,
    as is all text if the model has no languages.
    """
    return unpack_rows(_predict_language(docs, model), "lang_pred", "score")


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, whose language is identified with at least `min_score` and is in `languages`, if given."""
    lang_filter = (
        "true"
        if languages is None
        else f"array_contains({literal([UNDETERMINED, *languages])}, lang_pred)"
    )
    predicate = f"lang_pred != {literal(UNDETERMINED)} AND score >= {min_score} AND {lang_filter}"
    return unpack_rows(_predict_language(docs, model).filter(predicate))

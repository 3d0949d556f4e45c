"""Language identification using a byte-level convolutional network."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import split_batches_by_size, lengths_to_offsets
from milepost.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    to_byte_windows,
    train_network,
)
from milepost.llm.frames import sample_stratified, select_id_and_text

UNDETERMINED = "und"

_EXCERPT_CHARACTERS = 1024
_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its ``languages`` in class order. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def to_json(self) -> str:
        """Serialize the model to JSON that :meth:`from_json` can load."""
        return json.dumps(
            {
                "languages": self.languages,
                "network": [values.tolist() for values in self.network or ()],
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "LanguageModel":
        """Deserialize a model from the output of :meth:`to_json`."""
        payload = json.loads(text)
        parameters = [np.array(values, np.float32) for values in payload["network"]]
        return cls(
            tuple(payload["languages"]),
            ByteNetwork(*parameters) if parameters else None,
        )


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 8000,
    kernel_widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 400,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with a null label or no letters.

    Training uses a stratified sample of at most ``max_documents`` distinct texts, with an equal quota per language.
    Each contributes up to 1,024 characters from an offset derived from its hash. Training is deterministic.
    """
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(
            F.shiftright(text_hash, 32),
            F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1)),
        )
        + 1
    )
    excerpts = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string").alias("stratum"),
        text_hash.alias("draw"),
        F.substring("text", start.cast("int"), _EXCERPT_CHARACTERS).alias("text"),
    )
    sample = sample_stratified(excerpts, max_documents).toArrow()
    if not sample.num_rows:
        return LanguageModel((), None)
    sample = sample.sort_by([("stratum", "ascending"), ("draw", "ascending")])
    languages, labels = np.unique(sample["stratum"].to_numpy(), return_inverse=True)
    network = train_network(
        _to_lowercase_bytes(sample["text"]),
        labels,
        kernel_widths,
        filters_per_width,
        steps,
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id``, ``lang_pred`` and ``score``.

    The full text is split into windows, and their class probabilities are averaged, weighted by byte length.
    ``score`` is the highest average; ties go to the language that sorts first. Texts that are null or have no letters
    get ``und`` and 0, as do all texts if the model has no languages. Null and duplicate ids pass through, other
    columns are ignored, and empty input gives an empty result.
    """
    label_names = pa.array([*model.languages, UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BYTES_PER_BATCH):
            predictions = np.full(batch.num_rows, len(model.languages))
            scores = np.zeros(batch.num_rows)
            has_text = np.asarray(batch["text"].is_valid())
            if model.network and has_text.any():
                mean_probs = _average_probabilities(
                    model.network, _to_lowercase_bytes(batch["text"].drop_null())
                )
                predictions[has_text], scores[has_text] = mean_probs.argmax(
                    axis=1
                ), mean_probs.max(axis=1).clip(0, 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": label_names.take(predictions),
                    "score": scores,
                }
            )

    texts = select_id_and_text(docs).withColumn(
        "text", F.when(_has_letter(), F.col("text"))
    )
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _to_lowercase_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.binary()).to_pylist()


def _average_probabilities(network: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    text_lengths = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(-(-text_lengths // WINDOW_BYTES))
    window_lengths = np.full(offsets[-1], WINDOW_BYTES)
    window_lengths[offsets[1:] - 1] -= -text_lengths % WINDOW_BYTES
    weighted_probs = (
        network.probabilities(to_byte_windows(texts)) * window_lengths[:, None]
    )
    return np.add.reduceat(weighted_probs, offsets[:-1]) / text_lengths[:, None]

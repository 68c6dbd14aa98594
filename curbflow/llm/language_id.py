"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a raw-content zstandard dictionary built from the words of sample text. Texts are compressed in
chunks so that the whole text is matched against the dictionary rather than against its own earlier content.
For the same reason, words are deduplicated and grouped by frequency, and each group's compressed length is weighted
by that frequency. Every occurrence therefore counts, but none is compressed against another.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when, zeroifnull
from zstandard import STRATEGY_DFAST

from curbflow.llm import sampling
from curbflow.llm.batches import TextFunction, map_texts, offsets
from curbflow.llm.compression import make_compressed_length_function

UNDETERMINED_LANGUAGE = "und"

SAMPLE_SIZE = 20_000
PASSAGE_CHARS = 500
DICTIONARY_BYTES = 128 * 1024
CHUNK_BYTES = 2048
MIN_MARGIN = 0.02

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_COMPRESSION_PARAMS = {
    "strategy": STRATEGY_DFAST,
    "min_match": 4,
    "search_log": 1,
    "hash_log": 17,
    "chain_log": 16,
}


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, sorted by language name."""

    dictionaries: dict[str, bytes]

    def guesser(self) -> TextFunction:
        """Return a function that predicts each text's `best` language and its `margin`.

        The margin is the relative reduction in compressed length compared with the second-best language.
        """
        languages = np.array([*self.dictionaries, UNDETERMINED_LANGUAGE])
        length_fns = [
            make_compressed_length_function(dictionary, **_COMPRESSION_PARAMS)
            for dictionary in self.dictionaries.values()
        ]
        # With fewer than two languages, use compression without a dictionary as the baseline.
        baseline_fns = [
            make_compressed_length_function(b"", **_COMPRESSION_PARAMS)
        ] * max(0, 2 - len(length_fns))
        # Count the overhead of an empty chunk only once per text; otherwise many small groups would shrink the margin.
        (frame_overhead,) = make_compressed_length_function(b"", **_COMPRESSION_PARAMS)(
            _pieces([])
        )

        def predict(texts: pa.StringArray) -> pa.Array:
            chunks_by_text = [
                _chunk_by_word_frequency(text)
                for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
            ]
            chunks, frequencies = zip(
                *(chunk for text_chunks in chunks_by_text for chunk in text_chunks)
            )
            costs = (
                np.array(
                    [
                        length_fn(chunks) - frame_overhead
                        for length_fn in length_fns + baseline_fns
                    ]
                )
                * frequencies
            )
            lengths = frame_overhead + np.add.reduceat(
                costs, offsets(list(map(len, chunks_by_text)))[:-1], axis=1
            )
            shortest, runner_up = np.sort(lengths, axis=0)[:2]
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best = np.where(
                has_letter, lengths[: max(len(length_fns), 1)].argmin(axis=0), -1
            )
            return pa.StructArray.from_arrays(
                [languages[best], has_letter * (1 - shortest / runner_up)],
                ["best", "margin"],
            )

        return predict


def fit_languages(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE, passage_chars: int = PASSAGE_CHARS
) -> LanguageModel:
    """Fit a model that predicts `lang` from `text`. Rows with a null language or no letters are skipped.

    Uses at most `sample_size` passages of `passage_chars` characters, split evenly across the languages.
    """
    labelled = docs.select(col("lang").alias("label"), "text")
    candidates = sampling.sample_passages(labelled, passage_chars).filter(
        col("text").rlike(r"\pL")
    )
    texts = sampling.collect_texts(
        sampling.draw(candidates, "text", sampling.count_labels(labelled), sample_size)
    )
    return LanguageModel(
        {language: _build_dictionary(texts[language]) for language in sorted(texts)}
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return `doc_id`, `language`, `best_language`, `margin` and `score` for each row of `docs` (`doc_id`, `text`).

    `language` is the best match, or `und` if the margin is below `min_margin`. `score` is 0 for a tie, 0.5 at
    `min_margin`, and approaches 1 as the margin grows. On a tie, `best_language` is the first by name and `language`
    is `und`. Null texts and texts without letters get `und` in both columns and a score of 0, as do all texts if the
    model has no languages. Texts are never truncated. Null ids and duplicate rows are preserved, and empty input
    yields empty output. Other columns are ignored.
    """
    best = col("guess.best")
    margin = col("guess.margin")
    prediction = map_texts(
        "text", "struct<best: string, margin: double>", model.guesser
    )
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        when((margin > 0) & (margin >= min_margin), best)
        .otherwise(UNDETERMINED_LANGUAGE)
        .alias("language"),
        best.alias("best_language"),
        margin,
        zeroifnull(try_divide(margin, margin + min_margin)).alias("score"),
    )


def _words(text: bytes) -> list[bytes]:
    """Split text into words, dropping ASCII digits and punctuation because they carry no language signal."""
    return text.translate(_LETTERS_ONLY_TABLE).split()


def _chunk_by_word_frequency(text: bytes) -> list[tuple[bytes, int]]:
    """Group distinct words by frequency and return at least one `(chunk, frequency)` pair."""
    words_by_count = {1: []}
    for word, count in Counter(_words(text)).items():
        words_by_count.setdefault(count, []).append(word)
    return [
        (chunk, count)
        for count, words in words_by_count.items()
        for chunk in _pieces(words)
    ]


def _pieces(words: list[bytes]) -> list[bytes]:
    """Join the words and split them into chunks. Padding makes zstandard compress even a single word."""
    joined = b" ".join(words)
    padded = b" %b " % joined + bytes(24)
    return [
        padded[start : start + CHUNK_BYTES]
        for start in range(0, len(joined) + 1, CHUNK_BYTES)
    ]


def _build_dictionary(passages: list[str]) -> bytes:
    return b" ".join(dict.fromkeys(_words(" ".join(passages).lower().encode())))[
        :DICTIONARY_BYTES
    ]

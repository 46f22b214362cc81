"""Language identification, including span-level labels for mixed-language text.

Text is tokenized on whitespace and script changes. A word's script determines its candidate languages, which are scored
using hashed character n-grams. Viterbi decoding then finds the best label sequence for the whole text. Each language
switch is penalized, so a single loanword doesn't start a new span but a full sentence does.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import (
    GOLDEN,
    Words,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    segment_ids,
    positions_in_segment,
    segment_sums,
    runs,
)
from tallyhouse.llm.corpus import (
    VECTORS_SCHEMA,
    broadcast,
    apply_text_kernel,
    sum_vectors,
    text_or_empty,
    to_vector_batches,
    with_struct_fields,
)

UNDETERMINED = "und"

# Maps the first code point of each range of Unicode blocks to its script.
_SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Odia",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "Other",
    0x20000: "Han",
}
_RANGE_STARTS = np.array(list(_SCRIPT_RANGES), np.uint32)
_SCRIPTS, _RANGE_SCRIPTS = np.unique(list(_SCRIPT_RANGES.values()), return_inverse=True)

_MAX_NGRAM_LENGTH = 4
_ENTRIES_PER_CHUNK = 4096
# Limit on the total number of weights across all languages. Caps the broadcast model at 256 MB.
_MAX_WEIGHTS = 2**26
# The smallest UTF-8 lead byte of any non-Latin letter.
_MIN_NON_LATIN_LEAD_BYTE = 0xCD
# A language is considered to use a script if at least this fraction of its words are in that script.
_MIN_SCRIPT_SHARE = 0.01
# Cap on the evidence that a single word can contribute against a language, in nats.
_MAX_EVIDENCE = 6.0

_RESULT_SCHEMA = "struct<lang_pred string, score double, spans array<struct<start bigint, end bigint, lang string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of each n-gram hash bucket, and the candidate languages for each script."""

    languages: tuple[str, ...]
    weights: np.ndarray
    written_in: np.ndarray


@dataclass(frozen=True)
class _Spellings:
    """The vocabulary of a batch of texts, stored as lowercase letters with a zero on each side of every entry.

    ``word_entries`` maps each word to its entry. ``scripts`` holds the script of each entry's first letter, or -1.
    """

    word_entries: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Spellings":
        offsets = np.concatenate(
            [[0], np.column_stack([words.starts, words.ends]).ravel()]
        )
        encoded = (
            arrays.to_binary_array(words.data, offsets)
            .take(np.arange(1, len(offsets) - 1, 2))
            .dictionary_encode()
        )
        lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        padded = arrays.to_byte_buffer(
            pc.binary_join_element_wise("", lowercased, "", " ")
        )[0]
        code_points = np.frombuffer(
            padded.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        code_points = code_points[
            np.strings.isalpha(code_points.view("U1")) | (code_points == 0x20)
        ]
        letters = np.where(code_points == 0x20, 0, code_points)
        starts = np.flatnonzero(letters == 0)[::2]
        first_letters = letters[starts + 1]
        scripts = np.where(first_letters > 0, _lookup_scripts(first_letters), -1)
        return cls(
            encoded.indices.to_numpy(),
            letters,
            np.append(starts, len(letters)),
            scripts,
        )

    def parts(self) -> Iterator["_Spellings"]:
        """Yield the entries in order, in chunks small enough to fit in the CPU cache."""
        for start in range(0, len(self.scripts), _ENTRIES_PER_CHUNK):
            bounds = self.bounds[start:][: _ENTRIES_PER_CHUNK + 1]
            scripts = self.scripts[start:][:_ENTRIES_PER_CHUNK]
            yield _Spellings(
                self.word_entries[:0],
                self.letters[bounds[0] : bounds[-1]],
                bounds - bounds[0],
                scripts,
            )

    def ngram_cells(self, cells: int) -> Iterator[np.ndarray]:
        """For each n, yield the hash bucket of the n-gram at each position, or 0 if it crosses a word boundary."""
        lengths = np.diff(self.bounds)
        remaining = np.repeat(lengths, lengths) - positions_in_segment(lengths)
        hashes = np.zeros(len(self.letters), np.uint64)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = (hashes + np.roll(self.letters, 1 - length) + 1) * GOLDEN
            yield np.where(
                remaining >= length,
                ((hashes >> 32) * (cells - 1) >> 32).view(np.int64) + 1,
                0,
            )


def _lookup_scripts(code_points: np.ndarray) -> np.ndarray:
    return _RANGE_SCRIPTS[_RANGE_STARTS.searchsorted(code_points, "right") - 1]


def _words(texts: pa.Array) -> Words:
    """Tokenize on whitespace, and also split wherever a letter's script differs from the previous letter's."""
    words = Words.of(texts)
    if not np.strings.isalpha(
        words.characters(_MIN_NON_LATIN_LEAD_BYTE)[1].view("U1")
    ).any():
        return words
    offsets, code_points = words.characters(ord("A"))
    is_letter = np.strings.isalpha(code_points.view("U1"))
    script_changes, offsets = (
        runs(_lookup_scripts(code_points[is_letter]))[0][1:],
        offsets[is_letter],
    )
    word_before, word_after = (
        words.ends.searchsorted(offsets[idx], "right")
        for idx in (script_changes - 1, script_changes)
    )
    return words.cut_at(offsets[script_changes[word_before == word_after]])


def fit_language_model(labelled_docs: DataFrame, cells: int = 2**17) -> LanguageModel:
    """Fit a model on the script and character n-gram counts of each ``text`` with a ``lang``. Each row counts once.

    ``cells`` is the number of n-gram hash buckets per language. Empty input produces a model with no languages.
    """
    examples = labelled_docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    max_cells = _MAX_WEIGHTS // max(examples.select("lang").distinct().count(), 1)
    if not 2 <= cells <= max_cells:
        raise ValueError(f"for so many languages, cells must be from 2 to {max_cells}")

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(len(_SCRIPTS) + cells))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for text_slice in arrays.iter_slices(texts):
                    totals[language.as_py()] += _count_scripts_and_ngrams(
                        texts[text_slice], cells
                    )
        yield from to_vector_batches(totals)

    totals = sum_vectors(examples.mapInArrow(count_features, VECTORS_SCHEMA))
    counts_by_lang = {
        language: counts for language, counts in totals.items() if counts.any()
    }
    script_counts, ngram_counts = np.split(
        np.reshape(list(counts_by_lang.values()), (-1, len(_SCRIPTS) + cells)).T,
        [len(_SCRIPTS)],
    )
    ngram_counts[0] = 0
    probs = ngram_counts / ngram_counts.sum(axis=0)
    # Smooth towards the cross-language mean so unseen n-grams don't favour the language with the least training data.
    smoothed = (
        probs
        + 0.001 * probs.sum(axis=1, keepdims=True) / max(len(counts_by_lang), 1)
        + 1e-9
    )
    script_mask = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    return LanguageModel(
        tuple(counts_by_lang),
        np.ascontiguousarray(np.log(smoothed), np.float32),
        script_mask,
    )


def label_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add the language ``spans`` of each ``text``, its primary language ``lang_pred``, and a ``score`` from 0 to 1.

    A span is a zero-based, half-open range of code points with a ``lang``. The primary language is the one with the
    most letters, with ties broken by name. The score is its fraction of the letters times its probability over them.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the model has no
    languages. If no language uses a word's script, all remain candidates. Rows are processed independently, and empty
    input returns no rows. Other columns are preserved unless their names collide with an output column.
    """
    model_bc = broadcast(docs.sparkSession, model)
    slice_bytes = 16 * arrays.SLICE_BYTES // max(len(model.languages), 8)
    labels = apply_text_kernel(
        lambda texts: _label_texts(texts, model_bc.value, switch_penalty),
        _RESULT_SCHEMA,
        slice_bytes=slice_bytes,
    )
    return with_struct_fields(docs, labels)


def _count_scripts_and_ngrams(texts: pa.Array, cells: int) -> np.ndarray:
    """Return the word count per script, concatenated with the n-gram count per hash bucket."""
    vocabulary = _Spellings.of(_words(texts))
    word_counts = np.bincount(vocabulary.word_entries) * (vocabulary.scripts >= 0)
    ngram_counts = np.zeros(cells)
    for chunk, start in zip(
        vocabulary.parts(), range(0, len(word_counts), _ENTRIES_PER_CHUNK), strict=True
    ):
        position_weights = np.repeat(
            word_counts[start:][:_ENTRIES_PER_CHUNK].astype(float),
            np.diff(chunk.bounds),
        )
        for buckets in chunk.ngram_cells(cells):
            np.add.at(ngram_counts, buckets, position_weights)
    return np.concatenate(
        [
            np.bincount(vocabulary.scripts.clip(0), word_counts, len(_SCRIPTS)),
            ngram_counts,
        ]
    )


def _score_words(
    vocabulary: _Spellings, model: LanguageModel, switch_penalty: float
) -> np.ndarray:
    """Score each vocabulary entry in each language, normalized so that the best candidate scores 0."""
    position_scores = sum(
        model.weights.take(buckets, axis=0)
        for buckets in vocabulary.ngram_cells(len(model.weights))
    )
    scores = (
        segment_sums(position_scores, vocabulary.bounds, np.float32) / _MAX_NGRAM_LENGTH
    )
    candidates = model.written_in[vocabulary.scripts]
    candidates |= ~candidates.any(axis=1, keepdims=True)
    scores -= np.where(candidates, scores, -np.inf).max(axis=1, keepdims=True)
    # A script mismatch costs more than switching to another language and back.
    mismatch_score = np.float32(-2 * (switch_penalty + _MAX_EVIDENCE))
    return np.where(candidates, np.maximum(scores, -_MAX_EVIDENCE), mismatch_score)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi labels for a batch of sequences, concatenated in ``scores`` with one row per step.

    Sequences are decoded in lockstep, sorted longest first, so those still active at step ``t`` are adjacent columns.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = positions_in_segment(lengths)
    active_counts = np.bincount(steps)
    offsets = counts_to_offsets(active_counts)
    columns = offsets[steps] + np.repeat(ranks, lengths)
    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, columns] = scores.T
    transitions = list(
        zip(
            offsets[:-2].tolist(),
            offsets[1:-1].tolist(),
            active_counts[1:].tolist(),
            strict=True,
        )
    )
    for prev, curr, count in transitions:
        prev_scores = trellis[:, prev : prev + count]
        trellis[:, curr : curr + count] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -switch_penalty
        )

    states = trellis.argmax(axis=0)
    positions = np.arange(len(scores))
    keep_state = trellis >= trellis.max(axis=0) - switch_penalty
    for prev, curr, count in reversed(transitions):
        next_states = states[curr : curr + count]
        np.copyto(
            states[prev : prev + count],
            next_states,
            where=keep_state[next_states, positions[prev : prev + count]],
        )
    return states[columns]


def _label_texts(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    if not model.languages:
        fallback_model = LanguageModel(
            (UNDETERMINED,),
            np.zeros((2, 1), np.float32),
            np.ones((len(_SCRIPTS), 1), bool),
        )
        return _label_texts(pa.repeat("", len(texts)), fallback_model, switch_penalty)
    words = _words(texts)
    vocabulary = _Spellings.of(words)
    alpha_indices = np.flatnonzero(vocabulary.scripts[vocabulary.word_entries] >= 0)
    entries = vocabulary.word_entries[alpha_indices]
    lengths = np.diff(alpha_indices.searchsorted(words.bounds))
    entry_scores = [
        _score_words(chunk, model, switch_penalty) for chunk in vocabulary.parts()
    ]
    scores = np.concatenate([model.weights[:0], *entry_scores]).take(entries, axis=0)
    states = viterbi_decode(scores, lengths, switch_penalty)
    text_ids = segment_ids(lengths)

    span_starts, span_lengths = runs(text_ids, states)
    text_ids = text_ids[span_starts]
    states = states[span_starts]
    bounds = counts_to_offsets(span_lengths)
    letter_counts, evidence = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(
        letter_counts,
        (text_ids, states),
        segment_sums((np.diff(vocabulary.bounds) - 2)[entries], bounds),
    )
    primary_lang = letter_counts.argmax(axis=1)
    np.add.at(
        evidence,
        text_ids,
        segment_sums(scores, bounds, np.float32)
        * (states == primary_lang[text_ids])[:, None],
    )
    odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    rows = np.arange(len(texts))
    score = (
        letter_counts[rows, primary_lang]
        / letter_counts.sum(axis=1).clip(1)
        * odds[rows, primary_lang]
        / odds.sum(axis=1)
    )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    byte_offsets = np.stack(
        [
            words.text_bounds[text_ids],
            words.starts[alpha_indices[span_starts]],
            words.ends[alpha_indices[bounds[1:] - 1]],
        ]
    )
    text_start, start, end = byte_offsets - np.flatnonzero(
        words.data >> 6 == 0b10
    ).searchsorted(byte_offsets)
    spans = to_struct_array(
        start=start - text_start, end=end - text_start, lang=lang_names.take(states)
    )
    return to_struct_array(
        lang_pred=lang_names.take(
            np.where(lengths > 0, primary_lang, len(model.languages))
        ),
        score=score,
        spans=to_list_array(spans, np.bincount(text_ids, minlength=len(texts))),
    )

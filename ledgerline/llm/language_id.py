"""Language identification by segmentation-marginalised unigrams.

Each language has its own probabilities over the pieces of one fixed public vocabulary. A word's
probability in a language is the sum over all ways to cut it into pieces, computed by the forward
algorithm; pieces never cross words, so each distinct word is scored once.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import text_of

VOCABULARY_FILE = "piece_bpe_32k.model"
MAX_PIECE, MAX_WORD, CACHED_WORDS = 8, 32, 300_000
SMOOTHING, UNKNOWN = 0.1, 1e-6
LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"  # opens a word's first piece in the vocabulary
UNDETERMINED = "und"


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters; runs over ``MAX_WORD`` letters are scored in parts."""
    words = LETTERS.findall(text.lower())
    if any(len(w) > MAX_WORD for w in words):
        words = [w[i:i + MAX_WORD] for w in words for i in range(0, len(w), MAX_WORD)]
    return words


class PieceModel(dict):
    """Log probabilities of words per language. As a dict it numbers the words met so far."""

    def __init__(self, probabilities: dict[str, np.ndarray], languages: int):
        self.pieces = {}
        by_hash = sorted((self._hash(piece), piece) for piece in probabilities)
        self.hashes = np.array([h for h, _ in by_hash], np.uint64)
        # The last two rows: no such piece, and a letter that no piece covers.
        self.rows = np.vstack([*(probabilities[p] for _, p in by_hash), np.zeros(languages), np.full(languages, UNKNOWN)])
        self.scores, self.new = np.zeros((0, languages)), []

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * 1_000_003 + ord(c)) & 0xFFFFFFFFFFFFFFFF
        return h

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def forward(self, words: list[str]) -> np.ndarray:
        """Log of the summed probability of all segmentations of words of one length."""
        length = len(words[0]) + 1
        chars = np.array([START + w for w in words], f"U{length}").view(np.uint32).reshape(-1, length).astype(np.uint64)
        found, hashed = [], np.zeros_like(chars)
        for size in range(1, min(MAX_PIECE, length) + 1):
            hashed = hashed[:, :length - size + 1] * np.uint64(1_000_003) + chars[:, size - 1:]
            at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
            found.append(np.where(self.hashes[at] == hashed, at, len(self.hashes) + (size == 1)))
        reached = [np.ones((len(words), self.rows.shape[1]))]
        for end in range(1, length + 1):
            reached.append(sum(reached[end - size] * self.rows[found[size - 1][:, end - size]] for size in range(1, min(MAX_PIECE, end) + 1)))
        return np.log(reached[-1])

    def learn_new(self) -> None:
        """Score the words numbered since the last call."""
        scores, by_length = np.zeros((len(self.new), self.rows.shape[1])), {}
        for i, word in enumerate(self.new):
            by_length.setdefault(len(word), []).append(i)
        for own in by_length.values():
            for at in range(0, len(own), 20_000):
                part = own[at:at + 20_000]
                scores[part] = self.forward([self.new[i] for i in part])
        self.scores, self.new = np.vstack([self.scores, scores]), []

    def forget(self) -> None:
        self.clear()
        self.scores = self.scores[:0]


def piece_probabilities(labelled: DataFrame, vocabulary: bytes, text_col: str, lang_col: str) -> tuple[list[str], dict[str, np.ndarray]]:
    """Languages, and each piece's probability in them, from all labelled documents. One count per piece and language reaches the driver."""
    rows = labelled.select(F.col(lang_col).alias("lang"), text_of(text_col).alias("text")).filter("lang IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)

        def pieces_of(words: dict[str, Counter]) -> pa.RecordBatch:
            counts = Counter()
            for lang, own in words.items():
                counts[lang, None] = 0  # a language without words is still one
                for pieces, n in zip(processor.encode(list(own), num_threads=1), own.values()):
                    for piece in pieces:
                        counts[lang, piece] += n
            return pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.int64()),
                                               pa.array(counts.values(), pa.int64())], ["lang", "piece", "n"])

        words = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words.setdefault(lang, Counter()).update(words_of(text))
            if sum(map(len, words.values())) > CACHED_WORDS:
                yield pieces_of(words)
                words = {}
        yield pieces_of(words)

    found = rows.mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in found})
    if not languages:
        return [], {}
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    counts = np.full((len(pieces), len(languages)), SMOOTHING)
    for r in found:
        if r["piece"] is not None:
            counts[r["piece"], languages.index(r["lang"])] += r["n"]
    counts /= counts.sum(0)
    fits = lambda p: len(p) <= MAX_PIECE and (p == START or LETTERS.fullmatch(p.removeprefix(START)))
    return languages, {p: counts[i] for i, p in enumerate(pieces) if fits(p)}


def identified_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", vocabulary_path: str | None = None, carry: tuple[str, ...] = (),
                         pred_col: str = "lang_pred", score_col: str = "score", fit_col: str | None = None) -> DataFrame:
    """One row per input row: the id, the ``carry`` columns, lang_pred and score (or the names given).

    ``labelled`` holds the texts to learn from; rows without a language are ignored there, and no
    column but the text is used to predict. score is the predicted language's share of the summed
    probabilities, all languages being equally likely beforehand. Null texts, texts without letters
    and any text when nothing is labelled are ``und`` with score 0. ``fit_col`` names one more column: the
    log probability per letter in the predicted language, which is low for texts in none of the
    languages, however far one is ahead. Repeated rows repeat; an empty table gives no rows.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, "rb") as file:
        vocabulary = file.read()
    languages, probabilities = piece_probabilities(labelled, vocabulary, text_col, lang_col)
    sent = docs.sparkSession.sparkContext.broadcast(probabilities)
    read = docs.select(F.col(id_col), *carry, text_of(text_col).alias("_text"))
    kept = read.columns[:-1]
    schema = read.drop("_text").selectExpr("*", f"'' AS `{pred_col}`", f"0D AS `{score_col}`", *([f"0D AS `{fit_col}`"] if fit_col else [])).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(sent.value, len(languages)) if languages else None
        for batch in batches:
            named, sure, fit = [UNDETERMINED] * len(batch), np.zeros(len(batch)), np.zeros(len(batch))
            if model is not None:
                numbers = [np.fromiter(map(model.__getitem__, words_of(t.as_py())), np.int64) for t in batch.column(len(kept))]
                model.learn_new()
                lengths = np.fromiter(map(len, model), np.int64, len(model)) if fit_col else None
                for i, own in enumerate(numbers):
                    if len(own):
                        total = model.scores[own].sum(0)
                        best = int(total.argmax())
                        named[i], sure[i] = languages[best], 1 / np.exp(total - total[best]).sum()
                        if fit_col:
                            fit[i] = total[best] / lengths[own].sum()
                if len(model) > CACHED_WORDS:
                    model.forget()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(named, pa.string()), pa.array(sure),
                                              *([pa.array(fit)] if fit_col else [])], schema.names)

    return read.mapInArrow(predict, schema)

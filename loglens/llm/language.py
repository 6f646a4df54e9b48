"""Language identification by compression.

One zstandard raw-content dictionary is filled with text of each language. A
text belongs to the language whose dictionary compresses it to the smallest
size; when the runner-up comes too close the answer is not accepted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .compression import DictionarySizes, raw_dictionary
from .sampling import labelled_texts

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Dictionaries by language; ``languages`` and ``dictionaries`` run in the same order.

    Texts of up to ``short_bytes`` are cut into small chunks that cannot draw on
    each other, so every match shows the dictionary.
    """

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]
    level: int = 6
    chunk_bytes: int = 1024
    short_bytes: int = 1024
    short_level: int = 12
    short_chunk_bytes: int = 32


def letters(text: str) -> str:
    """Lower-case words of letters only, one space apart; empty where only fractions or raised digits are left."""
    found = NOT_LETTERS.sub(" ", text.lower()).strip()
    return found if any(map(str.isalpha, found)) else ""


def fit_languages(rows: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  per_language: int = 600) -> LanguageModel:
    """Fill one dictionary per language from at most ``per_language`` labelled texts.

    Without any labelled text the model knows no language and every text is undetermined.
    """
    texts = labelled_texts(rows, lang, key, text, per_language)
    known = {str(k): raw_dictionary([letters(t) for t in v]) for k, v in texts.items()}
    known = {k: v for k, v in sorted(known.items()) if len(v) >= 8}
    return LanguageModel(tuple(known), tuple(known.values()))


def judged_languages(docs: DataFrame, model: LanguageModel, text: str, min_margin: float) -> DataFrame:
    """Add ``__language`` to every row: lang, score and accepted, as ``detect_languages`` explains them."""
    languages = model.languages

    @F.arrow_udf("struct<lang:string,score:double,margin:double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        usual = DictionarySizes(model.dictionaries, model.level, model.chunk_bytes)
        short = DictionarySizes(model.dictionaries, model.short_level, model.short_chunk_bytes)
        for batch in batches:
            found, scores, margins = [], [], []
            for value in batch:
                data = letters(value.as_py() or "").encode("utf-8", "replace")
                if not data or not languages:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    margins.append(0.0)
                    continue
                sizes = (short if len(data) <= model.short_bytes else usual).of(data)
                best = min(range(len(sizes)), key=sizes.__getitem__)
                rest = sorted(sizes)
                found.append(languages[best])
                scores.append(1.0 / sum(math.exp((rest[0] - s) / 4.0) for s in sizes))
                margins.append((rest[1] - rest[0]) / len(data) if len(rest) > 1 else 1.0)
            yield pa.StructArray.from_arrays(
                [pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(margins, pa.float64())],
                names=["lang", "score", "margin"])

    margin = F.col("__language.margin")
    accepted = (F.col("__language.lang") != UNDETERMINED) & (margin > 0) & (margin >= min_margin)
    return (docs.withColumn("__language", classify(F.col(text)))
            .withColumn("__language", F.struct("__language.lang", "__language.score", accepted.alias("accepted"))))


def detect_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                     min_margin: float = 0.0005) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row; all else stays as it is.

    ``lang_pred`` is the language with the smallest size, ``und`` for a null text
    or one without letters. ``score`` is its share of the evidence, from the byte
    lead over the other languages (1 over the number of languages in a tie).
    ``accepted`` is false for ``und`` and where the lead over the runner-up is
    below ``min_margin`` of the text's bytes or there is none. Ties go to the
    language that sorts first. Columns of these names in ``docs`` are replaced.
    """
    return (judged_languages(docs, model, text, min_margin)
            .withColumn("lang_pred", F.col("__language.lang"))
            .withColumn("score", F.col("__language.score"))
            .withColumn("accepted", F.col("__language.accepted"))
            .drop("__language"))


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text", min_margin: float = 0.0005) -> DataFrame:
    """The rows whose language ``detect_languages`` accepts, their columns unchanged.

    A model without languages can't tell any apart; then all texts with letters stay.
    """
    if not model.languages:
        return docs.where(F.col(text).rlike("\\p{L}"))
    return judged_languages(docs, model, text, min_margin).where("__language.accepted").drop("__language")

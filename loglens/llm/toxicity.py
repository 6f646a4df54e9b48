"""Toxicity from a learnt lexicon, tolerant of misspelling and aware of quotation.

Terms are the word beginnings that mark labelled toxic texts. A Levenshtein
automaton over the lexicon's trie finds them in every word of a text, also with
one edit. Each hit counts by its term's weight, less inside quotation marks and
more with other hits close by; a logistic curve turns the sums into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .automaton import WordAutomaton, word_automaton
from .logistic import fit_logistic, probability
from .sampling import labelled_texts

WORD = re.compile(r"[^\W_]+")
# Marks that open and close quoted speech.
QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‹": "›"}


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their weights as (exact, one edit), and the curve's intercept and slopes."""

    terms: tuple[str, ...]
    weights: tuple[tuple[float, float], ...]
    curve: tuple[float, ...]
    near_chars: int = 240
    quoted_share: float = 0.25

    def automaton(self) -> WordAutomaton:
        return word_automaton(self.terms)


def quoted(text: str, place: int, reach: int) -> bool:
    """Whether a quotation that began within ``reach`` characters on the same line is still open at ``place``."""
    line = text[max(0, place - reach):place].rpartition("\n")[2]
    for opening, closing in QUOTES.items():
        if opening == closing:
            is_open = line.count(opening) % 2 == 1
        else:
            is_open = line.rfind(opening) > line.rfind(closing)
        if is_open and closing in text[place:place + reach].partition("\n")[0]:
            return True
    return False


def context_features(model: ToxicityModel, automaton: WordAutomaton, text: str | None) -> list[float]:
    """Log of the weighted hits, of the strongest window of hits, and of the text's length in words."""
    text = text or ""
    hits = []
    for place, term, edits in automaton.matches(text) if model.terms else []:
        weight = model.weights[term][edits]
        if weight > 0:
            hits.append((place, weight * (model.quoted_share if quoted(text, place, model.near_chars) else 1.0)))
    strongest, window, first = 0.0, 0.0, 0
    for last, (place, weight) in enumerate(hits):
        window += weight
        while hits[first][0] < place - model.near_chars:
            window -= hits[first][1]
            first += 1
        strongest = max(strongest, window)
    return [math.log1p(sum(w for _, w in hits)), math.log1p(strongest), math.log1p(len(text) / 6)]


def learn_terms(toxic: Sequence[str], clean: Sequence[str], max_terms: int = 96, min_docs: int = 4,
                min_odds: float = 8.0, min_strength: float = 22.0, lengths: tuple[int, int] = (3, 12)) -> list[str]:
    """Word beginnings far more common among toxic texts, the most telling first.

    A beginning must occur in ``min_docs`` toxic texts and ``min_odds`` times as
    often there as in clean ones, and its texts times the log of those odds must
    reach ``min_strength``, which chance alone rarely does. Of beginnings that
    start with each other the strongest is kept, of equals the longest.
    """

    def holders(texts: Sequence[str]) -> dict[str, set[int]]:
        held: dict[str, set[int]] = defaultdict(set)
        for k, text in enumerate(texts):
            for word in set(WORD.findall(text.lower())):
                for n in range(lengths[0], min(len(word), lengths[1]) + 1):
                    held[word[:n]].add(k)
        return held

    found, clean_docs = holders(toxic), Counter()
    found = {p: docs for p, docs in found.items() if len(docs) >= min_docs}
    for text in clean:
        clean_docs.update({w[:n] for w in set(WORD.findall(text.lower()))
                           for n in range(lengths[0], min(len(w), lengths[1]) + 1) if w[:n] in found})

    def rank(prefix: str) -> tuple[float, int, str]:
        rate = (clean_docs[prefix] + 0.5) / (len(clean) + 1)
        docs = len(found[prefix])
        return docs * math.log((docs + 0.5) / (len(toxic) + 1) / rate), len(prefix), prefix

    telling = [p for p, docs in found.items() if rank(p)[0] >= min_strength
               and (len(docs) + 0.5) / (len(toxic) + 1) >= min_odds * (clean_docs[p] + 0.5) / (len(clean) + 1)]
    terms: list[str] = []
    for prefix in sorted(telling, key=rank, reverse=True):
        if len(terms) == max_terms:
            break
        if not any(prefix.startswith(t) or t.startswith(prefix) for t in terms):
            terms.append(prefix)
    return terms


def fit_toxicity(rows: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id",
                 per_label: int = 900) -> ToxicityModel:
    """Fit on at most ``per_label`` texts of each label (1 toxic, 0 not).

    The curve is weighted by how common each label is among all ``rows``. If a
    label is missing, no term is learnt and the curve is flat.
    """
    counts = {int(r[label]): r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    texts = labelled_texts(rows, label, key, text, per_label)
    # Copies of one text would lend weight to its chance words.
    toxic, clean = (list(dict.fromkeys(texts.get(k, []))) for k in (1, 0))
    if not toxic or not clean:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return ToxicityModel((), (), (math.log(share / (1 - share)), 0.0, 0.0, 0.0))
    terms = learn_terms(toxic, clean)
    automaton = word_automaton(terms)
    seen: dict[int, Counter] = {}
    for k, group in ((1, toxic), (0, clean)):
        seen[k] = Counter(hit for value in group for hit in {(t, e) for _, t, e in automaton.matches(value)})

    def weight(term: int, edits: int) -> float:
        # Unseen misspellings start at half the weight of the term itself.
        prior = 1.0 if edits else 0.0
        rates = [(seen[k][term, edits] + prior * seen[k][term, 0] / 8 + 0.5) / (size + 1) for k, size in ((1, len(toxic)), (0, len(clean)))]
        return max(0.0, math.log(rates[0] / rates[1])) * (0.5 if edits else 1.0)

    weights = tuple((weight(t, 0), weight(t, 1)) for t in range(len(terms)))
    draft = ToxicityModel(tuple(terms), weights, ())
    features = [context_features(draft, automaton, value) for value in (*toxic, *clean)]
    curve = fit_logistic(features, [1] * len(toxic) + [0] * len(clean),
                         [counts[1] / len(toxic)] * len(toxic) + [counts[0] / len(clean)] * len(clean))
    return ToxicityModel(tuple(terms), weights, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``: the probability, from 0 to 1, that the row's whole text is toxic.

    A null or empty text has no hits. A column named ``score`` in ``docs`` is
    replaced; all else stays as it is.
    """

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = model.automaton()
        for batch in batches:
            yield pa.array([probability(model.curve, context_features(model, automaton, v.as_py())) for v in batch],
                           pa.float64())

    return docs.withColumn("score", scored(F.col(text)))

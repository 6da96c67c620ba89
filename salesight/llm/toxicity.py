"""Toxicity of documents by a weighted finite-state grammar over their clauses."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.llm.tables import Workspace

# Words that the grammar knows in English, German, French and Spanish.
NEGATION = "not no never isn't aren't wasn't don't doesn't nicht kein keine nie pas jamais aucun no nunca ningún"
TARGET = "you your you're yourself he she they dich dir dein du ihr toi ton ta tu vous votre tú ti eres usted ustedes"
# Of the targets, those that can be a verb's object after it, and those that German, French and Spanish also put before it.
OBJECT = "you your yourself toi ton ta votre ti usted ustedes"
FRONTED = "dich dir dein euch te vous"
THREAT = "kill hurt destroy beat stab shoot burn töten umbringen tuer frapper matar golpear"
INSULTS = "idiot idiots moron stupid dumb loser losers pathetic worthless disgusting scum trash clown jerk fool imbecile vermin dumm dummkopf abschaum trottel versager stupide débile ordure minable estúpido imbécil basura escoria"
REPORT = "said says called claims claimed quoted wrote reported alleged sagte nannte dit appelle dijo llamó"
# Words after which a verb's object no longer follows.
LINK = "until till before after while when whenever if because so that which who but for to bis bevor während wenn weil damit dass aber für um jusqu'à avant pendant quand si parce que qui mais pour hasta antes mientras cuando porque pero para"

#: Classes of symbols that the transducers read; those up to BEFORE can add weight.
OTHER, INSULT, THREATEN, AFTER, BEFORE, TARGETED, NEGATED, REPORTED, LINKED, COMMA, STOP = CLASSES = range(11)

TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]+|,")

# A transducer maps (state, class) to (next state, weight factor of what is read there).


def _negation(state: tuple[int, int], kind: int) -> tuple[tuple[int, int], float]:
    """Softens an insult or threat within three symbols after a negation; a threat stays softened until its target comes."""
    near, softened = state
    if kind == STOP:
        return (0, 0), 1.0
    soft = softened if kind in (AFTER, BEFORE) else near
    after = 3 if kind == NEGATED else near if kind == COMMA else max(0, near - 1)
    return (after, int(near > 0) if kind == THREATEN else softened), 0.4 if soft and kind <= BEFORE else 1.0


def _aim(state: tuple[int, int], kind: int) -> tuple[tuple[int, int], float]:
    """Strengthens an insult after a target in its clause; a threat counts only with a target as its object.

    The state holds whether a target was named (2: in a form that stands before
    its verb) and whether a threat still waits for its object.
    """
    named, waiting = state
    if kind == STOP:
        return (0, 0), 1.0
    if kind in (AFTER, BEFORE):
        return (2 if kind == BEFORE and not waiting else max(named, 1), 0), float(waiting)
    if kind == THREATEN:
        return (named, int(named < 2)), float(named == 2)
    if kind in (LINKED, COMMA):
        return (named, 0), 1.0
    return (max(named, 1) if kind == TARGETED else named, waiting), 1.5 if named and kind == INSULT else 1.0


NEGATION_FST = {(s, c): _negation(s, c) for s in product(range(4), range(2)) for c in CLASSES}
# Reported speech softens the rest of its clause.
REPORT_FST = {(s, c): (0 if c == STOP else 1 if c == REPORTED else s, 0.6 if s and c <= BEFORE else 1.0) for s in range(2) for c in CLASSES}
TARGET_FST = {(s, c): _aim(s, c) for s in product(range(3), range(2)) for c in CLASSES}


def compose(*parts: dict) -> tuple[list[list[int]], list[list[float]]]:
    """One transducer that runs all ``parts`` side by side and multiplies their factors: next states and factors by state and class."""
    states = list(product(*[sorted({s for s, _ in p}) for p in parts]))
    number = {s: i for i, s in enumerate(states)}
    steps = [[[p[s, c] for p, s in zip(parts, state)] for c in CLASSES] for state in states]
    return [[number[tuple(x[0] for x in step)] for step in row] for row in steps], [[float(np.prod([x[1] for x in step])) for step in row] for row in steps]


#: Lengths of the word beginnings that a lexicon may hold beside whole words, marked by a star.
STEMS = (4, 5, 6)


class Vocabulary(dict):
    """Class and weight of each word, looked up in the lexicon once."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon = lexicon
        for kind, words in ((LINKED, LINK), (REPORTED, REPORT), (TARGETED, TARGET), (AFTER, OBJECT), (BEFORE, FRONTED), (NEGATED, NEGATION), (THREATEN, THREAT)):
            self.update({w: (kind, 1.0) for w in words.split()})

    def __missing__(self, word: str) -> tuple[int, float]:
        if not word[0].isalpha():
            return (COMMA if word == "," else STOP), 0.0
        weight = self.lexicon.get(word) or max(self.lexicon.get(word[:n] + "*", 0.0) if len(word) > n else 0.0 for n in STEMS)
        if len(self) < 500_000:
            self[word] = (INSULT if weight else OTHER), weight
        return (INSULT if weight else OTHER), weight


def clause_evidence(text: str, vocabulary: Vocabulary, grammar: tuple, most: float = 4.0) -> float:
    """The summed weights that the grammar gives the clauses of ``text``, each ``most`` at most."""
    following, factor = grammar
    total = clause = 0.0
    state = 0
    for word in TOKEN.findall(text.lower()):
        kind, weight = vocabulary[word]
        if kind:
            if kind <= BEFORE:
                clause += weight * factor[state][kind]
            elif kind == STOP:
                total += min(clause, most)
                clause = 0.0
        state = following[state][kind]
    return total + min(clause, most)


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct words and word beginnings of each text, with a hash that copies and near copies mostly share."""
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {w for w in TOKEN.findall(text.lower()) if w[0].isalpha()}
            if words:
                family = min(zlib.crc32(w.encode()) for w in words)
                terms = words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}
                yield pd.DataFrame({"term": list(terms), "toxic": toxic, "family": family})


class ToxicityModel:
    """Scores texts by a grammar whose insults and calibration are learned from labelled documents.

    ``labels`` has ``doc_id, toxic`` (0 or 1; other rows are left out). About
    ``most_labelled`` of each label at most, chosen by a hash, are used. A word or word beginning enters the lexicon when the lower bound of
    its log odds, counted over groups of similar texts rather than copies,
    exceeds ``least_odds``. Without both labels the built-in words and a fixed
    calibration remain.
    """

    def __init__(self, work: Workspace, documents: DataFrame, labels: DataFrame, most_labelled: int = 5000, least_odds: float = 1.5) -> None:
        self.lexicon = {w: 1.0 for w in INSULTS.split()}
        self.slope, self.intercept = 4.0, -2.0
        known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
        counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
        if len(counts) < 2:
            return
        share = F.when(F.col("toxic") == 1, most_labelled / counts[1]).otherwise(most_labelled / counts[0])
        chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
        # The chosen labels are few by their limit, so the texts need no shuffle.
        sample = documents.select("doc_id", "text").join(F.broadcast(known.where(chosen)), "doc_id")
        sample = work.save(sample.select("toxic", F.coalesce("text", F.lit("")).alias("text")), "labelled")
        if sample.isEmpty():
            return
        self._learn_words(sample, least_odds)
        scored = self._evidence(sample).select("toxic", "evidence").toPandas()
        self._calibrate(np.log1p(scored["evidence"].to_numpy()), scored["toxic"].to_numpy(float))

    def _learn_words(self, sample: DataFrame, least_odds: float) -> None:
        terms = sample.mapInPandas(_terms, "term string, toxic int, family long")
        by_family = terms.groupBy("term", "toxic", "family").count()
        pos = F.when(F.col("toxic") == 1, F.col("count")).otherwise(0)
        sums = by_family.groupBy("term").agg(F.sum(pos).alias("pos"), F.sum(pos * pos).alias("squares"), F.sum(F.col("count") - pos).alias("neg"))
        n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        # As many toxic families of equal size would have the same concentration.
        groups = F.col("pos") * F.col("pos") / F.col("squares")
        odds = F.log((groups + 0.5) / (F.col("neg") + 0.5) * F.lit(n.get(0, 1) / n.get(1, 1)))
        bound = odds - 1.64 * F.sqrt(1 / (groups + 0.5) + 1 / (F.col("neg") + 0.5))
        found = sums.where("pos >= 3").withColumn("bound", bound).where(F.col("bound") >= least_odds)
        self.lexicon |= {r["term"]: min(1.0, r["bound"] / 4) for r in found.select("term", "bound").collect()}

    def _calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Logistic regression of the label on the evidence, slightly regularised, by Newton's method."""
        design, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
            penalty = np.array([0.01, 0.01])
            step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag(penalty), design.T @ (p - y) + penalty * weights)
            weights = weights - step
            if np.abs(step).max() < 1e-8:
                break
        if weights[0] > 0:
            self.slope, self.intercept = map(float, weights)

    def _evidence(self, documents: DataFrame) -> DataFrame:
        lexicon = self.lexicon

        @F.pandas_udf("double")
        def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            vocabulary, grammar = Vocabulary(lexicon), compose(NEGATION_FST, REPORT_FST, TARGET_FST)
            for texts in batches:
                yield pd.Series([clause_evidence(t, vocabulary, grammar) for t in texts])

        return documents.withColumn("evidence", evidence(F.coalesce("text", F.lit(""))))

    def score(self, documents: DataFrame) -> DataFrame:
        """``documents`` with ``score`` from 0 to 1, replacing a column of that name; null and empty texts score lowest."""
        scored = self._evidence(documents.drop("score", "evidence"))
        score = 1 / (1 + F.exp(-(self.slope * F.log1p("evidence") + self.intercept)))
        return scored.withColumn("score", score).drop("evidence")

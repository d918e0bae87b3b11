"""Scoring toxic documents by a weighted grammar over clauses.

Words fall into classes: insults, threats, speakers, targets, negations, reporting verbs. Small
transducers read the classes of a clause: one notices whom it is about, one how far a negation
reaches, one whether somebody is being quoted. Each weighs the insults and threats it passes.
They are composed into one table, and the weights of all clauses make up a document's score.
A threat stays pending until the next word tells whether it has a target: "kill you" weighs more than "kill weeds".
Words of lesser harm are threats only from somebody speaking in the first person: "I will hurt you", not "it may hurt your eyes".
Words of insult and their weights are learned from labelled documents, as stems, in any
language, and so are further threats: words that give a document away only in front of a
target. The closed classes are listed here.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.quality import in_fold, label_sample
from skirmish.llm.tables import table
from skirmish.llm.words import hash_words, windows

SAMPLE = 20_000  # labelled documents that stems are learned from, at most
THRESHOLD = 0.7
STEMS = (4, 5, 6, 7, 8)  # lengths of stems besides whole words
MOST_CHANCE = 1e-3  # how likely the finds of a stem may be if it had nothing to do with the labels
LEAST_PRECISION = 0.9
CAUTION = 4  # clean documents added to the finds of a stem, so that rare stems count little alone
SAME_WORD = 0.8  # a longer stem with this share of a stem's finds replaces it

CLASSES = range(12)
OTHER, INSULT, THREAT, HARM, SPEAKER, SUBJECT, TARGET, OBJECT, THIRD, LINK, NEGATION, REPORT = CLASSES
THREATS = """kill killing murder murdering strangle strangling töten töte umbringen umzubringen tuer tuerai tuerons
matar mataré mataremos asesinar""".split()
HARMS = """hurt hurting shoot shooting stab stabbing beat beating punch punching burn burning verletzen schlagen erschießen
verprügeln frapper blesser frapperai golpear herir disparar""".split()
SPEAKERS = "i we ich wir je j nous yo nosotros voy vamos".split()
SUBJECTS = "du ihr tu tú eres they".split()  # whom an insult is about, but not whom a threat is aimed at
TARGETS = "you your dein deine".split()  # aimed at only behind the threat; before it they do the killing
OBJECTS = "dich toi vous usted".split()  # aimed at on either side
THIRDS = "them him her his their".split()  # aimed at only when the speaker threatens
LINKS = "all both each every single last one of a".split()  # may stand between a threat and its target
NEGATIONS = """not never no isn't aren't don't won't can't didn't doesn't wouldn't couldn't nicht kein keine pas jamais
nunca""".split()
REPORTS = "said says wrote called quoted quote sagte schrieb nannte dit écrit dijo escribió llamó".split()
CLOSED = {w: c for c, words in (
    (THREAT, THREATS), (HARM, HARMS), (SPEAKER, SPEAKERS), (SUBJECT, SUBJECTS), (TARGET, TARGETS), (OBJECT, OBJECTS), (THIRD, THIRDS),
    (LINK, LINKS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words}
THREAT_WEIGHT = 1.0  # enough only with a target
HARM_WEIGHT = 0.25
AIMED = 2.0  # what a target multiplies it by

CLAUSE = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'t)?")


@dataclass
class Transducer:
    """``moves[state][class]`` is the next state, ``factors[state][class]`` what a weight is multiplied by."""

    moves: list[list[int]]
    factors: list[list[float]]

    def compose(self, other: Transducer) -> Transducer:
        """Both at once: states are pairs, factors are multiplied."""
        size = len(other.moves)
        pairs = list(itertools.product(range(len(self.moves)), range(size)))
        return Transducer([[a * size + b for a, b in zip(self.moves[s], other.moves[t], strict=True)] for s, t in pairs],
                          [[a * b for a, b in zip(self.factors[s], other.factors[t], strict=True)] for s, t in pairs])


def _after(triggers: tuple[int, ...], reach: int | None, factors: dict[int, float]) -> Transducer:
    """Multiplies the weights of some classes behind a word of the classes ``triggers``, for ``reach`` words or the clause."""
    states = (reach or 1) + 1
    moves = [[states - 1 if c in triggers else max(0, s - 1) if reach else s for c in CLASSES] for s in range(states)]
    plain = [1.0 for _ in CLASSES]
    changed = [factors.get(c, 1.0) for c in CLASSES]
    return Transducer(moves, [changed if s else plain for s in range(states)])


GRAMMAR = (_after((SUBJECT, TARGET, OBJECT), None, {INSULT: 1.5}).compose(_after((OBJECT,), None, {THREAT: AIMED, HARM: AIMED}))
           .compose(_after((SPEAKER,), None, {HARM: THREAT_WEIGHT / HARM_WEIGHT}))
           .compose(_after((NEGATION,), 3, {INSULT: 0.3, THREAT: 0.1, HARM: 0.1}))
           .compose(_after((REPORT,), None, {INSULT: 0.4, THREAT: 0.2, HARM: 0.2})))


def aimed_words(words: list[str]) -> set[str]:
    """Words right in front of a target, or between an object and the end of the clause."""
    found, before, behind = set(), "", False
    for word in words:
        kind = CLOSED.get(word, OTHER)
        if kind in (TARGET, OBJECT):
            found.add(before)
        elif behind and kind == OTHER:
            found.add(word)
        behind |= kind == OBJECT
        if kind != LINK:
            before = word if kind == OTHER else ""
    return found - {""}


class Scorer:
    """The grammar with learned stems of insults and threats; a stem stands for all words that begin with it."""

    def __init__(self, insults: Mapping[str, float], threats: Mapping[str, float] | None = None):
        import ahocorasick

        self.insults, self.threats = dict(insults), dict(threats or {})
        self.lengths = sorted({len(s) for s in [*self.insults, *self.threats]})
        self.seeds = ahocorasick.Automaton()
        for word in [*self.insults, *self.threats, *THREATS, *HARMS]:
            self.seeds.add_word(word, len(word))
        self.seeds.make_automaton()

    def _starts(self, text: str) -> bool:
        """Whether a word in ``text`` begins with a stem or a threat."""
        return any(end < size or not text[end - size].isalpha() for end, size in self.seeds.iter(text))

    def _class(self, word: str) -> tuple[int, float]:
        """Class and weight of a word by itself."""
        kind = CLOSED.get(word, OTHER)
        if kind in (THREAT, HARM):
            return kind, THREAT_WEIGHT if kind == THREAT else HARM_WEIGHT
        for learned, stems, share in ((INSULT, self.insults, 1), (THREAT, self.threats, AIMED)):
            weight = max((stems.get(word[:n], 0.0) for n in self.lengths if n <= len(word)), default=0.0)
            if weight:
                return learned, min(weight / share, THREAT_WEIGHT) if learned == THREAT else weight
        return kind, 0.0

    def clause(self, text: str) -> float:
        """Total weight of the insults and threats in a lower-case clause."""
        state, total, pending, aimed, spoken = 0, 0.0, 0.0, False, False
        for word in WORD.findall(text):
            kind, weight = self._class(word)
            weight *= GRAMMAR.factors[state][kind]
            total += weight
            if kind in (TARGET, OBJECT) or (kind == THIRD and spoken):
                total += (AIMED - 1) * pending
            if kind != LINK:
                pending = weight if kind in (THREAT, HARM) and not aimed else 0.0
            aimed |= kind == OBJECT
            spoken |= kind == SPEAKER
            state = GRAMMAR.moves[state][kind]
        return total

    def score(self, text: str | None) -> float:
        """From 0 to 1: the chance that not every matched clause is harmless."""
        lower = (text or "").lower()
        if not self._starts(lower):
            return 0.0
        return 1 - float(np.exp(-sum(self.clause(c) for c in CLAUSE.split(lower) if self._starts(c))))


def _by_chance(bad: int, n: int, rate: float) -> float:
    """Bound on the probability that at least ``bad`` of ``n`` documents are toxic when a share ``rate`` of all is (Chernoff)."""
    share = bad / n
    if share <= rate:
        return 1.0
    return float(np.exp(-n * (share * np.log(share / rate) + ((1 - share) * np.log((1 - share) / (1 - rate)) if share < 1 else 0.0))))


def _choose(stems: list[tuple[str, int, int]]) -> dict[str, float]:
    """Weights of stems, from (stem, toxic documents, documents), without those that say nothing beyond a shorter or longer one."""
    found: dict[str, tuple[int, float]] = {}
    for stem, bad, n in sorted(stems):  # a stem comes before the longer ones that it covers
        above = next((stem[:k] for k in range(STEMS[0], len(stem)) if stem[:k] in found), None)
        if above and bad >= SAME_WORD * found[above][0]:
            del found[above]
            above = None
        if not above:
            found[stem] = bad, float(-np.log(1 - bad / (n + CAUTION)))
    return {stem: weight for stem, (_, weight) in found.items()}


def learn_stems(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[dict[str, float], dict[str, float]]:
    """Stems that give toxic documents away, with their weights: insults, and threats that do so in front of a target.

    Learned from at most ``sample`` rows of ``labels`` (``doc_id``, ``toxic``), chosen by a hash of
    the id. A stem counts when its finds can't well be chance, so a few finds are enough. Documents
    with the same smallest three-word window count once, or the words of a much copied document
    would pass for insults.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [int(windows(own, min(3, len(own))).min() if len(own) else 0) >> 1
                    for run in hash_words(batch.column(0)) for _, own in run.texts()]
            words: list[list[str]] = []
            aimed: list[list[str]] = []
            for text in batch.column(0):
                clauses = [WORD.findall(c) for c in CLAUSE.split((text.as_py() or "").lower())]
                words.append(sorted({"", *(w for c in clauses for w in c)}))  # the empty word counts the documents
                aimed.append(sorted({w for c in clauses for w in aimed_words(c)}))
            yield pa.RecordBatch.from_pydict({"copy": pa.array(keys, pa.int64()), "toxic": batch.column(1), "words": pa.array(words, pa.list_(pa.string())),
                                              "aimed": pa.array(aimed, pa.list_(pa.string()))})

    # The sample is bounded, so it can go to all tasks, and only its texts are looked at.
    labelled = docs.select("doc_id", "text").join(F.broadcast(label_sample(labels, "toxic", sample)), "doc_id").select("text", F.col("toxic").cast("int"))
    once = (labelled.mapInArrow(describe, "copy long, toxic int, words array<string>, aimed array<string>")
            .groupBy("copy", "toxic").agg(F.min(F.struct("words", "aimed")).alias("found")))
    as_kind = lambda name, aimed: F.transform(f"found.{name}", lambda w: F.struct(F.lit(aimed).alias("aimed"), w.alias("word")))
    words = (once.select("toxic", F.explode(F.concat(as_kind("words", False), as_kind("aimed", True))).alias("found"))
             .groupBy("found.aimed", "found.word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")))
    starts = F.array(*(F.when(F.length("word") > n, F.substring("word", 1, n)) for n in STEMS), F.col("word"))
    stems = (words.select("aimed", F.explode(F.array_compact(starts)).alias("stem"), "bad", "n").groupBy("aimed", "stem")
             .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
             .where((F.col("stem") == "") | ((F.length("stem") >= STEMS[0]) & (F.col("bad") > 1) & (F.col("bad") >= LEAST_PRECISION * F.col("n"))))).collect()
    rate = next((r.bad / r.n for r in stems if r.stem == ""), 1.0)
    clear = [r for r in stems if r.stem and _by_chance(r.bad, r.n, rate) <= MOST_CHANCE]
    insults, threats = (_choose([(r.stem, r.bad, r.n) for r in clear if r.aimed == aimed]) for aimed in (False, True))
    return insults, threats


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Give each ``doc_id`` of ``docs`` a ``score`` from 0 to 1, higher for toxic text.

    NULL and empty texts score 0. Without labels, only the listed threats count. Other columns are
    ignored, repeated rows get equal scores, and an empty table gives an empty result.
    """
    insults, threats = learn_stems(docs, labels, sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(insults, threats)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "score": pa.array([scorer.score(t.as_py()) for t in batch.column(1)], pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of table ``documents``, learned from ``labels`` outside every third fold.

    Returns ``doc_id``, ``held_out`` (in the fold that was not learned from), ``score`` and
    ``predicted`` (1 for a score of at least 0.7).
    """
    held_out = in_fold(F.col("doc_id"), 3, 1)
    scores = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

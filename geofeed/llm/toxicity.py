"""Toxicity of texts whose insults may be disguised.

Writers disguise a word by digits and signs for letters, by gaps between its
letters and by repeated letters. Such a string is a lattice of letters it may
stand for; Viterbi decoding finds the likeliest word under a character language
model. A document's score comes from the beginnings of its words, restored ones
included, that labelled texts show to be toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.llm.frames import PENDING_WORDS, documents, fit_logistic_table, map_batches, shared_value
from geofeed.session import cut_lineage, read_table

#: Letters that a sign may stand for.
SIGNS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou", "#": "aeiou",
}
#: Natural logarithms of the channel: a letter replaced by a sign, a letter repeated.
SIGN_COST, REPEAT_COST = 1.5, 0.5
EDGE = " .,;:?!\"'()[]{}<>|*$%&#-_"
QUOTES = "\"'([{<.,;:?-"
SPACED = re.compile(r"(?<!\S)\w(?:[ ._-]{1,3}[\w@$!|+*]){2,}(?!\w)")
SIGNED = re.compile(r"[^\W\d_].*[0-9@$!|+(€*#]|[0-9@$!|+(€*#].*[^\W\d_]")
REPEATED = re.compile(r"([^\W\d_])\1")
#: The first letter beyond the alphabets.
IDEOGRAPHS = "\u2e80"
#: Beginnings of a word that are features, by length, besides the whole word.
BEGINNINGS = range(3, 9)
MEMO_WORDS = 500_000
#: Words that give a document's score.
STRONGEST = 4


def words_of(text: str) -> set[str]:
    """Different words of a text, in lower case and without the marks around them."""
    return {w.strip(EDGE) for w in set(text.lower().split())} - {""}


class CharacterModel:
    """Trigrams of letters in words, smoothed by adding a share of the single letters."""

    def __init__(self, triples: dict[str, int]) -> None:
        self.three, self.two, self.one = Counter(triples), Counter(), Counter()
        for triple, n in triples.items():
            self.two[triple[:2]] += n
            self.one[triple[2]] += n
        self.total = sum(self.one.values()) + 1

    def log_probability(self, before: str, letter: str) -> float:
        single = (self.one[letter] + 0.01) / self.total
        return math.log((self.three[before + letter] + 2 * single) / (self.two[before] + 2))


def letter_triples(words: Counter) -> Counter:
    """Three letters in a row, ``^`` around a word, in counted words of alphabets; signs hide no ideographs."""
    triples: Counter = Counter()
    for word, n in words.items():
        if word.isalpha() and max(word) < IDEOGRAPHS:
            word = f"^^{word}^"
            for i in range(len(word) - 2):
                triples[word[i : i + 3]] += n
    return triples


def restore(span: str, letters: CharacterModel, breaks: bool = False) -> str:
    """The likeliest word behind a disguised string, or with ``breaks`` words parted by spaces.

    Takes time linear in the string's length: a path is a chain of its letters.
    """
    states: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
    last = ""
    for sign in span.lower():
        if sign.isspace() or sign in "._-":
            continue
        options = [(sign, 0.0)] if sign.isalpha() else [(c, -SIGN_COST) for c in SIGNS.get(sign, "")]
        found: dict[str, tuple[float, tuple | None]] = {}

        def reach(state: str, score: float, path: tuple | None) -> None:
            if state not in found or score > found[state][0]:
                found[state] = score, path

        for before, (score, path) in states.items():
            if sign == last or not options:
                reach(before, score - REPEAT_COST, path)
            for letter, cost in options:
                reach(before[1] + letter, score + cost + letters.log_probability(before, letter), (path, letter))
        if breaks:
            for before, (score, path) in list(found.items()):
                if before != "^^":
                    reach("^^", score + letters.log_probability(before, "^"), (path, " "))
        states, last = found, sign
    path = max(((score + letters.log_probability(before, "^"), path) for before, (score, path) in states.items()), key=lambda x: x[0])[1]
    word = []
    while path:
        path, letter = path
        word.append(letter)
    return "".join(reversed(word))


def beginnings(word: str) -> list[str]:
    """What stands for a word: its beginnings and, marked, the whole word."""
    return [word[:n] for n in BEGINNINGS if n <= len(word)] + [word + "$"]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, letters of the language, and the calibration of a document's score."""

    weights: dict[str, float]
    letters: CharacterModel
    beta: np.ndarray


class Scorer(dict):
    """Evidence of whole texts; as a dict, the weight of each word, disguised or not."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model = model

    def weigh(self, word: str) -> float:
        weights = self.model.weights
        return max((weights.get(b, 0.0) for b in beginnings(word)), default=0.0)

    def __missing__(self, token: str) -> float:
        word = token.strip(EDGE)
        weight = self.weigh(word) if word else 0.0
        core = token.rstrip(EDGE).lstrip(QUOTES)
        if not weight and (SIGNED.search(core) or REPEATED.search(core)):
            weight = self.weigh(restore(core, self.model.letters))
        self[token] = weight
        return weight

    def evidence(self, text: str) -> tuple[list[float], list[str]]:
        """Weights of the strongest words, filled up with 0, and those words as written."""
        if len(self) > MEMO_WORDS:
            self.clear()
        text = text.lower()
        words = set(text.split())
        for run in SPACED.findall(text):
            # A run of spaced letters may be one word or several.
            words.update([restore(run, self.model.letters), *restore(run, self.model.letters, breaks=True).split()])
        hits = sorted(((w, t) for t in words if (w := self[t])), reverse=True)[:STRONGEST]
        return [w for w, _ in hits] + [0.0] * (STRONGEST - len(hits)), [t for _, t in hits]


def labelled_halves(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic, half`` of every labelled document; one that is marked twice is toxic if either mark says so.

    Rows without an id, text or label are left out. ``half`` is 0 or 1 by the id.
    """
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    marks = marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Ids and marks go to the texts, which are far larger and stay where they are.
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(marks), "doc_id")
    return texts.select("text", "toxic", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"))


def count_evidence(texts: DataFrame) -> DataFrame:
    """``kind, item, toxic0, clean0, toxic1, clean1``: how many texts of each label and half hold each item.

    Items are beginnings of words (``kind`` 'word'), each text itself ('text') and
    letter triples ('letters', whose one count is in ``clean0``). A task
    passes its counts on whenever ``PENDING_WORDS`` differ.
    """

    def table(seen: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for (kind, toxic, half), items in seen.items():
            columns = [pa.array([kind] * len(items)), pa.array(items.keys(), pa.string())]
            columns += [pa.array([toxic] * len(items), pa.int32()), pa.array([half] * len(items), pa.int32()), pa.array(items.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "item", "toxic", "half", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, Counter] = defaultdict(Counter)
        for batch in batches:
            every: Counter = Counter()
            for text, toxic, half in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "half"))):
                words = words_of(text)
                every.update(words)
                seen["text", toxic, half][""] += 1
                seen["word", toxic, half].update({b for w in words for b in beginnings(w)})
                if sum(map(len, seen.values())) > PENDING_WORDS:
                    yield from table(seen)
                    seen.clear()
            seen["letters", 0, 0].update(letter_triples(every))
        yield from table(seen)

    counted = map_batches(texts, count, "kind string, item string, toxic int, half int, n long")
    sums = [
        F.sum(F.when((F.col("toxic") == v) & (F.col("half") == h), F.col("n")).otherwise(0)).alias(f"{name}{h}")
        for h in (0, 1)
        for v, name in ((1, "toxic"), (0, "clean"))
    ]
    return counted.groupBy("kind", "item").agg(*sums)


def word_weights(counts: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Log odds of beginnings that are surely commoner in toxic texts than chance would have it.

    ``counts`` has ``item`` and how many of the ``toxic`` and ``clean`` texts hold it.
    """
    clean, toxic = max(clean, 1), max(toxic, 1)
    share = toxic / (toxic + clean)
    # Chance explains a beginning as toxic as this less than once among all beginnings.
    needed = math.log(counts.where("toxic > 0").count() + 1)
    k, rest = F.col("toxic"), F.col("clean")
    n = k + rest
    sure = k * F.log(k / n / share) + F.when(rest > 0, rest * F.log(rest / n / (1 - share))).otherwise(0)
    weight = F.log((k + 0.5) / toxic / ((rest + 0.5) / clean))
    telling = counts.where((k >= 3) & (k / n > share)).where(sure > needed).select("item", weight.alias("weight")).where("weight > 1")
    return {r["item"]: r["weight"] for r in telling.collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from every labelled document; ``labels`` has ``doc_id`` and ``toxic``.

    Half of the texts weigh the words whose evidence the other half calibrates;
    the final weights come from all. Only telling words, letter triples and sums
    reach the driver.
    """
    texts = labelled_halves(docs, labels)
    counts = cut_lineage(count_evidence(texts))
    letters = CharacterModel({r["item"]: r["clean0"] for r in counts.where("kind = 'letters'").select("item", "clean0").collect()})
    held = counts.where("kind = 'text'").first()
    if held is None or not held["toxic1"] + held["clean1"]:
        return ToxicityModel({}, letters, np.array([0.0] * STRONGEST + [-3.0]))
    words = counts.where("kind = 'word'")
    first = word_weights(words.select("item", F.col("toxic0").alias("toxic"), F.col("clean0").alias("clean")), held["toxic0"], held["clean0"])
    both = words.select("item", F.expr("toxic0 + toxic1").alias("toxic"), F.expr("clean0 + clean1").alias("clean"))
    weights = word_weights(both, held["toxic0"] + held["toxic1"], held["clean0"] + held["clean1"])
    shared = shared_value(docs, ToxicityModel(first, letters, np.zeros(STRONGEST + 1)))
    names = [f"w{i}" for i in range(STRONGEST)]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            x = np.array([scorer.evidence(t)[0] for t in batch.column("text").to_pylist()]).reshape(-1, STRONGEST)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, x.T.copy())], ["toxic", *names])

    evidence = map_batches(texts.where("half = 1").select("text", "toxic"), weigh, "toxic int, " + ", ".join(f"{c} double" for c in names))
    evidence = cut_lineage(evidence.groupBy("toxic", *names).agg(F.count("*").alias("texts")))
    return ToxicityModel(weights, letters, fit_logistic_table(evidence, names, "toxic", "texts"))


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """``score`` (probability that a whole text is toxic) and the ``words`` that speak most for it.

    Null texts count as empty; those hold no evidence and get the base score.
    """
    shared = shared_value(docs, model)

    @F.arrow_udf("score double, words array<string>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = [scorer.evidence(t or "") for t in batch.to_pylist()]
            z = np.array([w for w, _ in found]).reshape(-1, STRONGEST) @ scorer.model.beta[:-1] + scorer.model.beta[-1]
            yield pa.StructArray.from_arrays(
                [pa.array(1 / (1 + np.exp(-z)), pa.float64()), pa.array([w for _, w in found], pa.list_(pa.string()))], ["score", "words"]
            )

    return score(F.coalesce(F.col(text), F.lit("")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``; labels of the held-out third are never read."""
    docs, held_out = documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(docs, model).alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"), F.col("found.words").alias("evidence")
    )

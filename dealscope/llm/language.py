"""Language of texts by a linear-chain conditional random field over words.

Each word is labelled with a language. A label's weight comes from the word's
affixes, n-grams and the word itself as a lexicon entry; learned transitions say
how readily a text switches. The forward-backward algorithm gives every word's
label probabilities, and a text's language is the one with the largest sum, so
that text in several languages goes to the prevailing one.

The field is trained on passages of ``TRAINING_TEXTS`` documents of each language
at most (about as many are drawn at random), joined to chains that switch
language. Prediction reads whole texts, in chains of ``CHAIN`` words each.

Null texts and texts without a letter are ``und`` with score 0, as are all texts
where there is nothing to learn from.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bound of the training sample: documents of a language, passages of a document.
TRAINING_TEXTS = 400
PASSAGES = 10
PASSAGE_WORDS = 12
CHAIN = 64
#: Weights of a label; features share them by their checksum.
WEIGHTS = 1 << 16
REMEMBERED_WORDS = 400_000
GROUP_WORDS = 500_000
#: Chains whose label probabilities are computed at once.
CHAINS = 4096
#: What words are made of, also as a pattern for Spark.
LETTER = r"\p{L}"
#: Longer runs of letters, as in scripts without spaces, are read as several words.
WORD = regex.compile(LETTER + "{1,40}")


def features(word: str) -> list[int]:
    """Affixes and n-grams (of 1 to 3 letters, with the word's ends) and the word."""
    ends = f"^{word}$"
    grams = {ends[i:i + n] for n in (2, 3, 4) for i in range(len(ends) - n + 1)}
    return [zlib.crc32(g.encode()) % WEIGHTS for g in {*grams, *word, "=" + word}]


def marginals(scores: np.ndarray, real: np.ndarray, switch: np.ndarray) -> np.ndarray:
    """Label probabilities by forward-backward, for many chains at once.

    scores: (chains, words, labels); real: whether a chain has that word (words
    come first); switch: weights from label to label.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    move, steps = np.exp(switch), scores.shape[1]
    forward, backward = np.empty_like(local), np.ones_like(local)
    now = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    forward[:, 0] = now
    for t in range(1, steps):
        now = (now @ move) * local[:, t]
        now /= now.sum(axis=1, keepdims=True)
        forward[:, t] = now
    now = backward[:, -1]
    for t in range(steps - 2, -1, -1):
        now = (now * local[:, t + 1]) @ move.T
        now = np.where(real[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
        backward[:, t] = now
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True) * real[:, :, None]


@dataclass
class Field:
    labels: list[str]
    weights: np.ndarray
    switch: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    table: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def rows_of(self, words: list[str]) -> np.ndarray:
        """Rows of the table that hold the words' scores by label; words seen before are remembered."""
        if len(self.known) > REMEMBERED_WORDS or not len(self.table):
            self.known, self.table = {}, np.zeros((0, len(self.labels)), "f4")
        new = list(set(words).difference(self.known))
        if new:
            lists = [features(w) for w in new]
            starts = np.cumsum([0, *map(len, lists[:-1])])
            flat = np.fromiter((f for x in lists for f in x), "i8")
            self.known |= zip(new, range(len(self.table), len(self.table) + len(new)), strict=True)
            self.table = np.concatenate([self.table, np.add.reduceat(self.weights[flat], starts)])
        return np.fromiter(map(self.known.__getitem__, words), "i4", len(words))

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """Mean label probabilities of the words of each text."""
        sizes = np.array([len(t) for t in texts])
        chains = -(-sizes // CHAIN)
        first = np.repeat((np.cumsum(chains) - chains) * CHAIN - (np.cumsum(sizes) - sizes), sizes)
        owner = np.repeat(np.arange(len(texts)), chains)
        rows = np.full((len(owner), CHAIN), -1, "i4")
        if len(owner):
            rows.flat[first + np.arange(sizes.sum())] = self.rows_of([w for t in texts for w in t])
        sums = np.zeros((len(texts), len(self.labels)))
        # So many chains at once bound the memory, however long a text is.
        for at in range(0, len(owner), CHAINS):
            part = rows[at:at + CHAINS]
            real = part >= 0
            found = marginals(self.table[part] * real[:, :, None], real, self.switch)
            np.add.at(sums, owner[at:at + CHAINS], found.sum(axis=1))
        return sums / np.maximum(sizes, 1)[:, None]


def trained(passages: dict[str, list[list[str]]], rounds: int = 4) -> Field:
    """Fit a field to passages (lists of words) of each language."""
    rng = np.random.default_rng(5)
    labels = sorted(passages)
    pool = [(k, p) for k, label in enumerate(labels) for p in passages[label]]
    model = Field(labels, np.zeros((WEIGHTS, len(labels)), "f4"), np.zeros((len(labels), len(labels))))
    past, past_switch = np.full(WEIGHTS, 1e-2), np.full(model.switch.shape, 1.0)
    indexed = [(k, [features(w) for w in p]) for k, p in pool]
    for _ in range(rounds):
        # Chains of four passages, in which the language can change after each.
        order = rng.permutation(len(indexed))
        chains = [[indexed[i] for i in order[at:at + 4]] for at in range(0, len(order), 4)]
        for at in range(0, len(chains), 64):
            batch = chains[at:at + 64]
            words = [[(k, w) for k, p in chain for w in p] for chain in batch]
            longest = max(map(len, words))
            real = np.arange(longest) < np.array([len(w) for w in words])[:, None]
            truth = np.zeros((*real.shape, len(labels)))
            truth[real] = np.eye(len(labels))[[k for w in words for k, _ in w]]
            lists = [f for w in words for _, f in w]
            flat = np.fromiter((f for x in lists for f in x), "i8")
            owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            scores = np.zeros(truth.shape)
            scores[real] = np.add.reduceat(model.weights[flat], np.cumsum([0, *map(len, lists[:-1])]))
            belief = marginals(scores, real, model.switch)
            error = np.zeros((WEIGHTS, len(labels)))
            np.add.at(error, flat, (truth - belief)[real][owner])
            past += (error ** 2).sum(axis=1)
            model.weights += (0.3 * error / np.sqrt(past)[:, None]).astype("f4")
            # Pairs: seen transitions against those that the field expects.
            pair = real[:, 1:, None, None]
            both = belief[:, :-1, :, None] * np.exp(model.switch) * belief[:, 1:, None, :]
            both /= np.maximum(both.sum(axis=(2, 3), keepdims=True), 1e-12)
            change = ((truth[:, :-1, :, None] * truth[:, 1:, None, :] - both) * pair).sum(axis=(0, 1))
            past_switch += change ** 2
            model.switch += 0.3 * change / np.sqrt(past_switch)
    return model


def fit(labelled: DataFrame, text: str = "text", label: str = "lang") -> Field | None:
    """Train on a bounded random sample of labelled documents; None if there are none."""
    labelled = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, TRAINING_TEXTS / n))),
                         F.col(label))

    @F.arrow_udf("array<string>")
    def passages(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            words = WORD.findall(value.as_py().lower())
            starts = np.unique(np.linspace(0, max(len(words) - PASSAGE_WORDS, 0), PASSAGES).astype(int))
            found.append([" ".join(words[i:i + PASSAGE_WORDS]) for i in starts if words])
        return pa.array(found, pa.list_(pa.string()))

    drawn = labelled.where(F.rand(11) < share).select(F.col(label).alias("l"), passages(F.col(text)).alias("p"))
    found: dict[str, list[list[str]]] = {}
    for row in drawn.collect():
        found.setdefault(row["l"], []).extend(p.split(" ") for p in row["p"])
    return trained(found) if any(found.values()) else None


#: The field of this Python worker, by the broadcast it came from.
current: dict[int, Field] = {}


def current_field(number: int, sent: Broadcast) -> Field:
    """The worker's field, with the words that it remembers from earlier tasks."""
    if number not in current:
        current.clear()
        current[number] = Field(*sent.value)
    return current[number]


def predicted(spark: SparkSession, text: Column, model: Field | None) -> Column:
    """Language and score (its share among the words) of a text column."""
    kind = "struct<lang:string,score:double>"
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    sent = spark.sparkContext.broadcast((model.labels, model.weights, model.switch))
    number = zlib.crc32(model.weights.tobytes())

    @F.arrow_udf(kind)
    def languages(texts: pa.Array) -> pa.Array:
        model = current_field(number, sent)
        shares, group, size = [], [], 0
        for value in texts:
            group.append(WORD.findall((value.as_py() or "").lower()))
            size += len(group[-1])
            if size >= GROUP_WORDS:
                shares.append(model.shares(group))
                group, size = [], 0
        found = np.concatenate([*shares, model.shares(group)]) if group else np.concatenate(shares)
        best = np.where(found.sum(axis=1) > 0, found.argmax(axis=1), len(model.labels))
        names = np.array([*model.labels, UNKNOWN], object)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(np.clip(found.max(axis=1), 0, 1))], ["lang", "score"])

    # Else a filter on the result would have every text read twice.
    return languages.asNondeterministic()(text)

"""Scoring how toxic a text is with boosted trees over a few dense features.

The features are rates per word: of words from a lexicon, of those near a second-person word, of
capitals, of loud punctuation and of obfuscated spellings.  The lexicon is learned from labelled
texts and from a list of common insults.  It holds words and beginnings of words, as inflected
languages need, that occur in toxic texts far more often than chance allows.  A beginning that
harmless words have too may still betray a text in which several different words share it, so
shared beginnings are entries of their own.  Isotonic regression on texts that the trees have
not seen turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.llm.known_words import KnownWords
from examlens.llm.prob_min_hash import Shingler
from examlens.llm.workers import ship_package
from examlens.session import checkpoint_dir

LABELLED_SAMPLE = 12_000  # the model is fitted on at most about so many labelled texts
BEGINNINGS = (4, 5, 6)  # lengths of the beginnings of words that the lexicon may hold
BANDS, ROWS, ALIKE = 16, 4, 0.8  # how near copies are found, and from which similarity on a text is one

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner euch euer ihr tu te toi ton tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro".split())
# Common insults, which the lexicon holds from the start.
INSULTS = frozenset(
    "asshole bastard bitch clown coward creep cretin crap damn degenerate disgusting dumb dumbass fool freak garbage idiot idiotic "
    "idiots imbecile jerk liar loser losers lunatic moron moronic morons parasite pathetic pervert pig rat retard rotten scum scumbag "
    "shit shut slut stupid subhuman trash troll ugly vermin whore worthless "
    "abschaum arschloch blödmann depp dummkopf idioten schwein trottel versager widerlich "
    "abruti connard crétin débile imbécile minable ordure salaud "
    "basura cabrón escoria estúpido gilipollas idiota imbécil inútil patético".split())
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
_LETTERS = re.compile(r"[^\W\d_]+")
_HIDDEN = re.compile(r"[^\W\d_][\d@$*!#%+]+[^\W\d_]")

# What a word can be, as bits.
LISTED, ADDRESSED, CAPITALS, LOUD, HIDDEN, SYMBOLS, SHARING = 1, 2, 4, 8, 16, 32, 64


def keys_of(word: str) -> list[str]:
    """The lexicon keys of a lower-case word: itself, and its beginnings marked with '*'."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def keys_in(words: set[str]) -> set[str]:
    """The lexicon keys of a text's lower-case words; a beginning that several of them share is marked with '**' too."""
    found = Counter(chain.from_iterable(map(keys_of, words)))
    return found.keys() | {f"{key}*" for key, n in found.items() if n > 1 and key[-1] == "*"}


class WordKinds(KnownWords):
    """The kinds of each word as it stands between spaces."""

    def __init__(self, lexicon: frozenset[str], most_bytes: int = 80_000_000):
        super().__init__(most_bytes)
        self.lexicon = lexicon | INSULTS
        self.shared = frozenset(key[:-1] for key in lexicon if key.endswith("**"))

    def __missing__(self, word: str) -> int:
        lower = word.lower()
        letters = "".join(_LETTERS.findall(lower))
        plain = letters if letters == lower else "".join(_LETTERS.findall(lower.translate(LOOKALIKES)))
        listed = any(not self.lexicon.isdisjoint(keys_of(w)) for w in {letters, plain} if w)
        kinds = (LISTED * listed | ADDRESSED * (letters in SECOND_PERSON) | CAPITALS * (len(letters) > 1 and word.isupper())
                 | LOUD * ("!" in word or "?" in word) | HIDDEN * bool(_HIDDEN.search(lower)) | SYMBOLS * (len(word) - len(letters) > 2)
                 | SHARING * (not self.shared.isdisjoint(keys_of(letters))))
        return self.keep(word, kinds)

    def sharing(self, words: list[str]) -> int:
        """How many of the words have a listed beginning that a different one of them has too."""
        forms = Counter("".join(_LETTERS.findall(word.lower())) for word in words)
        beginnings = {form: self.shared.intersection(keys_of(form)) for form in forms}
        common = {key for key, n in Counter(chain.from_iterable(beginnings.values())).items() if n > 1}
        return sum(n for form, n in forms.items() if not common.isdisjoint(beginnings[form]))

    def features(self, text: str) -> list[float]:
        self.make_room()
        words = text.split()
        kinds = np.fromiter(map(self.__getitem__, words), np.uint8, len(words))
        n, listed = max(1, len(kinds)), np.flatnonzero(kinds & LISTED)
        addressed = np.flatnonzero(kinds & ADDRESSED)
        near = 0
        if len(listed) and len(addressed):
            after = np.searchsorted(addressed, listed)
            gaps = np.minimum(np.abs(addressed[np.minimum(after, len(addressed) - 1)] - listed), np.abs(listed - addressed[np.maximum(after - 1, 0)]))
            near = int((gaps <= 5).sum())
        rates = [np.count_nonzero(kinds & kind) / n for kind in (ADDRESSED, CAPITALS, LOUD, HIDDEN, SYMBOLS)]
        sharing = self.sharing([words[i] for i in np.flatnonzero(kinds & SHARING)])
        return [len(listed) / n, float(min(len(listed), 20)), near / n, sharing / n, float(min(sharing, 20)), *rates]


def without_near_copies(texts: list[str]) -> Iterator[str]:
    """The texts that do not share about ``ALIKE`` or more of their five-word shingles with an earlier one that stays.

    Shingles are dealt to registers by their hash, and each register keeps its smallest.  Texts that
    agree in a whole band of registers are compared by the share of registers in which they agree.
    """
    shingler, buckets = Shingler(), defaultdict(list)
    signatures, kept = np.zeros((len(texts), BANDS * ROWS), np.uint64), 0
    for text in texts:
        shingles, signature = shingler.shingles(text)[0][::-1], signatures[kept]
        signature[:] = 0
        signature[shingles % np.uint64(BANDS * ROWS)] = shingles  # they come in falling order, so the smallest stays
        bands = [signature.tobytes(), *((n, band.tobytes()) for n, band in enumerate(signature.reshape(BANDS, ROWS)) if band.any())]
        near = signatures[list({i for band in bands for i in buckets.get(band, ())})]
        if ((near != signature).sum(axis=1) <= (1 - ALIKE) * ((near | signature) > 0).sum(axis=1)).any():
            continue
        for band in bands:
            buckets[band].append(kept)
        kept += 1
        yield text


def learn_lexicon(texts: list[tuple[str, int]]) -> frozenset[str]:
    """Keys that are at least 20 times as common in toxic texts, and more often there than by chance.

    Near copies would make all their words look toxic, so of those with the same label only one counts.
    """
    found, totals = (Counter(), Counter()), [0, 0]
    different = ((text, label) for label in (1, 0) for text in without_near_copies([t for t, x in texts if x == label]))
    for text, label in different:  # toxic ones first: only their keys need counting
        totals[label] += 1
        keys = keys_in(set(_LETTERS.findall(text.lower())))
        found[label].update(keys if label else keys & found[1].keys())
    clean, toxic = totals
    if not clean or not toxic:
        return frozenset()
    # A key that is in n texts is in toxic ones only with a chance of share ** n; fewer than a tenth of a key may pass so.
    share, by_texts = toxic / (clean + toxic), Counter((found[0] + found[1]).values())
    # Of the keys in n texts, those that no toxic text has were not counted.
    least = next(n for n in count(3) if by_texts[n] / (1 - (1 - share) ** n) * share**n < 0.1)
    return frozenset(k for k, n in found[1].items()
                     if n >= least + 3 * found[0][k] and (n + 0.5) / (toxic + 1) >= 20 * (found[0][k] + 0.5) / (clean + 1))


class Model(NamedTuple):
    lexicon: frozenset[str]
    trees: object | None
    calibration: object | None
    base: float  # the share of toxic texts, the score where there is too little to learn from


def fit(labelled: DataFrame, sample: int = LABELLED_SAMPLE) -> Model:
    """Learn from rows of doc_id, text and toxic (0 or 1; rows with a null label are left out).

    At most about ``sample`` rows are used, chosen by a hash of doc_id; the driver holds their
    texts.  The texts are halved by another hash.  Each half's features use the lexicon of the
    other, so that they look as they will for new texts; the trees learn from one half, the
    calibration from the other.  With fewer than 4 texts of a class, every score is the base rate.
    """
    spark = labelled.sparkSession
    checkpoint_dir(spark)
    labelled = labelled.where("toxic IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    total = labelled.count()
    share = min(1.0, sample / max(1, total))
    rows = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).collect()
    base = sum(r.toxic for r in rows) / max(1, len(rows))
    if min(sum(r.toxic == label for r in rows) for label in (0, 1)) < 4:
        return Model(frozenset(), None, None, base)
    halves = [[], []]
    for row in sorted(rows, key=lambda r: (xxhash.xxh3_64_intdigest(str(r.doc_id)), r.doc_id)):
        halves[sum(map(len, halves)) % 2].append((row.text, row.toxic))
    del rows
    if any({label for _, label in half} != {0, 1} for half in halves):
        return Model(frozenset(), None, None, base)
    frames = []
    for half, other in (halves, halves[::-1]):
        kinds = WordKinds(learn_lexicon(other), most_bytes=20_000_000)  # the driver has other things to hold
        data = [(float(label), [float(x) for x in kinds.features(text)]) for text, label in half]
        frame = spark.createDataFrame(data, "label double, rates array<double>").coalesce(2)
        frames.append(frame.select("label", array_to_vector("rates").alias("features")).cache())
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(frames[0])
    seen = trees.transform(frames[1]).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw").fit(seen)
    for frame in frames:
        frame.unpersist()
    return Model(learn_lexicon([x for half in halves for x in half]), trees, calibration, base)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score, from 0 to 1, of every whole text; null texts are scored as empty ones.

    Repeated rows give repeated results; other columns are ignored.  Calibrated scores have many
    ties; within those, a thousandth of the trees' own probability keeps their order.
    """
    if model.trees is None:
        return docs.select("doc_id", F.lit(float(model.base)).alias("score"))
    ship_package(docs.sparkSession)
    lexicon = model.lexicon

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = WordKinds(lexicon)
        for batch in batches:
            rates = [kinds.features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rates, pa.list_(pa.float64()))], ["doc_id", "rates"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rates = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, f"doc_id {kind}, rates array<double>")
    raw = model.trees.transform(rates.select("doc_id", array_to_vector("rates").alias("features"))).select(
        "doc_id", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select("doc_id", (F.col("prediction") * 0.999 + F.col("raw") * 0.001).alias("score"))


def held_out() -> Column:
    """Whether a document's label is kept from training: the CRC of its id is divisible by 5."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents that are not held out and score all: doc_id, held_out, score, predicted."""
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic").where(~held_out()), "doc_id")
    return score(docs, fit(labelled)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Language identification with interpolated Kneser-Ney models of characters.

Each language has a model of its four-character sequences.  All documents with a
known language are counted: a task adds up its own texts and sends each sequence
once.  The models are sorted arrays of hashed sequences with one column of log
probabilities per language, so one look-up scores a character in all languages.
Every counted sequence is in a model.  Where the models outgrow a task's memory, they
are made block by block from the stored counts: some languages at a time, and of a
large one some slices.  Each block scores the texts, and Spark adds the scores up.
A document gets the language with the lowest cross-entropy per character.  Where
even that is far above what documents in the language have, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm import tables
from winback.llm.words import chunks, mix

ORDER = 4               # characters in a sequence; four times 16 bits make one number
SPACE = 0x20
MODEL_CELLS = 1 << 23   # in a block of the models: sequences of its languages times languages
LEAST_COLUMNS = 4       # a block of fewer languages has no more sequences than one of so many
SLICES = 1 << 10        # of a language's sequences, by their last symbol but one
HELD_SEQUENCES = 1 << 20  # that a task adds up before it sends them on
CALIBRATION_SHARE = 20  # one in so many labelled documents calibrates the rejection
MARGIN = 1.25           # a text may be so many times harder to predict than known documents
CHANCE = 6.0            # nats: three times by how much single characters differ; short texts differ more


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Every code point's symbol: the letter in lower case, or a space for what is no letter."""
    out = np.full(0x110000, SPACE, np.uint16)
    for code in range(0x110000):
        if chr(code).isalpha():
            out[code] = min(ord(chr(code).lower()[0]), 0xFFFF)
    return out


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sequence that ends at each symbol of the texts, and where each text's begin.

    What stands between words counts as one space, and a text starts after spaces.
    """
    strings = ["" if t is None else t for t in texts.to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in strings], dtype=np.int64)])
    symbols = _symbols()[np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)]
    letter = symbols != SPACE
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    heads = bounds[:-1][bounds[:-1] < len(letter)]
    keep[heads] = letter[heads]
    offsets = np.concatenate([[0], np.cumsum(keep)])[bounds]
    row = np.repeat(np.arange(len(strings)), np.diff(offsets))
    place = np.arange(len(row)) + (ORDER - 1) * row
    padded = np.full(offsets[-1] + (ORDER - 1) * (len(strings) + 1), SPACE, np.uint64)
    padded[place + ORDER - 1] = symbols[keep]
    out = padded[place]
    for k in range(1, ORDER):
        out = out << np.uint64(16) | padded[place + k]
    return out, offsets


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def send() -> Iterator[pa.RecordBatch]:
        for lang, (keys, counts) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]).take(pa.array(np.zeros(len(keys), np.int8))),
                 pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "sequence", "n"])
        held.clear()

    none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in chunks(batches):
        found, offsets = sequences(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        own = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            keys, counts = np.unique(found[own == i], return_counts=True)
            before = held.get(lang, none)
            held[lang] = _added(np.append(before[0], keys), np.append(before[1], counts))
        if sum(len(keys) for keys, _ in held.values()) > HELD_SEQUENCES:
            yield from send()
    yield from send()


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in the sorted keys, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _last(sequence: np.ndarray, n: int) -> np.ndarray:
    """The last n symbols."""
    return sequence & np.uint64((1 << 16 * n) - 1)


SLICE = f"shiftrightunsigned(sequence, 16) & {SLICES - 1}"


def _slice(sequence: np.ndarray) -> np.ndarray:
    return (sequence >> np.uint64(16)) & np.uint64(SLICES - 1)


def _discount(once: int, twice: int) -> float:
    return min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.1


@dataclass
class Whole:
    """What slices of a language can't tell: its discounts by order, and its counted single symbols."""

    discounts: dict[int, float]
    symbols: tuple[np.ndarray, np.ndarray]


class KneserNey:
    """Interpolated Kneser-Ney probabilities of one language, from its counted sequences.

    Slices are enough for the sequences in them: all that a sequence is looked up by
    has its last symbol but one, except for the single symbols, which are in `whole`.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, whole: Whole | None = None):
        self.orders = []
        for n in range(ORDER, 0, -1):
            if whole and n == 1:
                keys, counts = whole.symbols
            discount = whole.discounts[n] if whole else _discount((counts == 1).sum(), (counts == 2).sum())
            contexts, inverse = np.unique(keys >> np.uint64(16), return_inverse=True)
            self.orders.insert(0, (keys, np.maximum(counts - discount, 0), contexts,
                                   np.bincount(inverse, counts), np.bincount(inverse) * discount))
            # A shorter sequence counts once for every symbol that it follows.
            keys, counts = np.unique(_last(keys, n - 1), return_counts=True)
        self.symbols = len(self.orders[0][0]) + 1

    def share_left(self, contexts: np.ndarray, n: int) -> np.ndarray:
        """What a context of order n leaves to the next shorter one."""
        _, _, known, totals, left = self.orders[n - 1]
        at, there = _find(known, contexts)
        return np.where(there, left[at] / totals[at], 1.0)

    def probability(self, sequence: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Of each sequence's last symbol after the n - 1 before it."""
        if not n:
            return np.full(len(sequence), 1 / self.symbols)
        keys, counts, known, totals, _ = self.orders[n - 1]
        context = sequence >> np.uint64(16)
        (at, there), (where, seen) = _find(keys, sequence), _find(known, context)
        own = np.where(there & seen, counts[at] / totals[where], 0.0)
        return own + self.share_left(context, n) * self.probability(_last(sequence, n - 1), n - 1)


@dataclass
class Models:
    """Several languages' models in shared arrays of sorted hashes."""

    langs: list[str]
    # By order: hashes, and log probabilities with a column per language.
    sequences: list[tuple[np.ndarray, np.ndarray]]
    # By order: hashes of contexts, and the log of what they leave to the next shorter one.
    contexts: list[tuple[np.ndarray, np.ndarray]]
    # The log probability of a symbol that no language has: it is as unlikely as the rarest one.
    rarest: float = 0.0
    # The slices that the models are of.
    slices: range = range(SLICES)

    @staticmethod
    def of(models: dict[str, KneserNey], symbols: np.ndarray = np.zeros(0, np.uint64),
           rarest: float | None = None, slices: range = range(SLICES)) -> Models:
        """`symbols` and `rarest` are those of all languages, where `models` are only some."""
        def by_hash(values: list[np.ndarray], score) -> tuple[np.ndarray, np.ndarray]:
            keys = np.unique(np.concatenate(values))
            hashes = mix(keys)
            order = np.argsort(hashes)
            columns = [np.log(score(m, keys[order])) for m in models.values()]
            return hashes[order], np.stack(columns, axis=1).astype(np.float32)

        orders = range(1, ORDER + 1) if models else ()
        known = [by_hash([m.orders[n - 1][0] for m in models.values()] + [symbols] * (n == 1),
                         lambda m, x: m.probability(x, n)) for n in orders]
        if rarest is None:
            rarest = float(known[0][1].min()) if known else 0.0
        return Models(
            list(models), known,
            [by_hash([m.orders[n - 1][2] for m in models.values()], lambda m, x: m.share_left(x, n))
             for n in orders], rarest, slices)

    def log_probabilities(self, sequence: np.ndarray, n: int = ORDER) -> np.ndarray:
        """A row per sequence, a column per language."""
        if not n:
            return np.full((len(sequence), len(self.langs)), self.rarest, np.float32)
        keys, values = self.sequences[n - 1]
        at, there = _find(keys, mix(sequence))
        out = values[at]
        new = np.flatnonzero(~there)
        if len(new):
            known, left = self.contexts[n - 1]
            where, seen = _find(known, mix(sequence[new] >> np.uint64(16)))
            out[new] = (np.where(seen[:, None], left[where], 0)
                        + self.log_probabilities(_last(sequence[new], n - 1), n - 1))
        return out


@dataclass
class Training:
    """The counted sequences of all languages, as a stored table, and the blocks to make models of."""

    counts: DataFrame
    langs: list[str]
    # Languages, and the slices of their sequences.
    blocks: list[tuple[list[str], range]]

    def models(self) -> Iterator[Models]:
        """The models of one block after the other."""
        if len(self.blocks) < 2:
            yield Models.of({lang: KneserNey(*own) for lang, own in self._sequences(self.counts).items()})
            return
        whole = self._whole()
        symbols = np.unique(np.concatenate([x.symbols[0] for x in whole.values()]))
        none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        rarest = min(float(np.log(KneserNey(*none, x).probability(symbols, 1)).min()) for x in whole.values())
        for langs, slices in self.blocks:
            rows = self.counts.where(F.col("lang").isin(langs) & F.expr(SLICE).between(slices.start, slices.stop - 1))
            yield Models.of({lang: KneserNey(*own, whole[lang]) for lang, own in self._sequences(rows).items()},
                            symbols, rarest, slices)

    @staticmethod
    def _sequences(rows: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        found = rows.select("lang", "sequence", "n").toArrow().combine_chunks()
        langs = found.column("lang").combine_chunks().dictionary_encode()
        own, keys, counts = (x.to_numpy() for x in (langs.indices, found.column("sequence"), found.column("n")))
        return {lang: _added(keys[own == i].view(np.uint64), counts[own == i])
                for lang, i in sorted((lang, i) for i, lang in enumerate(langs.dictionary.to_pylist()))}

    def _whole(self) -> dict[str, Whole]:
        discounts: dict[str, dict[int, float]] = {lang: {} for lang in self.langs}
        rows = self.counts
        for n in range(ORDER, 0, -1):
            for lang, once, twice in rows.groupBy("lang").agg(F.count_if(F.col("n") == 1),
                                                              F.count_if(F.col("n") == 2)).collect():
                discounts[lang][n] = _discount(once, twice)
            if n > 1:
                shorter = F.col("sequence").bitwiseAND(F.lit((1 << 16 * (n - 1)) - 1))
                rows = rows.groupBy("lang", shorter.alias("sequence")).agg(F.count("*").alias("n"))
        return {lang: Whole(discounts[lang], symbols) for lang, symbols in self._sequences(rows).items()}


def train(docs: DataFrame) -> Training:
    """Counts the sequences of the languages in `docs` (text, lang); rows without either don't count."""
    counts = tables.store(docs.where("text is not null and lang is not null").select("text", "lang")
                          .mapInArrow(_count, "lang string, sequence bigint, n bigint")
                          .groupBy("lang", "sequence").agg(F.sum("n").alias("n")))
    sizes = dict(sorted(counts.groupBy("lang").count().collect()))
    fits = lambda n, columns: n * max(columns, LEAST_COLUMNS) <= MODEL_CELLS
    blocks: list[tuple[list[str], range]] = []
    held, total = [], 0
    for lang, n in sizes.items():
        if not fits(n, 1):
            start, size = 0, 0
            for part, m in sorted(counts.where(F.col("lang") == lang).groupBy(F.expr(SLICE)).count().collect()):
                if size and not fits(size + m, 1):
                    blocks.append(([lang], range(start, part)))
                    start, size = part, 0
                size += m
            blocks.append(([lang], range(start, SLICES)))
            continue
        if held and not fits(total + n, len(held) + 1):
            blocks.append((held, range(SLICES)))
            held, total = [], 0
        held, total = [*held, lang], total + n
    if held:
        blocks.append((held, range(SLICES)))
    return Training(counts, list(sizes), blocks)


def _score_in_blocks(docs: DataFrame, training: Training) -> DataFrame:
    """What score_languages returns, from one pass over the texts for each block of the models."""
    docs = tables.store(docs.withColumn("_row", F.monotonically_increasing_id()))
    place = {lang: i for i, lang in enumerate(training.langs)}
    parts = []
    for models in training.models():
        shared = docs.sparkSession.sparkContext.broadcast(models)

        def score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            own = np.array([place[lang] for lang in known.langs], np.int32)
            for batch in chunks(batches):
                found, offsets = sequences(batch.column("text"))
                sizes = np.diff(offsets)
                row = np.repeat(np.arange(len(sizes)), sizes)
                inside = (_slice(found) >= known.slices.start) & (_slice(found) < known.slices.stop)
                found, row = found[inside], row[inside]
                values = known.log_probabilities(found)
                full = np.flatnonzero(sizes)
                total = np.stack([np.bincount(row, values[:, i], len(sizes))[full] for i in range(len(own))], axis=1)
                ids = batch.column("_row").to_numpy()[full]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, len(own))), pa.array(np.tile(own, len(full))), pa.array(total.ravel()),
                     pa.array(np.repeat(sizes[full], len(own)))], ["_row", "place", "total", "characters"])

        parts.append(tables.store(docs.select("_row", "text").mapInArrow(
            score, "_row bigint, place int, total double, characters bigint")))
        shared.destroy()
    # Of equally likely languages, the first by name counts.
    best = (reduce(DataFrame.union, parts).repartition("_row")
            .groupBy("_row", "place").agg(F.sum("total").alias("total"), F.first("characters").alias("characters"))
            .groupBy("_row").agg(F.max(F.struct("total", (-F.col("place")).alias("before"))).alias("top"),
                                 F.collect_list("total").alias("totals"), F.first("characters").alias("characters")))
    chance = F.aggregate("totals", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - F.col("top.total")))
    names = F.array(*map(F.lit, training.langs))
    best = best.select("_row", F.get(names, -F.col("top.before")).alias("lang_pred"), (1 / chance).alias("score"),
                       "characters", (-F.col("top.total") / F.col("characters")).alias("entropy"))
    return (docs.join(best, "_row", "left").drop("_row")
            .fillna({"lang_pred": "und", "score": 0.0, "characters": 0, "entropy": 0.0},
                    ["lang_pred", "score", "characters", "entropy"]))


def score_languages(docs: DataFrame, training: Training) -> DataFrame:
    """`docs` (doc_id, text, lang, ...) plus lang_pred, score, characters and entropy.

    score is the probability of the language among those known, each as likely
    beforehand.  entropy is in nats per character.  Texts without a letter,
    NULL and empty ones included, are `und` with score 0.
    """
    docs = docs.drop("lang_pred", "score", "characters", "entropy")
    if len(training.blocks) > 1:
        return _score_in_blocks(docs, training)
    shared = docs.sparkSession.sparkContext.broadcast(next(training.models()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array([*known.langs, "und"])
        for batch in chunks(batches):
            found, offsets = sequences(batch.column("text"))
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes) if known.langs else np.zeros(0, np.int64)
            best, chance, entropy = np.full(len(sizes), len(known.langs)), np.zeros(len(sizes)), np.zeros(len(sizes))
            if len(full):
                total = np.add.reduceat(known.log_probabilities(found), offsets[full], axis=0, dtype=np.float64)
                best[full] = total.argmax(axis=1)
                top = total.max(axis=1)
                chance[full] = 1 / np.exp(total - top[:, None]).sum(axis=1)
                entropy[full] = -top / sizes[full]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(best)), pa.array(chance), pa.array(sizes), pa.array(entropy)],
                [*batch.schema.names, "lang_pred", "score", "characters", "entropy"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{columns}, lang_pred string, score double, characters bigint, entropy double")


def identify(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text, lang, ...) plus lang_pred, score, characters, entropy and rejected.

    The models learn from the rows that have a lang and aren't held out.  Some of
    those rows calibrate the rejection instead, but for languages that have no others: a text is rejected if it has no
    letter, or if its cross-entropy is above MARGIN times what 999 in 1,000
    of them stay below in its language, and by more than a text of its length may be by chance.  An empty table gives no rows; without any labelled
    row, all texts are `und`.
    """
    labelled = docs.where(~tables.held_out(F.col("doc_id"))).where("lang is not null").select("doc_id", "text", "lang")
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0
    learned = [lang for lang, in labelled.where(~calibrates).select("lang").distinct().collect()]
    calibrates &= F.col("lang").isin(learned)
    training = train(labelled.where(~calibrates))
    known = score_languages(labelled.where(calibrates), training)
    limits = dict(known.where("lang_pred = lang").groupBy("lang")
                  .agg(F.percentile_approx("entropy", 0.999) * MARGIN).collect())
    limit = F.lit(None).cast("double")
    if limits:
        limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("lang_pred")]
    return score_languages(docs, training).withColumn(
        "rejected", (F.col("characters") == 0) | F.coalesce(
            F.col("entropy") > limit + CHANCE / F.sqrt("characters"), F.lit(False)))


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text, lang, ...) that aren't rejected; a missing lang is filled in."""
    keep = lambda rows: identify(rows).where("not rejected").withColumn("lang", F.coalesce("lang", "lang_pred"))
    return tables.aside(docs, ("doc_id", "text", "lang"), keep)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the language its text is most likely in, and how likely that is."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return identify(docs).select("doc_id", tables.held_out(F.col("doc_id")).alias("held_out"),
                                 "lang_pred", "score", "entropy", "rejected")

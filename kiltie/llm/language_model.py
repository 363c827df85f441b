"""Score texts with a hashed maximum-entropy language model.

A word's probability is that of its class times that of the word within the class.
Words belong to 16 classes by their endings: endings that follow the same endings
share a class. A softmax chooses the class; its weights belong to hashed features
of the words before: the last word, the last two with their order, and the last
three classes; and, as a skip, the word before the last alone.

Within a class, a word's probability depends on its context, the two words before
it; at the start of a text, these may be missing. A word that followed a context at
least twice in training is a feature. The model is the one of greatest entropy,
relative to the words' shares of their class, in which each feature is as frequent
as it was in training, less a discount. There are weights for every context, so the
model grows with the corpus. Spark brings the tokens of all texts together by
context and class, in groups of about equal size. Each group is weighed by itself,
and what its tokens add goes back to their texts. Contexts too frequent for a group
are counted and looked up by joins, which Spark can split.

Training goes in rounds. Each task starts from the common weights, makes gradient
updates on its part of the corpus and reports the weights it changed, which are
averaged by how often each was used. Word counts are aggregated by Spark. Only
the most frequent words, up to a fixed number, are sent to all tasks; all others
are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiltie.llm.hashed_grams import summed
from kiltie.llm.importance_sample import kth_largest
from kiltie.llm.words import mix, texts
from kiltie.session import saved, ship_package

CLASSES = 16
ENDINGS, BEFORE = 1024, 64
#: Weight rows of each feature.
ROWS = 1 << 13
FEATURES = 4
FREQUENT = 300_000
SMOOTH = 0.1
STEP, RATE = 16384, 0.3
DISCOUNT = 0.9
EVENTS = "doc_id long, learn boolean, context long, word long"
#: Tokens in a group of contexts, on average, and in what a task packs at a time.
GROUP, PACK = 1_500_000, 2_000_000
#: Contexts with about so many tokens are left to joins. Tokens read to find them.
HEAVY, LOOK = 8_000_000, 1_000_000
#: Texts packed at a time stay below this bit, which marks those to learn from.
_LEARN, _TEXTS = 1 << 15, 10_000
#: The low bits of a pair tell the word, the others its context and class.
_WORD = np.uint64((1 << 24) - 1)
_ENDING = np.uint64(ENDINGS - 1)
_END = np.uint64(0x5BD1E9955BD1E800)


def tokens(column: pa.Array) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Rows of a block, each token's row (from 0) and its id, whose low bits are the hashed ending."""
    for words in texts(column, lower=True):
        ending = mix(words.byte(1).astype(np.uint64) | words.byte(2).astype(np.uint64) << np.uint64(8))
        ids = (words.hashes() & ~_ENDING) | ending & _ENDING
        row = words.text - words.rows.start
        out = np.full(len(ids) + len(words.rows), _END)
        out[np.arange(len(ids)) + row] = ids
        yield words.rows, np.repeat(np.arange(len(words.rows)), np.diff(words.bounds()) + 1), out


def _endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each ending follows each of BEFORE groups of endings."""
    total = np.zeros(ENDINGS * BEFORE)
    for batch in batches:
        for _, row, ids in tokens(batch.column("text")):
            ending = (ids & _ENDING).astype(np.int64)
            pair = ending[1:] * BEFORE + ending[:-1] % BEFORE
            total += np.bincount(pair[row[1:] == row[:-1]], minlength=len(total))
    yield pa.record_batch({"values": pa.array([total.tobytes()], pa.binary())})


def word_classes(follows: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The class of each ending: k-means over what it follows, weighted by frequency."""
    often = follows.sum(axis=1)
    points = np.sqrt(follows / np.maximum(often, 1)[:, None])
    centres = points[np.argsort(-often, kind="stable")[:CLASSES]].copy()
    for _ in range(rounds):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for k in range(CLASSES):
            own = nearest == k
            if often[own].any():
                centres[k] = np.average(points[own], axis=0, weights=often[own])
    return nearest


class Model:
    """Class of each ending, and the softmax weights: ROWS for each feature."""

    def __init__(self, classes: np.ndarray, weights: np.ndarray | None = None):
        self.classes = classes
        self.weights = np.zeros((FEATURES * ROWS, CLASSES), np.float32) if weights is None else weights

    def features(self, row: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight rows of each token, one line a feature, and the tokens' classes."""
        own = self.classes[(ids & _ENDING).astype(np.int64)]
        words, classes = [], []
        for back in (1, 2, 3):
            same = row[back:] == row[:-back]
            words.append(np.zeros_like(ids))
            words[-1][back:][same] = ids[:-back][same]
            classes.append(np.full_like(own, CLASSES))
            classes[-1][back:][same] = own[:-back][same]
        last, second, _ = words
        bits = np.uint64(64 - ROWS.bit_length() + 1)
        hashed = [mix(last + np.uint64(1)) >> bits, mix(last * np.uint64(3) + second) >> bits,
                  mix(second + np.uint64(2)) >> bits]
        line = ((classes[0] * (CLASSES + 1) + classes[1]) * (CLASSES + 1) + classes[2]) % ROWS
        return np.stack([h.astype(np.int64) + k * ROWS for k, h in enumerate([*hashed, line])]), own

    def shares(self, rows: np.ndarray) -> np.ndarray:
        scores = self.weights[rows[0]]
        for line in rows[1:]:
            scores += self.weights[line]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def log_class(self, row: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """log10 probability of each token's class after the tokens before it."""
        rows, own = self.features(row, ids)
        return np.concatenate([np.log10(np.take_along_axis(
            self.shares(rows[:, a:a + STEP]), own[a:a + STEP, None], axis=1)[:, 0]) for a in range(0, len(ids), STEP)])

    def learn(self, row: np.ndarray, ids: np.ndarray, squares: np.ndarray, used: np.ndarray) -> None:
        """Gradient updates over small batches, with steps that shrink where slopes have been steep."""
        rows, own = self.features(row, ids)
        for a in range(0, len(ids), STEP):
            part, wanted = rows[:, a:a + STEP], own[a:a + STEP]
            error = -self.shares(part)
            error[np.arange(len(wanted)), wanted] += 1
            for k, line in enumerate(part):
                table = slice(k * ROWS, (k + 1) * ROWS)
                line = line - k * ROWS
                slope = np.bincount((line[:, None] * CLASSES + np.arange(CLASSES)).ravel(), error.ravel(),
                                    minlength=ROWS * CLASSES).reshape(ROWS, CLASSES).astype(np.float32)
                used[table] += np.bincount(line, minlength=ROWS)
                squares[table] += slope * slope
                self.weights[table] += RATE * slope / np.sqrt(squares[table] + 1)


def _train(classes: np.ndarray, weights: np.ndarray):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(classes, weights.copy())
        squares, used = np.zeros_like(weights), np.zeros(len(weights))
        for batch in batches:
            for _, row, ids in tokens(batch.column("text")):
                model.learn(row, ids, squares, used)
        if used.any():
            report = np.column_stack([model.weights * used[:, None], used])
            yield pa.record_batch({"values": pa.array([report.tobytes()], pa.binary())})
    return read


def train(documents: DataFrame, rounds: int = 2) -> Model:
    """Fit a model on all of `documents`, a different part of them in each round."""
    follows = summed(documents.select("text").mapInArrow(_endings, "values binary"))
    model = Model(word_classes((np.zeros(ENDINGS * BEFORE) if follows is None else follows).reshape(ENDINGS, BEFORE)))
    for number in range(rounds):
        part = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number).select("text")
        report = summed(part.mapInArrow(_train(model.classes, model.weights), "values binary"))
        if report is not None:
            report = report.reshape(-1, CLASSES + 1)
            used = report[:, -1:] > 0
            model.weights = np.where(used, report[:, :-1] / np.maximum(report[:, -1:], 1), model.weights).astype(np.float32)
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token counts over a whole task, in all texts and in training texts, merged as they grow."""
    parts: list[np.ndarray] = []
    size = 0

    def merged() -> np.ndarray:
        ids, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        sums = [np.bincount(at, np.concatenate([p[k] for p in parts]).astype(float)).astype(np.uint64) for k in (1, 2)]
        return np.stack([ids, *sums])

    def rows(part: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({n: pa.array(v.view(np.int64)) for n, v in zip(("word", "n", "c"), part)})
    for batch in batches:
        learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)
        for block, row, ids in tokens(batch.column("text")):
            found, at = np.unique(ids, return_inverse=True)
            inside = learn[block.start:block.stop][row]
            parts.append(np.stack([found, np.bincount(at).astype(np.uint64),
                                   np.bincount(at, inside, minlength=len(found)).astype(np.uint64)]))
            size += len(found)
            if size > 1_500_000:
                parts = [merged()]
                size = parts[0].shape[1]
                if size > 1_000_000:
                    yield rows(parts[0])
                    parts, size = [], 0
    if parts:
        yield rows(merged())


def contexts(row: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A hash of the two words before each token, which are 0 before the start of its text."""
    before = np.zeros((2, len(ids)), np.uint64)
    for back in (1, 2):
        before[back - 1, back:] = np.where(row[back:] == row[:-back], ids[:-back], np.uint64(0))
    return mix(before[0] * np.uint64(3) + before[1] + np.uint64(7))


class Pairs:
    """Numbers for tokens in their contexts, and the groups in which these are weighed.

    `frequent` are the sorted ids of the words that all tasks know.
    """

    def __init__(self, classes: np.ndarray, frequent: np.ndarray, groups: int):
        self.classes, self.frequent, self.groups = classes, frequent, groups

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place in `frequent`, and whether it is there."""
        at = np.minimum(np.searchsorted(self.frequent, ids), max(0, len(self.frequent) - 1))
        return at, self.frequent[at] == ids if len(self.frequent) else np.zeros(len(ids), dtype=bool)

    def of(self, context: np.ndarray, ids: np.ndarray, at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group and the pair of each token. Tokens of one context and class share a group."""
        place = mix(context + self.classes[(ids & _ENDING).astype(np.int64)].astype(np.uint64))
        most = np.uint64(len(self.frequent))
        word = np.where(found, at.astype(np.uint64), most + (ids >> np.uint64(24)) % (_WORD + np.uint64(1) - most))
        return ((place & _WORD) % np.uint64(self.groups)).astype(np.min_scalar_type(self.groups)), place & ~_WORD | word


def _score(model: Model, pairs: Pairs, counts: np.ndarray, class_size: np.ndarray):
    value, size = np.log10(counts + SMOOTH), np.log10(class_size)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row, ids in tokens(batch.column("text")):
                at, found = pairs.find(ids)
                add = lambda v, own=slice(None): pa.array(np.bincount(row[own], v, minlength=len(block)))
                rest = np.flatnonzero(~found)
                cuts = pa.array(np.searchsorted(row[rest], np.arange(len(block) + 1)), pa.int32())
                group, pair = pairs.of(contexts(row, ids)[rest], ids[rest], at[rest], found[rest])
                rare = {"word": ids[rest].view(np.int64), "part": group.astype(np.int32), "pair": pair.view(np.int64)}
                inner = model.log_class(row, ids) - size[model.classes[(ids & _ENDING).astype(np.int64)]]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[block.start:block.stop],
                    "n_tokens": pa.array(np.bincount(row, minlength=len(block))),
                    "known": add(counts[at[found]] > 0, found), "sum": add(value[at[found]], found), "classes": add(inner),
                    "rare": pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(map(pa.array, rare.values()), list(rare)))})
    return read


def _events(wanted: np.ndarray | None = None):
    """Each token with its context, of the `wanted` contexts or of all."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row, ids in tokens(batch.column("text")):
                context = contexts(row, ids)
                at = np.arange(len(ids)) if wanted is None else np.flatnonzero(np.isin(context, wanted))
                doc = pa.array(row[at] + block.start)
                yield pa.record_batch({**{n: batch.column(n).take(doc) for n in ("doc_id", "learn")},
                                       "context": pa.array(context[at].view(np.int64)), "word": pa.array(ids[at].view(np.int64))})
    return read


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of `values`, cut into one entry for each run between two `cuts`."""
    offsets = pa.array(cuts * values.itemsize, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))])


def _pack(pairs: Pairs, heavy: np.ndarray):
    """The pairs of many texts, dealt out to groups, and a row with the ids of these texts."""
    def packed(number: int, parts: list[tuple], docs: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        group, pair, doc = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(group, kind="stable")
        size = np.bincount(group, minlength=pairs.groups)
        own = np.flatnonzero(size)
        cuts = np.concatenate([[0], np.cumsum(size[own])])
        ids = pa.concat_arrays(docs)
        rows = {"part": [pa.array(own, pa.int32()), pa.array([number % pairs.groups], pa.int32())],
                "pack": [pa.array(np.full(len(own), number)), pa.array([number])],
                "ids": [pa.nulls(len(own), pa.list_(ids.type)), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)],
                "pairs": [_binary(pair[order], cuts), pa.nulls(1, pa.binary())],
                "docs": [_binary(doc[order], cuts), pa.nulls(1, pa.binary())]}
        yield pa.record_batch({name: pa.concat_arrays(both) for name, both in rows.items()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts, docs, texts_held, size = [], [], 0, 0
        for batch in (b.slice(a, _TEXTS) for b in batches for a in range(0, len(b), _TEXTS)):
            learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(np.uint16) * np.uint16(_LEARN)
            for block, row, ids in tokens(batch.column("text")):
                context = contexts(row, ids)
                group, pair = pairs.of(context, ids, *pairs.find(ids))
                doc = (row + texts_held).astype(np.uint16) | learn[block.start:block.stop][row]
                keep = ~np.isin(context, heavy) if len(heavy) else slice(None)
                parts.append((group[keep], pair[keep], doc[keep]))
                docs.append(batch.column("doc_id")[block.start:block.stop])
                texts_held, size = texts_held + len(block), size + len(ids)
                if size >= PACK or texts_held + _TEXTS > _LEARN:
                    yield from packed(number, parts, docs)
                    number, parts, docs, texts_held, size = number + 1, [], [], 0, 0
        if parts:
            yield from packed(number, parts, docs)
    return read


def pair_weights(pair: np.ndarray, n: np.ndarray, share: np.ndarray) -> np.ndarray:
    """What its context adds to the log10 share of a word in its class, for sorted distinct pairs.

    `n` is how often each occurred in training, `share` the word's share of its
    class. Pairs of one context and class must all be given. Words without a share
    are no features.
    """
    first = np.flatnonzero(np.diff(pair >> np.uint64(24), prepend=~pair[:1] >> np.uint64(24)))
    spread = lambda values: np.repeat(values, np.diff(first, append=len(pair)))
    feature = (n >= 2) & (share > 0)
    wanted = np.where(feature, n - DISCOUNT, 0) / np.maximum(spread(np.add.reduceat(n, first)), 1)
    left = lambda part: np.log10(np.maximum(1 - np.add.reduceat(part, first), 1e-9))
    rest = left(wanted) - left(np.where(feature, share, 0))
    return np.where(feature, np.log10(np.where(feature, wanted, 1) / np.where(feature, share, 1)), spread(rest))


def _weigh(shares: np.ndarray):
    """What the contexts of a group add to each text; `shares` are those of the frequent words."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packs, pairs, docs, rare = [], [], [], []
        for batch in batches:
            names = batch.filter(pc.is_valid(batch.column("ids")))
            if len(names):
                yield pa.record_batch({**{n: names.column(n) for n in ("pack", "ids")}, **dict.fromkeys(
                    ("docs", "sums"), pa.nulls(len(names), pa.binary()))})
            own = batch.filter(pc.is_valid(batch.column("pairs")))
            packs += own.column("pack").to_pylist()
            pairs += [np.frombuffer(v.as_buffer(), np.uint64) for v in own.column("pairs")]
            docs += [np.frombuffer(v.as_buffer(), np.uint16) for v in own.column("docs")]
            known = batch.filter(pc.is_valid(batch.column("share")))
            rare.append((known.column("pair").to_numpy().view(np.uint64), known.column("share").to_numpy()))
        if not pairs:
            return
        pair, at = np.unique(np.concatenate(pairs), return_inverse=True)
        n = np.bincount(at, np.concatenate(docs) >= _LEARN, minlength=len(pair))
        word = (pair & _WORD).astype(np.int64)
        share = np.where(word < len(shares), np.append(shares, 0)[np.minimum(word, len(shares))], 0)
        known, its = (np.concatenate(v) for v in zip(*rare))
        place = np.minimum(np.searchsorted(pair, known), len(pair) - 1)
        there = pair[place] == known
        share[place[there]] = its[there]
        added, end = pair_weights(pair, n, share)[at], 0
        for pack, doc in zip(packs, docs):
            begin, end = end, end + len(doc)
            first = np.flatnonzero(np.diff(doc.astype(np.int32), prepend=-1))
            sums = np.add.reduceat(added[begin:end], first).astype(np.float32)
            yield pa.record_batch({"pack": pa.array([pack]), "ids": pa.nulls(1, pa.list_(pa.int64())), "docs": pa.array(
                [(doc[first] % _LEARN).astype(np.uint16).tobytes()], pa.binary()), "sums": pa.array([sums.tobytes()], pa.binary())})
    return read


def _unpack(rows: pa.Table) -> pa.Table:
    """The sums over all groups for the texts that were packed together."""
    ids = next(v.values for v in rows.column("ids") if v.is_valid)
    total = np.zeros(len(ids))
    for docs, sums in zip(rows.column("docs"), rows.column("sums")):
        if docs.is_valid:
            total[np.frombuffer(docs.as_buffer(), np.uint16)] += np.frombuffer(sums.as_buffer(), np.float32)
    return pa.table({"doc_id": ids, "context_sum": total})


def _class_of(classes: np.ndarray) -> Column:
    return F.get(F.lit([int(k) for k in classes]), F.pmod("word", F.lit(ENDINGS)).cast("int")).alias("class")


def _share(classes: np.ndarray, sizes: np.ndarray) -> Column:
    """The smoothed share of `word`, seen `c` times in training, in its class."""
    return (F.col("c") + SMOOTH) / F.get(F.lit([float(n) for n in sizes]), _class_of(classes))


def context_weights(events: DataFrame, words: DataFrame, classes: np.ndarray, sizes: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """What a context adds to the log10 share of words in their class: of all words of a class, and of single ones on top.

    The first table has context, class and rest, the second context, word and
    weight. `words` has word and c, its count in training; `sizes` are the smoothed
    totals of the classes.
    """
    pairs = saved(events.where("learn").groupBy("context", "word").agg(F.count("*").alias("n")), "pairs").withColumn(
        "class", _class_of(classes))
    of_class = pairs.groupBy("context", "class").agg(F.sum("n").alias("all"), F.max("n").alias("most")).where("most >= 2")
    features = saved(pairs.where("n >= 2").join(words.select("word", "c"), "word").join(of_class, ["context", "class"]).select(
        "context", "class", "word", ((F.col("n") - DISCOUNT) / F.col("all")).alias("wanted"),
        _share(classes, sizes).alias("share")), "features")
    left = lambda column: F.greatest(1 - F.sum(column), F.lit(1e-9))
    rest = saved(features.groupBy("context", "class").agg(F.log10(left("wanted") / left("share")).alias("rest")), "rest")
    return rest, features.join(rest, ["context", "class"]).select(
        "context", "word", (F.log10(F.col("wanted") / F.col("share")) - F.col("rest")).alias("weight"))


def _heavy(flagged: DataFrame, tokens_in_all: int) -> np.ndarray:
    """Contexts with more than about HEAVY tokens, estimated from a part of the texts.

    An estimate will do, as it only settles how a context is weighed, not its weights.
    """
    if tokens_in_all <= HEAVY:
        return np.zeros(0, np.uint64)
    every = max(1, tokens_in_all // LOOK)
    seen = flagged.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).mapInArrow(_events(), EVENTS)
    often = seen.groupBy("context").count().where(F.col("count") * every > HEAVY)
    return often.select("context").toArrow().column("context").to_numpy().view(np.uint64)


def _sums_by_joins(events: DataFrame, words: DataFrame, classes: np.ndarray, sizes: np.ndarray) -> DataFrame:
    """What the contexts of `events` add to each text."""
    rest, own = context_weights(events, words, classes, sizes)
    return events.select("doc_id", "context", "word", _class_of(classes)).join(rest, ["context", "class"]).select(
        "doc_id", "context", "word", "rest").join(own, ["context", "word"], "left").select(
        "doc_id", (F.col("rest") + F.coalesce("weight", F.lit(0.0))).alias("context_sum"))


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of each text under a model of the texts for which `held_out` is false.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (word frequencies alone) and score (the model's).
    Every text ends with an end token. NULL and blank texts are that token alone.
    `doc_id` must be unique and not NULL; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    flagged = documents.select("doc_id", "text", (~held_out).alias("learn"))
    words = saved(flagged.select("text", "learn").mapInArrow(_count, "word long, n long, c long")
                  .groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c")), "vocabulary")
    model = train(flagged.where("learn"))
    endings = words.where("c > 0").groupBy(F.pmod("word", F.lit(ENDINGS)).alias("ending")).agg(
        F.sum("c"), F.count("*")).collect()
    sizes = np.zeros((CLASSES, 2))
    for ending, *size in endings:
        sizes[model.classes[ending]] += size
    total, distinct = sizes.sum(axis=0)
    counted = words.withColumn("often", F.col("n").cast("double"))
    vocabulary, every = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    least = kth_largest(counted, "often", FREQUENT) if vocabulary > FREQUENT else 0.0
    top = counted.where(F.col("often") > least).select("word", "c").toArrow()
    frequent, counts = top.column("word").to_numpy().view(np.uint64), top.column("c").to_numpy()
    order = np.argsort(frequent)
    frequent, counts = frequent[order], counts[order]
    class_size = sizes[:, 0] + SMOOTH * (sizes[:, 1] + 1)
    pairs = Pairs(model.classes, frequent, every // GROUP + 1)
    scored = saved(flagged.select("doc_id", "text").mapInArrow(
        _score(model, pairs, counts, class_size), "doc_id long, n_tokens long, known double, sum double, classes double, "
        "rare array<struct<word: long, part: int, pair: long>>"), "scores")
    seldom, others = scored.select("doc_id", F.inline("rare")), words.where(F.col("n") <= least)
    rare = seldom.join(others, "word").groupBy("doc_id").agg(
        F.sum(F.log10(F.col("c") + SMOOTH)).alias("rare_sum"), F.count_if(F.col("c") > 0).alias("rare_known"))
    shares = seldom.where(~held_out).groupBy("word", "part", "pair").count().where("count >= 2").join(others, "word").select(
        "part", "pair", _share(model.classes, class_size).alias("share"))
    heavy = _heavy(flagged, every)
    packs = flagged.mapInArrow(_pack(pairs, heavy), "part int, pack long, ids array<long>, pairs binary, docs binary")
    near = packs.unionByName(shares, allowMissingColumns=True).repartitionById(pairs.groups, "part").mapInArrow(
        _weigh((counts + SMOOTH) / class_size[model.classes[(frequent & _ENDING).astype(np.int64)]]),
        "pack long, ids array<long>, docs binary, sums binary").groupBy("pack").applyInArrow(
        _unpack, "doc_id long, context_sum double")
    if len(heavy):
        events = saved(flagged.mapInArrow(_events(heavy), EVENTS), "events")
        near = near.unionByName(_sums_by_joins(events, words, model.classes, class_size))
    near = near.groupBy("doc_id").agg(F.sum("context_sum").alias("context_sum"))
    whole = F.col("sum") + F.coalesce("rare_sum", F.lit(0.0))
    return scored.join(rare, "doc_id", "left").join(near, "doc_id", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (whole - F.col("n_tokens") * float(np.log10(total + SMOOTH * (distinct + 1)))).alias("base_score"),
        (whole + F.col("classes") + F.coalesce("context_sum", F.lit(0.0))).alias("score"))


def every_tenth() -> Column:
    """A tenth of the documents, chosen by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0

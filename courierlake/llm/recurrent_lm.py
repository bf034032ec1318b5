"""Log-likelihood of whole documents under a gated recurrent language model.

**Tokens.** Words separated by ASCII white space, A-Z lower-cased, and one end token per document.

**Model.** A gated recurrent network reads the words of a document and predicts the next one. Each word has its own
gates, which say how much of the hidden state it keeps, and a vector that it adds. As the gates do not depend on the
state, a step needs no matrix product. The output
softmax has two levels: a class, then a member of the class, so a prediction costs the square root of the
vocabulary. Members are the commonest words, the end token, and groups of rare words (by their last two
bytes). Within a group, words are predicted by their smoothed corpus counts, so every word of every text has
a probability. The hidden state is carried through the whole document, however long it is.

**Texts** are turned into outputs of the network once; training and scoring both read these.

**Corpus counts** cover all words of all training documents. They are grouped and joined by Spark; only the
``FREQUENT_WORDS`` commonest are held in memory while scoring, and all others are looked up with a join.

**Training** uses backpropagation through ``TRAIN_STEPS`` words at a time, the state carried from one stretch to
the next. The output biases start at the corpus frequencies, so it begins where a word-count model ends. A short
run on the driver over about ``SAMPLE_DOCS`` documents gives the first weights. Then all tasks train at once on
every training document in whole, each in one of ``ROUNDS`` rounds. After each round the weights of all tasks are averaged.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, fields
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.tables import ascii_lower, read_table, staged, text_or_empty, words_of

HIDDEN = 32
CLASSES = 32
MEMBERS = 32
RARE_GROUPS = 64
FREQUENT_WORDS = 1 << 16
SAMPLE_DOCS = 4000
SAMPLE_TOKENS = 1024
START_LANES = 64
TRAIN_LANES = 256
TRAIN_STEPS = 32
UPDATES = 900
FIRST_RATE = 0.01
# What a word keeps and adds is learnt this much faster, since most words are seldom read.
WORD_RATE = 3
ROUNDS = 3
ROUND_RATE = 0.004
# While scoring: documents side by side, full steps whose outputs are scored together, words worked on at once.
LANES = 512
STRETCH = 32
BLOCK_TOKENS = 600_000

END = 0


def rare_group(word: bytes) -> int:
    """The output that stands for a rare word: a group of words with like endings."""
    return 1 + zlib.crc32(word[-2:]) % RARE_GROUPS


def rare_group_column(word: Column) -> Column:
    """``rare_group`` as a column expression over binary words."""
    return F.lit(1) + F.crc32(F.substring(word, -2, 2)) % RARE_GROUPS


@dataclass
class Vocabulary:
    """What scoring needs to know about the training corpus; bounded in size."""

    tokens: int  # all training tokens
    distinct: int  # distinct training tokens
    end_count: int
    frequent: dict[bytes, int]  # frequent words, numbered
    outputs: np.ndarray  # of each frequent word
    logs: np.ndarray  # base-10 logarithm of the count plus one, of each frequent word
    frequency: np.ndarray  # of every output, plus one
    group_log: np.ndarray  # base-10 logarithm of the smoothed size of each rare group, by output; else 0


@dataclass
class GatedNetwork:
    """Weights. Output ``i`` is member ``i % MEMBERS`` of class ``i // MEMBERS``; commoner words come first.

    Each read word keeps its own share of every number in the state and adds its own vector. END is read at the start
    of a document and keeps nothing.
    """

    keep: np.ndarray  # outputs x HIDDEN: the share kept, before the logistic function
    add: np.ndarray  # outputs x HIDDEN
    to_class: np.ndarray  # HIDDEN x CLASSES
    class_bias: np.ndarray
    to_member: np.ndarray  # CLASSES x HIDDEN x MEMBERS
    member_bias: np.ndarray  # CLASSES x MEMBERS

    def shares(self) -> np.ndarray:
        """The share of the state that each word keeps."""
        shares = 1 / (1 + np.exp(-self.keep))
        shares[END] = 0
        return shares

    def step(self, state: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state of every lane, and the share it keeps of the state before."""
        return self.run(state, read, [len(read)])

    def run(self, state: np.ndarray, read: np.ndarray, active: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """All states of several steps, and the shares they keep; the first ``active[t]`` lanes take part in step ``t``.

        ``read`` and both results hold the lanes of the first step, then those of the second, and so on.
        """
        kept, states = self.shares().take(read, axis=0), self.add.take(read, axis=0)
        begin = 0
        for n in active:
            new = states[begin : begin + n]
            new += state[:n] * kept[begin : begin + n]
            state, begin = new, begin + n
        return states, kept

    def class_scores(self, states: np.ndarray) -> np.ndarray:
        """Exponentials of the scores of all classes, for each state."""
        scores = states @ self.to_class
        scores += self.class_bias
        return _exponentials(scores)

    def member_scores(self, states: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Exponentials of the members' scores within one class for each state; ``bounds`` says where each class begins."""
        scores = np.empty((len(states), MEMBERS), np.float32)
        for c in np.flatnonzero(np.diff(bounds)):
            own = scores[bounds[c] : bounds[c + 1]]
            np.matmul(states[bounds[c] : bounds[c + 1]], self.to_member[c], out=own)
            own += self.member_bias[c]
        return _exponentials(scores)

    def log_probability(self, states: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Natural log-probability of each output after the state beside it."""
        (classes, members), rows = np.divmod(outputs, MEMBERS), np.arange(len(outputs))
        order, bounds = sorted_by(classes, CLASSES)
        scores = self.class_scores(states)
        result = np.log(scores[rows, classes] / _sums(scores))
        scores = self.member_scores(states.take(order, axis=0), bounds)
        result[order] += np.log(scores[rows, members[order]] / _sums(scores))
        return result


def sorted_by(groups: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by group number, and where each of ``count`` groups begins and ends in it."""
    bounds = np.append(0, np.cumsum(np.bincount(groups, minlength=count)))
    return np.argsort(groups.astype(np.int16), kind="stable"), bounds


def _exponentials(scores: np.ndarray) -> np.ndarray:
    """In place. Scores end at 80 either way, so that the exponentials and their sums fit into 32 bits."""
    np.clip(scores, -80, 80, out=scores)
    return np.exp(scores, out=scores)


def _sums(rows: np.ndarray) -> np.ndarray:
    """The sum of each row; a product is much faster than ``sum`` on short rows."""
    return rows @ np.ones(rows.shape[1], np.float32)


def _errors(scores: np.ndarray, wanted: np.ndarray, share: np.ndarray) -> np.ndarray:
    """In place: from exponentials of scores to the gradient of the loss by the scores."""
    scores *= (share / _sums(scores))[:, None]
    scores[np.arange(len(wanted)), wanted] -= share
    return scores


def untrained(frequency: np.ndarray, seed: int = 3) -> GatedNetwork:
    """A network that predicts every output by its frequency alone."""
    random = np.random.default_rng(seed)
    table = frequency.reshape(CLASSES, MEMBERS).astype(np.float64)
    by_class = table.sum(axis=1)
    return GatedNetwork(
        random.normal(0.5, 0.5, (CLASSES * MEMBERS, HIDDEN)).astype(np.float32),
        random.normal(0, 0.5, (CLASSES * MEMBERS, HIDDEN)).astype(np.float32),
        np.zeros((HIDDEN, CLASSES), np.float32),
        np.log(by_class / by_class.sum()).astype(np.float32),
        np.zeros((CLASSES, HIDDEN, MEMBERS), np.float32),
        np.log(table / by_class[:, None]).astype(np.float32),
    )


def dealt(documents: list[np.ndarray], lanes: int) -> list[list[int]]:
    """Deal documents, by number, to at most ``lanes`` lanes of about equal length, the longest lane first."""
    load = [(0, lane) for lane in range(min(lanes, len(documents)))]
    own: list[list[int]] = [[] for _ in load]
    for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
        length, lane = heapq.heappop(load)
        own[lane].append(i)
        heapq.heappush(load, (length + len(documents[i]), lane))
    return [own[lane] for _, lane in sorted(load, reverse=True)]


def lanes_of(documents: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay documents end to end in at most ``lanes`` lanes of about equal length, the longest lane first.

    Beside a very long document there are fewer lanes, so that the arrays grow with the number of words alone.
    Returns the outputs (lane x step), the document each belongs to (-1 beyond the end), and whether it is the
    first of its document.
    """
    words, longest = sum(map(len, documents)), max(map(len, documents))
    own = dealt(documents, min(lanes, words // longest + 1))
    width = sum(len(documents[i]) for i in own[0])
    outputs = np.zeros((len(own), width), np.int64)
    document = np.full((len(own), width), -1)
    first = np.zeros((len(own), width), bool)
    for lane, numbers in enumerate(own):
        at = 0
        for i in numbers:
            outputs[lane, at : at + len(documents[i])] = documents[i]
            document[lane, at : at + len(documents[i])] = i
            first[lane, at] = True
            at += len(documents[i])
    return outputs, document, first


def likelihoods(net: GatedNetwork, documents: list[np.ndarray]) -> np.ndarray:
    """Natural log-likelihood of every document, given as arrays of outputs that end with END."""
    lanes, sizes = dealt(documents, LANES), np.array([len(d) for d in documents])
    lengths = np.array([sizes[lane].sum() for lane in lanes])
    # The longest lane comes first, so the lanes that still run stay side by side. Words are stored step by step.
    active = len(lanes) - np.cumsum(np.bincount(lengths))[:-1]
    begins = np.append(0, np.cumsum(active))
    read, outputs = np.empty((2, begins[-1]), np.int16)
    document = np.empty(begins[-1], np.int32)
    for number, lane in enumerate(lanes):
        places, words = begins[: lengths[number]] + number, np.concatenate([documents[i] for i in lane])
        outputs[places], document[places] = words, np.repeat(lane, sizes[lane])
        # The word before; at the start of a document, that is the END of another.
        read[places] = np.append(END, words[:-1])
    total, state = np.zeros(len(documents)), np.zeros((len(lanes), HIDDEN), np.float32)
    cuts = np.append(np.searchsorted(begins, np.arange(0, begins[-1], LANES * STRETCH)), len(active))
    for low, high in pairwise(cuts[np.append(True, np.diff(cuts) > 0)]):
        rows = slice(begins[low], begins[high])
        states, _ = net.run(state, read[rows], active[low:high].tolist())
        state = states[len(states) - active[high - 1] :]
        total += np.bincount(document[rows], net.log_probability(states, outputs[rows]), minlength=len(total))
    return total


def train(
    net: GatedNetwork,
    documents: list[np.ndarray],
    updates: int | None = None,
    first_rate: float = FIRST_RATE,
    lanes: int = TRAIN_LANES,
) -> GatedNetwork:
    """Fit the network with Adam by truncated backpropagation through time; by default in one pass over all words."""
    outputs, document, first = (a.T for a in lanes_of(documents, lanes))
    # Lanes are filled up to whole stretches; what is filled up teaches nothing.
    width = -(-len(outputs) // TRAIN_STEPS) * TRAIN_STEPS
    fill = ((0, width - len(outputs)), (0, 0))
    outputs, first, real = (np.ascontiguousarray(np.pad(a, fill)) for a in (outputs, first, document >= 0))
    first[0] = True
    updates = updates or width // TRAIN_STEPS
    weights = [getattr(net, field.name) for field in fields(net)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    lanes = outputs.shape[1]
    read = np.where(first, END, np.roll(outputs, 1, axis=0))
    state = np.zeros((lanes, HIDDEN), np.float32)
    for update in range(1, updates + 1):
        begin = (update - 1) * TRAIN_STEPS % width
        stretch = slice(begin, begin + TRAIN_STEPS)
        gradients, state = gradients_of(net, state, read[stretch], outputs[stretch], real[stretch])
        rate = first_rate * (1 - 0.9 * update / updates) / (1 - 0.9**update)
        for w, g, m, v, faster in zip(weights, gradients, mean, square, (WORD_RATE, WORD_RATE, 1, 1, 1, 1)):
            m *= 0.9
            m += 0.1 * g
            g *= g
            v *= 0.999
            v += 0.001 * g
            np.divide(v, 1 - 0.999**update, out=g)
            np.sqrt(g, out=g)
            g += 1e-8
            np.divide(m, g, out=g)
            g *= rate * faster
            w -= g
    return net


def gradients_of(
    net: GatedNetwork, state: np.ndarray, read: np.ndarray, wanted: np.ndarray, real: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradients of the mean loss over one stretch (step x lane) by each of the weights, and the last state.

    ``real`` says which of the wanted outputs count.
    """
    (steps, lanes), read = read.shape, read.reshape(-1)
    rows, kept = net.run(state, read, [lanes] * steps)
    share = real.reshape(-1) / np.float32(real.sum())
    classes, members = np.divmod(wanted.reshape(-1), MEMBERS)
    order, bounds = sorted_by(classes, CLASSES)
    class_errors = _errors(net.class_scores(rows), classes, share)
    sorted_rows = rows.take(order, axis=0)
    errors = _errors(net.member_scores(sorted_rows, bounds), members[order], share[order])
    to_member, member_bias = np.zeros_like(net.to_member), np.zeros_like(net.member_bias)
    back = np.empty_like(rows)
    for c in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[c], bounds[c + 1])
        np.matmul(sorted_rows[own].T, errors[own], out=to_member[c])
        np.matmul(errors[own], net.to_member[c].T, out=back[own])
        member_bias[c] = np.ones(len(errors[own]), np.float32) @ errors[own]
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    back = back.take(place, axis=0)
    back += class_errors @ net.to_class.T
    # From the last step to the first, each state also answers for what the next one kept of it.
    for begin in range(len(rows) - lanes, 0, -lanes):
        later = slice(begin, begin + lanes)
        back[begin - lanes : begin] += back[later] * kept[later]
    by_share = np.concatenate([state, rows[:-lanes]])
    by_share *= back
    by_word, shares = summed_by_word(np.hstack([by_share, back]), read), net.shares()
    gradients = [
        by_word[:, :HIDDEN] * shares * (1 - shares),
        by_word[:, HIDDEN:].copy(),
        rows.T @ class_errors,
        np.ones(len(rows), np.float32) @ class_errors,
        to_member,
        member_bias,
    ]
    return gradients, rows[-lanes:]


def summed_by_word(rows: np.ndarray, words: np.ndarray, together: int = 16) -> np.ndarray:
    """Sum the rows of each word. Products with 0 and 1, for a few neighbouring words at a time, are the fastest way."""
    groups, members = np.divmod(words, together)
    order, bounds = sorted_by(groups, CLASSES * MEMBERS // together)
    rows, belongs = rows.take(order, axis=0), np.zeros((len(rows), together), np.float32)
    belongs[np.arange(len(rows)), members[order]] = 1
    result = np.zeros((len(bounds) - 1, together, rows.shape[1]), np.float32)
    for g in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[g], bounds[g + 1])
        np.matmul(belongs[own].T, rows[own], out=result[g])
    return result.reshape(-1, rows.shape[1])


def token_counts(docs: DataFrame, text: str) -> DataFrame:
    """How often each word occurs in all of ``docs``: ``word`` (binary) and ``n``."""
    return (
        docs.select(F.explode(words_of(text_or_empty(text))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(ascii_lower(F.col("word")).cast("binary").alias("word"))
        .agg(F.sum("n").alias("n"))
    )


def vocabulary_of(counts: DataFrame, documents: int) -> Vocabulary:
    """Choose the outputs of the network and gather what scoring needs."""
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    outputs = frequent[: CLASSES * MEMBERS - RARE_GROUPS - 1]
    groups = {
        row["g"]: row
        for row in counts.groupBy(rare_group_column(F.col("word")).cast("int").alias("g"))
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
        .collect()
    }
    # Before sorting by frequency: END, then the rare groups, then the words.
    frequency = np.ones(CLASSES * MEMBERS)
    frequency[END] += documents
    size = np.ones(1 + RARE_GROUPS)
    for g, row in groups.items():
        frequency[g] += row["n"]
        size[g] += row["n"] + row["words"]
    for i, row in enumerate(outputs):
        frequency[1 + RARE_GROUPS + i] += row["n"]
        group = rare_group(bytes(row["word"]))
        frequency[group] -= row["n"]
        size[group] -= row["n"] + 1
    group_log = np.zeros(CLASSES * MEMBERS)
    group_log[1 : 1 + RARE_GROUPS] = np.log10(size[1:])
    words = [bytes(row["word"]) for row in frequent]
    own = [1 + RARE_GROUPS + i if i < len(outputs) else rare_group(word) for i, word in enumerate(words)]
    return Vocabulary(
        documents + sum(row["n"] for row in groups.values()),
        (documents > 0) + sum(row["words"] for row in groups.values()),
        documents,
        {word: i for i, word in enumerate(words)},
        np.array(own, np.int64),
        np.log10(np.array([row["n"] for row in frequent], np.float64) + 1),
        frequency,
        group_log,
    )


def outputs_of(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The outputs of a document's words with END last, the logarithms of the words' counts, and its rare words.

    Rare words count as zero here; their corpus counts are looked up later.
    """
    numbers = np.fromiter(map(vocabulary.frequent.get, words, repeat(-1)), np.int64, len(words))
    outputs, logs = np.full(len(words) + 1, END), np.zeros(len(words))
    frequent = np.flatnonzero(numbers >= 0)
    outputs[frequent], logs[frequent] = vocabulary.outputs[numbers[frequent]], vocabulary.logs[numbers[frequent]]
    places = np.flatnonzero(numbers < 0).tolist()
    rare = [words[i] for i in places]
    outputs[places] = [rare_group(w) for w in rare]
    return outputs, logs, rare


def encoded(docs: DataFrame, training: Column, vocabulary: Vocabulary, key: str, text: str) -> DataFrame:
    """Every document as outputs of the network, with what its words' counts add to both scores.

    ``at`` spreads the training documents evenly from 0 to 1 and is null for all others. ``outputs`` holds 16-bit
    numbers as bytes, which Spark moves much faster than an array. ``rare`` has the words still to be looked up.
    """
    end_log = float(np.log10(vocabulary.end_count + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body in batch.column(2):
                own, counted, rare = outputs_of((body.as_py() or b"").lower().split(), vocabulary)
                # Inside a rare group, a word has its smoothed share of the group.
                grouped = (own[:-1] >= 1) & (own[:-1] <= RARE_GROUPS)
                in_groups = counted[grouped].sum() - vocabulary.group_log[own].sum()
                rows.append((len(own), counted.sum() + end_log, in_groups, own.astype(np.int16).tobytes(), rare))
            if rows:
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    names = ["at", "doc_id", "n_tokens", "base_log", "group_log", "outputs", "rare"]
    kinds = [pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary())]
    at = F.pmod(F.xxhash64(F.lit("language model"), key), F.lit(1_000_000_000)) / 1_000_000_000
    texts = docs.select(F.when(training, at), F.col(key).cast("long"), F.col(text).cast("binary"))
    schema = "at double, doc_id long, n_tokens long, base_log double, group_log double, outputs binary, rare array<binary>"
    return staged(texts.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")


def outputs_in(column: pa.Array) -> Iterator[np.ndarray]:
    """The outputs of each document, from a column of bytes or of arrays."""
    arrays = pa.types.is_list(column.type)
    for value in column:
        yield value.values.to_numpy(zero_copy_only=False) if arrays else np.frombuffer(value.as_buffer(), np.int16)


def training_sample(texts: DataFrame, count: int) -> list[np.ndarray]:
    """Outputs of a bounded sample of the ``count`` encoded training documents, in a fixed order."""
    limit = SAMPLE_DOCS / max(1, count)
    begin = F.floor(F.col("at") / limit * F.greatest(F.lit(0), F.col("n_tokens") - SAMPLE_TOKENS)).cast("int")
    part = F.substr("outputs", 2 * begin + 1, F.lit(2 * SAMPLE_TOKENS))
    rows = texts.filter(F.col("at") < limit).select("at", part.alias("outputs")).collect()
    return [np.frombuffer(outputs, np.int16) for _, outputs in sorted((row["at"], bytes(row["outputs"])) for row in rows)]


def averaged(net: GatedNetwork, documents: DataFrame, rate: float) -> GatedNetwork:
    """Train a copy of the network in every task on its own documents, and average the copies by words.

    ``documents`` has the column ``outputs``. Weights travel in parts, each averaged by a task of its own.
    """
    names = [field.name for field in fields(net)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block, size, words = deepcopy(net), [], 0, 0
        for batch in batches:
            for found in outputs_in(batch.column(0)):
                block += [found[at : at + SAMPLE_TOKENS] for at in range(0, len(found), SAMPLE_TOKENS)]
                size += len(found)
                if size >= BLOCK_TOKENS:
                    own, block, size, words = train(own, block, first_rate=rate), [], 0, words + size
        if block:
            own, words = train(own, block, first_rate=rate), words + size
        if words:
            weights = [getattr(own, name).tobytes() for name in names]
            yield pa.RecordBatch.from_pydict({"name": names, "words": [words] * len(names), "weights": weights})

    def mean(rows: pa.Table) -> pa.Table:
        words = rows["words"].to_pylist()
        total = sum(np.frombuffer(w.as_py(), np.float32) * (n / sum(words)) for w, n in zip(rows["weights"], words))
        return pa.table({"name": rows["name"][:1], "weights": [total.astype(np.float32).tobytes()]})

    copies = documents.select("outputs").mapInArrow(run, "name string, words long, weights binary")
    means = copies.groupBy("name").applyInArrow(mean, "name string, weights binary").collect()
    new = {row["name"]: np.frombuffer(row["weights"], np.float32) for row in means}
    return GatedNetwork(*(new[n].reshape(getattr(net, n).shape).copy() for n in names)) if new else net


def trained_on_all(net: GatedNetwork, texts: DataFrame) -> GatedNetwork:
    """Go on training with all encoded training documents, in rounds over different documents."""
    number = F.floor(F.col("at") * 1_000_000_000) % ROUNDS
    for turn in range(ROUNDS):
        net = averaged(net, texts.filter(number == turn), ROUND_RATE * (1 - turn / ROUNDS))
    return net


def score_documents(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs``; rows for which ``training`` is true teach the counts and the network.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (base-10 log-likelihood by smoothed counts) and ``score`` (by the network). Null and empty texts
    hold just the end token. Without training rows both scores rest on no counts at all.
    """
    learn = docs.filter(training)
    counts = staged(token_counts(learn, text), "word-counts")
    documents = learn.count()
    vocabulary = vocabulary_of(counts, documents)
    texts = encoded(docs, training, vocabulary, doc_id, text)
    net = untrained(vocabulary.frequency)
    sample = training_sample(texts, documents)
    if sample:
        net = trained_on_all(train(net, sample, UPDATES, lanes=START_LANES), texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = list(outputs_in(batch.column(0)))
            blocks = np.cumsum([len(o) for o in outputs]) // BLOCK_TOKENS
            cuts = [*np.flatnonzero(np.diff(blocks, prepend=-1)), len(outputs)]
            logs = [likelihoods(net, outputs[low:high]) / np.log(10) for low, high in pairwise(cuts)]
            if logs:
                columns = [*batch.columns[1:], pa.array(np.concatenate(logs))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[1:], "network_log"])

    schema = "row long, doc_id long, n_tokens long, base_log double, group_log double, n_rare int, network_log double"
    numbers = ["row", "doc_id", "n_tokens", "base_log", "group_log", F.size("rare").alias("n_rare")]
    scored = texts.select("outputs", *numbers).mapInArrow(run, schema)
    looked_up = (
        texts.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("found"))
    )
    more, found = F.coalesce("more", F.lit(0.0)), F.coalesce("found", F.lit(0))
    smoothing = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    known_end = int(vocabulary.end_count > 0)
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - 1 + known_end - F.col("n_rare") + found).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_log") + more - F.col("n_tokens") * smoothing).alias("base_score"),
        (F.col("network_log") + F.col("group_log") + more).alias("score"),
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of the documents is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scores = score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
